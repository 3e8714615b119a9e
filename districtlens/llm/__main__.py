"""CLI entry point: `python -m districtlens.llm JOB DATA_DIR [--result DIR] [options]`."""

from districtlens import cli, llm

if __name__ == "__main__":
    cli.main(packages=[llm])
