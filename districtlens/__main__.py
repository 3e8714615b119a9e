"""CLI entry point for `python -m` and spark-submit."""

from districtlens.cli import main

if __name__ == "__main__":
    main()
