"""Command-line interface: `python -m districtlens JOB DATA_DIR [--out-dir DIR] [options]`.

Each job is exposed as a subcommand, with its parameters as options.
"""

import argparse
import inspect
import json
import os
import pkgutil
from collections.abc import Callable, Collection, Mapping, Sequence
from importlib import import_module
from types import ModuleType, UnionType
from typing import Any, get_args, get_origin

from pyspark.sql import DataFrame, SparkSession

import districtlens
from districtlens import plans, streaming
from districtlens.session import build_session

Job = Callable[..., DataFrame]

PACKAGES = (plans, streaming)


def find_jobs(packages: Sequence[ModuleType] = PACKAGES) -> dict[str, Job]:
    """Return jobs by name: public functions taking (spark, data_dir, ...), excluding loaders."""
    jobs = {}
    for package in packages:
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            for name, function in inspect.getmembers(
                import_module(module_info.name), inspect.isfunction
            ):
                leading_params = list(inspect.signature(function).parameters)[:2]
                if leading_params == ["spark", "data_dir"] and not name.startswith(
                    ("_", "load_")
                ):
                    jobs[name] = function
    return jobs


def build_parser(packages: Sequence[ModuleType] = PACKAGES) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    root_package = packages[0] if len(packages) == 1 else districtlens
    parser = argparse.ArgumentParser(
        prog=root_package.__name__, description=root_package.__doc__
    )
    parser.add_argument(
        "--local", type=int, metavar="CORES", help="run on this machine alone"
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in sorted(find_jobs(packages).items()):
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "data_dir", type=_path, help="the folder of the input tables"
        )
        subparser.add_argument(
            "--result", type=_path, help="a new Parquet folder for the result"
        )
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            flag = "--" + parameter.name.replace("_", "-")
            base_options = {
                "default": parameter.default,
                "help": "default: %(default)s",
            }
            subparser.add_argument(
                flag, **(base_options | _argument_options(parameter))
            )
    return parser


def main(
    argv: Sequence[str] | None = None, packages: Sequence[ModuleType] = PACKAGES
) -> None:
    """Run a job, then write its result to Parquet or print the first rows."""
    args = vars(build_parser(packages).parse_args(argv))
    job, cores, result_path = (args.pop(name) for name in ("job", "local", "result"))
    result_df = job(SparkSession.getActiveSession() or build_session(cores), **args)
    if result_path:
        result_df.write.parquet(result_path)
    else:
        result_df.show()


def _argument_options(parameter: inspect.Parameter) -> dict[str, Any]:
    param_type = parameter.annotation
    if get_origin(param_type) is UnionType and type(None) in get_args(param_type):
        param_type = get_args(param_type)[0]
    if parameter.name.endswith("_dir"):
        return {
            "type": _path,
            "help": "default: a new folder below spark.checkpoint.dir",
        }
    if get_origin(param_type) is Mapping:
        return {"type": json.loads, "metavar": "JSON"}
    if get_origin(param_type) in (Collection, Sequence):
        return {"type": get_args(param_type)[0], "nargs": "*"}
    return {"type": param_type if param_type in (int, float) else str}


def _path(text: str) -> str:
    return text if ":/" in text else os.path.abspath(text)
