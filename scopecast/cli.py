"""Command-line interface: ``python -m scopecast list`` and ``python -m scopecast run JOB DATA_DIR``."""

import argparse
import importlib
import inspect
import json
import logging
import pkgutil
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from scopecast import plans, streaming
from scopecast.session import build_session
from scopecast.sources.versions import get_latest_version, save_table

_JOB_PACKAGES = (plans, streaming)


def find_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return jobs by name: public functions in the job packages that take ``spark`` and ``data_dir`` first."""
    modules = [
        importlib.import_module(module_info.name)
        for package in _JOB_PACKAGES
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        )
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def main(argv: Sequence[str] | None = None) -> None:
    """Parse command-line arguments and run the requested command."""
    jobs = find_jobs()
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, job in jobs.items():
            print(f"{name}: {inspect.getdoc(job).splitlines()[0]}")
        return
    if args.job not in jobs:
        parser.error(f"there is no job {args.job!r}; 'list' shows them all")
    job = jobs[args.job]
    supported_options = list(inspect.signature(job).parameters)[2:]
    options = dict(args.option)
    for name in options.keys() - set(supported_options):
        parser.error(f"{args.job} has no option {name!r}")
    if "output_dir" in supported_options:
        options.setdefault("output_dir", args.output)

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    spark = build_session(args.master, dict(args.conf))
    result = job(spark, args.data_dir, **options)
    if args.output:
        path = f"{args.output.rstrip('/')}/results/{args.job}"
        result = save_table(result, path)
        print(
            f"The result is saved as Parquet in {get_latest_version(spark, path).folder}"
        )
    result.show(args.rows, truncate=40)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="scopecast", description="Estimate companies' greenhouse-gas emissions."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the jobs and what they do")
    run_parser = subparsers.add_parser(
        "run", help="run a job and show the first rows of its result"
    )
    run_parser.add_argument("job")
    run_parser.add_argument("data_dir", help="the folder that holds the input tables")
    run_parser.add_argument(
        "--output", help="the folder to keep the result, models and progress in"
    )
    kv_kwargs = {
        "type": _option,
        "action": "append",
        "default": [],
        "metavar": "NAME=VALUE",
    }
    run_parser.add_argument(
        "--option",
        help="a further argument of the job, such as threshold=0.01",
        **kv_kwargs,
    )
    run_parser.add_argument(
        "--conf",
        help="a Spark setting; it takes precedence over the recommended ones",
        **kv_kwargs,
    )
    run_parser.add_argument(
        "--master", help="a Spark master, if not started through spark-submit"
    )
    run_parser.add_argument(
        "--rows", type=int, default=20, help="how many rows to show"
    )
    return parser


def _option(text: str) -> tuple[str, object]:
    """Parse ``NAME=VALUE``, decoding the value as JSON and falling back to the raw string."""
    name, value = text.split("=", 1)
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value
