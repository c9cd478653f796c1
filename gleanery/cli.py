"""Command-line interface for listing and running jobs."""

import argparse
import inspect
import json
import logging
import pkgutil
from collections.abc import Callable, Sequence
from importlib import import_module
from types import ModuleType

from gleanery import jobs
from gleanery.session import build_session
from gleanery.workspace import Output


def discover_jobs(modules: Sequence[ModuleType] = ()) -> dict[str, Callable]:
    """Return the public functions of `modules` (default: all of `gleanery.jobs`), keyed by name."""
    modules = modules or [
        import_module(f"{jobs.__name__}.{module_info.name}")
        for module_info in pkgutil.iter_modules(jobs.__path__)
    ]
    return {
        name: func
        for module in modules
        for name, func in inspect.getmembers(module, inspect.isfunction)
        if func.__module__ == module.__name__ and not name.startswith("_")
    }


def _argument(text: str) -> tuple[str, object]:
    name, _, value = text.partition("=")
    try:
        return name, json.loads(value)
    except ValueError:
        return name, value


def main(argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = ()) -> None:
    """List the jobs, or run one and show or store its result."""
    jobs_by_name = discover_jobs(modules)
    parser = argparse.ArgumentParser(description=main.__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="name and describe every job")
    run_parser = subparsers.add_parser("run", help="run one job")
    run_parser.add_argument("job", choices=sorted(jobs_by_name), metavar="JOB")
    run_parser.add_argument("data_dir", help="folder with the working tables")
    run_parser.add_argument(
        "--out", help="folder for the job's tables and reports, and for its result"
    )
    run_parser.add_argument(
        "--set",
        action="append",
        default=[],
        type=_argument,
        metavar="NAME=VALUE",
        help="an argument of the job, as text or JSON",
    )
    args = parser.parse_args(argv)

    if args.command == "list":
        for name, job in sorted(jobs_by_name.items()):
            print(f"{name:26}{inspect.getdoc(job).splitlines()[0]}")
        return

    job = jobs_by_name[args.job]
    job_kwargs = dict(args.set)
    accepted_params = inspect.getfullargspec(job).kwonlyargs
    if unknown_params := job_kwargs.keys() - accepted_params:
        run_parser.error(
            f"{args.job} takes {accepted_params}, not {sorted(unknown_params)}"
        )
    if "out_dir" in accepted_params:
        job_kwargs.setdefault("out_dir", args.out)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("gleanery").setLevel(logging.INFO)
    spark = build_session()
    result_df = job(spark, args.data_dir, **job_kwargs)
    if args.out:
        Output(spark, args.job, args.out).table("result", result_df)
    else:
        result_df.show(truncate=40)
