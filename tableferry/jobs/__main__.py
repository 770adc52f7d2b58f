"""CLI entry point: ``python -m tableferry.jobs [job] [data_dir]`` lists the jobs or runs one."""

from __future__ import annotations

import argparse
import importlib
import inspect
import pkgutil
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tableferry import jobs
from tableferry.session import build_session


def all_jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all functions in this package that take ``(spark, data_dir)``, keyed by name."""
    registry = {}
    for module_info in pkgutil.iter_modules(jobs.__path__, f"{jobs.__name__}."):
        module = importlib.import_module(module_info.name)
        for name, function in inspect.getmembers(module, inspect.isfunction):
            if list(inspect.signature(function).parameters) == ["spark", "data_dir"]:
                registry[name] = function
    return registry


def main(argv: Sequence[str] | None = None) -> None:
    registry = all_jobs()
    parser = argparse.ArgumentParser(
        "tableferry.jobs", description="Run a ready-made job."
    )
    parser.add_argument(
        "job", nargs="?", choices=registry, metavar="job", help="omit it for a list"
    )
    parser.add_argument(
        "data_dir", nargs="?", default=".", help="the folder of the input tables"
    )
    args = parser.parse_args(argv)

    if args.job is None:
        for name, job in registry.items():
            print(f"{name:28}{inspect.getdoc(job).splitlines()[0]}")
        return
    with build_session(args.job) as spark:
        registry[args.job](spark, args.data_dir).show()


if __name__ == "__main__":
    main()
