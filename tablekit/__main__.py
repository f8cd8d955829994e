"""Run a job from the command line and write its result.

    python -m tablekit list
    python -m tablekit run basket_size_by_country_2010 --tables /data/shop --output /out/basket
    spark-submit --py-files tablekit.zip tablekit/__main__.py run ...

``run`` builds (or joins) the Spark session, runs the job on the folder of
tables and writes the result as Parquet (or CSV with a header row) to a
folder that must not exist yet.
"""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tablekit.plans import customers, heroes, ingest, products, retail
from tablekit.sources.files import write_csv, write_table
from tablekit.streaming import invoices

Job = Callable[[SparkSession, str], DataFrame]


def jobs() -> dict[str, Job]:
    """Every job that needs no more than a session and a folder of tables."""
    found: dict[str, Job] = {}
    for module in (heroes, retail, customers, products, ingest, invoices):
        for name, function in inspect.getmembers(module, inspect.isfunction):
            first, *rest = [*inspect.signature(function).parameters.values(), None]
            folder, *options = rest[:-1] or [None]
            if (function.__module__ == module.__name__ and not name.startswith("_")
                    and first and first.name == "spark" and folder and folder.name == "root"
                    and all(o.default is not o.empty for o in options)):
                found[name] = function
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tablekit", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job and write its result")
    run.add_argument("job")
    run.add_argument("--tables", required=True, help="folder holding <table>.parquet")
    run.add_argument("--output", required=True, help="new folder for the result")
    run.add_argument("--format", choices=["parquet", "csv"], default="parquet")
    args = parser.parse_args(argv)

    available = jobs()
    if args.command == "list":
        for name, job in sorted(available.items()):
            doc = (job.__doc__ or "").strip().splitlines()
            print(f"{name}: {doc[0] if doc else ''}")
        return 0
    if args.job not in available:
        parser.error(f"unknown job {args.job!r}; see 'list'")
    spark = SparkSession.builder.appName(f"tablekit {args.job}").getOrCreate()
    result = available[args.job](spark, args.tables)
    if args.format == "csv":
        write_csv(result, args.output)
    else:
        write_table(result, args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
