"""Run one job from the command line.

    python -m lakeworks plans.music.music_warehouse_load /data/landing [--show 20]

The job is named by its module path under ``lakeworks`` and function name;
it runs in the active (or a new) Spark session, so the same command works
under ``spark-submit``.  Jobs that write do so; ``--show`` prints rows of the
returned DataFrame, otherwise its row count is printed.
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession


def resolve(job: str):
    """The function ``lakeworks.<module path>.<name>`` named by ``job``."""
    module_path, _, name = job.rpartition(".")
    if not module_path:
        raise SystemExit(f"name a job as <module>.<function>, e.g. plans.music.fact_songplays, not {job!r}")
    return getattr(importlib.import_module(f"lakeworks.{module_path}"), name)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m lakeworks", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", help="module path and function, e.g. plans.rental.revenue_cube")
    parser.add_argument("tables_dir", help="folder holding the input tables as <name>.parquet")
    parser.add_argument("--show", type=int, default=0, help="print this many result rows")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"lakeworks {args.job}").getOrCreate()
    result = resolve(args.job)(spark, args.tables_dir)
    if args.show:
        result.show(args.show, truncate=False)
    else:
        print(result.count())


if __name__ == "__main__":
    main()
