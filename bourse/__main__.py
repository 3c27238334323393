"""Run one job from the command line.

    python -m bourse JOB BASE_DIR [--out PATH] [--format parquet|csv] [--show N]
    spark-submit bourse/__main__.py JOB BASE_DIR --out PATH

JOB is the name of a job function in ``bourse.plans`` (for example
``industry_ranking_run``); BASE_DIR holds the feed tables. The result is written
to ``--out`` (overwriting it) or, without ``--out``, its first rows are shown.
"""

from __future__ import annotations

import argparse
import importlib
import pkgutil
import sys
from collections.abc import Callable

import bourse.plans


def find_job(name: str) -> Callable:
    """The job function called ``name`` in the ``bourse.plans`` modules."""
    for mod in pkgutil.iter_modules(bourse.plans.__path__):
        module = importlib.import_module(f"bourse.plans.{mod.name}")
        fn = getattr(module, name, None)
        if callable(fn) and not name.startswith("_") and getattr(fn, "__module__", "") == module.__name__:
            return fn
    raise SystemExit(f"unknown job: {name}")


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="bourse", description="Run one bourse job.")
    parser.add_argument("job")
    parser.add_argument("base_dir")
    parser.add_argument("--out")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    parser.add_argument("--show", type=int, default=20)
    args = parser.parse_args(argv)

    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"bourse-{args.job}").getOrCreate()
    df = find_job(args.job)(spark, args.base_dir)
    if args.out:
        writer = df.write.mode("overwrite")
        if args.format == "csv":
            writer = writer.option("header", True)
        writer.format(args.format).save(args.out)
    else:
        df.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
