"""Run one job over a folder of raw tables and write its result as Parquet.

    python -m strata <job> <folder> <output> [--partition-by col ...]

``<job>`` is a function of :mod:`strata.jobs`; ``python -m strata --list``
prints them.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from strata import jobs


def available() -> list[str]:
    return sorted(n for n, f in vars(jobs).items()
                  if inspect.isfunction(f) and not n.startswith("_") and f.__module__ == jobs.__name__)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m strata")
    parser.add_argument("job", nargs="?")
    parser.add_argument("folder", nargs="?")
    parser.add_argument("output", nargs="?")
    parser.add_argument("--partition-by", nargs="*", default=[])
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        print("\n".join(available()))
        return
    if args.job not in available() or not args.folder or not args.output:
        parser.error("give a job from --list, an input folder and an output path")
    spark = SparkSession.builder.appName(f"strata-{args.job}").getOrCreate()
    result = getattr(jobs, args.job)(spark, args.folder)
    writer = result.write.mode("overwrite")
    if args.partition_by:
        writer = writer.partitionBy(*args.partition_by)
    writer.parquet(args.output)


if __name__ == "__main__":
    main()
