"""Run one job by name: ``python -m remessa <job> <tables_dir> [--out folder] [--show n]``.

The job's result is written as Parquet to ``--out`` (replacing it), or its
first rows are printed. Jobs that publish tables do so below the session's
shared folder (``spark.checkpoint.dir``) either way.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from remessa.plans import deliveries, jobs, models, reports, streams

MODULES = (jobs, reports, deliveries, streams, models)


def find_job(name: str):
    for module in MODULES:
        fn = getattr(module, name, None)
        if callable(fn) and getattr(fn, "__module__", "") == module.__name__ and not name.startswith("_"):
            return fn
    return None


def job_names() -> list[str]:
    names = []
    for module in MODULES:
        for name, fn in vars(module).items():
            if callable(fn) and getattr(fn, "__module__", "") == module.__name__ and not name.startswith("_"):
                code = getattr(fn, "__code__", None)
                if code is not None and code.co_varnames[:2] == ("spark", "tables_dir"):
                    names.append(name)
    return sorted(names)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m remessa", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="job name, or 'list' to print the job names")
    parser.add_argument("tables_dir", nargs="?", help="folder holding <table>.parquet inputs")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    args = parser.parse_args(argv)
    if args.job == "list":
        print("\n".join(job_names()))
        return 0
    fn = find_job(args.job)
    if fn is None or not args.tables_dir:
        parser.error(f"unknown job {args.job!r} or missing tables_dir; try 'list'")
    spark = SparkSession.builder.appName(f"remessa-{args.job}").getOrCreate()
    result = fn(spark, args.tables_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
