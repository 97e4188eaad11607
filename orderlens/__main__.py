"""Run one job from the command line.

    python -m orderlens <job> <raw_folder> [--out <folder>] [--show N]

Jobs are the functions of :mod:`orderlens.jobs`; ``--list`` prints their names.
With ``--out`` the result is written as Parquet (the folder must not exist),
otherwise its first rows are printed.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from orderlens import jobs


def job_names() -> list[str]:
    return sorted(
        name
        for name, fn in vars(jobs).items()
        if callable(fn) and not name.startswith("_") and list(inspect.signature(fn).parameters) == ["spark", "raw_dir"]
    )


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="orderlens", description="Run an orderlens job on a folder of raw order tables.")
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("raw_folder", nargs="?", help="folder holding raw_<table>.parquet")
    parser.add_argument("--out", help="write the result as Parquet to this new folder")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    parser.add_argument("--list", action="store_true", help="list the job names")
    args = parser.parse_args(argv)
    names = job_names()
    if args.list:
        print("\n".join(names))
        return 0
    if args.job not in names or not args.raw_folder:
        parser.error(f"give a job ({', '.join(names)}) and a raw folder")

    from pyspark.sql import SparkSession

    from orderlens.session import apply_recommended_conf

    spark = SparkSession.builder.appName(f"orderlens-{args.job}").getOrCreate()
    apply_recommended_conf(spark)
    result = getattr(jobs, args.job)(spark, args.raw_folder)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
