"""Command-line runner: ``python -m fraudlab JOB DATA_DIR OUT [--format parquet|csv] [--mode overwrite]``.

Runs one named job over the tables in DATA_DIR and writes its result to OUT.
``python -m fraudlab --list`` prints the job names.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from fraudlab.plans import building_blocks, generation, labelling, landing, profiles, quality, streams


def available_jobs() -> dict:
    jobs = {}
    for module in (labelling, profiles, quality, landing, generation, streams, building_blocks):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ == module.__name__ and not name.startswith("_"):
                if list(inspect.signature(fn).parameters)[:2] == ["spark", "data_dir"]:
                    jobs[name] = fn
    return jobs


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="fraudlab", description="Run a fraudlab job and write its result.")
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("out", nargs="?")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    parser.add_argument("--mode", default="errorifexists", choices=["overwrite", "append", "errorifexists", "ignore"])
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    jobs = available_jobs()
    if args.list or not args.job:
        print("\n".join(sorted(jobs)))
        return 0
    if args.job not in jobs or not args.data_dir or not args.out:
        parser.error("need a known JOB, DATA_DIR and OUT")
    spark = SparkSession.builder.appName(f"fraudlab-{args.job}").getOrCreate()
    df = jobs[args.job](spark, args.data_dir)
    writer = df.write.mode(args.mode)
    if args.format == "csv":
        writer.option("header", True).csv(args.out)
    else:
        writer.parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
