"""Run one job from the command line.

    python -m rookery <job> <data_dir> [--out PATH] [--format parquet|csv|json] [--master local[*]]

``<job>`` is any function of ``rookery.plans.archive``, ``rookery.plans.feed``
or ``rookery.plans.streams`` that takes ``(spark, data_dir)``.  The result is
written to ``--out`` when given, else its first rows are shown.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from rookery.plans import archive, feed, streams


def find_job(name: str):
    for module in (streams, archive, feed):
        job = getattr(module, name, None)
        if callable(job):
            return job
    raise SystemExit(f"unknown job: {name}")


def main() -> None:
    parser = argparse.ArgumentParser(prog="rookery")
    parser.add_argument("job")
    parser.add_argument("data_dir")
    parser.add_argument("--out")
    parser.add_argument("--format", default="parquet")
    parser.add_argument("--master")
    args = parser.parse_args()
    builder = SparkSession.builder.appName(f"rookery-{args.job}")
    if args.master:
        builder = builder.master(args.master)
    spark = builder.getOrCreate()
    result = find_job(args.job)(spark, args.data_dir)
    if args.out:
        result.write.mode("overwrite").format(args.format).save(args.out)
    else:
        result.show(20, truncate=False)


if __name__ == "__main__":
    main()
