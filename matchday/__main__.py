"""Run one job from the command line, for example with spark-submit:

    zip -r matchday.zip matchday
    spark-submit --py-files matchday.zip --conf spark.checkpoint.dir=hdfs:///tmp/ckpt \\
        matchday/__main__.py refresh_warehouse /data/feeds/2023-24 \\
        --warehouse hdfs:///warehouse/matchday --output hdfs:///reports/refresh

Without ``--output`` the first rows of the result are printed.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from matchday import jobs
from matchday.schemas import Season


def available_jobs() -> list[str]:
    return sorted(
        name for name, fn in vars(jobs).items()
        if inspect.isfunction(fn) and fn.__module__ == jobs.__name__ and not name.startswith("_")
        and list(inspect.signature(fn).parameters)[:2] == ["spark", "feeds_dir"]
    )


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="matchday", description="Run one matchday job over a folder of feeds.")
    parser.add_argument("job", choices=available_jobs())
    parser.add_argument("feeds_dir", help="folder holding one Parquet table per feed")
    parser.add_argument("--warehouse", help="folder for written tables (spark.matchday.warehouse.dir)")
    parser.add_argument("--output", help="write the job's result here as Parquet instead of printing it")
    parser.add_argument("--rows", type=int, default=20, help="rows to print without --output")
    parser.add_argument("--load-time", help="load time stamped on written tables, 'YYYY-MM-DD HH:MM:SS' (UTC); "
                                            "jobs that write the warehouse use a fixed default so reruns match")
    args = parser.parse_args(argv)
    job = getattr(jobs, args.job)
    if args.load_time and "season" not in inspect.signature(job).parameters:
        parser.error(f"{args.job} stamps no load time")

    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"matchday-{args.job}").getOrCreate()
    if args.warehouse:
        spark.conf.set("spark.matchday.warehouse.dir", args.warehouse)
    kwargs = {}
    if args.load_time:
        kwargs["season"] = Season(load_time=args.load_time)
    result = job(spark, args.feeds_dir, **kwargs)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
