"""Run one job from the command line.

    python -m orderlake <module>.<job> <data_dir> [--show N] [--out PATH]

``<module>`` is one of ``lakehouse``, ``reports``, ``messages``, ``streams``,
``warehouse`` or ``adhoc`` (see ``orderlake.plans``), e.g.
``python -m orderlake reports.gmv_by_category /data/market --show 20``.
The session comes from the environment (spark-submit settings); ``--out``
writes the job's result as Parquet instead of printing it.
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession

MODULES = {"lakehouse", "reports", "messages", "streams", "warehouse", "adhoc"}


def resolve(name: str):
    module, _, job = name.partition(".")
    if module not in MODULES or not job:
        raise SystemExit(f"unknown job {name!r}; use <module>.<job> with module in {sorted(MODULES)}")
    fn = getattr(importlib.import_module(f"orderlake.plans.{module}"), job, None)
    if fn is None or job.startswith("_"):
        raise SystemExit(f"orderlake.plans.{module} has no job {job!r}")
    return fn


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m orderlake", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="<module>.<job>, e.g. reports.gmv_by_category")
    parser.add_argument("data_dir", help="folder holding the input tables as <name>.parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print (default 20)")
    parser.add_argument("--out", help="write the result as Parquet to this path instead of printing")
    args = parser.parse_args(argv)
    job = resolve(args.job)
    spark = SparkSession.builder.appName(f"orderlake {args.job}").getOrCreate()
    result = job(spark, args.data_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
