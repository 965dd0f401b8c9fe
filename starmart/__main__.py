"""Run one job from the command line and print (or write) its result.

    python -m starmart <job> <input_folder> [--out <parquet_folder>] [--show N]

``<job>`` is any function of :mod:`starmart.jobs` taking (spark, folder), for
example ``build_warehouse`` or ``busiest_road_per_year``. Under ``spark-submit``
the session comes from the submit settings; the recommended runtime settings of
:mod:`starmart.session` are applied on top.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from starmart import jobs
from starmart.session import apply_recommended_conf


def available_jobs() -> dict:
    return {
        name: fn
        for name, fn in vars(jobs).items()
        if inspect.isfunction(fn) and not name.startswith("_") and fn.__module__ == jobs.__name__
    }


def main(argv: list[str] | None = None) -> None:
    known = available_jobs()
    parser = argparse.ArgumentParser(prog="python -m starmart")
    parser.add_argument("job", choices=sorted(known))
    parser.add_argument("input_folder")
    parser.add_argument("--out", help="write the result as Parquet to this folder")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"starmart-{args.job}").getOrCreate()
    apply_recommended_conf(spark)
    result = known[args.job](spark, args.input_folder)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
