"""Run one job from the command line and write its result as Parquet.

    python -m joinery <job> <tables folder> <output folder> [--master local[8]]

``<job>`` is a job name from ``joinery.plans`` (for example monthly_sales,
place_orders or data_quality_report); ``python -m joinery --list`` lists them.
"""

from __future__ import annotations

import argparse
import inspect

from joinery.plans import branches, deliveries, dumps, ingest, metrics, operations, planning, quality, reports, sales, streams, views

MODULES = [sales, metrics, views, reports, quality, operations, planning, deliveries, ingest, dumps, branches, streams]


def jobs() -> dict:
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "root"]:
                found[name] = fn
    return found


def main() -> None:
    parser = argparse.ArgumentParser(prog="joinery", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("root", nargs="?")
    parser.add_argument("out", nargs="?")
    parser.add_argument("--master", default=None)
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args()
    available = jobs()
    if args.list or not args.job:
        print("\n".join(sorted(available)))
        return
    from pyspark.sql import SparkSession

    from joinery.session import JOB_SETTINGS, build_session, ensure_checkpoint_dir
    if args.master:
        spark = build_session(master=args.master)
    else:
        builder = SparkSession.builder.appName(f"joinery {args.job}")
        for key, value in JOB_SETTINGS.items():
            builder = builder.config(key, value)
        spark = builder.getOrCreate()
        ensure_checkpoint_dir(spark)
    available[args.job](spark, args.root).write.parquet(args.out)


if __name__ == "__main__":
    main()
