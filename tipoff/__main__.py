"""Run one job from the command line and write its result as Parquet.

    python -m tipoff JOB ROOT [--out PATH] [--show N] [--master local[8]]

JOB is a job name such as `elo_leaderboard`; ROOT is the folder of tables.
Without --out the first rows are printed.
"""

from __future__ import annotations

import argparse
import importlib
import os

MODULES = ["games", "people", "ratings", "form", "landing", "streams", "model", "backtest", "leakage"]


def find_job(name: str):
    for module in MODULES:
        mod = importlib.import_module(f"tipoff.plans.{module}")
        fn = getattr(mod, name, None)
        if callable(fn) and getattr(fn, "__module__", "") == mod.__name__ and not name.startswith("_"):
            return fn
    raise SystemExit(f"unknown job {name!r}")


def main() -> None:
    parser = argparse.ArgumentParser(prog="python -m tipoff", description=__doc__.splitlines()[0])
    parser.add_argument("job")
    parser.add_argument("root")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    parser.add_argument("--master", help="Spark master for a local run, e.g. local[8]")
    args = parser.parse_args()

    from pyspark.sql import SparkSession

    from tipoff.session import SESSION_DEFAULTS, local_session

    if args.master:
        cores = args.master.strip("local[]")
        spark = local_session(cores=int(cores) if cores.isdigit() else (os.cpu_count() or 8))
    else:
        builder = SparkSession.builder.appName(f"tipoff-{args.job}")
        for key, value in SESSION_DEFAULTS.items():
            builder = builder.config(key, value)
        spark = builder.getOrCreate()
    df = find_job(args.job)(spark, args.root)
    if args.out:
        df.write.mode("overwrite").parquet(args.out)
    else:
        df.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
