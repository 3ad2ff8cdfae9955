"""Run one job from the command line.

    python -m stratus JOB DATA_DIR [--out PATH] [--show N]

Builds the job's DataFrame over the tables in DATA_DIR and either writes it
as Parquet to PATH (a new folder) or shows its first N rows.  ``--list``
prints the job names.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from stratus.plans import daily_runs, forecast, ingest, marts, pipeline, publish, quality, reports, snapshots

MODULES = [marts, reports, quality, ingest, snapshots, forecast, pipeline, publish, daily_runs]


def jobs() -> dict:
    found = {}
    for module in MODULES:
        for name in dir(module):
            fn = getattr(module, name)
            if not (inspect.isfunction(fn) and not name.startswith("_")
                    and fn.__module__ == module.__name__):
                continue
            signature = inspect.signature(fn)
            params = list(signature.parameters.values())
            if ([p.name for p in params[:2]] == ["spark", "data_dir"]
                    and all(p.default is not p.empty for p in params[2:])
                    and signature.return_annotation == "DataFrame" and name != "features_from"):
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m stratus", description=__doc__.split("\n")[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("--out", help="write the result as Parquet to this new folder")
    parser.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    parser.add_argument("--list", action="store_true", help="list the job names")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        print("\n".join(sorted(available)))
        return 0
    if args.job not in available or not args.data_dir:
        parser.error(f"unknown job {args.job!r} or missing DATA_DIR")
    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"stratus-{args.job}").getOrCreate()
    df = available[args.job](spark, args.data_dir)
    if args.out:
        df.write.mode("errorifexists").parquet(args.out)
    else:
        df.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
