"""Run one job from the command line.

    python -m postpulse <job> <tables_dir> [--show N] [--out PATH] [--master URL]

Examples:

    python -m postpulse daily_sentiment_split /data/tables --show 40
    python -m postpulse stream_ingest_posts /data/tables --out /shared/reports/current_posts

The master comes from ``spark-submit`` (whose default is ``local[*]``)
unless ``--master`` is given.  ``--out``
writes the result as Parquet (failing if the folder exists); without it the
first ``--show`` rows are printed.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import DataFrame, SparkSession

from postpulse.plans import causes, drills, lexicon, store, streams, summaries, topic, trends, warehouse

MODULES = (topic, trends, causes, streams, drills, store, warehouse, summaries, lexicon)


def jobs() -> dict:
    """Every job of the plans modules taking ``(spark, tables_dir)`` and returning a DataFrame."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters.values())
            returns = fn.__annotations__.get("return")
            if returns in ("DataFrame", DataFrame) and len(params) >= 2 and [p.name for p in params[:2]] == [
                "spark", "tables_dir"
            ] and all(p.default is not inspect.Parameter.empty for p in params[2:]):
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    available = jobs()
    parser = argparse.ArgumentParser(prog="python -m postpulse", description="Run one postpulse job.")
    parser.add_argument("job", choices=sorted(available), metavar="job", help="job name, e.g. daily_sentiment_split")
    parser.add_argument("tables_dir", help="folder holding the landed <name>.parquet tables")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing (default 20)")
    parser.add_argument("--out", help="write the result as Parquet to this new folder")
    parser.add_argument("--master", default=None, help="master URL (default: as spark-submit decides)")
    args = parser.parse_args(argv)

    active = SparkSession.getActiveSession()
    if active is not None:
        spark = active
    else:
        builder = SparkSession.builder.appName(f"postpulse-{args.job}")
        if args.master:
            builder = builder.master(args.master)
        spark = builder.getOrCreate()
    result = available[args.job](spark, args.tables_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
