"""Run one job from the command line.

    python -m rivulet JOB DATA_DIR [--out PATH] [--show N]
    spark-submit --py-files rivulet.zip rivulet/__main__.py JOB DATA_DIR [--out PATH]

``JOB`` is ``module.function`` under ``rivulet.plans`` (for example
``player.tumbling_count_if`` or ``streams.ingest_cart_events``); the job
reads the tables in ``DATA_DIR``. The result is written as Parquet to
``--out`` or printed (``--show`` rows). ``--list`` names the jobs.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import sys

from pyspark.sql import SparkSession

MODULES = ["behaviour", "cart", "live", "messages", "numbers", "persons", "player", "streams", "text"]


def jobs() -> dict[str, object]:
    """Every public ``(spark, data_dir)`` function of the plan modules."""
    found = {}
    for name in MODULES:
        module = importlib.import_module(f"rivulet.plans.{name}")
        for fname, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or fname.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "data_dir"]:
                found[f"{name}.{fname}"] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="rivulet", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("--out", help="write the result as Parquet here")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    parser.add_argument("--list", action="store_true", help="list the jobs")
    parser.add_argument("--ui", action="store_true", help="keep Spark's web UI on")
    args = parser.parse_args(argv)
    registry = jobs()
    if args.list or not args.job:
        for name, fn in sorted(registry.items()):
            print(f"{name}: {(fn.__doc__ or '').strip().splitlines()[0] if fn.__doc__ else ''}")
        return 0
    if args.job not in registry or not args.data_dir:
        parser.error(f"unknown job {args.job!r} or missing data folder; see --list")
    builder = SparkSession.builder.appName(f"rivulet {args.job}")
    if not args.ui:
        builder = builder.config("spark.ui.enabled", "false")
    spark = builder.getOrCreate()
    result = registry[args.job](spark, args.data_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
