"""Run a ready-made job and store its result.

    python -m marquee JOB DATA_DIR OUTPUT
    spark-submit --py-files marquee.zip marquee/__main__.py JOB DATA_DIR OUTPUT

JOB is ``<module>.<function>`` of :mod:`marquee.plans` (for example
``revenue.movie_revenue_summary``) or just the function name when it is unique. The result
is written as Parquet to OUTPUT, which must not exist yet.
"""

from __future__ import annotations

import argparse
import importlib
import inspect

from pyspark.sql import SparkSession

PLAN_MODULES = ["revenue", "catalog", "sales", "checkins", "changes", "masterdata", "streams"]


def jobs() -> dict[str, object]:
    """Every ready-made job, by ``module.function`` and by bare name when unambiguous."""
    found: dict[str, object] = {}
    bare: dict[str, list] = {}
    for name in PLAN_MODULES:
        mod = importlib.import_module(f"marquee.plans.{name}")
        for fname, fn in inspect.getmembers(mod, inspect.isfunction):
            if fn.__module__ == mod.__name__ and not fname.startswith("_") \
                    and list(inspect.signature(fn).parameters)[:2] == ["spark", "data_dir"]:
                found[f"{name}.{fname}"] = fn
                bare.setdefault(fname, []).append(fn)
    found.update({k: v[0] for k, v in bare.items() if len(v) == 1})
    return found


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="marquee", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="ready-made job, e.g. revenue.movie_revenue_summary")
    parser.add_argument("data_dir", help="folder holding one <table>.parquet per table")
    parser.add_argument("output", help="where to write the result as Parquet")
    args = parser.parse_args(argv)
    table = jobs()
    if args.job not in table:
        parser.error(f"unknown job {args.job!r}; known: {', '.join(sorted(k for k in table if '.' in k))}")
    spark = SparkSession.builder.appName(f"marquee {args.job}").getOrCreate()
    table[args.job](spark, args.data_dir).write.mode("errorifexists").parquet(args.output)


if __name__ == "__main__":
    main()
