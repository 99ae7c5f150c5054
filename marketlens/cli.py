"""Run one analysis job and write its result as Parquet.

Usage (with spark-submit or plain python)::

    python -m marketlens bank.closing_balance --base-dir /raw --output /reports/balance

A job name is ``<area>.<job>``, naming the function ``run_<job>`` of
``marketlens.plans.<area>`` (areas: diner, pizza, bank, mart, retail) or of
``marketlens.streaming.<area>`` (ledger, deliveries, product_revenue).
"""

from __future__ import annotations

import argparse
import importlib
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

PACKAGES = ("marketlens.plans", "marketlens.streaming")


def find_job(name: str) -> Callable[[SparkSession, str], DataFrame]:
    """The ``run_*`` function for ``<area>.<job>``."""
    area, _, job = name.partition(".")
    for package in PACKAGES:
        try:
            module = importlib.import_module(f"{package}.{area}")
        except ModuleNotFoundError:
            continue
        func = getattr(module, f"run_{job}", None)
        if callable(func):
            return func
    raise SystemExit(f"unknown job {name!r}")


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("job", help="<area>.<job>, for example bank.closing_balance")
    parser.add_argument("--base-dir", required=True, help="folder holding <table>.parquet")
    parser.add_argument("--output", required=True, help="folder to write the result to")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"marketlens {args.job}").getOrCreate()
    find_job(args.job)(spark, args.base_dir).write.mode("overwrite").parquet(args.output)


if __name__ == "__main__":
    main()
