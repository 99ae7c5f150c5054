"""The command-line runner finds jobs by name and writes their result."""

from __future__ import annotations

import os

import pytest

from marketlens import cli


def test_main_writes_result(spark, root, tmp_path):
    out = str(tmp_path / "spend")
    cli.main(["diner.total_spend", "--base-dir", os.path.join(root, "sf0.001"), "--output", out])
    assert spark.read.parquet(out).columns == ["customer_id", "total_amount"]
