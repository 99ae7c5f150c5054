"""Load DataFrames into typed catalog tables of a namespace.

Tables are replaced as a whole (``overwrite``), so rerunning a load after a
failure gives the same contents instead of doubled rows. Row counts are read
back from the written tables, which Parquet answers from file footers.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_IDENTIFIER = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")


def _checked(name: str) -> str:
    if not _IDENTIFIER.match(name):
        raise ValueError(f"not a plain identifier: {name!r}")
    return name


def typed(df: DataFrame, ddl: str) -> DataFrame:
    """Select the columns named in ``ddl`` ("name type, ...") cast to their types."""
    cols = []
    for part in ddl.split(","):
        name, dtype = part.split(None, 1)
        cols.append(F.col(_checked(name)).cast(dtype.strip()).alias(name))
    return df.select(*cols)


def ensure_namespace(spark: SparkSession, namespace: str, location: str | None = None) -> None:
    """Create ``namespace`` if it does not exist, optionally at ``location``."""
    stmt = f"CREATE DATABASE IF NOT EXISTS `{_checked(namespace)}`"
    if location:
        stmt += " LOCATION '" + location.replace("'", "\\'") + "'"
    spark.sql(stmt)


def table_location(spark: SparkSession, namespace: str, name: str) -> str:
    """Storage folder of table ``name`` inside the namespace's location."""
    base = spark.catalog.getDatabase(_checked(namespace)).locationUri
    return f"{base.rstrip('/')}/{_checked(name)}"


def replace_table(df: DataFrame, namespace: str, name: str,
                  partition_by: Sequence[str] = ()) -> str:
    """Write ``df`` as Parquet table ``namespace.name``, replacing it; returns its name.

    The table is stored at an explicit path in the namespace's folder, so a
    rerun replaces the data even when the catalog no longer lists the table
    (a new session over the same warehouse) instead of failing on the
    leftover folder.
    """
    table = f"`{_checked(namespace)}`.`{_checked(name)}`"
    writer = (df.write.mode("overwrite").format("parquet")
              .option("path", table_location(df.sparkSession, namespace, name)))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.saveAsTable(table)
    return table


def written_rows(spark: SparkSession, namespace: str, names: Sequence[str]) -> DataFrame:
    """table_name and rows_written of tables in ``namespace``, read back from storage."""
    parts = [spark.table(f"`{namespace}`.`{n}`")
             .agg(F.count(F.lit(1)).alias("rows_written"))
             .select(F.lit(n).alias("table_name"), "rows_written")
             for n in names]
    return reduce(DataFrame.unionAll, parts)


def replace_tables(spark: SparkSession, namespace: str,
                   frames: Mapping[str, tuple[DataFrame, str]],
                   location: str | None = None) -> DataFrame:
    """Write each (frame, ddl) as table ``namespace.name`` with the declared types.

    Rows are written as given: no trimming, deduplication or dropping of NULLs.
    Returns one row per table with the number of rows now stored.
    """
    ensure_namespace(spark, namespace, location)
    for name, (df, ddl) in frames.items():
        replace_table(typed(df, ddl), namespace, name)
    return written_rows(spark, namespace, list(frames))
