"""Reads of the corpus tables kept as ``<folder>/<table>.parquet``, and packing of rows.

``packed`` keeps all columns of a table in one struct, so that an operator can
add columns of its own whatever names the table already uses.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ROW = "_row"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def packed(df: DataFrame, **more: Column) -> DataFrame:
    """One struct with all columns of ``df``, and the columns in ``more``."""
    return df.select(F.struct(*[F.col(f"`{c}`") for c in df.columns]).alias(ROW), *[c.alias(k) for k, c in more.items()])


def unpacked(df: DataFrame, columns: list[str], *more: str) -> DataFrame:
    """The columns packed before, and those named in ``more``, which replace equally named ones."""
    own = {c.lower() for c in more}
    return df.select(*[F.col(ROW)[c].alias(c) for c in columns if c.lower() not in own], *more)
