"""Table scans bound to declared schemas, and table sinks.

Scans match columns by name and use ``DataFrame.to``: columns are reordered
and cast to the declared types where the cast is a safe widening; a missing
column (checked first) or an unsafe type fails the read; extra columns are
dropped. Only the
declared columns reach the Parquet reader, and filters placed after a scan
are pushed into it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clickloom.schemas import ACTION_SCHEMA, FEED_SCHEMA, PRODUCT_SCHEMA, RAW_LOG_SCHEMA, USER_SCHEMA


def read_bound(
    spark: SparkSession, source: str, schema: StructType, fmt: str | None = "parquet"
) -> DataFrame:
    """Read ``source`` (a path, or a table name when ``fmt`` is None) bound to ``schema``.

    Raises ``ValueError`` when a declared column is missing (``DataFrame.to``
    alone would fill it with nulls) and ``AnalysisException`` when a type
    cannot be widened safely.
    """
    df = spark.table(source) if fmt is None else spark.read.format(fmt).load(source)
    present = {c.lower() for c in df.columns}
    missing = [f for f in schema.fieldNames() if f.lower() not in present]
    if missing:
        raise ValueError(f"{source}: missing declared columns {missing}")
    return df.to(schema)


def scan_actions(spark: SparkSession, source: str, fmt: str | None = "parquet") -> DataFrame:
    """The action table with its thirteen declared columns."""
    return read_bound(spark, source, ACTION_SCHEMA, fmt)


def scan_users(spark: SparkSession, source: str, fmt: str | None = "parquet") -> DataFrame:
    """The user dimension with its seven declared columns."""
    return read_bound(spark, source, USER_SCHEMA, fmt)


def scan_products(spark: SparkSession, source: str, fmt: str | None = "parquet") -> DataFrame:
    """The product dimension with its three declared columns."""
    return read_bound(spark, source, PRODUCT_SCHEMA, fmt)


def scan_raw_logs(spark: SparkSession, source: str, fmt: str | None = "parquet") -> DataFrame:
    """A raw log table: ``line`` and landing day ``dt``."""
    return read_bound(spark, source, RAW_LOG_SCHEMA, fmt)


def scan_feed(spark: SparkSession, source: str, fmt: str | None = "parquet") -> DataFrame:
    """Collector records: partition, offset, broker time and raw value."""
    return read_bound(spark, source, FEED_SCHEMA, fmt)


def replace_table(df: DataFrame, table: str) -> None:
    """Replace a managed table's whole contents with ``df`` (schema included)."""
    df.write.mode("overwrite").format("parquet").saveAsTable(table)


def _table_exists(spark: SparkSession, table: str) -> bool:
    return spark.catalog.tableExists(table)


def write_log_partition(
    lines: DataFrame, table: str, dt: str | None = None, mode: str = "append"
) -> None:
    """Write raw lines into a table partitioned by ``dt``.

    ``dt`` stamps every line with that day; without it the rows' own ``dt``
    is used. ``overwrite`` replaces the whole table, every day included;
    ``append`` adds the rows (creating the table on first use). To redo one
    day without touching the others use ``replace_log_day``.
    """
    rows = lines if dt is None else lines.withColumn("dt", F.lit(dt))
    rows = rows.select("line", "dt")
    spark = lines.sparkSession
    if mode == "overwrite" or not _table_exists(spark, table):
        rows.write.mode("overwrite").format("parquet").partitionBy("dt").saveAsTable(table)
    elif mode == "append":
        rows.write.insertInto(table)
    else:
        raise ValueError(f"mode must be 'append' or 'overwrite', not {mode!r}")


def replace_log_day(lines: DataFrame, table: str, dt: str) -> None:
    """Replace the ``dt`` partition of a raw log table with ``lines``.

    A static-partition ``INSERT OVERWRITE`` replaces that one partition and
    nothing else; running it twice gives the same table.
    """
    spark = lines.sparkSession
    if not _table_exists(spark, table):
        write_log_partition(lines, table, dt=dt, mode="overwrite")
        return
    view = f"_day_lines_{uuid.uuid4().hex}"
    lines.select("line").createOrReplaceTempView(view)
    try:
        spark.sql(
            f"INSERT OVERWRITE TABLE {table} PARTITION (dt = {_sql_text(dt)}) SELECT line FROM {view}"
        )
    finally:
        spark.catalog.dropTempView(view)


def _sql_text(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def load_daily(lines: DataFrame, table: str) -> None:
    """Load days of raw lines: the first day replaces the table, later days append.

    Equivalent to loading the days one by one in ascending order; the later
    days go in one append so the source is scanned twice, not once per day.
    """
    first = lines.agg(F.min("dt")).first()[0]
    day = F.col("dt")
    write_log_partition(lines.filter(day == F.lit(first)), table, mode="overwrite")
    write_log_partition(lines.filter(day > F.lit(first)), table, mode="append")
