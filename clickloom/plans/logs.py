"""Raw-log jobs: validation, cleaning, routing, base and flattened event
tables, typed tables, SQL functions and packing back to lines.

Table-writing jobs write Parquet partitioned by ``dt`` under a fresh folder
of the session's checkpoint area and return the written table read back.
"""

from __future__ import annotations

import logging
import uuid
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.types import StructType

from clickloom.functions.sql import register_sql_functions
from clickloom.operators import logs as L
from clickloom.plans import inputs
from clickloom.schemas import COMMON_FIELDS, EVENT_NAMES, EVENT_PAYLOADS
from clickloom.session import work_dir
from clickloom.streaming.ingest import route_feed


LOG = logging.getLogger(__name__)


def write_day_table(df: DataFrame, path: str) -> None:
    """Write ``df`` as a new Parquet table partitioned by ``dt`` at ``path``.

    Fails if ``path`` exists; nothing already there is replaced.
    """
    df.write.partitionBy("dt").parquet(path)


def by_day(lines: DataFrame) -> DataFrame:
    """Raw lines gathered by day before they are parsed and written.

    Each day is then written by few tasks, large days by several, whatever the
    number of input splits.
    """
    return lines.hint("rebalance", "dt")


def _written(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    path = work_dir(spark, name)
    write_day_table(df, path)
    return read_day_table(spark, path, df.schema)


def read_day_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a table written by ``write_day_table`` with its declared schema."""
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def start_line_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw start lines whose text, trimmed, is braced."""
    return L.valid_start_logs(inputs.start_lines(spark, data_dir)).select("dt", "line")


def event_line_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw event lines shaped as a 13-digit time, a pipe and a braced body."""
    return L.valid_event_logs(inputs.event_lines(spark, data_dir)).select("dt", "line")


def _all_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.start_lines(spark, data_dir).unionByName(inputs.event_lines(spark, data_dir))


def log_line_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Start and event lines kept by the collector's cleaning rule."""
    return L.clean_logs(_all_lines(spark, data_dir)).select("dt", "line")


def log_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines dropped by cleaning, each with its reason, written by day so that they can be recovered.

    Their number for each day, kind and reason is written beside them and logged with its path.
    """
    kinds = [("start", inputs.start_lines(spark, data_dir)), ("event", inputs.event_lines(spark, data_dir))]
    lines = reduce(DataFrame.unionByName, [df.withColumn("kind", F.lit(kind)) for kind, df in kinds])
    dropped = _written(spark, by_day(L.dropped_logs(lines).select("dt", "kind", "reason", "line")), "log_quarantine")
    counts = work_dir(spark, "log_quarantine_counts")
    dropped.groupBy("dt", "kind", "reason").agg(F.count(F.lit(1)).alias("lines")).write.parquet(counts)
    LOG.info("dropped lines per day, kind and reason: %s", counts)
    return dropped


def log_line_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct feed record with its destination topic."""
    return route_feed(inputs.feed(spark, data_dir))


def event_log_base(lines: DataFrame) -> DataFrame:
    """The event-log base table of ``lines`` (see ``parse_event_logs``)."""
    return L.parse_event_logs(lines)


def event_log_base_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Device fields, event array and server time of every event line, written by day."""
    return _written(spark, L.parse_event_logs(by_day(inputs.event_lines(spark, data_dir))), "event_log_base")


def event_log_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per event of every event line, written by day."""
    flat = L.flatten_event_logs(by_day(inputs.event_lines(spark, data_dir)))
    return _written(spark, flat, "event_log_flat")


def event_table_job(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One typed event table, written partitioned by ``dt`` and read back."""
    return _written(spark, L.typed_events(by_day(inputs.event_lines(spark, data_dir)), name), f"event_table_{name}")


def event_table_display(spark: SparkSession, data_dir: str) -> DataFrame:
    return event_table_job(spark, data_dir, "display")


def event_table_newsdetail(spark: SparkSession, data_dir: str) -> DataFrame:
    return event_table_job(spark, data_dir, "newsdetail")


def event_table_loading(spark: SparkSession, data_dir: str) -> DataFrame:
    return event_table_job(spark, data_dir, "loading")


def event_table_ad(spark: SparkSession, data_dir: str) -> DataFrame:
    return event_table_job(spark, data_dir, "ad")


def event_table_notification(spark: SparkSession, data_dir: str) -> DataFrame:
    return event_table_job(spark, data_dir, "notification")


def event_table_active_foreground(spark: SparkSession, data_dir: str) -> DataFrame:
    return event_table_job(spark, data_dir, "active_foreground")


def event_table_active_background(spark: SparkSession, data_dir: str) -> DataFrame:
    return event_table_job(spark, data_dir, "active_background")


def event_table_error(spark: SparkSession, data_dir: str) -> DataFrame:
    return event_table_job(spark, data_dir, "error")


def event_table_comment(spark: SparkSession, data_dir: str) -> DataFrame:
    return event_table_job(spark, data_dir, "comment")


def event_table_favorites(spark: SparkSession, data_dir: str) -> DataFrame:
    return event_table_job(spark, data_dir, "favorites")


def event_table_praise(spark: SparkSession, data_dir: str) -> DataFrame:
    return event_table_job(spark, data_dir, "praise")


_FLAT_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in ["dt", *COMMON_FIELDS, "server_time", "event_name", "event_json"]]
)


def _typed_schema(name: str) -> StructType:
    fields = ["dt", *COMMON_FIELDS, "server_time", "ett"]
    payload = [
        T.StructField(f, T.IntegerType() if kind == "int" else T.StringType())
        for f, kind in EVENT_PAYLOADS[name]
    ]
    return T.StructType([T.StructField(c, T.StringType()) for c in fields] + payload)


def fill_event_tables(
    spark: SparkSession, lines: DataFrame, root: str, parallel: int = 4
) -> list[str]:
    """Flatten event lines once and fill all eleven typed tables under ``root``.

    The flattened events are written once, partitioned by ``dt`` and event
    name, which also cuts the lineage; each typed table then reads only its
    own name's partition. ``root`` must be a new folder. Up to ``parallel``
    table writes run at once. Returns the table folders.
    """
    staged = f"{root}/_flat_events"
    known = L.flatten_event_logs(by_day(lines)).filter(F.col("event_name").isin(EVENT_NAMES))
    known.write.partitionBy("dt", "event_name").parquet(staged)
    flat = spark.read.schema(_FLAT_SCHEMA).parquet(staged)
    folders = {name: f"{root}/event_{name}" for name in EVENT_NAMES}

    def write(name: str) -> None:
        table = L.event_table(flat.filter(F.col("event_name") == F.lit(name)), name)
        write_day_table(table, folders[name])

    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        list(pool.map(write, EVENT_NAMES))
    return list(folders.values())


def event_tables_daily(spark: SparkSession, data_dir: str, day: str | None = None) -> DataFrame:
    """Fill all eleven typed event tables for one day (default: the earliest day).

    Returns one row per table: ``event_name``, ``dt`` and ``rows`` written, 0 for a table without rows.
    """
    lines = inputs.event_lines(spark, data_dir)
    if day is None:
        day = lines.agg(F.min("dt")).first()[0]
    root = work_dir(spark, "event_tables_daily")
    fill_event_tables(spark, lines.filter(F.col("dt") == F.lit(day)), root)
    written = lambda name: spark.read.schema(_typed_schema(name)).parquet(f"{root}/event_{name}")
    counts = [
        written(name).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("event_name"), F.lit(day).alias("dt"), "rows")
        for name in EVENT_NAMES
    ]
    return reduce(DataFrame.unionByName, counts)


def event_name_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per day and name; each of the eleven known names has a row on every day, 0 where it is missing."""
    lines = inputs.event_lines(spark, data_dir)
    events = L.flatten_event_logs(lines).select("dt", "event_name", F.lit(1).alias("n"))
    expected = lines.select("dt").distinct().select("dt", F.explode(F.array(*map(F.lit, EVENT_NAMES))).alias("event_name"), F.lit(0).alias("n"))
    return events.unionByName(expected).groupBy("dt", "event_name").agg(F.sum("n").alias("events"))


def start_log_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed start-log rows, written by day."""
    table = L.start_log_table(by_day(inputs.start_lines(spark, data_dir)))
    return _written(spark, table, "start_log_table")


def start_lines_pack(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed start rows packed back into raw start lines."""
    table = L.start_log_table(inputs.start_lines(spark, data_dir))
    return L.pack_start_lines(table).select("dt", "line")


def event_lines_pack(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flattened events nested back into raw event lines."""
    return L.pack_event_lines(L.flatten_event_logs(inputs.event_lines(spark, data_dir)))


BASE_FIELDS_KEYS = "mid,uid,t,zz"


def base_fields_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """``base_fields(line, 'mid,uid,t,zz')`` over every raw event line, in SQL."""
    register_sql_functions(spark)
    view = _view_name("event_log_lines")
    inputs.event_lines(spark, data_dir).createOrReplaceTempView(view)
    return spark.sql(f"SELECT dt, base_fields(line, '{BASE_FIELDS_KEYS}') AS fields FROM {view}")


def flat_events_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """``flat_events(et)`` applied laterally to the base event table, in SQL."""
    register_sql_functions(spark)
    view = _view_name("event_log_base")
    L.parse_event_logs(inputs.event_lines(spark, data_dir)).createOrReplaceTempView(view)
    return spark.sql(
        "SELECT b.dt, b.server_time, f.event_name, f.event_json "
        f"FROM {view} b, LATERAL flat_events(b.et) f"
    )


def _view_name(base: str) -> str:
    """A temporary view name of this job's own, so callers' views are left alone."""
    return f"{base}_{uuid.uuid4().hex[:12]}"
