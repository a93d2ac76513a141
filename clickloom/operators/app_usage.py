"""How the app is used: visits of each device, and the health of its versions.

A device is a ``mid``, compared as exact text; rows without one belong to no device.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PAUSE_MS = 30 * 60 * 1000
_MILLIS_RE = r"^[0-9]{13}\z"
_LOAD_RE = r"^[0-9]{1,9}\z"


def app_visits(launches: DataFrame, events: DataFrame, pause_ms: int = PAUSE_MS) -> DataFrame:
    """Visits of each device: ``mid``, ``start_ms``, ``end_ms``, ``launches`` and ``events``.

    ``launches`` has ``mid`` and ``t``, ``events`` has ``mid`` and ``ett``, times as text of 13
    digits; other rows are left out. A pause of more than ``pause_ms`` starts a new visit.

    Rows of one device in the same slot of ``pause_ms`` are never that far apart, so they are
    reduced to one row before the shuffle. Only slots are put in order, and a device that sends
    a large share of all lines has no more of them than its days have.
    """
    rows = launches.select("mid", F.col("t").alias("ms"), F.lit(1).alias("launch")).unionByName(events.select("mid", F.col("ett").alias("ms"), F.lit(0).alias("launch")))
    timed = rows.filter((F.col("mid") != "") & F.col("ms").rlike(_MILLIS_RE)).withColumn("ms", F.col("ms").cast("bigint"))
    slots = timed.groupBy("mid", F.floor(F.col("ms") / pause_ms).alias("slot")).agg(
        F.min("ms").alias("first"), F.max("ms").alias("last"), F.sum("launch").alias("launches"), F.count_if(F.col("launch") == 0).alias("events")
    )
    order = Window.partitionBy("mid").orderBy("slot")
    begins = F.coalesce(F.col("first") - F.lag("last").over(order) > pause_ms, F.lit(True))
    numbered = slots.withColumn("begins", begins.cast("int")).withColumn("visit", F.sum("begins").over(order))
    return numbered.groupBy("mid", "visit").agg(
        F.min("first").alias("start_ms"), F.max("last").alias("end_ms"), F.sum("launches").alias("launches"), F.sum("events").alias("events")
    ).drop("visit")


def _median_loads(launches: DataFrame) -> DataFrame:
    """``vn`` and the exact median of its ``load``, from the number of launches with each value."""
    counts = launches.filter("load is not null").groupBy("vn", "load").agg(F.count(F.lit(1)).alias("n"))
    by_vn = Window.partitionBy("vn")
    upto = F.sum("n").over(by_vn.orderBy("load"))
    placed = counts.select("vn", "load", "n", upto.alias("upto"), F.sum("n").over(by_vn).alias("all"))
    # The one or two middle places, counted from 1, and the values that hold them.
    low, high = F.floor((F.col("all") + 1) / 2), F.floor(F.col("all") / 2) + 1
    holds = lambda place: (F.col("upto") >= place) & (F.col("upto") - F.col("n") < place)
    middle = placed.groupBy("vn").agg(F.max(F.when(holds(low), F.col("load"))).alias("a"), F.max(F.when(holds(high), F.col("load"))).alias("b"))
    return middle.select("vn", ((F.col("a") + F.col("b")) / 2).alias("median_load"))


def version_health(launches: DataFrame, lines: DataFrame) -> DataFrame:
    """Devices, launches, failures, loading time and crashes of each app version ``vn``.

    ``launches`` is the start-log table; ``lines`` has ``vn``, ``mid`` and the number of crashes
    (``found``) of every event line. Median loading times are those of successful launches.
    Rates without a base and medians of nothing are null.

    Rows are reduced by version and device first, so devices are counted without distinct sets.
    """
    action, load = F.col("action"), F.col("loading_time")
    started = launches.filter("vn <> ''").select(
        "vn", "mid", F.lit(1).alias("launch"), F.coalesce(action == "2", F.lit(False)).cast("int").alias("failure"), F.lit(0).alias("found"),
        F.when((action == "1") & load.rlike(_LOAD_RE), load.cast("bigint")).alias("load"),
    )
    seen = lines.filter("vn <> ''").select("vn", "mid", F.lit(0).alias("launch"), F.lit(0).alias("failure"), "found")
    devices = started.drop("load").unionByName(seen).groupBy("vn", "mid").agg(
        F.sum("launch").alias("launches"), F.sum("failure").alias("failures"), F.sum("found").alias("crashes")
    )
    known = F.coalesce(F.col("mid") != "", F.lit(False))
    totals = devices.groupBy("vn").agg(
        F.count_if(known).alias("devices"), F.sum("launches").alias("launches"), F.sum("failures").alias("failures"),
        F.sum("crashes").alias("crashes"), F.count_if(known & (F.col("crashes") > 0)).alias("crash_devices"),
    )
    rate = lambda part, whole: F.try_divide(F.col(part), F.col(whole))
    return totals.join(_median_loads(started), "vn", "left").select(
        "vn", "devices", "launches", "failures", rate("failures", "launches").alias("failure_rate"), "median_load",
        "crashes", "crash_devices", rate("crash_devices", "devices").alias("crash_rate"),
    )
