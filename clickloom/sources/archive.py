"""Raw-log archives as block-compressed Hadoop sequence files.

Each record has an empty (``NullWritable``) key and the line as its
``Text`` value. The codec is any Hadoop compression codec class; the
default is the standard deflate codec. Sequence files have no DataFrame
writer, so this is the one place the package goes through the RDD API.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DEFAULT_CODEC = "org.apache.hadoop.io.compress.DefaultCodec"
_OUTPUT_FORMAT = "org.apache.hadoop.mapreduce.lib.output.SequenceFileOutputFormat"


def archive_logs(lines: DataFrame, path: str, codec: str = DEFAULT_CODEC, line: str = "line") -> None:
    """Write the non-null lines to ``path`` as block-compressed sequence files."""
    conf = {
        "mapreduce.output.fileoutputformat.compress": "true",
        "mapreduce.output.fileoutputformat.compress.codec": codec,
        "mapreduce.output.fileoutputformat.compress.type": "BLOCK",
    }
    records = lines.filter(F.col(line).isNotNull()).select(line).rdd.map(lambda r: (None, r[0]))
    records.saveAsNewAPIHadoopFile(
        path,
        _OUTPUT_FORMAT,
        keyClass="org.apache.hadoop.io.NullWritable",
        valueClass="org.apache.hadoop.io.Text",
        conf=conf,
    )


def archive_log_days(
    lines: DataFrame, root: str, kind: str, codec: str = DEFAULT_CODEC, parallel: int = 8
) -> list[str]:
    """Archive each day of a ``(line, dt)`` table under ``root/kind=<kind>/dt=<day>``.

    The day list is one small aggregate (bounded by the calendar); each day
    is written by its own job, which reads only that day when the source is
    partitioned by ``dt``. Up to ``parallel`` day jobs run at once, sharing
    the cluster through Spark's job scheduler. Returns the folders written.
    """
    days = [r[0] for r in lines.select("dt").distinct().orderBy("dt").collect()]
    folders = [f"{root}/kind={kind}/dt={day}" for day in days]

    def write(day_folder: tuple[str, str]) -> None:
        day, folder = day_folder
        archive_logs(lines.filter(F.col("dt") == F.lit(day)), folder, codec)

    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        list(pool.map(write, zip(days, folders)))
    return folders


def read_archive(spark: SparkSession, folders: list[str]) -> DataFrame:
    """Read archive folders written by ``archive_log_days``: ``kind``, ``dt``, ``line``.

    Kind and day come from each folder's ``kind=``/``dt=`` names, the lines
    from its records.
    """
    sc = spark.sparkContext
    parts = []
    for folder in folders:
        names = dict(p.split("=", 1) for p in folder.rstrip("/").split("/")[-2:])
        kind, day = names["kind"], names["dt"]
        records = sc.sequenceFile(
            folder, "org.apache.hadoop.io.NullWritable", "org.apache.hadoop.io.Text"
        )
        parts.append(records.map(lambda kv, k=kind, d=day: (k, d, kv[1])))
    schema = "kind string, dt string, line string"
    if not parts:
        return spark.createDataFrame([], schema)
    return spark.createDataFrame(sc.union(parts), schema)
