"""Bound scans: columns matched by name, safe widening, failures otherwise."""

import pytest
from pyspark.errors import AnalysisException

from clickloom.schemas import USER_SCHEMA
from clickloom.session import work_dir
from clickloom.sources import tables


def _write(spark, rows, schema):
    path = work_dir(spark, "scan_input")
    spark.createDataFrame(rows, schema).write.parquet(path)
    return path


def test_reorders_widens_and_drops_extra(spark):
    path = _write(
        spark,
        [("male", 7, "u", "n", 30, "clerk", "X", 1)],
        "sex string, user_id int, username string, name string, age int, professional string, city string, extra int",
    )
    df = tables.scan_users(spark, path)
    assert df.schema == USER_SCHEMA
    assert [tuple(r) for r in df.collect()] == [(7, "u", "n", 30, "clerk", "X", "male")]


def test_missing_column_fails(spark):
    path = _write(spark, [(7, "u")], "user_id long, username string")
    with pytest.raises(ValueError, match="missing declared columns"):
        tables.scan_users(spark, path).collect()


def test_unsafe_type_fails(spark):
    path = _write(
        spark,
        [("7", "u", "n", 30, "clerk", "X", "male")],
        "user_id string, username string, name string, age int, professional string, city string, sex string",
    )
    with pytest.raises(AnalysisException):
        tables.scan_users(spark, path).collect()
