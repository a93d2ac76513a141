"""Numbers in log fields come back exactly as written."""

import json

import pytest

from clickloom.functions import json as J
from clickloom.operators import logs as L
from pyspark.sql import functions as F

SPELLINGS = ["2.0", "1.50", "1e2", "-0", "0", "7", "-1.5E-3", "123456789012345678901234567890123456789012"]


def one(spark, text, column):
    return spark.createDataFrame([(text,)], "t string").select(J.parse(F.col("t")).alias("v")).select(column).first()[0]


@pytest.mark.parametrize("number", SPELLINGS)
def test_start_and_event_fields(spark, number):
    line = f'{{"en":"start", "mid": {number} ,"uid":"1.50, 2.0","t":{{"a":[{number},"x"]}}}}'
    start = L.start_log_table(spark.createDataFrame([(line,)], "line string")).first()
    assert (start.mid, start.uid) == (number, "1.50, 2.0")
    assert start.t == f'{{"a":[{number},"x"]}}'
    event = f'1749000000000|{{"cm":{{"mid":{number}}},"et":[{{"ett":{number},"en":"comment","kv":{{"content":{number},"userid":5,"other_id":2.0}}}}]}}'
    lines = spark.createDataFrame([(event,)], "line string")
    flat = L.flatten_event_logs(lines)
    assert number in flat.first().event_json and json.loads(flat.first().event_json)["kv"]["userid"] == 5
    for table in (L.event_table(flat, "comment"), L.typed_events(lines, "comment")):
        row = table.first()
        assert (row.mid, row.ett, row.content, row.userid, row.other_id) == (number, number, number, 5, None)


@pytest.mark.parametrize("text", ['{"a":1.2.3}', '{"a":01.5}', '{1.5:2}', '{"a":1.5 2}', '{"a":1.}', '{"a":-}', '{"a":1.5,}', '{"a":"x"1.5}', '{"a":1.5}}'])
def test_malformed_numbers_stay_malformed(spark, text):
    assert one(spark, text, J.to_json_text(F.col("v"))) is None


def test_long_texts_with_numbers(spark):
    long_text = 'a\\"1.5, ' * 200_000
    assert one(spark, f'{{"s":"{long_text}","n":[1.50]}}', J.member_text(F.col("v"), "n")) == "[1.50]"
