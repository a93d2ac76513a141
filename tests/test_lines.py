"""Line checks, routing and the SQL field function on hand-written lines.

All lines here are made up for the tests.
"""

import pytest

from clickloom.functions.sql import register_sql_functions
from clickloom.operators import logs as L

TAB, CR = "\t", "\r"

CLEAN_CASES = [
    ('{"en":"start"}', True),
    (TAB + '{"en":"start"}' + CR, True),
    ("{start, not JSON}", True),
    ('{"en":"START"}', False),
    ('{"en":"start"', False),
    ("1704067200000|{}", True),
    ("1704067200000| {}" + CR, True),
    ("1704067200000|{}||", True),
    ("1704067200000 |{}", False),
    ("170406720000|{}", False),
    ("1704067200000|", False),
    ('1704067200000|{"a":"x|y"}', False),
    ('1704067200000|{"a":"restart"}', False),
    ("", False),
    (None, False),
    ("1704067200000|{}\n", True),
    ("١٧٠٤٠٦٧٢٠٠٠٠٠|{}", False),
]


def _lines(spark, values):
    return spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id int, line string")


def test_clean_rule(spark):
    df = _lines(spark, [v for v, _ in CLEAN_CASES])
    kept = {r.id for r in L.clean_logs(df).collect()}
    expected = {i for i, (_, keep) in enumerate(CLEAN_CASES) if keep}
    assert kept == expected


def test_start_and_event_checks_alone(spark):
    df = _lines(spark, ['{"en":"start"}', "1704067200000|{}", " {} ", "{", None])
    assert {r.id for r in L.valid_start_logs(df).collect()} == {0, 2}
    assert {r.id for r in L.valid_event_logs(df).collect()} == {1}


def test_route_keeps_everything(spark):
    df = _lines(spark, ['{"en":"start"}', '1|{"a":"restart"}', "1|{}", "", None, "START"])
    topics = {r.id: r.topic for r in L.route_logs(df).collect()}
    assert topics == {
        0: "topic_start", 1: "topic_start", 2: "topic_event",
        3: "topic_event", 4: "topic_event", 5: "topic_event",
    }


@pytest.mark.parametrize(
    "line, expected",
    [
        ('1|{"cm":{"mid":"7"},"et":[]}', "7\t\t[]\t1\t"),
        ('1|{"cm":{"mid":"7"}}', "7\t\t"),
        ('1|{"et":[]}', ""),
        ("1|{bad}", ""),
        ("no pipe", ""),
        ('1|{"cm":{"mid":null,"zz":5}}||', "\t5\t"),
        ('1|{"cm":"x"}', ""),
        (None, None),
    ],
)
def test_base_fields_sql(spark, line, expected):
    register_sql_functions(spark)
    spark.createDataFrame([(line,)], "line string").createOrReplaceTempView("lines_t")
    got = spark.sql("SELECT base_fields(line, 'mid, zz') AS f FROM lines_t").first().f
    assert got == expected


@pytest.mark.parametrize(
    "et, names",
    [
        ('[{"en":"a"},7,{"x":1},{"en":"b"}]', ["a", "b"]),
        ("[]", []),
        ("", []),
        ("   ", []),
        (None, []),
        ('{"en":"a"}', []),
        ('[{"en":"a"}', []),
        ('[{"en":null},{"en":"c","kv":{}}]', ["c"]),
    ],
)
def test_flat_events_sql_and_explode(spark, et, names):
    register_sql_functions(spark)
    df = spark.createDataFrame([(et,)], "et string")
    df.createOrReplaceTempView("et_t")
    sql_names = [r.event_name for r in spark.sql("SELECT f.event_name FROM et_t, LATERAL flat_events(et) f").collect()]
    df_names = [r.event_name for r in L.explode_events(df).collect()]
    assert sorted(sql_names) == sorted(names)
    assert sorted(df_names) == sorted(names)


def test_parse_event_logs_fields(spark):
    lines = _lines(
        spark,
        [
            '1704067200000|{"ap":"app","cm":{"mid":"7","uid":5,"l":null},"et":[{"en":"a"}]}',
            "1704067200000|{}",
            '170406720000|{"cm":{}}',
            '1|{"cm":{"mid":"8"},"et":[]}|x',
        ],
    )
    rows = {r.id: r for r in L.parse_event_logs(lines).collect()}
    assert set(rows) == {0, 2}
    assert rows[0].mid == "7" and rows[0].uid == "5" and rows[0].l is None
    assert rows[0].server_time == "1704067200000"
    assert rows[2].et is None and rows[2].server_time == "170406720000"
