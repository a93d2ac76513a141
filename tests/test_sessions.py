"""Sessions, buckets, the user join and the proportional sample on small
made-up tables."""

import datetime

import pytest

from clickloom.operators import sampling
from clickloom.operators import sessions as S
from clickloom.schemas import ACTION_SCHEMA, USER_SCHEMA


def action(session, user, time, keyword=None, click=-1):
    return ("2025-06-01", user, session, 1, time, keyword, click, -1, None, None, None, None, 1)


def test_summary_lengths_and_sets(spark):
    rows = [
        action("s1", 1, "2025-06-01 9:59:58"),
        action("s1", None, "2025-06-01 10:00:01", keyword="Tea"),
        action("s1", 3, "2025-06-01 10:00:01", click=4),
        action("s1", 2, "2025-06-31 10:00:05", click=4),
        action("s1", 2, "2025-06-01 10:00:09x", keyword=""),
        action("s2", None, None),
    ]
    df = spark.createDataFrame(rows, ACTION_SCHEMA)
    got = {r.session_id: r for r in S.session_summary(df).collect()}
    s1 = got["s1"]
    assert s1.user_id == 1
    assert s1.visit_len == 3 and s1.step_len == 5
    assert s1.keywords == ["", "Tea"]
    assert s1.click_categories == [-1, 4]
    assert s1.start_time == datetime.datetime(2025, 6, 1, 9, 59, 58)
    s2 = got["s2"]
    assert s2.user_id is None and s2.start_time is None and s2.visit_len is None
    assert s2.keywords == [] and s2.click_categories == [-1]


LENGTHS = [0, 1, 3, 4, 6, 7, 9, 10, 30, 31, 60, 61, 180, 181, 600, 601, 1800, 1801, None]
BUCKETS = [None] + [b for b in ["1s_3s", "4s_6s", "7s_9s", "10s_30s", "30s_60s", "1m_3m", "3m_10m", "10m_30m"] for _ in (0, 1)] + ["30m", None]


def test_buckets(spark):
    df = spark.createDataFrame([(f"s{i}", v) for i, v in enumerate(LENGTHS)], "session_id string, visit_len bigint")
    got = {r.session_id: r.bucket for r in S.visit_length_bucket(df).collect()}
    assert [got[f"s{i}"] for i in range(len(LENGTHS))] == BUCKETS


def test_join_drops_unknown_and_doubles_repeated_users(spark):
    actions = spark.createDataFrame(
        [action("a", 1, "2025-06-01 1:00:00"), action("b", 2, "2025-06-01 1:00:00"), action("c", None, "2025-06-01 1:00:00")],
        ACTION_SCHEMA,
    )
    users = spark.createDataFrame(
        [(1, "u1", "U1", 30, "clerk", "X", "male"), (1, "u1", "U1", 31, "clerk", "Y", "male")], USER_SCHEMA
    )
    sessions = S.session_summary(actions)
    joined = S.sessions_with_users(sessions, users)
    assert sorted((r.session_id, r.age) for r in joined.collect()) == [("a", 30), ("a", 31)]
    assert [(r.session_id, r.n) for r in S.session_tally(sessions, users).collect()] == [("a", 2)]


def _joined(spark, per_hour):
    rows = []
    for hour, n in per_hour.items():
        for i in range(n):
            rows.append((f"{hour}-{i:04d}", datetime.datetime(2025, 6, 1, hour, 0, 0), 30, "X", "male", "clerk"))
    return spark.createDataFrame(
        rows, "session_id string, start_time timestamp_ntz, age int, city string, sex string, professional string"
    )


@pytest.mark.parametrize("per_hour, quotas", [({1: 29, 2: 71}, {1: 28, 2: 71}), ({1: 1, 2: 199}, {1: 0, 2: 99})])
def test_quota_and_sample(spark, per_hour, quotas):
    joined = _joined(spark, per_hour)
    quota = {r.hour: r.quota for r in sampling.hourly_quota(joined).collect()}
    assert quota == {f"2025-06-01 {h:02d}": q for h, q in quotas.items()}
    lists = {r.hour: r.session_ids for r in sampling.sample_by_hour(joined).collect()}
    for h, q in quotas.items():
        ids = lists[f"2025-06-01 {h:02d}"]
        assert len(ids) == q and ids == sorted(ids)
    size = sampling.sample_size(sampling.hourly_quota(joined)).first().sessions
    assert size == sum(quotas.values())


def test_sample_is_stable_under_repartitioning(spark):
    joined = _joined(spark, {1: 150, 5: 40, 9: 300})
    a = sorted(r.session_id for r in sampling.sample_sessions(joined).collect())
    b = sorted(r.session_id for r in sampling.sample_sessions(joined.repartition(7)).collect())
    assert a == b and len(a) > 0


def test_visit_length_is_wall_clock_across_daylight_saving(spark):
    # Made-up session spanning the New York spring-forward hour.
    rows = [action("d", 1, "2025-03-09 1:59:00"), action("d", 1, "2025-03-09 3:01:00")]
    df = spark.createDataFrame(rows, ACTION_SCHEMA)
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert S.session_summary(df).first().visit_len == 3720
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_two_level_draw_does_not_depend_on_salts(spark):
    joined = _joined(spark, {3: 2500, 4: 10})
    draws = [
        sorted(r.session_id for r in sampling.sample_sessions(joined, salts=s).collect())
        for s in (1, 7, 64)
    ]
    assert draws[0] == draws[1] == draws[2] and len(draws[0]) == 99


def test_session_json_keeps_null_times(spark):
    import json

    # Made-up session whose only time is unusable.
    actions = spark.createDataFrame([action("j", 1, "2025-06-31 1:00:00", keyword="x")], ACTION_SCHEMA)
    users = spark.createDataFrame([(1, "u1", "U1", None, "clerk", "X", "male")], USER_SCHEMA)
    joined = S.sessions_with_users(S.session_summary(actions), users)
    record = json.loads(S.session_json(joined).first().json)
    assert set(record) == {
        "sessionId", "userId", "keyWords", "click_category", "startTime", "endTime",
        "visitLen", "stepLen", "age", "city", "sex", "professional",
    }
    assert record["startTime"] is None and record["endTime"] is None and record["age"] is None
    assert record["keyWords"] == ["x"] and record["click_category"] == [-1] and record["stepLen"] == 1
