"""Physical plans: no Python per row, one scan where one suffices, partial
top-k for the sample, pruned reads, and hot users split in the user join."""

import contextlib
import io

import pytest
from pyspark.sql import functions as F

from clickloom.operators import categories as C
from clickloom.operators import sessions as S
from clickloom.plans import categories, logs, products, sessions
from clickloom.plans import inputs


def _plan(df, mode="simple"):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode=mode)
    return out.getvalue()


LAZY_JOBS = [
    sessions.session_summary, sessions.sessions_with_users, sessions.session_tally,
    sessions.sessions_per_hour, sessions.hourly_quota, sessions.user_visit_duration,
    sessions.action_time_normalize, sessions.activity_by_time, sessions.calendar_periods,
    categories.category_stats, categories.category_ranking, categories.category_top10_report,
    logs.log_line_clean, logs.log_line_route, logs.start_lines_pack, logs.event_lines_pack,
    logs.base_fields_sql, logs.flat_events_sql, products.product_status,
]


@pytest.mark.parametrize("job", LAZY_JOBS, ids=lambda j: j.__name__)
def test_no_python_per_row(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_category_stats_scans_once_and_prunes(spark, sf001):
    df = C.category_stats(inputs.actions(spark, sf001))
    plan = _plan(df)
    assert plan.count("FileScan parquet") == 1
    formatted = _plan(df, "formatted")
    assert "ReadSchema: struct<click_category_id:bigint,order_category_ids:string,pay_category_ids:string>" in formatted


def test_top10_is_a_top_k(spark, sf001):
    assert "TakeOrderedAndProject" in _plan(categories.category_top10_report(spark, sf001))


def test_sample_limits_each_hour_before_the_shuffle(spark, sf001):
    plan = _plan(sessions.session_random_extract(spark, sf001))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_sample_gathers_no_keywords(spark, sf001):
    actions, users = inputs.actions(spark, sf001), inputs.users(spark, sf001)
    drawn, _, _ = sessions.random_extract(actions, users)
    assert "keywords" not in _plan(drawn) and "click_categories" not in _plan(drawn)


@pytest.mark.parametrize("join", [S.sessions_with_users, S.session_tally])
def test_hot_user_is_split_by_skew_join(spark, join):
    # Made-up sessions: one user holds most of them.
    rows = [(f"s{i}", 42 if i % 10 else i) for i in range(20000)]
    sess = spark.createDataFrame(rows, "session_id string, user_id long").withColumns(
        {c: F.lit(None).cast(t) for c, t in [
            ("keywords", "array<string>"), ("click_categories", "array<bigint>"),
            ("start_time", "timestamp_ntz"), ("end_time", "timestamp_ntz"),
            ("visit_len", "bigint"), ("step_len", "bigint")]}
    )
    users = spark.createDataFrame(
        [(u, 30, "X", "male", "clerk") for u in range(0, 20000, 10)] + [(42, 31, "Y", "male", "clerk")],
        "user_id long, age int, city string, sex string, professional string",
    )
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    old = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        joined = join(sess.repartition(4), users)
        assert len(joined.collect()) == 20000
        final = _plan(joined)
        assert "isFinalPlan=true" in final
        assert "skew=true" in final
    finally:
        for k, v in old.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
