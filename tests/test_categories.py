"""Category counts and ranking on made-up action rows."""

from clickloom.operators import categories as C
from clickloom.schemas import ACTION_SCHEMA


def row(click=-1, orders=None, pays=None):
    return ("2025-06-01", 1, "s", 1, "2025-06-01 1:00:00", None, click, -1, orders, None, pays, None, 1)


def test_order_list_tokens(spark):
    df = spark.createDataFrame([row(orders="3,3,x,"), row(orders=" 4 ,-1,99999999999999999999")], ACTION_SCHEMA)
    got = {r.category_id: r.orders for r in C.category_orders(df).collect()}
    assert got == {3: 2, 4: 1, -1: 1}


def test_shadowed_source_is_not_a_candidate(spark):
    df = spark.createDataFrame([row(click=1, orders="1,2")], ACTION_SCHEMA)
    got = [tuple(r) for r in C.category_stats(df).collect()]
    assert got == [(1, 1, 1, 0)]
    assert [r.category_id for r in C.category_ids(df).collect()] == [1]


def test_blank_order_list_still_wins(spark):
    df = spark.createDataFrame([row(orders=" ", pays="7")], ACTION_SCHEMA)
    assert C.category_stats(df).count() == 0
    assert [tuple(r) for r in C.category_pays(df).collect()] == [(7, 1)]


def test_ties_break_by_id(spark):
    df = spark.createDataFrame([row(click=8), row(click=5), row(click=9), row(click=9)], ACTION_SCHEMA)
    ranked = [(r.rank, r.category_id) for r in C.category_ranking(C.category_stats(df)).collect()]
    assert sorted(ranked) == [(1, 9), (2, 5), (3, 8)]
    top = [(r.rank, r.category_id) for r in C.top_categories(C.category_stats(df), 2).collect()]
    assert sorted(top) == [(1, 9), (2, 5)]


def test_ranking_is_gapless_over_many_ranges(spark):
    stats = spark.range(3000).selectExpr("id AS category_id", "id % 7 AS clicks", "id % 3 AS orders", "0L AS pays")
    adaptive = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        ranked = sorted(C.category_ranking(stats).collect())
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", adaptive)
    expected = sorted(((-(i % 7), -(i % 3), i) for i in range(3000)))
    assert [(r.rank, r.category_id) for r in ranked] == [(n + 1, row[2]) for n, row in enumerate(expected)]


def test_stats_equal_three_left_joins(spark, sf001):
    actions = spark.read.parquet(f"{sf001}/visit_actions.parquet")
    ids = C.category_ids(actions)
    joined = (
        ids.join(C.category_clicks(actions), "category_id", "left")
        .join(C.category_orders(actions), "category_id", "left")
        .join(C.category_pays(actions), "category_id", "left")
        .fillna(0)
        .select("category_id", "clicks", "orders", "pays")
    )
    one_pass = C.category_stats(actions)
    assert joined.exceptAll(one_pass).count() == 0 and one_pass.exceptAll(joined).count() == 0
