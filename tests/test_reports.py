"""Funnel, top lists and click-through on small made-up tables: ties, repeats and hot groups."""

from clickloom.operators import categories as C
from clickloom.operators import products as P
from clickloom.operators.sessions import purchase_funnel
from clickloom.schemas import ACTION_SCHEMA, PRODUCT_SCHEMA


def actions(spark, *rows):
    fields = ACTION_SCHEMA.fieldNames()
    return spark.createDataFrame([tuple(r.get(f) for f in fields) for r in rows], ACTION_SCHEMA)


def act(session, second, **more):
    return {"session_id": session, "action_time": f"2025-06-05 9:00:{second:02d}", "click_category_id": -1, "click_product_id": -1, **more}


def test_funnel_keeps_the_order_of_stages(spark):
    rows = [
        # All stages within one second, in one row.
        act("a", 5, search_keyword="", click_category_id=3, order_category_ids="1", pay_category_ids="1"),
        # The click comes before the search, a later one counts.
        act("b", 1, click_category_id=3), act("b", 2, search_keyword="x"), act("b", 9, click_category_id=3), act("b", 8, order_category_ids="2"),
        # An order without a click doesn't count, nor does an unusable time.
        act("c", 1, search_keyword="x"), act("c", 2, order_category_ids="1"), act("c", 1, click_category_id=4) | {"action_time": "2025-06-05"},
        act("d", 1, pay_category_ids="1"), act("e", 1, search_keyword="x"), act("e", 2, click_category_id=1, order_category_ids=""),
    ]
    for table in (rows, rows + rows):
        got = [tuple(r) for r in purchase_funnel(actions(spark, *table)).orderBy("step").collect()]
        assert got == [(1, "search", 4, None), (2, "click", 3, 0.75), (3, "order", 1, 1 / 3), (4, "pay", 1, 1.0)]


def test_funnel_without_actions(spark):
    got = [tuple(r) for r in purchase_funnel(actions(spark)).orderBy("step").collect()]
    assert got == [(k + 1, s, 0, None) for k, s in enumerate(["search", "click", "order", "pay"])]


def test_city_products_ties_and_repeated_catalogue_rows(spark):
    clicks = [act("s", 1, city_id=c, click_product_id=p) for c, p, n in [(1, 5, 2), (1, 4, 2), (1, 9, 3), (2, 7, 1), (None, 4, 9)] for _ in range(n)]
    # Made-up catalogue: copies, a status as text, one out of range, one cut off.
    catalogue = spark.createDataFrame(
        [(5, "five", '{"product_status":"1"}')] * 3 + [(4, None, '{"product_status":2}'), (9, "nine", '{"product_sta')], PRODUCT_SCHEMA
    )
    got = sorted(map(tuple, P.city_top_products(actions(spark, *clicks), catalogue, 3).collect()))
    assert got == [(1, 1, 9, "nine", None, 3), (1, 2, 4, None, None, 2), (1, 3, 5, "five", 1, 2), (2, 1, 7, None, None, 1)]
    assert P.city_top_products(actions(spark, *clicks), catalogue, 1).count() == 2


def test_hot_category_is_cut_in_every_task(spark):
    clicks = [act(f"s{k:03d}", 1, click_category_id=8) for k in range(200) for _ in range(1 + (k == 150))] + [act("z", 1, click_category_id=9)]
    table = actions(spark, *clicks)
    found = C.category_top_sessions(table, C.top_categories(C.category_stats(table)), 3)
    assert [tuple(r) for r in found.orderBy("category_rank", "session_rank").collect()] == [
        (1, 8, 1, "s150", 2), (1, 8, 2, "s000", 1), (1, 8, 3, "s001", 1), (2, 9, 1, "z", 1)]
    assert "WindowGroupLimit" in found._jdf.queryExecution().executedPlan().toString()


def test_click_through(spark):
    rows = [("p", "1"), ("p", "2"), ("p", "2"), ("q", "2"), ("r", "1"), ("r", "3"), (None, "1"), ("s", None)]
    displays = spark.createDataFrame(rows, "goodsid string, action string")
    got = sorted(map(tuple, P.product_click_through(displays).collect()))
    assert got == [("p", 1, 2, 2.0), ("q", 0, 1, None), ("r", 1, 0, 0.0)]
