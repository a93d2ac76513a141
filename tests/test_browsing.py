"""Page steps, search terms and related products on small made-up tables."""

import unicodedata
from collections import defaultdict

from clickloom.operators import browsing as B
from clickloom.operators.products import related_products
from clickloom.plans import inputs, sessions
from clickloom.schemas import PRODUCT_SCHEMA
from tests.test_reports import act, actions


def test_page_steps(spark):
    rows = [act("a", 1, page_id=7), act("a", 1, page_id=3), act("a", 5, page_id=7), act("a", 6, page_id=7), act("b", 2, page_id=3), act("b", 2, page_id=1) | {"action_time": ""}]
    for table in (rows, rows + rows):
        got = sorted(map(tuple, B.page_steps(actions(spark, *table)).collect()))
        assert got == [(3, 7, 1, 0.5), (7, 7, 2, 2 / 3)]


def test_spellings_of_a_term(spark):
    # Made-up keywords: full-width letters, a composed and a decomposed accent, odd spaces.
    keywords = ["Café  au　lait", " café au lait\t", "Ｃafé AU lait", "cafe au lait", "", "  ", None]
    rows = [act(f"s{k}", 1, search_keyword=w) for k, w in enumerate(keywords)]
    got = sorted((r.term, r.searches, r.sessions) for r in B.search_terms(actions(spark, *rows)).collect())
    assert got == [("cafe au lait", 1, 1), ("café au lait", 3, 3)]


def test_sessions_go_on_after_their_search(spark):
    rows = [
        act("a", 5, search_keyword="x"), act("a", 5, click_category_id=1), act("a", 4, pay_category_ids="1"),
        act("b", 5, search_keyword="X"), act("b", 9, search_keyword="x"), act("b", 6, click_category_id=2), act("b", 7, pay_category_ids="2"),
        act("c", 5, search_keyword="x"), act("c", 1, click_category_id=1), act("c", 9, pay_category_ids=""), act("c", 9, click_category_id=None),
    ]
    assert [tuple(r) for r in B.search_terms(actions(spark, *rows)).collect()] == [("x", 4, 3, 2, 1)]


def test_search_terms_against_plain_python(spark, odd_dir):
    timed = B._timed(inputs.actions(spark, odd_dir)).collect()
    searches, first, last = defaultdict(int), {}, defaultdict(dict)
    for r in timed:
        for kind, found in (("click", r.click_category_id not in (None, -1)), ("pay", bool(r.pay_category_ids))):
            if found:
                last[r.session_id][kind] = max(r._ts, last[r.session_id].get(kind, r._ts))
        term = " ".join(unicodedata.normalize("NFKC", r.search_keyword or "").lower().split())
        if term:
            searches[term] += 1
            first[term, r.session_id] = min(r._ts, first.get((term, r.session_id), r._ts))
    want = {t: [n, 0, 0, 0] for t, n in searches.items()}
    for (term, session), ts in first.items():
        want[term][1] += 1
        for place, kind in ((2, "click"), (3, "pay")):
            want[term][place] += kind in last[session] and last[session][kind] >= ts
    got = {r.term: list(r)[1:] for r in sessions.search_term_report(spark, odd_dir).collect()}
    assert got == want and got


def test_related_products(spark):
    orders = ["1,2,2, 3", "3,2,1", "1,2", "1,-1,x,", "4", "", None]
    rows = [act("s", 1, order_product_ids=ids) for ids in orders]
    catalogue = spark.createDataFrame([(2, "two", None)] * 3 + [(3, None, None)], PRODUCT_SCHEMA)
    found = related_products(actions(spark, *rows), catalogue, 1)
    assert sorted(map(tuple, found.collect())) == [(1, 1, 2, "two", 3, 0.75), (2, 1, 1, None, 3, 1.0), (3, 1, 1, None, 2, 1.0)]
    assert "WindowGroupLimit" in found._jdf.queryExecution().executedPlan().toString()
