"""Product status parsing on made-up catalog rows."""

from clickloom.operators.products import product_status
from clickloom.schemas import PRODUCT_SCHEMA


def test_status_forms(spark):
    rows = [
        (1, "a", '{"product_status":1}'),
        (1, "a", '{"product_status":1}'),
        (2, "b", '{"product_status":"0","x":2}'),
        (3, "c", "{}"),
        (4, "d", '{"product_status":1'),
        (5, "e", ""),
        (6, None, None),
        (7, "g", '{"product_status":1.5}'),
    ]
    got = {r.product_id: r.product_status for r in product_status(spark.createDataFrame(rows, PRODUCT_SCHEMA)).collect()}
    assert got == {1: 1, 2: 0, 3: None, 4: None, 5: None, 6: None, 7: None}
