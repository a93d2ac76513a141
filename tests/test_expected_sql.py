"""Every job with expected SQL returns the same multiset as DuckDB."""

import pytest

from clickloom.plans import categories, devices, logs, products, sessions, sinks, streams
from clickloom.plans.expected_sql import parsed_columns, expected_sql
from tests.compare import assert_same, duckdb_over

MODULES = [sessions, categories, products, devices, logs, sinks, streams]
EXPECTED = expected_sql()


def job(name):
    for module in MODULES:
        fn = getattr(module, name, None)
        if fn is not None:
            return fn
    raise LookupError(name)


@pytest.mark.parametrize("name", sorted(EXPECTED))
def test_matches_expected_sf001(spark, sf001, name):
    sql = EXPECTED[name]
    assert_same(job(name)(spark, sf001), duckdb_over(sf001), sql, parsed_columns(sql))


ODD_SUBSET = [n for n in sorted(EXPECTED) if not n.startswith("event_table_")] + [
    "event_table_comment", "event_table_display",
]
