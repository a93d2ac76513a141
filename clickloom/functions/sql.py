"""SQL functions for analysts working in Spark SQL.

``register_sql_functions`` creates two temporary SQL functions in a session:

* ``base_fields(line, keys)``: the requested device fields of an event line,
  then (when the line has an ``et``) the event array and the server time,
  each followed by a tab. Keys are a comma list; names are trimmed. A line
  that does not split into time and body, is not valid JSON or has no object
  ``cm`` gives the empty string; absent or null fields give empty fields; a
  null line gives null.
* ``flat_events(et)``: a table function giving one ``(event_name,
  event_json)`` row per element of an event array that is an object with a
  non-null ``en``; use it with ``LATERAL``.

Both are plain SQL over built-in functions; no Python runs per row. Each line
is parsed once, and ``flat_events`` plans as a generator on the calling rows.
The helper functions ``base_fields_from_*`` are registered alongside.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _exact_json(text: str) -> str:
    """SQL for ``clickloom.functions.json.parse``: a variant, null unless ``text`` is exactly one JSON value."""
    framed = f"try_parse_json(concat('[', {text}, ',', xxhash64({text}), ']'))"
    return (
        f"CASE WHEN try_variant_get({framed}, '$[1]', 'bigint') = xxhash64({text}) "
        f"THEN try_variant_get({framed}, '$[0]', 'variant') END"
    )


# base_fields is layered so that each step's result is computed once: Spark
# evaluates a SQL function's arguments in their own projection, so the line
# is stripped once, parsed once and its `cm` map read once.
_BASE_FIELDS_FROM_PARTS = r"""
CREATE OR REPLACE TEMPORARY FUNCTION base_fields_from_parts(
  server_time STRING, cm MAP<STRING, STRING>, et VARIANT, keys STRING)
RETURNS STRING
RETURN CASE
  WHEN cm IS NULL THEN ''
  ELSE concat(
    array_join(transform(split(keys, ','), k -> concat(coalesce(try_element_at(cm, trim(k)), ''), '\t')), ''),
    CASE WHEN et IS NULL THEN '' ELSE concat(to_json(et), '\t', server_time, '\t') END)
END
"""

_BASE_FIELDS_FROM_BODY = r"""
CREATE OR REPLACE TEMPORARY FUNCTION base_fields_from_body(server_time STRING, body VARIANT, keys STRING)
RETURNS STRING
RETURN base_fields_from_parts(
  server_time,
  try_variant_get(body, '$.cm', 'map<string,string>'),
  try_variant_get(body, '$.et', 'variant'),
  keys)
"""

_BASE_FIELDS_FROM_STRIPPED = rf"""
CREATE OR REPLACE TEMPORARY FUNCTION base_fields_from_stripped(stripped STRING, keys STRING)
RETURNS STRING
RETURN CASE
  WHEN length(stripped) - length(replace(stripped, '|', '')) <> 1 THEN ''
  ELSE base_fields_from_body(
    substring_index(stripped, '|', 1),
    {_exact_json("substring_index(stripped, '|', -1)")},
    keys)
END
"""

_BASE_FIELDS = r"""
CREATE OR REPLACE TEMPORARY FUNCTION base_fields(line STRING, keys STRING)
RETURNS STRING
RETURN CASE
  WHEN line IS NULL THEN NULL
  ELSE base_fields_from_stripped(TRIM(TRAILING '|' FROM line), keys)
END
"""

# A table function whose body is a single generator over its argument is
# planned as a Generate on the calling rows (no join back to them).
_FLAT_EVENTS = rf"""
CREATE OR REPLACE TEMPORARY FUNCTION flat_events(et STRING)
RETURNS TABLE (event_name STRING, event_json STRING)
RETURN SELECT inline(transform(
  filter(
    try_variant_get({_exact_json("et")}, '$', 'array<variant>'),
    e -> try_variant_get(e, '$.en', 'variant') IS NOT NULL
         AND NOT is_variant_null(try_variant_get(e, '$.en', 'variant'))),
  e -> named_struct('event_name', try_variant_get(e, '$.en', 'string'), 'event_json', to_json(e))))
"""


def register_sql_functions(spark: SparkSession) -> None:
    """Create (or replace) ``base_fields`` and ``flat_events`` in the session."""
    for statement in (
        _BASE_FIELDS_FROM_PARTS,
        _BASE_FIELDS_FROM_BODY,
        _BASE_FIELDS_FROM_STRIPPED,
        _BASE_FIELDS,
        _FLAT_EVENTS,
    ):
        spark.sql(statement)
