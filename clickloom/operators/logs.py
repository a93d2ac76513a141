"""Raw app-log jobs: clean, route, extract, flatten, type and pack.

Pipeline: raw lines -> ``clean_logs`` / ``route_logs`` -> ``parse_event_logs``
(device fields, event array, server time) -> ``explode_events`` (one row per
event) -> ``event_table`` (typed payload per event name). Start lines go
straight to ``start_log_table``. ``pack_start_lines`` and ``pack_event_lines``
are the inverses, used to export typed rows back as raw lines.

Every function keeps the caller's other columns (such as ``dt`` or the feed's
partition and offset), so the same code serves daily batch tables and streams.
Each JSON text is parsed once into a VARIANT and read from there.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickloom.functions import json as J
from clickloom.functions.lines import (
    drop_reason,
    split_event_line,
    topic_of,
    valid_event_line,
    valid_log_line,
    valid_start_line,
)
from clickloom.schemas import COMMON_FIELDS, EVENT_PAYLOADS, START_FIELDS

_V = "__v"
_T = "__t"
_E = "__e"


def _others(df: DataFrame, *drop: str) -> list[str]:
    return [c for c in df.columns if c not in drop]


def valid_start_logs(lines: DataFrame, line: str = "line") -> DataFrame:
    """Rows whose line, trimmed of U+0000..U+0020, is braced. JSON is not parsed."""
    return lines.filter(valid_start_line(F.col(line)))


def valid_event_logs(lines: DataFrame, line: str = "line") -> DataFrame:
    """Rows whose line is a 13-digit time, one pipe and a braced body."""
    return lines.filter(valid_event_line(F.col(line)))


def clean_logs(lines: DataFrame, line: str = "line") -> DataFrame:
    """Drop malformed lines, judging each as a start or event line by content.

    A line containing ``start`` (case-sensitive) gets the start check, any
    other the event check. Event lines whose JSON carries the word
    ``restart`` are therefore judged as start lines and normally lost; this
    matches the collector's documented behaviour. Null lines are dropped.
    """
    return lines.filter(valid_log_line(F.col(line)))


def dropped_logs(lines: DataFrame, line: str = "line") -> DataFrame:
    """The rows that ``clean_logs`` drops, each with its ``reason`` (see ``drop_reason``)."""
    return lines.withColumn("reason", drop_reason(F.col(line))).filter(F.col("reason").isNotNull())


def route_logs(lines: DataFrame, line: str = "line") -> DataFrame:
    """Tag every row with its destination topic, keeping all rows."""
    return lines.withColumn("topic", topic_of(F.col(line)))


def _in_steps(df: DataFrame, name: str, *steps: Callable[[Column], Column]) -> DataFrame:
    """Column ``name`` of ``df`` put through ``steps``, each in a projection of its own.

    A step may name its input several times. Within one expression, Spark would
    compute that input again for each time; from its own projection it is read.
    """
    for step in steps:
        df = df.withColumn(name, step(F.col(name)))
    return df


def keep_rows(df: DataFrame, keep: Column, columns: list[Column]) -> DataFrame:
    """Project ``columns`` on the rows where ``keep`` holds, in one pass.

    Written as a generator over a zero- or one-element array: the optimizer
    cannot turn it into a filter pushed below the projection, which would
    evaluate shared work (such as parsing a JSON text) once for the filter
    and again for the projection.
    """
    return df.select(F.inline(F.when(keep, F.array(F.struct(*columns)))))


def _event_records(lines: DataFrame, line: str, keys: list[str]) -> DataFrame:
    """Split and parse event lines once; keep lines whose JSON has an object ``cm``.

    Returns the caller's other columns, ``keys`` from ``cm`` as text,
    ``server_time`` and the parsed envelope in a hidden variant column.
    """
    server_time, body = split_event_line(F.col(line))
    keys = [k.strip() for k in keys]
    others = _others(lines, line)
    split = lines.select(*others, server_time.alias("server_time"), body.alias(_T))
    framed = split.withColumn(_V, J.framed(F.col(_T)))
    parsed = framed.select(*others, "server_time", J.unframed(F.col(_V), F.col(_T)).alias(_V))
    v = F.col(_V)
    kept = keep_rows(parsed, J.member_is_object(v, "cm"), [F.col(c) for c in parsed.columns])
    read = kept.withColumn(_T, J.marked_texts(v, "cm", keys))
    return read.select(*others, *[J.unmarked(F.col(_T)[k]).alias(k) for k in keys], "server_time", _V)


def parse_event_logs(
    lines: DataFrame, keys: list[str] | None = None, line: str = "line"
) -> DataFrame:
    """Event-log base table: requested ``cm`` fields, ``et`` and ``server_time``.

    A line must split into exactly two parts on ``|`` once trailing pipes are
    dropped; the first is the server time as written (no digit check), the
    second must be a JSON object with an object ``cm``. Other lines, and null
    lines, are dropped. Absent keys and JSON nulls give null; ``et`` is the
    event array as JSON text, null when absent.
    """
    keys = list(COMMON_FIELDS if keys is None else keys)
    rec = _event_records(lines, line, keys)
    base = rec.select(*_others(rec, "server_time", _V), J.member(F.col(_V), "et").alias("et"), "server_time")
    return _in_steps(base, "et", J.marked_json_text, J.unmarked)


def _explode(rec: DataFrame, et: Column, drop: list[str]) -> DataFrame:
    """One row per element of the ``et`` array that is an object with ``en``."""
    exploded = rec.select(*_others(rec, *drop), F.explode(J.as_array(et)).alias(_E))
    e = F.col(_E)
    return exploded.filter(J.has_member(e, "en")).select(
        *_others(exploded, _E),
        J.member_text(e, "en").alias("event_name"),
        e.alias(_E),
    )


def explode_events(base: DataFrame, et: str = "et") -> DataFrame:
    """Flatten an event-log base table: one row per event, name and JSON.

    ``et`` is read as a JSON array; null, blank, malformed or non-array text
    gives no rows. Elements that are not objects with a non-null ``en`` are
    skipped alone. ``event_json`` is the element re-serialised (spacing and
    number spelling may differ from the input).
    """
    flat = _explode(base, J.parse(F.col(et)), [et])
    return flat.select(*_others(flat, _E), J.to_json_text(F.col(_E)).alias("event_json"))


def flatten_event_logs(lines: DataFrame, line: str = "line") -> DataFrame:
    """Raw event lines straight to flattened events, parsing each line once.

    Equals ``explode_events(parse_event_logs(lines))`` without the ``et``
    column round trip through text.
    """
    rec = _event_records(lines, line, COMMON_FIELDS)
    flat = _explode(rec, J.member(F.col(_V), "et"), [_V]).withColumnRenamed(_E, "event_json")
    return _in_steps(flat, "event_json", J.marked_json_text, J.unmarked)


def event_times(lines: DataFrame, line: str = "line") -> DataFrame:
    """``mid`` and ``ett`` of every flattened event, parsing each line once."""
    rec = _event_records(lines.select(line), line, ["mid"])
    flat = _explode(rec, J.member(F.col(_V), "et"), [_V])
    return flat.select("mid", J.member_text(F.col(_E), "ett").alias("ett"))


def event_counts(lines: DataFrame, name: str, line: str = "line") -> DataFrame:
    """``vn``, ``mid`` and the number of events called ``name`` (``found``) of every line of the event-log base table."""
    rec = _event_records(lines.select(line), line, ["vn", "mid"])
    named = F.filter(J.as_array(J.member(F.col(_V), "et")), lambda e: J.member_text(e, "en") == F.lit(name))
    return rec.select("vn", "mid", F.coalesce(F.size(named), F.lit(0)).alias("found"))


def _payload_columns(e: Column, name: str) -> list[Column]:
    cols = []
    for field, kind in EVENT_PAYLOADS[name]:
        value = J.nested_text(e, "kv", field)
        if kind == "int":
            value = J.int_text(value)
        cols.append(value.alias(field))
    return cols


def _typed(events: DataFrame, name: str) -> DataFrame:
    """``ett`` and the payload fields of ``name`` in place of the parsed event."""
    e = F.col(_E)
    return events.select(*_others(events, "event_name", _E), J.member_text(e, "ett").alias("ett"), *_payload_columns(e, name))


def _named(events: DataFrame, name: str) -> DataFrame:
    if name not in EVENT_PAYLOADS:
        raise ValueError(f"unknown event name {name!r}; expected one of {list(EVENT_PAYLOADS)}")
    return events.filter(F.col("event_name") == F.lit(name))


def event_table(flat: DataFrame, name: str, event_json: str = "event_json") -> DataFrame:
    """Typed table of one event name from flattened events.

    Keeps the rows whose ``event_name`` is exactly ``name`` and adds ``ett``
    and the payload fields of that name read from ``kv``. Absent fields,
    JSON nulls and a missing or non-object ``kv`` give nulls; undeclared keys
    are ignored. Integer fields take a JSON integer, or text holding one,
    within int range.
    """
    parsed = _named(flat, name).withColumn(_E, J.parse(F.col(event_json))).drop(event_json)
    return _typed(parsed, name)


def typed_events(lines: DataFrame, name: str, line: str = "line") -> DataFrame:
    """Raw event lines straight to the typed table of one event name, parsing each line once.

    Equals ``event_table(flatten_event_logs(lines), name)``.
    """
    rec = _event_records(lines, line, COMMON_FIELDS)
    return _typed(_named(_explode(rec, J.member(F.col(_V), "et"), [_V]), name), name)


def start_log_table(lines: DataFrame, line: str = "line") -> DataFrame:
    """Typed start-log table: the 24 start fields as text.

    Keeps lines passing the collector's cleaning rule that parse as one JSON
    object. Values are taken exactly as written: absent keys and JSON nulls
    give null, empty strings stay empty, undeclared keys are ignored.
    """
    kept = clean_logs(lines, line).select(*_others(lines, line), J.parse(F.col(line)).alias(_V))
    v = F.col(_V)
    return keep_rows(
        kept,
        J.is_object(v),
        [*[F.col(c) for c in _others(kept, _V)], *[J.member_text(v, f).alias(f) for f in START_FIELDS]],
    )


def pack_start_lines(table: DataFrame) -> DataFrame:
    """Typed start rows back to raw start lines: one JSON object per row.

    Null fields are left out; every value is written as a JSON string.
    Reading the result with ``start_log_table`` gives back the input rows.
    """
    line = F.to_json(F.struct(*[F.col(f) for f in START_FIELDS]))
    return table.select(*_others(table, *START_FIELDS), line.alias("line"))


def pack_event_lines(flat: DataFrame, group: list[str] | None = None) -> DataFrame:
    """Nest flattened events back into event-log envelopes.

    Rows equal in ``group`` (by default ``dt``), ``server_time`` and the 17
    device fields form one line: ``server_time|{"ap":"app","cm":{...},"et":[...]}``
    with the group's non-null device fields as strings and its events as JSON
    objects. A pipe inside the JSON is written as ``\\u007c``, since a line has
    only the one after the time. Parsing the result gives back the input events
    as a multiset.
    """
    group = ["dt"] if group is None else list(group)
    keys = group + ["server_time"] + COMMON_FIELDS
    envelopes = flat.groupBy(*keys).agg(
        F.collect_list(F.parse_json(F.col("event_json"))).alias("et")
    )
    body = F.to_json(
        F.struct(
            F.lit("app").alias("ap"),
            F.struct(*[F.col(f) for f in COMMON_FIELDS]).alias("cm"),
            F.col("et"),
        )
    )
    escaped = F.replace(body, F.lit("|"), F.lit("\\u007c"))
    return envelopes.select(*group, F.concat(F.col("server_time"), F.lit("|"), escaped).alias("line"))
