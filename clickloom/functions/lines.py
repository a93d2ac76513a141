"""Checks and splits for raw app-log lines.

A start line is a flat JSON object. An event line is a 13-digit server time
in epoch milliseconds, a pipe, then a JSON envelope. The checks look at the
shape of the text only and never parse JSON, so they are cheap enough to run
on every record in flight.

Trimming follows the classic string trim of the collector: every character
from U+0000 to U+0020 is stripped at both ends (tabs, carriage returns and
other control characters included). Each check is a single pass over the
text: a character trim with prefix and suffix tests, or one anchored regular
expression; splits use literal separators.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from clickloom.schemas import EVENT_TOPIC, START_TOPIC

# The characters the collector's trim strips: U+0000 to U+0020.
TRIM_CHARS = "".join(chr(c) for c in range(0x21))

# After trailing pipes are dropped: exactly 13 ASCII digits, one pipe, then a
# body without pipes that, trimmed of U+0000..U+0020, begins with `{` and
# ends with `}`. One anchored pass over the line.
_EVENT_RE = r"^[0-9]{13}\|[\x00-\x20]*\{[^|]*\}[\x00-\x20]*\z"


def _trimmed(text: Column) -> Column:
    return F.trim(text, F.lit(TRIM_CHARS))


def _braced(text: Column) -> Column:
    """Trimmed text begins with `{` and ends with `}` (two characters at least)."""
    t = _trimmed(text)
    return t.startswith("{") & t.endswith("}") & (F.length(t) >= 2)


def is_start_kind(line: Column) -> Column:
    """True when the line is judged as a start log: it contains ``start``.

    The test is a case-sensitive substring match, so an event line carrying
    the word ``restart`` anywhere is judged (and normally dropped) as a start
    line, and ``START`` marks nothing. Null lines give false.
    """
    return F.coalesce(line.contains("start"), F.lit(False))


def valid_start_line(line: Column) -> Column:
    """Start-line shape: not null and, trimmed, braced. JSON is not parsed."""
    return F.coalesce(_braced(line), F.lit(False))


def strip_trailing_pipes(line: Column) -> Column:
    return F.rtrim(line, F.lit("|"))


def _pipe_count(text: Column) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit("|"), F.lit("")))


def split_event_line(line: Column) -> tuple[Column, Column]:
    """Server time and JSON body of an event line.

    Trailing pipes are dropped and the rest must hold exactly one pipe
    (two parts); both results are null otherwise, and for null lines. The
    server time is returned as written, without a digit check.
    """
    stripped = strip_trailing_pipes(line)
    two = _pipe_count(stripped) == 1
    return (
        F.when(two, F.substring_index(stripped, "|", 1)),
        F.when(two, F.substring_index(stripped, "|", -1)),
    )


def valid_event_line(line: Column) -> Column:
    """Event-line shape: 13-digit time, one pipe, braced body.

    Trailing pipes are dropped first, so ``...|{}||`` passes, while a pipe
    inside the JSON gives three parts and fails.
    """
    return F.coalesce(strip_trailing_pipes(line).rlike(_EVENT_RE), F.lit(False))


def valid_log_line(line: Column) -> Column:
    """Keep rule of the collector: a start check for start lines, else an event check."""
    return F.when(is_start_kind(line), valid_start_line(line)).otherwise(valid_event_line(line))


def topic_of(line: Column) -> Column:
    """Destination topic by content: ``topic_start`` if the line contains ``start``."""
    return F.when(is_start_kind(line), F.lit(START_TOPIC)).otherwise(F.lit(EVENT_TOPIC))


def drop_reason(line: Column) -> Column:
    """Why the collector's rule drops a line; null for the lines that it keeps.

    The first that applies: ``null``; ``blank`` (nothing but U+0000 to U+0020);
    ``event_with_start`` (a good event line judged as a start line, as it contains
    ``start``); ``start_body`` (any other line with ``start``); ``parts`` (not one time
    and one body); ``server_time`` (not 13 digits); ``body``.
    """
    server_time, _ = split_event_line(line)
    return (
        F.when(line.isNull(), F.lit("null"))
        .when(valid_log_line(line), F.lit(None))
        .when(_trimmed(line) == "", F.lit("blank"))
        .when(is_start_kind(line) & valid_event_line(line), F.lit("event_with_start"))
        .when(is_start_kind(line), F.lit("start_body"))
        .when(server_time.isNull(), F.lit("parts"))
        .when(~server_time.rlike(r"^[0-9]{13}\z"), F.lit("server_time"))
        .otherwise(F.lit("body"))
    )
