"""JSON access through Spark's VARIANT type.

Each JSON text is parsed once with ``try_parse_json``; fields are then read
from the binary variant without re-parsing. ``try_parse_json`` is strict:
single quotes, bare ``NaN``, duplicate keys and cut-off text give null. It
stops after the first value, though, so ``parse`` checks that nothing follows.

Text extraction follows one rule everywhere: a JSON string gives its value,
a number or boolean gives its JSON spelling, an object or array gives its
JSON text, and a JSON null or a missing key gives null.

A variant holds the value of a number, not its spelling: ``2.0`` would come back
as ``2``. Numbers whose spelling would change are therefore parsed as strings
behind a mark, a code point that Unicode reserves from use in texts, and the
mark is taken off again wherever text is made from a variant.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Integer text: optional minus sign and ASCII digits, nothing else.
_INT_TEXT_RE = r"^-?[0-9]+\z"


MARK = "\ufdd0"

# A number with a fraction, an exponent, a minus before zero or too many digits for a bigint.
_RESPELLED_RE = r"[:,\[]\s*(?:-0|-?[0-9]+[.eE]|-?[0-9]{18})"
# From the last number on: signs and whole strings, then the next number, if it is a valid value.
_NUMBER_RE = (
    r"\G((?:[^\"0-9-]++|\"(?:[^\"\\]++|\\.)*+\")*+)"
    r"(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+)(?=\s*(?:[,}\]]|\z))"
)
_MARKED_RE = f'"{MARK}([^"]*)"'


def mark_numbers(text: Column) -> Column:
    """JSON text with all numbers as marked strings, if it may have one whose spelling a variant would change."""
    return F.when(text.rlike(_RESPELLED_RE), F.regexp_replace(text, _NUMBER_RE, f'$1"{MARK}$2"')).otherwise(text)


def unmarked(text: Column) -> Column:
    """Text read from a variant: a marked number, or the JSON text of an object or array holding some."""
    return F.when(text.contains(MARK), F.replace(F.regexp_replace(text, _MARKED_RE, "$1"), F.lit(MARK), F.lit(""))).otherwise(text)


def framed(text: Column) -> Column:
    """JSON text as the first element of an array variant whose second element is a hash of the text."""
    return F.try_parse_json(F.concat(F.lit("["), mark_numbers(text), F.lit(","), F.xxhash64(text).cast("string"), F.lit("]")))


def unframed(frame: Column, text: Column) -> Column:
    """The value of ``text`` from its ``framed`` variant; null when the text is not exactly one valid JSON value.

    Anything after the first value (a second object, stray characters) breaks
    the array or moves the hash, which gives null.
    """
    return F.when(F.try_variant_get(frame, "$[1]", "bigint") == F.xxhash64(text), F.try_variant_get(frame, "$[0]", "variant"))


def parse(text: Column) -> Column:
    """JSON text as a variant; null when the text is not exactly one valid JSON value."""
    return unframed(framed(text), text)


def _path(key: str) -> str:
    return "$." + key if key.isidentifier() else "$['" + key.replace("'", "\\'") + "']"


def member(v: Column, key: str) -> Column:
    """The value under ``key`` of an object variant, as a variant (else null)."""
    return F.try_variant_get(v, _path(key), "variant")


def member_text(v: Column, key: str) -> Column:
    """Text of ``v[key]``; null when ``v`` is no object, the key is absent or null."""
    return unmarked(F.try_variant_get(v, _path(key), "string"))


def has_member(v: Column, key: str) -> Column:
    """True when ``v`` is an object holding ``key`` with a non-null value."""
    m = member(v, key)
    return m.isNotNull() & ~F.is_variant_null(m)


def int_text(t: Column) -> Column:
    """Text holding an integer (optional minus, ASCII digits) as int, in int range; else null."""
    return F.when(t.rlike(_INT_TEXT_RE), t.try_cast("int"))



def is_object(v: Column) -> Column:
    """True when ``v`` is a JSON object (a cast to an empty struct succeeds only then)."""
    return F.try_variant_get(v, "$", "struct<>").isNotNull()


def member_is_object(v: Column, key: str) -> Column:
    """True when ``v[key]`` is a JSON object."""
    return F.try_variant_get(v, _path(key), "struct<>").isNotNull()


def nested_text(v: Column, key: str, field: str) -> Column:
    """Text of ``v[key][field]`` read with one path lookup."""
    return unmarked(F.try_variant_get(v, _path(key) + _path(field)[1:], "string"))


def marked_texts(v: Column, key: str, fields: list[str]) -> Column:
    """The texts of ``v[key]``'s ``fields`` as a struct read in one pass over the object; numbers may be marked."""
    names = ["`" + f.replace("`", "``") + "`" for f in dict.fromkeys(fields)]
    return F.try_variant_get(v, _path(key), f"struct<{','.join(f'{n}:string' for n in names)}>")


def as_array(v: Column) -> Column:
    """The elements of an array variant; null for anything else."""
    return F.try_variant_get(v, "$", "array<variant>")


def marked_json_text(v: Column) -> Column:
    """JSON text of a variant, in which numbers may be marked; null for SQL null and for JSON null."""
    return F.when(~F.is_variant_null(v), F.to_json(v))


def to_json_text(v: Column) -> Column:
    """JSON text of a variant; null for SQL null and for JSON null."""
    return unmarked(marked_json_text(v))
