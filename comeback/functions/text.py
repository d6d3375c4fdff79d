"""Text serialization for input and output: the null marker and tab-separated lines."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    concat_ws,
    lit,
    nullif,
    replace,
    split,
    transform,
    when,
)

NULL_TEXT = "NULL"
TAB = "\t"

_BACKSLASH = "\\"
# Characters that must be escaped in a field, mapped to their escape sequences. The byte order mark
# is included because text readers strip it from the start of a file.
_ESCAPES = {
    "\t": "\\t",
    "\n": "\\n",
    "\r": "\\r",
    "\N{BYTE ORDER MARK}": "\\\N{BYTE ORDER MARK}",
}


def parse_null(text: Column | str) -> Column:
    """Convert the string `NULL` to null. Other values, including empty strings, are unchanged."""
    return nullif(text, lit(NULL_TEXT))


def format_null(text: Column | str) -> Column:
    """Replace null with the string `NULL`."""
    return coalesce(text, lit(NULL_TEXT))


def _format_fields(fields: tuple[Column, ...]) -> list[Column]:
    return [format_null(field.cast("string")) for field in fields]


def join_fields(*fields: Column) -> Column:
    """Join fields into a tab-separated line without escaping, writing nulls as `NULL`."""
    return concat_ws(TAB, *_format_fields(fields))


def split_fields(line: Column | str) -> Column:
    """Split a line on tabs into an array of fields, preserving empty fields."""
    return split(line, TAB, -1)


def _replace(text: Column, old: str, new: str) -> Column:
    return replace(text, lit(old), lit(new))


def _escape(text: Column) -> Column:
    text = _replace(text, _BACKSLASH, 2 * _BACKSLASH)
    for character, escape in _ESCAPES.items():
        text = _replace(text, character, escape)
    return text


def _unescape(text: Column) -> Column:
    # An escaped field never contains a raw tab, so a tab is a safe sentinel to separate a literal
    # backslash from the next character while the escape sequences are decoded.
    text = _replace(text, 2 * _BACKSLASH, _BACKSLASH + TAB)
    for character, escape in _ESCAPES.items():
        text = _replace(text, escape, character)
    return _replace(text, _BACKSLASH + TAB, _BACKSLASH)


def join_escaped(*fields: Column) -> Column:
    """Join fields like `join_fields`, backslash-escaping them so none adds a tab or line break."""
    formatted = _format_fields(fields)
    escaped_line = concat_ws(TAB, transform(array(*formatted), _escape))
    # Few rows need escaping, and one regex search is much cheaper than replacing in every field.
    needs_escaping = concat(*formatted).rlike(f"[{2 * _BACKSLASH}{''.join(_ESCAPES)}]")
    return when(needs_escaping, escaped_line).otherwise(concat_ws(TAB, *formatted))


def split_escaped(line: Column, is_escaped: Column | bool = True) -> Column:
    """Split a line into fields, unescaping them if `is_escaped`. `NULL` markers are not parsed."""
    fields = split_fields(line)
    has_escapes = line.contains(_BACKSLASH) & is_escaped
    return when(has_escapes, transform(fields, _unescape)).otherwise(fields)
