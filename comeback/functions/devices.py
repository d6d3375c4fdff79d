"""Device ID resolution from an event's three identifier fields."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_except, coalesce, col, lit, when

from comeback.functions.text import NULL_TEXT, parse_null
from comeback.schema import IDENTIFIER_FIELDS


def device_id() -> Column:
    """Return the first non-null identifier, or null if there is none or it is the string `NULL`."""
    return parse_null(coalesce(*IDENTIFIER_FIELDS))


def identifier_choice() -> Column:
    """Return the index in `IDENTIFIER_FIELDS` of the field that supplies `device_id`, or null."""
    indices = (
        when(col(name) == device_id(), i) for i, name in enumerate(IDENTIFIER_FIELDS)
    )
    return coalesce(*indices)


def is_real_identifier(value: Column) -> Column:
    """Return whether `value` is a valid ID: not null, `NULL`, empty or only zeros and hyphens."""
    return value.isNotNull() & (value != NULL_TEXT) & value.rlike("[^0-]")


def identifiers() -> Column:
    """Return an array of an event's distinct non-null identifiers."""
    return array_except(array(*IDENTIFIER_FIELDS), array(lit(None).cast("string")))


def valid_identifiers() -> Column:
    """Return `identifiers` with placeholder values filtered out."""
    return F.filter(identifiers(), is_real_identifier)
