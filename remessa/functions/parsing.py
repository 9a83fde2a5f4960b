"""Column expressions that split, clean and type extract fields, all JVM-side.

Every function takes and returns a ``Column`` so the rules stay inside
whole-stage code generation; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from remessa import schema as S

# Patterns end with \z, the very end of the text: $ would also match before a
# final line terminator, letting a field such as "7\r" pass as a whole number.

# One field of a pipe-separated line, preceded by its separator: either a field
# wrapped in double quotes (doubled quotes inside) that ends at a separator or
# the end of the line, or any run of characters other than the separator.
_FIELD = r'\|("(?:[^"]++|"")*+"(?=\||\z)|[^|]*)'
_QUOTED = r'^"(?:[^"]++|"")*+"\z'
# Integers: optional sign, digits, optional zero fraction such as 7.0.
_INTEGER = r"^[+-]?[0-9]+(\.0*)?\z"
# Amounts: decimal numbers with an optional exponent.
_AMOUNT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# Dates: year-month-day, padded or not.
_DATE = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"


def strip_carriage_return(line: Column) -> Column:
    """Drop one trailing carriage return."""
    return F.when(line.endswith("\r"), line.substr(F.lit(1), F.length(line) - 1)).otherwise(line)


def unquote(field: Column) -> Column:
    """Remove the wrapping double quotes of a quoted field and undouble inner quotes."""
    inner = field.substr(F.lit(2), F.length(field) - 2)
    return F.when(field.rlike(_QUOTED), F.regexp_replace(inner, '""', '"')).otherwise(field)


def split_fields(line: Column) -> Column:
    """All fields of a line, quotes resolved, the trailing unnamed field included.

    Lines without a double quote take a plain split; only quoted lines pay for
    the quote-aware pattern.
    """
    quoted = F.transform(F.regexp_extract_all(F.concat(F.lit("|"), line), F.lit(_FIELD), 1), unquote)
    return F.when(F.instr(line, '"') == 0, F.split(line, r"\|", -1)).otherwise(quoted)


def null_if_token(text: Column) -> Column:
    """NULL for the texts that mean a missing value, otherwise the text unchanged."""
    return F.when(~text.isin(S.NULL_TOKENS), text)


def is_integer_text(text: Column) -> Column:
    return text.rlike(_INTEGER)


def to_integer(text: Column) -> Column:
    """Whole-number text to BIGINT, exact beyond 2^53; NULL when not a whole number.

    Once the pattern has matched, the digits are the text before the first
    point, so no second pattern is run.
    """
    digits = F.substring_index(text, ".", 1)
    return F.when(is_integer_text(text), digits.try_cast("bigint"))


def is_amount_text(text: Column) -> Column:
    return text.rlike(_AMOUNT)


def to_amount(text: Column) -> Column:
    """Decimal or exponent text to DOUBLE; NULL when not a number."""
    return F.when(is_amount_text(text), text.try_cast("double"))


def to_midnight(text: Column) -> Column:
    """A real year-month-day date to a timestamp at midnight; any other text to NULL."""
    return F.when(text.rlike(_DATE),
                  F.try_to_date(text, "yyyy-M-d").cast("timestamp_ntz"))
