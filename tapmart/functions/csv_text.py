"""Expressions for splitting CSV lines and parsing fields into typed values.

Spark's CSV reader reports malformed input only at the line level, silently drops blank lines, and parses
``1D`` or ``NaN`` as numbers. These expressions identify the invalid field and accept only strict formats.
All patterns use possessive quantifiers, so matching is linear in the line length.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegralType,
    StringType,
    TimestampNTZType,
)

from tapmart.functions.columns import ColumnOrName, as_column

# Match a comma and its field, capturing the quoted content or the raw text. An unclosed quote runs to end of line.
_QUOTED_CONTENT_PATTERN = r'(?:[^"]++|"")*+'
_FIELD_PATTERN = rf',(?:"({_QUOTED_CONTENT_PATTERN})"(?![^,])|((?:"{_QUOTED_CONTENT_PATTERN}"?+)?+[^,]*+))'
_INTEGER_PATTERN = r"\A-?[0-9]++\z"
_DECIMAL_PATTERN = r"\A-?[0-9]++\.[0-9]++\z"
_NUMBER_PATTERN = r"\A-?[0-9]++(?:\.[0-9]++)?+\z"
_TIMESTAMP_PATTERN = (
    r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} (?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"
)
# Numbers with at most this many digits cannot overflow a double.
_MAX_DOUBLE_DIGITS = 308


def split_fields(line: ColumnOrName) -> Column:
    """Split a CSV line into unquoted fields, using newlines as temporary delimiters if it contains quotes."""
    line = as_column(line)
    unquoted = F.substr(
        F.regexp_replace(F.concat(F.lit(","), line), _FIELD_PATTERN, "\n$1$2"), F.lit(2)
    )
    quoted_fields = F.split(F.replace(unquoted, F.lit('""'), F.lit('"')), "\n")
    return F.when(line.contains('"'), quoted_fields).otherwise(F.split(line, ","))


def build_cast_sql(column: str, data_type: DataType) -> str:
    """Build a SQL expression that casts a string column to ``data_type``, yielding null for invalid values."""
    if isinstance(data_type, StringType):
        return column
    cast_expr = f"try_cast({column} AS {data_type.simpleString()})"
    if isinstance(data_type, IntegralType):
        is_valid = f"{column} RLIKE r'{_INTEGER_PATTERN}'"
    elif isinstance(data_type, DoubleType):
        in_range = f"octet_length({column}) <= {_MAX_DOUBLE_DIGITS} OR abs({cast_expr}) < double('Infinity')"
        is_valid = f"{column} RLIKE r'{_NUMBER_PATTERN}' AND ({in_range})"
    elif isinstance(data_type, TimestampNTZType):
        is_valid = f"{column} RLIKE r'{_TIMESTAMP_PATTERN}'"
    else:
        raise ValueError(f"CSV fields cannot be read as {data_type.simpleString()}")
    return f"CASE WHEN {is_valid} THEN {cast_expr} END"


def infer_value_type(column: str) -> Column:
    """Infer the narrowest type of each value: 'empty', 'int', 'bigint', 'decimal', 'time' or 'text'."""
    text = F.col(column)
    parsed = text.try_cast("bigint")
    int_type = (
        F.when(parsed.between(-(2**31), 2**31 - 1), "int")
        .when(parsed.isNotNull(), "bigint")
        .otherwise("text")
    )
    return (
        F.when(text == "", "empty")
        # Fast path: numbers and timestamps start with a minus sign or a digit, both of which sort before ":".
        .when(text >= ":", "text")
        .when(text.rlike(_INTEGER_PATTERN), int_type)
        .when(text.rlike(_DECIMAL_PATTERN), "decimal")
        .when(F.expr(build_cast_sql(column, TimestampNTZType())).isNotNull(), "time")
        .otherwise("text")
    )
