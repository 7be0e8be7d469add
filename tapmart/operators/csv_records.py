"""Parse CSV lines into typed records and track fields that fail to parse."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from tapmart.functions.columns import sql_name
from tapmart.functions.csv_text import split_fields, build_cast_sql


def with_fields(lines: DataFrame) -> DataFrame:
    """Split the ``line`` column into a new ``fields`` array column."""
    return lines.select(
        "*", _materialize_expression(split_fields("line")).alias("fields")
    )


def parse_lines(lines: DataFrame, schema: StructType) -> DataFrame:
    """Parse ``line`` and add the columns of ``schema``, with null for fields that fail to parse.

    Also adds ``n_fields``, the parse failure count ``bad_fields``, and a rejection ``reason``: 'field_count',
    'bad_value' (with the first invalid column in ``bad_column``), or null for a valid line.
    """
    raw_columns = {f"_text_{index}": field for index, field in enumerate(schema)}
    raw_exprs = [
        f"nullif(get(fields, {index}), '') AS {raw_name}"
        for index, raw_name in enumerate(raw_columns)
    ]
    cast_exprs = [
        f"{build_cast_sql(raw_name, field.dataType)} AS {sql_name(field.name)}"
        for raw_name, field in raw_columns.items()
    ]
    # One character per field: 'x' marks a parse failure.
    error_flags = [
        (
            "'.'"
            if field.dataType == StringType()
            else f"if(isnull({sql_name(field.name)}) > isnull({raw_name}), 'x', '.')"
        )
        for raw_name, field in raw_columns.items()
    ]
    parsed = (
        with_fields(lines)
        .selectExpr("*", "size(fields) AS n_fields", *raw_exprs)
        .selectExpr("*", *cast_exprs)
        .withColumn(
            "_marks",
            _materialize_expression(F.expr(f"concat({', '.join(error_flags)})")),
        )
    )
    field_count_matches = F.col("n_fields") == len(schema)
    has_errors = F.col("_marks").contains("x")
    validation_columns = {
        "bad_fields": F.when(
            has_errors, F.regexp_count("_marks", F.lit("x"))
        ).otherwise(0),
        "reason": F.when(~field_count_matches, "field_count").when(
            has_errors, "bad_value"
        ),
        "bad_column": F.when(
            field_count_matches & has_errors,
            F.get(F.lit(schema.names), F.instr("_marks", "x") - 1),
        ),
    }
    return parsed.withColumns(validation_columns).drop("fields", "_marks", *raw_columns)


def _materialize_expression(expr: Column) -> Column:
    """Wrap ``expr`` in a single-row generator so Spark does not inline it into every filter that uses it."""
    return F.explode(F.array(expr))
