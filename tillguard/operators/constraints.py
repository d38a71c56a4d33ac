"""Validate keys, column widths and the amount format before writing, since Parquet enforces none of them."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillguard.functions.amounts import is_valid_amount
from tillguard.operators.keys import lookup_join
from tillguard.schemas import TableSpec


def find_violations(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Return one row per input row and violated constraint, with the full ``record`` as JSON."""
    key_column = spec.names[0]
    checks = [
        _violation(F.col(key_column).isNull(), key_column, "null_key"),
        _violation(F.col("_repeated"), key_column, "repeated_key"),
        *(
            _violation(_too_long(name, width), name, "too_long")
            for name, width in spec.widths.items()
        ),
    ]
    if "amount" in spec.columns:
        checks.append(_violation(~is_valid_amount("amount"), "amount", "bad_amount"))
    return (
        _with_duplicate_flag(df, spec)
        .filter(F.coalesce(*checks).isNotNull())
        .withColumn("_found", F.explode(F.array_compact(F.array(*checks))))
        .select(
            F.lit(spec.name).alias("table_name"),
            "_found.*",
            F.col(key_column).alias("key_value"),
            F.to_json(F.struct(*df.columns)).alias("record"),
        )
    )


def find_overlong_values(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Return every string value that exceeds its column's declared width."""
    checks = [
        F.when(
            _too_long(name, width),
            F.expr(f"named_struct('column_name', '{name}', 'value', {name})"),
        )
        for name, width in spec.widths.items()
    ]
    invalid_rows = df.filter(has_overlong_value(spec))
    return invalid_rows.select(
        F.col(spec.names[0]).alias("key_value"),
        F.inline(F.array_compact(F.array(*checks))),
    )


def has_overlong_value(spec: TableSpec) -> Column:
    """Return a predicate matching the rows that :func:`find_overlong_values` would report."""
    return reduce(or_, (_too_long(name, width) for name, width in spec.widths.items()))


def _too_long(column: str, width: int) -> Column:
    # Check the byte length first: it needs no string scan and is an upper bound on the number of code points.
    return F.expr(f"octet_length({column}) > {width} AND length({column}) > {width}")


def _violation(is_violated: Column, column: str, violation_type: str) -> Column:
    return F.when(
        is_violated,
        F.expr(
            f"named_struct('column_name', '{column}', 'violation', '{violation_type}')"
        ),
    )


def _with_duplicate_flag(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Add ``_repeated``, which is true for rows with a duplicate key and null otherwise."""
    key_counts = df.filter(F.col(spec.names[0]).isNotNull()).groupBy(*spec.key).count()
    duplicate_keys = key_counts.filter("count > 1").selectExpr(
        *spec.key, "true AS _repeated"
    )
    return lookup_join(df, duplicate_keys, spec.key, "left", nulls_match=True)
