"""Schema handling: numeric type inference and union by column name."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterflow.functions.keys import strip_outer

_INTEGER = r"^[+-]?[0-9]+$"
_DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def infer_numeric_types(df: DataFrame, columns: list[str]) -> DataFrame:
    """One row per column: 'BIGINT' if every non-empty value is a 64-bit
    integer, else 'DOUBLE' if every one is a decimal number, else 'STRING'.

    NULL and empty values are ignored; outer whitespace is; text such as
    'NaN', 'inf', '1d' or '1,000' is not a number.  All columns are tested in
    one aggregation, so only a one-row summary reaches the driver's plan.
    """
    aggs = []
    for i, c in enumerate(columns):
        v = F.col(c).cast("string")
        s = strip_outer(v)
        counted = v.isNotNull() & (v != F.lit(""))
        is_int = s.rlike(_INTEGER) & s.try_cast("bigint").isNotNull()
        is_num = s.rlike(_DECIMAL)
        aggs += [
            F.count(F.when(counted, F.lit(1))).alias(f"n{i}"),
            F.coalesce(F.bool_and(F.when(counted, is_int)), F.lit(True)).alias(f"i{i}"),
            F.coalesce(F.bool_and(F.when(counted, is_num)), F.lit(True)).alias(f"d{i}"),
        ]
    summary = df.agg(*aggs)
    rows = [F.struct(F.lit(c).alias("column_name"),
                     F.when(F.col(f"n{i}") == 0, F.lit("STRING"))
                     .when(F.col(f"i{i}"), F.lit("BIGINT"))
                     .when(F.col(f"d{i}"), F.lit("DOUBLE"))
                     .otherwise(F.lit("STRING")).alias("inferred_type"))
            for i, c in enumerate(columns)]
    return summary.select(F.inline(F.array(*rows)))


def apply_numeric_types(df: DataFrame, types: dict[str, str]) -> DataFrame:
    """Cast columns to the inferred types (after stripping outer whitespace)."""
    out = []
    for c in df.columns:
        t = types.get(c, "STRING")
        if t == "STRING":
            out.append(F.col(c))
        else:
            v = strip_outer(F.col(c).cast("string"))
            out.append(F.when(v != F.lit(""), v).try_cast(t.lower()).alias(c))
    return df.select(*out)


def with_numeric_types(df: DataFrame, columns: list[str]) -> DataFrame:
    """``df`` with those of ``columns`` as numbers that hold nothing else."""
    types = infer_numeric_types(df, columns).collect() if columns else []
    return apply_numeric_types(df, {r.column_name: r.inferred_type for r in types})


def union_by_name(old: DataFrame, new: DataFrame) -> DataFrame:
    """Old rows then new rows aligned by column name; missing columns are NULL.

    A column whose types differ is carried as text on both sides, so a
    number never fails to cast against a text value.
    """
    old_types = dict(old.dtypes)
    new_types = dict(new.dtypes)
    clash = [c for c in old_types if c in new_types and old_types[c] != new_types[c]]
    for c in clash:
        old = old.withColumn(c, F.col(c).cast("string"))
        new = new.withColumn(c, F.col(c).cast("string"))
    return old.unionByName(new, allowMissingColumns=True)
