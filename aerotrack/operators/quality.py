"""Declared data-quality checks as DataFrames of violations.

* not null: rows where a column is null, all columns of a table in one aggregation;
* unique: distinct non-null key values held by more than one row (a key with any
  null part is skipped).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def null_counts(df: DataFrame, table_name: str, columns: Sequence[str] | None = None) -> DataFrame:
    """table_name, column_name, nulls, total: one aggregation pass, then unpivot."""
    columns = list(columns or df.columns)
    aggs = [F.count(F.lit(1)).alias("_total")] + [
        F.sum(F.col(c).isNull().cast("bigint")).alias(f"_n{i}") for i, c in enumerate(columns)
    ]
    wide = df.agg(*aggs)
    stacked = wide.select(
        F.col("_total"),
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(c).alias("column_name"), F.col(f"_n{i}").alias("nulls"))
                    for i, c in enumerate(columns)
                ]
            )
        ).alias("_c"),
    )
    return stacked.select(
        F.lit(table_name).alias("table_name"),
        F.col("_c.column_name").alias("column_name"),
        F.coalesce(F.col("_c.nulls"), F.lit(0)).cast("bigint").alias("nulls"),
        F.col("_total").cast("bigint").alias("total"),
    )


def repeated_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Key values (non-null in every part) held by more than one row, with their row count."""
    key = list(key)
    cond = F.lit(True)
    for k in key:
        cond = cond & F.col(k).isNotNull()
    return df.where(cond).groupBy(*key).agg(F.count(F.lit(1)).alias("rows")).where("rows > 1")


def check_rows(
    df: DataFrame,
    table_name: str,
    not_null: Sequence[str] = (),
    unique: Sequence[Sequence[str]] = (),
) -> DataFrame:
    """table_name, check_name, columns, violations, failed for the given checks."""
    parts = []
    if not_null:
        nulls = null_counts(df, table_name, not_null).select(
            "table_name",
            F.lit("not_null").alias("check_name"),
            F.col("column_name").alias("columns"),
            F.col("nulls").alias("violations"),
        )
        parts.append(nulls)
    for key in unique:
        rep = repeated_keys(df, key).agg(F.count(F.lit(1)).alias("violations"))
        parts.append(
            rep.select(
                F.lit(table_name).alias("table_name"),
                F.lit("unique").alias("check_name"),
                F.lit(",".join(key)).alias("columns"),
                F.col("violations").cast("bigint").alias("violations"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("failed", F.col("violations") > 0)


def assert_checks(report: DataFrame) -> None:
    """Raise when any check in a report failed (the report is small: one row per check)."""
    failed = report.where("failed").collect()
    if failed:
        detail = ", ".join(f"{r.table_name}.{r.check_name}({r.columns})={r.violations}" for r in failed)
        raise ValueError(f"data-quality checks failed: {detail}")
