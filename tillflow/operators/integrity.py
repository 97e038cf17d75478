"""Integrity checks of keyed tables: duplicate ids, orphan foreign keys, nulls, text lengths.

Every check is one aggregation or one join per rule, distributed over the rows; nothing is
collected. Results are small frames of violations or counts that can be unioned into a report.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow import schema as S


def _union(parts: Iterable[DataFrame]) -> DataFrame:
    out = None
    for p in parts:
        out = p if out is None else out.unionByName(p)
    return out


def duplicate_ids(tables: Mapping[str, DataFrame], id_col: str = "id") -> DataFrame:
    """(table_name, id, occurrences) for every id found more than once in a table.

    A table may be the union of several sources (stored rows and a new batch); the count is
    a map-side combined aggregation, so a hot id costs one partial count per partition.
    """
    return _union(
        df.where(F.col(id_col).isNotNull())
        .groupBy(F.col(id_col).cast("bigint").alias("id"))
        .agg(F.count(F.lit(1)).cast("bigint").alias("occurrences"))
        .where(F.col("occurrences") > 1)
        .select(F.lit(name).alias("table_name"), "id", "occurrences")
        for name, df in tables.items()
    )


def orphans(
    tables: Mapping[str, DataFrame],
    foreign_keys: Iterable[tuple[str, str, str]] = S.FOREIGN_KEYS,
    names: Mapping[str, str] | None = None,
) -> DataFrame:
    """(child_table, child_column, child_id, missing_key) for non-null keys with no parent row.

    A left anti join per key: the parent side is only its distinct ids, so adaptive execution
    broadcasts small parents and sort-merges large ones.
    """
    names = names or {}
    parts = []
    for child, col, parent in foreign_keys:
        parent_ids = tables[parent].select(F.col("id").alias("__pid")).distinct()
        rows = tables[child].where(F.col(col).isNotNull()).select(F.col("id").alias("child_id"), F.col(col).alias("__k"))
        parts.append(
            rows.join(parent_ids, rows["__k"] == parent_ids["__pid"], "left_anti").select(
                F.lit(names.get(child, child)).alias("child_table"),
                F.lit(col).alias("child_column"),
                F.col("child_id").cast("bigint").alias("child_id"),
                F.col("__k").cast("bigint").alias("missing_key"),
            )
        )
    return _union(parts)


def null_counts(df: DataFrame, table: str, columns: Iterable[str], allowed: set[str] = frozenset()) -> DataFrame:
    """(table_name, column_name, null_count, allowed): one pass over the table for all columns."""
    cols = list(columns)
    counts = df.agg(*[F.count_if(F.col(c).isNull()).cast("bigint").alias(c) for c in cols])
    stack = ", ".join(f"'{c}', `{c}`" for c in cols)
    return counts.selectExpr(f"stack({len(cols)}, {stack}) as (column_name, null_count)").select(
        F.lit(table).alias("table_name"),
        "column_name",
        F.col("null_count").cast("bigint").alias("null_count"),
        F.col("column_name").isin(*allowed).alias("allowed") if allowed else F.lit(False).alias("allowed"),
    )


def too_long(df: DataFrame, key: str, columns: Iterable[str], limit: int = S.MAX_TEXT) -> DataFrame:
    """(key, column_name, length) for each text value longer than ``limit`` code points."""
    return _union(
        df.where(F.char_length(c) > F.lit(limit)).select(
            F.col(key), F.lit(c).alias("column_name"), F.char_length(c).cast("int").alias("length")
        )
        for c in columns
    )
