"""Row-level cleaning operators: NULL filters, winners per key, rejects, new keys.

Winners per key are chosen with ``min_by`` / ``max_by`` over a struct rather
than a ``row_number`` window: the aggregate combines map-side, so a key that
holds a large share of the rows (a walk-in customer account, say) is reduced
in every task before the shuffle instead of landing whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def drop_null_rows(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with NULL (or NaN) in any of the columns.

    Written as explicit ``isNotNull`` predicates as well, which the optimizer
    pushes into file and JDBC scans, unlike ``dropna`` alone.
    """
    cols = list(subset or df.columns)
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return df.filter(cond).dropna(how="any", subset=cols)


def filter_non_empty(df: DataFrame, column: str) -> DataFrame:
    """Keep rows whose column is neither NULL nor ``''`` (no trimming)."""
    c = F.col(column)
    return df.filter(c.isNotNull() & (c != F.lit("")))


def _pick_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column], pick) -> DataFrame:
    keys = list(keys)
    payload = [c for c in df.columns if c not in keys]
    order_cols = [F.col(o) if isinstance(o, str) else o for o in order]
    chosen = pick(F.struct(*[F.col(c) for c in payload]), F.struct(*order_cols)).alias("_row")
    return df.groupBy(*keys).agg(chosen).select(*keys, *[F.col(f"_row.{c}").alias(c) for c in payload])


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column]) -> DataFrame:
    """One row per key: the row with the smallest ``order`` (first write wins)."""
    return _pick_per_key(df, keys, order, F.min_by)


def last_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column]) -> DataFrame:
    """One row per key: the row with the greatest ``order`` (latest correction wins)."""
    return _pick_per_key(df, keys, order, F.max_by)


def split_rejects(df: DataFrame, reason: Column | str = "reject_reason") -> tuple[DataFrame, DataFrame]:
    """Split on a reason column: rows without a reason are valid, the rest rejected."""
    r = F.col(reason) if isinstance(reason, str) else reason
    return df.filter(r.isNull()), df.filter(r.isNotNull())


def data_lines(df: DataFrame) -> DataFrame:
    """Drop line 1 of every file, its header."""
    return df.filter(F.col("line_no") != F.lit(1))
