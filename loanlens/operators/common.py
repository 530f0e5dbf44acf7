"""Join helpers: every link between tables matches on the tenant as well as the key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


# Rows whose link is NULL never match a parent, but an equi-join would still
# hash them all to the partition of (user_id, NULL): one task per tenant for
# every unlinked row.  Their join key is spread over this many negative
# values instead; the join condition also requires a non-NULL key, so a
# spread value can never match, whatever the parent ids are.
NULL_KEY_SPREAD = 1024


def link_key(df: DataFrame, key: str | Column) -> Column:
    """Join key for a nullable link: the key itself, or for a NULL key a value
    spread by the row's first column (its id), so unlinked rows are shuffled
    evenly and deterministically."""
    k = F.col(key) if isinstance(key, str) else key
    spread = -1 - F.pmod(F.xxhash64(F.col(df.columns[0])), F.lit(NULL_KEY_SPREAD))
    return F.when(k.isNull(), spread.cast("long")).otherwise(k.cast("long"))


def tenant_link(df: DataFrame, key: str | Column, user: str, parent_key: str) -> Column:
    """Join condition: same tenant and same key, NULL keys spread and never matching."""
    k = F.col(key) if isinstance(key, str) else key
    return (F.col("user_id") == F.col(user)) & (link_key(df, k) == F.col(parent_key)) & k.isNotNull()


def with_parent(df: DataFrame, parent: DataFrame, key: str, fields: dict[str, str],
                parent_key: str | None = None) -> DataFrame:
    """Left-join columns of ``parent`` onto ``df`` by (user_id, key).

    ``fields`` maps output column names to parent column names.  ``parent`` must
    hold at most one row per (user_id, parent_key); rows of ``df`` whose key is
    NULL or names nothing of their tenant get NULLs.
    """
    pk = parent_key or key
    right = parent.select(
        F.col("user_id").alias("__p_user"),
        F.col(pk).cast("long").alias("__p_key"),
        *[F.col(src).alias(out) for out, src in fields.items()],
    )
    return df.join(right, tenant_link(df, key, "__p_user", "__p_key"), "left").drop("__p_user", "__p_key")


def with_parent_struct(df: DataFrame, parent: DataFrame, key: str, name: str,
                       fields: list[str], parent_key: str | None = None) -> DataFrame:
    """Left-join ``parent`` onto ``df`` as one nullable struct column ``name``."""
    pk = parent_key or key
    right = parent.select(
        F.col("user_id").alias("__p_user"),
        F.col(pk).cast("long").alias("__p_key"),
        F.struct(*[F.col(f) for f in fields]).alias(name),
    )
    return df.join(right, tenant_link(df, key, "__p_user", "__p_key"), "left").drop("__p_user", "__p_key")


def semi_on_tenant(df: DataFrame, parent: DataFrame, key: str, parent_key: str | None = None,
                   how: str = "left_semi") -> DataFrame:
    """Rows of ``df`` whose (user_id, key) names (or, with left_anti, does not
    name) a row of ``parent``."""
    pk = parent_key or key
    right = parent.select(F.col("user_id").alias("__p_user"), F.col(pk).alias("__p_key"))
    cond = (F.col("user_id") == F.col("__p_user")) & (F.col(key) == F.col("__p_key"))
    return df.join(right, cond, how)


def named_by(table: DataFrame, batch: DataFrame, keys: dict[str, str | Column]) -> DataFrame:
    """Rows of ``table`` whose columns equal values of some batch row.

    ``keys`` maps columns of ``table`` to columns of ``batch``.  A small batch is
    broadcast to the table here; a left join of the batch to the whole table would
    shuffle the table instead.
    """
    named = batch.select(*[(F.col(v) if isinstance(v, str) else v).alias(f"__b_{k}") for k, v in keys.items()]).dropna()
    match = F.lit(True)
    for k in keys:
        match = match & (F.col(k) == F.col(f"__b_{k}"))
    return table.join(named, match, "left_semi")


def newest_first(created: str = "created_at", key: str = "loan_id") -> list[Column]:
    """Sort order for 'newest first' lists: NULL times first, ties by key descending."""
    return [F.col(created).desc_nulls_first(), F.col(key).desc()]


def dedupe_batch(batch: DataFrame) -> DataFrame:
    """One row per ``seq``: batch rows that share a seq are identical copies."""
    return batch.dropDuplicates(["seq"])
