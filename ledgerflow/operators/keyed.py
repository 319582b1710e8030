"""Skew-tolerant joins and deduplication by key.

The lookup side is always reduced to one row per key first, with map-side partial aggregation, so
duplicate keys never multiply rows. The other side may be arbitrarily skewed: adaptive query execution
(AQE) splits its skewed partitions. No broadcast is forced; Spark chooses one by size.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, max_by, row_number, struct

type Keys = str | Sequence[str]
type Order = Sequence[Column | str]


def names(keys: Keys) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def first_per_key(
    df: DataFrame, keys: Keys, order_by: Order, limit: int = 1
) -> DataFrame:
    """Return the first `limit` rows for each key in the given order.

    For limits of up to 1,000 rows per key, Spark also applies the limit before the shuffle, so each
    input partition shuffles at most `limit` rows of a hot key.
    """
    rank = row_number().over(Window.partitionBy(*names(keys)).orderBy(*order_by))
    return df.withColumn("_rank", rank).filter(f"_rank <= {limit}").drop("_rank")


def latest_per_key(df: DataFrame, keys: Keys, order_col: str) -> DataFrame:
    """Return the row with the highest `order_col` for each key. Tied rows must be exact duplicates."""
    return first_per_key(df, keys, [desc(order_col)])


def latest_per_key_with_aggregates(
    df: DataFrame, keys: Keys, order_col: str, **aggregates: Column
) -> DataFrame:
    """Like `latest_per_key`, but also compute `aggregates` over all rows of each key."""
    agg_exprs = {"_latest": max_by(struct(*df.columns), order_col), **aggregates}
    aggregated_df = df.groupBy(*names(keys)).agg(
        *(expr.alias(name) for name, expr in agg_exprs.items())
    )
    return aggregated_df.select("_latest.*", *aggregates)


def lookup(
    df: DataFrame, lookup_df: DataFrame, on: Keys, how: str = "left"
) -> DataFrame:
    """Join `df` to `lookup_df`, which must have at most one row per join key. Null keys never match.

    Spark splits a skewed join only if both sides come directly from a shuffle. An aggregate that is
    already partitioned by the join key does not, so the hot key would stay in one task. The null-safe
    condition requires a different partitioning from the aggregate, which reshuffles its small result
    and enables the skew join optimisation.
    """
    aliases = {name: f"_matched_{name}" for name in names(on)}
    lookup_df = lookup_df.filter(
        " AND ".join(f"`{name}` IS NOT NULL" for name in aliases)
    ).withColumnsRenamed(aliases)
    condition = " AND ".join(
        f"`{name}` <=> `{alias}`" for name, alias in aliases.items()
    )
    return df.join(lookup_df, F.expr(condition), how).drop(*aliases.values())


def semi_join(
    df: DataFrame, other: DataFrame, on: Keys, other_on: Keys | None = None
) -> DataFrame:
    """Return the rows whose join key `on` exists in `other`. Pass `other_on` if it is named differently there."""
    return lookup(df, _distinct_keys(other, on, other_on), on, "left_semi")


def anti_join(
    df: DataFrame, other: DataFrame, on: Keys, other_on: Keys | None = None
) -> DataFrame:
    """Return the rows whose join key is null or does not exist in `other`."""
    return lookup(df, _distinct_keys(other, on, other_on), on, "left_anti")


def with_key_flag(
    df: DataFrame,
    flag_col: str,
    other: DataFrame,
    on: Keys,
    other_on: Keys | None = None,
) -> DataFrame:
    """Add a boolean column `flag_col` indicating whether the row's join key exists in `other`."""
    flagged_keys_df = _distinct_keys(other, on, other_on).withColumn(
        flag_col, lit(True)
    )
    return lookup(df, flagged_keys_df, on).withColumn(
        flag_col, col(flag_col).isNotNull()
    )


def _distinct_keys(other: DataFrame, on: Keys, other_on: Keys | None) -> DataFrame:
    return other.select(*names(other_on or on)).toDF(*names(on)).distinct()
