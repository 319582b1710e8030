"""One-pass estimates from mergeable sketches, for sizing loads without shuffling the rows."""

from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    spark_partition_id,
    to_date,
    trunc,
    when,
    xxhash64,
)

from ledgerflow.delivery.receivers import TIMEOUT_SECONDS
from ledgerflow.model.entities import DEFAULT_RULES, DUE_DATES, Rules
from ledgerflow.operators.periods import group_by_period
from ledgerflow.sources.scratch import materialize

# 2^14 HyperLogLog buckets give a standard error of 0.8%.
_LOG2_BUCKETS = 14
# Quantile rank error is at most 1/2000 of the row count.
_QUANTILE_ACCURACY = 2000
# Merge frequent-items sketches in this many groups, so no single task merges the sketches of every input split.
_MERGE_GROUPS = 256


def estimate_active_customers(
    entries: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count in-scope due dates and estimate their distinct customers and invoices by month, year and overall."""

    def build_sketch(col_name: str) -> Column:
        # Hash the values first, because the sketch ignores empty strings.
        return hll_sketch_agg(
            when(col(col_name).isNotNull(), xxhash64(col_name)), _LOG2_BUCKETS
        )

    def estimate_distinct(col_name: str) -> Column:
        return hll_sketch_estimate(
            hll_union_agg(col_name, allowDifferentLgConfigK=True)
        ).alias(col_name)

    monthly = (
        entries.filter(DUE_DATES.in_backfill_scope(rules))
        .groupBy(trunc("ec_echeance", "month").alias("month"))
        .agg(
            count("*").alias("entry_rows"),
            build_sketch("ct_num").alias("customers"),
            build_sketch("ec_piece").alias("invoices"),
        )
    )
    entry_rows = coalesce(F.sum("entry_rows"), lit(0)).alias("entry_rows")
    return group_by_period(monthly).agg(
        entry_rows, estimate_distinct("customers"), estimate_distinct("invoices")
    )


def estimate_request_latency(
    request_log: DataFrame, timeout_seconds: float = TIMEOUT_SECONDS
) -> DataFrame:
    """Compute exact request and timeout counts, maximum latency and approximate percentiles per entity and day."""
    percentiles = (50, 95, 99)
    estimates = percentile_approx(
        "duration_ms", [value / 100 for value in percentiles], _QUANTILE_ACCURACY
    )
    return (
        request_log.filter("duration_ms IS NOT NULL")
        .groupBy("entity", to_date("sent_at").alias("sent_day"))
        .agg(
            count("*").alias("requests"),
            count_if(col("duration_ms") >= timeout_seconds * 1000).alias("timeouts"),
            F.max("duration_ms").alias("max_ms"),
            *(
                estimates[index].alias(f"p{value}_ms")
                for index, value in enumerate(percentiles)
            ),
        )
    )


def find_heavy_hitter_accounts(
    entries: DataFrame, min_share: float = 0.002
) -> DataFrame:
    """Return every account with more than `min_share` of the ledger's rows, and none with less than half that share.

    A frequent-items sketch finds the top-k accounts in each group of input splits, and their counts are
    summed. A sketch with m counters undercounts any account by at most 7/m of its rows, and truncating to
    the top k by at most 1/k. Each error is capped at a quarter of `min_share`, and the filter threshold
    lies midway between `min_share / 2` and `min_share`.
    """
    max_error = min_share / 4
    top_accounts = expr(
        f"approx_top_k(ct_num, {ceil(1 / max_error)}, {ceil(7 / max_error)})"
    )
    groups = materialize(
        entries.filter("ct_num IS NOT NULL")
        .select("ct_num", (spark_partition_id() % _MERGE_GROUPS).alias("merge_group"))
        .groupBy("merge_group")
        .agg(top_accounts.alias("leaders"), count("*").alias("seen"))
    )
    total_rows = groups.agg(F.sum("seen")).first()[0] or 0
    return (
        groups.select(inline("leaders").alias("ct_num", "estimate"))
        .groupBy("ct_num")
        .agg(
            F.sum("estimate").alias("entry_rows"),
            lit(total_rows).cast("bigint").alias("total_rows"),
        )
        .filter(col("entry_rows") > total_rows * (min_share - max_error))
    )
