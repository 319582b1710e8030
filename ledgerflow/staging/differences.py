"""Compare two extracts of an accounting table to detect inserts, updates and deletes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    expr,
    inline,
    lit,
    sha2,
    some,
    sort_array,
    struct,
    to_json,
    unhex,
    when,
)

from ledgerflow.model.entities import DEFAULT_RULES, Entity, Rules
from ledgerflow.model.tables import TOTAL
from ledgerflow.operators.frames import union_labelled
from ledgerflow.operators.keyed import first_per_key, semi_join
from ledgerflow.sources.scratch import materialize
from ledgerflow.staging.admission import is_invalid


def differing_rows(old_df: DataFrame, new_df: DataFrame, entity: Entity) -> DataFrame:
    """Return the distinct rows of each key that changed between extracts, flagged `in_earlier` and `in_later`.

    The comparison is null-safe and ignores rows with a null key. The full extracts are compared by
    row hash, so complete rows are shuffled only for changed keys.
    """
    key = entity.source_key
    columns = list(entity.source.columns)
    combined_df = union_labelled(
        "extract", {"earlier": old_df, "later": new_df}
    ).filter(col(key).isNotNull())
    flags = [
        some(col("extract") == name).alias(f"in_{name}")
        for name in ("earlier", "later")
    ]
    row_hash = unhex(sha2(to_json(struct(*columns)), 256))
    changed_keys_df = materialize(
        combined_df.groupBy(key, row_hash)
        .agg(*flags)
        .filter("in_earlier <> in_later")
        .select(key)
    )
    return materialize(
        semi_join(combined_df, changed_keys_df, key).groupBy(*columns).agg(*flags)
    )


def describe_differences(diff_df: DataFrame, entity: Entity) -> DataFrame:
    """Summarize `differing_rows` per key: `operation`, `changed_columns` for updates, and old and new amounts."""
    business_key = col(entity.source_key).cast("string").alias("business_key")
    fields = array(
        *(
            expr(f"struct('{name}' AS name, string({name}) AS value)")
            for name in entity.source.columns
        )
    )

    def sum_amount(flag: str) -> Column:
        return F.sum(
            when(
                col(flag) & (col("name") == entity.source_amount),
                col(entity.source_amount),
            )
        )

    values_df = (
        diff_df.select(
            business_key, "in_earlier", "in_later", entity.source_amount, inline(fields)
        )
        .groupBy("business_key", "name", "value")
        .agg(
            some("in_earlier").alias("in_earlier"),
            some("in_later").alias("in_later"),
            sum_amount("in_earlier").alias("old_amount"),
            sum_amount("in_later").alias("new_amount"),
        )
    )
    operation = (
        when(~some("in_earlier"), "insert")
        .when(~some("in_later"), "delete")
        .otherwise("update")
    )
    changed_columns = sort_array(
        collect_set(when(col("in_earlier") != col("in_later"), col("name")))
    )
    return values_df.groupBy("business_key").agg(
        operation.alias("operation"),
        when(operation == "update", changed_columns)
        .otherwise(array())
        .alias("changed_columns"),
        *(F.sum(name).cast(TOTAL).alias(name) for name in ("old_amount", "new_amount")),
    )


def classify_changed_keys(
    diff_df: DataFrame, entity: Entity, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return one row per key of `differing_rows`, with `fate` set to staged, quarantined, out_of_scope or deleted.

    If a key has several rows, outcomes take precedence in that order and ties favor new rows.
    """
    in_scope = col("in_later") & entity.in_capture_scope(rules).eqNullSafe(True)
    outcomes = {
        "staged": in_scope & ~is_invalid(entity),
        "quarantined": in_scope,
        "out_of_scope": col("in_later"),
    }
    order = [
        *(condition.desc() for condition in outcomes.values()),
        "in_earlier",
        struct(*entity.source.columns).desc(),
    ]
    outcome = coalesce(
        *(when(condition, name) for name, condition in outcomes.items()), lit("deleted")
    )
    return first_per_key(diff_df, entity.source_key, order).withColumn("fate", outcome)
