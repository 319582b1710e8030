"""Data quality reports: source-to-staging reconciliation, referential integrity and reasons rows are not staged."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    inline,
    lit,
    some,
    sort_array,
    trunc,
    when,
)

from ledgerflow.delivery.answers import acceptances
from ledgerflow.functions.flags import is_synced
from ledgerflow.functions.money import total, sum_if
from ledgerflow.model.entities import (
    CUSTOMERS,
    DEFAULT_RULES,
    DUE_DATES,
    INVOICES,
    POSTED_ENTITIES,
    Entity,
    Frames,
    Rules,
    ScopeCheck,
    entry_invoice_key,
)
from ledgerflow.model.tables import TOTAL
from ledgerflow.operators.frames import union_labelled
from ledgerflow.operators.keyed import (
    semi_join,
    anti_join,
    latest_per_key,
    with_key_flag,
)
from ledgerflow.operators.periods import group_by_period
from ledgerflow.sources.scratch import materialize
from ledgerflow.staging.admission import validate_rows, validate_backfill

# Staging columns mapped from the accounting source, excluding the key and constants.
COMPARED_FIELDS = {
    CUSTOMERS: (
        "company_name",
        "contact_name",
        "email",
        "phone",
        "address",
        "payment_delay",
        "credit_limit",
        "risk_level",
        "notes",
        "is_active",
    ),
    DUE_DATES: (
        "invoice_sage_id",
        "customer_sage_id",
        "due_date",
        "amount",
        "status_regle",
        "montant_regle",
        "date_regle",
        "reference",
    ),
}


def find_invalid_rows(
    source_df: DataFrame, entity: Entity, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return in-scope source rows that fail staging validation, with all their columns plus `problems`."""
    return validate_rows(
        source_df.filter(entity.in_capture_scope(rules)), entity, rules
    ).refused


def explode_validation_errors(
    rejected: Frames, keep: tuple[str, ...] = ()
) -> DataFrame:
    """Return one row per rejected row and invalid column."""

    def explode_errors(entity: Entity) -> DataFrame:
        key = col(entity.source_key).cast("string").alias("business_key")
        return rejected[entity].select(*keep, key, inline("problems"))

    return union_labelled(
        "entity", {entity.name: explode_errors(entity) for entity in rejected}
    )


def build_backfill_funnel(
    sources: Frames, staging: Frames, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Aggregate source row counts and amounts by first failed backfill rule, or 'candidate' if all pass."""

    def build_entity_funnel(entity: Entity) -> DataFrame:
        key = col(entity.source_key)
        exclusion_reason = _first_failed_check(
            [*entity.scope_tests(rules), ScopeCheck("no_key", key.isNotNull())]
        )
        source_df = sources[entity].withColumn("outcome", exclusion_reason)
        # Filter out excluded rows before the joins.
        in_scope_df = source_df.filter(
            entity.in_backfill_scope(rules) & key.isNotNull()
        )
        in_scope_df = with_key_flag(
            in_scope_df,
            "is_staged",
            staging[entity],
            entity.source_key,
            entity.staged_key,
        )
        checks = [ScopeCheck("staged", ~col("is_staged"))]
        if entity is DUE_DATES:
            in_scope_df = in_scope_df.withColumn("sage_id", entry_invoice_key())
            in_scope_df = with_key_flag(
                in_scope_df, "has_invoice", staging[INVOICES], "sage_id"
            )
            checks.append(ScopeCheck("no_invoice", col("has_invoice")))
        in_scope_df = in_scope_df.withColumn(
            "outcome", coalesce(_first_failed_check(checks), lit("candidate"))
        )
        return (
            in_scope_df.unionByName(
                source_df.filter("outcome IS NOT NULL"), allowMissingColumns=True
            )
            .groupBy("outcome")
            .agg(
                count("*").alias("row_count"),
                total(entity.source_amount).alias("amount"),
            )
        )

    return union_labelled(
        "entity", {entity.name: build_entity_funnel(entity) for entity in sources}
    )


def find_capture_only_keys(feeds: Frames, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return keys whose latest change is staged by change capture but excluded from backfill, with the failed rule."""

    def find_entity_keys(entity: Entity) -> DataFrame:
        changes_df = feeds[entity].filter(entity.in_capture_scope(rules))
        checked_df = changes_df.withColumn(
            "reason", _first_failed_check(entity.scope_tests(rules))
        )
        valid_df = validate_rows(
            checked_df, entity, rules, keep=("change_seq", "reason")
        ).admitted
        latest_df = latest_per_key(valid_df, entity.staged_key, "change_seq").filter(
            "reason IS NOT NULL"
        )
        return latest_df.select(
            entity.staged_key,
            "change_seq",
            "reason",
            col(entity.staged_amount).alias("amount"),
        )

    return union_labelled(
        "entity", {entity.name: find_entity_keys(entity) for entity in POSTED_ENTITIES}
    )


def find_delivered_unstaged_keys(
    sources: Frames, staging: Frames, log_df: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return keys already accepted by the receiver that a backfill would restage and therefore resend."""
    backfill_keys = {
        entity.name: validate_backfill(
            sources[entity], staging[entity], entity, rules
        ).admitted.select("sage_id")
        for entity in POSTED_ENTITIES
    }
    keys_df = (
        union_labelled("entity", backfill_keys)
        .groupBy("entity", "sage_id")
        .agg(count("*").alias("source_rows"))
    )
    delivered_df = (
        acceptances(log_df)
        .groupBy("entity", "sage_id")
        .agg(F.max("sent_at").alias("last_accepted_at"))
    )
    return keys_df.join(delivered_df, ["entity", "sage_id"])


def compute_invoice_control_totals(
    documents_df: DataFrame, invoices_df: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute source, staged and synced invoice counts and amounts by month, by year and overall."""
    combined_df = _union_source_and_staged(
        INVOICES.to_staged(
            documents_df.filter(INVOICES.in_backfill_scope(rules)), rules
        ),
        invoices_df,
    )
    conditions = {
        "source": col("side") == "source",
        "staged": col("side") == "staged",
        "synced": is_synced(),
    }
    monthly_df = combined_df.groupBy(
        trunc("invoice_date", "month").alias("month"), "side", "synced"
    ).agg(count("*").alias("row_count"), F.sum("total_amount").alias("amount"))
    aggregates = []
    for name, condition in conditions.items():
        row_count = coalesce(F.sum(when(condition, col("row_count"))), lit(0))
        aggregates += [
            row_count.alias(f"{name}_rows"),
            sum_if(condition, "amount").alias(f"{name}_amount"),
        ]
    gap = col("source_amount") - col("staged_amount")
    return (
        group_by_period(monthly_df).agg(*aggregates).withColumn("gap", gap.cast(TOTAL))
    )


def drifted_fields(
    source_df: DataFrame,
    staged_df: DataFrame,
    entity: Entity,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return drifted customer or due date rows, listing the fields whose value matches no source row for the key.

    Keys whose staged rows all match a source row are filtered out first, so only the rest are exploded by field.
    """
    key = entity.staged_key
    compared_cols = COMPARED_FIELDS[entity]
    expected_df = entity.to_staged(source_df, rules)
    versions_df = (
        _union_source_and_staged(expected_df, staged_df)
        .groupBy(key, *compared_cols)
        .agg(expr("some(side = 'source') AS known"))
    )
    candidate_keys_df = materialize(
        versions_df.groupBy(key)
        .agg(expr("some(known) AND some(NOT known) AS mixed"))
        .filter("mixed")
    )
    # Wrap values in structs so the comparison is null-safe.
    fields = array(
        *(
            expr(f"struct('{name}' AS name, string({name}) AS value)")
            for name in compared_cols
        )
    )
    source_fields_df = semi_join(expected_df, candidate_keys_df, key).select(
        key, explode(fields).alias("field")
    )
    staged_fields_df = semi_join(staged_df, candidate_keys_df, key).select(
        "id", key, "synced", explode(fields).alias("field")
    )
    return (
        anti_join(staged_fields_df, source_fields_df, [key, "field"])
        .groupBy("id", key, "synced")
        .agg(sort_array(collect_list("field.name")).alias("drifted_fields"))
    )


def find_drifted_invoices(
    documents_df: DataFrame, invoices_df: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return invoice numbers that are 'missing' from staging, or staged but 'deleted', 'out_of_scope' or 'stale'."""
    source_df = documents_df.filter("do_piece IS NOT NULL").withColumn(
        "in_scope", INVOICES.in_backfill_scope(rules)
    )
    expected_df = INVOICES.to_staged(source_df, rules, keep=("in_scope",))
    combined_df = _union_source_and_staged(
        expected_df, invoices_df.fillna({"reference": ""})
    )
    versions_df = combined_df.groupBy(
        "sage_id", "customer_sage_id", "invoice_date", "total_amount", "reference"
    ).agg(
        count_if(col("side") == "source").alias("source_rows"),
        count_if(col("side") == "staged").alias("staged_rows"),
        some(col("in_scope").eqNullSafe(True)).alias("in_scope"),
        some(is_synced()).alias("delivered"),
    )
    by_invoice_df = versions_df.groupBy("sage_id").agg(
        F.sum("source_rows").alias("source_rows"),
        F.sum("staged_rows").alias("staged_rows"),
        some("in_scope").alias("in_scope"),
        some("delivered").alias("delivered"),
        some(col("in_scope") != (col("staged_rows") > 0)).alias("differs"),
    )
    finding = (
        when(col("staged_rows") == 0, "missing")
        .when(col("source_rows") == 0, "deleted")
        .when(~col("in_scope"), "out_of_scope")
        .otherwise("stale")
    )
    drifted_df = by_invoice_df.filter("differs")
    return drifted_df.select(
        "sage_id", finding.alias("finding"), "source_rows", "staged_rows", "delivered"
    )


def find_orphan_rows(staging: Frames) -> DataFrame:
    """Return one row per referential integrity violation in staged invoices and due dates."""
    customers_df = staging[CUSTOMERS]
    invoices_df = staging[INVOICES]
    due_dates_df = staging[DUE_DATES]

    def find_violations(
        df: DataFrame, entity: Entity, conditions: dict[str, str]
    ) -> DataFrame:
        df = with_key_flag(
            df, "has_customer", customers_df, "customer_sage_id", "sage_id"
        )
        violations = (
            when(expr(condition), name)
            for name, condition in {
                "no_customer": "NOT has_customer",
                **conditions,
            }.items()
        )
        problem = explode(array_compact(array(*violations))).alias("problem")
        return df.select(
            "id", problem, "customer_sage_id", col(entity.staged_amount).alias("amount")
        )

    headers_df = with_key_flag(
        invoices_df, "has_due_date", due_dates_df, "sage_id", "invoice_sage_id"
    )
    lines_df = with_key_flag(
        due_dates_df, "has_invoice", invoices_df, "invoice_sage_id", "sage_id"
    )
    lines_df = with_key_flag(
        lines_df,
        "same_customer",
        invoices_df,
        ["invoice_sage_id", "customer_sage_id"],
        ["sage_id", "customer_sage_id"],
    )
    line_conditions = {
        "no_invoice": "NOT has_invoice",
        "other_customer": "has_invoice AND NOT same_customer",
    }
    return union_labelled(
        "entity",
        {
            INVOICES.name: find_violations(
                headers_df, INVOICES, {"no_due_date": "NOT has_due_date"}
            ),
            DUE_DATES.name: find_violations(lines_df, DUE_DATES, line_conditions),
        },
    )


def _first_failed_check(checks: list[ScopeCheck]) -> Column:
    return coalesce(
        *(when(~check.passes.eqNullSafe(True), check.failure) for check in checks)
    )


def _union_source_and_staged(
    mapped_source_df: DataFrame, staged_df: DataFrame
) -> DataFrame:
    return union_labelled("side", {"source": mapped_source_df, "staged": staged_df})
