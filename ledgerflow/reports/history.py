"""History reports built from the change feeds, since staging overwrites earlier values."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    count,
    count_if,
    datediff,
    desc,
    expr,
    struct,
    to_date,
    when,
)

from ledgerflow.functions.times import timestamp_ntz_literal
from ledgerflow.model.entities import (
    CUSTOMERS,
    DEFAULT_RULES,
    DUE_DATES,
    FEED_NAMES,
    INVOICES,
    Entity,
    Frames,
    Rules,
)
from ledgerflow.operators.frames import union_all, union_labelled
from ledgerflow.operators.keyed import semi_join, anti_join, latest_per_key
from ledgerflow.operators.ordered import (
    lead_values,
    lag_values,
    running_count,
    running_min,
    with_window_measures,
)

TRACKED_CUSTOMER_FIELDS = ("company_name", "credit_limit", "risk_level", "is_active")
SENT_INVOICE_FIELDS = (
    "customer_sage_id",
    "invoice_date",
    "total_amount",
    "reference",
    "created_by",
)
SENT_DUE_DATE_FIELDS = ("invoice_sage_id", "due_date", "amount")


def build_customer_versions(
    account_changes: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Build SCD Type 2 history for each customer. Only a change to a tracked field creates a new version."""
    changes = _get_eligible_changes(
        account_changes, CUSTOMERS, TRACKED_CUSTOMER_FIELDS, rules
    )
    with_prior = with_window_measures(
        changes, "sage_id", ["change_seq"], before=lag_values(*TRACKED_CUSTOMER_FIELDS)
    )
    version_starts = with_prior.filter(
        ~struct(*TRACKED_CUSTOMER_FIELDS).eqNullSafe(col("before"))
    ).drop("before")
    versions = with_window_measures(
        version_starts,
        "sage_id",
        ["change_seq"],
        version_no=running_count(),
        successor=lead_values("changed_at"),
    )
    return versions.select(
        "sage_id",
        col("version_no").cast("int"),
        "change_seq",
        *TRACKED_CUSTOMER_FIELDS,
        col("changed_at").alias("valid_from"),
        col("successor.changed_at").alias("valid_to"),
    )


def source_as_of(
    snapshot: DataFrame, changes: DataFrame, entity: Entity, as_of: datetime
) -> DataFrame:
    """Reconstruct an accounting table just before `as_of`, keeping only the latest image of each key changed so far."""
    key = entity.source_key
    prior_changes = changes.filter(
        col(key).isNotNull() & (col("changed_at") < timestamp_ntz_literal(as_of))
    )
    latest_images = latest_per_key(prior_changes, key, "change_seq")
    return union_all([anti_join(snapshot, prior_changes, key), latest_images]).select(
        *entity.source.columns, "change_seq"
    )


def find_moved_due_dates(
    entry_changes: DataFrame, due_dates: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the changes that reschedule a due date or reassign it to another invoice."""
    changes = _with_prior_image(
        entry_changes, due_dates, DUE_DATES, ("invoice_sage_id", "due_date"), rules
    )
    return changes.filter("image <> prior").select(
        "change_seq",
        col("sage_ecriture_id").alias("ec_no"),
        col("prior.invoice_sage_id").alias("old_invoice"),
        col("invoice_sage_id").alias("new_invoice"),
        col("prior.due_date").alias("old_due_date"),
        col("due_date").alias("new_due_date"),
        datediff("due_date", "prior.due_date").alias("days_moved"),
    )


def summarise_invoice_changes(
    document_changes: DataFrame, invoices: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count daily invoice inserts, updates to payload fields, and no-op updates that leave the payload unchanged."""
    changes = _with_prior_image(
        document_changes, invoices, INVOICES, SENT_INVOICE_FIELDS, rules
    )
    return changes.groupBy(to_date("changed_at").alias("change_day")).agg(
        count_if(col("prior").isNull()).alias("inserts"),
        count_if(col("image") != col("prior")).alias("real_updates"),
        count_if(col("image") == col("prior")).alias("needless_updates"),
    )


def summarise_entry_changes(
    entry_changes: DataFrame, due_dates: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count daily ledger changes by effect. Only a due date's invoice, date and amount are sent to the receiver."""
    fields = tuple(
        name for name in DUE_DATES.business_columns if name != DUE_DATES.staged_key
    )
    effect = (
        when(col("prior").isNull(), "insert")
        .when(
            expr(
                " OR ".join(f"{name} <> prior.{name}" for name in SENT_DUE_DATE_FIELDS)
            ),
            "sent_fields",
        )
        .when(expr("image <> prior"), "unsent_fields")
        .otherwise("nothing")
    )
    changes = _with_prior_image(entry_changes, due_dates, DUE_DATES, fields, rules)
    by_day = changes.groupBy(
        to_date("changed_at").alias("change_day"), effect.alias("effect")
    )
    return by_day.agg(count("*").alias("changes"))


def find_out_of_order_changes(feeds: Frames) -> DataFrame:
    """Return changes that arrived after a newer change to the same key, with the first newer change's arrival time."""

    def select_arrivals(entity: Entity) -> DataFrame:
        key = col(entity.source_key)
        keyed = feeds[entity].filter(key.isNotNull())
        return keyed.select(
            "change_seq", key.cast("string").alias("business_key"), "arrived_at"
        )

    changes = union_labelled(
        "feed_name", {FEED_NAMES[entity]: select_arrivals(entity) for entity in feeds}
    ).distinct()
    with_min_arrival = with_window_measures(
        changes,
        ["feed_name", "business_key"],
        [desc("change_seq")],
        overtaken_at=running_min("arrived_at"),
    )
    return with_min_arrival.filter("overtaken_at < arrived_at")


def _get_eligible_changes(
    changes: DataFrame, entity: Entity, fields: tuple[str, ...], rules: Rules
) -> DataFrame:
    """Return deduplicated in-scope changes with no null required fields, mapped to the staging key and `fields`."""
    eligible = changes.filter(entity.in_capture_scope(rules)).dropna(
        subset=list(entity.required)
    )
    mapped = entity.to_staged(eligible, rules, keep=("change_seq", "changed_at"))
    return mapped.select(
        entity.staged_key, "change_seq", "changed_at", *fields
    ).distinct()


def _with_prior_image(
    feed: DataFrame,
    staged: DataFrame,
    entity: Entity,
    fields: tuple[str, ...],
    rules: Rules,
) -> DataFrame:
    """Return each change with structs of `fields` after (`image`) and before it (`prior`, null for a new key).

    A key's staged rows sort by id ahead of its changes, so its first change takes `prior` from the latest staged row.
    """
    key = entity.staged_key
    changes = _get_eligible_changes(feed, entity, fields, rules)
    baseline = semi_join(staged, feed, key, entity.source_key).select(
        key, "id", *fields
    )
    order_by = [asc_nulls_first("change_seq"), "id"]
    timeline = with_window_measures(
        union_all([changes, baseline]), key, order_by, prior=lag_values(*fields)
    )
    return timeline.filter("change_seq IS NOT NULL").withColumn(
        "image", struct(*fields)
    )
