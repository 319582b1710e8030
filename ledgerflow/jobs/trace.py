"""Report on a delivery using the store snapshots taken before and after it."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    arrays_zip,
    col,
    collect_list,
    count,
    count_if,
    explode,
    inline,
    lit,
    sort_array,
    when,
)

from ledgerflow.delivery.answers import (
    acceptances,
    accepted_keys,
    with_accepted_flag,
    with_parsed_responses,
)
from ledgerflow.functions.flags import is_pending
from ledgerflow.jobs.settle import apply_pending_responses
from ledgerflow.jobs.state import read_staging_tables
from ledgerflow.model.entities import DUE_DATES, ENTITIES
from ledgerflow.model.tables import REQUEST_LOG
from ledgerflow.operators.frames import create_values_df, union_labelled
from ledgerflow.operators.keyed import with_key_flag
from ledgerflow.sources.store import Snapshot, Store
from ledgerflow.staging.overview import union_staging_tables


@dataclass(frozen=True)
class DeliveryTrace:
    """Snapshots before and after a delivery. `staged_df` arguments use the schema of `union_staging_tables`."""

    before: Snapshot
    after: Snapshot

    def requests(self) -> DataFrame:
        """Return the requests logged between the two snapshots."""
        return self.after.read(REQUEST_LOG).filter(
            col("logged_in_version") > self.before.version
        )

    def outcomes(self) -> DataFrame:
        """Return one row per request with its status and the counts of rows sent and keys accepted."""
        return with_parsed_responses(self.requests()).select(
            "request_id",
            "entity",
            "http_status",
            "error_text",
            "succeeded",
            array_size("sent_keys").alias("rows_sent"),
            array_size(accepted_keys()).alias("keys_accepted"),
        )

    def with_posted(self, staged_df: DataFrame) -> DataFrame:
        """Add a `posted` flag indicating whether the row was sent in any of the requests."""
        requests_df = self.requests()
        sent_ids_df = requests_df.select("entity", explode("sent_ids").alias("id"))
        due_date_ids_df = requests_df.select(
            lit(DUE_DATES.name), explode("due_date_ids")
        )
        return with_key_flag(
            staged_df, "posted", sent_ids_df.union(due_date_ids_df), ["entity", "id"]
        )

    def with_accepted(self, staged_df: DataFrame) -> DataFrame:
        """Add an `accepted` flag indicating whether any of the responses accepted the row's key."""
        return with_accepted_flag(staged_df, acceptances(self.requests()))

    def deletions(self) -> DataFrame:
        """Summarise one delete-mode cycle: the initial, posted, deleted and remaining rows per table."""
        before_df = self.with_accepted(
            self.with_posted(union_staging_tables(read_staging_tables(self.before)))
        )
        entities_df = create_values_df(
            self.after.spark, "entity", [entity.name for entity in ENTITIES]
        )
        combined_df = union_labelled(
            "time",
            {
                "before": before_df,
                "after": union_staging_tables(read_staging_tables(self.after)),
                "always": entities_df,
            },
        )
        is_remaining = col("time") == "after"
        return combined_df.groupBy("entity").agg(
            count_if(col("time") == "before").alias("rows_before"),
            count_if("posted").alias("rows_posted"),
            sort_array(collect_list(when(col("accepted"), col("id")))).alias(
                "deleted_ids"
            ),
            count_if(is_remaining).alias("rows_after"),
            count_if(is_remaining & is_pending()).alias("pending_after"),
        )

    def attempts(self) -> DataFrame:
        """Return the first cycle, attempt count and acceptance status of each posted row.

        Assumes each cycle was logged in its own store version, as `run_cycles` does.
        """
        cycle = (
            (col("logged_in_version") - self.before.version).cast("int").alias("cycle")
        )
        posted_df = (
            self.requests()
            .select(
                "entity",
                cycle,
                inline(arrays_zip("sent_ids", "sent_keys")).alias("id", "sage_id"),
            )
            .groupBy("entity", "id", "sage_id")
            .agg(
                F.min("cycle").alias("first_cycle"),
                count("*").cast("int").alias("attempts"),
            )
        )
        return self.with_accepted(
            posted_df.withColumn("posted_as", col("entity"))
        ).drop("posted_as")


def trace_delivery(store: Store, deliver: Callable[[], object]) -> DeliveryTrace:
    """Run `deliver` and return its trace. Pending responses from an earlier run are applied first."""
    apply_pending_responses(store)
    before = store.latest()
    deliver()
    return DeliveryTrace(before, store.latest())
