"""Select accounting rows for staging and reject those that violate its constraints."""

from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_compact, col, length, lit, struct, when

from ledgerflow.functions.flags import mark_pending
from ledgerflow.model.entities import DEFAULT_RULES, Entity, Rules
from ledgerflow.operators.keyed import Order, semi_join, anti_join
from ledgerflow.operators.ordered import numbered

PROBLEMS_TYPE = "array<struct<column_name: string, problem: string, value_length: int>>"


class ValidationResult(NamedTuple):
    """Valid rows mapped to the staging schema, and rejected source rows with their `problems`."""

    admitted: DataFrame
    refused: DataFrame


def is_invalid(entity: Entity) -> Column:
    """Return whether a source row violates a staging not-null or length constraint. Never null."""
    return reduce(or_, (violated for _, _, violated in _constraint_checks(entity)))


def validate_rows(
    df: DataFrame,
    entity: Entity,
    rules: Rules = DEFAULT_RULES,
    keep: tuple[str, ...] = (),
) -> ValidationResult:
    """Validate rows against staging's not-null and length constraints. Invalid rows do not block valid ones."""
    checks = _constraint_checks(entity)
    invalid = is_invalid(entity)
    problems = array_compact(
        array(
            *(
                when(violated, _problem_struct(name, code))
                for name, code, violated in checks
            )
        )
    )
    return ValidationResult(
        admitted=entity.to_staged(df.filter(~invalid), rules, keep),
        refused=df.filter(invalid).withColumn("problems", problems),
    )


def unstaged_rows(
    source_df: DataFrame,
    staged_df: DataFrame,
    entity: Entity,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return in-scope source rows whose key is not yet staged. A backfill never updates existing rows."""
    in_scope_df = source_df.filter(
        entity.in_backfill_scope(rules) & col(entity.source_key).isNotNull()
    )
    return anti_join(in_scope_df, staged_df, entity.source_key, entity.staged_key)


def validate_backfill(
    source_df: DataFrame,
    staged_df: DataFrame,
    entity: Entity,
    rules: Rules = DEFAULT_RULES,
) -> ValidationResult:
    """Return the rows a backfill would load and reject, for reports that need one of the two sets."""
    return validate_rows(
        unstaged_rows(source_df, staged_df, entity, rules), entity, rules
    )


def screen_changes(
    changes_df: DataFrame, entity: Entity, rules: Rules = DEFAULT_RULES
) -> ValidationResult:
    """Validate in-scope changes. Valid rows keep `change_seq` and `arrived_at`; rejected rows are deduplicated."""
    in_scope_df = changes_df.filter(entity.in_capture_scope(rules))
    valid_df, rejected_df = validate_rows(
        in_scope_df, entity, rules, keep=("change_seq", "arrived_at")
    )
    return ValidationResult(valid_df, rejected_df.dropDuplicates(["change_seq"]))


def loadable_due_dates(
    due_dates_df: DataFrame, staged_invoices_df: DataFrame
) -> DataFrame:
    """Return the due dates to backfill: distinct rows that belong to a staged invoice."""
    return semi_join(
        due_dates_df, staged_invoices_df, "invoice_sage_id", "sage_id"
    ).distinct()


def prepare_inserts(
    df: DataFrame, last_id: int, order: Order = ()
) -> tuple[DataFrame, int]:
    """Assign mapped rows consecutive ids after `last_id` and mark them pending. Also returns the new last id."""
    df, last_id = numbered(df, "id", order, after=last_id)
    return mark_pending(df), last_id


def _constraint_checks(entity: Entity) -> list[tuple[str, str, Column]]:
    """Return the column name, error code and non-null violation condition for each staging constraint."""
    missing = [(name, "missing", col(name).isNull()) for name in entity.required]
    too_long = [
        (name, "too_long", (length(name) > width).eqNullSafe(True))
        for name, width in entity.widths.items()
    ]
    return missing + too_long


def _problem_struct(name: str, code: str) -> Column:
    return struct(
        lit(name).alias("column_name"),
        lit(code).alias("problem"),
        length(name).alias("value_length"),
    )
