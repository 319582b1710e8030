"""Mix sources to target weights with weighted fair queueing, using only DataFrame operations.

Each source is a queue of its documents, reshuffled on every pass. A document's virtual finish time is
`cumulative source words / source target`. Sorting all queues by that time interleaves them so that
every segment of the mix has the target proportions, and the mix is truncated at the budget. Running
totals are computed over range partitions, so neither a dominant source nor millions of small ones
end up in one task.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    regexp_count,
    sequence,
    struct,
    to_json,
    xxhash64,
)

from ledgerflow.llm.documents import broadcast_if_small, document_key
from ledgerflow.operators.keyed import first_per_key, lookup
from ledgerflow.operators.ordered import numbered, running_sum, with_window_measures
from ledgerflow.sources.scratch import materialize

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"


@dataclass(frozen=True)
class MixConfig:
    # Weights for the sources in code point order, nulls last. The sequence repeats if there are more sources.
    weights: Sequence[float]
    # The size of the mix, as a multiple of the corpus size.
    budget: float = 1.0
    # Maximum number of times a document is sampled. A source's shortfall is redistributed to the others by weight.
    max_passes: int = 1
    seed: int = 0

    def __post_init__(self):
        if min(self.weights, default=0) <= 0 or self.budget < 0 or self.max_passes < 1:
            raise ValueError(
                "A recipe needs positive weights, at least one pass, and a budget that is not negative"
            )


@dataclass(frozen=True)
class MixPlan:
    # One row per input row: `doc_id`, the word counts `size`, `source_size`, `target` and `taken`, and `key`.
    shares: DataFrame
    # One row per sampled document: `doc_id`, `size`, `pass`, `position` (its word offset in the mix) and `key`.
    schedule: DataFrame


def plan_mix(
    documents: DataFrame, config: MixConfig, size: Column | None = None
) -> MixPlan:
    """Plan which documents go into the mix, how often and in which order. Requires a `source` column.

    `size` defaults to the word count, split on ASCII whitespace. Documents are never truncated, each source
    ends within one document of its target, and the budget is never exceeded. Null is treated as its own source.
    Null, empty and blank texts have size 0 and are skipped. Duplicate rows are scheduled separately.
    The result is deterministic for the given rows and seed, regardless of input order or partitioning.
    """
    size = regexp_count("text", lit(_WORD_PATTERN)) if size is None else size
    queue = struct(isnull("source").alias("unnamed"), "source").alias("queue")
    doc_sizes = documents.select(
        document_key(), queue, coalesce(size, lit(0)).cast("long").alias("size")
    )
    doc_sizes = materialize(doc_sizes.withColumn("row", monotonically_increasing_id()))
    targets, budget = _compute_source_targets(doc_sizes, config)
    docs_with_targets = materialize(lookup(doc_sizes, targets, "queue"))
    schedule = _build_schedule(docs_with_targets, budget, config)
    sampled_sizes = schedule.groupBy("row").agg(F.sum("size").alias("taken"))
    shares = docs_with_targets.join(sampled_sizes, "row", "left").fillna(0, "taken")
    return MixPlan(
        shares.select("key.doc_id", "size", "source_size", "target", "taken", "key"),
        schedule.select("key.doc_id", "size", "pass", "position", "key"),
    )


def mix_documents(
    documents: DataFrame, config: MixConfig, size: Column | None = None
) -> DataFrame:
    """Return the documents selected by `plan_mix`, repeated and ordered as scheduled, preserving all columns."""
    positions = plan_mix(documents, config, size).schedule.select("key", "position")
    keyed = documents.select(document_key(), struct("*").alias("document"))
    if not keyed.groupBy("key.doc_id").count().filter("count > 1").isEmpty():
        # Duplicate rows share a join key, so deduplicate first to avoid join fan-out.
        keyed = first_per_key(keyed, "key", [to_json("document")])
    return (
        keyed.join(broadcast_if_small(positions), "key")
        .orderBy("position")
        .select("document.*")
    )


def _compute_source_targets(
    doc_sizes: DataFrame, config: MixConfig
) -> tuple[DataFrame, float]:
    """Return each source's target, `min(level * weight, capacity)`, and the total budget.

    Uses water-filling: sources saturate in order of capacity per weight. Assuming that all sources before a
    given one are saturated yields a lower bound on the level, and the maximum of these bounds is the level.
    """
    sources, _ = numbered(
        doc_sizes.groupBy("queue").agg(F.sum("size").alias("source_size")),
        "number",
        ["queue"],
    )
    weights = lit([float(weight) for weight in config.weights])
    weight = weights[((col("number") - 1) % len(config.weights)).cast("int")]
    capacity = col("source_size") * config.max_passes
    total_size, total_weight = sources.agg(F.sum("source_size"), F.sum(weight)).first()
    budget = config.budget * (total_size or 0)
    running_totals = with_window_measures(
        sources,
        [],
        [capacity / weight, "number"],
        full=running_sum(capacity),
        full_weight=running_sum(weight),
    )
    lower_bound = (budget - col("full") + capacity) / (
        lit(total_weight) - col("full_weight") + weight
    )
    level = running_totals.agg(F.max(lower_bound)).first()[0] or 0.0
    return (
        sources.select(
            "queue",
            "number",
            "source_size",
            least(weight * level, capacity).alias("target"),
        ),
        budget,
    )


def _build_schedule(
    docs_with_targets: DataFrame, budget: float, config: MixConfig
) -> DataFrame:
    pass_number = col("pass")
    size = col("size")
    target = col("target")
    queued = (
        docs_with_targets.filter(size > 0)
        .withColumn("pass", explode(sequence(lit(0), lit(config.max_passes - 1))))
        .filter(pass_number * col("source_size") < target)
        .select("number", "pass", "key", "row", "size", "target")
    )
    random_order = ["pass", xxhash64(lit(config.seed), "pass", "key"), "key", "row"]
    running_totals = with_window_measures(
        queued, "number", random_order, served=running_sum("size")
    )
    # Stop sampling a source once it reaches its target, regardless of the size of another source's next document.
    candidates = running_totals.filter(col("served") - size < target).withColumn(
        "finish", col("served") / target
    )
    interleaved = with_window_measures(
        candidates, [], ["finish", "number", "served"], total=running_sum("size")
    )
    return interleaved.filter(col("total") <= budget).withColumn(
        "position", col("total") - size
    )
