"""Tests for source mixing with weighted fair queueing."""

import random
from collections import Counter, defaultdict
from itertools import accumulate

import pytest

from ledgerflow.llm import queries
from ledgerflow.llm.mixing import MixConfig, mix_documents, plan_mix
from ledgerflow.llm.queries import DEFAULT_MIX_CONFIG
from tests.llm.support import documents, edge_case_documents, read_rows


def reference_targets(
    sizes: dict[str | None, int], config: MixConfig
) -> dict[str | None, float]:
    """Allocate the budget by weight, redistributing the excess from capped sources until none exceeds its capacity."""
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {
        source: config.weights[i % len(config.weights)]
        for i, source in enumerate(sources)
    }
    targets = {}
    while True:
        remaining_budget = config.budget * sum(sizes.values()) - sum(targets.values())
        uncapped = {
            source: weight
            for source, weight in weights.items()
            if source not in targets
        }
        shares = {
            source: remaining_budget * weight / sum(uncapped.values())
            for source, weight in uncapped.items()
        }
        over_capacity = [
            source
            for source in uncapped
            if shares[source] > config.max_passes * sizes[source]
        ]
        if not over_capacity:
            return targets | shares
        targets |= {
            source: config.max_passes * sizes[source] for source in over_capacity
        }


def test_each_source_is_within_one_document_of_its_target(scattered, data_root):
    results_by_id = {
        row.doc_id: row
        for row in queries.source_mix(scattered, str(data_root / "sf0.01")).collect()
    }
    by_source = defaultdict(list)
    for doc_id, text, source in read_rows(
        data_root / "sf0.01", "documents", "doc_id", "text", "source"
    ):
        by_source[source].append(row := results_by_id[doc_id])
        assert row.size == len(text.encode().split()) and row.taken in (
            0,
            row.size,
            2 * row.size,
        )
    sizes = {
        source: sum(row.size for row in rows) for source, rows in by_source.items()
    }
    for source, target in reference_targets(sizes, DEFAULT_MIX_CONFIG).items():
        rows = by_source[source]
        assert all(
            (row.source_size, row.target) == (sizes[source], pytest.approx(target))
            for row in rows
        )
        assert abs(sum(row.taken for row in rows) - target) < max(
            row.size for row in rows
        )
        assert not {0, 2} <= {row.taken // row.size for row in rows}
    assert (
        0.99
        <= sum(row.taken for row in results_by_id.values())
        / (1.5 * sum(sizes.values()))
        <= 1
    )


def test_schedule_is_ordered_by_finish_time_regardless_of_input_order_and_partitioning(
    spark, scattered
):
    rng = random.Random(0)
    sources = ["hot"] * 300 + ["Z"] * 100 + ["é"] * 5 + [None] * 100
    rows = [
        (doc_id, "w " * rng.randint(1, 9), source)
        for doc_id, source in enumerate(sources)
    ]
    schedule, repartitioned_schedule = (
        plan_mix(df, DEFAULT_MIX_CONFIG).schedule.orderBy("position").collect()
        for df in (
            documents(spark, rows),
            documents(scattered, rows[::-1]).repartition(5),
        )
    )
    assert schedule == repartitioned_schedule
    assert [row.position for row in schedule] == list(
        accumulate((row.size for row in schedule[:-1]), initial=0)
    )

    sizes = Counter()
    scheduled_words = Counter()
    finish_times = []
    for _, text, source in rows:
        sizes[source] += len(text.split())
    targets = reference_targets(sizes, DEFAULT_MIX_CONFIG)
    for row in schedule:
        scheduled_words[sources[row.doc_id]] += row.size
        finish_times.append(
            scheduled_words[sources[row.doc_id]] / targets[sources[row.doc_id]]
        )
    assert finish_times == pytest.approx(sorted(finish_times))
    assert (
        scheduled_words == pytest.approx(targets, abs=9)
        and scheduled_words["é"] == 2 * sizes["é"]
    )


def test_mixing_repeats_edge_case_rows_as_planned_and_preserves_schema(spark):
    docs = edge_case_documents(spark)
    mixed = mix_documents(docs, MixConfig(weights=[1], budget=5, max_passes=2))
    assert mixed.dtypes == docs.dtypes
    assert Counter(row.doc_id for row in mixed.select("doc_id").collect()) == {
        -8: 2,
        4: 2,
        5: 2,
        6: 4,
        7: 4,
        None: 4,
    }


@pytest.mark.parametrize(
    "rows", [[], [(1, None, None), (2, " ", "a")]], ids=["no rows", "no words"]
)
def test_empty_or_blank_input_gets_zero_allocation(spark, rows):
    shares = plan_mix(documents(spark, rows), DEFAULT_MIX_CONFIG).shares.drop("key")
    assert sorted(shares.collect()) == [(doc_id, 0, 0, 0.0, 0) for doc_id, _, _ in rows]


@pytest.mark.parametrize(
    "settings",
    [{"weights": []}, {"weights": [1, 0]}, {"weights": [1], "max_passes": 0}],
)
def test_invalid_config_is_rejected(settings):
    with pytest.raises(ValueError, match="recipe needs"):
        MixConfig(**settings)
