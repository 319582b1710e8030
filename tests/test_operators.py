"""Check the generic operators against brute-force implementations and test their handling of data skew."""

import random
from collections import Counter
from datetime import timedelta
from itertools import pairwise

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lag, lead, struct

from ledgerflow.operators.graph import connected_components, trace_to_roots
from ledgerflow.operators.keyed import (
    semi_join,
    anti_join,
    latest_per_key,
    latest_per_key_with_aggregates,
    lookup,
    with_key_flag,
)
from ledgerflow.operators.ordered import (
    lead_values,
    numbered,
    lag_values,
    running_count,
    running_min,
    running_sum,
    with_window_measures,
)
from ledgerflow.operators.temporal import (
    interval_join,
    with_event_flag,
    with_next_event,
)
from tests.support.plans import physical_plan
from tests.support.rows import NOON, values


def make_skewed_df(session, num_rows: int):
    """Return a DataFrame in which key 0 holds a third of the rows."""
    return session.range(num_rows, numPartitions=8).selectExpr(
        "id", "if(id % 3 = 0, 0, id % 1000) AS key"
    )


class TestKeyed:
    def test_duplicate_join_keys_do_not_fan_out_and_null_keys_never_match(
        self, scattered
    ):
        left_df = scattered.createDataFrame(
            [(1, "a"), (2, "b"), (3, None), (4, "")], "id int, key string"
        )
        right_df = scattered.createDataFrame([("a",), ("a",), (None,)], "name string")
        assert values(semi_join(left_df, right_df, "key", "name"), "id") == [1]
        assert values(anti_join(left_df, right_df, "key", "name"), "id") == [2, 3, 4]
        flagged_df = with_key_flag(left_df, "found", right_df, "key", "name")
        assert values(flagged_df, "id", "found") == [
            (1, True),
            (2, False),
            (3, False),
            (4, False),
        ]

    def test_latest_per_key_preserves_nulls(self, scattered):
        data = [("a", 1, "old"), ("a", 2, None), ("a", 2, None)]
        df = scattered.createDataFrame(data, "key string, seq int, v string")
        assert values(latest_per_key(df, "key", "seq"), "seq", "v") == [(2, None)]
        assert values(
            latest_per_key_with_aggregates(df, "key", "seq", first=F.min("seq")),
            "seq",
            "v",
            "first",
        ) == [(2, None, 1)]

    def test_latest_per_key_partially_deduplicates_before_shuffle(self, scattered):
        plan = physical_plan(
            latest_per_key(make_skewed_df(scattered, 100), "key", "id")
        )
        assert "1, Partial" in plan.partition("Exchange")[2]

    @pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
    def test_lookup_against_aggregate_uses_skew_join(self, spark, how):
        session = spark.newSession()
        session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        session.conf.set("spark.sql.shuffle.partitions", "40")
        session.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
        session.conf.set(
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "20k"
        )
        session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "20k")
        skewed_df = make_skewed_df(session, 60_000)
        joined_df = lookup(skewed_df, skewed_df.groupBy("key").count(), "key", how)
        joined_df.collect()
        assert "skew=true" in physical_plan(joined_df)


class TestOrdered:
    @pytest.mark.parametrize("size", [0, 1, 3, 500])
    def test_window_measures_match_native_window_functions(self, scattered, size):
        rng = random.Random(size)
        keys = ["hot"] * 6 + ["a", "z", None]
        numbers = [None, *range(-3, 4)]
        data = [(rng.choice(keys), seq, rng.choice(numbers)) for seq in range(size)]
        df = scattered.createDataFrame(data, "key string, turn int, v int")
        measures = {
            "number": running_count(),
            "total": running_sum("v"),
            "least": running_min("v"),
            "before": lag_values("v"),
            "after": lead_values("v"),
        }
        window = Window.partitionBy("key").orderBy(desc("turn"))
        native_exprs = [
            F.count("*"),
            F.sum("v"),
            F.min("v"),
            lag(struct("v")),
            lead(struct("v")),
        ]
        expected_df = df.select("*", *(expr.over(window) for expr in native_exprs))
        assert Counter(
            with_window_measures(df, "key", [desc("turn")], **measures).collect()
        ) == Counter(expected_df.collect())

    def test_running_aggregates_carry_across_all_null_partitions(self, scattered):
        df = scattered.range(400).selectExpr(
            "'only' AS key", "id", "if(id = 0, 5, NULL) AS v"
        )
        result = with_window_measures(
            df, "key", ["id"], total=running_sum("v"), least=running_min("v")
        )
        assert set(values(result, "total", "least")) == {(5, 5)}

    def test_window_measures_split_hot_key_across_tasks(self, spark):
        session = spark.newSession()
        session.conf.set("spark.sql.shuffle.partitions", "16")
        session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
        result = with_window_measures(
            make_skewed_df(session, 48_000), "key", ["id"], number=running_count()
        )
        rows_per_task = (
            session.read.parquet(*result.inputFiles())
            .groupBy("_metadata.file_name")
            .count()
        )
        assert max(values(rows_per_task, "count")) < 1.5 * 48_000 / 16

    def test_row_numbers_follow_sort_order(self, scattered):
        numbered_df, last_row_number = numbered(
            scattered.range(300, numPartitions=5), "n", [desc("id")], after=2**40
        )
        assert values(numbered_df, "id", "n") == [
            (row_id, 2**40 + 300 - row_id) for row_id in range(300)
        ]
        assert last_row_number == 2**40 + 300

    def test_row_numbers_are_consecutive_across_duplicates_and_empty_partitions(
        self, scattered
    ):
        duplicates_df = (
            scattered.range(100, numPartitions=10)
            .filter("id BETWEEN 25 AND 34 OR id > 89")
            .selectExpr("1 AS v")
        )
        numbered_df, last_row_number = numbered(duplicates_df, "n", after=-5)
        assert (values(numbered_df, "n"), last_row_number) == (list(range(-4, 16)), 15)


class TestTemporal:
    @pytest.fixture
    def timeline(self, scattered):
        rng = random.Random(3)

        def make_timestamped_rows(count: int) -> list[tuple]:
            return [
                (
                    rng.choice("aaabc"),
                    n,
                    NOON + timedelta(seconds=rng.randrange(-60, 60)),
                )
                for n in range(count)
            ]

        points = make_timestamped_rows(150)
        events = [
            (*event, rng.choice([None, -1, 0, 1, 5, 16, 10**7]))
            for event in make_timestamped_rows(60)
        ]
        points_df = scattered.createDataFrame(
            points, "key string, point int, at timestamp_ntz"
        )
        events_df = scattered.createDataFrame(
            events, "key string, event int, start timestamp_ntz, seconds bigint"
        )
        return points, events, points_df, events_df

    def test_next_event(self, timeline):
        points, events, points_df, events_df = timeline
        result = with_next_event(
            points_df,
            events_df,
            "key",
            at="at",
            row_id="point",
            event_at="start",
            event_id="event",
        )

        def find_next_event(key: str, timestamp) -> tuple:
            candidates = [
                (start, event)
                for k, event, start, _ in events
                if k == key and start >= timestamp
            ]
            return min(candidates, default=(None, None))

        expected = [
            (point, *find_next_event(key, timestamp))
            for key, point, timestamp in points
        ]
        assert values(result, "point", "start", "event") == expected

    def test_flags_rows_with_event_in_time_window(self, timeline):
        points, events, points_df, events_df = timeline
        result = with_event_flag(
            points_df, "soon", events_df, "key", at="at", event_at="start", seconds=3
        )
        expected = [
            (
                point,
                any(
                    k == key and timestamp <= start <= timestamp + timedelta(seconds=3)
                    for k, _, start, _ in events
                ),
            )
            for key, point, timestamp in points
        ]
        assert values(result, "point", "soon") == expected

    def test_interval_join(self, timeline):
        points, events, points_df, events_df = timeline
        result = interval_join(
            points_df,
            events_df,
            "key",
            at="at",
            start="start",
            length=col("seconds") * 1_000_000,
        )
        expected = [
            (point, event)
            for key, point, timestamp in points
            for k, event, start, seconds in events
            if k == key
            and seconds
            and start < timestamp <= start + timedelta(seconds=seconds)
        ]
        assert values(result, "point", "event") == expected


class TestGraph:
    def test_connected_components_of_chain_star_and_random_graphs(self, scattered):
        rng = random.Random(5)
        edges = list(pairwise(rng.sample(range(200), 200))) + [
            (299, leaf) for leaf in range(200, 299)
        ]
        edges += [tuple(rng.sample(range(300, 500), 2)) for _ in range(90)] + [
            (299, 200),
            (600, 600),
        ]
        components: list[set[int]] = []
        for edge in (set(edge) for edge in edges if edge[0] != edge[1]):
            overlapping = [component for component in components if component & edge]
            components = [
                component for component in components if not component & edge
            ] + [edge.union(*overlapping)]

        result = connected_components(scattered.createDataFrame(edges, "a int, b int"))
        assert values(result, "node", "component") == sorted(
            (node, min(component)) for component in components for node in component
        )

    @pytest.mark.parametrize("depth", [0, 1, 4, 5, 300])
    def test_trace_to_roots_resolves_chain_and_returns_null_for_nodes_reaching_a_cycle(
        self, spark, depth
    ):
        chain = [(node, node - 1) for node in range(1, depth + 1)]
        cycle_with_tail = [
            (1000, 1001),
            (1001, 1002),
            (1002, 1000),
            (1003, 1002),
            (1004, 1003),
        ]
        result = trace_to_roots(
            spark.createDataFrame(chain + cycle_with_tail, "node int, parent int")
        )
        expected = [(node, 0, node) for node, _ in chain] + [
            (node, None, None) for node, _ in cycle_with_tail
        ]
        assert values(result, "node", "root", "depth") == expected
