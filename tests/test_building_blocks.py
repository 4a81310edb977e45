"""Compare the generic operators with brute-force results on both the window and block-based code paths."""

from __future__ import annotations

import random
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col, expr, lit, when

from tallyward import Period
from tallyward.functions.dates import end_of_day, end_of_day_column
from tallyward.operators import graphs
from tallyward.operators.as_of import AsOfTimeline
from tallyward.operators.quantiles import quantile, rank_values
from tallyward.operators.relational import expand_by_count
from tallyward.operators.running import (
    HOT_GROUP_ROWS,
    detect_hot_groups,
    max_before,
    min_after,
    sum_after,
    sum_before,
    with_running_aggregates,
)
from tests.builders import parse_utc_timestamp, values
from tests.comparison import assert_same_rows

HOT_KEY_CONDITIONS = pytest.mark.parametrize("hot", [None, "true", "key <=> 'a'"])


@HOT_KEY_CONDITIONS
def test_running_aggregates(spark, hot):
    rng = random.Random(1)
    rows = [
        (
            rng.choice(["a", "a", "a", "b", None, f"k{n}"]),
            n,
            rng.choice([None, -3, 1, n]),
        )
        for n in range(300)
    ]

    def aggregate_frame(agg_func, key, frame):
        frame_values = [
            value
            for row_key, n, value in rows
            if row_key == key and n in frame and value is not None
        ]
        return agg_func(frame_values) if frame_values else None

    expected = []
    for key, n, value in rows:
        before, after = range(n), range(n + 1, len(rows))
        aggregates = (
            aggregate_frame(sum, key, before),
            aggregate_frame(sum, key, after),
            aggregate_frame(max, key, before),
            aggregate_frame(min, key, after),
        )
        expected.append((key, n, value, *aggregates))
    result = with_running_aggregates(
        spark.createDataFrame(rows, "key string, n int, value bigint"),
        ["key"],
        ["n"],
        hot=hot and expr(hot),
        a=sum_before("value"),
        b=sum_after("value"),
        c=max_before("value"),
        d=min_after("value"),
    )
    assert_same_rows(result.collect(), expected)


def test_only_groups_that_overload_a_task_are_hot(spark, setting):
    df = spark.range(30_000).select(
        when(col("id") % 3 > 0, col("id") % 60).alias("key")
    )
    assert detect_hot_groups(df, "key") is None
    setting(HOT_GROUP_ROWS, 100)
    assert values(df.filter(detect_hot_groups(df, "key")).distinct(), "key") == [None]
    assert detect_hot_groups(df.dropna(), "key") is None


@HOT_KEY_CONDITIONS
def test_quantiles_interpolate_like_numpy(spark, hot):
    rng = random.Random(2)
    groups = {
        "a": [float(rng.randrange(-40, 40)) for _ in range(500)],
        "b": [1.0, 2.0, 3.0, 10.0],
        None: [5.0],
    }
    rows = [
        (key, value) for key, group in groups.items() for value in [*group, None]
    ] + [("c", None)]
    probabilities = [0, 0.5, 0.95, 1]
    df = spark.createDataFrame(rows, "key string, value double")
    ranked = rank_values(df, ["key"], "value", hot=hot and expr(hot))
    expected = [
        (key, *map(float, np.quantile(group, probabilities)))
        for key, group in groups.items()
    ]
    result = (
        ranked.groupBy("key")
        .agg(*(quantile("value", probability) for probability in probabilities))
        .collect()
    )
    assert_same_rows(result, [*expected, ("c", None, None, None, None)])


@pytest.mark.parametrize(("hot_rows", "copies"), [(100_000, 0), (10, 0), (10, 400)])
def test_as_of_join_handles_overlapping_and_invalid_intervals(
    spark, setting, hot_rows, copies
):
    setting(HOT_GROUP_ROWS, hot_rows)
    rng = random.Random(3)

    def from_micros(micros):
        return parse_utc_timestamp("1970-01-01") + timedelta(microseconds=micros)

    history = [("a", from_micros(-20), None, 0)]
    for _ in range(70):
        start = rng.randrange(-70, 70)
        end = start + rng.choice([-2, 0, 1, 2, 3, 5, 17, 40])
        history.append(
            (rng.choice("aab"), from_micros(start), from_micros(end), rng.randrange(3))
        )
    events = [(key, from_micros(n)) for key in "abc" for n in range(-75, 120)] + [
        ("a", from_micros(3))
    ] * copies

    def get_expected_version(key, at):
        valid_versions = [
            (start, v)
            for k, start, end, v in history
            if k == key and start <= at and (not end or at < end)
        ]
        return max(valid_versions, default=(None, None))

    versions = spark.createDataFrame(
        history, "key string, valid_from timestamp, valid_to timestamp, price int"
    )
    prices = AsOfTimeline.of(versions, "key", ["price"])
    result = prices.with_version(
        spark.createDataFrame(events, "key string, at timestamp"), "at"
    )
    assert_same_rows(
        result.select("key", "at", "version.*").collect(),
        [(*event, *get_expected_version(*event)) for event in events],
    )


def build_edges_df(spark, edges):
    return spark.createDataFrame(sorted(edges), "source int, target int")


def shortest_path_lengths(edges, start):
    """Return the length of the shortest non-empty path from ``start`` to each reachable node."""
    distances, frontier, depth = {}, {start}, 0
    while frontier:
        depth += 1
        frontier = {
            target for source, target in edges if source in frontier
        } - distances.keys()
        distances.update(dict.fromkeys(frontier, depth))
    return distances


def test_connected_components_of_chain_star_and_random_graphs(spark):
    rng = random.Random(4)
    chain = rng.sample(range(100), 100)
    edges = {*zip(chain, chain[1:]), *((299, n) for n in range(200, 260)), (900, 900)}
    edges |= {tuple(rng.sample(range(400, 520), 2)) for _ in range(70)}
    undirected = {pair for a, b in edges if a != b for pair in [(a, b), (b, a)]}
    expected = [
        (node, min(shortest_path_lengths(undirected, node)))
        for node in {a for a, _ in undirected}
    ]
    assert_same_rows(
        graphs.connected_components(build_edges_df(spark, edges)).collect(), expected
    )


@pytest.mark.parametrize("max_length", [2, 5, 6, 8])
def test_shortest_cycles(spark, max_length):
    rng = random.Random(5)
    edges = {tuple(rng.sample(range(90), 2)) for _ in range(150)}
    for length in range(2, 9):
        edges |= {
            (length * 100 + n, length * 100 + (n + 1) % length) for n in range(length)
        }
    lengths = {node: shortest_path_lengths(edges, node).get(node) for node, _ in edges}
    expected = [
        (node, length)
        for node, length in lengths.items()
        if length and length <= max_length
    ]
    assert_same_rows(
        graphs.find_shortest_cycles(build_edges_df(spark, edges), max_length).collect(),
        expected,
    )


def test_cycle_search_avoids_join_explosion_on_hub_node(spark):
    """Expanding paths through this hub would produce 2.5 billion rows."""
    hub_edges = spark.range(1, 50_001).select(
        lit(0).cast("bigint").alias("source"), col("id").alias("target")
    )
    cycles = graphs.find_shortest_cycles(graphs.symmetrize_edges(hub_edges), 6)
    assert values(cycles.groupBy("length").count(), "length", "count") == [(2, 50_001)]


def test_cycle_search_terminates_early_on_dense_graph(spark, monkeypatch):
    rng = random.Random(1)
    row_counts = []
    original_materialize = graphs.materialize
    edges = {
        (source, target)
        for source in range(2000)
        for target in rng.sample(range(2000), 16)
        if source != target
    }

    def materialize_spy(df):
        df = original_materialize(df)
        row_counts.append(df.count())
        return df

    monkeypatch.setattr(graphs, "materialize", materialize_spy)
    adjacency = np.zeros((2000, 2000), np.float32)
    adjacency[tuple(zip(*edges))] = 1
    two_hop = adjacency @ adjacency
    half_paths = [(adjacency, adjacency), (two_hop, adjacency), (two_hop, two_hop)]
    has_cycle = [(forward * backward.T).any(axis=1) for forward, backward in half_paths]
    expected = enumerate((np.argmax(has_cycle, axis=0) + 2).tolist())
    assert_same_rows(
        graphs.find_shortest_cycles(
            original_materialize(build_edges_df(spark, edges)), 6
        ).collect(),
        expected,
    )
    assert sum(row_counts) < 300_000


def test_expand_by_count_repeats_rows_across_blocks(spark):
    expanded = expand_by_count(
        spark.range(1, 8).withColumn("copies", col("id")), block=3
    )
    assert values(expanded, "id") == [
        n for n in range(1, 8) for _ in range(n)
    ] and expanded.columns == ["id"]


def test_periods():
    as_of = date(2025, 11, 9)
    assert Period.full_months_before(as_of, 3) == Period.parse("2025-08-01..2025-11-01")
    assert Period.months_through(date(2024, 2, 29), 12) == Period.parse(
        "2023-02-28..2024-03-01"
    )
    assert len(Period.days_through(as_of, 90).days()) == 91
    assert as_of in Period.parse("2025-11-09..") and as_of not in Period.parse(
        "..2025-11-09"
    )
    with pytest.raises(ValueError, match="no day"):
        Period(as_of, as_of)


def test_end_of_day_uses_local_time_zone(spark):
    expected = {
        date(2025, 10, 31): parse_utc_timestamp("2025-11-01 02:59:59"),
        # DST ended that night, so the last hour of the day occurred twice.
        date(2018, 2, 17): parse_utc_timestamp("2018-02-18 01:59:59"),
        # DST started at the following midnight, so that local time does not exist.
        date(2017, 10, 14): parse_utc_timestamp("2017-10-15 02:59:59"),
    }
    time_zone = "America/Sao_Paulo"
    assert {day: end_of_day(day, time_zone) for day in expected} == expected
    days = spark.createDataFrame([(day,) for day in expected], "day date")
    assert (
        dict(
            values(
                days.withColumn("closing", end_of_day_column(days.day, time_zone)),
                "day",
                "closing",
            )
        )
        == expected
    )
