from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, nullif

from tallyward.llm import mixing
from tallyward.operators.running import HOT_GROUP_ROWS
from tests.builders import values
from tests.llm.corpus import table, with_conflicting_columns

SOURCE_DOCUMENTS_SCHEMA = "doc_id long, text string, source string"


def compute_capped_targets(sizes: dict, weights: dict, budget: float) -> dict:
    capped = set()
    while True:
        remaining_budget = budget * sum(sizes.values()) - sum(
            2 * sizes[source] for source in capped
        )
        uncapped = sizes.keys() - capped
        targets = {
            source: remaining_budget * weights[source] / sum(map(weights.get, uncapped))
            for source in uncapped
        }
        if not (
            over_cap := {
                source
                for source, target in targets.items()
                if target > 2 * sizes[source]
            }
        ):
            return {source: targets.get(source, 2 * sizes[source]) for source in sizes}
        capped |= over_cap


@pytest.mark.parametrize("hot_group_rows", [2, 100_000])
def test_allocation_matches_full_sort_by_odds_ratio(spark, setting, hot_group_rows):
    setting(HOT_GROUP_ROWS, hot_group_rows)
    rng = random.Random(1)
    sources = ["B", "a", "b", "hot", "\uffee", "📚", None]
    rows = [
        (n, "w " * int(rng.lognormvariate(3, 1)), rng.choice([*sources, "hot", "hot"]))
        for n in range(1500)
    ]
    docs_df = table(spark, rows, SOURCE_DOCUMENTS_SCHEMA).withColumn(
        "draw", mixing.uniform_draw(seed=0)
    )
    allocation_df = mixing.allocate_copies(
        docs_df.repartition(5), mixing.cyclic_weights([5, 2, 1]), budget=1.5
    )
    mix_pdf = allocation_df.toPandas().fillna({"source": "null"})
    weights = dict(zip([*sources[:-1], "null"], [5, 2, 1] * 3))
    targets = compute_capped_targets(
        mix_pdf.groupby("source")["size"].sum().to_dict(), weights, 1.5
    )
    for source, group in mix_pdf[mix_pdf["size"] > 0].groupby("source"):
        assert group.target.to_numpy() == pytest.approx(targets[source])
        full_copies, remainder = divmod(targets[source], group["size"].sum())
        assert (group.inclusion * group["size"]).sum() == pytest.approx(remainder)
        ranked_pdf = group.loc[
            (group.draw / (1 - group.draw) * (1 - group.inclusion) / group.inclusion)
            .sort_values()
            .index
        ]
        cutoff = np.abs(np.append(0, ranked_pdf["size"].cumsum()) - remainder).argmin()
        assert ranked_pdf.copies.tolist() == [
            full_copies + (rank < cutoff) for rank in range(len(ranked_pdf))
        ]
    assert (
        (mix_pdf.taken == mix_pdf.copies * mix_pdf["size"]).all()
        and mix_pdf.copies.max() == 2
        and (mix_pdf.inclusion == 1).any()
    )


def test_documents_are_sampled_in_proportion_to_their_measure(spark):
    docs_df = table(
        spark, [(n, "a b", "s") for n in range(9000)], SOURCE_DOCUMENTS_SCHEMA
    ).withColumn("merit", col("doc_id") % 3)
    mixed_df = mixing.mix_corpus(
        docs_df,
        mixing.named_weights({"s": 1}),
        measure=nullif("merit", lit(0)),
        budget=0.3,
    )
    counts = dict(values(mixed_df.groupBy("merit").count(), "merit", "count"))
    assert sum(counts.values()) == 2700 and counts == {
        1: pytest.approx(900, abs=70),
        2: pytest.approx(1800, abs=70),
    }


def test_handles_edge_case_rows_and_unweighted_sources(spark):
    rows = [(None, "a b\vc", None), *[(1, "a b", None)] * 2, (2, None, None)]
    rows += [(3, " ", "blank"), (4, "w " * 300_000, "off")]
    docs_df = with_conflicting_columns(table(spark, rows, SOURCE_DOCUMENTS_SCHEMA))
    allocation_df = mixing.allocate_copies(
        docs_df, mixing.named_weights({None: 1, "blank": 1})
    )
    assert values(allocation_df, "doc_id", "size", "target", "taken", "rank") == [
        (None, 2, 12, 4, "mine"),
        *[(1, 2, 12, 4, "mine")] * 2,
        (2, 0, 12, 0, "mine"),
        (3, 0, 0, 0, "mine"),
        (4, 300_000, 0, 0, "mine"),
    ]
