"""Connected components of a document graph."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallyward.operators.graphs import connected_components

EDGES_PER_TASK = 1_000_000


def find_connected_components(
    edges_df: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return each ``doc_id`` connected to another, with the minimum id in its component as ``component_id``.

    ``edges_df`` holds two non-null ids per row and should be materialized because it is read twice. Before any
    shuffle, each chunk of about ``links_per_task`` edges is contracted locally into star graphs with the same
    connectivity, so the distributed contraction only has to resolve paths that span chunks.
    """

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, num_edges = [], 0
        for batch in batches:
            buffer.append(np.stack([column.to_numpy() for column in batch.columns]))
            num_edges += batch.num_rows
            if num_edges >= links_per_task:
                yield _contract_to_stars(np.hstack(buffer))
                buffer, num_edges = [], 0
        if num_edges:
            yield _contract_to_stars(np.hstack(buffer))

    coalesced_df = edges_df.coalesce(
        max(1, math.ceil(edges_df.count() / links_per_task))
    )
    return connected_components(
        coalesced_df.mapInArrow(contract_partition, "source long, target long")
    ).toDF("doc_id", "component_id")


def _contract_to_stars(edges: np.ndarray) -> pa.RecordBatch:
    node_ids, endpoints = np.unique(edges, return_inverse=True)
    parents = np.arange(len(node_ids))
    while endpoints.size:
        np.minimum.at(parents, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
        endpoints = parents[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return pa.record_batch({"source": node_ids, "target": node_ids[parents]})
