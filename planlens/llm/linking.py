"""Compute connected components from edges between integer ids."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from planlens.llm.arrays import rebatch
from planlens.operators.components import connected_components

LINKS_PER_TASK = 1_000_000


def local_connected_components(
    a: np.ndarray, b: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct node ids in the edges and the minimum id in each node's component."""
    ids, endpoints = np.unique(np.concatenate([a, b]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(ids))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(roots, next_roots := roots[roots]):
            roots = next_roots
        endpoints = roots[endpoints]
    return ids, ids[roots]


def _contract_to_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for edges in rebatch(batches, LINKS_PER_TASK):
        ids, roots = local_connected_components(
            edges["a"].to_numpy(), edges["b"].to_numpy()
        )
        yield pa.record_batch({"a": ids, "b": roots})


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Return the component ``root`` of each ``node`` that is connected to a lower id.

    ``edges`` has columns ``a`` and ``b`` and should already be materialized. Each task first
    contracts its own partition locally, which saves most of the distributed iterations.
    """
    coalesced = edges.select("a", "b").coalesce(edges.count() // LINKS_PER_TASK + 1)
    return connected_components(
        coalesced.mapInArrow(_contract_to_stars, "a long, b long"), ()
    )


def with_component_root(
    df: DataFrame, roots: DataFrame, node_col: str, name: str
) -> DataFrame:
    """Add the component root of ``node_col`` as column ``name``. Isolated nodes are their own root."""
    root_lookup = roots.select(F.col("node").alias(node_col), F.col("root").alias(name))
    return df.join(root_lookup, node_col, "left").withColumn(
        name, F.coalesce(name, node_col)
    )
