"""Distributed connected components for graphs too large for a single machine."""

from collections.abc import Iterator
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, min_by

from cabtally.llm.words import mix64
from cabtally.operators.keys import join_salted
from cabtally.workspace import materialize

_BATCHES_PER_CHUNK = 50


def min_value_by_component(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each ``node`` with the minimum value in its connected component, as ``least``.

    ``nodes`` has columns ``node`` and ``value``; ``edges`` has long node ids ``a`` and ``b``.
    Null values are ignored.
    """
    labelled_df = materialize(
        nodes.join(label_connected_components(edges), "node", "left").select(
            "node", "value", coalesce("label", "node").alias("label")
        ),
        "components",
    )
    min_values_df = labelled_df.groupBy("label").agg(F.min("value").alias("least"))
    return join_salted(labelled_df, min_values_df, ["label"], "inner").select(
        "node", "least"
    )


def label_connected_components(edges: DataFrame) -> DataFrame:
    """Assign each non-isolated ``node`` a ``label``: a representative node of its component.

    The graph is contracted until no edges remain. In each iteration, every task runs union-find on
    its local edges, and each node is relabelled to the candidate with the lowest priority value
    across tasks. Priorities are rehashed every iteration. This takes O(log n) iterations on any
    graph, and only a few on clustered graphs. No step collects a node's adjacency list, and each
    iteration is materialized to storage to survive executor loss.
    """
    edges = _normalize_edges(edges)
    label_mappings = []
    while not edges.isEmpty():
        candidates_df = edges.mapInArrow(
            partial(_propose_labels, len(label_mappings)),
            "node long, label long, priority long",
        )
        mapping_df = candidates_df.groupBy("node").agg(
            min_by("label", "priority").alias("label")
        )
        label_mappings.append(materialize(mapping_df, "renaming"))
        for endpoint in ("a", "b"):
            joined_df = edges.join(label_mappings[-1].toDF(endpoint, "label"), endpoint)
            edges = joined_df.drop(endpoint).withColumnRenamed("label", endpoint)
        edges = _normalize_edges(edges)

    labels = label_mappings.pop() if label_mappings else edges.toDF("node", "label")
    for previous_mapping_df in reversed(label_mappings):
        labels = previous_mapping_df.join(
            labels.toDF("label", "final"), "label", "left"
        ).select("node", coalesce("final", "label").alias("label"))
    return labels


def union_edges(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Add edges to a union-find forest in place; each entry points to its set's minimum index."""
    while len(unmerged := np.flatnonzero(roots[a] != roots[b])):
        a, b = roots[a[unmerged]], roots[b[unmerged]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(compressed := roots[roots], roots):
            roots[:] = compressed


def _normalize_edges(edges: DataFrame) -> DataFrame:
    canonical_df = edges.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    )
    return materialize(canonical_df.filter(col("a") < col("b")).distinct(), "edges")


def _propose_labels(
    draw: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in batched(batches, _BATCHES_PER_CHUNK):
        endpoints = np.concatenate(
            [batch[endpoint].to_numpy() for endpoint in ("a", "b") for batch in chunk]
        )
        hashes = mix64(mix64(endpoints.view(np.uint64)) + draw).view(np.int64)
        priorities, first_indexes, inverse = np.unique(
            hashes, return_index=True, return_inverse=True
        )
        nodes = endpoints[first_indexes]
        roots = np.arange(len(first_indexes))
        union_edges(roots, *np.split(inverse, 2))
        yield pa.record_batch(
            {"node": nodes, "label": nodes[roots], "priority": priorities[roots]}
        )
