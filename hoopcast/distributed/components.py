"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

Edges point from `node` to `other` and must be given in both directions. In each iteration, every
node merges into the neighbour with the lowest hash. This shrinks any graph geometrically, so even
a long chain takes few iterations. It needs only partial aggregations and joins, so high-degree
nodes are not a bottleneck.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoopcast.distributed.seasons import group_by_season
from hoopcast.schemas import SEASON_KEY
from hoopcast.scratch import spool
from hoopcast.session import create_empty_df, games_per_task


def connected_components(edges: DataFrame) -> DataFrame:
    """Assign each `node` of a single graph the `label` of its connected component."""
    mappings, _ = _contract_graph(edges, (), until_edges=0)
    return _follow(
        mappings, create_empty_df(edges.sparkSession, "node bigint, label bigint"), ()
    )


def connected_components_by_season(edges: DataFrame) -> DataFrame:
    """Find connected components per season, finishing in one task once the contracted graph fits."""
    mappings, remaining_edges = _contract_graph(
        edges, SEASON_KEY, until_edges=2 * games_per_task(edges.sparkSession)
    )
    schema = "league string, season int, node bigint, label bigint"
    return _follow(
        mappings,
        group_by_season(remaining_edges).applyInArrow(
            _local_connected_components, schema
        ),
        SEASON_KEY,
    )


def _contract_graph(
    edges: DataFrame, graph_keys: Sequence[str], until_edges: int
) -> tuple[list[DataFrame], DataFrame]:
    """Contract until no graph has more than `until_edges` edges.

    Return each iteration's mapping from `node` to `label`, and the remaining edges.
    """
    mappings = []
    while (
        not edges.groupBy(*graph_keys)
        .count()
        .filter(F.col("count") > until_edges)
        .isEmpty()
    ):
        node_hash, other_hash = (
            F.xxhash64(F.lit(len(mappings)), name) for name in ("node", "other")
        )
        label = F.when(
            F.min(other_hash) < node_hash, F.min_by("other", other_hash)
        ).otherwise(F.col("node"))
        mapping = spool(
            edges.groupBy("node", *graph_keys).agg(label.alias("label")), "merges"
        )
        relabelled = _relabel_and_reverse_edges(
            _relabel_and_reverse_edges(edges, mapping, graph_keys), mapping, graph_keys
        )
        edges = spool(relabelled.filter("node != other").distinct(), "edges")
        mappings.append(mapping)
    return mappings, edges


def _follow(
    mappings: list[DataFrame], labels: DataFrame, graph_keys: Sequence[str]
) -> DataFrame:
    """Propagate the contracted graph's `labels` back through `mappings` to the original nodes."""
    for mapping in reversed(mappings):
        final_labels = labels.withColumnRenamed("label", "final").withColumnRenamed(
            "node", "label"
        )
        labels = mapping.join(final_labels, ["label", *graph_keys], "left").select(
            "node", *graph_keys, F.coalesce("final", "label").alias("label")
        )
    return labels


def _relabel_and_reverse_edges(
    edges: DataFrame, mapping: DataFrame, graph_keys: Sequence[str]
) -> DataFrame:
    """Relabel each edge's `node` and reverse the edge, so a second call relabels the other end."""
    labelled = edges.join(mapping, ["node", *graph_keys])
    return labelled.select(
        *graph_keys, F.col("other").alias("node"), F.col("label").alias("other")
    )


def _local_connected_components(edges: pa.Table) -> pa.Table:
    """Run union-find: link roots to their lowest adjacent root and compress paths until stable."""
    nodes, first_edges, src = np.unique(
        edges["node"], return_index=True, return_inverse=True
    )
    dst = np.searchsorted(nodes, edges["other"])
    root = np.arange(len(nodes))
    while (root[src] != root[dst]).any():
        np.minimum.at(root, root[src], root[dst])
        while (root != root[root]).any():
            root = root[root]
    node_table = edges.select([*SEASON_KEY, "node"]).take(first_edges)
    return node_table.append_column("label", pa.array(nodes[root]))
