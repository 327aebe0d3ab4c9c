"""Connected components using union-find within partitions and pointer jumping across them."""

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.llm.rows import materialize
from spendlens.operators.joins import join_on

_EDGE_SCHEMA = "node long, root long"
_NODES_PER_FOREST = 500_000


def connected_components(pairs_df: DataFrame) -> DataFrame:
    """Map each non-root `node` to its `root`, the smallest node ID in its component.

    `pairs_df` has two long columns. Edges are only partitioned by their larger endpoint, which
    has at most one edge from each task, so no task has to hold an entire component.
    """
    edges_df = pairs_df.toDF("node", "root").mapInArrow(_contract_edges, _EDGE_SCHEMA)
    while True:
        edges_df = materialize(
            edges_df.repartition("node").mapInArrow(_contract_edges, _EDGE_SCHEMA)
        )
        if _is_star_forest(edges_df):
            return edges_df
        parents_df = edges_df.groupBy("node").agg(F.min("root")).toDF("root", "above")
        edges_df = join_on(edges_df, parents_df, ["root"], "left").select(
            "node", F.coalesce("above", "root").alias("root")
        )


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every `node` has exactly one root and is not itself a root."""
    endpoints_df = edges_df.select(
        F.posexplode(F.array("node", "root")).alias("end", "id")
    )
    degrees_df = endpoints_df.groupBy("id").agg(
        F.count("*").alias("edges"), F.min("end").alias("end")
    )
    return degrees_df.filter("end = 0 AND edges > 1").count() == 0


def _contract_edges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Contract a partition's edges, linking each node to the smallest in its local component."""
    parents: dict[int, int] = {}

    def find(node: int) -> int:
        root = node
        while root in parents:
            root = parents[root]
        while node != root:
            parents[node], node = root, parents[node]
        return root

    def flush() -> pa.RecordBatch:
        nodes = list(parents)
        columns = [pa.array(nodes, pa.int64()), pa.array(map(find, nodes), pa.int64())]
        parents.clear()
        return pa.record_batch(columns, names=["node", "root"])

    for batch in batches:
        for src, dst in zip(batch["node"].to_pylist(), batch["root"].to_pylist()):
            min_root, max_root = sorted((find(src), find(dst)))
            if min_root != max_root:
                parents[max_root] = min_root
        if len(parents) >= _NODES_PER_FOREST:
            yield flush()
    yield flush()
