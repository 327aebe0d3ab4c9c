"""Assign documents to size-balanced shards, keeping identical texts in the same shard.

The Karmarkar-Karp largest differencing method (1982) starts with one partial partition per group.
It repeatedly merges the two with the largest spread between subset sums, pairing the largest subset
of one with the smallest of the other so that their imbalances cancel out.

Each task processes a bounded number of groups. Above that limit, blocks of small groups are first
partitioned into bundles, which are then partitioned recursively. Large groups are never bundled,
and one block of small groups is also left unbundled to even out the remaining imbalance.
"""

import heapq
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlens.llm.expressions import text_or_empty
from spendlens.llm.rows import broadcast_if_small, materialize
from spendlens.operators.running_totals import running_totals


def assign_shards(
    docs: DataFrame, n_shards: int, *, block_groups: int = 4_096
) -> DataFrame:
    """Return `doc_id`, `size`, `text_crc32`, `shard` and `slot` for each input row.

    `size` is the text's length in UTF-8 bytes plus one for a separator. Identical texts share a
    shard, so a group above the target shard size produces an oversized shard, and the remaining
    shards are balanced among themselves. `slot` is the row's zero-based position in its shard, in
    a deterministic pseudorandom order.

    Null text is treated as empty, and long texts are not truncated. Null IDs are preserved.
    Duplicate rows each get a slot, and ties in group size are broken by hash. Empty input returns
    an empty result, and other columns are ignored.
    """
    rows = materialize(
        docs.select(
            "doc_id",
            _text_group_key(),
            _row_size(),
            F.crc32(_text_bytes()).alias("text_crc32"),
        )
    )
    assigned = rows.join(
        broadcast_if_small(_compute_shard_assignments(rows, n_shards, block_groups)),
        "item",
    )
    with_sort_key = assigned.withColumns(
        {"turn": _shuffle_sort_key(F.col("item")), "rows": F.lit(1)}
    )
    return running_totals(
        with_sort_key, ["turn", "doc_id", "item"], ["rows"], ["shard"]
    ).select(
        "doc_id", "size", "text_crc32", "shard", F.col("rows_before").alias("slot")
    )


def write_shards(
    docs: DataFrame, output_dir: str, n_shards: int, *, block_groups: int = 4_096
) -> None:
    """Write all columns of `docs` to a new `output_dir` as Parquet, partitioned by `shard`.

    Shard assignments match `assign_shards`. Rows in each file are sorted in slot order, so readers
    do not see documents clustered by source. An existing `shard` column is overwritten.
    """
    assignments = _compute_shard_assignments(
        docs.select(_text_group_key(), _row_size()), n_shards, block_groups
    )
    rows = (
        docs.select(_text_group_key(), F.struct("*").alias("row"))
        .join(broadcast_if_small(assignments), "item")
        .select(F.col("row").withField("shard", F.col("shard")).alias("row"))
        .select("row.*")
    )
    shuffled = rows.hint("rebalance", "shard").sortWithinPartitions(
        "shard", _shuffle_sort_key(_text_group_key())
    )
    shuffled.write.partitionBy("shard").parquet(output_dir)


def partition_by_differencing(sizes: Sequence[int], n_parts: int) -> list[int]:
    """Assign each size a subset index in [0, `n_parts`) using the largest differencing method."""
    heap = [
        (-size, item, [(size, [item]), *((0, []) for _ in range(n_parts - 1))])
        for item, size in enumerate(sizes)
    ]
    heapq.heapify(heap)
    while len(heap) > 1:
        (_, item, one), (_, _, other) = heapq.heappop(heap), heapq.heappop(heap)
        subsets = sorted(
            map(_merge_subsets, one, reversed(other)), key=lambda subset: -subset[0]
        )
        heapq.heappush(heap, (subsets[-1][0] - subsets[0][0], item, subsets))

    assignments = [0] * len(sizes)
    for subset_index, (_, items) in enumerate(heap[0][2] if heap else []):
        for item in items:
            assignments[item] = subset_index
    return assignments


def _merge_subsets(
    one: tuple[int, list[int]], other: tuple[int, list[int]]
) -> tuple[int, list[int]]:
    shorter, longer = sorted((one[1], other[1]), key=len)
    longer.extend(shorter)
    return one[0] + other[0], longer


def _text_bytes() -> Column:
    return text_or_empty().cast("binary")


def _row_size() -> Column:
    return (F.length(_text_bytes()).cast("long") + 1).alias("size")


def _text_group_key() -> Column:
    """Hash the text into a grouping key. A collision only puts two texts in the same shard."""
    return F.xxhash64(text_or_empty()).alias("item")


def _shuffle_sort_key(group_key: Column) -> Column:
    """Return a deterministic pseudorandom sort key for ordering rows within a shard."""
    return F.xxhash64("doc_id", group_key)


def _compute_shard_assignments(
    rows: DataFrame, n_shards: int, block_groups: int
) -> DataFrame:
    if n_shards < 1:
        raise ValueError("n_shards must be at least 1")
    return materialize(
        _partition_items(rows, n_shards, max(block_groups, 32 * n_shards))
    )


def _partition_items(rows: DataFrame, n_parts: int, max_items: int) -> DataFrame:
    """Assign a `shard` to each `item` in `rows`, with at most about `max_items` items per task."""
    items = materialize(rows.groupBy("item").agg(F.sum("size").alias("size")))
    n_items, total_size = items.agg(F.count("*"), F.sum("size")).first()
    if n_items <= max_items:
        partitioned = _partition_blocks(
            items.withColumn("block", F.lit(0).cast("long")), n_parts
        )
        return partitioned.select("item", F.col("part").alias("shard"))

    is_small = F.col("size") < total_size / (max_items // 4)
    block_id = F.pmod(
        F.xxhash64("item", F.lit(n_items)), F.lit(n_items // (max_items // 2) + 1)
    )
    with_block = items.withColumn("block", F.when(is_small, block_id).otherwise(0))
    bundled = _partition_blocks(with_block.filter("block > 0"), n_parts)
    bundles = materialize(
        bundled.select(
            "item", "size", F.xxhash64("block", "part", F.lit(n_items)).alias("bundle")
        ).union(with_block.filter("block = 0").select("item", "size", "item"))
    )
    bundle_shards = _partition_items(
        bundles.select(F.col("bundle").alias("item"), "size"), n_parts, max_items
    )
    return bundles.join(bundle_shards.toDF("bundle", "shard"), "bundle").select(
        "item", "shard"
    )


def _partition_blocks(items: DataFrame, n_parts: int) -> DataFrame:
    def partition_block(block: pa.Table) -> pa.Table:
        block = block.sort_by("item")
        assignments = partition_by_differencing(block["size"].to_pylist(), n_parts)
        return block.append_column("part", pa.array(assignments, pa.int32()))

    return items.groupBy("block").applyInArrow(
        partition_block, "item long, size long, block long, part int"
    )
