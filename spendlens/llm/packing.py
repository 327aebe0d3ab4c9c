"""Bin packing of document pieces into as few training sequences as possible.

First, Martello and Toth's reduction (1990) fixes sequences of up to three pieces that dominate
every other way to fill the sequence of their longest piece, so some optimal packing contains them.
The remaining pieces are packed by best-fit decreasing.

Pieces are hash-partitioned into blocks, so each block follows the corpus's length distribution and
is packed independently. The least-filled sequences of several blocks are then pooled and repacked.
This repeats across pools until only one pool remains.
"""

from bisect import bisect_left, bisect_right, insort
from collections import defaultdict
from collections.abc import Sequence
from functools import reduce
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from spendlens.llm.rows import materialize

_PIECE_COLUMNS = ("doc_id", "piece", "length")
_SORT_KEYS = [(name, "ascending") for name in (*_PIECE_COLUMNS, "number")]
_SEQUENCE_BITS = 32
_BLOCKS_PER_POOL = 16


def pack_pieces(
    pieces: DataFrame, capacity: int, *, block_rows: int = 20_000
) -> DataFrame:
    """Assign each row of `pieces` a `sequence_id` and an `offset` within that sequence.

    `pieces` must have `doc_id`, `piece` and `length`, as produced by `tokenize_into_pieces`. A
    sequence's pieces are contiguous from offset 0 and total at most `capacity` tokens. Each task
    packs about `block_rows` pieces at a time using only these three columns; the token ids are
    joined back afterwards.

    Pieces whose length is null, negative or above `capacity` get null in both new columns. Null ids
    pass through, duplicate rows are packed separately, and length ties are broken by id. Empty
    input gives an empty result. Existing `sequence_id` and `offset` columns are replaced, and all
    other columns are preserved.
    """
    row_structs = pieces.drop("sequence_id", "offset").select(
        F.struct("*").alias("row")
    )
    rows = materialize(
        row_structs.withColumn("number", F.monotonically_increasing_id())
    )
    n_blocks = rows.count() // block_rows + 1
    piece_cols = [f"row.{name}" for name in _PIECE_COLUMNS]
    # Salt the hash with the file row index so heavily duplicated rows still spread across blocks.
    salted_hash = F.xxhash64(*piece_cols, F.floor(F.col("_metadata.row_index") / 64))
    partitioned = rows.select(
        *piece_cols, "number", F.pmod(salted_hash, F.lit(n_blocks)).alias("block")
    )

    def pack_block(block: pa.Table) -> pa.Table:
        block = block.sort_by(_SORT_KEYS)
        seq_indices, offsets = _compute_placements(
            block["length"].fill_null(-1).to_pylist(), capacity
        )
        first_id = block["block"][0].as_py() << _SEQUENCE_BITS
        return _flag_for_repacking(
            _with_placements(block, first_id + seq_indices, offsets),
            capacity,
            block_rows,
        )

    def repack_pool(pool: pa.Table) -> pa.Table:
        pool = pool.drop_columns("is_loose").sort_by(_SORT_KEYS)
        seq_ids = np.unique(pool["sequence_id"].to_numpy())
        seq_indices, offsets = _compute_placements(pool["length"].to_pylist(), capacity)
        if seq_indices.max() < len(seq_ids):
            pool = _with_placements(
                pool.drop_columns(["sequence_id", "offset"]),
                seq_ids[seq_indices],
                offsets,
            )
        return _flag_for_repacking(pool, capacity, block_rows)

    schema = (
        StructType([*partitioned.schema])
        .add("sequence_id", "long")
        .add("offset", "long")
    )
    schema.add("is_loose", "boolean")
    finalized = []
    packed = partitioned.groupBy("block").applyInArrow(pack_block, schema)
    while n_blocks > 1:
        packed = materialize(packed)
        n_blocks = ceil(n_blocks / _BLOCKS_PER_POOL)
        finalized.append(packed.filter("NOT is_loose"))
        pools = packed.filter("is_loose").withColumn("block", F.col("block") % n_blocks)
        packed = pools.groupBy("block").applyInArrow(repack_pool, schema)
    placements = reduce(DataFrame.union, finalized, packed)
    return rows.join(placements, "number").select("row.*", "sequence_id", "offset")


def build_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its concatenated `ids` and per-piece `doc_ids` and `offsets`."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    concatenated_ids = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return (
        packed.filter(F.col("sequence_id").isNotNull())
        .groupBy("sequence_id")
        .agg(parts.alias("parts"))
        .select(
            "sequence_id",
            concatenated_ids.alias("ids"),
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.offset").alias("offsets"),
        )
    )


def reduce_by_dominance(
    lengths: Sequence[int], capacity: int
) -> tuple[list[list[int]], list[int]]:
    """Return the sequences fixed without loss of optimality and the remaining lengths, ascending."""
    fixed, remaining = [], sorted(lengths)
    while True:
        n_fixed_before = len(fixed)
        for length in sorted(set(remaining), reverse=True):
            while (idx := bisect_right(remaining, length) - 1) >= 0 and remaining[
                idx
            ] == length:
                del remaining[idx]
                dominant_set = _find_dominant_set(remaining, capacity - length)
                if dominant_set is None:
                    remaining.insert(idx, length)
                    break
                for other_length in dominant_set:
                    del remaining[bisect_right(remaining, other_length) - 1]
                fixed.append([length, *dominant_set])
        if len(fixed) == n_fixed_before:
            return fixed, remaining


def best_fit_decreasing(lengths: Sequence[int], capacity: int) -> list[list[int]]:
    """Pack lengths in descending order, placing each in the fullest sequence it fits."""
    sequences: list[list[int]] = []
    free_spaces: list[tuple[int, int]] = []
    for length in sorted(lengths, reverse=True):
        idx = bisect_left(free_spaces, (length, 0))
        free_space, seq_idx = (
            free_spaces.pop(idx)
            if idx < len(free_spaces)
            else (capacity, len(sequences))
        )
        if seq_idx == len(sequences):
            sequences.append([])
        sequences[seq_idx].append(length)
        insort(free_spaces, (free_space - length, seq_idx))
    return sequences


def _find_dominant_set(lengths: list[int], free_space: int) -> list[int] | None:
    """Return lengths that fit `free_space` and dominate all other feasible sets, or None if unproven."""
    n_fitting = bisect_right(lengths, free_space)
    if n_fitting == 0:
        return []
    longest = lengths[n_fitting - 1]
    if longest == free_space or n_fitting == 1 or lengths[0] + lengths[1] > free_space:
        return [longest]
    if n_fitting > 2 and sum(lengths[:3]) <= free_space:
        return None

    high, low = _find_best_fitting_pair(lengths, n_fitting, free_space)
    if longest >= lengths[high] + lengths[low]:
        return [longest]
    # This pair can only fail to dominate another whose lengths both lie between its own.
    inner = bisect_right(lengths, lengths[low])
    has_inner_pair = (
        inner + 1 < high and lengths[inner] + lengths[inner + 1] <= free_space
    )
    return (
        [lengths[high], lengths[low]]
        if lengths[high] == longest and not has_inner_pair
        else None
    )


def _find_best_fitting_pair(
    lengths: list[int], n_fitting: int, free_space: int
) -> tuple[int, int]:
    """Return the indices of the two lengths with the largest sum that fits, longer one first."""
    best, high = (1, 0), n_fitting - 1
    while high > 0 and 2 * lengths[high] >= lengths[best[0]] + lengths[best[1]]:
        low = bisect_right(lengths, free_space - lengths[high], 0, high) - 1
        if (
            low >= 0
            and lengths[high] + lengths[low] > lengths[best[0]] + lengths[best[1]]
        ):
            best = high, low
        high = bisect_left(lengths, lengths[high]) - 1
    return best


def _compute_placements(
    lengths: list[int], capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each piece's sequence index and offset, or -1 for pieces that cannot be packed."""
    fixed, remaining = reduce_by_dominance(
        [n for n in lengths if 0 <= n <= capacity], capacity
    )
    rows_by_length = defaultdict(list)
    for row in reversed(range(len(lengths))):
        rows_by_length[lengths[row]].append(row)

    seq_indices, offsets = np.full((2, len(lengths)), -1, np.int64)
    for seq_idx, sequence in enumerate(
        fixed + best_fit_decreasing(remaining, capacity)
    ):
        offset = 0
        for length in sequence:
            row = rows_by_length[length].pop()
            seq_indices[row], offsets[row] = seq_idx, offset
            offset += length
    return seq_indices, offsets


def _with_placements(
    block: pa.Table, seq_ids: np.ndarray, offsets: np.ndarray
) -> pa.Table:
    """Append `sequence_id` and `offset` columns, both null where the offset is -1."""
    for name, column in (("sequence_id", seq_ids), ("offset", offsets)):
        block = block.append_column(name, pa.array(column, mask=offsets < 0))
    return block


def _flag_for_repacking(block: pa.Table, capacity: int, block_rows: int) -> pa.Table:
    """Append an `is_loose` column flagging the pieces whose sequences should be repacked.

    Underfilled sequences are selected, emptiest first, until the block's share of a pool is reached.
    """
    seq_ids = block["sequence_id"].fill_null(-1).to_numpy()
    unique_ids, seq_indices, n_pieces = np.unique(
        seq_ids, return_inverse=True, return_counts=True
    )
    n_tokens = np.bincount(seq_indices, block["length"].fill_null(0).to_numpy())
    n_tokens[unique_ids < 0] = capacity
    order = np.argsort(n_tokens, kind="stable")
    pieces_before = np.cumsum(n_pieces[order]) - n_pieces[order]
    to_repack = order[
        (n_tokens[order] < capacity) & (pieces_before * _BLOCKS_PER_POOL < block_rows)
    ]
    return block.append_column("is_loose", pa.array(np.isin(seq_indices, to_repack)))
