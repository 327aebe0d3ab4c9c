import math
import os
import random
import struct
import zlib
from collections import defaultdict
from functools import cache
from itertools import accumulate

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from spendlens.llm import queries, tokens
from spendlens.llm.packing import (
    best_fit_decreasing,
    pack_pieces,
    reduce_by_dominance,
    build_sequences,
)
from spendlens.llm.tokens import tokenize_into_pieces
from tests.llm.corpus import documents_frame, prose, table, with_conflicting_columns
from tests.support import assert_same_rows, values

PIECE = ("doc_id", "piece", "start", "length")


def tokenizer_file(name=queries.TOKENIZER_FILE):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def expected_pieces(documents, tokenizer_path, max_tokens):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    for doc_id, text in documents:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for piece, start in enumerate(range(0, len(ids), max_tokens)):
            piece_ids = ids[start : start + max_tokens]
            yield doc_id, piece, start, len(piece_ids), struct.pack(
                f"<{len(piece_ids)}I", *piece_ids
            )


def count_sequences(rows, capacity):
    """Assert that each sequence is contiguous and within capacity, and return the sequence count."""
    pieces_by_sequence = defaultdict(list)
    for row in rows:
        pieces_by_sequence[row.sequence_id].append((row.offset, row.length))
    for pieces in pieces_by_sequence.values():
        offsets, lengths = zip(*sorted(pieces))
        assert (
            list(offsets) == [0, *accumulate(lengths[:-1])] and sum(lengths) <= capacity
        )
    return len(pieces_by_sequence)


def min_sequence_count(lengths, capacity):
    @cache
    def solve(remaining):
        """Return the minimum (sequence count, last sequence's load) for the remaining pieces."""
        candidates = []
        for i, length in enumerate(remaining):
            count, load = solve(remaining[:i] + remaining[i + 1 :])
            fits = load + length <= capacity
            candidates.append((count, load + length) if fits else (count + 1, length))
        return min(candidates, default=(0, capacity))

    return solve(tuple(sorted(lengths)))[0]


def test_packing_preserves_token_ids_and_is_near_optimal(spark, typical_data):
    rows = queries.packed_sequences(spark, typical_data).collect()
    documents = [(row["doc_id"], row["text"]) for row in table(typical_data)]
    pieces = expected_pieces(documents, tokenizer_file(), 4_096)
    actual = [(*(row[name] for name in PIECE), row.ids_crc32) for row in rows]
    assert_same_rows(actual, [(*piece, zlib.crc32(ids)) for *piece, ids in pieces])
    assert (
        count_sequences(rows, 4_096)
        <= math.ceil(sum(row.length for row in rows) / 4_096) + 1
    )


@pytest.mark.parametrize(
    "name, by_word", [(queries.TOKENIZER_FILE, True), ("byte_bpe_50k.json", False)]
)
def test_token_ids_match_reference_tokenizer_on_edge_cases(
    spark, monkeypatch, name, by_word
):
    monkeypatch.setattr(tokens, "_BATCH_BYTES", 2_000)
    monkeypatch.setattr(tokens, "_REMEMBERED_WORDS", 300)
    fragments = [
        *" \t\n\x0b\x1c\x85\xa0\u0301\x00Σİ😀<",
        "it",
        "'s",
        "42",
        "<|endoftext|>",
        "e",
    ]
    rng = random.Random(0)
    texts = ["".join(rng.choices(fragments, k=30)) for _ in range(300)]
    texts += [None, "", " ", "a " * 15, "a " * 16, prose(1, 20_000)]
    documents = [*enumerate(texts), (None, "a b"), (None, "a b")]
    docs_df = with_conflicting_columns(documents_frame(spark, documents))
    pieces_df = tokenize_into_pieces(
        docs_df, tokenizer_file(name), end_id=1, max_tokens=16, by_word=by_word
    )
    actual = [(*piece, bytes(ids)) for *piece, ids in values(pieces_df, *PIECE, "ids")]
    assert_same_rows(actual, expected_pieces(documents, tokenizer_file(name), 16))


@settings(max_examples=600, deadline=None)
@given(st.lists(st.integers(12, 60) | st.integers(1, 100), max_size=10))
def test_dominance_reduction_preserves_optimal_sequence_count(lengths):
    fixed, remaining = reduce_by_dominance(lengths, 100)
    assert sorted(sum(fixed, remaining)) == sorted(lengths)
    assert all(sum(sequence) <= 100 for sequence in fixed)
    assert len(fixed) + min_sequence_count(remaining, 100) == min_sequence_count(
        lengths, 100
    )


def test_dominance_reduction_matches_textbook_example():
    lengths = [99, 94, 79, 64, 50, 46, 43, 37, 32, 19, 18, 7, 6, 3]
    assert reduce_by_dominance(lengths, 100)[0][:2] == [[99], [94, 6]]


def test_best_fit_selects_fullest_sequence_with_capacity():
    assert best_fit_decreasing([70, 45, 45, 10, 5], 100) == [[70, 5], [45, 45, 10]]


def test_packing_splits_duplicates_across_blocks_and_leaves_invalid_lengths_unassigned(
    spark,
):
    input_rows = [(7, 0, 5)] * 2_000 + [
        (None, None, 10),
        (1, 0, None),
        (2, 0, 11),
        (3, 0, -1),
    ]
    pieces_df = spark.createDataFrame(
        input_rows, "doc_id long, piece int, length long"
    ).coalesce(1)
    pieces_df = with_conflicting_columns(pieces_df).withColumn("offset", F.lit("old"))
    rows = pack_pieces(pieces_df, 10, block_rows=500).collect()
    assigned = [row for row in rows if row.sequence_id is not None]
    assert (len(rows), len(assigned), rows[0].block) == (2_004, 2_001, "extra")
    assert count_sequences(assigned, 10) == 1_001
    assert len({row.sequence_id >> 32 for row in assigned}) >= 4


def test_packing_does_not_leave_a_partial_sequence_per_block(spark):
    rng = random.Random(0)
    input_rows = [(n, 0, rng.randint(1, 20)) for n in range(4_000)]
    pieces_df = spark.createDataFrame(
        input_rows, "doc_id long, piece int, length long"
    ).coalesce(1)
    rows = pack_pieces(pieces_df, 100, block_rows=100).collect()
    assert_same_rows([(row.doc_id, row.piece, row.length) for row in rows], input_rows)
    assert count_sequences(rows, 100) == math.ceil(
        sum(row.length for row in rows) / 100
    )


def test_build_sequences_concatenates_pieces_at_their_offsets(spark):
    docs_df = documents_frame(spark, [prose(n, 3 + n) for n in range(30)])
    packed_df = pack_pieces(
        tokenize_into_pieces(docs_df, tokenizer_file(), end_id=1, max_tokens=32), 32
    )
    sequences_by_id = {
        row.sequence_id: row for row in build_sequences(packed_df).collect()
    }
    for piece in packed_df.collect():
        sequence = sequences_by_id[piece.sequence_id]
        assert (
            sequence.ids[4 * piece.offset : 4 * (piece.offset + piece.length)]
            == piece.ids
        )
        assert (piece.doc_id, piece.offset) in zip(sequence.doc_ids, sequence.offsets)


def test_empty_input_returns_no_sequences(spark):
    assert queries.build_packing_plan(documents_frame(spark, [])).collect() == []
