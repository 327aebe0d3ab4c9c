import random

import xxhash
from pyspark.sql import functions as F

from spendlens.llm.winnowing import (
    CHARACTER_PATTERN,
    format_fingerprint,
    jaccard_similarity,
    find_shared_positions,
    with_fingerprints,
)
from tests.llm.corpus import (
    WORD,
    index_by_id,
    documents_frame,
    prose,
    table,
    with_conflicting_columns,
)
from tests.support import values


def reference_winnow(tokens, ngram_size=3, window_size=6):
    """Run the published winnowing algorithm using a rolling hash and a scan of every window."""
    base, prime = 1_000_003, 2**32 - 5
    token_hashes = [
        xxhash.xxh64_intdigest(token.encode(), 42) >> 32 for token in tokens
    ]
    token_hashes += [0] * (ngram_size - len(token_hashes)) if token_hashes else []
    ngram_hashes, rolling_hash = [], 0
    for i, token_hash in enumerate(token_hashes):
        outgoing_term = (
            token_hashes[i - ngram_size] * base**ngram_size if i >= ngram_size else 0
        )
        rolling_hash = (rolling_hash * base + token_hash - outgoing_term) % prime
        ngram_hashes += [rolling_hash] * (i >= ngram_size - 1)
    positions = range(len(ngram_hashes))
    windows = (
        positions[i : i + window_size]
        for i in positions[: max(len(positions) - window_size + 1, 1)]
    )
    selected = {min(window, key=lambda i: (ngram_hashes[i], -i)) for window in windows}
    return [(ngram_hashes[i], i) for i in sorted(selected)]


def fingerprint_pairs(spark, pairs):
    pairs_df = spark.createDataFrame(pairs, "one string, other string")
    return with_fingerprints(pairs_df, {"a": "one", "b": "other"})


def test_fingerprints_match_brute_force(spark, typical_data):
    texts = [row["text"] for row in table(typical_data)]
    texts += [None, "", " \n", "one", "😀 é", "a b c d", "same " * 30, "a b " * 20]
    texts.append(prose(1, 60_000))
    actual = index_by_id(with_fingerprints(documents_frame(spark, texts)))
    for n, text in enumerate(texts):
        assert list(map(tuple, actual[n].fingerprint)) == reference_winnow(
            WORD.findall(text or "")
        )


def test_ties_select_rightmost_ngram(spark):
    docs_df = documents_frame(spark, ["aaaaaaaa"])
    (row,) = with_fingerprints(
        docs_df, gram=2, window=4, token=CHARACTER_PATTERN
    ).collect()
    assert [entry.position for entry in row.fingerprint] == [3, 4, 5, 6]


def test_always_locates_shared_passage_at_guarantee_threshold(spark):
    rng = random.Random(0)
    pairs = []
    expected_offsets = []
    for n in range(200):
        passage = [f"p{n}.{i}" for i in range(8)]
        prefix_lengths = rng.randrange(30), rng.randrange(30)
        token_lists = (
            [*(f"{filler}{i}" for i in range(prefix_length)), *passage, *[filler] * 9]
            for filler, prefix_length in zip("xy", prefix_lengths)
        )
        pairs.append(tuple(map(" ".join, token_lists)))
        expected_offsets.append({prefix_lengths[1] - prefix_lengths[0]})
    actual = (
        fingerprint_pairs(spark, pairs)
        .select(find_shared_positions(F.col("a"), F.col("b")))
        .collect()
    )
    assert [
        {m.other_position - m.position for m in matches} for (matches,) in actual
    ] == expected_offsets


def test_shared_positions_match_brute_force_on_long_and_repetitive_texts(spark):
    def get_first_positions(text):
        return dict(reversed(reference_winnow(WORD.findall(text or ""))))

    long_text = prose(1, 150_000)
    pairs = [
        (long_text, f"{prose(2)} {long_text}"),
        (f"{prose(3)} " * 3, f"{prose(4)} {prose(3)} " * 2),
    ]
    pairs += [
        ("a b " * 20, "b a " * 20),
        ("one", "one"),
        (prose(5), prose(6)),
        (None, long_text),
    ]
    actual = (
        fingerprint_pairs(spark, pairs)
        .select(find_shared_positions(F.col("a"), F.col("b")))
        .collect()
    )
    for (matches,), texts in zip(actual, pairs, strict=True):
        left_positions, right_positions = map(get_first_positions, texts)
        shared_hashes = sorted(
            left_positions.keys() & right_positions.keys(), key=left_positions.get
        )
        assert list(map(tuple, matches)) == [
            (h, left_positions[h], right_positions[h]) for h in shared_hashes
        ]


def test_jaccard_similarity_decreases_as_more_text_is_replaced(spark):
    text, replacement = prose(1, 900), prose(2, 900)
    pairs = [
        (text, text[:offset] + replacement[offset:])
        for offset in (10**6, 3_600, 1_800, 0)
    ]
    pairs_df = fingerprint_pairs(spark, [*pairs, (None, ""), (text, None)])
    scores = [
        score
        for (score,) in pairs_df.select(
            jaccard_similarity(F.col("a"), F.col("b"))
        ).collect()
    ]
    assert scores[0] == 1 > scores[1] > 0.4 > scores[2] > 0.1 > scores[3]
    assert scores[4:] == [1, 0]


def test_preserves_edge_case_rows_and_input_columns(spark):
    docs_df = with_conflicting_columns(documents_frame(spark, [(None, "a b c")] * 2))
    docs_df = docs_df.withColumn("fingerprint", F.lit(1))
    fingerprinted_df = with_fingerprints(docs_df)
    assert fingerprinted_df.columns == docs_df.columns
    expected = f"{reference_winnow('abc')[0][0]:X}@0"
    assert (
        values(fingerprinted_df, "doc_id", format_fingerprint(F.col("fingerprint")))
        == [(None, expected)] * 2
    )
    assert with_fingerprints(documents_frame(spark, [])).collect() == []
