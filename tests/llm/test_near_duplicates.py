import random
import string
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from spendlens.llm import queries, rows, superminhash, verification
from spendlens.llm.components import connected_components
from spendlens.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from spendlens.llm.superminhash import (
    HashSetBatch,
    draw,
    build_shingle_sets,
    compute_signatures,
)
from tests.llm.corpus import (
    WORD,
    index_by_id,
    documents_frame,
    prose,
    table,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, settings, values

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def shingles(text):
    words = WORD.findall((text or "").translate(LOWER))
    return {
        tuple(words[i : i + 5]) for i in range(max(len(words) - 4, min(len(words), 1)))
    }


def is_near_duplicate(left, right):
    overlap = len(left & right)
    return overlap > 0 and 100 * overlap >= 75 * (len(left) + len(right) - overlap)


def lowest_reachable(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def assert_equals_brute_force(result_df, texts):
    shingle_sets = {doc_id: shingles(text) for doc_id, text in texts.items()}
    edges = [
        (a, b)
        for a, b in combinations(shingle_sets, 2)
        if is_near_duplicate(shingle_sets[a], shingle_sets[b])
    ]
    component_ids = lowest_reachable(shingle_sets, edges)
    expected = [
        (n, len(shingle_sets[n]), component_ids[n], n == component_ids[n])
        for n in shingle_sets
    ]
    assert_same_rows(
        values(result_df, "doc_id", "n_shingles", "component_id", "kept"), expected
    )


def apply_random_edits(text, n_edits, seed):
    rng, words = random.Random(seed), text.split()
    for _ in range(n_edits):
        i = rng.randrange(len(words))
        words[i : i + 1] = rng.choice([[], ["the"], [f"new{seed}"]])
    return " ".join(words)


def test_corpus_groups_match_brute_force(spark, typical_data):
    texts = {row["doc_id"]: row["text"] for row in table(typical_data)}
    assert_equals_brute_force(queries.near_duplicates(spark, typical_data), texts)


@pytest.mark.parametrize("is_large", [False, True])
def test_clusters_chains_and_shared_passages_match_brute_force(
    spark, monkeypatch, is_large
):
    if is_large:
        monkeypatch.setattr(rows, "BROADCAST_ROWS", -1)
        monkeypatch.setattr(verification, "_TILE_ROWS", 40)
    cluster = [
        prose(1, 150),
        *(apply_random_edits(prose(1, 150), n % 8, n) for n in range(200)),
    ]
    cluster_without_original = [
        apply_random_edits(prose(2, 150), 2 + n % 2, n) for n in range(120)
    ]
    chain = [" ".join(prose(3, 800).split()[i : i + 100]) for i in range(0, 700, 13)]
    shared_passage_texts = [
        f"{prose(4, 90)} {prose(100 + n, 8 + n % 60)}" for n in range(180)
    ]
    texts = cluster + cluster_without_original + chain + shared_passage_texts
    random.Random(0).shuffle(texts)
    assert_equals_brute_force(
        find_near_duplicate_groups(documents_frame(spark, texts)),
        dict(enumerate(texts)),
    )


def test_similarity_threshold_case_folding_and_short_texts(spark):
    words = [f"w{n}" for n in range(30)]
    texts = [
        " ".join(words[:8]),
        " ".join(words[:7]),
        " ".join(words[10:21]),
        " ".join(words[10:19]),
        "Tiny\tTEXT\n",
        " tiny text",
        "tiny text here",
        "É",
        "é",
        "a\u00a0b",
        "a b",
        None,
        "",
        " \n",
        prose(1, 60_000),
        prose(1, 59_000),
    ]
    rows_by_id = index_by_id(find_near_duplicate_groups(documents_frame(spark, texts)))
    expected = [0, 0, 2, 3, 4, 4, 6, 7, 8, 9, 10, 11, 12, 13, 14, 14]
    assert [rows_by_id[n].component_id for n in range(len(texts))] == expected
    assert [rows_by_id[n].n_shingles for n in range(len(texts))] == [
        len(shingles(t)) for t in texts
    ]


def test_keeps_one_row_per_group_with_null_and_duplicate_ids(spark):
    a, b, c = prose(1), prose(2), prose(3)
    input_rows = [(5, a), (5, a), (None, a), (7, a + " x"), (None, b), (None, b + " x")]
    input_rows += [(5, c), (9, None)]
    docs_df = with_conflicting_columns(documents_frame(spark, input_rows))
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    prefixes = [
        (row.doc_id, row.text and row.text[:30]) for row in deduplicated_df.collect()
    ]
    assert_same_rows(prefixes, [(5, a[:30]), (None, b[:30]), (5, c[:30]), (9, None)])


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents_frame(spark, [])).collect() == []


def test_connected_components_handles_long_path_and_hub_across_partitions(spark):
    nodes = random.Random(1).sample(range(5_000), 900)
    edges = [
        *zip(nodes[:500], nodes[1:501]),
        *((9_999, node) for node in nodes[600:]),
        (-1, -1),
    ]
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        result_df = connected_components(
            spark.createDataFrame(edges, "a long, b long").repartition(8)
        )
    component_ids = lowest_reachable({node for edge in edges for node in edge}, edges)
    assert_same_rows(
        result_df.collect(),
        [pair for pair in component_ids.items() if pair[0] != pair[1]],
    )


def test_finds_link_when_top_candidate_fails_verification(spark):
    # Small multiples of 16 all flip the same bit, which makes set 2 a false-positive match for set 1.
    def multiples_of_16(*ranges):
        return [16 * n for value_range in ranges for n in value_range]

    input_rows = [
        (1, 1, multiples_of_16(range(100))),
        (2, 2, multiples_of_16(range(30), range(100, 170))),
        (3, 2, multiples_of_16(range(99))),
        *((n, 3, multiples_of_16(range(30, 400))) for n in range(4, 10)),
    ]
    shingles_df = spark.createDataFrame(
        input_rows, "node long, group long, shingles array<long>"
    )
    assert_same_rows(
        verification.find_cross_group_links(shingles_df, 75).collect(), [(1, 3)]
    )


def test_early_termination_does_not_change_signatures(monkeypatch):
    monkeypatch.setattr(superminhash, "_ELEMENTS_AT_ONCE", 50)
    shingle_sets = build_shingle_sets(
        pa.array([prose(1, 200), "", "one", prose(2, 9), prose(3, 40)]), 5
    )
    length = 24
    for elements, signature in zip(
        shingle_sets.each(), compute_signatures(shingle_sets, length)
    ):
        min_hashes = [2**64 - 1] * length
        for element in elements:
            slots = list(range(length))
            for rank in range(length):
                (swap_index,), (value,) = draw(np.array([element]), rank, length)
                slots[rank], slots[swap_index] = slots[swap_index], slots[rank]
                min_hashes[slots[rank]] = min(min_hashes[slots[rank]], int(value))
        assert signature.tolist() == min_hashes


def test_jaccard_estimates_are_unbiased_with_lower_variance_than_minhash():
    hashes = np.random.default_rng(0).integers(0, 2**63, (3_000, 40), np.uint64)
    batches = (
        HashSetBatch(subset.ravel(), np.full(len(hashes), 35))
        for subset in (hashes[:, :35], hashes[:, 5:])
    )
    left, right = (compute_signatures(batch, 255) for batch in batches)
    estimates = (left == right).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.75, abs=0.002)
    assert estimates.var() < 0.6 * 0.75 * 0.25 / 255
