"""Near-duplicate detection using SuperMinHash, LSH banding, verification and union-find.

1. Compute a signature per text. Link texts with identical shingle sets and keep one representative.
2. Split signatures into bands. Texts with an identical band share a bucket.
3. Pick each bucket's most central text as its pivot. Verify each text against its most frequent
   pivot using full shingle sets. This links a group of n duplicates with n comparisons.
4. Buckets that still span several groups, e.g. because of common boilerplate, may contain more
   links. `find_cross_group_links` finds these exactly, without comparing every pair.
5. Merge the links into connected components with union-find.

Shingles are compared by their 64-bit hashes.
"""

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.llm.batches import map_text_batches
from spendlens.llm.components import connected_components
from spendlens.llm.expressions import text_or_empty
from spendlens.llm.rows import broadcast_if_small, repeat_rows, row_key, materialize
from spendlens.llm.superminhash import (
    HashSetBatch,
    compute_band_keys,
    build_shingle_sets,
    compute_signatures,
)
from spendlens.llm.verification import find_cross_group_links, verify_pairs
from spendlens.operators.joins import join_on

_BATCH_BYTES = 2 << 20


def find_near_duplicate_groups(
    docs: DataFrame,
    *,
    shingle_words: int = 5,
    min_percent: int = 75,
    bands: int = 51,
    band_slots: int = 5,
) -> DataFrame:
    """Return `doc_id`, `row_key`, `n_shingles`, `component_id` and `kept` for each input row.

    Two texts are linked if they share at least `min_percent` of their shingles. `component_id` is
    the lowest id in the connected component, and that document is marked `kept`. A pair with
    similarity s shares no bucket with probability about (1 - s^band_slots)^bands. With the defaults,
    that is one in a million at 75 percent similarity and two in a billion at 80 percent.

    Null, empty and blank texts have no shingles or links. Long texts are not truncated. Null ids
    sort last, so such a row is kept only if its whole group has null ids. If different texts share
    the lowest id, one is kept deterministically. Duplicate rows get the same result. Empty input
    gives an empty result, and other columns are ignored.
    """
    texts = docs.select(
        F.col("doc_id").cast("long"), row_key(), text_or_empty().alias("text")
    )
    hashed_docs = materialize(
        _compute_lsh_buckets(texts, shingle_words, bands, band_slots)
    )
    non_empty = hashed_docs.filter("n_shingles > 0")

    representatives = non_empty.groupBy("digest").agg(F.min("node").alias("original"))
    exact_duplicates = materialize(
        join_on(non_empty, representatives, ["digest"])
        .filter("node != original")
        .select("node", "original")
    )
    members = materialize(
        _find_shared_buckets(
            non_empty.join(broadcast_if_small(exact_duplicates), "node", "anti")
        )
    )
    # Sum bucket sizes to estimate centrality: a group's central texts fall in its largest buckets.
    candidates = materialize(
        members.groupBy("node")
        .agg(F.sum("members").alias("centrality"))
        .join(hashed_docs.select("node", "row_key"), "node")
    )
    shingle_sets = materialize(
        _compute_candidate_shingles(texts, candidates, shingle_words)
    )

    pivot_pairs = materialize(_pair_with_pivots(members, candidates))
    pivot_components = connected_components(
        verify_pairs(pivot_pairs, shingle_sets, min_percent)
    )
    unresolved = materialize(
        _find_unresolved_members(members, pivot_pairs, pivot_components)
    )
    cross_group_links = find_cross_group_links(
        shingle_sets.join(broadcast_if_small(unresolved), "node"), min_percent
    )
    return _label_components(
        hashed_docs,
        connected_components(
            exact_duplicates.union(pivot_components).union(cross_group_links)
        ),
    )


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Keep one row of `docs`, with all columns, per group from `find_near_duplicate_groups`.

    Exact duplicates of a kept row are also dropped.
    """
    keep_flags = find_near_duplicate_groups(docs, **options).select("row_key", "kept")
    return repeat_rows(
        docs, keep_flags, row_key(), copies=F.max(F.col("kept").cast("int"))
    )


def _compute_lsh_buckets(
    texts: DataFrame, shingle_words: int, bands: int, band_slots: int
) -> DataFrame:
    """Compute each row's `node` id, shingle count, shingle set `digest` and LSH `buckets`."""

    def hash_batch(batch: pa.RecordBatch) -> dict:
        shingle_sets = build_shingle_sets(batch["text"], shingle_words)
        buckets = compute_band_keys(
            compute_signatures(shingle_sets, bands * band_slots), bands
        )
        return {
            "doc_id": batch["doc_id"],
            "row_key": batch["row_key"],
            "n_shingles": shingle_sets.sizes,
            "digest": pa.array(
                map(xxhash.xxh3_128_digest, shingle_sets.each()), pa.binary()
            ),
            "buckets": HashSetBatch(
                buckets.ravel(), np.full(len(batch), bands)
            ).to_arrow(),
        }

    schema = "doc_id long, row_key string, n_shingles long, digest binary, buckets array<long>"
    hashed_docs = map_text_batches(texts, hash_batch, schema, _BATCH_BYTES)
    return hashed_docs.withColumn("node", F.monotonically_increasing_id())


def _find_shared_buckets(hashed_docs: DataFrame) -> DataFrame:
    """Return `bucket`, `node` and bucket size (`members`) for buckets with multiple nodes."""
    entries = hashed_docs.select("node", F.explode("buckets").alias("bucket"))
    shared_buckets = (
        entries.groupBy("bucket")
        .agg(F.count("*").alias("members"))
        .filter("members > 1")
    )
    return entries.join(broadcast_if_small(materialize(shared_buckets)), "bucket")


def _compute_candidate_shingles(
    texts: DataFrame, candidates: DataFrame, shingle_words: int
) -> DataFrame:
    """Recompute `shingles` for the candidates, which is cheaper than storing them for all texts."""

    def shingle_batch(batch: pa.RecordBatch) -> dict:
        shingle_sets = build_shingle_sets(batch["text"], shingle_words)
        return {"node": batch["node"], "shingles": shingle_sets.to_arrow()}

    candidate_texts = (
        texts.join(broadcast_if_small(candidates.select("row_key", "node")), "row_key")
        .select("node", "text")
        .dropDuplicates(["node"])
    )
    return map_text_batches(
        candidate_texts, shingle_batch, "node long, shingles array<long>", _BATCH_BYTES
    )


def _pair_with_pivots(members: DataFrame, candidates: DataFrame) -> DataFrame:
    """Pair each `node` with the most frequent pivot (`other`) of its buckets, excluding itself."""
    pivots = (
        members.join(
            broadcast_if_small(candidates.select("node", "centrality")), "node"
        )
        .groupBy("bucket")
        .agg(F.max_by("node", F.struct("centrality", "node")).alias("other"))
    )
    return (
        join_on(members, pivots, ["bucket"])
        .filter("node != other")
        .groupBy("node", "other")
        .count()
        .groupBy("node")
        .agg(F.max_by("other", F.struct("count", "other")).alias("other"))
    )


def _find_unresolved_members(
    members: DataFrame, pivot_pairs: DataFrame, pivot_components: DataFrame
) -> DataFrame:
    """Return `node` and `group` for members of buckets that span multiple groups.

    Two-member buckets whose pair was already compared are skipped, whether or not it matched.
    """
    labeled_members = members.join(
        broadcast_if_small(pivot_components), "node", "left"
    ).select("bucket", "node", F.coalesce("root", "node").alias("group"))
    compared_pairs = pivot_pairs.select(
        F.lit(2).alias("members"),
        F.least("node", "other").alias("low"),
        F.greatest("node", "other").alias("high"),
    )
    mixed_buckets = (
        labeled_members.groupBy("bucket")
        .agg(
            (F.min("group") != F.max("group")).alias("is_mixed"),
            F.count("*").alias("members"),
            F.min("node").alias("low"),
            F.max("node").alias("high"),
        )
        .filter("is_mixed")
        .join(broadcast_if_small(compared_pairs), compared_pairs.columns, "anti")
    )
    return (
        join_on(labeled_members, mixed_buckets, ["bucket"], "semi")
        .select("node", "group")
        .distinct()
    )


def _label_components(hashed_docs: DataFrame, components: DataFrame) -> DataFrame:
    sort_key = F.struct(F.isnull("doc_id").alias("lacks_id"), "doc_id", "row_key")
    rows = hashed_docs.join(broadcast_if_small(components), "node", "left").select(
        sort_key.alias("own"), "n_shingles", F.coalesce("root", "node").alias("group")
    )
    representatives = materialize(
        rows.groupBy("group")
        .agg(F.min("own").alias("keeper"), F.count("*").alias("rows"))
        .filter("rows > 1")
    )
    representative = F.coalesce("keeper", "own")
    return rows.join(broadcast_if_small(representatives), "group", "left").select(
        "own.doc_id",
        "own.row_key",
        "n_shingles",
        representative["doc_id"].alias("component_id"),
        (F.col("own.row_key") == representative["row_key"]).alias("kept"),
    )
