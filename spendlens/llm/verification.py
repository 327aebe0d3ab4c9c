"""Exact Jaccard similarity verification for linking shingle sets.

Each set is a row with a `node` ID and `shingles`, an array of distinct longs.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlens.llm.rows import broadcast_if_small, materialize
from spendlens.operators.joins import join_on

_TILE_ROWS = 1_000
_BITMAP_WORDS = 16


def verify_pairs(pairs: DataFrame, sets: DataFrame, min_percent: int) -> DataFrame:
    """Return the (`node`, `other`) pairs with Jaccard similarity of at least `min_percent`%."""
    other_sets = sets.select(
        F.col("node").alias("other"), F.col("shingles").alias("other_shingles")
    )
    overlap = F.size(F.array_intersect("shingles", "other_shingles"))
    return (
        pairs.join(sets.select("node", "shingles"), "node")
        .join(other_sets, "other")
        .filter(
            _meets_jaccard_threshold(
                overlap, F.size("shingles"), F.size("other_shingles"), min_percent
            )
        )
        .select(*pairs.columns)
    )


def find_cross_group_links(sets: DataFrame, min_percent: int) -> DataFrame:
    """Return at least one (`node`, `other`) link for each pair of `group`s with similar sets.

    Uses prefix filtering (Xiao, Wang, Lin and Yu, 2008). With shingles sorted by ascending document
    frequency, the overlap of two sets is bounded by the shorter of their suffixes starting at the
    first shared shingle. Candidates must therefore share a shingle in both prefixes, and common
    boilerplate only produces candidates among texts that contain little else.

    Each set is first verified against its best candidate in every other group. Only if that fails
    are all of its remaining candidates in that group enumerated and verified.
    """

    def verify_candidates(pairs: DataFrame) -> DataFrame:
        candidate_nodes = pairs.select(
            F.explode(F.array("node", "other")).alias("node")
        )
        candidate_sets = sets.join(broadcast_if_small(candidate_nodes), "node", "semi")
        return materialize(verify_pairs(pairs, candidate_sets, min_percent))

    join_keys = ["node", "other_group"]
    candidates = _find_candidate_pairs(
        materialize(_build_prefix_index(sets, min_percent)), sets, min_percent
    )
    best_candidates = materialize(
        candidates.groupBy(*join_keys).agg(
            F.min_by("other", "distance").alias("other"),
            (F.min("other") != F.max("other")).alias("has_more"),
        )
    )
    links = verify_candidates(best_candidates)
    unmatched = materialize(
        best_candidates.filter("has_more").join(
            broadcast_if_small(links), join_keys, "anti"
        )
    )
    if not unmatched.isEmpty():
        fallback_pairs = candidates.join(
            broadcast_if_small(unmatched), join_keys, "semi"
        ).select("node", "other")
        return links.select("node", "other").union(
            verify_candidates(materialize(fallback_pairs.distinct()))
        )
    return links.select("node", "other")


def _meets_jaccard_threshold(
    overlap: Column, size: Column, other_size: Column, min_percent: int
) -> Column:
    """Check 100 * overlap >= min_percent * union, rearranged to reference `overlap` only once."""
    total_size = size.cast("long") + other_size
    return overlap.cast("long") * (100 + min_percent) >= min_percent * total_size


def _build_prefix_index(sets: DataFrame, min_percent: int) -> DataFrame:
    """Return each set's prefix shingles, with the suffix length at each position as `remaining`.

    Shingles that occur in only one group are excluded, as they cannot add to cross-group overlap.
    """
    postings = sets.select("node", "group", F.explode("shingles").alias("shingle"))
    cross_group_shingles = (
        postings.groupBy("shingle")
        .agg(
            F.count("*").alias("holders"),
            (F.min("group") != F.max("group")).alias("is_mixed"),
        )
        .filter("is_mixed")
        .select("shingle", "holders")
    )
    sorted_by_frequency = F.sort_array(F.collect_list(F.struct("holders", "shingle")))
    ordered_sets = (
        join_on(postings.drop("group"), cross_group_shingles, ["shingle"])
        .groupBy("node")
        .agg(sorted_by_frequency["shingle"].alias("shared"))
        .join(sets.select("node", "group", F.size("shingles").alias("size")), "node")
    )
    min_overlap = F.ceil(F.col("size").cast("long") * min_percent / 100).cast("int")
    prefix = F.slice(
        "shared", 1, F.greatest(F.size("shared") - min_overlap + 1, F.lit(0))
    )
    return (
        ordered_sets.withColumn("n_shared", F.size("shared"))
        .select(
            "node",
            "group",
            "size",
            "n_shared",
            F.posexplode(prefix).alias("at", "shingle"),
        )
        .withColumn("remaining", F.col("n_shared") - F.col("at"))
        .drop("n_shared", "at")
    )


def _build_bitmap(shingles: Column) -> Column:
    """Build a bitmap by flipping one bit per shingle.

    The Hamming distance of two bitmaps is a lower bound on the sets' symmetric difference size.
    """

    def build_word(word_index: Column) -> Column:
        def flip_bit(bits: Column, shingle: Column) -> Column:
            bit_index = F.shiftrightunsigned(shingle, 58).cast("int")
            return bits.bitwiseXOR(
                F.call_function("shiftleft", F.lit(1).cast("long"), bit_index)
            )

        bucket = F.filter(
            shingles, lambda shingle: F.pmod(shingle, _BITMAP_WORDS) == word_index
        )
        return F.aggregate(bucket, F.lit(0).cast("long"), flip_bit)

    return F.transform(F.sequence(F.lit(0), F.lit(_BITMAP_WORDS - 1)), build_word)


def _find_candidate_pairs(
    prefix_index: DataFrame, sets: DataFrame, min_percent: int
) -> DataFrame:
    """Return the cross-group pairs that pass both the prefix and bitmap filters.

    Each shingle's largest group is excluded from the probe side, so it is never joined with itself.
    Frequent shingles are salted into tiles to spread skewed join keys across tasks.
    """
    shingle_stats = (
        prefix_index.groupBy("shingle", "group")
        .agg(F.count("*").alias("rows"), F.min("size").alias("size"))
        .groupBy("shingle")
        .agg(
            F.max_by("group", F.struct("rows", "group")).alias("largest"),
            F.min("size").alias("least_size"),
            F.ceil(F.sum("rows") / _TILE_ROWS).alias("columns"),
            F.ceil((F.sum("rows") - F.max("rows")) / _TILE_ROWS).alias("lines"),
        )
        .filter("lines > 0")
    )
    can_meet_threshold = _meets_jaccard_threshold(
        F.col("remaining"), F.col("size"), F.col("least_size"), min_percent
    )
    eligible = materialize(
        join_on(prefix_index, shingle_stats, ["shingle"]).filter(can_meet_threshold)
    )
    bitmaps = sets.join(
        broadcast_if_small(eligible.select("node")), "node", "semi"
    ).select("node", _build_bitmap(F.col("shingles")).alias("bitmap"))
    eligible = eligible.join(broadcast_if_small(materialize(bitmaps)), "node")

    def assign_tiles(
        df: DataFrame, alias: str, salt_col: str, replica_col: str
    ) -> DataFrame:
        return df.select(
            "shingle",
            F.struct("node", "group", "size", "remaining", "bitmap").alias(alias),
            F.pmod(F.xxhash64("node"), F.col(f"{salt_col}s")).alias(salt_col),
            F.explode(F.sequence(F.lit(0), F.col(f"{replica_col}s") - 1)).alias(
                replica_col
            ),
        )

    probe_side = assign_tiles(
        eligible.filter("group != largest"), "a", "line", "column"
    )
    word_indices = range(_BITMAP_WORDS)
    hamming_distance = sum(
        F.expr(f"bit_count(a.bitmap[{i}] ^ b.bitmap[{i}])") for i in word_indices
    )
    sizes = F.col("a.size"), F.col("b.size")
    return (
        probe_side.join(
            assign_tiles(eligible, "b", "column", "line"), ["shingle", "line", "column"]
        )
        .filter(F.col("a.group") != F.col("b.group"))
        .filter(
            _meets_jaccard_threshold(
                F.least("a.remaining", "b.remaining"), *sizes, min_percent
            )
        )
        .filter(
            _meets_jaccard_threshold(
                (sum(sizes) - hamming_distance) / 2, *sizes, min_percent
            )
        )
        .select(
            "a.node",
            F.col("b.node").alias("other"),
            F.col("b.group").alias("other_group"),
            hamming_distance.alias("distance"),
        )
    )
