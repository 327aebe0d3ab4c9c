"""Resampling sources to target mixture weights, using only built-in functions.

A source whose target is 1.4 times its size is included once in full, and another 40 percent of its
words are sampled without replacement. Sampling follows Efraimidis and Spirakis (2006): each document
gets an exponential key divided by its quality, and the lowest keys are taken until the budget is met.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlens.llm.expressions import text_or_empty, extract_words
from spendlens.llm.quality import SYMBOL_PATTERN
from spendlens.llm.rows import broadcast_if_small, repeat_rows, row_key, materialize
from spendlens.operators.joins import join_on
from spendlens.operators.running_totals import running_totals

Weights = Mapping[str | None, float] | Sequence[float]


def symbol_free_quality() -> Column:
    """Score text by markup symbol density: 1 with no symbols, falling to 0.5 at 5 percent."""
    text = text_or_empty()
    return 1 / (
        1 + 20.0 * F.size(extract_words(text, SYMBOL_PATTERN)) / (F.length(text) + 1)
    )


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    *,
    budget: float = 1.5,
    max_epochs: float = 2.0,
    quality: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Compute how many times each row of `docs` appears in the mix. Requires a `source` column.

    Returns one row per input row with `doc_id`, `row_key`, `source`, `size` (word count),
    `source_size`, `target` (per source, in words), `copies` and `taken` (`copies` times `size`).

    The total word count times `budget` is split among sources by `weights`. This is either a mapping
    by source name, defaulting to 0, or a sequence assigned round-robin to sources in code point
    order. Each target is capped at `max_epochs` times the source's size, and the excess is
    redistributed. Documents are never split, so a source misses its target by at most half a
    document. `quality` is an expression over `docs` and defaults to `symbol_free_quality`; documents
    with null, NaN or non-positive quality are sampled last. The sample depends on `seed`, not on
    partitioning.

    Null and empty texts have size 0, and long texts are not truncated. A null source is treated as
    its own source and sorts last. Null ids pass through. Duplicate rows count as separate documents
    and are adjacent in the sampling order; other ties are broken by id. Empty input gives an empty
    result, and other columns are ignored.
    """
    quality = symbol_free_quality() if quality is None else quality
    doc_stats = materialize(
        docs.select(
            "doc_id",
            _mix_row_key(),
            "source",
            F.size(extract_words(text_or_empty())).cast("long").alias("size"),
            F.nanvl(quality.cast("double"), F.lit(0.0)).alias("quality"),
        )
    )
    sources = doc_stats.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = materialize(
        _compute_target_sizes(
            _assign_source_weights(sources, weights), budget, max_epochs
        )
    )

    uniform = (
        F.shiftrightunsigned(F.xxhash64("row_key", F.lit(seed)), 12) + 0.5
    ) / 2.0**52
    sampling_key = -F.log(uniform) / F.greatest("quality", F.lit(1e-300))
    keyed_docs = doc_stats.withColumn("draw", sampling_key)
    cumulative_sizes = running_totals(
        keyed_docs, order=["draw", "row_key"], amounts=["size"], group=["source"]
    )

    epochs = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    remainder = F.col("target") - epochs * F.col("source_size")
    is_sampled = F.col("size_before") + F.col("size") / 2 < remainder
    return (
        join_on(cumulative_sizes, broadcast_if_small(targets), ["source"])
        .withColumn("copies", epochs + is_sampled.cast("long"))
        .select(
            "doc_id", "row_key", "source", "size", "source_size", "target", "copies"
        )
        .withColumn("taken", F.col("copies") * F.col("size"))
    )


def mix_sources(docs: DataFrame, weights: Weights, **options) -> DataFrame:
    """Repeat each row of `docs` as many times as `plan_mix` specifies, keeping all columns."""
    return repeat_rows(
        docs, plan_mix(docs, weights, **options), _mix_row_key(), F.sum("copies")
    )


def _mix_row_key() -> Column:
    return row_key("doc_id", "source", "text")


def _assign_source_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not values or min(values) < 0:
        raise ValueError("give at least one weight, and no negative one")
    if isinstance(weights, Mapping):
        weight_exprs = (
            F.when(F.col("source").eqNullSafe(s), float(w)) for s, w in weights.items()
        )
        return sources.withColumn("weight", F.coalesce(*weight_exprs, F.lit(0.0)))
    counted = sources.withColumn("sources", F.lit(1))
    ranked = running_totals(
        counted, order=[F.asc_nulls_last("source")], amounts=["sources"]
    )
    weight_idx = (F.col("sources_before") % len(values)).cast("int")
    return ranked.select(
        *sources.columns, F.lit(list(map(float, values)))[weight_idx].alias("weight")
    )


def _compute_target_sizes(
    sources: DataFrame, budget: float, max_epochs: float
) -> DataFrame:
    """Allocate targets by water-filling: `weight` times a common level, capped per source.

    Sources reach their caps in order of size-to-weight ratio. For each source, assuming that only
    the preceding ones are capped gives a lower bound on the level. The true level is the maximum.
    """
    size = F.col("source_size")
    weight = F.col("weight")
    totals = running_totals(
        sources.withColumn("full_at", F.try_divide(size, weight)),
        [F.asc_nulls_last("full_at"), "source"],
        ["source_size", "weight"],
    )
    remaining_words = budget * F.col("source_size_total") - max_epochs * F.col(
        "source_size_before"
    )
    remaining_weight = F.col("weight_total") - F.col("weight_before")
    level = (
        totals.filter(weight > 0)
        .agg(F.max(F.try_divide(remaining_words, remaining_weight)))
        .first()[0]
    )
    target = F.least(weight * (level or 0.0), size * float(max_epochs))
    return totals.select("source", "source_size", target.alias("target"))
