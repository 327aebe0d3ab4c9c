from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from spendlens.llm import queries
from spendlens.llm.mixing import mix_sources, plan_mix
from tests.llm.corpus import (
    WORD,
    index_by_id,
    documents_frame,
    table,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, settings, values


def redistributed_targets(sizes):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    uncapped_weights = {
        source: (5, 2, 1)[n % 3] for n, source in enumerate(sorted_sources)
    }
    capped_targets = {}
    while True:
        scale = (1.5 * sum(sizes.values()) - sum(capped_targets.values())) / sum(
            uncapped_weights.values()
        )
        over_cap = [
            s for s, weight in uncapped_weights.items() if scale * weight > 2 * sizes[s]
        ]
        if not over_cap:
            return capped_targets | {
                source: scale * weight for source, weight in uncapped_weights.items()
            }
        for source in over_cap:
            capped_targets[source] = 2 * sizes[source]
            del uncapped_weights[source]


def assert_meets_targets(plan_df, documents):
    rows_by_id = index_by_id(plan_df)
    rows_by_source = defaultdict(list)
    for doc_id, text, source in documents:
        assert rows_by_id[doc_id]["size"] == len(WORD.findall(text or ""))
        rows_by_source[source].append(rows_by_id[doc_id])
    sizes = {
        source: sum(row["size"] for row in rows)
        for source, rows in rows_by_source.items()
    }
    for source, target in redistributed_targets(sizes).items():
        rows = rows_by_source[source]
        assert {row.source_size for row in rows} == {sizes[source]}
        assert [row.target for row in rows] == pytest.approx([target] * len(rows))
        assert (
            abs(sum(row.taken for row in rows) - target)
            <= max(r["size"] for r in rows) / 2
        )
        copies = {row.copies for row in rows}
        assert max(copies) <= min(2, min(copies) + 1)


def test_corpus_mix_meets_source_targets(spark, typical_data):
    documents = [
        (row["doc_id"], row["text"], row["source"]) for row in table(typical_data)
    ]
    assert_meets_targets(queries.source_mix(spark, typical_data), documents)


def test_plan_handles_skew_and_edge_cases_regardless_of_partitioning(spark):
    sources = ["hot"] * 6 + ["Z", "", None, "\uffff", "😀"]
    documents = [(n, "w " * (1 + n % 17), sources[n % 11]) for n in range(900)]
    documents += [
        (900, None, "blank"),
        (901, " ", "blank"),
        (902, "w " * 100_000, "long"),
    ]
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        multi_partition_df = plan_mix(
            documents_frame(spark, documents, partitions=7), (5, 2, 1)
        )
        assert_meets_targets(multi_partition_df, documents)
    single_partition_df = plan_mix(
        documents_frame(spark, documents[::-1], partitions=1), (5, 2, 1)
    )
    assert_same_rows(multi_partition_df.collect(), single_partition_df.collect())


def test_sampling_is_weighted_by_quality(spark):
    docs_df = documents_frame(spark, ["word"] * 9_000)
    quality = F.lit([1.0, 4.0, float("nan")])[(F.col("doc_id") % 3).cast("int")]
    mixed_df = mix_sources(docs_df, {"web": 1}, budget=0.1, quality=quality)
    sample_counts = Counter(row.doc_id % 3 for row in mixed_df.collect())
    assert (sample_counts.total(), sample_counts[2]) == (900, 0)
    assert 1 - sample_counts[1] / 3_000 == pytest.approx(
        (1 - sample_counts[0] / 3_000) ** 4, abs=0.04
    )


def test_mix_upsamples_whole_rows_and_excludes_unlisted_sources(spark):
    input_rows = [
        (1, "a b", "x"),
        (1, "a b", "x"),
        (None, "c", None),
        (1, "a b", "y"),
        (2, "d", "y"),
    ]
    docs_df = with_conflicting_columns(documents_frame(spark, input_rows))
    mixed_df = mix_sources(docs_df, {"x": 1, None: 1})
    assert mixed_df.dtypes == docs_df.dtypes
    assert_same_rows(values(mixed_df, "doc_id", "text", "source"), input_rows[:3] * 2)


def test_duplicate_rows_are_sampled_individually(spark):
    assert mix_sources(documents_frame(spark, [(1, "same")] * 100), [1]).count() == 150


def test_empty_input_returns_empty_mix(spark):
    assert mix_sources(documents_frame(spark, []), (5, 2, 1)).collect() == []
