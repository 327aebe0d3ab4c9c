import random
import zlib
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from spendlens.llm import queries
from spendlens.llm.sharding import (
    assign_shards,
    partition_by_differencing,
    write_shards,
)
from tests.llm.corpus import (
    index_by_id,
    documents_frame,
    table,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, settings, values


def validate_shard_sizes(assigned_df, texts):
    """Validate sizes, checksums, groups and slots, and return shard sizes in bytes, ascending."""
    rows_by_id = index_by_id(assigned_df)
    rows_by_shard = defaultdict(list)
    shard_by_text = {}
    assert rows_by_id.keys() == texts.keys()
    for doc_id, text in texts.items():
        row, text_bytes = rows_by_id[doc_id], (text or "").encode()
        assert (row["size"], row.text_crc32) == (
            len(text_bytes) + 1,
            zlib.crc32(text_bytes),
        )
        assert shard_by_text.setdefault(text_bytes, row.shard) == row.shard
        rows_by_shard[row.shard].append(row)
    assert set(rows_by_shard) <= set(range(8))
    for rows in rows_by_shard.values():
        assert sorted(row.slot for row in rows) == list(range(len(rows)))
    return sorted(sum(row["size"] for row in rows) for rows in rows_by_shard.values())


@pytest.mark.parametrize(
    "n_parts, expected", [(1, [30]), (2, [14, 16]), (3, [8, 11, 11])]
)
def test_differencing_matches_textbook_example(n_parts, expected):
    sizes, loads = [8, 7, 6, 5, 4], [0] * n_parts
    for size, partition in zip(sizes, partition_by_differencing(sizes, n_parts)):
        loads[partition] += size
    assert sorted(loads) == expected


def test_shard_sizes_are_balanced_within_a_few_bytes(spark, large_data):
    texts = {row["doc_id"]: row["text"] for row in table(large_data)}
    shard_sizes = validate_shard_sizes(queries.shards(spark, large_data), texts)
    assert len(shard_sizes) == 8 and shard_sizes[-1] - shard_sizes[0] <= 16


def test_balances_skewed_groups_across_multiple_bundling_levels(spark):
    rng = random.Random(0)
    texts = [f"{n} {'é' * rng.randrange(200)}" for n in range(6_000)]
    texts += ["hot " * 70] * 3_000 + ["warm " * 40] * 600 + ["x" * 100_000, None, ""]
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        multi_partition_df = assign_shards(
            documents_frame(spark, texts), 8, block_groups=256
        )
        *balanced_sizes, largest_size = validate_shard_sizes(
            multi_partition_df, dict(enumerate(texts))
        )
    assert largest_size == 281 * 3_000
    assert balanced_sizes[-1] - balanced_sizes[0] <= 0.005 * balanced_sizes[0]
    single_partition_df = assign_shards(
        documents_frame(spark, texts, partitions=1), 8, block_groups=256
    )
    assert_same_rows(single_partition_df.collect(), multi_partition_df.collect())


def test_write_shards_preserves_all_rows_including_nulls_and_duplicates(
    spark, tmp_path
):
    input_rows = [(1, "a"), (1, "a"), (None, "b"), (1, "c"), (2, None)]
    docs_df = with_conflicting_columns(documents_frame(spark, input_rows))
    write_shards(docs_df, str(tmp_path / "shards"), 8)
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assigned_df = assign_shards(docs_df, 8)
    assert sorted(written_df.columns) == sorted(docs_df.columns)
    assert_same_rows(values(written_df, "doc_id", "text"), input_rows)
    assert_same_rows(
        values(written_df, "doc_id", "shard"), values(assigned_df, "doc_id", "shard")
    )
    assert len(set(values(assigned_df, "shard", "slot"))) == len(input_rows)


def test_shard_files_are_sorted_by_slot(spark, tmp_path):
    docs_df = documents_frame(spark, [f"text {n % 150}" for n in range(400)])
    write_shards(docs_df, str(tmp_path / "shards"), 4)
    assignments = index_by_id(assign_shards(docs_df, 4))
    files = list(tmp_path.glob("shards/*/*.parquet"))
    assert len(files) == 4
    for file in files:
        slots = [
            assignments[doc_id].slot
            for doc_id in pq.read_table(file)["doc_id"].to_pylist()
        ]
        assert slots == list(range(len(slots)))


def test_empty_input_returns_no_shards(spark):
    assert assign_shards(documents_frame(spark, []), 8).collect() == []
