"""Predefined corpus queries. Each takes a SparkSession and the directory of input tables.

`documents.parquet` has `doc_id`, `text` and `source`; `pages.parquet` has `page_id`, `url` and
`html`. The queries return one compact row per document, with digests instead of full texts.
"""

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.llm import personal_data, secret_scan
from spendlens.llm.licenses import scan_licenses
from spendlens.llm.mixing import plan_mix
from spendlens.llm.near_duplicates import find_near_duplicate_groups
from spendlens.llm.packing import pack_pieces
from spendlens.llm.page_archive import archive_pages, read_pages
from spendlens.llm.quality import score_quality
from spendlens.llm.sharding import assign_shards
from spendlens.llm.spans import Detector, format_spans, filter_by_kind
from spendlens.llm.tokens import tokenize_into_pieces
from spendlens.session import new_scratch_folder

SOURCE_WEIGHTS = (5, 2, 1)
NUM_SHARDS = 8
SEQUENCE_TOKENS = 4_096
TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT = 1


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether deduplication keeps it."""
    return find_near_duplicate_groups(documents(spark, data_dir)).drop("row_key")


def licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's best-matching license and the spans of all its license notices."""
    notices = F.transform(
        "matches", lambda m: F.concat_ws(":", m["license"], m["start"], m["end"])
    )
    return scan_licenses(documents(spark, data_dir)).select(
        "doc_id", "license", "coverage", F.array_join(notices, ",").alias("spans")
    )


def secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the spans of credentials and other random-looking tokens in each document."""
    return _build_span_report(
        secret_scan.find_secrets(documents(spark, data_dir)), secret_scan.DETECTORS
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document for a mix 1.5x the corpus size."""
    plan = plan_mix(documents(spark, data_dir), SOURCE_WEIGHTS)
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to WARC files, read them back and return the record metadata."""
    archive_dir = new_scratch_folder(spark)
    archive_pages(spark.read.parquet(f"{data_dir}/pages.parquet"), archive_dir)
    return read_pages(spark, archive_dir).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def private_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the spans of PII, and of terms that disclose it, in each document."""
    return _build_span_report(
        personal_data.sanitise(documents(spark, data_dir)), personal_data.DETECTORS
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's main metrics, its probability of being good and whether it is kept."""
    metric_cols = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    scores = score_quality(documents(spark, data_dir))
    return scores.select("doc_id", *metric_cols, "base_failed", "kept", "p_good")


def shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot, with shards balanced by size in bytes."""
    return assign_shards(documents(spark, data_dir), NUM_SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        # Balancing by bytes does not guarantee stable assignments when a shard is added.
        F.lit(None).cast("int").alias("grown_shard"),
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    return build_packing_plan(documents(spark, data_dir))


def build_packing_plan(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Compute `packed_sequences` for `docs`; `tokenizer_dir` defaults to `$TOKENIZER_DIR`."""
    pieces = _tokenize_documents(docs, tokenizer_dir)
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def tokenize_and_pack(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Like `build_packing_plan`, but return each piece's token `ids` instead of their checksum."""
    return pack_pieces(_tokenize_documents(docs, tokenizer_dir), SEQUENCE_TOKENS)


def _tokenize_documents(docs: DataFrame, tokenizer_dir: str | None) -> DataFrame:
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    return tokenize_into_pieces(
        docs,
        tokenizer_path,
        end_id=END_OF_DOCUMENT,
        max_tokens=SEQUENCE_TOKENS,
        by_word=True,
    )


def _build_span_report(
    detections: DataFrame, detectors: Sequence[Detector]
) -> DataFrame:
    """Return the span count per detector, a digest of those spans and a list of all spans."""
    spans = F.col("spans")
    kinds = [detector.kind for detector in detectors]
    return detections.select(
        "doc_id",
        *(
            F.size(filter_by_kind(spans, kind)).cast("long").alias(f"n_{kind}")
            for kind in kinds
        ),
        F.sha2(format_spans(filter_by_kind(spans, *kinds)), 256).alias("base_sha256"),
        format_spans(spans).alias("spans"),
    )
