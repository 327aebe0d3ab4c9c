"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the table directory.
All stages except the last preserve the input columns. See each stage's underlying operator for how
it handles nulls, empty or long texts, ties, duplicate rows and empty tables.
"""

from pyspark.sql import DataFrame, SparkSession

from spendlens.llm.mixing import mix_sources
from spendlens.llm.near_duplicates import drop_near_duplicates
from spendlens.llm.quality import drop_low_quality
from spendlens.llm.queries import SOURCE_WEIGHTS, documents, tokenize_and_pack
from spendlens.llm.rows import materialize
from spendlens.llm.secret_scan import redact_secrets


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rule vote, including null and empty texts."""
    return drop_low_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row (lowest id) per near-duplicate cluster. Texts with no words are all kept."""
    return drop_near_duplicates(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with placeholders and update `n_chars`. Preserves all rows and null texts."""
    return redact_secrets(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to match the source weights. Each document keeps its id and appears up to twice."""
    return mix_sources(docs, SOURCE_WEIGHTS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise all rows, including duplicates, and return each chunk's token ids and position."""
    return tokenize_and_pack(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", deduplicate),
    ("secret_scan", mask_secrets),
    ("source_mix", mix),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each output as Parquet."""
    docs = documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
