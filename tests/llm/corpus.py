"""Helpers for building small synthetic corpora."""

import random
import re

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
_SYLLABLES = "an en in on re te la mi so ku ba do fi ga ho ju".split()
_CONFLICTING_COLUMNS = (
    """row row_key rows copies size kept spans node item shard slot block weight target
quality counts votes tokens sha256 payload matches col pos count""".split()
)


def prose(seed, n_words=120):
    """Generate sentences of random pseudo-words, with several sentences per line."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    sentences = [
        " ".join(words[i : i + 12]).capitalize() + "." for i in range(0, n_words, 12)
    ]
    return "\n".join(
        " ".join(sentences[i : i + 3]) for i in range(0, len(sentences), 3)
    )


def documents_frame(spark, rows, partitions=3):
    """Build a documents DataFrame from texts (numbered from 0), (id, text) or (id, text, source)."""
    tuples = [row if isinstance(row, tuple) else (n, row) for n, row in enumerate(rows)]
    records = [
        dict(
            zip(SCHEMA.names, (*row, "web")[:3]), n_chars=row[1] and len(row[1]) or None
        )
        for row in tuples
    ]
    return spark.createDataFrame(pa.Table.from_pylist(records, SCHEMA)).repartition(
        partitions
    )


def with_conflicting_columns(docs_df):
    """Add columns that collide with the operators' internal names, plus one that needs quoting."""
    extra_cols = [F.lit("extra").alias(name) for name in _CONFLICTING_COLUMNS]
    return docs_df.select(
        "*", *extra_cols, F.create_map(F.lit(1), F.lit(2)).alias("a.b c")
    )


def table(data_dir, name="documents"):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def index_by_id(df, key="doc_id"):
    rows = df.collect()
    rows_by_id = {row[key]: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id


def kinds_and_texts(text, spans):
    return [(span.kind, text[span.start : span.end]) for span in spans]
