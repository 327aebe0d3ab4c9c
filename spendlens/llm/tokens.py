"""Tokenize documents and split the token IDs into chunks that fit a training sequence."""

import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from spendlens.llm.batches import map_text_batches, counts_to_offsets, split_words
from spendlens.llm.expressions import let, text_or_empty

ID_BYTES = 4
_TOKEN_IDS_TYPE = pa.list_(pa.uint32())
_BATCH_BYTES = 2 << 20
_REMEMBERED_WORDS = 500_000
_TEXTS_PER_CALL = 256


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_file: str,
    *,
    end_id: int,
    max_tokens: int,
    by_word: bool = False,
) -> DataFrame:
    """Return one row per token chunk: `doc_id`, `piece` (zero-based), `start`, `length` and `ids`.

    Each text is encoded without special tokens, then `end_id` is appended. Only documents longer
    than `max_tokens` are split, into full chunks and a remainder. `start` is the chunk's token
    offset in the document, and `ids` holds its token IDs as little-endian unsigned 32-bit integers.

    `tokenizer_file` is a `tokenizers` JSON file, read on the driver and broadcast to executors.
    `by_word` encodes each distinct word once, which is several times faster. It is only correct for
    tokenizers that discard whitespace and never merge across it.

    Null and empty texts produce one chunk containing `end_id`. Null document IDs are preserved, and
    duplicate rows each produce their own chunks. Empty input returns an empty result, and other
    columns are ignored.
    """
    if max_tokens < 1:
        raise ValueError("max_tokens must be at least 1")
    # Python workers reuse broadcast values across tasks, which preserves the encoder's word cache.
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    broadcast_state = docs.sparkSession.sparkContext.broadcast(
        {"definition": definition}
    )

    def encode_batch(batch: pa.RecordBatch) -> dict:
        if "encoder" not in broadcast_state.value:
            broadcast_state.value["encoder"] = _Encoder(
                broadcast_state.value["definition"]
            )
        encoder = broadcast_state.value["encoder"]
        ids, offsets = (encoder.by_word if by_word else encoder.by_text)(batch["text"])
        ids_with_eos = np.insert(ids, offsets[1:], end_id).astype("<u4", copy=False)
        byte_offsets = (offsets + np.arange(len(offsets))) * ID_BYTES
        buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(ids_with_eos)]
        packed = pa.Array.from_buffers(pa.large_binary(), len(batch), buffers)
        return {"doc_id": batch["doc_id"], "ids": packed.cast(pa.binary())}

    def count_tokens(ids: Column) -> Column:
        return (F.length(ids) / ID_BYTES).cast("long")

    def split_into_chunks(ids: Column) -> Column:
        def build_chunk(start: Column) -> Column:
            token_ids = F.substring(
                ids, (start * ID_BYTES + 1).cast("int"), max_tokens * ID_BYTES
            )
            return F.struct(start.alias("start"), token_ids.alias("ids"))

        return F.transform(
            F.sequence(F.lit(0), count_tokens(ids) - 1, F.lit(max_tokens)), build_chunk
        )

    texts = docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))
    return (
        map_text_batches(texts, encode_batch, "doc_id long, ids binary", _BATCH_BYTES)
        .select(
            "doc_id",
            F.posexplode(let(F.col("ids"), split_into_chunks)).alias("piece", "cut"),
        )
        .select("doc_id", "piece", "cut.*")
        .select(
            "doc_id",
            "piece",
            "start",
            count_tokens(F.col("ids")).alias("length"),
            "ids",
        )
    )


class _Encoder:
    """Encodes a batch of texts into a flat array of token IDs and per-text offsets."""

    def __init__(self, definition: str):
        # Disable tokenizer parallelism by default, since Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], _TOKEN_IDS_TYPE)
        self._uses = np.zeros(0, np.int32)

    def by_text(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids = self._encode(texts)
        return ids.values.to_numpy(), ids.offsets.to_numpy().astype(np.int64)

    def by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = split_words(texts)
        ids = self._recall(words.vocabulary).take(words.codes)
        word_offsets = ids.offsets.to_numpy().astype(np.int64)
        return ids.values.to_numpy(), word_offsets[counts_to_offsets(words.counts)]

    def _recall(self, vocabulary: pa.Array) -> pa.ListArray:
        """Look up each word's token IDs in the LFU cache, encoding only the cache misses."""
        if len(self._words) > _REMEMBERED_WORDS:
            most_used = np.argsort(-self._uses, kind="stable")[
                : _REMEMBERED_WORDS * 3 // 4
            ]
            self._words, self._ids = self._words.take(most_used), self._ids.take(
                most_used
            )
            self._uses = self._uses[most_used]

        vocabulary = vocabulary.cast(pa.string())
        vocab_indices = pc.index_in(self._words, vocabulary).fill_null(-1).to_numpy()
        cache_hits = np.flatnonzero(vocab_indices >= 0)
        cache_indices = np.full(len(vocabulary), -1)
        cache_indices[vocab_indices[cache_hits]] = cache_hits
        self._uses[cache_hits] += 1

        new_words = vocabulary.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(new_words))
        ids = pa.concat_arrays([self._ids, self._encode(new_words)])
        self._words, self._ids = pa.concat_arrays([self._words, new_words]), ids
        self._uses = np.pad(self._uses, (0, len(new_words)))
        return ids.take(cache_indices)

    def _encode(self, texts: pa.Array) -> pa.ListArray:
        id_batches = [pa.array([], _TOKEN_IDS_TYPE)]
        for start in range(0, len(texts), _TEXTS_PER_CALL):
            strings = (
                texts.slice(start, _TEXTS_PER_CALL)
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            encodings = self._tokenizer.encode_batch_fast(
                strings, add_special_tokens=False
            )
            id_batches.append(
                pa.array([encoding.ids for encoding in encodings], _TOKEN_IDS_TYPE)
            )
        return pa.concat_arrays(id_batches)
