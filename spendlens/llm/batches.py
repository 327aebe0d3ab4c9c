"""Process Arrow text batches in bounded memory, without creating a Python object per word."""

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

_TRANSFER_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_TRANSFER_SIZE = "4m"


class WordBatch(NamedTuple):
    """The flattened words of a text batch, dictionary-encoded as `codes` into a `vocabulary`."""

    vocabulary: pa.Array
    codes: np.ndarray
    counts: np.ndarray


def split_words(texts: pa.Array) -> WordBatch:
    """Split texts on ASCII whitespace. The input must not contain nulls."""
    word_lists = pc.ascii_split_whitespace(texts)
    encoded = word_lists.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy()
    counts = pc.list_value_length(word_lists).to_numpy().astype(np.int64)
    # Drop the empty tokens produced by leading or trailing whitespace.
    empty_positions = np.flatnonzero(codes == encoded.dictionary.index("").as_py())
    text_indices = np.searchsorted(np.cumsum(counts), empty_positions, side="right")
    counts -= np.bincount(text_indices, minlength=len(counts))
    return WordBatch(encoded.dictionary, np.delete(codes, empty_positions), counts)


def map_text_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], dict], schema: str, batch_bytes: int
) -> DataFrame:
    """Map batches of about `batch_bytes` of `text` to output columns using `func`.

    `text` must not be null. Spark sends batches of up to 64 MB and keeps several off-heap copies
    of each, so this sets a lower limit unless the session already configures one.
    """
    conf = df.sparkSession.conf
    if conf.get(_TRANSFER_SETTING, None) is None:
        conf.set(_TRANSFER_SETTING, _TRANSFER_SIZE)

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in _split_batches(batches, batch_bytes):
            yield pa.record_batch(func(batch))
            pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_partition, schema)


def _split_batches(
    batches: Iterable[pa.RecordBatch], batch_bytes: int
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        chunk_ids = (
            counts_to_offsets(pc.binary_length(batch["text"]).to_numpy())[:-1]
            // batch_bytes
        )
        boundaries = [0, *(np.flatnonzero(np.diff(chunk_ids)) + 1), len(batch)]
        for start, end in zip(boundaries, boundaries[1:]):
            yield batch.slice(start, end - start)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert list lengths to start offsets in a flattened array, plus the final end offset."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate `range(starts[i], starts[i] + counts[i])` for every i."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])
