"""Batched computation of shingle sets and SuperMinHash signatures (Ertl, 2017).

In standard MinHash, each element draws an independent value for every signature slot. In
SuperMinHash, it draws a permutation of the slots and generates a candidate value in [j, j + 1) for
the j-th slot. This stratification reduces the variance of the similarity estimate and allows early
termination once every slot in the set's signature holds a value below j.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from spendlens.llm.batches import counts_to_offsets, concat_ranges, split_words

RANK_SHIFT = 44
_PICK_BITS = 64 - RANK_SHIFT
_GOLDEN_GAMMA = 0x9E3779B97F4A7C15
_ELEMENTS_AT_ONCE = 16_384


class HashSetBatch(NamedTuple):
    """A batch of sorted sets of 64-bit hashes, concatenated into one flat array."""

    elements: np.ndarray
    sizes: np.ndarray

    def each(self) -> list[np.ndarray]:
        return np.split(self.elements, np.cumsum(self.sizes)[:-1])

    def to_arrow(self) -> pa.ListArray:
        offsets = counts_to_offsets(self.sizes).astype(np.int32)
        return pa.ListArray.from_arrays(offsets, self.elements.view(np.int64))


def build_shingle_sets(texts: pa.Array, width: int) -> HashSetBatch:
    """Return the distinct `width`-word shingle hashes of each text, after ASCII lowercasing.

    A text with at least one but fewer than `width` words produces a single shingle.
    """
    words = split_words(pc.ascii_lower(texts))
    word_bytes = words.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
    )

    # Zero-pad each text so that shingles do not cross text boundaries.
    offsets = counts_to_offsets(words.counts + width - 1)
    padded = np.zeros(offsets[-1] + width, np.uint64)
    padded[concat_ranges(offsets[:-1], words.counts)] = word_hashes[words.codes]
    window_hashes = _combine_hashes(
        np.lib.stride_tricks.sliding_window_view(padded, width)
    )
    counts = np.maximum(words.counts - width + 1, np.minimum(words.counts, 1))
    shingles = window_hashes[concat_ranges(offsets[:-1], counts)]

    for text_shingles in HashSetBatch(shingles, counts).each():
        text_shingles.sort()
    set_ids = np.repeat(np.arange(len(counts)), counts)
    is_first = np.ones(len(shingles), bool)
    is_first[1:] = (shingles[1:] != shingles[:-1]) | (set_ids[1:] != set_ids[:-1])
    return HashSetBatch(
        shingles[is_first], np.bincount(set_ids[is_first], minlength=len(counts))
    )


def compute_signatures(sets: HashSetBatch, n_slots: int) -> np.ndarray:
    """Return one signature of `n_slots` values per set.

    The probability that two signatures match in a slot is the Jaccard similarity of their sets.
    """
    # Small sets need the most iterations, so batch them together.
    size_order = np.argsort(sets.sizes, kind="stable")
    elements = sets.elements[
        concat_ranges(counts_to_offsets(sets.sizes)[size_order], sets.sizes[size_order])
    ]
    set_ids = np.repeat(np.arange(len(size_order)), sets.sizes[size_order])

    signatures = np.full((len(size_order), n_slots), np.iinfo(np.uint64).max, np.uint64)
    for start in range(0, len(elements), _ELEMENTS_AT_ONCE):
        chunk = slice(start, start + _ELEMENTS_AT_ONCE)
        first, last = set_ids[chunk][[0, -1]]
        _update_signatures(
            elements[chunk], set_ids[chunk] - first, signatures[first : last + 1]
        )
    return signatures[np.argsort(size_order)]


def compute_band_keys(signatures: np.ndarray, n_bands: int) -> np.ndarray:
    """Split each signature into `n_bands` equal LSH bands and return one hash per band."""
    bands = signatures.reshape(len(signatures), n_bands, -1)
    return _mix64(_combine_hashes(bands)) + np.arange(n_bands, dtype=np.uint64)


def draw(
    elements: np.ndarray, rank: int, n_slots: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's swap index in [`rank`, `n_slots`) and its candidate value at `rank`."""
    bits = _mix64(elements + np.uint64((rank + 1) * _GOLDEN_GAMMA % 2**64))
    swap_offsets = (bits & (2**_PICK_BITS - 1)) * (n_slots - rank) >> _PICK_BITS
    return swap_offsets.view(np.int64) + rank, bits >> _PICK_BITS | rank << RANK_SHIFT


def _update_signatures(
    elements: np.ndarray, set_ids: np.ndarray, signatures: np.ndarray
) -> None:
    """Update the slot minima in place, vectorizing each Fisher-Yates step across all elements."""
    n_slots = signatures.shape[1]
    permutations = np.tile(
        np.arange(n_slots, dtype=np.min_scalar_type(n_slots)), len(elements)
    )
    offsets = np.arange(len(elements)) * n_slots
    for rank in range(n_slots):
        swap_indices, candidates = draw(elements, rank, n_slots)
        swap_indices += offsets
        slots = permutations[swap_indices]
        permutations[swap_indices] = permutations[offsets + rank]
        np.minimum.at(signatures.reshape(-1), set_ids * n_slots + slots, candidates)

        can_improve = (signatures.max(axis=1) >> RANK_SHIFT > rank)[set_ids]
        if not can_improve.any():
            return
        if not can_improve.all():
            elements, set_ids, offsets = (
                a[can_improve] for a in (elements, set_ids, offsets)
            )


def _combine_hashes(hashes: np.ndarray) -> np.ndarray:
    """Combine the hashes along the last axis into one polynomial hash."""
    combined = hashes[..., 0].copy()
    for position in range(1, hashes.shape[-1]):
        combined *= np.uint64(_GOLDEN_GAMMA)
        combined += hashes[..., position]
    return combined


def _mix64(bits: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer."""
    bits = (bits ^ bits >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    bits = (bits ^ bits >> 27) * np.uint64(0x94D049BB133111EB)
    return bits ^ bits >> 31
