"""Null-safe joins and join key prefiltering."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Maximum number of lookup keys to broadcast, at one 8-byte hash per key.
MAX_BROADCAST_KEYS = 2_000_000

# Offsets of the 6-bit slices of a key's hash; each slice selects one bit in a 64-bit mask.
_BLOOM_BIT_OFFSETS = (40, 46, 52, 58)
# Above this many keys, a mask is nearly saturated and would match almost every row.
_MAX_KEYS_PER_MASK = 48


def join_on(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe equi-join, keeping the left side's key columns.

    Also used to join group totals back to their rows, where a window would put the whole group in
    one task. With a join, adaptive query execution broadcasts the right side if its runtime size
    is small, and otherwise splits skewed partitions on the left side.
    """
    aliases = {key: f"_right_{key}" for key in keys}
    join_conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()
    ]
    return left.join(right.withColumnsRenamed(aliases), join_conditions, how).drop(
        *aliases.values()
    )


def _bloom_mask(key_hash: Column) -> Column:
    positions = (
        F.shiftright(key_hash, offset).bitwiseAND(63).cast("int")
        for offset in _BLOOM_BIT_OFFSETS
    )
    bits = (
        F.call_function("shiftleft", F.lit(1).cast("long"), position)
        for position in positions
    )
    return reduce(lambda mask, bit: mask.bitwiseOR(bit), bits)


def prefilter_by_keys(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], count: int, limit: int
) -> DataFrame:
    """Filter `df` to the keys in `lookup` without shuffling it. False positives are possible.

    If `count`, the number of lookup rows, is at most `limit`, the key hashes are broadcast and
    nearly all non-matching rows are dropped during the scan. Larger key sets use a Bloom filter of
    `limit` bit masks, which caps the broadcast size at the cost of a rising false positive rate.
    """
    key_hash = F.xxhash64(*keys)
    if count <= limit:
        hashes = F.broadcast(lookup.select(key_hash.alias("_wanted")))
        return df.join(hashes, key_hash == F.col("_wanted"), "left_semi")
    if count > limit * _MAX_KEYS_PER_MASK:
        return df
    slot = F.pmod(key_hash, F.lit(limit))
    key_mask = _bloom_mask(key_hash)
    bloom_filter = lookup.groupBy(slot.alias("_slot")).agg(
        F.bit_or(key_mask).alias("_mask")
    )
    might_contain = (slot == F.col("_slot")) & (
        F.col("_mask").bitwiseAND(key_mask) == key_mask
    )
    return df.join(F.broadcast(bloom_filter), might_contain, "left_semi")
