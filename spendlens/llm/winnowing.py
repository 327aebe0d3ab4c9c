"""Document fingerprints by winnowing, with built-in functions only.

Every run of `gram` tokens is hashed, and of every `window` hashes in a row the lowest is kept, the
rightmost on a tie (Schleimer, Wilkerson and Aiken, 2003). Two texts that share `gram + window - 1`
tokens in a row are then sure to share a hash, whose positions tell where the passage lies.

A fingerprint is an array of structs of `hash` and `position` (in tokens, from 0), by position.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlens.llm.expressions import WORD_PATTERN, let, text_or_empty, extract_words

# The token for scripts that are written without spaces.
CHARACTER_PATTERN = r"[^\x20\x09-\x0D]"

_BASE, _PRIME = 1_000_003, 2**32 - 5
_POSITION_BITS = 31
_MAX_POSITION = 2**_POSITION_BITS - 1


def with_fingerprints(
    docs: DataFrame, texts: Mapping[str, str] | None = None, **options
) -> DataFrame:
    """`docs` with a fingerprint column for each of its `texts`: by default `fingerprint` of `text`.

    The options are those of `winnow`. Null, empty and blank texts get the empty fingerprint, and
    long ones are read whole. Every row stands alone, so null ids, repeated rows and empty tables
    are passed on. Other columns stay, unless a fingerprint takes their name.
    """
    texts = texts or {"fingerprint": "text"}
    return docs.withColumns(
        {
            name: winnow(text_or_empty(source), **options)
            for name, source in texts.items()
        }
    )


def winnow(
    text: Column, *, gram: int = 3, window: int = 6, token: str = WORD_PATTERN
) -> Column:
    """The fingerprint of a text whose tokens match the pattern `token`.

    Fewer tokens than `gram` make one gram, and fewer grams than `window` make one window.
    """
    if min(gram, window) < 1:
        raise ValueError("gram and window must be at least 1")

    def starts(items: Column, length: int) -> Column:
        return F.slice(items, 1, F.greatest(F.size(items) - length + 1, F.lit(1)))

    def ranked_grams(tokens: Column) -> Column:
        """Karp and Rabin's rolling polynomial, above the position counted backwards.

        The lowest such number is the lowest hash and, among equal hashes, the rightmost.
        """

        def rank(first: Column, at: Column) -> Column:
            rolled = first
            for step in range(1, gram):
                entering = F.coalesce(F.get(tokens, at + step), F.lit(0))
                rolled = (rolled * _BASE + entering) % _PRIME
            return F.shiftleft(rolled, _POSITION_BITS).bitwiseOR(_MAX_POSITION - at)

        return F.transform(starts(tokens, gram), rank)

    def minima(grams: Column) -> Column:
        return F.transform(
            starts(grams, window),
            lambda _, at: F.array_min(F.slice(grams, at + 1, window)),
        )

    def unpack(ranked: Column) -> Column:
        position = (_MAX_POSITION - ranked.bitwiseAND(_MAX_POSITION)).cast("int")
        return F.struct(
            F.shiftright(ranked, _POSITION_BITS).alias("hash"),
            position.alias("position"),
        )

    tokens = F.transform(
        extract_words(text, token), lambda t: F.shiftrightunsigned(F.xxhash64(t), 32)
    )
    return F.transform(F.array_distinct(let(let(tokens, ranked_grams), minima)), unpack)


def jaccard_similarity(one: Column, other: Column) -> Column:
    """The share of two fingerprints' hashes that both have, from 0 to 1; 1 if both are empty."""
    shared = F.size(F.array_intersect(one["hash"], other["hash"]))
    either = F.size(F.array_union(one["hash"], other["hash"]))
    return F.when(F.size(one) + F.size(other) == 0, 1.0).otherwise(shared / either)


def find_shared_positions(one: Column, other: Column) -> Column:
    """For each hash in both fingerprints, its first `position` and its first `other_position`.

    The result is in order of `position`. Both fingerprints are sorted together, with the positions
    of `one` mirrored below zero, so that a hash's two first positions end up side by side.
    """

    def mirrored(mark: Column) -> Column:
        return mark.withField("position", -1 - mark["position"])

    def meetings(marks: Column) -> Column:
        def paired(mark: Column, at: Column) -> Column:
            after = F.get(marks, at + 1)
            crosses = (mark["position"] < 0) & (after["position"] >= 0)
            pair = mirrored(mark).withField("other_position", after["position"])
            return F.when(crosses & (mark["hash"] == after["hash"]), pair)

        return F.filter(F.transform(marks, paired), lambda pair: pair.isNotNull())

    shared = let(F.sort_array(F.concat(F.transform(one, mirrored), other)), meetings)
    return F.array_sort(shared, lambda a, b: a["position"] - b["position"])


def format_fingerprint(fingerprint: Column) -> Column:
    """The fingerprint as `hash@position`, with the hash in hexadecimal, joined by commas."""
    each = F.transform(
        fingerprint, lambda p: F.concat_ws("@", F.hex(p["hash"]), p["position"])
    )
    return F.concat_ws(",", each)
