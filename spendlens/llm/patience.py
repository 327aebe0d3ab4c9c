"""Patience alignment of two sequences of words."""

from bisect import bisect_left
from collections.abc import Sequence
from itertools import pairwise

Pair = tuple[int, int]


def align(text: Sequence[str], template: Sequence[str]) -> list[Pair]:
    """Return (text index, template index) pairs of matching words, increasing in both indices.

    The anchors are the longest common subsequence of words that occur exactly once on each side.
    The gaps between anchors are aligned the same way, since a repeated word is often unique within
    a gap. A gap with no shared unique words falls back to matching its first or last words.
    """
    aligned: list[Pair] = []
    gaps = [(range(len(text)), range(len(template)))]
    while gaps:
        text_range, template_range = gaps.pop()
        template_index = _index_unique_words(template, template_range)
        anchors = longest_increasing_subsequence(
            [
                (pos, template_index[w])
                for w, pos in _index_unique_words(text, text_range).items()
                if w in template_index
            ]
        ) or _match_endpoints(text, text_range, template, template_range)
        aligned += anchors
        if anchors:
            bounds = [
                (text_range.start - 1, template_range.start - 1),
                *anchors,
                (text_range.stop, template_range.stop),
            ]
            new_gaps = (
                (range(a + 1, c), range(b + 1, d))
                for (a, b), (c, d) in pairwise(bounds)
            )
            gaps += filter(all, new_gaps)
    return sorted(aligned)


def longest_increasing_subsequence(pairs: Sequence[Pair]) -> list[Pair]:
    """Find the longest subsequence with strictly increasing second elements, by patience sorting."""
    pile_tops: list[int] = []
    pile_nodes: list[tuple] = []
    for pair in pairs:
        pile = bisect_left(pile_tops, pair[1])
        pile_tops[pile : pile + 1] = [pair[1]]
        pile_nodes[pile : pile + 1] = [(pair, pile_nodes[pile - 1] if pile else None)]

    longest = []
    node = pile_nodes[-1] if pile_nodes else None
    while node:
        pair, node = node
        longest.append(pair)
    return longest[::-1]


def _index_unique_words(words: Sequence[str], positions: range) -> dict[str, int]:
    seen: dict[str, int | None] = {}
    for pos in positions:
        seen[words[pos]] = None if words[pos] in seen else pos
    return {word: pos for word, pos in seen.items() if pos is not None}


def _match_endpoints(
    text: Sequence[str],
    text_range: range,
    template: Sequence[str],
    template_range: range,
) -> list[Pair]:
    endpoints = [
        (text_range[side], template_range[side])
        for side in (0, -1)
        if text_range and template_range
    ]
    return [(a, b) for a, b in endpoints if text[a] == template[b]][:1]
