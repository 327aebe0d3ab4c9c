"""License detection by aligning license templates with document text.

Built-in functions locate the passages where a template could reach the minimum coverage and extract
their words. Only these passages are sent to Python for patience alignment. Coverage, overlap
resolution and the output are also column expressions, so the scan needs no shuffle.
"""

import re
from collections import defaultdict
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlens.llm.expressions import let, running, text_or_empty
from spendlens.llm.license_templates import TEMPLATES, LicenseTemplate
from spendlens.llm.patience import align
from spendlens.llm.spans import matches

# License text is English. A version number such as 2.0 counts as two words.
_WORD_PATTERN = "[A-Za-z0-9]+"
_STOP_WORDS = frozenset(
    "all and by following including is of the this to under without".split()
)
_ALIGNMENT_TYPE = pa.list_(
    pa.struct({"words": pa.int32(), "first": pa.int32(), "last": pa.int32()})
)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    *,
    min_coverage: float = 0.75,
) -> DataFrame:
    """Return `doc_id`, all `matches`, and the best `license` and `coverage` for each input row.

    A match is a struct of `license`, `coverage` (the fraction of template words that are aligned),
    `start` and `end` (code point offsets, end exclusive). Case and punctuation are ignored.
    Matches are ranked by aligned word count, then coverage, position and license. A match that
    overlaps a higher-ranked one is dropped.

    Null and empty texts get no matches and a null license. Long texts are not truncated. Rows are
    processed independently, so null ids, duplicate rows and empty inputs pass through. Other
    columns are ignored.
    """
    template_words = [_words(template.wording) for template in templates]
    markers = [_normalize_marker_phrases(template) for template in templates]

    def align_passage(
        template_idx: int, passage: list[str]
    ) -> tuple[int, int, int] | None:
        pairs = align(passage, template_words[template_idx])
        if not pairs:
            return None
        first, last = pairs[0][0], pairs[-1][0]
        span = f" {' '.join(passage[first : last + 1])} "
        has_markers = all(
            any(phrase in span for phrase in marker) for marker in markers[template_idx]
        )
        return (len(pairs), first, last) if has_markers else None

    @F.arrow_udf("array<struct<words:int,first:int,last:int>>")
    def align_passages(rows: pa.Array) -> pa.Array:
        results = [
            [align_passage(p["template"], p["words"]) for p in row]
            for row in rows.to_pylist()
        ]
        return pa.array(results, _ALIGNMENT_TYPE)

    def score_match(passage: Column, alignment: Column) -> Column:
        coverage = (
            alignment["words"]
            / F.lit(list(map(len, template_words)))[passage["template"]]
        )
        return F.struct(
            (-alignment["words"]).alias("fewer_words"),
            (-coverage).alias("less_coverage"),
            passage["starts"][alignment["first"]].alias("start"),
            passage["ends"][alignment["last"]].alias("end"),
            F.lit([t.license for t in templates])[passage["template"]].alias("license"),
            coverage.alias("coverage"),
        )

    candidates = F.zip_with("passages", "aligned", score_match)
    valid_matches = F.filter(
        candidates, lambda match: match["coverage"] >= min_coverage
    )
    return (
        docs.select(
            "doc_id",
            _extract_candidate_passages(
                text_or_empty(), template_words, min_coverage
            ).alias("passages"),
        )
        # Mark the UDF nondeterministic so the optimizer doesn't copy it into downstream filters.
        .withColumn("aligned", align_passages.asNondeterministic()("passages"))
        .select("doc_id", _drop_overlapping_matches(valid_matches).alias("matches"))
        .withColumns(
            {name: F.get("matches", 0)[name] for name in ("license", "coverage")}
        )
    )


def _words(text: str) -> list[str]:
    return [word.lower() for word in re.findall(_WORD_PATTERN, text)]


def _normalize_marker_phrases(template: LicenseTemplate) -> list[list[str]]:
    """Return each marker's phrases as lowercase words, separated and padded by spaces."""

    def normalize(phrase: str) -> str:
        return f" {' '.join(_words(phrase))} "

    markers = [list(map(normalize, marker.split("|"))) for marker in template.marks]
    for marker, phrases in zip(template.marks, markers):
        if not any(phrase in normalize(template.wording) for phrase in phrases):
            raise ValueError(f"the mark {marker!r} is not part of its template")
    return markers


def _max_missing_words(words: list[str], min_coverage: float) -> int:
    """Return how many template words a match can miss and still reach `min_coverage`."""
    return sum(
        n_matched / len(words) >= min_coverage for n_matched in range(1, len(words))
    )


def _select_seed_words(words: list[str], max_missing: int) -> set[str]:
    """Select words covering more than `max_missing` template positions, so every match has one.

    Any such set works. Long words are preferred because they tend to be rare and so produce fewer
    candidate passages.
    """
    return set(
        sorted(words, key=lambda word: (word in _STOP_WORDS, -len(word), word))[
            : max_missing + 1
        ]
    )


def _extract_candidate_passages(
    text: Column, template_words: list[list[str]], min_coverage: float
) -> Column:
    """Extract the passage around each seed word occurrence, if it contains enough template words.

    A passage is the template's expected span, padded on each side by half the template's length.
    This stops distant words from counting and lets each occurrence of a repeated notice be found.
    """
    max_missing = [_max_missing_words(words, min_coverage) for words in template_words]
    # A window key is the template index plus `n_templates` times the word position where the
    # template would start. Seeds with the same key share one passage.
    n_templates = len(template_words)
    seed_offsets = defaultdict(list)
    for template_idx, words in enumerate(template_words):
        seeds = _select_seed_words(words, max_missing[template_idx])
        for pos, word in enumerate(words):
            if word in seeds:
                seed_offsets[word].append(template_idx - n_templates * pos)
    offset_map = F.map_from_arrays(
        F.lit(list(seed_offsets)), F.lit(list(seed_offsets.values()))
    )
    vocabularies = F.array(
        *(F.split(F.lit(" ".join(words)), " ") for words in template_words)
    )
    lengths = F.lit(list(map(len, template_words)))

    def extract_passages(word_spans: Column, doc_words: Column) -> Column:
        def encode_window_keys(word: Column, pos: Column) -> Column:
            keys = F.transform(
                offset_map[word], lambda offset: pos.cast("long") * n_templates + offset
            )
            return F.when(word.isin(list(seed_offsets)), keys)

        def build_window(key: Column) -> Column:
            template_idx = F.pmod(key, n_templates).cast("int")
            template_start = F.floor(key / n_templates).cast("int")
            padding = F.shiftright(lengths[template_idx], 1)
            start = F.greatest(template_start - padding, F.lit(0))
            size = template_start + lengths[template_idx] + padding - start
            return F.struct(
                template_idx.alias("template"),
                (start + 1).alias("from"),
                size.alias("size"),
            )

        def could_match(window: Column) -> Column:
            passage = F.slice(doc_words, window["from"], window["size"])
            missing = F.array_except(vocabularies[window["template"]], passage)
            return F.size(missing) <= F.lit(max_missing)[window["template"]]

        def slice_passage(window: Column) -> Column:
            bounds = (window["from"], window["size"])
            return F.struct(
                window["template"].alias("template"),
                F.slice(doc_words, *bounds).alias("words"),
                F.slice(word_spans, *bounds)["start"].alias("starts"),
                F.slice(word_spans, *bounds)["end"].alias("ends"),
            )

        window_keys = F.flatten(
            F.filter(
                F.transform(doc_words, encode_window_keys),
                lambda keys: keys.isNotNull(),
            )
        )
        windows = F.transform(F.array_distinct(window_keys), build_window)
        return F.transform(F.filter(windows, could_match), slice_passage)

    def lowercase_words(word_spans: Column) -> Column:
        return F.transform(word_spans["value"], lambda word: F.lower(word))

    passages = let(
        matches(text, _WORD_PATTERN),
        lambda spans: let(
            lowercase_words(spans), lambda ws: extract_passages(spans, ws)
        ),
    )
    return F.when(
        text.rlike(_build_alternation_pattern(list(seed_offsets))), passages
    ).otherwise(F.array())


def _build_alternation_pattern(words: list[str]) -> str:
    """Build a case-insensitive regex for `words`, grouped by first character to limit backtracking."""
    suffixes = defaultdict(list)
    for word in words:
        suffixes[word[0]].append(word[1:])
    alternatives = "|".join(
        f"{initial}(?:{'|'.join(rest)})" for initial, rest in suffixes.items()
    )
    return f"(?i)(?<![a-z0-9])(?:{alternatives})(?![a-z0-9])"


def _drop_overlapping_matches(candidates: Column) -> Column:
    """Return matches in rank order, dropping any that overlap a retained higher-ranked match."""

    def append_if_disjoint(acc: Column, match: Column) -> Column:
        overlaps = F.exists(
            acc,
            lambda other: (other["start"] < match["end"])
            & (match["start"] < other["end"]),
        )
        return F.when(overlaps, acc).otherwise(F.concat(acc, F.array(match)))

    def resolve_overlaps(group: Column) -> Column:
        return F.aggregate(
            F.sort_array(group), F.slice(group, 1, 0), append_if_disjoint
        )

    def select_output_fields(match: Column) -> Column:
        return F.struct(
            *(match[n].alias(n) for n in ("license", "coverage", "start", "end"))
        )

    groups = let(
        F.array_sort(candidates, lambda a, b: a["start"] - b["start"]),
        _group_overlapping_matches,
    )
    return F.transform(
        F.sort_array(F.flatten(F.transform(groups, resolve_overlaps))),
        select_output_fields,
    )


def _group_overlapping_matches(placed: Column) -> Column:
    """Split matches, already sorted by `start`, into groups of transitively overlapping spans.

    Matches are only compared within a group, so the cost scales linearly with the number of notices.
    """

    def find_group_starts(running_max_end: Column) -> Column:
        return F.filter(
            F.transform(placed, lambda _, idx: idx),
            lambda idx: (idx == 0)
            | (placed[idx]["start"] >= F.get(running_max_end, idx - 1)),
        )

    def split_groups(group_starts: Column) -> Column:
        def slice_group(start: Column, group_idx: Column) -> Column:
            stop = F.coalesce(F.get(group_starts, group_idx + 1), F.size(placed))
            return F.slice(placed, start + 1, stop - start)

        return F.transform(group_starts, slice_group)

    return let(let(running(placed["end"], F.greatest), find_group_starts), split_groups)
