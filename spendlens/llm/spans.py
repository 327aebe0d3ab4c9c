"""Column expressions for detecting, formatting and redacting text spans.

A span is a struct of `start`, `rank`, `end`, `kind` and `replacement`. Positions are zero-based
code point offsets, and `end` is exclusive. Span arrays are sorted by start, then by kind rank.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F

from spendlens.llm.expressions import let, running, extract_words

SPANS_TYPE = "array<struct<start:int,rank:int,end:int,kind:string,replacement:string>>"


@dataclass(frozen=True)
class Detector:
    """A rule that detects leftmost, non-overlapping matches of `pattern` satisfying `accepts`."""

    kind: str
    pattern: str
    accepts: Callable[[Column], Column] = F.isnotnull


def matches(text: Column, pattern: str) -> Column:
    """Return each match's `start`, `end` and `value`. `pattern` must not match an empty string."""

    def add_offsets(values: Column) -> Column:
        gaps = F.when(
            F.size(values) > 0, F.slice(F.split(text, pattern), 1, F.size(values))
        )
        segment_lengths = F.zip_with(
            F.coalesce(gaps, values),
            values,
            lambda gap, value: F.length(gap) + F.length(value),
        )
        return F.zip_with(
            running(segment_lengths, add),
            values,
            lambda end, value: F.struct(
                (end - F.length(value)).alias("start"),
                end.alias("end"),
                value.alias("value"),
            ),
        )

    return let(extract_words(text, pattern), add_offsets)


def span(
    match: Column, rank: int, kind: str, replacement: Column | None = None
) -> Column:
    """Build a span from a match. `replacement` defaults to the bracketed kind, such as [EMAIL]."""
    return F.struct(
        match["start"].alias("start"),
        F.lit(rank).alias("rank"),
        match["end"].alias("end"),
        F.lit(kind).alias("kind"),
        (F.lit(f"[{kind.upper()}]") if replacement is None else replacement).alias(
            "replacement"
        ),
    )


def empty_spans() -> Column:
    """Return an empty span array."""
    return F.array().cast(SPANS_TYPE)


def detect_spans(text: Column, detectors: Sequence[Detector]) -> Column:
    """Return the spans from all detectors, ranked in list order. Different kinds may overlap."""

    def apply_detector(rank: int, detector: Detector) -> Column:
        accepted = F.filter(
            matches(text, detector.pattern), lambda m: detector.accepts(m["value"])
        )
        return F.transform(accepted, lambda match: span(match, rank, detector.kind))

    return F.sort_array(
        F.concat(*(apply_detector(*ranked) for ranked in enumerate(detectors)))
    )


def add_uncovered_spans(base: Column, extra: Column, extra_rank: int) -> Column:
    """Return all `base` spans plus the `extra` spans that are not contained in another span."""

    def drop_covered(spans: Column) -> Column:
        return let(
            _running_max_end(spans),
            lambda max_ends: F.filter(
                spans, lambda s, i: (s["rank"] != extra_rank) | (s["end"] > max_ends[i])
            ),
        )

    return let(F.sort_array(F.concat(base, extra)), drop_covered)


def redact(text: Column, spans: Column) -> Column:
    """Replace the spans in `text`. Overlapping spans are merged and use the first replacement."""

    def apply_replacements(characters: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            return F.array_join(F.slice(characters, start + 1, end - start), "")

        def build_segment(current_span: Column, i: Column) -> Column:
            segment = F.concat(
                slice_text(max_ends[i], current_span["start"]),
                current_span["replacement"],
            )
            return F.when(current_span["start"] >= max_ends[i], segment)

        tail = slice_text(F.element_at(max_ends, -1), F.size(characters))
        return F.concat(F.array_join(F.transform(spans, build_segment), ""), tail)

    # Unlike `substring`, slicing a character array does not get slower as the offset grows.
    redacted = let(
        F.split(text, ""),
        lambda chars: let(
            _running_max_end(spans), lambda ends: apply_replacements(chars, ends)
        ),
    )
    return F.when(F.size(spans) > 0, redacted).otherwise(text)


def filter_by_kind(spans: Column, *kinds: str) -> Column:
    """Return the spans of the given kinds."""
    return F.filter(spans, lambda s: s["kind"].isin(*kinds))


def format_spans(spans: Column) -> Column:
    """Format spans as comma-separated `kind:start:end` entries."""
    formatted = F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
    )
    return F.array_join(formatted, ",")


def _running_max_end(spans: Column) -> Column:
    """Return the maximum `end` of the spans preceding each span, then the overall maximum."""
    return F.array_prepend(running(spans["end"], F.greatest), 0)
