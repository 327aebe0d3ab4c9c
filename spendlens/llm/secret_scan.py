"""Finding credentials by their form and by their randomness, with built-in functions only.

Three patterns find the well-known forms. Any long token is a secret too, unless the tests in
`randomness` show that it is not random. With billions of tokens, some random ones fail by chance,
so the Benjamini-Hochberg rule sets the bar: of the tokens dismissed, at most a given share is
expected to be random after all. The tests' power grows with length, so each class of lengths has a
bar of its own, and the share halves whenever the length doubles.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendlens.llm.expressions import let, text_or_empty
from spendlens.llm.randomness import battery
from spendlens.llm.rows import broadcast_if_small, row_key, materialize, replace_text
from spendlens.llm.spans import (
    Detector,
    add_uncovered_spans,
    detect_spans,
    matches,
    empty_spans,
    redact,
    span,
)

_ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
DETECTORS = (
    Detector(
        "assign",
        _ASSIGNMENT_PATTERN,
        lambda m: F.length(F.regexp_extract(m, _ASSIGNMENT_PATTERN, 2)) >= 12,
    ),
    Detector("access", "AKIA[A-Z0-9]{14,}"),
    Detector("hex", "[0-9a-f]{16,}"),
)

# The bar is chosen among the p-values 2^(-step/8), which keeps their histogram small.
_STEPS_PER_HALVING = 8
_MIN_P_VALUE_THRESHOLD = 2.0**-64


def find_secrets(
    docs: DataFrame, *, min_length: int = 20, false_discovery_rate: float = 0.02
) -> DataFrame:
    """One row per input row: `doc_id`, `row_key` and the `spans` of its secrets.

    The kinds are `assign`, `access` and `hex` for the patterns, and `random` for the tokens of
    `min_length` characters or more that pass as random. Kinds may overlap, which tells a likely
    key from a placeholder of the same form. `false_discovery_rate` holds for the shortest tokens.
    A token that does not pass as a whole, such as a URL's path, is tested in its parts.

    Null and empty texts have no spans, and long ones are scanned to the end. Null ids are passed
    on. Repeated rows each count and get the same spans, as do tokens with tied p-values. An empty
    table gives an empty result, and other columns are ignored.
    """
    if min_length < 2:
        raise ValueError("min_length must be at least 2")
    text = text_or_empty()
    scanned = materialize(
        docs.select(
            "doc_id",
            row_key(),
            detect_spans(text, DETECTORS).alias("known"),
            _score_candidate_tokens(text, min_length, false_discovery_rate).alias(
                "tokens"
            ),
        )
    )
    bars = F.lit(
        compute_p_value_thresholds(
            scanned.select(F.inline("tokens")), false_discovery_rate
        )
    )
    random = F.filter(
        "tokens", lambda token: token["p_value"] > bars[token["length_class"]]
    )
    added = F.transform(random, lambda token: span(token, len(DETECTORS), "random"))
    spans = F.sort_array(F.concat("known", _drop_nested_spans(added)))
    return scanned.select("doc_id", "row_key", spans.alias("spans"))


def redact_secrets(docs: DataFrame, **options) -> DataFrame:
    """All rows and columns of `docs`, with each secret replaced by its kind in brackets.

    `n_chars`, if present, follows the new text. Texts without secrets, null ones too, stay as they
    are. The options and the odd cases are those of `find_secrets`.
    """
    found = materialize(
        find_secrets(docs, **options)
        .filter(F.size("spans") > 0)
        .select("row_key", "spans")
        .dropDuplicates(["row_key"])
    )
    found = broadcast_if_small(found, found.select(F.explode("spans")).count())
    rows = docs.select(row_key(), F.struct("*").alias("row")).join(
        found, "row_key", "left"
    )
    return replace_text(rows, redact(F.col("row.text"), F.col("spans")))


def compute_p_value_thresholds(tokens: DataFrame, rate: float) -> list[float]:
    """For each `length_class` from 0 to 31, the `p_value` up to which tokens are dismissed."""
    step = F.floor(
        -F.log2(F.greatest("p_value", F.lit(_MIN_P_VALUE_THRESHOLD)))
        * _STEPS_PER_HALVING
    )
    histogram = tokens.groupBy("length_class", step.alias("step")).count()

    same_class = Window.partitionBy("length_class")
    at_most = F.sum("count").over(same_class.orderBy(F.desc("step")))
    allowed = (
        rate / F.pow(2, "length_class") * at_most / F.sum("count").over(same_class)
    )
    bar = F.pow(2, -F.col("step") / _STEPS_PER_HALVING)
    highest = (
        histogram.select("length_class", bar.alias("bar"), allowed.alias("allowed"))
        .filter("bar <= allowed")
        .groupBy("length_class")
        .agg(F.max("bar"))
    )
    bars = dict(highest.collect())
    return [bars.get(length_class, 0.0) for length_class in range(32)]


def _score_candidate_tokens(
    text: Column, min_length: int, highest_bar: float
) -> Column:
    """The long runs of symbols, and the parts of those that fit no encoding or may be dismissed."""

    def tested(token: Column) -> Column:
        payload = F.rtrim(token["value"], F.lit("="))
        return F.struct(
            token["start"].alias("start"),
            token["end"].alias("end"),
            F.log2(F.length(payload) / min_length).cast("int").alias("length_class"),
            let(payload, battery)["p_value"].alias("p_value"),
        )

    def with_parts(run: Column, whole: Column) -> Column:
        both = F.array_prepend(
            F.transform(_split_symbol_run(run, min_length), tested), whole
        )
        return F.when(whole["p_value"] > highest_bar, F.array(whole)).otherwise(both)

    tokens = let(
        _find_symbol_runs(text, "+/_-", min_length),
        lambda runs: F.flatten(F.zip_with(runs, F.transform(runs, tested), with_parts)),
    )
    return F.filter(tokens, lambda token: token["p_value"].isNotNull())


def _find_symbol_runs(text: Column, separators: str, min_length: int) -> Column:
    symbol = f"[A-Za-z0-9{separators}]"
    return matches(text, f"(?<!{symbol}){symbol}{{{min_length},}}+={{0,6}}")


def _split_symbol_run(run: Column, min_length: int) -> Column:
    """The long stretches between a run's separators.

    A key may hold the two separators of its own encoding, so stretches across either pair count
    too, unless all that they join is plain words and stretches that are tested by themselves.
    """

    def is_fragment(piece: Column) -> Column:
        return F.length(piece).between(1, min_length - 1) & ~piece.rlike("^[a-z]{3,}$")

    def has_fragment(part: Column) -> Column:
        return F.exists(F.split(part["value"], "[+/_=-]"), is_fragment)

    def placed(part: Column) -> Column:
        bounds = ((run["start"] + part[name]).alias(name) for name in ("start", "end"))
        return F.struct(*bounds, part["value"].alias("value"))

    plain, *joined = (
        _find_symbol_runs(run["value"], kept, min_length) for kept in ("", "+/", "_-")
    )
    parts = F.concat(plain, F.filter(F.concat(*joined), has_fragment))
    return F.transform(
        F.filter(parts, lambda part: part["value"] != run["value"]), placed
    )


def _drop_nested_spans(random: Column) -> Column:
    """The spans of random tokens, without those that lie within another."""

    def longest_per_start(spans: Column) -> Column:
        return F.filter(
            spans, lambda s, at: ~s["start"].eqNullSafe(F.get(spans, at + 1)["start"])
        )

    return add_uncovered_spans(
        empty_spans(), let(F.sort_array(random), longest_per_start), len(DETECTORS)
    )
