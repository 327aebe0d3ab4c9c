"""Judging documents by rules that vote, with built-in functions only.

Each rule calls a document good or bad, or abstains. No labels are needed to learn how far to trust
them: expectation-maximisation finds the accuracies that best explain how the rules agree over the
corpus (Dawid and Skene, 1979). A document is then kept for its probability of being good, so one
stray objection no longer removes it.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlens.llm.expressions import (
    WORD_PATTERN,
    array_sum,
    let,
    text_or_empty,
    extract_words,
)
from spendlens.llm.rows import repeat_rows, row_key, materialize

GOOD, ABSTAIN, BAD = 1, 0, -1
SYMBOL_PATTERN = "[#*$%&|<>]"
_NGRAM_SIZE = 5

# What is assumed before the corpus is seen: rules seldom object to a good document, but each
# notices only some of the bad ones. It weighs as much as a hundredth of the corpus, so that at any
# size a corpus without junk is not split into two arbitrary halves.
_PRIOR_GOOD_SHARE = 0.8
_PRIOR_ON_GOOD = 0.98
_PRIOR_ON_BAD = 0.4
_PRIOR_SHARE_OF_CORPUS, _PRIOR_DOCUMENTS = 0.01, 5


@dataclass(frozen=True)
class QualityRule:
    """Two SQL conditions on the columns of `measure`. If neither holds, the rule abstains."""

    name: str
    good: str
    bad: str

    def vote(self) -> Column:
        return (
            F.when(F.expr(self.bad), BAD)
            .when(F.expr(self.good), GOOD)
            .otherwise(ABSTAIN)
        )


RULES = (
    QualityRule("symbols", "n_symbols < 0.02 * n_words", "n_symbols > 0.1 * n_words"),
    QualityRule(
        "letterless_words",
        "n_letterless < 0.1 * n_words",
        "n_letterless > 0.2 * n_words",
    ),
    QualityRule(
        "capitals", "n_capitals < 0.1 * word_chars", "n_capitals > 0.3 * word_chars"
    ),
    QualityRule(
        "punctuation", "n_marks < 0.08 * word_chars", "n_marks > 0.2 * word_chars"
    ),
    QualityRule(
        "word_length",
        "word_chars > 3.5 * n_words AND word_chars < 7 * n_words",
        "word_chars < 3 * n_words OR word_chars > 10 * n_words",
    ),
    QualityRule(
        "variety", "n_distinct > pow(n_words, 0.9)", "n_distinct < pow(n_words, 0.7)"
    ),
    QualityRule(
        "repeated_lines", "n_dup_lines < 0.1 * n_lines", "n_dup_lines > 0.3 * n_lines"
    ),
    QualityRule(
        "repeated_phrases",
        "n_repeat_words < 0.05 * n_words",
        "n_repeat_words > 0.2 * n_words",
    ),
    QualityRule(
        "sentence_ends",
        "n_closed_lines > 0.9 * n_lines",
        "n_closed_lines < 0.5 * n_lines",
    ),
)


@dataclass(frozen=True)
class LabelModel:
    """The share of good documents, and how often each rule's vote is right on good and bad ones."""

    good_share: float
    accuracy_on_good: tuple[float, ...]
    accuracy_on_bad: tuple[float, ...]

    def prior_log_odds(self) -> float:
        return math.log(self.good_share / (1 - self.good_share))

    def evidence(self) -> list[dict[int, float]]:
        """What each vote of each rule adds to the log odds; one worse than chance adds nothing."""
        return [
            {
                GOOD: max(0.0, math.log(on_good / (1 - on_bad))),
                ABSTAIN: 0.0,
                BAD: min(0.0, math.log((1 - on_good) / on_bad)),
            }
            for on_good, on_bad in zip(self.accuracy_on_good, self.accuracy_on_bad)
        ]

    def posterior(self, votes: Column) -> Column:
        """The probability that a document with this array of votes is good."""
        table = F.lit(
            [[rule[BAD], rule[ABSTAIN], rule[GOOD]] for rule in self.evidence()]
        )
        added = F.zip_with(table, votes, lambda rule, vote: rule[vote - BAD])
        log_odds = F.aggregate(
            added, F.lit(self.prior_log_odds()), lambda odds, one: odds + one
        )
        return 1 / (1 + F.exp(-log_odds))


def score_quality(
    docs: DataFrame,
    *,
    rules: Sequence[QualityRule] = RULES,
    min_probability: float = 0.5
) -> DataFrame:
    """One row per input row: its `measure`s, `votes`, `p_good`, `base_failed` and `kept`.

    `base_failed` marks texts of under ten words or with over a fifth of their words in repeated
    phrases, which are never kept. The others are kept if `p_good` is `min_probability` or more.

    Null and empty texts measure 0 and fail; long ones are measured whole. Null ids are passed on.
    Repeated rows each count in the fit, and equal votes get equal verdicts. An empty table gives an
    empty result, and other columns are ignored.
    """
    voted = materialize(compute_text_metrics(docs)).withColumn(
        "votes", F.array(*(rule.vote() for rule in rules))
    )
    # At most 3^rules rows, however large the corpus is.
    patterns = voted.groupBy("votes").count().collect()
    model = fit_label_model(
        {tuple(votes): count for votes, count in patterns}, len(rules)
    )
    return voted.withColumns(
        {
            "p_good": model.posterior(F.col("votes")),
            "base_failed": F.expr(
                "n_words < 10 OR 100 * n_repeat_words > 20 * n_words"
            ),
        }
    ).withColumn("kept", ~F.col("base_failed") & (F.col("p_good") >= min_probability))


def drop_low_quality(docs: DataFrame, **options) -> DataFrame:
    """The rows of `docs` that `judge_quality` keeps, repeated ones too, with all their columns."""
    return repeat_rows(
        docs, score_quality(docs, **options), row_key(), F.count_if("kept")
    )


def fit_label_model(
    patterns: Mapping[tuple[int, ...], int], n_rules: int, tolerance: float = 1e-7
) -> LabelModel:
    """Fit to the number of documents with each pattern of votes, until the fit stops improving."""
    ordered = sorted(patterns.items())
    documents = sum(patterns.values())
    strength = _PRIOR_DOCUMENTS + _PRIOR_SHARE_OF_CORPUS * documents
    priors = [
        _PRIOR_GOOD_SHARE,
        *[_PRIOR_ON_GOOD] * n_rules,
        *[_PRIOR_ON_BAD] * n_rules,
    ]

    def trials(votes: tuple[int, ...], truth: int) -> list[tuple[int, bool]]:
        """The rates that a document of this class puts to the test, each with its outcome."""
        first = 1 if truth == GOOD else 1 + n_rules
        cast = [
            (first + rule, vote == truth)
            for rule, vote in enumerate(votes)
            if vote != ABSTAIN
        ]
        return [(0, truth == GOOD), *cast]

    cases = [
        (count, [trials(votes, GOOD), trials(votes, BAD)]) for votes, count in ordered
    ]
    rates, best = priors, -math.inf
    while True:
        hits, tries = [strength * prior for prior in priors], [strength] * len(priors)
        fit = strength * sum(
            prior * math.log(rate) + (1 - prior) * math.log(1 - rate)
            for prior, rate in zip(priors, rates)
        )
        for count, classes in cases:
            joint = [
                math.prod(rates[at] if hit else 1 - rates[at] for at, hit in outcomes)
                for outcomes in classes
            ]
            fit += count * math.log(sum(joint))
            for probability, outcomes in zip(joint, classes):
                expected = count * probability / sum(joint)
                for at, hit in outcomes:
                    hits[at] += expected * hit
                    tries[at] += expected
        if fit - best <= tolerance * (documents + 1):
            return LabelModel(
                rates[0], tuple(rates[1 : 1 + n_rules]), tuple(rates[1 + n_rules :])
            )
        rates, best = [hit / tried for hit, tried in zip(hits, tries)], fit


def compute_text_metrics(docs: DataFrame) -> DataFrame:
    """`doc_id`, `row_key` and these counts for every row:

    | Column           | Counts                                                      |
    | ---------------- | ----------------------------------------------------------- |
    | `n_words`        | words, which are separated by ASCII white space             |
    | `word_chars`     | code points in words                                        |
    | `n_symbols`      | the characters `#*$%&<>` and the vertical bar               |
    | `n_dup_lines`    | lines with a word that equal an earlier line                |
    | `n_repeat_words` | words in a five-word phrase that occurs twice or more       |
    | `n_distinct`     | different words                                             |
    | `n_letterless`   | words without a letter                                      |
    | `n_capitals`     | capital letters                                             |
    | `n_marks`        | characters in words that are neither letters nor digits     |
    | `n_lines`        | lines with a word                                           |
    | `n_closed_lines` | lines that end like a sentence                              |
    """
    text = text_or_empty()

    def occurrences(pattern: str) -> Column:
        return F.size(extract_words(text, pattern))

    def counts(words: Column, lines: Column) -> Column:
        named = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": occurrences(SYMBOL_PATTERN),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_distinct": F.size(F.array_distinct(words)),
            "n_letterless": occurrences(r"[^\p{L}\s](?<!\S.)[^\p{L}\s]*+(?!\S)"),
            "n_capitals": occurrences(r"\p{Lu}"),
            "n_marks": occurrences(r"[^\p{L}\s\p{M}\p{N}]"),
            "n_lines": F.size(lines),
            "n_closed_lines": F.size(F.filter(lines, _has_terminal_punctuation)),
        }
        return F.struct(
            *(count.cast("long").alias(name) for name, count in named.items())
        )

    filled_lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    counted = let(
        extract_words(text),
        lambda words: let(filled_lines, lambda ls: counts(words, ls)),
    )
    return docs.select("doc_id", row_key(), counted.alias("counts")).select(
        "doc_id", "row_key", "counts.*"
    )


def _has_terminal_punctuation(line: Column) -> Column:
    return F.substring(F.rtrim(line, F.lit(" \t\r")), -1, 1).isin(*".!?\"'”»…。！？")


def _count_repeated_words(words: Column) -> Column:
    """Most texts repeat no phrase, which hashes prove quickly. The others are sorted as text."""
    starts = F.slice(words, 1, F.greatest(F.size(words) - _NGRAM_SIZE + 1, F.lit(0)))

    def phrase(first: Column, at: Column) -> list[Column]:
        return [first, *(words[at + step] for step in range(1, _NGRAM_SIZE))]

    def located(first: Column, at: Column) -> Column:
        return F.struct(
            F.concat_ws(" ", *phrase(first, at)).alias("phrase"), at.alias("at")
        )

    def repeated_starts(phrases: Column) -> Column:
        def has_twin(one: Column, rank: Column) -> Column:
            before = F.get(phrases, rank - 1)
            after = F.get(phrases, rank + 1)
            return (one["phrase"] == before["phrase"]) | (
                one["phrase"] == after["phrase"]
            )

        return F.sort_array(F.filter(phrases, has_twin)["at"])

    def covered(positions: Column) -> Column:
        def newly_covered(at: Column, rank: Column) -> Column:
            return F.least(at - F.get(positions, rank - 1), F.lit(_NGRAM_SIZE))

        return array_sum(F.transform(positions, newly_covered))

    hashes = F.transform(starts, lambda first, at: F.xxhash64(*phrase(first, at)))
    exact = let(
        let(F.sort_array(F.transform(starts, located)), repeated_starts), covered
    )
    return F.when(F.size(F.array_distinct(hashes)) == F.size(starts), 0).otherwise(
        exact
    )
