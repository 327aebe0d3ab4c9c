import random
import re
from collections import Counter

import pytest

from spendlens.llm import queries
from spendlens.llm.quality import (
    BAD,
    GOOD,
    drop_low_quality,
    fit_label_model,
    score_quality,
)
from tests.llm.corpus import (
    WORD,
    index_by_id,
    documents_frame,
    prose,
    table,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, values

COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def expected_quality_metrics(text):
    text = text or ""
    words = WORD.findall(text)
    lines = [line for line in text.split("\n") if WORD.search(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + n
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for n in range(5)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words),
    )


def test_metrics_match_brute_force_and_predictions_match_held_out_labels(
    spark, typical_data
):
    actual = index_by_id(queries.quality_verdicts(spark, typical_data))
    for document in table(typical_data):
        row = actual[document["doc_id"]]
        assert tuple(row[name] for name in COLUMNS) == expected_quality_metrics(
            document["text"]
        )
    labels = [
        row
        for row in table(typical_data, "labels")
        if not actual[row["doc_id"]].base_failed
    ]
    for quality, min_recall in ((1, 0.99), (0, 0.95)):
        predictions = [
            actual[row["doc_id"]].kept for row in labels if row["quality"] == quality
        ]
        assert predictions.count(bool(quality)) >= min_recall * len(predictions) > 0


def test_metrics_match_brute_force_on_edge_cases(spark):
    rng = random.Random(0)
    fragments = [
        "a ",
        "b ",
        "\n",
        "\r\n",
        "\x0b",
        "\x00",
        "😀",
        "\u00a0",
        "\u2028",
        "<",
        "a b a b ",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 40))) for _ in range(400)]
    repeated_phrase = "a b c d e a b c d e "
    texts += [
        repeated_phrase + " ".join(f"w{n}" for n in range(n_unique))
        for n_unique in (39, 40)
    ]
    texts += [None, "", "x " * 50_000, prose(1, 50_000) + "\n" + prose(1, 100)]
    scored_df = score_quality(documents_frame(spark, texts))
    expected = [(n, *expected_quality_metrics(text)) for n, text in enumerate(texts)]
    assert_same_rows(values(scored_df, "doc_id", *COLUMNS), expected)
    assert scored_df.filter("base_failed AND kept OR kept IS NULL").count() == 0


def test_label_model_recovers_accuracies_without_labels():
    rng = random.Random(0)
    accuracy = {GOOD: (0.97, 0.9, 0.8, 0.95, 0.6), BAD: (0.9, 0.6, 0.8, 0.7, 0.55)}

    def simulate_votes(label):
        votes = (
            label if rng.random() < p_correct else -label
            for p_correct in accuracy[label]
        )
        return tuple(vote * (rng.random() < 0.8) for vote in votes)

    true_labels = rng.choices([GOOD, BAD], [0.7, 0.3], k=40_000)
    model = fit_label_model(Counter(map(simulate_votes, true_labels)), 5)
    assert model.good_share == pytest.approx(0.7, abs=0.03)
    assert model.accuracy_on_good == pytest.approx(accuracy[GOOD], abs=0.02)
    assert model.accuracy_on_bad == pytest.approx(accuracy[BAD], abs=0.07)


def test_keeps_documents_with_one_bad_vote_and_drops_those_with_several(spark):
    unpunctuated = prose(1).replace(".", "")
    low_quality = [" | ".join(prose(n).split()) for n in range(20)]
    low_quality += ["### ".join(prose(n).upper().split()) for n in range(20)]
    actual = index_by_id(
        score_quality(
            documents_frame(
                spark, [unpunctuated, *low_quality, *map(prose, range(200))]
            )
        )
    )
    assert actual[0].votes.count(BAD) == 1
    assert [actual[n].kept for n in range(241)] == [True] + [False] * 40 + [True] * 200


def test_keeps_all_documents_in_clean_corpus(spark):
    texts = [prose(n, 10 + n) for n in range(300)]
    assert drop_low_quality(documents_frame(spark, texts)).count() == 300


def test_filter_preserves_schema_null_ids_and_duplicates(spark):
    good_rows = [(1, prose(1)), (1, prose(1)), (None, prose(2))]
    bad_rows = [(1, "short"), (None, None), (2, ""), (2, "")]
    docs_df = with_conflicting_columns(documents_frame(spark, good_rows + bad_rows))
    filtered_df = drop_low_quality(docs_df)
    assert filtered_df.dtypes == docs_df.dtypes
    assert_same_rows(values(filtered_df, "doc_id", "text"), good_rows)


def test_empty_input_returns_no_rows(spark):
    assert drop_low_quality(documents_frame(spark, [])).collect() == []
