from itertools import combinations

from hypothesis import given
from hypothesis import strategies as st

from spendlens.llm import queries
from spendlens.llm.license_templates import TEMPLATES, LicenseTemplate
from spendlens.llm.licenses import scan_licenses
from spendlens.llm.patience import align, longest_increasing_subsequence
from tests.llm.corpus import (
    index_by_id,
    documents_frame,
    prose,
    table,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, values

NOTICES = {
    "GNU General Public License, version 3": "GPL-3.0",
    "All rights reserved": "LicenseRef-Proprietary",
    "under CC BY-NC 4.0": "CC-BY-NC-4.0",
    "under the MIT License": "MIT",
    "under the Apache License, Version 2.0": "Apache-2.0",
}
WORDS = st.lists(st.sampled_from("abcdefgh"), max_size=14)


@given(st.permutations(range(8)))
def test_longest_increasing_subsequence_matches_brute_force(numbers):
    actual = [
        number for _, number in longest_increasing_subsequence(list(enumerate(numbers)))
    ]
    increasing = [
        c for n in range(9) for c in combinations(numbers, n) if list(c) == sorted(c)
    ]
    assert tuple(actual) in increasing and len(actual) == max(map(len, increasing))


@given(WORDS, WORDS)
def test_align_pairs_equal_words_in_order(text, template):
    pairs = align(text, template)
    assert all(text[a] == template[b] for a, b in pairs)
    assert all(a < c and b < d for (a, b), (c, d) in zip(pairs, pairs[1:]))
    assert align(text, text) == [(i, i) for i in range(len(text))]


def test_aligns_common_words_between_anchors():
    pairs = align("x the fox and y the dog".split(), "the fox and the dog".split())
    assert pairs == [(1, 0), (2, 1), (3, 2), (5, 3), (6, 4)]


def test_detects_corpus_notices_without_false_positives(spark, large_data):
    rows_by_id = index_by_id(queries.licenses(spark, large_data))
    for document in table(large_data):
        text, row = " ".join(document["text"].split()), rows_by_id[document["doc_id"]]
        detected = {span.split(":")[0] for span in row.spans.split(",") if span}
        assert {name for notice, name in NOTICES.items() if notice in text} <= detected
        assert not detected or any(
            keyword in text.lower() for keyword in ("licen", "reserved", "cc by")
        )


def test_each_template_matches_only_its_own_license(spark):
    texts = [
        f"😀 {prose(n)}\n{t.wording.upper()}\n{prose(-n)}"
        for n, t in enumerate(TEMPLATES)
    ]
    rows_by_id = index_by_id(scan_licenses(documents_frame(spark, texts)))
    for n, template in enumerate(TEMPLATES):
        (match,) = rows_by_id[n].matches
        assert (match.license, match.coverage) == (template.license, 1)
        assert texts[n][match.start : match.end] == template.wording.upper().rstrip(".")


def test_coverage_is_fraction_of_template_words_matched(spark):
    templates = [
        LicenseTemplate("Own", "one two three four five six seven eight", ("three",))
    ]
    texts = [
        "one two three and also four five six",
        "one two three four five",
        "one two four five six seven eight",
        "eight seven six five four three two one",
        f"one two three {prose(1)} four five six seven eight",
    ]
    rows_by_id = index_by_id(scan_licenses(documents_frame(spark, texts), templates))
    assert [rows_by_id[n].coverage for n in range(5)] == [0.75, None, None, None, None]


def test_matches_any_word_subset_at_min_coverage(spark):
    words = "one two three four five six seven eight".split()
    for n_words in (4, 6):
        docs_df = documents_frame(
            spark, [" ".join(subset) for subset in combinations(words, n_words)]
        )
        result_df = scan_licenses(
            docs_df, [LicenseTemplate("Own", " ".join(words))], min_coverage=n_words / 8
        )
        assert {row.coverage for row in result_df.collect()} == {n_words / 8}


def test_matches_edited_licenses_but_not_unknown_licenses(spark):
    # These edits are synthetic.
    wording = {template.license: template.wording for template in TEMPLATES}
    edits = [
        ("MIT", "sublicense", new)
        for new in ("sub license", "sub-license", "sublicence")
    ]
    edits += [
        ("MIT", "free of charge", "without charge"),
        ("BSD-2-Clause", "source and binary", "source or binary"),
        ("BSD-3-Clause", "endorse or promote", "endorse and/or promote"),
        ("ISC", "with or without fee", "without fee"),
        ("GPL-2.0", "License", "Licence"),
        ("LGPL-3.0", "Lesser General", "Lesser"),
        ("MPL-2.0", "License", "Licence"),
    ]
    texts = [wording[name].replace(old, new) for name, old, new in edits]
    texts += [
        "Licensed under the Zlib License",
        "Licensed under the Artistic License, Version 2.0",
    ]
    texts.append(wording["GPL-2.0"].replace("GNU", "GNU Library"))
    rows_by_id = index_by_id(
        scan_licenses(
            documents_frame(spark, [f"{prose(1)} {text} {prose(2)}" for text in texts])
        )
    )
    assert [rows_by_id[n].license for n in range(len(texts))] == [
        e[0] for e in edits
    ] + [None] * 3


def test_detects_repeated_and_distant_notices(spark):
    text = f"{'All rights reserved. ' * 3}{prose(1, 50_000)} Released under the MIT License."
    (row,) = scan_licenses(documents_frame(spark, [text])).collect()
    notices = [text[match.start : match.end] for match in row.matches]
    assert notices == ["under the MIT License", *["All rights reserved"] * 3]


def test_detects_all_matches_in_notice_only_text(spark):
    (row,) = scan_licenses(
        documents_frame(spark, ["All rights reserved. " * 30_000])
    ).collect()
    assert [match.start for match in row.matches] == list(range(0, 21 * 30_000, 21))


def test_discarded_overlapping_match_does_not_suppress_other_matches(spark):
    wordings = {"Long": "a b c d e", "Middle": "e f g h", "Short": "h i j"}
    templates = [
        LicenseTemplate(name, wording, (wording,)) for name, wording in wordings.items()
    ]
    (row,) = scan_licenses(
        documents_frame(spark, ["a b c d e f g h i j"]), templates
    ).collect()
    assert [match.license for match in row.matches] == ["Long", "Short"]


def test_handles_edge_case_rows_and_empty_input(spark):
    input_rows = [(None, "Licensed under CC0 1.0")] * 2 + [
        (1, None),
        (2, ""),
        (3, "Apache helicopters"),
    ]
    result_df = scan_licenses(
        with_conflicting_columns(documents_frame(spark, input_rows))
    )
    expected = [(None, "CC0-1.0")] * 2 + [(1, None), (2, None), (3, None)]
    assert_same_rows(values(result_df, "doc_id", "license"), expected)
    assert result_df.filter("matches IS NULL").count() == 0
    assert scan_licenses(documents_frame(spark, [])).collect() == []
