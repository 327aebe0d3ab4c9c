import hashlib
import math
import random
import re

from pyspark.sql import functions as F

from spendlens.llm import queries
from spendlens.llm.personal_data import sanitise
from tests.llm.corpus import (
    index_by_id,
    documents_frame,
    kinds_and_texts,
    table,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, values

# All names, addresses and numbers in this file are synthetic test data.
MAIL = "zq@example.org"


def digits(text):
    return [int(digit) for digit in re.findall("[0-9]", text)]


def passes_luhn(card_digits):
    return (
        sum(sum(divmod(n * (1 + i % 2), 10)) for i, n in enumerate(card_digits[::-1]))
        % 10
        == 0
    )


RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda m: max(map(int, m.split("."))) <= 255),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda m: 13 < len(digits(m)) < 20 and passes_luhn(digits(m)),
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda m: 10 <= len(digits(m)) <= 15),
}


def entities(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def test_pii_report_matches_brute_force_and_does_not_flag_clean_documents(
    spark, typical_data
):
    actual = index_by_id(queries.private_data(spark, typical_data))
    for document in table(typical_data):
        spans, row = entities(document["text"]), actual[document["doc_id"]]
        serialised_spans = ",".join(":".join(map(str, span)) for span in spans)
        assert row.base_sha256 == hashlib.sha256(serialised_spans.encode()).hexdigest()
        for kind in RULES:
            assert row[f"n_{kind}"] == sum(span[0] == kind for span in spans)
        assert bool(row.spans) == bool(spans)
        assert set(serialised_spans.split(",")) <= set(row.spans.split(","))


def test_entities_match_brute_force_on_random_fragments(spark):
    fragments = [
        "a",
        "@",
        ".",
        "b.c",
        "_",
        "+1",
        " ",
        "-",
        "(",
        "255.",
        "256.",
        "0",
        "1.",
        "😀",
    ]
    fragments += ["4111", "1111 1111", "٣", "x@y.z"]
    rng = random.Random(0)
    texts = ["".join(rng.choices(fragments, k=80)) for _ in range(1_500)]
    actual = index_by_id(sanitise(documents_frame(spark, texts)))
    assert {span[0] for text in texts for span in entities(text)} == set(RULES)
    for n, text in enumerate(texts):
        spans = [(s.kind, s.start, s.end) for s in actual[n].spans if s.kind != "term"]
        assert spans == entities(text)


def test_identifying_terms_are_generalised_or_redacted(spark):
    sensitive_texts = [
        f"Write to Zquill in Marsden at {MAIL} today. {'Far away. ' * 20}Ask ZQUILL.",
        f"Zquill of Marsden reads {MAIL} once",
    ]
    background = [
        f"Write to the market in town at noon today, day {n} of May" for n in range(40)
    ]
    actual = index_by_id(
        sanitise(documents_frame(spark, sensitive_texts + background), min_support=2)
    )
    assert actual[0].sanitised.startswith(
        "Write to [REMOVED] in mar* at [EMAIL] today."
    )
    assert actual[0].sanitised.endswith("Far away. Ask [REMOVED].")
    assert actual[1].sanitised == "[REMOVED] of mar* reads [EMAIL] once"
    assert [actual[n + 2].sanitised for n in range(40)] == background


def test_redacts_name_that_only_cooccurs_with_one_email(spark):
    texts = [
        f"Write to Zquill at {MAIL}",
        "Write to Yarrow",
        *["Write to us at home"] * 9,
    ]
    actual = index_by_id(sanitise(documents_frame(spark, texts)))
    assert [actual[n].sanitised for n in (0, 1)] == [
        "Write to [REMOVED] at [EMAIL]",
        texts[1],
    ]


def test_redacts_name_regardless_of_distance_from_entity(spark):
    filler = "and so on " * 30
    sensitive_texts = [f"Zquill {filler}{n} {MAIL}" for n in range(10)]
    sensitive_texts += [f"Yarrow {filler * (n >= 4)}{n} 10.0.0.1" for n in range(10)]
    sensitive_texts += [f"Xanthe {filler * (n >= 9)}{n} 10.0.0.2" for n in range(10)]
    sensitive_texts.append(f"Wimble {filler} 10.0.0.3")
    background = [f"{filler}{n % 10}" for n in range(200)]
    actual = index_by_id(sanitise(documents_frame(spark, sensitive_texts + background)))
    assert [actual[n].sanitised.split()[0] for n in range(31)] == ["[REMOVED]"] * 31
    assert [len(actual[n].spans) for n in range(231)] == [2] * 31 + [0] * 200


def test_masked_terms_match_document_level_brute_force(spark):
    rng = random.Random(2)
    texts = []
    for _ in range(150):
        words = [f"w{int(rng.paretovariate(0.4))}" for _ in range(60)]
        emails = [f"m{rng.randrange(60)}@example.org" for _ in range(rng.randrange(3))]
        texts += [" ".join(words + emails)] * rng.choice((1, 1, 2))
    doc_terms = [set(text.split()) for text in texts]
    docs_by_term = {
        w: {n for n, words in enumerate(doc_terms) if w in words}
        for w in set.union(*doc_terms)
    }

    def meets_disclosure_threshold(term, email):
        information_content = -math.log(len(docs_by_term[email]) / (len(texts) + 1))
        p_email_given_term = len(docs_by_term[term] & docs_by_term[email]) / len(
            docs_by_term[term]
        )
        return 1 + math.log(p_email_given_term) / information_content >= 0.7

    actual = index_by_id(sanitise(documents_frame(spark, texts), max_disclosure=0.7))
    for n, text in enumerate(texts):
        emails = {word for word in doc_terms[n] if "@" in word}
        expected = [
            w
            for w in text.split()
            if "@" not in w and any(meets_disclosure_threshold(w, e) for e in emails)
        ]
        assert [
            text[s.start : s.end] for s in actual[n].spans if s.kind == "term"
        ] == expected


def test_max_disclosure_is_a_fraction_of_entity_information_content(spark):
    texts = (
        [f"insulin for Diabetes {n}" for n in "ab"] + ["insulin"] * 2 + ["for a b"] * 27
    )
    disclosure = math.log((2 / 4) / (2 / 32)) / -math.log(2 / 32)
    options = {"protected": ["diabetes"], "generalise": lambda term: F.lit("something")}
    for margin, expected in ((-0.01, "something"), (0.01, "insulin")):
        actual = index_by_id(
            sanitise(
                documents_frame(spark, texts),
                max_disclosure=disclosure + margin,
                **options,
            )
        )
        assert actual[0].sanitised == f"{expected} for [PROTECTED] a"


def test_handles_edge_case_rows_and_excludes_duplicates_from_support(spark):
    text = f"Zquill {MAIL}"
    input_rows = [
        (1, text),
        (1, text),
        (None, text),
        (1, "10.0.0.1"),
        (3, None),
        (4, ""),
    ]
    sanitised_df = sanitise(
        with_conflicting_columns(documents_frame(spark, input_rows)), min_support=2
    )
    expected = [(1, "Zquill [EMAIL]")] * 2 + [(None, "Zquill [EMAIL]"), (1, "[IP]")]
    assert_same_rows(
        values(sanitised_df, "doc_id", "sanitised"), [*expected, (3, None), (4, "")]
    )
    assert sanitised_df.filter("spans IS NULL").count() == 0


def test_long_repetitive_text_does_not_overflow_stack_or_hang(spark):
    texts = [f"{fragment * 200_000} and {MAIL}" for fragment in ("a", "7", "7 ", "a.")]
    texts.append("x@y" + ".z" * 100_000)
    actual = index_by_id(sanitise(documents_frame(spark, texts), min_support=9))
    for n in range(4):
        assert kinds_and_texts(texts[n], actual[n].spans) == [("email", MAIL)]
    assert actual[4].sanitised == "[EMAIL]"


def test_redacts_every_name_in_long_contact_list(spark):
    contact_list = " ".join(f"name{n} at n{n}@example.org" for n in range(3_000))
    actual = index_by_id(sanitise(documents_frame(spark, [contact_list, "at", "at"])))
    assert actual[0].sanitised == " ".join(["[REMOVED] at [EMAIL]"] * 3_000)


def test_empty_input_returns_no_rows(spark):
    assert sanitise(documents_frame(spark, [])).collect() == []
