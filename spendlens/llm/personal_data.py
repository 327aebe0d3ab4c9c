"""Redact PII and the terms that disclose it, using only built-in Spark functions.

Regexes detect the protected entities: email and IP addresses, card and phone numbers. Redacting
them is not enough if a co-occurring term, such as a surname, rarely appears elsewhere. An entity c
has information content IC(c) = -log p(c), and a term t discloses PMI(c; t) = log(p(c | t) / p(c))
of it (Sánchez and Batet, "C-sanitized", 2016). A term that discloses too large a fraction is
generalised, or removed if its generalised form still discloses too much. All probabilities are
relative document frequencies in the corpus.
"""

import re
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlens.llm.expressions import (
    array_sum,
    let,
    running,
    text_or_empty,
    extract_words,
)
from spendlens.llm.rows import broadcast_if_small, materialize
from spendlens.llm.spans import (
    Detector,
    add_uncovered_spans,
    detect_spans,
    matches,
    empty_spans,
    redact,
    span,
)

_ALPHANUMERIC_PATTERN = r"[\p{L}\p{M}\p{N}]"
_TERM_PATTERN = f"{_ALPHANUMERIC_PATTERN}+"
REDACTION_PLACEHOLDER = "[REMOVED]"


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_ipv4_address(value: Column) -> Column:
    return F.forall(F.split(value, r"\."), lambda octet: octet.cast("double") <= 255)


def _is_card_number(value: Column) -> Column:
    def luhn_term(digit: Column, index: Column) -> Column:
        weighted = digit.cast("int") * (1 + index % 2)
        return F.when(weighted > 9, weighted - 9).otherwise(weighted)

    checksum = array_sum(
        F.transform(F.split(F.reverse(_extract_digits(value)), ""), luhn_term)
    )
    return F.length(_extract_digits(value)).between(14, 19) & (checksum % 10 == 0)


# The lookbehinds and possessive quantifiers do not affect what matches. They keep matching linear
# in time and avoid stack overflows on very long runs of letters or digits.
DETECTORS = (
    Detector(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    ),
    Detector("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", _is_ipv4_address),
    Detector("card", r"[0-9](?:[\x20-]?[0-9])++", _is_card_number),
    Detector(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda m: F.length(_extract_digits(m)).between(10, 15),
    ),
)


def truncated(term: Column) -> Column:
    """Generalise a term to its first three characters plus `*`, as is common for postcodes."""
    return F.concat(F.left(term, F.lit(3)), F.lit("*"))


def sanitise(
    docs: DataFrame,
    *,
    protected: Sequence[str] = (),
    max_disclosure: float = 0.9,
    min_support: int = 1,
    generalise: Callable[[Column], Column] = truncated,
) -> DataFrame:
    """Return `doc_id`, the `spans` to redact and the `sanitised` text for each input row.

    Span kinds are `email`, `ip`, `card` and `phone`; `protected` for the given words and phrases
    (case-insensitive); and `term` for terms that disclose any of these.

    A term and an entity co-occur in any document that contains both, at any distance. The term
    discloses the entity if they co-occur in at least `min_support` distinct texts and PMI / IC is
    at least `max_disclosure`. It is then redacted throughout those texts, so texts without an
    entity never change. A support of 1 also protects people mentioned only once, at the cost of
    redacting harmless rare words in the same text. `generalise` maps a lowercase term to a broader
    one, or to null if there is none.

    Null and empty texts have no spans and are unchanged; long texts are scanned in full. Null IDs
    are passed through. Duplicate rows get the same result and count towards the probabilities, but
    not towards support. Empty input gives an empty result, and other columns are ignored.
    """
    texts = docs.select("doc_id", F.col("text").cast("string"))
    scanned = texts.withColumn(
        "entities", _detect_entity_spans(text_or_empty(), protected)
    )
    has_entities = F.size("entities") > 0
    sensitive = materialize(
        scanned.filter(has_entities).withColumn("text_hash", F.xxhash64("text"))
    )
    n_documents = texts.count()

    def is_disclosing(joint_count: Column) -> Column:
        return _disclosure_risk(joint_count, n_documents) >= max_disclosure

    # A pair's count is bounded by its rarer member's, which prunes most pairs before aggregation.
    candidate_pairs = materialize(
        _find_entity_mentions(sensitive)
        .join(_count_document_frequencies(sensitive, texts, generalise), "text_hash")
        .filter(is_disclosing(F.least("with_entity", "with_term")))
    )
    disclosing_pairs = materialize(
        candidate_pairs.groupBy(
            "entity", "term", "is_broader", "with_entity", "with_term"
        )
        .agg(F.sum("rows").alias("with_both"), F.count("*").alias("support"))
        .filter((F.col("support") >= min_support) & is_disclosing(F.col("with_both")))
        .select("entity", "term", "is_broader")
    )
    replacements = materialize(
        _choose_replacements(candidate_pairs, disclosing_pairs, generalise)
    )
    replacements_by_text = replacements.groupBy("text_hash").agg(
        F.collect_list(F.struct("term", "replacement")).alias("replacements")
    )

    rank = len(DETECTORS) + 1
    term_spans = _find_term_spans(F.col("text"), F.col("replacements"), rank)
    redacted = (
        sensitive.join(
            broadcast_if_small(replacements_by_text, replacements.count()),
            "text_hash",
            "left",
        )
        .withColumn("spans", add_uncovered_spans(F.col("entities"), term_spans, rank))
        .select(
            "doc_id", "spans", redact(F.col("text"), F.col("spans")).alias("sanitised")
        )
    )
    return redacted.union(
        scanned.filter(~has_entities).select("doc_id", empty_spans(), "text")
    )


def _detect_entity_spans(text: Column, protected: Sequence[str]) -> Column:
    phrases = sorted(filter(None, protected), key=len, reverse=True)
    if not phrases:
        return F.when(text.rlike("[0-9@]"), detect_spans(text, DETECTORS)).otherwise(
            empty_spans()
        )
    pattern = f"(?iu)(?<!{_ALPHANUMERIC_PATTERN})(?:{'|'.join(map(re.escape, phrases))})(?!{_ALPHANUMERIC_PATTERN})"
    return detect_spans(text, [*DETECTORS, Detector("protected", pattern)])


def _extract_terms(text: Column) -> Column:
    return F.array_distinct(
        F.transform(extract_words(text, _TERM_PATTERN), lambda term: F.lower(term))
    )


def _find_entity_mentions(sensitive: DataFrame) -> DataFrame:
    """Count rows per entity and text (`rows`) and per entity overall (`with_entity`).

    Entities are identified by hash. Those found in exactly the same texts are disclosed by the same
    terms, so only one representative is kept. This avoids joining a contact directory to its terms
    once per address.
    """

    def hash_entity(characters: Column, entity: Column) -> Column:
        length = entity["end"] - entity["start"]
        value = F.array_join(F.slice(characters, entity["start"] + 1, length), "")
        normalised = F.when(
            entity["kind"].isin("card", "phone"), _extract_digits(value)
        ).otherwise(value)
        return F.xxhash64(entity["kind"], F.lower(normalised))

    entity_hashes = let(
        F.split("text", ""),
        lambda chars: F.transform("entities", lambda e: hash_entity(chars, e)),
    )
    mentions = materialize(
        sensitive.select(
            "text_hash", F.explode(F.array_distinct(entity_hashes)).alias("entity")
        )
        .groupBy("entity", "text_hash")
        .agg(F.count("*").alias("rows"))
    )
    representatives = materialize(
        mentions.groupBy("entity")
        .agg(
            F.sum("rows").alias("with_entity"),
            F.bit_xor("text_hash").alias("texts_hash"),
        )
        .groupBy("with_entity", "texts_hash")
        .agg(F.min("entity").alias("entity"))
        .drop("texts_hash")
    )
    return mentions.join(representatives, "entity")


def _explode_with_broader_terms(
    df: DataFrame, generalise: Callable[[Column], Column]
) -> DataFrame:
    """Explode `terms` into one row per term and one per generalised term, flagged `is_broader`."""
    broader_terms = F.array_distinct(
        F.transform("terms", lambda term: generalise(term))
    )
    other_cols = [name for name in df.columns if name != "terms"]
    return (
        df.select(
            *other_cols,
            F.posexplode(F.array("terms", broader_terms)).alias("level", "terms"),
        )
        .select(
            *other_cols,
            F.expr("level = 1 AS is_broader"),
            F.explode("terms").alias("term"),
        )
        .filter(F.col("term").isNotNull())
    )


def _count_document_frequencies(
    sensitive: DataFrame, texts: DataFrame, generalise: Callable[[Column], Column]
) -> DataFrame:
    """Return one row per sensitive text and term, with the term's document frequency in `texts`."""
    doc_frequencies = materialize(
        _explode_with_broader_terms(
            texts.select(_extract_terms(text_or_empty()).alias("terms")), generalise
        )
        .groupBy("term", "is_broader")
        .agg(F.count("*").alias("with_term"))
    )
    distinct_texts = sensitive.select("text_hash", "text").distinct()
    terms = distinct_texts.select(
        "text_hash", _extract_terms(F.col("text")).alias("terms")
    )
    return _explode_with_broader_terms(terms, generalise).join(
        doc_frequencies, ["term", "is_broader"]
    )


def _disclosure_risk(joint_count: Column, n_documents: int) -> Column:
    """Return PMI / IC, the fraction of an entity's information content that a term discloses."""
    # Add one to the document count so that an entity found in every document has non-zero IC.
    information_content = -F.log(F.col("with_entity") / (n_documents + 1))
    return (
        F.log(joint_count / F.col("with_term")) + information_content
    ) / information_content


def _choose_replacements(
    candidate_pairs: DataFrame,
    disclosing_pairs: DataFrame,
    generalise: Callable[[Column], Column],
) -> DataFrame:
    """Choose a replacement, per text, for each term that discloses one of the text's entities."""
    unsafe_generalisations = disclosing_pairs.filter("is_broader").select(
        "entity", F.col("term").alias("broader"), F.lit(True).alias("still_reveals")
    )
    is_unsafe = F.bool_or(
        F.col("still_reveals").isNotNull() | F.col("broader").isNull()
    )
    return (
        candidate_pairs.filter(~F.col("is_broader"))
        .join(
            disclosing_pairs.filter(~F.col("is_broader")),
            ["entity", "term"],
            "left_semi",
        )
        .withColumn("broader", generalise(F.col("term")))
        .join(unsafe_generalisations, ["entity", "broader"], "left")
        .groupBy("text_hash", "term", "broader")
        .agg(
            F.when(is_unsafe, REDACTION_PLACEHOLDER)
            .otherwise(F.col("broader"))
            .alias("replacement")
        )
        .drop("broader")
    )


def _find_term_spans(text: Column, replacements: Column, rank: int) -> Column:
    """Return the spans of the terms listed in `replacements`.

    Spark map lookups are linear scans, which are too slow for long texts. Instead, replacements and
    occurrences are sorted together so that each replacement precedes its term's occurrences.
    """

    def make_entry(
        term: Column, start: Column | int, end: Column | int, replacement: Column | None
    ) -> Column:
        fields = {"term": term, "start": start, "end": end, "by": replacement}
        return F.struct(*(F.lit(value).alias(name) for name, value in fields.items()))

    def build_spans(entries: Column) -> Column:
        def to_span(entry: Column, rule_index: Column) -> Column:
            rule = entries[rule_index]
            applies = (
                (entry["start"] >= 0)
                & (rule["start"] < 0)
                & (rule["term"] == entry["term"])
            )
            return F.when(applies, span(entry, rank, "term", rule["by"]))

        rule_indices = F.transform(
            entries, lambda entry, i: F.when(entry["start"] < 0, i).otherwise(0)
        )
        spans = F.zip_with(entries, running(rule_indices, F.greatest), to_span)
        return F.filter(spans, lambda s: s.isNotNull())

    rules = F.transform(
        replacements, lambda r: make_entry(r["term"], -1, -1, r["replacement"])
    )
    occurrences = F.transform(
        matches(text, _TERM_PATTERN),
        lambda m: make_entry(F.lower(m["value"]), m["start"], m["end"], None),
    )
    spans = let(F.sort_array(F.concat(rules, occurrences)), build_spans)
    return F.when(replacements.isNotNull(), spans).otherwise(empty_spans())
