"""Tests for the data quality checks, using hand-computed expected results."""

import json
from collections import Counter
from contextlib import suppress

from pyspark.sql import functions as F

from spendlens.quality.drift import schema_drift
from spendlens.quality.reconciliation import find_mismatches, find_duplicate_files
from spendlens.quality.spellings import find_spelling_variants
from spendlens.quality.timeliness import load_volume, reporting_gaps
from spendlens.schema import COUNTERS, LABELS
from spendlens.sources import deliveries
from tests.support import (
    NOON,
    assert_same_rows,
    bronze_frame,
    day,
    export_lines,
    later,
    lines_frame,
    record,
    values,
)


def test_reconciliation_compares_only_latest_versions_of_exported_ads(spark):
    exported = [
        record("same", conversions=None),
        record("same", spend=5.0, ingested_at=later(-1)),
        record("restated", date=None, spend=70.0, clicks=3, ingested_at=later(1)),
        record("new"),
    ]
    landed = [
        record("same", conversions=0),
        record("same", date=day(2)),
        record("restated", date=None),
        record("never exported"),
    ]
    assert_same_rows(
        find_mismatches(
            bronze_frame(spark, exported), bronze_frame(spark, landed)
        ).collect(),
        [
            ("same", day(2), "not_exported", None, None, 100.0, None),
            ("restated", None, "differs", "spend,clicks", 70.0, 100.0, True),
            ("new", day(1), "not_landed", None, 100.0, None, None),
        ],
    )


def test_reconciliation_detects_mismatch_in_any_column(spark):
    changes = (
        dict.fromkeys(LABELS, "other") | dict.fromkeys(COUNTERS, 7) | {"spend": 7.0}
    )
    exported = [record(name, **{name: value}) for name, value in changes.items()]
    exported.append(record("blank", ad_name=None))
    landed = [*map(record, changes), record("blank", ad_name="")]
    mismatches_df = find_mismatches(
        bronze_frame(spark, exported), bronze_frame(spark, landed)
    )
    assert len(changes) == 13
    assert_same_rows(
        values(mismatches_df, "ad_id", "differing_columns"), zip(changes, changes)
    )


def test_duplicate_files_require_same_multiset_of_lines(spark):
    files = {
        "original": ["a", "a", "b", None],
        "copy": ["a", "a", "b", None],
        "reordered": [None, "b", "a", "a"],
        "other repeats": ["a", "b", "b", None],
        "other pair": ["c", "c", "b", None],
        "empty for null": ["a", "a", "b", ""],
    }
    lines = [
        line
        for hour, (name, raw_lines) in enumerate(files.items())
        for line in export_lines(raw_lines, name, later(hour), first_id=10 * hour)
    ]
    duplicates_df = find_duplicate_files(
        lines_frame(spark, lines).withColumn("source_format", F.lit("csv"))
    )
    assert_same_rows(
        values(duplicates_df, "file_name", "original_file_name"),
        [("copy", "original"), ("reordered", "original")],
    )


def test_spelling_variants_normalize_case_spaces_and_unicode_but_not_accents(spark):
    composed, decomposed = "café", "café"
    names = [composed, composed, decomposed, f" {composed.upper()} ", "cafe", None]
    variants_df = find_spelling_variants(
        bronze_frame(spark, [record(ad_name=name) for name in names])
    )
    assert_same_rows(
        variants_df.collect(),
        [("ad_name", name, 1, composed, 2) for name in names[2:4]],
    )


def check_load_volumes(spark, rows_per_day):
    rows = [
        record(ingested_at=later(24 * d))
        for d, n in enumerate(rows_per_day)
        for _ in range(n)
    ]
    volumes = load_volume(bronze_frame(spark, rows)).orderBy("load_day").collect()
    assert [d.row_count for d in volumes] == rows_per_day
    return volumes


def test_load_volume_flags_missing_low_and_high_loads(spark):
    volumes = check_load_volumes(spark, [10, 10, 10, 0, 20, 6, 14])
    assert [d.usual_rows for d in volumes if d.row_count] == [None] * 3 + [10.0] * 3
    assert [d.verdict for d in volumes] == ["unknown"] * 3 + [
        "missing",
        "high",
        "low",
        "normal",
    ]


def test_load_volume_baseline_is_robust_to_small_first_load_and_outage(spark):
    volumes = check_load_volumes(spark, [2, 20, 20, 20, 0, 0, 0, 0, 20, 2])
    expected = ["unknown"] * 3 + ["normal"] + ["missing"] * 4 + ["normal", "low"]
    assert [d.verdict for d in volumes] == expected


def keys_and_types(value, path=""):
    json_types = {
        str: "string",
        bool: "boolean",
        type(None): "null",
        list: "array",
        dict: "object",
    }
    for key, child in value.items() if isinstance(value, dict) else ():
        pointer = f"{path}/{key.replace('~', '~0').replace('/', '~1')}"
        yield pointer, json_types.get(type(child), "number")
        yield from keys_and_types(child, pointer)


def test_schema_drift_keys_and_types_match_python_json_parser(spark, typical_data):
    # Synthetic lines; the last three are intentionally invalid.
    raw_lines = [
        '{"a":{"gone":1,"b":{"gone":2}},"ab":1,"a":{"b":"{x:1}","b":null}, "" : {"":false}}',
        '{"a/b":[{"hidden":{"x":1}},"y",[]],"\\u0061~":-1e3,"A \\"":true,"e":{},"f":"\\\\"}',
        "{}",
        '[{"a":1}]',
        '{"a":1} more',
        None,
    ]
    synthetic_df = lines_frame(spark, export_lines(raw_lines))
    lines_df = deliveries.read_json_lines(spark, typical_data).union(synthetic_df)
    expected = Counter()
    for (line,) in values(lines_df, "raw_line"):
        with suppress(ValueError):
            expected.update(keys_and_types(json.loads(line or "")))
    actual = values(schema_drift(lines_df), "key_path", "value_type", "line_count")
    assert_same_rows(actual, [(*key, count) for key, count in expected.items()])


def test_schema_drift_reports_provenance_and_handles_deep_nesting(spark):
    lines = export_lines(['{"spend":"n/a"}'] * 2, "one", later(1), first_id=5)
    lines += export_lines(
        ['{"spend":"1"}', '{"spend":' * 1_100 + "1" + "}" * 1_100], first_id=8
    )
    key_stats = {
        row[:2]: row[2:] for row in schema_drift(lines_frame(spark, lines)).collect()
    }
    assert len(key_stats) == 1_101
    assert_same_rows([key_stats["/spend", "string"]], [(True, 3, 2, NOON, later(1), 5)])
    assert_same_rows(
        [key_stats["/spend" * 1_100, "number"]], [(False, 1, 1, NOON, NOON, 9)]
    )


def test_detects_gaps_between_reported_dates_regardless_of_metrics(spark):
    rows = [
        record(date=d, spend=None)
        for d in (day(2), day(2), day(3), day(6), day(8), None)
    ]
    assert_same_rows(
        reporting_gaps(bronze_frame(spark, rows)).collect(),
        [("a", day(4), day(5), 2), ("a", day(7), day(7), 1)],
    )
