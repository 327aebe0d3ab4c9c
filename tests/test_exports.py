"""Tests for the export parsers. All lines are synthetic, and invalid ones are intentional."""

import csv
import io
import json

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from spendlens.plans import ingest
from spendlens.plans.stages import BRONZE
from spendlens.schema import COUNTERS, LABELS, RECORD_COLUMNS
from spendlens.sources import exports
from spendlens.sources.repairs import STANDARD_REPAIRS
from tests.support import NOON, assert_same_rows, export_lines, lines_frame, values

HYPOTHESIS_SETTINGS = settings(
    max_examples=4, deadline=None, database=None, derandomize=True
)

TEXT = st.text(
    st.sampled_from("a ,\"'\\\n\r\t#\0é{}[]:\U0001f331"), min_size=1, max_size=6
)
RECORDS = st.lists(
    st.fixed_dictionaries(
        {
            "ad_id": TEXT,
            **dict.fromkeys(LABELS, st.none() | TEXT),
            "spend": st.none()
            | st.integers(-(10**9), 10**9).map(lambda cents: cents / 100),
            **dict.fromkeys(COUNTERS, st.none() | st.integers(-(2**31), 2**31 - 1)),
            "date": st.none() | st.dates(),
        }
    ),
    min_size=15,
    max_size=15,
)


def csv_line(**fields):
    return ",".join(({"ad_id": "a"} | fields).get(name, "") for name in RECORD_COLUMNS)


CSV_LINES_BY_VERDICT = {
    "skipped": [None, "", ",".join(RECORD_COLUMNS), "ad_id,cut off"],
    "accepted": [
        csv_line(),
        csv_line(ad_id=" "),
        csv_line(ad_id='"ad_id"'),
        csv_line(ad_name='""""', status='"ends in \\"'),
        csv_line(spend='"-0.5"', clicks="-2147483648", reach="007", date="2024-02-29"),
        csv_line(campaign_name='"' + 'long "" ' * 20_000 + '"'),
    ],
    "malformed": [
        " ",
        "export stopped",
        csv_line()[:-1],
        csv_line() + ",",
        csv_line() + ',"cut',
        csv_line(date='"2025-01-01'),
        csv_line(ad_name='"a"b'),
        csv_line(ad_name='a"b'),
        csv_line(ad_name=' "a"'),
        csv_line(ad_id="", spend="n/a") + ",extra",
    ],
    "bad_value": [
        *(
            csv_line(spend=text)
            for text in ("n/a", '"$1,204.10"', '"1,204"', "NaN", "1e3", " 1")
        ),
        *(
            csv_line(clicks=text)
            for text in ("1.0", "2147483648", "many", "1 ", '"1\n"', "١")
        ),
        *(
            csv_line(date=text)
            for text in ("2025-02-29", "2025-1-1", "01/02/2025", "0000-01-01")
        ),
        csv_line(ad_id="", date="2025-01-01 00:00"),
    ],
    "missing_id": [csv_line(ad_id=""), csv_line(ad_id='""')],
}

DEEPLY_NESTED_JSON = '{"x":[' * 600 + "1" + "]}" * 600

JSON_LINES_BY_VERDICT = {
    "skipped": [None, ""],
    "accepted": [
        '{"ad_id":""}',
        ' { "ad_id" : "a" , "spend" : null } ',
        '{"\\u0061d_id":"a","spend":1e2,"clicks":-0}',
        '{"ad_id":"a","spend":3,"Clicks":"many","more":{"clicks":"many","x":[1,{"x":1,"x":2}]}}',
        '{"ad_id":5,"ad_id":"a","clicks":1.5,"clicks":2}',
        '{"ad_id":"a","_corrupt_record":"x","record":1}',
        '{"ad_id":{"x":1,"x":2},"ad_id":"a"}',
        f' {{"ad_name":"[1] {{}} \\"[]","more":{DEEPLY_NESTED_JSON},"ad_id":"a"}}',
    ],
    "malformed": [
        " ",
        "null",
        "7",
        '""',
        "export stopped",
        '[{"ad_id":"a"}]',
        '{"ad_id":"a"',
        '{"ad_id":"a","more":{"x":1}',
        '{"ad_id":"a"}}',
        '{"ad_id":"a"}]',
        '{"ad_id":"a"} and more',
        '{"ad_id":"a"}{"ad_id":"b"}',
        '{"ad_id":"a"},{"ad_id":"b"}',
        '{"ad_id":"a"},"x":1',
        '{"ad_id":"a",}',
        "{'ad_id':'a'}",
        '{"ad_id":"raw\ttab"}',
        '{"ad_id":"a","spend":NaN}',
        '{"ad_id":"a","clicks":01}',
        '{"ad_id":"a","other":tru}',
        '{"ad_id":"a","other":[1,]}',
        '{"ad_id":"a","other":[[] []]}',
        '{"ad_id":"a","other":{"x":1]}',
        '{"ad_id":"a",{}:1}',
        f'{{"ad_id":"a","more":{DEEPLY_NESTED_JSON.replace("1", "01")}}}',
        f'{{"ad_id":"a","more":{DEEPLY_NESTED_JSON[:-1]}}}',
        '{"ad_id":"a","other":"\\x"}',
    ],
    "bad_value": [
        '{"ad_id":"a","spend":{"x":1,"x":2}}',
        *(
            f'{{"ad_id":{value}}}'
            for value in ("5", "true", "{}", '["a"]', DEEPLY_NESTED_JSON)
        ),
        *(f'{{"spend":{value}}}' for value in ('"1.5"', '"NaN"', '""', "true")),
        *(
            f'{{"clicks":{value}}}'
            for value in ("1.0", "1e2", '"1"', "2147483648", "1" + "0" * 40)
        ),
        *(f'{{"reach":{value}}}' for value in ("true", "[1]", '{"a":1}')),
        *(
            f'{{"date":{value}}}'
            for value in ('"2025-02-30"', '"2025-1-1"', '""', "20250101")
        ),
    ],
    "missing_id": [
        "{}",
        '{"AD_ID":"a"}',
        '{"ad_id":"a","ad_id":null}',
        '{"error":{"ad_id":"a"}}',
    ],
}


@pytest.mark.parametrize(
    ("parse", "verdicts"),
    [
        (exports.parse_csv, CSV_LINES_BY_VERDICT),
        (exports.parse_json, JSON_LINES_BY_VERDICT),
    ],
    ids=["csv", "json"],
)
def test_each_line_gets_first_matching_verdict(spark, parse, verdicts):
    expected = {line: verdict for verdict, lines in verdicts.items() for line in lines}
    parsed_df = parse(lines_frame(spark, export_lines(expected)))
    assert dict(values(parsed_df, "raw_line", "verdict")) == expected


@pytest.mark.parametrize(
    ("parse", "verdicts"),
    [
        (exports.parse_csv, CSV_LINES_BY_VERDICT),
        (exports.parse_json, JSON_LINES_BY_VERDICT),
    ],
    ids=["csv", "json"],
)
def test_repairs_leave_valid_lines_unchanged(spark, parse, verdicts):
    lines_df = lines_frame(spark, export_lines(verdicts["accepted"]))
    assert_same_rows(
        parse(lines_df, STANDARD_REPAIRS).collect(), parse(lines_df).collect()
    )


def test_deeply_nested_json_preserves_brackets_in_strings(spark):
    [line] = [
        line for line in JSON_LINES_BY_VERDICT["accepted"] if DEEPLY_NESTED_JSON in line
    ]
    parsed_df = exports.parse_json(lines_frame(spark, export_lines([line])))
    assert values(parsed_df, "ad_id", "ad_name") == [("a", '[1] {} "[]')]


def assert_round_trip(spark, parse, raw_lines, records):
    parsed_df = parse(lines_frame(spark, export_lines(raw_lines)))
    expected = [tuple(record[name] for name in RECORD_COLUMNS) for record in records]
    assert_same_rows(
        values(exports.accepted_records(parsed_df), *RECORD_COLUMNS), expected
    )


@HYPOTHESIS_SETTINGS
@given(records=RECORDS)
def test_csv_round_trip(spark, records):
    def to_csv(record, quoting):
        buffer = io.StringIO()
        csv.DictWriter(buffer, RECORD_COLUMNS, quoting=quoting).writerow(record)
        return buffer.getvalue().removesuffix("\r\n")

    lines = [
        to_csv(r, quoting)
        for quoting in (csv.QUOTE_MINIMAL, csv.QUOTE_ALL)
        for r in records
    ]
    assert_round_trip(spark, exports.parse_csv, lines, records * 2)


@HYPOTHESIS_SETTINGS
@given(records=RECORDS)
def test_json_round_trip(spark, records):
    lines = [
        json.dumps(r, default=str, ensure_ascii=a)
        for a in (True, False)
        for r in records
    ]
    assert_round_trip(spark, exports.parse_json, lines, records * 2)


def test_ingest_accounts_for_every_line_and_is_idempotent(spark, warehouse, tmp_path):
    lines = [
        ",".join(RECORD_COLUMNS),
        csv_line(),
        csv_line(),
        "",
        csv_line(spend="n/a"),
    ]
    (tmp_path / "export.csv").write_text("\r\n".join(lines))
    for _ in range(2):
        parsed_df = exports.parse_csv(exports.read_lines(spark, str(tmp_path)))
        counts = ingest.ingest_lines(warehouse, parsed_df, NOON)
        assert counts == {"bronze_rows": 2, "rejected_lines": 1, "skipped_lines": 2}
    assert warehouse.read(BRONZE).count() == 2
    [rejected] = warehouse.read(ingest.QUARANTINE).collect()
    assert (rejected.reason, rejected.raw_line) == ("bad_value", lines[-1])
    assert rejected.file_name.endswith("export.csv")


def test_invalid_line_rejects_entire_file(spark, warehouse):
    lines = export_lines([csv_line(ad_id="in"), ""], "clean")
    lines += export_lines([csv_line(ad_id="out"), "cut", "cut"], "dirty", first_id=10)
    summary_df = ingest.ingest_clean_files(
        warehouse, exports.parse_csv(lines_frame(spark, lines))
    )
    assert_same_rows(
        summary_df.collect(),
        [
            ("csv", "clean", 2, 1, 1, 0, None, True, 1),
            ("csv", "dirty", 3, 0, 1, 2, 11, False, 0),
        ],
    )
    assert values(warehouse.read(BRONZE), "file_name", "ad_id") == [("clean", "in")]
