"""Tests for recovering quarantined lines. Inline inputs are synthetic and malformed on purpose."""

import csv
import io
import json
import re
from datetime import date

import pytest

from spendlens.equivalent_sql import load_equivalent_sql
from spendlens.plans import ingest, queries
from spendlens.schema import COUNTERS, RECORD_COLUMNS
from spendlens.sources import exports
from tests.support import (
    NOON,
    assert_same_rows,
    connect_duckdb,
    export_lines,
    lines_frame,
)

# (column, raw text, expected recovered value or None if unrecoverable)
NOTATIONS = [
    ("spend", "$1,204.10", 1204.1),
    ("spend", "-$5", -5.0),
    ("spend", "$1,204", 1204.0),
    ("spend", "12,345,678.5", 12345678.5),
    ("spend", "1,204", None),
    ("spend", "1.204,10", None),
    ("spend", "$12,04.10", None),
    ("spend", "€5", None),
    ("spend", "n/a", None),
    ("clicks", "1,204", 1204),
    ("clicks", "-17.00", -17),
    ("clicks", "17.50", None),
    ("clicks", "1.000", None),
    ("clicks", "0,500", None),
    ("reach", "3,100,000,000", None),
    ("date", "14/03/2025", date(2025, 3, 14)),
    ("date", "03/14/2025", date(2025, 3, 14)),
    ("date", "04/03/2025", None),
    ("date", "30/02/2025", None),
    ("date", "2025-02-30", None),
]


def as_csv(fields):
    buffer = io.StringIO()
    csv.DictWriter(buffer, RECORD_COLUMNS, lineterminator="").writerow(fields)
    return buffer.getvalue()


@pytest.mark.parametrize(
    ("source_format", "write"), [("csv", as_csv), ("json", json.dumps)]
)
def test_recovers_only_unambiguous_formats(spark, warehouse, source_format, write):
    raw_lines = [write({"ad_id": "a", column: text}) for column, text, _ in NOTATIONS]
    raw_lines += [
        write({"spend": "$5"}),
        write({"ad_id": "a", "spend": "$5", "clicks": "many"}),
    ]
    parsed_df = exports.PARSERS[source_format](
        lines_frame(spark, export_lines(raw_lines))
    )
    assert ingest.publish_quarantine(warehouse, parsed_df) == {
        "rejected_lines": len(raw_lines)
    }
    for _ in range(2):
        ingest.recover_quarantined(warehouse)
    assert_same_rows(
        [
            (row.line_id, row[NOTATIONS[row.line_id][0]], row.ingested_at)
            for row in warehouse.read(ingest.RECOVERED).collect()
        ],
        [
            (line_id, value, NOON)
            for line_id, (*_, value) in enumerate(NOTATIONS)
            if value
        ],
    )


def reference_parse_line(source_format, raw_line):
    """Parse a line, accepting dollar amounts and day-first dates. Raise ValueError if invalid."""
    if source_format == "csv":
        fields = dict(
            zip(RECORD_COLUMNS, (text or None for text in next(csv.reader([raw_line]))))
        )
    else:
        fields = json.loads(raw_line)

    def parse_counter(text):
        if not re.fullmatch(r"-?\d+", text) or not -(2**31) <= int(text) < 2**31:
            raise ValueError(text)
        return int(text)

    parsers = {
        "spend": lambda text: float(text.replace("$", "").replace(",", "")),
        "date": lambda text: date.fromisoformat("-".join(reversed(text.split("/")))),
        **dict.fromkeys(COUNTERS, parse_counter),
    }
    return [
        (
            None
            if fields.get(column) is None
            else parsers.get(column, str)(str(fields[column]))
        )
        for column in RECORD_COLUMNS
    ]


def test_recovered_records_match_reference_parser(spark, large_data):
    with connect_duckdb(large_data) as connection:
        lines = connection.sql(load_equivalent_sql("parsed_export_lines"))
        bad_lines = lines.filter("verdict = 'bad_value'")
        rejected = bad_lines.select(
            "source_format, line_id, raw_line, received_at"
        ).fetchall()
    expected = []
    for source_format, line_id, raw_line, received_at in rejected:
        try:
            record = reference_parse_line(source_format, raw_line)
        except ValueError:
            continue
        if record[0] is not None:
            expected.append((source_format, line_id, *record, received_at))
    assert expected
    assert_same_rows(queries.export_repair(spark, large_data).collect(), expected)
