"""Small edge-case input tables with many ties, nulls and extreme values.

All data is synthetic, and the malformed export lines are intentional.
"""

import csv
import io
import json
import math
import random
from datetime import UTC, date, datetime, timedelta

from spendlens.schema import RECORD_COLUMNS
from tests.support import day, export_lines, record

# The last two sort in opposite orders by code point and by UTF-16 code unit.
NAMES = [
    None,
    "",
    "sale",
    "Sale",
    "sale ",
    "café",
    "café",
    'a,"b"\\',
    "ｚ",
    "\U0001f331",
]
NOT_FINITE = [math.nan, math.inf, -math.inf]

EDGE_CASE_VALUES = {
    "ad_set_id": [None, "", "s0", "s9"],
    "campaign_id": [None, "", "c0", "c9"],
    "campaign_name": NAMES,
    "ad_set_name": NAMES,
    "ad_name": NAMES,
    "objective": [None, "", "purchases"],
    "status": [None, "PAUSED", "paused"],
    "spend": [None, *NOT_FINITE, 0.0, -0.0, -3.5, 0.004, 1.005, 50.0, 50.005, 4e7],
    "impressions": [None, 0, -1, 1, 100_001, 2**31 - 1],
    "clicks": [None, 0, -7, 50, 500, 2**31 - 1],
    "conversions": [None, 0, -2, 3, 2**31 - 1, -(2**31)],
    "reach": [None, 0, -1, 2**31 - 1],
    "video_views": [None, -1, 20_000],
    "date": [None],
}


def _inject_edge_cases(row, probability, draw):
    overrides = {
        name: draw.choice(pool)
        for name, pool in EDGE_CASE_VALUES.items()
        if draw.random() < probability
    }
    return row | overrides


def _ad_history(ad_index, draw):
    ad_id = ["", "ｚ", "\U0001f331", "A"][ad_index] if ad_index < 4 else f"a{ad_index}"
    start = draw.choice([1, 20, 55, 65, 72])
    days = [d for d in range(start, min(start + 26, 91)) if draw.random() < 0.9]
    if ad_index % 7 == 0:
        days += [88, 89]
    is_underperforming = ad_index % 3 == 0
    for d in days:
        yield record(
            ad_id,
            date=day(d),
            ad_set_id=f"s{ad_index % 8}",
            campaign_id=f"c{ad_index % 4}",
            ad_set_name=["gardeners", "cooks"][ad_index % 2],
            ad_name=f"creative {ad_index % 7}",
            objective=["PURCHASES", "SIGN_UPS"][ad_index % 2],
            spend=draw.choice([20.1, 20.1, 60.3, 60.3, 60.3, 75.25, 180.9, 400.0]),
            clicks=(
                draw.randint(0, 55)
                if is_underperforming
                else draw.randint(40, 300 - 2 * d)
            ),
            conversions=0 if is_underperforming else draw.randint(0, 9),
        )


def _landed_versions(row, draw):
    midnight = datetime.combine(row["date"], datetime.min.time(), UTC)
    for _ in range(draw.choice([1, 1, 1, 2, 4])):
        delay = draw.choice(
            [timedelta(days=1, microseconds=-1), timedelta(days=1), timedelta(5)]
        )
        yield _inject_edge_cases(row, 0.04, draw) | {"ingested_at": midnight + delay}


def _csv_line(row, draw):
    buffer = io.StringIO()
    quoting = draw.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
    csv.writer(buffer, quoting=quoting, lineterminator="").writerow(
        row[c] for c in RECORD_COLUMNS
    )
    return buffer.getvalue()


def _json_line(row, draw):
    spend = (
        row["spend"] if row["spend"] is None or math.isfinite(row["spend"]) else "n/a"
    )
    fields = {name: row[name] for name in RECORD_COLUMNS} | {"spend": spend}
    return json.dumps(fields, default=str, ensure_ascii=draw.random() < 0.5)


def _build_export_lines(rows, serialize, draw):
    lines = export_lines([None, ""], file_name="blank")
    for file_index in range(6):
        texts = [serialize(row, draw) for row in draw.sample(rows, 25)]
        if file_index % 2:
            texts += [
                texts[0][:40],
                "export stopped",
                serialize(rows[0] | {"ad_id": None}, draw),
            ]
        received_at = datetime(2025, 4, 1, file_index // 2, tzinfo=UTC)
        lines += export_lines(
            texts, f"file {file_index}", received_at, first_id=len(lines)
        )
    return lines


def _budget_entry(entry_id, draw):
    return {
        "entry_id": entry_id,
        "campaign_id": draw.choice([None, "", "c0", "c1", "c2", "C0", "never ran"]),
        "month": draw.choice(
            [None, day(-40), day(1), day(31), day(45), day(60), day(90), day(91)]
        ),
        "amount": draw.choice(
            [None, *NOT_FINITE, 0.0, 0.005, -900.0, *[1500.0, 4000.25] * 4]
        ),
    }


def generate_edge_case_tables(seed):
    draw = random.Random(seed)
    ad_days = [row for ad_index in range(30) for row in _ad_history(ad_index, draw)]
    versions = [version for row in ad_days for version in _landed_versions(row, draw)]
    draw.shuffle(versions)

    recent_rows = [row for row in ad_days if row["date"] >= day(85)]
    pull_rows = [
        _inject_edge_cases(row, 0.1, draw) for row in draw.choices(recent_rows, k=70)
    ]
    pull_rows += [record("new", date=day(91), campaign_id="c7"), record("A", date=None)]
    pull_rows += [
        record("placeholder", date=d) for d in (date.min, date(1582, 10, 10), date.max)
    ]
    # Refund an entire day, which must then be removed from date-partitioned tables.
    pull_rows += [row | {"spend": 0.0} for row in ad_days if row["date"] == day(2)]
    return {
        "ad_days": versions,
        "ad_pull": pull_rows,
        "ad_csv_lines": _build_export_lines(versions[:120], _csv_line, draw),
        "ad_json_lines": _build_export_lines(versions[:120], _json_line, draw),
        "campaign_budgets": [_budget_entry(entry_id, draw) for entry_id in range(90)],
    }
