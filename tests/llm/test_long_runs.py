"""Check that long runs of near-matches neither overflow the stack nor mask later matches."""

import pytest
from pyspark.sql import functions as F

from spendlens.llm.licenses import scan_licenses
from spendlens.llm.personal_data import sanitise
from spendlens.llm.secret_scan import find_secrets
from tests.llm.corpus import index_by_id, documents_frame

RUNS = [
    *(
        unit * 100_000
        for unit in ("a", "1", "1.", "1 ", "a@", "a.", "-", "😀", "token=")
    ),
    *(prefix + " " * 100_000 for prefix in ("+1", "token", "rights")),
]


# The API key and email address are synthetic.
@pytest.mark.parametrize(
    "scan, column, planted",
    [
        (find_secrets, "spans", "api_key=abcdefgh1234"),
        (sanitise, "spans", "someone@example.org"),
        (scan_licenses, "matches", "All rights reserved"),
    ],
)
def test_match_after_long_run_has_correct_offsets(spark, scan, column, planted):
    scanned_df = scan(documents_frame(spark, [f"{run};\n{planted}" for run in RUNS]))
    offsets = F.transform(column, lambda span: F.struct(span["start"], span["end"]))
    rows_by_id = index_by_id(
        scanned_df.select("doc_id", F.array_max(offsets).alias("last"))
    )
    for doc_id, run in enumerate(RUNS):
        assert tuple(rows_by_id[doc_id]["last"]) == (
            len(run) + 2,
            len(run) + 2 + len(planted),
        )
