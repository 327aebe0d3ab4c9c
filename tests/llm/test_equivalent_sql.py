"""Check that corpus queries return the same rows as their DuckDB equivalents, where one exists."""

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from spendlens.equivalent_sql import load_equivalent_sql
from spendlens.llm import queries
from tests.llm.corpus import prose
from tests.support import assert_same_rows


@pytest.fixture(scope="module")
def odd_corpus(tmp_path_factory):
    words = prose(1, 400).split()
    # Each text is a near-duplicate of its neighbours only, so the group is connected transitively.
    texts = [" ".join(words[start : start + 100]) for start in range(0, 300, 10)]
    texts += [
        None,
        "",
        " \n",
        "Two words",
        "two\tWORDS ",
        "É 😀",
        "é 😀",
        prose(2),
        prose(2),
    ]
    data_dir = tmp_path_factory.mktemp("corpus")
    ids = range(len(texts), 0, -1)
    pq.write_table(
        pa.table({"doc_id": ids, "text": texts}), data_dir / "documents.parquet"
    )
    pages = {"page_id": ids, "url": ["http://example.org/"] * len(ids), "html": texts}
    pq.write_table(pa.table(pages), data_dir / "pages.parquet")
    return str(data_dir)


@pytest.mark.parametrize("data", ["typical_data", "odd_corpus"])
@pytest.mark.parametrize("name", ["near_duplicates", "archived_pages"])
def test_query_matches_duckdb(request, spark, data, name):
    data_dir = request.getfixturevalue(data)
    result_df = getattr(queries, name)(spark, data_dir)
    with duckdb.connect() as connection:
        for table in ("documents", "pages"):
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'"
            )
        expected = connection.sql(load_equivalent_sql(name))
        assert result_df.columns == expected.columns
        assert_same_rows(result_df.collect(), expected.fetchall())
