"""Helpers to materialize intermediate tables and apply per-document decisions to input rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlens.session import new_scratch_folder

BROADCAST_ROWS = 250_000


def row_key(id_col: str = "doc_id", *content_cols: str) -> Column:
    """Build a compact, non-null row key that distinguishes different texts with the same ID."""
    hashes = [F.hex(F.xxhash64(name)) for name in content_cols or ["text"]]
    return F.concat_ws(":", id_col, *hashes).alias("row_key")


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to Parquet in shared scratch storage and read them back.

    The result is computed once and survives executor loss. Unlike a checkpoint, it is compressed
    and supports column pruning.
    """
    scratch_dir = new_scratch_folder(rows.sparkSession)
    rows.write.parquet(scratch_dir)
    return rows.sparkSession.read.schema(rows.schema).parquet(scratch_dir)


def broadcast_if_small(table: DataFrame, n_entries: int | None = None) -> DataFrame:
    """Add a broadcast hint if `table` has at most `BROADCAST_ROWS` entries, each assumed small.

    This avoids shuffling the texts on the other side of the join. Larger tables fall back to a
    shuffle join with the same result. `n_entries` defaults to the row count.
    """
    n_entries = table.count() if n_entries is None else n_entries
    return F.broadcast(table) if n_entries <= BROADCAST_ROWS else table


def repeat_rows(
    docs: DataFrame, decisions: DataFrame, key: Column, copies: Column
) -> DataFrame:
    """Replicate or drop rows of `docs` according to `decisions`, leaving the columns unchanged.

    `decisions` has a row with `row_key` for every row of `docs`, and `key` computes that join key
    from `docs`. Rows with the same key are interchangeable. `copies` is an aggregate over their
    decisions that gives the number of output rows for the key.
    """
    changed_counts = materialize(
        decisions.groupBy("row_key")
        .agg(F.count("*").alias("rows"), copies.cast("int").alias("copies"))
        .filter(F.col("rows") != F.col("copies"))
    )
    keyed = docs.select(key, F.struct("*").alias("row"))
    joined = keyed.join(broadcast_if_small(changed_counts), "row_key", "left")
    is_duplicate = F.coalesce(F.col("rows") > 1, F.lit(False))
    if not changed_counts.filter(is_duplicate).isEmpty():
        deduplicated = joined.filter(is_duplicate).dropDuplicates(["row_key"])
        joined = joined.filter(~is_duplicate).unionByName(deduplicated)
    copy_markers = F.array_repeat(F.lit(True), F.coalesce("copies", F.lit(1)))
    return joined.select("row", F.explode(copy_markers)).select("row.*")


def replace_text(rows: DataFrame, text: Column) -> DataFrame:
    """Flatten the `row` struct, replacing its text and updating `n_chars` if present."""
    row = F.col("row").withField("text", F.col("new_text"))
    row_schema = rows.schema["row"].dataType
    if "n_chars" in row_schema.names:
        is_unchanged = F.col("new_text").eqNullSafe(F.col("row.text"))
        length = F.length("new_text").cast(row_schema["n_chars"].dataType)
        row = row.withField(
            "n_chars", F.when(is_unchanged, F.col("row.n_chars")).otherwise(length)
        )
    return (
        rows.select("row", text.alias("new_text"))
        .select(row.alias("row"))
        .select("row.*")
    )
