"""Detection of spelling variants that split one label value across several report rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.functions.votes import most_frequent
from spendlens.session import checkpoint

FREE_TEXT_LABELS = ("campaign_name", "ad_set_name", "ad_name", "objective", "status")


def find_spelling_variants(
    records: DataFrame, labels: Sequence[str] = FREE_TEXT_LABELS
) -> DataFrame:
    """Map each variant of a label value to its canonical (most frequent) spelling.

    Spellings match if they differ only in case, leading or trailing spaces, or Unicode form.
    Collated comparison is expensive, so it runs on the distinct spellings rather than every row.
    """
    spelling_counts = checkpoint(
        records.unpivot([], list(labels), "label", "spelling")
        .dropna()
        .groupBy("label", "spelling")
        .agg(F.count("*").alias("row_count"))
    ).withColumn("meaning", F.collate(F.trim("spelling"), "UNICODE_CI"))
    canonical_spellings = spelling_counts.groupBy("label", "meaning").agg(
        most_frequent("spelling", "row_count").alias("usual_spelling"),
        F.max("row_count").alias("usual_row_count"),
    )
    return (
        spelling_counts.join(canonical_spellings, ["label", "meaning"])
        .filter(F.col("spelling") != F.col("usual_spelling"))
        .drop("meaning")
    )
