"""Column-level profiling of a table in a single scan."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    NumericType,
    StringType,
    StructField,
    TimestampType,
)

from spendlens.functions.exact import finite_or_null, is_finite, zero_if_null


def _value_struct(position: int, field: StructField) -> Column:
    """Wrap a value in a struct common to all columns, populating only the field for its type."""
    typed_values = {
        "text": F.lit(None).cast("string"),
        "number": F.lit(None).cast("double"),
        "moment": F.lit(None).cast("long"),
    }
    match field.dataType:
        case NumericType():
            typed_values["number"] = F.col(field.name).cast("double")
        case DateType():
            typed_values["moment"] = F.unix_date(field.name).cast("long")
        case TimestampType():
            typed_values["moment"] = F.unix_micros(field.name)
        case _:
            typed_values["text"] = F.col(field.name).cast("string")
    return F.struct(
        F.lit(position).alias("position"),
        *(value.alias(name) for name, value in typed_values.items()),
    )


def _column_metadata(position: int, field: StructField) -> Column:
    return F.struct(
        F.lit(position).alias("position"),
        F.lit(field.name).alias("column_name"),
        F.lit(isinstance(field.dataType, StringType)).alias("is_text"),
        F.lit(isinstance(field.dataType, NumericType)).alias("is_number"),
    )


def column_profile(df: DataFrame) -> DataFrame:
    """Profile each column: null, exact distinct and out-of-range counts, max length, finite range.

    The table is first aggregated into value counts per column. This distributes the distinct
    values across tasks, and every statistic is derived from those counts.
    """
    fields = list(enumerate(df.schema))
    value_counts = (
        df.select(F.inline(F.array(*(_value_struct(*field) for field in fields))))
        .groupBy("position", "text", "number", "moment")
        .agg(F.count("*").alias("rows"))
    )
    is_null = F.isnull("text") & F.isnull("number") & F.isnull("moment")
    is_out_of_range = (F.col("number") < 0) | ~is_finite("number")
    stats = value_counts.groupBy("position").agg(
        F.sum(F.when(is_null, F.col("rows"))).alias("nulls"),
        F.count_if(~is_null).alias("values"),
        F.max(F.length("text")).alias("longest"),
        F.min(finite_or_null("number")).alias("min_value"),
        F.max(finite_or_null("number")).alias("max_value"),
        F.sum(F.when(is_out_of_range, F.col("rows"))).alias("odd"),
    )
    metadata = df.sparkSession.tvf.inline(
        F.array(*(_column_metadata(*field) for field in fields))
    )
    return metadata.join(stats, "position", "left").select(
        "column_name",
        zero_if_null("nulls").alias("null_count"),
        zero_if_null("values").alias("distinct_count"),
        F.when(F.col("is_text"), F.col("longest")).alias("max_length"),
        "min_value",
        "max_value",
        F.when(F.col("is_number"), zero_if_null("odd")).alias("out_of_range_count"),
    )
