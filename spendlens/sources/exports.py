"""Parse CSV and JSON Lines exports against the declared schema.

The input is a DataFrame of raw lines: `line_id`, `file_name`, `received_at` and `raw_line`.
Parsing keeps every line and adds `source_format`, the typed record columns and a validation
status, `verdict`, which is the first of these that applies:

- `skipped`: an empty line or a CSV header.
- `malformed`: not exactly one well-formed record.
- `bad_value`: a value does not match its column's type.
- `missing_id`: no `ad_id`.
- `accepted`: all checks passed. The typed columns are only meaningful for these lines.

Spark's CSV and JSON readers are too permissive for this. They repair broken quotes, drop control
characters, ignore text after an object, coerce numbers to strings, and report no failure reason.

Checks and repairs are applied through higher-order functions. That keeps them out of the
whole-stage codegen method, which would otherwise exceed the JVM's size limit for JIT compilation.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.schema import RECORD_COLUMNS, RECORD_SCHEMA
from spendlens.sources.json_text import collapse_nested_values

ACCEPTED = "accepted"
SKIPPED = "skipped"
BAD_VALUE = "bad_value"
LINE_SCHEMA = "line_id bigint, file_name string, received_at timestamp, raw_line string"
LINE_COLUMNS = ("line_id", "file_name", "received_at", "raw_line")
EXPORT_FILE_KEY = ("source_format", "file_name")

# Maps a numeric or date column to a function that normalizes its text to the expected format.
Repairs = Mapping[str, Callable[[Column], Column]]
NO_REPAIRS: Repairs = {}

_TYPES = {field.name: field.dataType.simpleString() for field in RECORD_SCHEMA}

# Required text format for each data type.
_TYPE_PATTERNS = {
    "double": r"-?[0-9]+(\.[0-9]+)?",
    "int": r"-?[0-9]+",
    "date": r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}",
}

# Matches one quoted or unquoted field and its comma, anchored to the end of the previous match.
_CSV_FIELD = r'\G("(?:[^"]++|"")*+"|[^",]*+),'
_CSV_HEADER_START = "ad_id,"

_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_JSON_ENVELOPE = (
    f"record struct<{', '.join(f'{name}: variant' for name in RECORD_COLUMNS)}>, "
    "_corrupt_record string"
)


def read_lines(spark: SparkSession, *paths: str) -> DataFrame:
    """Read export files as one row per line, using the file modification time as `received_at`."""
    return spark.read.text(list(paths)).select(
        F.monotonically_increasing_id().alias("line_id"),
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_modification_time").alias("received_at"),
        F.col("value").alias("raw_line"),
    )


def _matches_type_pattern(text: Column, name: str) -> Column:
    return text.rlike(rf"\A{_TYPE_PATTERNS[_TYPES[name]]}\z")


def _apply_repair(text: Column, name: str, repairs: Repairs) -> Column:
    return F.transform(F.array(text), repairs[name])[0]


def _validate_lines(
    records: DataFrame,
    source_format: str,
    is_skipped: Column,
    is_well_formed: Column,
    misfits: list[Column],
) -> DataFrame:
    """Add `verdict` to the parsed lines. Each condition in `misfits` flags one invalid value."""
    has_bad_value = F.exists(F.array(*misfits), lambda is_invalid: is_invalid)
    validation_status = (
        F.when(F.isnull("raw_line") | is_skipped, SKIPPED)
        .when(~is_well_formed.eqNullSafe(True), "malformed")
        .when(has_bad_value, BAD_VALUE)
        .when(F.isnull("ad_id"), "missing_id")
        .otherwise(ACCEPTED)
    )
    return records.select(
        F.lit(source_format).alias("source_format"),
        *LINE_COLUMNS,
        *RECORD_COLUMNS,
        # explode blocks predicate pushdown, so filters on this column do not re-parse the line.
        F.explode(F.array(validation_status)).alias("verdict"),
    )


def _unquote(field: Column) -> Column:
    inner = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return (
        F.when(field.isin("", '""'), None)
        .when(field.startswith('"'), inner)
        .otherwise(field)
    )


def parse_csv(lines: DataFrame, repairs: Repairs = NO_REPAIRS) -> DataFrame:
    """Parse lines of 15 comma-separated fields.

    Fields may be double-quoted, with inner quotes escaped by doubling; backslashes are literal.
    Whitespace is not trimmed, and an empty field is null even if it is quoted.
    """
    line, fields = F.col("raw_line"), F.col("_fields")
    raw_cols = {name: F.col(f"_{name}") for name in RECORD_COLUMNS}
    split_fields = F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(_CSV_FIELD))
    records = (
        lines.withColumn("_fields", split_fields)
        .withColumns(
            {f"_{name}": _unquote(F.get(fields, i)) for i, name in enumerate(raw_cols)}
        )
        .withColumns(
            {
                f"_{name}": _apply_repair(raw_cols[name], name, repairs)
                for name in repairs
            }
        )
        .withColumns(
            {name: text.try_cast(_TYPES[name]) for name, text in raw_cols.items()}
        )
    )
    # Splitting stops at the first malformed quote, in which case the fields do not cover the line.
    is_fully_parsed = F.concat_ws(",", fields) == line
    return _validate_lines(
        records,
        "csv",
        is_skipped=(line == "") | line.startswith(_CSV_HEADER_START),
        is_well_formed=(F.array_size(fields) == len(RECORD_COLUMNS)) & is_fully_parsed,
        misfits=[
            text.isNotNull() & (F.isnull(name) | ~_matches_type_pattern(text, name))
            for name, text in raw_cols.items()
            if _TYPES[name] != "string"
        ],
    )


def _json_value(value: Column, name: str, repairs: Repairs) -> tuple[Column, Column]:
    """Return a JSON value cast to the column's type, and whether that cast is allowed."""
    json_type = F.schema_of_variant(value)
    text = value.try_cast("string")
    type_name = _TYPES[name]
    cast_value = value.try_cast(type_name)
    match type_name:
        case "int":
            is_allowed = json_type == "BIGINT"
        case "double":
            is_allowed = F.substring_index(json_type, "(", 1).isin(
                "BIGINT", "DECIMAL", "DOUBLE"
            )
        case "date":
            is_allowed = (json_type == "STRING") & _matches_type_pattern(text, name)
        case _:
            is_allowed = json_type == "STRING"
    if name not in repairs:
        return cast_value, is_allowed
    repaired = _apply_repair(text, name, repairs)
    return (
        F.when(is_allowed, cast_value).otherwise(repaired.try_cast(type_name)),
        is_allowed | _matches_type_pattern(repaired, name),
    )


def _parse_json_objects(lines: DataFrame) -> tuple[DataFrame, Column]:
    """Return the lines parsed into `_envelope.record`, and whether each is a single JSON object.

    Spark fails to parse deep nesting and duplicate keys inside a value. No column accepts a nested
    value, so a line marked corrupt is parsed again with its nested values collapsed.
    """

    # Only a single value with no trailing content parses both as an object member and as
    # the only element of an array.
    def parse_envelope(column_name: str) -> Column:
        wrapped = F.concat(F.lit('{"record":'), column_name, F.lit("}"))
        return F.from_json(wrapped, _JSON_ENVELOPE, _STRICT_JSON)

    array_json = F.concat(F.lit("["), F.coalesce("_flat", "raw_line"), F.lit("]"))
    is_corrupt = F.isnotnull("_envelope._corrupt_record")
    reparsed = F.when(F.isnotnull("_flat"), parse_envelope("_flat")).otherwise(
        F.col("_envelope")
    )
    parsed_df = (
        lines.withColumn("_envelope", parse_envelope("raw_line"))
        .withColumn(
            "_flat", F.when(is_corrupt, collapse_nested_values(F.col("raw_line")))
        )
        .withColumn("_envelope", reparsed)
    )
    is_object = F.isnotnull("_envelope.record") & ~is_corrupt
    return parsed_df, is_object & (F.json_array_length(array_json) == 1)


def json_objects(lines: DataFrame) -> DataFrame:
    """Return the lines that are exactly one JSON object, without validating its values."""
    parsed_df, is_object = _parse_json_objects(lines)
    # Use explode instead of a filter, so the optimizer does not duplicate the parsing expressions.
    return parsed_df.select(
        *lines.columns, F.explode(F.when(is_object, F.lit([True])))
    ).drop("col")


def parse_json(lines: DataFrame, repairs: Repairs = NO_REPAIRS) -> DataFrame:
    """Parse one JSON object per line, keyed by column name.

    Missing keys are null, unknown keys are ignored, and duplicate keys use the last value.
    """
    line = F.col("raw_line")
    record = F.col("_envelope.record")
    typed_cols, invalid_flags = {}, []
    for name in RECORD_COLUMNS:
        value = record[name]
        typed_cols[name], is_allowed = _json_value(value, name, repairs)
        is_present = value.isNotNull() & ~F.is_variant_null(value)
        invalid_flags.append(F.when(F.isnull(name), is_present).otherwise(~is_allowed))

    parsed_df, is_object = _parse_json_objects(lines)
    return _validate_lines(
        parsed_df.withColumns(typed_cols),
        "json",
        is_skipped=line == "",
        is_well_formed=is_object,
        misfits=invalid_flags,
    )


PARSERS = {"csv": parse_csv, "json": parse_json}


def is_accepted() -> Column:
    """Return a predicate for parsed lines that passed validation."""
    return F.col("verdict") == ACCEPTED


def is_rejected() -> Column:
    """Return a predicate for parsed lines that failed validation, excluding skipped lines."""
    return ~F.col("verdict").isin(ACCEPTED, SKIPPED)


def accepted_records(parsed_df: DataFrame, *lineage_columns: str) -> DataFrame:
    """Return the accepted lines as bronze rows, preceded by `lineage_columns`.

    `ingested_at` is taken from `received_at`.
    """
    ingested_at = F.col("received_at").alias("ingested_at")
    return parsed_df.filter(is_accepted()).select(
        *lineage_columns, *RECORD_COLUMNS, ingested_at
    )


def rejected_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the rejected lines with their lineage and rejection reason, for repair and replay."""
    reason = F.col("verdict").alias("reason")
    return parsed_df.filter(is_rejected()).select(
        "source_format", "line_id", "file_name", reason, "raw_line", "received_at"
    )


def validate_files(parsed_df: DataFrame) -> DataFrame:
    """Return line counts per export file, with `loaded` true if none of its lines was rejected."""
    counts = parsed_df.groupBy(*EXPORT_FILE_KEY).agg(
        F.count("*").alias("line_count"),
        F.count_if(F.col("verdict") == SKIPPED).alias("skipped_lines"),
        F.count_if(is_accepted()).alias("accepted_lines"),
        F.count_if(is_rejected()).alias("rejected_lines"),
        F.min(F.when(is_rejected(), F.col("line_id"))).alias("first_rejected_line_id"),
    )
    return counts.withColumn("loaded", F.col("rejected_lines") == 0)
