"""Parse raw CSV and JSON Lines files into records, resolving columns by name for each file.

Spark's CSV reader binds columns by position and uses one header for all files, so a provider that
reorders columns would silently swap values. This module parses each file with its own header.

The input has one row per file, with its `object_key` and its full contents in `body`. The output
has one row per record: `line_no` is the 1-based record number within the file, and `fields` maps
column names to string values. For a malformed record, `fields` is null, `malformed_text` holds the
raw text and `fault` holds the reason.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.operators.columns import evaluate_once

CSV_SUFFIX = ".csv"
JSONL_SUFFIX = ".jsonl"

# Possessive quantifiers keep matching linear in time and avoid stack overflows on any input.
_BYTE_ORDER_MARK = r"\A\x{FEFF}"
_QUOTED_FIELD = r'"(?:[^"]++|"")*+"'
_CSV_FIELD = rf"(?:{_QUOTED_FIELD})?+(?:[^,\r\n]++|\r(?!\n))*+"
_CSV_RECORD = rf"(?!\r?\n|\z){_CSV_FIELD}(?:,{_CSV_FIELD})*+"
_FIELD_AND_COMMA = rf"((?:{_QUOTED_FIELD})?+[^,]*+),"
_UNCLOSED_QUOTE_LINE = rf'\A(?:(?:{_QUOTED_FIELD}|(?!"))[^,]*+,)*+"(?:[^"]++|"")*+\z'
_NON_BLANK_LINE = r"(?<![^\n])[^\S\n]*+[^\n]++"

# Spark's JSON parser ignores anything after the first value. Each line is therefore wrapped in an
# array ending in this sentinel, which is the second element only if the line is exactly one value.
_END_KEY = "_end_of_line"
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def is_csv() -> Column:
    return F.col("object_key").endswith(CSV_SUFFIX)


def is_jsonl() -> Column:
    return F.col("object_key").endswith(JSONL_SUFFIX)


def parse_csv_header(body: Column | str) -> Column:
    """Return the trimmed, lowercased names in the first CSV record, or null if there is none."""
    first_record = F.regexp_substr(_strip_byte_order_mark(body), F.lit(_CSV_RECORD))
    return F.transform(_split_csv_fields(first_record), _normalize_column_name)


def ends_inside_quotes(line: Column) -> Column:
    """Check whether the first line of a CSV record ends inside a quoted field."""
    return line.contains('"') & line.rlike(_UNCLOSED_QUOTE_LINE)


def read_records(
    files: DataFrame, keep: Sequence[str], with_headers: bool = False
) -> DataFrame:
    """Parse all CSV and JSON Lines files in a single pass, retaining the `keep` columns.

    Files with other extensions are ignored. `with_headers` includes each CSV header as line 0, with
    all values null.
    """
    record_texts = F.when(
        is_csv(),
        F.regexp_extract_all(_strip_byte_order_mark("body"), F.lit(_CSV_RECORD), 0),
    ).otherwise(F.regexp_extract_all("body", F.lit(_NON_BLANK_LINE), 0))
    raw_records = (
        files.filter(is_csv() | is_jsonl())
        .withColumn("_header", F.when(is_csv(), parse_csv_header("body")))
        .select(*keep, "_header", F.posexplode(record_texts).alias("_place", "_text"))
        .withColumn("line_no", F.col("_place") + F.isnull("_header").cast("int"))
        .filter(F.col("line_no") >= (0 if with_headers else 1))
    )
    return parse_records(repartition_for_parsing(raw_records), keep)


def repartition_for_parsing(raw_records: DataFrame) -> DataFrame:
    """Rebalance records before parsing to avoid skew from very large files."""
    return raw_records.hint("rebalance")


def parse_records(raw_records: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Parse records from `line_no`, `_text` and the CSV `_header` (null for JSON lines)."""
    is_csv_record = F.isnotnull("_header")
    tokenized = raw_records.withColumns(
        {
            "_values": F.when(is_csv_record, _split_csv_fields(F.col("_text"))),
            "_parsed": F.when(~is_csv_record, _parse_json_line("_text")),
        }
    ).withColumn(
        "_keys", F.transform(F.map_keys(F.get("_parsed", 0)), _normalize_column_name)
    )
    fields = F.when(is_csv_record, _build_csv_record()).otherwise(_build_json_record())
    return evaluate_once(tokenized, "fields", fields).select(
        *keep,
        "line_no",
        "fields",
        F.when(F.isnull("fields"), F.col("_text")).alias("malformed_text"),
        F.when(F.isnull("fields"), _malformed_reason()).alias("fault"),
    )


def malformed_records(records: DataFrame) -> DataFrame:
    return records.filter(F.isnotnull("malformed_text")).drop("fields")


def filter_well_formed(records: DataFrame) -> DataFrame:
    return records.filter("malformed_text IS NULL AND line_no > 0")


def delivery_id(file_key: str = "object_key") -> Column:
    """Hash a file's key and contents, so that a rewritten file counts as a new delivery."""
    return F.xxhash64(file_key, "body")


def read_deliveries(
    files: DataFrame, file_key: str = "object_key", keep: Sequence[str] = ()
) -> DataFrame:
    """Read records and headers, treating each file as one delivery identified by `drop_id`."""
    deliveries = files.withColumn("drop_id", delivery_id(file_key))
    return read_records(deliveries, [file_key, *keep, "drop_id"], with_headers=True)


def field_text(name: str, map_column: str = "fields") -> Column:
    """Return a field as an untrimmed string, or null if it is missing or empty."""
    return F.nullif(F.col(map_column)[name], F.lit(""))


def records_to_table(
    records: DataFrame, keep: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return the well-formed records with the given fields extracted as string columns."""
    return filter_well_formed(records).select(
        *keep, *(field_text(name).alias(name) for name in columns)
    )


def _strip_byte_order_mark(body: Column | str) -> Column:
    return F.regexp_replace(body, _BYTE_ORDER_MARK, "")


def _normalize_column_name(name: Column) -> Column:
    return F.lower(F.trim(name))


def _split_csv_fields(record: Column) -> Column:
    fields = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(_FIELD_AND_COMMA), 1
    )
    return F.transform(fields, _unquote)


def _unquote(field: Column) -> Column:
    inner = F.substring(field, 2, F.length(field) - 2)
    is_quoted = field.startswith('"') & field.endswith('"')
    return F.when(is_quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)


def _build_csv_record() -> Column:
    """Map `_header` names to `_values`, or return null if their lengths differ.

    Duplicate column names make values ambiguous, so every record under such a header is malformed.
    """
    names = F.array_distinct("_header")
    null_values = F.array_repeat(F.lit(None).cast("string"), F.size(names))
    is_valid = (F.size("_values") == F.size("_header")) & (
        F.size(names) == F.size("_header")
    )
    return F.when(F.col("line_no") == 0, F.map_from_arrays(names, null_values)).when(
        is_valid, F.map_from_arrays("_header", "_values")
    )


def _malformed_reason() -> Column:
    return (
        F.when(F.isnull("_header"), "NOT_ONE_JSON_OBJECT")
        .when(F.size("_values") < F.size("_header"), "TOO_FEW_FIELDS")
        .when(F.size("_values") > F.size("_header"), "TOO_MANY_FIELDS")
        .otherwise("REPEATED_COLUMN_NAME")
    )


def _parse_json_line(line_column: str) -> Column:
    wrapped = F.concat(F.lit("["), line_column, F.lit(f',{{"{_END_KEY}":""}}]'))
    return F.from_json(wrapped, "array<map<string,string>>", _STRICT_JSON_OPTIONS)


def _build_json_record() -> Column:
    """Map `_keys` to the `_parsed` values, or return null unless the line is exactly one object.

    Numbers become strings. If keys differ only in case or surrounding spaces, the first is kept.
    """
    is_single_value = (F.size("_parsed") == 2) & F.map_contains_key(
        F.get("_parsed", 1), _END_KEY
    )
    entries = F.filter(
        F.arrays_zip("_keys", F.map_values(F.get("_parsed", 0))),
        lambda entry, index: F.array_position("_keys", entry["_keys"]) == index + 1,
    )
    return F.when(is_single_value, F.map_from_entries(entries))
