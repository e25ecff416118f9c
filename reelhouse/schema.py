"""Column names, schemas and constants for the data lake tables."""

from pyspark.sql.types import (
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

UNKNOWN = "UNKNOWN"
MOVIE = "MOVIE"
TV_SHOW = "TV SHOW"

# Source columns that a provider sends for each title. Extra columns in raw tables pass through.
TITLE_COLUMNS = (
    "show_id",
    "type",
    "title",
    "director",
    "cast",
    "country",
    "date_added",
    "release_year",
    "rating",
    "duration",
    "listed_in",
    "description",
)

# Optional string columns whose nulls are filled with UNKNOWN in Silver.
DEFAULTED_COLUMNS = (
    "director",
    "cast",
    "country",
    "rating",
    "listed_in",
    "description",
)

# Partition columns of the Silver table.
PARTITION_COLUMNS = ("year_part", "type_part")

# Columns added to a raw row by type conversion and validation, in Quarantine column order.
DERIVED_COLUMNS = (
    "date_added_raw",
    "duration_raw",
    "duration_minutes",
    "seasons",
    *PARTITION_COLUMNS,
    "validation_error",
)

# Uniquely identifies a delivered record. Rows with the same key are duplicate deliveries.
RECORD_KEY = ("drop_id", "line_no")

# Lineage columns for records ingested from files.
ORIGIN_COLUMNS = ("object_key", "file_id", "uploaded_at", *RECORD_KEY)

# Columns added by the lake and its jobs. Providers must not use these names.
RESERVED_COLUMNS = (
    *ORIGIN_COLUMNS,
    *DERIVED_COLUMNS,
    *(
        "audience_group",
        "is_valid",
        "error_before",
        "rejected",
        "withdrawn",
        "edits",
        "fields_set",
    ),
    *(
        "place",
        "merge",
        "was_delivered",
        "action",
        "outcome",
        "commit_no",
        "row_change",
    ),
)

# Sort order that determines a title's latest record; a null `updated_at` sorts as the oldest.
VERSION_ORDER = ("updated_at", *RECORD_KEY)


def _build_schema(names: tuple[str, ...], types: dict[str, DataType]) -> StructType:
    return StructType(
        [StructField(name, types.get(name, StringType())) for name in names]
    )


_PARSED_TYPES = {
    "date_added": DateType(),
    "release_year": IntegerType(),
    "duration_minutes": IntegerType(),
    "seasons": IntegerType(),
    "year_part": IntegerType(),
}

RAW_SCHEMA = _build_schema(
    (*TITLE_COLUMNS, "updated_at", "provider", *RECORD_KEY, "arrived_at"),
    {
        "updated_at": TimestampType(),
        "drop_id": LongType(),
        "line_no": IntegerType(),
        "arrived_at": TimestampType(),
    },
)

# Schemas of the raw upload history, storage event notifications and editorial corrections.
UPLOAD_SCHEMA = "file_id bigint, object_key string, provider string, uploaded_at timestamp, body string"
EVENT_SCHEMA = (
    "event_id bigint, event_time timestamp, event_source string, detail_type string, "
    "detail struct<bucket: struct<name: string>, object: struct<key: string, size: bigint>>"
)
CORRECTION_SCHEMA = (
    "correction_id bigint, show_id string, op string, field_name string, new_value string, "
    "issued_at timestamp"
)

SILVER_COLUMNS = (
    "rating",
    *(name for name in TITLE_COLUMNS if name != "rating"),
    "duration_minutes",
    "seasons",
    "audience_group",
    *PARTITION_COLUMNS,
)
SILVER_SCHEMA = _build_schema(SILVER_COLUMNS, _PARSED_TYPES)

QUARANTINE_SCHEMA = _build_schema((*TITLE_COLUMNS, *DERIVED_COLUMNS), _PARSED_TYPES)
