"""The column registry: tracks every field name seen in raw files and where its values are stored.

Column assignments are permanent: later files cannot evict a column, and it remains readable as a
deprecated column once no file contains it. Fields without a dedicated column are stored in the
`_surplus_fields` map. `get_provider_field` reads a field from either location.
"""

import json
import re
from collections.abc import Collection, Iterable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelhouse.operators.columns import conform_to_schema, quoted
from reelhouse.operators.materialize import materialize_with_metric
from reelhouse.schema import RESERVED_COLUMNS
from reelhouse.sinks.versioned import VersionedTable
from reelhouse.sources.records import field_text, filter_well_formed

SURPLUS_FIELDS = "_surplus_fields"
ACTIVE, DEPRECATED = "active", "deprecated"

# `stored_as` and `position` are null for fields without a dedicated column. `history` holds the
# initial type and status, plus one element for each change to either.
REGISTRY_SCHEMA = (
    "column_name string, stored_as string, position int, data_type string, status string, "
    "files bigint, filled_values bigint, "
    "history array<struct<arrival:bigint,data_type:string,status:string>>"
)

_PROVIDER_PREFIX = "source_"
_RESERVED_NAME_PATTERN = re.compile(
    rf"(?:{_PROVIDER_PREFIX})*(?:_.*|{'|'.join(RESERVED_COLUMNS)})", re.DOTALL
)


@dataclass(frozen=True)
class ColumnRules:
    """Rules for which fields are promoted to columns and how they are typed.

    - `required`: columns that always exist, even if no file contains them.
    - `as_text`: columns kept as strings regardless of their values. None applies to all columns.
    - `max_columns`: the column limit. Fields that appear in the most files take priority.
    - `max_file_names`, `max_name_chars`: limits on fields per file and field name length. Exceeding
      either suggests data in the header. Such fields are not promoted unless they also appear in a
      file within the limits.
    """

    required: Sequence[str] = ()
    as_text: Collection[str] | None = ()
    max_columns: int = 2_000
    max_file_names: int = 500
    max_name_chars: int = 255


class RawColumn(NamedTuple):
    """A raw table column. `first_arrival` is the arrival of the oldest file with it, or None."""

    name: str
    data_type: str
    status: str
    first_arrival: int | None


@dataclass(frozen=True)
class RawLayout:
    """The ordered columns of the raw table and their storage types."""

    columns: Sequence[RawColumn]
    has_surplus: bool

    def table_of(self, records: DataFrame, lineage_columns: Sequence[str]) -> DataFrame:
        """Project well-formed records onto the layout's columns, followed by `lineage_columns`."""
        typed_columns = [
            field_text(column.name)
            .cast(column.data_type)
            .alias(stored_name(column.name))
            for column in self.columns
        ]
        names = _typed_literal(
            [column.name for column in self.columns], "array<string>"
        )
        extra_fields = F.map_filter(
            "fields", lambda name, _: ~F.array_contains(names, name)
        )
        surplus = F.when(F.size(extra_fields) > 0, extra_fields).alias(SURPLUS_FIELDS)
        return filter_well_formed(records).select(
            *typed_columns, *lineage_columns, *[surplus] * self.has_surplus
        )

    def extends(self, stored_schema: StructType, arrival: int) -> bool:
        """Check whether rows written up to `arrival` remain correct, with nulls in new columns."""
        stored_types = {
            field.name: field.dataType.simpleString() for field in stored_schema
        }
        return all(
            stored_types.get(stored_name(column.name)) == column.data_type
            for column in self.columns
            if stored_name(column.name) in stored_types
            or (column.first_arrival or arrival + 1) <= arrival
        )

    def annotate(self, schema: StructType) -> StructType:
        """Return the schema with a `deprecated` comment on deprecated columns only."""
        deprecated_names = {
            stored_name(column.name)
            for column in self.columns
            if column.status == DEPRECATED
        }
        annotated = StructType()
        for field in schema:
            comment = {"comment": DEPRECATED} if field.name in deprecated_names else {}
            annotated.add(field.name, field.dataType, metadata=comment)
        return annotated


def stored_name(name: str) -> str:
    """Return the column name for a provider field, prefixing reserved names with `source_`."""
    return _PROVIDER_PREFIX + name if _RESERVED_NAME_PATTERN.fullmatch(name) else name


def get_provider_field(df: DataFrame, name: str) -> Column:
    """Return a provider field as a string, from its dedicated column or the surplus map.

    Works on raw, Silver and Quarantine rows.
    """
    candidates = [F.lit(None).cast("string")]
    if stored_name(name) in df.columns:
        candidates.append(F.col(quoted(stored_name(name))).cast("string"))
    if SURPLUS_FIELDS in df.columns:
        candidates.append(field_text(name, SURPLUS_FIELDS))
    return F.coalesce(*candidates).alias(name)


def update_registry(
    registry: VersionedTable,
    profile: DataFrame,
    rules: ColumnRules,
    complete: bool = True,
    arrival: int | None = None,
) -> RawLayout:
    """Merge a `discovery.profile_columns` profile into the registry and return the new layout.

    If the profile is `complete` (covers all files), fields missing from it are deprecated and keep
    their last type. At most `max_columns` names are collected to the driver, however many exist.
    Changes are recorded in the history under `arrival` if the files came through the ledger.
    """
    registry.finish_interrupted_change()
    names = list(dict.fromkeys([*registry.notes().get("columns", []), *rules.required]))
    entries = _merge_registry_entries(
        conform_to_schema(registry.read(), registry.schema), profile, complete
    )
    entries, entry_count = materialize_with_metric(
        _append_change_history(entries, arrival), F.count("*")
    )

    has_column = F.isnotnull("position") | F.col("column_name").isin(*rules.required)
    has_valid_length = F.length("column_name") <= rules.max_name_chars
    is_eligible = has_valid_length & (F.col("narrowest_file") <= rules.max_file_names)
    ranked = entries.filter(has_column | is_eligible).orderBy(
        has_column.desc(), F.desc("files"), F.desc("filled_values"), "column_name"
    )
    entries_by_name = {
        row.column_name: row for row in ranked.take(max(rules.max_columns, len(names)))
    }
    names = _admit(names, entries_by_name, rules.max_columns)

    assignments = {
        name: {"stored_as": stored_name(name), "at": index}
        for index, name in enumerate(names)
    }
    assignment = _typed_literal(
        assignments, "map<string,struct<stored_as:string,at:int>>"
    )[F.col("column_name")]
    updated_entries = entries.withColumns(
        {"stored_as": assignment["stored_as"], "position": assignment["at"]}
    )
    registry.replace(updated_entries.select(*registry.schema.names), columns=names)
    has_surplus = entry_count > sum(name in entries_by_name for name in names)
    return RawLayout(
        [_build_raw_column(name, entries_by_name.get(name), rules) for name in names],
        has_surplus,
    )


def _append_change_history(entries: DataFrame, arrival: int | None) -> DataFrame:
    last_state = F.try_element_at("history", F.lit(-1))
    is_unchanged = (last_state.data_type == F.col("data_type")) & (
        last_state.status == F.col("status")
    )
    new_state = F.struct(
        F.lit(arrival).cast("long").alias("arrival"), "data_type", "status"
    )
    updated_history = F.coalesce(
        F.array_append("history", new_state), F.array(new_state)
    )
    return entries.withColumn(
        "history", F.when(is_unchanged, F.col("history")).otherwise(updated_history)
    )


def _merge_registry_entries(
    existing: DataFrame, profile: DataFrame, complete: bool
) -> DataFrame:
    previous_entries = existing.select(
        "column_name", "position", "history", F.struct("*").alias("earlier")
    )
    deprecated_defaults = {
        "status": F.lit(DEPRECATED),
        "files": F.lit(0),
        "filled_values": F.lit(0),
    }
    merged_columns = {
        column: F.coalesce(column, default if complete else F.col(f"earlier.{column}"))
        for column, default in (
            deprecated_defaults | {"data_type": F.col("earlier.data_type")}
        ).items()
    }
    active_entries = profile.withColumn("status", F.lit(ACTIVE))
    return (
        previous_entries.join(active_entries, "column_name", "full")
        .withColumns(merged_columns)
        .drop("earlier")
    )


def _admit(names: list[str], candidates: Iterable[str], max_columns: int) -> list[str]:
    """Return `names` plus candidates up to `max_columns`, skipping case-insensitive collisions."""
    used_names = set(map(_fold_case, (*RESERVED_COLUMNS, *map(stored_name, names))))
    new_names = []
    for name in candidates:
        if (
            len(names) + len(new_names) < max_columns
            and _fold_case(stored_name(name)) not in used_names
        ):
            used_names.add(_fold_case(stored_name(name)))
            new_names.append(name)
    return names + sorted(new_names)


def _fold_case(name: str) -> str:
    """Normalize case to match Spark's column resolution, which treats a dotless i as an i."""
    return name.upper().casefold()


def _build_raw_column(name: str, entry: Row | None, rules: ColumnRules) -> RawColumn:
    if entry is None:
        return RawColumn(name, "string", ACTIVE, None)
    is_text = rules.as_text is None or name in rules.as_text
    data_type = "string" if is_text else entry.data_type
    return RawColumn(name, data_type, entry.status, entry.first_arrival)


def _typed_literal(value: object, data_type: str) -> Column:
    return F.from_json(F.lit(json.dumps(value)), data_type)
