"""Register folders as external tables so that they can be queried by name.

Existing tables are altered rather than dropped, so readers never see a missing or empty table.
Column names from provider files are never interpolated into SQL, where Spark would apply variable
substitution to them. Paths and partition values are passed as bound parameters.
"""

import json
import re
from collections.abc import Collection, Mapping, Sequence
from functools import partial
from urllib.parse import unquote

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from reelhouse import storage
from reelhouse.operators.columns import quoted
from reelhouse.operators.parallelism import run_concurrently

# Hive's placeholder for a null value in a partition path.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

_FORMAT_PROPERTY = "reelhouse.format"
_COMMIT_PROPERTY = "reelhouse.commit"
_PARTITIONS_PER_STATEMENT = 100


def qualify_table_name(database: str, table: str) -> str:
    return f"{quoted(database)}.{quoted(table)}"


def add_table_suffix(name: str, suffix: str) -> str:
    """Append a suffix to the table part of a name returned by `qualify_table_name`."""
    return name.removesuffix("`") + quoted(suffix).removeprefix("`")


def create_database(spark: SparkSession, database: str, location: str) -> None:
    """Create the database if it does not exist."""
    _execute(
        spark,
        f"CREATE DATABASE IF NOT EXISTS {quoted(database)} LOCATION ?",
        [location],
    )


def register_table(
    spark: SparkSession,
    name: str,
    path: str,
    schema: StructType,
    partition_by: Sequence[str] = (),
    file_format: str = "parquet",
    options: Mapping[str, object] | None = None,
) -> None:
    """Register a folder as an external table, or update an existing table's location and schema.

    The table is recreated only if its format, options or partition columns change. Managed tables
    are rejected because their files would be lost. Use `set_partitions` to register partitions.
    """
    options = {key: str(value) for key, value in (options or {}).items()}
    format_signature = json.dumps(
        [file_format, list(partition_by), options], sort_keys=True
    )
    location = storage.qualified_path(spark, path)
    catalog = spark.catalog
    if catalog.tableExists(name):
        if catalog.getTable(name).tableType != "EXTERNAL":
            raise ValueError(f"{name} exists and is not an external table.")
        if _get_table_properties(spark, name).get(_FORMAT_PROPERTY) == format_signature:
            _set_columns(spark, name, schema)
            _execute(spark, f"ALTER TABLE {name} SET LOCATION ?", [location])
            catalog.refreshTable(name)
            return
        spark.sql(f"DROP TABLE {name}")

    partition_schema = StructType(
        [schema[column] for column in partition_by]
    ).toNullable()
    clauses = [f"CREATE TABLE {name} (_undiscovered string) USING {file_format}"]
    if options:
        clauses.append(
            f"OPTIONS ({', '.join(f'{quoted(key)} = ?' for key in options)})"
        )
    if partition_by:
        clauses.append(f"PARTITIONED BY ({partition_schema.toDDL()})")
    clauses.append(f"LOCATION ? TBLPROPERTIES ('{_FORMAT_PROPERTY}' = ?)")
    _execute(spark, " ".join(clauses), [*options.values(), location, format_signature])
    _set_columns(spark, name, schema)


def set_partitions(
    spark: SparkSession,
    name: str,
    partition_by: Sequence[str],
    locations: Mapping[str, str],
    settled: Collection[str] = (),
) -> None:
    """Sync a table's partitions with `locations`, which maps partition folder names to paths.

    Partitions in `settled` are already up to date and are not relocated. Adds run first and drops
    last, so the table is never empty mid-sync. Dropping an external partition deletes no files.
    """
    existing = {
        partition_values(row[0])
        for row in spark.sql(f"SHOW PARTITIONS {name}").collect()
    }
    desired = {
        partition_values(folder): location for folder, location in locations.items()
    }
    to_relocate = (desired.keys() & existing) - set(map(partition_values, settled))
    spec = (
        f"PARTITION ({', '.join(f'{quoted(column)} = ?' for column in partition_by)})"
    )

    def build_params(values: tuple) -> list:
        return [*values, storage.qualified_path(spark, desired[values])]

    def alter_in_batches(
        action: str, clause: str, separator: str, partition_params: list[Sequence]
    ) -> None:
        for start in range(0, len(partition_params), _PARTITIONS_PER_STATEMENT):
            batch = partition_params[start : start + _PARTITIONS_PER_STATEMENT]
            statement = (
                f"ALTER TABLE {name} {action} {separator.join([clause] * len(batch))}"
            )
            _execute(spark, statement, [value for values in batch for value in values])

    def set_location(values: tuple) -> None:
        _execute(
            spark, f"ALTER TABLE {name} {spec} SET LOCATION ?", build_params(values)
        )

    alter_in_batches(
        "ADD IF NOT EXISTS",
        f"{spec} LOCATION ?",
        " ",
        list(map(build_params, desired.keys() - existing)),
    )
    run_concurrently(spark, *(partial(set_location, values) for values in to_relocate))
    alter_in_batches("DROP IF EXISTS", spec, ", ", list(existing - desired.keys()))
    spark.catalog.refreshTable(name)


def partition_values(folder: str) -> tuple[str | None, ...]:
    """The values, as text, in a partition's name such as `year_part=2020/type_part=MOVIE`."""
    values = (segment.partition("=")[2] for segment in folder.split("/") if segment)
    return tuple(
        None if value == NULL_PARTITION else unquote(value) for value in values
    )


def get_registered_commit(spark: SparkSession, name: str) -> tuple[int, str] | None:
    """Return the commit number and folder last saved by `set_registered_commit`, or None."""
    commit_json = spark.catalog.tableExists(name) and _get_table_properties(
        spark, name
    ).get(_COMMIT_PROPERTY)
    return tuple(json.loads(commit_json)) if commit_json else None


def set_registered_commit(
    spark: SparkSession, name: str, number: int, folder: str
) -> None:
    statement = f"ALTER TABLE {name} SET TBLPROPERTIES ('{_COMMIT_PROPERTY}' = ?)"
    _execute(spark, statement, [json.dumps([number, folder])])


def view_text(spark: SparkSession, name: str) -> str | None:
    """Return a view's SQL definition, or None if the view does not exist."""
    if not spark.catalog.tableExists(name):
        return None
    return json.loads(spark.sql(f"DESCRIBE EXTENDED {name} AS JSON").first()[0]).get(
        "view_text"
    )


def set_view(spark: SparkSession, name: str, query: str) -> None:
    """Create a view or alter it atomically. CREATE OR REPLACE would briefly drop it."""
    action = "ALTER" if spark.catalog.tableExists(name) else "CREATE"
    spark.sql(f"{action} VIEW {name} AS {query}")


def _execute(spark: SparkSession, statement: str, values: Sequence[str | None]) -> None:
    """Run SQL with each `?` bound by name; Spark binds positional DDL parameters out of order."""
    parameters = {f"value_{index}": value for index, value in enumerate(values)}
    names = iter(parameters)
    named_statement = re.sub(
        r"(`[^`]*`)|\?", lambda match: match[1] or f":{next(names)}", statement
    )
    spark.sql(named_statement, parameters)


def _get_table_properties(spark: SparkSession, name: str) -> dict[str, str]:
    return dict(spark.sql(f"SHOW TBLPROPERTIES {name}").collect())


def _set_columns(spark: SparkSession, name: str, schema: StructType) -> None:
    """Alter the table schema through the JVM catalog.

    PySpark has no API for this, and SQL cannot change column types in a file-based table.
    """
    jvm_session = spark._jsparkSession
    state = jvm_session.sessionState()
    jvm_schema = jvm_session.parseDataType(schema.toNullable().json())
    state.catalog().alterTableSchema(
        state.sqlParser().parseTableIdentifier(name), jvm_schema
    )
