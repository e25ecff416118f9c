"""Column-level DataFrame transformations."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField, StructType


def quoted(name: str) -> str:
    """Quote a column name so that Spark treats any dots or backticks in it literally."""
    return "`" + name.replace("`", "``") + "`"


def evaluate_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column that acts as a barrier to predicate pushdown.

    Spark would otherwise inline the column's whole parsing expression into a filter, once per
    reference. Filters on other columns are still pushed down to the scan.
    """
    return df.withColumn(name, F.explode(F.array(expr)))


def move_to_end(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Move `columns` to the end in the given order, ignoring any that are missing."""
    existing_columns = df.columns
    trailing_columns = [name for name in columns if name in existing_columns]
    leading_columns = [
        name for name in existing_columns if name not in trailing_columns
    ]
    return df.select(*map(quoted, leading_columns + trailing_columns))


def conform_to_schema(df: DataFrame, fields: Iterable[StructField]) -> DataFrame:
    """Select, order and cast columns to match `fields`, filling missing columns with null."""
    source_types = {field.name: field.dataType for field in df.schema}
    target_fields = [(field.name, field.dataType) for field in fields]

    def conform_column(name: str, data_type: DataType) -> Column | str:
        if source_types.get(name) == data_type:
            return quoted(name)
        value = F.col(quoted(name)) if name in source_types else F.lit(None)
        return value.cast(data_type).alias(name)

    if target_fields == list(source_types.items()):
        return df
    return df.select(*(conform_column(*field) for field in target_fields))


def merge_schemas(
    existing: Iterable[StructField], incoming: Iterable[StructField]
) -> StructType:
    """Return the `existing` fields unchanged, followed by any new fields from `incoming`."""
    fields = {field.name: field for field in existing}
    return StructType(
        [*fields.values(), *(field for field in incoming if field.name not in fields)]
    )


def fill_defaults(df: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """Replace nulls with per-column default values."""
    return df.withColumns(
        {name: F.coalesce(name, F.lit(value)) for name, value in defaults.items()}
    )


def trim_dimensions(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Trim spaces from dimension columns before grouping."""
    return df.withColumns({name: F.trim(name) for name in columns})


def unpivot_columns(
    df: DataFrame, columns: Iterable[str], keep: Iterable[str] = ()
) -> DataFrame:
    """Unpivot `columns` into `column_name` and `value`, using `keep` as the identifier columns."""
    return df.unpivot(list(keep), list(columns), "column_name", "value")
