"""Export rejected records as files that providers can fix and resubmit."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.jobs.lake import Lake
from reelhouse.operators.columns import conform_to_schema
from reelhouse.plans.silver import rejected_raw_rows
from reelhouse.schema import QUARANTINE_SCHEMA, RAW_SCHEMA, RECORD_KEY, TITLE_COLUMNS
from reelhouse.sinks.layout import cluster_by_keys
from reelhouse.sources.catalog import NULL_PARTITION
from reelhouse.sources.folder import read_folder
from reelhouse.sources.records import records_to_table

REJECTS_FOLDER = "rejects"
EXPORTED_COLUMNS = (*TITLE_COLUMNS, *RECORD_KEY, "validation_error")

# Match the lake's CSV dialect: quotes are doubled, backslashes are literal, nothing is trimmed.
_CSV = {
    "header": True,
    "quoteAll": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def export_rejects(
    lake: Lake, raw_df: DataFrame, run_year: int, max_rows_per_file: int = 100_000
) -> None:
    """Overwrite the lake's `rejects/` with rejected records as CSV, partitioned by `provider`.

    Title columns keep their raw text, and `validation_error` lists the rejection reasons, which
    include a missing type. Redelivered records are deduplicated. Every file has a header, and large
    providers are written by multiple tasks.
    """
    rejected_df = rejected_raw_rows(raw_df, run_year).select(
        "provider", *EXPORTED_COLUMNS
    )
    writer = cluster_by_keys(
        rejected_df.dropDuplicates(list(RECORD_KEY)), "provider"
    ).write
    writer.options(
        **_CSV, maxRecordsPerFile=max_rows_per_file, partitionOverwriteMode="static"
    )
    writer.partitionBy("provider").mode("overwrite").csv(lake.path(REJECTS_FOLDER))


def read_rejects(lake: Lake) -> DataFrame:
    """Read the exported rejects and their `provider`, parsed as they would be on re-ingestion."""
    files = read_folder(lake.spark, lake.path(REJECTS_FOLDER))
    records = records_to_table(files, ["object_key"], EXPORTED_COLUMNS)
    encoded_provider = F.regexp_extract(
        "object_key", rf"\Aprovider=(?!{NULL_PARTITION}/)([^/]*)/", 1
    )
    provider = F.url_decode(F.replace(encoded_provider, F.lit("+"), F.lit("%2B")))
    fields = [RAW_SCHEMA[name] for name in ("provider", *RECORD_KEY, *TITLE_COLUMNS)]
    fields.append(QUARANTINE_SCHEMA["validation_error"])
    return conform_to_schema(records.withColumn("provider", provider), fields)
