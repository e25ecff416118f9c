"""The upload history of the raw folder: a table with one row per upload or deletion.

Its columns are `file_id`, `object_key`, `provider`, `uploaded_at` and `body`, which holds the full
file contents and is null for a deletion.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.operators.materialize import materialize
from reelhouse.operators.ranking import latest_per_key

UPLOAD_ORDER = ("uploaded_at", "file_id")


def get_latest_upload_ids(history: DataFrame) -> DataFrame:
    """Return the `file_id` of the latest upload or deletion for each object key."""
    uploads = history.select("object_key", *UPLOAD_ORDER)
    return latest_per_key(uploads, ["object_key"], UPLOAD_ORDER).select("file_id")


def get_current_files(history: DataFrame) -> DataFrame:
    """Return the files in the raw folder after applying all uploads and deletions.

    Superseded uploads are identified from three metadata columns and materialized so Spark knows
    their size. If small enough to broadcast, they are filtered out without shuffling file bodies.
    """
    superseded = history.select("file_id").join(
        get_latest_upload_ids(history), "file_id", "anti"
    )
    return history.filter(F.isnotnull("body")).join(
        materialize(superseded), "file_id", "anti"
    )
