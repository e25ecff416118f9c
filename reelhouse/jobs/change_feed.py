"""Change data feed listing the rows added and removed by each commit.

No change data is written at commit time. The feed is computed on read from the files that differ
between consecutive commits, so it adds no cost unless it is used.
"""

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelhouse.functions.text import row_digest
from reelhouse.operators.columns import conform_to_schema, quoted
from reelhouse.operators.parallelism import run_concurrently, estimate_num_partitions
from reelhouse.operators.places import ROW_POSITION_COLUMNS, rows_at, with_row_positions
from reelhouse.sinks.versioned import VersionedTable

# Approximate number of digests each task holds in memory for comparison.
_DIGESTS_PER_TASK = 500_000


def read_changes(
    table: VersionedTable,
    start_version: int,
    end_version: int | None = None,
    schema: StructType | None = None,
) -> DataFrame:
    """Return net row changes per `commit_no` from `start_version` to `end_version`, inclusive.

    `row_change` is a row's new occurrence count minus its old one. An updated row appears with both
    its old and new values, while a row rewritten unchanged (e.g. by compaction) is omitted. Rows
    are compared on the columns in `schema` (default: all). `end_version` defaults to the latest.

    Only 128-bit digests are shuffled, not full rows. They are repartitioned before aggregation
    because a row and its copy in the other commit never share a scan task. One copy of each changed
    row is then fetched by row position.
    """
    end_version = (table.version() or 0) if end_version is None else end_version
    schema = schema or table.stored_schema()
    row_struct = F.struct(*map(quoted, schema.names)).alias("row")

    def with_sign(df: DataFrame, sign: int) -> DataFrame:
        df = with_row_positions(
            conform_to_schema(df, [*schema, df.schema["_metadata"]])
        )
        return df.select(row_struct, F.lit(sign).alias("sign"), *ROW_POSITION_COLUMNS)

    def diff_commit(
        version: int, removed_df: DataFrame, added_df: DataFrame
    ) -> DataFrame:
        signed_df = with_sign(removed_df, -1).union(with_sign(added_df, 1))
        digests = signed_df.select(
            F.substring(row_digest("row"), 1, 16).alias("digest"),
            "sign",
            *ROW_POSITION_COLUMNS,
        )
        num_partitions = estimate_num_partitions(
            signed_df, signed_df.count(), _DIGESTS_PER_TASK
        )
        net_changes = (
            digests.repartition(num_partitions, "digest")
            .groupBy("digest")
            .agg(
                F.sum("sign").alias("row_change"),
                *(F.first(name).alias(name) for name in ROW_POSITION_COLUMNS),
            )
        )
        changed_df = rows_at(
            signed_df, net_changes.filter("row_change != 0"), ["row_change"]
        )
        return changed_df.select(
            F.lit(version).alias("commit_no"), "row.*", "row_change"
        )

    diff_jobs = [
        partial(
            diff_commit,
            version,
            *table.differences(version - 1, version, with_files=True),
        )
        for version in range(max(start_version, 1), end_version + 1)
    ] or [partial(diff_commit, 0, *table.differences(0, 0, with_files=True))]
    return reduce(DataFrame.union, run_concurrently(table.spark, *diff_jobs))
