"""A table with no natural partition column that avoids full rewrites for small changes.

Files are stored in file groups: numbered directories of a few dozen files, filled in write order.
This co-locates rows that arrived together without a shuffle. Deleting rows rewrites only the file
groups that contain them, regardless of the table's size.
"""

import dataclasses
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from reelhouse import storage
from reelhouse.sinks.table import Partition
from reelhouse.sinks.versioned import Commit, VersionedTable
from reelhouse.sources import catalog

FILE_GROUP_COLUMN = "_lot"
FILES_PER_GROUP = 64


@dataclasses.dataclass(frozen=True)
class FileGroupTable(VersionedTable):
    """A table whose file groups are catalog partitions on the `_lot` column, which `read` drops."""

    schema: StructType = dataclasses.field(
        default_factory=lambda: StructType().add(FILE_GROUP_COLUMN, LongType())
    )
    partition_by: tuple[str, ...] = (FILE_GROUP_COLUMN,)
    files_per_lot: int = FILES_PER_GROUP
    fills_files_in_order = True

    def read(self, as_of: int | None = None) -> DataFrame:
        return super().read(as_of).drop(FILE_GROUP_COLUMN)

    def differences(
        self, from_version: int, to_version: int, with_files: bool = False
    ) -> tuple[DataFrame, DataFrame]:
        removed_df, added_df = super().differences(from_version, to_version, with_files)
        return removed_df.drop(FILE_GROUP_COLUMN), added_df.drop(FILE_GROUP_COLUMN)

    def stage(
        self,
        df: DataFrame,
        partitions_to_replace: Sequence[Partition] | None = None,
        *,
        arranged: bool = True,
    ) -> Commit:
        """Like `VersionedTable.stage`, but fill the last file group before starting new ones."""
        self.finish_interrupted_change()
        start_index = 0 if partitions_to_replace is None else self._next_place()
        group_id = F.expr(
            f"({start_index}L + spark_partition_id()) DIV {self.files_per_lot}"
        )
        return super().stage(
            df.withColumn(FILE_GROUP_COLUMN, group_id),
            partitions_to_replace,
            arranged=arranged,
        )

    def _next_place(self) -> int:
        """Return the index of the next file, treating all file groups before the last as full."""
        snapshot = self._state()
        file_groups = {
            int(catalog.partition_values(name)[0]): name for name in snapshot.partitions
        }
        if not file_groups:
            return 0
        last_group_id, name = max(file_groups.items())
        files = storage.children(
            self.spark, self._location(snapshot.partitions[name].folder, name)
        )
        return last_group_id * self.files_per_lot + min(len(files), self.files_per_lot)
