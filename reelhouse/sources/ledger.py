"""The ingestion ledger: a change log of every raw file version the lake has seen.

An arrival is one ledger commit. It appends an entry for each added, rewritten or deleted file, so
the write size is independent of the folder size. A file's latest entry is its current state.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.operators.columns import conform_to_schema
from reelhouse.operators.materialize import materialize_with_metric
from reelhouse.operators.ranking import latest_per_key
from reelhouse.sinks.versioned import VersionedTable
from reelhouse.sources.arrivals import RawSource

# `drop_id` identifies the version and is null for a deletion. `replaced_in` is the latest arrival
# that replaced or deleted the file. `uploaded_at` and `file_id` are set only for upload sources.
LEDGER_SCHEMA = (
    "object_key string, drop_id bigint, uploaded_at timestamp, file_id bigint, "
    "arrival bigint, replaced_in bigint"
)


@dataclass(frozen=True)
class Ledger:
    """Tracks file versions in `table`, compacting small files every `compact_every` arrivals."""

    table: VersionedTable
    compact_every: int = 64

    def arrival(self) -> int:
        """Return the latest arrival number, or 0 if nothing has been committed."""
        return self.table.version() or 0

    def replaced_in(self) -> int:
        """Return the latest arrival that replaced or deleted a file, or 0 if none has."""
        return self.table.notes().get("replaced_in", 0)

    def files(self, since: int = 0, as_of: int | None = None) -> DataFrame:
        """Return the latest entry for each file changed in the arrival range (`since`, `as_of`].

        `as_of` defaults to the latest arrival.
        """
        as_of = self.arrival() if as_of is None else as_of
        entries = self.table.read().filter(F.col("arrival").between(since + 1, as_of))
        if as_of - since <= 1:
            return entries
        return latest_per_key(entries, ["object_key"], ["arrival"])

    def history(self) -> DataFrame:
        """Return every entry with its change type (see `classify_change`) and `until_arrival`.

        `until_arrival` is the arrival that superseded the entry. A file has at most one entry per
        arrival, even if it was uploaded several times between arrivals.
        """
        file_window = Window.partitionBy("object_key").orderBy("arrival")
        change_type = classify_change(F.lag("drop_id").over(file_window))
        history_columns = {
            "change": change_type,
            "until_arrival": F.lead("arrival").over(file_window),
        }
        return self.table.read().drop("replaced_in").withColumns(history_columns)

    def changes(self, source: RawSource) -> DataFrame:
        """Diff the source against the ledger without committing. See `RawSource.changes`."""
        return source.changes(
            self.files().select("object_key", F.struct("*").alias("earlier"))
        )

    def note_changes(self, source: RawSource) -> int:
        """Commit the changed files as a new arrival and return the file count.

        Only the first arrival can be empty. After that, an unchanged source produces no commit.
        """
        self.table.finish_interrupted_change()
        arrival = self.arrival() + 1
        changes = self.changes(source)
        if source.max_files:
            changes = changes.limit(source.max_files)
        replaced_in = F.nvl2("earlier.drop_id", F.lit(arrival), "earlier.replaced_in")
        entries = changes.withColumns(
            {"arrival": F.lit(arrival), "replaced_in": replaced_in}
        )
        entries, (change_count, last_replaced) = materialize_with_metric(
            conform_to_schema(entries, self.table.schema),
            F.array(F.count("*"), F.max("replaced_in")),
        )
        if change_count or arrival == 1:
            last_replaced = max(last_replaced or 0, self.replaced_in())
            if arrival % self.compact_every:
                self.table.append(entries, replaced_in=last_replaced)
            else:
                # Each scan task reads many small files, so compaction needs no shuffle.
                self.table.replace(
                    self.table.read().union(entries), replaced_in=last_replaced
                )
        return change_count


def classify_change(previous_version: Column) -> Column:
    """Classify an entry as `added`, `rewritten`, `deleted` or `resent` (an identical re-upload)."""
    return (
        F.when(F.isnull("drop_id"), "deleted")
        .when(previous_version.isNull(), "added")
        .when(previous_version == F.col("drop_id"), "resent")
        .otherwise("rewritten")
    )
