"""A versioned table whose numbered commits isolate readers from failed writes.

Data is written once, to a new directory under `_versions/`. A small commit log entry then maps
each partition to its directory, and the catalog's partition locations are updated to match. Files
appended to a partition are moved into its current directory, prefixed with their commit number.
Data files are never overwritten or deleted, so earlier commits stay readable until their
directories are expired.

A full overwrite by an external writer is also recorded as a commit, once marked with `_SUCCESS`.
"""

import dataclasses
import json
import threading
from collections.abc import Collection, Mapping, Sequence
from functools import partial, reduce
from typing import Any, ClassVar, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelhouse import storage
from reelhouse.operators.columns import conform_to_schema, merge_schemas
from reelhouse.operators.joins import join_key_aggregates
from reelhouse.operators.places import split_by_keys, with_row_positions
from reelhouse.sinks.table import SUCCESS_MARKER, ParquetFolder, Partition, Table
from reelhouse.sources import catalog

_VERSIONS_FOLDER = "_versions"
# Spark treats this directory level as a partition column, so one scan can read many commits.
_FOLDER_COLUMN = "_commit"
# A stream writing a table and a stream reading it may both update its catalog entry.
_REGISTRATION_LOCK = threading.Lock()
# A rewrite compacts files below this size. Larger files are copied without a shuffle.
_SMALL_FILE_BYTES = 2**20
_FILE_METADATA_SCHEMA = (
    "struct<file_path: string, file_name: string, file_size: long, row_index: long>"
)


class PartitionLocation(NamedTuple):
    """A partition's `folder`, relative to the table root, and the last commit that changed it."""

    folder: str
    changed_in: int


@dataclasses.dataclass(frozen=True)
class Commit:
    """A table snapshot. Commits are numbered sequentially from 1, independent of wall-clock time.

    - `folder`: the directory this commit wrote to. Empty for the table root.
    - `partitions`: keyed by name, such as `year_part=2020/type_part=MOVIE` ("" if unpartitioned).
    - `replaced_in`: the last commit that overwrote the whole table.
    - `notes`: metadata recorded by jobs since that overwrite, such as the input already processed.
    """

    number: int
    schema: StructType
    folder: str
    partitions: Mapping[str, PartitionLocation]
    replaced_in: int
    notes: Mapping[str, Any]

    def to_json(self) -> str:
        return json.dumps(vars(self) | {"schema": self.schema.jsonValue()})

    @classmethod
    def from_json(cls, text: str) -> "Commit":
        data = json.loads(text)
        data["schema"] = StructType.fromJson(data["schema"])
        data["partitions"] = {
            name: PartitionLocation(*loc) for name, loc in data["partitions"].items()
        }
        return cls(**data)

    def places_of(self, names: Collection[str]) -> list[tuple[str, str]]:
        """Return (folder, name) per partition, or a single folder if it holds exactly those."""
        if (
            self.folder
            and self.replaced_in == self.number
            and len(names) == len(self.partitions)
        ):
            return [(self.folder, "")]
        return [(self.partitions[name].folder, name) for name in sorted(names)]

    def unmoved_since(self, earlier: "Commit") -> set[str]:
        """Return the partitions whose directory has not changed since an earlier commit."""
        common = self.partitions.keys() & earlier.partitions.keys()
        return {
            n
            for n in common
            if self.partitions[n].folder == earlier.partitions[n].folder
        }


@dataclasses.dataclass(frozen=True)
class VersionedTable(ParquetFolder):
    """A single-writer table. Once registered, `catalog_name` is updated on every commit.

    The catalog table is updated one partition at a time. Once created by `serve`, the view
    `view_name` is also updated on every commit, but atomically.
    """

    catalog_name: str | None = None
    view_name: str | None = None
    # True if partitions are assigned by write task rather than by column values.
    fills_files_in_order: ClassVar[bool] = False

    @property
    def log_folder(self) -> str:
        """The commit log directory. Each completed commit adds a file, so a stream can tail it."""
        return self._beside("_commits")

    def commit(self, version: int | None = None) -> Commit | None:
        """Return a commit (default: latest), or None if missing or during an external write."""
        if version is not None:
            return self._load(self._record_file(version))
        has_pending = storage.exists(self.spark, self._pending_file)
        marker_mtime = storage.modified_at(self.spark, f"{self.path}/{SUCCESS_MARKER}")
        if storage.exists(self.spark, self._number_file):
            latest = self._last_recorded()
            if (
                has_pending
                or not latest
                or latest.folder
                or latest.notes["marked_at"] == marker_mtime
            ):
                return latest
        return None if marker_mtime is None else self._adopt(marker_mtime)

    def version(self) -> int | None:
        """Return the latest commit number."""
        latest = self.commit()
        return latest and latest.number

    def notes(self) -> Mapping[str, Any]:
        return self._state().notes

    def stored_schema(self) -> StructType:
        """Return the merged schema of all files, extra columns included, partition columns last."""
        return self._state().schema

    def read(self, as_of: int | None = None) -> DataFrame:
        """Read the snapshot at commit `as_of` (default: latest), isolated from later commits."""
        snapshot = self._state(as_of)
        return self._scan(snapshot, snapshot.partitions)

    def read_partitions(
        self, partitions: Sequence[Partition] | None = None, with_files: bool = False
    ) -> DataFrame:
        """Read the given partitions, or all. `with_files` adds Spark's `_metadata` column."""
        snapshot = self._state()
        names = (
            snapshot.partitions
            if partitions is None
            else self._names(snapshot, partitions)
        )
        return self._scan(snapshot, names, with_files=with_files)

    def differences(
        self, from_version: int, to_version: int, with_files: bool = False
    ) -> tuple[DataFrame, DataFrame]:
        """Return the rows removed and added between two versions. Version 0 is the empty table.

        Files shared by both versions are not read. Rows carried over by a rewrite appear in both.
        """
        old = self._state(from_version)
        new = self._state(to_version)
        if (
            0 < from_version < new.replaced_in
            and not self._state(new.replaced_in).folder
        ):
            raise ValueError(
                f"Another program has overwritten commit {from_version} of {self.path}."
            )
        unmoved = new.unmoved_since(old)
        appended = [
            name for name in unmoved if new.partitions[name].changed_in > from_version
        ]
        scan = partial(self._scan, with_files=with_files)
        added_df = scan(new, new.partitions.keys() - unmoved).union(
            scan(new, appended, from_version)
        )
        return scan(old, old.partitions.keys() - unmoved), added_df

    def stage(
        self,
        df: DataFrame,
        partitions_to_replace: Sequence[Partition] | None = None,
        *,
        arranged: bool = False,
    ) -> Commit:
        """Write the next commit's data files, which are invisible to readers until published.

        `df` may read from this table. It overwrites the whole table unless `partitions_to_replace`
        is given. In that case, listed partitions are overwritten (or dropped if they get no rows),
        rows for other partitions are appended, and new columns are merged into the existing
        schema. If `arranged` is true, `df` is written without repartitioning.
        """
        self.finish_interrupted_change()
        base, version = self._state(), self._next_number()
        if partitions_to_replace is None or not base.number:
            base = Commit(version - 1, df.schema, "", {}, version, {})
        schema = self._partition_columns_last(
            merge_schemas(base.schema, df.schema)
        ).toNullable()
        df = conform_to_schema(df, schema)
        prefix = f"{_FOLDER_COLUMN}={version:010}"
        commit_dir = storage.WorkFolder(
            self.spark, prefix, parent=self._location(_VERSIONS_FOLDER)
        )
        try:
            self._writer(df if arranged else self.clustered(df)).parquet(
                commit_dir.path
            )
        except Exception:
            commit_dir.remove()
            raise

        rel_path = commit_dir.path.removeprefix(f"{self.path}/")
        replaced = self._names(base, partitions_to_replace or ())
        partitions = {
            name: loc for name, loc in base.partitions.items() if name not in replaced
        }
        for name in self._partitions_in(commit_dir.path):
            existing = partitions.get(name)
            partitions[name] = PartitionLocation(
                existing.folder if existing else rel_path, version
            )
        return Commit(
            version, schema, rel_path, partitions, base.replaced_in, base.notes
        )

    def stage_swap(
        self,
        keys_df: DataFrame,
        added_df: DataFrame,
        partitions: Sequence[Partition] | None = None,
    ) -> Commit:
        """Stage a commit that deletes rows matching `keys_df` on its columns and adds `added_df`.

        Only the `partitions` containing matches are rewritten; they are looked up if not given.
        Retained rows are shuffled only if they come from small files.
        """
        self.finish_interrupted_change()
        schema = merge_schemas(self.stored_schema(), added_df.schema)
        if partitions is None:
            existing_df = conform_to_schema(self.read_partitions(), schema)
            partitions = self.partitions_of(
                join_key_aggregates(existing_df, keys_df, keys_df.columns, "semi")
            )
        if not partitions:
            return self.stage(added_df, ())
        affected_df = self.read_partitions(partitions, with_files=True)
        affected_df = conform_to_schema(
            affected_df, [*schema, affected_df.schema["_metadata"]]
        )
        affected_df = affected_df.withColumn(
            "_is_small", F.col("_metadata.file_size") < _SMALL_FILE_BYTES
        )
        _, retained_df = split_by_keys(with_row_positions(affected_df), keys_df)
        if not self.partition_by or self.fills_files_in_order:
            return self.stage(
                conform_to_schema(retained_df, schema).union(
                    conform_to_schema(added_df, schema)
                ),
                partitions,
            )
        to_compact_df = conform_to_schema(
            retained_df.filter("_is_small"), schema
        ).union(conform_to_schema(added_df, schema))
        output_df = conform_to_schema(
            retained_df.filter("NOT _is_small"), schema
        ).union(self.clustered(to_compact_df))
        return self.stage(output_df, partitions, arranged=True)

    def publish(self, staged_commit: Commit, **notes: Any) -> None:
        """Make a staged commit current, with `notes` as metadata, and write the success marker.

        The commit is logged as pending before it is applied. If the run fails after that, the
        next write completes this commit first.
        """
        if staged_commit.number != self._next_number():
            raise RuntimeError(
                f"{self.path} has changed since commit {staged_commit.number} was staged."
            )
        pending = dataclasses.replace(
            staged_commit, notes={**staged_commit.notes, **notes}
        )
        storage.create_atomically(self.spark, self._pending_file, pending.to_json())
        self.finish_interrupted_change()

    def finish_interrupted_change(self) -> None:
        """Roll forward a pending commit that was logged but not yet applied, if there is one."""
        if pending := self._load(self._pending_file):
            self._switch_to(pending)
            storage.rename(
                self.spark, self._pending_file, self._record_file(pending.number)
            )

    def replace(self, df: DataFrame, **notes: Any) -> None:
        self.publish(self.stage(df), **notes)

    def append(self, df: DataFrame, **notes: Any) -> None:
        self.publish(self.stage(df, ()), **notes)

    def rewrite(
        self, df: DataFrame, partitions: Sequence[Partition], **notes: Any
    ) -> None:
        """Overwrite the given partitions and append rows that belong to other partitions."""
        self.publish(self.stage(df, partitions), **notes)

    def append_missing(self, df: DataFrame, key_columns: Sequence[str]) -> None:
        """Idempotently append the rows whose key is not already in the table.

        Only the partitions present in `df` are scanned for existing keys.
        """
        self.finish_interrupted_change()
        if self.version():
            partition_columns = set(self.partition_by) & set(df.columns)
            existing_df = self.read_partitions(
                self.partitions_of(df) if partition_columns else None
            )
            keys_df = conform_to_schema(
                existing_df, [df.schema[name] for name in key_columns]
            ).distinct()
            df = join_key_aggregates(df, keys_df, key_columns, "anti")
        self.append(df)

    def register(self) -> None:
        """Sync the catalog table to the latest commit, creating it if necessary."""
        with _REGISTRATION_LOCK:
            self._register(self._state())

    def serve(self, view: str, as_of: int | None = None) -> None:
        """Expose exactly one commit (default: latest) to SQL readers through a view."""
        self.finish_interrupted_change()
        with _REGISTRATION_LOCK:
            self._serve(view, self._state(as_of))

    def superseded_folders(self, keep_commits: int = 1) -> list[str]:
        """List directories unreferenced by the last `keep_commits` commits and safe to expire."""
        latest = self._next_number() - 1
        retained = map(
            self._state, range(max(latest - max(keep_commits, 1), 0) + 1, latest + 1)
        )
        referenced = {
            folder
            for snapshot in retained
            for folder in (
                snapshot.folder,
                *(loc.folder for loc in snapshot.partitions.values()),
            )
        }
        names = storage.children(self.spark, self._location(_VERSIONS_FOLDER))
        candidates = (
            name for name in names if name < f"{_FOLDER_COLUMN}={latest + 1:010}"
        )
        folders = (f"{_VERSIONS_FOLDER}/{name}" for name in candidates)
        return [
            self._location(folder) for folder in folders if folder not in referenced
        ]

    @property
    def _pending_file(self) -> str:
        return f"{self.log_folder}/_pending.json"

    @property
    def _number_file(self) -> str:
        """Latest-commit pointer that avoids listing the log. An external overwrite deletes it."""
        return f"{self.path}/_COMMIT"

    def _record_file(self, version: int) -> str:
        return f"{self.log_folder}/{version:010}.json"

    def _location(self, *parts: str) -> str:
        return "/".join(filter(None, (self.path, *parts)))

    def _load(self, path: str) -> Commit | None:
        text = storage.read_text(self.spark, path)
        return Commit.from_json(text) if text else None

    def _last_recorded(self) -> Commit | None:
        version_text = storage.read_text(self.spark, self._number_file)
        if version_text and (latest := self.commit(int(version_text))):
            return latest
        log_files = [
            n for n in storage.children(self.spark, self.log_folder) if n[0].isdigit()
        ]
        return self._load(f"{self.log_folder}/{log_files[-1]}") if log_files else None

    def _next_number(self) -> int:
        latest = self._last_recorded()
        return latest.number + 1 if latest else 1

    def _state(self, version: int | None = None) -> Commit:
        """Like `commit`, but return an empty commit 0 for the state before the first commit."""
        snapshot = self.commit(version)
        if version and not snapshot:
            raise ValueError(f"{self.path} has no commit {version}.")
        return snapshot or Commit(
            0, self._partition_columns_last(self.schema), "", {}, 0, {}
        )

    def _adopt(self, marker_mtime: int) -> Commit:
        """Log a plain Parquet directory as the next commit, inferring partitions from its paths."""
        version = self._next_number()
        schema = Table(
            self.spark, self.path, self.schema, self.partition_by
        ).stored_schema()
        partitions = dict.fromkeys(
            self._partitions_in(self.path), PartitionLocation("", version)
        )
        commit = Commit(
            version, schema, "", partitions, version, {"marked_at": marker_mtime}
        )
        storage.create_atomically(
            self.spark, self._record_file(version), commit.to_json()
        )
        storage.write_text(self.spark, self._number_file, str(version))
        return commit

    def _partitions_in(self, path: str) -> list[str]:
        if not self.partition_by:
            return [""]
        return storage.list_partition_folders(self.spark, path, self.partition_by)

    def _names(self, snapshot: Commit, partitions: Sequence[Partition]) -> set[str]:
        requested = {
            tuple(
                None if spec[column] is None else str(spec[column])
                for column in self.partition_by
            )
            for spec in partitions
        }
        return {
            name
            for name in snapshot.partitions
            if catalog.partition_values(name) in requested
        }

    def _scan(
        self,
        snapshot: Commit,
        partition_names: Collection[str],
        added_after: int | None = None,
        with_files: bool = False,
    ) -> DataFrame:
        """Scan partitions at a snapshot, or only the files appended after commit `added_after`."""
        if not partition_names:
            # limit(0) tells the optimizer the relation is empty, so it can eliminate joins with it.
            empty_df = conform_to_schema(self.spark.range(0), snapshot.schema).limit(0)
            null_metadata = F.lit(None).cast(_FILE_METADATA_SCHEMA).alias("_metadata")
            return empty_df.select("*", *[null_metadata] * with_files)
        file_name = F.col("_metadata.file_name")
        is_appended = file_name.startswith("added-")
        is_visible = file_name < _commit_file_prefix(snapshot.number + 1)
        file_filter = ~is_appended | is_visible
        if added_after is not None:
            file_filter = (
                is_appended
                & is_visible
                & (file_name >= _commit_file_prefix(added_after + 1))
            )

        paths_by_base: dict[str, list[str]] = {}
        for folder, name in snapshot.places_of(partition_names):
            path = storage.escape_glob_path(self._location(folder, name))
            paths_by_base.setdefault(
                self._location(folder and _VERSIONS_FOLDER), []
            ).append(path)
        scans = (
            self.spark.read.schema(snapshot.schema)
            .option("basePath", base_path)
            .parquet(*paths)
            .filter(file_filter)
            .select("*", *[_file_metadata()] * with_files)
            .drop(_FOLDER_COLUMN)
            for base_path, paths in paths_by_base.items()
        )
        return reduce(DataFrame.union, scans)

    def _switch_to(self, commit: Commit) -> None:
        """Make `commit` the current version. Every step is idempotent."""
        for name, loc in commit.partitions.items():
            if loc.changed_in == commit.number and loc.folder != commit.folder:
                src_and_dst = self._location(commit.folder, name), self._location(
                    loc.folder, name
                )
                storage.move_files(
                    self.spark, *src_and_dst, _commit_file_prefix(commit.number)
                )
        with _REGISTRATION_LOCK:
            table_name = self.catalog_name
            if table_name and catalog.get_registered_commit(self.spark, table_name):
                self._register(commit)
                if self.view_name and self.spark.catalog.tableExists(self.view_name):
                    self._serve(self.view_name, commit)
        storage.write_text(self.spark, self._number_file, str(commit.number))
        storage.write_text(self.spark, f"{self.path}/{SUCCESS_MARKER}")

    def _serve(self, view: str, commit: Commit) -> None:
        """Update the view's inactive backing table, then repoint the view (a blue-green swap).

        The view filters out files that later commits append to this commit's directories.
        """
        view_sql = catalog.view_text(self.spark, view) or ""
        backing_tables = (
            catalog.add_table_suffix(view, suffix) for suffix in ("__a", "__b")
        )
        inactive_table = next(
            table for table in backing_tables if table not in view_sql
        )
        dataclasses.replace(self, catalog_name=inactive_table)._register(commit)
        file_name = "_metadata.file_name"
        file_filter = f"NOT startswith({file_name}, 'added-') OR {file_name} < '{_commit_file_prefix(commit.number + 1)}'"
        catalog.set_view(
            self.spark, view, f"SELECT * FROM {inactive_table} WHERE {file_filter}"
        )

    def _register(self, commit: Commit) -> None:
        spark, table_name = self.spark, self.catalog_name
        registered = catalog.get_registered_commit(spark, table_name)
        pending = self._load(self._pending_file)
        is_current = any(
            registered == (c.number, c.folder) for c in (commit, pending) if c
        )
        if is_current or registered and not commit.number:
            return
        # The catalog entry may be from an older table at this path, with unrelated commit numbers.
        previous = registered and self.commit(registered[0])
        unmoved = (
            commit.unmoved_since(previous)
            if previous and previous.folder == registered[1]
            else ()
        )
        is_new = not spark.catalog.tableExists(table_name)

        table_path = self._location(commit.partitions.get("", commit).folder)
        catalog.register_table(
            spark, table_name, table_path, commit.schema, self.partition_by
        )
        if self.partition_by and is_new and commit.replaced_in == commit.number > 0:
            spark.catalog.recoverPartitions(table_name)
        elif self.partition_by:
            paths = {
                key: self._location(loc.folder, key)
                for key, loc in commit.partitions.items()
            }
            catalog.set_partitions(spark, table_name, self.partition_by, paths, unmoved)
        catalog.set_registered_commit(spark, table_name, commit.number, commit.folder)


def _file_metadata() -> Column:
    """Return Spark's `_metadata` column, limited to the fields in `_FILE_METADATA_SCHEMA`."""
    field_names = "file_path", "file_name", "file_size", "row_index"
    return F.struct(*(f"_metadata.{name}" for name in field_names)).alias("_metadata")


def _commit_file_prefix(version: int) -> str:
    """Return the name prefix for files that a commit appends to an earlier commit's directory."""
    return f"added-{version:010}-"
