"""Read records from a raw folder, with results independent of file size and Spark split size.

Files are read as lines, with one task per block. A CSV record may span lines, and a task cannot
know whether its block starts inside a quoted field; `line_numbers` resolves this without shuffling
any text. Single-line records are then parsed in place, and only the lines of multiline records are
shuffled for reassembly.
"""

import json
import re
import uuid
from collections.abc import Collection, Iterator, Mapping
from contextlib import contextmanager
from itertools import count, islice

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse import storage
from reelhouse.operators.joins import join_key_aggregates
from reelhouse.operators.materialize import materialize, materialize_with_metric
from reelhouse.sources.line_numbers import mark_lines, number_lines
from reelhouse.sources.records import (
    CSV_SUFFIX,
    JSONL_SUFFIX,
    parse_csv_header,
    is_csv,
    is_jsonl,
    parse_records,
)

# Spark's readers skip these paths, even when they are passed explicitly.
_HIDDEN_PATH_PATTERN = re.compile(r"(?:\A|/)[_.]|\._COPYING_/")

# An empty, `.` or `..` path segment would give a file a second key or allow path traversal.
_NON_CANONICAL_PATH_PATTERN = r"(?:\A|/)\.{0,2}/"

_READER_OPTIONS = {
    "lineSep": "\n",
    "recursiveFileLookup": True,
    "ignoreMissingFiles": True,
    **storage.NO_CHECKSUM_FILES,
}

_LISTING_PAGE_SIZE = 100_000
# Up to this many files, individual lookups are cheaper than listing a large folder.
_MAX_EXPLICIT_PATHS = 1_000
# Spark's 4 MB default would produce one task, and one output file, per 32 small raw files.
_OPEN_COST_SETTING = "spark.sql.files.openCostInBytes", str(2**17)

_FILE_KEY_COLUMNS = ["object_key", "drop_id"]
_RECORD_KEY_COLUMNS = [*_FILE_KEY_COLUMNS, "line_no"]


def list_raw_files(
    spark: SparkSession, folder: str, keys: DataFrame | None = None
) -> DataFrame:
    """Recursively list all CSV and JSON Lines files, including hidden ones, without opening them.

    `object_key` is the path relative to the folder. `drop_id` identifies the current file version,
    so a file overwritten under the same name is a new delivery. The listing is written to storage
    one page at a time. If `keys` is given, only those `object_key`s are looked up.
    """
    listing_folder = storage.WorkFolder(spark, "listing")
    if keys is None:
        files = storage.walk_files(spark, folder, (CSV_SUFFIX, JSONL_SUFFIX))
    else:
        is_raw_file = (is_csv() | is_jsonl()) & ~F.col("object_key").rlike(
            _NON_CANONICAL_PATH_PATTERN
        )
        key_rows = (
            keys.filter(is_raw_file).select("object_key").distinct().toLocalIterator()
        )
        files = storage.look_up_files(spark, folder, (key for (key,) in key_rows))
    for page_number in count():
        page = [
            json.dumps(file._asdict()) for file in islice(files, _LISTING_PAGE_SIZE)
        ]
        storage.write_text(
            spark, f"{listing_folder.path}/{page_number}.json", "\n".join(page)
        )
        if len(page) < _LISTING_PAGE_SIZE:
            break
    listing_folder.remove_at_exit()
    listing = spark.read.schema("key string, size long, modified_at long").json(
        listing_folder.path
    )
    version = _file_version(*map(F.col, listing.columns))
    return listing.select(F.col("key").alias("object_key"), version.alias("drop_id"))


def read_folder(
    spark: SparkSession,
    folder: str,
    files: DataFrame | None = None,
    max_quoted_bytes: int = 64 * 2**20,
) -> DataFrame:
    """Read a folder's raw files into the same format as `records.read_deliveries`.

    `files` optionally restricts the read to a subset of `list_raw_files`. Other files, and files
    modified since they were listed, are not opened.

    An unclosed quote turns the rest of a file into one record. Records with more than
    `max_quoted_bytes` after their first line are therefore never reassembled. Instead, each of
    their lines is returned as malformed, with the record's `line_no`.
    """
    files = list_raw_files(spark, folder) if files is None else files
    versions = dict(files.select(*_FILE_KEY_COLUMNS).collect())
    with _lower_file_open_cost(spark):
        marked_lines = materialize(mark_lines(_read_lines(spark, folder, versions)))
    numbered_lines = number_lines(marked_lines)
    is_fragment = F.col("_continues") | F.col("_is_continued") | (F.col("line_no") == 0)
    single_line_records = numbered_lines.filter(~is_fragment).select(
        *_RECORD_KEY_COLUMNS, _record_text(F.col("_line"))
    )

    quoted_bytes = F.sum(F.when(F.col("_continues"), F.octet_length("_line") + 1))
    fragments, total_quoted_bytes = materialize_with_metric(
        numbered_lines.filter(is_fragment), quoted_bytes
    )
    if (total_quoted_bytes or 0) <= max_quoted_bytes:
        return _parsed(single_line_records, fragments)
    record_sizes = fragments.groupBy(*_RECORD_KEY_COLUMNS).agg(
        quoted_bytes.alias("bytes")
    )
    oversized = materialize(record_sizes.filter(F.col("bytes") > max_quoted_bytes))
    malformed_lines = join_key_aggregates(
        fragments, oversized, _RECORD_KEY_COLUMNS, "semi"
    ).select(
        *_RECORD_KEY_COLUMNS,
        F.col("_line").alias("malformed_text"),
        F.lit("RECORD_TOO_LONG").alias("fault"),
    )
    records = _parsed(
        single_line_records,
        join_key_aggregates(fragments, oversized, _RECORD_KEY_COLUMNS, "anti"),
    )
    return records.unionByName(malformed_lines, allowMissingColumns=True)


@contextmanager
def _lower_file_open_cost(spark: SparkSession) -> Iterator[None]:
    """Temporarily lower the file open cost, unless the session sets it explicitly.

    Every scan task receives the versions of all files, so there must be far fewer tasks than files.
    """
    config_key, open_cost = _OPEN_COST_SETTING
    if spark.conf.get(config_key, None) is not None:
        yield
        return
    spark.conf.set(config_key, open_cost)
    try:
        yield
    finally:
        spark.conf.unset(config_key)


def _parsed(single_line_records: DataFrame, fragments: DataFrame) -> DataFrame:
    """Parse single-line and reassembled records using each file's header.

    Headers are materialized first so Spark can broadcast a small set and avoid shuffling the text.
    """
    headers = _assemble_records(fragments.filter("line_no = 0")).select(
        *_FILE_KEY_COLUMNS, parse_csv_header("_text").alias("_header")
    )
    raw_records = single_line_records.unionByName(_assemble_records(fragments))
    return parse_records(
        join_key_aggregates(
            raw_records, materialize(headers), _FILE_KEY_COLUMNS, "left"
        ),
        _FILE_KEY_COLUMNS,
    )


def _read_lines(
    spark: SparkSession, folder: str, versions: Mapping[str, int]
) -> DataFrame:
    """Read the lines of the files matching the given keys and versions."""
    hidden_keys = set(filter(_HIDDEN_PATH_PATTERN.search, versions))
    encoded_path = F.regexp_replace("_metadata.file_path", r"\A[^:/]+:(//[^/]*)?", "")
    path = F.url_decode(F.replace(encoded_path, F.lit("+"), F.lit("%2B")))
    key = F.substr(
        path, F.lit(len(storage.absolute_path(spark, folder).rstrip("/")) + 2)
    )
    lines = _add_file_metadata(
        _scan_files_or_folder(spark, folder, versions.keys() - hidden_keys), key
    )
    # Writers use hidden names for temporary files and then rename them, so check they still exist.
    if existing_keys := [
        file.key for file in storage.look_up_files(spark, folder, hidden_keys)
    ]:
        lines = lines.union(_read_hidden_file_lines(spark, folder, existing_keys))
    # Spark pushes file metadata filters down to the listing, pruning files before opening them.
    version_literals = ", ".join(f"{version}L" for version in versions.values())
    return lines.filter(f"drop_id IN ({version_literals or 'NULL'})")


def _scan_files_or_folder(
    spark: SparkSession, folder: str, keys: Collection[str]
) -> DataFrame:
    """Scan the files by explicit path if there are few, otherwise scan the whole folder.

    Also falls back to a folder scan if a path contains glob characters or no longer exists.
    """
    reader = spark.read.options(**_READER_OPTIONS)
    paths = [f"{folder}/{key}" for key in sorted(keys)]
    if len(paths) <= _MAX_EXPLICIT_PATHS and all(
        path == storage.escape_glob_path(path) for path in paths
    ):
        try:
            return reader.text(paths)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
    return reader.text(storage.escape_glob_path(folder))


def _read_hidden_file_lines(
    spark: SparkSession, folder: str, keys: Collection[str]
) -> DataFrame:
    """Read hidden files in place by giving them non-hidden aliases in a ViewFs mount table."""
    mount_table = uuid.uuid4().hex
    keys_by_alias = {key.encode().hex(): key for key in keys}
    mount_links = {
        f"fs.viewfs.mounttable.{mount_table}.link./{alias}": storage.qualified_uri(
            spark, f"{folder}/{key}"
        )
        for alias, key in keys_by_alias.items()
    }
    reader = spark.read.options(**_READER_OPTIONS, **mount_links)
    lines = reader.text([f"viewfs://{mount_table}/{alias}" for alias in keys_by_alias])
    return _add_file_metadata(lines, F.unhex("_metadata.file_name").cast("string"))


def _add_file_metadata(lines: DataFrame, key: Column) -> DataFrame:
    modified_at = F.unix_millis("_metadata.file_modification_time")
    return lines.select(
        key.alias("object_key"),
        _file_version(key, F.col("_metadata.file_size"), modified_at).alias("drop_id"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.make_valid_utf8("value").alias("_line"),
    )


def _file_version(key: Column, size: Column, modified_at: Column) -> Column:
    return F.xxhash64(key, size, modified_at)


def _assemble_records(fragments: DataFrame) -> DataFrame:
    """Return one row per record, with its lines concatenated in order as `_text`."""
    sorted_lines = F.sort_array(F.collect_list(F.struct("_block", "_place", "_line")))[
        "_line"
    ]
    records = fragments.groupBy(*_RECORD_KEY_COLUMNS).agg(
        F.array_join(sorted_lines, "\n").alias("_text")
    )
    return records.select(*_RECORD_KEY_COLUMNS, _record_text(F.col("_text")))


def _record_text(text: Column) -> Column:
    """Strip a CSV record's trailing carriage return, which is part of the line ending."""
    has_trailing_cr = is_csv() & text.endswith("\r")
    return (
        F.when(has_trailing_cr, F.left(text, F.length(text) - 1))
        .otherwise(text)
        .alias("_text")
    )
