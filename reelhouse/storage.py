"""File utilities for any file system Spark supports: local, HDFS or an object store."""

import re
import tempfile
import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from itertools import islice
from typing import NamedTuple

from pyspark import SparkContext
from pyspark.sql import SparkSession

# Options that disable Hadoop's local checksum files. They double the number of files written, and
# cause failures when a file name contains a colon or another program overwrites the file.
NO_CHECKSUM_FILES = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": True,
}

_LOOKUP_BATCH_SIZE = 10_000

_RUN_FOLDERS: ContextVar[list["WorkFolder"] | None] = ContextVar(
    "run_folders", default=None
)


class StoredFile(NamedTuple):
    """A file's relative path, size in bytes, and modification time in epoch milliseconds."""

    key: str
    size: int
    modified_at: int


@cache
def _get_hadoop_handles(context: SparkContext):
    return (
        getattr(context._jvm, "org.apache.hadoop.fs.Path"),
        context._jsc.hadoopConfiguration(),
    )


class _BulkFileClient:
    """Fetches file metadata in bulk, because a Py4J call costs more than a single file lookup."""

    def __init__(self, context: SparkContext):
        self._jvm = context._jvm
        self._handles = self._java("java.lang.invoke.MethodHandles")
        self._lists = self._java("org.apache.commons.collections4.CollectionUtils")
        self._texts = self._java("org.apache.commons.lang3.StringUtils")
        self._iterators = self._java("org.apache.commons.collections4.IteratorUtils")
        return_types = {
            "getPath": self._class("org.apache.hadoop.fs.Path"),
            "isDirectory": self._java("java.lang.Boolean").TYPE,
            "getLen": self._java("java.lang.Long").TYPE,
            "getModificationTime": self._java("java.lang.Long").TYPE,
        }
        self._getters = [
            self._function(
                self._method("org.apache.hadoop.fs.FileStatus", name, return_type)
            )
            for name, return_type in return_types.items()
        ]

    def as_list(self, array):
        return self._iterators.toList(self._iterators.getIterator(array))

    def facts(self, statuses) -> list[tuple[str, bool, int, int]]:
        """Return `(path, is_folder, size, mtime)` for each FileStatus in a Java list."""
        java_lists = (self._lists.collect(statuses, getter) for getter in self._getters)
        columns = [self._texts.join(values, "\0").split("\0") for values in java_lists]
        return [
            (path, is_folder == "true", int(size), int(mtime))
            for path, is_folder, size, mtime in zip(*columns)
            if path
        ]

    def look_up(self, fs, paths: Sequence[str]) -> Iterator[tuple[int, tuple]]:
        """Return the index in `paths` and the metadata (see `facts`) of each existing path."""
        path_class, status_class = (
            self._class(f"org.apache.hadoop.fs.{n}") for n in ("Path", "FileStatus")
        )
        void_type = self._java("java.lang.Void").TYPE
        string_class = self._class("java.lang.String")
        to_path = self._handles.publicLookup().findConstructor(
            path_class, self._signature(void_type, string_class)
        )
        get_status = self._method(
            "org.apache.hadoop.fs.FileSystem", "getFileStatus", status_class, path_class
        )
        not_found_class = self._class("java.io.FileNotFoundException")
        get_status_or_null = self._handles.catchException(
            self._handles.filterReturnValue(to_path, get_status.bindTo(fs)),
            not_found_class,
            self._handles.empty(self._signature(status_class, not_found_class)),
        )
        java_paths = self.as_list(self._texts.split("\0".join(paths), "\0"))
        statuses = self._lists.collect(java_paths, self._function(get_status_or_null))
        predicates = self._java("org.apache.commons.collections4.PredicateUtils")
        is_not_null = self._java(
            "org.apache.commons.collections4.TransformerUtils"
        ).asTransformer(predicates.notNullPredicate())
        exists_flags = self._texts.join(
            self._lists.collect(statuses, is_not_null), ","
        ).split(",")
        indices = (index for index, flag in enumerate(exists_flags) if flag == "true")
        return zip(
            indices,
            self.facts(self._lists.select(statuses, predicates.notNullPredicate())),
        )

    def _java(self, name: str):
        return getattr(self._jvm, name)

    def _class(self, name: str):
        return self._java(name)._java_lang_class

    def _signature(self, *classes):
        return self._java("java.lang.invoke.MethodType").methodType(*classes)

    def _method(self, class_name: str, name: str, *classes):
        lookup = self._handles.publicLookup()
        return lookup.findVirtual(
            self._class(class_name), name, self._signature(*classes)
        )

    def _function(self, handle):
        interface = self._class("org.apache.commons.collections4.Transformer")
        return self._java("java.lang.invoke.MethodHandleProxies").asInterfaceInstance(
            interface, handle
        )


_get_bulk_file_client = cache(_BulkFileClient)


def _resolve_path(spark: SparkSession, path: str):
    path_class, hadoop_conf = _get_hadoop_handles(spark.sparkContext)
    hadoop_path = path_class(path)
    return hadoop_path.getFileSystem(hadoop_conf), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.exists(hadoop_path)


def absolute_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path, without scheme or host."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().getPath()


def qualified_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including scheme and host."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def qualified_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path as a URI, with special characters escaped."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toString()


def escape_glob_path(path: str) -> str:
    """Escape glob characters so that Spark readers treat the path literally."""
    return re.sub(r"[\[\]{}*?\\]", r"\\\g<0>", path)


def make_folder(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _resolve_path(spark, path)
    fs.mkdirs(hadoop_path)


def modified_at(spark: SparkSession, path: str) -> int | None:
    """Return the modification time in epoch milliseconds, or None if the file does not exist."""
    fs, hadoop_path = _resolve_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    return fs.getFileStatus(hadoop_path).getModificationTime()


def children(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def list_partition_folders(
    spark: SparkSession, folder: str, columns: Sequence[str]
) -> list[str]:
    """Return sorted partition paths such as `year=2020/type=MOVIE`, with one listing per level."""
    jvm = spark.sparkContext._jvm
    statuses_to_paths = getattr(jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths
    fs, paths = _resolve_path(spark, folder)
    for column in columns:
        glob_filter = getattr(jvm, "org.apache.hadoop.fs.GlobFilter")(
            f"{escape_glob_path(column)}=*"
        )
        paths = statuses_to_paths(fs.listStatus(paths, glob_filter))
    joined_paths = getattr(jvm, "scala.Predef").genericWrapArray(paths).mkString("\0")
    split_paths = (path.split("/") for path in joined_paths.split("\0") if path)
    return sorted("/".join(segments[-len(columns) :]) for segments in split_paths)


def walk_files(
    spark: SparkSession, folder: str, endings: tuple[str, ...]
) -> Iterator[StoredFile]:
    """Recursively yield files with a suffix in `endings`, including those Spark treats as hidden."""
    fs, root = _resolve_path(spark, folder)
    client = _get_bulk_file_client(spark.sparkContext)
    unvisited = [("", root)]
    while unvisited:
        prefix, parent = unvisited.pop()
        statuses = fs.listStatus(parent)
        for index, (path, is_folder, *metadata) in enumerate(
            client.facts(client.as_list(statuses))
        ):
            key = prefix + path.rpartition("/")[2]
            if is_folder:
                unvisited.append((f"{key}/", statuses[index].getPath()))
            elif key.endswith(endings):
                yield StoredFile(key, *metadata)


def look_up_files(
    spark: SparkSession, folder: str, keys: Iterable[str]
) -> Iterator[StoredFile]:
    """Yield the files that exist at the given relative paths, without listing the folder."""
    fs = _resolve_path(spark, folder)[0]
    client = _get_bulk_file_client(spark.sparkContext)
    valid_keys = (key for key in keys if "\0" not in key)
    while key_batch := list(islice(valid_keys, _LOOKUP_BATCH_SIZE)):
        matches = client.look_up(fs, [f"{folder}/{key}" for key in key_batch])
        for index, (_, is_folder, *metadata) in matches:
            if not is_folder:
                yield StoredFile(key_batch[index], *metadata)


def find_first_data_file(spark: SparkSession, folder: str) -> str | None:
    """Return the first data file found under a folder, without traversing the rest."""
    fs, hadoop_path = _resolve_path(spark, folder)

    def search(parent) -> str | None:
        for status in fs.listStatus(parent):
            path = status.getPath()
            if path.getName().startswith(("_", ".")):
                continue
            data_file = search(path) if status.isDirectory() else path.toString()
            if data_file:
                return data_file
        return None

    return search(hadoop_path) if fs.exists(hadoop_path) else None


def write_text(spark: SparkSession, path: str, text: str = "") -> None:
    """Create or overwrite a small text file. Omit `text` to write an empty marker file."""
    write_bytes(spark, path, text.encode())


def create_atomically(spark: SparkSession, path: str, text: str) -> None:
    """Create a small file that must not already exist. Readers never see a partial write."""
    if exists(spark, path):
        raise FileExistsError(path)
    temp_path = f"{path.rpartition('/')[0]}/_draft-{uuid.uuid4().hex}"
    write_text(spark, temp_path, text)
    rename(spark, temp_path, path)


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    fs, hadoop_path = _resolve_path(spark, path)
    if not fs.rename(hadoop_path, _resolve_path(spark, new_path)[1]):
        raise OSError(f"Could not rename {path} to {new_path}.")


def move_files(spark: SparkSession, folder: str, target: str, prefix: str) -> None:
    """Move the files in `folder` to `target`, prepending `prefix` to each name."""
    for name in children(spark, folder):
        rename(spark, f"{folder}/{name}", f"{target}/{prefix}{name}")


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Create or overwrite a small binary file."""
    fs, hadoop_path = _resolve_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(content)
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str | None:
    """Return the contents of a small text file, or None if it does not exist."""
    fs, hadoop_path = _resolve_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def get_shared_folder(spark: SparkSession) -> str:
    """The folder for working files that every executor can reach: `spark.checkpoint.dir`.

    Only a local session may leave that setting out; it then gets a temporary folder.
    """
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not context.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="reelhouse-"))
    return context.getCheckpointDir()


class WorkFolder:
    """A uniquely named scratch folder, located under the shared folder by default.

    It is owned by the run that created it, and is the only thing the library ever deletes.
    """

    def __init__(self, spark: SparkSession, purpose: str, parent: str | None = None):
        self._spark = spark
        self.path = f"{parent or get_shared_folder(spark)}/{purpose}-{uuid.uuid4().hex}"

    def remove(self) -> None:
        fs, hadoop_path = _resolve_path(self._spark, self.path)
        fs.delete(hadoop_path, True)

    def remove_at_exit(self) -> None:
        """Delete the folder when `one_run` or the application exits. It must already exist."""
        if (folders := _RUN_FOLDERS.get()) is not None:
            folders.append(self)
            return
        fs, hadoop_path = _resolve_path(self._spark, self.path)
        fs.deleteOnExit(hadoop_path)


@contextmanager
def one_run() -> Iterator[None]:
    """Delete the scratch folders registered during a run when the context exits.

    Use this for jobs that may be rerun indefinitely and return no intermediate results.
    """
    folders: list[WorkFolder] = []
    token = _RUN_FOLDERS.set(folders)
    try:
        yield
    finally:
        _RUN_FOLDERS.reset(token)
        for folder in folders:
            folder.remove()
