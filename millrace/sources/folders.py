"""List a file, a directory tree or a glob as a DataFrame.

Spark's own file index keeps the whole listing in one process and hides empty files, which a validator has to
report. Here tasks walk the tree and the listing stays distributed.
"""

import re
from collections import deque
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fnmatch import fnmatchcase
from functools import reduce
from itertools import batched

import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from millrace.functions.sql import literal
from millrace.storage import LISTED_LOCATION, Location, TaskFileSystem, materialize

_ENTRY_DDL = (
    "object_key string, is_folder boolean, n_bytes bigint, modified_at timestamp_ntz"
)
_ENTRY_SCHEMA = pa.schema(
    {
        "object_key": pa.string(),
        "is_folder": pa.bool_(),
        "n_bytes": pa.int64(),
        "modified_at": pa.timestamp("us"),
    }
)
_ENTRIES_PER_BATCH = 10_000

_GLOB = re.compile(r"(?s)([^*?\[{]*)/([^/]*[*?\[{].*)")
_ALTERNATIVES = re.compile(r"(?s)(.*)\{([^{}]*)\}(.*)")


def list_objects(
    spark: SparkSession,
    location: str,
    *,
    folders: Sequence[str] | None = None,
    folders_per_task: int = 64,
) -> DataFrame:
    """Return one row per file at or below ``location``: ``object_key, path, n_bytes, modified_at`` (UTC).

    Keys are relative to ``location``. If that path does not exist, it is treated as a glob supporting ``*``, ``?``,
    ``[a-z]`` and ``{a,b}``, and keys start at the first segment containing a wildcard. Files and directories whose
    names start with ``_`` or ``.`` are skipped. ``folders`` limits the walk to those subdirectories. A task that
    discovers more than ``folders_per_task`` directories returns the unvisited ones to be redistributed across tasks.
    """
    root, patterns = Location(spark, location), []
    if not root.exists() and (glob := _GLOB.fullmatch(root.uri)):
        root = Location(spark, f"{glob[1]}/")
        patterns = glob[2].split("/")
    if not root.exists() or (patterns and root.is_file()):
        raise FileNotFoundError(f"There is nothing at {location}")
    if root.is_file():
        base, _, name = root.uri.rpartition("/")
        describe = _DirectoryWalker(TaskFileSystem(spark), base).describe
        files = materialize(
            _parallelize_keys(spark, [name]).mapInArrow(describe, _ENTRY_DDL)
        )
    else:
        base = root.uri.rstrip("/")
        start_keys = (
            [""] if folders is None else sorted(filter(_is_visible_name, set(folders)))
        )
        files = _walk_tree(
            _parallelize_keys(spark, start_keys),
            _DirectoryWalker(TaskFileSystem(spark), base, patterns, folders_per_task),
        )
    if patterns and files.isEmpty():
        raise FileNotFoundError(f"No file matches {location}")
    path = expr(f"{literal(base)} || '/' || object_key").alias(
        "path", metadata={LISTED_LOCATION: root.uri}
    )
    return files.select("object_key", path, "n_bytes", "modified_at")


@dataclass(frozen=True)
class _DirectoryWalker:
    """Lists the files for the keys assigned to a task. Each of the ``patterns`` filters the names at one depth."""

    store: TaskFileSystem
    base: str
    patterns: Sequence[str] = ()
    budget: int = 0

    def describe(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = self.store.resolve(self.base)
        return _to_record_batches(
            _make_entry(key, filesystem.get_file_info(f"{root}/{key}"))
            for key in _keys(batches)
        )

    def descend(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _to_record_batches(self._entries(deque(_keys(batches))))

    def _entries(self, queue: deque[str]) -> Iterator[tuple]:
        filesystem, root = self.store.resolve(self.base)
        if filesystem.get_file_info(root).type != arrow_fs.FileType.Directory:
            # Fail fast: an empty listing would make a conversion overwrite its target with an empty table.
            raise FileNotFoundError(f"This executor cannot reach {self.base}")
        n_assigned_left, n_discovered = len(queue), 0
        while queue and (n_assigned_left > 0 or n_discovered <= self.budget):
            folder, n_assigned_left = queue.popleft(), n_assigned_left - 1
            for child in _list_visible_children(filesystem, f"{root}/{folder}"):
                key = f"{folder}/{child.base_name}" if folder else child.base_name
                if not all(map(_matches_glob, key.split("/"), self.patterns)):
                    continue
                if child.is_file:
                    yield _make_entry(key, child)
                else:
                    queue.append(key)
                    n_discovered += 1
        yield from ((folder, True, None, None) for folder in queue)


def _parallelize_keys(spark: SparkSession, keys: Sequence[str]) -> DataFrame:
    """Build a DataFrame of start keys from an RDD, so that Spark has no size estimate for it.

    With a local relation, Spark would assume everything derived from the keys is equally small and broadcast it.
    """
    return spark.createDataFrame(
        spark.sparkContext.parallelize(list(zip(keys)), 1), "object_key string"
    )


def _walk_tree(unvisited: DataFrame, walker: _DirectoryWalker) -> DataFrame:
    listings = []
    while True:
        entries = materialize(unvisited.mapInArrow(walker.descend, _ENTRY_DDL))
        listings.append(entries.filter("NOT is_folder"))
        unvisited = entries.filter("is_folder").select("object_key")
        if unvisited.isEmpty():
            return reduce(DataFrame.union, listings)
        unvisited = unvisited.repartition(
            unvisited.sparkSession.sparkContext.defaultParallelism
        )


def _list_visible_children(
    filesystem: arrow_fs.FileSystem, path: str
) -> Iterator[arrow_fs.FileInfo]:
    try:
        children = filesystem.get_file_info(
            arrow_fs.FileSelector(path, allow_not_found=True)
        )
    except NotADirectoryError:
        children = []
    return (child for child in children if _is_visible_name(child.base_name))


def _is_visible_name(name: str) -> bool:
    return bool(name) and "/" not in name and not name.startswith(("_", "."))


def _matches_glob(name: str, pattern: str) -> bool:
    if match := _ALTERNATIVES.fullmatch(pattern):
        return any(
            _matches_glob(name, match[1] + option + match[3])
            for option in match[2].split(",")
        )
    return fnmatchcase(name, pattern.replace("[^", "[!"))


def _keys(batches: Iterator[pa.RecordBatch]) -> Iterator[str]:
    return (key for batch in batches for key in batch["object_key"].to_pylist())


def _make_entry(key: str, file_info: arrow_fs.FileInfo) -> tuple:
    return key, False, file_info.size, file_info.mtime


def _to_record_batches(entries: Iterator[tuple]) -> Iterator[pa.RecordBatch]:
    for batch in batched(entries, _ENTRIES_PER_BATCH):
        yield pa.record_batch(
            [list(column) for column in zip(*batch)], schema=_ENTRY_SCHEMA
        )
