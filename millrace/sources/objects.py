"""Work with stored objects as DataFrame rows.

Every job accepts objects in one of two forms: a table that holds each object's bytes in a ``body`` column,
or a listing from :func:`millrace.sources.folders.list_objects`, whose ``path`` is opened by the task that needs
it. Filters and joins on a listing therefore never shuffle file content.
"""

from collections.abc import Callable, Iterable, Sequence

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from millrace.frames import flat_map_objects
from millrace.operators.skew import measure
from millrace.storage import TaskFileSystem

# Maximum size of CSV text parsed as one row. Parsing takes about ten times as much memory.
PIECE_BYTES = 4 << 20

# Partition sizing: the target input size per task, and the estimated cost of opening a file in bytes.
_BYTES_PER_TASK = 64 << 20
_OPEN_COST_BYTES = 64 << 10


def is_listing(objects: DataFrame) -> bool:
    return "body" not in objects.columns


def open_objects(
    objects: DataFrame, func: Callable[..., tuple], inputs: Sequence[str], outputs: str
) -> DataFrame:
    """Add the ``outputs`` columns computed by ``func(file, *inputs)``. A null body is opened as an empty file."""
    return explode_objects(objects, lambda *args: [func(*args)], inputs, outputs)


def explode_objects(
    objects: DataFrame,
    func: Callable[..., Iterable[tuple]],
    inputs: Sequence[str],
    outputs: str,
) -> DataFrame:
    """Like :func:`open_objects`, but emit one row for each tuple that ``func`` yields."""
    from_listing = is_listing(objects)
    task_fs = TaskFileSystem(objects.sparkSession)

    def process_object(source, *args):
        with (
            task_fs.open(source) if from_listing else pa.BufferReader(source or b"")
        ) as file:
            yield from func(file, *args)

    return flat_map_objects(
        objects,
        process_object,
        ["path" if from_listing else "body", *inputs],
        outputs,
        drop=["body"],
    )


def split_by_size(
    listing: DataFrame, max_bytes: int
) -> tuple[DataFrame, DataFrame | None]:
    """Return the files up to ``max_bytes``, repartitioned for reading, and the larger ones (None if there are none)."""
    is_large = f"(n_bytes > {max_bytes})"
    read_cost = f"IF({is_large}, 0, n_bytes + {_OPEN_COST_BYTES})"
    n_large, total_cost = listing.selectExpr(
        f"count_if({is_large})", f"sum({read_cost})"
    ).first()
    return repartition_reads(listing.filter(f"NOT {is_large}"), total_cost), (
        listing.filter(is_large) if n_large else None
    )


def repartition_reads(reads: DataFrame, total_bytes: int | None) -> DataFrame:
    """Repartition ``reads`` (one row per read) into enough partitions for ``total_bytes`` of input."""
    parallelism = reads.sparkSession.sparkContext.defaultParallelism
    return reads.repartition(max(parallelism, (total_bytes or 0) // _BYTES_PER_TASK))


def repartition_listing(objects: DataFrame) -> DataFrame:
    """Repartition a listing according to its total read cost. A table with a ``body`` column is returned unchanged."""
    if not is_listing(objects):
        return objects
    return repartition_reads(
        objects, objects.selectExpr(f"sum(n_bytes + {_OPEN_COST_BYTES})").first()[0]
    )


def select_objects(
    objects: DataFrame, selection: DataFrame, join_key: str
) -> tuple[DataFrame, int]:
    """Join ``objects`` with ``selection``, shuffling as few bodies as possible.

    ``selection`` must be unique on ``join_key`` and either materialized or cheap to recompute. Its row count is also
    returned. A small selection is broadcast. Otherwise a key-only scan finds the source files that contain selected
    objects. The other files are pruned, and fully selected files skip the shuffle unless ``selection`` adds columns.
    """
    n_selected, is_small = measure(selection)
    if is_small:
        return objects.join(broadcast(selection), join_key), n_selected
    try:
        file_path = objects.metadataColumn("_metadata")["file_path"]
    except AnalysisException:
        return objects.join(selection.hint("merge"), join_key), n_selected
    flagged = objects.select(join_key, file_path.alias("file")).join(
        selection.selectExpr(join_key, "true AS is_wanted"), join_key, "left"
    )
    file_counts = flagged.groupBy("file").agg(
        expr("count(is_wanted) AS n_wanted"), expr("count(*) AS n_objects")
    )
    passthrough_files, join_files = [], []
    for row in file_counts.filter("n_wanted > 0").collect():
        (
            passthrough_files
            if row.n_wanted == row.n_objects and selection.columns == [join_key]
            else join_files
        ).append(row.file)
    joined = objects.filter(file_path.isin(join_files)).join(
        selection.hint("merge"), join_key
    )
    return (
        joined.unionByName(
            objects.filter(file_path.isin(passthrough_files)), allowMissingColumns=True
        ),
        n_selected,
    )
