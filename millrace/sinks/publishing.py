"""Replace an output directory only after the new output is complete.

New output is staged in a hidden directory next to the target. On success, the previous output is renamed to
``.<name>.replaced-<id>`` and the staging directory replaces it. A failed run therefore leaves the previous output
intact, and a run only ever deletes its own staging directory. Every output contains a ``_millrace`` marker file.
A non-empty target without the marker is rejected, so a mistyped path cannot move unrelated files.
"""

import logging
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from millrace.storage import Location, check_no_overlap

log = logging.getLogger(__name__)

MARKER_FILE = "_millrace"


@contextmanager
def publishing(
    spark: SparkSession,
    target: str,
    inputs: Iterable[str] = (),
    *,
    commits_itself: bool = False,
) -> Iterator[str]:
    """Yield a directory for the output that will replace ``target``. The target must not overlap any ``inputs``.

    Set ``commits_itself`` for writers with their own commit protocol, such as Spark's. If the target does not exist
    yet, they write to it directly. This avoids the rename, which is a copy on object stores.
    """
    check_no_overlap(spark, target, inputs)
    location = Location(spark, target)
    if location.exists():
        _check_target_ownership(spark, location)
    elif commits_itself:
        yield _write_marker(spark, location.uri)
        return
    parent, _, name = location.uri.rpartition("/")
    with Location(spark, f"{parent}/").draft_folder(name) as staging_dir:
        yield _write_marker(spark, staging_dir)
        _promote_staged_output(
            location, staging_dir, f"{parent}/.{name}.replaced-{uuid.uuid4().hex[:12]}"
        )
    spark.catalog.refreshByPath(location.uri)


def _check_target_ownership(spark: SparkSession, location: Location) -> None:
    if location.is_file():
        raise ValueError(f"The target {location.uri} is a file")
    if not (
        Location(spark, f"{location.uri}/{MARKER_FILE}").exists() or location.is_empty()
    ):
        raise ValueError(
            f"The target {location.uri} holds files that are not earlier output"
        )


def _write_marker(spark: SparkSession, output_dir: str) -> str:
    Location(spark, f"{output_dir}/{MARKER_FILE}").write(b"")
    return output_dir


def _promote_staged_output(
    location: Location, staging_dir: str, backup_dir: str
) -> None:
    if not location.exists():
        location.rename(staging_dir, location.uri)
        return
    location.rename(location.uri, backup_dir)
    try:
        location.rename(staging_dir, location.uri)
    except BaseException:
        location.rename(backup_dir, location.uri)
        raise
    log.info("The earlier output of %s is now at %s", location.uri, backup_dir)
