"""Incrementally merge source object inserts, updates and deletes into a converted feed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from millrace.feeds.feed import Feed, text_schema
from millrace.sinks.batches import BatchedOutput
from millrace.sources.objects import select_objects
from millrace.storage import materialize

_VERSION_EXPR = "struct(uploaded_at, change_id)"
_VERSIONS_SCHEMA = "object_key string, uploaded_at timestamp_ntz, change_id bigint"
_RETIRED_SCHEMA = "object_key string, written_in bigint"
_IGNORED_SCHEMA = "object_key string, change_id bigint, reason string"


class MergedFeed:
    """A merge-on-read table containing the rows of the latest version of each object.

    Versions are ordered by ``uploaded_at``, then ``change_id``, which is null for the initial load and sorts first.
    Deletes are stored as tombstone versions, so change notifications can be merged in any order.

    A merge never rewrites the table. It commits the rows of the new versions along with a list of the rows they
    supersede, so its cost scales with the size of the changes. :meth:`rows` filters out the superseded rows.
    """

    def __init__(self, spark: SparkSession, target: str, header: Sequence[str]):
        self._store = BatchedOutput(spark, target)
        self._header = header

    def load(self, objects: DataFrame) -> None:
        """Run the initial load. Each object must have an ``uploaded_at`` and a unique ``object_key``."""
        self._require_empty()
        feed = Feed(objects.selectExpr("*", "bigint(NULL) AS change_id"), self._header)
        output = "CASE WHEN _verdict IS NULL THEN 'rows' WHEN _verdict = 'accepted' THEN 'versions' ELSE 'rejected' END"
        rows = feed.rows_and_verdicts("object_key", "uploaded_at", "change_id")
        staged = self._store.stage_routed(
            0, rows.selectExpr("*", f"{output} AS output")
        )
        ignored = staged.filter("output = 'rejected'").selectExpr(
            "object_key", "change_id", "_verdict AS reason"
        )
        self._commit(ignored=ignored)

    def merge(self, notifications: DataFrame) -> bool:
        """Apply change notifications and return whether anything new was committed.

        Expects the columns ``change_id, object_key, uploaded_at, deleted, body``.
        """
        feed = Feed(notifications, self._header)
        statuses = _classify_objects(feed, f"IF(deleted, 'accepted', {feed.verdict})")
        new_versions = materialize(
            self._newer_than_stored(statuses.filter("reason = 'accepted'"))
        )
        rejected = (
            statuses.filter("reason <> 'accepted'").drop("uploaded_at").distinct()
        )
        ignored = rejected.join(self.ignored(), "change_id", "left_anti")
        if new_versions.isEmpty() and ignored.isEmpty():
            return False
        delivery_counts = (
            statuses.join(new_versions, "change_id", "left_semi")
            .groupBy("change_id")
            .count()
        )
        uploads = _deduplicate_notifications(
            notifications, materialize(delivery_counts)
        ).filter("NOT deleted")
        self._commit(
            rows=Feed(uploads, self._header).text_rows("object_key", "change_id"),
            versions=new_versions.drop("written_in"),
            retired=new_versions.filter("written_in IS NOT NULL").select(
                "object_key", "written_in"
            ),
            ignored=ignored,
        )
        return True

    def rows(self) -> DataFrame:
        """Return the current snapshot: ``object_key``, ``change_id`` and the feed's columns as strings."""
        written = self._store.read(
            "rows", f"object_key string, change_id bigint, {text_schema(self._header)}"
        )
        superseded = self._store.read("retired", _RETIRED_SCHEMA).selectExpr(
            "object_key", "written_in AS batch"
        )
        return written.join(superseded, ["object_key", "batch"], "left_anti").drop(
            "batch"
        )

    def ignored(self) -> DataFrame:
        """Return every rejected upload with its rejection reason."""
        return self._store.read("ignored", _IGNORED_SCHEMA).drop("batch")

    def compact_into(self, target: str) -> "MergedFeed":
        """Compact the table into a new ``target``, dropping superseded rows. The copy supports further merges."""
        compacted = MergedFeed(self._store.spark, target, self._header)
        compacted._require_empty()
        versions = self._store.read("versions", _VERSIONS_SCHEMA)
        latest = versions.groupBy("object_key").agg(
            expr(f"max({_VERSION_EXPR}) AS version")
        )
        compacted._commit(
            rows=self.rows(),
            versions=latest.select("object_key", "version.*"),
            ignored=self.ignored(),
        )
        return compacted

    def _require_empty(self) -> None:
        if self._store.committed():
            raise ValueError(f"{self._store.target} already has its first load")

    def _newer_than_stored(self, candidates: DataFrame) -> DataFrame:
        """Return each key's latest candidate if newer than any stored version, with the stored version's batch ID."""
        stored = self._store.read("versions", _VERSIONS_SCHEMA).selectExpr(
            "object_key", f"{_VERSION_EXPR} AS stored", "batch"
        )
        return (
            candidates.selectExpr("object_key", f"{_VERSION_EXPR} AS offered")
            .unionByName(stored, allowMissingColumns=True)
            .groupBy("object_key")
            .agg(
                F.max("offered").alias("offered"),
                F.max("stored").alias("stored"),
                F.max("batch").alias("written_in"),
            )
            .filter("offered IS NOT NULL AND (stored IS NULL OR offered > stored)")
            .select("object_key", "offered.*", "written_in")
        )

    def _commit(self, **outputs: DataFrame) -> None:
        batch_id = self._store.next_batch()
        self._store.stage(batch_id, outputs)
        self._store.commit(batch_id)


def _classify_objects(feed: Feed, status_expr: str) -> DataFrame:
    objects = feed.parsed.filter("piece = 0")
    return materialize(
        objects.selectExpr(
            "object_key", "uploaded_at", "change_id", f"{status_expr} AS reason"
        )
    )


def _deduplicate_notifications(
    notifications: DataFrame, counts: DataFrame
) -> DataFrame:
    """Return one notification per ``change_id`` in ``counts``, shuffling only those with a ``count`` above 1."""
    unique, _ = select_objects(
        notifications, counts.filter("count = 1").drop("count"), "change_id"
    )
    duplicates, n_duplicates = select_objects(
        notifications, counts.filter("count > 1").drop("count"), "change_id"
    )
    return (
        unique.unionByName(duplicates.dropDuplicates(["change_id"]))
        if n_duplicates
        else unique
    )
