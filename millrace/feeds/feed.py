"""Read multiple CSV objects that share a header as a single table."""

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, expr

from millrace.functions import dialect
from millrace.functions.cells import MISSING, MISSING_TOKENS, type_name, null_if_missing
from millrace.functions.headers import normalize_name, unique_names
from millrace.functions.sql import identifier, literal, literals
from millrace.operators.inference import apply_types
from millrace.sinks.tables import ROWS_PER_TASK
from millrace.sources.csv_objects import (
    column_stats_expr,
    read_csv_objects,
    record_blocks_expr,
)
from millrace.sources.folders import list_objects
from millrace.sources.objects import PIECE_BYTES, is_listing
from millrace.storage import get_input_locations, materialize

# Up to this many records, processing them in one task is faster than redistributing them with a shuffle.
_STRAGGLER_MIN_ROWS = 50_000

_TOTALS_EXPRS = (
    "coalesce(sum(IF(accepted, n_records, 0)), 0) AS n_rows",
    "count_if(piece = 0 AND accepted) AS n_objects",
    "count_if(piece = 0 AND NOT accepted) AS n_rejected",
    "coalesce(max(IF(fault IS NULL, n_in_task, 0)), 0) AS most_in_task",
)


@dataclass(frozen=True)
class FeedTotals:
    """Counts of accepted rows, accepted and rejected objects, and the estimated max rows in a single-task object."""

    n_rows: int
    n_objects: int
    n_rejected: int
    most_in_task: int


@dataclass(frozen=True)
class ColumnStats:
    """A column's cell class bitmask, whether it has missing values, and its maximum value length in UTF-8 bytes."""

    classes: int = MISSING
    has_gap: bool = False
    most_bytes: int = 0


class Feed:
    """A set of CSV objects keyed by ``object_key``, backed by a table of object bodies or a file listing.

    An object is *accepted* if it has no fault and its header exactly matches the feed's. All other objects are
    rejected in full and reported by :meth:`rejected`; data is never truncated or shifted to fit the schema. If
    ``header`` is omitted, the most common header among well-formed objects is used.

    The header, types, totals and rejections are all derived from an inventory with one metadata row per object,
    which is built lazily in a single pass over the data.
    """

    def __init__(
        self,
        objects: DataFrame,
        header: Sequence[str] | None = None,
        *,
        piece_bytes: int = PIECE_BYTES,
    ):
        self.spark = objects.sparkSession
        self.parsed = read_csv_objects(objects, piece_bytes=piece_bytes)
        self._objects = objects
        self._given_header = header
        self._inventory: DataFrame | None = None
        self._totals: FeedTotals | None = None

    @classmethod
    def at(
        cls,
        spark: SparkSession,
        location: str,
        header: Sequence[str] | None = None,
        *,
        piece_bytes: int = PIECE_BYTES,
    ) -> "Feed":
        """Create a feed from a file, directory tree or glob. Files ending in ``.gz`` are decompressed."""
        return cls(list_objects(spark, location), header, piece_bytes=piece_bytes)

    @cached_property
    def inputs(self) -> list[str]:
        """The feed's input locations, which jobs must not write to."""
        return get_input_locations(self._objects)

    @cached_property
    def header(self) -> list[str]:
        if self._given_header is not None:
            return list(self._given_header)
        headers = (
            self._take_inventory(classify=True)
            .filter("fault IS NULL AND piece = 0")
            .groupBy("header")
            .count()
        )
        most_common = headers.orderBy(desc("count"), "header").first()
        if most_common is None:
            raise ValueError("The feed has no sound CSV file to take a header from")
        return most_common.header

    @cached_property
    def columns(self) -> list[str]:
        return unique_names(self.header)

    @property
    def verdict(self) -> str:
        """Validation status expression over :attr:`parsed`: the fault if any, else ``wrong_header`` or ``accepted``."""
        return f"coalesce(fault, IF(header = array({literals(self.header)}), 'accepted', 'wrong_header'))"

    def cells(self, *keep_cols: str) -> DataFrame:
        """Return one row per accepted record: the object's ``keep_cols``, then the raw strings (null if empty)."""
        return self.text_rows(*keep_cols, tokens=())

    def text_rows(
        self, *keep_cols: str, tokens: Collection[str] = MISSING_TOKENS
    ) -> DataFrame:
        """Like :meth:`cells`, but also convert the missing-value ``tokens`` to null."""
        df = self.parsed.filter(f"{self.verdict} = 'accepted'").select(
            *keep_cols, "records"
        )
        indices = {name: str(i) for i, name in enumerate(self.columns)}
        return _split_fields(self._evened_out(df), keep_cols).selectExpr(
            *keep_cols, *_field_projections(indices, tokens)
        )

    def rows_and_verdicts(
        self, *keep_cols: str, tokens: Collection[str] = MISSING_TOKENS
    ) -> DataFrame:
        """Return :meth:`text_rows` with a null ``_verdict``, plus one status-only row per object, in a single pass."""
        validated = self.parsed.selectExpr(
            *keep_cols, "piece", f"{self.verdict} AS _verdict", "records"
        )
        records = "concat(IF(piece = 0, array(string(NULL)), array()), IF(_verdict = 'accepted', records, array()))"
        projections = _field_projections(
            {name: str(i) for i, name in enumerate(self.columns)}, tokens
        )
        fields = _split_fields(
            validated.withColumn("records", expr(records)), [*keep_cols, "_verdict"]
        )
        return fields.selectExpr(
            *keep_cols, "IF(_fields IS NULL, _verdict, NULL) AS _verdict", *projections
        )

    def rows_by_name(self, columns: Sequence[str]) -> DataFrame:
        """Return ``object_key`` and the string ``columns`` for records of all well-formed objects, accepted or not.

        Name matching ignores surrounding spaces and ASCII case, and uses the first occurrence of a duplicate name.
        Absent columns and missing values are null. Column indices are resolved once per object.
        """
        indices = ", ".join(
            f"int(array_position(_names, {normalize_name(literal(name))})) - 1"
            for name in columns
        )
        resolved = (
            self.parsed.filter("fault IS NULL")
            .selectExpr(
                "object_key",
                "records",
                f"transform(header, _name -> {normalize_name('_name')}) AS _names",
            )
            .selectExpr("object_key", "records", f"array({indices}) AS _places")
        )
        projections = _field_projections(
            {name: f"_places[{i}]" for i, name in enumerate(columns)}
        )
        return _split_fields(
            self._evened_out(resolved), ["object_key", "_places"]
        ).selectExpr("object_key", *projections)

    def typed_rows(self, overrides: Mapping[str, str] | None = None) -> DataFrame:
        """Return the accepted records, cast to types inferred from all of them or declared in ``overrides``."""
        overrides = overrides or {}
        if unknown := set(overrides) - set(self.columns):
            raise ValueError(f"The feed has no columns called {sorted(unknown)}")
        inferred = self.inferred_types() if len(overrides) < len(self.columns) else {}
        return apply_types(self.text_rows(), inferred, overrides)

    def inferred_types(self) -> dict[str, str]:
        """Infer the type of each column from all accepted records."""
        return {
            name: type_name(stats.classes) for name, stats in self.column_facts.items()
        }

    @cached_property
    def column_facts(self) -> dict[str, ColumnStats]:
        """Per-column statistics over all accepted records."""
        # Every object has a row at column index 0, so the same job also computes the totals.
        explode_expr = (
            "posexplode(IF(accepted, measures, array(NULL))) AS (place, seen)"
        )
        by_column = (
            self._checked(classify=True).selectExpr("*", explode_expr).groupBy("place")
        )
        aggs = "bit_or(seen.classes)", "bool_or(seen.has_gap)", "max(seen.most_bytes)"
        stats = [ColumnStats()] * len(self.columns)
        for i, classes, has_missing, max_bytes, *totals in by_column.agg(
            *map(expr, aggs + _TOTALS_EXPRS)
        ).collect():
            if classes is not None:
                stats[i] = ColumnStats(classes, has_missing, max_bytes)
            if i == 0:
                self._totals = FeedTotals(*totals)
        return dict(zip(self.columns, stats))

    def totals(self) -> FeedTotals:
        if self._totals is None:
            self._totals = FeedTotals(
                *self._checked().selectExpr(*_TOTALS_EXPRS).first()
            )
        return self._totals

    def shape(self) -> DataFrame:
        """Return a single row with the counts of rows, columns, accepted objects and rejected objects."""
        totals = self._checked().selectExpr(*_TOTALS_EXPRS)
        return totals.selectExpr(
            "n_rows", f"{len(self.header)}L AS n_cols", "n_objects", "n_rejected"
        )

    def rejected(self) -> DataFrame:
        """Return the ``object_key`` and ``reason`` of every rejected object."""
        return (
            self._checked()
            .filter("piece = 0 AND NOT accepted")
            .selectExpr("object_key", f"{self.verdict} AS reason")
        )

    def require_all_accepted(self) -> None:
        """Raise ``ValueError`` if any object is rejected. Intended for all-or-nothing loads."""
        first_rejected = self.rejected().orderBy("object_key").first()
        if first_rejected is not None:
            raise ValueError(
                f"{first_rejected.object_key} cannot be loaded: {first_rejected.reason}"
            )

    def _take_inventory(self, classify: bool) -> DataFrame:
        if self._inventory is None or (
            classify and "measures" not in self._inventory.columns
        ):
            # Pieces of an in-table body are equal in size and stay in one task; pieces of a large file are distributed.
            n_in_task = f"size(records) * {'1L' if is_listing(self._objects) else '(piece + 1L)'} AS n_in_task"
            projections = [
                "object_key",
                "piece",
                "header",
                "fault",
                "size(records) AS n_records",
                n_in_task,
            ]
            if classify:
                projections.append(
                    f"IF(fault IS NULL, {column_stats_expr()}, NULL) AS measures"
                )
            self._inventory = materialize(self.parsed.selectExpr(*projections))
        return self._inventory

    def _checked(self, classify: bool = False) -> DataFrame:
        is_accepted = f"{self.verdict} = 'accepted' AS accepted"
        return self._take_inventory(classify).selectExpr("*", is_accepted)

    def _evened_out(self, objects: DataFrame) -> DataFrame:
        """Repartition skewed records, but only if an existing inventory shows an object would cause a straggler."""
        if self._inventory is None:
            return objects
        totals = self.totals()
        parallelism = self.spark.sparkContext.defaultParallelism
        if totals.most_in_task <= max(
            _STRAGGLER_MIN_ROWS, 2 * totals.n_rows // parallelism
        ):
            return objects
        blocks = objects.withColumn(
            "records", expr(f"explode({record_blocks_expr(1000)})")
        )
        return blocks.repartition(max(parallelism, totals.n_rows // ROWS_PER_TASK))


def text_schema(header: Sequence[str]) -> str:
    """Return a DDL schema with a string column for each header field."""
    return ", ".join(f"{identifier(name)} string" for name in unique_names(header))


def _split_fields(parsed: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
    records = parsed.selectExpr(*keep_cols, "explode(records) AS _record")
    return records.selectExpr(*keep_cols, f"{dialect.fields('_record')} AS _fields")


def _field_projections(
    indices: Mapping[str, str], tokens: Collection[str] = MISSING_TOKENS
) -> list[str]:
    return [
        f"{null_if_missing(f'get(_fields, {index})', tokens)} AS {identifier(name)}"
        for name, index in indices.items()
    ]
