"""The lake and its catalog."""

import io
import math
from dataclasses import dataclass
from datetime import datetime
from functools import cache
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.parquet as pq

from tests.plain.basics import (
    column_names,
    column_type,
    grouped,
    numeric_range,
    parse,
    table,
    typed,
)


@dataclass
class File:
    key: str
    table: str
    folders: list[str]
    body: bytes
    modified_at: datetime
    header: list[str] | None = None
    types: dict[str, str] | None = None
    rows: list[dict] | None = None

    @property
    def spec(self):
        return "/".join(self.folders)

    @property
    def format(self):
        return "parquet" if self.key.endswith(".parquet") else "csv"

    @property
    def partition(self):
        return dict(map(_partition, self.folders))


def _partition(folder):
    name, equals, written = folder.partition("=")
    return name, (
        unquote(written) if equals and written != "__HIVE_DEFAULT_PARTITION__" else None
    )


def _spell(stored):
    if pa.types.is_list(stored):
        return f"array<{_spell(stored.value_type)}>"
    if pa.types.is_struct(stored):
        return f"struct<{','.join(f'{field.name}:{_spell(field.type)}' for field in stored)}>"
    if pa.types.is_decimal(stored):
        return f"decimal({stored.precision},{stored.scale})"
    names = {
        "int32": "int",
        "int64": "bigint",
        "bool": "boolean",
        "date32[day]": "date",
        "timestamp[us]": "timestamp_ntz",
    }
    return names.get(str(stored), str(stored))


def _read(file):
    if file.format == "parquet":
        try:
            content = pq.ParquetFile(io.BytesIO(file.body)).read(use_threads=False)
        except (pa.ArrowInvalid, OSError):
            return file
        file.types, file.rows = {
            field.name: _spell(field.type) for field in content.schema
        }, content.to_pylist()
    elif not (file.key.endswith(".csv") and file.body.startswith(b"\x1f\x8b")):
        content = parse(file.body, file.key.endswith(".gz"))
        if content.fault is None:
            names = column_names(content.header)
            file.header, file.rows = content.header, [
                dict(zip(names, row)) for row in content.rows
            ]
    return file


@cache
def files(data_dir):
    found = []
    for item in table(data_dir, "lake_objects"):
        key = item["object_key"]
        segments = key.split("/")
        is_hidden = any(segment.startswith(("_", ".")) for segment in segments)
        if (
            len(segments) > 1
            and not is_hidden
            and key.endswith((".csv", ".csv.gz", ".parquet"))
        ):
            found.append(
                _read(
                    File(
                        key,
                        segments[0],
                        segments[1:-1],
                        item["body"],
                        item["modified_at"],
                    )
                )
            )
    return found


def _error(own):
    if len({file.format for file in own}) > 1:
        return "mixed_formats"
    layouts = {tuple(_partition(folder)[0] for folder in file.folders) for file in own}
    if len(layouts) > 1 or any(
        "=" not in folder for file in own for folder in file.folders
    ):
        return "bad_layout"
    if any(file.rows is None for file in own):
        return "bad_file"
    typed_columns = {column for file in own for column in (file.types or {}).items()}
    if any(file.header != own[0].header for file in own) or len(typed_columns) > len(
        dict(typed_columns)
    ):
        return "schema_clash"


def tables(data_dir):
    return grouped(files(data_dir), lambda file: file.table)


def sound_tables(data_dir):
    return {name: own for name, own in tables(data_dir).items() if not _error(own)}


def partitions(own):
    return grouped(own, lambda file: file.spec)


def n_rows(own):
    return sum(len(file.rows or []) for file in own)


def column_types(own):
    if own[0].format == "parquet":
        return {
            name: data_type for file in own for name, data_type in file.types.items()
        }
    return {
        name: column_type([row[name] for file in own for row in file.rows])
        for name in column_names(own[0].header)
    }


def catalog_crawl(data_dir):
    for name, own in tables(data_dir).items():
        if _error(own):
            yield name, None, "", None, _error(own)
        else:
            yield from (
                (name, own[0].format, spec, n_rows(part), None)
                for spec, part in partitions(own).items()
            )


def catalog_columns(data_dir):
    for name, own in sound_tables(data_dir).items():
        for column, data_type in column_types(own).items():
            yield name, column, False, data_type, sum(
                file.format == "csv" or column in file.types for file in own
            )
        yield from (
            (name, column, True, "string", len(own)) for column in own[0].partition
        )


def crawler_runs(data_dir):
    found = tables(data_dir)
    sound = sound_tables(data_dir)
    for crawler in table(data_dir, "crawlers"):
        wanted = set(crawler["folders"] or []) - {None}
        good = [sound[name] for name in wanted & set(sound)]
        n_failed = len(wanted & set(found)) - len(good)
        status = (
            ("partial" if good else "failed")
            if n_failed
            else ("succeeded" if good else "empty")
        )
        totals = sum(len(partitions(own)) for own in good), sum(map(n_rows, good))
        yield crawler["crawler_name"], status, len(good), n_failed, len(
            wanted - set(found)
        ), *totals


def catalog_recrawl(data_dir):
    entries = table(data_dir, "catalog_entries")
    sound = sound_tables(data_dir)
    listed = {(entry["table_name"], entry["partition_spec"]) for entry in entries}
    foreign = {
        entry["table_name"]
        for entry in entries
        if entry["table_path"] != f"lake/{entry['table_name']}"
    }
    broken = set(tables(data_dir)) - set(sound)
    found = {
        (name, spec): n_rows(part)
        for name, own in sound.items()
        for spec, part in partitions(own).items()
    }
    for key in listed | set(found):
        if key[0] in foreign | broken:
            yield *key, "foreign" if key[0] in foreign else "kept", None
        else:
            yield *key, (
                "added"
                if key not in listed
                else "refreshed" if key in found else "dropped"
            ), found.get(key)


def catalog_view_query(data_dir):
    rows = [
        row | file.partition
        for file in sound_tables(data_dir).get("permits", [])
        for row in file.rows
    ]
    asked = [
        row
        for row in rows
        if row["year"] == "2024"
        and row["month"] in ("01", "02", "03", "04", "05", "06")
    ]
    for group, members in grouped(
        asked, lambda row: (row["month"], typed(row["approved"], "boolean"))
    ).items():
        units = [
            item
            for row in members
            if (item := typed(row["units"], "bigint")) is not None
        ]
        fees = [
            item for row in members if (item := typed(row["fee"], "double")) is not None
        ]
        yield *group, len(members), sum(units) if units else None, (
            math.fsum(fees) if fees else None
        )


def parquet_merged_read(data_dir):
    for file in sound_tables(data_dir).get("parcels", []):
        for row in file.rows:
            yield *map(
                row.get, ("parcel_id", "code", "acres", "zoning", "uses", "centre")
            ), file.partition["state"]


def lake_csv_to_parquet(data_dir):
    for name, own in sound_tables(data_dir).items():
        for column, data_type in (
            column_types(own).items() if own[0].format == "csv" else ()
        ):
            for spec, part in partitions(own).items():
                if values := [
                    typed(row[column], data_type) for file in part for row in file.rows
                ]:
                    counts = len(values), values.count(None)
                    yield name, spec, column, data_type, *counts, *numeric_range(
                        values, data_type
                    )


def lake_compaction(data_dir):
    for name, own in sound_tables(data_dir).items():
        for spec, part in partitions(own).items() if own[0].format == "parquet" else ():
            yield name, spec, len(part), sum(len(file.body) for file in part), n_rows(
                part
            ), min(n_rows(part), 1)


def partition_discovery(data_dir):
    for key, part in grouped(
        files(data_dir), lambda file: (file.table, file.spec)
    ).items():
        totals = (
            len(part),
            sum(len(file.body) for file in part),
            max(file.modified_at for file in part),
        )
        yield from (
            (*key, depth, *_partition(folder), *totals)
            for depth, folder in enumerate(part[0].folders)
        )


def mislabelled_files(data_dir):
    for file in files(data_dir):
        body = file.body
        claimed = {"parquet": "parquet", "gz": "gzip", "csv": "text"}[
            file.key.rpartition(".")[2]
        ]
        signs = {
            "empty": not body,
            "parquet": len(body) >= 12 and body[:4] == body[-4:] == b"PAR1",
            "cut_parquet": body[:4] == b"PAR1",
            "gzip": body[:2] == b"\x1f\x8b",
            "binary": b"\0" in body,
            "text": True,
        }
        found = next(name for name, applies in signs.items() if applies)
        if found != claimed:
            yield file.key, file.table, claimed, found, len(body)


def parquet_schema_conflicts(data_dir):
    for name, own in grouped(
        [file for file in files(data_dir) if file.types], lambda file: file.table
    ).items():
        for column in column_types(own):
            by_type = grouped(
                [file for file in own if column in file.types],
                lambda file: file.types[column],
            )
            for data_type, holders in by_type.items():
                if len(holders) < len(own):
                    first = min(
                        holders, key=lambda file: (file.modified_at, file.key.encode())
                    )
                    issue = "clash" if len(by_type) > 1 else "partial"
                    yield name, column, data_type, issue, len(holders), n_rows(
                        holders
                    ), first.key


def stream_catalog_update(data_dir):
    for key, part in grouped(
        files(data_dir), lambda file: (file.table, file.spec)
    ).items():
        n_unreadable = sum(file.rows is None for file in part)
        yield *key, len(part), n_unreadable, n_rows(part), max(
            file.modified_at for file in part
        )
