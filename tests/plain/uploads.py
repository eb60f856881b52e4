"""Reference implementations of the queries on ad hoc CSV uploads."""

from collections import Counter
from itertools import combinations, pairwise

from tests.plain.basics import (
    normalize_column_names,
    column_type,
    is_castable,
    group_by,
    kind,
    parse,
    non_missing_cells,
    table,
    value,
)


def _all(data_dir):
    versions = sorted(
        table(data_dir, "upload_objects"),
        key=lambda obj: (obj["uploaded_at"], obj["upload_id"]),
    )
    return [
        (obj, parse(obj["body"], obj["content_encoding"] == "gzip")) for obj in versions
    ]


def read_valid_uploads(data_dir):
    return [(obj, parsed) for obj, parsed in _all(data_dir) if parsed.fault is None]


def read_declared_types(data_dir):
    declarations = sorted(
        table(data_dir, "declared_types"), key=lambda row: row["declaration_id"]
    )
    latest_types = {
        (row["upload_id"], row["col_index"]): row["declared_type"]
        for row in declarations
    }
    supported_types = (
        "bigint",
        "double",
        "decimal",
        "boolean",
        "date",
        "timestamp",
        "string",
    )
    return {
        column_key: data_type
        for column_key, data_type in latest_types.items()
        if data_type in supported_types
    }


def _columns_by_name(parsed):
    return {
        name: parsed.column(col_index)
        for col_index, name in enumerate(normalize_column_names(parsed.header))
    }


def _group_by_object_key(uploads):
    return group_by(uploads, lambda upload: upload[0]["object_key"])


def object_shapes(data_dir):
    for obj, parsed in _all(data_dir):
        shape = (
            (None, None) if parsed.fault else (len(parsed.records), len(parsed.header))
        )
        yield obj["upload_id"], obj["object_key"], *shape, parsed.fault


def csv_header_names(data_dir):
    for obj, parsed in read_valid_uploads(data_dir):
        yield from (
            (obj["upload_id"], col_index, *names)
            for col_index, names in enumerate(
                zip(parsed.header, _columns_by_name(parsed))
            )
        )


def object_schemas(data_dir):
    for obj, parsed in read_valid_uploads(data_dir):
        for col_index, (name, cells) in enumerate(_columns_by_name(parsed).items()):
            n_values = len(non_missing_cells(cells))
            yield obj["upload_id"], col_index, name, column_type(cells), n_values, len(
                cells
            ) - n_values


def convert_each_object(data_dir):
    for key, (*_, (obj, parsed)) in _group_by_object_key(_all(data_dir)).items():
        if parsed.fault:
            yield key, obj["upload_id"], parsed.fault, None, None, None
        else:
            columns = _columns_by_name(parsed).values()
            n_null = sum(
                len(cells) - len(non_missing_cells(cells)) for cells in columns
            )
            yield key, obj["upload_id"], None, len(parsed.records), ",".join(
                map(column_type, columns)
            ), n_null


def inference_loss_audit(data_dir):
    for obj, parsed in read_valid_uploads(data_dir):
        for col_index, cells in enumerate(_columns_by_name(parsed).values()):
            data_type = column_type(cells)
            integers = [
                cell for cell in non_missing_cells(cells) if kind(cell) == "integer"
            ]
            n_zero_padded = sum(
                len(digits) > 1 and digits[0] == "0"
                for digits in (cell.strip(" +-") for cell in integers)
            )
            n_inexact = sum(
                data_type == "double" and int(cell) != float(cell) for cell in integers
            )
            if data_type in ("bigint", "double") and n_zero_padded + n_inexact:
                yield obj["upload_id"], col_index, data_type, len(
                    non_missing_cells(cells)
                ), n_zero_padded, n_inexact


def override_violations(data_dir):
    declared_types = read_declared_types(data_dir)
    for obj, parsed in read_valid_uploads(data_dir):
        for col_index, cells in enumerate(_columns_by_name(parsed).values()):
            if data_type := declared_types.get((obj["upload_id"], col_index)):
                invalid_cells = [
                    cell
                    for cell in non_missing_cells(cells)
                    if not is_castable(cell, data_type)
                ]
                yield obj["upload_id"], col_index, data_type, len(
                    non_missing_cells(cells)
                ), len(invalid_cells), (invalid_cells[0] if invalid_cells else None)


def schema_drift(data_dir):
    for versions in _group_by_object_key(read_valid_uploads(data_dir)).values():
        schemas = [
            (
                obj["upload_id"],
                {
                    name: column_type(cells)
                    for name, cells in _columns_by_name(parsed).items()
                },
            )
            for obj, parsed in versions
        ]
        for (old_id, old_schema), (new_id, new_schema) in pairwise(schemas):
            for name in old_schema | new_schema:
                if old_schema.get(name) != new_schema.get(name):
                    change = (
                        "added"
                        if name not in old_schema
                        else "dropped" if name not in new_schema else "retyped"
                    )
                    yield new_id, name, old_id, change, old_schema.get(
                        name
                    ), new_schema.get(name)


def duplicate_uploads(data_dir):
    def get_content_key(upload):
        return tuple(upload[1].header), frozenset(
            Counter(tuple(map(value, row)) for row in upload[1].rows).items()
        )

    for duplicates in group_by(
        [upload for upload in read_valid_uploads(data_dir) if upload[1].records],
        get_content_key,
    ).values():
        if len(duplicates) > 1:
            yield from (
                (
                    obj["upload_id"],
                    duplicates[0][0]["upload_id"],
                    len(duplicates),
                    len(parsed.records),
                )
                for obj, parsed in duplicates
            )


def components(nodes, edges):
    """Map each node to the set of nodes in its connected component."""
    component_by_node = {node: {node} for node in nodes}
    for src, dst in edges:
        if component_by_node[src] is not component_by_node[dst]:
            merged = component_by_node[src] | component_by_node[dst]
            component_by_node.update(dict.fromkeys(merged, merged))
    return component_by_node


def schema_families(data_dir):
    column_sets = {
        obj["upload_id"]: {field.strip(" ").lower() for field in parsed.header} - {""}
        for obj, parsed in read_valid_uploads(data_dir)
    }
    edges = [
        (a, b)
        for a, b in combinations(column_sets, 2)
        if 10 * len(column_sets[a] & column_sets[b])
        >= 7 * len(column_sets[a] | column_sets[b])
        > 0
    ]
    for upload_id, component in components(column_sets, edges).items():
        yield upload_id, min(component), len(component), len(
            set().union(*(column_sets[member] for member in component))
        )


def stream_type_widening(data_dir):
    upload_columns = [
        (obj, name, cells)
        for obj, parsed in read_valid_uploads(data_dir)
        for name, cells in _columns_by_name(parsed).items()
    ]
    for column_key, versions in group_by(
        upload_columns, lambda entry: (entry[0]["object_key"], entry[1])
    ).items():
        cells = [cell for _, _, version_cells in versions for cell in version_cells]
        yield *column_key, column_type(cells), len(versions), len(
            non_missing_cells(cells)
        ), versions[0][0]["uploaded_at"]
