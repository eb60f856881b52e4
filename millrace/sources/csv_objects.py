"""Parse each CSV object using its own header, and validate it at the file level.

A *parsed* DataFrame has all input columns except ``body``, plus:

``header``        the unquoted fields of the first record
``records``       the raw data records; use :func:`millrace.functions.dialect.fields` to split one into fields
``fault``         the first error among ``bad_gzip``, ``empty``, ``open_quote`` and ``long_row``; null if valid
``first_bytes``   up to three leading bytes, enough to detect a byte order mark or gzip
``starts_blank``  whether a blank line precedes the header
``bad_utf8``      whether the object contains invalid UTF-8
``is_whole``      whether the row has all of the object's records; if not, metadata still describes the whole object
``piece``         the chunk's position within the object, increasing from 0
"""

from functools import partial

from pyspark.sql import DataFrame

from millrace.frames import with_column_evaluated_once
from millrace.functions import cells, dialect
from millrace.sources.csv_pieces import (
    FILE_TYPE,
    CHUNK_COLUMNS,
    read_file_chunks,
    stream_pieces,
)
from millrace.sources.objects import (
    PIECE_BYTES,
    explode_objects,
    is_listing,
    split_by_size,
)

# Assumed record size, used to split in-memory bodies by record count instead of by bytes.
_RECORD_BYTES = 128


def read_csv_objects(
    objects_df: DataFrame,
    gzip_condition: str | None = None,
    *,
    piece_bytes: int = PIECE_BYTES,
) -> DataFrame:
    """Parse a table of CSV bodies or a file listing. Malformed objects get a ``fault`` instead of failing the job.

    ``gzip_condition`` is a SQL predicate that selects compressed objects. By default, only listed files ending in
    ``.gz`` are treated as compressed. Objects with more than ``piece_bytes`` of text are parsed in chunks, and listed
    files of that size are split across tasks. Uncompressed bodies stay in the JVM and are not shuffled.
    """

    def stream_chunks(df: DataFrame) -> DataFrame:
        flagged_df = df.selectExpr("*", f"{gzip_condition} AS _gzipped")
        read_chunks = partial(stream_pieces, piece_bytes)
        return explode_objects(
            flagged_df, read_chunks, ["_gzipped"], CHUNK_COLUMNS
        ).drop("_gzipped")

    if is_listing(objects_df):
        gzip_condition = gzip_condition or "endswith(object_key, '.gz')"
        small_df, large_df = split_by_size(objects_df, piece_bytes)
        chunks_df = stream_chunks(small_df)
        if large_df is not None:
            chunks_df = chunks_df.unionByName(
                read_file_chunks(large_df, gzip_condition, piece_bytes)
            )
        return _parse_texts(_decode_chunks(chunks_df))
    uncompressed_df = (
        objects_df.filter(f"NOT ({gzip_condition})") if gzip_condition else objects_df
    )
    chunks_df = uncompressed_df.selectExpr(
        "*", "0 AS piece", f"CAST(NULL AS {FILE_TYPE}) AS _file"
    )
    if gzip_condition:
        chunks_df = chunks_df.unionByName(
            stream_chunks(objects_df.filter(gzip_condition))
        )
    return _parse_texts(_split_large_texts(_decode_chunks(chunks_df), piece_bytes))


def fold_columns(initial_expr: str, merge_expr: str) -> str:
    """Return SQL that aggregates each column of a valid parsed object to a single value, without a shuffle.

    ``initial_expr`` initializes the accumulator for the field at index ``_place``. For each record, ``merge_expr``
    combines the accumulator ``_seen`` with the value ``_cell``, which is null if the record has too few fields.
    """
    return f"""aggregate(records, transform(header, (_name, _place) -> {initial_expr}),
        (_columns, _record) -> zip_with(_columns, {dialect.fields("_record")}, (_seen, _cell) -> {merge_expr}))"""


def column_classes_expr() -> str:
    """Return SQL for the bitmask of cell classes in each column of a valid parsed object.

    Once a column is classified as text, its remaining cells are skipped.
    """
    merge_expr = (
        f"IF(_seen >= {cells.TEXT}, _seen, _seen | {cells.cell_class('_cell')})"
    )
    return fold_columns("0", merge_expr)


def column_counts_expr() -> str:
    """Like :func:`column_classes_expr`, but with a struct per field: ``classes`` and non-missing count ``n_values``."""
    # Pack the count above the four class bits of one integer to avoid allocating a struct per cell.
    merge_expr = (
        f"(_seen + 16) | IF(_seen & {cells.TEXT} > 0, 0, {cells.value_class('_cell')})"
    )
    packed_counts = fold_columns(
        "0L", f"IF({cells.is_missing('_cell')}, _seen, {merge_expr})"
    )
    return f"transform({packed_counts}, _tally -> struct(int(_tally % 16) AS classes, _tally DIV 16 AS n_values))"


def column_stats_expr() -> str:
    """Like :func:`column_classes_expr`, but with a struct per field: ``classes``, ``has_gap`` and ``most_bytes``."""
    # Pack all three into one integer, from low to high bits: classes, missing-value flag, maximum byte length.
    flags_expr = (
        f"_seen % 32 | IF(_seen & {cells.TEXT} > 0, 0, {cells.value_class('_cell')})"
    )
    merge_expr = f"greatest(_seen DIV 32, octet_length(_cell)) * 32 + ({flags_expr})"
    packed_stats = fold_columns(
        "0L", f"IF({cells.is_missing('_cell')}, _seen | 16, {merge_expr})"
    )
    unpack_expr = "struct(int(_seen % 16) AS classes, _seen & 16 > 0 AS has_gap, int(_seen DIV 32) AS most_bytes)"
    return f"transform({packed_stats}, _seen -> {unpack_expr})"


def record_blocks_expr(records_per_block: int) -> str:
    """Return SQL that splits ``records`` into arrays of at most ``records_per_block``, or null if there are none."""
    # Access records by index because slice scans the whole array on every call.
    last_index = f"least(_first + {records_per_block}, size(records)) - 1"
    block = f"transform(sequence(_first, {last_index}), _place -> records[_place])"
    blocks = f"transform(sequence(0, size(records) - 1, {records_per_block}), _first -> {block})"
    return f"IF(size(records) > 0, {blocks}, NULL)"


def _decode_chunks(chunks_df: DataFrame) -> DataFrame:
    """Decode ``body`` to ``_text`` and replace ``_file`` with ``_verdict``, a chunked object's validation result."""
    validation_expr = "IF(_file IS NULL, NULL, struct(_file.first_record, _file.fault, _file.most_fields))"
    flagged_df = chunks_df.selectExpr(
        "* EXCEPT (_file)",
        "coalesce(_file.first_bytes, substring(body, 1, 3)) AS first_bytes",
        f"coalesce(_file.starts_blank, {dialect.starts_with_blank_line('body')}) AS starts_blank",
        "coalesce(_file.bad_utf8, NOT is_valid_utf8(string(body)), false) AS bad_utf8",
        f"{validation_expr} AS _verdict",
    )
    body_without_bom = (
        f"IF(_verdict IS NULL AND {dialect.has_bom('body')}, substring(body, 4), body)"
    )
    return with_column_evaluated_once(
        flagged_df, "_text", dialect.text(body_without_bom)
    ).drop("body")


def _split_large_texts(texts_df: DataFrame, piece_bytes: int) -> DataFrame:
    """Split unchunked texts over ``piece_bytes`` and validate them by block. SQL lambdas bind reused subexpressions."""
    blocks = dialect.header_and_blocks("_text", max(piece_bytes // _RECORD_BYTES, 1))
    last_records = dialect.records("element_at(_blocks, -1)")
    has_unclosed_quote = (
        f"exists({last_records}, _record -> {dialect.ends_inside_quotes('_record')})"
    )
    max_field_count = f"array_max(transform({dialect.records('_block')}, _record -> {dialect.field_count('_record')}))"
    validation_expr = f"""struct(
        get({dialect.records("_blocks[0]")}, 0) AS first_record,
        IF({has_unclosed_quote}, 'open_quote', NULL) AS fault,
        array_max(transform(_blocks, _block -> {max_field_count})) AS most_fields)"""
    chunk = "struct(_number AS piece, IF(_number = 0, '', _block) AS _text, _judged AS _verdict)"
    chunks = f"transform(array({validation_expr}), _judged -> transform(_blocks, (_block, _number) -> {chunk}))[0]"
    split_expr = f"""IF(_verdict IS NULL AND octet_length(_text) > {piece_bytes},
        transform(array({blocks}), _blocks -> {chunks})[0], array(struct(piece, _text, _verdict)))"""
    return texts_df.selectExpr(
        "* EXCEPT (piece, _text, _verdict)", f"inline({split_expr})"
    )


def _parse_texts(texts_df: DataFrame) -> DataFrame:
    records_df = with_column_evaluated_once(
        texts_df, "_all", dialect.records("_text")
    ).selectExpr("* EXCEPT (_text)", "_verdict IS NULL AS is_whole")
    with_header_df = with_column_evaluated_once(
        records_df,
        "header",
        dialect.fields("IF(is_whole, get(_all, 0), _verdict.first_record)"),
    )
    fault = f"""CASE
        WHEN _verdict.fault IS NOT NULL THEN _verdict.fault
        WHEN header IS NULL THEN 'empty'
        WHEN NOT is_whole THEN IF(_verdict.most_fields > size(header), 'long_row', NULL)
        WHEN {dialect.ends_inside_quotes("element_at(_all, -1)")} THEN 'open_quote'
        WHEN exists(_all, _record -> {dialect.has_more_fields_than("_record", "size(header)")}) THEN 'long_row' END"""
    records = "IF(is_whole, slice(_all, 2, size(_all)), _all) AS records"
    return with_column_evaluated_once(with_header_df, "fault", fault).selectExpr(
        "* EXCEPT (_all, _verdict)", records
    )
