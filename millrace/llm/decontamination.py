"""Detect benchmark items in a corpus, even with substituted numbers, names and units. Uses only Spark SQL.

Texts are normalized to templates: lowercase tokens, with a typed placeholder (slot) for each number, name and unit.
Sliding windows over the corpus and benchmark templates are joined on their hashes, and aligned windows form a match.
A match counts if its slot values are substituted consistently, as when a question is repeated with new values. A window
that is mostly slots is too generic as a template and must match verbatim.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    broadcast,
    coalesce,
    col,
    collect_set,
    count_distinct,
    explode,
    expr,
    initcap,
    inline,
    least,
    lit,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    size,
    sort_array,
    struct,
    substring_index,
    transform,
    when,
    xxhash64,
    zip_with,
)

from millrace.llm.tables import deduplicate_by_key, checkpoint_to_parquet
from millrace.llm.words import STOP_WORDS

# Numbers written as words.
_NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen
    eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion
    """.split()
# Units of length, mass, volume, time, currency and other quantities, one category per line.
_UNITS = """
    mm cm m km meter meters metre metres kilometer kilometers inch inches foot feet ft yard yards mile miles
    mg g kg gram grams kilogram kilograms ton tons ounce ounces oz pound pounds lb lbs
    ml liter liters litre litres gallon gallons cup cups pint pints
    second seconds minute minutes hour hours day days week weeks month months year years
    cent cents dollar dollars euro euros yen rupee rupees
    percent degree degrees mph kph watt watts volt volts
    """.split()
# Like stop words, these often start a sentence, so capitalization does not make them names.
_SENTENCE_STARTERS = """
    how what when where which who why if an he she they we you his her their there then each after before
    find solve compute calculate suppose given let does do did can will
    """.split()
_NON_NAME_WORDS = sorted({*STOP_WORDS, *_SENTENCE_STARTERS, *_NUMBER_WORDS, *_UNITS})

# A token is a name of up to four words, a number in digits or words, or any other run of letters.
_WORD = r"\p{L}[\p{L}\p{M}]*+"
_WORD_END = r"(?![\p{L}\p{M}])"
_CAPITALISED = r"\p{Lu}\p{M}*+\p{Ll}[\p{L}\p{M}]*+"
_NAME_PART = rf"(?!(?iu:{'|'.join(_NON_NAME_WORDS)}){_WORD_END}){_CAPITALISED}"
_MULTIWORD_NAME = rf"(?={_CAPITALISED} \p{{Lu}}){_NAME_PART}(?: {_NAME_PART}){{1,3}}+"
_NUMBER_WORD = rf"(?i:{'|'.join(_NUMBER_WORDS)}){_WORD_END}"
_NUMBER = rf"(?:[0-9]++(?:[.,][0-9]++)*+|{_NUMBER_WORD})(?: {_NUMBER_WORD}){{0,7}}+"
_TOKEN = rf"(?=[\p{{L}}0-9])(?:{_MULTIWORD_NAME}|{_NUMBER}|{_WORD})"
# Any run of whitespace or hyphens other than a single space.
_IRREGULAR_SEPARATOR = r"[\s-]{2,}+|[\x09-\x0D-]"
_SEPARATOR_AFTER_WORD = r"(?<=[\p{L}\p{M}])[^\p{L}\p{M}0-9]++"

# Broadcast threshold, in distinct window hashes (8 bytes each). Larger sets use a shuffle join.
_BROADCAST_WINDOWS = 4_000_000


def flag_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Flag documents that leak benchmark items. Returns ``doc_id``, ``contaminated``, the leaked ``item_ids``, and the
    maximum ``n_matched`` and ``n_changed`` over those leaks. See ``find_matches`` for both metrics and the options.

    Null or empty texts are never flagged, and an empty benchmark flags nothing. Long texts are not truncated. Rows
    with a null id are dropped, and the rest are deduplicated by id. Other columns are ignored.
    """
    docs = deduplicate_by_key(docs, "doc_id", "text")
    leaks = (
        find_matches(docs, benchmark, **options)
        .filter("is_leak")
        .groupBy("doc_id")
        .agg(
            sort_array(collect_set("item_id")).alias("item_ids"),
            F.max("n_matched").alias("n_matched"),
            F.max("n_changed").alias("n_changed"),
        )
    )
    return (
        docs.select("doc_id")
        .join(leaks, "doc_id", "left")
        .selectExpr(
            "doc_id",
            "n_matched IS NOT NULL AS contaminated",
            "coalesce(item_ids, array()) AS item_ids",
            "coalesce(n_matched, 0L) AS n_matched",
            "coalesce(n_changed, 0L) AS n_changed",
        )
    )


def find_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    window: int = 8,
    min_literals: int = 4,
    min_tokens: int = 13,
    broadcast_windows: int = _BROADCAST_WINDOWS,
) -> DataFrame:
    """Find template window matches between documents (unique by id) and benchmark items (``item_id, text``).

    Returns ``doc_id, item_id, start`` (the token offset where the item would begin), ``n_matched`` (tokens in shared
    windows), ``n_changed`` (slots with a different value), ``is_consistent`` and ``is_leak``.

    Slots are consistent if each item value always maps to the same replacement and distinct names stay distinct.
    A leak covers ``min_tokens`` tokens or half the item, either with consistent substitutions or verbatim.
    A multiword name or number is one token. An item shorter than ``window`` is matched in full. A window with fewer
    than ``min_literals`` non-placeholder tokens must match verbatim, since any numeric table would match it otherwise.
    Duplicate items count once, and items with fewer than ``min_literals`` tokens never match.
    """
    items = checkpoint_to_parquet(
        _item_windows(benchmark, window, min_literals), "benchmark-windows"
    )
    join_keys = items.select(
        size("item_values").alias("length"),
        explode(array("hash", "shape")).alias("hash"),
    )
    lengths, n_hashes = join_keys.agg(
        collect_set("length"), count_distinct("hash")
    ).first()
    hashes = join_keys.select("hash").distinct()
    hash_lookup = (
        broadcast(hashes) if n_hashes <= broadcast_windows else hashes.hint("merge")
    )
    candidates = (
        _document_windows(docs, sorted(lengths) or [window])
        .join(hash_lookup, "hash", "left_semi")
        .withColumn("values", _lowercase_tokens(col("tokens")))
        .select(
            "doc_id",
            "at",
            "values",
            explode(array("hash", xxhash64("values"))).alias("hash"),
        )
        .join(hash_lookup, "hash", "left_semi")
    )
    return _evaluate_matches(candidates.join(items, "hash"), min_tokens)


def _build_templates(df: DataFrame, *columns: str) -> DataFrame:
    """Select ``columns`` plus ``tokens`` and their ``template``, which holds one hash per literal or placeholder.

    Both are emitted by a generator expression so that Catalyst does not recompute them in downstream steps.
    """

    def hash_token(token: Column, lower: Column) -> Column:
        return xxhash64(coalesce(_placeholder(token, lower), lower).cast("binary"))

    def with_template(tokens: Column) -> Column:
        return struct(
            tokens.alias("tokens"),
            zip_with(tokens, _lowercase_tokens(tokens), hash_token).alias("template"),
        )

    tokens = regexp_extract_all(
        regexp_replace(coalesce("text", lit("")), _IRREGULAR_SEPARATOR, " "),
        lit(_TOKEN),
        0,
    )
    return df.select(*columns, inline(transform(array(tokens), with_template)))


def _placeholder(token: Column, lower: Column) -> Column:
    """Return the token's placeholder type, or null for a literal."""
    return (
        when(
            (token < "A") | substring_index(lower, " ", 1).isin(_NUMBER_WORDS),
            "<number>",
        )
        .when(lower.isin(_UNITS), "<unit>")
        .when(
            (token != lower)
            & token.rlike(rf"\A{_CAPITALISED}")
            & ~lower.isin(_NON_NAME_WORDS),
            "<name>",
        )
    )


def _document_windows(docs: DataFrame, lengths: list[int]) -> DataFrame:
    templates = _build_templates(docs, "doc_id").select(
        "*", explode(lit(lengths)).alias("length")
    )
    return _explode_windows(templates, "doc_id")


def _item_variants(benchmark: DataFrame) -> DataFrame:
    """Expand each item into its original text and the formatting variants that produce a different template.

    Lowercasing hides names, stripping punctuation merges adjacent names, and title case turns other words into names.
    """
    text = regexp_replace("text", _IRREGULAR_SEPARATOR, " ")
    variants = [
        text,
        F.lower(text),
        regexp_replace(text, _SEPARATOR_AFTER_WORD, " "),
        initcap(text),
    ]
    exploded = benchmark.select(
        "item_id", posexplode(array(*variants)).alias("form", "text")
    )
    return exploded.withColumn("is_headline", col("form") == len(variants) - 1)


def _item_windows(benchmark: DataFrame, window: int, min_literals: int) -> DataFrame:
    """Build item windows with a template hash, ``shape``, and a join key, ``hash`` (the template or verbatim hash)."""
    templates = _build_templates(
        _item_variants(benchmark), "item_id", "is_headline"
    ).withColumns(
        {"length": least(size("tokens"), lit(window)), "item_tokens": size("tokens")}
    )
    requires_verbatim = col("is_headline") | (
        size("slots") - size(array_compact("slots")) < min_literals
    )
    return (
        _explode_windows(
            templates.filter(col("item_tokens") >= min_literals),
            "item_id",
            "item_tokens",
            "is_headline",
        )
        .withColumnRenamed("hash", "shape")
        .withColumn("item_values", _lowercase_tokens(col("tokens")))
        .withColumn("slots", zip_with("tokens", "item_values", _placeholder))
        .withColumn(
            "hash",
            when(requires_verbatim, xxhash64("item_values")).otherwise(col("shape")),
        )
        .select(
            "hash",
            "shape",
            "item_id",
            "item_tokens",
            col("at").alias("item_at"),
            "item_values",
            "slots",
        )
        .distinct()
    )


def _explode_windows(templates: DataFrame, *columns: str) -> DataFrame:
    return (
        templates.filter("size(tokens) >= length")
        .selectExpr("*", "explode(sequence(0, size(tokens) - length)) AS at")
        .selectExpr("*", "xxhash64(slice(template, at + 1, length)) AS hash")
        .selectExpr(*columns, "at", "hash", "slice(tokens, at + 1, length) AS tokens")
    )


def _evaluate_matches(shared_windows: DataFrame, min_tokens: int) -> DataFrame:
    """Aggregate the tokens of aligned windows and check slot consistency. Each group is bounded by its item's length."""
    aligned = shared_windows.selectExpr(
        *("doc_id", "item_id", "item_tokens", "item_at", "at - item_at AS start"),
        "values = item_values AS is_verbatim",
        "posexplode(arrays_zip(slots, item_values, values)) AS (step, token)",
    ).selectExpr(
        *(
            "doc_id",
            "item_id",
            "item_tokens",
            "start",
            "is_verbatim",
            "item_at + step AS place",
        ),
        *("token.slots AS slot", "token.item_values AS old", "token.values AS new"),
    )
    matches = aligned.groupBy("doc_id", "item_id", "start").agg(
        expr(f"least({min_tokens}, max(item_tokens) / 2) AS n_needed"),
        expr("bigint(size(collect_set(place))) AS n_matched"),
        expr("size(collect_set(place) FILTER (WHERE is_verbatim)) AS n_verbatim"),
        expr("bigint(size(collect_set(place) FILTER (WHERE old <> new))) AS n_changed"),
        expr(
            "collect_set(struct(old, new)) FILTER (WHERE slot IS NOT NULL) AS fillings"
        ),
        expr("collect_set(struct(old, new)) FILTER (WHERE slot = '<name>') AS names"),
    )
    return matches.selectExpr(
        *("doc_id", "item_id", "start", "n_matched", "n_changed"),
        "size(array_distinct(fillings.old)) = size(fillings) AND size(array_distinct(names.new)) = size(names)"
        " AS is_consistent",
        "IF(is_consistent, n_matched, n_verbatim) >= n_needed AS is_leak",
    )


def _lowercase_tokens(tokens: Column) -> Column:
    return transform(tokens, lambda token: F.lower(token))
