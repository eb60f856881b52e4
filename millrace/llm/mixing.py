"""Mix the sources of a corpus to target weights, using only Spark SQL.

Each source's words are packed into fixed-length blocks. The number of slots per source is sampled for each output
shard, slots are mapped to blocks through a pseudorandom permutation, and the blocks are joined by index. The mix is
planned from word counts alone; texts are shuffled only when requested.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    asc,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    concat_ws,
    desc,
    expr,
    flatten,
    floor,
    greatest,
    inline,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from millrace.llm.tables import (
    repartition_by_keys,
    evaluate_once,
    no_broadcast,
    deduplicate_by_key,
    checkpoint_to_parquet,
    with_offsets,
)
from millrace.llm.words import extract_words
from millrace.operators.skew import broadcast_if_small

_DRAWS_PER_ROW = 1 << 16
_SWAP_STEPS = 48


@dataclass(frozen=True)
class Mixture:
    """A planned mix of sources.

    ``sizes`` holds each document's word count, and ``sources`` each source's size, weight and target. Each row of
    ``segments`` maps ``n_words`` words of ``doc_id``, beginning at word ``start``, to offset ``slot_start`` in ``slot``
    of ``shard``, for one ``epoch`` of the source.
    """

    docs: DataFrame
    sizes: DataFrame
    sources: DataFrame
    segments: DataFrame

    def usage(self) -> DataFrame:
        """Return ``doc_id, size, source_size, target, taken, source`` per document. ``taken`` is the number of words
        sampled, including repeats."""
        sampled_counts = self.segments.groupBy("doc_id").agg(
            F.sum("n_words").alias("taken")
        )
        return (
            _with_source(self.sizes, self.sources)
            .join(sampled_counts, "doc_id", "left")
            .selectExpr(
                "doc_id",
                "size",
                "source_size",
                "target",
                "coalesce(taken, 0L) AS taken",
                "source",
            )
        )

    def documents(self) -> DataFrame:
        """Return the document columns and ``epoch``, with one row per epoch that samples any part of the document.

        Fully sampled texts are unchanged. For partially sampled texts, the sampled words are joined by single spaces.
        """
        doc_epochs = self.segments.groupBy("doc_id", "epoch").agg(
            sort_array(collect_list(struct("start", "n_words"))).alias("_parts"),
            (F.sum("n_words") == F.max("size")).alias("_is_whole"),
        )
        # Look up words by index because, inside a lambda, slice scans the whole array on every call.
        positions = transform(
            "_parts",
            lambda part: sequence(part["start"], part["start"] + part["n_words"] - 1),
        )
        words = transform(flatten(positions), lambda position: col("_words")[position])
        return (
            self.docs.join(no_broadcast(doc_epochs), "doc_id")
            .select(
                "*",
                evaluate_once(when(~col("_is_whole"), extract_words("text"))).alias(
                    "_words"
                ),
            )
            .withColumn(
                "text",
                when(col("_is_whole"), col("text")).otherwise(concat_ws(" ", words)),
            )
            .select(*self.docs.columns, "epoch")
        )

    def blocks(self) -> DataFrame:
        """Return the mix as packed training blocks: ``shard, slot, source, words``."""
        doc_segments = self.segments.groupBy("doc_id").agg(
            collect_list(
                struct("shard", "slot", "slot_start", "start", "n_words")
            ).alias("parts")
        )
        segment = struct(
            "slot_start",
            F.slice("words", col("start") + 1, col("n_words")).alias("words"),
        )
        return (
            self.docs.select("doc_id", "source", "text")
            .join(no_broadcast(doc_segments), "doc_id")
            .select(
                "source", "parts", evaluate_once(extract_words("text")).alias("words")
            )
            .select("source", "words", inline("parts"))
            .select("shard", "slot", "source", segment.alias("piece"))
            .groupBy("shard", "slot", "source")
            .agg(flatten(sort_array(collect_list("piece"))["words"]).alias("words"))
        )


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float] | Sequence[float],
    *,
    total_ratio: float = 1.0,
    max_epochs: float = 4.0,
    block_words: int = 1024,
    shard_blocks: int = 4096,
    seed: int = 0,
    carry: Sequence[str] = (),
) -> Mixture:
    """Plan a mix of ``total_ratio`` times the corpus word count, allocated across ``source`` values by weight.

    ``weights`` is either a mapping from source to weight (omitted sources get 0) or a sequence that is cycled over the
    sources in name order. Each source is capped at ``max_epochs`` epochs, and any shortfall is redistributed to the
    others by weight. A source contributes its target rounded to a whole word, since its last slot is truncated to fit.
    Blocks are sampled without replacement within each epoch. Shards hold ``shard_blocks`` slots on average.
    The result is deterministic for given rows and ``seed``.

    Null is treated as a separate source and sorts last. Null and empty texts have size 0 and are never sampled; a long
    text spans multiple blocks. Rows with a null id are dropped, and the rest are deduplicated by id. Extra columns are
    read only if listed in ``carry``, for ``Mixture.documents``. An empty corpus produces an empty mix.
    """
    weight_values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if (
        not weight_values
        or min(*weight_values, total_ratio, max_epochs) < 0
        or min(block_words, shard_blocks) < 1
    ):
        raise ValueError(
            "A mix needs weights, no negative amounts, and blocks and shards of positive size"
        )
    docs = deduplicate_by_key(docs, "doc_id", "text", "source", *carry)
    sizes = checkpoint_to_parquet(
        docs.select(
            "doc_id", "source", F.size(extract_words("text")).cast("long").alias("size")
        ),
        "sizes",
    )
    targets = _with_targets(_weighted_sources(sizes, weights), total_ratio, max_epochs)
    sources, _ = broadcast_if_small(
        checkpoint_to_parquet(_with_quotas(targets, max_epochs, block_words), "sources")
    )
    slots = _assign_slots(
        _sample_shard_counts(sources, shard_blocks, seed), sources, block_words, seed
    )
    start = greatest("doc_start", "block_start")
    end = least(col("doc_start") + col("size"), "block_end")
    segments = (
        _pack_documents(sizes, sources, block_words, seed)
        .join(slots, ["source_no", "block"])
        .filter(start < end)
        .select(
            *("shard", "slot", "epoch", "doc_id", "size"),
            (start - col("block_start")).cast("int").alias("slot_start"),
            (start - col("doc_start")).cast("int").alias("start"),
            (end - start).cast("int").alias("n_words"),
        )
    )
    return Mixture(docs, sizes, sources, segments)


def permute_index(index: Column, size: Column, key: Column) -> Column:
    """Map ``index`` through the pseudorandom permutation of ``range(size)`` determined by ``key``.

    Uses the swap-or-not shuffle of Hoang, Morris and Rogaway, which needs no lookup table and supports any size.
    """

    def swap_or_not(position: Column, round_index: Column) -> Column:
        partner = pmod(pmod(xxhash64(key, round_index), size) - position, size)
        return when(
            xxhash64(key, round_index, greatest(position, partner)) < 0, partner
        ).otherwise(position)

    return aggregate(
        sequence(lit(1), lit(_SWAP_STEPS)), index.cast("long"), swap_or_not
    )


def _weighted_sources(
    sizes: DataFrame, weights: Mapping[str | None, float] | Sequence[float]
) -> DataFrame:
    if isinstance(weights, Mapping):
        weight_cases = (
            when(col("source").eqNullSafe(name), float(value))
            for name, value in weights.items()
        )
        weight = coalesce(*weight_cases, lit(0.0))
    else:
        weight = lit([float(value) for value in weights])[
            col("source_no") % len(weights)
        ]
    return (
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn(
            "source_no", row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
        )
        .withColumn("weight", weight)
    )


def _with_targets(
    sources: DataFrame, total_ratio: float, max_epochs: float
) -> DataFrame:
    """Add each source's target word count by non-iterative water-filling. Sources reach their cap in order of
    cap / weight. For each source, assume all earlier ones are capped and divide the remaining budget by the remaining
    weight. The maximum of these levels (words per unit of weight) is the correct one.
    """
    cap = col("source_size") * float(max_epochs)
    cap_per_weight = try_divide(cap, "weight")
    capped_words = (
        F.sum(cap).over(
            Window.orderBy(cap_per_weight.asc_nulls_last(), asc("source_no"))
        )
        - cap
    )
    remaining_weight = F.sum("weight").over(
        Window.orderBy(cap_per_weight.desc_nulls_first(), desc("source_no"))
    )
    budget = F.sum("source_size").over(Window.partitionBy()) * float(total_ratio)
    return (
        sources.withColumn(
            "level",
            coalesce(try_divide(budget - capped_words, remaining_weight), lit(0.0)),
        )
        .withColumn(
            "target",
            least(cap, F.max("level").over(Window.partitionBy()) * col("weight")),
        )
        .drop("level")
    )


def _with_quotas(sources: DataFrame, max_epochs: float, block_words: int) -> DataFrame:
    """Add each source's integer word quota, block and slot counts, and cumulative word and slot offsets."""
    size_expr = "greatest(source_size, 1)"
    return (
        sources.withColumn(
            "quota",
            least(F.round("target"), floor(col("source_size") * max_epochs)).cast(
                "long"
            ),
        )
        .withColumn(
            "n_blocks", expr(f"(source_size + {block_words - 1}) div {block_words}")
        )
        .withColumn(
            "n_slots",
            expr(
                f"(quota div {size_expr}) * n_blocks + ceil(quota % {size_expr} / {block_words})"
            ),
        )
        .withColumn(
            "words_before",
            expr("sum(source_size) OVER (ORDER BY source_no) - source_size"),
        )
        .withColumn(
            "slots_before", expr("sum(n_slots) OVER (ORDER BY source_no) - n_slots")
        )
    )


def _pack_documents(
    sizes: DataFrame, sources: DataFrame, block_words: int, seed: int
) -> DataFrame:
    """Pack each source's documents in random order, returning one row for each block that a document overlaps."""
    shuffled = sizes.filter("size > 0").withColumn(
        "turn", xxhash64(lit(seed), "doc_id")
    )
    doc_offsets = with_offsets(
        shuffled, [asc_nulls_last("source"), "turn", "doc_id"], col("size")
    )
    block_range_expr = f"sequence(doc_start div {block_words}, (doc_start + size - 1) div {block_words})"
    return (
        _with_source(doc_offsets, sources)
        .selectExpr("doc_id", "size", "source_no", "offset - words_before AS doc_start")
        .selectExpr("*", f"explode({block_range_expr}) AS block")
    )


def _sample_shard_counts(sources: DataFrame, shard_blocks: int, seed: int) -> DataFrame:
    """Sample the number of slots that each source fills in each shard.

    Each slot is assigned to a random shard independently. The counts are therefore multinomial: each shard matches
    the target proportions in expectation, while each source's total stays exact.
    """
    n_shards = max(
        1, math.ceil((sources.agg(F.sum("n_slots")).first()[0] or 0) / shard_blocks)
    )
    chunk_starts_expr = (
        f"explode(sequence(0L, n_slots - 1, {_DRAWS_PER_ROW}L)) AS first"
    )
    return (
        repartition_by_keys(
            sources.filter("n_slots > 0").selectExpr(
                "source_no", "n_slots", chunk_starts_expr
            ),
            "source_no",
            "first",
        )
        .selectExpr(
            "source_no",
            f"explode(sequence(first, least(first + {_DRAWS_PER_ROW}, n_slots) - 1)) AS trial",
        )
        .groupBy(
            "source_no",
            pmod(xxhash64(lit(seed), "source_no", "trial"), lit(n_shards)).alias(
                "shard"
            ),
        )
        .count()
    )


def _assign_slots(
    shard_counts: DataFrame, sources: DataFrame, block_words: int, seed: int
) -> DataFrame:
    """Number each source's slots across shards and assign each slot a block and a word range.

    Each epoch of a source uses its own permutation. A trailing partial block comes last in every epoch.
    """
    by_shard = repartition_by_keys(
        with_offsets(shard_counts, ["source_no", "shard"], col("count")), "shard"
    )
    slot_ranges = by_shard.join(sources, "source_no")
    index_in_epoch = col("turn")
    n_full_blocks = expr(f"source_size div {block_words}")
    key = xxhash64(lit(seed), "source_no", "epoch")
    remaining_words = (
        least("source_size", col("quota") - col("epoch") * col("source_size"))
        - index_in_epoch * block_words
    )
    shard_window = Window.partitionBy("shard").orderBy(
        xxhash64(key, index_in_epoch), "source_no", "epoch", "turn"
    )
    return (
        slot_ranges.selectExpr(
            "*",
            "explode(sequence(offset - slots_before, offset - slots_before + count - 1)) AS draw",
        )
        .withColumns(
            {
                "epoch": expr("int(draw div n_blocks)"),
                "turn": col("draw") % col("n_blocks"),
            }
        )
        .withColumn(
            "block",
            evaluate_once(
                when(
                    index_in_epoch < n_full_blocks,
                    permute_index(index_in_epoch, n_full_blocks, key),
                ).otherwise(index_in_epoch)
            ),
        )
        .withColumn("block_start", col("block") * block_words)
        .withColumn(
            "block_end", col("block_start") + least(lit(block_words), remaining_words)
        )
        .withColumn("slot", row_number().over(shard_window) - 1)
        .select(
            "shard", "slot", "source_no", "epoch", "block", "block_start", "block_end"
        )
    )


def _with_source(df: DataFrame, sources: DataFrame) -> DataFrame:
    renamed_sources = sources.withColumnRenamed("source", "source_name")
    return df.join(renamed_sources, col("source").eqNullSafe(col("source_name"))).drop(
        "source_name"
    )
