"""Heuristic quality filtering: threshold rules compiled into a single pass of Spark SQL expressions.

The default thresholds follow Rae et al., "Scaling Language Models: Methods, Analysis & Insights from Training Gopher".
"""

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    concat,
    concat_ws,
    exists,
    flatten,
    get,
    greatest,
    inline,
    length,
    lit,
    lower,
    regexp_count,
    rtrim,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    try_divide,
    when,
)

from millrace.llm.words import STOP_WORDS, WORD, extract_words

_SYMBOL = r"[#*$%&|<>]"
_BULLET_LINE = r"\A\s*[-*•‣◦]\s"
_ELLIPSES = ("...", "…")

# Ratio metrics available to rules, as (numerator, denominator) count columns.
RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbol_ratio": ("n_symbols", "n_words"),
    "stop_word_ratio": ("n_stop_words", "n_words"),
    "repeat_word_ratio": ("n_repeat_words", "n_words"),
    "dup_line_ratio": ("n_dup_lines", "n_lines"),
    "dup_line_char_ratio": ("dup_line_chars", "line_chars"),
    "bullet_line_ratio": ("n_bullet_lines", "n_lines"),
    "ellipsis_line_ratio": ("n_ellipsis_lines", "n_lines"),
}


@dataclass(frozen=True)
class Rule:
    """Inclusive bounds on a count or one of the ``RATIOS``."""

    measure: str
    minimum: float = float("-inf")
    maximum: float = float("inf")

    def holds(self) -> Column:
        return col(self.measure).between(self.minimum, self.maximum)


DEFAULT_RULES = (
    Rule("n_words", minimum=50),
    Rule("mean_word_length", minimum=3, maximum=10),
    Rule("symbol_ratio", maximum=0.1),
    Rule("stop_word_ratio", minimum=0.04),
    Rule("repeat_word_ratio", maximum=0.5),
    Rule("dup_line_ratio", maximum=0.5),
    Rule("dup_line_char_ratio", maximum=0.3),
    Rule("bullet_line_ratio", maximum=0.9),
    Rule("ellipsis_line_ratio", maximum=0.3),
)


def apply_rules(
    docs: DataFrame,
    rules: Sequence[Rule] = DEFAULT_RULES,
    *,
    stop_words: Collection[str] = STOP_WORDS
) -> DataFrame:
    """Evaluate ``rules`` against each document, without a shuffle or Python UDFs.

    Returns ``doc_id``, the counts, the ``RATIOS``, ``failed_rules`` (measure names, in rule order) and ``kept``.
    Lines are split on line feeds and counted only if they contain a word. A duplicate line equals an earlier one.
    Repeat words are those in any word trigram that occurs more than once in the text, including its first occurrence.

    Rows are evaluated independently, so duplicate rows and rows with a null id each get a result. A null or empty text
    has counts of 0, and a ratio with a zero denominator is 0. The cost per text is that of sorting its words. Other
    columns are ignored.
    """
    doc_counts = docs.select(
        "doc_id", inline(array(_compute_counts(coalesce("text", lit("")), stop_words)))
    )
    ratios = {
        name: coalesce(try_divide(*count_cols), lit(0.0))
        for name, count_cols in RATIOS.items()
    }
    failures = array(*(when(~rule.holds(), rule.measure) for rule in rules)).cast(
        "array<string>"
    )
    return (
        doc_counts.withColumns(ratios)
        .withColumn("failed_rules", array_compact(failures))
        .withColumn("kept", size("failed_rules") == 0)
    )


def _compute_counts(text: Column, stop_words: Collection[str]) -> Column:
    def build_counts(tokenized: Column) -> Column:
        words = tokenized["words"]
        lines = tokenized["lines"]
        counts = {
            "n_words": size(words),
            "word_chars": _total_length(words),
            "n_symbols": regexp_count(text, lit(_SYMBOL)),
            "n_stop_words": size(
                F.filter(words, lambda word: lower(word).isin(sorted(stop_words)))
            ),
            "n_repeat_words": _repeated_trigram_words(words),
            "n_lines": size(lines),
            "line_chars": _total_length(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "dup_line_chars": _total_length(lines)
            - _total_length(array_distinct(lines)),
            "n_bullet_lines": size(
                F.filter(lines, lambda line: line.rlike(_BULLET_LINE))
            ),
            "n_ellipsis_lines": size(F.filter(lines, _ends_with_ellipsis)),
        }
        return struct(
            *(value.cast("long").alias(name) for name, value in counts.items())
        )

    non_blank_lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD))
    return _bind_once(
        struct(extract_words(text).alias("words"), non_blank_lines.alias("lines")),
        build_counts,
    )


def _repeated_trigram_words(words: Column) -> Column:
    """Count the words covered by repeated trigrams. Each trigram is encoded as its three words followed by its
    position, so sorting makes duplicates adjacent."""

    def count_repeated_words(trigrams: Column) -> Column:
        def get_duplicate_positions(trigram: Column, index: Column) -> Column:
            next_trigram = get(trigrams, index + 1)
            is_duplicate = substring_index(trigram, " ", 3) == substring_index(
                next_trigram, " ", 3
            )
            return when(
                is_duplicate,
                concat(_window_positions(trigram), _window_positions(next_trigram)),
            )

        return size(
            array_distinct(
                flatten(array_compact(transform(trigrams, get_duplicate_positions)))
            )
        )

    trigrams = transform(
        F.slice(words, 1, greatest(size(words) - 2, lit(0))),
        lambda word, index: concat_ws(
            " ", word, words[index + 1], words[index + 2], index.cast("string")
        ),
    )
    return _bind_once(sort_array(trigrams), count_repeated_words)


def _window_positions(trigram: Column) -> Column:
    start = substring_index(trigram, " ", -1).cast("int")
    return sequence(start, start + 2)


def _total_length(strings: Column) -> Column:
    return length(concat_ws("", strings))


def _ends_with_ellipsis(line: Column) -> Column:
    return exists(
        lit(list(_ELLIPSES)), lambda suffix: rtrim(line, lit(" \t\r")).endswith(suffix)
    )


def _bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Bind ``value`` to a lambda variable. If inlined in another lambda, it would be re-evaluated per element."""
    return transform(array(value), func)[0]
