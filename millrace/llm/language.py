"""Span-level language identification for mixed-language text.

A word's scripts determine its candidate languages, which are scored by a naive Bayes model over hashed character
n-grams. Viterbi decoding then finds the best sequence of languages for a text's words, with a penalty for each
language switch. The model is trained on labelled texts and has a fixed size per language.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from millrace.llm.arrays import (
    to_list_array,
    change_mask,
    ngram_hashes,
    lengths_to_offsets,
    slice_text_batches,
)
from millrace.llm.scripts import NO_LETTER, SCRIPTS, classify_scripts
from millrace.llm.word_arrays import Words

UNDETERMINED = "und"
MAX_LANGUAGES = 256

_PREDICTIONS_SCHEMA = "doc_id long, lang_pred string, score double, spans array<struct<start:int,end:int,lang:string>>"

_NGRAM_LENGTHS = (1, 2, 4)
_BUCKETS = 1 << 17
# Interpolation weight of the all-language background distribution in each language's n-gram distribution.
_SMOOTHING = 0.01
# Minimum fraction of a language's letters that a script must account for to count as used by that language.
_SCRIPT_SHARE = 0.02
# Maximum penalty, in nats, that one word can contribute against a language, unless its script excludes the language.
_MAX_EVIDENCE = 8.0
_EXCLUDED_SCORE = -100.0
# Text bytes per slice. Divided by the number of languages, since every word is scored for every language.
_SCORING_SLICE_BYTES = 16 << 20
_COUNTING_SLICE_BYTES = 4 << 20


@dataclass(frozen=True)
class LanguageModel:
    """N-gram log probabilities and script usage, with one row per entry in ``languages`` (most frequent first)."""

    languages: list[str]
    log_probabilities: np.ndarray
    uses_script: np.ndarray

    def score(self, chars: "_Spelling") -> np.ndarray:
        """Return a language-by-word matrix of log likelihoods, relative to each word's best language."""
        position_scores = np.zeros(
            (len(self.languages), len(chars.scripts)), np.float32
        )
        for positions, buckets in chars.grams():
            for row, log_probabilities in zip(position_scores, self.log_probabilities):
                row[positions] += log_probabilities[buckets]
        scores = np.add.reduceat(position_scores, chars.starts, axis=1) / len(
            _NGRAM_LENGTHS
        )

        script_bits = np.where(
            chars.scripts >= 0, np.int32(1) << chars.scripts.clip(0), 0
        )
        language_bits = self.uses_script @ (1 << np.arange(len(SCRIPTS)))
        is_candidate = (
            language_bits[:, None] & np.bitwise_or.reduceat(script_bits, chars.starts)
        ) > 0
        scores -= scores.max(
            axis=0, where=is_candidate, initial=np.finfo(np.float32).min / 2
        )
        # Words with no candidate language, such as numbers, score 0 for every language.
        return np.where(
            is_candidate, scores.clip(-_MAX_EVIDENCE), _EXCLUDED_SCORE
        ) * is_candidate.any(axis=0)


def fit_languages(examples: DataFrame) -> LanguageModel:
    """Fit a model on the full ``text`` of every row with a non-null ``lang``. Rows are not deduplicated.

    N-gram counts are pre-aggregated before the shuffle, and a fixed number of counts per language is collected. Raises
    ``ValueError`` for more than ``MAX_LANGUAGES`` labels. Labels whose texts contain no letters are dropped.
    """
    labelled = examples.select("lang", "text").filter("lang IS NOT NULL")
    labels = [
        row.lang for row in labelled.select("lang").distinct().take(MAX_LANGUAGES + 1)
    ]
    if len(labels) > MAX_LANGUAGES:
        raise ValueError(f"There are more than {MAX_LANGUAGES} languages")
    partial_counts = labelled.mapInArrow(
        _count_features, "lang string, feature long, n long"
    )
    totals = (
        partial_counts.groupBy("lang", "feature").agg(F.sum("n").alias("n")).toArrow()
    )
    counts = np.zeros((len(labels), _BUCKETS + len(SCRIPTS)))
    rows = pc.index_in(totals["lang"], pa.array(labels, totals["lang"].type))
    counts[rows.to_numpy(), totals["feature"].to_numpy()] = totals["n"].to_numpy()

    n_letters = counts[:, _BUCKETS:].sum(axis=1)
    order = sorted(
        np.flatnonzero(n_letters), key=lambda row: (-n_letters[row], labels[row])
    )
    ngrams, scripts = (
        part / part.sum(axis=1, keepdims=True)
        for part in np.split(counts[order], [_BUCKETS], axis=1)
    )
    background = (ngrams.sum(axis=0) + 1 / _BUCKETS) / (len(order) + 1)
    log_probabilities = np.log(
        (1 - _SMOOTHING) * ngrams + _SMOOTHING * background
    ).astype(np.float32)
    return LanguageModel(
        [labels[row] for row in order], log_probabilities, scripts >= _SCRIPT_SHARE
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, *, switch_penalty: float = 16.0
) -> DataFrame:
    """Predict the languages of each full text without a shuffle. Returns ``doc_id, lang_pred, score, spans``.

    ``spans`` are half-open word ranges with their ``lang``. ``lang_pred`` is the language with the most letters, and
    ``score`` is its fraction of all letters, weighting each span by its confidence. Ties go to the language that was
    more frequent in training. The same applies, with a low score, to texts in scripts that no language uses.

    Null texts and texts without letters get ``und`` with score 0 and no spans, as do all texts if the model is empty.
    Rows are labelled independently, so duplicate rows and rows with a null id each get a result. Other columns are
    ignored. Empty input returns no rows.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    slice_bytes = _SCORING_SLICE_BYTES // max(len(model.languages), 4)

    def predict_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches, slice_bytes):
            predictions = _predict_languages(
                batch["text"], broadcast_model.value, switch_penalty
            )
            yield pa.record_batch({"doc_id": batch["doc_id"]} | predictions)

    return docs.select(col("doc_id").cast("long"), "text").mapInArrow(
        predict_batches, _PREDICTIONS_SCHEMA
    )


def viterbi(scores: np.ndarray, lengths: np.ndarray, penalty: float) -> np.ndarray:
    """Decode the best state for each column of ``scores``, which concatenates sequences of the given ``lengths``.

    Decoding is vectorized across sequences. Columns are regrouped by time step, longest sequence first, so the active
    sequences at each step are a prefix of those at the previous step.
    """
    ranks = np.empty(len(lengths), np.int64)
    ranks[np.argsort(-lengths, kind="stable")] = np.arange(len(lengths))
    n_active = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
    offsets = lengths_to_offsets(n_active)
    columns = offsets[
        np.arange(lengths.sum()) - np.repeat(lengths_to_offsets(lengths)[:-1], lengths)
    ] + np.repeat(ranks, lengths)
    trellis = np.empty_like(scores)
    trellis[:, columns] = scores
    steps = list(zip(offsets.tolist(), n_active.tolist()))
    for (prev_start, _), (start, width) in zip(steps, steps[1:]):
        previous = trellis[:, prev_start : prev_start + width]
        trellis[:, start : start + width] += np.maximum(
            previous - previous.max(axis=0), -penalty
        )

    states = trellis.argmax(axis=0)
    should_keep_state = trellis >= trellis.max(axis=0) - penalty
    positions = np.arange(len(states))
    for (prev_start, _), (start, width) in reversed(list(zip(steps, steps[1:]))):
        next_states = states[start : start + width]
        previous = slice(prev_start, prev_start + width)
        np.copyto(
            states[previous],
            next_states,
            where=should_keep_state[next_states, positions[previous]],
        )
    return states[columns]


@dataclass(frozen=True)
class _Spelling:
    """A lowercased vocabulary as a flat array of code points. A space precedes each word and replaces non-letters."""

    code_points: np.ndarray
    scripts: np.ndarray
    starts: np.ndarray

    @classmethod
    def of(cls, vocabulary: pa.Array) -> "_Spelling":
        words = vocabulary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        text = b" ".join([b"", *words, b""]).decode(errors="replace").lower()
        code_points = np.frombuffer(text.encode("utf-32-le"), "<u4")
        scripts = classify_scripts(code_points)
        starts = np.flatnonzero(code_points == ord(" "))[:-1]
        return cls(
            np.where(scripts == NO_LETTER, ord(" "), code_points), scripts, starts
        )

    def per_place(self, word_values: np.ndarray) -> np.ndarray:
        return np.repeat(word_values, np.diff(self.starts, append=len(self.scripts)))

    def grams(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield start positions and buckets per length, for n-grams with at least one letter and no interior spaces."""
        is_letter = self.scripts != NO_LETTER
        for length in _NGRAM_LENGTHS:
            hashes = ngram_hashes(self.code_points, length)
            shifted = [is_letter[step : step + len(hashes)] for step in range(length)]
            positions = np.flatnonzero(
                np.all(shifted[1:-1], axis=0) & np.any(shifted, axis=0)
            )
            yield positions, (hashes[positions] % _BUCKETS).view(np.int64)


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count n-gram bucket and script occurrences per language. Script features are indexed after the buckets."""
    totals = {}
    for batch in slice_text_batches(batches, _COUNTING_SLICE_BYTES):
        for language in batch["lang"].unique().to_pylist():
            words = Words.of(batch["text"].filter(pc.equal(batch["lang"], language)))
            chars = _Spelling.of(words.vocabulary)
            weights = chars.per_place(np.bincount(words.ids))
            counts = totals.setdefault(language, np.zeros(_BUCKETS + len(SCRIPTS)))
            letter_positions = np.flatnonzero(chars.scripts >= 0)
            counts[_BUCKETS:] += np.bincount(
                chars.scripts[letter_positions], weights[letter_positions], len(SCRIPTS)
            )
            for positions, buckets in chars.grams():
                counts[:_BUCKETS] += np.bincount(buckets, weights[positions], _BUCKETS)
    for language, counts in totals.items():
        nonzero = np.flatnonzero(counts)
        yield pa.record_batch(
            {
                "lang": pa.repeat(language, len(nonzero)),
                "feature": nonzero,
                "n": counts[nonzero].astype(int),
            }
        )


def _predict_languages(
    texts: pa.Array, model: LanguageModel, penalty: float
) -> dict[str, pa.Array | np.ndarray]:
    words = Words.of(texts)
    labels = pa.array([*model.languages, UNDETERMINED])
    rows, starts, ends, languages, n_letters, confidence = _detect_spans(
        words, model, penalty
    )
    letter_counts, weighted_counts = np.zeros((2, len(texts), len(labels)))
    np.add.at(letter_counts, (rows, languages), n_letters)
    np.add.at(weighted_counts, (rows, languages), n_letters * confidence)
    totals = letter_counts.sum(axis=1)
    predictions = np.where(totals > 0, letter_counts.argmax(axis=1), len(labels) - 1)

    bounds = [
        (positions - words.offsets[rows]).astype(np.int32)
        for positions in (starts, ends)
    ]
    spans = pa.StructArray.from_arrays(
        [*bounds, labels.take(languages)], ["start", "end", "lang"]
    )
    has_letters = totals[rows] > 0
    return {
        "lang_pred": labels.take(predictions),
        "score": weighted_counts[np.arange(len(texts)), predictions]
        / np.maximum(totals, 1),
        "spans": to_list_array(
            spans.filter(has_letters),
            np.searchsorted(rows[has_letters], np.arange(len(texts) + 1)),
        ),
    }


def _detect_spans(
    words: Words, model: LanguageModel, penalty: float
) -> tuple[np.ndarray, ...]:
    """Return each span's row index, start and end word offsets, language, letter count and language posterior."""
    if not (len(words.ids) and model.languages):
        return tuple(np.zeros((6, 0), np.int64))
    chars = _Spelling.of(words.vocabulary)
    rows = words.rows()
    scores = model.score(chars).take(words.ids, axis=1)
    states = viterbi(scores, words.counts, penalty)
    starts = np.flatnonzero(change_mask(states) | change_mask(rows))
    letters_per_word = np.add.reduceat(chars.scripts >= 0, chars.starts, dtype=np.int64)
    span_scores = np.add.reduceat(scores, starts, axis=1, dtype=np.float64)
    likelihoods = np.exp(span_scores - span_scores.max(axis=0))
    posteriors = likelihoods[states[starts], np.arange(len(starts))] / likelihoods.sum(
        axis=0
    )
    n_letters = np.add.reduceat(letters_per_word[words.ids], starts)
    return (
        rows[starts],
        starts,
        np.append(starts[1:], len(rows)),
        states[starts],
        n_letters,
        posteriors,
    )
