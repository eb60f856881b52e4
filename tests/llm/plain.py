"""Brute-force, pure Python reference implementations of the corpus operators. Texts are passed as a dict keyed by id."""

import hashlib
import os
import re
import struct
import zlib
from collections import Counter
from fractions import Fraction
from itertools import combinations, cycle, groupby

from tokenizers import Tokenizer


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sliding_windows(sequence, length):
    return [
        sequence[start : start + length] for start in range(len(sequence) - length + 1)
    ]


def sha256(content):
    return hashlib.sha256(content).hexdigest()


def tokenizer_path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def source_targets(sizes, weights=(3, 1, 2), total_ratio=1.5, max_epochs=2):
    uncapped_weights = dict(
        zip(sorted(sizes, key=lambda source: (source is None, source)), cycle(weights))
    )
    targets = {}
    while uncapped_weights:
        remaining = Fraction(total_ratio) * sum(sizes.values()) - sum(targets.values())
        shares = {
            source: remaining * weight / sum(uncapped_weights.values())
            for source, weight in uncapped_weights.items()
        }
        capped_sources = [
            source
            for source, share in shares.items()
            if share > max_epochs * sizes[source]
        ]
        if not capped_sources:
            return targets | shares
        for source in capped_sources:
            targets[source] = max_epochs * sizes[source]
            del uncapped_weights[source]
    return targets


def token_records(rows):
    tokenizer = Tokenizer.from_file(tokenizer_path("word_bpe_49k.json"))
    offset = 0
    for doc_id, text in sorted((doc_id, text or "") for doc_id, text in rows):
        token_ids = tokenizer.encode(text, add_special_tokens=False).ids + [2]
        yield doc_id, offset, len(token_ids), zlib.crc32(
            struct.pack(f"<{len(token_ids)}I", *token_ids)
        )
        offset += len(token_ids)


def shingles(text, shingle_size):
    lowered = tuple(word.encode().lower() for word in words(text))
    return (
        set(sliding_windows(lowered, min(shingle_size, len(lowered))))
        if lowered
        else set()
    )


def connected_components(nodes, edges):
    parents = {node: node for node in nodes}

    def find_root(node):
        while parents[node] != node:
            node = parents[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parents[high] = low
    return {node: find_root(node) for node in nodes}


def near_duplicates(texts, shingle_size):
    shingle_sets = {
        doc_id: shingles(text, shingle_size) for doc_id, text in texts.items()
    }

    def is_similar(left, right):
        min_size, max_size = sorted([len(left), len(right)])
        return (
            min_size
            and 5 * min_size >= 4 * max_size
            and 9 * len(left & right) >= 4 * (min_size + max_size)
        )

    roots = connected_components(
        shingle_sets,
        (
            pair
            for pair in combinations(shingle_sets, 2)
            if is_similar(*map(shingle_sets.get, pair))
        ),
    )
    return [
        (doc_id, len(shingle_sets[doc_id]), root, root == doc_id)
        for doc_id, root in roots.items()
    ]


def without_repeated_bytes(texts, window):
    """Yield (id, retained bytes, original byte count, removed byte count, removed spans) for each document."""
    contents = {doc_id: (text or "").encode() for doc_id, text in texts.items()}
    ngram_counts = Counter(
        ngram
        for content in contents.values()
        for ngram in sliding_windows(content, window)
    )
    for doc_id, content in contents.items():
        starts = [
            start
            for start, ngram in enumerate(sliding_windows(content, window))
            if ngram_counts[ngram] > 1
        ]
        retained, spans = _remove_spans(content, starts, window)
        yield doc_id, bytes(retained), len(content), len(content) - len(retained), spans


def without_repeated_passages(texts, window):
    """Yield (id, retained text, original word count, removed word count, removed spans) for each document."""
    first_occurrences = {}
    for doc_id in sorted(texts):
        doc_words = tuple(words(texts[doc_id]))
        starts = [
            start
            for start, ngram in enumerate(sliding_windows(doc_words, window))
            if first_occurrences.setdefault(ngram, (doc_id, start)) != (doc_id, start)
        ]
        retained, spans = _remove_spans(doc_words, starts, window)
        yield doc_id, " ".join(retained), len(doc_words), len(doc_words) - len(
            retained
        ), spans


def quality_counts(text):
    doc_words = tuple(words(text))
    counts = Counter(sliding_windows(doc_words, 3))
    retained, _ = _remove_spans(
        doc_words,
        [
            start
            for start, ngram in enumerate(sliding_windows(doc_words, 3))
            if counts[ngram] > 1
        ],
        3,
    )
    lines = [line for line in (text or "").split("\n") if words(line)]
    n_symbols = sum(map((text or "").count, "#*$%&|<>"))
    return (
        len(doc_words),
        sum(map(len, doc_words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(doc_words) - len(retained),
    )


def archived_pages(html_by_id):
    first_id_by_payload = {}
    for page_id in sorted(html_by_id):
        payload = (html_by_id[page_id] or "").encode()
        first_id = (
            first_id_by_payload.setdefault(payload, page_id)
            if len(payload) >= 100
            else page_id
        )
        record_fields = (
            ("response", None) if first_id == page_id else ("revisit", first_id)
        )
        yield page_id, len(payload), sha256(payload), *record_fields


def _remove_spans(sequence, starts, window):
    mask = bytearray(len(sequence))
    for start in starts:
        mask[start : start + window] = b"\1" * window
    runs = (
        list(indices)
        for is_removed, indices in groupby(range(len(sequence)), mask.__getitem__)
        if is_removed
    )
    return [item for item, is_removed in zip(sequence, mask) if not is_removed], [
        (run[0], run[-1] + 1) for run in runs
    ]
