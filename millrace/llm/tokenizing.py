"""Turning batches of texts into token ids with a ready-made vocabulary file of the ``tokenizers`` library."""

import os
import string
from array import array
from functools import cached_property
from itertools import batched, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from millrace.llm.arrays import bytes_of
from millrace.llm.word_arrays import Words

_CACHED_WORDS = 1 << 19
_LONGEST_CACHED_WORD = 64
_STRINGS_PER_CALL = 64
_PROBE_TEXT = f" It's 12\tred,\n\nripe  McIntosh apples...\r\n{'a'.join(string.punctuation)} {string.ascii_letters}"


class TextEncoder:
    """A tokenizer that is read where the job starts and broadcast, so executors need no copy of its file.

    ``by_word`` is for tokenizers that fold case, drop white space, and part a word from the punctuation after it.
    Texts are then cut at those places, and each distinct word is encoded once and remembered, up to a fixed number
    in each Python worker. A word of ASCII letters needs no more preparing and goes straight to the subword model.
    That is several times faster and gives the same ids. A tokenizer for which it visibly does not is refused.
    """

    def __init__(self, path: str, *, by_word: bool = False):
        self._definition = Path(path).read_text(encoding="utf-8")
        self._by_word = by_word
        self._known: dict[str, bytes] = {}
        tokenizer = self._load()
        self.n_ids = max(tokenizer.get_vocab().values()) + 1
        added = " ".join(
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        )
        self._marks = "".join(mark for mark in string.punctuation if mark not in added)
        probe = f"{_PROBE_TEXT} {added}"
        words = _separate_punctuation(pa.array([probe]), self._marks)[0].as_py().split()
        if by_word and _encode_texts(tokenizer, [probe]) != [
            b"".join(_encode_words(tokenizer, words))
        ]:
            raise ValueError(f"{path} cannot be applied word by word")

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """The ids of each whole text, with no special tokens added. A null has none."""
        if self._by_word:
            words = Words.of(_separate_punctuation(texts, self._marks))
            content, offsets = bytes_of(
                self._encode_vocabulary(words.vocabulary).take(words.ids)
            )
            return [
                content[start:end].view(np.uint32)
                for start, end in pairwise(offsets[words.offsets])
            ]
        encoded = _encode_texts(self._tokenizer, texts.fill_null("").to_pylist())
        return [np.frombuffer(ids, np.uint32) for ids in encoded]

    def _encode_vocabulary(self, vocabulary: pa.Array) -> pa.Array:
        words = vocabulary.to_numpy(zero_copy_only=False)
        encoded = list(map(self._known.get, words))
        new = [place for place, ids in enumerate(encoded) if ids is None]
        for place, word, ids in zip(
            new, words[new], _encode_words(self._tokenizer, words[new].tolist())
        ):
            encoded[place] = ids
            if len(self._known) < _CACHED_WORDS and len(word) <= _LONGEST_CACHED_WORD:
                self._known[word] = ids
        return pa.array(encoded, pa.large_binary())

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        return self._load()

    def _load(self) -> Tokenizer:
        # A task has one core, whatever the machine has.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer


def _encode_texts(tokenizer: Tokenizer, texts: list[str]) -> list[bytes]:
    """The ids of each text, packed as uint32."""
    return [
        array("I", encoding.ids).tobytes()
        for some in batched(texts, _STRINGS_PER_CALL)
        for encoding in tokenizer.encode_batch_fast(
            list(some), add_special_tokens=False
        )
    ]


def _encode_words(tokenizer: Tokenizer, words: list[str]) -> list[bytes]:
    is_plain = [word.isascii() and word.isalpha() for word in words]
    subwords = tokenizer.model.tokenize
    others = iter(
        _encode_texts(
            tokenizer, [word for word, plain in zip(words, is_plain) if not plain]
        )
    )
    return [
        (
            array("I", [token.id for token in subwords(word.lower())]).tobytes()
            if plain
            else next(others)
        )
        for word, plain in zip(words, is_plain)
    ]


def _separate_punctuation(texts: pa.Array, marks: str) -> pa.Array:
    """The texts with a space between each ASCII letter and any of the ASCII ``marks`` right after it."""
    content, offsets = bytes_of(texts)
    is_letter, is_mark = np.zeros((2, 256), bool)
    is_letter[list(string.ascii_letters.encode())] = is_mark[list(marks.encode())] = (
        True
    )
    before_marks = np.flatnonzero(is_mark.take(content[1:]))
    cuts = before_marks[is_letter[content[before_marks]]] + 1
    buffers = offsets + np.searchsorted(cuts, offsets), np.insert(
        content, cuts, ord(" ")
    )
    return pa.LargeStringArray.from_buffers(len(texts), *map(pa.py_buffer, buffers))
