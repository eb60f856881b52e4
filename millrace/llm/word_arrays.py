"""The words of a batch of texts as flat arrays, for use inside tasks."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from millrace.llm.arrays import lengths_to_offsets


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The words of all texts end to end, and the offsets that divide them by text."""
    pieces = pc.ascii_split_whitespace(texts.fill_null(""))
    is_word = pc.binary_length(pieces.values).to_numpy() > 0
    return (
        pieces.values.filter(is_word),
        lengths_to_offsets(is_word)[pieces.offsets.to_numpy()],
    )


def string_hashes(strings: pa.Array) -> np.ndarray:
    """A 64-bit hash of each string that is the same in every process."""
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded))


@dataclass(frozen=True)
class Words:
    """The words of some texts as numbers into their vocabulary, so that costly work is done once per distinct word."""

    ids: np.ndarray
    vocabulary: pa.Array
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        words, offsets = split_words(texts)
        encoded = pc.dictionary_encode(words)
        return cls(encoded.indices.to_numpy(), encoded.dictionary, offsets)

    @property
    def counts(self) -> np.ndarray:
        """The number of words of each text."""
        return np.diff(self.offsets)

    def rows(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def hashes(self) -> np.ndarray:
        return string_hashes(self.vocabulary)[self.ids]
