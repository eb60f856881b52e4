"""Burrows-Wheeler transforms (BWTs) of string collections, and BWT merging by interleave refinement.

A BWT has one row per suffix of its strings, in sorted order, and stores the symbol preceding that suffix. Byte ``b`` is
encoded as symbol ``b + 1``. Symbol 0 is the string terminator, and terminators sort by string index, so the first rows
are the empty suffixes and comparisons never cross a string boundary.

An interleave gives the order of the rows of several BWTs in the merged BWT. As in Holt and McMillan, "Merging of
Multi-String BWTs with Applications", it is refined iteratively while preserving the relative row order of each input.
This implementation uses prefix doubling: each pass sorts by prefixes twice as long as the previous pass.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from millrace.llm.arrays import change_mask, lengths_to_offsets

_LOW_32_MASK = 0xFFFFFFFF


def transform(content: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Compute the BWT of the byte strings in ``content``, delimited by ``offsets``."""
    symbols = np.insert(content.astype(np.uint16) + 1, offsets[1:], 0)
    n_strings = len(offsets) - 1
    ranks = symbols.astype(np.int64) + n_strings
    ranks[symbols == 0] = np.arange(n_strings)
    return symbols[_suffix_array(ranks) - 1]


@dataclass(frozen=True)
class Merge:
    """BWTs merged on the first ``depth`` symbols of their suffixes. Row indices are global across all inputs.

    ``interleave`` lists the rows in merged order. After pass ``k``, rows have equal ``blocks[k]`` if their suffixes
    share the first ``2**k`` symbols, and ``jumps[k]`` points to the row of the suffix starting ``2**k`` symbols later.
    """

    depth: int
    interleave: np.ndarray
    blocks: list[np.ndarray]
    jumps: list[np.ndarray]

    @classmethod
    def of(cls, transforms: Sequence[np.ndarray], depth: int) -> "Merge":
        # Inverse LF mapping: the k-th row starting with a symbol maps to the k-th row preceded by that symbol.
        offsets = lengths_to_offsets([len(bwt) for bwt in transforms])
        jump = np.concatenate(
            [
                offset + np.argsort(bwt, kind="stable")
                for offset, bwt in zip(offsets, transforms)
            ]
        )
        keys = np.concatenate(transforms)[jump].astype(np.int64)
        terminators = np.flatnonzero(keys == 0)
        keys[terminators], jump[terminators] = (
            np.arange(-len(terminators), 0),
            terminators,
        )

        blocks, jumps = [], []
        while True:
            # Each BWT's keys are already sorted, so this stable sort only merges sorted runs.
            interleave = np.argsort(keys, kind="stable")
            block = np.empty(len(keys), np.int32)
            block[interleave] = np.cumsum(
                change_mask(keys.take(interleave)), dtype=np.int32
            )
            blocks.append(block)
            jumps.append(jump)
            if 1 << (len(blocks) - 1) >= depth:
                return cls(depth, interleave, blocks, jumps)
            keys = block.astype(np.int64) << 32 | block.take(jump)
            jump = jump.take(jump)

    def common_prefixes(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the longest common prefix (LCP) length for each pair of distinct rows, capped at ``depth``."""
        lengths = np.full(len(left), self.depth)
        mismatches = np.flatnonzero(
            self.blocks[-1].take(left) != self.blocks[-1].take(right)
        )
        left = left.take(mismatches)
        right = right.take(mismatches)
        lcp = np.zeros(len(mismatches), np.int64)
        for level in reversed(range(len(self.blocks) - 1)):
            block = self.blocks[level]
            jump = self.jumps[level]
            matches = np.flatnonzero(block.take(left) == block.take(right))
            lcp[matches] += 1 << level
            left[matches], right[matches] = jump.take(left.take(matches)), jump.take(
                right.take(matches)
            )
        lengths[mismatches] = np.minimum(lcp, self.depth)
        return lengths

    def locate(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's string index, global across all BWTs, and its suffix length."""
        is_terminator = self.jumps[0] == np.arange(len(self.interleave))
        # Pointer jumping towards the terminator: the high 32 bits hold the row reached, the low 32 the step count.
        packed = self.jumps[0] << 32 | ~is_terminator
        stride = 1
        while (packed & stride).any():
            packed = packed.take(packed >> 32) + (packed & _LOW_32_MASK)
            stride = 2 * stride
        return (np.cumsum(is_terminator) - 1).take(packed >> 32), packed & _LOW_32_MASK


def _suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Sort suffixes by growing prefixes, packing as many ranks as fit into each sort key. Only ties are re-sorted."""
    size, depth = len(symbols), 1
    ranks = np.append(symbols, 0)
    suffixes = np.arange(size)
    tied_rows = np.arange(size)
    while len(tied_rows):
        bits = int(ranks.max()).bit_length() or 1
        tied_suffixes, keys = suffixes[tied_rows], 0
        for step in range(63 // bits):
            keys = keys << bits | ranks.take(tied_suffixes + step * depth, mode="clip")
        order = np.argsort(keys)
        suffixes[tied_rows] = tied_suffixes = tied_suffixes[order]
        is_first = change_mask(keys[order])
        ranks[tied_suffixes] = np.maximum.accumulate(np.where(is_first, tied_rows, 0))
        tied_rows = tied_rows[~(is_first & np.append(is_first[1:], True))]
        depth *= 63 // bits
    return suffixes
