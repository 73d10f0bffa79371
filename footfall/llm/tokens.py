"""Words, stems, shingles and character n-grams of a chunk of texts, as arrays of 64-bit hashes."""

import unicodedata
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from footfall.llm.batches import as_strings, iter_subchunks

# Character class bit flags. Combining marks and uppercase letters also have the LETTER bit set.
LETTER = 1
DIGIT = 2
SYMBOL = 4
CAPITAL = 8
MARK = 16
_CHAR_CLASS_BY_CATEGORY = {
    "L": LETTER,
    "M": LETTER | MARK,
    "N": DIGIT,
    "P": SYMBOL,
    "S": SYMBOL,
}

# The golden-ratio increment and the two multipliers of the SplitMix64 generator.
_BASE = 0x9E3779B97F4A7C15
_MIX_A = 0xBF58476D1CE4E5B9
_MIX_B = 0x94D049BB133111EB


class Spans(NamedTuple):
    """Character spans in a ``CharacterBatch``: each span's text index, start offset and exclusive end offset."""

    texts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


class CharacterBatch:
    """Lowercased code points and character classes for a batch of texts, with a space appended to each text."""

    def __init__(self, texts: pa.Array):
        strings = as_strings(texts)
        self.count = len(strings)
        self.offsets = np.cumsum([0, *(len(string) + 1 for string in strings)])
        code_points = np.frombuffer(
            " ".join([*strings, ""]).encode("utf-32-le"), np.uint32
        ).astype(np.intp)
        occurrences = np.bincount(code_points)
        lowercase_lookup = np.zeros(len(occurrences), np.uint32)
        class_lookup = np.zeros(len(occurrences), np.uint8)
        for code_point in np.flatnonzero(occurrences).tolist():
            category = unicodedata.category(chr(code_point))
            lowercase_lookup[code_point] = ord(chr(code_point).lower()[0])
            class_lookup[code_point] = _CHAR_CLASS_BY_CATEGORY.get(category[0], 0) | (
                CAPITAL if category == "Lu" else 0
            )
        self.points = lowercase_lookup.take(code_points)
        self.kinds = class_lookup.take(code_points)

    def runs(self, class_mask: int) -> Spans:
        """Return the maximal runs of consecutive characters matching ``class_mask``."""
        boundaries = np.flatnonzero(
            np.diff((self.kinds & class_mask) != 0, prepend=False)
        )
        starts, ends = boundaries[::2], boundaries[1::2]
        return Spans(
            np.repeat(
                np.arange(self.count), np.diff(np.searchsorted(starts, self.offsets))
            ),
            starts,
            ends,
        )

    def words(self) -> Spans:
        """Return word spans, defined as runs of letters and digits."""
        return self.runs(LETTER | DIGIT)

    def tally(self, class_mask: int) -> np.ndarray:
        """Count the characters matching ``class_mask`` in each text."""
        return np.add.reduceat(
            (self.kinds & class_mask) != 0, self.offsets[:-1], dtype=np.int64
        )

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Compute a position-independent hash of each span in constant time using polynomial prefix sums."""
        powers, sums = self._polynomial
        length = len(self.points)
        return mix_hash64(
            (sums[ends] - sums[starts])
            * powers[length - starts]
            * np.uint64(pow(_BASE, -length, 2**64))
        )

    @cached_property
    def _polynomial(self) -> tuple[np.ndarray, np.ndarray]:
        powers = np.cumprod(np.full(len(self.points) + 1, _BASE, np.uint64))
        sums = np.zeros(len(powers), np.uint64)
        np.cumsum(self.points * powers[:-1], out=sums[1:])
        return powers, sums


def hashed_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash of every word, in order."""
    text_indices, hashes = [], []
    for source_indices, subchunk in iter_subchunks(texts):
        characters = CharacterBatch(subchunk)
        words = characters.words()
        text_indices.append(source_indices[words.texts])
        hashes.append(characters.hashes(words.starts, words.ends))
    return np.concatenate(text_indices), np.concatenate(hashes)


def mix_hash64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer, so that every output bit depends on all input bits."""
    values = (values ^ (values >> 30)) * np.uint64(_MIX_A)
    values = (values ^ (values >> 27)) * np.uint64(_MIX_B)
    return values ^ (values >> 31)


def shingles(
    texts: np.ndarray, hashes: np.ndarray, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash of every window of ``shingle_size`` consecutive tokens within a single text."""
    num_windows = max(len(hashes) - shingle_size + 1, 0)
    combined = hashes[:num_windows]
    for offset in range(1, shingle_size):
        combined = combined * np.uint64(_BASE) + hashes[offset : offset + num_windows]
    in_same_text = (
        texts[:num_windows] == texts[shingle_size - 1 : shingle_size - 1 + num_windows]
    )
    return texts[:num_windows][in_same_text], mix_hash64(combined[in_same_text])


class HashSet:
    """A sorted hash array with a prefilter on the leading bits that rejects most misses in a single lookup."""

    def __init__(self, sorted_hashes: np.ndarray):
        self.hashes = sorted_hashes
        prefix_bits = min(len(sorted_hashes).bit_length() + 5, 24)
        self._shift = 64 - prefix_bits
        self._occupied = np.zeros(1 << prefix_bits, bool)
        self._occupied[sorted_hashes >> self._shift] = True

    def find(self, query_hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the matching ``query_hashes`` and the first position of each in ``hashes``."""
        candidate_indices = np.flatnonzero(
            self._occupied.take((query_hashes >> self._shift).view(np.int64))
        )
        positions = np.searchsorted(self.hashes, query_hashes[candidate_indices]).clip(
            max=len(self.hashes) - 1
        )
        is_match = self.hashes[positions] == query_hashes[candidate_indices]
        return candidate_indices[is_match], positions[is_match]
