"""Tokenize UTF-8 texts into words and hash them, in chunks of about one megabyte.

A word is a run of ASCII letters, ASCII digits and non-ASCII characters, with A to Z lower-cased.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, regexp_extract_all, translate

from studytrail.llm.batches import slice_by_size
from studytrail.session import register_pickle_by_value

register_pickle_by_value(__name__)

_NORMALIZED_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_SPACE = ord(" ")
_NORMALIZATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else _SPACE for byte in range(256)
).lower()
_LEADING_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_BYTES_PER_CHUNK = 1 << 20
_LONG_WORD = 24

# The increment and the two multipliers of the SplitMix64 generator.
_ODD, _MIX_1, _MIX_2 = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)


def word_array(text: str) -> Column:
    """Tokenize like `Words` into a Spark array, for the few texts that need string tokens."""
    lowercased = translate(coalesce(text, lit("")), ascii_uppercase, ascii_lowercase)
    return regexp_extract_all(lowercased, lit(_NORMALIZED_WORD_PATTERN), 0)


def distinct_words(text: bytes) -> bytes:
    """Return the distinct words of a text, joined by spaces."""
    return b" ".join(dict.fromkeys(text.translate(_NORMALIZATION_TABLE).split()))


def has_words(text: Column) -> Column:
    return text.rlike(r"[0-9A-Za-z]|[^\x00-\x7F]")


def _mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective 64-bit mixer with good avalanche behaviour."""
    values = (values ^ (values >> 30)) * _MIX_1
    values ^= values >> 27
    values *= _MIX_2
    values ^= values >> 31
    return values


def shingle_hashes(word_hashes: np.ndarray, shingle_size: int) -> np.ndarray:
    """Hash each window of `shingle_size` consecutive words, indexed by its first word."""
    hashes = word_hashes
    for offset in range(1, shingle_size):
        hashes = hashes[:-1] * _ODD + word_hashes[offset:]
    return hashes


@dataclass(frozen=True)
class Words:
    """A batch of tokenized texts; text `i` spans word indices `bounds[i]:bounds[i + 1]`."""

    folded: bytes
    starts: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[bytes]) -> "Words":
        normalized = b" ".join([b"", *texts, b" " * 8]).translate(_NORMALIZATION_TABLE)
        in_word = np.frombuffer(normalized, np.uint8) != _SPACE
        edges = np.flatnonzero(in_word[1:] != in_word[:-1])
        starts = edges[::2] + 1
        text_starts = np.cumsum([1, *(len(text) + 1 for text in texts)])
        return cls(
            normalized,
            starts,
            edges[1::2] - edges[::2],
            np.searchsorted(starts, text_starts),
        )

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.searchsorted(self.bounds, word_indices, side="right") - 1

    def passage(self, start: int, stop: int) -> bytes:
        """Return the words from `start` to `stop` (exclusive), joined by single spaces."""
        end_offset = self.starts[stop - 1] + self.lengths[stop - 1]
        return b" ".join(self.folded[self.starts[start] : end_offset].split())

    def _read(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Read up to eight bytes at each start offset as a little-endian uint64."""
        uint64_view = np.ndarray(len(self.folded) - 7, "<u8", self.folded, strides=(1,))
        return uint64_view[starts] & _LEADING_BYTE_MASKS.take(lengths, mode="clip")

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all its bytes."""
        hashes = _mix64(self._read(self.starts, self.lengths))
        pending = np.flatnonzero(self.lengths > 8)
        for offset in range(8, _LONG_WORD, 8):
            remaining_lengths = self.lengths[pending] - offset
            next_bytes = self._read(self.starts[pending] + offset, remaining_lengths)
            hashes[pending] = _mix64(hashes[pending] + next_bytes)
            pending = pending[remaining_lengths > 8]
        for index, start, length in zip(
            pending, self.starts[pending], self.lengths[pending]
        ):
            hashes[index] = xxhash.xxh3_64_intdigest(
                self.folded[start : start + length]
            )
        return hashes


def tokenize_in_chunks(texts: Sequence[bytes]) -> Iterator[tuple[slice, Words]]:
    """Tokenize in chunks that fit the CPU cache, yielding each slice of `texts` and its words."""
    sizes = np.fromiter(map(len, texts), np.int64, len(texts)) + 1
    for chunk in slice_by_size(sizes, _BYTES_PER_CHUNK):
        yield chunk, Words.of(texts[chunk])
