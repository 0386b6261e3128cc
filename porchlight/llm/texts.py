"""Vectorized text processing on flat byte and word arrays, avoiding per-word Python loops."""

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from porchlight.llm.arrays import mix64, split_by_cost, concat_ranges

SLICE_BYTES = 1 << 20
SPACE = ord(" ")
_ROW_BYTES = 64
_SHORT_WORD_BYTES = 32
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)

_WHITE_SPACE = b"\t\n\v\f\r"
_SEPARATORS = _WHITE_SPACE + string.punctuation.encode()
_WHITE_SPACE_TRANSLATION = bytes.maketrans(_WHITE_SPACE, b" " * len(_WHITE_SPACE))
_SEPARATOR_TRANSLATION = bytes.maketrans(_SEPARATORS, b" " * len(_SEPARATORS))
# Punctuation and spaces from the Latin-1, General Punctuation and CJK Unicode blocks.
_UNICODE_PUNCTUATION_PATTERN = r"[\x{00A0}-\x{00BF}\x{2000}-\x{206F}\x{3000}-\x{3003}]"


def iter_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Split a batch into row slices so that working memory scales only with the longest text."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)
    return split_by_cost(sizes + _ROW_BYTES, max_bytes)


def to_bytes(
    texts: pa.Array, before: bytes = b"", after: bytes = b""
) -> tuple[np.ndarray, np.ndarray]:
    """Return the UTF-8 bytes and bounds of the prefixed and suffixed texts. Nulls count as empty."""
    before, after, empty = (
        pa.scalar(part, pa.large_binary()) for part in (before, after, b"")
    )
    filled = texts.cast(pa.large_binary()).fill_null(empty)
    return get_buffers(pc.binary_join_element_wise(before, filled, after, empty))


def get_buffers(values: pa.LargeBinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """Return zero-copy views of the data and offsets of a newly computed (unsliced) array."""
    _, offsets, data = values.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(values) + 1)
    return np.frombuffer(data or b"", np.uint8, bounds[-1]), bounds


def from_bytes(data: np.ndarray, bounds: np.ndarray) -> pa.LargeStringArray:
    """Build a string array from UTF-8 ``data`` and the byte offsets in ``bounds``."""
    offsets = pa.py_buffer(np.ascontiguousarray(bounds, np.int64))
    return pa.LargeStringArray.from_buffers(
        len(bounds) - 1, offsets, pa.py_buffer(data)
    )


def distinct(strings: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Dictionary-encode the strings, returning the distinct values and each string's index."""
    encoded = strings.dictionary_encode()
    return encoded.dictionary, encoded.indices.to_numpy()


def translate(data: np.ndarray, table: bytes) -> np.ndarray:
    """Map every byte through a 256-entry translation table."""
    return np.frombuffer(data.tobytes().translate(table), np.uint8)


@dataclass(frozen=True)
class Words:
    """A batch of tokenized texts, stored in ``data`` with one space after each word.

    Word ``w`` and its trailing space are ``data[offsets[w]:offsets[w + 1]]``. Text ``t`` contains
    the words in ``[bounds[t], bounds[t + 1])``.
    """

    data: np.ndarray
    offsets: np.ndarray
    bounds: np.ndarray

    @classmethod
    def exact(cls, texts: pa.Array) -> "Words":
        """Split the texts on ASCII whitespace, leaving the words unchanged."""
        return cls._split(texts, _WHITE_SPACE_TRANSLATION)

    @classmethod
    def folded(cls, texts: pa.Array) -> "Words":
        """Lowercase the texts and split them on whitespace and punctuation."""
        normalised = pc.replace_substring_regex(
            pc.utf8_lower(texts), _UNICODE_PUNCTUATION_PATTERN, " "
        )
        return cls._split(normalised, _SEPARATOR_TRANSLATION)

    @classmethod
    def _split(cls, texts: pa.Array, separator_table: bytes) -> "Words":
        data, text_bounds = to_bytes(texts, after=b" ")
        data = translate(data, separator_table)
        keep_mask = data != SPACE
        ends = np.flatnonzero(keep_mask[:-1] > keep_mask[1:]) + 1
        bounds = np.searchsorted(ends, text_bounds)
        keep_mask[ends] = True
        if not keep_mask.all():
            data = data[keep_mask]
            ends = np.flatnonzero(data == SPACE)
        return cls(data, np.concatenate([[0], ends + 1]), bounds)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def strings(self) -> pa.LargeStringArray:
        """Return every word as a string, including its trailing space."""
        return from_bytes(self.data, self.offsets)

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start indices and the count of each text's ``length``-word sliding windows."""
        counts = np.maximum(self.counts - length + 1, 0)
        return concat_ranges(self.bounds[:-1], counts), counts

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash per word. Short words are hashed in vectorized 8-byte chunks."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.data) + 1, "<u8", padded, strides=(1,))
        starts = self.offsets[:-1]
        sizes = np.diff(self.offsets)
        hashes = mix64(uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)])
        pending = np.flatnonzero(sizes > 8)
        for offset in range(8, _SHORT_WORD_BYTES, 8):
            remaining = sizes[pending] - offset
            chunk = (
                uint64_view[starts[pending] + offset]
                & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
            )
            hashes[pending] = mix64(hashes[pending] ^ chunk)
            pending = pending[remaining > 8]
        for index in pending.tolist():
            hashes[index] = xxhash.xxh64_intdigest(
                self.data[starts[index] : self.offsets[index + 1]]
            )
        return hashes
