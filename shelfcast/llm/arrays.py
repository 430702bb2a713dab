"""Helpers for viewing Arrow batches as NumPy arrays and splitting them into size-bounded slices."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2 << 20


class Texts(NamedTuple):
    """Strings in a contiguous UTF-8 buffer: string ``i`` is ``data[bounds[i] : bounds[i + 1]]``."""

    data: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Texts":
        """Build from an Arrow string array, treating nulls as empty strings."""
        texts = texts.cast(pa.large_binary()).fill_null(b"")
        _, offsets_buffer, data_buffer = texts.buffers()
        offsets = np.frombuffer(
            offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset
        )
        return cls(
            np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def to_arrow(self) -> pa.Array:
        buffers = [None, pa.py_buffer(self.bounds), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_string(), len(self.bounds) - 1, buffers)

    def words(self, is_word_byte: np.ndarray) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Tokenize into runs of word bytes. Return the dictionary-encoded words and each text's offsets into them."""
        in_word = is_word_byte.take(self.data)
        prev_in_word = np.concatenate([[False], in_word])
        prev_in_word[self.bounds] = False
        is_word_start = in_word & ~prev_in_word[:-1]
        word_bytes = self.data[in_word]
        words = Texts(
            word_bytes,
            np.append(np.flatnonzero(is_word_start[in_word]), len(word_bytes)),
        )
        return words.to_arrow().dictionary_encode(), np.searchsorted(
            np.flatnonzero(is_word_start), self.bounds
        )


def build_byte_mask(characters: str, beyond_ascii: bool = False) -> np.ndarray:
    """Build a lookup table that is true for the given ASCII characters, and optionally for all non-ASCII bytes."""
    mask = np.zeros(256, bool)
    mask[list(characters.encode("ascii"))] = True
    mask[128:] = beyond_ascii
    return mask


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments with these sizes, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def count_per_segment(mask: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count the true values in ``mask`` between each pair of consecutive offsets."""
    return np.diff(np.searchsorted(np.flatnonzero(mask), offsets))


def batch_slices(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive slices with a total size of at most ``max_size``. An oversized element gets its own slice."""
    offsets, start = sizes_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def text_batch_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Return slices of about ``max_bytes`` bytes each, without splitting any text."""
    return batch_slices(pc.binary_length(texts).fill_null(0).to_numpy() + 1, max_bytes)
