"""Vectorized tokenization and hashing of text batches, without creating Python objects per word."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN, _FIRST, _SECOND = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class Lists(NamedTuple):
    """A ragged array in which list ``i`` is ``values[bounds[i]:bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        """The length of each list."""
        return np.diff(self.bounds)

    def at(self, index: int) -> np.ndarray:
        """Return a view of the list at ``index``."""
        return self.values[self.bounds[index] : self.bounds[index + 1]]

    def take(self, indices: np.ndarray) -> "Lists":
        """Return the lists at ``indices``, in the given order."""
        sizes = self.sizes[indices]
        bounds = sizes_to_bounds(sizes)
        shifts = np.repeat(self.bounds[indices] - bounds[:-1], sizes)
        return Lists(self.values[shifts + np.arange(bounds[-1])], bounds)

    def reduce(self, ufunc: np.ufunc) -> np.ndarray:
        """Reduce each list with ``ufunc``, returning 0 for empty lists."""
        non_empty = self.sizes > 0
        reduced = ufunc.reduceat(self.values, self.bounds[:-1][non_empty])
        result = np.zeros(len(non_empty), reduced.dtype)
        result[non_empty] = reduced
        return result


class Words(NamedTuple):
    """Word hashes per text, with each word's byte offsets in the concatenated texts."""

    hashes: Lists
    starts: np.ndarray
    ends: np.ndarray


def sizes_to_bounds(sizes: np.ndarray) -> np.ndarray:
    """Convert list sizes to cumulative offsets starting at 0."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def enumerate_lists(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's list index and position within that list, given the list sizes."""
    list_ids = np.repeat(np.arange(len(sizes)), sizes)
    return list_ids, np.arange(len(list_ids)) - np.repeat(
        sizes_to_bounds(sizes)[:-1], sizes
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 mixer, a bijection in which every input bit affects every output bit."""
    values = values.astype(np.uint64) + _GOLDEN
    for shift, multiplier in ((30, _FIRST), (27, _SECOND)):
        values ^= values >> shift
        values *= multiplier
    return values ^ (values >> 31)


def to_byte_lists(texts: pa.Array) -> Lists:
    """Convert an Arrow string or binary array to one list of bytes per value."""
    _, offsets, data = pa.concat_arrays([texts]).cast(pa.large_binary()).buffers()
    bounds = np.frombuffer(offsets, np.int64, len(texts) + 1)
    return Lists(np.frombuffer(data, np.uint8, bounds[-1]), bounds)


def text_bytes(texts: pa.Array) -> Lists:
    """Return each text's UTF-8 bytes, with a newline appended so no word spans two texts."""
    return to_byte_lists(
        pc.binary_join_element_wise(texts, *pa.array(["", "\n"], texts.type))
    )


def between(data: np.ndarray, low: str, high: str) -> np.ndarray:
    """Return a mask of the bytes between characters ``low`` and ``high``, inclusive."""
    return data - np.uint8(ord(low)) <= ord(high) - ord(low)


def find_words(texts: Lists, word_mask: np.ndarray | None = None) -> Words:
    """Locate and hash the byte runs in ``word_mask``, splitting on ASCII whitespace by default."""
    if word_mask is None:
        word_mask = (texts.values != ord(" ")) & ~between(texts.values, "\t", "\r")
    edges = np.flatnonzero(np.diff(word_mask, prepend=False))
    starts = edges[0::2].copy()
    ends = edges[1::2].copy()
    hashes = hash_spans(texts.values, starts, ends)
    return Words(Lists(hashes, np.searchsorted(starts, texts.bounds)), starts, ends)


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash over all bytes of each span, reading in 8-byte chunks."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    chunk_view = np.ndarray(len(data), "<u8", padded, strides=(1,))

    def hash_chunk(offset: np.ndarray, end: np.ndarray) -> np.ndarray:
        remaining = end - offset
        chunk = chunk_view[offset] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
        return mix64(mix64(chunk) + remaining.view(np.uint64))

    hashes = hash_chunk(starts, ends)
    long_spans = np.flatnonzero(ends - starts > 8)
    list_ids, positions = enumerate_lists(
        (ends[long_spans] - starts[long_spans] - 1) // 8
    )
    span_ids = long_spans[list_ids]
    np.add.at(
        hashes,
        span_ids,
        hash_chunk(starts[span_ids] + 8 * (positions + 1), ends[span_ids]),
    )
    return hashes


def hash_shingles(words: Lists, width: int) -> Lists:
    """Hash each shingle of ``width`` words. A shorter, non-empty list yields one shingle."""
    sizes = words.sizes
    padded = np.insert(words.values, np.repeat(words.bounds[1:], width - 1), 0)
    num_windows = max(len(padded) - width + 1, 0)
    hashes = np.zeros(num_windows, np.uint64)
    for offset in range(width):
        hashes *= _GOLDEN
        hashes += padded[offset : offset + num_windows]
    counts = np.maximum(sizes - width + 1, sizes > 0)
    bounds = sizes_to_bounds(counts)
    shifts = sizes_to_bounds(sizes + width - 1) - bounds
    return Lists(
        mix64(hashes[np.arange(bounds[-1]) + np.repeat(shifts[:-1], counts)]), bounds
    )


def distinct(lists: Lists) -> Lists:
    """Sort and deduplicate each list."""
    sorted_lists = Lists(lists.values.copy(), lists.bounds)
    for index in np.flatnonzero(lists.sizes > 1).tolist():
        sorted_lists.at(index).sort()
    is_first = np.ones(len(sorted_lists.values) + 1, bool)
    is_first[1:-1] = sorted_lists.values[1:] != sorted_lists.values[:-1]
    is_first[lists.bounds] = True
    unique_indices = np.flatnonzero(is_first[:-1])
    return Lists(
        sorted_lists.values[unique_indices],
        np.searchsorted(unique_indices, lists.bounds),
    )
