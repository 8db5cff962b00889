"""Parity sketches of shingle sets, and the per-task logic of the Jaccard similarity join.

A sketch is an array of segments. Each shingle is hashed to one segment and XORed into it, so
shingles common to two sets cancel out, and every other shingle affects only one segment. The
Hamming distance between two sketches (the number of differing segments) is therefore a lower bound
on the size of the sets' symmetric difference. 64-bit segments are used as join keys, and 1-bit
segments as a cheap prefilter before the exact set comparison.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ordercast.llm import words
from ordercast.llm.batches import list_column
from ordercast.llm.words import Lists, sizes_to_bounds, enumerate_lists, mix64

BANDS_TYPE = "array<struct<spare: int, keys: array<long>>>"
BITS_PER_SHINGLE = 4


@dataclass(frozen=True)
class SimilarityRule:
    """Texts match if their ``width``-word shingle sets have at least ``percent``% Jaccard similarity."""

    width: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.width < 1 or not 0 < self.percent <= 100:
            raise ValueError("width must be positive, and percent from 1 to 100")

    def shingle_sets(self, texts: pa.Array) -> Lists:
        """Return the sorted, distinct shingle hashes of each text after ASCII lowercasing."""
        tokens = words.find_words(words.text_bytes(pc.ascii_lower(texts)))
        return words.distinct(words.hash_shingles(tokens.hashes, self.width))

    def most_different(self, smaller_size: np.ndarray) -> np.ndarray:
        """Return the maximum symmetric difference of two matching sets, given the smaller size."""
        return smaller_size * (100 - self.percent) // self.percent

    def most_own(self, size: np.ndarray) -> np.ndarray:
        """Return a bound on unshared shingles that holds for at least one of two matching sets."""
        return size * (100 - self.percent) // (100 + self.percent)

    def allows(self, difference: np.ndarray, total_size: np.ndarray) -> np.ndarray:
        """Return whether sets match, given their symmetric difference and the sum of their sizes."""
        return difference * (100 + self.percent) <= total_size * (100 - self.percent)


def band_keys(
    sets: Lists, rule: SimilarityRule, *, spread: float, with_spare: bool
) -> pa.Array:
    """Return join keys from the fullest segments per set and size band, as a ``BANDS_TYPE`` column.

    Band ``b`` covers set sizes with bit length ``b``. A pair is joined in the band of its smaller
    set, so each set is also assigned to the bands of its smallest possible matches. If matching
    sets differ in at most ``d`` segments, then by the pigeonhole principle they share one of their
    first ``d + 1`` under any global ordering. Those segments are the keys. ``with_spare`` adds all
    other non-empty segments, so that the caller can choose a better ordering and then drop
    ``spare`` keys. A sketch has ``spread`` times the segments required by its band's largest set.
    """
    sizes = sets.sizes
    highest_band = np.frexp(sizes)[1].astype(np.int64)
    lowest_band = np.frexp(-(-sizes * rule.percent // 100))[1]
    band_counts = np.where(sizes > 0, highest_band - lowest_band + 1, 0)
    set_idx, band_offset = enumerate_lists(band_counts)
    band = highest_band[set_idx] - band_offset
    max_size = (1 << band) - 1
    widths = np.ceil(spread * (rule.most_different(max_size) + 1)).astype(np.int64)
    num_required = rule.most_different(np.minimum(sizes[set_idx], max_size)) + 1

    sketch_idx, shingle_idx = enumerate_lists(sizes[set_idx])
    hashes = sets.values[sets.bounds[set_idx][sketch_idx] + shingle_idx]
    sketch_bounds = sizes_to_bounds(widths)
    # Hashes are sorted and their high bits select the segment, so its shingles are contiguous.
    shingle_segments = (
        (hashes >> 33).view(np.int64) * widths[sketch_idx] >> 31
    ) + sketch_bounds[sketch_idx]
    segment_sizes = np.bincount(shingle_segments, minlength=sketch_bounds[-1])
    parity = Lists(hashes, sizes_to_bounds(segment_sizes)).reduce(np.bitwise_xor)

    num_nonempty = Lists(segment_sizes > 0, sketch_bounds).reduce(np.add)
    num_keys = np.maximum(num_required, num_nonempty) if with_spare else num_required
    sketch_idx, segment_idx = enumerate_lists(widths)
    by_size_desc = np.argsort((sketch_idx << 32) - segment_sizes, kind="stable")
    selected = by_size_desc[segment_idx < num_keys[sketch_idx]]
    keys = parity[selected] ^ mix64(
        band[sketch_idx[selected]] << 32 | segment_idx[selected]
    )
    fields = [
        (num_keys - num_required).astype(np.int32),
        list_column(keys.view(np.int64), sizes_to_bounds(num_keys)),
    ]
    return list_column(
        pa.StructArray.from_arrays(fields, ["spare", "keys"]),
        sizes_to_bounds(band_counts),
    )


def bit_sketches(sets: Lists) -> np.ndarray:
    """Build equal-width sketches with 1-bit segments, packed into rows of 64-bit words."""
    num_words = BITS_PER_SHINGLE * int(sets.sizes.max()) // 64 + 1
    word_idx = np.repeat(np.arange(len(sets.sizes)) * num_words, sets.sizes)
    word_idx += ((sets.values >> 6) % num_words).view(np.int64)
    sketches = np.zeros(len(sets.sizes) * num_words, np.uint64)
    np.bitwise_xor.at(sketches, word_idx, np.uint64(1) << (sets.values & 63))
    return sketches.reshape(-1, num_words)


class Tile:
    """A block of a few hundred candidate texts, compared in memory by a single task."""

    def __init__(self, texts: pa.Array, rule: SimilarityRule) -> None:
        self._rule = rule
        self._sets = rule.shingle_sets(texts)
        self._sizes = self._sets.sizes
        self._sketches = bit_sketches(self._sets)

    def links(self, labels: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
        """Yield (label, label, intersection size, union size) for matches with different labels.

        The caller may merge labels in place between yields, so that pairs already in the same
        cluster are skipped.
        """
        for i in np.flatnonzero(self._sizes[:-1]):
            candidates = i + 1 + np.flatnonzero(labels[i + 1 :] != labels[i])
            distances = np.bitwise_count(
                self._sketches[candidates] ^ self._sketches[i]
            ).sum(1, np.int64)
            for j in candidates[
                self._rule.allows(distances, self._sizes[candidates] + self._sizes[i])
            ]:
                if labels[j] == labels[i]:
                    continue
                total_size = self._sizes[i] + self._sizes[j]
                overlap = len(np.intersect1d(self._sets.at(i), self._sets.at(j), True))
                if self._rule.allows(total_size - 2 * overlap, total_size):
                    yield *sorted((labels[i], labels[j])), overlap, total_size - overlap
