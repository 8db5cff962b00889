"""Language-independent features for each line of a text, encoded as small integer codes."""

from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from ordercast.llm.words import Lists, Words, between, find_words, mix64, text_bytes

# Every feature is a ratio from 0 to 1, binned at these edges. A ratio is more informative for a
# long line than a short one, so its code also includes the line's WORD_COUNT_BIN_EDGES bin.
RATIO_BIN_EDGES = np.array([0.01, 0.04, 0.1, 0.2, 0.3, 0.45, 0.6, 0.8])
WORD_COUNT_BIN_EDGES = np.array([3, 8, 20])
NUM_FEATURES = 12
CODES_PER_FEATURE = (len(RATIO_BIN_EDGES) + 1) * (len(WORD_COUNT_BIN_EDGES) + 1)
NUM_CODES = NUM_FEATURES * CODES_PER_FEATURE

# Cumulative basis in which weights are learned. Each row flags the codes of one feature that
# satisfy "ratio bin >= i and word count bin >= j". A rare code therefore inherits the weights of
# the lower bins.
BASIS = reduce(
    np.kron,
    [
        np.eye(NUM_FEATURES),
        np.tri(len(WORD_COUNT_BIN_EDGES) + 1).T,
        np.tri(len(RATIO_BIN_EDGES) + 1).T,
    ],
)

SHORT_WORD_BYTES = 3
LONG_WORD_BYTES = 20


class LineFeatures(NamedTuple):
    """Features of non-blank lines. The lines of text ``i`` are rows ``bounds[i]:bounds[i + 1]``."""

    codes: np.ndarray
    lengths: np.ndarray
    numbers: np.ndarray
    bounds: np.ndarray


def extract_line_features(texts: pa.Array) -> LineFeatures:
    """Return each line's feature codes, byte length excluding whitespace and 1-based line number."""
    content = text_bytes(texts)
    data = content.values
    words = find_words(content)
    line_starts = np.concatenate([[0], np.flatnonzero(data == ord("\n")) + 1])
    first_words = np.searchsorted(words.starts, line_starts)
    nonblank_lines = np.flatnonzero(np.diff(first_words))
    word_bounds = np.append(first_words[nonblank_lines], len(words.starts))
    n_words = np.diff(word_bounds)
    word_lengths = words.ends - words.starts
    line_lengths = Lists(word_lengths, word_bounds).reduce(np.add)

    def count_bytes_per_line(mask: np.ndarray) -> np.ndarray:
        return np.add.reduceat(
            mask.view(np.uint8), line_starts[nonblank_lines], dtype=np.int32
        )

    def compute_word_ratio(mask: np.ndarray) -> np.ndarray:
        return Lists(mask, word_bounds).reduce(np.add) / n_words

    upper = between(data, "A", "Z")
    lower = between(data, "a", "z")
    digit = between(data, "0", "9")
    period_or_comma = (data == ord(".")) | (data == ord(","))
    symbol = between(data, "!", "~") & ~(upper | lower | digit | period_or_comma)
    repeated_words, repeated_trigrams = _find_repetitions(words)
    ratios = np.column_stack(
        [
            *(
                count_bytes_per_line(mask) / line_lengths
                for mask in (upper, digit, period_or_comma, symbol)
            ),
            line_lengths / n_words / LONG_WORD_BYTES,
            compute_word_ratio(
                (word_lengths <= SHORT_WORD_BYTES) & lower[words.starts]
            ),
            compute_word_ratio(symbol[words.starts]),
            compute_word_ratio(symbol[words.ends - 1]),
            compute_word_ratio(repeated_words),
            compute_word_ratio(repeated_trigrams),
            lower[words.starts[word_bounds[:-1]]],
            np.isin(data[words.ends[word_bounds[1:] - 1] - 1], list(b'.?!"')),
        ]
    )
    word_count_offsets = np.searchsorted(WORD_COUNT_BIN_EDGES, n_words)[:, None] * (
        len(RATIO_BIN_EDGES) + 1
    )
    feature_offsets = np.arange(NUM_FEATURES) * CODES_PER_FEATURE
    codes = (
        feature_offsets + word_count_offsets + np.searchsorted(RATIO_BIN_EDGES, ratios)
    )
    first_lines = np.searchsorted(line_starts, content.bounds)
    bounds = np.searchsorted(nonblank_lines, first_lines)
    return LineFeatures(
        codes,
        line_lengths,
        nonblank_lines + 1 - np.repeat(first_lines[:-1], np.diff(bounds)),
        bounds,
    )


def _find_repetitions(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Flag words that repeat the previous word, and words that end a trigram repeated in a text."""
    hashes, bounds = words.hashes
    text_ids = np.repeat(np.arange(len(bounds) - 1), words.hashes.sizes)

    def lag_hashes(offset: int) -> np.ndarray:
        shifted = np.zeros_like(hashes)
        shifted[offset:] = np.where(
            text_ids[offset:] == text_ids[:-offset], hashes[:-offset], 0
        )
        return shifted

    previous = lag_hashes(1)
    trigrams = (
        mix64(mix64(lag_hashes(2) + text_ids.view(np.uint64)) + previous) + hashes
    )
    # Dictionary codes are assigned in order of first appearance, so a new trigram has a higher code
    # than all earlier ones.
    codes = pa.array(trigrams).dictionary_encode().indices.to_numpy()
    return hashes == previous, np.diff(np.maximum.accumulate(codes), prepend=-1) == 0
