"""Pre-tokenization: split texts into the pieces that byte-level BPE encodes separately."""

import sys
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from ordercast.llm.words import between, sizes_to_bounds, to_byte_lists

# Matches contractions, words, numbers, symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")

SYMBOL, LETTER, NUMBER, SPACE = range(4)


def split(texts: pa.Array, pattern: str = SPLIT_PATTERN) -> tuple[pa.Array, np.ndarray]:
    """Return all matches of ``pattern`` as a flat array, and each text's offsets into it."""
    if pattern == SPLIT_PATTERN:
        return _split_by_char_class(texts)
    matches = [
        [match[0] for match in regex.finditer(pattern, text)]
        for text in texts.to_pylist()
    ]
    return pa.array(matches, pa.list_(pa.large_string())).flatten(), sizes_to_bounds(
        list(map(len, matches))
    )


@cache
def _build_char_class_table() -> np.ndarray:
    """Classify every code point. Arrow's Unicode tables match those of the tokenizer libraries."""
    text = (
        np.arange(sys.maxunicode + 1, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "replace")
    )
    data = np.frombuffer(text.encode(), np.uint8)
    characters = _split_at_offsets(data, _character_offsets(data))
    char_classes = np.full(len(text), SYMBOL, np.uint8)
    char_classes[pc.indices_nonzero(pc.utf8_is_alpha(characters))] = LETTER
    char_classes[pc.indices_nonzero(pc.utf8_is_numeric(characters))] = NUMBER
    char_classes[list(map(ord, regex.findall(r"\s", text)))] = SPACE
    return char_classes


def _character_offsets(data: np.ndarray) -> np.ndarray:
    return np.append(np.flatnonzero(~between(data, "\x80", "\xbf")), len(data))


def _split_at_offsets(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )


def _split_by_char_class(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Vectorized split for ``SPLIT_PATTERN``, whose matches are mostly runs of one character class."""
    data, byte_bounds = to_byte_lists(texts)
    code_points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")
    char_offsets = _character_offsets(data)
    is_text_start = np.zeros(len(char_offsets), bool)
    is_text_start[np.searchsorted(char_offsets, byte_bounds)] = True

    char_classes = _build_char_class_table()[code_points]
    is_piece_start = is_text_start.copy()
    is_piece_start[1:-1] |= char_classes[1:] != char_classes[:-1]
    # Split the last whitespace character off its run when non-whitespace follows. If it is a plain
    # space, it becomes the prefix of the next piece.
    last_space = np.flatnonzero(
        (char_classes[:-1] == SPACE)
        & (char_classes[1:] != SPACE)
        & ~is_text_start[1:-1]
    )
    is_piece_start[last_space] = True
    is_piece_start[last_space + 1] = code_points[last_space] != ord(" ")

    apostrophes = np.flatnonzero(is_piece_start[:-1] & (code_points == ord("'")))
    for contraction in CONTRACTIONS:
        starts = apostrophes
        for i, letter in enumerate(contraction[1:], start=1):
            starts = starts[~is_text_start[starts + i]]
            starts = starts[code_points[starts + i] == ord(letter)]
        is_piece_start[starts + 1], is_piece_start[starts + len(contraction)] = (
            False,
            True,
        )

    piece_offsets = char_offsets[is_piece_start]
    return _split_at_offsets(data, piece_offsets), np.searchsorted(
        piece_offsets, byte_bounds
    )
