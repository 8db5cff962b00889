"""State machines for byte-level BPE: a token encoder and an incremental UTF-8 decoder.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair, encoded in
isolation, yields the same two tokens. A nondeterministic transducer can therefore hypothesise each
token boundary and validate it against the previous token. Its subset construction is finite because
merges need only bounded lookahead (Berglund and van der Merwe, "Formalizing BPE Tokenization",
2023), but far too large to precompute, so states and transitions are built lazily.
"""

import math
from array import array
from collections.abc import Callable, Mapping
from functools import cache
from itertools import pairwise

import numpy as np

from ordercast.llm.words import Lists, enumerate_lists, mix64

# A candidate tokenization of the pending bytes: (completed tokens, prefix of the next token).
Guess = tuple[tuple[bytes, ...], bytes]

# One step in merging a token's bytes: (first part, last part, rank of the next merge).
Stage = tuple[bytes, bytes, float]

# The input alphabet is the 256 byte values plus an end-of-piece marker.
END = 256
SYMBOLS = 257

# Empty sentinel token that prefixes each candidate until the piece's first token is emitted.
PIECE_START = (b"",)

MAX_TRANSITIONS = 500_000
TABLE_BITS = 21
FEWEST_IN_LOCKSTEP = 48


class MergeTransducer:
    """Single-pass BPE encoder that emits a token once all candidate tokenizations agree on it.

    ``merge_rank`` returns the rank of merging two parts, or infinity if they do not merge. With
    ``whole_pieces``, a piece found in the vocabulary is emitted as one token regardless of merges.
    The state cache is reset after ``max_transitions``, bounding memory without affecting results.
    """

    def __init__(
        self,
        ids: Mapping[bytes, int],
        merge_rank: Callable[[bytes, bytes], float],
        *,
        whole_pieces: bool,
        max_transitions: int = MAX_TRANSITIONS,
    ) -> None:
        if any(bytes([byte]) not in ids for byte in range(256)):
            raise ValueError("a byte-level vocabulary needs a token for every byte")
        self._ids, self._rank_of = ids, merge_rank
        self._whole_pieces = whole_pieces
        self._max_transitions = max_transitions
        # Intern token prefixes so that all states share one copy of each.
        prefixes = (token[: end + 1] for token in ids for end in range(len(token)))
        self._beginnings = {prefix: prefix for prefix in prefixes}
        self._stages = cache(self._merge)
        self._start_afresh([])

    @classmethod
    def from_ranks(cls, ranks: Mapping[bytes, int], **options) -> "MergeTransducer":
        """Build from a rank file, where a token's id is also the rank of any merge producing it."""
        return cls(
            ranks, lambda a, b: ranks.get(a + b, math.inf), whole_pieces=True, **options
        )

    def encode(self, pieces: Lists) -> Lists:
        """Encode each piece of bytes as token ids, vectorising while enough pieces remain."""
        symbols = np.insert(pieces.values.astype(np.int32), pieces.bounds[1:], END)
        bounds = pieces.bounds + np.arange(len(pieces.bounds))
        # A piece has fewer tokens than symbols, so its ids can be written at its input offset.
        ids = np.full(len(symbols), -1, np.int64)
        pos, ends, out_pos = bounds[:-1], bounds[1:], bounds[:-1]
        states = np.zeros(len(pos), np.int32)
        while len(pos) >= FEWEST_IN_LOCKSTEP:
            self._make_room(states)
            states, offsets, counts = self._look_up(states * SYMBOLS + symbols[pos])
            piece, token_idx = enumerate_lists(counts)
            emitted = np.frombuffer(self._output, np.uint32)[offsets[piece] + token_idx]
            ids[out_pos[piece] + token_idx] = emitted
            active = pos + 1 < ends
            pos, ends, out_pos, states = (
                x[active] for x in (pos + 1, ends, out_pos + counts, states)
            )
        for piece, start in enumerate(out_pos):
            emitted = array("I")
            for symbol in symbols[pos[piece] : ends[piece]].tolist():
                self._make_room(states)
                key = int(states[piece]) * SYMBOLS + symbol
                states[piece], offset, count = self._transition(key)
                emitted += self._output[offset : offset + count]
            ids[start : start + len(emitted)] = emitted
        filled = np.flatnonzero(ids >= 0)
        return Lists(ids[filled].astype(np.uint32), np.searchsorted(filled, bounds))

    def lookahead(self) -> int:
        """Return the maximum number of bytes buffered by any cached state."""
        return max(sum(map(len, completed)) for _, completed in self._states)

    def _start_afresh(self, active_states: list[tuple[Guess, ...]]) -> list[int]:
        """Reset the cache to the start state and ``active_states``; return the latter's new ids."""
        self._states, self._numbers = [((), PIECE_START)], {(): 0}
        self._transitions, self._output = {}, array("I")
        self._table = np.full((1 << TABLE_BITS, 4), -1, np.int32)
        return list(map(self._number_of, active_states))

    def _make_room(self, states: np.ndarray) -> None:
        if len(self._transitions) >= self._max_transitions:
            states[:] = self._start_afresh([self._states[state][0] for state in states])

    def _look_up(self, keys: np.ndarray) -> np.ndarray:
        """Vectorise ``_transition`` with a direct-mapped cache that overwrites on collision."""
        slots = (mix64(keys) >> 64 - TABLE_BITS).view(np.int64)
        rows = self._table.take(slots, axis=0)
        if len(misses := np.flatnonzero(rows[:, 0] != keys)):
            new_keys, first, inverse = np.unique(
                keys[misses], return_index=True, return_inverse=True
            )
            entries = np.array(
                [(key, *self._transition(key)) for key in new_keys.tolist()], np.int32
            )
            self._table[slots[misses[first]]], rows[misses] = entries, entries[inverse]
        return rows.T[1:]

    def _transition(self, key: int) -> tuple[int, int, int]:
        """Return (next state, output offset, token count) for a packed state and symbol."""
        if key not in self._transitions:
            tokens, candidates = self._determinise(*divmod(key, SYMBOLS))
            emitted = [self._ids[token] for token in tokens if token]
            self._transitions[key] = (
                self._number_of(candidates),
                len(self._output),
                len(emitted),
            )
            self._output.extend(emitted)
        return self._transitions[key]

    def _determinise(
        self, state: int, symbol: int
    ) -> tuple[tuple[bytes, ...], tuple[Guess, ...]]:
        """Run one subset construction step: a byte either extends a token or starts a new one."""
        candidates, completed = self._states[state]
        if symbol == END:
            unsplit = [prefix for tokens, prefix in candidates if tokens == PIECE_START]
            is_token = self._whole_pieces and unsplit and unsplit[0] in self._ids
            return tuple(unsplit) if is_token else completed, ()
        byte = bytes([symbol])
        candidates = [
            (tokens, extended)
            for tokens, prefix in candidates
            if (extended := self._beginnings.get(prefix + byte))
        ]
        candidates.append((completed, self._beginnings[byte]))
        common = completed
        for tokens, _ in candidates:
            while tokens[: len(common)] != common:
                common = common[:-1]
        if common == PIECE_START:
            common = ()
        return common, tuple(
            [(tokens[len(common) :], prefix) for tokens, prefix in candidates]
        )

    def _number_of(self, candidates: tuple[Guess, ...]) -> int:
        """Get or assign a state id, storing the tokenization that is valid if a token ends here."""
        state_id = self._numbers.setdefault(candidates, len(self._states))
        if state_id == len(self._states):
            completed = next(
                (*tokens, last)
                for tokens, last in candidates
                if self._may_follow(tokens, last)
            )
            self._states.append((candidates, completed))
        return state_id

    def _merge(self, token: bytes) -> list[Stage]:
        """Return the merge stages of a token in isolation, lowest rank and leftmost pair first."""
        parts = [bytes([byte]) for byte in token]
        stages = []
        while True:
            ranks = [self._rank_of(left, right) for left, right in pairwise(parts)]
            rank = min(ranks, default=math.inf)
            stages.append((parts[0], parts[-1], rank))
            if rank == math.inf:
                return stages
            pos = ranks.index(rank)
            parts[pos : pos + 2] = [parts[pos] + parts[pos + 1]]

    def _may_follow(self, tokens: tuple[bytes, ...], token: bytes) -> bool:
        """Return whether BPE produces ``token`` without merging into the previous token."""
        if token not in self._ids or self._stages(token)[-1][0] != token:
            return False
        if tokens in ((), PIECE_START):
            return True
        left = self._stages(tokens[-1])
        right = self._stages(token)
        left_idx = 0
        right_idx = 0
        while True:
            (_, last, left_rank), (first, _, right_rank) = (
                left[left_idx],
                right[right_idx],
            )
            boundary_rank = self._rank_of(last, first)
            if boundary_rank < left_rank and boundary_rank <= right_rank:
                return False
            if right_rank < left_rank:
                right_idx += 1
            elif left_rank < math.inf:
                left_idx += 1
            else:
                return True


# Well-formed UTF-8 (Unicode, table 3-7): lead bytes and their required continuation byte ranges.
_ANY = range(0x80, 0xC0)
_SEQUENCES = [
    (range(0xC2, 0xE0), (_ANY,)),
    (range(0xE0, 0xE1), (range(0xA0, 0xC0), _ANY)),
    (range(0xE1, 0xED), (_ANY, _ANY)),
    (range(0xED, 0xEE), (range(0x80, 0xA0), _ANY)),
    (range(0xEE, 0xF0), (_ANY, _ANY)),
    (range(0xF0, 0xF1), (range(0x90, 0xC0), _ANY, _ANY)),
    (range(0xF1, 0xF4), (_ANY, _ANY, _ANY)),
    (range(0xF4, 0xF5), (range(0x80, 0x90), _ANY, _ANY)),
]
_EXPECTED_AFTER = {
    byte: ranges for lead_bytes, ranges in _SEQUENCES for byte in lead_bytes
}


class IncrementalUtf8Decoder:
    """Decodes byte chunks to text, buffering an incomplete character until its last byte arrives.

    The state is the continuation byte ranges still expected. UTF-8 is self-synchronising, so the
    last three bytes determine it. Invalid bytes become U+FFFD, as when decoding a single chunk.
    """

    def __init__(self) -> None:
        self._held = b""

    def feed(self, chunk: bytes) -> str:
        """Decode a chunk and return the characters it completes."""
        data = self._held + chunk
        expected, n_pending = (), 0
        for byte in data[-3:]:
            if expected and byte in expected[0]:
                expected, n_pending = expected[1:], n_pending + 1
            else:
                expected = _EXPECTED_AFTER.get(byte, ())
                n_pending = 1
        n_complete = len(data) - n_pending if expected else len(data)
        self._held = data[n_complete:]
        return data[:n_complete].decode(errors="replace")

    def finish(self) -> str:
        """Flush the buffer: return U+FFFD if input ended mid-character, else an empty string."""
        pending, self._held = self._held, b""
        return pending.decode(errors="replace")
