"""Byte-pair encoding (BPE) as a lazily constructed deterministic finite-state transducer.

Merges never cross a token boundary of the final result, so the two sides of such a boundary encode
independently. While reading, the incomplete token must start at an offset from which the bytes read
so far form a prefix of some token. Each such offset is one state of a nondeterministic automaton,
with its own preceding tokens. The common prefix of those token sequences is final and is emitted;
the pending bytes identify the deterministic state. The number of pending bytes is bounded by the
vocabulary, not by the input (Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023).
"""

import sys
from array import array
from functools import lru_cache
from itertools import pairwise
from os.path import commonprefix

_NO_MERGE = sys.maxsize
_START_STATE = 0


class MergeTransducer:
    """BPE encoder that reads one byte at a time and emits token ids packed as 32-bit integers.

    State ids are multiples of 256, so `state + byte` uniquely identifies a transition (arc). When the
    cache reaches `max_arcs` transitions, it is cleared and rebuilt on demand.
    """

    def __init__(self, ranks: dict[bytes, int], max_arcs: int = 690_000):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes"
            )
        self._ranks = ranks
        self._max_arcs = max_arcs
        self._unfinished = {
            token[:length] for token in ranks for length in range(len(token))
        }
        self._merged = lru_cache(1 << 15)(self._merge)
        self._arcs: dict[int, tuple[int, bytes]] = {}
        self._forget()

    def encode(self, piece: bytes) -> bytes:
        """Encode one match of the split pattern as packed token ids. A piece in the vocabulary is not split."""
        if piece in self._ranks:
            return self._packed([piece])
        arcs = self._arcs
        state = _START_STATE
        output = bytearray()
        for byte in piece:
            try:
                state, emitted = arcs[state + byte]
            except KeyError:
                state, emitted = self._determinise(state, byte)
            output += emitted
        return bytes(output + self._final_outputs[state >> 8])

    @property
    def lookahead(self) -> int:
        """The maximum number of pending bytes in any cached state."""
        return max(map(len, self._held_back))

    def _determinise(self, state: int, byte: int) -> tuple[int, bytes]:
        pending = self._held_back[state >> 8]
        if len(self._arcs) >= self._max_arcs:
            self._forget()
            state = self._state(pending)
        buffer = pending + bytes([byte])
        token_starts = [
            start
            for start in range(len(buffer) + 1)
            if buffer[start:] in self._unfinished
        ]
        emitted = (
            commonprefix([self._merged(buffer[:start]) for start in token_starts])
            if token_starts[0]
            else ()
        )
        self._arcs[state + byte] = self._state(
            buffer[sum(map(len, emitted)) :]
        ), self._packed(emitted)
        return self._arcs[state + byte]

    def _state(self, pending: bytes) -> int:
        if pending not in self._states:
            self._states[pending] = len(self._held_back) << 8
            self._held_back.append(pending)
            self._final_outputs.append(self._packed(self._merged(pending)))
        return self._states[pending]

    def _forget(self) -> None:
        self._arcs.clear()
        self._states = {b"": _START_STATE}
        self._held_back = [b""]
        self._final_outputs = [b""]

    def _merge(self, data: bytes) -> tuple[bytes, ...]:
        """Apply BPE merges to a short byte string, lowest rank first, breaking ties by leftmost position."""
        get_rank = self._ranks.get
        parts = [data[index : index + 1] for index in range(len(data))]
        ranks = [get_rank(left + right, _NO_MERGE) for left, right in pairwise(parts)]
        while ranks and (min_rank := min(ranks)) != _NO_MERGE:
            pos = ranks.index(min_rank)
            parts[pos] += parts.pop(pos + 1)
            del ranks[pos]
            if pos > 0:
                ranks[pos - 1] = get_rank(parts[pos - 1] + parts[pos], _NO_MERGE)
            if pos < len(ranks):
                ranks[pos] = get_rank(parts[pos] + parts[pos + 1], _NO_MERGE)
        return tuple(parts)

    def _packed(self, tokens) -> bytes:
        return array("i", map(self._ranks.__getitem__, tokens)).tobytes()
