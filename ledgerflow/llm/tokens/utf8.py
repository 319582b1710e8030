"""Incremental UTF-8 decoding, needed because a token may end in the middle of a character."""

_INITIAL_STATE = "between characters"
# Well-formed sequences per RFC 3629: maps each state to its (low byte, high byte, next state) transitions.
_TRANSITIONS = {
    _INITIAL_STATE: [
        (0xC2, 0xDF, "one to go"),
        (0xE0, 0xE0, "after E0"),
        (0xE1, 0xEC, "two to go"),
        (0xED, 0xED, "after ED"),
        (0xEE, 0xEF, "two to go"),
        (0xF0, 0xF0, "after F0"),
        (0xF1, 0xF3, "three to go"),
        (0xF4, 0xF4, "after F4"),
    ],
    "one to go": [(0x80, 0xBF, _INITIAL_STATE)],
    "two to go": [(0x80, 0xBF, "one to go")],
    "three to go": [(0x80, 0xBF, "two to go")],
    "after E0": [(0xA0, 0xBF, "one to go")],
    "after ED": [(0x80, 0x9F, "one to go")],
    "after F0": [(0x90, 0xBF, "two to go")],
    "after F4": [(0x80, 0x8F, "two to go")],
}
_NEXT_STATE = {
    (state, byte): target
    for state, arcs in _TRANSITIONS.items()
    for low, high, target in arcs
    for byte in range(low, high + 1)
}
_MAX_PENDING_BYTES = 3


class Utf8StreamDecoder:
    """Incremental decoder that emits each character once complete and replaces invalid bytes with U+FFFD."""

    def __init__(self):
        self._unfinished = b""

    def feed(self, chunk: bytes) -> str:
        data = self._unfinished + chunk
        # Any byte that is not a valid continuation resets the state machine, so only the last few bytes matter.
        state, num_pending = _INITIAL_STATE, 0
        for byte in data[-_MAX_PENDING_BYTES:]:
            if (state, byte) not in _NEXT_STATE:
                state, num_pending = _INITIAL_STATE, 0
            state = _NEXT_STATE.get((state, byte), _INITIAL_STATE)
            num_pending = 0 if state == _INITIAL_STATE else num_pending + 1
        num_complete = len(data) - num_pending
        self._unfinished = data[num_complete:]
        return data[:num_complete].decode(errors="replace")

    def finish(self) -> str:
        """Flush any incomplete character as U+FFFD and reset the decoder for reuse."""
        pending, self._unfinished = self._unfinished, b""
        return "�" if pending else ""
