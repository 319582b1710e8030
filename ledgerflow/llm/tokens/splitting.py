"""Pre-tokenization with a vocabulary's split pattern, consistent with the Unicode tables in `tiktoken`."""

import sys
from functools import cache

import regex

# A code point that no version of Unicode will assign.
_UNASSIGNED_CODE_POINT = 0xFFFF


class RegexSplitter:
    """Finds the matches of a split pattern and returns them as UTF-8 bytes.

    Each Unicode version adds letters, and `regex` usually supports them first. `tiktoken` treats them as
    unassigned, which ends a run of letters, so they are matched that way here. Pieces keep their original bytes.
    """

    def __init__(self, pattern: str):
        self._pattern = regex.compile(pattern)
        self._stand_ins = dict.fromkeys(
            map(ord, recent_characters()), _UNASSIGNED_CODE_POINT
        )

    def __call__(self, text: str) -> list[bytes]:
        masked_text = text if text.isascii() else text.translate(self._stand_ins)
        return [
            text[match.start() : match.end()].encode()
            for match in self._pattern.finditer(masked_text)
        ]


@cache
def recent_characters() -> str:
    """Return the characters that are assigned in the installed `regex` but not in the installed `tiktoken`."""
    from tiktoken import Encoding

    assigned_chars = regex.sub(
        r"[\p{Cn}\p{Co}\p{Cs}]+", "", "".join(map(chr, range(sys.maxunicode + 1)))
    )
    # With one token id per byte, encoding a text returns the bytes matched by the pattern.
    ranks = {bytes([byte]): byte for byte in range(256)}
    unassigned_encoding = Encoding(
        "unassigned", pat_str=r"\p{Cn}", mergeable_ranks=ranks, special_tokens={}
    )
    return bytes(unassigned_encoding.encode_ordinary(assigned_chars)).decode()
