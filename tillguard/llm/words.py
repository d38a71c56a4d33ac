"""The two word definitions used by the operators. Both lowercase only A-Z, which preserves offsets.

A *spaced* word is delimited by ASCII whitespace, as in ``bytes.split``. A *plain* word is a sequence of ASCII
letters, digits and non-ASCII characters, so ASCII punctuation is also a delimiter.
"""

from __future__ import annotations

import re

PLAIN_WORD = re.compile(r"[0-9A-Za-z\x80-\U0010ffff]+")

_NORMALIZATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)
).lower()


def tokenize_words(text: str) -> list[bytes]:
    """Split text into lowercased plain words, encoded as UTF-8."""
    return text.encode().translate(_NORMALIZATION_TABLE).split()
