"""Helpers for loading public tokenizer files, and a bounded cache of encoded words."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable
from pathlib import Path
from typing import AnyStr

MAX_CACHED_PIECES = 650_000
MAX_CACHED_PIECE_LENGTH = 48


def read_vocabulary(path: str) -> bytes:
    """Read a tokenizer file, resolving relative paths against ``TOKENIZER_DIR``.

    Only the driver needs the file; its contents are sent to the executors.
    """
    return Path(os.environ.get("TOKENIZER_DIR", ""), path).read_bytes()


def byte_alphabet() -> list[str]:
    """Return the byte-level vocabulary alphabet: printable bytes map to themselves, the rest to U+0100 onwards."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    fallback_code_points = iter(range(0x100, 0x200))
    return [
        chr(byte if byte in printable else next(fallback_code_points))
        for byte in range(256)
    ]


class PieceCache(dict):
    """A cache of packed token ids by text piece, populated on first access.

    When full, it evicts the newest half. Frequent pieces tend to appear early, so they stay cached.
    """

    def __init__(
        self, encode: Callable[[AnyStr], bytes], capacity: int = MAX_CACHED_PIECES
    ):
        super().__init__()
        self._encode = encode
        self._capacity = capacity

    def __missing__(self, piece: AnyStr) -> bytes:
        ids = self._encode(piece)
        if len(piece) <= MAX_CACHED_PIECE_LENGTH:
            if len(self) >= self._capacity:
                for _ in range(self._capacity // 2):
                    self.popitem()
            self[piece] = ids
        return ids

    def ids_of(self, pieces: Iterable[AnyStr]) -> bytes:
        """Return the concatenated packed token ids of ``pieces``."""
        return b"".join(map(self.__getitem__, pieces))
