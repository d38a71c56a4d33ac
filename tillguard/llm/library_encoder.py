"""Encode text with any ``tokenizers`` definition file, caching ids per word when the tokenizer allows it."""

from __future__ import annotations

import json
import re
import struct

from tokenizers import Tokenizer

from tillguard.llm.vocabularies import PieceCache, byte_alphabet

# Pipeline steps of a tokenizer that lower-cases, drops whitespace and never lets a token span two words.
WORD_LEVEL_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
WORD_LEVEL_PRETOKENIZERS = [
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]

# Latin or Cyrillic letters with optional trailing punctuation. The steps above only lower-case and split the two.
_SIMPLE_WORD = re.compile("([a-zÀ-ÖØ-öø-ÿЀ-џ]+)([.,;:!?]*)")


class LibraryEncoder:
    """Produces the ids of ``Tokenizer.encode(text, add_special_tokens=False)``, packed in ``id_bytes`` bytes each."""

    def __init__(self, definition: bytes, id_bytes: int):
        self._tokenizer = Tokenizer.from_buffer(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._model = self._tokenizer.model
        self._code = {2: "H", 4: "I"}[id_bytes]
        self._alphabet = byte_alphabet()
        self._cache = PieceCache(self._encode_word)

        config = json.loads(definition)
        self._wordwise = (
            (config["normalizer"] or {}).get("normalizers") == WORD_LEVEL_NORMALIZERS
            and (config["pre_tokenizer"] or {}).get("pretokenizers")
            == WORD_LEVEL_PRETOKENIZERS
            and not any(token["normalized"] for token in config["added_tokens"])
        )
        self._added = [
            token["content"].encode().lower() for token in config["added_tokens"]
        ]

    def encode(self, text: str) -> bytes:
        lowercased = text.encode().lower()
        if self._wordwise and not any(token in lowercased for token in self._added):
            return self._cache.ids_of(lowercased.split())
        return self._encode_fully(text)

    def pack(self, ids: list[int]) -> bytes:
        return struct.pack(f"<{len(ids)}{self._code}", *ids)

    def _encode_word(self, word: bytes) -> bytes:
        text = word.decode()
        if not (match := _SIMPLE_WORD.fullmatch(text)):
            return self._encode_fully(text)
        letters, punctuation = match.groups()
        if punctuation:
            return self._cache[letters.encode()] + self._cache[punctuation.encode()]
        byte_level_text = (
            text
            if text.isascii()
            else text.lower().encode().decode("latin-1").translate(self._alphabet)
        )
        return self.pack([token.id for token in self._model.tokenize(byte_level_text)])

    def _encode_fully(self, text: str) -> bytes:
        return self.pack(self._tokenizer.encode(text, add_special_tokens=False).ids)
