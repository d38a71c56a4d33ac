"""Byte-level BPE with a backtracking encoder and an offset-table decoder.

A token sequence is the BPE encoding of a text if and only if every adjacent pair is *compatible*, meaning that
the pair's bytes alone would encode to exactly those two tokens (Berglund and van der Merwe, "Formalizing BPE
Tokenization", 2023). Instead of replaying merges, the encoder takes the longest token compatible with the previous
one and backtracks if there is none. Ids are packed as little-endian unsigned 32-bit integers in a binary column.
"""

from __future__ import annotations

import json
import re
import struct
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache

import ahocorasick
import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex, pre_tokenizers

from tillguard.llm.tasks import Shared, column, sanitize_text, with_computed_columns
from tillguard.llm.vocabularies import PieceCache, byte_alphabet, read_vocabulary

BYTE_BPE = "byte_bpe_50k.json"
MAX_CACHED_PAIRS = 500_000

# Byte-level pre-tokenization regex. L, N and S are placeholders for letters, numbers and whitespace.
PRETOKENIZER_PATTERN = (
    "'s|'t|'re|'ve|'m|'ll|'d| ?[{L}]+| ?[{N}]+| ?[^{S}{L}{N}]+|[{S}]+(?![^{S}])|[{S}]+"
)
UNICODE_CLASSES = {"L": r"\p{L}", "N": r"\p{N}", "S": r"\s"}

_NON_BMP_CHAR = re.compile("[\U00010000-\U0010ffff]")
_INFINITE_RANK = 1 << 62


def encode_texts(
    df: DataFrame,
    tokenizer: str = BYTE_BPE,
    text: str = "text",
    round_trip: bool = False,
) -> DataFrame:
    """Encode each full text, adding packed ``token_ids`` and ``n_tokens``. Null or empty text yields no tokens.

    The ids match those of the ``tokenizers`` library, so a special token's literal string encodes to that token.

    Args:
        tokenizer: A byte-level BPE file in the ``tokenizers`` JSON format.
        round_trip: Whether to also decode the ids into a ``decoded`` column.
    """
    shared_codec = _shared_codec(df, tokenizer)

    def encode(content: str) -> tuple:
        codec = shared_codec.get()
        ids = codec.encode(content)
        return (
            (ids, len(ids) // 4, codec.decode(ids))
            if round_trip
            else (ids, len(ids) // 4)
        )

    schema = "token_ids binary, n_tokens long" + (
        ", decoded string" if round_trip else ""
    )
    return with_computed_columns(df, [sanitize_text(text)], schema, encode)


def decode_ids(
    df: DataFrame, tokenizer: str = BYTE_BPE, ids_col: str = "token_ids"
) -> DataFrame:
    """Decode packed ids into ``decoded``. Null becomes an empty string, and truncated characters become U+FFFD."""
    shared_codec = _shared_codec(df, tokenizer)
    packed = F.coalesce(column(ids_col), F.lit(b""))
    return with_computed_columns(
        df,
        [packed],
        "decoded string",
        lambda value: (shared_codec.get().decode(value),),
    )


def unpack_ids(df: DataFrame, ids_col: str = "token_ids") -> DataFrame:
    """Unpack ids into an ``input_ids`` array column. Null becomes an empty array."""
    packed = F.coalesce(column(ids_col), F.lit(b""))
    return with_computed_columns(
        df,
        [packed],
        "input_ids array<int>",
        lambda value: (np.frombuffer(value, "<i4"),),
    )


def _shared_codec(df: DataFrame, tokenizer: str) -> Shared[Codec]:
    return Shared(
        df.sparkSession,
        Codec,
        Vocabulary.parse(read_vocabulary(tokenizer)),
        piece_patterns(),
    )


@dataclass(frozen=True)
class Vocabulary:
    """Token bytes indexed by id, merges in rank order as ``(left, right, merged)`` ids, and special tokens."""

    tokens: Sequence[bytes]
    merges: Sequence[tuple[int, int, int]]
    special: dict[str, int]

    @classmethod
    def parse(cls, content: bytes) -> Vocabulary:
        """Parse a tokenizer file, raising ``ValueError`` unless it is plain byte-level BPE."""
        config = json.loads(content)
        model = config["model"]
        splitter = config["pre_tokenizer"] or {}
        added_tokens = config["added_tokens"]
        unsupported = [
            config["normalizer"],
            splitter.get("add_prefix_space"),
            *map(
                model.get,
                (
                    "dropout",
                    "end_of_word_suffix",
                    "continuing_subword_prefix",
                    "ignore_merges",
                ),
            ),
            *(
                token[option]
                for token in added_tokens
                for option in ("single_word", "lstrip", "rstrip")
            ),
        ]
        if (
            model["type"] != "BPE"
            or splitter.get("type") != "ByteLevel"
            or not splitter["use_regex"]
            or any(unsupported)
        ):
            raise ValueError("only plain byte-level BPE tokenizers are supported")
        ids = model["vocab"]
        special = {token["content"]: token["id"] for token in added_tokens}
        to_byte = {ord(char): byte for byte, char in enumerate(byte_alphabet())}
        by_id = {
            idx: token.translate(to_byte).encode("latin-1")
            for token, idx in ids.items()
            if token not in special
        }
        by_id |= {idx: token.encode() for token, idx in special.items()}
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        merges = [(ids[left], ids[right], ids[left + right]) for left, right in pairs]
        return cls(
            [by_id.get(idx, b"") for idx in range(max(by_id) + 1)], merges, special
        )


@cache
def piece_patterns() -> tuple[str, str]:
    """Build two variants of ``PRETOKENIZER_PATTERN``: a much faster one for BMP-only text, and one for any text.

    Python and the ``tokenizers`` library use different Unicode versions, so the character classes are derived
    from the library. All of their members are in the first four Unicode planes.
    """
    characters = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x40000)]))
    bmp_classes, full_classes = {}, {}
    for name, pattern in UNICODE_CLASSES.items():
        runs = pre_tokenizers.Split(
            Regex(f"{pattern}+"), "removed", invert=True
        ).pre_tokenize_str(characters)
        ranges = [f"{re.escape(run[0])}-{re.escape(run[-1])}" for run, _ in runs]
        full_classes[name] = "".join(ranges)
        bmp_classes[name] = "".join(
            char_range for char_range in ranges if not _NON_BMP_CHAR.match(char_range)
        )
    return PRETOKENIZER_PATTERN.format(**bmp_classes), PRETOKENIZER_PATTERN.format(
        **full_classes
    )


class PairCompatibilityCache(dict):
    """Caches whether ``(left, right)`` tokens can be adjacent. Populated lazily, as there are billions of pairs."""

    def __init__(self, merges: Sequence[tuple[int, int, int]]):
        super().__init__()
        self._rank = {
            (left, right): rank for rank, (left, right, _) in enumerate(merges)
        }
        self._made: dict[int, tuple[int, int, int]] = {}
        unreached = {merged for _, _, merged in merges}
        for rank, (left, right, merged) in enumerate(merges):
            if (
                left not in unreached
                and right not in unreached
                and self._stay_apart(left, right, rank)
            ):
                self._made[merged] = rank, left, right
                unreached.discard(merged)

    def __missing__(self, pair: tuple[int, int]) -> bool:
        if len(self) >= MAX_CACHED_PAIRS:
            self.clear()
        compatible = self[pair] = self._stay_apart(*pair, _INFINITE_RANK)
        return compatible

    def can_form(self, token: int) -> bool:
        """Return whether merging can produce this token. Earlier merges can make a vocabulary entry unreachable."""
        return token in self._made

    def _stay_apart(self, left: int, right: int, rank_limit: int) -> bool:
        """Undo both tokens' merges, latest first, checking that no boundary pair merges before ``rank_limit``."""
        while self._rank.get((left, right), _INFINITE_RANK) >= rank_limit:
            left_rank, _, left_tail = self._made.get(left, (-1, left, left))
            right_rank, right_head, _ = self._made.get(right, (-1, right, right))
            if left_rank == right_rank == -1:
                return True
            if left_rank > right_rank:
                left, rank_limit = left_tail, left_rank
            else:
                # Merges of equal rank apply left to right, so one across the token boundary would take precedence.
                right, rank_limit = right_head, right_rank + 1
        return False


class Codec:
    """Byte-level BPE encoder and decoder for individual strings."""

    def __init__(self, vocabulary: Vocabulary, patterns: tuple[str, str]):
        self._basic_pieces, self._any_pieces = map(re.compile, patterns)
        self._special = {
            token: struct.pack("<I", idx) for token, idx in vocabulary.special.items()
        }
        longest_first = sorted(self._special, key=len, reverse=True)
        self._special_split = re.compile(
            "(" + ("|".join(map(re.escape, longest_first)) or "(?!)") + ")"
        )
        self._lengths = [len(token) for token in vocabulary.tokens]
        self._offsets = np.cumsum([0, *self._lengths])
        self._bytes = np.frombuffer(b"".join(vocabulary.tokens), np.uint8)
        self._compatible = PairCompatibilityCache(vocabulary.merges)

        # The automaton requires strings, so represent each byte as its Latin-1 character.
        reachable = {
            token.decode("latin-1"): idx
            for idx, token in enumerate(vocabulary.tokens)
            if len(token) == 1 or self._compatible.can_form(idx)
        }
        self._matcher = ahocorasick.Automaton()
        self._shorter: dict[int, int | None] = {}
        for token, idx in reachable.items():
            self._matcher.add_word(token, idx)
            prefixes = (token[:end] for end in range(len(token) - 1, 0, -1))
            self._shorter[idx] = next(
                (reachable[prefix] for prefix in prefixes if prefix in reachable), None
            )
        self._matcher.make_automaton()
        self._cache = PieceCache(self._encode_piece)

    def encode(self, text: str) -> bytes:
        pattern = (
            self._any_pieces
            if not text.isascii() and _NON_BMP_CHAR.search(text)
            else self._basic_pieces
        )
        parts = self._special_split.split(text)
        parts[::2] = [self._cache.ids_of(pattern.findall(part)) for part in parts[::2]]
        parts[1::2] = [self._special[part] for part in parts[1::2]]
        return b"".join(parts)

    def decode(self, packed: bytes) -> str:
        ids = np.frombuffer(packed, "<u4").astype(np.int64)
        starts = self._offsets[ids]
        lengths = self._offsets[ids + 1] - starts
        shifts = np.repeat(starts - (np.cumsum(lengths) - lengths), lengths)
        return (
            self._bytes[shifts + np.arange(len(shifts))]
            .tobytes()
            .decode(errors="replace")
        )

    def _encode_piece(self, piece: str) -> bytes:
        """Encode a piece in linear time. Only one compatible sequence reaches each position, so none is revisited."""
        latin1_text = piece if piece.isascii() else piece.encode().decode("latin-1")
        size = len(latin1_text)
        lengths = self._lengths
        prefix_ids = self._shorter
        compatible = self._compatible
        longest_match: list[int | None] = [None] * (size + 1)
        for end_index, token in self._matcher.iter(latin1_text):
            longest_match[end_index + 1 - lengths[token]] = token

        token_ids: list[int] = []
        position, token = 0, longest_match[0]
        while position < size:
            if token is None:
                rejected_token = token_ids.pop()
                position -= lengths[rejected_token]
                token = prefix_ids[rejected_token]
            elif not token_ids or compatible[token_ids[-1], token]:
                token_ids.append(token)
                position += lengths[token]
                token = longest_match[position]
            else:
                token = prefix_ids[token]
        return struct.pack(f"<{len(token_ids)}I", *token_ids)
