from __future__ import annotations

import hashlib
import json
import random
import struct
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    index_by_id,
    documents,
    load_reference_tokenizer,
    table,
)
from tillguard.llm import bpe, queries
from tillguard.llm.token_store import WORD_BPE
from tillguard.llm.vocabularies import PieceCache, byte_alphabet, read_vocabulary


def pack_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


@pytest.fixture(scope="module")
def library() -> Tokenizer:
    return load_reference_tokenizer(bpe.BYTE_BPE)


@pytest.fixture(scope="module")
def codec() -> bpe.Codec:
    return bpe.Codec(
        bpe.Vocabulary.parse(read_vocabulary(bpe.BYTE_BPE)), bpe.piece_patterns()
    )


def test_query_matches_reference_tokenizer(spark, corpus, texts, library):
    actual = index_by_id(queries.bpe_round_trip(spark, corpus))
    assert len(actual) == len(texts)
    for doc_id, text in enumerate(texts):
        ids = library.encode(text or "", add_special_tokens=False).ids
        decoded = library.decode(ids, skip_special_tokens=False)
        digests = (
            hashlib.sha256(content).hexdigest()
            for content in (pack_ids(ids), decoded.encode())
        )
        assert tuple(actual[doc_id].values()) == (doc_id, len(ids), *digests)


@settings(max_examples=500)
@given(st.one_of(st.text(), st.text("ab e'st\n\t.0=-\u00a0\u0085\x1f", max_size=200)))
def test_encode_matches_reference_and_round_trips(codec, library, text):
    ids = codec.encode(text)
    assert ids == pack_ids(library.encode(text, add_special_tokens=False).ids)
    assert codec.decode(ids) == text


def test_unicode_character_classes_match_reference(codec, library):
    text = "".join(
        f"a{chr(codepoint)}1{chr(codepoint)}'s "
        for codepoint in range(0, 0x110000, 53)
        if not 0xD800 <= codepoint < 0xE000
    )
    assert codec.encode(text) == pack_ids(
        library.encode(text, add_special_tokens=False).ids
    )


@given(st.lists(st.one_of(st.integers(0, 255), st.integers(0, 50256))))
def test_decode_matches_reference(codec, library, ids):
    assert codec.decode(pack_ids(ids)) == library.decode(ids, skip_special_tokens=False)


@pytest.mark.parametrize("seed", range(25))
def test_random_merge_tables_with_unreachable_tokens_match_reference(seed):
    rng = random.Random(seed)
    tokens = list("abc")
    merges = []
    while len(merges) < 25:
        pair = [rng.choice(tokens[: rng.randint(2, len(tokens))]) for _ in range(2)]
        if "".join(pair) not in tokens:
            merges.append(pair)
            tokens.append("".join(pair))
    pre_tokenizer = {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": True,
    }
    vocab = {
        token: token_id for token_id, token in enumerate(byte_alphabet() + tokens[3:])
    }
    model = {"type": "BPE", "vocab": vocab, "merges": merges}
    config = json.dumps(
        {
            "added_tokens": [],
            "normalizer": None,
            "pre_tokenizer": pre_tokenizer,
            "model": model,
        }
    )
    codec = bpe.Codec(bpe.Vocabulary.parse(config.encode()), bpe.piece_patterns())
    reference = Tokenizer.from_str(config)
    for text in (
        "".join(rng.choices("aabc", k=rng.randint(1, 40))) for _ in range(200)
    ):
        assert codec.encode(text) == pack_ids(reference.encode(text).ids)


def test_encode_time_scales_linearly_with_word_length(codec):
    def time_encode(length: int) -> float:
        start_time = time.process_time()
        codec.encode("=" * length + "ab" * length)
        return time.process_time() - start_time

    assert time_encode(40_000) < 30 * max(time_encode(4_000), 0.005)


def test_stored_ids_can_be_decoded_and_unpacked(spark, library):
    rows = index_by_id(
        bpe.unpack_ids(
            bpe.decode_ids(bpe.encode_texts(documents(spark, EDGE_CASE_TEXTS)))
        )
    )
    for doc_id, text in enumerate(EDGE_CASE_TEXTS):
        assert (rows[doc_id]["decoded"], rows[doc_id]["input_ids"]) == (
            text or "",
            library.encode(text or "").ids,
        )
    assert (
        bpe.decode_ids(table(spark, [(None,)], "token_ids binary")).first().decoded
        == ""
    )


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        bpe.Vocabulary.parse(read_vocabulary(WORD_BPE))


def test_cache_does_not_exceed_capacity():
    cache = PieceCache(str.encode, capacity=10)
    assert cache.ids_of(map(str, range(100))) == "".join(map(str, range(100))).encode()
    assert len(cache) <= 10 and "0" in cache
