from __future__ import annotations

import struct
import zlib
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.samples import (
    index_by_id,
    documents,
    generate_random_text,
    load_reference_tokenizer,
    table,
)
from tillguard.llm import perfect_hash, queries
from tillguard.llm.bpe import BYTE_BPE
from tillguard.llm.library_encoder import LibraryEncoder
from tillguard.llm.token_files import TokenFiles
from tillguard.llm.token_store import WORD_BPE, TokenStore, write_token_store
from tillguard.llm.vocabularies import read_vocabulary
from tillguard.session import with_setting


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = load_reference_tokenizer(WORD_BPE)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encoder() -> LibraryEncoder:
    return LibraryEncoder(read_vocabulary(WORD_BPE), 2)


def test_stored_token_ids_match_reference_tokenizer(spark, corpus, texts, ids_of):
    actual = index_by_id(queries.stored_token_ids(spark, corpus))
    offset = 0
    assert len(actual) == len(texts)
    for doc_id, text in enumerate(texts):
        ids = [*ids_of(text), 1]
        checksum = zlib.crc32(struct.pack(f"<{len(ids)}I", *ids))
        assert tuple(actual[doc_id].values()) == (doc_id, offset, len(ids), checksum)
        offset += len(ids)


@settings(max_examples=500)
@given(
    st.one_of(st.text(), st.text("aSt'.,!? \nÉéßÿ×ЁЙйΣ\u0301\u00a01<|>", max_size=60))
)
def test_per_word_encoding_matches_full_text_encoding(encoder, ids_of, text):
    assert encoder.encode(text) == encoder.pack(ids_of(text))


def test_fast_path_characters_match_reference_tokenizer(encoder, ids_of):
    text = " ".join(
        f"{chr(code_point)} x{chr(code_point)}y," for code_point in range(0x20, 0x500)
    )
    assert encoder.encode(text) == encoder.pack(ids_of(text))


@pytest.mark.parametrize("size", [1, 2, 3, 7, 1000, 50_000])
def test_hash_function_is_perfect_and_minimal(size):
    hashes, fingerprints = np.random.default_rng(size).integers(
        -(2**63), 2**63, (2, size)
    )
    hashes[: min(size, 3)] = hashes[0]
    pilots = perfect_hash.find_pilots(hashes, fingerprints)[
        perfect_hash.get_bucket(hashes, size)
    ]
    assert sorted(perfect_hash.get_slot(hashes, fingerprints, pilots, size)) == list(
        range(size)
    )


def test_sharded_store_preserves_token_order_and_supports_key_lookup(
    spark, tmp_path, ids_of
):
    texts = {key: generate_random_text(12, key) for key in range(900, -300, -7)}
    docs = table(spark, list(texts.items()), "doc_id long, text string")
    with with_setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        write_token_store(
            docs, str(tmp_path / "store"), shard_bytes=900, keys_per_index=3
        )
    store = TokenStore.open(spark, str(tmp_path / "store"))

    shards = dict.fromkeys(
        row.shard for row in store.catalog().orderBy("start").collect()
    )
    payload = b"".join(
        Path(tmp_path, f"store/payload/{shard:016x}.ids").read_bytes()
        for shard in shards
    )
    assert len(shards) > 16
    assert np.frombuffer(payload, "<u2").tolist() == [
        token_id for key in sorted(texts) for token_id in (*ids_of(texts[key]), 1)
    ]

    files = TokenFiles.open(store.files.uri)
    for key in range(-300, 901):
        assert (
            files.get(key).tolist() == [*ids_of(texts[key]), 1]
            if key in texts
            else files.get(key) is None
        )
    fetched = index_by_id(
        store.fetch(table(spark, [(900,), (900,), (4,), (5,), (None,)], "doc_id long"))
    )
    assert {
        key: np.frombuffer(row["token_ids"], "<u4").tolist()
        for key, row in fetched.items()
    } == {key: [*ids_of(texts[key]), 1] for key in (4, 900)}


def test_stores_null_keys_duplicate_keys_and_32_bit_token_ids(spark, tmp_path):
    rows = [
        ("b", "x", 0),
        ("b", "x", 0),
        (None, "y y", 0),
        ("a", None, 0),
        ("b", "x", 0),
    ]
    docs = table(spark, rows, "name string, text string, start long")
    store = write_token_store(docs, str(tmp_path), BYTE_BPE, end_id=70_000, key="name")
    actual = sorted(
        tuple(row)
        for row in store.read_all().select("start", "name", "n_tokens").collect()
    )
    assert actual == [(0, None, 3), (3, "a", 1), (4, "b", 2), (6, "b", 2), (8, "b", 2)]
    assert store.files.get("b").tolist() == [87, 70_000]
    with pytest.raises(FileExistsError):
        write_token_store(docs, str(tmp_path), key="name")


def test_empty_store_has_no_keys(spark, tmp_path):
    store = write_token_store(documents(spark, []), str(tmp_path))
    assert store.read_all().isEmpty() and store.files.get(1) is None
