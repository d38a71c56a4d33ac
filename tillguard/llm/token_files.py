"""Token store file layout and single-document lookups without Spark::

    payload/<shard>.ids   raw little-endian token ids, with documents concatenated in ascending key order
    index/<part>.mph      for the keys that hash to this partition: all pilots, then one INDEX_RECORD_DTYPE per slot
    catalog/              Parquet: each document's key, shard, offset, n_tokens and start
    store.json            the token id width and the number of index partitions; written last

Shard names are random, so a retried or speculative task never overwrites another task's file. Only shards listed
in the catalog belong to the store.
"""

from __future__ import annotations

import json
import secrets
from collections.abc import Iterable, Iterator
from contextlib import ExitStack
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import xxhash

from tillguard.llm.perfect_hash import PILOT, find_pilots, get_bucket, get_slot
from tillguard.sources.file_tasks import open_folder

MANIFEST = "store.json"
LOCATION_FIELDS = ("shard", "offset", "n_tokens", "start")
INDEX_RECORD_DTYPE = np.dtype(
    [(name, "<i8") for name in ("fingerprint", *LOCATION_FIELDS)]
)

# Keys are hashed as strings with XXH64 and Spark's seed. The fingerprint is the hash with this prefix prepended.
HASH_SEED = 42
FINGERPRINT_PREFIX = "fingerprint:"


@dataclass(frozen=True)
class TokenFiles:
    """Token store files under the fully qualified ``uri``. Offsets and lengths are in tokens, not bytes."""

    uri: str
    id_bytes: int
    index_parts: int = 1

    @classmethod
    def open(cls, uri: str) -> TokenFiles:
        """Open a fully written store from its manifest."""
        with open_folder(uri).open_input_stream(MANIFEST) as file:
            manifest = json.loads(file.read())
        return cls(uri, manifest["id_bytes"], manifest["index_parts"])

    def get(self, key: int | str) -> np.ndarray | None:
        """Return the token ids for a key, or None if it is missing. Takes three small reads regardless of store size."""
        folder = open_folder(self.uri)
        hashes = _hash(str(key))
        fingerprints = _hash(f"{FINGERPRINT_PREFIX}{key}")
        with folder.open_input_file(
            _index_path(int(hashes[0]) % self.index_parts)
        ) as index_file:
            num_slots = index_file.size() // (
                PILOT.itemsize + INDEX_RECORD_DTYPE.itemsize
            )
            if not num_slots:
                return None
            pilot = index_file.read_at(
                PILOT.itemsize, int(get_bucket(hashes, num_slots)[0]) * PILOT.itemsize
            )
            slot = int(
                get_slot(hashes, fingerprints, np.frombuffer(pilot, PILOT), num_slots)[
                    0
                ]
            )
            record = index_file.read_at(
                INDEX_RECORD_DTYPE.itemsize,
                num_slots * PILOT.itemsize + slot * INDEX_RECORD_DTYPE.itemsize,
            )
        fingerprint, shard, offset, n_tokens, _ = np.frombuffer(
            record, INDEX_RECORD_DTYPE
        )[0].tolist()
        if fingerprint != fingerprints[0]:
            return None
        (ids,) = self.read_payloads([(shard, offset, n_tokens)])
        return ids

    def write_payloads(
        self, payloads: Iterable[bytes], shard_bytes: int
    ) -> Iterator[tuple[int, int, int, int]]:
        """Append payloads to new shards, yielding (shard sequence number, shard id, offset, length) for each."""
        folder = open_folder(self.uri)
        shard_seq, bytes_written = -1, shard_bytes
        with ExitStack() as stack:
            for payload in payloads:
                if bytes_written >= shard_bytes:
                    stack.close()
                    shard_seq, shard, bytes_written = (
                        shard_seq + 1,
                        secrets.randbits(63),
                        0,
                    )
                    file = stack.enter_context(
                        folder.open_output_stream(
                            _shard_path(shard), buffer_size=1 << 20
                        )
                    )
                file.write(payload)
                yield shard_seq, shard, bytes_written // self.id_bytes, len(
                    payload
                ) // self.id_bytes
                bytes_written += len(payload)

    def read_payloads(
        self, locations: Iterable[tuple[int, int, int]]
    ) -> Iterator[np.ndarray]:
        """Yield the token ids at each (shard, offset, length) location."""
        folder = open_folder(self.uri)
        for shard, shard_locations in groupby(locations, lambda location: location[0]):
            with folder.open_input_file(_shard_path(shard)) as file:
                for _, offset, n_tokens in shard_locations:
                    payload = file.read_at(
                        n_tokens * self.id_bytes, offset * self.id_bytes
                    )
                    yield np.frombuffer(payload, f"<u{self.id_bytes}", count=n_tokens)

    def write_index(self, part: int, hashes: np.ndarray, records: np.ndarray) -> None:
        """Index one partition's distinct keys. Idempotent: each attempt writes an identical temp file and renames it."""
        folder = open_folder(self.uri)
        temp_path = f"index/.{secrets.token_hex(8)}.draft"
        with folder.open_output_stream(temp_path) as file:
            if num_slots := len(records):
                pilots = find_pilots(hashes, records["fingerprint"])
                slots = get_slot(
                    hashes,
                    records["fingerprint"],
                    pilots[get_bucket(hashes, num_slots)],
                    num_slots,
                )
                file.write(pilots.tobytes())
                file.write(records[np.argsort(slots)].tobytes())
        folder.move(temp_path, _index_path(part))

    def probe_index(
        self, part: int, hashes: np.ndarray, fingerprints: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Look up a batch of keys in one partition and return the input positions and records of the matches."""
        with open_folder(self.uri).open_input_file(_index_path(part)) as file:
            content = file.read()
        num_slots = len(content) // (PILOT.itemsize + INDEX_RECORD_DTYPE.itemsize)
        if not num_slots:
            return np.empty(0, np.int64), np.empty(0, INDEX_RECORD_DTYPE)
        pilots = np.frombuffer(content, PILOT, num_slots)[get_bucket(hashes, num_slots)]
        slots = get_slot(hashes, fingerprints, pilots, num_slots)
        records = np.frombuffer(
            content, INDEX_RECORD_DTYPE, num_slots, num_slots * PILOT.itemsize
        )[slots]
        match_indices = np.flatnonzero(records["fingerprint"] == fingerprints)
        return match_indices, records[match_indices]


def _hash(text: str) -> np.ndarray:
    return np.array([xxhash.xxh64_intdigest(text.encode(), HASH_SEED)], np.uint64).view(
        np.int64
    )


def _shard_path(shard: int) -> str:
    return f"payload/{shard:016x}.ids"


def _index_path(part: int) -> str:
    return f"index/{part:06d}.mph"
