"""Compute exact corpus-wide counts for the n-gram at every position, without per-token rows or a shared vocabulary.

Documents are packed into *blocks* of about a million tokens. Each block partitions its distinct n-grams, as 64-bit
keys with block-local counts, by *key range*. Each range sums the counts it receives and responds to every block with
the totals, in request order. All data for one block and range is shuffled as a single row. A frequent n-gram
therefore costs one entry per block, and a task holds only one block or one range in memory at a time.

If every block wrote to every range, the row count would grow quadratically with corpus size. The exchange therefore
uses a nested butterfly (Zhao and Canny, 2014): a block writes to a bounded number of coarse ranges, where each *relay*
merges requests from a bounded number of blocks and forwards them to finer ranges. Responses take the reverse path.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, StructType

from tillguard.llm.tasks import to_record_batch, slice_bounds

# Document roles: scored only; counted; or counted and also used to tune the model.
UNSEEN, COUNTED, TUNING = range(3)
TOKENS_PER_BATCH = 1 << 15
# Maximum number of ranges a block or relay writes to, and the approximate maximum number of senders per group. With
# million-token blocks, each row covers 64 tokens and one layer of relays scales to 2 ** 48 tokens.
FAN_IN = 1 << 14

_REQUEST_SCHEMA = "key_range long, block long, role int, ngrams binary, counts binary"
_RESPONSE_SCHEMA = (
    "key_range long, block long, role int, totals binary, n_distinct long"
)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_BOS_HASH = np.uint64(0x2545F4914F6CDD1D)


@dataclass(frozen=True)
class TokenBlock:
    """The concatenated token hashes of a group of documents, with the token count of each document."""

    tokens: np.ndarray
    lengths: np.ndarray

    @classmethod
    def unpack(cls, row: pa.Table | pa.RecordBatch) -> TokenBlock:
        """Decode a block from a single-row table or record batch."""
        lengths = row["lengths"][0].values.to_numpy()
        byte_planes = pa.decompress(
            row["ids"][0].as_buffer(), 4 * int(lengths.sum()), "zstd"
        )
        token_ids = (
            np.frombuffer(byte_planes, np.uint8)
            .reshape(4, -1)
            .T.copy()
            .view("<i4")
            .ravel()
        )
        return cls(
            np.frombuffer(row["vocabulary"][0].as_py(), "<u8")[token_ids], lengths
        )

    @property
    def starts(self) -> np.ndarray:
        return np.cumsum(self.lengths) - self.lengths

    def previous(self, values: np.ndarray, fill_value: int) -> np.ndarray:
        """Lag ``values`` by one token within each document, using ``fill_value`` for the first token."""
        shifted = np.roll(values, 1)
        shifted[self.starts] = fill_value
        return shifted

    def ngram_keys(self, length: int) -> np.ndarray:
        """Return the hash key of the n-gram of the given length ending at each token."""
        keys = self.tokens
        for _ in range(1, length):
            context = self.previous(keys, _BOS_HASH)
            keys = (context ^ context >> np.uint64(29)) * _HASH_MULTIPLIER + self.tokens
        return keys


class NgramCountBatch(NamedTuple):
    """A batch of documents with per-token n-gram IDs and corpus counts for each n-gram length."""

    block: TokenBlock
    ngrams: Sequence[np.ndarray]
    counts: Sequence[np.ndarray]


def pack_blocks(docs: DataFrame, block_tokens: int) -> DataFrame:
    """Pack rows of ``key``, ``role`` and ``text`` into single-role blocks. Materialize the result before using it.

    Text is lowercased and split on ASCII whitespace, and an empty token is appended to mark the end of the document.
    """
    schema = StructType.fromDDL(
        "role int, n_tokens long, lengths array<long>, vocabulary binary, ids binary"
    )
    schema = schema.add("keys", ArrayType(docs.schema["key"].dataType))
    arrow_schema = to_arrow_schema(schema)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffers_by_role: dict[int, list[tuple[pa.Array, pa.ListArray]]] = {}
        for chunk in (
            batch[start:end]
            for batch in batches
            for start, end in slice_bounds(batch["text"], block_tokens)
        ):
            for role in chunk["role"].unique().to_pylist():
                role_docs = chunk.filter(pc.equal(chunk["role"], role))
                # Splitting yields an empty token after trailing whitespace, used as the end-of-document marker.
                space, empty = (
                    pa.scalar(value, role_docs["text"].type) for value in (" ", "")
                )
                padded_text = pc.binary_join_element_wise(
                    pc.ascii_lower(role_docs["text"]), empty, space
                )
                buffer = buffers_by_role.setdefault(role, [])
                buffer.append(
                    (
                        role_docs["key"],
                        pc.ascii_split_whitespace(
                            pc.ascii_ltrim_whitespace(padded_text)
                        ),
                    )
                )
                if sum(len(tokens.values) for _, tokens in buffer) >= block_tokens:
                    yield to_record_batch(
                        [_encode_block_row(role, buffers_by_role.pop(role))],
                        arrow_schema,
                    )
        while buffers_by_role:
            yield to_record_batch(
                [_encode_block_row(*buffers_by_role.popitem())], arrow_schema
            )
        # The worker is reused, and memory retained by Arrow's pool would be unavailable to later steps.
        pa.default_memory_pool().release_unused()

    return docs.mapInArrow(pack_partition, schema).withColumn(
        "block", F.monotonically_increasing_id()
    )


def compute_corpus_counts(
    blocks: DataFrame, n_blocks: int, length: int, n_ranges: int
) -> DataFrame:
    """Count n-grams of the given ``length``, returning packed ``totals`` per ``block``, ``role`` and ``key_range``.

    The ``n_distinct`` column sums to the number of distinct n-grams counted.
    """
    n_ranges = min(n_ranges, FAN_IN)

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (batch[i : i + 1] for batch in batches for i in range(len(batch))):
            keys, counts = np.unique(
                TokenBlock.unpack(row).ngram_keys(length), return_counts=True
            )
            role = row["role"][0].as_py()
            yield _questions(
                keys, counts * (role != UNSEEN), n_ranges, row["block"][0].as_py(), role
            )

    requests_df = blocks.drop("keys").mapInArrow(build_requests, _REQUEST_SCHEMA)
    return _resolve_count_requests(requests_df, n_blocks, n_ranges).withColumn(
        "length", F.lit(length)
    )


def iter_count_batches(
    block: TokenBlock, responses: pa.Table, order: int
) -> Iterator[NgramCountBatch]:
    """Yield a block's corpus counts by token position, in small batches of whole documents to limit memory use."""
    totals, ngram_ids = [], []
    for length in range(1, order + 1):
        totals.append(
            unpack_counts(
                responses.filter(pc.equal(responses["length"], length)).sort_by(
                    "key_range"
                )["totals"]
            )
        )
        ngram_ids.append(
            np.unique(block.ngram_keys(length), return_inverse=True)[1].astype(np.int32)
        )
    split_indices = np.flatnonzero(np.diff(block.starts // TOKENS_PER_BATCH)) + 1
    columns = (
        np.split(values, block.starts[split_indices])
        for values in (block.tokens, *ngram_ids)
    )
    for lengths, tokens, *batch_ngram_ids in zip(
        np.split(block.lengths, split_indices), *columns
    ):
        yield NgramCountBatch(
            TokenBlock(tokens, lengths),
            batch_ngram_ids,
            [counts[ids] for counts, ids in zip(totals, batch_ngram_ids)],
        )


def pack_counts(counts: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Encode counts as LEB128 varints, one binary value per pair of adjacent ``bounds``. Most counts take one byte."""
    widths = np.ones(len(counts), np.int64)
    for shift in range(7, int(counts.max(initial=0)).bit_length(), 7):
        widths += counts >> shift > 0
    offsets = np.append(0, np.cumsum(widths))
    packed = np.empty(offsets[-1], np.uint8)
    positions = offsets[:-1]
    while len(counts):
        has_more = counts > 127
        packed[positions] = counts & 127 | has_more << 7
        counts = counts[has_more] >> 7
        positions = positions[has_more] + 1
    return _to_binary_array(packed, offsets[bounds])


def unpack_counts(values: pa.ChunkedArray) -> np.ndarray:
    """Decode LEB128-encoded binary values into a flat array of counts."""
    packed = _concat_bytes(values)
    positions = np.flatnonzero(packed < 128)
    counts = packed[positions].astype(np.int64)
    pending = np.arange(len(positions))
    while len(positions):
        has_more = packed[positions - 1] > 127
        positions = positions[has_more] - 1
        pending = pending[has_more]
        counts[pending] = counts[pending] << 7 | packed[positions] & 127
    return counts


def _questions(
    keys: np.ndarray, counts: np.ndarray, n_ranges: int, sender_id: int, role: int
) -> pa.RecordBatch:
    """Partition sorted keys and their counts into ``n_ranges`` equal ranges, one request row per non-empty range."""
    range_ids = ((keys >> np.uint64(32)) * np.uint64(n_ranges) >> np.uint64(32)).astype(
        np.int64
    )
    bounds = np.append(np.flatnonzero(np.diff(range_ids, prepend=-1)), len(keys))
    return pa.record_batch(
        {
            "key_range": range_ids[bounds[:-1]],
            "block": np.full(len(bounds) - 1, sender_id, np.int64),
            "role": np.full(len(bounds) - 1, role, np.int32),
            "ngrams": _to_binary_array(keys.view(np.uint8), 8 * bounds),
            "counts": pack_counts(counts, bounds),
        }
    )


def _resolve_count_requests(
    requests_df: DataFrame, n_senders: int, n_ranges: int
) -> DataFrame:
    """Return one response per request. Relays send requests just as blocks do, so they can be nested recursively."""
    if n_senders <= FAN_IN:
        return requests_df.groupBy("key_range").applyInArrow(_answer, _RESPONSE_SCHEMA)
    n_relays = math.ceil(n_senders / FAN_IN)
    n_splits = min(n_relays, FAN_IN)

    def forward_requests(requests: pa.Table) -> pa.Table:
        keys, ngram_ids = _distinct_ngrams(requests)
        return pa.table(
            _questions(
                keys,
                _sum_counts(requests, ngram_ids),
                n_ranges * n_splits,
                requests["relay"][0].as_py(),
                COUNTED,
            )
        )

    grouped_requests = requests_df.withColumn(
        "relay", F.pmod(F.xxhash64("block"), F.lit(n_relays))
    ).groupBy("key_range", "relay")
    responses_df = _resolve_count_requests(
        grouped_requests.applyInArrow(forward_requests, _REQUEST_SCHEMA),
        n_relays,
        n_ranges * n_splits,
    )
    grouped_responses = responses_df.withColumn(
        "coarse_range", F.expr(f"key_range DIV {n_splits}")
    ).groupBy("coarse_range", "block")
    return grouped_requests.cogroup(grouped_responses).applyInArrow(
        _relay_responses, _RESPONSE_SCHEMA
    )


def _answer(requests: pa.Table) -> pa.Table:
    _, ngram_ids = _distinct_ngrams(requests)
    totals = _sum_counts(requests, ngram_ids)
    return _build_responses(requests, totals[ngram_ids], np.count_nonzero(totals))


def _relay_responses(requests: pa.Table, responses: pa.Table) -> pa.Table:
    _, ngram_ids = _distinct_ngrams(requests)
    totals = unpack_counts(responses.sort_by("key_range")["totals"])
    return _build_responses(
        requests, totals[ngram_ids], pc.sum(responses["n_distinct"]).as_py()
    )


def _distinct_ngrams(requests: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct keys in the requests, and the index of each requested key among them."""
    return np.unique(_concat_bytes(requests["ngrams"]).view("<u8"), return_inverse=True)


def _sum_counts(requests: pa.Table, ngram_ids: np.ndarray) -> np.ndarray:
    return np.bincount(ngram_ids, unpack_counts(requests["counts"])).astype(np.int64)


def _build_responses(
    requests: pa.Table, totals: np.ndarray, n_distinct: int
) -> pa.Table:
    """Split ``totals`` into one response per request. ``n_distinct`` is set on the first row and is 0 elsewhere."""
    bounds = np.append(
        0, np.cumsum(pc.binary_length(requests["ngrams"]).to_numpy() // 8)
    )
    distinct_counts = np.zeros(len(requests), np.int64)
    distinct_counts[0] = n_distinct
    responses = requests.select(["key_range", "block", "role"]).append_column(
        "totals", pack_counts(totals, bounds)
    )
    return responses.append_column("n_distinct", pa.array(distinct_counts))


def _encode_block_row(
    role: int, parts: Sequence[tuple[pa.Array, pa.ListArray]]
) -> tuple:
    """Dictionary-encode a block's tokens, splitting the IDs into byte planes for better compression."""
    keys, documents = (pa.concat_arrays(arrays) for arrays in zip(*parts))
    tokens = documents.flatten().cast(pa.large_binary()).dictionary_encode()
    vocabulary = np.fromiter(
        map(xxhash.xxh3_64_intdigest, tokens.dictionary.to_numpy(zero_copy_only=False)),
        "<u8",
    )
    byte_planes = tokens.indices.to_numpy().view(np.uint8).reshape(-1, 4).T.tobytes()
    lengths = documents.value_lengths().to_numpy().astype(np.int64)
    return (
        role,
        len(tokens),
        lengths,
        vocabulary.tobytes(),
        pa.compress(byte_planes, "zstd", asbytes=True),
        keys.to_pylist(),
    )


def _to_binary_array(content: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(content)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def _concat_bytes(values: pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(values.to_numpy()), np.uint8)
