"""Write a corpus as shards of raw token ids, with a minimal perfect hash index from document keys to offsets.

Texts are shuffled once to sort them by key, then tokenized by the tasks that write the shards. Later stages only
shuffle per-document metadata. See :mod:`tillguard.llm.token_files` for the file layout.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import islice, tee

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from tillguard.llm.library_encoder import LibraryEncoder
from tillguard.llm.tasks import (
    SLICE_BYTES,
    Shared,
    column,
    to_record_batch,
    slice_bounds,
    sanitize_text,
)
from tillguard.llm.token_files import (
    FINGERPRINT_PREFIX,
    MANIFEST,
    LOCATION_FIELDS,
    INDEX_RECORD_DTYPE,
    TokenFiles,
)
from tillguard.llm.vocabularies import read_vocabulary
from tillguard.operators.keys import lookup_join
from tillguard.scratch import materialize_with_metrics, step_with_scratch
from tillguard.sources.folders import Folder

WORD_BPE = "word_bpe_49k.json"


@step_with_scratch()
def write_token_store(
    docs: DataFrame,
    location: str,
    tokenizer: str = WORD_BPE,
    end_id: int = 1,
    key: str = "doc_id",
    text: str = "text",
    shard_bytes: int = 1 << 28,
    keys_per_index: int = 1 << 17,
) -> TokenStore:
    """Tokenize each text in full, append ``end_id``, and write the ids to a new folder in ascending key order.

    Every row is stored; a null or empty text produces only ``end_id``. Null keys sort first and cannot be looked up.
    Rows with duplicate keys are ordered by text hash, and the index points to the first one.

    Args:
        location: a missing or empty folder accessible to all executors.
        tokenizer: any ``tokenizers`` library file. Ids use two bytes if they all fit, otherwise four.
        key: an integer or string column.
        keys_per_index: the average number of keys per index partition. Each is built in memory by one task.
    """
    spark = docs.sparkSession
    folder = Folder(spark, location)
    if folder.names():
        raise FileExistsError(f"{location} is not empty")
    for name in ("payload", "index"):
        Folder(spark, f"{location}/{name}").create()
    tokenizer_json = read_vocabulary(tokenizer)
    max_id = max(end_id, *Tokenizer.from_buffer(tokenizer_json).get_vocab().values())
    files = TokenFiles(folder.uri, id_bytes=2 if max_id < 1 << 16 else 4)

    texts_df = docs.select(column(key).alias("key"), sanitize_text(text).alias("text"))
    encoder = Shared(spark, LibraryEncoder, tokenizer_json, files.id_bytes)
    locations_df = _write_shards(texts_df, files, encoder, end_id, shard_bytes)
    locations_df, metrics = materialize_with_metrics(
        locations_df, "written-documents", documents=F.count("*")
    )
    encoder.release()
    _build_catalog(locations_df).write.parquet(f"{files.uri}/catalog")

    store = TokenStore(
        spark,
        replace(files, index_parts=metrics["documents"] // keys_per_index + 1),
        key,
    )
    _write_index(store)
    manifest = {
        "key": key,
        "id_bytes": files.id_bytes,
        "index_parts": store.files.index_parts,
        "end_id": end_id,
    }
    folder.write_text(MANIFEST, json.dumps(manifest))
    return store


@dataclass(frozen=True)
class TokenStore:
    """Spark reader for a token store. Reads return the key, ``start``, ``n_tokens`` and ``token_ids``.

    ``start`` is the total token count of all preceding documents. Ids are packed as little-endian unsigned
    32-bit integers, regardless of their width on disk.
    """

    spark: SparkSession
    files: TokenFiles
    key: str

    @classmethod
    def open(cls, spark: SparkSession, location: str) -> TokenStore:
        """Open an existing store. A partially written store cannot be opened."""
        folder = Folder(spark, location)
        return cls(
            spark,
            TokenFiles.open(folder.uri),
            json.loads(folder.read_text(MANIFEST))["key"],
        )

    def catalog(self) -> DataFrame:
        """Return each document's location and an ``indexed`` flag, set if the index entry for its ``key`` points to it."""
        return self.spark.read.parquet(f"{self.files.uri}/catalog")

    def fetch(self, keys_df: DataFrame) -> DataFrame:
        """Return one document per distinct key, skipping unknown keys. ``keys_df`` must have the store's key column."""
        return self._read(
            self._locate(
                keys_df.select(column(self.key).alias("key")).dropna().distinct()
            )
        )

    def read_all(self) -> DataFrame:
        """Read all rows through the index, falling back to the catalog for null or duplicate keys."""
        catalog_df = self.catalog()
        locations_df = self._locate(catalog_df.where("indexed").select("key"))
        return self._read(
            locations_df.union(
                catalog_df.where("NOT indexed").select(locations_df.columns)
            )
        )

    def _locate(self, keys_df: DataFrame) -> DataFrame:
        files = self.files

        def probe_partition(lookup_keys: pa.Table) -> pa.Table:
            hashes = lookup_keys["hash"].to_numpy()
            fingerprints = lookup_keys["fingerprint"].to_numpy()
            match_indices, records = files.probe_index(
                lookup_keys["part"][0].as_py(), hashes, fingerprints
            )
            return pa.table(
                {
                    "key": lookup_keys["key"].take(match_indices),
                    **{name: records[name].copy() for name in LOCATION_FIELDS},
                }
            )

        return (
            _with_key_hashes(keys_df, files)
            .groupBy("part")
            .applyInArrow(
                probe_partition, _build_keyed_schema(keys_df, *LOCATION_FIELDS)
            )
        )

    def _read(self, locations_df: DataFrame) -> DataFrame:
        files = self.files

        def read_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                locations = zip(
                    *(
                        batch[name].to_pylist()
                        for name in ("shard", "offset", "n_tokens")
                    )
                )
                buffer, buffered_bytes = [], 0
                for end, ids in enumerate(files.read_payloads(locations), 1):
                    buffer.append(ids.astype("<u4").tobytes())
                    buffered_bytes += len(buffer[-1])
                    if buffered_bytes >= SLICE_BYTES or end == len(batch):
                        yield batch[end - len(buffer) : end].append_column(
                            "token_ids", pa.array(buffer, pa.binary())
                        )
                        buffer, buffered_bytes = [], 0

        # Partition by token range so that one task reads adjacent documents in file order.
        range_id = F.shiftright("start", 20)
        sorted_df = locations_df.repartition(
            _task_count(self.spark), range_id
        ).sortWithinPartitions("start")
        documents_df = sorted_df.mapInArrow(
            read_batches,
            _build_keyed_schema(locations_df, *LOCATION_FIELDS).add(
                "token_ids", "binary"
            ),
        )
        return documents_df.select(
            F.col("key").alias(self.key), "start", "n_tokens", "token_ids"
        )


def _write_shards(
    texts_df: DataFrame,
    files: TokenFiles,
    shared_encoder: Shared[LibraryEncoder],
    end_id: int,
    shard_bytes: int,
) -> DataFrame:
    """Return payload locations, writing the shards on evaluation. Shards are ordered by ``task`` and ``turn``."""
    schema = _build_keyed_schema(texts_df, "turn", "shard", "offset", "n_tokens")
    arrow_schema = to_arrow_schema(schema)

    def write_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder.get()
        end_token = encoder.pack([end_id])
        slices = (
            batch[start:stop]
            for batch in batches
            for start, stop in slice_bounds(batch["text"])
        )
        key_rows, text_rows = tee(
            row
            for chunk in slices
            for row in zip(chunk["key"].to_pylist(), chunk["text"].to_pylist())
        )
        locations = files.write_payloads(
            (encoder.encode(text) + end_token for _, text in text_rows), shard_bytes
        )
        entries = ((key, *location) for location, (key, _) in zip(locations, key_rows))
        while rows := list(islice(entries, 10_000)):
            yield to_record_batch(rows, arrow_schema)

    # Identical rows can be in any order, so salt with the source partition id to spread a hot key across ranges.
    sort_columns = ["key", "tie", "origin"]
    salted_df = texts_df.withColumns(
        {"tie": F.xxhash64("text"), "origin": F.spark_partition_id()}
    )
    sorted_df = (
        salted_df.repartitionByRange(*sort_columns)
        .sortWithinPartitions(*sort_columns)
        .select("key", "text")
    )
    return sorted_df.mapInArrow(write_batches, schema).withColumn(
        "task", F.spark_partition_id()
    )


def _build_catalog(locations_df: DataFrame) -> DataFrame:
    """Compute ``start`` from a running total of shard sizes, and flag the first row per non-null key as ``indexed``."""
    shards_df = locations_df.groupBy("task", "turn", "shard").agg(
        F.sum("n_tokens").alias("size")
    )
    shard_start = F.sum("size").over(Window.orderBy("task", "turn")) - F.col("size")
    catalog_df = lookup_join(
        locations_df, shards_df.select("shard", shard_start.alias("earlier")), "shard"
    )
    catalog_df = catalog_df.withColumn("start", F.expr("earlier + offset")).select(
        "key", *LOCATION_FIELDS
    )
    duplicates_df = (
        catalog_df.groupBy("key")
        .agg(F.min("start").alias("first"), F.count("*").alias("rows"))
        .where("rows > 1")
    )
    is_indexed = F.expr("key IS NOT NULL AND start = coalesce(first, start)")
    return lookup_join(catalog_df, duplicates_df, "key", "left").select(
        "key", *LOCATION_FIELDS, is_indexed.alias("indexed")
    )


def _write_index(store: TokenStore) -> None:
    """Build each index partition in a single task. Empty partitions get an empty file, so a missing file is an error."""
    files = store.files

    def build_partition(
        group_key: tuple[pa.Scalar], _: pa.Table, entries: pa.Table
    ) -> pa.Table:
        records = np.rec.fromarrays(
            [entries[name].to_numpy() for name in INDEX_RECORD_DTYPE.names],
            dtype=INDEX_RECORD_DTYPE,
        )
        files.write_index(group_key[0].as_py(), entries["hash"].to_numpy(), records)
        return pa.table({"keys": pa.array([len(records)], pa.int64())})

    partitions = store.spark.range(files.index_parts).toDF("part").groupBy("part")
    entries = (
        _with_key_hashes(store.catalog().where("indexed"), files)
        .select("part", "hash", *INDEX_RECORD_DTYPE.names)
        .groupBy("part")
    )
    partitions.cogroup(entries).applyInArrow(build_partition, "keys long").agg(
        F.sum("keys")
    ).first()


def _with_key_hashes(keys_df: DataFrame, files: TokenFiles) -> DataFrame:
    key_string = F.col("key").cast("string")
    hashes = {
        "hash": F.xxhash64(key_string),
        "fingerprint": F.xxhash64(F.concat(F.lit(FINGERPRINT_PREFIX), key_string)),
    }
    return keys_df.withColumns(hashes).withColumn(
        "part", F.pmod("hash", F.lit(files.index_parts))
    )


def _build_keyed_schema(df: DataFrame, *names: str) -> StructType:
    schema = StructType().add("key", df.schema["key"].dataType)
    for name in names:
        schema.add(name, "long")
    return schema


def _task_count(spark: SparkSession) -> int:
    """Return an explicit partition count to prevent AQE coalescing: location rows are tiny but their payloads are large."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
