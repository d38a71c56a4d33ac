"""Sample texts and table helpers for the corpus tests. All texts are synthetic."""

from __future__ import annotations

import os
import random
from collections.abc import Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

SAMPLE_PROSE = """The old ferry left the harbour shortly after dawn, carrying a few farmers, two bicycles and a crate of
apples for the market across the bay. Nobody spoke much during the crossing. A boy counted gulls from the upper
deck while his grandmother read yesterday's paper, and the engine kept up its patient knocking until the white
houses on the far shore came slowly out of the mist."""

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f ",
    "one",
    "Two  words",
    "same same same same same same",
    "same same same same same same",
    "line\nline\n\n\n \nline\r\nline",
    "ÉCOLE École école İstanbul ΟΔΟΣ ß \u212a e\u0301",
    "no\u00a0break\u2003wide\u0085next\x1cunit\x00nul",
    "emoji \U0001f9ed\U0001f9ed and \U00020000 \U0001d7d8 beyond the basic plane",
    "it's <|endoftext|> they'LL <|ENDOFTEXT|><|startoftext|>x",
    "漢字だけの文章には空白がありません。",
    "a" * 30_000,
    SAMPLE_PROSE,
]


def generate_random_text(n_words: int, seed: int, vocabulary: int = 5000) -> str:
    """Generate random synthetic words, deterministically for a given seed."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n_words))


def generate_shuffled_prose(n_words: int, seed: int) -> str:
    """Generate text from shuffled real words so that it tokenizes like natural prose."""
    rng = random.Random(seed)
    vocabulary = sorted(set(SAMPLE_PROSE.split()))
    return " ".join(
        word for _ in range(n_words // 50) for word in rng.sample(vocabulary, 50)
    )


def table(spark: SparkSession, rows: Sequence[tuple], schema_ddl: str) -> DataFrame:
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema)).coalesce(2)


def documents(spark: SparkSession, texts: Sequence[str | None]) -> DataFrame:
    return table(spark, list(enumerate(texts)), "doc_id long, text string")


def read_fixture_rows(data_dir: str, table_name: str = "documents") -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def write_corpus(
    output_dir: Path, texts: Sequence[str | None], items: Sequence[str | None] = ()
) -> str:
    """Write the ``documents`` and ``benchmark`` tables, both with IDs starting at 0, and return the directory path."""
    columns = {
        "doc_id": pa.array(range(len(texts)), pa.int64()),
        "text": pa.array(texts, pa.string()),
        "lang": pa.array(
            [["en", None][doc_id % 2] for doc_id in range(len(texts))], pa.string()
        ),
        "source": pa.nulls(len(texts), pa.string()),
        "n_chars": pa.array(
            [None if text is None else len(text) for text in texts], pa.int64()
        ),
    }
    pq.write_table(pa.table(columns), output_dir / "documents.parquet")
    benchmark = {
        "item_id": pa.array(range(len(items)), pa.int64()),
        "text": pa.array(items, pa.string()),
    }
    pq.write_table(pa.table(benchmark), output_dir / "benchmark.parquet")
    return str(output_dir)


def index_by_id(df: DataFrame) -> dict:
    """Collect the rows as dictionaries, keyed by the first column, which must be unique."""
    rows = df.toArrow().to_pylist()
    rows_by_id = {row[df.columns[0]]: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id


def ascii_lower(text: str | None) -> str:
    return "".join(char.lower() if "A" <= char <= "Z" else char for char in text or "")


def load_reference_tokenizer(filename: str) -> Tokenizer:
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], filename))
