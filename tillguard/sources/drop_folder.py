"""Access to the drop folder where branches deliver their daily files."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillguard.functions.text import backup_path
from tillguard.sources import file_tasks
from tillguard.sources.folders import Folder

# Matches paths with a hidden component, which Spark's file scans skip unless it is specified explicitly.
_HIDDEN_FROM_SCANS = r"(\A|/)[._]"


class DropFolder:
    """A folder of delivered files, identified by their relative ``file_path``. This class never deletes them."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.uri = Folder(spark, location).uri

    @property
    def scan_root(self) -> str:
        """The folder URI with glob characters escaped for Spark's readers."""
        return _escape_wildcards(self.uri)

    def listing(self) -> DataFrame:
        """List every file's ``file_path``, ``size_bytes`` and ``modified_ns``, walking the folders on the executors.

        Spark's built-in file sources skip zero-byte files, which must be reported as failed.
        """
        if not Folder(self.spark, self.uri).exists():
            raise FileNotFoundError(f"there is no drop folder {self.uri}")
        entries_df = self.map_files(
            self.spark.range(1, numPartitions=1),
            file_tasks.top_entries,
            "file_path string",
        )
        schema = "file_path string, size_bytes bigint, modified_ns bigint"
        return self.map_files(
            repartition_files(entries_df), file_tasks.files_under, schema
        )

    def text_pieces(self, files_df: DataFrame) -> DataFrame:
        """Read the given files as line-aligned byte chunks (``piece``), each with its file's first line (``header``).

        A text scan of the folder would index every file in it. This opens only the given files, and still splits
        large files across tasks according to ``spark.sql.files.maxPartitionBytes``.
        """
        split_size = F.lit(self.spark._jconf.filesMaxPartitionBytes())
        offsets = F.explode(F.sequence(F.lit(0), "size_bytes", split_size))
        splits_df = files_df.select(
            "file_path", offsets.alias("start"), split_size.alias("length")
        )
        schema = "file_path string, header string, piece binary"
        return self.map_files(
            repartition_files(splits_df, "start"),
            file_tasks.text_stretch,
            schema,
            batch_rows=64,
        )

    def with_file_path(self, df: DataFrame) -> DataFrame:
        """Add each row's relative source ``file_path`` to a DataFrame scanned from this folder."""
        url_column = "_metadata.file_path"
        decoded_url_sql = f"if(contains({url_column}, '%'), url_decode(replace({url_column}, '+', '%2B')), {url_column})"
        return df.withColumn(
            "file_path", F.expr(f"substring({decoded_url_sql}, {len(self.uri) + 2})")
        )

    def map_files(
        self,
        files_df: DataFrame,
        func: Callable[..., Iterable[tuple]],
        schema: str,
        batch_rows: int = 10_000,
    ) -> DataFrame:
        """Apply ``func(folder, *row)`` to each row of ``files_df`` on the executors and return the rows it yields."""
        return files_df.mapInPandas(
            file_tasks.make_row_mapper(self.uri, func, batch_rows), schema
        )

    def archive(self, files_df: DataFrame, destination: str) -> None:
        """Copy files to their backup paths under ``destination``."""
        target_uri = F.lit(Folder(self.spark, destination).uri).alias("target")
        copy_tasks_df = files_df.select(
            "file_path", target_uri, backup_path("file_path").alias("backup")
        )
        self._run(repartition_files(copy_tasks_df), file_tasks.copy_file)

    def unpack(self, bundle_df: DataFrame) -> None:
        """Extract files into this folder from a table of ``file_path`` and ``file_bytes``."""
        Folder(self.spark, self.uri).create()
        self._run(bundle_df.select("file_path", "file_bytes"), file_tasks.write_file)

    def _run(
        self, files_df: DataFrame, func: Callable[..., Iterable[tuple[str]]]
    ) -> None:
        self.map_files(files_df, func, "file_path string").write.format("noop").mode(
            "append"
        ).save()


def is_skipped_by_scan() -> Column:
    """Return whether Spark's file sources skip a listed file because it is empty or has a hidden path."""
    return (F.col("size_bytes") == 0) | F.col("file_path").rlike(_HIDDEN_FROM_SCANS)


def repartition_files(files_df: DataFrame, *extra_keys: str) -> DataFrame:
    """Repartition file paths across all cores. The rows are so small that Spark underestimates the work per row."""
    return files_df.repartition(
        files_df.sparkSession.sparkContext.defaultParallelism, "file_path", *extra_keys
    )


def _escape_wildcards(path: str) -> str:
    return re.sub(r"[\\{}\[\]*?]", r"\\\g<0>", path)
