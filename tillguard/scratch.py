"""Materialize intermediate tables in the cluster's shared checkpoint directory.

A materialized table truncates lineage, survives executor loss and gives the optimizer accurate size statistics.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from tillguard.errors import TillguardError
from tillguard.sources.folders import TemporaryFolder

_STEP_TEMP_FOLDERS: ContextVar[list[TemporaryFolder]] = ContextVar("made_by_step")


def get_scratch_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Only a session that runs in a single process may leave it unset. Its scratch folders then lie beside Spark's
    own temporary files and go away like them; the session itself is not changed.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise TillguardError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return "file:" + getattr(spark._jvm, "java.lang.System").getProperty(
        "java.io.tmpdir"
    )


def create_scratch_path(spark: SparkSession, label: str) -> str:
    """Return an unused path in a new folder, deleted when the current step ends or otherwise on application exit."""
    folder = TemporaryFolder(spark, get_scratch_root(spark))
    _STEP_TEMP_FOLDERS.get([]).append(folder)
    return f"{folder.uri}/{label}"


@contextmanager
def step_with_scratch() -> Iterator[None]:
    """Delete the scratch tables created in this block on exit, so they do not accumulate in a long-running job."""
    temp_folders: list[TemporaryFolder] = []
    token = _STEP_TEMP_FOLDERS.set(temp_folders)
    try:
        yield
    finally:
        _STEP_TEMP_FOLDERS.reset(token)
        for folder in temp_folders:
            folder.discard()


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write ``rows`` to a scratch Parquet table and return a DataFrame that reads it back."""
    spark = rows.sparkSession
    path = create_scratch_path(spark, label)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_with_metrics(
    rows: DataFrame, label: str, /, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like :func:`materialize`, but also return aggregate metrics observed during the same pass."""
    observation = Observation()
    materialized_df = materialize(
        rows.observe(
            observation, *(metric.alias(name) for name, metric in metrics.items())
        ),
        label,
    )
    return materialized_df, observation.get
