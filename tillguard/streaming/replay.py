"""Replay historical deliveries through a stream to backfill a new result table or test a monitor."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillguard.operators.keys import union_all
from tillguard.schemas import TableSpec
from tillguard.session import run_concurrently
from tillguard.streaming.inbox import Inbox


def replay(
    inbox: Inbox,
    staged: Mapping[TableSpec, DataFrame],
    start_query: Callable[[], StreamingQuery],
    single_days: int = 1,
) -> None:
    """Publish staged tables in date order: one backlog batch, then the last ``single_days`` dates one at a time.

    After each delivery, ``start_query`` starts the stream, which resumes from its checkpoint and stops once caught up.
    """
    file_dates = union_all(df.select("file_date") for df in staged.values()).distinct()
    latest_dates = file_dates.orderBy(F.desc("file_date")).take(single_days + 1)
    is_unpublished = F.lit(True)
    for (file_date,) in reversed(latest_dates):
        in_batch = is_unpublished & (F.col("file_date") <= file_date)
        publish_tasks = (
            partial(inbox.publish, spec, df.filter(in_batch), str(file_date))
            for spec, df in staged.items()
        )
        run_concurrently(inbox.spark, *publish_tasks)
        start_query().awaitTermination()
        is_unpublished = F.col("file_date") > file_date
