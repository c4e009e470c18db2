"""Small tables that are computed once and stored."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from citypicks.plans.inputs import work_root
from citypicks.sources.lake import delete_path

_stored: ContextVar[list[str] | None] = ContextVar("stored", default=None)


def materialize(df: DataFrame) -> DataFrame:
    """Compute a small, much-reused table once and cut its lineage.

    The rows are written as Parquet into a fresh folder under the session's
    checkpoint dir and read back, so consumers (joins, scalar subqueries) read
    the stored rows instead of re-running the cleaning behind them, and a lost
    executor does not force a recompute.  One job computes the table, and Spark
    broadcasts it or not by its stored size.
    """
    path = f"{work_root(df.sparkSession)}/tables/{uuid.uuid4().hex}"
    df.write.parquet(path)
    if (stored := _stored.get()) is not None:
        stored.append(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_result(df: DataFrame) -> DataFrame:
    """``materialize`` for a result that outlives the ``temporary_tables`` block it is made in."""
    token = _stored.set(None)
    try:
        return materialize(df)
    finally:
        _stored.reset(token)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Delete the tables that ``materialize`` stores within the block when it ends."""
    paths: list[str] = []
    token = _stored.set(paths)
    try:
        yield
    finally:
        _stored.reset(token)
        for path in paths:
            delete_path(spark, path)
