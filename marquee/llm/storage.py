"""Intermediate tables in the shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from marquee.session import scratch_path


def saved(frame: DataFrame, name: str) -> DataFrame:
    """Write a table under the session's checkpoint folder and read it back.

    Its rows are then computed once, whatever uses them, and survive the loss of an executor.
    """
    path = scratch_path(frame.sparkSession, name)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
