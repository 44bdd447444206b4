"""Cutting a job's lineage in the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame

from chartscope.sources.workspace import shared_root


def checkpointed(df: DataFrame) -> DataFrame:
    """The rows of ``df``, computed once and kept in the session's checkpoint folder.

    A lost executor then costs a read, not the work that led to the rows.
    """
    context = df.sparkSession.sparkContext
    root = shared_root(df.sparkSession)
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(root)
    return df.checkpoint()
