"""Sizing of the Arrow batches that Python functions read."""

from __future__ import annotations

from pyspark.sql import DataFrame

BATCH_BYTES = 8 * 2**20


def in_small_batches(df: DataFrame) -> DataFrame:
    """Bound batches by bytes too, so that many long texts never meet in one batch.

    Spark reads the setting when it plans a query, so it is set on the session.
    """
    df.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
    return df
