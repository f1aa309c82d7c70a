"""Intermediate tables on shared storage."""

from __future__ import annotations

from pyspark.sql import DataFrame

from strata.session import run_dir


#: Parquet's writer looks at its buffers every 100 rows, which is too late where a row has megabytes.
LARGE_ROWS = {"parquet.block.size": 32 << 20, "parquet.block.size.row.check.min": 1, "parquet.page.size.row.check.min": 1}


def stored(df: DataFrame, name: str, large_rows: bool = False) -> DataFrame:
    """Write ``df`` to a folder of its own under the shared folder and read it back.

    A written table cuts the lineage, survives lost executors, takes less room than a checkpoint and
    lets Spark see its size when it plans a join.  It stays until whoever owns the shared folder clears it.
    Rows of megabytes are written, and so read again, in groups of about 32 MB if ``large_rows`` is set.
    """
    path = run_dir(df.sparkSession, name)
    df.write.options(**(LARGE_ROWS if large_rows else {})).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
