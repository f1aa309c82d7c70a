"""Intermediate tables with rows of megabytes."""

import os
from urllib.parse import urlparse

import pandas as pd
import pyarrow.parquet as pq

from strata.llm.stored import stored


def test_large_rows_are_stored_in_small_groups(spark):
    def fill(batches):
        for batch in batches:
            yield pd.DataFrame({"id": batch["id"], "data": [os.urandom(1 << 20) for _ in batch["id"]]})

    table = stored(spark.range(0, 90, 1, 1).mapInPandas(fill, "id long, data binary"), "large_rows", large_rows=True)
    files = [pq.ParquetFile(urlparse(file).path).metadata for file in table.inputFiles()]
    groups = [file.row_group(i).num_rows for file in files for i in range(file.num_row_groups)]
    assert sum(groups) == 90 and max(groups) < 45
