"""Declared schemas match the exported Parquet files, so reads never infer or silently cast."""

import os

import pytest

from strata.tables import SCHEMAS, read_table, schema


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_declared_schemas_match_the_files(spark, data_dir, folder):
    path = os.path.join(data_dir, folder)
    for name in SCHEMAS:
        found = spark.read.parquet(f"{path}/{name}.parquet").schema
        assert [(f.name, f.dataType) for f in found.fields] == [(f.name, f.dataType) for f in schema(name).fields], name
        assert read_table(spark, path, name).limit(1).count() == 1
