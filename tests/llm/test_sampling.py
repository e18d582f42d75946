"""Tests that filtering by a hash threshold does not change which rows are sampled."""

import pytest
from pyspark.sql.functions import xxhash64

from vicinal.llm.sampling import sample_by_hash


@pytest.mark.parametrize("rows, size", [(0, 5), (3, 5), (50_000, 1), (50_000, 2000)])
def test_sample_matches_full_sort_with_limit(spark, rows, size):
    df = spark.range(rows)
    expected_df = df.orderBy(xxhash64("id")).limit(size)
    assert sample_by_hash(df, size, "id").collect() == expected_df.collect()
