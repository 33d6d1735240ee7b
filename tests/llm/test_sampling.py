"""Tests for bottom-k sampling."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows
from tremorlake.llm.sampling import sample_bottom_k


@pytest.mark.parametrize("n_rows", [0, 30, 100_000])
def test_bottom_k_sample_matches_full_sort_of_distinct_rows(spark, n_rows):
    df = spark.range(n_rows).selectExpr("if(id % 3 = 0, 0, id) as key")
    sample_hash = F.when(F.col("key") % 2 == 0, F.xxhash64("key"))
    assert_same_rows(
        sample_bottom_k(df, sample_hash, 50),
        df.distinct().filter(sample_hash.isNotNull()).orderBy(sample_hash).limit(50),
    )
