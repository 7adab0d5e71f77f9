"""Tests for materializing intermediate tables."""

from tests.support import assert_rows_equal
from tickbook.llm.corpus import settled
from tickbook.session import temporary_settings


def test_small_table_writes_one_file_per_core_with_aqe_coalescing_disabled(
    spark, tmp_path
):
    cores = spark.sparkContext.defaultParallelism
    settings = {
        "spark.sql.shuffle.partitions": str(10 * cores),
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with temporary_settings(spark, settings):
        assert_rows_equal(
            settled(spark.range(1000).repartition("id"), f"{tmp_path}/table"),
            spark.range(1000),
        )
    assert len(list(tmp_path.glob("table/*.parquet"))) == cores
