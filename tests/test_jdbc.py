"""The JDBC extract, with the database replaced by a stand-in that answers the two
reads the extract makes: the calendar, and the fact with one predicate per day."""

import re

from pyspark.sql import DataFrameReader
from pyspark.sql import functions as F

from punctuality.plans import reference_sql
from punctuality.sources import jdbc
from tests.compare import assert_same_rows, duck_rows, duckdb_over, spark_rows


def test_extract_reads_one_partition_per_day_without_geometry(spark, sf001, monkeypatch):
    seen = {}

    def load(self, *args, **kwargs):
        return spark.read.parquet(f"{sf001}/dim_date.parquet")

    def read_jdbc(self, url, table, predicates=None, properties=None, **kwargs):
        seen.update(url=url, table=table, predicates=predicates, properties=properties)
        keys = [int(re.fullmatch(r'"DateKey" = (\d+)', p).group(1)) for p in predicates]
        return spark.read.parquet(f"{sf001}/timepoint_adherence.parquet").where(F.col("DateKey").isin(keys))

    monkeypatch.setattr(DataFrameReader, "load", load)
    monkeypatch.setattr(DataFrameReader, "jdbc", read_jdbc)
    got = jdbc.extract_months(spark, "jdbc:example://warehouse/otp", "2023-11")
    assert seen["table"] == "timepoint_adherence"
    assert len(seen["predicates"]) == 61
    assert seen["properties"]["preferTimestampNTZ"] == "true"
    names, want = duck_rows(duckdb_over(sf001), reference_sql("semi_join_two_periods"))
    assert got.columns == names
    assert_same_rows(spark_rows(got), want)
