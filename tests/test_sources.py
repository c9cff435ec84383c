"""Loading the star: declared schemas, catalog tables and schema errors."""

import pytest
from pyspark.sql import functions as F

from punctuality.plans import monthly
from punctuality.sources import schemas as S
from punctuality.sources.star import SchemaError, Star, conform
from tests.compare import assert_same_rows, spark_rows


def test_catalog_tables_give_the_same_reports_as_files(spark, sf001):
    files = Star.load(spark, sf001)
    for name in S.TABLES:
        spark.read.parquet(f"{sf001}/{name}.parquet").createOrReplaceTempView(f"otp_{name}")
    catalog = Star.from_tables(spark, {name: f"otp_{name}" for name in S.TABLES})
    assert_same_rows(spark_rows(monthly.route_otp(catalog)), spark_rows(monthly.route_otp(files)))


def test_missing_column_is_an_error_and_narrow_types_are_widened(spark, sf001):
    dates = spark.read.parquet(f"{sf001}/dim_date.parquet")
    with pytest.raises(SchemaError):
        conform(dates.drop("ServiceType"), S.DATE_SCHEMA, "dim_date")
    narrow = dates.withColumn("DateKey", F.col("DateKey").cast("int"))
    assert dict(conform(narrow, S.DATE_SCHEMA, "dim_date").dtypes)["DateKey"] == "bigint"


def test_extra_columns_pass_through_after_the_declared_ones(spark, sf001):
    users = spark.read.parquet(f"{sf001}/dim_user.parquet").withColumn("HireYear", F.lit(2020))
    conformed = conform(users, S.USER_SCHEMA, "dim_user")
    assert conformed.columns == [*S.USER_SCHEMA.fieldNames(), "HireYear"]
