import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from emporia import schemas
from emporia.sources import files, stages, tables
from tests.helpers import assert_rows_equal, rows_of


def _tmp():
    return tempfile.mkdtemp(prefix="emporia-test-")


def test_legacy_csv_headers_tokens_and_spacing(spark):
    path = os.path.join(_tmp(), "crm.csv")
    # Made-up CRM export rows for the test.
    text = (' Customer Name ,EMAIL_ADDR ,  Signup_Dt,Home City  , Marketing Segment\n'
            '"\tAnn O\'Neil ", a@x.example ,"March 05, 2021",Oak,NA\n'
            'N/A,null,,"",nan\n'
            '"Bob ""The"" Cook",N/A,2021-01-02,  ,\n')
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)
    got = rows_of(files.read_legacy_customers(spark, path))
    assert got == [("\tAnn O'Neil ", " a@x.example ", "March 05, 2021", "Oak", None),
                   ("N/A", None, None, None, None),
                   ('Bob "The" Cook', None, "2021-01-02", "  ", None)]


def test_catalog_csv_with_crlf(spark):
    path = os.path.join(_tmp(), "catalog.csv")
    text = ("SKU, item_name,dept , list_price_usd ,supplier_cost,in_stock_units \r\n"
            "1001,KETTLE 1,HOME,12.345678901234567,7.5,40\r\n"
            "1002,\"LAMP, TALL\",HOME,,oops,\r\n")
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write(text)
    got = rows_of(files.read_supplier_catalog(spark, path))
    assert got == [(1001, "KETTLE 1", "HOME", 12.345678901234567, 7.5, 40),
                   (1002, "LAMP, TALL", "HOME", None, None, None)]


@pytest.mark.parametrize("fmt", ["parquet", "csv"])
def test_stage_round_trip_keeps_nulls_repeats_and_micros(spark, fmt):
    rows = [(1, 2, 3, 4.5, None, dt.datetime(2024, 1, 2, 3, 4, 5, 678901)),
            (1, 2, 3, 4.5, None, dt.datetime(2024, 1, 2, 3, 4, 5, 678901)),
            (None, 2, None, 0.1, 0.25, dt.datetime(2024, 2, 1))]
    df = spark.createDataFrame(rows, schemas.ORDER_ITEMS)
    stage = _tmp()
    stages.write_stage(df.limit(1), stage, "t", format=fmt)
    stages.write_stage(df, stage, "t", format=fmt)
    back = stages.read_stage(spark, stage, "t", schemas.ORDER_ITEMS, format=fmt)
    assert_rows_equal(rows_of(back), rows)


def test_missing_stage_table_fails(spark):
    with pytest.raises(Exception):
        stages.read_stage(spark, _tmp(), "never_written").collect()


def test_load_fails_on_missing_or_mistyped_column(spark, sf_dir):
    src = _tmp()
    for name in schemas.OPERATIONAL:
        df = spark.read.parquet(os.path.join(sf_dir, f"{name}.parquet"))
        if name == "reviews":
            df = df.drop("rating")
        df.write.parquet(os.path.join(src, f"{name}.parquet"))
    with pytest.raises(tables.SchemaError):
        tables.load_operational_tables(spark, src)

    bad = _tmp()
    for name in schemas.OPERATIONAL:
        df = spark.read.parquet(os.path.join(sf_dir, f"{name}.parquet"))
        if name == "customers":
            df = df.withColumn("age", F.when(F.col("customer_id") % 7 == 0, F.lit("old")).otherwise(
                F.col("age").cast("string")))
        df.write.parquet(os.path.join(bad, f"{name}.parquet"))
    with pytest.raises(Exception):
        tables.load_operational_tables(spark, bad).collect()


def test_load_counts_every_row(spark, sf_dir, duck_for):
    got = dict(rows_of(tables.load_operational_tables(spark, sf_dir)))
    con = duck_for(sf_dir)
    for name in schemas.OPERATIONAL:
        assert got[name] == con.execute(f"SELECT COUNT(*) FROM {name}").fetchone()[0]


def test_bad_value_fails_even_without_ansi(spark):
    df = spark.createDataFrame([("1",), ("old",), (None,)], "age string")
    schema = T.StructType([f for f in schemas.CUSTOMERS.fields if f.name == "age"])
    before = spark.conf.get("spark.sql.ansi.enabled")
    try:
        spark.conf.set("spark.sql.ansi.enabled", "false")
        with pytest.raises(Exception, match="cannot be read as int"):
            tables.conform(df, schema, "customers").collect()
        assert tables.conform(df.where("age <> 'old' OR age IS NULL"), schema).collect() == [(1,), (None,)]
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)


def test_runner_saves_a_job_result(spark):
    from emporia.plans import run
    small = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    out = os.path.join(_tmp(), "result")
    run.main(["top_rated_products", small, out, "--format", "csv"])
    back = stages.read_stage(spark, os.path.dirname(out), "result",
                             T.StructType([T.StructField("product_id", T.LongType()),
                                           T.StructField("name", T.StringType()),
                                           T.StructField("category", T.StringType()),
                                           T.StructField("review_count", T.LongType()),
                                           T.StructField("avg_rating", T.DoubleType())]), format="csv")
    from emporia.plans import jobs
    assert sorted(rows_of(back)) == sorted(rows_of(jobs.top_rated_products(spark, small)))
    assert "category_revenue" in run.JOBS and "top_customers" in run.JOBS
