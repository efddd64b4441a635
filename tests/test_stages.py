"""The three stages and the incremental segments on the smallest tables."""

import os
import subprocess
import sys
import tempfile

import pytest

from emporia.operators import audit
from emporia.plans import stages
from emporia.sources.stages import read_stage
from emporia.sources.tables import load_tables
from emporia.sources.workspace import fresh_dir
from tests.conftest import data_root
from tests.helpers import assert_rows_equal, rows_of


@pytest.fixture(scope="module")
def small():
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="module")
def finished(spark, small):
    folder = fresh_dir(spark, "stages")
    return folder, rows_of(stages.full_run(spark, load_tables(spark, small), folder))


def test_full_run_writes_every_table(spark, finished):
    folder, counts = finished
    sizes = dict(counts)
    assert sizes["headline_findings"] > 0 and sizes["recommendations"] > 0
    assert all(size == read_stage(spark, folder, name).count() for name, size in counts)


def test_model_stage_alone_repeats_its_rows(spark, finished):
    again = fresh_dir(spark, "stages")
    stages.model_stage(spark, finished[0], again)
    for name in ("customer_segments", "recommendations", "stockout_risk"):
        assert_rows_equal(rows_of(read_stage(spark, again, name)), rows_of(read_stage(spark, finished[0], name)))


def test_saved_table_leaves_no_shuffle_files():
    """In a session of its own, whose local folder the test can read."""
    code = """
import pathlib, sys, time
from pyspark.sql import SparkSession
from emporia.sources.stages import saved
spark = (SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").config("spark.local.dir", sys.argv[1])
         .config("spark.checkpoint.dir", sys.argv[1] + "/shared").getOrCreate())
assert saved(spark.range(1000).groupBy("id").count(), "counts").count() == 1000
time.sleep(2)
print("left", sum(f.stat().st_size for f in pathlib.Path(sys.argv[1]).rglob("shuffle_*.data")))
"""
    done = subprocess.run([sys.executable, "-c", code, tempfile.mkdtemp(prefix="emporia-local-")],
                          capture_output=True, text=True, timeout=120)
    assert done.returncode == 0, done.stderr
    assert int(done.stdout.split("left")[-1]) < 1000


def test_audit_counts_the_saved_order_lines(spark, small, finished):
    tables = load_tables(spark, small)
    lines = read_stage(spark, finished[0], "order_lines", stages.ORDER_LINES)
    assert_rows_equal(rows_of(read_stage(spark, finished[0], "cleaning_audit")), rows_of(audit.cleaning_audit(tables)))
    found = {(r["table"], r["metric"]): r["value"] for r in audit.cleaning_audit(tables, lines.limit(5)).collect()}
    assert found["order_items", "rows_clean"] == 5


def test_lines_are_joined_to_their_orders_once(spark, finished):
    """The later stages read the joined lines, not the two tables; an order id found twice marks its lines once."""
    lines = spark.createDataFrame([(1, 7, 2, 5.0, 0.0), (1, 8, -1, 5.0, 0.0), (2, 7, 1, 5.0, 0.0), (3, 7, 1, 5.0, 0.0)],
                                  "order_id long, product_id long, quantity int, unit_price double, discount double")
    orders = spark.sql("SELECT * FROM VALUES (1L, 10L, TIMESTAMP_NTZ '2024-01-01'), (2L, 10L, TIMESTAMP_NTZ '2024-01-02'), "
                       "(2L, 11L, TIMESTAMP_NTZ '2024-01-03') AS t(order_id, customer_id, order_date)")
    placed = stages.placed_lines(lines, orders).select("order_id", "product_id", "customer_id", "first_match")
    assert_rows_equal(rows_of(placed), [(1, 7, 10, True), (1, 8, 10, True), (2, 7, 10, True), (2, 7, 11, False)])
    inputs = stages._clean_inputs(spark, finished[0])
    assert inputs["lines"].inputFiles() and all("/placed_lines/" in file for file in inputs["lines"].inputFiles())


def test_saved_order_lines_stay_in_small_parts(spark, finished):
    """Their parts follow the session's shuffle partitions; they are not merged by their size on disk."""
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    for name in ("order_lines", "placed_lines"):
        assert len(read_stage(spark, finished[0], name).inputFiles()) == parts
