"""Streaming jobs: exactly-once landing appends and marts equal to a batch build.

Input files arrive in two stages with a restart in between, out of
loaded_at order and one file per micro-batch.
"""

from pyspark.sql import Window
from pyspark.sql import functions as F

from starmart.functions.fill import fill_defaults
from starmart.operators.marts import MART_NAMES, build_marts
from starmart.operators.staging import typed_sales, union_batches
from starmart.operators.star import Star
from starmart.plans import incremental
from starmart.schema import RECORD_FIELDS
from starmart.sources.landing import read_landing, table_path
from starmart.streaming import landing as stream
from starmart.streaming.star import merge_stream
from tests.helpers import assert_same_rows

LANDING_OUT = ["raw_id", *RECORD_FIELDS, "loaded_at"]


def _late(spark, folder):
    return spark.read.parquet(table_path(folder, "pet_sales_late"))


def _arrive(late, in_dir, parts):
    """Append each part of the late batch as its own files, newest loaded_at first."""
    for lo, hi in parts:
        chunk = late.where((F.col("_part") >= lo) & (F.col("_part") < hi)).drop("_part")
        chunk.coalesce(1).write.mode("append").parquet(in_dir)


def _numbered(late):
    # Parts by descending loaded_at, so later micro-batches hold earlier rows.
    return late.withColumn("_part", F.ntile(4).over(Window.orderBy(F.desc("loaded_at"), "raw_id")))


def test_ingest_appends_each_row_once_across_restarts(spark, sf001, tmp_path):
    late = _late(spark, sf001)
    numbered = _numbered(late).cache()
    in_dir, sink, ckpt = (str(tmp_path / n) for n in ("in", "landing", "progress"))
    _arrive(numbered, in_dir, [(1, 3)])
    stream.ingest_stream(stream.read_batches(spark, in_dir, 1), sink, ckpt)
    first = spark.read.parquet(sink).count()
    _arrive(numbered, in_dir, [(3, 5)])
    stream.ingest_stream(stream.read_batches(spark, in_dir, 1), sink, ckpt)
    # A restart with nothing new appends nothing.
    stream.ingest_stream(stream.read_batches(spark, in_dir, 1), sink, ckpt)
    got = spark.read.parquet(sink).select(*LANDING_OUT)
    assert 0 < first < late.count()
    assert_same_rows(got.collect(), late.select(*LANDING_OUT).collect())


def test_marts_equal_batch_build_over_both_tables(spark, sf001, tmp_path):
    late = _late(spark, sf001)
    numbered = _numbered(late).cache()
    base = read_landing(spark, table_path(sf001, "pet_sales_raw"))
    in_dir = str(tmp_path / "in")
    root = str(tmp_path / "wh")
    incremental.merge_batch(spark, base, root)
    for parts in [(1, 2)], [(2, 5)]:
        _arrive(numbered, in_dir, parts)
        merge_stream(stream.read_batches(spark, in_dir, 1), root, f"{root}/progress", marts_root=f"{root}/marts")

    both = union_batches(base, read_landing(spark, table_path(sf001, "pet_sales_late")))
    expected = build_marts(Star.from_typed(typed_sales(both)))
    for name in MART_NAMES:
        got = spark.read.parquet(f"{root}/marts/{name}")
        want = fill_defaults(expected[name])
        assert got.columns == want.columns, name
        assert_same_rows(got.collect(), want.collect())
