import os

from pyspark.sql import functions as F

from basketry.operators.audits import quality_counts
from basketry.operators.transactions import prepare_transactions
from basketry.streaming.inactivity import inactive_customers, start_inactivity_stream
from basketry.streaming.quality import current_counters, start_quality_stream
from basketry.streaming.transactions import compact_transactions, read_transactions, start_transactions_stream
from lines import RAW_COLUMNS
from frames import rows_match
import datetime as dt

T = dt.datetime(2021, 1, 1, 10, 0)


def raw_rows():
    # Made-up lines: copies of one line at rows 2, 5 and 9, arriving in different files.
    base = ("100", "P1", "Mug", 2, T, 1.5, 7.0, "X", "f.xlsx", "S")
    other = ("C101", "P2", None, -1, T, 2.0, 7.0, "X", "f.xlsx", "S")
    undated = ("102", "P3", "Jar", 1, None, 0.0, None, "X", "f.xlsx", "S")
    return [[base + (9,), other + (3,)], [base + (5,), undated + (4,)], [base + (2,), other + (6,)]]


def _feed(spark, batches, src):
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, RAW_COLUMNS).coalesce(1).write.mode("append").parquet(src)


def test_transactions_stream_resumes_and_keeps_first_copy(spark, scratch):
    src, table, ckpt = (os.path.join(scratch, p) for p in ("src", "table", "ckpt"))
    batches = raw_rows()
    _feed(spark, batches[:2], src)
    start_transactions_stream(spark, src, table, ckpt, max_files_per_trigger=1).awaitTermination()
    _feed(spark, batches[2:], src)
    start_transactions_stream(spark, src, table, ckpt, max_files_per_trigger=1).awaitTermination()
    start_transactions_stream(spark, src, table, ckpt, max_files_per_trigger=1).awaitTermination()
    got = read_transactions(spark, table)
    expected = prepare_transactions(spark.createDataFrame([r for b in batches for r in b], RAW_COLUMNS))
    assert rows_match([tuple(r) for r in got.collect()], [tuple(r) for r in expected.collect()]) is None
    assert {r["sheet_row"] for r in got.filter(F.col("invoice_id") == "100").collect()} == {2}


def test_quality_stream_counts_each_row_once(spark, scratch):
    src, counters, ckpt = (os.path.join(scratch, p) for p in ("src", "counters", "ckpt"))
    batches = raw_rows()
    _feed(spark, batches[:1], src)
    start_quality_stream(spark, src, counters, ckpt, max_files_per_trigger=1).awaitTermination()
    _feed(spark, batches[1:], src)
    start_quality_stream(spark, src, counters, ckpt, max_files_per_trigger=1).awaitTermination()
    got = current_counters(spark, counters).first().asDict()
    expected = quality_counts(spark.createDataFrame([r for b in batches for r in b], RAW_COLUMNS)).first().asDict()
    assert got == expected
    assert got["excess_copies"] == 3


def test_new_checkpoint_on_existing_output_changes_nothing(spark, scratch):
    src, table, counters = (os.path.join(scratch, p) for p in ("src", "table", "counters"))
    _feed(spark, raw_rows(), src)
    everything = spark.createDataFrame([r for b in raw_rows() for r in b], RAW_COLUMNS)
    for run in ("first", "second"):
        start_transactions_stream(spark, src, table, f"{scratch}/t-{run}", max_files_per_trigger=1).awaitTermination()
        start_quality_stream(spark, src, counters, f"{scratch}/q-{run}", max_files_per_trigger=2).awaitTermination()
        expected = [tuple(r) for r in prepare_transactions(everything).collect()]
        assert rows_match([tuple(r) for r in read_transactions(spark, table).collect()], expected) is None
        assert current_counters(spark, counters).first() == quality_counts(everything).first()
    compact_transactions(spark, table, f"{scratch}/compact")
    assert rows_match([tuple(r) for r in read_transactions(spark, f"{scratch}/compact").collect()], expected) is None
    assert spark.read.parquet(f"{scratch}/compact/lines").count() == len(expected)


def test_late_purchases_correct_what_was_reported(spark, scratch):
    """Made-up purchases, in days; those of the second round fill a pause and end another."""
    src, times, ckpt = (os.path.join(scratch, p) for p in ("src", "times", "ckpt"))
    at = lambda days: T + dt.timedelta(days=days)
    line = lambda customer, days, quantity=1: ("1", "P1", "Mug", quantity, at(days), 1.5, customer, "X", "f.xlsx", "S", days)

    def feed(lines):
        _feed(spark, [lines], src)
        start_inactivity_stream(spark, src, times, ckpt, max_files_per_trigger=1).awaitTermination()
        return {(r.customer_id, (r.last_purchase_at - T).days): r.returned_at and (r.returned_at - T).days
                for r in inactive_customers(spark, times).collect()}

    first = [line(1.0, 0), line(1.0, 200), line(2.0, 0), line(2.0, 90), line(3.0, 111), line(3.0, 112), line(None, 201, -1)]
    assert feed(first) == {("1", 0): 200, ("2", 0): 90, ("2", 90): None}
    assert feed([line(1.0, 80), line(2.0, 89), line(3.0, 250), line(2.0, 90)]) == {("1", 80): 200, ("2", 90): None, ("3", 112): 250}
