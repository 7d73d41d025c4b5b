import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from basketry.errors import ContractError
from basketry.operators import transactions as tx
from lines import RAW_COLUMNS

T = dt.datetime(2021, 1, 1, 9, 30)


def raw(spark, rows):
    return spark.createDataFrame(rows, RAW_COLUMNS)


def line(invoice="123", code="P1", qty=2, price=10.0, customer=456.0, row=2, desc="Mug", when=T):
    return (invoice, code, desc, qty, when, price, customer, "Testland", "f.xlsx", "S", row)


def test_rename_keeps_values_and_order(spark):
    out = tx.rename_retail_columns(raw(spark, [line()]))
    assert out.columns == ["invoice_id", "stock_code", "description", "quantity", "invoice_date", "unit_price",
                           "customer_id", "country", "source_file", "sheet_name", "sheet_row"]
    assert out.first()["unit_price"] == 10.0


def test_missing_and_unexpected_columns_fail(spark):
    df = raw(spark, [line()])
    with pytest.raises(ContractError, match="Missing columns"):
        tx.rename_retail_columns(df.drop("price"))
    with pytest.raises(ContractError, match="Unexpected columns"):
        tx.rename_retail_columns(df.withColumn("extra", df["quantity"]))


def test_customer_id_becomes_whole_number_text(spark):
    df = tx.cast_retail_types(tx.rename_retail_columns(raw(spark, [line(invoice="123"), line(invoice="C124", customer=None, row=3)])))
    got = sorted((r["invoice_id"], r["customer_id"]) for r in df.collect())
    assert got == [("123", "456"), ("C124", None)]


def test_fractional_customer_and_null_quantity_fail(spark):
    with pytest.raises(ContractError, match="cannot be cast"):
        tx.cast_retail_types(tx.rename_retail_columns(raw(spark, [line(customer=456.5)])))
    with pytest.raises(ContractError, match="cannot be cast"):
        tx.cast_retail_types(tx.rename_retail_columns(raw(spark, [line(qty=None)])))


def test_string_inputs_cast_strictly(spark):
    df = spark.createDataFrame(
        [("1", "P1", None, "3", "2021-01-01 10:00:00", "2.5", "77.0", "X", "f", "S", 2)],
        "invoice string, stock_code string, description string, quantity string, invoice_date string, "
        "price string, customer_id string, country string, source_file string, sheet_name string, sheet_row bigint",
    )
    out = tx.cast_retail_types(tx.rename_retail_columns(df)).first()
    assert (out["quantity"], out["unit_price"], out["customer_id"]) == (3, 2.5, "77")
    with pytest.raises(ContractError):
        tx.cast_retail_types(tx.rename_retail_columns(df.withColumn("price", F.lit("abc"))))


def test_flags(spark):
    rows = [line(qty=2, price=10.0), line(invoice="C9", qty=-1, price=10.0, row=3),
            line(customer=None, qty=3, price=2.0, row=4), line(qty=1, price=0.0, row=5),
            line(invoice="c7", qty=1, price=1.0, row=6)]
    df = tx.add_line_flags(tx.cast_retail_types(tx.rename_retail_columns(raw(spark, rows))))
    got = [(r["line_total"], r["is_valid_purchase"], r["is_cancellation"]) for r in df.orderBy("sheet_row").collect()]
    assert got == [(20.0, True, False), (-10.0, False, True), (6.0, False, False), (0.0, False, False),
                   (1.0, True, False)]


def test_dedup_keeps_first_in_source_order(spark):
    rows = [line(row=9, desc="Mug"), line(row=3, desc="Mug"), line(row=5, desc="MUG "), line(row=4, desc=None),
            line(row=2, desc=None, qty=-1, invoice="C5", price=5.0)]
    df = tx.remove_exact_copies(tx.cast_retail_types(tx.rename_retail_columns(raw(spark, rows))))
    got = sorted((r["description"] or "", r["sheet_row"]) for r in df.collect() if r["invoice_id"] == "123")
    assert got == [("", 4), ("MUG ", 5), ("Mug", 3)]


def test_prepare_chain(spark):
    rows = [line(), line(row=3), line(invoice="C2", qty=-1, price=5.0, row=4)]
    df = tx.prepare_transactions(raw(spark, rows))
    assert sorted(r["line_total"] for r in df.collect()) == [-5.0, 20.0]


def test_raw_lines_are_read_once_before_they_are_prepared(spark):
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    lines = raw(spark, [line(), line(row=3), line(row=4, desc=None, customer=None)]).mapInArrow(counted, RAW_COLUMNS)
    prepared = tx.prepare_transactions(lines)
    assert read.value == 3
    assert sorted(r["sheet_row"] for r in prepared.collect()) == [2, 4]


def test_raw_lines_stored_as_text_are_cast_strictly(spark, scratch):
    from basketry.sources.tables import read_retail_lines

    # A made-up export whose numbers were stored as text.
    df = spark.createDataFrame(
        [("1", "P1", None, "3", "2021-01-01 10:00:00", "2.5", "77.0", "X", "f", "S", 2)],
        "invoice string, stock_code string, description string, quantity string, invoice_date string, "
        "price string, customer_id string, country string, source_file string, sheet_name string, sheet_row bigint",
    )
    df.write.parquet(f"{scratch}/retail_lines.parquet")
    out = tx.prepare_transactions(read_retail_lines(spark, scratch)).first()
    assert (out["quantity"], out["unit_price"], out["customer_id"], out["line_total"]) == (3, 2.5, "77", 7.5)


def test_copies_are_grouped_in_time_order_without_a_hash(spark):
    typed = tx.cast_retail_types(tx.rename_retail_columns(raw(spark, [line(row=3), line(row=2), line(row=4, desc=None)])))
    out = tx.remove_exact_copies(typed)
    assert sorted(r["sheet_row"] for r in out.collect()) == [2, 4]
    plan = out._jdf.queryExecution().optimizedPlan().toString()
    assert "Aggregate [invoice_date" in plan and "xxhash64" not in plan


def test_distinct_lines_are_typed_lines_without_copies(spark):
    lines = tx.rename_retail_columns(raw(spark, [line(row=3), line(row=2), line(row=4, desc=None, customer=None, when=None)]))
    found, total = tx.distinct_lines(lines)
    assert total == 3 and tx.distinct_lines(lines.limit(0))[1] == 0
    assert found.schema == tx.cast_retail_types(lines).schema
    assert sorted(found.collect(), key=str) == sorted(tx.remove_exact_copies(tx.cast_retail_types(lines)).collect(), key=str)
    with pytest.raises(ContractError, match="customer_id': 1"):
        tx.distinct_lines(tx.rename_retail_columns(raw(spark, [line(), line(customer=456.5)])))


def test_lines_move_before_their_copies_are_grouped(spark):
    # The grouping before a move holds all lines of a task in memory; only crowded buckets may need it.
    typed = tx.cast_retail_types(tx.rename_retail_columns(raw(spark, [line(row=3), line(row=2)])), validate=False)
    plan = tx.remove_exact_copies(typed)._jdf.queryExecution().optimizedPlan().toString()
    assert "RepartitionByExpression [invoice_date" in plan


def test_lines_of_an_invoice_move_together(spark):
    lines = spark.range(400).selectExpr("CAST(id % 20 AS string) invoice", "CAST(id AS string) item")
    out = tx.group_copies(lines, ["invoice", "item"], F.count("*").alias("copies"))
    assert re.search(r"RepartitionByExpression \[invoice#\d+\]", out._jdf.queryExecution().optimizedPlan().toString())
    assert out.count() == 400


def test_lines_without_an_invoice_are_spread_by_their_other_columns(spark):
    # Made-up lines: 12,000 different ones and their copies, all without an invoice number.
    lines = spark.range(24_000).selectExpr("CAST(NULL AS string) invoice", "CAST(id % 12000 AS string) item")
    out = tx.group_copies(lines, ["invoice", "item"], F.count("*").alias("copies"))
    assert out.filter("copies = 2").count() == out.count() == 12_000
    assert "Repartition" not in out._jdf.queryExecution().optimizedPlan().toString()


def test_lines_without_crowded_buckets_are_read_once_for_grouping(spark):
    lines = spark.range(50).selectExpr("CAST(id % 40 AS string) invoice")
    out = tx.group_copies(lines, ["invoice"], F.count("*").alias("copies"))
    assert out._jdf.queryExecution().optimizedPlan().toString().count("Range (") == 1
    assert out.count() == 40 and out.filter("copies = 2").count() == 10


def test_a_crowded_group_and_single_lines_are_grouped_alike(spark):
    # Made-up lines: one group of 12,000 copies, half of them with a negative zero as price, and 50 single lines.
    many = spark.range(12_000).selectExpr("'1' invoice", "CAST(NULL AS string) item", "IF(id % 2 = 0, 0D, -0D) price", "id + 5 row")
    single = spark.range(50).selectExpr("CAST(id + 2 AS string) invoice", "'P' item", "1D price", "id row")
    out = tx.group_copies(many.unionByName(single), ["invoice", "item", "price"], F.struct(F.count("*"), F.min("row")).alias("found"))
    found = {r["invoice"]: tuple(r["found"]) for r in out.collect()}
    assert out.count() == 51 and found["1"] == (12_000, 5) and found["51"] == (1, 49)
