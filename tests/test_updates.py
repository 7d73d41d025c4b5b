import random

import pytest

from basketry.errors import ContractError
from basketry.operators.features import customer_features
from basketry.operators.segments import score_customers
from basketry.operators.transactions import prepare_transactions
from basketry.plans.updates import apply_delivery, begin_store, deliveries, stored_table, stored_transactions
from frames import rows_match, spark_rows
from lines import RAW_COLUMNS, day


def made_up_lines(n: int, seed: int) -> list[tuple]:
    """Invented lines of few customers and products, so that returns match and copies occur."""
    rng = random.Random(seed)
    lines = []
    for row in range(n):
        quantity = rng.choice([1, 2, 3, -1, -2])
        when = day(f"2021-0{rng.randint(1, 6)}-0{rng.randint(1, 4)}")
        invoice = f"{'C' if quantity < 0 else ''}{rng.randint(1, 9)}"
        customer = rng.choice([None, *[float(c) for c in range(12)]])
        lines.append((invoice, rng.choice("PQ"), None, quantity, when, rng.choice([1.5, 2.0]), customer, "Testland", "f", "s", row))
    return lines + [(*line[:-1], n + i) for i, line in enumerate(lines[::7])]


def whole_build(spark, lines, snapshot):
    transactions = prepare_transactions(spark.createDataFrame(lines, RAW_COLUMNS))
    return transactions, score_customers(customer_features(transactions, snapshot))


def same(left, right) -> bool:
    assert left.columns == right.columns
    return rows_match(spark_rows(left)[1], spark_rows(right)[1]) is None


def test_deliveries_in_any_order_equal_a_whole_build(spark, scratch):
    lines = made_up_lines(150, seed=3)
    random.Random(5).shuffle(lines)
    store = f"{scratch}/store"
    begin_store(spark, store)
    parts = [lines[60:], [], lines[:70], lines[60:]]
    for part, snapshot in zip(parts, ["2021-04-01", "2021-06-02", "2021-05-03", "2021-06-03"], strict=True):
        scored = apply_delivery(spark, spark.createDataFrame(part, RAW_COLUMNS), store, snapshot)
    transactions, expected = whole_build(spark, lines, "2021-06-03")
    assert same(scored, expected)
    assert same(stored_transactions(spark, store), transactions)
    log = deliveries(spark, store).orderBy("number").collect()
    assert [r.received_lines for r in log] == [len(p) for p in parts]
    assert sum(r.new_lines for r in log) == transactions.count() and log[3].new_lines == log[1].new_lines == 0


def test_a_failing_delivery_changes_nothing(spark, scratch):
    store = f"{scratch}/store"
    begin_store(spark, store)
    with pytest.raises(ValueError, match="no delivery"):
        stored_table(spark, store, "customer_scoring")
    lines = made_up_lines(30, seed=4)
    apply_delivery(spark, spark.createDataFrame(lines, RAW_COLUMNS), store, "2021-07-01")
    before = stored_table(spark, store, "customer_scoring").collect()
    fractional = [(*lines[0][:6], 7.5, *lines[0][7:])]
    with pytest.raises(ContractError):
        apply_delivery(spark, spark.createDataFrame(fractional, RAW_COLUMNS), store, "2021-07-01")
    assert stored_table(spark, store, "customer_scoring").collect() == before
    assert deliveries(spark, store).count() == 1


def test_delivered_lines_are_read_once_to_count_and_once_to_store_them(spark, scratch):
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    lines = made_up_lines(40, seed=6)
    begin_store(spark, f"{scratch}/store")
    apply_delivery(spark, spark.createDataFrame(lines, RAW_COLUMNS).mapInArrow(counted, RAW_COLUMNS), f"{scratch}/store", "2021-07-01")
    assert read.value == 2 * len(lines)
    assert deliveries(spark, f"{scratch}/store").first().received_lines == len(lines)
