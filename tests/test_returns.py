"""Netting returns: fixture cases, gap cases and a brute-force last-in-first-out model."""

import random

from basketry.operators import returns
from basketry.operators.returns import net_returns
from basketry.schemas import TRANSACTIONS_SCHEMA
from lines import day, transactions


def effective(spark, rows, **kw):
    out = net_returns(transactions(spark, rows), **kw).orderBy("sheet_row").collect()
    return [r["effective_quantity"] for r in out]


def seq(spark, quantities, **kw):
    rows = []
    for i, q in enumerate(quantities):
        inv = ("C" if q < 0 else "") + str(100 + i)
        rows.append((inv, day("2021-01-01", 8 + i), "P1", q, 2.0 * q))
    return effective(spark, rows, **kw)


def test_lifo_example(spark):
    assert seq(spark, [5, 3, -4, 2, -1]) == [4, 0, 0, 1, 0]


def test_excess_return_is_dropped(spark):
    assert seq(spark, [2, -5, 3]) == [0, 0, 3]


def test_full_partial_and_future(spark):
    full = [("1", day("2021-01-01"), "P1", 10, 20.0), ("C1", day("2021-01-02"), "P1", -10, -20.0),
            ("2", day("2021-01-10"), "P2", 2, 10.0)]
    assert effective(spark, full) == [0, 0, 2]
    partial = [("1", day("2021-01-01"), "P1", 10, 20.0), ("C1", day("2021-01-02"), "P1", -4, -8.0)]
    assert effective(spark, partial) == [6, 0]


def test_marked_lines_are_stored_once_for_every_part(spark, monkeypatch):
    # Made-up lines: P1 is returned on two days, P2 never.
    lines = transactions(spark, [
        ("1", day("2021-01-01"), "P1", 5, 10.0), ("2", day("2021-01-02"), "P2", 4, 8.0), ("C3", day("2021-01-03"), "P1", -2, -4.0),
        ("4", day("2021-01-04"), "P1", 1, 2.0), ("C5", day("2021-01-05"), "P1", -3, -6.0),
    ])
    stored, store = [], returns.materialize
    monkeypatch.setattr(returns, "materialize", lambda df, name: stored.append(name) or store(df, name))
    marked = returns.mark_returned(lines)
    for days, expected in {2: [5, 4], 3: [3, 4, 0], 4: [3, 4, 0, 1], 5: [1, 4, 0, 0, 0]}.items():
        out = net_returns(marked.filter(f"day(invoice_date) <= {days}"))
        assert [r["effective_quantity"] for r in out.orderBy("sheet_row").collect()] == expected
        assert out.columns == [*lines.columns, "effective_quantity", "effective_line_total"]
    assert stored == ["lines"]


def test_lines_of_returned_keys_are_read_apart_from_others(spark):
    # Made-up lines: only P1 is returned; one purchase has no product, one line no customer, one no date.
    marked = returns.mark_returned(transactions(spark, [
        ("1", day("2021-01-01"), "P1", 5, 10.0), ("2", day("2021-01-02"), "P2", 4, 8.0), ("C3", day("2021-01-03"), "P1", -2, -4.0),
        ("4", day("2021-01-04"), None, 3, 6.0), ("5", day("2021-01-05"), "P1", 1, 2.0, None), ("6", None, "P1", 1, 2.0),
    ]))
    apart = returns.store_returned_apart(marked)
    assert apart.columns == marked.columns and sorted(apart.collect(), key=str) == sorted(marked.collect(), key=str)
    assert not set(apart.filter(returns.RETURNED).inputFiles()) & set(marked.inputFiles())
    for part in ("day(invoice_date) <= 2", "day(invoice_date) <= 5", "true"):
        expected, found = (sorted(net_returns(lines.filter(part)).collect(), key=str) for lines in (marked, apart))
        assert found == expected


def test_tied_timestamps_follow_source_order(spark):
    t = day("2021-01-01")
    assert effective(spark, [("C1", t, "P1", -2, -4.0), ("1", t, "P1", 5, 10.0)]) == [0, 5]
    assert effective(spark, [("1", t, "P1", 5, 10.0), ("C1", t, "P1", -2, -4.0)]) == [3, 0]


def test_price_must_match(spark):
    rows = [("1", day("2021-01-01"), "P1", 5, 10.0), ("C1", day("2021-01-02"), "P1", -5, -12.5)]
    assert effective(spark, rows) == [5, 0]


def test_return_without_prefix_and_positive_cancellation(spark):
    rows = [("1", day("2021-01-01"), "P1", 5, 10.0), ("2", day("2021-01-02"), "P1", -2, -4.0),
            ("C3", day("2021-01-03"), "P1", 1, 2.0)]
    assert effective(spark, rows) == [3, 0, 0]


def test_effective_total_is_pro_rata(spark):
    rows = [("1", day("2021-01-01"), "P1", 4, 10.0), ("C1", day("2021-01-02"), "P1", -1, -2.5)]
    out = net_returns(transactions(spark, rows)).orderBy("sheet_row").collect()
    assert [r["effective_line_total"] for r in out] == [7.5, 0.0]


def lifo_model(events):
    """Unit-by-unit stack: events are (quantity, is_purchase) in time order."""
    stack, left = [], [0] * len(events)
    for i, (q, purchase) in enumerate(events):
        if purchase:
            stack.append(i)
            left[i] = q
        elif q < 0:
            need = -q
            while need and stack:
                top = stack[-1]
                take = min(need, left[top])
                left[top] -= take
                need -= take
                if left[top] == 0:
                    stack.pop()
    return left


def random_lines(rng, keys, hot_rows):
    """Random purchases and returns over a few keys; key 0 is a hot key with many rows.

    Some keys have no product code; lines without one still match each other.
    """
    rows, expected = [], []
    for k in range(keys):
        n = hot_rows if k == 0 else rng.randint(1, 12)
        events = []
        for j in range(n):
            q = rng.choice([-4, -2, -1, 1, 2, 3, 5])
            minute = rng.randint(0, n // 2 + 1)
            events.append((q, minute, j))
        events.sort(key=lambda e: (e[1], e[2]))
        expected.extend(lifo_model([(q, q > 0) for q, _, _ in events]))
        for q, minute, j in events:
            inv = ("C" if q < 0 else "") + f"{k}-{j}"
            when = day("2021-03-01", 0, 0).replace(hour=minute // 60 % 24, minute=minute % 60)
            product = None if k % 7 == 3 else f"P{k % 5}"
            rows.append((inv, when, product, q, 1.5 * q, f"C{k // 5}", 1.5))
    return rows, expected


def test_matches_lifo_model_across_chunks(spark):
    rng = random.Random(7)
    rows, expected = random_lines(rng, keys=40, hot_rows=300)
    df = transactions(spark, rows)
    for chunks in (1, 3, 8, 17):
        out = net_returns(df, num_chunks=chunks).orderBy("sheet_row").collect()
        assert [r["effective_quantity"] for r in out] == expected, chunks


def test_same_result_after_repartitioning(spark):
    rng = random.Random(11)
    rows, _ = random_lines(rng, keys=20, hot_rows=80)
    df = transactions(spark, rows)
    a = {r["sheet_row"]: r["effective_quantity"] for r in net_returns(df).collect()}
    b = {r["sheet_row"]: r["effective_quantity"] for r in net_returns(df.repartition(5).sortWithinPartitions("quantity")).collect()}
    assert a == b


def test_plan_has_no_python_and_no_single_partition_window(spark):
    rows, _ = random_lines(random.Random(3), keys=5, hot_rows=20)
    plan = net_returns(transactions(spark, rows))._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan
    assert "SinglePartition" not in plan


def test_all_columns_kept(spark):
    rows = [("1", day("2021-01-01"), "P1", 5, 10.0)]
    out = net_returns(transactions(spark, rows))
    assert out.columns == TRANSACTIONS_SCHEMA.fieldNames() + ["effective_quantity", "effective_line_total"]


def test_adaptive_chunks_match_a_single_chunk(spark, data_dir):
    import os

    from basketry.plans.retail import prepared_transactions

    lines = prepared_transactions(spark, os.path.join(data_dir, "sf0.01"))
    single = {(r["sheet_name"], r["sheet_row"]): r["effective_quantity"]
              for r in net_returns(lines, num_chunks=1).collect()}
    keys = ("spark.sql.shuffle.partitions", "spark.sql.adaptive.advisoryPartitionSizeInBytes",
            "spark.sql.adaptive.coalescePartitions.parallelismFirst")
    saved = {k: spark.conf.get(k) for k in keys}
    try:
        # Many initial ranges that adaptive execution merges into several contiguous chunks.
        spark.conf.set("spark.sql.shuffle.partitions", "40")
        spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "262144")
        spark.conf.set("spark.sql.adaptive.coalescePartitions.parallelismFirst", "false")
        merged = {(r["sheet_name"], r["sheet_row"]): r["effective_quantity"] for r in net_returns(lines).collect()}
    finally:
        for k, v in saved.items():
            spark.conf.set(k, v)
    assert merged == single
    assert sum(single.values()) > 0


def test_lines_are_stored_with_the_mark_of_returned_keys(spark, monkeypatch):
    # So neither use of the lines has to move them again for a join with these keys.
    stored, store = [], returns.materialize
    monkeypatch.setattr(returns, "materialize", lambda df, name: (stored.append(store(df, name)), stored[-1])[1])
    rows = [("1", day("2021-01-01"), "P1", 5, 10.0), ("C1", day("2021-01-02"), "P1", -2, -4.0), ("2", day("2021-01-03"), "P2", 3, 3.0)]
    assert effective(spark, rows) == [3, 0, 3]
    assert [r["_returned"] for r in stored[0].orderBy("sheet_row").collect()] == [True, True, False]
