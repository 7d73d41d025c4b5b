"""Plan checks: large-table paths stay in the JVM and never window over one partition."""

import os
import random

import pytest

from basketry.operators.features import customer_features
from basketry.plans import customers, retail
from lines import day, transactions


def executed(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [retail.net_returns, retail.build_retail_transactions, retail.retail_quality,
                                 retail.inactivity_labels, customers.quintile_score,
                                 customers.metric_distributions, customers.build_customer_features,
                                 customers.segment_summary, customers.spend_concentration,
                                 retail.retail_sheet_profile, retail.weekly_net_sales])
def test_no_python_and_no_single_partition(spark, data_dir, job):
    plan = executed(job(spark, os.path.join(data_dir, "sf0.001")))
    assert "Python" not in plan and "ArrowEval" not in plan
    # A single-partition exchange may only feed the final step of a global
    # aggregate (one partial row per task), never a window or a sort.
    lines = plan.split("\n")
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            parent = lines[i - 1]
            assert "Window" not in parent and "Sort" not in parent, parent


def test_snapshot_filter_reaches_the_scan(spark, data_dir):
    from basketry.operators.features import history_before
    from basketry.sources.tables import read_retail_lines

    raw = read_retail_lines(spark, os.path.join(data_dir, "sf0.001"))
    plan = executed(history_before(raw, "2011-12-10").select("invoice", "quantity"))
    assert "PushedFilters: [IsNotNull(invoice_date), LessThan(invoice_date," in plan
    assert "ReadSchema: struct<invoice:string,quantity:bigint,invoice_date:timestamp_ntz>" in plan


def test_features_do_not_depend_on_partitioning(spark):
    # Made-up purchase history over several customers and products.
    rng = random.Random(21)
    rows = []
    for i in range(400):
        q = rng.choice([-3, -1, 1, 2, 4])
        inv = ("C" if q < 0 else "") + str(i // 3)
        rows.append((inv, day("2021-01-01", rng.randint(0, 23), rng.randint(0, 59)), f"P{rng.randint(0, 6)}",
                     q, 1.25 * q, f"K{rng.randint(0, 9)}", 1.25))
    df = transactions(spark, rows)
    a = sorted(map(tuple, customer_features(df, "2021-02-01").collect()))
    b = sorted(map(tuple, customer_features(df.repartition(7).sortWithinPartitions("quantity"), "2021-02-01",
                                            num_chunks=5).collect()))
    assert a == b
