"""Approximate reports stay within their stated error of the exact ones."""

import os

import numpy as np

from basketry.operators.customer_reports import DISTRIBUTION_METRICS, PERCENTILE_NAMES, PERCENTILES
from basketry.plans import customers, retail


def test_overview_estimates_within_bounds(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    exact = retail.retail_overview(spark, folder).first().asDict()
    approx = retail.retail_overview_approx(spark, folder).first().asDict()
    assert exact["first_invoice_date"] == approx["first_invoice_date"]
    assert exact["last_invoice_date"] == approx["last_invoice_date"]
    for c in ("invoices", "customers", "products", "countries"):
        if exact[c] <= 100:
            assert approx[c] == exact[c], c
        else:
            assert abs(approx[c] - exact[c]) <= 0.05 * exact[c], c


def test_approx_percentiles_are_actual_values_near_their_rank(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    features = customers.features_at(spark, folder).toPandas()
    rows = {r["metric"]: r for r in customers.metric_distributions_approx(spark, folder).collect()}
    for m in DISTRIBUTION_METRICS:
        values = np.sort(features[m].astype(float).to_numpy())
        n = len(values)
        r = rows[m]
        assert r["count"] == n and r["min"] == values[0] and r["max"] == values[-1]
        assert abs(r["mean"] - values.mean()) <= 1e-9 * abs(values.mean())
        assert abs(r["std"] - values.std(ddof=1)) <= 1e-9 * values.std(ddof=1)
        for p, name in zip(PERCENTILES, PERCENTILE_NAMES):
            v = r[name]
            assert v in values
            lo, hi = np.searchsorted(values, v, "left"), np.searchsorted(values, v, "right")
            target = p * n
            assert lo - 0.01 * n <= target <= hi + 0.01 * n, (m, name)
