import datetime as dt

from basketry.operators.activity import inactivity_labels, inactivity_rates
from lines import RAW_COLUMNS

C = dt.date(2021, 6, 1)


def raw(spark, purchases):
    # Invented purchase lines: (customer, timestamp).
    rows = [(f"{i}", "P1", None, 1, t, 2.0, float(c), "X", "f", "S", i + 2) for i, (c, t) in enumerate(purchases)]
    return spark.createDataFrame(rows, RAW_COLUMNS)


def at(days, minutes=0):
    return dt.datetime(2021, 6, 1) + dt.timedelta(days=days, minutes=minutes)


def test_window_boundaries(spark):
    purchases = [(1, at(-180)), (1, at(90)),         # eligible at the lower bound, no purchase inside horizon
                 (2, at(0, -1)), (2, at(0)),          # eligible, buys again at the cutoff
                 (3, at(0))]                          # buys only at the cutoff: not eligible
    got = {r["customer_id"]: r["inactive"] for r in inactivity_labels(raw(spark, purchases), [C]).collect()}
    assert got == {"1": True, "2": False}


def test_every_cutoff_reported(spark):
    purchases = [(1, at(-10))]
    rows = inactivity_rates(raw(spark, purchases), [C, dt.date(2030, 1, 1)]).collect()
    assert [(r["eligible_customers"], r["inactive_customers"], r["inactivity_rate"]) for r in rows] == [
        (1, 1, 1.0), (0, 0, None)]
