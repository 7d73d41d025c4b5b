import datetime as dt
import random

from basketry.operators import customer_value as cv
from basketry.operators.features import counted_purchases
from frames import rows_match
from lines import day, transactions


def model(purchases, cutoff):
    """The same forecast, customer by customer."""
    spent = {}
    for customer, when, value in purchases:
        age = ((cutoff - when).days - 1) // cv.PERIOD_DAYS
        spent.setdefault(customer, {}).setdefault(age, 0.0)
        spent[customer][age] += value

    def habit(own, step):
        basis = {a - step: v for a, v in own.items() if 0 <= a - step < cv.BASIS_PERIODS}
        return (min(len(basis), cv.MOST_ACTIVE), min(basis, default=None)), sum(basis.values()) / cv.BASIS_PERIODS

    past = {}
    for own in spent.values():
        for step in range(1, cv.LEARNED_PERIODS + 1):
            key, basis = habit(own, step)
            if basis:
                past.setdefault(key, []).append((own.get(step - 1, 0.0), basis))
    everyone = [p for pairs in past.values() for p in pairs]
    overall = sum(a for a, _ in everyone) / sum(b for _, b in everyone) if everyone else 1.0
    found = []
    for customer, own in spent.items():
        key, basis = habit(own, 0)
        known = past.get(key, [])
        ratio = sum(a for a, _ in known) / sum(b for _, b in known) if known else 0.0
        factor = (ratio * len(known) + cv.PRIOR_CUSTOMERS * overall) / (len(known) + cv.PRIOR_CUSTOMERS)
        found.append((customer, basis * factor))
    return found


def test_forecast_equals_a_model_per_customer(spark):
    rng = random.Random(8)
    rows = [(f"C{rng.randint(1, 25)}", dt.date(2019, 1, 1) + dt.timedelta(rng.randrange(900)), float(rng.randint(1, 50))) for _ in range(160)]
    lines = transactions(spark, [(str(i), day(str(when)), "P", 1, value, customer) for i, (customer, when, value) in enumerate(rows)])
    cutoff = dt.date(2021, 6, 19)
    got = [tuple(r) for r in cv.expected_spend(counted_purchases(lines, cutoff), cutoff).collect()]
    assert rows_match(got, model([r for r in rows if r[1] < cutoff], cutoff)) is None


def test_later_lines_change_no_forecast(spark):
    rows = [("1", day("2021-01-05"), "P", 2, 20.0, "A"), ("2", day("2020-06-01"), "P", 1, 30.0, "B")]
    later = [("3", day("2021-03-02"), "P", 5, 50.0, "A"), ("C4", day("2021-03-05"), "P", -1, -10.0, "A"),
             ("C5", day("2021-03-06"), "P", -1, -30.0, "B"), ("6", day("2021-03-01"), "P", 1, 9.0, "New")]
    few, all_ = (
        {(str(r.cutoff_date), r.customer_id): r for r in cv.customer_value_forecast(transactions(spark, x), "2021-03-01", "2021-05-30").collect()}
        for x in (rows, rows + later)
    )
    for customer in "AB":
        key = ("2021-03-01", customer)
        assert few[key].expected_spend == all_[key].expected_spend
    assert all_["2021-03-01", "A"].actual_spend == 40.0 and all_["2021-03-01", "B"].actual_spend == 0.0
    assert ("2021-03-01", "New") not in all_ and all_["2021-05-30", "New"].actual_spend is None


def test_quality_counts_known_outcomes_only(spark):
    schema = "customer_id string, expected_spend double, actual_spend double"
    rows = spark.createDataFrame([("A", 10.0, 30.0), ("B", 10.0, 10.0), ("C", 5.0, None)], schema)
    assert tuple(cv.value_forecast_quality(rows).first()) == (2, 40.0, 20.0, 0.5)
    assert cv.value_forecast_quality(rows.limit(0)).first().error_share is None
