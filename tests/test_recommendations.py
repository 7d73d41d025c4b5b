import random
from collections import Counter

import pytest

from basketry.operators.recommendations import PRIOR_PRODUCTS, product_recommendations, recommend_products, recommendation_hits
from lines import day, transactions


def model(held: set[tuple[str, str]], n: int, model_products: int) -> dict[str, list[tuple[str, float]]]:
    """The same recommendations, customer by customer and product by product, in whole millionths."""
    buyers = Counter(p for _, p in held)
    order = sorted(buyers, key=lambda p: (-buyers[p], p))
    known = order[:model_products]
    owned = {}
    for customer, product in held:
        owned.setdefault(customer, set()).add(product)
    found = {}
    for customer, own in owned.items():
        scores = []
        for p in order:
            if p not in own:
                total = buyers[p] * 1_000_000 // len(owned) * PRIOR_PRODUCTS
                if p in known:
                    for q in own & set(known):
                        total += sum({p, q} <= o for o in owned.values()) * 1_000_000 // buyers[q]
                scores.append((p, total / 1_000_000 / (len(own & set(known)) + PRIOR_PRODUCTS)))
        frequent = sorted((s for s in scores if s[0] in known), key=lambda s: -s[1])
        found[customer] = (frequent + [s for s in scores if s[0] not in known])[:n]
    return found


@pytest.mark.parametrize("model_products", [6, 50])
def test_recommendations_equal_a_model_per_customer(spark, model_products):
    rng = random.Random(2)
    held = {(f"C{rng.randint(1, 12)}", f"P{min(rng.randint(1, 14), rng.randint(1, 14)):02}") for _ in range(90)}
    held |= {("All", f"P{i:02}") for i in range(1, 15)} | {("Most", f"P{i:02}") for i in range(1, 12)}
    rows = spark.createDataFrame([*held, *list(held)[:9], (None, "P01"), ("C1", None)], "customer_id string, stock_code string")
    got = {}
    for r in recommend_products(rows, 4, model_products).orderBy("customer_id", "rank").collect():
        got.setdefault(r.customer_id, []).append((r.stock_code, r.score))
        assert r.rank == len(got[r.customer_id])
    expected = {c: found for c, found in model(held, 4, model_products).items() if found}
    assert "All" not in got and got.keys() == expected.keys()
    for customer, found in expected.items():
        assert [p for p, _ in got[customer]] == [p for p, _ in found]
        assert [s for _, s in got[customer]] == pytest.approx([s for _, s in found])


def test_later_purchases_count_as_hits_only(spark):
    rows = [("1", day("2021-01-05"), "P", 1, 2.0, "A"), ("2", day("2021-01-05"), "Q", 1, 2.0, "B"),
            ("3", day("2021-02-05"), "Q", 1, 2.0, "A"), ("4", day("2021-02-06"), "R", 1, 2.0, "B")]
    lines = transactions(spark, rows)
    found = product_recommendations(lines, ("2021-02-01",))
    assert {(r.customer_id, r.stock_code) for r in found.collect()} == {("A", "Q"), ("B", "P")}
    assert tuple(recommendation_hits(found, lines, "2021-02-01").first()) == (2, 1)
    assert product_recommendations(lines, ("2020-01-01",)).count() == 0
