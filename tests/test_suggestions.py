"""Suggested keys against the edit distances of all pairs."""

import random

from basketry.operators import suggestions
from basketry.operators.suggestions import nearest_keys, suggest_reference_fixes


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def test_nearest_keys(spark):
    rng = random.Random(2)
    name = lambda: "".join(rng.choice("abcé𝄞") for _ in range(rng.randrange(8)))
    keys = {"left": [name() for _ in range(40)] + [None], "right": ["only"]}
    values = [(c, name()) for c in keys for _ in range(60)] + [("left", "a" * 60), ("right", "onyl"), ("right", "")]
    values = sorted(set(values))
    found = nearest_keys(
        spark.createDataFrame([(*v, 3) for v in values], "column_name string, value string, deals int"),
        spark.createDataFrame([(c, k) for c, ks in keys.items() for k in ks], "column_name string, key string"),
    ).collect()
    want = []
    for c, v in values:
        near = {k: distance(v, k) for k in keys[c] if k is not None}
        best = min(near.values())
        want += [(c, v, k, best, 3) for k, n in near.items() if n == best] if best <= 2 else [(c, v, None, None, 3)]
    assert sorted(map(tuple, found), key=str) == sorted(want, key=str)


def test_only_unmatched_values_get_suggestions(spark):
    # Invented deals and products.
    deals = spark.createDataFrame([("Lamp",), ("Lmp",), ("Lmp",), (None,), ("Something else",)], "product string")
    products = spark.createDataFrame([("Lamp",), ("Camp",)], "name string")
    found = suggest_reference_fixes(deals, {"products": products}, (("product", "products", "name"),))
    assert sorted(map(tuple, found.collect()), key=str) == [
        ("product", "Lmp", "Lamp", 1, 2), ("product", "Something else", None, None, 1)]


def test_forms_of_names_are_not_broadcast(spark, monkeypatch):
    plans = []
    store = suggestions.materialize
    monkeypatch.setattr(suggestions, "materialize", lambda df, name: (plans.append(df._jdf.queryExecution().toString()), store(df, name))[1])
    # Invented names.
    values = spark.createDataFrame([("product", "Lmp"), ("product", "Lmmpp")], "column_name string, value string")
    keys = spark.createDataFrame([("product", "Lamp")], "column_name string, key string")
    found = nearest_keys(values, keys)
    assert sorted(map(tuple, found.collect())) == [("product", "Lmmpp", "Lamp", 2), ("product", "Lmp", "Lamp", 1)]
    with_forms = [plan for plan in plans if "levenshtein" in plan]
    assert with_forms and all("SortMergeJoin" in plan for plan in with_forms)
