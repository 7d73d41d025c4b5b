"""Products to recommend to each customer, from what other customers bought.

A product that the customer hasn't bought scores by the share of its other products' buyers who bought
that one too, averaged over its products and drawn towards the share of all customers.  These shares are
counted among the ``MODEL_PRODUCTS`` products with most buyers, so the counts form one small matrix at any
number of customers.  Rarer products follow in order of their buyers, for customers who have nearly all others.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.functions import midnight
from basketry.operators.baskets import count_together
from basketry.operators.scan import ordered_scan
from basketry.session import materialize

EVALUATED_CUTOFF, SNAPSHOT = "2011-09-10", "2011-12-10"
HORIZON_DAYS = 90
#: Products with most buyers, among which it counts who bought which two.
MODEL_PRODUCTS = 1000
#: How many products of its own a customer needs for these to weigh as much as what all customers bought.
PRIOR_PRODUCTS = 10
#: Shares are whole millionths: their sums are exact, so equal products keep their order on any cluster.
_UNIT = 1_000_000


def _scorer(together: np.ndarray, buyers: np.ndarray, customers: int, n: int):
    """Per customer, the numbers and scores of the ``n`` best products among those it hasn't bought."""
    shares = np.floor(together * _UNIT / np.maximum(buyers, 1)[:, None])
    everyone = np.floor(buyers * _UNIT / max(customers, 1)) * PRIOR_PRODUCTS

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                part = batch.slice(start, 1000)
                numbers = part.column("numbers")
                bought = np.zeros((len(part), len(buyers)))
                bought[np.repeat(np.arange(len(part)), numbers.value_lengths().to_numpy()), numbers.flatten().to_numpy()] = 1
                sums = np.where(bought == 1, -1, bought @ shares + everyone)
                best = np.argsort(-sums, axis=1, kind="stable")[:, :n]
                scores = np.take_along_axis(sums, best, 1)
                rows, places = np.nonzero(scores >= 0)
                weight = _UNIT * (bought.sum(1) + PRIOR_PRODUCTS)
                yield pa.RecordBatch.from_arrays(
                    [part.column("customer_id").take(pa.array(rows)), pa.array(best[rows, places] + 1),
                     pa.array(scores[rows, places] / weight[rows])],
                    ["customer_id", "place", "score"],
                )

    return score


def recommend_products(purchases: DataFrame, n: int = 10, model_products: int = MODEL_PRODUCTS) -> DataFrame:
    """The ``n`` best products for each customer that it hasn't bought, or all of them if there are fewer.

    ``purchases`` has ``customer_id`` and ``stock_code``; rows without one of them are left out.
    Returns ``customer_id``, ``rank`` from 1, ``stock_code`` and ``score``; equal scores rank by buyers, then code.
    """
    spark = purchases.sparkSession
    held = materialize(purchases.select("customer_id", "stock_code").dropna().distinct(), "customer-products")
    counts = held.groupBy("stock_code").agg(F.count("customer_id").alias("buyers"))
    one = counts.withColumns({"_all": F.lit(0), "_one": F.lit(1)})
    placed = ordered_scan(one, ["_all"], [F.col("buyers").desc(), F.col("stock_code").asc()], "_one", "place")
    products = materialize(placed.select(F.col("place").cast("bigint").alias("place"), "stock_code", "buyers"), "products")
    owned = materialize(held.join(products, "stock_code").select("customer_id", "place"), "customer-places")

    top = products.filter(F.col("place") <= model_products).orderBy("place").select("buyers").toArrow()["buyers"].to_numpy()
    numbers = F.collect_list(F.when(F.col("place") <= model_products, (F.col("place") - 1).cast("int"))).alias("numbers")
    baskets = materialize(owned.groupBy("customer_id").agg(numbers, F.count_if(F.col("place") > model_products).alias("rare")), "baskets")
    pairs = baskets.select("numbers").mapInArrow(count_together(len(top)), "a int, b int, n bigint")
    # At most half of model_products squared.
    a, b, counted = (column.to_numpy() for column in pairs.groupBy("a", "b").agg(F.sum("n").alias("n")).toArrow().columns)
    together = np.zeros((len(top), len(top)))
    together[a, b] = together[b, a] = counted

    scorer = _scorer(together, top, baskets.count(), n)
    scored = materialize(baskets.select("customer_id", "numbers").mapInArrow(scorer, "customer_id string, place bigint, score double"), "scored")
    found = scored.groupBy("customer_id").agg(F.count("place").alias("found"))
    short = baskets.join(found, "customer_id", "left").withColumn("found", F.coalesce("found", F.lit(0))).filter(F.col("found") < n)
    # Of the next places, the customer has at most ``rare``, so enough are left among these.
    following = F.explode(F.sequence(F.lit(model_products + 1).cast("bigint"), model_products + F.col("rare") + n - F.col("found")))
    more = short.select("customer_id", (F.size("numbers") + PRIOR_PRODUCTS).alias("weight"), following.alias("place"))
    share = F.floor(F.col("buyers") * _UNIT / baskets.count()) * PRIOR_PRODUCTS / (_UNIT * F.col("weight"))
    more = more.join(owned, ["customer_id", "place"], "left_anti").join(products, "place").select("customer_id", "place", share.alias("score"))

    # A customer has at most n scored products and as many more as it has rare ones.
    best = F.slice(F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("below"), "place"))), 1, n)
    ranked = scored.unionByName(more).groupBy("customer_id").agg(best.alias("best")).select("customer_id", F.posexplode("best").alias("i", "b"))
    return ranked.select("customer_id", (F.col("i") + 1).cast("bigint").alias("rank"), F.col("b.place").alias("place"), (-F.col("b.below")).alias("score")).join(
        products, "place"
    ).select("customer_id", "rank", "stock_code", "score")


def product_recommendations(transactions: DataFrame, cutoffs: tuple[str, ...] = (EVALUATED_CUTOFF, SNAPSHOT), n: int = 10) -> DataFrame:
    """``recommend_products`` as of each cutoff, from the valid purchases before it; ``cutoff_date`` comes first."""
    bought = materialize(transactions.filter("is_valid_purchase").select("customer_id", "stock_code", "invoice_date"), "valid-purchases")
    parts = [
        recommend_products(bought.filter(F.col("invoice_date") < midnight(c)), n).select(F.lit(c).cast("date").alias("cutoff_date"), "*")
        for c in cutoffs
    ]
    found = parts[0]
    for part in parts[1:]:
        found = found.unionByName(part)
    return found


def recommendation_hits(recommended: DataFrame, transactions: DataFrame, cutoff: str | dt.date = EVALUATED_CUTOFF) -> DataFrame:
    """One row: ``recommendations`` made at the cutoff, and ``hits``, those that their customer bought within 90 days."""
    start = midnight(cutoff)
    later = transactions.filter(
        F.col("is_valid_purchase") & (F.col("invoice_date") >= start) & (F.col("invoice_date") < start + F.make_dt_interval(F.lit(HORIZON_DAYS)))
    ).select("customer_id", "stock_code").distinct().withColumn("hit", F.lit(1))
    made = recommended.filter(F.col("cutoff_date") == F.lit(cutoff).cast("date"))
    return made.join(later, ["customer_id", "stock_code"], "left").agg(
        F.count(F.lit(1)).alias("recommendations"), F.count("hit").alias("hits")
    )
