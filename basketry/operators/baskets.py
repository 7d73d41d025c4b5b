"""Products bought together in the same orders."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.session import materialize

#: Orders whose products are multiplied at once.
ORDERS = 1000


def count_together(n_products: int):
    """Counts, for the orders of one task, how many hold each two products: the product of a 0/1 matrix with itself."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        together = np.zeros((n_products, n_products), np.int64)
        for batch in batches:
            for a in range(0, batch.num_rows, ORDERS):
                numbers = batch.column(0).slice(a, ORDERS)
                holds = np.zeros((len(numbers), n_products), np.float32)
                holds[np.repeat(np.arange(len(numbers)), numbers.value_lengths().to_numpy()), numbers.flatten().to_numpy()] = 1
                together += (holds.T @ holds).astype(np.int64)
        first, second = np.nonzero(np.triu(together, 1))
        yield pa.RecordBatch.from_arrays(
            [pa.array(first.astype(np.int32)), pa.array(second.astype(np.int32)), pa.array(together[first, second])], ["a", "b", "n"]
        )

    return count


def cross_sell_pairs(transactions: DataFrame, min_support: float = 0.01) -> DataFrame:
    """Ordered pairs of products found together in at least ``min_support`` of all orders.

    An order is an invoice with valid purchases and holds a product once.  Per
    ``product`` and ``companion``: ``orders_together``, ``support`` (their share
    of all orders), ``confidence`` (their share of the product's orders) and
    ``lift`` (confidence over the companion's share of all orders).

    Only products that reach the support alone can be part of a pair.  These are at most
    the products of an average order divided by ``min_support``, so each task counts
    its orders in one matrix and no pair of an order is ever a row.
    """
    lines = transactions.filter("is_valid_purchase and invoice_id is not null and stock_code is not null")
    held = materialize(lines.select("invoice_id", "stock_code").distinct(), "order-products")
    orders = held.select("invoice_id").distinct().count()
    frequent = held.groupBy("stock_code").agg(F.count("invoice_id").alias("n")).filter(F.col("n") / F.lit(max(orders, 1)) >= min_support)
    products = [(i, r.stock_code, r.n) for i, r in enumerate(frequent.orderBy("stock_code").collect())]
    numbered = F.broadcast(held.sparkSession.createDataFrame(products, "number int, stock_code string, n bigint"))

    baskets = held.join(numbered, "stock_code").groupBy("invoice_id").agg(F.collect_list("number").alias("numbers"))
    counted = baskets.select("numbers").mapInArrow(count_together(len(products)), "a int, b int, n bigint")
    pairs = counted.groupBy("a", "b").agg(F.sum("n").alias("orders_together"))
    pairs = pairs.withColumn("support", F.col("orders_together") / F.lit(max(orders, 1))).filter(F.col("support") >= min_support)
    both = F.array(F.struct(F.col("a").alias("p"), F.col("b").alias("c")), F.struct(F.col("b").alias("p"), F.col("a").alias("c")))
    side = lambda number, name, n: numbered.select(F.col("number").alias(number), F.col("stock_code").alias(name), F.col("n").alias(n))
    named = pairs.select("orders_together", "support", F.inline(both)).join(side("p", "product", "with_product"), "p").join(
        side("c", "companion", "with_companion"), "c"
    )
    confidence = F.col("orders_together") / F.col("with_product")
    return named.select(
        "product", "companion", "orders_together", "support", confidence.alias("confidence"),
        (confidence * orders / F.col("with_companion")).alias("lift"),
    )
