"""Suggesting the nearest valid key for names that match none.

Comparing every name with every key would take their product.  Instead both sides list what is left of
them after deleting up to ``max_edits`` characters.  Two names within that many edits share one of these
forms, so an equality join finds all pairs that can be near, and their exact distance decides.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.session import materialize


def _shortened(names: Column) -> Column:
    """Every name of an array with each one of its characters left out."""
    without = lambda name: F.when(name != "", F.transform(
        F.sequence(F.lit(1), F.length(name)), lambda i: F.concat(F.substring(name, F.lit(1), i - 1), F.substring(name, i + 1, F.length(name)))
    )).otherwise(F.array(F.lit("")))
    return F.flatten(F.transform(names, without))


def deletion_forms(name: Column, deletions: int) -> Column:
    """What can be left of a name after deleting up to ``deletions`` characters, each form once.

    A name of n characters has about n to the power of ``deletions`` of them, so this is for names, not texts.
    """
    forms = found = F.array(name)
    for _ in range(deletions):
        forms = F.array_distinct(_shortened(forms))
        found = F.concat(found, forms)
    return F.array_distinct(found)


def nearest_keys(values: DataFrame, keys: DataFrame, max_edits: int = 2) -> DataFrame:
    """The ``suggestion`` with the fewest ``edits`` for each value: one row per key that ties, one with nulls if none is near.

    ``values`` has ``column_name``, ``value`` and any other columns, which stay; ``keys`` has ``column_name`` and
    ``key``, and only keys of the same column are compared.  An edit inserts, deletes or replaces one character.

    Names have far fewer forms with one deletion than with two, so more are tried only for values without a nearer key.
    """
    tasks = values.sparkSession.sparkContext.defaultParallelism
    open_values = materialize(values.select("column_name", "value").distinct(), "unmatched-names")
    known = materialize(keys.filter("key is not null").select("column_name", "key").distinct(), "valid-names")
    found = []
    for deletions in range(min(1, max_edits), max_edits + 1):
        # Spark doesn't foresee how many forms a name has, so it would broadcast them all.
        pairs = _forms(open_values, "value", deletions, tasks).join(_forms(known, "key", deletions, tasks).hint("merge"), ["column_name", "form"])
        near = (
            pairs.select("column_name", "value", "key").distinct()
            .withColumn("edits", F.levenshtein("value", "key").cast("bigint")).filter(F.col("edits") <= deletions)
        )
        found.append(materialize(near, "near-names"))
        open_values = open_values.join(found[-1], ["column_name", "value"], "left_anti")
    near = reduce(DataFrame.unionByName, found)
    best = near.groupBy("column_name", "value").agg(F.min("edits").alias("edits"))
    nearest = near.join(best, ["column_name", "value", "edits"]).withColumnRenamed("key", "suggestion")
    rest = [c for c in values.columns if c not in ("column_name", "value")]
    return values.join(nearest, ["column_name", "value"], "left").select("column_name", "value", "suggestion", "edits", *rest)


def _forms(names: DataFrame, name: str, deletions: int, tasks: int) -> DataFrame:
    """A row with the hash of each deletion form of every name, made in ``tasks`` tasks."""
    hashes = F.transform(deletion_forms(F.col(name), deletions), lambda form: F.xxhash64(form))
    return names.repartition(tasks, "column_name", name).select("column_name", name, F.explode(hashes).alias("form"))


def suggest_reference_fixes(deals: DataFrame, tables: dict[str, DataFrame], references: tuple, max_edits: int = 2) -> DataFrame:
    """The nearest valid keys for every referencing value of ``deals`` that has no row in its table.

    ``references`` lists the column of ``deals``, its table's name in ``tables`` and the key column there.
    ``deals`` in the result counts the rows that carry the value.
    """
    values = keys = None
    for column, table, key in references:
        name = F.lit(column).alias("column_name")
        valid = tables[table].select(name, F.col(key).cast("string").alias("key"))
        counted = deals.filter(F.col(column).isNotNull()).groupBy(name, F.col(column).cast("string").alias("value")).agg(F.count(F.lit(1)).alias("deals"))
        unmatched = counted.join(valid.select("column_name", F.col("key").alias("value")), ["column_name", "value"], "left_anti")
        values = unmatched if values is None else values.unionByName(unmatched)
        keys = valid if keys is None else keys.unionByName(valid)
    return nearest_keys(values, keys, max_edits)
