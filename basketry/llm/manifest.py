"""A Merkle manifest of a dataset: one root hash for all records, and a short proof for each of them.

Every record is a leaf.  The leaves of a group (say, of one source) stand in order; every 16
neighbouring nodes become one parent, until one node is left, and the groups' last nodes are joined in
the same way.  A node's hash is that of its children's hashes.  All levels are stored as rows that name
their parent, so a recursive query can climb from any leaf to the root: on each level it notes the
siblings, which make up the proof, and folds them with the hash it has come with.  If a record was
changed, the climb ends at another hash than the root's.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.operators.scan import ordered_scan
from basketry.session import materialize, run_folder

#: Children of a node.  Sixteen, so a tree over n leaves is as high as n - 1 has hexadecimal digits.
FAN = 16
#: The tree above the groups; the groups' own trees are numbered from 0.
TOP = -1

_CLIMB = """
WITH RECURSIVE climb (tree, at, level, node, place, hash, siblings) AS (
    SELECT tree, at, 0, parent, place, changed, CAST(NULL AS BINARY) FROM {leaves}
    UNION ALL
    SELECT c.tree, c.at, c.level + 1, n.parent, n.place,
           unhex(sha2(lower(hex(concat(substring(n.children, 1, 32 * c.place), c.hash, substring(n.children, 32 * c.place + 33)))), 256)),
           concat(substring(n.children, 1, 32 * c.place), substring(n.children, 32 * c.place + 33))
    FROM climb c JOIN {nodes} n ON c.node = n.node
)
SELECT tree, at, max_by(hash, level) AS folded, array_sort(collect_list(struct(level, siblings))).siblings AS proof
FROM climb GROUP BY tree, at
"""


def record_hash(*columns: str) -> Column:
    """SHA-256 of a record, in hexadecimal: of each column its UTF-8 length, a colon and the value, or ``-`` for null."""
    value = lambda c: F.col(c).cast("string")
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(value(c)), F.lit(":"), value(c)), F.lit("-")) for c in columns]), 256)


def _height(n: Column) -> Column:
    return F.when(n > 1, F.length(F.hex(n - 1))).otherwise(0)


def _linked(nodes: DataFrame, groups: int) -> DataFrame:
    """Add ``node``, ``parent`` (null at the root) and ``place`` among the parent's children."""
    name = lambda tree, level, at: F.struct(tree.cast("long").alias("tree"), level.cast("int").alias("level"), at.cast("long").alias("at"))
    below = F.col("level") < F.col("height")
    parent = F.when(below, name(F.col("tree"), F.col("level") + 1, F.floor(F.col("at") / FAN)))
    if groups > 1:
        parent = parent.when(F.col("tree") != TOP, name(F.lit(TOP), F.lit(1), F.floor(F.col("tree") / FAN)))
    return nodes.withColumns({
        "node": name(F.col("tree"), F.col("level"), F.col("at")), "parent": parent,
        "place": F.when(below, F.col("at") % FAN).otherwise(F.col("tree") % FAN).cast("int"),
    })


def _levels(nodes: DataFrame, top: int) -> list[DataFrame]:
    """The levels above ``nodes`` (``tree``, ``height``, ``at``, binary ``hash``), each stored; ``top`` is the greatest height."""
    levels = []
    for level in range(1, top + 1):
        above = nodes.filter(F.col("height") >= level).groupBy("tree", "height", F.floor(F.col("at") / FAN).alias("at")).agg(
            F.array_sort(F.collect_list(F.struct("at", "hash"))).getField("hash").alias("hashes")
        )
        children = F.aggregate("hashes", F.lit(b""), lambda joined, one: F.concat(joined, one))
        nodes = materialize(above.select(
            "tree", "height", "at", F.lit(level).alias("level"), children.alias("children"),
            F.unhex(F.sha2(F.lower(F.hex(children)), 256)).alias("hash"),
        ), "manifest-level")
        levels.append(nodes)
    return levels


def prove_records(records: DataFrame, group: str, order: str, leaf: str = "leaf", changed: str = "changed") -> DataFrame:
    """Build the manifest over ``leaf`` and climb it from each record with the hash ``changed`` in the leaf's place.

    ``leaf`` and ``changed`` are SHA-256 hashes in hexadecimal (see ``record_hash``).  Groups stand in the
    order of ``group``, their records in that of ``order``, then of the leaf; null comes first, and each
    repeated row is a leaf.  Returns the three columns ``group``, ``order`` and ``leaf`` with ``subroot``
    (the hash of the group's tree), ``root``, ``proof`` (for each level the siblings' hashes in a row, as
    bytes) and ``folded`` (where the climb ended: the root, if the record is as it was).
    """
    spark = records.sparkSession
    rows = records.select(
        F.col(group).alias("group"), F.col(order).alias("order"), F.unhex(leaf).alias("hash"), F.unhex(changed).alias("changed"), F.lit(1).alias("_one")
    )
    ranked = ordered_scan(rows, ["group"], [F.col("order").asc_nulls_first(), F.col("hash").asc()], "_one", "rank")
    groups = ranked.groupBy("group").agg(F.count("_one").alias("n")).withColumns({"_all": F.lit(0), "_one": F.lit(1)})
    groups = ordered_scan(groups, ["_all"], [F.col("group").asc_nulls_first()], "_one", "rank")
    groups = materialize(groups.select(F.col("group").alias("name"), (F.col("rank") - 1).alias("tree"), _height(F.col("n")).alias("height")), "manifest-groups")
    count, top = groups.agg(F.count("tree"), F.coalesce(F.max("height"), F.lit(0))).first()

    leaves = ranked.join(groups, ranked["group"].eqNullSafe(groups["name"])).select(
        "group", "order", "tree", "height", (F.col("rank") - 1).alias("at"), F.lit(0).alias("level"), "hash", "changed"
    )
    leaves, path = _linked(leaves, count), run_folder(spark, "manifest-leaves")
    leaves.write.parquet(path)
    # From here on in a session of its own, since the recursion's limit on rows is a setting.
    own = spark.newSession()
    own.conf.set("spark.sql.cteRecursionRowLimit", "-1")
    leaves = own.read.schema(leaves.schema).parquet(path)
    levels = _levels(leaves, top)
    subroots = leaves.filter("height = 0").select("tree", "hash")
    for nodes in levels:
        subroots = subroots.unionByName(nodes.filter("level = height").select("tree", "hash"))
    subroots = materialize(subroots, "manifest-subroots")
    height = len(f"{count - 1:x}") if count > 1 else 0
    over = _levels(subroots.select(F.lit(TOP).cast("long").alias("tree"), F.lit(height).alias("height"), F.col("tree").alias("at"), "hash"), height)
    root = (over[-1] if over else subroots).select("hash").first()

    nodes = leaves.select("node", "parent", "place", F.lit(b"").alias("children")).limit(0)
    for level in levels + over:
        nodes = nodes.unionByName(_linked(level, count).select("node", "parent", "place", "children"))
    climbed = own.sql(_CLIMB, leaves=leaves, nodes=nodes)
    found = climbed.join(leaves.select("tree", "at", "group", "order", F.col("hash").alias("leaf")), ["tree", "at"])
    text = lambda c: F.lower(F.hex(c))
    return found.join(subroots.withColumnRenamed("hash", "subroot"), "tree").select(
        F.col("group").alias(group), F.col("order").alias(order), text("leaf").alias(leaf), text("subroot").alias("subroot"),
        F.lower(F.hex(F.lit(bytes(root.hash) if root else None).cast("binary"))).alias("root"), "proof", text("folded").alias("folded"),
    )
