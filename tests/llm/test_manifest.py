"""The Merkle manifest against a plain recursive version."""

import hashlib
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from basketry.llm.manifest import prove_records, record_hash

H = lambda *parts: hashlib.sha256("".join(parts).encode()).hexdigest()


def climb(hashes, start, new):
    """The root over ``hashes``, and for one of them its siblings by level and the root with ``new`` in its place."""
    at, proof, old = start, [], list(hashes)
    while len(old) > 1:
        run = old[at // 16 * 16:at // 16 * 16 + 16]
        proof.append("".join(run[:at % 16] + run[at % 16 + 1:]))
        run[at % 16] = new
        new = H(*run)
        old = [H(*old[i:i + 16]) for i in range(0, len(old), 16)]
        at //= 16
    return old[0], proof, new


def rows(sizes):
    """Made-up records: groups of these sizes, one without a name, a null and a repeated id."""
    names = [None, "B", "a", "é", "中", *(f"g{i:02}" for i in range(40))]
    found = [(names[g], i, f"Text {g} {i}", 5) for g, n in enumerate(sizes) for i in range(n)]
    return [(s, None if i == 3 else 0 if i == 1 else i, t, c) for s, i, t, c in found]


@pytest.mark.parametrize("sizes", [[1], [17], [1, 300], [1, 1, 16, 33, 257, *[2] * 15]])
def test_proofs(spark, sizes):
    table = spark.createDataFrame(rows(sizes), "source string, doc_id long, text string, tree int").repartition(4)
    changed = F.when(F.col("doc_id") % 5 == 0, F.lower("text")).otherwise(F.col("text"))
    hashed = table.withColumn("leaf", record_hash("source", "doc_id", "text")).withColumn("text", changed).withColumn(
        "changed", record_hash("source", "doc_id", "text"))
    got = {r.leaf: r for r in prove_records(hashed, "source", "doc_id").collect()}

    part = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    leaves = [(s, i, H(part(s), part(i), part(t)), H(part(s), part(i), part(t.lower() if i is not None and i % 5 == 0 else t)))
              for s, i, t, _ in rows(sizes)]
    leaves.sort(key=lambda r: ((r[0] or "").encode(), r[1] is not None, r[1] or 0, r[2]))
    groups = [list(g) for _, g in groupby(leaves, key=lambda r: r[0])]
    subroots = [climb([r[2] for r in g], 0, "")[0] for g in groups]
    assert len(got) == len(leaves)
    for k, g in enumerate(groups):
        for at, (source, doc_id, leaf, new) in enumerate(g):
            r = got[leaf]
            subroot, proof, folded = climb([x[2] for x in g], at, new)
            root, more, folded = climb(subroots, k, folded)
            assert (r.source, r.doc_id, r.subroot, r.root, r.folded) == (source, doc_id, subroot, root, folded)
            assert [p.hex() for p in r.proof if p is not None] == proof + more
            assert (r.folded == root) == (leaf == new)


def test_repeated_rows_and_no_rows(spark):
    table = spark.createDataFrame([("a", 1)] * 20, "source string, doc_id long").withColumn("leaf", record_hash("doc_id"))
    found = prove_records(table.withColumn("changed", F.col("leaf")), "source", "doc_id").collect()
    assert len(found) == 20 and all(r.folded == r.root for r in found)
    assert prove_records(table.withColumn("changed", F.col("leaf")).limit(0), "source", "doc_id").count() == 0
