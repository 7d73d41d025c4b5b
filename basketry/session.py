"""Session helpers: shared work folders for checkpoints and written tables."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder the cluster names.

    The folder comes from ``spark.checkpoint.dir`` or the context's checkpoint
    directory.  Only a local-mode session without one gets a fresh folder of its
    own, because a machine-local folder is not visible to remote executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
            )
        configured = tempfile.mkdtemp(prefix="basketry-checkpoints-")
    sc.setCheckpointDir(configured)
    return (sc.getCheckpointDir() or configured).rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the shared checkpoint root for one run's tables."""
    return f"{checkpoint_root(spark)}/basketry-runs/{name}-{uuid.uuid4().hex[:12]}"


_shipped: set[tuple[int, str]] = set()


def ship_package(spark: SparkSession, package) -> None:
    """Make a Python package importable on executors, as ``--py-files`` would.

    Python workers import the functions that ``mapInArrow`` and
    ``applyInPandas`` run.  When the package is not installed on the
    executors, a zip of it is added to the context once.  The zip is written
    under the shared checkpoint folder when that folder is local; on a
    cluster with a remote checkpoint folder the package must be installed.
    """
    import os
    import zipfile

    sc = spark.sparkContext
    key = (id(sc), package.__name__)
    if key in _shipped:
        return
    root = checkpoint_root(spark)
    local = root[len("file:"):] if root.startswith("file:") else root
    if "://" in local:
        return
    base = os.path.dirname(os.path.abspath(package.__file__))
    folder = os.path.join(local, "basketry-packages", uuid.uuid4().hex[:12])
    os.makedirs(folder, exist_ok=True)
    target = os.path.join(folder, f"{package.__name__}.zip")
    parent = os.path.dirname(base)
    with zipfile.ZipFile(target, "w") as zf:
        for dirpath, _, files in os.walk(base):
            for f in files:
                if f.endswith(".py") or f.endswith(".sql"):
                    full = os.path.join(dirpath, f)
                    zf.write(full, os.path.relpath(full, parent))
    sc.addPyFile(target)
    _shipped.add(key)


def materialize(df, name: str):
    """Write ``df`` as a table in a new folder under the shared checkpoint root and read it back.

    This cuts the lineage like ``checkpoint()`` but in one job, and later reads
    prune columns and push filters down to the stored table.
    """
    spark = df.sparkSession
    path = f"{run_folder(spark, name)}/table"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
