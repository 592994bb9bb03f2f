"""Session settings and the shared scratch area.

Jobs that land intermediate or output tables in a run-private place use the
folder the cluster names in ``spark.checkpoint.dir`` (a shared, durable
filesystem on a real cluster), so that a lost executor never takes data with
it. Only when the setting is absent on a local master does a fresh local
folder stand in for it.
"""

from __future__ import annotations

import tempfile
import uuid
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Settings every job of this library relies on.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    # Small outputs still get several writer tasks; large ones are sized by
    # the advisory partition size as usual.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.ui.enabled": "false",
}


def build_session(app_name: str, master: str | None = None, conf: dict | None = None) -> SparkSession:
    """Create or fetch a session with the recommended settings plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


@contextmanager
def settings(spark: SparkSession, conf: dict[str, str]):
    """Session settings that hold within a block, as for code whose results depend on
    them. They act when queries run, so the block has to run them."""
    before = {key: spark.conf.get(key, None) for key in conf}
    for key, value in conf.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and run-private tables.

    Read from the context's checkpoint directory or the ``spark.checkpoint.dir``
    setting. On a local master with neither set, a new local folder is created
    and registered; on a cluster the setting is required.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running this job")
    local = tempfile.mkdtemp(prefix="run-")
    sc.setCheckpointDir(local)
    return (sc.getCheckpointDir() or local).rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused location under :func:`checkpoint_root` for one run."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def materialise(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new table in the shared scratch folder and read it back.

    This cuts the lineage at a place that survives lost executors, computes
    ``df`` once for several readers, and tells the optimizer its true size."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


_SHIPPED_ATTR = "_murmur_package_shipped"


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers, once per context.

    Python UDFs defined here are unpickled on executors, which must be able to
    import the package. When the job was not submitted with the package on
    ``--py-files``, a zip of the installed package is built on the driver and
    added to the context, and Spark distributes it to every executor."""
    sc = spark.sparkContext
    if getattr(sc, _SHIPPED_ATTR, False):
        return
    submitted = sc.getConf().get("spark.submit.pyFiles", "") or ""
    if "murmur" in submitted:
        setattr(sc, _SHIPPED_ATTR, True)
        return
    import os
    import zipfile

    import murmur

    pkg_dir = os.path.dirname(os.path.abspath(murmur.__file__))
    out_dir = tempfile.mkdtemp(prefix="murmur-pkg-")
    archive = os.path.join(out_dir, "murmur.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, dirs, files in os.walk(pkg_dir):
            dirs[:] = [d for d in dirs if d != "__pycache__"]
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(root, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    sc.addPyFile(archive)
    setattr(sc, _SHIPPED_ATTR, True)
