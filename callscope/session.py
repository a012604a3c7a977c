"""Session helpers: a tuned session builder and the shared work folder.

Jobs that write tables or cut lineage put their files under the folder the
cluster names in ``spark.checkpoint.dir``.  On a local session without that
setting a fresh folder is created once and registered as the checkpoint
directory, so tests and single-machine runs work unchanged.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

SCALE_CONFIG = {
    # Re-plan at runtime: coalesce small shuffles, split skewed join partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # The import and analysis stages persist a joined or aggregated result for
    # two writes; let adaptive execution re-plan inside those plans too, so a
    # skewed call is split there and small shuffles are coalesced.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # A JSON object may repeat a key; its last value counts.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Each task's model requests share one quota: never duplicate tasks.
    "spark.speculation": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "callscope",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Return a session configured for the jobs of this library."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in SCALE_CONFIG.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints and job tables.

    Uses ``spark.checkpoint.dir`` (or the directory already set on the
    context).  Only a local session without either gets a folder of its own;
    a cluster session without one is an error, because a machine-local folder
    is not visible to every executor.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors")
    root = tempfile.mkdtemp(prefix="callscope-")
    sc.setCheckpointDir(root)
    return root


def fresh_folder(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the shared root, one per call."""
    return f"{checkpoint_root(spark)}/callscope/{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a fresh folder and read back: computed once, and safe from lost executors."""
    path = fresh_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
