"""Session settings and the shared work folder.

Jobs that write intermediate or output data (token tables, quarantines,
streaming checkpoints, reports) place them under the folder the cluster
names in ``spark.checkpoint.dir``, which must be shared storage visible to
every executor. The library reads that setting; only a single-machine
(``local``) session without it gets a fresh local folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the plans are designed for: adaptive execution re-plans joins from
# measured sizes (broadcast when small, skew splitting when a key is hot) and
# coalesces small shuffle partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.localShuffleReader.enabled": "true",
}


def apply_recommended(spark: SparkSession) -> SparkSession:
    """Apply :data:`RECOMMENDED_CONF` to a running session (runtime SQL settings only)."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    return spark


# Target bytes per task for scans and shuffles; adaptive execution coalesces
# smaller shuffle partitions and splits skewed ones around this size.
TARGET_PARTITION_BYTES = 256 * 1024 * 1024


def scale_settings(input_bytes: int, total_cores: int, target_bytes: int = TARGET_PARTITION_BYTES) -> dict[str, str]:
    """Partition settings for a run over ``input_bytes`` of Parquet on ``total_cores`` cores.

    Shuffles start with enough partitions for about ``target_bytes`` each (and
    at least three waves of tasks); adaptive execution then merges the small
    ones, so over-provisioning costs little while under-provisioning spills.
    """
    partitions = max(3 * total_cores, -(-input_bytes // target_bytes))
    return {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(target_bytes),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_bytes),
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(target_bytes),
        **RECOMMENDED_CONF,
    }


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (or set on the context)."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at shared storage for job outputs and checkpoints"
            )
        # Single-machine session without a setting: every task runs on this
        # host, so a fresh folder here is shared by all of them.
        root = tempfile.mkdtemp(prefix="ratelens-")
        spark.sparkContext.setCheckpointDir(root)
        root = spark.sparkContext.getCheckpointDir()
    return root.rstrip("/")


def work_path(spark: SparkSession, name: str) -> str:
    """A fresh, not yet existing path under the checkpoint folder for one run of ``name``."""
    return f"{checkpoint_root(spark)}/ratelens/{name}-{uuid.uuid4().hex}"
