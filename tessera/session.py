"""Session helpers: where jobs keep their state and side outputs.

Jobs never pick a machine-local folder on a cluster.  They use the checkpoint
directory that the session names (``spark.checkpoint.dir``), which on a cluster
must be a shared filesystem.  Only a ``local`` master without one gets a fresh
temporary folder, so that tests and notebooks work out of the box.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, setting one only where unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tessera-ckpt-"))
        return sc.getCheckpointDir()
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a shared folder "
        "(HDFS, S3, ...) so that iterative jobs can cut lineage and resume"
    )


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder for one run of a job, under the checkpoint root."""
    return f"{checkpoint_root(spark).rstrip('/')}/tessera-work/{name}-{uuid.uuid4().hex[:12]}"


def join_path(base: str, *parts: str) -> str:
    """Join path segments with '/', for local paths and URIs alike."""
    return "/".join([base.rstrip("/"), *[p.strip("/") for p in parts]])


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether there is a file or folder at ``path``, on any filesystem that Spark reads."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()).exists(place)


def cluster_conf(total_cores: int, executor_memory_gb: int = 16) -> dict[str, str]:
    """Session settings suited to these jobs on a large cluster, to pass to
    ``SparkSession.builder.config``.

    * Shuffles start with about three partitions per core and adaptive execution
      coalesces small ones to ~256 MB and splits skewed join partitions, so a key
      holding a large share of rows does not become one task.
    * File scans split at 256 MB so that scan tasks fit in executor memory.
    * Generated methods above HotSpot's 8000-byte limit fall back to compiled
      expression code instead of running interpreted.
    * Streams keep their state in RocksDB, which spills to local disk, so large
      de-duplication state does not have to fit in memory.
    * Checkpoint files of finished jobs are cleaned once unreferenced.
    """
    partitions = max(200, 3 * total_cores)
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": "256m",
        "spark.sql.codegen.hugeMethodLimit": "8000",
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        "spark.executor.memory": f"{executor_memory_gb}g",
    }
