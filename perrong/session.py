"""Session helpers: where jobs keep checkpoints and the tables they write.

Jobs that cut lineage, keep streaming state or write tables use the shared
folder the cluster names in ``spark.checkpoint.dir``.  Only a local session
without that setting (tests, a laptop) gets a private scratch folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job tables.

    Reads ``spark.checkpoint.dir`` from the session.  When it is unset and the
    session runs in local mode, a fresh scratch folder is created and
    registered as the checkpoint folder; on a cluster an unset setting is an
    error, because a machine-local folder is not visible to executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder all "
                "executors share (for example on HDFS or object storage)"
            )
        configured = tempfile.mkdtemp(prefix="perrong-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def run_dir(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark).rstrip('/')}/perrong/{job}/{uuid.uuid4().hex}"


def saved(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to a new folder under the shared folder and read it back.

    Cuts lineage like a checkpoint, but computes the rows once, stores only
    columns and lets later reads prune them.
    """
    path = run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def local_session(cores: int = 8, app: str = "perrong") -> SparkSession:
    """A local session with settings suited to the jobs (for laptops and tests)."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.variant.allowDuplicateKeys", "true")
        .getOrCreate()
    )


def cluster_conf(input_bytes: int, cores: int, target_partition_bytes: int = 256 << 20) -> dict[str, str]:
    """Settings for running the jobs over ``input_bytes`` of tables on ``cores`` cores.

    Shuffles start with enough partitions that each holds about
    ``target_partition_bytes`` (at least two waves of tasks), and adaptive
    execution coalesces them when filters and aggregations shrink the data
    and splits skewed join partitions.  Scans read splits of the same size.
    Streaming state lives in RocksDB, which keeps large per-departure state
    off the JVM heap.
    """
    partitions = max(2 * cores, -(-int(input_bytes) // int(target_partition_bytes)))
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.shuffle.partitions": str(partitions),
        # JSON objects with a repeated key are valid; the last value counts.
        "spark.sql.variant.allowDuplicateKeys": "true",
        "spark.sql.files.maxPartitionBytes": str(target_partition_bytes),
        "spark.sql.streaming.stateStore.providerClass": (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
        ),
    }
