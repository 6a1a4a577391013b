"""Session settings and durable scratch space.

Jobs that keep state between runs (resumable reports, streaming queries,
TSV exports) write into a folder under the cluster's shared checkpoint
directory, ``spark.checkpoint.dir``. That setting is read from the session;
only a local session without one gets a private temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

# Session settings the jobs are written for. Shuffles start wide and adaptive
# execution merges small partitions to about 256 MB, so the same jobs fit a
# laptop and a thousand-executor cluster; scans read 256 MB splits; joins whose
# partitions turn out skewed at run time are split further.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.ansi.enabled": "true",
}


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the cluster.

    Local sessions without one (tests, a laptop) get a fresh temporary folder
    and register it as the checkpoint directory. A cluster session without
    ``spark.checkpoint.dir`` is a configuration error: a machine-local folder
    would not survive the loss of the executor that wrote it.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir().rstrip("/")
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="kabuledger-ckpt-"))
        return sc.getCheckpointDir().rstrip("/")
    raise RuntimeError("set spark.checkpoint.dir to a shared folder before running stateful jobs")


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder path under the checkpoint root for one run."""
    return f"{checkpoint_root(spark)}/kabuledger/{purpose}-{uuid.uuid4().hex}"


def durable(df: DataFrame) -> DataFrame:
    """Materialise ``df`` into the reliable checkpoint directory and cut its lineage."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def read_if_present(spark: SparkSession, path: str, **options: str) -> DataFrame | None:
    """The Parquet rows at ``path``, or ``None`` if nothing has been written there. Any other failure is raised."""
    try:
        return spark.read.options(**options).parquet(path)
    except AnalysisException as error:
        if "PATH_NOT_FOUND" not in (error.getCondition() or ""):
            raise
        return None
