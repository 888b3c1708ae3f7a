"""Session-level settings the jobs rely on, and where jobs put what they write."""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Settings every job is written for: adaptive execution re-plans joins and
# partition counts from run-time sizes, splits skewed join partitions, and
# coalesces small shuffle partitions; dates are computed in UTC.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply RECOMMENDED_CONF to a running session (runtime settings only)."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, where jobs also write their tables.

    Read from `spark.checkpoint.dir`. Only a local session without that setting
    gets a fresh temporary folder of its own; on a cluster a machine-local
    folder would be invisible to other executors, so the setting is required.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get(CHECKPOINT_DIR_KEY, None)
    if not configured:
        if not sc.master.startswith("local"):
            raise ValueError(f"set {CHECKPOINT_DIR_KEY} to a folder every executor can reach")
        configured = tempfile.mkdtemp(prefix="blotter-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir().rstrip("/")


def output_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of a job, under the shared folder; never reused between runs."""
    return f"{shared_dir(spark)}/blotter-output/{job}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute `df` once and keep it in the shared checkpoint folder, cutting its lineage.

    Used for small aggregated tables that a plan reads more than once, so the
    raw data behind them is scanned a single time, and for iterative steps, so
    a lost executor recomputes one step instead of the whole history.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame) -> DataFrame:
    """Compute `df` once and keep it as a Parquet table in the shared folder.

    Unlike a checkpoint it is compressed, and it is planned with its real size. For
    large tables, and for steps of a loop.
    """
    path = output_dir(df.sparkSession, "step")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def table_dir(spark: SparkSession, table: str, source: str) -> str:
    """The folder of a table that a job saves for one source folder; a new run of the job replaces its contents."""
    base = shared_dir(spark).rsplit("/", 1)[0]  # Spark gives each session a folder of its own in the one it was told
    key = hashlib.sha1(source.rstrip("/").encode()).hexdigest()[:16]
    return f"{base}/blotter-tables/{table}-{key}"
