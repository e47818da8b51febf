"""Session settings and the shared working folder.

Jobs that write intermediate tables or streaming checkpoints put them under
the folder named by ``spark.checkpoint.dir``.  On a cluster that folder must be
shared storage (HDFS, S3, ...); the jobs never fall back to a machine-local
folder there.  Only a ``local[...]`` session without the setting gets a fresh
temporary folder, which keeps notebooks and tests self-contained.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(
    app: str = "quarry",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """A session with the settings the jobs assume: UTC, AQE, Arrow, no UI."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    settings = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        # remove checkpoint files once their data is no longer referenced
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    }
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    A local session without one gets a new temporary folder; a cluster
    session without one is an error, because executors need shared storage.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_CONF} to a shared folder before running this job"
            )
        root = tempfile.mkdtemp(prefix="quarry-")
        spark.conf.set(CHECKPOINT_CONF, root)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def work_dir(spark: SparkSession, job: str) -> str:
    """A new, run-specific folder for one job under the checkpoint root."""
    return f"{checkpoint_root(spark)}/quarry/{job}/{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder.

    Used before a result feeds several later stages or iterative rounds, so a
    lost executor recomputes from the checkpoint rather than from the scan.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
