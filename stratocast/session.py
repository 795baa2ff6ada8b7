"""Session settings and the shared working folder.

Every job runs with UTC as the session time zone, because all stored times
are UTC wall-clock values without a zone.  Jobs that write intermediate
tables put them under the folder named by ``spark.checkpoint.dir``; on a
cluster that setting must point at shared storage.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

UTC_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Of a key that a JSON document repeats, the last value counts.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # A small cached batch takes few tasks, whatever the number of shuffle partitions.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings every job relies on and return the session."""
    for key, value in UTC_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def activate(spark: SparkSession) -> None:
    """Make this the active session of the current thread.

    A thread of a pool can start without one.  Spark takes the settings of its JSON
    parser from the active session while it plans, so without one a document
    with a repeated key counts as broken, and parsed documents that are cached
    aren't recognised and get parsed again for each use.
    """
    # Creating a table is what makes a session the active one.
    spark.createDataFrame([], "nothing int")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written intermediate tables.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    Only a local-mode session without the setting gets a fresh folder of its
    own; a cluster session without it is an error, since a machine-local
    folder is not visible to the executors.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder")
        root = tempfile.mkdtemp(prefix="stratocast-")
        spark.conf.set("spark.checkpoint.dir", root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/stratocast/{name}-{uuid.uuid4().hex[:12]}"
