"""Where jobs put the tables they write: a shared folder of the cluster.

Jobs that must write (report sinks, quarantine tables, stream checkpoints)
write under the folder named by ``spark.checkpoint.dir``, which on a cluster
is shared storage every executor can reach. Each run takes a fresh
sub-folder, so nothing written earlier is ever removed or overwritten.
"""

from __future__ import annotations

import datetime as dt
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The session's checkpoint folder.

    In local mode with no folder configured a private temporary folder is
    used and set as the checkpoint folder; on a cluster a missing setting is
    an error, since a machine-local folder would not be shared.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs that write tables")
    root = tempfile.mkdtemp(prefix="staffgap-")
    spark.conf.set("spark.checkpoint.dir", root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, empty folder for one run of job ``name``."""
    return f"{shared_root(spark)}/staffgap/{name}/{uuid.uuid4().hex}"


def write_once(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new folder and read back, for tables that several steps read."""
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def new_write_id() -> str:
    """A sortable id for one write: UTC time to the microsecond plus a random
    suffix. Later writes sort after earlier ones."""
    return "w" + dt.datetime.now(dt.timezone.utc).strftime("%Y%m%d%H%M%S%f") + uuid.uuid4().hex[:8]
