"""Where jobs keep the tables and checkpoints they write.

Jobs that write intermediate tables, keyed tables or streaming checkpoints
put them below the shared folder named by ``spark.checkpoint.dir``, so that
every executor sees them and a lost executor does not lose them. A local
session without that setting gets a fresh temporary folder; a cluster
session without it is refused, because a machine-local folder would not be
visible to the other machines.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def work_root(spark: SparkSession) -> str:
    """The shared folder for this session's written tables and checkpoints."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder shared by all executors"
            )
        root = tempfile.mkdtemp(prefix="tallyfeed-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unused folder path below the work root for one run of a job."""
    return f"{work_root(spark)}/tallyfeed/{label}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written below the work root and read again, so that several steps share it without computing it anew."""
    path = new_work_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
