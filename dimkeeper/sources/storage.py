"""Where jobs put the states they write.

Jobs write every intermediate state under the session's shared checkpoint
folder (``spark.checkpoint.dir``), which on a cluster is reachable from every
executor and survives the loss of any of them.  Only a local-mode session with
no such setting gets a private temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def workspace(spark: SparkSession) -> str:
    """The shared folder for job state: ``spark.checkpoint.dir`` of the session."""
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a shared folder; dimkeeper writes job state there"
            )
        base = tempfile.mkdtemp(prefix="dimkeeper-")
        spark.sparkContext.setCheckpointDir(base)
    return base.rstrip("/")


def new_location(spark: SparkSession, name: str) -> str:
    """A fresh, unused path under the workspace for one written state."""
    return f"{workspace(spark)}/dimkeeper/{name}-{uuid.uuid4().hex}"


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, in whichever file system it names."""
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = where.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    return files.getFileStatus(where).isDirectory()
