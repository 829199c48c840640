"""Spark session settings and the shared work folder.

Work that must outlive a task (streaming checkpoints, staged tables, run
folders of a refresh) goes under the folder named by ``spark.checkpoint.dir``,
which on a cluster is shared storage.  Only when the session leaves it unset,
as in a local test session, is a fresh local folder created and set.
"""

from __future__ import annotations

import hashlib
import re
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "almoner", conf: dict[str, str] | None = None) -> SparkSession:
    """A session with adaptive execution and skew-join handling switched on."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def shared_work_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder.

    Where none is configured, a session on one machine gets a new local one; on a
    cluster that is an error, since executors do not see each other's disks.
    """
    path = spark.conf.get(CHECKPOINT_KEY, None)
    if not path:
        if not re.match(r"local($|\[)", spark.sparkContext.master):
            raise RuntimeError(f"set {CHECKPOINT_KEY} to a folder that the driver and all executors share")
        path = tempfile.mkdtemp(prefix="almoner-work-")
        spark.conf.set(CHECKPOINT_KEY, path)
    spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder under the shared work folder."""
    return f"{shared_work_dir(spark)}/{purpose}-{uuid.uuid4().hex}"


def standing_folder(spark: SparkSession, purpose: str, *identity: object) -> str:
    """The folder under the shared work folder that ``purpose`` always uses for the same ``identity``."""
    digest = hashlib.sha256(repr(identity).encode()).hexdigest()[:16]
    return f"{shared_work_dir(spark)}/{purpose}-{digest}"
