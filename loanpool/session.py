"""Spark session settings the jobs are tuned for."""

from __future__ import annotations

import datetime as dt
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: adaptive execution re-plans joins and shuffle
# sizes at run time and splits skewed join partitions (one customer can hold a
# large share of the history rows); ANSI mode makes bad casts fail unless a
# job asks for try_cast.
RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.codegen.maxFields": "200",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "loanpool",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the recommended settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_folder(spark: SparkSession) -> str:
    """The folder every executor can reach, as the cluster names it in ``spark.checkpoint.dir``.

    Jobs write their outputs, stream checkpoints and lineage cuts under it. When
    the setting is absent, a local session gets a fresh folder, which later calls
    share; on a cluster that folder would be on one machine, so this is an error.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not folder:
        if not spark.sparkContext.master.startswith("local[") and spark.sparkContext.master != "local":
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors reach")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="loanpool-"))
        folder = spark.sparkContext.getCheckpointDir()
    return folder.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, run-stamped folder for one run of ``job`` under the shared folder."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{shared_folder(spark)}/{job}/run={stamp}-{uuid.uuid4().hex[:8]}"
