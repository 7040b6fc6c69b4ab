"""Session construction and the shared folders a job needs."""

from __future__ import annotations

import os

from pyspark.sql import SparkSession

# Settings every starloom session should carry.  AQE re-plans joins and
# coalesces shuffle partitions at run time and splits skewed join partitions;
# the time zone is pinned so that date arithmetic never depends on the host.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None,
    app_name: str = "starloom",
    shuffle_partitions: int | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with starloom's defaults.

    On a cluster leave ``master`` unset so that the submitting environment
    decides; ``shuffle_partitions`` should then be sized so that each shuffle
    partition holds roughly 128-256 MB of the largest table.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULT_CONF)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the reliable checkpoint folder of the session, making it active.

    The folder comes from ``spark.checkpoint.dir``, which a cluster points at
    shared storage.  Only when the session leaves it unset is a folder under
    the warehouse root (also shared storage) used instead.
    """
    sc = spark.sparkContext
    current = sc._jsc.sc().getCheckpointDir()
    if current.isDefined():
        return current.get()
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = os.path.join(warehouse_root(spark), "_checkpoints")
    sc.setCheckpointDir(configured)
    return sc._jsc.sc().getCheckpointDir().get()


def warehouse_root(spark: SparkSession) -> str:
    """Folder under which starloom's layered tables are stored.

    ``starloom.warehouse.dir`` wins when set; otherwise the session's
    ``spark.sql.warehouse.dir`` is used, which on a cluster names shared
    storage.
    """
    root = spark.conf.get("starloom.warehouse.dir", None)
    if not root:
        root = os.path.join(spark.conf.get("spark.sql.warehouse.dir"), "starloom")
    return root
