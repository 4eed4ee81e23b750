"""Session helpers: recommended settings and shared output locations."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings every job in the library expects: time arithmetic is done on
# zone-free timestamps, adaptive execution re-plans joins and coalesces
# partitions at run time, skewed joins are split automatically, and an
# aggregate or window keyed on (stay, hour) shuffles on both keys even when
# its input is already partitioned by stay alone, so that one busy stay
# never lands whole in one task (partial aggregation still runs first).
RECOMMENDED_CONF = {
    "spark.sql.requireAllClusterKeysForDistribution": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "chartwise", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings.

    ``master`` is left to the cluster manager unless given; ``conf`` entries
    override the defaults.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``.

    Jobs cut long lineages by checkpointing into this folder; it must be on
    storage every executor can reach. It is read from the session (or the
    folder already given to the SparkContext) and never invented here.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; configure a shared folder for checkpoints")
    sc.setCheckpointDir(path)
    return sc.getCheckpointDir().rstrip("/")


def output_root(spark: SparkSession) -> str:
    """Folder under which jobs write their tables and exports.

    ``chartwise.output.dir`` wins when set; otherwise the session's warehouse
    folder is used, which on a cluster is shared storage.
    """
    path = spark.conf.get("chartwise.output.dir", None) or spark.conf.get(
        "spark.sql.warehouse.dir")
    return path.rstrip("/")
