"""Session settings the jobs rely on, and where they keep their outputs.

Jobs read every location from the session, so the same code runs on a
laptop and on a cluster whose shared storage the session names:

* ``orderlake.lake.root``: root folder of the lakehouse outputs; defaults to
  ``<spark.sql.warehouse.dir>/orderlake``.
* ``orderlake.stream.servers`` and ``orderlake.stream.topic``: the Kafka brokers
  and topic that stream jobs read; without brokers they read the landed copy
  of the stream.
* ``orderlake.stream.batch``: most records (Kafka) or files in one batch.
* ``orderlake.stream.mode``: ``backlog`` (default) stops after what is there,
  ``continuous`` goes on until the job is stopped.

Jobs cut lineage by writing tables there and reading them back, and keep
stream checkpoints beside their outputs, so everything a restarted job
needs lives on the shared storage the session names.
"""

from __future__ import annotations

import hashlib
import re

from pyspark.sql import SparkSession

LAKE_ROOT_CONF = "orderlake.lake.root"


def ensure_utc(spark: SparkSession) -> None:
    """Run date and time rendering in UTC, as every stored time is UTC."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def lake_root(spark: SparkSession) -> str:
    """Root folder of the lakehouse outputs, taken from the session."""
    root = spark.conf.get(LAKE_ROOT_CONF, None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/orderlake"
    return root.rstrip("/")


def lake_path(spark: SparkSession, job: str, source: str) -> str:
    """Stable output folder of ``job`` run over ``source``.

    The folder depends on the job and on its input, so a rerun over the same
    input finds (and replaces, or resumes) its own outputs and streams keep
    one checkpoint per source.
    """
    digest = hashlib.sha1(source.rstrip("/").encode("utf-8")).hexdigest()[:12]
    safe_job = re.sub(r"[^A-Za-z0-9_]+", "_", job)
    return f"{lake_root(spark)}/{safe_job}/{digest}"


def stream_settings(spark: SparkSession) -> dict:
    """How stream jobs run: ``available_now`` and ``max_per_trigger``, taken from the session."""
    mode, batch = spark.conf.get("orderlake.stream.mode", "backlog"), spark.conf.get("orderlake.stream.batch", None)
    if mode not in ("backlog", "continuous"):
        raise ValueError(f"orderlake.stream.mode is {mode!r}; use backlog or continuous")
    return {"available_now": mode == "backlog", "max_per_trigger": int(batch) if batch else None}


# Session settings the jobs are designed for on a large cluster.  They are
# applied by whoever builds the session (e.g. spark-submit --conf), never
# by the jobs themselves.
CLUSTER_SETTINGS = {
    # re-plan at run time: coalesce small shuffle partitions, split skewed
    # ones, and broadcast a join side only after measuring it
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    # enough initial shuffle partitions for ~100 TB; AQE coalesces them down
    "spark.sql.shuffle.partitions": "20000",
    # scan splits that fit comfortably in executor memory
    "spark.sql.files.maxPartitionBytes": "256m",
    # every stored time is UTC
    "spark.sql.session.timeZone": "UTC",
}
