"""Session helpers: building a session and finding the shared working folder."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, **extra: str) -> SparkSession:
    """Create (or reuse) a session with the settings the loads assume: UTC, ANSI and adaptive execution."""
    builder = SparkSession.builder.master(master).appName("aerostar")
    for k, v in {**SESSION_DEFAULTS, "spark.sql.shuffle.partitions": str(shuffle_partitions), **extra}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Warehouse tables and lineage cuts go there. When the session names none, a folder under
    ``spark.sql.warehouse.dir`` is registered as the checkpoint folder, so that ``checkpoint()`` works too.
    """
    jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
    context_dir = jdir.get() if jdir.isDefined() else None
    root = spark.conf.get("spark.checkpoint.dir", None) or context_dir
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_aerostar_checkpoints"
    if not context_dir:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_folder(spark: SparkSession, label: str) -> str:
    """A fresh folder for one run under the shared root; never reused, so nothing needs clearing."""
    return f"{shared_root(spark)}/aerostar/{label}-{uuid.uuid4().hex[:12]}"


def run_together(spark: SparkSession, *loads: Callable[[], object], at_once: int = 4) -> None:
    """Run loads that don't need each other's tables side by side, so that the last tasks and the planning of one leave no cores
    idle. All of them end before the first error, if any, is raised."""
    with ThreadPoolExecutor(at_once) as pool:
        running = [pool.submit(inheritable_thread_target(spark)(load)) for load in loads]
    for load in running:
        load.result()
