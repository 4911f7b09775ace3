"""Spark session setup for the CLI."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

SPARK_CONFIG = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # A monitor runs for weeks, so unreferenced checkpoints must be cleaned up.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording a call site for every expression doubles the time it takes to build a micro-batch's plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Training runs one short Python job per step; TCP acknowledgement delays would dominate their runtime.
    "spark.python.unix.domain.socket.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    app_name: str = "moodwire", overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Master, memory and ``spark.checkpoint.dir`` come from the cluster configuration."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**SPARK_CONFIG, **(overrides or {})})
        .getOrCreate()
    )
