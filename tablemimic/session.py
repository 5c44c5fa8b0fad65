"""SparkSession setup for the CLI and local development. The library itself never modifies session configuration."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # The JVM won't JIT-compile methods over 8000 bytes, which Spark can generate for expressions over 100 columns.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Query plans contain profile values, which the Spark UI would expose to anyone with access to it.
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If ``master`` is omitted, use the one set by ``spark-submit``."""
    builder = SparkSession.builder.appName("tablemimic").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()
