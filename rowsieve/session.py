"""SparkSession builders with configuration tuned for these jobs.

The library works with any session. These builders are for the CLI and for scripts that do not
already have one.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    # Feed timestamps are in UTC.
    "spark.sql.session.timeZone": "UTC",
    # Optimize skewed joins even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Rule sets build thousands of columns, and capturing the Python call site of each is slow.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Skip whole-stage codegen when a large rule set generates a method too big to JIT-compile.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # AQE regenerates the plan description after every step, and the verbose format is slow.
    "spark.sql.ui.explainMode": "simple",
    # Clean up checkpoint files once they are no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Batches and iterations repeat the same stages, so cache and share the generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.ui.enabled": "false",
}


def cluster_session() -> SparkSession:
    """Get or create a session that takes its master and resources from ``spark-submit``."""
    return SparkSession.builder.appName("rowsieve").config(map=SETTINGS).getOrCreate()


def local_session(
    n_cores: int, memory: str = "4g", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a local-mode session with the JVM tuned for throughput."""
    local_settings = {
        "spark.driver.memory": memory,
        "spark.driver.extraJavaOptions": (
            f"-Xms{memory} -XX:+UseParallelGC -XX:+UseTransparentHugePages"
            " -XX:ReservedCodeCacheSize=512m"
        ),
        "spark.sql.shuffle.partitions": str(n_cores),
        "spark.ui.showConsoleProgress": "false",
    }
    builder = SparkSession.builder.master(f"local[{n_cores}]").appName("rowsieve")
    return builder.config(
        map={**SETTINGS, **local_settings, **(settings or {})}
    ).getOrCreate()
