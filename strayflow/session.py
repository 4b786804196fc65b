"""SparkSession factory for the CLI and tests. The library itself works with any session."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    # Recording a call site for every column expression adds noticeable overhead to each micro-batch.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Jobs run the same plans in every batch, so cache more generated classes to avoid recompiling them.
    "spark.sql.codegen.cache.maxEntries": "1000",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If ``master`` is omitted, the one passed to ``spark-submit`` is used."""
    builder = SparkSession.builder.appName("strayflow").config(
        map={**_SETTINGS, **(settings or {})}
    )
    if master:
        builder.master(master)
        if master.startswith("local"):
            # Unix domain sockets are faster than loopback TCP and avoid its stalls under backpressure. On a cluster,
            # working directories can exceed the socket path length limit, so the setting is left to the deployment.
            builder.config("spark.python.unix.domain.socket.enabled", "true")
    return builder.getOrCreate()
