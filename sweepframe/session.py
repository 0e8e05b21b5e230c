"""SparkSession builder with recommended settings for these jobs. The library also works with any other session."""

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the call site of every Column costs more than building the expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    local_cores: int | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session on ``local_cores`` local threads, or on the master set by spark-submit."""
    builder = SparkSession.builder.appName("sweepframe").config(map=SETTINGS)
    if local_cores:
        builder = builder.master(f"local[{local_cores}]").config(
            "spark.sql.shuffle.partitions", local_cores
        )
        # In local mode a training step is a very short job, so the latency between the JVM and Python matters.
        builder = builder.config("spark.python.unix.domain.socket.enabled", "true")
    return builder.config(map=settings or {}).getOrCreate()
