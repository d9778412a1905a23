"""Spark session setup for standalone jobs. Jobs produce the same results in any other session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

# These can only be set at session startup.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # Capturing the Python call site costs several JVM calls per column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Unlike the default INT96, this type has Parquet statistics, so timestamp filters can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}


def build_session(
    app_name: str = "casepipe", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. `settings` and `spark-submit` options override the recommended settings."""
    spark = (
        SparkSession.builder.appName(app_name)
        .config(map={**STARTUP_SETTINGS, **(settings or {})})
        .getOrCreate()
    )
    spark_conf = spark.sparkContext.getConf()
    for key, value in RECOMMENDED_SETTINGS.items():
        if not spark_conf.contains(key):
            spark.conf.set(key, value)
    return spark
