"""Spark session setup for the CLI and tests. The library works with any session."""

from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    # Searches and streams rerun the same plans and generate more classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Checkpoints contain unreleased data, and streams create new ones in every micro-batch.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(
    app_name: str, master: str | None = None, **conf: str
) -> SparkSession:
    """Get or create a session. Options not set here come from `spark-submit` and Spark's configuration files."""
    builder = SparkSession.builder.appName(app_name).config(
        map=DEFAULT_SPARK_CONF | conf
    )
    return (builder.master(master) if master else builder).getOrCreate()
