"""SparkSession creation and the default configuration that the jobs are tuned for."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

# These settings affect only performance and reliability, never results.
DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Unlike the default INT96, this type has statistics, so time filters skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Keep streaming state for large vocabularies off the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Reuse generated code across streaming queries and micro-batches.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site costs about a millisecond per column.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "trendstream",
    master: str | None = None,
    conf: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a SparkSession. If ``master`` is omitted, ``spark-submit`` supplies it."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**DEFAULT_SPARK_CONF, **(conf or {})}
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


def with_session_conf(df: DataFrame, conf: Mapping[str, str]) -> DataFrame:
    """Rebind ``df`` to a clone of its session with the ``conf`` overrides applied.

    Modifying the original session would also affect jobs running in other threads.
    """
    spark = df.sparkSession
    cloned_session = spark._jsparkSession.cloneSession()
    rebound_jdf = spark._jvm.org.apache.spark.sql.classic.Dataset.ofRows(
        cloned_session, df._jdf.logicalPlan()
    )
    return DataFrame(
        rebound_jdf, SparkSession(spark.sparkContext, cloned_session, dict(conf))
    )
