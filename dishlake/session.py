"""SparkSession setup and recommended configuration."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# These settings are optional; the jobs also run on a session without them.
RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A load generates a few hundred classes, which streaming reuses in every micro-batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # ICU case mappings take seconds to build on each executor. The JVM's lack only the newest letters.
    "spark.sql.icu.caseMappings.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Recording a Python call site per expression slows down building the wide mapping plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

_BROADCAST_THRESHOLD_KEY = "spark.sql.autoBroadcastJoinThreshold"
_SMALL_BROADCAST_BYTES = 2**20


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If ``master`` is omitted, ``spark-submit`` supplies it."""
    builder = SparkSession.builder.appName("dishlake")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


@contextmanager
def override_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings, restoring the original values on exit."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def limit_broadcast_size(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap the broadcast join threshold. An already lower threshold is left as is.

    Spark applies the threshold per join and to the compressed size. A load runs dozens of joins,
    several concurrently, so entire tables would otherwise be collected to the driver repeatedly.
    """
    current_threshold = (
        spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()
    )
    overrides = {_BROADCAST_THRESHOLD_KEY: str(_SMALL_BROADCAST_BYTES)}
    with override_settings(
        spark, overrides if current_threshold > _SMALL_BROADCAST_BYTES else {}
    ):
        yield
