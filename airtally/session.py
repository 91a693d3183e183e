"""SparkSession setup and helpers for configuration, caching and concurrent actions."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

_STARTUP_DEFAULTS = {
    "spark.ui.enabled": "false",
    # A batch with several outputs generates more classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing call sites costs several JVM calls per column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_SQL_DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Let AQE coalesce the partitions of the small aggregates that a micro-batch caches.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # Compressed JSON is costly to parse for its size, so even small files are worth splitting.
    "spark.sql.files.openCostInBytes": "256k",
}


def build_session(
    app_name: str = "airtally",
    master: str | None = None,
    conf: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a SparkSession tuned for these jobs. The tuning does not affect results."""
    settings = {**_STARTUP_DEFAULTS, **(conf or {})}
    builder = SparkSession.builder.appName(app_name).config(map=settings)
    spark = (builder.master(master) if master else builder).getOrCreate()
    apply_sql_defaults(spark)
    return spark


def apply_sql_defaults(spark: SparkSession) -> None:
    """Apply the default SQL settings without overriding any already set on the session."""
    for key, value in _SQL_DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply SQL settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for reuse within a ``with`` block. Lost partitions are recomputed."""
    if df.is_cached:
        yield df
        return
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


def run_concurrently(spark: SparkSession, *actions: Callable[[], None]) -> None:
    """Run independent Spark actions concurrently, wait for all and raise the first failure.

    Small writes spend most of their time in planning and commit, leaving the cluster idle.
    """
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    for future in futures:
        future.result()
