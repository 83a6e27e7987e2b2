"""SparkSession setup for the CLI."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

# These settings only affect performance, not results. Streaming queries that keep every request ID in state
# need a state store that isn't limited by executor memory.
RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. If ``master`` is omitted, ``spark-submit`` sets it."""
    builder = SparkSession.builder.appName("reelcast").config(
        map={**RECOMMENDED_SETTINGS, **(conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()
