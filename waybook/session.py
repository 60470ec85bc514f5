"""SparkSession builder with default configuration tuned for these jobs.

These settings only affect performance; the jobs return the same results in any session.
"""

from pyspark import SparkConf, SparkContext
from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Above 2000 partitions Spark averages shuffle block sizes, which hides skew.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # Prefer a shuffled hash join to a sort-merge join when build-side partitions are small.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Unlike the default INT96, this type has statistics, so timestamp filters can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing a Python stack trace for each column expression makes planning several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session. spark-submit and cluster defaults override `DEFAULT_SPARK_CONF`."""
    overrides = dict(settings or {})
    if master:
        overrides["spark.master"] = master
    # Settings from spark-submit are only visible after the JVM has started.
    SparkContext._ensure_initialized(conf=SparkConf().setAll(list(overrides.items())))
    submit_conf = dict(SparkConf().getAll())
    return SparkSession.builder.config(
        map=DEFAULT_SPARK_CONF | submit_conf | overrides
    ).getOrCreate()
