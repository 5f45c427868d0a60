"""Session settings sized for the leg tables.

The library never changes a session by itself; a job's launcher can apply
``recommended_settings`` when it builds the session (``SparkSession.builder
.config(...)`` or ``spark-submit --conf``).
"""

from __future__ import annotations

import math

# Target bytes per task: large enough to amortise task start-up, small enough
# that a task's shuffle and aggregation buffers fit in executor memory.
TARGET_PARTITION_BYTES = 256 * 1024 * 1024
# Rows of the reference lists (carriers, aerodromes) are tiny; this keeps
# their joins broadcast while the leg side is never broadcast.
BROADCAST_THRESHOLD_BYTES = 64 * 1024 * 1024


def recommended_settings(input_bytes: int, total_cores: int) -> dict[str, str]:
    """Spark settings for a run over ``input_bytes`` of compressed leg data on
    ``total_cores`` executor cores.

    * shuffle partitions: enough for each to hold about 256 MB of shuffled
      data, at least two waves of tasks; adaptive execution then coalesces
      small ones and splits skewed ones (a carrier or hub holding a third of
      the rows is split by the skew-join handling);
    * scan splits of 256 MB;
    * the broadcast threshold sized for dimension tables, so the legs are
      always joined by shuffle.
    """
    shuffle = max(2 * total_cores, math.ceil(input_bytes / TARGET_PARTITION_BYTES))
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(TARGET_PARTITION_BYTES),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.shuffle.partitions": str(shuffle),
        "spark.sql.files.maxPartitionBytes": str(TARGET_PARTITION_BYTES),
        "spark.sql.autoBroadcastJoinThreshold": str(BROADCAST_THRESHOLD_BYTES),
        "spark.sql.parquet.filterPushdown": "true",
        "spark.sql.session.timeZone": "UTC",
    }
