"""Size limits that control how work is split across tasks and batches.

Each limit is a Spark session config. Limits affect the execution plan, never the result.
"""

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Limit:
    setting: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.setting, str(self.default)))


# Maximum rows of one group that a single task may sort.
HOT_GROUP_ROWS = Limit("spark.regionfeed.hotGroupRows", 20_000)
# Number of (text, label) pairs that a classifier scores per task.
WEIGHED_PAIRS = Limit("spark.regionfeed.weighedPairs", 500_000)
# Maximum measured size, in bytes, of a join side that may be broadcast.
BROADCAST_BYTES = Limit("spark.regionfeed.broadcastBytes", 32 << 20)
# Maximum bytes of new files per streaming micro-batch; a batch always takes at least one file.
BATCH_BYTES = Limit("spark.regionfeed.batchBytes", 4 << 30)
# Maximum messages covered by one index entry of a snapshot file.
BLOCK_MESSAGES = Limit("spark.regionfeed.blockMessages", 1024)
# Byte span within which nearby ranges of a file are coalesced into one read request by one task.
READ_BYTES = Limit("spark.regionfeed.readBytes", 8 << 20)
