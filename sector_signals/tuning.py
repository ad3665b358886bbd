"""Session settings that control how work is partitioned for large or skewed data."""

from pyspark.sql import SparkSession

CONFIG_PREFIX = "spark.sectorSignals."

DEFAULTS = {
    # Broadcast threshold for lookup tables, measured as uncompressed in-memory size.
    "broadcastBytes": 32 * 1024 * 1024,
    # Rows per salt bucket, i.e. rows of a single join key sent to one task.
    "rowsPerSalt": 500_000,
    # Number of group members that one task compares with the rest of the group.
    "membersPerTile": 500,
    # Number of distinct timestamps of a single key that one task processes sequentially.
    "instantsPerTask": 100_000,
    # Number of training examples that one task holds and rereads in every training iteration.
    "examplesPerTask": 250_000,
    # Maximum number of input files per streaming micro-batch.
    "filesPerBatch": 100_000,
}


def get_tuning_value(spark: SparkSession, name: str) -> int:
    """Return the session's value of ``spark.sectorSignals.<name>``, or its default if unset."""
    return int(spark.conf.get(CONFIG_PREFIX + name, str(DEFAULTS[name])))
