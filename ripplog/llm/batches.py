"""How texts travel to Python workers."""

from pyspark.sql import SparkSession


def use_small_batches(spark: SparkSession, rows: int = 2_000) -> None:
    """Send fewer rows at a time: a document is long, and a worker holds several copies of its batch."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(rows))
