"""Feeds read as streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aerostar.sources.feeds import FEED_SCHEMAS

#: Bytes of files that a micro-batch takes in at least, if so many wait.
BATCH_BYTES = 1 << 30


def stream_feed(spark: SparkSession, feed: str, location: str, max_files_per_trigger: int | None = None,
                table_bytes: int = 0) -> DataFrame:
    """A feed with its declared schema, from a Parquet file, a folder or a pattern. Raises ``FileNotFoundError`` if nothing is
    there.

    ``table_bytes`` is the size of the tables that each micro-batch reads or writes again. A batch takes in as many bytes of
    waiting files, so this work grows with the messages and not with the number of files they come in.
    ``max_files_per_trigger`` sets the batches by files instead."""
    limit = ("maxFilesPerTrigger", max_files_per_trigger) if max_files_per_trigger else (
        "maxBytesPerTrigger", max(BATCH_BYTES, table_bytes))
    reader = spark.readStream.schema(FEED_SCHEMAS[feed]).option(*limit)
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(location)
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path)
    if not found:
        raise FileNotFoundError(f"no rows of {feed} at {location}")
    if len(found) == 1 and found[0].isFile():  # streams read folders only
        return reader.option("pathGlobFilter", path.getName()).parquet(path.getParent().toString())
    return reader.parquet(location)
