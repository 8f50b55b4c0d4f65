"""Word splitting, stored intermediate tables and size-checked broadcasts shared by the corpus operators."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerostar.session import new_run_folder

#: Everything that is not a word once A-Z is lower-cased; words hold digits, a-z and all characters beyond ASCII.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: The same rule for UTF-8 bytes: separators become spaces, A-Z becomes a-z, so that ``bytes.split`` finds the words.
WORD_BYTES = bytes(
    b if 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A or b >= 0x80 else b + 32 if 0x41 <= b <= 0x5A else 0x20
    for b in range(256)
)
#: Tables of at most this many narrow rows may be broadcast; larger ones are joined by shuffling.
BROADCAST_ROWS = 1_000_000


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only. ``lower`` does exactly that for pure ASCII strings and is much faster than ``translate``."""
    slow = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(slow)


def split_words(text: Column) -> Column:
    """The words of a text, with an empty string after the last one and, if the text starts with a separator, before
    the first. Null reads as empty. The last empty string marks the number of words when the array is exploded."""
    return F.split(ascii_lower(F.concat(F.coalesce(text, F.lit("")), F.lit(" "))), SEPARATORS)


def explode_words(docs: DataFrame) -> DataFrame:
    """One row per word of ``docs(doc_id, words)``, where ``words`` comes from :func:`split_words`.

    Adds ``position`` (from 0) and ``word``; the row with an empty word stands at position n_words. ``lead`` is how far
    array indexes run ahead of positions. The outer form is used as Spark would otherwise split each text again to test
    for emptiness.
    """
    lead = F.when(F.get("words", F.lit(0)) == "", 1).otherwise(0)
    return (
        docs.select("*", F.posexplode_outer("words").alias("index", "word"))
        .withColumn("lead", lead)
        .withColumn("position", F.col("index") - F.col("lead"))
        .where("position >= 0")
    )


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a new folder under the cluster's shared folder and read it back: it is computed once, and the
    loss of an executor does not lose it."""
    spark = df.sparkSession
    path = f"{new_run_folder(spark, label)}/rows"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def dealt_out(files: DataFrame) -> DataFrame:
    """Deal the rows of a list of files evenly to tasks. The number is fixed, as adaptive execution would give such a short table
    to one task, whatever the files hold."""
    tasks = min(files.count(), max(32, int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))))
    return files.repartition(max(1, tasks))


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Hint a broadcast if a stored table has at most ``max_rows`` rows; beyond that the join shuffles both sides."""
    return F.broadcast(df) if df.count() <= max_rows else df


def with_row_keys(docs: DataFrame) -> DataFrame:
    """``docs`` with a key of its own for each row, ``row__``, stored so that it never changes."""
    return stored(docs.withColumn("row__", F.monotonically_increasing_id()), "keyed")


def without_rows(keyed: DataFrame, rows: DataFrame) -> DataFrame:
    """The rows of a table from :func:`with_row_keys` whose key is not in the only column of ``rows``, without keys."""
    drop = stored(rows.toDF("dropped__").distinct(), "dropped")
    return keyed.join(broadcast_if_small(drop), F.col("row__") == F.col("dropped__"), "left_anti").drop("row__")
