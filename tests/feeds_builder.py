"""Small raw feeds written by the tests themselves, in the declared feed schemas."""

from __future__ import annotations

import datetime as dt

from aerostar.sources.feeds import FEED_SCHEMAS, Feeds, feed_path


def write_feeds(spark, folder: str, rows: dict[str, list[dict]]) -> Feeds:
    """Write one Parquet file per feed (every feed, empty when not given) and return a reader over them."""
    for name, schema in FEED_SCHEMAS.items():
        data = [tuple(r.get(f.name) for f in schema.fields) for r in rows.get(name, [])]
        spark.createDataFrame(data, schema).coalesce(1).write.parquet(feed_path(folder, name))
    return Feeds(spark, folder)


def ts(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s)
