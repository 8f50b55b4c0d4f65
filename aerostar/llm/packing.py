"""Pack documents into training sequences by best fit under conflicts.

Sequences ("bins") have a fixed number of places. A document longer than that is cut into full sequences and a rest, so
no word is lost. A bin never holds two parts of the same duplicate cluster, and at most ``per_source`` parts of one
source, so that a sequence doesn't repeat itself and a large source doesn't fill it alone.

Parts are dealt over groups of bounded size by a hash of a key of their own, whatever their id, source or cluster; each
group is packed on its own and wastes at most its last few bins. Within a group, bins are kept in order of the places
left. A part, longest first, goes to the fullest bin that it fits in; if that bin's bitmap shares a bit with the part's,
the search goes on to the next fuller one.

Rows with a null length or one under 1 take no place and are left out. Repeated rows and rows with
null or repeated ids are packed one by one. A null source or cluster conflicts with nothing.
"""

from __future__ import annotations

import math
from bisect import bisect_left, insort
from collections import Counter

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerostar.llm.common import split_words, stored

SEQUENCE_LENGTH = 4096
PER_SOURCE = 4
GROUP_ROWS = 20_000


def conflict_masks(clusters: list, sources: list, per_source: int) -> list[int]:
    """One bitmap per part. Parts of a cluster share a bit; parts of a source share ``per_source`` bits in turn. Values
    that occur too seldom to conflict get none."""
    bits: dict[tuple, int] = {}
    masks = [0] * len(sources)
    for kind, values, slots in (("cluster", clusters, 1), ("source", sources, per_source)):
        seen: Counter = Counter()
        often = {v for v, n in Counter(values).items() if n > slots and v is not None and v == v}
        for i, value in enumerate(values):
            if value in often:
                masks[i] |= 1 << bits.setdefault((kind, value, seen[value] % slots), len(bits))
                seen[value] += 1
    return masks


def best_fit(lengths: list[int], masks: list[int], capacity: int) -> tuple[list[int], list[int]]:
    """Bin number and offset of each part; ``lengths`` must fall. Each bin takes parts whose bitmaps are disjoint."""
    bins, offsets, taken = [], [], []
    residuals: list[tuple[int, int]] = []
    for length, mask in zip(lengths, masks, strict=True):
        at = bisect_left(residuals, (length, -1))
        while at < len(residuals) and taken[residuals[at][1]] & mask:
            at += 1
        if at < len(residuals):
            left, chosen = residuals.pop(at)
        else:
            left, chosen = capacity, len(taken)
            taken.append(0)
        taken[chosen] |= mask
        bins.append(chosen)
        offsets.append(capacity - left)
        if left > length:
            insort(residuals, (left - length, chosen))
    return bins, offsets


def pack(items: DataFrame, capacity: int = SEQUENCE_LENGTH, per_source: int = PER_SOURCE,
         group_rows: int = GROUP_ROWS) -> DataFrame:
    """Pack ``items(doc_id, length, source, cluster)``: doc_id, part, length, bin_id, bin_offset."""
    full = F.floor((F.col("length") - 1) / capacity).cast("long")
    parts = stored(
        items.where("length >= 1").select(
            "doc_id", "length", "source", "cluster", F.explode(F.sequence(F.lit(0).cast("long"), full)).alias("part"))
        .withColumn("length", F.least(F.lit(capacity).cast("long"), F.col("length") - F.col("part") * capacity))
        .withColumn("row", F.monotonically_increasing_id()),
        "parts")
    groups = max(1, math.ceil(parts.count() / group_rows))

    def pack_group(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["length", "doc_id", "part", "row"], ascending=[False, True, True, True], ignore_index=True)
        masks = conflict_masks(rows["cluster"].tolist(), rows["source"].tolist(), per_source)
        bins, offsets = best_fit(rows["length"].tolist(), masks, capacity)
        rows["bin_id"] = rows["group"] * 2**32 + pd.Series(bins, dtype="int64")
        return rows.assign(bin_offset=offsets)[["doc_id", "part", "length", "bin_id", "bin_offset"]]

    id_type = items.schema["doc_id"].dataType.simpleString()
    dealt = parts.withColumn("group", F.pmod(F.xxhash64("row"), F.lit(groups)).cast("long"))
    return dealt.groupBy("group").applyInPandas(
        pack_group, f"doc_id {id_type}, part long, length long, bin_id long, bin_offset long")


def pack_documents(docs: DataFrame, capacity: int = SEQUENCE_LENGTH, per_source: int = PER_SOURCE) -> DataFrame:
    """:func:`pack` for documents: the length is the number of words and an end mark; texts with the same words are a
    duplicate cluster."""
    words = docs.select("doc_id", "source", F.array_remove(split_words(F.col("text")), "").alias("words"))
    return pack(words.select("doc_id", (F.size("words") + 1).cast("long").alias("length"), "source",
                             F.xxhash64("words").alias("cluster")), capacity, per_source)
