"""Similarity self-join of documents on word shingles by chosen paths.

A document is the set of its runs of five words (a shorter text is one shingle). Two documents are linked if the
Jaccard similarity of their sets is at least 0.8, and linked documents form classes.

* Texts with equal sets are one class from the start; only the first of them goes on.
* A set is represented by its first shingle in each of 64 random orders that all sets share. In each run all sets start
  together and are split again and again: a bucket samples one or two of the orders, and each set goes on to the buckets
  of the shingles it has there. Similar sets share most shingles and stay together on some path, others part soon.
* A bucket that has become small is compared by brute force, on the sets' sketches. A bucket whose sets hardly part any
  more holds similar sets only and is gathered whole. All others are split further.
* A similar pair may miss each other in one run, so runs are repeated until the wanted recall is reached at the threshold.
* Buckets only decide which sets are compared: sets that are linked there are gathered, and gatherings with a common
  member are one.
* Within a gathering every set is compared with every other one. A large gathering is cut into blocks of bounded size,
  and each pair of blocks is compared on its own. This gives the number of links of each set, and classes are the
  connected parts.

Documents without words have no similar ones. Rows without an id are left out of the search and come back without a
class. Rows that share an id count as one document. Other columns of the input are not looked at.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerostar.llm.common import WORD_BYTES, broadcast_if_small, stored, with_row_keys, without_rows

SHINGLE_WORDS = 5
THRESHOLD = 0.8
RECALL = 0.9999
#: Random orders of the shingles; each set keeps the first shingle of each order.
ORDERS = 64
#: Splits before the sets of a bucket are first counted, and the most on a path.
FIRST_SPLITS = 3
MOST_SPLITS = 10
#: Buckets above this size are split again.
BUCKET_SETS = 1000
#: Gatherings above this size are cut into blocks.
SPLIT_ABOVE = 4096
#: Bytes of shingles in a block.
BLOCK_BYTES = 8_000_000
#: Shingles that more sets of a block have are counted by matrix products, others one by one.
COMMON = 64
#: Sketches that agree on this share of the orders are gathered.
SKETCH_SIMILARITY = 0.6

_RANDOM = np.random.default_rng(20240229)
_FACTORS = _RANDOM.integers(1, 2**31, ORDERS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)


def chance_to_meet(threshold: float, splits: int = MOST_SPLITS) -> float:
    """How likely a pair at the threshold still shares a bucket after ``splits`` splits of one run, if each bucket samples
    1 / ``threshold`` orders on average."""
    always, sometimes = divmod(1 / threshold, 1)
    chance = 1.0
    for _ in range(splits):
        kept = threshold * chance
        chance = 1 - (1 - kept) ** always * (1 - sometimes * kept)
    return chance


def runs_for(recall: float, threshold: float = THRESHOLD) -> int:
    """Runs after which a pair at the threshold has met with probability ``recall``, however deep its paths are."""
    return math.ceil(math.log(1 - recall) / math.log(1 - min(chance_to_meet(threshold), recall)))


def _mixed(keys: np.ndarray) -> np.ndarray:
    keys = (keys ^ (keys >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    keys = (keys ^ (keys >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return keys ^ (keys >> np.uint64(32))


def split(buckets: np.ndarray, owners: np.ndarray, picks: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Split buckets once: the new buckets and the sets in them.

    Set ``owners[i]``, a row of ``picks``, is in ``buckets[i]``. The bucket alone decides which orders are sampled, so sets
    in it go on together if they have the same shingle there."""
    always, sometimes = divmod(1 / threshold, 1)
    drawn = _mixed(buckets)
    first, step = drawn % np.uint64(ORDERS), (drawn >> np.uint64(8)) % np.uint64(ORDERS) | np.uint64(1)
    samples = always + ((drawn >> np.uint64(16)) % np.uint64(65536) < sometimes * 65536)
    new_buckets, new_owners = [], []
    for k in range(math.ceil(1 / threshold)):
        at = np.flatnonzero(samples > k)
        order = (first[at] + np.uint64(k) * step[at]) % np.uint64(ORDERS)
        shingle = picks[owners[at], order.astype(np.int64)].astype(np.uint64)
        new_buckets.append(_mixed(drawn[at] + _mixed(order << np.uint64(32) | shingle)))
        new_owners.append(owners[at])
    return np.concatenate(new_buckets), np.concatenate(new_owners)


def shingles(text: str | None) -> np.ndarray:
    """The sorted distinct 32-bit hashes of a text's word shingles."""
    words = (text or "").encode("utf-8", "surrogatepass").translate(WORD_BYTES).split()
    if not words:
        return np.empty(0, np.uint32)
    ids = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    n = max(1, len(ids) - SHINGLE_WORDS + 1)
    mixed = np.zeros(n, np.uint64)
    for k in range(min(SHINGLE_WORDS, len(ids))):
        mixed = (mixed ^ ids[k : k + n]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    return np.unique((mixed >> np.uint64(32)).astype(np.uint32))


def first_picks(sets: np.ndarray) -> np.ndarray:
    """For each order the rank of the set's first shingle."""
    picks = np.full(ORDERS, 0xFFFFFFFF, np.uint32)
    for start in range(0, len(sets), 4096):
        ranks = sets[None, start : start + 4096] * _FACTORS[:, None]
        ranks ^= ranks >> np.uint32(15)
        np.minimum(picks, (ranks * np.uint32(0x2C1B3C6D)).min(axis=1), out=picks)
    return picks


def _sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
            found = shingles(text)
            if len(found):
                rows.append((doc_id, xxhash.xxh3_64_intdigest(found.tobytes()) - 2**63, first_picks(found).tobytes()))
        yield pd.DataFrame(rows, columns=["doc_id", "content", "picks"])


def _first_buckets(runs: int, threshold: float) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def first_buckets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                picks = np.frombuffer(b"".join(batch["picks"]), np.uint32).reshape(len(batch), ORDERS)
                ids = batch["doc_id"].to_numpy()
                sketches = np.array([row.tobytes() for row in (picks >> np.uint32(8)).astype(np.uint8)], object)
                for run in range(runs):
                    buckets, owners = np.full(len(batch), run + 1, np.uint64), np.arange(len(batch))
                    for _ in range(FIRST_SPLITS):
                        buckets, owners = split(buckets, owners, picks, threshold)
                    yield pd.DataFrame({"bucket": buckets.view(np.int64), "doc_id": ids[owners], "sketch": sketches[owners]})

    return first_buckets


def _next_buckets(threshold: float) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def next_buckets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                picks = np.frombuffer(b"".join(batch["sketch"]), np.uint8).reshape(len(batch), ORDERS)
                buckets, owners = split(
                    batch["bucket"].to_numpy().view(np.uint64), np.arange(len(batch)), picks, threshold)
                yield batch.iloc[owners].assign(bucket=buckets.view(np.int64))[["bucket", "doc_id", "sketch", "parent_size"]]

    return next_buckets


def bucket_links(ids: np.ndarray, sketches: np.ndarray) -> Iterator[tuple[int, int]]:
    """Pairs of members with similar sketches that hold a bucket's groups together: for each member the most similar
    earlier one in every group it belongs to."""
    group = np.arange(len(ids))
    for i in range(1, len(ids)):
        same = np.count_nonzero(sketches[:i] == sketches[i], axis=1)
        near = np.flatnonzero(same >= SKETCH_SIMILARITY * ORDERS)
        if len(near):
            near = near[np.argsort(-same[near], kind="stable")]
            joined, best = np.unique(group[near], return_index=True)
            for j in near[best]:
                yield (int(ids[j]), int(ids[i])) if ids[j] < ids[i] else (int(ids[i]), int(ids[j]))
            group[:i][np.isin(group[:i], joined)] = i


def _by_key(batches: Iterator[pd.DataFrame], key: str) -> Iterator[tuple[pd.DataFrame, np.ndarray]]:
    """Rows of a partition that is sorted by ``key``, and the bounds of the keys in them; no key is cut in two."""
    held: list[pd.DataFrame] = []

    def bounded(rows: pd.DataFrame) -> tuple[pd.DataFrame, np.ndarray]:
        cuts = np.flatnonzero(np.diff(rows[key].to_numpy())) + 1
        return rows, np.concatenate([[0], cuts, [len(rows)]])

    for batch in batches:
        if not len(batch):
            continue
        last = batch[key].iloc[-1]
        if held and held[0][key].iloc[-1] == last:
            held.append(batch)
            continue
        rows = pd.concat([*held, batch], ignore_index=True) if held else batch
        open_from = int(np.searchsorted(rows[key].to_numpy(), last))
        held = [rows.iloc[open_from:]]
        if open_from:
            yield bounded(rows.iloc[:open_from])
    if held:
        yield bounded(pd.concat(held, ignore_index=True))


def _link_buckets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for rows, bounds in _by_key(batches, "bucket"):
        ids, found = rows["doc_id"].to_numpy(), []
        for lo, hi in zip(bounds[:-1], bounds[1:], strict=True):
            sketches = np.frombuffer(b"".join(rows["sketch"].iloc[lo:hi]), np.uint8).reshape(hi - lo, ORDERS)
            found += bucket_links(ids[lo:hi], sketches)
        yield pd.DataFrame(found, columns=["a", "b"], dtype="int64").drop_duplicates()


def _sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        yield pd.DataFrame({"gathering": batch["gathering"], "doc_id": batch["doc_id"],
                            "items": [shingles(t).tobytes() for t in batch["text"]]})


def similar(left: list[np.ndarray], right: list[np.ndarray], threshold: float) -> np.ndarray:
    """Whether each set of ``left`` is similar to each set of ``right``, as a matrix."""
    sizes = np.array([len(x) for x in right])
    items, owner = np.concatenate(right), np.repeat(np.arange(len(right)), sizes)
    order = np.argsort(items, kind="stable")
    items, owner = items[order], owner[order]
    found = np.zeros((len(left), len(right)), bool)
    for top in range(0, len(left), 256):
        slab = left[top : top + 256]
        own_sizes = np.array([len(x) for x in slab])
        own, row = np.concatenate(slab), np.repeat(np.arange(len(slab)), own_sizes)
        start = np.searchsorted(items, own)
        n = np.searchsorted(items, own, "right") - start
        both = np.zeros((len(slab), len(right)), np.float32)
        rare = np.flatnonzero((n > 0) & (n <= COMMON))
        for part in np.array_split(rare, len(rare) // 50_000 + 1):
            ends = np.cumsum(n[part])
            at = np.arange(ends[-1] if len(ends) else 0) + np.repeat(start[part] - ends + n[part], n[part])
            cells = np.repeat(row[part], n[part]) * len(right) + owner[at]
            if len(cells) * 8 > both.size:
                both += np.bincount(cells, minlength=both.size).reshape(both.shape)
            else:
                np.add.at(both.reshape(-1), cells, 1)
        common = np.flatnonzero(n > COMMON)
        shared, first, column = np.unique(own[common], return_index=True, return_inverse=True)
        for k in range(0, len(shared), 1024):
            width = min(1024, len(shared) - k)
            x, y = np.zeros((len(slab), width), np.float32), np.zeros((len(right), width), np.float32)
            here = (column >= k) & (column < k + width)
            x[row[common[here]], column[here] - k] = 1
            for j, c in enumerate(common[first[k : k + width]]):
                y[owner[start[c] : start[c] + n[c]], j] = 1
            both += x @ y.T
        found[top : top + 256] = both >= threshold * (own_sizes[:, None] + sizes[None, :] - both)
    return found


def parts_of(links: np.ndarray, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For the ids on both sides of a matrix of links the smallest id that each is connected with."""
    roots = left.copy(), right.copy()
    open_rows = links.any(axis=1)
    free = np.ones(len(right), bool)
    for i in range(len(left)):
        if not open_rows[i]:
            continue
        rows, all_rows, all_columns = np.array([i]), [], []
        while len(rows):
            open_rows[rows] = False
            columns = np.flatnonzero(links[rows].any(axis=0) & free)
            free[columns] = False
            all_rows.append(rows)
            all_columns.append(columns)
            rows = np.flatnonzero(links[:, columns].any(axis=1) & open_rows)
        rows, columns = np.concatenate(all_rows), np.concatenate(all_columns)
        roots[0][rows] = roots[1][columns] = min(left[rows].min(), right[columns].min())
    return roots


def _compare(threshold: float) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows, bounds in _by_key(batches, "cell"):
            ids, second = rows["doc_id"].to_numpy(), rows["second"].to_numpy()
            out = []
            for lo, hi in zip(bounds[:-1], bounds[1:], strict=True):
                sets = [np.frombuffer(x, np.uint32) for x in rows["items"].iloc[lo:hi]]
                b = np.flatnonzero(second[lo:hi])
                a = np.flatnonzero(~second[lo:hi])
                within = rows["within"].iloc[lo]
                if within:
                    b = a
                if not len(a) or not len(b):
                    continue
                links = similar([sets[i] for i in a], [sets[i] for i in b], threshold)
                roots = parts_of(links, ids[lo:hi][a], ids[lo:hi][b])
                sides = [(a, links.sum(axis=1) - int(within), roots[0])]
                if not within:
                    sides.append((b, links.sum(axis=0), roots[1]))
                for side, n, root in sides:
                    linked = n > 0
                    out.append(np.stack([ids[lo:hi][side][linked], root[linked], n[linked]]))
            if out:
                yield pd.DataFrame(np.concatenate(out, axis=1).T, columns=["doc_id", "root", "n"])

    return compare


def chosen_path_links(sketches: DataFrame, threshold: float, recall: float) -> DataFrame:
    """Pairs of documents that hold together what is to be compared: a, b (a < b).

    Each pass counts the sets of all open buckets, links those in small and in dense ones, and splits the others."""
    level = sketches.select("doc_id", "picks").mapInPandas(
        _first_buckets(runs_for(recall, threshold), threshold), "bucket long, doc_id long, sketch binary"
    ).withColumn("parent_size", F.lit(None).cast("long"))
    found = []
    for splits in range(FIRST_SPLITS, MOST_SPLITS + 1):
        dense = F.lit(splits == MOST_SPLITS) | F.coalesce(F.col("size") >= threshold * F.col("parent_size"), F.lit(False))
        sizes = stored(
            level.groupBy("bucket")
            .agg(F.count("*").alias("size"), F.min("doc_id").alias("least"), F.max("parent_size").alias("parent_size"))
            .where("size > 1").select("bucket", "size", "least", dense.alias("dense")), "buckets")
        members, small = level.drop("parent_size"), F.col("size") <= BUCKET_SETS
        found.append(stored(
            members.join(broadcast_if_small(sizes.where(small)), "bucket").select("bucket", "doc_id", "sketch")
            .repartition("bucket").sortWithinPartitions("bucket", "doc_id").mapInPandas(_link_buckets, "a long, b long")
            .distinct(), "bucket-links"))
        large = sizes.where(~small)
        if large.isEmpty():
            break
        held = stored(members.join(broadcast_if_small(large), "bucket"), "large-buckets")
        found.append(held.where("dense and doc_id > least").select(F.col("least").alias("a"), F.col("doc_id").alias("b")))
        level = stored(
            held.where("not dense").select("bucket", "doc_id", "sketch", F.col("size").alias("parent_size"))
            .mapInPandas(_next_buckets(threshold), "bucket long, doc_id long, sketch binary, parent_size long"), "split")
    return reduce(DataFrame.unionByName, found).distinct()


def gatherings(sketches: DataFrame, threshold: float, recall: float) -> DataFrame:
    """Which documents are to be compared with each other: doc_id, gathering."""
    members = connected(chosen_path_links(sketches, threshold, recall))
    roots = members.select(F.col("root").alias("member"), "root").distinct()
    return stored(members.unionByName(roots).toDF("doc_id", "gathering"), "gatherings")


def similar_sets(docs: DataFrame, sketches: DataFrame, threshold: float, recall: float) -> DataFrame:
    """Links between documents of different content, counted per block: doc_id, root (the smallest id that the document
    is connected with there), n (its links there)."""
    found = gatherings(sketches, threshold, recall)
    sets = stored(
        docs.join(broadcast_if_small(found), "doc_id").select("gathering", "doc_id", "text")
        .mapInPandas(_sets, "gathering long, doc_id long, items binary").dropDuplicates(["doc_id"]), "sets")
    blocks = F.ceil(F.greatest(F.count("*") / SPLIT_ABOVE, F.sum(F.length("items")) / BLOCK_BYTES)).cast("int")
    sizes = broadcast_if_small(stored(
        sets.groupBy("gathering").agg(blocks.alias("blocks")).where("blocks > 1"), "sizes"))
    own, other = F.col("block"), F.col("other")
    cells = (
        sets.join(sizes, "gathering", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
        .withColumn("block", F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select(F.xxhash64("gathering", F.least(own, other), F.greatest(own, other)).alias("cell"), "doc_id", "items",
                (own > other).alias("second"), (own == other).alias("within"))
    )
    return cells.repartition("cell").sortWithinPartitions("cell").mapInPandas(
        _compare(threshold), "doc_id long, root long, n long")


def connected(links: DataFrame) -> DataFrame:
    """Members of each connected part of a graph: member, root (the smallest id), for all members but the roots.

    ``links`` has a < b. Each pass hangs all neighbours of a node on the smallest of them, first the larger then the
    smaller ones, until every member hangs on its root (large-star and small-star)."""
    edges, before = stored(links.select(F.col("b").alias("u"), F.col("a").alias("v")), "edges"), None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").select(F.explode(F.array("u", "v")).alias("u"), F.col("m").alias("v"))
        edges = stored(small.where("u > v").distinct(), "edges")
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if now == before:
            return edges.toDF("member", "root")
        before = now


def near_duplicates(docs: DataFrame, threshold: float = THRESHOLD, recall: float = RECALL) -> DataFrame:
    """One row per document: doc_id, class_id (the smallest id of its class), n_copies (other documents with the same
    shingles), n_links (how many texts with other shingles are similar to it)."""
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sketches = stored(
        texts.where("doc_id is not null").mapInPandas(_sketch, "doc_id long, content long, picks binary"), "sketches")
    firsts = stored(
        sketches.groupBy("content").agg(F.min("doc_id").alias("first"), (F.count("*") - 1).alias("n_copies")), "firsts")
    distinct = sketches.join(
        firsts, (sketches.content == firsts.content) & (F.col("doc_id") == F.col("first"))).select("doc_id", "picks")
    linked = stored(similar_sets(texts, distinct, threshold, recall), "links")
    links = linked.where("root < doc_id").select(F.col("root").alias("a"), F.col("doc_id").alias("b")).distinct()
    degree = linked.groupBy(F.col("doc_id").alias("first")).agg(F.sum("n").alias("n_links"))
    classes = firsts.join(connected(links), F.col("first") == F.col("member"), "left").join(degree, "first", "left")
    by_content = sketches.select("doc_id", "content").join(classes, "content").select(
        F.col("doc_id").alias("id__"), F.coalesce("root", "first").alias("class_id"), "n_copies", "n_links")
    return texts.select("doc_id").join(by_content, F.col("doc_id") == F.col("id__"), "left").select(
        "doc_id", F.coalesce("class_id", "doc_id").alias("class_id"),
        F.coalesce("n_copies", F.lit(0)).cast("long").alias("n_copies"),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"))


def keep_one_per_class(docs: DataFrame, threshold: float = THRESHOLD, recall: float = RECALL) -> DataFrame:
    """The row with the smallest id of each class of near duplicates, with all its columns. Each row is judged by its own
    text; one without an id is kept if no other of its class has one."""
    keyed = with_row_keys(docs)
    classes = near_duplicates(keyed.select(F.col("row__").alias("doc_id"), "text"), threshold, recall)
    members = stored(
        classes.where("n_copies > 0 or n_links > 0").select(F.col("doc_id").alias("row__"), "class_id")
        .join(keyed.select("row__", "doc_id"), "row__"), "members")
    kept = members.groupBy("class_id").agg(
        F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row__"))["row__"].alias("kept"))
    return without_rows(keyed, members.join(kept, "class_id").where("row__ <> kept").select("row__"))
