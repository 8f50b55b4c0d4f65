"""Ranked lexical search over a length-stratified index.

A document's length enters its score only through a normaliser, a whole number that many documents share. Documents with an
equal normaliser are a stratum. Within a stratum the part of a term's score that depends on the document is one number per
term frequency, so it is computed once for all documents that hold the term equally often.

* :func:`build_index` counts the terms of each document, deals documents evenly to tasks, sorts them there by normaliser and
  writes blocks of neighbouring strata. A large stratum is spread over many blocks. Each index row lists the documents of a
  block that hold one term, grouped by stratum and frequency.
* :func:`search` takes items in batches of bounded size. For each item the strata of a block are visited by the highest score
  that any of their documents could reach, until that bound lies below the scores already found. The best of all blocks are
  ranked.

Terms are runs of letters, digits and characters beyond ASCII; only A-Z is lower-cased. Documents without terms are not found.
Every row counts as a document of its own, also if its id is null or repeated; equal scores are ranked by id, null ids first.
Items without terms find nothing, and repeated items are answered once per row. Other columns are not looked at.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerostar.llm.common import WORD_BYTES, broadcast_if_small, stored

#: Terms of documents held by a block of the index.
BLOCK_TERMS = 1_000_000
#: Items answered in one pass over the index, and the characters they may have together.
BATCH_ITEMS, BATCH_CHARS = 1000, 4_000_000
#: Strata are visited in groups that hold this many documents at least.
VISIT = 2000

INDEX = "block long, term string, df long, groups binary, slots binary, ids array<long>"


def terms_of(text: str | None) -> Counter:
    """How often each term occurs in a text."""
    return Counter((text or "").encode("utf-8", "surrogatepass").translate(WORD_BYTES).split())


def _count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for start in range(0, len(batch), 1000):
            part = batch.iloc[start : start + 1000]
            counts = [terms_of(t) for t in part["text"]]
            yield pd.DataFrame({
                "doc_id": part["doc_id"].to_numpy(), "n": [c.total() for c in counts], "n_terms": [len(c) for c in counts],
                "terms": [b" ".join(c) for c in counts], "tfs": [np.array([*c.values()], np.int64).tobytes() for c in counts]})


def _blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Sorted documents in pieces of about BLOCK_TERMS terms; one document is never cut."""
    held, size = [], 0
    for batch in batches:
        ends = batch["n_terms"].cumsum().to_numpy()
        start = 0
        while start < len(batch):
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + BLOCK_TERMS - size, "right")))
            held.append(batch.iloc[start:stop])
            size += int(ends[min(stop, len(batch)) - 1] - before)
            start = stop
            if size >= BLOCK_TERMS or start < len(batch):
                yield pd.concat(held, ignore_index=True)
                held, size = [], 0
    if held:
        yield pd.concat(held, ignore_index=True)


def runs_of(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and size of each run of equal rows."""
    changed = np.zeros(len(keys[0]) - 1, bool)
    for key in keys:
        changed |= np.diff(key) != 0
    bounds = np.concatenate([[0], np.flatnonzero(changed) + 1, [len(keys[0])]])
    return bounds[:-1], np.diff(bounds)


def _invert(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for number, docs in enumerate(_blocks(batches)):
        block = (int(docs["part"].iloc[0]) << 32) + number
        first, members = runs_of(docs["norm"].to_numpy())
        stratum = np.repeat(np.arange(len(first)), members)
        words = pa.array(b" ".join(docs["terms"]).split(b" "), pa.binary()).dictionary_encode()
        codes, tfs = words.indices.to_numpy(), np.frombuffer(b"".join(docs["tfs"]), np.int64)
        slots = np.repeat(np.arange(len(docs), dtype=np.int32), docs["n_terms"])
        order = np.lexsort((slots, tfs, stratum[slots], codes))
        codes, tfs, slots = codes[order], tfs[order], slots[order]
        start, size = runs_of(codes, stratum[slots], tfs)
        groups = np.stack([stratum[slots[start]], tfs[start], size], axis=1)
        at, n_groups = runs_of(codes[start])
        places, ends = start[at], np.append(start[at], len(codes))[1:]
        yield pd.DataFrame({
            "block": block, "term": words.dictionary.take(pa.array(codes[places])).cast(pa.string()).to_pandas(),
            "df": ends - places, "groups": [groups[i : i + n].tobytes() for i, n in zip(at, n_groups, strict=True)],
            "slots": [slots[i:j].tobytes() for i, j in zip(places, ends, strict=True)], "ids": None})
        strata = np.stack([docs["norm"].to_numpy()[first], members], axis=1)
        ids = [None if pd.isna(i) else int(i) for i in docs["doc_id"]]
        yield pd.DataFrame({"block": [block], "term": [None], "df": [0], "groups": [strata.tobytes()], "slots": [b""], "ids": [ids]})


def build_index(docs: DataFrame) -> tuple[DataFrame, int]:
    """The stored index of all documents and the number of documents with terms.

    A row of the index lists, for one term and block, groups of documents (stratum, frequency, size; 64-bit integers) and then
    their slots, group by group (32-bit integers). A slot is a document's place in its block. The row without a term gives the
    normaliser and size of each stratum and the id in each slot. ``df`` is the number of documents."""
    spark = docs.sparkSession
    counted = stored(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInPandas(
        _count, "doc_id long, n long, n_terms int, terms binary, tfs binary").where("n > 0"), "term-counts")
    n_docs, n_terms, n_postings = counted.agg(F.count("*"), F.sum("n"), F.sum("n_terms")).first()
    if not n_docs:
        return spark.createDataFrame([], INDEX), 0
    norm = F.lit(100 - 75) + F.expr(f"(75 * n * {n_docs}) div {n_terms}")
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), n_postings // (8 * BLOCK_TERMS))
    ordered = (
        counted.withColumn("norm", norm).repartition(parts).sortWithinPartitions("norm")
        .select("doc_id", "norm", "n_terms", "terms", "tfs", F.spark_partition_id().alias("part"))
    )
    return stored(ordered.mapInPandas(_invert, INDEX), "term-index"), n_docs


class Batch:
    """Items to be answered together: the weighted terms of each one."""

    def __init__(self, items: list[Counter], weights: dict[str, int]):
        self.terms = {term: code for code, term in enumerate(sorted(weights))}
        self.items = []
        for counts in items:
            held = sorted((self.terms[t], n * weights[t]) for t, n in counts.items() if weights.get(t))
            self.items.append((np.array([c for c, _ in held], np.int64), np.array([w for _, w in held], np.int64)))


def spans(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All numbers of several ranges, one range after the other."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + sizes, sizes)


def best_of_block(rows: pd.DataFrame, batch: Batch, k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each item its best documents in a block: number of the item, their slots, scores."""
    directory = rows["term"].isna().to_numpy()
    norms, members = np.frombuffer(rows["groups"][directory].iloc[0], np.int64).reshape(-1, 2).T
    held = rows[~directory]
    if not len(held):
        return
    order = np.argsort(codes := held["term"].map(batch.terms).to_numpy(np.int64))
    held = held.iloc[order]
    stratum, tf, sizes = np.frombuffer(b"".join(held["groups"]), np.int64).reshape(-1, 3).T
    codes = np.repeat(codes[order], held["groups"].map(len) // 24)
    impact = (1_000_000_000 * tf) // (1000 * tf + 8 * norms[stratum])
    slots, starts = np.frombuffer(b"".join(held["slots"]), np.int32), np.cumsum(sizes) - sizes
    first, last = (np.searchsorted(codes, np.arange(len(batch.terms)), side) for side in ("left", "right"))
    # The highest impact of each term in each stratum, once per pair of them.
    pairs, pair = np.unique(codes * len(norms) + stratum, return_inverse=True)
    highest = np.zeros(len(pairs), np.int64)
    np.maximum.at(highest, pair, impact)
    pair_first, pair_last = (np.searchsorted(pairs, np.arange(len(batch.terms)) * len(norms) + x) for x in (0, len(norms)))

    for number, (terms, weights) in enumerate(batch.items):
        n = pair_last[terms] - pair_first[terms]
        at = spans(pair_first[terms], n)
        bounds = np.zeros(len(norms), np.int64)
        np.add.at(bounds, pairs[at] % len(norms), np.repeat(weights, n) * highest[at])
        n = last[terms] - first[terms]
        found, weight = spans(first[terms], n), np.repeat(weights, n)
        ranked = np.argsort(-bounds, kind="stable")
        ranked = ranked[bounds[ranked] > 0]
        scores, least, done = np.zeros(members.sum(), np.int64), 1, 0
        while done < len(ranked) and bounds[ranked[done]] >= least:
            stop = done + 1 + int(np.searchsorted(np.cumsum(members[ranked[done:]]), VISIT))
            visit = np.zeros(len(norms), bool)
            visit[ranked[done:stop]] = True
            chosen = visit[stratum[found]]
            at = found[chosen]
            np.add.at(scores, slots[spans(starts[at], sizes[at])], np.repeat(weight[chosen] * impact[at], sizes[at]))
            if np.count_nonzero(scores) >= k:
                least = max(1, int(np.partition(scores, -k)[-k]))
            done = stop
        best = np.flatnonzero(scores >= least)
        yield number, best, scores[best]


def _search(batch: Batch, k: int):
    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def answer(rows: pd.DataFrame) -> pd.DataFrame:
            out, ids = [], pd.array(rows["ids"].dropna().iloc[0], "Int64")
            for number, slots, scores in best_of_block(rows, batch, k):
                frame = pd.DataFrame({"item": number, "doc_id": ids[slots], "score": scores})
                out.append(frame.sort_values(["score", "doc_id"], ascending=[False, True], na_position="first").head(k))
            return pd.concat(out) if out else pd.DataFrame({"item": [], "doc_id": [], "score": []})

        held: list[pd.DataFrame] = []
        for rows in batches:
            for block, part in rows.groupby("block", sort=False):
                if held and held[0]["block"].iloc[0] != block:
                    yield answer(pd.concat(held, ignore_index=True))
                    held = []
                held.append(part)
        if held:
            yield answer(pd.concat(held, ignore_index=True))

    return search


def item_batches(items: DataFrame) -> Iterator[list[tuple]]:
    """The items in lists of bounded size."""
    rows, batch, chars = stored(items, "items").toLocalIterator(), [], 0
    for row in rows:
        batch.append(tuple(row))
        chars += len(row[1] or "")
        if len(batch) == BATCH_ITEMS or chars > BATCH_CHARS:
            yield batch
            batch, chars = [], 0
    if batch:
        yield batch


def search(index: DataFrame, n_docs: int, items: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best documents of each item with a score above 0: item_id, rank, doc_id, score.

    A term weighs floor(1000 ln((2N + 2) / (2 df + 1))), with the number of documents with terms N and of those holding the
    term df."""
    spark, found = index.sparkSession, None
    schema = items.select("item_id").schema
    for rows in item_batches(items.select("item_id", "text")):
        counts = [Counter({t.decode("utf-8", "surrogatepass"): n for t, n in terms_of(text).items()}) for _, text in rows]
        vocabulary = spark.createDataFrame([(t,) for t in sorted(set().union(*counts))], "wanted string")
        wanted = index.join(broadcast_if_small(vocabulary), F.col("term") == F.col("wanted"), "left_semi")
        held = wanted.groupBy("term").agg(F.sum("df").alias("df")).collect()
        batch = Batch(counts, {r["term"]: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * r["df"] + 1))) for r in held})
        best = (wanted.unionByName(index.where("term is null")).repartition("block").sortWithinPartitions("block")
                .mapInPandas(_search(batch, k), "item int, doc_id long, score long"))
        names = spark.createDataFrame([(i, r[0]) for i, r in enumerate(rows)], f"item int, item_id {schema[0].dataType.simpleString()}")
        answers = stored(best.join(F.broadcast(names), "item"), "answers")
        order = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_first("doc_id"))
        ranked = answers.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        ranked = ranked.select("item_id", "rank", "doc_id", "score")
        found = ranked if found is None else found.unionByName(ranked)
    if found is None:
        return spark.createDataFrame([], f"item_id {schema[0].dataType.simpleString()}, rank int, doc_id long, score long")
    return found


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """Index ``docs`` (doc_id, text) and search it for each of ``items`` (item_id, text)."""
    index, n_docs = build_index(docs)
    return search(index, n_docs, items, k)


#: The ten best documents of each benchmark item, stated over the tables ``documents`` and ``benchmark``.
RANKED_DOCUMENTS_SQL = r"""
with found as (
    select doc_id, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')) as term
    from documents
),
counted as (select doc_id, term, count(*) as tf from found group by all),
lengths as (select doc_id, sum(tf)::bigint as n from counted group by all),
totals as (select count(*) as docs, sum(n)::bigint as terms from lengths),
norms as (select doc_id, 25 + (75 * n * docs) // terms as norm from lengths, totals),
weights as (
    select term, floor(1000 * ln((2 * any_value(docs) + 2) / (2 * count(*) + 1)))::bigint as weight
    from counted, totals group by term
),
asked as (
    select item_id, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')) as term
    from benchmark
),
scored as (
    select item_id, doc_id, sum(weight * ((1000000000 * tf) // (1000 * tf + 8 * norm)))::bigint as score
    from asked join weights using (term) join counted using (term) join norms using (doc_id) group by all
)
select item_id, row_number() over (partition by item_id order by score desc, doc_id)::int as rank, doc_id, score
from scored where score > 0
qualify rank <= 10
"""
