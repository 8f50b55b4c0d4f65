"""Find benchmark passages in training documents through a positional inverted index.

The index is a stored table of postings: term, document, position and the words around the posting. It is split by
document, as the scan writes it, so a term that stands in every document is spread over all files. Only terms that a
search starts from are stored: the rarest term of each searched phrase. A phrase with a term that no document has is
dropped before. The search shifts each posting by the term's offset in the phrase and keeps it if every other term
stands at its own offset (exact) or anywhere within reach (proximity).

Rows that share a ``doc_id`` count as one document: each gets the hits of all of them. Null texts have no words. Items
without an id mark words but are not listed. Other columns of the inputs are not looked at.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from aerostar.llm.common import broadcast_if_small, explode_words, split_words, stored, with_row_keys, without_rows


def item_phrases(items: DataFrame, window: int) -> DataFrame:
    """Every run of ``window`` words of each item, or the whole item if it is shorter: item_id, phrase (array)."""
    words = F.array_remove(split_words(F.col("text")), "")
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - window + 1, F.lit(1)))
    return (
        items.select(F.col("item_id").cast("string").alias("item_id"), words.alias("words"))
        .where(F.size("words") > 0)
        .select("item_id", "words", F.explode(starts).alias("start"))
        .select("item_id", F.slice("words", F.col("start"), F.lit(window)).alias("phrase"))
        .distinct()
    )


def rarest_terms(docs: DataFrame, phrases: DataFrame) -> DataFrame:
    """The rarest term of each phrase over all documents: phrase, term, shift (its offset in the phrase).

    ``docs`` has doc_id and words. Phrases with a term that no document has are left out, as they cannot occur.
    """
    terms = phrases.select("phrase", F.posexplode("phrase").alias("shift", "term"))
    known = stored(terms.select("term").distinct(), "terms")
    counts = (
        explode_words(docs.select("words"))
        .join(broadcast_if_small(known), F.col("word") == F.col("term"))
        .groupBy("term")
        .agg(F.count("*").alias("n"))
    )
    by_phrase = terms.join(counts, "term", "left").groupBy("phrase")
    rarest = by_phrase.agg(F.min(F.struct("n", "term", "shift")).alias("r"), F.count("n").alias("found"))
    return rarest.where(F.col("found") == F.size("phrase")).select("phrase", "r.term", "r.shift")


def build_index(docs: DataFrame, terms: DataFrame, reach: int) -> DataFrame:
    """Store the postings of ``terms`` in ``docs(doc_id, words)``: doc_id, term, position, near (the words from
    ``reach`` before to ``reach`` after), before (how many of those stand before). A row without a term holds the
    document's number of words as its position."""
    at, first = F.col("index"), F.greatest(F.col("index") - reach, F.col("lead"))
    rows = (
        explode_words(docs)
        .join(broadcast_if_small(terms), F.col("word") == F.col("term"), "left")
        .where("term is not null or word = ''")
        .select(
            "doc_id", "term", "position",
            F.when(F.col("term").isNotNull(), F.slice("words", first + 1, at - first + reach + 1)).alias("near"),
            (at - first).alias("before"),
        )
    )
    return stored(rows, "postings")


def find_phrases(index: DataFrame, rarest: DataFrame, within: int | None = None) -> DataFrame:
    """Places of phrases: doc_id, phrase, start, length.

    By default a phrase's words must stand consecutively. With ``within``, at most the index's reach, all of them must
    stand within so many words of its rarest one, in any order; start and length then span that neighbourhood.
    """
    hits = index.where("term is not null").join(broadcast_if_small(stored(rarest, "rarest")), "term")
    if within is None:
        first = F.col("before") - F.col("shift")
        return hits.where(
            (first >= 0) & (F.slice("near", F.greatest(first, F.lit(0)) + 1, F.size("phrase")) == F.col("phrase"))
        ).select("doc_id", "phrase", (F.col("position") - F.col("shift")).alias("start"),
                 F.size("phrase").alias("length"))
    left = F.least(F.col("before"), F.lit(within))
    around = F.array_remove(F.slice("near", F.col("before") - left + 1, left + within + 1), "")
    return hits.where(F.size(F.array_except("phrase", around)) == 0).select(
        "doc_id", "phrase", (F.col("position") - left).alias("start"), F.size(around).alias("length"))


def contamination(docs: DataFrame, items: DataFrame, window: int = 10) -> DataFrame:
    """Per document: doc_id, n_words, n_hit (words inside any occurring phrase), items (sorted ids of the items with
    occurring phrases). An item's phrases are its runs of ``window`` words, or the whole item if it is shorter."""
    texts = docs.select("doc_id", split_words(F.col("text")).alias("words"))
    phrases = stored(item_phrases(items, window), "phrases")
    rarest = stored(rarest_terms(texts, phrases.select("phrase").distinct()), "rarest")
    index = build_index(texts, stored(rarest.select("term").distinct(), "terms"), window - 1)
    places = stored(find_phrases(index, rarest), "places")

    ordered = Window.partitionBy("doc_id").orderBy("start", "length")
    seen_to = F.coalesce(F.max("end").over(ordered.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    hit = (
        places.select("doc_id", "start", "length").distinct()
        .withColumn("end", F.col("start") + F.col("length"))
        .withColumn("new", F.greatest(F.col("end") - F.greatest("start", seen_to), F.lit(0)))
        .groupBy("doc_id").agg(F.sum("new").alias("n_hit"))
    )
    found = (
        places.select("doc_id", "phrase").distinct()
        .join(broadcast_if_small(phrases), "phrase")
        .groupBy("doc_id").agg(F.array_sort(F.collect_set("item_id")).alias("items"))
    )
    marks = hit.join(found, hit.doc_id.eqNullSafe(found.doc_id)).select(hit.doc_id.alias("hit_id"), "n_hit", "items")
    lengths = index.where("term is null").select("doc_id", F.col("position").cast("long").alias("n_words"))
    return lengths.join(marks, F.col("doc_id").eqNullSafe(F.col("hit_id")), "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"))


def contamination_report(docs: DataFrame, items: DataFrame, window: int = 10) -> DataFrame:
    """:func:`contamination` with the item list as a count and a digest, and a verdict per document."""
    return contamination(docs, items, window).select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def drop_contaminated(docs: DataFrame, items: DataFrame, window: int = 10) -> DataFrame:
    """The rows that hold no benchmark passage, with all their columns. Each row is judged by its own text."""
    keyed = with_row_keys(docs)
    found = contamination(keyed.select(F.col("row__").alias("doc_id"), "text"), items, window).where("n_hit > 0")
    return without_rows(keyed, found.select("doc_id"))
