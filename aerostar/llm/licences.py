"""Find licence notices in texts by diagonal voting.

Templates are cut into runs of three words. Every run of three words of every text is joined to the template positions
of the same run by hash; each match votes for the diagonal (text position minus template position) on which the template
would lie. Diagonals next to each other are merged, which bridges inserted or missing words. A span counts if enough of
the template's runs voted for it and the text names the same version: licences often differ in nothing else. Templates marked ``exact`` are phrases: each diagonal with all of their runs is a
place where the phrase stands.

Null texts have no words. Rows that share a ``doc_id`` count as one document. Other columns are not looked at.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from aerostar.llm.common import broadcast_if_small, explode_words, split_words, stored

RUN = 3
#: Diagonals this close belong to one span.
SLACK = 3
#: Share of a template's runs that a span must have.
COVER = 0.75

#: Phrases that name a licence wherever they stand.
PHRASES = [
    ("mit", "under the mit license"),
    ("apache-2", "apache license version 2"),
    ("cc-by-nc", "cc by nc"),
]
#: Usual wordings of licence notices.
NOTICES = [
    ("apache-2", "licensed under the apache license version 2 0"),
    ("mit", "released under the mit license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and "
            "associated documentation files"),
    ("gpl-3", "licensed under the gnu general public license version 3"),
    ("gpl-2", "licensed under the gnu general public license version 2"),
    ("lgpl-3", "licensed under the gnu lesser general public license version 3"),
    ("agpl-3", "licensed under the gnu affero general public license version 3"),
    ("mpl-2", "subject to the terms of the mozilla public license v 2 0"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted"),
    ("cc-by-nc", "licensed under cc by nc 4 0"),
    ("cc-by-sa", "licensed under cc by sa 4 0"),
    ("cc-by", "licensed under cc by 4 0"),
    ("cc0", "dedicated to the public domain under cc0 1 0"),
]


def templates(spark: SparkSession, phrases: list[tuple[str, str]] = PHRASES,
              notices: list[tuple[str, str]] = NOTICES) -> DataFrame:
    """Templates as rows: template (a number), label, text, exact. Each needs at least three words."""
    rows = [(label, text, exact) for exact, texts in ((True, phrases), (False, notices)) for label, text in texts]
    return spark.createDataFrame([(i, *row) for i, row in enumerate(rows)],
                                 "template int, label string, text string, exact boolean")


def _run_at(index: Column) -> list[Column]:
    return [F.get("words", index + k) for k in range(RUN)]


def _is_number(word: Column) -> Column:
    return word.rlike("^[0-9]+$")


def _same_version(start: Column) -> Column:
    """Whether the first number near the place of the template's version is that version; true if it names none.
    ``start`` is the index at which the template would start."""
    at = start + F.col("version_place") + 1
    first = F.greatest(at - SLACK, F.lit(1))
    near = F.slice("words", first, F.greatest(at + SLACK - first + 1, F.lit(0)))
    return F.col("version").isNull() | F.coalesce(F.get(F.filter(near, _is_number), F.lit(0)) == F.col("version"), F.lit(False))


def template_runs(licence_texts: DataFrame) -> DataFrame:
    """hash, run, template, label, exact, n_runs and place (its position in the template) of every run of words, with
    version (the template's first number) and version_place."""
    words = licence_texts.select("template", "label", "exact",
                                 F.array_remove(split_words(F.col("text")), "").alias("words"))
    n_runs = F.size("words") - RUN + 1
    version = F.get(F.filter("words", _is_number), F.lit(0))
    return (
        words.where(n_runs > 0)
        .select("*", n_runs.alias("n_runs"), version.alias("version"),
                (F.array_position("words", version) - 1).cast("int").alias("version_place"), F.explode(F.sequence(F.lit(0), n_runs - 1)).alias("place"))
        .select(F.xxhash64(*_run_at(F.col("place"))).alias("hash"), F.array(*_run_at(F.col("place"))).alias("run"),
                "template", "label", "exact", "n_runs", "place", "version", "version_place")
    )


def scan_licences(docs: DataFrame, licence_texts: DataFrame) -> DataFrame:
    """Per document: doc_id, n_words, n_base (places of phrases), first_word and last_word (where the first and the last
    of them start), base_labels (of the phrases), labels (of phrases and notices), both sorted arrays, and score, the
    best share of a template that was found."""
    runs = broadcast_if_small(stored(template_runs(licence_texts), "template_runs"))
    texts = docs.select("doc_id", split_words(F.col("text")).alias("words"))
    here = _run_at(F.col("index"))
    votes = stored(
        explode_words(texts).withColumn("hash_here", F.xxhash64(*here))
        .join(runs, F.col("hash_here") == F.col("hash"), "left")
        .where(((F.col("word") == "") & F.col("template").isNull()) | (F.col("run") == F.array(*here)))
        .select("doc_id", "template", "label", "exact", "n_runs", "place",
                (F.col("position") - F.coalesce("place", F.lit(0))).cast("long").alias("diagonal"),
                _same_version(F.col("index") - F.col("place")).alias("same_version"))
        .groupBy("doc_id", "template", "label", "exact", "n_runs", "place", "diagonal")
        .agg(F.max("same_version").alias("same_version")), "votes")

    lengths = votes.where("template is null").groupBy("doc_id").agg(F.max("diagonal").alias("n_words"))
    template = ["doc_id", "template", "label", "exact", "n_runs"]
    lines = votes.where("template is not null").groupBy(*template, "diagonal").agg(
        F.count("*").alias("votes"), F.max("same_version").alias("same_version"))
    phrases = lines.where("exact and votes = n_runs").select(
        "doc_id", "label", F.col("diagonal").alias("start"), F.lit(1.0).alias("cover"))

    order = Window.partitionBy("doc_id", "template").orderBy("diagonal")
    apart = F.coalesce((F.col("diagonal") - F.lag("diagonal").over(order) > SLACK).cast("int"), F.lit(0))
    notices = (
        lines.where("not exact").withColumn("apart", apart)
        .withColumn("span", F.sum("apart").over(order))
        .groupBy(*template, "span").agg(F.least(F.lit(1.0), F.sum("votes") / F.col("n_runs")).alias("cover"),
                                        F.max("same_version").alias("same_version"))
        .where((F.col("cover") >= COVER) & F.col("same_version"))
        .select("doc_id", "label", F.lit(None).cast("long").alias("start"), "cover")
    )
    found = phrases.unionByName(notices).groupBy(F.col("doc_id").alias("found_id")).agg(
        F.count("start").alias("n_base"), F.min("start").alias("first_word"), F.max("start").alias("last_word"),
        F.array_sort(F.collect_set(F.when(F.col("start").isNotNull(), F.col("label")))).alias("base_labels"),
        F.array_sort(F.collect_set("label")).alias("labels"), F.max("cover").alias("score"))
    none = F.array().cast("array<string>")
    return lengths.join(found, F.col("doc_id").eqNullSafe(F.col("found_id")), "left").select(
        "doc_id", "n_words", F.coalesce("n_base", F.lit(0)).cast("long").alias("n_base"), "first_word", "last_word",
        F.coalesce("base_labels", none).alias("base_labels"), F.coalesce("labels", none).alias("labels"),
        F.coalesce("score", F.lit(0.0)).alias("score"))


def licence_report(docs: DataFrame) -> DataFrame:
    """:func:`scan_licences` with the known phrases and notices, and labels as comma-joined strings."""
    found = scan_licences(docs, templates(docs.sparkSession))
    return found.withColumns({c: F.array_join(c, ",") for c in ("base_labels", "labels")})
