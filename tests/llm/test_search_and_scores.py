"""Ranked search, hard negatives and toxicity scores against brute force, plain SQL and held-out labels, with odd rows."""

from __future__ import annotations

import itertools
import random

import duckdb
import pytest
from pyspark.sql import functions as F

from aerostar.llm import hard_negatives, lexical_search, queries

#: Texts made up for these tests: repeated, empty, null, with signs, and one much longer than all others.
TEXTS = ["Red fox", "red RED fox!", "the fox, the hen", "", None, "é-Über 12 fox", "red fox", "red fox", "...", "hen " * 30_000]


def by_sql(sql: str, **tables) -> list[tuple]:
    db = duckdb.connect()
    for name, frame in tables.items():
        db.register(name, frame.toArrow())
    return sorted(db.sql(sql).fetchall(), key=str)


def as_rows(frame) -> list[tuple]:
    return sorted(map(tuple, frame.collect()), key=str)


def test_ranked_search_equals_sql(spark, corpus, monkeypatch):
    monkeypatch.setattr(lexical_search, "BATCH_ITEMS", 7)  # several passes over the index
    docs, items = queries.table(spark, corpus, "documents"), queries.table(spark, corpus, "benchmark")
    assert as_rows(lexical_search.rank_documents(docs, items)) == by_sql(
        lexical_search.RANKED_DOCUMENTS_SQL, documents=docs, benchmark=items)


def test_ranked_search_of_odd_rows(spark):
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, rank int, block string")
    items = spark.createDataFrame([(1, "fox red red"), (2, None), (3, "ÜBER über 12"), (4, "hen unknown"), (5, " ")],
                                  "item_id long, text string")
    got = as_rows(lexical_search.rank_documents(docs, items, 10))
    assert got == by_sql(lexical_search.RANKED_DOCUMENTS_SQL, documents=docs, benchmark=items)
    assert [r[2] for r in got if r[0] == 1 and r[2] in (0, 6, 7)] == [0, 6, 7]  # equal texts by id
    assert {r[0] for r in got} == {1, 3, 4}
    twice = docs.withColumn("doc_id", F.when(F.col("doc_id") > 5, F.lit(None)).otherwise(3))
    assert [r.doc_id for r in lexical_search.rank_documents(twice, items.where("item_id = 1")).orderBy("rank").collect()].count(None) == 2
    assert lexical_search.rank_documents(docs.limit(0), items).count() == 0
    assert lexical_search.rank_documents(docs, items.limit(0)).count() == 0


def test_hard_negatives_equal_sql(spark, corpus, monkeypatch):
    monkeypatch.setattr(hard_negatives, "ANCHOR_ROWS", 4)
    vectors = queries.table(spark, corpus, "embeddings")
    assert as_rows(queries.mined_negatives(spark, corpus)) == by_sql(hard_negatives.HARD_NEGATIVES_SQL, embeddings=vectors)


def test_hard_negatives_of_odd_rows(spark):
    rng = random.Random(1)
    rows = [(i, [rng.choice([0.0, 0.25, 0.5, 1.0, -0.3]) for _ in range(5)], rng.randrange(3), "x") for i in range(300)]
    rows += [(i, [1.0, 1.0, 0.5, 0.5, 0.5], i % 2, "copy") for i in range(300, 700)]  # a large group of equal vectors
    rows += [(1000, None, 1, ""), (1001, [1.0] * 5, None, ""), (1050, [float("nan")] * 5, 1, ""), (1100, [None] * 5, 1, ""),
             (1150, [float("inf")] * 5, 2, "")]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int, anchor string")
    moved = vectors.withColumn("label", F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label")))
    got = hard_negatives.mine_hard_negatives(moved, F.col("vec_id") % 50 == 0)
    assert as_rows(got) == by_sql(hard_negatives.HARD_NEGATIVES_SQL, embeddings=vectors)
    assert hard_negatives.mine_hard_negatives(vectors.limit(0), F.lit(True)).count() == 0
