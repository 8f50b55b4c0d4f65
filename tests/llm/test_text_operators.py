"""Decontamination, licence scan and quality rules against plain loops, on built rows with odd cases and on a corpus."""

from __future__ import annotations

import hashlib
import re
import string
from collections import Counter

import pytest

from aerostar.llm import decontaminate, licences, quality
from aerostar.llm.queries import table

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
DOCS = "doc_id long, text string, item_id long, n_words string, word string"
PASSAGE = "one two three four five six seven eight nine ten eleven twelve"


def words(text: str | None) -> list[str]:
    return WORD.findall((text or "").translate(LOWER))


def odd_documents() -> list[tuple]:
    """Invented texts; the extra columns have names that the operators use themselves."""
    texts = [
        None, "", "   \n\n ", "one", f"... {PASSAGE}", f"{PASSAGE.upper()} {PASSAGE}", f"É {PASSAGE[:50]} É ß",
        "short item here; short item here", "Released under the MIT License.", "x " * 30_000 + PASSAGE,
        "Apache License, Version 2.0. cc-by-nc 4.0! under the MIT license under the mit license",
        "licensed under the gnu general public license, version 3", "zwei drei\tvier\x1cfünf\x85 sechs\u00a0sieben",
        "\n".join(["same line again"] * 40), "a b c a b c a b c " * 20, "word### " * 80, "naïve CAFÉ " * 40,
    ]
    return [(i, t, i, "x", "y") for i, t in enumerate(texts)]


def expected_contamination(text: str | None, items: list[tuple[int, str | None]]) -> tuple:
    own, hit, found = words(text), set(), set()
    for item_id, item in items:
        w = words(item)
        for s in range(max(1, len(w) - 9) if w else 0):
            part = w[s : s + 10]
            for at in range(len(own) - len(part) + 1):
                if own[at : at + len(part)] == part:
                    hit.update(range(at, at + len(part)))
                    found.add(str(item_id))
    digest = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
    return len(own), len(hit), len(found), digest, bool(hit)


def test_contamination_equals_brute_force(spark):
    items = [(1, PASSAGE), (2, "short item here"), (3, None), (4, "..."), (10, PASSAGE), (11, "never seen before"),
             (12, "one"), (13, "x x x x x x x x x x x")]
    docs = odd_documents()
    got = decontaminate.contamination_report(
        spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, "item_id long, text string"))
    rows = {r[0]: tuple(r)[1:] for r in got.collect()}
    assert rows == {d[0]: expected_contamination(d[1], items) for d in docs}


def test_contamination_of_a_corpus_equals_brute_force(spark, corpus):
    docs, items = table(spark, corpus, "documents"), table(spark, corpus, "benchmark")
    known = [tuple(r) for r in items.select("item_id", "text").collect()]
    rows = {r[0]: tuple(r)[1:] for r in decontaminate.contamination_report(docs, items).collect()}
    texts = docs.select("doc_id", "text").collect()
    assert rows == {r.doc_id: expected_contamination(r.text, known) for r in texts}
    clean = decontaminate.drop_contaminated(docs, items)
    assert clean.columns == docs.columns
    assert {r.doc_id for r in clean.collect()} == {k for k, v in rows.items() if not v[-1]}


def test_proximity_finds_reordered_words(spark):
    docs = spark.createDataFrame([(1, "gamma then alpha and beta"), (2, "alpha " + "x " * 20 + "beta gamma")],
                                 "doc_id long, text string")
    texts = docs.select("doc_id", decontaminate.split_words(docs.text).alias("words"))
    phrases = decontaminate.item_phrases(
        spark.createDataFrame([(1, "alpha beta gamma")], "item_id long, text string"), 10)
    rarest = decontaminate.rarest_terms(texts, phrases.select("phrase"))
    index = decontaminate.build_index(texts, rarest.select("term"), 8)
    assert decontaminate.find_phrases(index, rarest).count() == 0
    assert [r.doc_id for r in decontaminate.find_phrases(index, rarest, within=5).collect()] == [1]


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([], DOCS), spark.createDataFrame([], "item_id long, text string")
    full = spark.createDataFrame(odd_documents(), DOCS)
    assert decontaminate.contamination(docs, items).count() == 0
    assert decontaminate.contamination(full, items).where("n_hit = 0").count() == full.count()
    assert licences.licence_report(docs).count() == 0
    assert quality.quality_report(docs).count() == 0


@pytest.mark.parametrize("source", ["built", "corpus"])
def test_licence_phrases_equal_brute_force(spark, corpus, source):
    docs = spark.createDataFrame(odd_documents(), DOCS) if source == "built" else table(spark, corpus, "documents")
    got = {r.doc_id: r for r in licences.licence_report(docs).collect()}
    texts = docs.select("doc_id", "text").collect()
    assert len(got) == len(texts)
    for doc_id, text in texts:
        own, places = words(text), []
        for label, phrase in licences.PHRASES:
            p = phrase.split()
            places += [(i, label) for i in range(len(own)) if own[i : i + len(p)] == p]
        row, starts = got[doc_id], [i for i, _ in places]
        assert (row.n_words, row.n_base) == (len(own), len(places))
        assert (row.first_word, row.last_word) == (min(starts, default=None), max(starts, default=None))
        assert row.base_labels == ",".join(sorted({label for _, label in places}))
        assert {label for _, label in places} <= set(row.labels.split(",")) and 0 <= row.score <= 1
        if text and "GNU General Public License, version 3" in text:
            assert "gpl-3" in row.labels


def test_notices_get_the_label_of_their_version_only(spark):
    notices = {
        "licensed under the GNU General Public License, version 3": "gpl-3",
        "It is licensed under the GNU General Public License, version 2.": "gpl-2",
        "licensed under the GNU General Public License, version number 3": "gpl-3",
        "licensed under the GNU General Public License, version 1": "",
        "subject to the terms of the Mozilla Public License, v. 2.0": "mpl-2",
        "subject to the terms of the Mozilla Public License, v. 1.1": "",
        "licensed under the GNU General Public License, version 2; licensed under the GNU General Public License, "
        "version 3": "gpl-2,gpl-3",
    }
    docs = spark.createDataFrame(list(enumerate(notices)), "doc_id long, text string")
    got = {r.doc_id: r.labels for r in licences.licence_report(docs).collect()}
    assert got == dict(enumerate(notices.values()))


def expected_measures(text: str | None) -> tuple:
    own = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = Counter(zip(own, own[1:], own[2:]))
    covered = {i + k for i in range(len(own) - 2) if windows[tuple(own[i : i + 3])] > 1 for k in range(3)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(own), sum(map(len, own)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)),
            len(covered))


@pytest.mark.parametrize("source", ["built", "corpus"])
def test_quality_measures_equal_brute_force(spark, corpus, source):
    docs = spark.createDataFrame(odd_documents(), DOCS) if source == "built" else table(spark, corpus, "documents")
    got = {r.doc_id: r for r in quality.quality_report(docs).collect()}
    for doc_id, text in docs.select("doc_id", "text").collect():
        want, row = expected_measures(text), got[doc_id]
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == want
        assert row.base_failed == (want[0] < 50 or 100 * want[4] > 50 * want[0])
        assert not (row.kept and row.base_failed)


def test_quality_policies_and_ablation(spark):
    docs = spark.createDataFrame(odd_documents(), DOCS)
    ledger = quality.quality_ledger(docs)
    effect = {r.rule: r for r in quality.ablation(ledger, "all-rules").collect()}
    assert set(effect) == set(quality.RULES)
    for rule, row in effect.items():
        bit = 1 << list(quality.RULES).index(rule)
        masks = [r.failures for r in ledger.collect()]
        assert (row.n_failed, row.n_only) == (sum(bool(m & bit) for m in masks), sum(m == bit for m in masks))
    kept = quality.drop_low_quality(docs)
    assert kept.columns == docs.columns and kept.count() == ledger.where("failures = 0").count()


def test_quality_verdicts_follow_the_labels(spark, data_dir):
    docs = table(spark, f"{data_dir}/sf0.01", "documents")
    labels = table(spark, f"{data_dir}/sf0.01", "labels")
    judged = quality.quality_report(docs).where("not base_failed").join(labels, "doc_id")
    right = judged.where("kept = (quality = 1)").count()
    assert right >= 0.98 * judged.count()
