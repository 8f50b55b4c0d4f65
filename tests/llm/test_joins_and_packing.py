"""Near duplicates, URL rules, preference pairs and packing against plain loops and invariants."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from aerostar.llm import near_duplicates as nd
from aerostar.llm import decontaminate, packing, preferences, quality, url_rules
from aerostar.llm.queries import URL_RULES, table


def brute_classes(texts: dict[int, str | None]) -> tuple[dict[int, int], set[tuple[int, int]]]:
    sets = {i: frozenset(nd.shingles(t).tolist()) for i, t in texts.items()}
    root = {i: i for i in texts}

    def find(i: int) -> int:
        while root[i] != i:
            i = root[i]
        return i

    ids, links = sorted(texts), set()
    for k, a in enumerate(ids):
        for b in ids[k + 1 :]:
            if sets[a] and sets[b] and len(sets[a] & sets[b]) >= nd.THRESHOLD * len(sets[a] | sets[b]):
                x, y = sorted((find(a), find(b)))
                root[y] = x
                links.add((a, b))
    return {i: find(i) for i in ids}, links


def varied_texts() -> dict[int, str | None]:
    """Invented texts: copies, near copies of falling similarity, a chain of drifting ones, and a shared passage."""
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(5000)]
    passage = " ".join(rng.choices(vocabulary, k=60))
    texts: list[str | None] = [None, "", " ", "two words", "Two, words!", "a b c d e f", "a b c d e f"]
    for _ in range(25):
        base = rng.choices(vocabulary, k=rng.choice([12, 80, 400]))
        texts.append(" ".join(base))
        for changes in (0, 1, 2, 4, 8):
            for at in rng.sample(range(len(base)), min(changes, len(base))):
                base[at] = rng.choice(vocabulary)
            texts.append(" ".join(base))
        texts.append(" ".join(rng.choices(vocabulary, k=100)) + " " + passage)
    return dict(enumerate(texts))


def test_near_duplicate_classes_equal_brute_force(spark):
    texts = varied_texts()
    docs = spark.createDataFrame([(i, t, "x", "y") for i, t in texts.items()],
                                 "doc_id long, text string, first string, content string")
    got = {r.doc_id: r for r in nd.near_duplicates(docs).collect()}
    want, _ = brute_classes(texts)
    assert {i: r.class_id for i, r in got.items()} == want
    kept = nd.keep_one_per_class(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == set(want.values())


def test_near_duplicates_of_a_corpus_equal_brute_force(spark, corpus):
    docs = table(spark, corpus, "documents")
    want, _ = brute_classes({r.doc_id: r.text for r in docs.collect()})
    assert {r.doc_id: r.class_id for r in nd.near_duplicates(docs).collect()} == want


def edited_copies(n: int) -> dict[int, str]:
    """Invented texts: copies of a text with a passage of their own each, and last the text itself. Each copy is similar
    to the text and to no other copy."""
    words = [f"w{i}" for i in range(504)]
    copies = {i: " ".join([*words[: 14 * i], *(f"c{i}x{k}" for k in range(40)), *words[14 * i + 40 :]]) for i in range(n)}
    return copies | {n: " ".join(words)}


@pytest.mark.parametrize(("split_above", "bucket_sets"), [(nd.SPLIT_ABOVE, nd.BUCKET_SETS), (7, 4)])
def test_edited_copies_join_their_original_and_count_all_links(spark, monkeypatch, split_above, bucket_sets):
    monkeypatch.setattr(nd, "SPLIT_ABOVE", split_above)
    monkeypatch.setattr(nd, "BUCKET_SETS", bucket_sets)
    texts = edited_copies(30) | {100 + i: t for i, t in varied_texts().items()}
    want, links = brute_classes(texts)
    assert {want[i] for i in range(31)} == {0}
    degree, sets = Counter(), {i: nd.shingles(t).tobytes() for i, t in texts.items()}
    for i in texts:
        degree[i] = len({sets[a + b - i] for a, b in links if i in (a, b)} - {sets[i]})
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {r.doc_id: r for r in nd.near_duplicates(docs).collect()}
    assert {i: (r.class_id, r.n_links) for i, r in got.items()} == {i: (want[i], degree[i]) for i in texts}


def test_common_and_rare_shingles_count_alike(monkeypatch):
    rng = np.random.default_rng(2)
    sets = [np.unique(rng.choice(120, 100, replace=False)).astype(np.uint32) for _ in range(300)]
    want = np.array([[len(np.intersect1d(x, y)) >= 0.7 * len(np.union1d(x, y)) for y in sets[:90]] for x in sets])
    for common in (0, 75, 1000):
        monkeypatch.setattr(nd, "COMMON", common)
        assert (nd.similar(sets, sets[:90], 0.7) == want).all()


@pytest.mark.parametrize("splits", [3, 10])
def test_pairs_at_the_threshold_meet_as_often_as_reckoned(splits):
    rng = np.random.default_rng(4)
    left = rng.integers(0, 2**32, (4000, nd.ORDERS), dtype=np.uint32)
    right = np.where(rng.random(left.shape) < nd.THRESHOLD, left, left + np.uint32(1))
    others = rng.permutation(left)
    sides = []
    for picks in (left, right, others):
        buckets, owners = np.arange(1, 4001, dtype=np.uint64), np.arange(4000)
        for _ in range(splits):
            buckets, owners = nd.split(buckets, owners, picks, nd.THRESHOLD)
        assert len(buckets) == pytest.approx(4000 * 1.25**splits, rel=0.1)
        sides.append(set(zip(buckets.tolist(), owners.tolist(), strict=True)))
    met = len({owner for _, owner in sides[0] & sides[1]}) / 4000
    assert met == pytest.approx(nd.chance_to_meet(nd.THRESHOLD, splits), abs=0.04)
    assert len(sides[0] & sides[2]) <= 10 * 1.25**splits


def test_large_buckets_link_groups_once():
    rng = np.random.default_rng(1)
    group = rng.integers(0, 256, nd.ORDERS, dtype=np.uint8)
    near = np.where(rng.random((300, nd.ORDERS)) < 0.05, 7, group).astype(np.uint8)
    others = rng.integers(0, 256, (100, nd.ORDERS), dtype=np.uint8)
    links = set(nd.bucket_links(np.arange(400), np.concatenate([near, others])))
    assert {x for pair in links for x in pair} == set(range(300)) and len(links) < 1000


def test_documents_without_ids_and_empty_tables(spark):
    schema = "doc_id long, text string"
    docs = spark.createDataFrame([(None, "a b c d e f"), (1, "a b c d e f"), (2, "a b c d e f"), (2, "a b c d e f")],
                                 schema)
    classes = Counter((r.doc_id, r.class_id) for r in nd.near_duplicates(docs).collect())
    assert classes[(None, None)] == 1 and set(classes) == {(None, None), (1, 1), (2, 1)}
    assert nd.near_duplicates(spark.createDataFrame([], schema)).count() == 0


def test_filters_judge_each_row_by_its_own_text(spark):
    # Invented texts.
    good = [" ".join(f"{a}{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(80)) for a in ("red", "blue", "sun")]
    passage = " ".join(f"item{i}" for i in range(12))
    docs = spark.createDataFrame(
        [(None, "short"), (1, "short"), (1, good[0]), (1, good[0]), (None, good[0]), (None, good[1]), (None, good[1]),
         (2, good[2]), (2, f"{good[2]} {passage}"), (None, passage)], "doc_id long, text string")
    items = spark.createDataFrame([(1, passage)], "item_id long, text string")

    def rows(kept):
        return Counter((r.doc_id, r.text) for r in kept.collect())

    every = rows(docs)
    assert rows(quality.drop_low_quality(docs)) == Counter({k: n for k, n in every.items() if len(k[1]) > 200})
    assert rows(decontaminate.drop_contaminated(docs, items)) == Counter(
        {k: n for k, n in every.items() if passage not in k[1]})
    kept = rows(nd.keep_one_per_class(docs))
    assert sum(kept.values()) == 5 and kept[1, "short"] == kept[1, good[0]] == kept[None, good[1]] == 1


def expected_verdict(url: str | None) -> tuple:
    m = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = (re.sub("[A-Z]", lambda x: x[0].lower(), m[1]), m[2]) if m else ("", "")
    fits = [(len(h) + len(p), h + p, v) for h, p, v in URL_RULES
            if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return (host, path, *(max(fits)[1:] if fits else (None, url_rules.DEFAULT)))


@pytest.mark.parametrize("source", ["built", "corpus"])
def test_url_verdicts_equal_brute_force(spark, corpus, source):
    urls = [None, "", "no scheme", "http://", "http://Example.ORG", "http://example.org/", "https://a.example.org/es/x",
            "https://example.org/en/12?q=/es/", "https://badexample.org/es/", "http://x.com/fr/a#b", "http://x.com/de/",
            "http://com/fr/", "HTTP://A.B.C.com/fr", "http://u:p@x.org:80/es/", "a://b://c/d", "http://org/",
            "http://exam.org/es/", "http://x.org/es/\nline", "http://..org/", "http://x.com/fr/a", "http://x.com/fr/a"]
    pages = spark.createDataFrame([(i, u, "k") for i, u in enumerate(urls)], "page_id long, url string, key string") \
        if source == "built" else table(spark, corpus, "pages")
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    got = {r[0]: tuple(r)[1:] for r in url_rules.judge_urls(pages, rules).collect()}
    assert got == {r.page_id: expected_verdict(r.url) for r in pages.select("page_id", "url").collect()}
    assert url_rules.judge_urls(pages.limit(0), rules).count() == 0
    assert url_rules.judge_urls(pages, rules.limit(0)).where("verdict = 'allow'").count() == pages.count()


def test_preference_pairs(spark):
    # Invented chat turns.
    ask, old, new = ("user", "Wie geht's?"), ("assistant", "Gut 🙂"), ("assistant", "Bad")
    pairs = [
        (1, [("system", "Be kind"), ask, old], [("system", "Be kind"), ask, new]),
        (2, [ask, old], [ask, old]),
        (3, None, [ask, new]),
        (4, [("user", None), old, ask], [("user", None)]),
        (5, [], []),
    ]
    schema = f"pair_id long, chosen {preferences.TURNS}, rejected {preferences.TURNS}, n int"
    rows = {r.pair_id: r for r in preferences.format_preferences(
        spark.createDataFrame([(*p, 0) for p in pairs], schema)).collect()}
    assert [rows[i].n_prompt_turns for i in range(1, 6)] == [2, 2, 0, 1, 0]
    assert rows[1].prompt == "<|system|>\nBe kind<|end|>\n<|user|>\nWie geht's?<|end|>\n"
    for i, chosen, rejected in pairs:
        for side, turns in (("chosen", chosen), ("rejected", rejected)):
            text = rows[i].prompt + rows[i][side]
            assert text == "".join(f"<|{r}|>\n{t or ''}<|end|>\n" for r, t in turns or [])
            learned = [rows[i][side][x.start : x.stop] for x in rows[i][f"{side}_learned"]]
            assert learned == [t for r, t in (turns or [])[rows[i].n_prompt_turns :] if r == "assistant"]


def test_turns_are_collected_in_order(spark):
    turns = spark.createDataFrame(
        [(1, 2, "assistant", "b"), (1, 1, "user", "a"), (None, 1, "user", "lost"), (2, None, None, None)],
        "conv_id long, turn long, role string, text string")
    got = {r.conv_id: [tuple(t) for t in r.turns] for r in preferences.collect_turns(turns).collect()}
    assert got == {1: [("user", "a"), ("assistant", "b")], 2: [(None, None)]}


def test_packing_keeps_every_word_and_no_conflict(spark):
    rng = random.Random(3)
    items = [(i, rng.choice([1, 5, 30, 99, 100, 101, 350]), rng.choice(["a", "a", "a", "b", None]),
              rng.choice([7, 8, None, 100 + i])) for i in range(1500)] + [(-1, None, "a", 1), (-2, 0, "a", 1)]
    schema = "doc_id long, length long, source string, cluster long"
    got = packing.pack(spark.createDataFrame(items, schema), capacity=100, per_source=3, group_rows=400).collect()
    total, by_bin, known = Counter(), defaultdict(list), {i[0]: i for i in items}
    for r in got:
        total[r.doc_id] += r.length
        by_bin[r.bin_id].append(r)
    assert total == {i: n for i, n, _, _ in items if n}
    for rows in by_bin.values():
        rows.sort(key=lambda r: r.bin_offset)
        ends = [0, *(r.bin_offset + r.length for r in rows)]
        assert [r.bin_offset for r in rows] == ends[:-1] and ends[-1] <= 100
        for column, most in ((2, 3), (3, 1)):
            held = Counter(known[r.doc_id][column] for r in rows)
            assert all(n <= most for value, n in held.items() if value is not None)
    assert packing.pack(spark.createDataFrame([], schema)).count() == 0


def test_rows_without_ids_spread_over_groups(spark):
    items = spark.createDataFrame([(None, 1, None, None)] * 900, "doc_id long, length long, source string, cluster long")
    got = Counter(r.bin_id >> 32 for r in packing.pack(items, capacity=10, group_rows=100).collect())
    assert len(got) == 9 and max(got.values()) < 200 and sum(got.values()) == 900


def test_best_fit_takes_the_fullest_bin_without_conflict():
    bins, offsets = packing.best_fit([6, 5, 4, 4], [1, 2, 1, 4], 10)
    assert (bins, offsets) == ([0, 1, 1, 0], [0, 0, 5, 6])
