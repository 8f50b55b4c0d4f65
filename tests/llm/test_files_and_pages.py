"""Token id files and web archives as exact round trips, and text extraction on built pages."""

from __future__ import annotations

import os
import random
import time
import uuid
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from aerostar.llm import page_text, token_ids, warc
from aerostar.llm.queries import table
from aerostar.session import new_run_folder

DOCS = "doc_id long, text string, file string, start string"
PAGES = "page_id long, url string, html string, sha1 string, first string, host string"


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def tokenizer(request) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], request.param)


@pytest.mark.parametrize("bits", [1, 7, 8, 16, 17, 32])
def test_bits_round_trip(bits):
    ids = np.random.default_rng(bits).integers(0, 2**bits, 1001, dtype=np.uint64).astype(np.uint32)
    packed = token_ids.pack_bits(ids, bits)
    assert len(packed) == -(-1001 * bits // 8)
    assert (token_ids.unpack_bits(packed, bits, len(ids)) == ids).all()


def odd_texts() -> list[str | None]:
    """Invented texts with all kinds of white space, stops, capitals and marks that a tokenizer may treat in its own way."""
    rng = random.Random(3)
    parts = ["word", "Word", "ÉCOLE", "naïve", "12,5", "3.14.", "end.", "end...", "a.b", ",", ".", "x,", "ß", "<|end|>", "don't",
             "日本語", "é", " ", " ", "\x85", "\x1c", "🙂", "A.B.", "-", "#", "BİR", "İ.", "i\u0307,",
             "J\u030c", "T\u0308.", "e\u0301", "\u3000", "ǅ", "'ll", "½."]
    mixed = ["".join(rng.choice(parts) + rng.choice(["", " ", "  ", "\n", "\t"]) for _ in range(60)) for _ in range(150)]
    return [None, "", " ", "\n", "word " * 70_000, *mixed]


def test_token_ids_round_trip(spark, corpus, tokenizer):
    texts = dict(enumerate([*odd_texts(), *(r.text for r in table(spark, corpus, "documents").collect())]))
    docs = spark.createDataFrame([(i, t, "x", "y") for i, t in texts.items()], DOCS).repartition(7)
    files = token_ids.write_token_ids(docs, tokenizer, new_run_folder(spark, "ids"))
    got = {r.doc_id: r for r in token_ids.read_token_ids(files).collect()}
    plain, start = Tokenizer.from_file(tokenizer), 0
    assert len(got) == len(texts)
    for i, text in texts.items():
        want = [*plain.encode(text or "", add_special_tokens=False).ids, token_ids.END_ID]
        assert (got[i].start, np.frombuffer(got[i].ids, "<u4").tolist()) == (start, want), repr(text)[:300]
        start += len(want)


def test_token_ids_of_repeated_null_and_no_rows(spark, tokenizer):
    docs = spark.createDataFrame([(5, "b", "", ""), (None, "a", "", ""), (5, "a", "", ""), (-3, None, "", "")], DOCS)
    rows = sorted(token_ids.token_id_report(docs, tokenizer).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in rows] == [None, -3, 5, 5]
    assert rows[1].ids_crc32 == zlib.crc32(np.array([1], "<u4").tobytes())
    assert token_ids.token_id_report(docs.limit(0), tokenizer).count() == 0


def test_token_ids_are_read_back_by_many_tasks(spark, tokenizer):
    files = spark.createDataFrame([(f"f{i}", 1, 1, i) for i in range(40)], "file string, n_docs long, n_ids long, start long")
    from aerostar.llm.common import dealt_out
    tasks = dealt_out(files).mapInPandas(lambda parts: [p.head(1)[["start"]] for p in parts], "start long").count()
    assert tasks >= 20


def test_chunked_round_trip_and_broken_framing():
    for size in (0, 1, warc.CHUNK_BYTES, 3 * warc.CHUNK_BYTES + 5):
        body = warc.chunked(os.urandom(size))
        assert warc.chunked(warc.unchunked(body)) == body
    with pytest.raises(ValueError, match="shorter"):
        warc.unchunked(b"5\r\nabc\r\n0\r\n\r\n")


def test_archives_round_trip(spark):
    long = "".join(random.Random(1).choices("abc<>é\r\n", k=300_000))
    pages = [(1, "http://a/", long), (2, None, None), (3, "http://b/\r\nX: y", ""), (4, "", "x\r\n\r\ny"), (7, "http://c/", long),
             (5, "http://é/", "x\r\n\r\ny"), (9, "u", "one"), (9, "v", "one"), (None, "w", "none"), (11, "z", "none")]
    frame = spark.createDataFrame([(*p, "", "", "") for p in pages], PAGES)
    got = warc.read_archives(warc.write_archives(frame, new_run_folder(spark, "archives"))).collect()
    payload = {r.page_id: r.payload for r in got if r.record_type == "response"}
    firsts = {2: None, 3: 2, 7: 1, 5: 4}
    assert len(got) == len(pages)
    for page_id, _, html in pages:
        for row in (r for r in got if r.page_id == page_id):
            raw = (html or "").encode()
            assert (row.payload_bytes, row.payload_digest) == (len(raw), warc.digest(raw))
            assert row.refers_to == firsts.get(page_id) or page_id is None
            assert bytes(payload[page_id if row.refers_to is None else row.refers_to]) == raw
    assert warc.archive_report(frame.limit(0)).count() == 0


def test_missing_segment_is_an_error():
    parts = [{"number": 1, "total": None, "data": b"x", "fields": {}}, {"number": 3, "total": 2, "data": b"y", "fields": {}}]
    import pandas as pd

    with pytest.raises(ValueError, match="missing"):
        list(warc._reassemble(iter([pd.DataFrame({"parts": [parts]})])))


def invented_page(body: str, wording: str = "") -> str:
    return (f"<html><head><title>t</title><style>p{{}}</style></head><body><nav><a href='/'>Menu</a></nav>{body}"
            f"<div>{wording}</div><footer>Foot</footer><script>x('</p>')</script></body></html>")


def test_text_of_pages(spark):
    cases = {
        "<article><h1>A &amp; B</h1><p>one\n two<p>three<br>four<div class='ad'>buy</div><b>five</b> six</article>out":
            "A & B\none two\nthree four\nfive six",
        "<main><p>x &lt;b&gt; y</p><section id=comments><p>me too</p></section><p>z</p></main>": "x <b> y\nz",
        "<article><form>mail</form><!-- <p>no</p> --><ul><li>a<li>b</ul><aside>side</aside></article>": "a\nb",
        "<article><p>not closed": "not closed",
        "<article><p>a<svg class='x/y'/>b<svg/>c<svg width=1 /></p><p>d</p></article>": "abc\nd",
        "<article><p>a<svg viewBox='0 0'><path d='M0'/><text>no</text></svg>b</p></article>": "ab",
        "<div class='layout has-sidebar header-fixed'><div class='post no-comments'><article><p>text</p></article></div></div>":
            "text",
        "<article><header class=top><h1>Title</h1><p>by me</p><nav><h2>Menu</h2></nav></header><p>text</p></article>":
            "Title\ntext",
        "<article><p>a</p><div class='site-footer'>foot</div><ul id='comment-list-12'><li>me</ul><p>b</p></article>": "a\nb",
        "<article><p>a <b <i>c</i></b> d</p><p title='x > y < z'>e</p></article>": "a c d\ne",
        "<article><svg-icon name='x'></svg-icon><title-bar>bar</title-bar><p>text</p></article>": "bar\ntext",
    }
    rows = [(i, "http://a.org/", invented_page(b) if b[-1] == ">" else b) for i, b in enumerate(cases)]
    rows += [(100, None, None), (101, "", ""), (101, "", "plain"), (102, "x", "<p>a < b</p>")]
    got = page_text.extract_text(spark.createDataFrame([(*r, "", "", "") for r in rows], PAGES)).collect()
    texts = {(r.page_id, r.text) for r in got}
    assert len(got) == len(rows)
    assert {(i, t) for i, t in enumerate(cases.values())} <= texts
    assert {(100, ""), (101, ""), (101, "plain"), (102, "a < b")} <= texts
    assert all(r.n_chars == len(r.text) for r in got)


@pytest.mark.parametrize("piece", ["<a ", "<script ", "<!", "</p", "<svg ", "<p x='"])
def test_broken_pages_are_read_in_one_go(piece):
    start = time.process_time()
    page_text.page_blocks(piece * (1_000_000 // len(piece)))
    assert time.process_time() - start < 20


def test_articles_keep_a_passage_that_several_pages_quote(spark):
    quote = "<blockquote>the same words</blockquote>"
    rows = [(i, "http://a.org/", invented_page(f"<article><p>text {i}</p>{quote if i < 6 else ''}</article>"))
            for i in range(12)]
    got = page_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in got} == {
        i: f"text {i}" + ("\nthe same words" if i < 6 else "") for i in range(12)}


def test_wording_of_a_template_inside_articles_is_left_out(spark):
    rows = [(i, "http://a.org/", invented_page(
        f"<article><h1>News</h1><p>text {i}</p><p>a common line</p><div>Share this text</div></article>")) for i in range(12)]
    got = page_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in got} == {i: f"News\ntext {i}\na common line" for i in range(12)}


def test_wording_of_a_template_is_left_out(spark):
    def page(i: int) -> str:
        return invented_page(f"<p>{uuid.uuid5(uuid.NAMESPACE_URL, str(i))}</p>", "All rights reserved")

    rows = [(i, "http://a.org/", page(i)) for i in range(20)] + [(50, "http://b.org/", page(50))]
    got = {r.page_id: r.text for r in page_text.extract_text(
        spark.createDataFrame([(*r, "", "", "") for r in rows], PAGES)).collect()}
    assert all("reserved" not in got[i] and len(got[i]) == 36 for i in range(20))
    assert "reserved" in got[50]
