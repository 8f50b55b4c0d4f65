"""Token ids of a corpus as bit-packed files.

Every id takes the fewest bits that hold the vocabulary. A file holds, all numbers little-endian:

* blocks of ``BLOCK_IDS`` ids, the last one shorter; bit k of id i is bit ``i * bits + k`` of its block, counted from the
  lowest bit of the first byte, so numpy unpacks a block in one go;
* the index: the documents' ids (int64), where each document ends (int64, in ids from the start of the file), and where
  each block starts and the last ends (int64, in bytes);
* the footer: bits, number of ids, documents and block offsets (int64 each) and the mark ``PACKIDS1``.

The files follow each other in the order of document ids. A null text gives only the end id. Null document ids come
first and are stored as the smallest integer; rows that share an id are all kept, in the order of their texts.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerostar.llm.common import dealt_out, stored
from aerostar.llm.files import create_file, open_file
from aerostar.session import new_run_folder

BLOCK_IDS = 65_536
END_ID = 1
MARK = b"PACKIDS1"
NO_ID = -(2**63)
#: Documents that one task reads back.
READ_DOCS = 5_000
#: Encoded words that a worker remembers.
REMEMBERED = 400_000

_LAST_STOP = re.compile(r"(.*[^\W_])([.,]+)", re.S)
#: Characters beyond those of European languages in composed form, and the one of these that becomes two in lower case.
_CHANGING = re.compile("[^\x00-\u012f\u0131-\u02ff]")
#: Rules under which words can be encoded one by one: composed and lower-case characters, white space dropped, and runs that
#: hold either letters, a digit or other signs.
WORD_RULES = {
    "normalizer": {"type": "Sequence", "normalizers": [
        {"type": "NFC"}, {"type": "Replace", "pattern": {"Regex": "\\s+"}, "content": " "}, {"type": "Lowercase"}]},
    "pre_tokenizer": {"type": "Sequence", "pretokenizers": [
        {"type": "Split", "pattern": {"Regex": "'s|'t|'re|'ve|'m|'ll|'d|[\\p{L}]+|[\\p{N}]|[^\\s\\p{L}\\p{N}]+"},
         "behavior": "Removed", "invert": True},
        {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": False}]},
}


def pack_bits(ids: np.ndarray, bits: int) -> bytes:
    """Ids as a stream of ``bits`` bits each, lowest bit first."""
    if bits in (8, 16, 32):
        return ids.astype(f"<u{bits // 8}").tobytes()
    planes = (ids.astype(np.uint32)[:, None] >> np.arange(bits, dtype=np.uint32)) & 1
    return np.packbits(planes.astype(np.uint8), axis=None, bitorder="little").tobytes()


def unpack_bits(data: bytes, bits: int, n: int) -> np.ndarray:
    """The first ``n`` ids of :func:`pack_bits`."""
    if bits in (8, 16, 32):
        return np.frombuffer(data, f"<u{bits // 8}", n).astype(np.uint32)
    planes = np.unpackbits(np.frombuffer(data, np.uint8), count=n * bits, bitorder="little").reshape(n, bits)
    return planes.astype(np.uint32) @ (np.uint32(1) << np.arange(bits, dtype=np.uint32))


class IdFile:
    """Random access to the documents of a packed file."""

    def __init__(self, name: str):
        self.file = open_file(name)
        size = self.file.size()
        self.file.seek(size - 40)
        footer = self.file.read(40)
        if footer[32:] != MARK:
            raise ValueError(f"{name} is no file of packed ids")
        self.bits, self.n_ids, n_docs, n_offsets = (int(x) for x in np.frombuffer(footer[:32], "<i8"))
        self.file.seek(size - 40 - 8 * (2 * n_docs + n_offsets))
        index = np.frombuffer(self.file.read(8 * (2 * n_docs + n_offsets)), "<i8")
        self.doc_ids, self.ends, self.offsets = np.split(index, [n_docs, 2 * n_docs])

    def read(self, start: int, stop: int) -> np.ndarray:
        """Ids from ``start`` to before ``stop``; only the blocks that hold them are read."""
        if start >= stop:
            return np.empty(0, np.uint32)
        first, last = start // BLOCK_IDS, (stop - 1) // BLOCK_IDS
        self.file.seek(int(self.offsets[first]))
        data = self.file.read(int(self.offsets[last + 1] - self.offsets[first]))
        n = min(self.n_ids, (last + 1) * BLOCK_IDS) - first * BLOCK_IDS
        return unpack_bits(data, self.bits, n)[start - first * BLOCK_IDS : stop - first * BLOCK_IDS]


class Encoder:
    """Ids of texts as little-endian 32-bit bytes, equal to those of the tokenizer for the whole text.

    A tokenizer with the rules of ``WORD_RULES`` drops white space and lets nothing reach across it, so the ids of a text are those
    of its words. These are encoded once and remembered. Any other tokenizer gets whole texts.
    """

    def __init__(self, tokenizer_file: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.known: dict[bytes, bytes] = {}
        rules = json.loads(self.tokenizer.to_str())
        self.word_wise = {k: rules[k] for k in WORD_RULES} == WORD_RULES
        self.marks = [t["content"].encode() for t in rules["added_tokens"]]

    def _encode(self, texts: list[str]) -> list:
        return self.tokenizer.encode_batch(texts, add_special_tokens=False)

    def _learn_plain(self, words: list[str]) -> None:
        """Encode many words as one text and cut the ids where the words end."""
        for at in range(0, len(words), 2000):
            part = words[at : at + 2000]
            encoded = self._encode([" ".join(part)])[0]
            ids = np.array(encoded.ids, "<u4")
            starts = np.cumsum([0] + [len(w) + 1 for w in part])
            cuts = np.searchsorted([s for s, _ in encoded.offsets], starts)
            self.known.update((w.encode(), ids[cuts[i] : cuts[i + 1]].tobytes()) for i, w in enumerate(part))

    def _learn(self, words: set[bytes]) -> None:
        """Learn words. One that ends in stops takes the ids of the bare word and of the stops. Words with characters that the
        tokenizer may join, split or reorder are encoded one by one."""
        parts, single = {}, []
        for word in words:
            text = word.decode()
            if not text.isascii() and _CHANGING.search(text):
                single.append(word)
            else:
                parts[word] = m.groups() if (m := _LAST_STOP.fullmatch(text)) else (text,)
        self._learn_plain([w for w in {x for p in parts.values() for x in p} if w.encode() not in self.known])
        self.known.update((w, b"".join(self.known[x.encode()] for x in p)) for w, p in parts.items() if len(p) > 1)
        for at in range(0, len(single), 2000):
            part = single[at : at + 2000]
            found = self._encode([w.decode() for w in part])
            self.known.update((w, np.array(e.ids, "<u4").tobytes()) for w, e in zip(part, found, strict=True))

    def __call__(self, texts: list[str]) -> Iterator[bytes]:
        for text in texts:
            raw = text.encode()
            if not self.word_wise or any(mark in raw for mark in self.marks):
                yield np.array(self._encode([text])[0].ids, "<u4").tobytes()
                continue
            # Some letters join a mark of U+0300 to U+036F only in lower case, and the tokenizer joins them before it lowers.
            words = (raw if b"\xcc" in raw or b"\xcd" in raw else raw.lower()).split()
            if new := set(words).difference(self.known):
                if len(self.known) > REMEMBERED:
                    self.known.clear()
                    new = set(words)
                self._learn(new)
            yield b"".join(map(self.known.__getitem__, words))


@cache
def encoder_of(tokenizer_file: str) -> Encoder:
    """The encoder that all tasks of a Python worker share, with the words it has learned."""
    return Encoder(tokenizer_file)


def vocabulary_bits(tokenizer_file: str) -> int:
    """Bits that hold every id of a tokenizer."""
    from tokenizers import Tokenizer

    return max(1, max(Tokenizer.from_file(tokenizer_file).get_vocab().values()).bit_length())


def _write(folder: str, tokenizer_file: str, bits: int, end_id: int) -> Callable:
    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode, end = encoder_of(tokenizer_file), np.array([end_id], "<u4").tobytes()
        name, out = create_file(folder, ".ids")
        doc_ids, ends, offsets, n_ids, held = [], [], [0], 0, bytearray()

        def write_block(data: bytes) -> None:
            packed = pack_bits(np.frombuffer(data, "<u4"), bits)
            out.write(packed)
            offsets.append(offsets[-1] + len(packed))

        with out:
            for batch in batches:
                doc_ids += [NO_ID if pd.isna(i) else int(i) for i in batch["doc_id"]]
                for ids in encode([t or "" for t in batch["text"]]):
                    held += ids + end
                    n_ids += len(ids) // 4 + 1
                    ends.append(n_ids)
                    while len(held) >= 4 * BLOCK_IDS:
                        write_block(bytes(held[: 4 * BLOCK_IDS]))
                        del held[: 4 * BLOCK_IDS]
            if held:
                write_block(bytes(held))
            out.write(np.array([*doc_ids, *ends, *offsets, bits, n_ids, len(doc_ids), len(offsets)], "<i8").tobytes())
            out.write(MARK)
        if doc_ids:
            place = TaskContext.get().partitionId()
            yield pd.DataFrame({"place": [place], "file": [name], "n_docs": [len(doc_ids)], "n_ids": [n_ids]})

    return write


def write_token_ids(docs: DataFrame, tokenizer_file: str, folder: str, end_id: int = END_ID) -> DataFrame:
    """Encode ``docs(doc_id, text)`` into packed files in ``folder``, in the order of document ids.

    Returns the list of files: file, n_docs, n_ids and start, the number of ids in all files before it.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    write = _write(folder, tokenizer_file, vocabulary_bits(tokenizer_file), end_id)
    files = stored(
        rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
        .mapInPandas(write, "place int, file string, n_docs long, n_ids long"), "id-files")
    start, listed = 0, []
    for f in files.orderBy("place").collect():  # one row per file
        listed.append((f.file, f.n_docs, f.n_ids, start))
        start += f.n_ids
    return docs.sparkSession.createDataFrame(listed, "file string, n_docs long, n_ids long, start long")


def _read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for part in batch.itertuples():
            ids = IdFile(part.file)
            docs = slice(part.first_doc, part.first_doc + READ_DOCS)
            begins = np.concatenate([[0], ids.ends])[:-1][docs]
            ends, doc_ids = ids.ends[docs], ids.doc_ids[docs]
            for at in range(0, len(ends), 500):
                b, e = begins[at : at + 500], ends[at : at + 500]
                found = ids.read(int(b[0]), int(e[-1])).astype("<u4")
                yield pd.DataFrame({
                    "doc_id": pd.array([None if i == NO_ID else i for i in doc_ids[at : at + 500]], "Int64"),
                    "start": part.start + b, "ids": [found[x - b[0] : y - b[0]].tobytes() for x, y in zip(b, e)]})


def read_token_ids(files: DataFrame) -> DataFrame:
    """The documents of packed files: doc_id, start (ids of all documents before it) and ids, as little-endian unsigned
    32-bit integers."""
    parts = files.select("file", "start", F.explode(
        F.sequence(F.lit(0).cast("long"), F.col("n_docs") - 1, F.lit(READ_DOCS).cast("long"))).alias("first_doc"))
    return dealt_out(parts).mapInPandas(_read, "doc_id long, start long, ids binary")


def token_id_report(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Write the ids of all documents to new files in the shared folder, read them back, and return per document where
    its ids start, how many there are and their checksum."""
    folder = new_run_folder(docs.sparkSession, "token-ids")
    return read_token_ids(write_token_ids(docs, tokenizer_file, folder)).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
