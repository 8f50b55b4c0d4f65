"""Quality rules kept as a ledger: each rule is evaluated once per document and policies are applied afterwards.

The ledger holds a document's measurements and one failure bit per rule. A policy is a set of rules; changing it, or
asking what a rule costs, reads the ledger and never the texts. Null texts measure as empty. Every input row gets a
ledger row, also if ids repeat or are null; other columns of the input are not looked at.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE_SPACE = b" \t\n\v\f\r"
SYMBOLS = b"#*$%&|<>"
LETTERS = bytes(b for b in range(256) if b >= 0x80 or chr(b).isalpha())
CAPITALS = bytes(range(0x41, 0x5B))

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_letter_bytes",
            "n_capitals", "n_bytes", "dup_line_bytes")

#: Rule name -> condition under which a document fails it; a rule's bit is its place in this list, so add new ones last.
RULES: dict[str, str] = {
    "too_short": "n_words < 50",
    "repeated_phrases": "100 * n_repeat_words > 50 * n_words",
    "word_length": "word_chars < 2 * n_words or word_chars > 15 * n_words",
    "symbols": "n_symbols > 0.1 * n_words",
    "repeated_lines": "dup_line_bytes > 0.3 * n_bytes",
    "few_letters": "n_letter_bytes < 0.6 * n_bytes",
    "capitals": "n_capitals > 0.5 * n_letter_bytes",
}
#: Policy version -> the rules it applies.
POLICIES: dict[str, tuple[str, ...]] = {
    "length-and-repetition": ("too_short", "repeated_phrases"),
    "all-rules": tuple(RULES),
}


def repeated_words(words: list[bytes]) -> int:
    """How many words stand in a three-word window that the text holds at least twice."""
    if len(words) < 4:
        return 0
    ids = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    windows = ids[:-2] * np.uint64(0x9E3779B97F4A7C15) + ids[1:-1] * np.uint64(0xC2B2AE3D27D4EB4F) + ids[2:]
    order = np.argsort(windows)
    same = windows[order[1:]] == windows[order[:-1]]
    if not same.any():
        return 0
    covered = np.zeros(len(words), bool)
    for twice in (order[1:][same], order[:-1][same]):
        for k in range(3):
            covered[twice + k] = True
    return int(covered.sum())


def measure(text: str | None) -> tuple[int, ...]:
    """The values of :data:`MEASURES` for one text."""
    raw = (text or "").encode("utf-8", "surrogatepass")
    words = raw.split()
    lines = [x for x in raw.split(b"\n") if x.strip()]
    distinct = set(lines)
    solid = raw.translate(None, WHITE_SPACE)
    return (
        len(words), len(text or "") - (len(raw) - len(solid)), len(raw) - len(raw.translate(None, SYMBOLS)),
        len(lines) - len(distinct), repeated_words(words), len(lines), len(raw) - len(raw.translate(None, LETTERS)),
        len(raw) - len(raw.translate(None, CAPITALS)), len(solid),
        sum(map(len, lines)) - sum(map(len, distinct)),
    )


def _measure_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        out = _measure_texts(batch["text"])
        out.insert(0, "doc_id", batch["doc_id"].array)
        yield out


def _measure_texts(texts: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([measure(t) for t in texts], columns=list(MEASURES), dtype="int64")


def _failures() -> Column:
    bits = [F.when(F.expr(rule), F.lit(1 << k)).otherwise(F.lit(0)) for k, rule in enumerate(RULES.values())]
    return sum(bits[1:], bits[0]).cast("long")


def quality_ledger(docs: DataFrame) -> DataFrame:
    """doc_id, the measurements and ``failures``, a bit mask with one bit per rule of :data:`RULES`."""
    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, " + ", ".join(f"{m} long" for m in MEASURES)
    measured = docs.select("doc_id", "text").mapInPandas(_measure_batches, schema)
    return measured.withColumn("failures", _failures())


def policy_mask(policy: str) -> int:
    """The bits of the rules that a policy applies."""
    names = list(RULES)
    return sum(1 << names.index(rule) for rule in POLICIES[policy])


def passes(policy: str) -> Column:
    """True for ledger rows that fail none of the policy's rules."""
    return F.col("failures").bitwiseAND(F.lit(policy_mask(policy))) == 0


def ablation(ledger: DataFrame, policy: str) -> DataFrame:
    """What each rule of a policy does: rule, n_failed, n_only (documents that the policy without the rule would keep).

    Documents are first counted per failure mask, so the rules are compared on a few rows."""
    mask = policy_mask(policy)
    masks = ledger.groupBy(F.col("failures").bitwiseAND(F.lit(mask)).alias("failed")).agg(F.count("*").alias("n"))
    rules = F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(1 << list(RULES).index(r)).cast("long").alias("bit"))
                      for r in POLICIES[policy]])
    return (
        masks.select("failed", "n", F.explode(rules).alias("r")).groupBy(F.col("r.rule").alias("rule"))
        .agg(F.sum(F.when(F.col("failed").bitwiseAND(F.col("r.bit")) != 0, F.col("n")).otherwise(0)).alias("n_failed"),
             F.sum(F.when(F.col("failed") == F.col("r.bit"), F.col("n")).otherwise(0)).alias("n_only"))
    )


def quality_report(docs: DataFrame, policy: str = "all-rules") -> DataFrame:
    """Per document its measurements, whether it fails on length or repetition, and the policy's verdict."""
    base = passes("length-and-repetition")
    return quality_ledger(docs).select(
        "doc_id", *MEASURES[:5], (~base).alias("base_failed"), (base & passes(policy)).alias("kept"), "failures")


def drop_low_quality(docs: DataFrame, policy: str = "all-rules") -> DataFrame:
    """The documents that pass a policy, with all their columns."""
    measures = F.pandas_udf(_measure_texts, ", ".join(f"{m} long" for m in MEASURES))
    return (
        docs.select(F.struct("*").alias("doc"), measures("text").alias("measures")).select("doc", "measures.*")
        .withColumn("failures", _failures()).where(passes(policy)).select("doc.*")
    )
