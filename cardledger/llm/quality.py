"""Quality rules of documents as a ledger of failure bits.

Every rule is evaluated once per document. Its verdict is stored as one bit, next to the
measurements it rests on. A policy is then a versioned set of rules: applying another one, or
asking what a rule costs, reads the narrow ledger and never the texts again.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardledger.llm.tokens import (NOT_WHITESPACE, byte_table, map_texts, mixed, raw_bytes, split_words,
                                   window_hashes)

SYMBOL_BYTES = byte_table(b"#*$%&|<>")
WORD_SYMBOLS = byte_table(range(0x21, 0x7F)) & ~byte_table(b"'-.,;:!?()\"") & ~byte_table(
    b for b in range(0x21, 0x7F) if chr(b).isalnum())
UPPER = byte_table(range(ord("A"), ord("Z") + 1))
ASCII_LETTERS = UPPER | byte_table(range(ord("a"), ord("z") + 1))
NOT_NEWLINE = ~byte_table(b"\n")
CONTINUATION = byte_table(range(0x80, 0xC0))
WINDOW = 8

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_upper",
            "n_letters", "n_symbol_words", "n_echoes")


@dataclass(frozen=True)
class Rule:
    """``fails`` is an SQL condition over the measurements; ``bit`` is the rule's place in the ledger for good."""

    bit: int
    name: str
    fails: str


RULES = (
    Rule(0, "few_words", "n_words < 20"),
    Rule(1, "repeated_passages", "100 * n_repeat_words > 30 * n_words"),
    Rule(2, "symbols", "10 * n_symbols > n_words"),
    Rule(3, "symbol_words", "100 * n_symbol_words > 30 * n_words"),
    Rule(4, "repeated_lines", "n_dup_lines >= 3 AND 100 * n_dup_lines > 30 * n_lines"),
    Rule(5, "word_length", "word_chars < 2 * n_words OR word_chars > 15 * n_words"),
    Rule(6, "upper_case", "100 * n_upper > 50 * n_letters AND n_letters >= 100"),
    Rule(7, "echoed_words", "100 * n_echoes > 30 * n_words"),
)

# The rules each policy version enforces. Published versions stay as they are.
POLICIES = {
    "base": ("few_words", "repeated_passages"),
    "v1": ("few_words", "repeated_passages", "symbols", "symbol_words", "repeated_lines", "word_length",
           "upper_case", "echoed_words"),
}


def per_text(marks: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """How many positions are marked within each text."""
    places = np.flatnonzero(marks)
    return np.diff(np.searchsorted(places, bounds))


def repeated_words(codes: np.ndarray, starts: np.ndarray, width: int = WINDOW) -> np.ndarray:
    """Per text, the words that lie in a window of ``width`` words found at least twice in that text."""
    owners = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
    spread = mixed(codes.astype(np.uint64) + np.uint64(1))
    windows = window_hashes(spread, width)
    whole = np.flatnonzero(owners[:len(windows)] == owners[width - 1:]) if len(windows) else np.zeros(0, int)
    keys = mixed(windows[whole] + mixed(owners[whole].astype(np.uint64) + np.uint64(1)))
    _, inverse, counts = np.unique(keys, return_inverse=True, return_counts=True)
    found = whole[counts[inverse] > 1]
    change = np.zeros(len(codes) + 1, np.int64)
    np.add.at(change, found, 1)
    np.add.at(change, found + width, -1)
    return per_text(np.cumsum(change[:-1]) > 0, starts)


def measure(texts: pa.Array) -> dict[str, np.ndarray]:
    """The measurements of each text; a null text measures like an empty one."""
    data, bounds = raw_bytes(texts)
    words = split_words(texts)
    lines = split_words(texts, NOT_NEWLINE)
    blank = np.diff(split_words(lines.vocabulary).starts) == 0
    owners, kept = lines.owners(), ~blank[lines.codes]
    line_keys = owners[kept].astype(np.int64) * max(1, len(blank)) + lines.codes[kept]
    distinct = np.unique(line_keys) // max(1, len(blank))
    count = len(texts)
    n_lines = np.bincount(owners[kept], minlength=count)
    bytes_of, word_bounds = raw_bytes(words.vocabulary)
    echoes = np.zeros(len(words.codes), bool)
    echoes[1:] = words.codes[1:] == words.codes[:-1]
    echoes[words.starts[:-1][np.diff(words.starts) > 0]] = False
    odd = per_text(WORD_SYMBOLS[bytes_of], word_bounds) > 0
    return {
        "n_words": np.diff(words.starts),
        "word_chars": per_text(NOT_WHITESPACE[data] & ~CONTINUATION[data], bounds),
        "n_symbols": per_text(SYMBOL_BYTES[data], bounds),
        "n_dup_lines": n_lines - np.bincount(distinct, minlength=count),
        "n_repeat_words": repeated_words(words.codes, words.starts),
        "n_lines": n_lines,
        "n_upper": per_text(UPPER[data], bounds),
        "n_letters": per_text(ASCII_LETTERS[data], bounds),
        "n_symbol_words": per_text(odd[words.codes], words.starts),
        "n_echoes": per_text(echoes, words.starts),
    }


def rule_ledger(df: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """One row per document: ``id_col``, every measurement, and ``failed`` with a bit per broken rule.

    Null and empty texts measure zero and break the rule on few words. Repeated rows each get a row,
    an empty table gives an empty ledger, and other columns are ignored.
    """
    def start():
        def work(batch: pa.RecordBatch) -> pa.RecordBatch:
            found = measure(batch.column(1))
            return pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(found[name], pa.int64()) for name in MEASURES)],
                ["id", *MEASURES])
        return work

    kind = df.schema[id_col].dataType.simpleString()
    measured = map_texts(df.select(df[id_col].alias("id"), df[text_col].alias("text")), "text",
                         f"id {kind}, " + ", ".join(f"{name} bigint" for name in MEASURES), start)
    failed = F.lit(0).cast("bigint")
    for rule in rules:
        failed = failed.bitwiseOR(F.when(F.expr(rule.fails), F.lit(1 << rule.bit)).otherwise(0).cast("bigint"))
    return measured.withColumn("failed", failed).withColumnRenamed("id", id_col)


def policy_mask(version: str, rules: tuple[Rule, ...] = RULES) -> int:
    """The ledger bits that a policy version enforces."""
    bits = {rule.name: rule.bit for rule in rules}
    return sum(1 << bits[name] for name in POLICIES[version])


def breaks(version: str) -> Column:
    """Whether a ledger row breaks a policy version."""
    return F.col("failed").bitwiseAND(F.lit(policy_mask(version)).cast("bigint")) != 0


def ablation(ledger: DataFrame, version: str) -> DataFrame:
    """What each rule of a policy costs: documents failing it, and those that only it rejects.

    Returns ``rule``, ``n_failing``, ``n_only`` and ``n_rejected`` (by the policy as a whole), from one
    aggregation of the ledger's bits.
    """
    mask = policy_mask(version)
    bits = {rule.name: 1 << rule.bit for rule in RULES}
    broken = F.col("failed").bitwiseAND(F.lit(mask).cast("bigint"))
    count = lambda condition: F.count(F.when(condition, 1))
    totals = ledger.agg(count(broken != 0).alias("n_rejected"), *(
        c for name in POLICIES[version] for c in (
            count(broken.bitwiseAND(F.lit(bits[name]).cast("bigint")) != 0).alias(f"{name}_failing"),
            count(broken == bits[name]).alias(f"{name}_only"))))
    rows = F.explode(F.array(*(F.struct(F.lit(name).alias("rule"), F.col(f"{name}_failing").alias("n_failing"),
                                        F.col(f"{name}_only").alias("n_only")) for name in POLICIES[version])))
    return totals.select(rows.alias("r"), "n_rejected").select("r.*", "n_rejected")


def judge(df: DataFrame, version: str = "v1", id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The ledger with ``base_failed`` and ``kept``, the verdict of a policy version.

    ``only_rule`` names the rule that alone rejects a document: without it, the document would be kept.
    """
    ledger = rule_ledger(df, id_col, text_col)
    broken = F.col("failed").bitwiseAND(F.lit(policy_mask("base") | policy_mask(version)).cast("bigint"))
    only = F.coalesce(*(F.when(broken == 1 << rule.bit, F.lit(rule.name)) for rule in RULES))
    return ledger.select("*", breaks("base").alias("base_failed"), (~(breaks("base") | breaks(version))).alias("kept"),
                         only.alias("only_rule"))
