"""The language of web pages, from everything that speaks for one.

The words of a page, the language its markup declares and the suffix of its address each give a
likelihood per language. What a page cannot settle alone is settled by its host: the prior of each
page is the mix of languages on the other pages of its host, smoothed towards that of the domain,
and that towards the whole table.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardledger.llm.tokens import byte_table, map_texts, split_words
from cardledger.session import stage

# The words are learned from at most so many documents, chosen by a hash of their ids, and so many are kept for each language.
TRAINING_DOCUMENTS = 5_000
MOST_WORDS = 3_000

LETTERS = byte_table([*range(ord("a"), ord("z") + 1), *range(0x80, 0x100)])
# Words of a text depend on each other, so their joint evidence counts for less.
WORD_TRUST = 0.3
DECLARED_RIGHT, SUFFIX_RIGHT = 0.9, 0.8
# So many pages of a wider level count as much as the pages of a host.
SMOOTHING = 5.0

# Country suffixes and the language most of their sites are in.
SUFFIX_LANGUAGE = {"at": "de", "au": "en", "ar": "es", "be": "fr", "cl": "es", "co": "es", "de": "de", "es": "es",
                   "fr": "fr", "ie": "en", "it": "it", "mx": "es", "nl": "nl", "pl": "pl", "pt": "pt", "uk": "en",
                   "us": "en"}


@dataclass(frozen=True)
class WordModel:
    """Log-probabilities of common words (rows) in each language (columns)."""

    languages: list[str]
    words: list[str]
    chances: np.ndarray


def fit(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
        most: int = TRAINING_DOCUMENTS) -> WordModel:
    """Learn words from documents of known language; rows without text or language are left out.

    If none is left, the only language is ``und`` (undetermined).
    """
    chosen = df.where(F.col(text_col).isNotNull() & F.col(lang_col).isNotNull()).select(id_col, lang_col).orderBy(
        F.xxhash64(id_col), id_col).limit(most).select(id_col).distinct()
    sample = df.join(F.broadcast(chosen), id_col)
    words = sample.select(F.col(lang_col).alias("lang"), F.explode(
        F.regexp_extract_all(F.lower(text_col), F.lit(r"\p{L}+"), F.lit(0))).alias("word"))
    counts = stage(words.groupBy("lang", "word").agg(F.count("*").alias("n")), "words")
    totals = {row["lang"]: row["n"] for row in counts.groupBy("lang").agg(F.sum("n").alias("n")).collect()}
    languages = sorted(totals) or ["und"]
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "word"))
    top = counts.withColumn("place", place).groupBy("word").agg(
        F.min("place").alias("place"), F.map_from_entries(F.collect_list(F.struct("lang", "n"))).alias("by")).where(
        F.col("place") <= MOST_WORDS).collect()
    chances = np.array([[np.log((row["by"].get(lang, 0) + 0.5) / (totals[lang] + 1)) for lang in languages]
                        for row in top]).reshape(len(top), len(languages))
    return WordModel(languages, [row["word"] for row in top], chances)


def visible_text(html: Column) -> Column:
    """The running text of a page, without scripts, styles, menus and tags."""
    bare = F.regexp_replace(html, r"(?is)<(script|style|nav|header|footer|aside|template)\b.*?</\1\s*>|<!--.*?-->", " ")
    return F.regexp_replace(bare, r"(?s)<[^>]*>|&#?\w+;", " ")


def word_evidence(df: DataFrame, model: WordModel) -> DataFrame:
    """``df`` (id, html, text) with ``words``: the log-likelihood of the text in each language."""
    def start():
        wanted = pa.array([word.encode() for word in model.words], pa.large_binary())

        def work(batch: pa.RecordBatch) -> pa.RecordBatch:
            text = batch.column("text")
            words = split_words(text, LETTERS, fold_case=True)
            row = pc.index_in(words.vocabulary, value_set=wanted).fill_null(-1).to_numpy(zero_copy_only=False)[words.codes]
            owners, row = words.owners()[row >= 0], row[row >= 0]
            sums = np.stack([np.bincount(owners, model.chances[row, k], batch.num_rows)
                             for k in range(len(model.languages))], axis=1)
            kept = [batch.column(name) for name in ("id", "url", "declared")]
            return pa.RecordBatch.from_arrays([*kept, pa.array(list(sums), pa.list_(pa.float64()))],
                                              ["id", "url", "declared", "words"])
        return work

    kind = df.schema["id"].dataType.simpleString()
    return map_texts(df, "text", f"id {kind}, url string, declared string, words array<double>", start)


def _posterior(evidence: list[Column]) -> list[Column]:
    top = F.array_max(F.array(*evidence))
    total = sum((F.exp(e - top) for e in evidence[1:]), F.exp(evidence[0] - top))
    return [F.exp(e - top) / total for e in evidence]


def identify(df: DataFrame, model: WordModel, id_col: str = "page_id", url_col: str = "url",
             html_col: str = "html") -> DataFrame:
    """The likeliest language of every page: ``id_col``, ``lang``, ``probability``, ``declared``, ``host``.

    A null or empty page is judged by its address and host alone. A page without an address shares one
    host with the others that lack it. Repeated rows get the same result, other columns are ignored, and
    an empty table gives an empty result.
    """
    languages = model.languages
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^(?:[a-zA-Z][\w+.-]*:)?//(?:[^/@]*@)?([^/:?#]*)", 1))
    declared = F.lower(F.regexp_extract(F.coalesce(F.col(html_col), F.lit("")),
                                        r"(?i)<html[^>]*\blang\s*=\s*[\"']?([a-z]{2})", 1))
    pages = word_evidence(df.select(
        F.col(id_col).alias("id"), F.col(url_col).cast("string").alias("url"), declared.alias("declared"),
        visible_text(F.col(html_col)).alias("text")), model)
    suffixes = F.create_map(*(F.lit(x) for pair in SUFFIX_LANGUAGE.items() for x in pair))
    told = lambda said, lang, right: F.when(~F.coalesce(said.isin(languages), F.lit(False)), 0.0).when(
        said == lang, float(np.log(right))).otherwise(float(np.log((1 - right) / max(1, len(languages) - 1))))
    by_suffix = F.element_at(suffixes, F.substring_index("host", ".", -1))
    evidence = [WORD_TRUST * F.col("words")[k] + told(F.col("declared"), lang, DECLARED_RIGHT)
                + told(by_suffix, lang, SUFFIX_RIGHT) for k, lang in enumerate(languages)]
    pages = pages.withColumn("host", host).select(
        "id", "declared", "host", F.substring_index("host", ".", -2).alias("domain"),
        *(e.alias(f"e{k}") for k, e in enumerate(evidence)))
    names = range(len(languages))
    pages = stage(pages.select("*", *(p.alias(f"p{k}") for k, p in enumerate(_posterior([F.col(f"e{k}") for k in names])))),
                  "pages")
    sums = lambda level: [F.sum(f"p{k}").alias(f"{level}{k}") for k in names]
    hosts = pages.groupBy("host", "domain").agg(*sums("host"))
    domains = hosts.groupBy("domain").agg(*(F.sum(f"host{k}").alias(f"domain{k}") for k in names))
    whole = domains.agg(*(F.sum(f"domain{k}") for k in names)).first()
    total = sum(x or 0.0 for x in whole)
    prior = [F.lit(((x or 0.0) + 1) / (total + len(languages))) for x in whole]
    for level in ("domain", "host"):
        # The page's own vote is taken out again.
        others = [F.greatest(F.col(f"{level}{k}") - F.col(f"p{k}"), F.lit(0.0)) for k in names]
        count = sum(others[1:], others[0])
        prior = [(n + SMOOTHING * p) / (count + SMOOTHING) for n, p in zip(others, prior, strict=True)]
    joined = pages.join(hosts.drop("domain"), "host").join(domains, "domain")
    final = _posterior([F.col(f"e{k}") + F.log(prior[k]) for k in names])
    best = F.array_max(F.array(*(F.struct(p.alias("probability"), F.lit(lang).alias("lang"))
                                 for p, lang in zip(final, languages, strict=True))))
    return joined.withColumn("best", best).select(F.col("id").alias(id_col), "best.lang", "best.probability",
                                                  "declared", "host")
