"""Text operators on whole tables against plain Python versions, and models against documents they have not seen."""

import hashlib
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from cardledger.llm import language, licences, line_dedup, secrets, toxicity

SECRETS = {
    "assign": (re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                          re.IGNORECASE | re.ASCII), 2, 8),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 16),
    "hex": (re.compile(r"[0-9a-f]+"), 0, 32),
}
PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def documents(spark, data_dir, request):
    return spark.read.parquet(str(data_dir / request.param / "documents.parquet"))


def rows_of(df):
    return sorted((tuple(row) for row in df.collect()), key=repr)


def test_secrets_equal_a_plain_search(documents):
    expected = []
    for row in documents.collect():
        found = [(m.start(), order, f"{kind}:{m.start()}:{m.end()}")
                 for order, (kind, (pattern, group, least)) in enumerate(SECRETS.items())
                 for m in pattern.finditer(row.text or "") if len(m[group]) >= least]
        count = Counter(text.split(":")[0] for *_, text in found)
        listed = ",".join(text for *_, text in sorted(found))
        expected.append((row.doc_id, *(count[kind] for kind in SECRETS), hashlib.sha256(listed.encode()).hexdigest()))
    got = secrets.secret_report(documents).select("doc_id", "n_assign", "n_access", "n_hex", "base_sha256")
    assert rows_of(got) == sorted(expected, key=repr)


def test_licence_phrases_equal_a_plain_search(documents):
    expected = []
    for row in documents.collect():
        words = [re.sub("[A-Z]", lambda m: m[0].lower(), word)
                 for word in re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", row.text or "")]
        places = sorted((i, label) for phrase, label in PHRASES.items() for i in range(len(words))
                        if words[i:i + len(phrase.split())] == phrase.split())
        expected.append((row.doc_id, len(words), len(places), places[0][0] if places else None,
                         places[-1][0] if places else None, ",".join(sorted({label for _, label in places}))))
    got = licences.scan_licences(documents).select("doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels")
    assert rows_of(got) == sorted(expected, key=repr)


def test_dropped_lines_equal_a_plain_count(documents):
    rows = documents.select("doc_id", "source", "text").collect()
    bare = lambda line: line.strip(line_dedup.WHITE_SPACE.encode().decode("unicode_escape"))
    is_passage = lambda line: len(re.split(r"[ \t-\r]+", bare(line))) > 50
    pages, holders = Counter(row.source or "" for row in rows), defaultdict(list)
    for row in rows:
        for line in {bare(x) for x in (row.text or "").split("\n")} - {""}:
            holders[row.source or "", line].append(row.doc_id)
            if is_passage(line):
                holders[None, line].append(row.doc_id)
    gone = defaultdict(set)
    for (host, line), ids in holders.items():
        if len(ids) > 1 and (len(ids) >= 10 if host is None else len(ids) > 0.003 * pages[host]):
            known = [i for i in ids if i is not None]
            for i in known:
                if i != min(known):
                    gone[i].add(line)
    expected = []
    for row in rows:
        lines = (row.text or "").split("\n")
        kept = [line for line in lines if bare(line) not in gone[row.doc_id]]
        expected.append((row.doc_id, row.text and "\n".join(kept), len(lines) - len(kept)))
    assert rows_of(line_dedup.drop_boilerplate(documents).select("doc_id", "text", "n_dropped")) == sorted(expected, key=repr)


def test_languages_of_unseen_documents(spark, data_dir):
    documents = spark.read.parquet(str(data_dir / "sf0.01" / "documents.parquet")).where("lang IS NOT NULL AND n_chars > 200")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = language.fit(documents.where(~held_out))
    pages = documents.where(held_out).selectExpr("doc_id AS page_id", "CAST(NULL AS string) AS url", "text AS html", "lang AS truth")
    found = language.identify(pages, model).join(pages, "page_id").agg(F.avg((F.col("lang") == F.col("truth")).cast("int"))).first()
    assert found[0] > 0.95


def test_toxicity_of_unseen_documents(spark, data_dir):
    folder = data_dir / "sf0.01"
    documents, labels = (spark.read.parquet(str(folder / f"{name}.parquet")) for name in ("documents", "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = toxicity.fit(documents, labels.where(~held_out))
    scored = toxicity.with_scores(documents.where(held_out), model).join(labels, "doc_id").select("toxic", "score").collect()
    toxic, clean = ([row.score for row in scored if row.toxic == kind] for kind in (1, 0))
    right = sum((a > b) + (a == b) / 2 for a in toxic for b in clean) / (len(toxic) * len(clean))
    assert right > 0.75
