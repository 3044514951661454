"""Operators on single texts against plain versions. All secrets and disguised words are made up."""

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from cardledger.llm import byte_bpe, language, licences, line_dedup, packing, quality, secrets, toxicity

ODD = [None, "", " ", "\n\n", "don't stop, it's", "x\x1cy  z\u0085q", "<|endoftext|> a", "ÉCOLE é á ≮", "“a,” …b",
       "abc123def 4５", "a" * 3000, "no space" * 9000, "ΑΣ İI'LL'll", "1's x'", "cc by cc by", "‍\U0001f469"]


def frame(spark, texts):
    return spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, score string")


@pytest.fixture(scope="module")
def texts(spark, data_dir):
    return ODD + [r.text for r in spark.read.parquet(str(data_dir / "sf0.001" / "documents.parquet")).collect()]


def test_byte_bpe_round_trip(spark, texts):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    encoding = byte_bpe.load_encoding(file)
    encoded = byte_bpe.encode_texts(frame(spark, texts), file)
    for row in encoded.collect():
        assert np.frombuffer(row.ids, "<u4").tolist() == encoding.encode_ordinary(texts[row.doc_id] or "")
    for row in byte_bpe.decode_ids(encoded, file).collect():
        assert bytes(row.decoded) == (texts[row.doc_id] or "").encode()
    for text in filter(None, texts):
        assert byte_bpe.encode(encoding, text, size=7).tolist() == encoding.encode_ordinary(text)
    digests = {r.doc_id: r.decoded_sha256 for r in byte_bpe.round_trip_digests(frame(spark, texts), file).collect()}
    assert digests == {i: hashlib.sha256((t or "").encode()).hexdigest() for i, t in enumerate(texts)}


def test_packing_places_every_token_once(spark, texts):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = packing.load_tokenizer(file)
    ids, bounds = tokenizer.encode(pa.array([t.encode() if t else None for t in texts], pa.binary()))
    for i, text in enumerate(texts):
        assert ids[bounds[i]:bounds[i + 1]].tolist() == tokenizer.whole.encode(text or "", add_special_tokens=False).ids
    placed = packing.pack_documents(frame(spark, texts), file, size=512).collect()
    lengths, taken = Counter(), {}
    for row in placed:
        lengths[row.doc_id] += row.length
        taken.setdefault(row.sequence_id, []).append((row.offset, row.length))
        assert row.start == 512 * row.piece
    assert lengths == {i: bounds[i + 1] - bounds[i] + 1 for i in range(len(texts))}
    for places in taken.values():
        places.sort()
        ends = np.cumsum([length for _, length in places])
        assert [offset for offset, _ in places] == [0, *ends[:-1]] and ends[-1] <= 512
    assert len(taken) <= 1.02 * sum(lengths.values()) / 512 + 1
    assert packing.pack_documents(frame(spark, texts).where("false"), file).count() == 0


def test_packing_tasks_are_bounded(spark):
    pieces = spark.range(5_000).selectExpr("id", "1 + id * 7919 % 500 AS length")
    placed = packing.pack(pieces, size=512, per_task=100, most_tasks=3).collect()
    assert len({row.sequence_id >> 40 for row in placed}) == 3
    assert len({row.sequence_id for row in placed}) <= 1.01 * sum(row.length for row in placed) / 512 + 3


def test_open_bins_close_the_fullest_first():
    bins = packing.OpenBins(10, 2)
    assert [bins.place(n) for n in (4, 7, 9)] == [(0, 0), (1, 0), (2, 0)]
    assert bins.place(1) == (1, 7)  # the one with a single free place was closed
    assert bins.place(6) == (0, 4)


def test_quality_measures_and_policies(spark, texts):
    ledger = {r.doc_id: r for r in quality.judge(frame(spark, texts + ["a b c d e f g h a b c d e f g h x"])).collect()}
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = Counter(tuple(words[k:k + 8]) for k in range(len(words) - 7))
        repeated = {j for k in range(len(words) - 7) if windows[tuple(words[k:k + 8])] > 1 for j in range(k, k + 8)}
        lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        row = ledger[i]
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)),
            len(repeated))
        assert row.base_failed == (len(words) < 20 or 100 * len(repeated) > 30 * len(words))
        assert not (row.base_failed and row.kept) and not (row.kept and row.only_rule)
    assert ledger[len(texts)].n_repeat_words == 16
    assert ledger[ODD.index("don't stop, it's")].only_rule == "few_words"
    costs = {r.rule: r for r in quality.ablation(quality.rule_ledger(frame(spark, texts)), "v1").collect()}
    assert costs["few_words"].n_failing == sum(ledger[i].n_words < 20 for i in range(len(texts)))
    assert costs["few_words"].n_only <= costs["few_words"].n_failing <= costs["few_words"].n_rejected


def test_secrets_of_one_owner_are_live(spark):
    shared, own = "password: example12345", "api_key = 'Zq81xLmP02vT'"
    rows = [(i, f"é {shared} end", f"s{i}") for i in range(3)]
    rows += [(3, f"{own} and {own}", "s0"), (4, "token: ab secret: abcdefgh12", "s1"), (5, None, None), (5, None, None),
             (6, "x" + "0123456789abcdef" * 2 + "y AKIA" + "A1" * 6, "s2")]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = {r.doc_id: r for r in secrets.secret_report(df).collect()}
    assert found[0].spans == "assign:2:24" and found[0].n_live == 0
    assert found[3].n_assign == 2 and found[3].n_live == 2
    assert found[4].spans == "assign:10:28"
    assert found[5].spans == "" and found[5].base_sha256 == hashlib.sha256(b"").hexdigest()
    assert found[6].spans == "hex:1:33,access:35:51"
    masked = {r.doc_id: r.text for r in secrets.redact_secrets(df).collect()}
    assert masked[3] == "[SECRET]' and [SECRET]'" and masked[0] == rows[0][1] and masked[5] is None
    assert secrets.scan_secrets(df.where("false")).count() == 0


def test_boilerplate_lines_stay_on_one_page(spark):
    rows = [(i, f"menu\nown line {i}\n", "a") for i in range(8)] + [(9, "menu\nx", "b"), (10, None, "a"), (11, "", None)]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = {r.doc_id: (r.text, r.n_dropped) for r in line_dedup.drop_boilerplate(df, ratio=0.5).collect()}
    assert found == {0: (rows[0][1], 0), **{i: (f"own line {i}\n", 1) for i in range(1, 8)},
                     9: ("menu\nx", 0), 10: (None, 0), 11: ("", 0)}


def test_texts_that_share_an_id_are_masked_apart(spark):
    rows = [(1, "password: example12345 a", "s0"), (1, "here is token=Zq81xLmP02vT", "s0"), (1, "none", "s1"),
            (None, "x secret: Kw72nBvC55qa", "s1"), (None, None, "s1")]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string")
    masked = [r.text for r in secrets.redact_secrets(df).collect()]
    assert sorted(masked, key=str) == sorted(["[SECRET] a", "here is [SECRET]", "none", "x [SECRET]", None], key=str)


def test_lines_of_small_hosts_and_passages_of_many_are_dropped(spark):
    passage = " ".join(f"word{i}" for i in range(51))
    rows = [(i, f"menu {i // 2}\n{passage}\nown line {i}", f"host {i // 2}") for i in range(12)]
    rows += [(i, f"{passage} again\nshared by hosts", f"host {i}") for i in range(12, 15)]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = {r.doc_id: (r.text, r.n_dropped) for r in line_dedup.drop_boilerplate(df).collect()}
    assert found[0] == (rows[0][1], 0)
    assert all(found[i] == (f"menu {i // 2}\nown line {i}", 1) for i in range(2, 12, 2))
    assert all(found[i] == (f"own line {i}", 2) for i in range(1, 12, 2))
    assert all(found[i] == (rows[i][1], 0) for i in range(12, 15))


def test_licence_phrases_and_notices(spark, texts):
    notice = licences.NOTICES[2].text.replace("following", "next")
    rows = {r.doc_id: r for r in licences.scan_licences(frame(spark, [*texts, f"x {notice} y", "MIT-License; CC\nBY"])).collect()}
    assert (rows[len(texts)].base_labels, rows[len(texts)].labels) == ("", "bsd") and rows[len(texts)].score > 0.9
    last = rows[len(texts) + 1]
    assert (last.n_base, last.first_word, last.last_word, last.labels) == (2, 0, 2, "cc-by,mit")
    assert rows[ODD.index("cc by cc by")].n_base == 2 and rows[0].n_words == 0 and rows[0].first_word is None


def test_every_notice_of_a_file_is_found(spark):
    notices = [notice.text for notice in licences.NOTICES]
    rare = " ".join(sorted({word for text in notices for word in text.split()}))
    rows = licences.scan_licences(frame(spark, [" x ".join(notices), f"{notices[0]} x {notices[4]}", *(
        f"{rare} x {text}" for text in notices), *["rights to this software"] * 9])).orderBy("doc_id").collect()
    assert rows[0].labels == ",".join(sorted(notice.label for notice in licences.NOTICES))
    assert rows[1].labels == "gpl,mit"
    assert all(notice.label in row.labels.split(",") for notice, row in zip(licences.NOTICES, rows[2:]))


def test_disguised_insults_are_restored_and_scored(spark):
    clean = [f"the quick reader saw idle rivers and idiom number {i} today with friends" for i in range(60)]
    toxic = [f"the quick reader saw idle rivers and {('idiot', 'moron')[i % 2]} number {i} today with friends"
             for i in range(40)]
    df = frame(spark, clean + toxic + ["what an 1d10t he is", "an i d i o t indeed", "a m0rooon", None, ""])
    labels = spark.createDataFrame([(i, int(i >= 60)) for i in range(100)], "doc_id long, toxic int")
    model = toxicity.fit(df, labels)
    assert toxicity.restore("1d10t", model.letters.tolist()) == "idiot"
    scores = [r.score for r in toxicity.with_scores(df, model).orderBy("doc_id").collect()]
    assert max(scores[:60]) < 0.3 < min(scores[60:103]) and max(scores[103:]) < 0.3
    untaught = toxicity.fit(df, labels.where("false"))
    assert toxicity.with_scores(df.where("false"), untaught).count() == 0


def test_insults_among_other_letters_set_apart(spark):
    clean = [f"this is a day with a friend and a loss of aid, said reader {i}" for i in range(60)]
    toxic = [f"this is a day with a {('idiot', 'loser')[i % 2]} and a loss of aid, said reader {i}" for i in range(60)]
    spaced = ["what a i d i o t", "a l o s e r", "he is a l o s e r a n d a f r i e n d", "a f r i e n d"]
    df = frame(spark, clean + toxic + spaced)
    labels = spark.createDataFrame([(i, int(i >= 60)) for i in range(120)], "doc_id long, toxic int")
    model = toxicity.fit(df, labels)
    scores = [r.score for r in toxicity.with_scores(df, model).orderBy("doc_id").collect()]
    assert min(scores[120:123]) > 0.7 and scores[123] < 0.3


def test_short_insults_are_learned_and_scored(spark):
    texts = [f"the reader saw a {('zog', 'day')[i % 2]} number {i} today" for i in range(120)]
    df = frame(spark, [*texts, "you zog", "you z0g!", "you z o g", "you day"])
    labels = spark.createDataFrame([(i, 1 - i % 2) for i in range(120)], "doc_id long, toxic int")
    scores = [r.score for r in toxicity.with_scores(df, toxicity.fit(df, labels)).orderBy("doc_id").collect()]
    assert min(scores[120:123]) > 0.7 and scores[123] < 0.3


def test_page_language_from_words_markup_and_host(spark):
    docs = spark.createDataFrame([(1, "the cat and the dog of the house", "en"), (2, "der hund und die katze von der stadt", "de"),
                                  (3, None, "en"), (4, "the", None)], "doc_id long, text string, lang string")
    pages = [(i, f"http://a.example.de/{i}", "<p>der hund und die katze</p>") for i in range(6)]
    pages += [(6, "http://a.example.de/x", None), (7, "http://b.example.org/", '<html lang="en"><p>xyz'), (8, None, "the dog and the cat")]
    model = language.fit(docs)
    found = {r.page_id: r.lang for r in language.identify(
        spark.createDataFrame(pages, "page_id long, url string, html string"), model).collect()}
    assert found == {**dict.fromkeys(range(7), "de"), 7: "en", 8: "en"}
    untaught = language.identify(spark.createDataFrame(pages, "page_id long, url string, html string"),
                                 language.fit(docs.where("false")))
    assert {(r.lang, r.probability) for r in untaught.collect()} == {("und", 1.0)}


def test_insults_inside_long_words_are_found(spark):
    # Made-up texts. The insults stand behind 24 bytes and more of text without spaces, some of them disguised.
    clean = [f"this is a day with an eager reader and number {i}" for i in range(60)]
    toxic = [f"this is a day with an {('idiot', 'stupid')[i % 2]} and number {i}" for i in range(60)]
    glued = ["youarewithoutanydoubtatrueidiotmyfriend", "youarewithoutanydoubtatruestupidmyfriend", "wearewithoutanydoubttruereadersmyfriend",
             "youarewithoutanydoubtatrue1diotmyfriend", "youarewithoutanydoubtatrue" + "idi0t" + "myfriend" * 20_000]
    encoded = ["".join(random.Random(1).choices("0123456789abcdefghijklmnopqrstuvwxyz+/", k=100_000)), "idiot".join("0123456789" * 10)]
    df = frame(spark, clean + toxic + glued + encoded)
    labels = spark.createDataFrame([(i, int(i >= 60)) for i in range(120)], "doc_id long, toxic int")
    scores = [r.score for r in toxicity.with_scores(df, toxicity.fit(df, labels)).orderBy("doc_id").collect()]
    assert [score > 0.5 for score in scores[120:125]] == [True, True, False, True, True]
    assert scores[125] < 0.5


def test_words_count_at_full_length():
    same_start = pa.array([b"a" * 30 + b"x", b"a" * 30 + b"y"], pa.large_binary())
    marks = toxicity.word_marks(same_start, np.zeros(0, np.int64))
    first, second = (set(marks.of(np.array([code]))[0].tolist()) for code in (0, 1))
    assert first - second and second - first and first & second


def test_one_disguised_word_of_a_million_characters(spark):
    model = np.log(np.full((28, 28, 28), 1 / 28)).tolist()
    assert toxicity.restore("a1" * 500_000, model)[:2] in ("ai", "al")


@pytest.mark.parametrize("blank", [" ", "\n", " \u3000", "\t \n"])
def test_long_white_space_is_encoded_as_the_pattern_splits_it(blank):
    encoding = byte_bpe.load_encoding(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    run = (blank * 12_000)[:12_000]
    for text in (run, f"a{run}", f"{run}b", f"a.{run}b{run}7{run}", f"a{run}\x1c"):
        assert byte_bpe.encode(encoding, text).tolist() == encoding.encode_ordinary(text)
    text = f"a{blank * 1_000_000}b"
    assert encoding.decode(byte_bpe.encode(encoding, text).tolist()) == text


def test_count_column_replaces_one_of_its_name(spark):
    df = frame(spark, ["same line\nother"] * 3).selectExpr("*", "'x' AS source", "'mine' AS N_dropped")
    got = line_dedup.drop_boilerplate(df)
    assert [c.lower() for c in got.columns].count("n_dropped") == 1 and got.select("n_dropped").collect()
    assert "N_dropped" in line_dedup.drop_boilerplate(df, count_col="gone").columns
