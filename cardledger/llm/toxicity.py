"""Toxicity of documents, scored on text restored from disguised spelling.

Insults get past word lists as "1d10t", "i d i o t" or "idiooot". Each disguised word is taken as the
output of a noisy channel: its characters span a lattice of letters they may stand for, and the
Viterbi path through it under a letter model of the corpus is the restored word. Labelled documents
then tell which restored words and word stems mark a toxic text.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass, replace
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardledger.llm.tokens import map_texts, mixed, ranges, raw_bytes, split_words
from cardledger.session import stage

# Letters that other characters stand for.
STANDS_FOR = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g", "@": "a",
              "$": "s", "!": "i", "|": "il", "+": "t"}
SUBSTITUTION, REMOVAL, SEPARATOR = 1.0, 15.0, 0.5

# White space and these characters around a word are not part of it.
EDGES = ".,;:!?'\"()[]{}<>*#%&$-_=~`/\\…“”„«»’"
PLAIN = r"^\pL+$"
TRIPLE = "|".join(chr(c) * 3 for c in range(ord("a"), ord("z") + 1))
SPACED_LETTERS = 3
# A letter that makes up this share of the words it begins, as "a" does, may be a word of its own among letters set apart.
STANDS_ALONE = math.log(0.1)

# Letters of the model: 0 for what ends a word, 1 to 26, and 27 for any other letter.
LETTER = np.zeros(256, np.int64)
LETTER[ord("a"):ord("z") + 1] = LETTER[ord("A"):ord("Z") + 1] = np.arange(1, 27)
LETTER[0x80:] = 27
LETTERS = 28

# The classifier is fitted on at most so many labelled documents, chosen by a hash of their ids.
TRAINING_DOCUMENTS = 20_000
# Evidence (log-likelihood ratio) from which a word or stem counts as a mark. It takes several labelled documents,
# whose number thereby bounds that of the marks.
LEAST_EVIDENCE = 30.0
# A mark has to be so much likelier in toxic texts (logarithm of the ratio).
LEAST_WEIGHT = 3.0
# Lengths of stems in bytes. In words of more than LONG_WORD bytes that are nearly all letters, stems of
# LEAST_INNER_STEM bytes or more may begin anywhere.
STEMS = (4, 5, 6)
LONG_WORD, LETTER_SHARE, LEAST_INNER_STEM = 24, 0.9, 5


def letter_model(df: DataFrame, text_col: str = "text") -> np.ndarray:
    """Log-probabilities of a letter after two others, counted over all texts: 28 x 28 x 28 numbers."""
    def start():
        def work(batch: pa.RecordBatch) -> pa.RecordBatch:
            data, _ = raw_bytes(batch.column(0))
            codes = LETTER[data]
            triples = (codes[:-2] * LETTERS + codes[1:-1]) * LETTERS + codes[2:]
            counts = np.bincount(triples, minlength=1)
            seen = np.flatnonzero(counts)
            return pa.RecordBatch.from_arrays([pa.array(seen, pa.int64()), pa.array(counts[seen], pa.int64())],
                                              ["triple", "n"])
        return work

    rows = map_texts(df.select(df[text_col].alias("text")), "text", "triple bigint, n bigint", start)
    counts = np.full(LETTERS ** 3, 0.1)
    for row in rows.groupBy("triple").agg(F.sum("n").alias("n")).collect():
        counts[row["triple"]] += row["n"]
    counts = counts.reshape(LETTERS, LETTERS, LETTERS)
    return np.log(counts / counts.sum(axis=2, keepdims=True))


def restore(word: str, model: list, split: bool = False) -> str:
    """The likeliest spelling behind a disguised word in lower case; with ``split`` it may be several words."""
    # A path is its cost, and its last letter linked to the ones before.
    paths = {(0, 0): (0.0, None)}
    for char, run in groupby(word):
        length = len(list(run))
        for place in range(length):
            if "a" <= char <= "z":
                choices = [(char, 0.0)] + [("", 0.0)] * (length > 2 and place > 0)
            elif char in STANDS_FOR:
                choices = [(letter, SUBSTITUTION) for letter in STANDS_FOR[char]]
                choices.append(("", 0.0 if length > 2 and place else REMOVAL))
            else:
                choices = [(char, 0.0)] if char.isalpha() else [("", SEPARATOR)]
            if split:
                for (first, second), (cost, text) in list(paths.items()):
                    total = cost - model[first][second][0]
                    if second and total < paths.get((second, 0), (math.inf,))[0]:
                        paths[second, 0] = total, (text, " ")
            after: dict[tuple[int, int], tuple[float, tuple | None]] = {}
            for (first, second), (cost, text) in paths.items():
                for letter, extra in choices:
                    if letter:
                        code = ord(letter) - 96 if letter <= "z" else 27
                        key, total = (second, code), cost + extra - model[first][second][code]
                    else:
                        key, total = (first, second), cost + extra
                    if key not in after or total < after[key][0]:
                        after[key] = total, (text, letter) if letter else text
            paths = after
    text = min((cost - model[first][second][0], number, text)
               for number, ((first, second), (cost, text)) in enumerate(paths.items()))[2]
    letters = []
    while text:
        text, letter = text
        letters.append(letter)
    return "".join(reversed(letters))


def words_set_apart(letters: str, model: list) -> list[str]:
    """The words that letters set apart may spell: all of them as one word, and the likeliest words in a row.

    Letters alone do not tell an article from the start of a word, so both readings of such a letter count.
    """
    row = restore(letters, model, split=True).split()
    found = {restore(letters, model), *row, *(a + b for a, b in zip(row, row[1:]) if len(a) == 1)}
    alone = {chr(96 + code) for code in range(1, 27) if model[0][code][0] > STANDS_ALONE}
    return sorted(found | {word[1:] for word in found if word[:1] in alone and len(word) > 1})


@dataclass(frozen=True)
class Restored:
    """The restored words of a batch: word i belongs to text ``owners[i]`` and is ``vocabulary[codes[i]]``.

    ``glued`` are the places of long words that may hold others. Encoded data also comes in long runs, but with many
    digits and signs among the letters, so it is not among them.
    """

    codes: np.ndarray
    owners: np.ndarray
    vocabulary: pa.Array
    glued: np.ndarray


def restored_words(texts: pa.Array, model: list) -> Restored:
    """All words of the texts in lower case and without disguise; letters set apart add the words they may spell."""
    words = split_words(texts, fold_case=True)
    spelled = pa.array([word.decode("utf-8", "replace") for word in words.vocabulary.to_pylist()], pa.string())
    bare = pc.utf8_trim(spelled, EDGES)
    disguised = pc.or_(pc.invert(pc.match_substring_regex(bare, PLAIN)), pc.match_substring_regex(bare, TRIPLE))
    result = np.array(bare.to_pylist() + [""], object)[:-1]
    for code in np.flatnonzero(disguised.to_numpy(zero_copy_only=False)).tolist():
        word = spelled[code].as_py().rstrip(EDGES)
        word = word.lstrip(EDGES.replace("$", "").replace("!", "")) if re.match(r"[$!]\w", word) else word.lstrip(EDGES)
        if any("a" <= char <= "z" for char in word):
            result[code] = restore(word, model)
    long = pc.indices_nonzero(pc.greater(pc.binary_length(bare), LONG_WORD))
    letters = pc.count_substring_regex(bare.take(long), r"\pL").to_numpy()
    glued = long.to_numpy()[letters >= LETTER_SHARE * pc.utf8_length(bare.take(long)).to_numpy()].astype(np.int64)
    owners = words.owners()
    single = pc.and_(pc.equal(pc.utf8_length(bare), 1), pc.match_substring_regex(bare, r"^[a-z0-9@]$"))
    apart = single.to_numpy(zero_copy_only=False)[words.codes]
    ends = np.flatnonzero(np.diff(np.concatenate([[0], apart * (owners + 1), [0]])))
    joined, of = [], []
    for begin, end in zip(ends[:-1].tolist(), ends[1:].tolist(), strict=True):
        if end - begin >= SPACED_LETTERS and apart[begin]:
            spelt = words_set_apart("".join(bare[code].as_py() for code in words.codes[begin:end]), model)
            joined.extend(spelt)
            of.extend([owners[begin]] * len(spelt))
    return Restored(np.concatenate([words.codes, len(result) + np.arange(len(joined))]).astype(np.int64),
                    np.concatenate([owners, np.array(of, np.int64)]),
                    pa.array([word.encode() for word in [*result, *joined]], pa.binary()), glued)


@dataclass(frozen=True)
class Marks:
    """Hashes by which words are known: word i of a vocabulary has ``values[starts[i]:starts[i + 1]]``."""

    values: np.ndarray
    starts: np.ndarray

    def of(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The marks of a series of words, and to which place in the series each belongs."""
        many = self.starts[codes + 1] - self.starts[codes]
        return self.values[ranges(self.starts[codes], many)], np.repeat(np.arange(len(codes)), many)


def word_marks(vocabulary: pa.Array, glued: np.ndarray) -> Marks:
    """Each whole word and its stems; in ``glued`` words stems may begin at every letter."""
    data, bounds = raw_bytes(vocabulary)
    words, lengths = vocabulary.to_pylist(), np.diff(bounds)
    whole = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    glued = glued[lengths[glued] > 0]
    inner = ranges(bounds[glued] + 1, lengths[glued] - 1)
    inner_word = np.repeat(glued, lengths[glued] - 1)
    # Within a letter of several bytes no stem begins.
    begins = (data[inner] & 0xC0) != 0x80
    inner, inner_word = inner[begins], inner_word[begins]
    values, owners = [whole], [np.arange(len(words))]
    for size in STEMS:
        place, word = bounds[:-1], np.arange(len(words))
        if size >= LEAST_INNER_STEM:
            place, word = np.concatenate([place, inner]), np.concatenate([word, inner_word])
        fits = place + size <= bounds[word + 1]
        place, word = place[fits], word[fits]
        stem = np.full(len(place), size, np.uint64)
        for step in range(size):
            stem = stem << np.uint64(8) | data[place + step]
        values.append(mixed(stem))
        owners.append(word)
    owner = np.concatenate(owners)
    order = np.argsort(owner, kind="stable")
    return Marks(np.concatenate(values)[order], np.searchsorted(owner[order], np.arange(len(words) + 1)))


@dataclass(frozen=True)
class ToxicityModel:
    """What a score rests on: the letter model, the marks with their weights, and the line that turns
    the summed weights of a text into log-odds."""

    letters: np.ndarray
    marks: np.ndarray
    weights: np.ndarray
    intercept: float = 0.0
    slope: float = 1.0


def fitted_line(evidence: np.ndarray, labels: np.ndarray, penalty: float = 1.0) -> tuple[float, float]:
    """Logistic regression of 0/1 labels on one number, with a penalty on the slope's distance from 1."""
    inputs, line = np.stack([np.ones_like(evidence), evidence]), np.array([0.0, 1.0])
    for _ in range(100):
        chance = 1 / (1 + np.exp(-np.clip(line @ inputs, -30, 30)))
        slope = inputs @ (labels - chance) - penalty * np.array([line[0] / 100, line[1] - 1])
        curve = (inputs * (chance * (1 - chance))) @ inputs.T + penalty * np.diag([0.01, 1.0])
        step = np.linalg.solve(curve, slope)
        line = line + np.clip(step, -1, 1)
        if abs(step).max() < 1e-6:
            break
    return float(line[0]), float(line[1])


def fit(documents: DataFrame, labelled: DataFrame, text_col: str = "text", id_col: str = "doc_id",
        label_col: str = "toxic", most: int = TRAINING_DOCUMENTS) -> ToxicityModel:
    """Learn the letters from all ``documents`` and the marks of toxic texts from ``labelled`` rows.

    ``labelled`` has the id and a label of 0 or 1; other labels are left out. At most ``most`` of them
    are used, and equal texts count once. Without labelled rows every score is 0.5.
    """
    letters = letter_model(documents, text_col)
    model = letters.tolist()
    chosen = labelled.where(F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull()).orderBy(
        F.xxhash64(id_col), id_col).limit(most).select(id_col, F.col(label_col).cast("int").alias("label"))
    texts = stage(documents.join(F.broadcast(chosen), id_col).select(F.col(text_col).alias("text"), "label").where(
        "text IS NOT NULL").groupBy("text").agg(F.max("label").alias("label")), "training")

    def start():
        def work(batch: pa.RecordBatch) -> pa.RecordBatch:
            words = restored_words(batch.column(0), model)
            label = batch.column(1).to_numpy(zero_copy_only=False).astype(np.int64)
            marks, place = word_marks(words.vocabulary, words.glued).of(words.codes)
            owners = words.owners[place]
            _, first = np.unique(mixed(marks + mixed(owners.astype(np.uint64) + np.uint64(1))), return_index=True)
            values, inverse = np.unique(marks[first], return_inverse=True)
            toxic = np.bincount(inverse, weights=label[owners[first]], minlength=len(values)).astype(np.int64)
            total = np.bincount(inverse, minlength=len(values))
            return pa.RecordBatch.from_arrays(
                [pa.array(np.append(values, np.uint64(0)).view(np.int64)), pa.array(np.append(toxic, label.sum())),
                 pa.array(np.append(total - toxic, len(label) - label.sum()))], ["mark", "toxic", "clean"])
        return work

    counts = map_texts(texts, "text", "mark bigint, toxic bigint, clean bigint", start).groupBy("mark").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    whole = counts.where("mark = 0").first()
    if whole is None or not whole["toxic"] or not whole["clean"]:
        prior = 0.0 if whole is None else math.log((whole["toxic"] + 0.5) / (whole["clean"] + 0.5))
        return ToxicityModel(letters, np.zeros(0, np.uint64), np.zeros(0), prior)
    n_toxic, n_clean = whole["toxic"], whole["clean"]
    share = n_toxic / (n_toxic + n_clean)
    seen = F.col("toxic") + F.col("clean")
    evidence = 2 * (F.when(F.col("toxic") > 0, F.col("toxic") * F.log(F.col("toxic") / (seen * share))).otherwise(0)
                    + F.when(F.col("clean") > 0, F.col("clean") * F.log(F.col("clean") / (seen * (1 - share)))).otherwise(0))
    weight = F.log((F.col("toxic") + 0.5) / (n_toxic + 1)) - F.log((F.col("clean") + 0.5) / (n_clean + 1))
    best = counts.where("mark <> 0").select("mark", evidence.alias("evidence"), weight.alias("weight")).where(
        (F.col("evidence") >= LEAST_EVIDENCE) & (F.col("weight") > LEAST_WEIGHT)).collect()
    marks = np.array([row["mark"] for row in best], np.int64).view(np.uint64)
    order = np.argsort(marks)
    found = ToxicityModel(letters, marks[order], np.array([row["weight"] for row in best])[order])
    scored = np.array([tuple(row) for row in summed_weights(texts, found).select("label", "_evidence").collect()], float)
    return replace(found, **dict(zip(("intercept", "slope"), fitted_line(scored[:, 1], scored[:, 0]), strict=True)))


def summed_weights(df: DataFrame, model: ToxicityModel, text_col: str = "text") -> DataFrame:
    """``df`` with ``_evidence``: every distinct word of a text adds the weight of its strongest mark."""
    marks, weights = np.append(model.marks, np.uint64(2 ** 64 - 1)), np.append(model.weights, 0.0)
    letters, place_of_text = model.letters, df.columns.index(text_col)

    def start():
        table = letters.tolist()

        def work(batch: pa.RecordBatch) -> pa.RecordBatch:
            words = restored_words(batch.column(place_of_text), table)
            own, word = word_marks(words.vocabulary, words.glued).of(np.arange(len(words.vocabulary)))
            place = np.searchsorted(marks, own)
            known = marks[place] == own
            weight = np.zeros(len(words.vocabulary))
            np.maximum.at(weight, word[known], weights[place[known]])
            hits = np.flatnonzero(weight[words.codes] > 0)
            pairs = np.unique(np.stack([words.owners[hits], words.codes[hits]]), axis=1)
            total = np.bincount(pairs[0], weights=weight[pairs[1]], minlength=batch.num_rows)
            return pa.RecordBatch.from_arrays([*batch.columns, pa.array(total, pa.float64())],
                                              [*batch.schema.names, "_evidence"])
        return work

    kinds = ", ".join(f"`{f.name}` {'binary' if f.name == text_col else f.dataType.simpleString()}" for f in df.schema)
    return map_texts(df, text_col, f"{kinds}, _evidence double", start).withColumn(
        text_col, F.col(text_col).cast("string"))


def with_scores(df: DataFrame, model: ToxicityModel, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """``df`` with ``score``, the probability from 0 to 1 that each whole text is toxic.

    A null or empty text scores as one without marks. Repeated rows score alike, and an empty table
    gives an empty result. ``score_col`` names the new column; it replaces one of that name.
    """
    odds = F.exp(-(F.lit(model.intercept) + F.lit(model.slope) * F.col("_evidence")))
    return summed_weights(df.drop(score_col), model, text_col).withColumn(score_col, 1 / (1 + odds)).drop("_evidence")
