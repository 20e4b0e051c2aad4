"""Toxicity scores from boosted trees over a few dense features of a text.

Features: density of insulting words and of their roots, how many of them stand
near a second-person pronoun, insults written with digits or signs for letters,
shares of capitals and punctuation, and length. The lexicon is learned: words
that documents marked toxic hold far more often than others do.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.boosting import Trees, fit_isotonic, fit_trees
from ledgerline.llm.common import arrow_schema, held_out, ready, steps, stored, text_bytes, trainable
from ledgerline.llm.words import LOWER, split_words

#: Second-person pronouns of English, French, German and Spanish.
SECOND_PERSON = ("you your yours yourself u tu te toi ton ta tes vous votre vos du dich dir dein deine euch ihr "
                 "usted ustedes ti tus contigo vosotros")
#: Signs that stand for letters in disguised words: the sign, then its letter.
DISGUISES = "0o 1i 3e 4a 5s 7t @a $s !i"
#: Words between an insult and a pronoun that still count as near.
NEAR = 5
ROOT_BYTES = 5

_BYTES = np.arange(256)
_LETTER = ((_BYTES | 32) >= 97) & ((_BYTES | 32) <= 122) | (_BYTES >= 128)
_UNMASK = LOWER.copy()
for _pair in DISGUISES.split():
    _UNMASK[ord(_pair[0])] = ord(_pair[1])


def _words(data: np.ndarray, offsets: np.ndarray, longest: int | None = None):
    return split_words(LOWER[data], offsets, ~_LETTER, longest)


def _hashes(words: str) -> np.ndarray:
    data = np.frombuffer(words.encode(), np.uint8)
    return np.unique(_words(data, np.array([0, len(data)])).hash)


_PRONOUNS = _hashes(SECOND_PERSON)


def _among(values: np.ndarray, table: np.ndarray) -> np.ndarray:
    if not len(table):
        return np.zeros(len(values), bool)
    return table[np.minimum(np.searchsorted(table, values), len(table) - 1)] == values


@dataclass
class Lexicon:
    """Sorted hashes of insulting words and of their first letters."""

    words: np.ndarray
    roots: np.ndarray


#: Word counts on their way to a lexicon: whether of a root, its hash, the half and class of the texts, how many hold it.
COUNTS = "root boolean, hash long, half int, toxic int, texts long"


def word_counts(sample: DataFrame) -> DataFrame:
    """In how many texts each word and each root stands, by half and class; partly summed."""
    schema = arrow_schema(COUNTS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in steps(batches):
            data, offsets = text_bytes(part.column("text"))
            group = 2 * part.column("half").to_numpy() + part.column("toxic").to_numpy()
            for longest in (None, ROOT_BYTES):
                w = _words(data, offsets, longest)
                held = np.unique(np.stack([w.text.astype(np.uint64), w.hash], 1), axis=0)  # each word once per text
                kinds, texts = np.unique(np.stack([group[held[:, 0].astype(np.int64)].astype(np.uint64), held[:, 1]], 1),
                                         axis=0, return_counts=True)
                own = kinds[:, 0].astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(own), longest is not None)), pa.array(kinds[:, 1].view(np.int64)),
                     pa.array(own // 2), pa.array(own % 2), pa.array(texts)], schema=schema)

    return sample.select("text", "half", "toxic").mapInArrow(run, COUNTS)


def learn_lexicons(sample: DataFrame, texts: np.ndarray) -> list[Lexicon]:
    """Lexicons of the first half, of the second, and of both; ``texts`` counts each half's clean and toxic ones.

    They hold words and roots that at least three toxic texts hold, 20 times as often as
    other texts do. Only those come to the driver.
    """
    def held(halves: tuple[int, ...], toxic: int) -> Column:
        return F.sum(F.when(F.col("half").isin(*halves) & (F.col("toxic") == toxic), F.col("texts")).otherwise(0))

    choices = [(0,), (1,), (0, 1)]
    counts = word_counts(sample).groupBy("root", "hash").agg(
        *[held(halves, toxic).alias(f"{'bad' if toxic else 'good'}{i}") for i, halves in enumerate(choices) for toxic in (0, 1)])
    telling = []
    for i, halves in enumerate(choices):
        clean, toxic = (max(1, int(n)) for n in texts[list(halves)].sum(0))
        telling.append((F.col(f"bad{i}") >= 3) & (F.col(f"bad{i}") / toxic >= 20 * (F.col(f"good{i}") + 0.2) / clean))
    found = counts.select("root", "hash", *[t.alias(f"in{i}") for i, t in enumerate(telling)]).where("in0 or in1 or in2").toPandas()

    def hashes(i: int, root: bool) -> np.ndarray:
        return np.sort(found["hash"][found[f"in{i}"] & (found["root"] == root)].to_numpy(np.int64).view(np.uint64))

    return [Lexicon(hashes(i, False), hashes(i, True)) for i in range(3)]


def features(column: pa.Array, lexicon: Lexicon) -> np.ndarray:
    """One row of dense features for each text; all zero for an empty one."""
    data, offsets = text_bytes(column)
    n = len(column)

    def share(mask: np.ndarray, of: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(mask[data])])
        return (sums[offsets[1:]] - sums[offsets[:-1]]) / np.maximum(1, of)

    plain = _words(data, offsets)
    insult = _among(plain.hash, lexicon.words)
    root = _among(_words(data, offsets, ROOT_BYTES).hash, lexicon.roots)
    hits, you = np.flatnonzero(insult), np.flatnonzero(_among(plain.hash, _PRONOUNS))
    near = np.zeros(len(hits), bool)
    if len(you):
        for step in (-1, 0):
            other = you[np.clip(np.searchsorted(you, hits) + step, 0, len(you) - 1)]
            near |= (np.abs(other - hits) <= NEAR) & (plain.text[other] == plain.text[hits])
    disguised = _UNMASK != LOWER
    unmasked = split_words(_UNMASK[data], offsets, ~(_LETTER | disguised)) if disguised[data].any() else plain
    hidden = np.bincount(unmasked.text[_among(unmasked.hash, lexicon.words)], minlength=n)

    words = np.bincount(plain.text, minlength=n)
    direct, size = np.bincount(plain.text[insult], minlength=n), np.diff(offsets)
    per = 100 / np.maximum(1, words)
    letters = share(_LETTER, np.ones(n))
    sign = (_BYTES > 32) & (_BYTES < 127) & ~_LETTER & ~((_BYTES >= 48) & (_BYTES < 58))
    return np.stack([
        direct * per, np.log1p(direct), np.bincount(plain.text[root], minlength=n) * per,
        np.bincount(plain.text[hits[near]], minlength=n) * per, np.bincount(plain.text[you], minlength=n) * per,
        np.maximum(0, hidden - direct) * per, share((_BYTES >= 65) & (_BYTES < 91), letters),
        share((_BYTES == 33) | (_BYTES == 63), size), share(sign, size), np.log1p(words)], 1)


@dataclass
class ToxicityModel:
    """Everything needed to score a text."""

    lexicon: Lexicon
    trees: Trees
    at: np.ndarray
    chance: np.ndarray

    def score(self, column: pa.Array) -> np.ndarray:
        return np.clip(np.interp(self.trees.raw(features(column, self.lexicon)), self.at, self.chance), 0, 1)


def class_rows(total: np.ndarray, rows: int) -> np.ndarray:
    """How many rows to take of each of two classes: by their shares, an eighth at least where there are as many."""
    if total.sum() <= rows:
        return total
    rare = int(np.argmin(total))
    few = min(int(total[rare]), max(rows // 8, round(rows * total[rare] / total.sum())))
    return np.where(np.arange(2) == rare, few, rows - few)


def training_sample(docs: DataFrame, labels: DataFrame, rows: int) -> tuple[DataFrame, np.ndarray]:
    """Whole texts of up to ``rows`` labelled training documents, and how many there are of each class.

    Rows are taken by a hash of their ids, ``class_rows`` of each class, in turn for the
    two halves (column ``half``). Labels without a document do not count.
    """
    marked = labels.where(trainable() & F.col("toxic").isin(0, 1)).groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    marked = stored(marked.join(docs.select("doc_id"), "doc_id", "left_semi"), "labelled")
    found = dict(marked.groupBy("toxic").count().collect())
    total = np.array([found.get(k, 0) for k in (0, 1)])
    order = F.row_number().over(Window.partitionBy("toxic").orderBy("mark", "doc_id"))
    ids = [marked.where(F.col("toxic") == k).withColumn("mark", F.xxhash64("doc_id")).orderBy("mark", "doc_id").limit(int(n))
           for k, n in enumerate(class_rows(total, rows))]
    chosen = ids[0].union(ids[1]).select("doc_id", "toxic", (order % 2).alias("half"))
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")  # at most ``rows`` ids
    return stored(texts.select("text", "toxic", "half"), "sample"), total


def fit_toxicity(docs: DataFrame, labels: DataFrame, rows: int = 8_000) -> ToxicityModel | None:
    """Fit on a bounded sample of labelled training documents; None without two of each class.

    At most ``rows`` documents are taken, in full. Each class gets its share of them, but
    an eighth at least if it has so many, so a rare class is learned too; weights restore
    the true shares of the classes. The lexicon that a row's features use comes from the
    other half of the rows, and so does the model that calibration sees, so neither has
    seen the row's own label. Texts are read in tasks; only features and telling words
    come to the driver.
    """
    ready(docs.sparkSession)
    sample, total = training_sample(docs, labels, rows)
    texts = np.zeros((2, 2), np.int64)
    for half, toxic, n in sample.groupBy("half", "toxic").count().collect():
        texts[half, toxic] = n
    if not texts.all():
        return None
    lexicons = learn_lexicons(sample, texts)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in steps(batches):
            for own in (0, 1):
                rows = part.filter(pa.array(part.column("half").to_numpy() == own))
                if rows.num_rows:
                    x = features(rows.column("text"), lexicons[1 - own])
                    yield pa.RecordBatch.from_arrays([rows.column("half"), rows.column("toxic"), pa.array(x.tolist())], ["half", "toxic", "x"])

    known = sample.mapInArrow(run, "half int, toxic int, x array<double>").toPandas()
    half, y, x = known["half"].to_numpy(), known["toxic"].to_numpy(), np.stack(known["x"])
    order = np.lexsort((*x.T, y, half))  # the same model however the rows arrive
    half, y, x = half[order], y[order], x[order]
    stands_for = total / texts.sum(0)
    weight = (stands_for / stands_for.min())[y]
    raw = np.zeros(len(y))
    for k in (0, 1):
        raw[half == k] = fit_trees(x[half != k], y[half != k], weight[half != k]).raw(x[half == k])
    return ToxicityModel(lexicons[2], fit_trees(x, y, weight), *fit_isotonic(raw, y, weight))


def score_toxicity(docs: DataFrame, model: ToxicityModel | None) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 from 0.5 up) to documents, all columns kept.

    Null texts score as empty ones; without a model every score is 0. Columns of
    those two names are replaced.
    """
    ready(docs.sparkSession)
    docs = docs.drop("score", "predicted")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in steps(batches):
            score = np.zeros(part.num_rows) if model is None else model.score(part.column("text"))
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(score), pa.array((score >= 0.5).astype(np.int32))],
                                             [*part.schema.names, "score", "predicted"])

    from pyspark.sql.types import DoubleType, IntegerType, StructType

    schema = StructType([*docs.schema.fields]).add("score", DoubleType()).add("predicted", IntegerType())
    return docs.mapInArrow(run, schema)


def without_toxic(docs: DataFrame, model: ToxicityModel | None) -> DataFrame:
    """The documents that score below 0.5, with all their columns; all of them without a model."""
    ready(docs.sparkSession)
    if model is None:
        return docs

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in steps(batches):
            yield part.filter(pa.array(model.score(part.column("text")) < 0.5))

    return docs.mapInArrow(run, docs.schema)


def toxicity_report(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every document with a model learned from its labelled training rows."""
    model = fit_toxicity(docs, labels)
    scored = score_toxicity(docs.select("doc_id", "text", held_out().alias("held_out")), model)
    return scored.select("doc_id", "held_out", "score", "predicted")
