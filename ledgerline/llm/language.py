"""Language identification by cross-parsing.

A text is cut into phrases, each the longest run that also occurs in a language's
reference text. The more alike the two are, the fewer phrases it takes. For each
language a suffix automaton of its reference finds the longest runs; the language
that needs the fewest phrases, weighted by the bits it takes to name a place in
its reference, wins. A character that a reference lacks costs as much as a phrase
of the longest reference, so a language with hardly any text is not a cheap guess.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from random import Random

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.common import held_out, ready, steps, trainable

UNKNOWN = "und"
#: Characters of a text that are parsed on their own, so that many blocks go side by side.
BLOCK = 256


def references(docs: DataFrame, rows_per_language: int = 150, passages: int = 40,
               passage_chars: int = 1_000) -> tuple[tuple[str, str], ...]:
    """Reference text of each language, from a bounded sample of labelled training rows.

    At most ``rows_per_language`` documents of each language are drawn by a hash of their
    ids. Their whole texts are cut into passages of ``passage_chars`` characters, of which
    up to ``passages`` are drawn by hash, one of every document before a second of any.
    The budget of a language does not depend on how many others there are. Passages
    without a letter say nothing about a language and are left out.
    """
    rows = docs.where(trainable() & F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    ids = rows.select("lang", "doc_id").distinct().withColumn("place", F.row_number().over(order))
    ids = F.broadcast(ids.where(f"place <= {rows_per_language}").drop("place"))
    sample = rows.join(ids, ["lang", "doc_id"]).groupBy("lang", "doc_id").agg(F.min("text").alias("text"))
    parts = F.regexp_extract_all("text", F.lit(f"(?s)(.{{1,{passage_chars}}})"), F.lit(1))
    cut = sample.select("lang", "doc_id", F.posexplode(parts).alias("at", "passage")).where(F.col("passage").rlike(r"\p{L}"))
    mark = F.xxhash64("doc_id", "at")
    turn = F.row_number().over(Window.partitionBy("lang", "doc_id").orderBy(mark, "at"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy("turn", mark, "doc_id", "at"))
    drawn = cut.withColumn("turn", turn).withColumn("place", place).where(f"place <= {passages}")
    found: dict[str, list[str]] = {}
    for lang, _, _, passage in sorted(drawn.select("lang", "doc_id", "at", "passage").collect()):
        found.setdefault(lang, []).append(passage)
    return tuple((lang, "\n".join(own)) for lang, own in found.items())


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def _code_points(text: str) -> np.ndarray:
    """Lower-case letters of a text, with one 0 for every run of other characters."""
    codes = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    codes = np.where(_letters()[codes], codes, 0)
    return codes[(codes != 0) | np.concatenate([[True], codes[:-1] != 0])] if len(codes) else codes


class Automaton:
    """Suffix automaton of a reference: its states are the runs that occur in it.

    The edges of all states share one table. An edge lies at its state's base plus its
    class and names its state, so memory grows with the reference alone, however many
    characters the languages use.
    """

    def __init__(self, run: list[int], width: int) -> None:
        following: list[dict[int, int]] = [{}]
        link, longest, last = [-1], [0], 0
        for c in run:
            new = len(following)
            following.append({})
            longest.append(longest[last] + 1)
            link.append(0)
            at = last
            while at >= 0 and c not in following[at]:
                following[at][c] = new
                at = link[at]
            if at >= 0:
                to = following[at][c]
                if longest[to] == longest[at] + 1:
                    link[new] = to
                else:
                    copy = len(following)
                    following.append(dict(following[to]))
                    longest.append(longest[at] + 1)
                    link.append(link[to])
                    while at >= 0 and following[at].get(c) == to:
                        following[at][c] = copy
                        at = link[at]
                    link[to] = link[new] = copy
            last = new
        self._lay_out(following, width)

    def _lay_out(self, following: list[dict[int, int]], width: int) -> None:
        """Find a base for every state at which its edges meet no others."""
        edges = np.array([len(out) for out in following])
        size = 2 * int(edges.sum()) + 2 * width
        self.base = np.zeros(len(following), np.int32)
        self.state, self.to = np.full(size + width, -1, np.int32), np.full(size + width, -1, np.int32)
        draw = Random(0)
        for state in np.argsort(-edges, kind="stable")[: int((edges > 1).sum())].tolist():
            classes = np.fromiter(following[state], np.int64)
            base = draw.randrange(size - width)
            while (self.state[base + classes] >= 0).any():
                base = draw.randrange(size - width)
            self.base[state] = base
            self.state[base + classes] = state
            self.to[base + classes] = list(following[state].values())
        single = np.flatnonzero(edges == 1)  # these fit anywhere
        free = width + np.flatnonzero(self.state[width:size] < 0)[: len(single)]
        self.base[single] = free - np.array([next(iter(following[s])) for s in single.tolist()], np.int64)
        self.state[free] = single
        self.to[free] = [next(iter(following[s].values())) for s in single.tolist()]

    def follow(self, state: np.ndarray, classes: np.ndarray) -> np.ndarray:
        """Next state of each state by its class; -1 where the run ends."""
        at = self.base[state] + classes
        return np.where(self.state[at] == state, self.to[at], -1)


class Parser:
    """Parses texts by the references of all languages."""

    def __init__(self, texts: tuple[tuple[str, str], ...]) -> None:
        self.langs = [lang for lang, _ in texts]
        runs = [_code_points(text) for _, text in texts]
        alphabet = np.unique(np.concatenate([[0], *runs]))
        #: Classes: the references' characters, then any other letter, then padding.
        self.classes = np.full(0x110000, len(alphabet), np.int32)
        self.classes[alphabet] = np.arange(len(alphabet))
        self.pad = len(alphabet) + 1
        self.automata = [Automaton(self.classes[run].tolist(), self.pad + 1) for run in runs]
        self.bits = np.array([np.log2(len(run) + 2) for run in runs])

    def parse(self, texts: list[str | None]) -> list[tuple[str, float]]:
        """Language and score of each text.

        The score compares the two best languages: near 1 when the second needs
        many more phrases, 0.5 when both need as many.
        """
        runs = [_code_points(t or "") for t in texts]
        sizes = np.array([-(-len(r) // BLOCK) for r in runs])
        blocks = np.full((int(sizes.sum()), BLOCK), self.pad, np.int32)
        flat, at = blocks.reshape(-1), 0
        for run, size in zip(runs, sizes):
            flat[at:at + len(run)] = self.classes[run]
            at += int(size) * BLOCK
        columns, owner = np.ascontiguousarray(blocks.T), np.repeat(np.arange(len(texts)), sizes)
        cost = np.zeros((len(texts), len(self.langs)))
        for k, automaton in enumerate(self.automata):
            phrases, lacking = (np.bincount(owner, n, len(texts)) for n in self._phrases(automaton, columns))
            cost[:, k] = self.bits[k] * (1 + phrases) + self.bits.max() * lacking
        out = []
        for run, own in zip(runs, cost):
            if not run.any():
                out.append((UNKNOWN, 0.0))
                continue
            best, *rest = np.argsort(own, kind="stable")[:2]
            out.append((self.langs[best], float(own[rest[0]] / (own[best] + own[rest[0]])) if rest else 1.0))
        return out

    def _phrases(self, automaton: Automaton, columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Phrases begun within each block, and characters there that the reference lacks."""
        state, count, lacking = (np.zeros(columns.shape[1], np.int32) for _ in range(3))
        for classes in columns:
            after = automaton.follow(state, classes)
            ended = np.flatnonzero((after < 0) & (classes != self.pad))
            first = automaton.follow(np.zeros(len(ended), np.int32), classes[ended])
            count[ended] += first >= 0
            lacking[ended] += first < 0
            after[ended] = np.maximum(first, 0)
            state = np.maximum(after, 0)  # only padding follows a padded place
        return count, lacking


@lru_cache(maxsize=1)
def parser(texts: tuple[tuple[str, str], ...]) -> Parser:
    return Parser(texts)


def identify_language(docs: DataFrame, learn_from: DataFrame | None = None) -> DataFrame:
    """Predict the language of every whole text: doc_id, held_out, lang_pred, score.

    ``lang`` is read for learning only, from training rows of ``learn_from`` (by
    default the same documents). A null text, or one without a letter, gets
    ``und`` and 0; so does every text if no language could be learned.
    Repeated rows are each answered.
    """
    ready(docs.sparkSession)
    texts = references(docs if learn_from is None else learn_from)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in steps(batches):
            own = part.column("text").to_pylist()
            found = parser(texts).parse(own) if texts else [(UNKNOWN, 0.0)] * len(own)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), part.column("held_out"), pa.array([x[0] for x in found], pa.string()),
                 pa.array([x[1] for x in found], pa.float64())], ["doc_id", "held_out", "lang_pred", "score"])

    return docs.select("doc_id", held_out().alias("held_out"), "text").mapInArrow(
        run, "doc_id long, held_out boolean, lang_pred string, score double")
