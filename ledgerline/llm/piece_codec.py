"""Exact SentencePiece BPE encoding through a table of last tokens per prefix.

In byte-pair encoding the last token of every prefix of a text is unique, and
the encoding of the whole is a chain of such prefixes. So, for each prefix, the
vocabulary entries that end there (found by an automaton over all entries) are
tried from the longest down; the right one is the only entry that may follow the
last token of what stands before it. Two tokens may follow each other if merging
their joined text anew leaves the same two tokens. The ids are then read
backwards from the last prefix.

Pieces hold the space mark only at their beginning, so runs of text between a
mark and the next can be encoded on their own and remembered.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import ahocorasick
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

from ledgerline.llm.common import arrow_schema, ready, steps

MARK = "▁"
#: Runs a worker remembers before it starts afresh; bounds its memory, not the result.
REMEMBERED = 400_000
NEVER = float("inf")
_RUN = re.compile(f"{MARK}*[^{MARK}]+|{MARK}+")


class PrefixTableEncoder(dict):
    """Text to ids of one BPE model; as a mapping, a remembered run to its ids."""

    def __init__(self, model_file: str) -> None:
        super().__init__()
        self.model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        m = self.model
        self.ids = {m.id_to_piece(i): i for i in range(m.get_piece_size())
                    if not (m.is_control(i) or m.is_unknown(i) or m.is_byte(i) or m.is_unused(i))}
        if any(MARK in p.lstrip(MARK) for p in self.ids):
            raise ValueError("pieces with a space mark after other characters are not supported")
        self.rank = {p: -m.get_score(i) for p, i in self.ids.items()}
        self.bytes = {b: m.piece_to_id(f"<0x{b:02X}>") for b in range(256)}
        self.pairs: dict[tuple[str, str], bool] = {}
        #: For each entry that merging can reach, the symbols that stand at its end and at its
        #: beginning while it is put together, each with the rank of the merge that takes it up.
        self.at_end: dict[str, list[tuple[str, float]]] = {}
        self.at_start: dict[str, list[tuple[str, float]]] = {}
        #: Entries that rank before one of their parts; their pairs are merged in full to see.
        self.unordered: set[str] = set()
        self.automaton = ahocorasick.Automaton()
        for p in sorted(self.ids, key=lambda p: (len(p), p)):
            if self._learn(p):
                self.automaton.add_word(p, p)
        self.automaton.make_automaton()

    def _merge(self, symbols: list[str]) -> tuple[str, str]:
        """Merge symbols in place, best rank first, leftmost among equals; the last pair merged."""
        pair = "", ""
        while len(symbols) > 1:
            rank, at = min((self.rank.get(a + b, NEVER), i) for i, (a, b) in enumerate(zip(symbols, symbols[1:])))
            if rank == NEVER:
                break
            pair = symbols[at], symbols[at + 1]
            symbols[at:at + 2] = [pair[0] + pair[1]]
        return pair

    def _learn(self, piece: str) -> bool:
        """Record how merging puts an entry together; whether its characters merge into it at all."""
        if len(piece) == 1:
            self.at_end[piece] = self.at_start[piece] = [(piece, NEVER)]
            return True
        symbols, rank = list(piece), self.rank[piece]
        left, right = self._merge(symbols)
        if symbols != [piece]:
            return False
        if any(x in self.unordered or len(x) > 1 and self.rank[x] >= rank for x in (left, right)):
            self.unordered.add(piece)
        for edges, part in ((self.at_end, right), (self.at_start, left)):
            below = edges.get(part, [(part, NEVER)])
            edges[piece] = [*below[:-1], (part, rank), (piece, NEVER)]
        return True

    def may_follow(self, left: str, right: str) -> bool:
        """Whether the joined text of two tokens is encoded as these two tokens.

        It is, unless at some moment the symbols on both sides of the boundary
        merge with each other before either is taken up on its own side.
        """
        if left in self.unordered or right in self.unordered:
            self._merge(symbols := list(left + right))
            return symbols == [left, right]
        ends, starts = self.at_end.get(left, [(left, NEVER)]), self.at_start.get(right, [(right, NEVER)])
        i = j = 0
        while True:
            (a, a_taken), (b, b_taken) = ends[i], starts[j]
            across = self.rank.get(a + b, NEVER)
            if across < a_taken and across <= b_taken:
                return False
            if a_taken == b_taken == NEVER:
                return True
            if a_taken <= b_taken:
                i += 1
            else:
                j += 1

    def __missing__(self, run: str) -> tuple[int, ...]:
        last: list[str] = []
        pairs, may_follow = self.pairs, self.may_follow
        for end, token in self.automaton.iter(run):  # of entries that end together, the longest comes first
            done = len(last)
            if done > end:
                continue
            while done < end:  # characters that the model lacks stand alone
                last.append(run[done])
                done += 1
            before = end - len(token)
            if before < 0:
                last.append(token)
            else:
                pair = last[before], token
                known = pairs.get(pair)
                if known or known is None and pairs.setdefault(pair, may_follow(*pair)):
                    last.append(token)
        last += run[len(last):]
        ids, at, own = [], len(run) - 1, self.ids
        while at >= 0:
            token = last[at]
            known = own.get(token)
            if known is None:
                ids += [self.bytes[b] for b in reversed(token.encode())]
            else:
                ids.append(known)
            at -= len(token)
        ids.reverse()
        if len(self) >= REMEMBERED:
            self.clear()
        if len(pairs) >= REMEMBERED:
            pairs.clear()
        self[run] = out = tuple(ids)
        return out

    def encode(self, text: str) -> list[int]:
        """All ids of a text, without begin or end marks."""
        if not text:
            return []
        runs = _RUN.findall(MARK + text.replace(" ", MARK))
        return list(chain.from_iterable(map(self.__getitem__, runs)))


@lru_cache(maxsize=2)
def encoder(model_file: str) -> PrefixTableEncoder:
    return PrefixTableEncoder(model_file)


def round_trip(docs: DataFrame, model_file: str | None = None) -> DataFrame:
    """Encode and decode every text: doc_id, ids, decoded.

    A null or empty text has no ids and decodes to an empty text. Repeated rows
    are encoded each; other columns are left out.
    """
    return _per_text(docs, model_file, "doc_id long, ids array<int>, decoded string",
                     lambda ids, text: {"ids": ids, "decoded": text})


def round_trip_digests(docs: DataFrame, model_file: str | None = None) -> DataFrame:
    """Like ``round_trip``, with the number of ids and SHA-256 sums in place of ids and text."""
    def digest(ids: list[int], text: str) -> dict:
        return {"n_tokens": len(ids), "ids_sha256": hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest(),
                "decoded_sha256": hashlib.sha256(text.encode()).hexdigest()}

    return _per_text(docs, model_file, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string", digest)


def _per_text(docs: DataFrame, model_file: str | None, schema: str, result) -> DataFrame:
    ready(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoder(model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
        for part in steps(batches):
            rows = []
            for doc, text in zip(part.column("doc_id").to_pylist(), part.column("text").to_pylist()):
                ids = own.encode(text or "")
                rows.append({"doc_id": doc} | result(ids, own.model.decode(ids) if ids else ""))
            yield pa.RecordBatch.from_pylist(rows, schema=arrow)

    arrow = arrow_schema(schema)
    return docs.select("doc_id", "text").mapInArrow(run, schema)
