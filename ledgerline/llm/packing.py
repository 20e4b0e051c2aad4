"""Pack tokenized documents into fixed-length sequences by the sum-of-squares rule.

Each piece goes where the sum of squares of the numbers of open sequences per
remaining gap becomes smallest, which keeps gaps of every size at hand.
"""

from __future__ import annotations

import os
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
import tiktoken
import tokenizers
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.common import ready, steps, stored

LENGTH = 2048
#: Pieces that are packed together; each such group leaves a few sequences part empty.
GROUP = 40_000
#: Runs a worker remembers before it starts afresh; bounds its memory, not the result.
REMEMBERED = 300_000
END_OF_DOCUMENT = 0

#: White space other than space and newline; next to a space it changes where words are split.
_RARE_SPACE = "\t\r\v\f\x1c\x1d\x1e\x1f\x85\xa0\u1680\u2028\u2029\u202f\u205f\u3000" + "".join(map(chr, range(0x2000, 0x200B)))
_LONE_SPACE = regex.compile(r"(?<=\S) (?=\S)")
#: The split pattern of the byte-level vocabulary.
_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class _Runs(dict):
    """Remembered runs of text, with a fixed beginning, to their ids as bytes."""

    def __init__(self, encode, before: str) -> None:
        super().__init__()
        self.encode, self.before = encode, before

    def __missing__(self, run: str) -> bytes:
        if len(self) >= REMEMBERED:
            self.clear()
        self[run] = ids = array("I", self.encode(self.before + run)).tobytes()
        return ids


class Encoder:
    """Ids of whole texts under a byte-level vocabulary, as unsigned 32-bit bytes.

    A single space between other characters always begins a new word, so the runs
    between such spaces are encoded on their own and remembered.
    """

    def __init__(self, file: str) -> None:
        self.whole = tokenizers.Tokenizer.from_file(file)
        self.special = [t.content for t in self.whole.get_added_tokens_decoder().values()]
        ranks = {bytes(map(_byte_of, p)): i for p, i in self.whole.get_vocab(with_added_tokens=False).items()
                 if p not in self.special}
        fast = tiktoken.Encoding("runs", pat_str=_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.first, self.spaced = _Runs(fast.encode_ordinary, ""), _Runs(fast.encode_ordinary, " ")

    def encode(self, text: str) -> bytes:
        if not text:
            return b""
        if any(s in text for s in self.special):
            return array("I", self.whole.encode(text, add_special_tokens=False).ids).tobytes()
        odd = ("  " in text or " \n" in text or "\n " in text or text[0] == " " or text[-1] == " "
               or any(c in text for c in _RARE_SPACE))
        first, *rest = _LONE_SPACE.split(text) if odd else text.split(" ")
        return self.first[first] + b"".join(map(self.spaced.__getitem__, rest))


@lru_cache(maxsize=1)
def _bytes_by_sign() -> dict[str, int]:
    """The printable sign that stands for each byte in byte-level vocabularies."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def _byte_of(sign: str) -> int:
    return _bytes_by_sign()[sign]


@lru_cache(maxsize=1)
def encoder(file: str) -> Encoder:
    return Encoder(file)


def pieces(docs: DataFrame, tokenizer_file: str | None = None, length: int = LENGTH) -> DataFrame:
    """Tokenize every whole text and cut those that exceed one sequence.

    Each document ends with id 0. Only documents longer than a sequence are cut,
    into full sequences; the first piece holds the rest. A null text is empty.
    """
    ready(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoder(tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
        for part in steps(batches):
            out: list[tuple] = []
            for doc, text in zip(part.column("doc_id").to_pylist(), part.column("text").to_pylist()):
                ids = own.encode(text or "") + array("I", [END_OF_DOCUMENT]).tobytes()
                n, start, k = len(ids) // 4, 0, 0
                while start < n:
                    end = start + ((n - start) % length or length)
                    out.append((doc, k, start, end - start, zlib.crc32(ids[4 * start:4 * end])))
                    start, k = end, k + 1
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*out), (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()))],
                ["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, piece int, start long, length long, ids_crc32 long")


def place(lengths: np.ndarray, size: int = LENGTH) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece, placed in the given order."""
    open_by_gap: list[list[int]] = [[] for _ in range(size + 1)]
    count = np.zeros(size + 1, np.int64)  # open sequences by gap
    sequence, offset, made = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64), 0
    for i, n in enumerate(lengths.tolist()):
        # Taking a sequence with gap g leaves one with gap g - n; the sum changes by 2 (after - before + 1).
        after = count[: size + 1 - n].copy()
        after[0] = -1  # a full sequence no longer counts
        change = after - count[n:] + 1
        change[count[n:] == 0] = np.iinfo(np.int64).max
        gap = n + int(np.argmin(change))
        if count[gap] == 0 or change[gap - n] > after[-1] + 1:
            gap, own, made = size, made, made + 1
        else:
            own = open_by_gap[gap].pop()
            count[gap] -= 1
        sequence[i], offset[i] = own, size - gap
        if gap > n:
            open_by_gap[gap - n].append(own)
            count[gap - n] += 1
    return sequence, offset


def pack(cut: DataFrame, length: int = LENGTH) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces; groups of pieces are packed side by side."""
    cut = stored(cut, "pieces")
    groups = max(1, round(cut.count() / GROUP))
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"

    def run(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["length", "doc_id", "piece"], ascending=[False, True, True], kind="stable")
        sequence, offset = place(rows["length"].to_numpy(), length)
        return rows.drop(columns="_group").assign(sequence_id=(int(key[0]) << 40) + sequence, offset=offset)

    group = F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(groups))
    return cut.withColumn("_group", group).groupBy("_group").applyInPandas(run, schema)


def pack_documents(docs: DataFrame, tokenizer_file: str | None = None, length: int = LENGTH) -> DataFrame:
    """Tokenize, cut and pack all documents: one row per piece with its place.

    Every row of the input is packed, repeated ones too; an empty text is its end
    mark alone.
    """
    return pack(pieces(docs, tokenizer_file, length), length)
