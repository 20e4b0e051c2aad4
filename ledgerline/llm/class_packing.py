"""Pack tokenized documents into sequences by classes of length, each worker on its own.

Class k holds the documents of which k, but not k + 1, equally long ones fit into a
sequence, and each of its sequences gets exactly k of them. What such a sequence
leaves free is filled with slices of the documents that are longer than a sequence
or were left over, so only those are cut. What remains at the end is dealt to
sequences whose lengths are powers of two, which need no padding either.
"""

from __future__ import annotations

import os
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from ledgerline.llm.common import arrow_schema, ready, steps
from ledgerline.llm.packing import LENGTH, encoder

END_OF_DOCUMENT = 1
#: Tokens that a worker packs together; bounds its memory.
GROUP_TOKENS = 1 << 22
PIECES = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
          "sequence_id long, offset long")


def arrange(tokens: np.ndarray, size: int = LENGTH) -> np.ndarray:
    """Places for documents of the given lengths, none of them 0.

    One row per piece: document, start in it, length, sequence and offset there.
    Every sequence is full or has a power of two as its length, if ``size`` is one.
    """
    share = size // tokens  # the class; 0 for documents longer than a sequence
    order = np.argsort(-share, kind="stable")
    order = order[share[order] > 0]
    own = share[order]
    first = np.searchsorted(-own, -own)
    rank, count = np.arange(len(own)) - first, np.bincount(own, minlength=size + 1)[own]
    whole = rank < count - count % own
    order, opens = order[whole], (rank % own == 0)[whole]
    home = np.cumsum(opens) - 1
    ends = np.cumsum(tokens[order])
    filled = np.bincount(home, tokens[order]).astype(np.int64)
    gaps = size - filled
    # Too few loose tokens for all gaps: take apart the sequences with the widest ones.
    loose = int(tokens.sum() - filled.sum())
    apart = np.argsort(-gaps, kind="stable")[: max(0, -(-(int(gaps.sum()) - loose) // size))]
    stays = np.ones(len(gaps), bool)
    stays[apart] = False
    kept = stays[home] if len(home) else np.zeros(0, bool)
    offset = ends - tokens[order] - (np.cumsum(filled) - filled)[home]
    placed = np.stack([order, np.zeros_like(order), tokens[order], home, offset], 1)[kept]

    rest = np.setdiff1d(np.arange(len(tokens)), placed[:, 0])
    rest = rest[np.argsort(-tokens[rest], kind="stable")]
    open_gaps = np.flatnonzero(stays & (gaps > 0))
    spare = int(tokens[rest].sum() - gaps[open_gaps].sum())
    last = [1 << b for b in reversed(range(size.bit_length())) if spare % size >> b & 1]
    new = len(gaps) + np.arange(spare // size + len(last))
    room = np.concatenate([np.full(spare // size, size), gaps[open_gaps], last]).astype(np.int64)
    full = spare // size
    sequence = np.concatenate([new[:full], open_gaps, new[full:]])
    at = np.concatenate([np.zeros(full), filled[open_gaps], np.zeros(len(last))]).astype(np.int64)
    doc_ends, room_ends = np.cumsum(tokens[rest]), np.cumsum(room)
    cuts = np.union1d(doc_ends, room_ends)
    begin = np.concatenate([[0], cuts[:-1]]).astype(np.int64)[: len(cuts)]
    doc, place = np.searchsorted(doc_ends, begin, "right"), np.searchsorted(room_ends, begin, "right")
    sliced = np.stack([rest[doc], begin - (doc_ends - tokens[rest])[doc], cuts - begin, sequence[place],
                       at[place] + begin - (room_ends - room)[place]], 1)
    return np.concatenate([placed, sliced]).astype(np.int64)


def pack_in_classes(docs: DataFrame, tokenizer_file: str | None = None, size: int = LENGTH,
                    group_tokens: int = GROUP_TOKENS) -> DataFrame:
    """Tokenize and pack all documents: one row per piece, its place and its checksum.

    Each partition is packed where it lies, without a shuffle; give a stored table, so
    that a repeated task sees its rows in the same order. Every document ends with id 1.
    A null or empty text is that id alone; repeated rows are each packed.
    """
    ready(docs.sparkSession)
    schema = arrow_schema(PIECES)

    def group(held: list[tuple[int | None, bytes]], first: int) -> pa.RecordBatch:
        found = arrange(np.array([len(ids) // 4 for _, ids in held], np.int64), size)
        doc, start, length, sequence, offset = found[np.lexsort((found[:, 1], found[:, 0]))].T
        sums = [zlib.crc32(memoryview(held[d][1])[4 * s:4 * (s + n)]) for d, s, n in zip(doc, start, length)]
        return pa.RecordBatch.from_arrays(
            [pa.array([held[d][0] for d in doc], pa.int64()), pa.array(start), pa.array(length), pa.array(sums, pa.int64()),
             pa.array([len(held[d][1]) // 4 for d in doc], pa.int64()), pa.array(first + sequence), pa.array(offset)],
            schema=schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoder(tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
        end = array("I", [END_OF_DOCUMENT]).tobytes()
        held, tokens, first = [], 0, TaskContext.get().partitionId() << 40
        for part in steps(batches):
            for doc, text in zip(part.column("doc_id").to_pylist(), part.column("text").to_pylist()):
                held.append((doc, own.encode(text or "") + end))
                tokens += len(held[-1][1]) // 4
                if tokens >= group_tokens:
                    yield group(held, first)
                    held, tokens, first = [], 0, first + 2 * tokens
        if held:
            yield group(held, first)

    return docs.select("doc_id", "text").mapInArrow(run, PIECES)
