"""Clustering, filter audit and class packing against plain versions, on small made-up rows."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import zlib
from array import array
from itertools import permutations

import numpy as np
import pytest
import tokenizers

from ledgerline.llm import centroids, class_packing, filter_audit
from ledgerline.llm.text_trie import TextTrie

WORD = re.compile(r"[^\x20\x09-\x0D]+")
VECTORS = "vec_id long, embedding array<float>, components string"
DOCS = "doc_id long, text string, source string, mask string, part int"
LABELS = "doc_id long, quality int, toxic int, source string"


def clusters_by_hand(rows, clusters, passes, dims):
    kept = [(i, [math.floor(256 * float(np.float32(x))) for x in v]) for i, v, _ in rows
            if v is not None and len(v) == dims and all(x is not None and math.isfinite(x) for x in v)]
    start = sorted((i is None, hashlib.sha256(f"2:{i}".encode()).hexdigest(), v) for i, v in kept)
    centres = [v for _, _, v in start[:clusters]]

    def near(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), k) for k, c in enumerate(centres))

    for _ in range(passes):
        own = [near(v)[1] for _, v in kept]
        members = [[v for (_, v), k in zip(kept, own) if k == c] for c in range(len(centres))]
        centres = [[sum(x) // len(m) for x in zip(*m)] if m else c for m, c in zip(members, centres)]
    found = [(i, *near(v)) for i, v in kept]
    return [(i, k, d, sum(e for _, e, o in found if o == k), sum(e for _, e, _ in found),
             hashlib.sha256(",".join(map(str, centres[k])).encode()).hexdigest()) for i, d, k in found]


def test_clusters_equal_plain_version(spark):
    draw = np.random.default_rng(5)
    rows = [(i, np.float32(draw.standard_normal(6) + 3 * (i % 4)).tolist(), "x") for i in range(150)]
    rows += [rows[3], rows[3], (900, None, "x"), (901, [1.0] * 5, "x"), (902, [float("nan")] * 6, "x"), (903, [None] * 6, "x"),
             (904, [float("inf")] * 6, "x"), (905, [0.0] * 6, None), (None, [2.0] * 6, "x")]
    got = centroids.cluster_vectors(spark.createDataFrame(rows, VECTORS).repartition(3), 7, 5, 6)
    assert sorted(map(tuple, got.collect()), key=str) == sorted(clusters_by_hand(rows, 7, 5, 6), key=str)


def test_few_large_and_no_vectors(spark):
    few = [(1, [1e30, -1e30], None), (2, [0.5, -0.001], None)]
    got = {r.vec_id: r for r in centroids.cluster_vectors(spark.createDataFrame(few, VECTORS), dimensions=2).collect()}
    assert {i: r.distance for i, r in got.items()} == {1: 0, 2: 0} and got[1].cluster != got[2].cluster
    none = centroids.cluster_vectors(spark.createDataFrame([], VECTORS))
    assert none.count() == 0 and none.columns[0] == "vec_id"


def test_trie_keeps_smallest_value_of_each_text():
    draw = random.Random(8)
    texts = ["".join(draw.choices("ab", k=draw.randint(0, 9))).encode() for _ in range(900)] + [b"ab" * 5000, b"ab" * 5000 + b"c"]
    trie, want = TextTrie(), {}
    for i, text in enumerate(draw.sample(texts, len(texts))):
        trie.add(text, (i % 97,))
        want[text] = min(want.get(text, (i % 97,)), (i % 97,))
    found = list(trie)
    assert dict(found) == want and len(found) == len(want)


@pytest.fixture(scope="module")
def documents():
    """Texts that fail every mix of filters, with copies, long shared beginnings and odd rows."""
    draw = random.Random(4)
    words = [f"w{i}" for i in range(300)]
    texts = []
    for i in range(150):
        own = draw.choices(words if i % 3 else words[:20], k=draw.randint(30, 90))
        text = " ".join(w.upper() if i % 5 == 0 else w for w in own)
        texts.append(("the same long beginning " * 8 if i % 7 == 0 else "") + text + (" 5 % off" if i % 4 == 0 else ""))
    texts += texts[:60] + [texts[0]] * 200 + [None, "", " \t ", "", "é ü 日本", "word " * 4000]
    rows = [(i, t, draw.choice(["a", "b", None, ""]), "x", 1) for i, t in enumerate(draw.sample(texts, len(texts)))]
    return [*rows, rows[0], (None, texts[0], "a", None, None), (rows[1][0], texts[5], "b", None, None)]


def audit_by_hand(rows, labels):
    first, marks = {}, {}
    for doc, text, *_ in rows:
        if doc is not None:
            first[text or ""] = min(first.get(text or "", doc), doc)
    for doc, quality, toxic, _ in labels:
        old = marks.get(doc, (0, 0))
        marks[doc] = max(old[0], quality or 0), max(old[1], toxic or 0)
    failed = []
    for doc, text, source, *_ in rows:
        text = text or ""
        words = WORD.findall(text)
        bad = {f for f, x in zip("ABCDE", (
            len(words) < 50, 100 * len(set(words)) < 65 * len(words), 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
            re.search(r"[#$%&*|]", text), doc is not None and first[text] < doc)) if x}
        failed.append((source or "", bad, *(marks.get(doc, (0, 0)) if doc is not None else (0, 0))))
    out = {}
    for part in {f[0] for f in failed}:
        own, shares = [f[1:] for f in failed if f[0] == part], dict.fromkeys("ABCDE", 0)
        for order in map("".join, permutations("ABCDE")):
            left = own
            for step, f in enumerate(order, 1):
                gone = [d for d in left if f in d[0]]
                left = [d for d in left if f not in d[0]]
                shares[f] += len(gone)
                failing = [d for d in own if f in d[0]]
                out[part, order, step] = [len(left), len(gone), len(failing) - len(gone), sum(d[0] == {f} for d in own),
                                          sum(d[1] == 1 for d in gone), sum(d[2] == 1 for d in gone)]
        for key in [k for k in out if k[0] == part]:
            out[key].append(shares[key[1][key[2] - 1]])
    return out


@pytest.mark.parametrize("task_bytes", [2_000, 16 << 20])
def test_filter_audit_equals_plain_version(spark, documents, task_bytes):
    draw = random.Random(1)
    labels = [(i, draw.choice([0, 1, None]), draw.choice([0, 1]), "x") for i in range(0, 300, 2)] + [(None, 1, 1, "x"), (4, 1, 1, "x")]
    got = filter_audit.audit_filters(spark.createDataFrame(documents, DOCS).repartition(4), spark.createDataFrame(labels, LABELS), task_bytes)
    assert {tuple(r[:3]): list(r[3:]) for r in got.collect()} == audit_by_hand(documents, labels)


def test_filter_audit_without_documents(spark):
    assert filter_audit.audit_filters(spark.createDataFrame([], DOCS), spark.createDataFrame([], LABELS)).count() == 0


@pytest.mark.parametrize("group_tokens", [3_000, 1 << 22])
def test_class_packing_returns_every_id_once_without_padding(spark, documents, group_tokens):
    docs = spark.createDataFrame(documents, DOCS).repartition(3)
    whole = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    ids = {}
    for doc, text, *_ in documents:
        ids.setdefault(doc, []).append([*whole.encode(text or "", add_special_tokens=False).ids, 1])
    pieces = class_packing.pack_in_classes(docs, group_tokens=group_tokens).collect()
    assert sum(p.length for p in pieces) == sum(len(x) for own in ids.values() for x in own)
    for p in pieces:
        assert any(len(x) == p.doc_tokens and p.ids_crc32 == zlib.crc32(array("I", x[p.start:p.start + p.length]).tobytes())
                   for x in ids[p.doc_id])
    for doc, own in ids.items():
        if len(own) == 1:
            ends = sorted((p.start, p.start + p.length) for p in pieces if p.doc_id == doc)
            assert [0, *(e for _, e in ends)] == [*(s for s, _ in ends), len(own[0])]
    sequences = {}
    for p in pieces:
        sequences.setdefault(p.sequence_id, []).append((p.offset, p.length))
    for places in sequences.values():
        ends = [0]
        for offset, length in sorted(places):
            assert offset == ends[-1]
            ends.append(offset + length)
        assert ends[-1] <= 2048 and ends[-1] & (ends[-1] - 1) == 0


def test_each_class_fills_its_sequences_with_a_fixed_number_of_documents():
    lengths = np.array([700, 300, 690, 650, 310, 1000, 5000, 1020, 290, 320, 330, 305] * 9)
    found = class_packing.arrange(lengths)
    whole = found[(found[:, 2] == lengths[found[:, 0]]) & (lengths[found[:, 0]] <= 2048)]
    by_class = {}
    for doc, *_, sequence, _ in whole.tolist():
        by_class.setdefault(sequence, []).append(2048 // int(lengths[doc]))
    assert sum(len(set(k)) == 1 and len(k) == k[0] for k in by_class.values()) >= 0.8 * len(by_class)


def test_class_packing_without_documents(spark):
    assert class_packing.pack_in_classes(spark.createDataFrame([], DOCS)).count() == 0
