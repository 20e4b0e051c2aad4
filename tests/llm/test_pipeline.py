"""The corpus pipeline and the toxicity features on small made-up rows."""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from ledgerline.llm import toxicity
from ledgerline.llm.common import stored

SECRET = "AKIA" + "Q" * 16  # made up for the test


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Clean texts, toxic ones with made-up insults, near copies, a shared passage and a made-up key."""
    draw = random.Random(6)
    words = [f"w{draw.randint(10000, 99999)}x" for _ in range(3000)]
    insults = ["grubnik", "plorfer", "snazgul"]
    passage = " ".join(draw.choices(words, k=40))
    rows, labels = [], []
    for i in range(400):
        own = draw.choices(words, k=draw.randint(60, 90))
        if i % 8 == 1:
            own[10:10] = ["you", draw.choice(insults)]
            own.append(draw.choice(insults))
        text = " ".join(own)
        if i in (100, 200, 300):
            text += " " + passage
        if i == 40:
            text = text + " access " + SECRET
        rows.append((i, text, "en", f"s{i % 3}", len(text)))
        if i % 3:
            labels.append((i, 1, int(i % 8 == 1)))
    rows += [(1000 + i, rows[i][1] + " end", "en", "s0", 9) for i in (8, 16, 24)]
    rows += [(2000, None, None, None, None), (2001, "", "en", "s1", 0)]
    out = tmp_path_factory.mktemp("tables")
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{out}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{out}/labels.parquet")
    return str(out)


def test_each_stage_keeps_what_it_should(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, before = docs.columns, {r.doc_id: r.text for r in docs.collect()}
    texts = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stored(stage(spark, docs, folder), "stage")
        assert docs.columns == columns
        texts[name] = {r.doc_id: r.text for r in docs.collect()}
    toxic = {i for i in range(400) if i % 8 == 1}
    assert set(before) - set(texts["toxicity"]) == toxic
    assert set(texts["toxicity"]) - set(texts["near copies"]) == {1008, 1016, 1024}
    cut = texts["repeated passages"]
    assert cut[100] == before[100]
    assert all(cut[i].split() == before[i].split()[:-40] for i in (200, 300))
    assert all(cut[i] == before[i] for i in cut if i not in (200, 300))
    hidden = texts["secrets"]
    assert SECRET not in hidden[40] and hidden[40].startswith(before[40][:300])
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, folder).collect()
    assert {p.doc_id for p in packed} == set(hidden)


def test_features_equal_plain_counts():
    insults, roots = toxicity._hashes("grubnik plorfer"), toxicity._hashes("grubn plorf")
    texts = ["You grubnik, you!", "a grubnik far from any one of those so called pronouns then you", "plain WORDS only.", "", "gr0bnik pl0rfer grubniks"]
    got = toxicity.features(pa.array(texts), toxicity.Lexicon(insults, roots))
    for text, row in zip(texts, got):
        words = re.findall(r"[a-z]+", text.lower())
        bad = [i for i, w in enumerate(words) if w in ("grubnik", "plorfer")]
        you = [i for i, w in enumerate(words) if w == "you"]
        per = 100 / max(1, len(words))
        masked = re.findall(r"[a-z]+", text.lower().replace("0", "o"))
        hidden = sum(w in ("grubnik", "plorfer") for w in masked) - len(bad)
        want = [len(bad) * per, np.log1p(len(bad)), sum(w[:5] in ("grubn", "plorf") for w in words) * per,
                sum(any(abs(i - j) <= 5 for j in you) for i in bad) * per, len(you) * per, max(0, hidden) * per,
                len(re.findall("[A-Z]", text)) / max(1, len(re.findall("[A-Za-z]", text)))]
        assert np.allclose(row[:7], want)
        assert np.isclose(row[9], np.log1p(len(words)))
