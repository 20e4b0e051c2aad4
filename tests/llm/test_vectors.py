"""Vector operators against brute force on small made-up vectors."""

from __future__ import annotations

import numpy as np
import pytest

from ledgerline.llm import components, embedding_dedup, graph_search

SCHEMA = "vec_id long, embedding array<float>, label int"


@pytest.fixture(scope="module")
def vectors():
    """Clusters of near copies, equal vectors and unusable ones."""
    draw = np.random.default_rng(2)
    centres = draw.standard_normal((40, 16))
    x = [c + 0.1 * draw.standard_normal(16) for c in centres for _ in range(15)] + [centres[0]] * 20
    rows = [(i * 10, np.float32(v).tolist(), 0) for i, v in enumerate(x)]
    return rows, [*rows, (7, None, 1), (17, [0.0] * 16, 1), (27, [float("nan")] * 16, None), (37, [None] * 16, 1)]


def test_links_and_groups_match_brute_force(spark, vectors):
    good, rows = vectors
    found = {r.vec_id: r for r in embedding_dedup.near_duplicate_vectors(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert len(found) == len(rows)
    x = np.array([r[1] for r in good], float)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    near = x @ x.T >= 0.9
    ids = np.array([r[0] for r in good])
    exact = np.array([found[i].n_links for i in ids])
    assert (exact <= near.sum(1) - 1).all() and exact.sum() >= 0.99 * (near.sum() - len(ids))
    group = ids.copy()
    for _ in ids:
        group = np.where(near, group, ids.max()).min(1)
    assert [found[i].component_id for i in ids] == group.tolist()
    assert all(found[i].n_links == 0 and found[i].kept for i in (7, 17, 27, 37))


def test_nearest_vectors_have_high_recall(spark, vectors):
    good, rows = vectors
    table = spark.createDataFrame(rows, SCHEMA)
    found = graph_search.nearest(graph_search.build_index(table), table.where("vec_id % 100 = 0")).collect()
    ids, x = np.array([r[0] for r in good]), np.array([r[1] for r in good], float)
    hits = 0
    for query in ids[ids % 100 == 0]:
        far = np.sqrt(((x - x[ids == query]) ** 2).sum(1))
        best = [i for i in np.lexsort((ids, far)) if ids[i] != query][:10]
        own = sorted((r for r in found if r.query_id == query), key=lambda r: r.rank)
        assert [r.rank for r in own] == list(range(1, 11)) and [r.score for r in own] == sorted(r.score for r in own)
        hits += len({r.vec_id for r in own} & set(ids[best].tolist()))
    assert hits >= 0.95 * 10 * (ids % 100 == 0).sum()


def test_shards_grow_more_slowly_than_the_table():
    few, many = graph_search.shard_count(50_000), graph_search.shard_count(5_000_000)
    assert graph_search.shard_count(0) == 1 and 9 * few < many < 11 * few
    assert 10**10 / graph_search.shard_count(10**10) <= graph_search.MOST


def test_few_and_no_vectors(spark):
    two = spark.createDataFrame([(0, [1.0, 0.0], 0), (5, [3.0, 4.0], 0)], SCHEMA)
    assert [tuple(r) for r in graph_search.nearest(graph_search.build_index(two), two.where("vec_id = 0")).collect()] == [
        (0, 1, 5, float(np.sqrt(20)))]
    none = spark.createDataFrame([], SCHEMA)
    assert embedding_dedup.near_duplicate_vectors(none).count() == 0
    assert graph_search.nearest(graph_search.build_index(none), none).count() == 0


def test_components_of_a_long_path(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(50)] + [(100, 101), (7, 7)], "a long, b long")
    found = dict(components.connected_components(edges).collect())
    assert found == {i: 0 for i in range(51)} | {100: 100, 101: 100}
