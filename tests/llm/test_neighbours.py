import numpy as np

from pitwall.llm.neighbours import build_graph, nearest, search_graph


def test_graph_search_finds_the_nearest():
    vectors = np.random.default_rng(0).normal(size=(1500, 24))
    unit = (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(np.float32)
    found = search_graph(unit, build_graph(vectors), unit[::10])[:, :6]
    exact = np.argsort(-(unit[::10] @ unit.T), axis=1)[:, :6]
    assert np.mean([len(set(a) & set(b)) / 6 for a, b in zip(found, exact)]) > 0.95


def test_graph_search_gets_past_a_large_group_of_near_copies():
    draw = np.random.default_rng(3)
    centres = draw.normal(size=(60, 64))
    vectors = centres[draw.integers(0, 60, 4096)] + 0.3 * draw.normal(size=(4096, 64))
    group = np.arange(4096) % 3 == 0
    vectors[group] = vectors[0] + 0.02 * draw.normal(size=(group.sum(), 64))
    unit = (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(np.float32)
    found = search_graph(unit, build_graph(vectors), unit[::10])[:, :6]
    exact = np.argsort(-(unit[::10] @ unit.T), axis=1)[:, :6]
    recall = np.array([len(set(a) & set(b)) / 6 for a, b in zip(found, exact)])
    assert recall[~group[::10]].mean() > 0.95 and recall[group[::10]].mean() > 0.95


def test_neighbours_with_copies_and_unusable_vectors(spark):
    draw = np.random.default_rng(1)
    rows = [(k, v.tolist()) for k, v in enumerate(draw.normal(size=(80, 5)))]
    rows += [(100 + k, rows[0][1]) for k in range(30)]
    odd = [(200, None), (201, [0.0] * 5), (202, [1.0, None, 1.0, 1.0, 1.0]), (203, [float("nan")] * 5), (204, [float("inf")] * 5)]
    frame = spark.createDataFrame([*rows, *odd], "vec_id long, embedding array<double>")
    got = {}
    for r in nearest(frame, frame.where("vec_id % 20 = 0"), k=5).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    ids, unit = np.array([k for k, _ in rows]), np.array([v for _, v in rows])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    assert set(got) == {0, 20, 40, 60, 100, 120}
    for query, found in got.items():
        near = np.round(unit @ unit[ids == query][0], 12)
        order = [i for i in np.lexsort((ids, -near)) if ids[i] != query][:5]
        assert [k for k, _ in found] == ids[order].tolist()
        assert np.allclose([s for _, s in found], near[order])
    assert nearest(frame.limit(0), frame.limit(0)).count() == 0


def test_queries_repeated_for_every_shard_stay_off_the_driver(spark):
    rows = [(k, [float(k + 1), 1.0]) for k in range(40)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    plan = nearest(frame, frame)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin [shard" in plan and "BroadcastHashJoin [shard" not in plan
