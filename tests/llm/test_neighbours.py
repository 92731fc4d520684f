"""Links between embeddings against the comparison of all with all."""

import os

import numpy as np
import pytest

from eventlake.llm import neighbours

VECTOR = "vec_id long, embedding array<float>, label int"


def expected(rows):
    """Links and smallest reachable id of each vector, from all pairs."""
    ok = {}
    for i, v, k in rows:
        v = np.array([np.nan if x is None else x for x in v or []], dtype=np.float64)
        if k is not None and len(v) and np.isfinite(v).all() and v.any():
            ok[i] = (k, len(v), v / np.linalg.norm(v))
    near = {i: {j for j, b in ok.items() if j != i and b[:2] == a[:2] and a[2] @ b[2] >= 0.98} for i, a in ok.items()}
    out = {i: (0, i) for i, *_ in rows}
    seen = set()
    for i in sorted(ok):
        todo = [i]
        while todo:
            j = todo.pop()
            if j not in seen:
                seen.add(j)
                out[j] = len(near[j]), i
                todo += near[j]
    return out


def test_clusters(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK", 16)
    rng = np.random.default_rng(1)
    rows = []
    for size in (1, 1, 2, 3, 5, 12, 60, 1, 1):
        centre = rng.standard_normal(24)
        rows += [((centre + 0.05 * rng.standard_normal(24)).tolist(), 1) for _ in range(size)]
    rows += [(rng.standard_normal(24).tolist(), int(k)) for k in rng.integers(0, 3, 150)]
    rows += [([1.0] * 24, 1)] * 40 + [([2.0] * 24, 1)] * 3 + [([1.0] * 24, 2)] * 2 + [([1.0] * 8, 1)] * 2
    rows += [(None, 1), ([], 1), ([0.0] * 24, 1), ([0.0] * 24, 1), ([1.0] * 24, None), ([None] + [1.0] * 23, 1),
             ([float("nan")] * 24, 1), ([float("inf")] * 24, 1), ([1e30] * 24, 1), ([1e-30] * 24, 1)]
    rows = [(i * 2, [None if x is None else float(np.float32(x)) for x in v] if v is not None else None, k)
            for i, (v, k) in zip(rng.permutation(len(rows)).tolist(), rows)]
    got = {r["vec_id"]: r for r in neighbours.near_vector_groups(spark.createDataFrame(rows, VECTOR)).collect()}
    want = expected(rows)
    assert {i: (r["n_links"], r["component_id"]) for i, r in got.items()} == want
    assert all(r["kept"] == (r["vec_id"] == r["component_id"]) for r in got.values())


def test_recall(spark):
    """The small table, with a slightly moved copy of every tenth vector."""
    table = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "embeddings.parquet")).select(
        "vec_id", "embedding", "label")
    rng = np.random.default_rng(2)
    rows = [tuple(r) for r in table.collect()]
    rows += [(100_000 + i, (np.array(v) + 0.01 * rng.standard_normal(len(v))).tolist(), k) for i, v, k in rows if i % 10 == 0]
    table = spark.createDataFrame(rows, VECTOR)
    want = expected([tuple(r) for r in table.collect()])
    got = {r["vec_id"]: r["n_links"] for r in neighbours.near_vector_groups(table).collect()}
    links = sum(n for n, _ in want.values())
    assert links >= 80 and all(got[i] <= n for i, (n, _) in want.items()) and sum(got.values()) >= 0.95 * links


def test_crowds_side_by_side(spark):
    """Crowds whose vectors have more close neighbours than a list holds are still linked to the next crowd."""
    rng = np.random.default_rng(3)
    rows = []
    for _ in range(12):
        a, b = np.linalg.qr(rng.standard_normal((48, 2)))[0].T
        for centre in (a, np.cos(0.17) * a + np.sin(0.17) * b):
            rows += [(len(rows) + i, (centre + 0.003 * rng.standard_normal(48)).tolist(), 1) for i in range(60)]
    want = expected(rows)
    assert len({root for _, root in want.values()}) == 12
    got = neighbours.near_vector_groups(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()
    assert {r["vec_id"]: (r["n_links"], r["component_id"]) for r in got} == want


def test_audit_weighs_vectors_alike(spark):
    """A crowd that is found whole doesn't hide pairs that are missed."""
    rng = np.random.default_rng(4)
    crowd = rng.standard_normal(24)
    rows = [(i, crowd + 0.01 * rng.standard_normal(24), 0) for i in range(100)]
    for i in range(100, 200, 2):
        v = rng.standard_normal(24)
        rows += [(i, v, i), (i + 1, v + 0.01 * rng.standard_normal(24), i + 1)]
    nodes = spark.createDataFrame([(1, 24, i, root, bytearray(v.tobytes())) for i, v, root in rows],
                                  "label int, width int, id long, root long, vector binary")
    assert neighbours.audit(nodes, 0.98) == pytest.approx(0.5)


def test_empty(spark):
    assert neighbours.near_vector_groups(spark.createDataFrame([], VECTOR)).count() == 0
