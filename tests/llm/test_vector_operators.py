"""Vector search and near-duplicates against brute force, on made-up vectors."""

import numpy as np
import pytest

from bourse.llm.embedding_dedup import link_vectors
from bourse.llm.vector_search import nearest

SCHEMA = "vec_id long, embedding array<float>, n_links string"


@pytest.fixture(scope="module")
def vectors():
    random = np.random.default_rng(0)
    x = random.normal(size=(1500, 16)).astype(np.float32)
    x[100:160] = x[100] + 0.05 * random.normal(size=(60, 16))
    x[200:210] = x[200]
    return x


@pytest.fixture(scope="module")
def table(spark, vectors):
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)]
    odd = [(5000, None, "x"), (5020, [0.0] * 16, "x"), (5040, [float("nan")] * 16, "x"), (5060, [None] * 16, "x"), rows[20]]
    return spark.createDataFrame(rows + odd, SCHEMA)


def test_search_recall_and_order(spark, table, vectors):
    got = nearest(table, table.where("vec_id % 20 = 0")).toPandas()
    x = vectors.astype(float)
    found = 0
    for query, rows in got.groupby("query_id"):
        scores = x @ x[query]
        order = [i for i in np.lexsort((np.arange(len(x)), -scores)) if i != query][:20]
        found += len(set(order) & set(rows.vec_id))
        rows = rows.sort_values("rank")
        assert rows["rank"].tolist() == list(range(1, 21)) and np.allclose(rows.score, scores[rows.vec_id])
        assert rows.sort_values(["score", "vec_id"], ascending=[False, True]).vec_id.tolist() == rows.vec_id.tolist()
    assert got.query_id.nunique() == 75 and found / (75 * 20) >= 0.9
    assert nearest(table.where("false"), table).count() == 0


def test_links_equal_brute_force(spark, table, vectors):
    got = link_vectors(table).toPandas().set_index("vec_id").sort_index()
    unit = vectors / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    near = unit @ unit.T >= 0.95
    assert got.n_links[:1500].tolist() == (near.sum(1) - 1).tolist()
    root = np.arange(1500)
    for _ in range(50):
        root = np.where(near, root, 1500).min(1)
    assert got.component_id[:1500].tolist() == root.tolist()
    assert len(got) == 1504 and (got.n_links[1500:] == 0).all() and got.kept[1500:].all()
    assert link_vectors(table.where("false")).count() == 0


def test_lone_pairs_beside_a_large_group(spark):
    random = np.random.default_rng(1)
    x = random.normal(size=(8400, 32))
    x[4000:8000] = x[:4000] + 0.31 * random.normal(size=(4000, 32))
    x[8000:] = x[8000] + 0.05 * random.normal(size=(400, 32))
    x = x.astype(np.float32)
    got = link_vectors(spark.createDataFrame([(i, v.tolist(), "x") for i, v in enumerate(x)], SCHEMA)).toPandas().set_index("vec_id").sort_index()
    unit = x / np.linalg.norm(x.astype(float), axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.95).sum(1) - 1
    paired = links[:8000] > 0
    assert paired.sum() > 3000 and (got.n_links[:8000][paired] > 0).mean() >= 0.999
    assert got.n_links[8000:].tolist() == links[8000:].tolist()
