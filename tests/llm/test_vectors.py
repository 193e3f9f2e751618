import numpy as np
import pytest

from ordlake.llm import vectors
from ordlake.llm.vectors import near_duplicate_vectors

SCHEMA = "vec_id long, embedding array<float>, node string"


@pytest.mark.parametrize("size", [16, 64])
def test_links_equal_comparison_of_all_pairs(spark, size):
    random = np.random.default_rng(size)
    single = random.standard_normal((500, size))
    near = single[:60].repeat(3, axis=0) + 0.15 * random.standard_normal((180, size))
    crowd = single[100] + 0.08 * random.standard_normal((300, size))
    rows = np.vstack([single, near, crowd, np.tile(single[200], (50, 1)), 2 * single[201:203]]).astype(np.float32)
    unit = rows.astype(float) / np.linalg.norm(rows.astype(float), axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.95
    group = np.arange(len(rows))
    while (lower := np.array([group[own].min() for own in linked])).tolist() != group.tolist():
        group = lower
    found = near_duplicate_vectors(spark.createDataFrame([(i, row.tolist(), "x") for i, row in enumerate(rows)], SCHEMA)).toPandas().set_index("vec_id").sort_index()
    assert (found["n_links"] == linked.sum(axis=1) - 1).mean() > 0.995
    assert (found["component_id"] == group).mean() > 0.995
    assert (found["kept"] == (found.index == found["component_id"])).all()


def test_search_goes_on_where_the_sample_has_no_links(spark, monkeypatch):
    for name, value in {"ORDERS": 1, "BLOCK": 32, "AUDITED": 1}.items():  # a first round that finds about half
        monkeypatch.setattr(vectors, name, value)
    random = np.random.default_rng(3)
    rows = random.standard_normal((3000, 32))
    rows[-300:] = rows[:300] + 0.32 * random.standard_normal((300, 32))
    unit = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    linked = np.flatnonzero((unit[:300] * unit[-300:]).sum(axis=1) >= 0.95)
    table = spark.createDataFrame([(i, row.tolist(), "x") for i, row in enumerate(rows)], SCHEMA.replace("float", "double"))
    found = near_duplicate_vectors(table, recall=0.8).toPandas().set_index("vec_id")["component_id"]
    assert len(linked) > 100 and (found[linked + 2700].to_numpy() == linked).mean() > 0.75


def test_lists_full_of_links_get_more_room(spark):
    near = [(1, other, 0.99 - other / 1000) for other in range(10, 30)]  # 20 links
    far = [(2, other, 0.99 - other / 100) for other in range(10, 30)]  # none
    lists = vectors.shortlist(spark.createDataFrame(near + far, "node long, other long, cosine double"), 0.95, 16)
    assert {r["node"]: r["count"] for r in lists.groupBy("node").count().collect()} == {1: 16, 2: 8}


def test_missed_recall_is_an_error(spark, monkeypatch):
    monkeypatch.setattr(vectors, "MOST_ROUNDS", 1)
    rows = [(i, row.tolist(), "x") for i, row in enumerate(np.random.default_rng(4).standard_normal((300, 8)))]
    with pytest.raises(RuntimeError, match="links were found"):
        near_duplicate_vectors(spark.createDataFrame(rows, SCHEMA), recall=1.1)


def test_vectors_without_direction_link_with_nothing(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, None), (2, [0.0, 0.0]), (3, [nan, 1.0]), (4, [inf, 1.0]), (5, [None, 1.0]), (6, []), (7, [1.0]), (10, [2.0, 0.0, 1.0]), (11, [4.0, 0.0, 2.0]), (8, [1.0, 1.0]), (9, [1.0, 1.0]), (9, [1.0, 1.0]), (None, [3.0, -3.0])]
    found = near_duplicate_vectors(spark.createDataFrame([(i, v, "x") for i, v in rows], SCHEMA)).collect()
    links = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in found}
    assert len(found) == len(rows) and links[8] == links[9] == (2, 8) and links[None] == (0, None)
    assert links[10] == links[11] == (1, 10)  # of another length than most
    assert all(links[i] == (0, i) for i in range(1, 8))


def test_no_vectors(spark):
    assert near_duplicate_vectors(spark.createDataFrame([], SCHEMA)).collect() == []
    assert [tuple(r) for r in near_duplicate_vectors(spark.createDataFrame([(1, None, "x")], SCHEMA)).collect()] == [(1, 0, 1, True)]
