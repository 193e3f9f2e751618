import random

from ordlake.llm.components import connected_components


def test_components_equal_a_plain_search(spark):
    random.seed(3)
    pairs = [(random.randrange(300), random.randrange(300)) for _ in range(170)]
    pairs += [(i, i + 1) for i in range(1000, 1060)] + [(2000, i) for i in range(2001, 2100)] + [(5, 5), (None, 3)]
    root = {}

    def find(x):
        while root.setdefault(x, x) != x:
            x = root[x]
        return x

    for a, b in pairs:
        if a is not None and a != b:
            low, high = sorted((find(a), find(b)))
            root[high] = low
    found = connected_components(spark.createDataFrame(pairs, "a long, b long")).collect()
    assert len(found) == len(root)
    assert {r["node"]: r["component"] for r in found} == {x: find(x) for x in root}


def test_no_links(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long")).collect() == []
