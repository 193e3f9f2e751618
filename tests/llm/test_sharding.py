import zlib

from ordlake.llm.sharding import assign_shards

TEXTS = [(i, f"text {i}") for i in range(41)] + [(7, "text 7"), (None, None), (50, ""), (51, "é" * 30_000)]


def test_shards_are_even_and_slots_gapless(docs):
    rows = assign_shards(docs(TEXTS), shards=4).collect()
    assert len(rows) == len(TEXTS)
    slots = {}
    for row in rows:
        slots.setdefault(row["shard"], []).append(row["slot"])
    sizes = [len(own) for own in slots.values()]
    assert max(sizes) - min(sizes) <= 1 and len(sizes) == 4
    assert all(sorted(own) == list(range(len(own))) for own in slots.values())


def test_digests_follow_the_text(docs):
    rows = {r["doc_id"]: r for r in assign_shards(docs(TEXTS)).collect()}
    assert rows[51]["size"] == 60_001 and rows[51]["text_crc32"] == zlib.crc32(("é" * 30_000).encode())
    assert rows[None]["size"] == rows[50]["size"] == 1 and rows[None]["text_crc32"] == 0


def test_order_depends_on_seed_not_on_layout(docs):
    place = lambda df, seed: {r["doc_id"]: (r["shard"], r["slot"]) for r in assign_shards(df, seed=seed).collect() if r["doc_id"] != 7}
    first = place(docs(TEXTS), 1)
    assert place(docs(TEXTS[::-1]).repartition(5), 1) == first
    assert place(docs(TEXTS), 2) != first


def test_few_rows(docs):
    assert assign_shards(docs([])).collect() == []
    assert [(r["shard"], r["slot"]) for r in assign_shards(docs([(1, "a")])).collect()] == [(0, 0)]
    assert sorted(r["shard"] for r in assign_shards(docs([(1, "a"), (2, "b"), (3, "c")])).collect()) == [0, 1, 2]
