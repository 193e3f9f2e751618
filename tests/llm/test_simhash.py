import random

import xxhash

from ordlake.llm.simhash import drop_near_duplicates, fingerprint, near_duplicates

random.seed(5)
WORDS = ["".join(random.choices("abcdefgh", k=5)) for _ in range(400)]
LONG = " ".join(random.choices(WORDS, k=900))
TEXTS = [
    (1, LONG), (2, LONG), (3, LONG.replace(WORDS[0], "Other", 1)), (4, LONG.upper()), (5, " ".join(random.choices(WORDS, k=300))),
    (6, ""), (7, None), (8, " \t\n"), (9, "one two"), (10, "one  TWO"), (11, "two one"), (12, "É a b"), (13, "é a b"),
    *((20 + i, " ".join(LONG.split()[: 890 + i])) for i in range(10)),
]


def plain_fingerprint(text, size=3):
    lowered = "".join(c.lower() if c.isascii() else c for c in text or "")
    words = [w for w in lowered.replace("\t", " ").replace("\n", " ").split(" ") if w]
    shingles = [" ".join(words[i : i + size]) for i in range(len(words) - size + 1)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_fingerprint_equals_plain_one():
    for _, text in TEXTS:
        assert fingerprint(text, 3) == plain_fingerprint(text)
    assert fingerprint("word " * 70_000, 3) == plain_fingerprint("word " * 70_000)


def test_groups_equal_comparison_of_all_pairs(docs):
    prints = {i: plain_fingerprint(text) for i, text in TEXTS}
    group = {i: i for i in prints}
    for _ in prints:
        group = {i: min(group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 2) for i in prints}
    found = near_duplicates(docs(TEXTS)).collect()
    assert {r["doc_id"]: r["component_id"] for r in found} == group
    assert {r["doc_id"]: r["fingerprint"] % 2**64 for r in found} == prints


def test_one_document_of_each_group_stays(docs):
    twice = docs(TEXTS + [(1, LONG), (None, "no id"), (None, LONG)])
    kept = drop_near_duplicates(twice)
    assert kept.columns == twice.columns
    ids = [r["doc_id"] for r in kept.collect()]
    expected = {r["component_id"] for r in near_duplicates(docs(TEXTS)).collect()}
    assert sorted(i for i in ids if i is not None) == sorted(expected) and ids.count(None) == 2


def test_different_texts_under_one_id_are_judged_separately(docs):
    other = [" ".join(random.choices(WORDS, k=300)) for _ in range(4)]
    rows = [(1, LONG), (5, LONG), (5, other[0]), (6, other[1]), (6, LONG), (7, other[2]), (7, other[3]), (7, other[3])]
    kept = drop_near_duplicates(docs(rows)).collect()
    assert sorted((r["doc_id"], r["text"]) for r in kept) == sorted([(1, LONG), (5, other[0]), (6, other[1]), (7, other[2]), (7, other[3])])


def test_no_documents(docs):
    assert near_duplicates(docs([])).collect() == []
    assert drop_near_duplicates(docs([])).collect() == []
