import random
import time

import pytest

from ordlake.llm.contamination import drop_contaminated, find_leaks, leaked_passages, prepare

random.seed(6)
WORDS = ["".join(random.choices("abcdefghi", k=random.randrange(2, 9))) for _ in range(3000)]
text = lambda n: " ".join(random.choices(WORDS, k=n))
ITEMS = [(i, text(random.randrange(8, 50))) for i in range(60)]


def edited(passage, share):
    words = passage.split()
    for _ in range(int(share * len(words))):
        at = random.randrange(len(words))
        words[at : at + random.choice([0, 1, 2])] = [random.choice(WORDS)]
    return " ".join(words)


@pytest.fixture(scope="module")
def benchmark(spark):
    return spark.createDataFrame(ITEMS + [(90, None), (91, ""), (92, "the of and"), (3, ITEMS[3][1])], "item_id long, text string")


def test_exact_and_edited_passages_are_found(docs, benchmark):
    exact = [(i, f"{text(80)} {passage.upper()}, {text(30)}") for i, passage in ITEMS]
    near = [(100 + i, f"{text(80)} {edited(passage, 0.1)} {text(30)}") for i, passage in ITEMS]
    clean = [(200 + i, text(200)) for i in range(60)] + [(300, None), (301, ""), (302, "the of and"), (None, ITEMS[0][1])]
    clean += [(400 + i, edited(passage, 0.6)) for i, passage in ITEMS[:20]]
    found = leaked_passages(docs(exact + near + clean), benchmark).collect()
    pairs = {(r["doc_id"], r["item_id"]) for r in found}
    assert {(i, i) for i, _ in ITEMS} <= pairs
    assert len({(100 + i, i) for i, _ in ITEMS} & pairs) >= 58
    assert [p for p in pairs if p[0] is not None and p[0] >= 200] == [(302, 92)] and (None, 0) in pairs
    texts = dict(exact)
    assert all(texts[r["doc_id"]][r["start"] : r["end"]].lower() == dict(ITEMS)[r["item_id"]] for r in found if r["edits"] == 0 and r["doc_id"] in texts)


def test_only_clean_documents_stay(docs, benchmark):
    source = docs([(1, text(50)), (1, text(50)), (2, ITEMS[5][1]), (3, None), (None, ""), (4, text(60_000) + " " + ITEMS[7][1])])
    kept = drop_contaminated(source, benchmark)
    assert kept.columns == source.columns
    assert sorted(str(r["doc_id"]) for r in kept.collect()) == ["1", "1", "3", "None"]


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, word in enumerate(a, 1):
        before, row[0] = row[:], i
        for j, other in enumerate(b, 1):
            row[j] = min(before[j] + 1, row[j - 1] + 1, before[j - 1] + (word != other))
    return row[-1]


def test_most_passages_at_the_limit_are_found(docs, benchmark):
    near = {i: edited(passage, 0.2) for item, passage in ITEMS for i in range(item, 600, 60)}
    due = {(i, i % 60) for i, text in near.items() if distance(text.split(), ITEMS[i % 60][1].split()) <= 0.2 * len(ITEMS[i % 60][1].split())}
    pairs = {(r["doc_id"], r["item_id"]) for r in leaked_passages(docs(list(near.items())), benchmark).collect()}
    assert len(due) > 150 and len(due & pairs) >= 0.95 * len(due) and all(i % 60 == item for i, item in pairs)


def test_short_items_count_whole(docs, spark):
    short = spark.createDataFrame([(1, "Alpha beta"), (2, "gamma"), (3, "..."), (4, "beta beta alpha delta")], "item_id long, text string")
    found = leaked_passages(docs([(1, "x alpha, BETA"), (2, "beta alpha"), (3, "gammas"), (4, "beta beta beta alpha delta gamma")]), short)
    assert sorted((r["doc_id"], r["item_id"], r["start"], r["end"]) for r in found.collect()) == [(1, 1, 2, 13), (4, 2, 27, 32), (4, 4, 5, 26)]


def test_repetitive_text_is_searched_in_blocks():
    items = prepare([1, 2], ["la " * 30, "la la la di " * 8], 0.8)
    started = time.perf_counter()
    found = find_leaks(["la la di " * 110_000, "di la la la " * 80_000], items)
    assert found[["row", "item", "start", "edits"]].values.tolist() == [[1, 1, 3, 0]] and time.perf_counter() - started < 40


def test_empty_tables(docs, benchmark, spark):
    none = spark.createDataFrame([], "item_id long, text string")
    assert leaked_passages(docs([]), benchmark).collect() == []
    assert leaked_passages(docs(ITEMS), none).collect() == []
    assert drop_contaminated(docs(ITEMS), none).count() == len(ITEMS)
