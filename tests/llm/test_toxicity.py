import random

from ordlake.llm.toxicity import toxic_texts

random.seed(4)
prose = lambda n: ["".join(random.choices(["an", "the", "ri", "on", "st", "mo", "la"], k=random.randrange(1, 4))) for _ in range(n)]


def abusive():
    words = prose(random.randrange(20, 120))
    for at in range(0, len(words), 15):
        words.insert(at, random.choice(["idiot", "moron", "stupid", "worthless", "scum"]))
    return " ".join(words)


CLEAN = [(i, " ".join(prose(random.randrange(20, 120)))) for i in range(150)]
TOXIC = [(200 + i, abusive()) for i in range(60)]
ODD = [(300, None), (301, ""), (302, "!!"), (None, abusive()), (303, " ".join(prose(40_000)))]


def test_unseen_toxic_texts_are_found(docs, spark):
    labels = spark.createDataFrame([(i, int(i >= 200)) for i, _ in CLEAN + TOXIC if i % 3], "doc_id long, toxic int")
    found = toxic_texts(docs(CLEAN + TOXIC + ODD), labels).collect()
    ids = [r["doc_id"] for r in found]
    unseen = {i for i, _ in TOXIC if i % 3 == 0}
    assert len(unseen & set(ids)) / len(unseen) > 0.9
    assert len([i for i in ids if i is not None and not 200 <= i < 300]) <= 2
    assert None in ids and all(0 <= r["insult"] <= 1 and r["toxic"] >= 0.5 for r in found)


def test_without_labels_nothing_is_toxic(docs, spark):
    none = spark.createDataFrame([], "doc_id long, toxic int")
    assert toxic_texts(docs(TOXIC), none).collect() == []
    assert toxic_texts(docs([]), none).collect() == []
