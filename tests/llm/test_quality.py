import random

from ordlake.llm.quality import learn_quality

random.seed(2)
prose = lambda: " ".join("".join(random.choices(["an", "the", "ri", "on", "st"], k=random.randrange(1, 4))) for _ in range(random.randrange(8, 90))) + "."
junk = [lambda: prose().upper().replace(" ", "!! "), lambda: prose().replace(" ", "$$$ "), lambda: (prose().split()[0] + " ") * 40]
GOOD = [(i, prose()) for i in range(120)]
BAD = [(200 + i, junk[i // 3 % 3]()) for i in range(90)]


def test_held_out_texts_are_told_apart(docs, spark):
    every = docs(GOOD + BAD)
    labels = spark.createDataFrame([(i, int(i < 200)) for i, _ in GOOD + BAD if i % 3] + [(1, None), (None, 1), (4, 1)], "doc_id long, quality int")
    scores = every.select("doc_id", learn_quality(every, labels)("text").alias("score")).collect()
    unseen = [(r["score"] >= 0.5) == (r["doc_id"] < 200) for r in scores if r["doc_id"] % 3 == 0]
    assert sum(unseen) / len(unseen) > 0.95


def test_odd_texts_have_scores(docs, spark):
    every = docs(GOOD[:20] + [(300, None), (301, ""), (302, "x"), (303, "long " * 60_000), (None, "no id")])
    none = spark.createDataFrame([], "doc_id long, quality int")
    assert {r["s"] for r in every.select(learn_quality(every, none)("text").alias("s")).collect()} == {0.5}
    one = spark.createDataFrame([(1, 1)], "doc_id long, quality int")
    scores = [r["s"] for r in every.select(learn_quality(every, one)("text").alias("s")).collect()]
    assert len(scores) == 25 and all(0 <= s <= 1 for s in scores)
    assert docs([]).select(learn_quality(docs([]), none)("text")).collect() == []
