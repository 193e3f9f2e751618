import random
import re
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pytest

from ordlake.llm.phrases import DIGEST_BITS, FILTER_BITS, Summary, collocations, dealt_digests, marked

SCHEMA = "doc_id long, text string, lang string, size string, phrase string, a string, k string"


def frame(spark, rows):
    return spark.createDataFrame([(i, *row, "w", "x", "y", "z") for i, row in enumerate(rows)], SCHEMA)


def made_up_rows():
    draw = random.Random(8)
    words = ["New", "york", "City", "é", "a", "b", "C c", "d"]
    rows = [("".join(draw.choice(words) + draw.choice("    \t\t,.\n") for _ in range(40)), draw.choice(["en", "de", None, "und"])) for _ in range(60)]
    return rows + [("New York City! " * 30, "en"), ("x " * 60_000, "de"), ("", "en"), (None, "fr"), (None, None)] + rows[:9]


def plain_version(rows, least, top):
    lower, counts, n = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)}), defaultdict(Counter), Counter()
    for text, lang in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(lower)):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang or "und"] += len(words)
            for size in (1, 2, 3):
                counts[lang or "und"].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    found = set()
    for lang, f in counts.items():
        frequent = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inside = {q for p, a in frequent.items() if len(p) == 3 for q in (p[:2], p[1:]) if 100 * a >= 50 * f[q]}
        ranked = []
        for p, a in frequent.items():
            if p not in inside:
                score, k = min((10**6 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                ranked.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(ranked)[:top], 1):
            found.add((lang, rank, phrase.decode(), -a, left, right, n[lang], -score))
    return found


@pytest.mark.parametrize("capacity", [1_000_000, 20])  # the small summaries must drop phrases and grow
def test_equals_plain_version(spark, capacity):
    rows = made_up_rows()
    got = collocations(frame(spark, rows), least=10, top=25, capacity=capacity).collect()
    want = plain_version(rows, 10, 25)
    assert want and len(got) == len(want) and {tuple(r) for r in got} == want


def test_summary_keeps_all_frequent_keys():
    draw = np.random.default_rng(2)
    keys = draw.zipf(1.3, 200_000).astype(np.uint64)
    summary = Summary(least=50, capacity=300)
    for part in np.array_split(keys, 40):
        summary.add(*np.unique(part, return_counts=True))
    often = {key for key, n in Counter(keys.tolist()).items() if n >= 50}
    assert often <= set(summary.survivors().tolist()) and summary.lowered > 0
    assert summary.capacity <= 2 * len(keys) / 50


def test_no_documents(spark):
    assert collocations(frame(spark, [])).collect() == []


def test_looking_up_digests_takes_little_memory():
    digests = np.arange(3_000_000, dtype=np.uint64) << np.uint64(DIGEST_BITS - FILTER_BITS)
    bits = np.packbits(np.arange(3_000_000) % 3 == 1)
    tracemalloc.start()
    found = marked(bits, digests)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert (found == (np.arange(3_000_000) % 3 == 1)).all()
    assert peak < 8 * len(digests)  # less than the digests themselves


def test_dealing_digests_takes_little_memory():
    digests = np.random.default_rng(4).integers(0, 1 << DIGEST_BITS, 2_000_000, dtype=np.uint64)
    digests[::2] = digests[0]
    want = Counter(digests.tolist())
    width = (1 << FILTER_BITS) // 32
    tracemalloc.start()
    found = Counter()
    for part, keys, counts in dealt_digests(digests, 32, width, 10):
        assert len(keys) == len(counts) * DIGEST_BITS // 8
        first = int.from_bytes(keys[: DIGEST_BITS // 8], "little")
        assert first >> (DIGEST_BITS - FILTER_BITS) >= part * width
        found.update(counts)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found == Counter(min(n, 10) for n in want.values())
    assert peak < 8 * len(digests)  # less than the digests themselves
