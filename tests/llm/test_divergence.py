import random
import re
from collections import Counter, defaultdict

import pytest

from ordlake.llm.divergence import source_divergence

SCHEMA = "doc_id long, text string, lang string, source string, term string, n string, digest string"


def frame(spark, rows):
    return spark.createDataFrame([(i, *row, "x", "y", "z") for i, row in enumerate(rows)], SCHEMA)


def made_up_rows():
    draw = random.Random(3)
    words = ["Alpha", "beta", "été", "ÉTÉ", "gamma9delta", "o'clock", "zeta", "eta", "THETA", "rare"]
    rows = [
        (" ".join(draw.choice(words[: 4 + s * 2]) for _ in range(draw.randint(1, 30))), lang, source)
        for lang in ("en", "de", None)
        for s, source in enumerate(("a", "b", "", "c"))
        for _ in range(12)
    ]
    return rows + [(None, "en", "quiet"), ("", "fr", "a"), ("seldom", "fr", None), ("tie tie " * 9, "en", "a"), ("long " * 40_000, "de", "b")] + rows[:5]


def plain_version(rows, least, top):
    upper = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    counts, docs = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        terms = [t.translate(upper) for t in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        counts[lang or "", source or ""].update(terms)
        docs[lang or ""].update(set(terms))
    found = set()
    for lang in docs:
        kept = [t for t, n in docs[lang].items() if n >= least]
        groups = {source: n for (own, source), n in counts.items() if own == lang}
        everywhere = sum(groups.values(), Counter())

        def shares(n):
            total = sum(n[t] for t in kept)
            return {t: 1 + 10**9 * (n[t] + 2) // (total + 2 * len(kept)) for t in kept}

        p, q = {source: shares(n) for source, n in groups.items()}, shares(everywhere)
        apart = lambda x, y: (x - y) ** 2 // (x + y)
        for source, own in p.items():
            pairs = [(-sum(apart(own[t], p[o][t]) for t in kept), o.encode()) for o in p if o != source]
            terms = [(-apart(own[t], q[t]), t.encode()) for t in kept if groups[source][t] and own[t] > q[t]]
            for part, items in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                found |= {(lang, source, part, item.decode(), -value, rank) for rank, (value, item) in enumerate(items, 1)}
    return found


@pytest.mark.parametrize("digest_bits", [64, 2])  # with 2 bits terms share digests and must be parted
def test_equals_plain_version(spark, digest_bits):
    rows = made_up_rows()
    got = source_divergence(frame(spark, rows), least_docs=10, top=3, digest_bits=digest_bits).collect()
    want = plain_version(rows, 10, 3)
    assert len(got) == len(want) and {tuple(r) for r in got} == want


def test_no_documents(spark):
    assert source_divergence(frame(spark, [])).collect() == []
