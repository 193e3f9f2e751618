import re
import time

from ordlake.llm.credentials import find_secrets, listed, redact_secrets, trigram_query

# All credentials here are made up for the tests.
KEY = "AKIA" + "B" * 16
HEX = "0123456789abcdef" * 2
TEXTS = [
    (1, f'é😀 Token = "{HEX}" and {KEY}.'), (2, "secret=token: abcdefgh"), (3, "password: short"), (4, "password: longer PASSWD='x/y+z=1'"),
    (5, None), (6, ""), (7, f"{KEY[:-1]} AKIA{KEY}"), (8, HEX[:23] + "g" + HEX), (None, "api_key:123456 apikey=1234567"), (9, "word " * 50_000 + KEY),
    (9, "word " * 50_000 + KEY), (10, "xoxb-" + "1" * 12 + " -----BEGIN RSA PRIVATE KEY-----"), (11, "token==abcdef"),
]
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)


def plain_spans(text):
    text = text or ""
    found = [(m.start(), 0, "assign", m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [(m.start(), 1, "access", m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    found += [(m.start(), 2, "hex", m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return [f"{kind}:{start}:{end}" for start, _, kind, end in sorted(found)]


def test_spans_equal_a_plain_scan(docs):
    rows = find_secrets(docs(TEXTS)).select("doc_id", listed("secrets").alias("spans")).collect()
    basic = lambda spans: [s for s in spans.split(",") if re.match("assign|access|hex", s)]
    assert sorted((str(r["doc_id"]), basic(r["spans"])) for r in rows) == sorted((str(i), plain_spans(text)) for i, text in TEXTS)
    assert {r["doc_id"]: r["spans"] for r in rows}[10] == "slack:0:17,private_key:18:49"


def test_redaction_leaves_the_rest(docs):
    source = docs(TEXTS)
    clean = redact_secrets(source)
    assert clean.columns == source.columns and clean.count() == len(TEXTS)
    texts = {r["doc_id"]: r["text"] for r in clean.collect()}
    assert texts[1] == 'é😀 [SECRET]" and [SECRET].' and texts[3] == "password: short" and texts[5] is None
    assert all(r["secrets"] == [] for r in find_secrets(clean).collect())


def test_time_grows_with_the_number_of_secrets(docs):
    def seconds(n):
        text = "".join(f"{i:040x}  file{i}\n" for i in range(n))
        started = time.perf_counter()
        clean = redact_secrets(docs([(1, text)])).first()["text"]
        assert clean == "".join(f"[SECRET]  file{i}\n" for i in range(n))
        return time.perf_counter() - started

    seconds(10)
    assert seconds(32_000) < 8 * seconds(8_000) + 2


def test_no_documents(docs):
    assert find_secrets(docs([])).collect() == [] and redact_secrets(docs([])).collect() == []


def test_trigram_queries_hold_for_every_match():
    assert trigram_query("[0-9a-f]{24,}") == [] and trigram_query("ab|xyz") == []
    assert trigram_query("api_?key") == [frozenset({"api", "pi_", "i_k", "_ke", "key"}), frozenset({"api", "pik", "ike", "key"})]
    assert trigram_query("(?:AbCd)+x*EFG") == [frozenset({"abc", "bcd", "efg"})]
