import os

import numpy as np
from tokenizers import Tokenizer

from ordlake.llm.packing import TIERS, pack_documents

TEXTS = [(i, f"Some words, number {i}! " * (i % 90)) for i in range(150)] + [
    (None, None), (500, ""), (3, "again"), (501, "naïve café 你好 <|endoftext|>\n\n  x"), (502, "long " * 30_000),
]


def tokens(texts):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return sorted([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1] for _, text in texts)


def test_every_token_lies_in_one_full_window(docs):
    rows = pack_documents(docs(TEXTS).coalesce(1)).toPandas()
    pieces, windows = {}, {}
    for r in rows.sort_values("start").itertuples():
        assert len(r.tokens) == 4 * r.length
        key = -1 if r.doc_id != r.doc_id else (r.doc_id, r.doc_tokens)
        pieces.setdefault(key, []).extend(np.frombuffer(r.tokens, "<u4").tolist())
    assert sorted(pieces.values()) == tokens(TEXTS)
    for r in rows.sort_values("offset").itertuples():
        assert windows.setdefault(r.sequence_id, 0) == r.offset
        windows[r.sequence_id] += r.length
    assert sum(length not in TIERS for length in windows.values()) <= 1
    assert {256, 2048} <= set(windows.values())


def test_step_groups_have_equal_tokens(docs):
    rows = pack_documents(docs(TEXTS).coalesce(1), step_tokens=8192).toPandas()
    sizes = rows.groupby("step_group")["length"].sum()
    assert len(sizes) > 3 and sizes.max() - sizes.min() <= 2048


def test_no_documents(docs):
    assert pack_documents(docs([])).collect() == []
