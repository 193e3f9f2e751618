import os
import random

import numpy as np
from sentencepiece import SentencePieceProcessor

from ordlake.llm.pieces import MergeEncoder, encode_texts

TEXTS = [(1, "Some plain words, and some more."), (2, ""), (None, None), (3, "  naïve\tcafé 你好 😀\r\n\n▁x \x00"), (3, "twice"), (3, "twice"), (4, " a" * 50_000)]


def model():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_ids_and_text_are_those_of_the_library(docs):
    library = SentencePieceProcessor(model_file=model())
    want = []
    for doc_id, text in TEXTS:
        ids = library.encode(text or "", add_bos=True, add_eos=True)
        want.append((doc_id, np.array(ids, "<u4").tobytes(), library.decode(ids)))
    got = [(r.doc_id, bytes(r.ids), r.decoded) for r in encode_texts(docs(TEXTS)).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_random_strings():
    own, draw = MergeEncoder(model()), random.Random(5)
    for letters in ("ab c  ", " ▁a\t\n", "aeioutrsn ", "日本語 a漢字", "0123456789.,;- ", "=-_/ <>{}()\n    ", "é ñß😀a"):
        for _ in range(500):
            text = "".join(draw.choice(letters) for _ in range(draw.randint(0, 60)))
            assert np.frombuffer(own.encode(text), "<u4").tolist() == own.library.encode(text, add_bos=True, add_eos=True)


def test_no_documents(docs):
    assert encode_texts(docs([])).collect() == []
