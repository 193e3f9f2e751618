"""SentencePiece encoding of whole texts by backtracking, and decoding.

A merge-type (BPE) model joins the best-scored neighbours of a text again and again. The
same ids are found here without merging whole words. From left to right the longest
piece is taken that can stand next to the piece before it, which holds if merging the two
together gives the same two pieces. Where no piece fits, the last one is taken back for a
shorter one, and the position is marked so that it isn't tried again.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from struct import pack

import numpy as np
import pandas as pd
from ahocorasick import Automaton
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from ordlake.llm.tables import hand_over_few_texts

SPACE = "▁"  # stands for a space inside pieces
LATIN = "A-Za-zÀ-ÖØ-öø-ɏ"
WORD = f"{SPACE}*[^{LATIN}{SPACE}]*[{LATIN}]+|{SPACE}*[^{LATIN}{SPACE}]+|{SPACE}+"
KNOWN_WORDS = 1_000_000  # words whose ids a task remembers

ENCODED = "doc_id long, ids binary, decoded string"


class MergeEncoder:
    """Encodes with a merge-type SentencePiece model; texts are normalised by the library."""

    def __init__(self, model: str) -> None:
        self.library = library = SentencePieceProcessor(model_file=model)
        numbers = range(library.get_piece_size())
        self.ids = {
            library.id_to_piece(i): i
            for i in numbers
            if not (library.is_control(i) or library.is_byte(i) or library.is_unknown(i) or library.is_unused(i))
        }
        self.cost = {piece: -library.get_score(i) for piece, i in self.ids.items()}
        self.bytes = [library.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.pieces = Automaton()
        for piece in self.ids:
            self.pieces.add_word(piece, len(piece))
        self.pieces.make_automaton()
        # The longest piece that each piece starts with; a single character always counts.
        self.shorter = {p: next((n for n in range(len(p) - 1, 1, -1) if p[:n] in self.ids), 1) for p in self.ids}
        # Where no piece goes on, a text can be cut into words that are encoded once each.
        cut = not any(re.search(f"[^{SPACE}]{SPACE}|[{LATIN}][^{LATIN}]", piece) for piece in self.ids)
        self.words = re.compile(WORD if cut else "(?s).+")
        self.fit = lru_cache(1 << 20)(self._fit)
        self.built: dict[str, list[tuple[float, str, str]] | None] = {}
        self.known: dict[str, bytes] = {}

    def merges(self, piece: str) -> list[tuple[float, str, str]] | None:
        """The merges that build ``piece``, best score first, then leftmost.

        Each is its cost and the first and last part after it. None if merging the
        characters of ``piece`` ends in several parts.
        """
        if piece not in self.built:
            parts, done = list(piece), []
            while len(parts) > 1:
                cost, i = min((self.cost.get(a + b, np.inf), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
                if cost == np.inf:
                    break
                parts[i : i + 2] = [parts[i] + parts[i + 1]]
                done.append((cost, parts[0], parts[-1]))
            self.built[piece] = done if len(parts) == 1 else None
        return self.built[piece]

    def _fit(self, left: str, right: str) -> bool:
        """Whether merging the characters of both pieces together gives the two pieces again.

        Their merges are repeated in order of cost until one across the border comes first.
        """
        before, after = self.merges(left), self.merges(right)
        if before is None or after is None:
            return False
        last, first, i, j = left[-1], right[0], 0, 0
        while True:
            across = self.cost.get(last + first, np.inf)
            own = before[i][0] if i < len(before) else np.inf
            other = after[j][0] if j < len(after) else np.inf
            if own < np.inf and own <= min(across, other):
                last, i = before[i][2], i + 1
            elif across <= other:
                return across == np.inf
            else:
                first, j = after[j][1], j + 1

    def longest(self, word: str, at: int) -> int:
        """Length of the longest piece at this place; 1 for a character that the model lacks."""
        if at == len(word):
            return 0
        end, length = next(self.pieces.iter_long(word, at), (at, 1))
        return length if end + 1 - length == at else 1

    def split(self, word: str) -> list[str]:
        """The pieces of a word; a character that the model lacks is a piece of its own."""
        found: list[str] = []
        failed = bytearray(len(word) + 1)
        at, length = 0, self.longest(word, 0)
        while at < len(word):
            piece = word[at : at + length]
            if not failed[at + length] and (self.fit(found[-1], piece) if found else self.merges(piece) is not None):
                found.append(piece)
                at += length
                length = self.longest(word, at)
            elif length > 1:
                length = self.shorter[piece]
            else:
                failed[at] = True
                length = len(found.pop())
                at -= length
        return found

    def word_ids(self, word: str) -> bytes:
        """Ids of a word as little-endian unsigned 32-bit integers."""
        ids = self.known.get(word)
        if ids is None:
            numbers: list[int] = []
            for piece in self.split(word):
                own = self.ids.get(piece)
                numbers.extend([own] if own is not None else (self.bytes[b] for b in piece.encode()))
            ids = pack(f"<{len(numbers)}I", *numbers)
            if len(self.known) >= KNOWN_WORDS:
                self.known.clear()
            if len(word) < 64:
                self.known[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """Ids of ``text`` between the begin and end ids."""
        ends = np.array([self.library.bos_id(), self.library.eos_id()], "<u4").tobytes()
        inner = b"".join(map(self.word_ids, self.words.findall(self.library.normalize(text))))
        return ends[:4] + inner + ends[4:]

    def decode(self, ids: bytes) -> str:
        return self.library.decode(np.frombuffer(ids, "<u4").tolist())


@lru_cache(1)
def encoder(model: str) -> MergeEncoder:
    return MergeEncoder(model)


def encode_texts(docs: DataFrame, model: str | None = None) -> DataFrame:
    """Encode the whole texts of ``docs`` (doc_id, text) and decode the ids again.

    ``model`` is a merge-type SentencePiece model with byte fallback, by default
    ``piece_bpe_32k.model`` in the folder that TOKENIZER_DIR names; every executor must
    find it there. Returns doc_id, ids (with begin and end ids, little-endian unsigned
    32-bit) and the decoded text.

    Null texts count as empty and consist of the begin and end ids. Every row gives one row,
    repeated rows and null doc_ids too; an empty table gives none; other columns are ignored.
    """
    hand_over_few_texts(docs.sparkSession)
    path = model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own = encoder(path)
        for batch in batches:
            ids = [own.encode(text or "") for text in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"].astype("Int64"), "ids": ids, "decoded": [own.decode(i) for i in ids]})

    return docs.select("doc_id", "text").mapInPandas(encode, ENCODED)
