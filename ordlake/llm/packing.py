"""Packing tokenised documents into training windows of several lengths.

Documents are routed by length to context-size tiers (by default 256, 512, 1024
and 2048 tokens) and each tier is packed into windows of its own size, so short
documents don't attend across long windows. Gaps in long windows are filled from
shorter tiers; the last piece is cut where the window ends, so that windows are
full. Full windows are then dealt into step groups of equal token counts and like
attention cost.

Each Spark partition packs its own documents in one pass as it tokenises them.
There is no shuffle, and at most one window of a partition stays unfilled.
"""

from __future__ import annotations

import heapq
import json
import os
from bisect import bisect_right, insort
from collections import deque
from collections.abc import Iterator
from functools import cache, partial

import numpy as np
import pandas as pd
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame

from ordlake.llm.tables import hand_over_few_texts

TIERS = (256, 512, 1024, 2048)
END_OF_TEXT = 1  # id that ends each document
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
CHUNK_TOKENS = 4_000_000  # tokens packed at a time, which bounds a task's memory

PIECES = (
    "doc_id long, start long, length long, tokens binary, doc_tokens long, "
    "sequence_id long, offset long, tier int, step_group long"
)


@cache
def byte_level_encoding(path: str) -> tiktoken.Encoding:
    """Encoder for the byte-level BPE vocabulary in a ``tokenizers`` JSON file.

    Gives the ids that the ``tokenizers`` library gives for the file, several times
    faster. Such a file writes each byte as a printable character: printable Latin-1
    bytes as themselves, the others as the characters from U+0100 on.
    """
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    special = {token["content"]: token["id"] for token in content.get("added_tokens", [])}
    printable = [b for b in range(256) if 0x21 <= b <= 0x7E or 0xA1 <= b <= 0xAC or b >= 0xAE]
    others = (b for b in range(256) if b not in set(printable))
    byte = {chr(b): b for b in printable} | {chr(0x100 + i): b for i, b in enumerate(others)}
    ranks = {bytes(byte[c] for c in token): i for token, i in content["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding(os.path.basename(path), pat_str=WORDS, mergeable_ranks=ranks, special_tokens=special)


class Packer:
    """Packs pieces (document number, start, length) into windows of the tiers."""

    def __init__(self, tiers: tuple[int, ...]) -> None:
        self.tiers = tiers
        self.windows: list[tuple[int, list[tuple]]] = []
        self.waiting: dict[int, deque] = {}  # pieces by length
        self.lengths: list[int] = []  # lengths that have waiting pieces, ascending

    def add(self, doc: object, length: int) -> None:
        """Cut whole longest windows off a document; its rest waits for its tier."""
        longest, start = self.tiers[-1], 0
        while length - start >= longest:
            self.windows.append((longest, [(doc, start, longest)]))
            start += longest
        if length > start:
            self._wait((doc, start, length - start))

    def _wait(self, piece: tuple) -> None:
        if piece[2] not in self.waiting:
            self.waiting[piece[2]] = deque()
            insort(self.lengths, piece[2])
        self.waiting[piece[2]].append(piece)

    def _take(self, at: int) -> tuple:
        length = self.lengths[at]
        pieces = self.waiting[length]
        piece = pieces.popleft()
        if not pieces:
            del self.waiting[length], self.lengths[at]
        return piece

    def pack(self, last: bool) -> None:
        """Fill windows of each tier, longest first, while pieces of that tier wait.

        Pieces too few to fill a window wait for more documents. ``last`` packs them
        too: into ever smaller windows, then one window that stays unfilled.
        """
        total = sum(length * len(self.waiting[length]) for length in self.lengths)
        for tier, below in zip(self.tiers[::-1], (*self.tiers[-2::-1], 0)):
            while total >= tier and self.lengths[-1] > below:
                self.windows.append((tier, self._fill(tier)))
                total -= tier
        for tier in self.tiers[::-1] if last else ():
            while total >= tier:
                self.windows.append((tier, self._fill(tier)))
                total -= tier
        if last and total:
            self.windows.append((self.tiers[-1], self._fill(total)))

    def _fill(self, room: int) -> list[tuple]:
        """Take the longest pieces that fit; cut the shortest one where none does."""
        window = []
        while room:
            fits = bisect_right(self.lengths, room)
            doc, start, length = self._take(fits - 1 if fits else 0)
            if length > room:
                self._wait((doc, start + room, length - room))
                length = room
            window.append((doc, start, length))
            room -= length
        return window


def balance(windows: list[tuple[int, list[tuple]]], step_tokens: int) -> list[int]:
    """Step group of each window: equal tokens, then like attention cost.

    Long and costly windows are dealt first, each to the group with the fewest
    tokens and, among those, the least cost (sum of squared piece lengths).
    """
    cost = [sum(length * length for _, _, length in pieces) for _, pieces in windows]
    groups = [(0, 0, g) for g in range(max(1, round(sum(size for size, _ in windows) / step_tokens)))]
    chosen = [0] * len(windows)
    for i in sorted(range(len(windows)), key=lambda i: (-windows[i][0], -cost[i], i)):
        tokens, spent, group = groups[0]
        chosen[i] = group
        heapq.heapreplace(groups, (tokens + windows[i][0], spent + cost[i], group))
    return chosen


def pack_documents(
    docs: DataFrame,
    tokenizer: str | None = None,
    tiers: tuple[int, ...] = TIERS,
    step_tokens: int = 64 * 2048,
) -> DataFrame:
    """Tokenise ``docs`` (doc_id, text) and pack every token into one window.

    ``tokenizer`` is a byte-level BPE file of the ``tokenizers`` library, by default
    ``byte_bpe_50k.json`` in the folder that TOKENIZER_DIR names; every executor
    must find it there. A window is a sequence_id; its pieces lie side by side from
    offset 0. Returned per piece: doc_id, start and length in the document's ids, the
    ids themselves (tokens, little-endian unsigned 32-bit), the document's token
    count, the window's tier and its step_group.

    Null and empty texts consist of the end-of-text id alone. Rows that repeat are
    packed each for itself; a null doc_id stays null; an empty table gives no rows;
    other columns are ignored.
    """
    hand_over_few_texts(docs.sparkSession)
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = partial(byte_level_encoding(path).encode, allowed_special="all")
        base = TaskContext.get().partitionId() << 33
        packer, ids, made, groups, tokens = Packer(tiers), {}, 0, 0, 0

        def finished(last: bool) -> pd.DataFrame:
            nonlocal made, groups, tokens
            packer.pack(last)
            chosen = balance(packer.windows, step_tokens)
            rows = []
            for number, (group, (tier, pieces)) in enumerate(zip(chosen, packer.windows), made):
                offset = 0
                for doc, start, length in pieces:
                    doc_id, own = ids[doc]
                    rows.append((doc_id, start, length, own[start : start + length].tobytes(), len(own), base + number, offset, tier, base + groups + group))
                    offset += length
            made, groups, tokens = made + len(packer.windows), groups + max(chosen, default=-1) + 1, 0
            packer.windows = []
            waiting = {piece[0] for pieces in packer.waiting.values() for piece in pieces}
            for doc in [doc for doc in ids if doc not in waiting]:
                del ids[doc]
            return pd.DataFrame(rows, columns=[c.split()[0] for c in PIECES.split(", ")])

        count = 0
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                own = np.array([*encode(text or ""), END_OF_TEXT], dtype="<u4")
                ids[count] = (None if pd.isna(doc_id) else int(doc_id), own)
                packer.add(count, len(own))
                count, tokens = count + 1, tokens + len(own)
                if tokens >= CHUNK_TOKENS:
                    yield finished(last=False)
        yield finished(last=True)

    return docs.select("doc_id", "text").mapInPandas(pack, PIECES)
