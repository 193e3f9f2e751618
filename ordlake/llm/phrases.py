"""Phrases whose words occur together more often than their parts would suggest.

Most n-grams of a corpus are rare, and rare ones needn't be counted. A first pass hands
fixed-width digests of all n-grams to their hash partitions. Each partition keeps a
Misra-Gries summary, so large that every n-gram of the asked frequency survives in it. The
second pass reads the texts again and counts the surviving n-grams exactly.
"""

from __future__ import annotations

import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from ordlake.llm.tables import hand_over_few_texts, settle

DIGEST_BITS = 40  # two n-grams of one digest only cost a needless exact count
FILTER_BITS = 28  # survivors are marked in this many bits of their digests: 32 MB whatever the corpus
COUNTED_WORDS = 4_000_000  # words that a task counts before it hands the counts on
LOOKED_UP_AT_A_TIME = 1 << 18  # digests whose bits are read together; each takes 40 bytes meanwhile
HANDED_ON_AT_ONCE = 500_000  # digests of the first pass that leave a task together
PHRASES_AT_A_TIME = 50_000  # counted phrases that are spelled out and handed on together
CAPACITY = 1_000_000  # n-grams in a summary before it first drops some
PARTS_OF_LANG = 256  # parts of a lang that are ranked apart at first
MOST_PARTITIONS = 20_000  # in a corpus too large for these, summaries grow

# Marks that end a piece of text become line feeds; white space within one becomes a blank.
BREAKS = bytes(10 if b in b".,;:!?\x0A\x0B\x0C\x0D" else 32 if b == 9 else b for b in range(256))
MIX = np.uint64(0x9E3779B97F4A7C15)


def top_bits(mixed: np.ndarray) -> np.ndarray:
    digests = mixed * MIX
    digests >>= np.uint64(64 - DIGEST_BITS)
    return digests


class Numbers(dict):
    """Numbers the words of one language; ``known`` lists the words of all languages."""

    def __init__(self, lang: str, known: list[tuple[str, bytes]]) -> None:
        self.lang, self.known = lang, known

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self.known)
        self.known.append((self.lang, word))
        return number


class Words:
    """The words of some texts as numbers, with the piece of text that each lies in."""

    def __init__(self) -> None:
        self.known: list[tuple[str, bytes]] = []
        self.langs: dict[str, Numbers] = {}
        self.found = array("i")
        self.pieces = array("i")

    def add(self, lang: str, text: str) -> None:
        number = self.langs.setdefault(lang, Numbers(lang, self.known)).__getitem__
        for piece in text.encode().lower().translate(BREAKS).split(b"\n"):
            if words := piece.split():
                self.found.extend(map(number, words))
                self.pieces.append(len(words))

    def digests(self, longest: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For phrases of 1 to ``longest`` words: where they start, and their digests."""
        words = np.frombuffer(self.found, np.int32)
        piece = np.repeat(np.arange(len(self.pieces), dtype=np.int32), self.pieces)
        one = np.array([xxh64_intdigest(word, len(lang)) for lang, word in self.known], np.uint64)
        one ^= np.array([xxh64_intdigest(lang) for lang, _ in self.known], np.uint64)
        starts, mixed = np.arange(len(words), dtype=np.int32), one[words]
        for size in range(1, longest + 1):
            yield starts, top_bits(mixed)
            on = starts + size < len(words)
            on[on] = piece[starts[on]] == piece[starts[on] + size]
            starts, mixed = starts[on], mixed[on]
            mixed ^= mixed >> np.uint64(29)  # in place, like the next steps: these arrays are the largest of a task
            mixed *= MIX
            mixed += one[words[starts + size]]

    def count(self, starts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        """The places of different phrases of ``size`` words among ``starts``, and how often each occurs."""
        words = np.frombuffer(self.found, np.int32)
        same = words[starts].astype(np.int64)
        for i in range(1, size):
            if i > 1:
                same = np.unique(same, return_inverse=True)[1]
            same = same * len(self.known) + words[starts + i]
        _, first, n = np.unique(same, return_index=True, return_counts=True)
        return starts[first], n


def batches_of_words(batches: Iterator[pa.RecordBatch]) -> Iterator[Words]:
    words = Words()
    for batch in batches:
        for lang, text in zip(*(column.to_pylist() for column in batch.columns)):
            words.add(lang, text)
            if len(words.found) >= COUNTED_WORDS:
                yield words
                words = Words()
    if words.found:
        yield words


def total(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys, ascending, and the sums of their counts."""
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else order
    return keys[first], np.add.reduceat(counts, first) if len(keys) else counts


def dealt_digests(digests: np.ndarray, partitions: int, width: int, most: int) -> Iterator[tuple[int, bytes, bytes]]:
    """For each partition that has any: its number, its distinct digests and their counts, ``most`` at most.

    A partition takes ``width`` values of a digest's first bits. ``digests`` are sorted in place and
    packed for one partition at a time, so they need hardly more room than they have.
    """
    digests.sort()
    ends = np.searchsorted(digests, np.arange(1, partitions + 1, dtype=np.uint64) * np.uint64(width << (DIGEST_BITS - FILTER_BITS)))
    for part, (start, end) in enumerate(zip(np.append(0, ends), ends)):
        if start < end:
            own = digests[start:end]
            first = np.flatnonzero(np.append(True, own[1:] != own[:-1]))
            counts = np.minimum(np.diff(first, append=len(own)), most).astype(np.uint8)
            packed = own[first].astype("<u8").view(np.uint8).reshape(-1, 8)[:, : DIGEST_BITS // 8]
            yield part, packed.tobytes(), counts.tobytes()


class Summary:
    """Misra-Gries summary that keeps every key counted ``least`` times or more.

    Where it outgrows its capacity, all counts are lowered until enough keys are gone. They
    are never lowered by ``least`` in all; the capacity grows instead. That takes more than
    1/``least`` of everything counted, so a summary never needs to be larger than this.
    """

    def __init__(self, least: int, capacity: int) -> None:
        self.least, self.capacity, self.lowered = least, capacity, 0
        self.keys, self.counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.waiting: list[tuple[np.ndarray, np.ndarray]] = []

    def add(self, keys: np.ndarray, counts: np.ndarray) -> None:
        self.waiting.append((keys, counts))
        if sum(len(keys) for keys, _ in self.waiting) >= self.capacity:
            self.merge()

    def merge(self) -> None:
        keys, counts = zip((self.keys, self.counts), *self.waiting)
        self.keys, self.counts = total(np.concatenate(keys), np.concatenate(counts))
        self.waiting = []
        while len(self.keys) > self.capacity:
            drop = int(np.partition(self.counts, -self.capacity - 1)[-self.capacity - 1])
            if self.lowered + drop < self.least:
                self.lowered += drop
                stay = self.counts > drop
                self.keys, self.counts = self.keys[stay], self.counts[stay] - drop
            else:
                self.capacity *= 2

    def survivors(self) -> np.ndarray:
        self.merge()
        return self.keys[self.counts + self.lowered >= self.least]


def survivor_filter(texts: DataFrame, least: int, longest: int, partitions: int, capacity: int) -> np.ndarray:
    """Bits of the digests under which an n-gram may occur ``least`` times or more.

    Digests are dealt to partitions by range, so that each makes its own stretch of the
    bits. Only the finished bits, compressed, come to the driver: 32 MB at most.
    """
    width = -(-(1 << FILTER_BITS) // partitions // 8) * 8  # bits of a partition

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["part", "keys", "counts"]
        for words in batches_of_words(batches):
            for _, found in words.digests(longest):
                rows, held = [], 0
                for row in dealt_digests(found, partitions, width, least):
                    rows.append(row)
                    held += len(row[2])
                    if held >= HANDED_ON_AT_ONCE:
                        yield pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*rows)], names)
                        rows, held = [], 0
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*rows)], names)

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, summary = None, Summary(least, capacity)

        def bits() -> Iterator[pa.RecordBatch]:
            if part is not None:
                marks = np.zeros(width, bool)
                marks[(summary.survivors() >> np.uint64(DIGEST_BITS - FILTER_BITS)).astype(np.int64) - part * width] = True
                yield pa.record_batch([pa.array([part], pa.int64()), pa.array([zlib.compress(np.packbits(marks).tobytes())])], names=["part", "bits"])

        for batch in batches:
            for own, keys, counts in (tuple(column[i].as_py() for column in batch.columns) for i in range(len(batch))):
                if own != part:
                    yield from bits()
                    part, summary = own, Summary(least, capacity)
                wide = np.zeros((len(counts), 8), np.uint8)
                wide[:, : DIGEST_BITS // 8] = np.frombuffer(keys, np.uint8).reshape(len(counts), -1)
                summary.add(wide.view("<u8").ravel(), np.frombuffer(counts, np.uint8).astype(np.int64))
        yield from bits()

    dealt = texts.mapInArrow(digests, "part long, keys binary, counts binary").repartition(partitions, "part").sortWithinPartitions("part")
    found = np.zeros(partitions * width // 8, np.uint8)
    for part, bits in dealt.mapInArrow(summarise, "part long, bits binary").collect():
        own = np.frombuffer(zlib.decompress(bits), np.uint8)
        found[part * width // 8 :][: len(own)] = own
    return found


def marked(bits: np.ndarray, digests: np.ndarray) -> np.ndarray:
    """Which of ``digests`` have their bit set in a :func:`survivor_filter`."""
    found = np.empty(len(digests), bool)
    for first in range(0, len(digests), LOOKED_UP_AT_A_TIME):
        at = (digests[first : first + LOOKED_UP_AT_A_TIME] >> np.uint64(DIGEST_BITS - FILTER_BITS)).astype(np.int64)
        found[first : first + len(at)] = (bits[at >> 3] >> (7 - (at & 7)).astype(np.uint8)) & 1
    return found


def frequent_phrases(texts: DataFrame, least: int, longest: int, capacity: int = CAPACITY) -> DataFrame:
    """Exact counts of all phrases of 1 to ``longest`` words that a lang holds ``least`` times or more.

    ``texts`` has lang and text without nulls. Returns lang, size (in words), phrase and a.
    """
    if least > 255:
        raise ValueError("digest counts are held in one byte, so least can be 255 at most")
    # A word and its blank take six bytes or so, and as many phrases start there as have sizes.
    volume = (texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) * longest // 6
    partitions = min(max(8, volume // (least * capacity)), MOST_PARTITIONS)
    marks = texts.sparkSession.sparkContext.broadcast(survivor_filter(texts, least, longest, partitions, capacity))

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words in batches_of_words(batches):
            known, found = words.known, words.found
            for size, (starts, digests) in enumerate(words.digests(longest), 1):
                starts = starts[marked(marks.value, digests)]
                del digests  # counting needs the room
                starts, n = words.count(starts, size)
                for first in range(0, len(starts), PHRASES_AT_A_TIME):
                    own = starts[first : first + PHRASES_AT_A_TIME].tolist()
                    langs = [known[found[start]][0] for start in own]
                    phrases = [b" ".join([known[i][1] for i in found[start : start + size]]) for start in own]
                    yield rows(langs, size, phrases, n[first : first + PHRASES_AT_A_TIME])
            each = np.bincount([list(words.langs).index(lang) for lang, _ in known], np.bincount(words.found), len(words.langs))
            yield rows(list(words.langs), 0, [b""] * len(each), each.astype(np.int64))

    def rows(langs: list[str], size: int, phrases: list[bytes], n: np.ndarray) -> pa.RecordBatch:
        text = pa.array(phrases, pa.binary()).cast(pa.string())
        columns = [pa.array(langs, pa.string()), pa.array(np.full(len(n), size, np.int32)), text, pa.array(n)]
        return pa.RecordBatch.from_arrays(columns, ["lang", "size", "phrase", "n"])

    found = texts.mapInArrow(counts, "lang string, size int, phrase string, n long")
    return found.groupBy("lang", "size", "phrase").agg(F.sum("n").alias("a")).where(F.col("a") >= least)


def collocations(docs: DataFrame, least: int = 10, longest: int = 3, top: int = 2000, absorbed: int = 50, capacity: int = CAPACITY) -> DataFrame:
    """The ``top`` phrases of 2 to ``longest`` words per lang whose parts attract each other most.

    A phrase counts if it occurs ``least`` times or more within pieces of text between
    punctuation marks or line ends. It is cut in two where that lowers its score most: a * a
    / (l * r) in whole millionths, a being its own count and l and r those of its parts.
    A phrase inside a longer one that holds ``absorbed`` percent of its occurrences or
    more is left out. Returns lang, rank, phrase, a, l, r, n (all words of the lang) and score;
    equal scores are ranked by a, then by phrase.

    Only A-Z are lower-cased. A null lang is ``und``, a null text is empty, repeated rows count
    each time, texts of any length are read whole, an empty table gives no rows, and other
    columns are ignored.
    """
    hand_over_few_texts(docs.sparkSession)
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    found = settle(frequent_phrases(texts, least, longest, capacity))
    words = F.split("phrase", " ")
    part = lambda start, length: F.concat_ws(" ", F.slice(words, start, length))

    candidates = found.where("size > 1")
    for size in range(2, longest):
        longer = found.where(F.col("size") > size)
        inside = F.transform(F.sequence(F.lit(1), F.col("size") - size + 1), lambda i: part(i, F.lit(size)))
        longer = longer.select("lang", F.explode(inside).alias("phrase"), F.col("a").alias("of_longer"))
        longer = longer.groupBy("lang", "phrase").agg(F.max("of_longer").alias("of_longer"))
        free = F.coalesce(F.col("of_longer") * 100 < F.col("a") * absorbed, F.lit(True))
        candidates = candidates.join(longer, ["lang", "phrase"], "left").where(free).drop("of_longer")

    cuts = candidates.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size") - 1)))
    cuts = cuts.withColumn("left", part(F.lit(1), F.col("k"))).withColumn("right", part(F.col("k") + 1, F.col("size")))
    for side, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(found.select("lang", F.col("phrase").alias(side), F.col("a").alias(name)), ["lang", side])
    a, l, r = (F.col(c).cast("decimal(19,0)") for c in ("a", "l", "r"))
    cuts = cuts.withColumn("score", F.call_function("div", a * a * F.lit(1_000_000), l * r))
    weakest = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    # A lang may have most phrases, so each of its parts is cut to ``top`` before they meet in one task.
    best = weakest.withColumn("dealt", F.pmod(F.xxhash64("phrase"), F.lit(PARTS_OF_LANG)))
    for group in (["lang", "dealt"], ["lang"]):
        order = Window.partitionBy(*group).orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
        best = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    n = found.where("size = 0").select("lang", F.col("a").alias("n"))
    return best.join(n, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
