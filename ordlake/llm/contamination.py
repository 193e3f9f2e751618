"""Benchmark passages in a corpus, exact or edited.

Texts and benchmark items are word sequences. A window of an item's length is a leak
of the item when few word edits turn one into the other. Candidates come from
locality-sensitive hashing: a CGK embedding walks over a sequence, repeating or leaving
each word by shared random bits, and so turns edit distance into Hamming distance; windows
and items that agree at a few sampled positions of the walk meet in a hash table. Many
walks and samples make it all but certain that a leak meets its item. An exact edit
distance then decides.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordlake.llm.tables import hand_over_few_texts

WORD = re.compile(r"\w+")
SHORTEST = 5  # words of an item that is worth hashing; shorter ones allow no edit and are compared word by word
PADDING = 0  # word number after a sequence's end
UNKNOWN = 1  # word number of all words that no item has
WALKS = 8
TABLES = 6  # hash tables for each walk
SAMPLED = 3  # positions of the walk that make a hash
ANCHORS = 3  # of an item's rarest words that a window must share to be hashed
MOST_WORDS = 2_000_000  # of benchmark text searched for in one pass
WINDOWS = 20_000  # hashed at a time
FEW_HITS = 50
PAIRS = 20_000  # of windows and items compared at a time


@dataclass(frozen=True)
class Items:
    """Benchmark items prepared for search."""

    ids: list
    edits: np.ndarray  # most edits allowed
    lengths: np.ndarray
    words: np.ndarray  # a row of word numbers per item, padded
    numbers: dict[str, int]
    anchors: dict[str, list[tuple[int, int]]]  # word -> (item, place in it)
    hashes: pd.DataFrame  # key, item
    short: dict[str, list[tuple[list[str], int]]]  # first word -> (words, item) of items too short to hash


def embed(words: np.ndarray, walk: int, symbols: int) -> np.ndarray:
    """CGK embedding of each padded row: three steps per word, each staying or moving on by a random bit."""
    steps = 3 * words.shape[1]
    moves = np.random.default_rng(walk).integers(0, 2, size=(steps, symbols), dtype=np.int8)
    padded = np.pad(words, ((0, 0), (0, 1)), constant_values=PADDING)
    row, at = np.arange(len(words)), np.zeros(len(words), dtype=np.int64)
    result = np.empty((len(words), steps), dtype=np.int64)
    for step in range(steps):
        result[:, step] = padded[row, at]
        at = np.minimum(at + moves[step, result[:, step]], words.shape[1])
    return result


def hash_keys(words: np.ndarray, lengths: np.ndarray, symbols: int) -> np.ndarray:
    """One column of hash keys per walk and table, from positions within twice the sequence's length."""
    columns = []
    for walk in range(WALKS):
        embedded = embed(words, walk, symbols)
        random = np.random.default_rng(WALKS + walk)
        for table in range(TABLES):
            at = (random.random(SAMPLED) * 2 * lengths[:, None]).astype(np.int64)
            key = lengths.astype(np.uint64) * np.uint64(WALKS * TABLES) + np.uint64(walk * TABLES + table)
            for symbol in np.take_along_axis(embedded, at, axis=1).T:
                key = key * np.uint64(0x9E3779B97F4A7C15) + symbol.astype(np.uint64)
            columns.append(key)
    return np.column_stack(columns)


def closest_prefix(items: np.ndarray, lengths: np.ndarray, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Least word edits that turn each item into a beginning of the text in the same row.

    Returns the edits and the number of words of that beginning.
    """
    column = np.arange(texts.shape[1] + 1)
    row = np.tile(column, (len(items), 1))
    edits, ends = np.zeros((2, len(items)), dtype=np.int64)
    for i in range(items.shape[1]):
        kept = np.minimum(row[:, 1:] + 1, row[:, :-1] + (items[:, i : i + 1] != texts))
        row = np.column_stack([row[:, :1] + 1, kept])
        row = np.minimum.accumulate(row - column, axis=1) + column
        done = lengths == i + 1
        edits[done], ends[done] = row[done].min(axis=1), row[done].argmin(axis=1)
    return edits, ends


def prepare(ids: list, texts: list[str], similarity: float) -> Items:
    """Index benchmark texts; those without a word are left out."""
    every = sorted(((i, words) for i, text in zip(ids, texts) if (words := WORD.findall(text.lower()))), key=lambda item: len(item[1]) < SHORTEST)
    split = [(i, words) for i, words in every if len(words) >= SHORTEST]
    short = defaultdict(list)
    for item, (_, words) in enumerate(every[len(split) :], len(split)):
        short[words[0]].append((words, item))
    counts = Counter(word for _, words in split for word in words)
    numbers = {word: n for n, word in enumerate(sorted(counts), UNKNOWN + 1)}
    lengths = np.array([len(words) for _, words in split], dtype=np.int64)
    edits = np.floor((1 - similarity) * lengths + 1e-9).astype(np.int64)
    matrix = np.full((len(split), max(lengths, default=1)), PADDING, dtype=np.int64)
    anchors = defaultdict(list)
    for item, (_, words) in enumerate(split):
        matrix[item, : len(words)] = [numbers[word] for word in words]
        rarest = sorted(range(len(words)), key=lambda i: (counts[words[i]], -len(words[i]), i))
        # each edit spoils one of the item's words at most, so ANCHORS of these are left in any leak
        for place in rarest[: edits[item] + ANCHORS]:
            anchors[words[place]].append((item, place))
    keys = hash_keys(matrix, lengths, len(numbers) + 2)
    hashes = pd.DataFrame({"key": keys.ravel(), "item": np.repeat(np.arange(len(split)), keys.shape[1])})
    return Items([i for i, _ in every], edits, lengths, matrix, numbers, dict(anchors), hashes.drop_duplicates(), dict(short))


def windows_near_anchors(words: list[str], items: Items) -> dict[int, np.ndarray]:
    """For each item length, where windows start that share enough rare words with an item of that length."""
    places = defaultdict(list)
    for at, word in enumerate(words):
        if word in items.anchors:
            places[word].append(at)
    shared = defaultdict(list)
    for word, found in places.items():
        for item, place in items.anchors[word]:
            shared[item].append((found, place))
    starts = defaultdict(list)
    for item, anchors in shared.items():
        hits = sum(len(found) for found, _ in anchors)
        if hits >= ANCHORS:
            if hits <= FEW_HITS:  # mostly chance, which plain lists rule out sooner
                places_hit = sorted(at - place for found, place in anchors for at in found)
                if not any(last - first <= 2 * items.edits[item] for first, last in zip(places_hit, places_hit[ANCHORS - 1 :])):
                    continue
            found = np.sort(np.concatenate([np.array(found) - place for found, place in anchors]))
            first, last, edits = found[: 1 - ANCHORS], found[ANCHORS - 1 :], int(items.edits[item])
            together = last - first <= 2 * edits
            if not together.any():
                continue
            # Windows start from last - edits to first + edits: count up where such a stretch begins, down behind it.
            steps = np.zeros(len(words) + 1, dtype=np.int64)
            begins, ends = np.clip(last[together] - edits, 0, len(words)), np.clip(first[together] + edits + 1, 0, len(words))
            np.add.at(steps, begins, 1)
            np.add.at(steps, np.maximum(begins, ends), -1)
            starts[int(items.lengths[item])].append(np.flatnonzero(np.cumsum(steps[:-1])))
    return {length: np.unique(np.concatenate(own)) for length, own in starts.items()}


def short_leaks(words: list[str], items: Items) -> Iterator[tuple[int, int, int]]:
    """(item, first word, number of words) where an item too short to hash first occurs."""
    seen = set()
    for at, word in enumerate(words if items.short else ()):
        for own, item in items.short.get(word, ()):
            if item not in seen and words[at : at + len(own)] == own:
                seen.add(item)
                yield item, at, len(own)


def find_leaks(texts: list[str | None], items: Items) -> pd.DataFrame:
    """The closest window of each text to each item that it leaks.

    Columns: row (place in ``texts``), item, start and end (in code points), edits.
    """
    best: dict[tuple[int, int], tuple[int, int, int]] = {}  # (row, item) -> edits, first word, number of words
    width = items.words.shape[1] + int(items.edits.max(initial=0))
    # Texts with windows stand in one array of word numbers, each followed by padding.
    known, rows, begins, starts, lengths, end = [], [], [], [], [], 0
    for row, text in enumerate(texts):
        words = WORD.findall((text or "").lower())
        for item, at, n in short_leaks(words, items):
            best[row, item] = 0, at, n
        if windows := windows_near_anchors(words, items):
            rows.append(row), begins.append(end)
            for length, own in windows.items():
                starts.append(own + end), lengths.append(np.full(len(own), length))
            known.append(np.array([*(items.numbers.get(word, UNKNOWN) for word in words), *[PADDING] * width]))
            end += len(known[-1])
    if known:
        from_each = np.lib.stride_tricks.sliding_window_view(np.concatenate(known), width)
        starts, lengths = np.concatenate(starts), np.concatenate(lengths)
        order = np.argsort(starts, kind="stable")
        for block in np.split(order, range(WINDOWS, len(order), WINDOWS)):
            compare_windows(from_each, starts[block], lengths[block], items, np.array(rows), np.array(begins), best)
    places = []
    for row, own in groupby(sorted(best), key=lambda leak: leak[0]):
        spans = [match.span() for match in WORD.finditer(texts[row].lower())]
        for _, item in own:
            edits, at, n = best[row, item]
            places.append((row, item, spans[at][0], spans[min(at + n, len(spans)) - 1][1], edits))
    return pd.DataFrame(places, columns=["row", "item", "start", "end", "edits"], dtype="int64")


def compare_windows(from_each: np.ndarray, starts: np.ndarray, lengths: np.ndarray, items: Items, rows: np.ndarray, begins: np.ndarray, best: dict) -> None:
    """Hash windows, compare them with the items they meet, and keep the closest in ``best``."""
    # Of windows that a text repeats, the first is enough.
    factors = np.random.default_rng(0).integers(1 << 62, size=from_each.shape[1] + 2, dtype=np.int64)
    text = np.searchsorted(begins, starts, side="right")
    _, first = np.unique(from_each[starts] @ factors[2:] + lengths * factors[0] + text * factors[1], return_index=True)
    starts, lengths = starts[np.sort(first)], lengths[np.sort(first)]
    sized = np.where(np.arange(items.words.shape[1]) < lengths[:, None], from_each[starts, : items.words.shape[1]], PADDING)
    keys = hash_keys(sized, lengths, len(items.numbers) + 2)
    met = pd.DataFrame({"key": keys.ravel(), "start": np.repeat(starts, keys.shape[1])}).merge(items.hashes, on="key")
    met = met[["start", "item"]].drop_duplicates().sort_values(["start", "item"])
    text = np.searchsorted(begins, met["start"], side="right") - 1
    met["row"], met["at"] = rows[text], met["start"] - begins[text]
    for first in range(0, len(met), PAIRS):
        pairs = met.iloc[first : first + PAIRS]
        # An exact copy can't be bettered, so that text and item are done.
        pairs = pairs[[best.get(pair, (1,))[0] > 0 for pair in zip(pairs["row"], pairs["item"])]]
        item = pairs["item"].to_numpy()
        edits, words = closest_prefix(items.words[item], items.lengths[item], from_each[pairs["start"]])
        for row, item, at, edit, n in zip(pairs["row"], item, pairs["at"], edits, words):
            if edit <= items.edits[item]:
                best[row, item] = min(best.get((row, item), (edit, at, n)), (edit, at, n))


def benchmark_passes(benchmark: DataFrame, similarity: float) -> Iterator[Broadcast]:
    """The benchmark in parts small enough to broadcast, each prepared for search."""
    hand_over_few_texts(benchmark.sparkSession)
    texts = benchmark.where("text is not null").select("item_id", "text")
    words = texts.agg(F.sum(F.length("text") / 5)).first()[0] or 0
    parts = int(words // MOST_WORDS) + 1
    for part in range(parts):
        own = texts.where(F.pmod(F.xxhash64("text"), F.lit(parts)) == part).collect()
        yield benchmark.sparkSession.sparkContext.broadcast(prepare([r[0] for r in own], [r[1] for r in own], similarity))


def leaked_passages(docs: DataFrame, benchmark: DataFrame, similarity: float = 0.8) -> DataFrame:
    """Where documents hold a passage of ``benchmark`` (item_id, text), whole or slightly edited.

    A window of an item's length counts when at most ``1 - similarity`` of its words
    must be edited. Returns doc_id, item_id, start and end of the closest window in code
    points, and its edits; one row per document and item. Case and punctuation don't matter.

    Null and empty texts leak nothing, nor do items without a word. Items of under five words
    count where all their words stand in a row. Repeated rows and
    repeated items are reported each; other columns are ignored. A benchmark too large to
    broadcast is searched for in several passes.
    """

    def searched(items: Broadcast) -> DataFrame:
        def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                found = find_leaks(batch["text"].tolist(), items.value)
                ids = pd.Series([items.value.ids[i] for i in found["item"]], dtype="Int64")
                doc_ids = batch["doc_id"].astype("Int64").iloc[found["row"]].reset_index(drop=True)
                yield pd.DataFrame({"doc_id": doc_ids, "item_id": ids, "start": found["start"], "end": found["end"], "edits": found["edits"]})

        return docs.select("doc_id", "text").mapInPandas(search, "doc_id long, item_id long, start long, end long, edits long")

    first, *others = map(searched, benchmark_passes(benchmark, similarity))
    for other in others:
        first = first.unionByName(other)
    return first


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, similarity: float = 0.8) -> DataFrame:
    """The rows of ``docs`` that hold no passage of ``benchmark``, all columns unchanged."""

    def clean(items: Broadcast):
        @F.pandas_udf("boolean")
        def free(texts: pd.Series) -> pd.Series:
            leaks = set(find_leaks(texts.tolist(), items.value)["row"])
            return pd.Series([row not in leaks for row in range(len(texts))])

        return free("text")

    for items in benchmark_passes(benchmark, similarity):
        docs = docs.where(clean(items))
    return docs
