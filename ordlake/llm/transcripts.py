"""Recovering who speaks in plain-text chat transcripts.

Transcripts mark speakers in many ways, or not at all. A hidden Markov model reads a
transcript line by line: its states say which role speaks and whether the line opens a
turn, its observations are the line's speaker marker and shape. The most likely sequence
of states (Viterbi) gives the turns, which are then written in one canonical form.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROLES = ("system", "user", "assistant")
STATES = 2 * len(ROLES)  # role r opens a turn in state 2r and goes on in state 2r + 1

#: Names under which transcripts let each role speak.
NAMES = {
    "system": ("system", "instructions", "context", "prompt"),
    "user": ("user", "human", "customer", "question", "q", "me", "you"),
    "assistant": ("assistant", "ai", "bot", "agent", "answer", "a", "model"),
}
ROLE_OF = {name: role for role, (_, names) in enumerate(NAMES.items(), 1) for name in names}
MARKER = re.compile(r"^\s*(?:[*#>\[(<|]+\s*)?(\w{1,20})\s*(?:[\])|>*]+\s*:?|:)[*|>]*\s*")
SIZES = (5, 2, 2, 4)  # values of each feature


def split_marker(line: str) -> tuple[int, int]:
    """(feature, length) of a line's speaker marker: none 0, one of the roles 1-3, another name 4.

    A single letter speaks only with a colon; ``A)`` and ``[b]`` number a list.
    """
    found = MARKER.match(line)
    if not found or len(found[1]) == 1 and ":" not in found[0]:
        return 0, 0
    return ROLE_OF.get(found[1].lower(), 4), found.end()


def observe(lines: list[str]) -> np.ndarray:
    """Per line: speaker marker, whether a blank line comes before, a question, a length class."""
    seen, blank = np.zeros((len(lines), len(SIZES)), dtype=np.int64), 1
    for i, line in enumerate(lines):
        bare = line.strip()
        seen[i] = split_marker(line)[0], blank, bare.endswith("?"), min(3, len(bare.split()) // 4 + (bare != ""))
        blank = int(not bare)
    return seen


@dataclass(frozen=True)
class SpeakerModel:
    """Log probabilities of first states, of changes and of each feature's values by state."""

    first: np.ndarray
    change: np.ndarray
    shows: tuple[np.ndarray, ...]

    def states(self, lines: list[str]) -> np.ndarray:
        """Most likely states of the lines."""
        seen = observe(lines)
        fit = sum(shows[:, seen[:, f]].T for f, shows in enumerate(self.shows))
        back, score = np.zeros(fit.shape, dtype=np.int64), self.first + fit[0]
        for i in range(1, len(lines)):
            ways = score[:, None] + self.change
            back[i] = ways.argmax(axis=0)
            score = ways.max(axis=0) + fit[i]
        path = [int(score.argmax())]
        for i in range(len(lines) - 1, 0, -1):
            path.append(int(back[i, path[-1]]))
        return np.array(path[::-1])

    def turns(self, text: str | None) -> list[tuple[str, str]]:
        """(role, text) of each turn. Blank text has no turns.

        A marker is taken off only if it names the role that speaks; ``Note:`` is text.
        """
        if not text or not text.strip():
            return []
        lines, turns = text.split("\n"), []
        for line, state in zip(lines, self.states(lines)):
            role = ROLES[state // 2]
            if not turns or state % 2 == 0 or turns[-1][0] != role:
                known, end = split_marker(line)
                turns.append((role, [line[end:] if known == state // 2 + 1 else line]))
            else:
                turns[-1][1].append(line)
        return [(role, "\n".join(own).strip()) for role, own in turns]


def fit_speakers(texts: list[str], openings: list[list[str | None]]) -> SpeakerModel:
    """Count a model from transcripts whose turns are known.

    ``openings`` has, for each line of a text, the role whose turn begins there, else null.
    Every count starts at a small value, so that nothing is impossible; the roles' usual
    names count as evidence from the start.
    """
    first, change = np.full(STATES, 0.1), np.full((STATES, STATES), 0.1)
    shows = [np.full((STATES, size), 0.5) for size in SIZES]
    for role in range(len(ROLES)):
        shows[0][2 * role, role + 1] += 5
        shows[0][2 * role + 1, 0] += 20
        first[2 * role] += 1
        change[:, 2 * role + 1] = 1e-6  # a turn goes on only in the role that opened it
        change[[2 * role, 2 * role + 1], 2 * role + 1] = 1
    for text, opened in zip(texts, openings):
        state, before = 0, None
        for seen, role in zip(observe(text.split("\n")), opened):
            state = 2 * ROLES.index(role) if role in ROLES else state | 1
            for f, value in enumerate(seen):
                shows[f][state, value] += 1
            if before is None:
                first[state] += 1
            else:
                change[before, state] += 1
            before = state
    # How long turns last and what their further lines look like is the same for all roles, so
    # that a long turn doesn't drift to the role with the longest ones.
    goes_on = change[:, 1::2].sum() / change.sum()
    change[:, ::2] *= (1 - goes_on) / change[:, ::2].sum(axis=1, keepdims=True)
    change[:, 1::2] *= goes_on / change[:, 1::2].sum(axis=1, keepdims=True)
    for counts in shows:
        counts[1::2] = counts[1::2].sum(axis=0)
    log = lambda counts: np.log(counts / counts.sum(axis=-1, keepdims=True))
    return SpeakerModel(log(first), log(change), tuple(map(log, shows)))


def render(turns: list[tuple[str, str]]) -> str:
    """Turns in canonical form: a role line before each text, an end mark after it."""
    return "".join(f"<|{role}|>\n{text}\n<|end|>\n" for role, text in turns)


def parse_transcripts(transcripts: DataFrame, labelled: DataFrame, most_labelled: int = 2000) -> DataFrame:
    """Turns and canonical form of each transcript (conv_id, text).

    ``labelled`` (conv_id, text, openings) are transcripts with known turns, of which at most
    ``most_labelled`` are learned from; see ``fit_speakers``. Returns conv_id, turns (role and
    text of each) and chat.

    Null and blank texts have no turns and an empty chat. Without labelled transcripts the roles'
    usual names still tell speakers apart. Repeated rows are parsed each for itself; a null conv_id
    stays null; other columns are ignored.
    """
    known = labelled.where("text is not null and openings is not null").select("conv_id", "text", "openings")
    sample = known.orderBy(F.xxhash64("text"), "conv_id").limit(most_labelled).collect()
    shared = transcripts.sparkSession.sparkContext.broadcast(fit_speakers([r["text"] for r in sample], [r["openings"] for r in sample]))

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            turns = [shared.value.turns(text) for text in batch["text"]]
            yield pd.DataFrame(
                {
                    "conv_id": batch["conv_id"].astype("Int64"),
                    "turns": [[{"role": role, "text": text} for role, text in own] for own in turns],
                    "chat": [render(own) for own in turns],
                }
            )

    return transcripts.select("conv_id", "text").mapInPandas(parse, "conv_id long, turns array<struct<role:string,text:string>>, chat string")
