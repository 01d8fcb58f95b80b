"""Roles in raw chat transcripts, recovered by a hidden Markov model.

A transcript is plain text, one or more lines per turn. Hidden states are the
speaker's role and whether a line opens a turn; observed are the speaker marker at
the start of a line, if any, and the line's length. Viterbi finds the likeliest
states of a whole transcript, and the turns are then rendered in one canonical
format. Transitions and emissions are counted on a bounded sample of transcripts
whose roles are known.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

ROLES = ("system", "user", "assistant")
#: Speaker names that tell a role. Without any of them, other names count by their order of appearance if several
#: lines begin with one; a single 'Warning:' is part of what is said.
NAMES = {
    "system": ("system", "instructions", "context"),
    "user": ("user", "human", "q", "me", "customer"),
    "assistant": ("assistant", "ai", "bot", "a", "agent"),
}
_KNOWN = {name: i for i, role in enumerate(ROLES) for name in NAMES[role]}
_MARKER = re.compile(r"\s*[<\[(*#]*\s*(\w[\w .-]{0,30}?)\s*[>\])*]*\s*[:>]\s*")
_STATES, _MARKERS, _LENGTHS = 2 * len(ROLES), len(ROLES) + 3, 8


@dataclass(frozen=True)
class RoleModel:
    """Log probabilities: of the first state, of the next one, and of a line's marker and length."""

    first: np.ndarray
    moves: np.ndarray
    markers: np.ndarray
    lengths: np.ndarray


def observe(lines: Sequence[str]) -> tuple[np.ndarray, np.ndarray, list[int]]:
    """Per line its kind of marker, its kind of length, and where the text after the marker begins."""
    others: dict[str, int] = {}
    markers, begins = [], []
    found = [_MARKER.match(line) for line in lines]
    known = [m is not None and m[1].lower() in _KNOWN for m in found]
    named = [m is not None and len(m[1].split()) <= 2 and m[1][0].isupper() for m in found]
    by_name = not any(known) and sum(named) > 1
    for match, tells, own in zip(found, known, named):
        name = match[1].lower() if match else None
        if tells:
            markers.append(_KNOWN[name])
        elif own and by_name:
            markers.append(len(ROLES) + min(others.setdefault(name, len(others)), 1))
        else:
            markers.append(_MARKERS - 1)
            match = None
        begins.append(match.end() if match else 0)
    lengths = [min(_LENGTHS - 1, len(line).bit_length() // 2) for line in lines]
    return np.array(markers, dtype=np.int64), np.array(lengths, dtype=np.int64), begins


def fit(samples: Iterable[tuple[str, Sequence[str]]]) -> RoleModel:
    """Count on transcripts given with one entry per line: its role, with '+' before it on later lines of a turn."""
    first, moves = np.ones(_STATES), np.ones((_STATES, _STATES)) * 0.1
    markers, lengths = np.ones((_STATES, _MARKERS)) * 0.1, np.ones((_STATES, _LENGTHS))
    for transcript, truth in samples:
        marker, length, _ = observe(transcript.split("\n"))
        states = np.array([2 * ROLES.index(t.lstrip("+")) + t.startswith("+") for t in truth])
        first[states[0]] += 1
        np.add.at(moves, (states[:-1], states[1:]), 1)
        np.add.at(markers, (states, marker), 1)
        np.add.at(lengths, (states, length), 1)
    # A turn's later lines follow a line of the same role.
    for role in range(len(ROLES)):
        later = 2 * role + 1
        moves[[s for s in range(_STATES) if s // 2 != role], later] = 1e-12
    share = [np.log(t / t.sum(axis=-1, keepdims=True)) for t in (first, moves, markers, lengths)]
    return RoleModel(*share)


def parse(transcript: str, model: RoleModel) -> list[tuple[str, str]]:
    """The turns (role, text) of a transcript; none if it is blank."""
    if not transcript.strip():
        return []
    lines = transcript.split("\n")
    marker, length, begins = observe(lines)
    seen = model.markers[:, marker] + model.lengths[:, length]
    best, back = model.first + seen[:, 0], np.zeros((len(lines), _STATES), dtype=np.int8)
    best[1::2] = -np.inf
    for i in range(1, len(lines)):
        through = best[:, None] + model.moves
        back[i] = through.argmax(axis=0)
        best = through.max(axis=0) + seen[:, i]
    state, states = int(best.argmax()), []
    for i in range(len(lines) - 1, -1, -1):
        states.append(state)
        state = int(back[i, state])
    turns: list[tuple[str, list[str]]] = []
    for line, begin, state in zip(lines, begins, reversed(states)):
        if state % 2 == 0:
            turns.append((ROLES[state // 2], [line[begin:]]))
        else:
            turns[-1][1].append(line)
    return [(role, "\n".join(text)) for role, text in turns]


def render(turns: Iterable[tuple[str, str]]) -> str:
    return "".join(f"<|{role}|>\n{text}\n<|end|>\n" for role, text in turns)


def format_transcripts(transcripts: DataFrame, model: RoleModel, keys: Sequence[str], text_col: str = "transcript") -> DataFrame:
    """The ``keys`` columns, ``roles`` (one per turn) and ``chat`` (the canonical text) for every row.

    Null and blank transcripts have no turns and an empty text.
    """
    keys = list(keys)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            turns = [parse(t.as_py() or "", model) for t in batch.column(len(keys))]
            roles = pa.array([[role for role, _ in own] for own in turns], pa.list_(pa.string()))
            yield pa.RecordBatch.from_arrays([*batch.columns[: len(keys)], roles, pa.array(map(render, turns), pa.string())], [*keys, "roles", "chat"])

    chosen = transcripts.select(*keys, text_col)
    schema = "".join(f"`{k}` {chosen.schema[k].dataType.simpleString()}, " for k in keys)
    return chosen.mapInArrow(run, schema + "roles array<string>, chat string")
