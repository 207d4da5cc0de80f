"""Turn raw chat transcripts into turns with canonical roles.

A transcript is plain text: lines that may begin with a speaker marker in one of
many styles (``User:``, ``### Assistant:``, ``<|system|>``, ``Q.``), and turns without any.
A hidden Markov model reads its lines. The hidden state of a line is its role and
whether it begins a turn; what is seen of it are the speaker its marker names,
its length, its last character and whether it follows an empty line. The model
is estimated from transcripts with known roles, all of them, and the Viterbi
path gives the most probable roles of a whole transcript at once, so a missing
marker is filled in from what stands around it.

Canonical form: ``<|role|>``, a line feed, the turn's text, ``<|end|>`` and a line feed.

Edge cases: null, empty and blank transcripts have no turns. A turn's text loses
its marker and white space around it. Rows are parsed one by one, so repeated
rows get equal results and null ids stay. Other columns don't matter.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROLES = ("system", "user", "assistant")
# States 0 to 2 begin a turn of each role, 3 to 5 continue one.
STATES = 2 * len(ROLES)

# Names that transcripts give each role.
SPEAKERS = {
    "system": ("system", "instruction", "instructions", "context"),
    "user": ("user", "human", "question", "customer", "prompt", "q"),
    "assistant": ("assistant", "ai", "bot", "answer", "agent", "model", "a"),
}
_ROLE_OF = {name: k for k, role in enumerate(ROLES) for name in SPEAKERS[role]}
MARKER = re.compile(rf"\s*(?:[#*<\[(|]+\s*)?({'|'.join(sorted(_ROLE_OF, key=len, reverse=True))})\s*(?:[|>\])*]+\s*:?|[:.])[*\s]*", re.IGNORECASE)

# Sizes of the features of a line: speaker named, length, last character, after an empty line or at the start.
FEATURES = (len(ROLES) + 1, 4, 3, 3)


def observe(lines: list[str]) -> np.ndarray:
    """The features of each line."""
    seen = np.zeros((len(lines), len(FEATURES)), np.int64)
    before = 2
    for k, line in enumerate(lines):
        marker, bare = MARKER.match(line), line.strip()
        seen[k] = (
            _ROLE_OF[marker[1].lower()] if marker else len(ROLES),
            (len(bare) > 0) + (len(bare) > 40) + (len(bare) > 200),
            1 if bare.endswith("?") else 2 if bare.endswith((".", "!", ":")) else 0,
            before,
        )
        before = int(not bare)
    return seen


def _offsets() -> np.ndarray:
    return np.cumsum([STATES * STATES + STATES, *(STATES * n for n in FEATURES)])


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    at = _offsets()
    totals = np.zeros(at[-1], np.int64)
    for batch in batches:
        for text, states in zip(batch.column("text").to_pylist(), batch.column("states").to_pylist()):
            seen = observe((text or "").split("\n"))
            states = np.asarray(states or [], np.int64)
            if len(states) != len(seen):
                continue
            np.add.at(totals, np.append(STATES, states[:-1]) * STATES + states, 1)
            for k, size in enumerate(FEATURES):
                np.add.at(totals, at[k] + states * size + seen[:, k], 1)
    yield pa.RecordBatch.from_arrays([pa.array(range(len(totals)), pa.int32()), pa.array(totals)], ["cell", "n"])


class RoleModel:
    """Log-probabilities of starts, transitions and features, from their counts."""

    def __init__(self, counts: np.ndarray):
        at = _offsets()
        steps = counts[: at[0]].reshape(STATES + 1, STATES) + 0.5
        steps = np.log(steps / steps.sum(axis=1, keepdims=True))
        self.steps, self.start = steps[:STATES], steps[STATES]
        self.start[len(ROLES) :] = -np.inf
        self.features = []
        for k, size in enumerate(FEATURES):
            table = counts[at[k] : at[k + 1]].reshape(STATES, size) + 0.5
            self.features.append(np.log(table / table.sum(axis=1, keepdims=True)))

    def roles(self, lines: list[str]) -> np.ndarray:
        """The most probable states of the lines, by the Viterbi algorithm."""
        seen = observe(lines)
        chance = sum(table[:, seen[:, k]] for k, table in enumerate(self.features)).T
        best = self.start + chance[0]
        came_from = np.zeros((len(lines), STATES), np.int64)
        for t in range(1, len(lines)):
            reached = best[:, None] + self.steps
            came_from[t] = reached.argmax(axis=0)
            best = reached.max(axis=0) + chance[t]
        path = np.zeros(len(lines), np.int64)
        path[-1] = best.argmax()
        for t in range(len(lines) - 1, 0, -1):
            path[t - 1] = came_from[t, path[t]]
        return path

    def turns(self, text: str) -> list[tuple[str, str]]:
        """(role, text) of each turn; neighbouring lines of one turn stay together."""
        if not text.strip():
            return []
        lines, out = text.split("\n"), []
        for line, state in zip(lines, self.roles(lines).tolist()):
            if state < len(ROLES) or not out:
                marker = MARKER.match(line)
                out.append((ROLES[state % len(ROLES)], [line[marker.end() :] if marker else line]))
            else:
                out[-1][1].append(line)
        return [(role, body) for role, part in out if (body := "\n".join(part).strip())]


def fit_roles(labelled: DataFrame) -> RoleModel:
    """Estimate the model from ``text`` and ``states``, the state of each of its lines. Only sums reach the driver."""
    sums = labelled.select("text", "states").mapInArrow(_count, "cell int, n long").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(_offsets()[-1])
    counts[sums["cell"].to_numpy()] = sums["n"].to_numpy()
    return RoleModel(counts)


def render(turns: list[tuple[str, str]]) -> str:
    return "".join(f"<|{role}|>\n{body}<|end|>\n" for role, body in turns)


def parse_transcripts(transcripts: DataFrame, model: RoleModel) -> DataFrame:
    """Each transcript's id, roles and texts of its turns, and its canonical form."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [model.turns(text or "") for text in batch.column("text").to_pylist()]
            lists = [pa.array([[t[k] for t in turns] for turns in found], pa.list_(pa.string())) for k in range(2)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("conv_id"), *lists, pa.array([render(t) for t in found], pa.string())], ["conv_id", "roles", "texts", "canonical"]
            )

    kind = transcripts.schema["conv_id"].dataType.simpleString()
    return transcripts.select("conv_id", "text").mapInArrow(task, f"conv_id {kind}, roles array<string>, texts array<string>, canonical string")
