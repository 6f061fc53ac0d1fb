"""Recover the turns of plain-text chat transcripts with a hidden Markov model.

Each line of a transcript was written by some role and either opens a turn or goes on
with one.  The model sees, for every line, what stands before a colon at its start and a
few features of the line; learned emission and transition probabilities and the Viterbi
path give the most likely roles, also where a marker is missing or names a person.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROLES = ("system", "user", "assistant")
STATES = [(role, opens) for role in ROLES for opens in (True, False)]
MARKER = re.compile(r"^\s*(?:[#*>\[<|]+\s*)?([^\W\d_][\w .'-]{0,24}?)\s*(?:[\]>*|]+\s*)?(?::\s*(?:\*\*)?|\n|\Z)")
# Words that speakers are labelled with, by the kind of speaker they name.
SPEAKERS = {
    "system": ("system", "instructions", "context", "setup"),
    "user": ("user", "human", "q", "question", "customer", "me", "student"),
    "assistant": ("assistant", "ai", "a", "answer", "bot", "agent", "tutor"),
}
_KIND = {word: 1 + i for i, role in enumerate(ROLES) for word in SPEAKERS[role]}
N_MARKERS = len(ROLES) + 2  # none, one for each role, and any other name
N_SHAPES = 16


def observe(line: str, first: bool) -> tuple[int, int]:
    """The marker class of a line and the class of its other features."""
    found = MARKER.match(line) if ":" in line[:32] else None
    marker = _KIND.get(found[1].strip().lower(), N_MARKERS - 1) if found else 0
    shape = first + 2 * line.rstrip().endswith("?") + 4 * (len(line) > 160) + 8 * (not line.strip())
    return marker, shape


class TurnModel:
    """Log probabilities of the first state, of moves between states, and of what lines show."""

    def __init__(self, starts: np.ndarray, moves: np.ndarray, markers: np.ndarray, shapes: np.ndarray) -> None:
        logs = lambda counts: np.log((counts + 0.1) / (counts + 0.1).sum(axis=-1, keepdims=True))
        self.starts, self.moves, self.markers, self.shapes = map(logs, (starts, moves, markers, shapes))
        self.starts[1::2] = -1e9  # no transcript starts inside a turn
        for i, (role, _) in enumerate(STATES):
            for j, (after, opens) in enumerate(STATES):
                if not opens and role != after:
                    self.moves[i, j] = -1e9  # only its own role goes on with a turn

    def path(self, lines: list[str]) -> list[int]:
        """The most likely states of the lines, by the Viterbi algorithm."""
        seen = [observe(line, i == 0) for i, line in enumerate(lines)]
        score, back = self.starts.copy(), []
        for i, (marker, shape) in enumerate(seen):
            if i:
                reached = score[:, None] + self.moves
                back.append(reached.argmax(0))
                score = reached.max(0)
            score = score + self.markers[:, marker] + self.shapes[:, shape]
        states = [int(score.argmax())]
        for previous in reversed(back):
            states.append(int(previous[states[-1]]))
        return states[::-1]

    def turns(self, transcript: str | None) -> list[dict[str, str]]:
        """The turns of a transcript, without their markers; blank ends of a turn are dropped."""
        lines = (transcript or "").split("\n")
        if not any(line.strip() for line in lines):
            return []
        turns: list[tuple[str, list[str]]] = []
        for line, state in zip(lines, self.path(lines)):
            role, opens = STATES[state]
            if opens or not turns:
                found = MARKER.match(line) if observe(line, False)[0] else None
                turns.append((role, [line[found.end() :] if found else line]))
            else:
                turns[-1][1].append(line)
        return [{"role": role, "text": "\n".join(text).strip()} for role, text in turns]


def train_turn_model(lines: DataFrame) -> TurnModel:
    """Learn from lines with known roles: `conv_id`, `position`, `line`, `role` and `opens`.

    Every line adds to counts of fixed size, which Spark sums up; roles other than
    system, user and assistant are ignored.  An empty table gives an even model.
    """
    known = lines.where(F.col("role").isin(*ROLES) & F.col("line").isNotNull())
    state = 2 * (F.array_position(F.array(*map(F.lit, ROLES)), F.col("role")) - 1) + F.when(F.col("opens"), 0).otherwise(1)
    # The state before is carried by the line's own row, so no conversation is gathered.
    before = known.select("conv_id", (F.col("position") + 1).alias("position"), state.alias("before"))
    rows = known.withColumn("state", state).join(before, ["conv_id", "position"], "left").select("line", "state", "before")

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[tuple[str, int, int], int] = {}
        for batch in batches:
            for line, state, before in zip(*(column.to_pylist() for column in batch.columns)):
                marker, shape = observe(line, before is None)
                move = ("start", 0, state) if before is None else ("move", before, state)
                for key in (move, ("marker", state, marker), ("shape", state, shape)):
                    counts[key] = counts.get(key, 0) + 1
        keys = list(counts)
        columns = [pa.array([k[0] for k in keys], pa.string()), *(pa.array([k[i] for k in keys], pa.int64()) for i in (1, 2)), pa.array(list(counts.values()), pa.int64())]
        yield pa.RecordBatch.from_arrays(columns, names=["kind", "i", "j", "n"])

    n = len(STATES)
    tables = {"start": np.zeros((1, n)), "move": np.zeros((n, n)), "marker": np.zeros((n, N_MARKERS)), "shape": np.zeros((n, N_SHAPES))}
    for row in rows.mapInArrow(counted, "kind string, i long, j long, n long").groupBy("kind", "i", "j").agg(F.sum("n").alias("n")).collect():
        tables[row.kind][row.i, row.j] = row.n
    return TurnModel(tables["start"][0], tables["move"], tables["marker"], tables["shape"])


def parse_transcripts(transcripts: DataFrame, model: TurnModel) -> DataFrame:
    """The turns of each transcript (`conv_id`, `transcript`), and their canonical form.

    Returns `conv_id`, `turns` (an array of role and text) and `rendered`, in which every
    turn stands between <|role|> and <|end|> marks.  A null or blank transcript has no
    turns and renders to an empty text.  Other columns are not read.
    """
    shared = transcripts.sparkSession.sparkContext.broadcast(model)  # a few hundred numbers
    kind = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))

    def parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            turns = [shared.value.turns(t) for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(turns, kind)], names=["conv_id", "turns"])

    id_type = transcripts.schema["conv_id"].dataType.simpleString()
    found = transcripts.select("conv_id", "transcript").mapInArrow(parsed, f"conv_id {id_type}, turns array<struct<role:string,text:string>>")
    render = F.transform("turns", lambda turn: F.concat(F.lit("<|"), turn["role"], F.lit("|>\n"), turn["text"], F.lit("\n<|end|>")))
    return found.withColumn("rendered", F.array_join(render, "\n"))
