"""Chat transcripts repaired to legal turn order at least cost, and rendered.

A small automaton says which role may follow which. Each turn can keep its role,
take another one, continue the turn before it, or be preceded by an empty turn;
dynamic programming picks the cheapest way through. The costs of a stretch of
turns form a matrix, and matrices combine, so a conversation of any length can be
spread over many tasks: one pass measures the stretches, a second one writes them.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from navpulse.llm.storage import Workspace

ROLES = ("system", "user", "assistant")
ALIASES = {"human": "user", "prompter": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant", "developer": "system"}
MERGE, RELABEL, INSERT = 2, 3, 5
_NEVER = float("inf")
# States: 0 before the first turn, then 1 + the index of the last role.
_STATES = range(4)
_NEXT = {0: ("system", "user"), 1: ("user",), 2: ("assistant",), 3: ("user",)}


def _step(role: str | None, before: int, after: int) -> tuple[float, str]:
    """Cost and kind of letting a turn of ``role`` lead from one state to another."""
    if after == 0:
        return _NEVER, ""
    new = ROLES[after - 1]
    relabel = 0 if new == role else RELABEL
    if new in _NEXT[before]:
        return relabel, "keep" if new == role else "relabel"
    if before == after:
        return relabel + MERGE, "merge"
    missing = "assistant" if before == 2 else "user"
    if new in _NEXT[1 + ROLES.index(missing)] and missing in _NEXT[before]:
        return relabel + INSERT, f"insert {missing}"
    return _NEVER, ""


_STEPS = {role: [[_step(role, a, b) for b in _STATES] for a in _STATES] for role in (*ROLES, None)}
_END = {0: 0, 1: 2 * INSERT, 2: INSERT, 3: 0}
_CLOSING = {0: (), 1: ("user", "assistant"), 2: ("assistant",), 3: ()}


def _role(name: str | None) -> str | None:
    name = (name or "").strip().lower()
    name = ALIASES.get(name, name)
    return name if name in ROLES else None


def stretch_costs(roles: list[str | None]) -> list[list[float]]:
    """Least cost of passing a stretch of turns, from each state to each state."""
    table = [[0 if a == b else _NEVER for b in _STATES] for a in _STATES]
    for role in roles:
        step = _STEPS[role]
        table = [[min(row[m] + step[m][b][0] for m in _STATES) for b in _STATES] for row in table]
    return table


def cheapest_path(roles: list[str | None], start: int, stop: int) -> list[int]:
    """States after each turn on the cheapest way from ``start`` to ``stop``; the lowest state wins ties."""
    costs, back = [0 if s == start else _NEVER for s in _STATES], []
    for role in roles:
        step = _STEPS[role]
        choice = [min(_STATES, key=lambda m, b=b: costs[m] + step[m][b][0]) for b in _STATES]
        costs = [costs[m] + step[m][b][0] for b, m in enumerate(choice)]
        back.append(choice)
    path = [stop]
    for choice in reversed(back[1:]):
        path.append(choice[path[-1]])
    return path[::-1]


def best_end(costs: list[float]) -> int:
    return min(_STATES, key=lambda s: costs[s] + _END[s])


def _open(role: str) -> str:
    return f"<|{role}|>\n"


_CLOSE = "<|end|>\n"


def _stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int | None, list[tuple]]]:
    rows = (row for batch in batches for row in zip(*[column.to_pylist() for column in batch.columns], strict=True))
    for conversation, turns in groupby(rows, key=lambda row: row[0]):
        yield conversation, list(turns)


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Costs of the first and the last conversation of a partition, which may go on elsewhere."""
    part, edge = TaskContext.get().partitionId(), []
    for k, (conversation, turns) in enumerate(_stretches(batches)):
        edge[1:] = [(part, k, conversation, sum(stretch_costs([_role(turn[2]) for turn in turns]), []))]
    if edge:
        kinds = [pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.float64())]
        columns = [pa.array(column, kind) for column, kind in zip(zip(*edge, strict=True), kinds, strict=True)]
        yield pa.RecordBatch.from_arrays(columns, ["part", "place", "conversation", "costs"])


def _crossings(edges: list) -> dict[tuple[int, int], tuple[int, int, bool]]:
    """Entry state, exit state and whether it ends, for each stretch at the edge of a partition."""
    known = {}
    ordered = sorted(edges, key=lambda edge: (edge["part"], edge["place"]))
    for _, group in groupby(ordered, key=lambda edge: edge["conversation"]):
        run = list(group)
        tables = [[edge["costs"][4 * a : 4 * a + 4] for a in _STATES] for edge in run]
        costs, back = [0, _NEVER, _NEVER, _NEVER], []
        for table in tables:
            choice = [min(_STATES, key=lambda m, b=b, table=table: costs[m] + table[m][b]) for b in _STATES]
            costs = [costs[m] + table[m][b] for b, m in enumerate(choice)]
            back.append(choice)
        stop = best_end(costs)
        for i in reversed(range(len(run))):
            start = back[i][stop]
            known[run[i]["part"], run[i]["place"]] = (start, stop, i == len(run) - 1)
            stop = start
    return known


def _write(known: dict[tuple[int, int], tuple[int, int, bool]]):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        for place, (conversation, turns) in enumerate(_stretches(batches)):
            roles = [_role(turn[2]) for turn in turns]
            if (part, place) in known:
                before, stop, ends = known[part, place]
            else:
                before, ends = 0, True
                stop = best_end(stretch_costs(roles)[0])
            rows = []
            for i, (turn, role, after) in enumerate(zip(turns, roles, cheapest_path(roles, before, stop), strict=True)):
                new, action = ROLES[after - 1], _STEPS[role][before][after][1]
                if action == "merge":
                    piece = "\n"
                else:
                    extra = action.removeprefix("insert ") if action.startswith("insert") else ""
                    piece = (_CLOSE if before else "") + (_open(extra) + _CLOSE if extra else "") + _open(new)
                piece += turn[3] or ""
                if ends and i == len(turns) - 1:
                    piece += _CLOSE + "".join(_open(missing) + _CLOSE for missing in _CLOSING[after])
                rows.append((conversation, turn[1], turn[2], new, action, piece))
                before = after
            for at in range(0, len(rows), 1000):
                columns = list(zip(*rows[at : at + 1000], strict=True))
                kinds = [pa.int64(), pa.int64(), *[pa.string()] * 4]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["conversation", "turn", "role", "new_role", "action", "rendered"])

    return write


def format_chats(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """Repair and render conversations, one row per turn.

    Legal order: an optional system turn, then user and assistant in turn, ending
    with the assistant. Returns the id and turn columns, ``role`` (as found),
    ``new_role``, ``action`` (keep, relabel, merge, or insert with the role of the
    empty turn put before it) and ``rendered``: a conversation's pieces, joined in
    turn order, are its full transcript. Turns with equal numbers are ordered by
    role and text, null numbers come first, null texts are empty, and unknown
    or null roles take whichever role is cheapest. Rows with a null id form one
    conversation. Other columns are ignored.
    """
    space = Workspace(turns.sparkSession, "chats")
    rows = turns.select(
        F.col(id_col).cast("long").alias("conversation"), F.col(turn_col).cast("long").alias("turn"),
        F.col(role_col).cast("string").alias("role"), F.col(text_col).cast("string").alias("text"),
    )
    order = ["conversation", "turn", "role", "text"]
    # Both passes must see the same partitions, so the sorted turns are fixed first.
    sorted_turns = space.fix(rows.repartitionByRange(*order).sortWithinPartitions(*order))
    edges = sorted_turns.mapInArrow(_measure, "part long, place long, conversation long, costs array<double>").collect()
    out = sorted_turns.mapInArrow(_write(_crossings(edges)), "conversation long, turn long, role string, new_role string, action string, rendered string")
    return out.withColumnsRenamed({"conversation": id_col, "turn": turn_col})
