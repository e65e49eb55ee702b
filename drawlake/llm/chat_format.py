"""Repairs the turn order of conversations at least cost and renders them for chat training."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from drawlake.llm.tables import tasks_for
from drawlake.session import checkpoint_dir

ROLES = ("system", "user", "assistant")
START, SYSTEM, USER, ASSISTANT = range(-1, 3)
#: The roles that may follow the start of a conversation and each role.
NEXT = {START: (SYSTEM, USER), SYSTEM: (USER,), USER: (ASSISTANT,), ASSISTANT: (USER,)}
MERGE, INSERT, RELABEL = 1, 2, 3  # costs
OPEN, CLOSE = "<|im_start|>", "<|im_end|>"
STATES = len(ROLES) + 1  # the last role written, or the start
NEVER = 1 << 40
REMEMBERED_TURNS = 32
TASK_BYTES = 1 << 26  # of text that one task holds


def _moves() -> tuple[np.ndarray, dict]:
    """Per role of a turn (the last one: unknown), the least cost from state to state, and how:
    (role inserted before or None, whether the text joins the turn before)."""
    cost = np.full((len(ROLES) + 1, STATES, STATES), NEVER, np.int64)
    how = {}
    for role in range(len(ROLES) + 1):
        for state in range(START, len(ROLES)):
            for after in range(len(ROLES)):
                relabel = RELABEL * (role != after)
                ways = [(relabel, None, False)] * (after in NEXT[state])
                ways += [(relabel + MERGE, None, True)] * (after == state)
                ways += [(relabel + INSERT, x, False) for x in NEXT[state] if after in NEXT[x]]
                if ways:
                    best = min(ways, key=lambda w: w[0])
                    cost[role, state, after], how[role, state, after] = best[0], best[1:]
    return cost, how


COST, HOW = _moves()
#: Cost of ending after each role: an answer is due last.
ENDING = {START: 0, SYSTEM: 2 * INSERT, USER: INSERT, ASSISTANT: 0}
_MISSING = {START: (), SYSTEM: (USER, ASSISTANT), USER: (ASSISTANT,), ASSISTANT: ()}


def _across(roles: list[int]) -> np.ndarray:
    """Least cost from each state before the turns to each state after them."""
    total = np.where(np.eye(STATES, dtype=bool), 0, NEVER)
    for role in roles:
        total = np.minimum((total[:, :, None] + COST[role][None]).min(axis=1), NEVER)
    return total


def repair(roles: list[int], before: int = START, after: int | None = None) -> list[int]:
    """The role of each turn in the cheapest legal sequence.

    ``before`` is the role written last, ``after`` the role to end with; without it the end of the
    conversation is paid for. Index -1 stands for the start, and ``len(ROLES)`` for an unknown role.
    """
    cost = {before: 0}
    back: list[dict[int, int]] = []
    for role in roles:
        step, came = {}, {}
        for state, paid in cost.items():
            for target in range(len(ROLES)):
                price = paid + int(COST[role, state, target])
                if price < step.get(target, NEVER):
                    step[target], came[target] = price, state
        cost = step
        back.append(came)
    state = min(cost, key=lambda s: (cost[s] + ENDING[s], -s)) if after is None else after
    chosen = []
    for came in reversed(back):
        chosen.append(state)
        state = came[state]
    return chosen[::-1]


def _codes(roles: pa.Array) -> list[int]:
    known = {name: i for i, name in enumerate(ROLES)}
    return [known.get((r or "").strip().lower(), len(ROLES)) for r in roles.to_pylist()]


def _pieces(convs: list) -> list[tuple[int, int]]:
    """Ranges of equal conversation keys."""
    cuts = [i for i in range(1, len(convs)) if convs[i] != convs[i - 1]]
    return list(zip([0, *cuts], [*cuts, len(convs)])) if convs else []


def _turn(name: int) -> str:
    return f"{OPEN}{ROLES[name]}\n"


def format_chats(turns: DataFrame, conv: str = "conv_id", turn: str = "turn", role: str = "role",
                 text: str = "text") -> DataFrame:
    """Every turn with its repaired role and its part of the rendered conversation.

    A legal conversation has an optional system turn, then user and assistant turns in
    alternation, and ends with the assistant. The cheapest repair is found by dynamic programming
    over this automaton: joining a turn to the one before costs 1, an empty turn 2, another role
    3. Returns ``conv``, ``turn``, ``place`` (ascending within a conversation), ``role`` as given,
    ``new_role``, ``action`` (``keep``, ``merge``, ``relabel``, ``insert`` or several, joined by
    ``+``) and ``rendered``; the ``rendered`` parts of a conversation, joined by ``place``, are
    its text. Nothing is dropped.

    Turns are ordered by ``turn``, NULL first, then by role and text; repeated turns are merged.
    Roles are compared without case; NULL and unknown ones are relabelled. NULL text is empty, and
    a text's own turn marks are broken by a space. Turns with a NULL ``conv`` form one conversation.

    Turns are dealt in ranges of (conversation, turn), so a very long conversation spreads over many
    tasks: each task first gives the costs between all states across its part, from which the states
    at the seams are chosen, and then repairs its part between them.
    """
    spark = turns.sparkSession
    checkpoint_dir(spark)
    named = turns.select(*[F.col(f"`{c}`").alias(n) for c, n in
                           ((conv, "conv"), (turn, "turn"), (role, "role"), (text, "text"))])
    size = named.agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 64)).first()[0] or 0
    parts = tasks_for(spark, size, TASK_BYTES)
    ordered = (named.repartitionByRange(parts, "conv", "turn", "role", F.xxhash64("text"))
               .sortWithinPartitions("conv", "turn", "role", "text")
               .withColumn("place", F.monotonically_increasing_id()).checkpoint())

    def edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [b for b in batches if b.num_rows]
        if not held:
            return
        table = pa.Table.from_batches(held)
        codes, pieces = _codes(table["role"]), _pieces(table["conv"].to_pylist())
        rows = [{"part": TaskContext.get().partitionId(), "first": i == 0,
                 "conv": repr(table["conv"][a].as_py()), "cost": _across(codes[a:b]).reshape(-1).tolist()}
                for i, (a, b) in enumerate(pieces) if i in (0, len(pieces) - 1)]
        yield pa.RecordBatch.from_pylist(rows, pa.schema([
            ("part", pa.int64()), ("first", pa.bool_()), ("conv", pa.string()), ("cost", pa.list_(pa.int64()))]))

    seams = _seams(ordered.select("conv", "role").mapInArrow(
        edges, "part long, first boolean, conv string, cost array<long>").collect())

    def render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [b for b in batches if b.num_rows]
        if not held:
            return
        table = pa.Table.from_batches(held)
        part, known = TaskContext.get().partitionId(), {}
        codes, texts = _codes(table["role"]), table["text"].to_pylist()
        pieces = _pieces(table["conv"].to_pylist())
        roles, actions, rendered = [], [], []
        for i, (a, b) in enumerate(pieces):
            before, after = seams.get((part, i == 0), (START, None)) if i in (0, len(pieces) - 1) else (START, None)
            key = (before, after, *codes[a:b]) if b - a <= REMEMBERED_TURNS else None
            chosen = known.get(key) or repair(codes[a:b], before, after)
            if key:
                known[key] = chosen
            state = before
            for code, new, said in zip(codes[a:b], chosen, texts[a:b]):
                inserted, joins = HOW[code, state, new]
                said = (said or "").replace("<|im_", "<| im_")
                close = "" if state == START else f"{CLOSE}\n"
                empty = "" if inserted is None else f"{close}{_turn(inserted)}{CLOSE}\n"
                rendered.append(f"\n{said}" if joins else f"{empty or close}{_turn(new)}{said}")
                actions.append("+".join(["insert"] * (inserted is not None) + ["relabel"] * (code != new)
                                        + ["merge"] * joins) or "keep")
                roles.append(ROLES[new])
                state = new
            if after is None:
                missing = _MISSING[state]
                rendered[-1] += f"{CLOSE}\n" + "".join(f"{_turn(r)}{CLOSE}\n" for r in missing)
                actions[-1] = "+".join([actions[-1]] * (actions[-1] != "keep" or not missing)
                                       + ["insert"] * bool(missing))
        out = table.select(["conv", "turn", "place", "role"])
        for name, values in (("new_role", roles), ("action", actions), ("rendered", rendered)):
            out = out.append_column(name, pa.array(values, pa.string()))
        yield from out.to_batches(max_chunksize=10_000)

    kinds = dict(ordered.dtypes)
    return ordered.mapInArrow(render, f"conv {kinds['conv']}, turn {kinds['turn']}, place long, role string, "
                                      "new_role string, action string, rendered string").withColumnsRenamed(
        {"conv": conv, "turn": turn})


def _seams(rows: list) -> dict[tuple[int, bool], tuple[int, int | None]]:
    """The states before and after each part of the conversations that several tasks share.

    Keyed by the task and whether the part is its first. ``rows`` has two entries a task at most.
    """
    rows = sorted(rows, key=lambda r: (r["part"], not r["first"]))
    seams: dict[tuple[int, bool], tuple[int, int | None]] = {}
    for a, b in _pieces([r["conv"] for r in rows]):
        costs = [np.array(r["cost"]).reshape(STATES, STATES) for r in rows[a:b]]
        paid, back = np.where(np.arange(STATES) == START % STATES, 0, NEVER), []
        for cost in costs:
            ways = paid[:, None] + cost
            back.append(ways.argmin(axis=0))
            paid = np.minimum(ways.min(axis=0), NEVER)
        state = int(np.argmin([paid[s] + ENDING[s if s < len(ROLES) else START] for s in range(STATES)]))
        after: int | None = None
        for row, came in zip(reversed(rows[a:b]), reversed(back)):
            before = int(came[state])
            seams[row["part"], row["first"]] = (before if before < len(ROLES) else START, after)
            state = before
            after = before if before < len(ROLES) else START
    return seams
