"""Repair the order of speakers in conversations at the least cost.

A whole conversation is empty, or turns of user and assistant in pairs, after at
most one system turn.  Four states say what may come next.  The best edits come
from Hirschberg's divide and conquer: costs from the front and from the back, one
per state, meet in the middle; the best crossing splits the task in two halves.

Long conversations are cut into blocks.  A block's costs between all states are a
4 x 4 table; these are chained to find the states at the borders, and then every
block is solved by itself.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.operators.sequence import with_group_row_number
from tillroll.session import cut_lineage

# Turns per block.
BLOCK = 2000

START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = STATES = range(4)
# The state after a turn of system, user or assistant.
NEXT = {START: {"s": AFTER_SYSTEM, "u": AFTER_USER}, AFTER_SYSTEM: {"u": AFTER_USER},
        AFTER_USER: {"a": AFTER_ASSISTANT}, AFTER_ASSISTANT: {"u": AFTER_USER}}
COMPLETE = (START, AFTER_ASSISTANT)

# Codes of damaged turns; other codes are the initial of the role, in upper case if
# the text is cut off.
MUST_GO, OTHER, END = "-", "o", "."
REROLE, DELETE, INSERT, CUT_OFF = 1, 2, 5, 5
WHITE = " \t\n\x0b\x0c\r"


def _edits(code: str, state: int) -> Iterator[tuple[int, str, int]]:
    """(cost, edits, next state) of dealing with one turn, without inserts."""
    if code == END:
        yield 0, "", state
        return
    yield DELETE, "D", state
    if code != MUST_GO:
        broken = CUT_OFF * code.isupper()
        for role, after in NEXT[state].items():
            if role == code.lower():
                yield broken, "K", after
            elif role != "s":
                yield broken + REROLE, "R", after


@lru_cache(maxsize=None)  # a dozen codes and four states
def _steps(code: str, state: int) -> list[tuple[int, str, int]]:
    """The best way from a state to each other one over a turn: (cost, edits, next state).

    Inserts come before the turn.  One or two of them reach all states that help.
    """
    best: dict[int, tuple[int, str]] = {}
    for inserts in range(3):
        for cost, edit, after in _edits(code, state):
            way = cost + inserts * INSERT, "I" * inserts + edit
            best[after] = min(best.get(after, way), way)
        state = AFTER_ASSISTANT if state == AFTER_USER else AFTER_USER
    return [(cost, edits, after) for after, (cost, edits) in best.items()]


def _advance(found: dict[int, tuple[int, int]], steps) -> tuple[dict[int, tuple[int, int]], dict[int, int]]:
    """(cost, rank) of each state one step on, and the state it is reached from.

    Ranks order the ASCII-least of the cheapest edits that lead to each state.  The
    edits of a turn never begin those of another, so the first difference decides.
    """
    ways: dict[int, tuple] = {}
    for state, (cost, rank) in found.items():
        for more, edits, after in steps(state):
            way = cost + more, rank, edits, state
            ways[after] = min(ways.get(after, way), way)
    order = {edits: i for i, edits in enumerate(sorted({way[1:3] for way in ways.values()}))}
    return ({after: (way[0], order[way[1:3]]) for after, way in ways.items()},
            {after: way[3] for after, way in ways.items()})


def forward(codes: str, start: int) -> dict[int, tuple[int, int]]:
    """(cost, rank) of each state behind some turns."""
    found = {start: (0, 0)}
    for code in codes:
        found, _ = _advance(found, lambda state: _steps(code, state))
    return found


def backward(codes: str, end: int) -> dict[int, int]:
    """Cost from each state before some turns to the one behind them."""
    costs = {end: 0}
    for code in reversed(codes):
        costs = {state: min(found) for state in STATES if (found := [
            more + costs[after] for more, _, after in _steps(code, state) if after in costs])}
    return costs


def repair(codes: str, start: int, end: int) -> str:
    """The ASCII-least cheapest edits that lead from one state to another."""
    if len(codes) < 2:
        return "".join(edits for _, edits, after in _steps(codes, start) if after == end) if codes else ""
    middle = len(codes) // 2
    front, back = forward(codes[:middle], start), backward(codes[middle:], end)
    _, _, crossing = min((front[s][0] + back[s], front[s][1], s) for s in front if s in back)
    return repair(codes[:middle], start, crossing) + repair(codes[middle:], crossing, end)


def block_costs(codes: str) -> list[list[int]]:
    """[from, to, cost, rank] between all states over a block."""
    return [[start, end, *found] for start in STATES for end, found in forward(codes, start).items()]


def borders(blocks: list[list[list[int]]]) -> list[list[int]]:
    """[from, to, cost so far] of each block on the best way through all of them."""
    found, trail = {START: (0, 0)}, []
    for block in blocks:
        before = found
        found, origin = _advance(found, lambda state: [(c, r, end) for s, end, c, r in block if s == state])
        trail.append((origin, found))
    state = min((found[s], s) for s in COMPLETE if s in found)[1]
    out = []
    for origin, found in reversed(trail):
        out.append([origin[state], state, found[state][0]])
        state = origin[state]
    return out[::-1]


def made_turns(edits: str, codes: str, state: int) -> list[tuple[int, int, str | None]]:
    """(turn, step, role) of what comes out: role is None for a turn kept as it is.

    Step 0 is the turn itself; inserts before it have steps below.
    """
    out, at, step = [], 0, -len(edits)
    for edit in edits:
        role = "a" if state == AFTER_USER else "u"
        if edit == "I":
            out.append((at, step, role))
        elif edit != "D":
            out.append((at, 0, role if edit == "R" else None))
            role = role if edit == "R" else codes[at].lower()
        state = state if edit == "D" else NEXT[state][role]
        at, step = at + (edit != "I"), step + 1
    return out


TABLE = T.ArrayType(T.ArrayType(T.IntegerType()))
MADE = T.ArrayType(T.StructType([T.StructField("turn", T.IntegerType()), T.StructField("step", T.IntegerType()),
                                 T.StructField("role", T.StringType())]))
_costs = F.udf(lambda codes: block_costs(codes), TABLE)
_borders = F.udf(lambda blocks: borders(blocks), TABLE)
_repair = F.udf(lambda codes, start, end: repair(codes, start, end), T.StringType())
_made = F.udf(lambda edits, codes, start: made_turns(edits, codes, start), MADE)


def numbered_turns(conversations: DataFrame) -> DataFrame:
    """Turns with ``chat`` (a key that is never null), ``position`` from 0, and ``code``."""
    chat = F.coalesce(F.concat(F.lit("="), F.col("conv_id").cast("string")), F.lit(""))
    turns = conversations.select(
        chat.alias("chat"), "conv_id", "turn", F.coalesce("role", F.lit(" ")).alias("role"),
        F.coalesce("text", F.lit(" ")).alias("text"))
    turns = with_group_row_number(turns, ["chat"], ["turn", "role", "text"], "position")
    return cut_lineage(turns.withColumns({
        "position": F.col("position") - 1, "initial": F.substring("role", 1, 1),
        "last": F.right(F.rtrim("text", F.lit(WHITE)), F.lit(1)),
        "content": F.md5(F.concat_ws("\n", F.md5("role"), "text"))}), "turns")


def coded_turns(turns: DataFrame) -> DataFrame:
    """The ``fault`` of each numbered turn, and its ``code`` for the repair."""
    light = turns.select("chat", "position", "initial", "last", "content")
    again = (light.groupBy("chat", "content").agg(F.min("position").alias("original"), F.count("*").alias("n"))
             .where("n > 1").drop("n"))
    fault = (F.when(F.col("last") == "", "blank").when(F.col("position") > F.col("original"), "duplicate")
             .when(~F.col("last").isin(".", "!", "?"), "truncated"))
    role = F.when(F.col("initial").isin("s", "u", "a"), F.col("initial")).otherwise(OTHER)
    code = (F.when(F.col("fault").isin("blank", "duplicate"), MUST_GO)
            .when(F.col("fault") == "truncated", F.upper(role)).otherwise(role))
    return (light.join(again, ["chat", "content"], "left").withColumn("fault", fault)
            .select("chat", "position", "initial", "fault", code.alias("code")))


def repair_conversations(conversations: DataFrame, block: int = BLOCK) -> tuple[DataFrame, DataFrame]:
    """Faults and edits per conversation, and the turns of the repaired ones.

    ``conversations`` has ``conv_id``, ``turn``, ``role`` and ``text``.  Roles count by
    their first letter: s, u, a.  A turn is kept for 0, given another role for 1,
    deleted for 2, or put in without text for 5; keeping one that is cut off costs 5
    more, and blank or repeated ones must go.  Of equally cheap repairs the one
    whose edits come first in the alphabet is taken.

    The first table has ``conv_id``, ``gaps`` in the turn numbers, the counts
    ``blank``, ``duplicate``, ``truncated`` and ``illegal`` (roles that may not follow
    each other), ``cost``, and ``audit``: the initials of all edits.  The second has
    ``conv_id``, ``position``, ``step``, ``role`` and ``text``, in order of position and
    step; a conversation of which nothing is left has no rows there.

    A null conv_id is a conversation too.  Null turns come first, rows of one turn
    by role and text; a null role or text is one space.  Empty tables give no rows.
    Other columns are ignored.
    """
    turns = numbered_turns(conversations)
    coded = cut_lineage(coded_turns(turns), "coded-turns")
    blocks = (coded.groupBy("chat", F.floor(F.col("position") / block).alias("block"))
              .agg(F.array_sort(F.collect_list(F.struct("position", "code"))).alias("codes"))
              .select("chat", "block", F.array_join("codes.code", "").alias("codes")))
    sizes = blocks.groupBy("chat").agg(F.max("block").alias("final"))
    blocks = blocks.join(sizes, "chat").withColumn("codes", F.concat(
        "codes", F.when(F.col("block") == F.col("final"), END).otherwise("")))
    # One small table of costs per block, so a conversation's list stays short.
    chained = (blocks.select("chat", "block", _costs("codes").alias("costs")).groupBy("chat")
               .agg(F.array_sort(F.collect_list(F.struct("block", "costs"))).alias("blocks"))
               .select("chat", F.posexplode(_borders("blocks.costs")).alias("block", "way")))
    solved = cut_lineage(
        blocks.join(chained, ["chat", "block"])
        .withColumn("edits", _repair("codes", F.col("way")[0], F.col("way")[1])), "edits")

    made = solved.select("chat", "block", F.explode(_made("edits", "codes", F.col("way")[0])).alias("made")).select(
        "chat", (F.col("block") * block + F.col("made.turn")).cast("int").alias("position"), "made.step",
        F.when(F.col("made.role") == "u", "user").when(F.col("made.role") == "a", "assistant").alias("new_role"))
    names = turns.groupBy("chat").agg(F.first("conv_id").alias("conv_id"))
    texts = turns.select("chat", "position", "role", "text", F.lit(0).alias("step"))
    repaired = made.join(texts, ["chat", "position", "step"], "left").join(names, "chat").select(
        "conv_id", "position", "step", F.coalesce("new_role", "role").alias("role"),
        F.coalesce("text", F.lit("")).alias("text"))

    after = coded.select("chat", (F.col("position") - 1).alias("position"), F.col("initial").alias("after"))
    pair = F.concat("initial", "after")
    counts = coded.join(after, ["chat", "position"], "left").groupBy("chat").agg(
        *[F.count_if(F.coalesce(F.col("fault") == f, F.lit(False))).alias(f) for f in ("blank", "duplicate", "truncated")],
        F.count_if(F.col("after").isNotNull() & ~pair.isin("su", "ua", "au")).alias("illegal"))
    numbers = turns.groupBy("chat").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("long").alias("gaps"))
    edits = solved.groupBy("chat").agg(
        F.max(F.col("way")[2]).cast("long").alias("cost"),
        F.array_join(F.array_sort(F.collect_list(F.struct("block", "edits"))).edits, "").alias("audit"))
    audits = names.join(numbers, "chat").join(counts, "chat").join(edits, "chat").drop("chat")
    return audits, repaired


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each conversation, over rows in order; only the hash is held."""
    chat, digest = None, None
    for batch in batches:
        done = []
        for conv_id, line in zip(batch.column("conv_id").to_pylist(), batch.column("line").to_pylist()):
            if digest is None or conv_id != chat:
                if digest is not None:
                    done.append((chat, digest.hexdigest()))
                chat, digest = conv_id, hashlib.sha256(line.encode())
            else:
                digest.update(b"\n" + line.encode())
        yield _digests(done, batch.schema)
    if digest is not None:
        yield _digests([(chat, digest.hexdigest())], batch.schema)


def _digests(done: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({
        "conv_id": pa.array([d[0] for d in done], schema.field("conv_id").type),
        "sha256": pa.array([d[1] for d in done], pa.string())})


def conversation_digests(turns: DataFrame) -> DataFrame:
    """``conv_id`` and ``sha256`` of its ``role:text`` lines, for the turns of
    :func:`repair_conversations`."""
    lines = turns.select("conv_id", "position", "step", F.concat("role", F.lit(":"), "text").alias("line"))
    kind = turns.schema["conv_id"].dataType.simpleString()
    return (lines.repartition("conv_id").sortWithinPartitions("conv_id", "position", "step")
            .mapInArrow(_digest, f"conv_id {kind}, sha256 string"))
