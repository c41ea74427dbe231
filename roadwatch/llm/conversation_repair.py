"""The cheapest edits that turn damaged conversations back into regular ones.

A regular conversation is empty, or an optional system turn and then pairs of
a user and an assistant turn. Four states say how far such a sequence has
come, and the least cost from a state to the end of a conversation follows
from the turns behind it, as in the Viterbi algorithm.

Conversations are cut into chunks of bounded size, which are worked on in
parallel. Every chunk starts from guessed costs at its end. Costs matter only
up to a constant, and behind a few turns the guess hardly shows, so that the
guesses are replaced by what the next chunk found until they differ by no
more than a constant. From these costs each chunk then knows its edits.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Callable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadwatch.llm.texts import BATCH_SIZE, let
from roadwatch.sources.storage import stored

#: A chunk ends after so many turns or characters.
CHUNK_TURNS = 1024
CHUNK_CHARS = 1 << 20

INSERT, REROLE, DELETE = 2, 2, 3
#: States: nothing yet, after a system turn, after a user turn, after an assistant turn.
START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = range(4)
#: Where a turn that keeps its role leads, by the role's first letter.
KEPT = {("s", START): AFTER_SYSTEM, ("a", AFTER_USER): AFTER_ASSISTANT} | {("u", s): AFTER_USER for s in (START, AFTER_SYSTEM, AFTER_ASSISTANT)}
#: Where the one chat role that fits leads: the assistant after the user, else the user.
FITTING = (AFTER_USER, AFTER_USER, AFTER_ASSISTANT, AFTER_USER)
#: The cost of ending a conversation in each state.
END_COSTS = (0, 2 * INSERT, INSERT, 0)

WHITE = " \t\n\v\f\r"
BLANK, DUPLICATE = "-", "="
CHUNKS = pa.schema(
    [("key", pa.int64()), ("first_turn", pa.int64()), ("last_turn", pa.int64()), ("different_turns", pa.int64()), ("illegal", pa.int64())]
    + [("steps", pa.string()), ("roles", pa.list_(pa.string())), ("texts", pa.list_(pa.string()))]
)
CHUNK_COLUMNS = (
    "key long, first_turn long, last_turn long, different_turns long, illegal long, steps string, roles array<string>, texts array<string>"
)
REPAIRED = pa.schema(
    [("chunk", pa.int64()), ("audit", pa.string()), ("cost", pa.int64())]
    + [("turns", pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())])))]
)


def step_of(role: str, text: str, seen: bool) -> str:
    """One letter for what a turn allows: must go as blank or duplicate, else its role's initial, in upper case if cut off.

    An x stands for the initial of any role that no regular conversation has.
    """
    said = text.rstrip(WHITE)
    if not said:
        return BLANK
    if seen:
        return DUPLICATE
    initial = role[:1] if role[:1] in ("s", "u", "a") else "x"
    return initial if said[-1] in ".!?" else initial.upper()


@functools.lru_cache(1 << 14)
def costs(steps: str, end: tuple[int, ...]) -> list[tuple[int, ...]]:
    """The least cost to the end from before each turn, and last from behind them all: a number for each state."""
    found = [end]
    for step in reversed(steps):
        after, cut_off, before = found[-1], int(step.isupper()), []
        for state in range(4):
            options = [DELETE + after[state]]
            if step not in (BLANK, DUPLICATE):
                options.append(REROLE + cut_off + after[FITTING[state]])
                if (step.lower(), state) in KEPT:
                    options.append(cut_off + after[KEPT[step.lower(), state]])
            before.append(min(options))
        user, assistant = min(before[2], INSERT + before[3]), min(before[3], INSERT + before[2])
        found.append((min(before[0], INSERT + user), min(before[1], INSERT + user), user, assistant))
    return found[::-1]


@functools.lru_cache(1 << 14)
def trace(steps: str, end: tuple[int, ...], state: int, last: bool) -> tuple[str, int]:
    """The initials of the cheapest edits from ``state`` on, the least in ASCII order, and the state they lead to."""
    left, at, edits = costs(steps, end), 0, []
    while at < len(steps) or (last and state in (AFTER_SYSTEM, AFTER_USER)):
        cost = left[at][state]
        if at < len(steps) and DELETE + left[at + 1][state] == cost:
            edits.append("D")
            at += 1
        elif INSERT + left[at][FITTING[state]] == cost:
            edits.append("I")
            state = FITTING[state]
        else:
            kept = KEPT.get((steps[at].lower(), state))
            keep = kept is not None and steps[at].isupper() + left[at + 1][kept] == cost
            edits.append("K" if keep else "R")
            state = kept if keep else FITTING[state]
            at += 1
    return "".join(edits), state


def apply_edits(audit: str, roles: list[str], texts: list[str], state: int) -> list[dict[str, str]]:
    """The turns that the edits make of a chunk entered in ``state``."""
    turns, rows = [], iter(zip(roles, texts))
    for edit in audit:
        role, text = (None, "") if edit == "I" else next(rows)
        if edit == "D":
            continue
        if edit == "K":
            state = KEPT[role[:1], state]
        else:
            state = FITTING[state]
            role = "assistant" if state == AFTER_ASSISTANT else "user"
        turns.append({"role": role, "text": text})
    return turns


def _in_batches(rows: Iterator[tuple[int, dict]], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Record batches of (size, row) pairs with about ``BATCH_SIZE`` characters each."""
    batch, size = [], 0
    for chars, row in rows:
        batch.append(row)
        size += chars + 100
        if size >= BATCH_SIZE:
            yield pa.RecordBatch.from_pylist(batch, schema)
            batch, size = [], 0
    yield pa.RecordBatch.from_pylist(batch, schema)


def cut_into_chunks(conversations: DataFrame, key: str, turn: str, role: str, text: str) -> DataFrame:
    """Chunks of successive turns, numbered in order by the column ``chunk``; a long conversation has several."""

    def chunk(conv: int | None, rows: list[tuple]) -> tuple[int, dict]:
        turns = [t for t, _, _ in rows if t is not None]
        roles, texts = [r for _, r, _ in rows], [t for _, _, t in rows]
        seen: set[tuple[str, str]] = set()
        steps = []
        for said in zip(roles, texts):
            steps.append(step_of(*said, said in seen))
            seen.add(said)
        found = {
            "key": conv,
            "first_turn": turns[0] if turns else None,
            "last_turn": turns[-1] if turns else None,
            "different_turns": len(set(turns)),
            "illegal": sum(a[:1] + b[:1] not in ("su", "ua", "au") for a, b in zip(roles, roles[1:])),
            "steps": "".join(steps),
            "roles": roles,
            "texts": texts,
        }
        return sum(map(len, texts)), found

    def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, dict]]:
        conv, rows, size, some = None, [], 0, False
        for batch in batches:
            for next_conv, *row in zip(*(column.to_pylist() for column in batch.columns)):
                if some and (next_conv != conv or len(rows) >= CHUNK_TURNS or size >= CHUNK_CHARS):
                    yield chunk(conv, rows)
                    rows, size = [], 0
                conv, some = next_conv, True
                if row != [None, None, None]:
                    at, who, what = row
                    rows.append((at, " " if who is None else who, " " if what is None else what))
                    size += len(rows[-1][2])
        if some:
            yield chunk(conv, rows)

    rows = conversations.select(
        F.col(key).cast("long").alias("key"), F.col(turn).cast("long").alias("turn"), F.col(role).alias("role"), F.col(text).alias("text")
    )
    # The first letters are enough to part rows with equal turns; the sort then looks at the whole texts.
    ordered = rows.repartitionByRange("key", "turn", "role", F.substring("text", 1, 64)).sortWithinPartitions("key", "turn", "role", "text")
    cut = ordered.mapInArrow(lambda batches: _in_batches(chunks(batches), CHUNKS), CHUNK_COLUMNS)
    return stored(cut.withColumn("chunk", F.monotonically_increasing_id()), "conversation-chunks")


def _mark_repeats(split: DataFrame) -> DataFrame:
    """``split`` with the turns marked that repeat one from an earlier chunk of the conversation."""
    said = F.transform(F.arrays_zip("roles", "texts"), lambda t: F.sha2(F.concat(F.length(t["roles"]).cast("string"), F.lit(":"), t["roles"], t["texts"]), 256))
    each = split.select("key", "chunk", F.posexplode(said).alias("at", "said"))
    first = F.min("chunk").over(Window.partitionBy("key", "said"))
    repeats = each.withColumn("first", first).where("chunk > first").groupBy("chunk").agg(F.collect_list("at").alias("repeats"))

    def mark(step: Column, at: Column) -> Column:
        return F.when(F.array_contains("repeats", at) & (step != BLANK), F.lit(DUPLICATE)).otherwise(step)

    marked = F.array_join(F.transform(F.split("steps", ""), mark), "")
    return split.join(repeats, "chunk", "left").select("key", "chunk", F.when(F.col("repeats").isNull(), F.col("steps")).otherwise(marked).alias("steps"))


@F.pandas_udf(T.ArrayType(T.IntegerType()))
def _start_costs(steps: pd.Series, end: pd.Series) -> pd.Series:
    return pd.Series([None if s is None else costs(s, tuple(map(int, e)))[0] for s, e in zip(steps, end)], dtype=object)


@F.pandas_udf(T.ArrayType(T.IntegerType()))
def _exits(steps: pd.Series, end: pd.Series) -> pd.Series:
    return pd.Series([[trace(s, tuple(map(int, e)), state, False)[1] for state in range(4)] for s, e in zip(steps, end)], dtype=object)


def connect_chunks(chunks: DataFrame) -> DataFrame:
    """For every chunk of a conversation with several: its steps, the costs at its end, the state it is entered in, and whether it is the last."""
    several = chunks.groupBy("key").count().where("count > 1").select(F.col("key").alias("long_key"))
    split = chunks.join(several, F.col("key").eqNullSafe(F.col("long_key")), "left_semi")
    in_order = Window.partitionBy("key").orderBy("chunk")
    known = F.array(*map(F.lit, END_COSTS))

    guessed = _mark_repeats(split).withColumns({"end": known, "last": F.lead("chunk").over(in_order).isNull()})
    parts = stored(guessed.withColumn("start", _start_costs("steps", "end")), "chunk-costs")
    while True:
        found = F.coalesce(F.lead("start").over(in_order), known)
        parts = parts.withColumn("found", let(found, lambda c: F.transform(c, lambda x: x - F.array_min(c))))
        if parts.where("found != end").isEmpty():
            break
        changed = F.when(F.col("found") != F.col("end"), F.col("steps"))
        again = F.coalesce(_start_costs(changed, F.col("found")), F.col("start"))
        parts = stored(parts.select("key", "chunk", "steps", "last", F.col("found").alias("end"), again.alias("start")), "chunk-costs")

    parts = stored(parts.select("key", "chunk", "steps", "last", "end", F.lit(START).alias("entry"), _exits("steps", "end").alias("exits")), "chunk-states")
    while True:
        parts = parts.withColumn("found", F.coalesce(F.lag(F.get("exits", F.col("entry"))).over(in_order), F.lit(START)))
        if parts.where("found != entry").isEmpty():
            return parts.select("chunk", F.col("steps").alias("joint_steps"), "end", "entry", "last")
        parts = stored(parts.select("key", "chunk", "steps", "last", "end", F.col("found").alias("entry"), "exits"), "chunk-states")


def repair_conversations(conversations: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """The cheapest repair of every conversation, in chunks: ``key``, ``chunk``, ``audit``, ``cost``, ``turns`` and what was found.

    Turns are taken by ``turn``, nulls first, then by role and text. Edits
    keep a turn (K, free), give it the chat role that fits (R, 2), delete it
    (D, 3) or insert an empty one (I, 2). Blank turns and repeats of an
    earlier turn must go; one that stays without a closing mark costs 1 more.
    ``audit`` has the edits' letters in order; of equally cheap ones the least
    in ASCII order. ``turns`` are the repaired turns with role and text, and
    ``steps`` has a letter for each turn before (:func:`step_of`).

    Almost all conversations are one chunk; the chunks of a longer one follow
    each other by ``chunk``. A null role or text counts as one space. A row
    without turn, role and text only says that its conversation exists, and
    gives an empty chunk if there is no other. Keys are whole numbers or null;
    other columns are left out.
    """
    chunks = cut_into_chunks(conversations, key, turn, role, text)

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, dict]]:
        for batch in batches:
            for row in batch.to_pylist():
                end = tuple(row["end"])
                audit, state = trace(row["steps"], end, row["entry"], row["last"])
                cost = costs(row["steps"], end)[0][row["entry"]] - end[state]
                turns = apply_edits(audit, row["roles"], row["texts"], row["entry"])
                yield sum(map(len, row["texts"])), {**row, "audit": audit, "cost": cost, "turns": turns}

    joint = chunks.join(connect_chunks(chunks), "chunk", "left").select(
        *[c for c in chunks.columns if c != "steps"],
        F.coalesce("joint_steps", "steps").alias("steps"),
        F.coalesce("end", F.array(*map(F.lit, END_COSTS))).alias("end"),
        F.coalesce("entry", F.lit(START)).alias("entry"),
        F.coalesce("last", F.lit(True)).alias("last"),
        F.col("last").isNull().alias("whole"),
    )
    kept = ["key", "first_turn", "last_turn", "different_turns", "illegal", "steps"]
    ends = [F.substring(F.get("roles", at), 1, 1) for at in (F.lit(0), F.size("roles") - 1)]
    rows = joint.select("*", ends[0].alias("first_role"), F.when(F.size("roles") > 0, ends[1]).alias("last_role"))
    schema = pa.schema(
        [*(CHUNKS.field(c) for c in kept), pa.field("first_role", pa.string()), pa.field("last_role", pa.string()), pa.field("whole", pa.bool_()), *REPAIRED]
    )
    columns = (
        "key long, first_turn long, last_turn long, different_turns long, illegal long, steps string, first_role string, last_role string, "
        "whole boolean, chunk long, audit string, cost long, turns array<struct<role: string, text: string>>"
    )
    return rows.mapInArrow(lambda batches: _in_batches(repair(batches), schema), columns).withColumnRenamed("key", key)


def text_digests(repaired: DataFrame, key: str = "conv_id") -> DataFrame:
    """``key`` and ``sha256`` of the repaired conversation, its turns as lines of role and text.

    A conversation in one chunk is hashed where it lies. The chunks of a
    longer one pass through one hash after the other, never all in memory.
    """
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit(":"), t["text"])), "\n")
    rows = repaired.select(F.col(key).alias("key"), "chunk", "whole", lines.alias("lines"), F.size("turns").alias("n"))

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, dict]]:
        conv, digest, begun = None, None, False
        for batch in batches:
            for next_conv, part in zip(*(column.to_pylist() for column in batch.columns)):
                if digest is None or next_conv != conv:
                    if digest:
                        yield 0, {"key": conv, "sha256": digest.hexdigest()}
                    conv, digest, begun = next_conv, hashlib.sha256(), False
                if part is not None:
                    digest.update(("\n" * begun + part).encode())
                    begun = True
        if digest:
            yield 0, {"key": conv, "sha256": digest.hexdigest()}

    schema = pa.schema([("key", pa.int64()), ("sha256", pa.string())])
    parts = rows.where("not whole").repartition("key").sortWithinPartitions("key", "chunk").select("key", F.when(F.col("n") > 0, F.col("lines")))
    long = parts.mapInArrow(lambda batches: _in_batches(digests(batches), schema), "key long, sha256 string")
    return rows.where("whole").select("key", F.sha2("lines", 256).alias("sha256")).union(long).withColumnRenamed("key", key)


def repair_report(repaired: DataFrame, key: str = "conv_id") -> DataFrame:
    """One row per conversation: missing turn numbers, faults by kind, role pairs that no regular conversation has, cost, audit and digest.

    Of a conversation's chunks only their few figures come together.
    """
    counts = {
        "blank": F.regexp_count("steps", F.lit(BLANK)).cast("long"),
        "duplicate": F.regexp_count("steps", F.lit(DUPLICATE)).cast("long"),
        "truncated": F.regexp_count("steps", F.lit("[A-Z]")).cast("long"),
        "illegal": F.col("illegal"),
        "cost": F.col("cost"),
        "different_turns": F.col("different_turns"),
    }
    part = F.struct("chunk", "first_turn", "last_turn", "first_role", "last_role", "audit")
    sums = repaired.groupBy(F.col(key).alias("key")).agg(
        *[F.sum(count).alias(name) for name, count in counts.items()],
        F.min("first_turn").alias("low"),
        F.max("last_turn").alias("high"),
        F.sort_array(F.collect_list(part)).alias("parts"),
    )
    digests = text_digests(repaired, key).select(F.col(key).alias("digest_key"), "sha256")

    def seams(holds: Callable[[Column, Column], Column]) -> Column:
        """How many neighbouring chunks fulfil a condition."""
        pairs = F.zip_with(F.slice("parts", 1, F.size("parts") - 1), F.slice("parts", 2, F.size("parts")), holds)
        return F.when(F.size("parts") > 1, F.size(F.filter(pairs, lambda holds: holds))).otherwise(0)

    same_turn = seams(lambda a, b: a["last_turn"] == b["first_turn"])
    wrong_roles = seams(lambda a, b: ~F.concat(a["last_role"], b["first_role"]).isin("su", "ua", "au"))
    return sums.join(digests, F.col("key").eqNullSafe(F.col("digest_key"))).select(
        F.col("key").alias(key),
        F.coalesce(F.col("high") - F.col("low") + 1 - F.col("different_turns") + same_turn, F.lit(0)).cast("long").alias("gaps"),
        "blank",
        "duplicate",
        "truncated",
        (F.col("illegal") + wrong_roles).cast("long").alias("illegal"),
        "cost",
        F.array_join(F.transform("parts", lambda p: p["audit"]), "").alias("audit"),
        F.col("sha256").alias("repaired_sha256"),
    )
