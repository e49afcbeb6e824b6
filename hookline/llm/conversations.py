"""Repair of conversations: the cheapest edits after which their turns alternate.

A repaired conversation is empty, or an optional system turn and then pairs of a user's and an
assistant's turn. A Viterbi search finds the edits. The steps of its survivors form a tree of
backpointers with reference counts; once all survivors share the oldest step, its edit is
settled and applied, so memory holds unsettled turns only. Long conversations are cut into
pieces that separate tasks search for every state in which they may begin.
"""

from __future__ import annotations

import hashlib
from collections import deque
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hookline.llm.lines import WHITE, two_hashes
from hookline.llm.routing import with_match_flag
from hookline.session import scratch_path

#: A piece ends after so many turns or bytes.
PIECE_TURNS, PIECE_BYTES = 2000, 1 << 22

#: State after each kept turn, by state and the role's initial. A conversation may end in START or PAIRED.
START, SYSTEM, ASKED, PAIRED = range(4)
NEXT = {START: {"s": SYSTEM, "u": ASKED}, SYSTEM: {"u": ASKED}, ASKED: {"a": PAIRED}, PAIRED: {"u": ASKED}}
ROLES = {"u": "user", "a": "assistant"}
#: Why a turn counts as faulty; a blank or repeated one must go.
SOUND, BLANK, DUPLICATE, TRUNCATED = range(4)
#: Costs of the edits Rerole, Delete and Insert, and of a truncated turn that stays; Keep is free.
REROLE, DELETE, INSERT, CUT_SHORT = 1, 2, 5, 5

#: A move is (state before, state after, cost, edits as initials).
Move = tuple[int, int, int, str]


def expected_role(state: int) -> str:
    """The initial of the one role, user or assistant, that may follow."""
    return "a" if state == ASKED else "u"


def _cheapest(moves: Iterable[Move]) -> tuple[Move, ...]:
    found: dict[tuple[int, int], Move] = {}
    for move in moves:
        held = found.get(move[:2])
        if held is None or move[2:] < held[2:]:
            found[move[:2]] = move
    return tuple(found.values())


def _inserts() -> tuple[Move, ...]:
    """No to three inserted turns from each state."""
    moves = []
    for start in NEXT:
        state = start
        for n in range(4):
            moves.append((start, state, n * INSERT, "I" * n))
            state = NEXT[state][expected_role(state)]
    return _cheapest(moves)


INSERTS = _inserts()


@lru_cache(maxsize=None)
def moves_of_turn(initial: str, fault: int) -> tuple[Move, ...]:
    """Every useful way past one turn, turns inserted before it included."""
    moves = []
    for start, state, cost, edits in INSERTS:
        moves.append((start, state, cost + DELETE, edits + "D"))
        if fault in (SOUND, TRUNCATED):
            cost += CUT_SHORT if fault == TRUNCATED else 0
            if initial in NEXT[state]:
                moves.append((start, NEXT[state][initial], cost, edits + "K"))
            moves.append((start, NEXT[state][expected_role(state)], cost + REROLE, edits + "R"))
    return _cheapest(moves)


class Step:
    """Edits that lead to a state, the step before, and how many steps and survivors build on it."""
    __slots__ = ("before", "edits", "used")

    def __init__(self, before: Step | None, edits: str):
        self.before, self.edits, self.used = before, edits, 1
        if before:
            before.used += 1


class Survivors:
    """The cheapest way to each state, ties going to the edits that come first in ASCII."""

    def __init__(self, state: int):
        self.best = {state: (0, Step(None, ""))}
        self.alive: deque[set[Step]] = deque()  # steps in use, by age

    def advance(self, moves: Iterable[Move]) -> None:
        best: dict[int, tuple[int, Step, str]] = {}
        for start, state, cost, edits in moves:
            if start in self.best:
                before_cost, before = self.best[start]
                cost += before_cost
                held = best.get(state)
                if held is None or cost < held[0] or cost == held[0] and self._first(before, edits, *held[1:]):
                    best[state] = (cost, before, edits)
        old, self.best = self.best, {s: (c, Step(before, edits)) for s, (c, before, edits) in best.items()}
        self.alive.append({step for _, step in self.best.values()})
        for _, step in old.values():
            self._release(step)

    @staticmethod
    def _first(one: Step, edits: str, other: Step, other_edits: str) -> bool:
        """Whether the first of two tied ways comes first, by all edits since they parted."""
        left, right = [edits], [other_edits]
        while one is not other:
            left.append(one.edits)
            right.append(other.edits)
            one, other = one.before, other.before
        return "".join(reversed(left)) < "".join(reversed(right))

    def _release(self, step: Step) -> None:
        age = len(self.alive) - 2
        while step:
            step.used -= 1
            if step.used:
                return
            if age >= 0:
                self.alive[age].discard(step)
            step, age = step.before, age - 1

    def settled(self) -> Iterator[str]:
        """Edits of the oldest steps, as long as all survivors share them; each is given once."""
        while self.alive and len(self.alive[0]) == 1:
            (step,) = self.alive.popleft()
            step.before = None
            yield step.edits

    def open_edits(self) -> list[tuple[int, int, str]]:
        """State, cost and edits not yet settled of every survivor."""
        found = []
        for state, (cost, step) in self.best.items():
            edits = []
            for _ in self.alive:
                edits.append(step.edits)
                step = step.before
            found.append((state, cost, "".join(reversed(edits))))
        return found


def moves_of_piece(turns: list[tuple[str, int]], starts: Iterable[int]) -> list[Move]:
    """The cheapest moves from each of ``starts`` past turns given as (initial, fault)."""
    moves = []
    for start in starts:
        ways, done = Survivors(start), []
        for turn in turns:
            ways.advance(moves_of_turn(*turn))
            done += ways.settled()
        moves += [(start, state, cost, "".join(done) + edits) for state, cost, edits in ways.open_edits()]
    return moves


class Repair:
    """Follows one conversation through its pieces, in order."""

    def __init__(self):
        self.ways, self.waiting = Survivors(START), deque()
        self.faults, self.illegal, self.turns = [0, 0, 0, 0], 0, 0
        self.first_turn = self.last_turn = self.last_initial = None
        self.state, self.audit, self.text, self.between = START, [], hashlib.sha256(), b""

    def add(self, piece: dict) -> None:
        """``piece``: roles, texts, faults and numbers of its turns, and its moves."""
        for number in piece["numbers"]:
            if number is not None and number != self.last_turn:
                self.first_turn = number if self.first_turn is None else self.first_turn
                self.last_turn = number
                self.turns += 1
        for role, fault in zip(piece["roles"], piece["faults"]):
            self.faults[fault] += 1
            if self.last_initial is not None:
                self.illegal += self.last_initial + role[:1] not in ("su", "ua", "au")
            self.last_initial = role[:1]
        self.waiting.append((piece["roles"], piece["texts"]))
        self.ways.advance([tuple(move.values()) for move in piece["moves"]])
        self._apply_settled()

    def _apply_settled(self) -> None:
        for edits in self.ways.settled():
            roles, texts = self.waiting.popleft() if self.waiting else ((), ())
            self.audit.append(edits)
            turns = zip(roles, texts)
            for edit in edits:
                role, text = ("", b"") if edit == "I" else next(turns)
                if edit == "D":
                    continue
                initial = role[:1] if edit == "K" else expected_role(self.state)
                self.text.update(self.between + (role if edit == "K" else ROLES[initial]).encode() + b":" + text)
                self.state, self.between = NEXT[self.state][initial], b"\n"

    def result(self) -> dict:
        """Counts, edits and the digest of the repaired conversation, after its last piece."""
        self.ways.advance([(start, PAIRED, cost, edits) for start, state, cost, edits in INSERTS if state in (START, PAIRED)])
        cost = self.ways.best[PAIRED][0]
        self._apply_settled()
        gaps = self.last_turn - self.first_turn + 1 - self.turns if self.turns else 0
        return {"gaps": gaps, "blank": self.faults[BLANK], "duplicate": self.faults[DUPLICATE],
                "truncated": self.faults[TRUNCATED], "illegal": self.illegal, "cost": cost,
                "audit": "".join(self.audit), "repaired_sha256": self.text.hexdigest()}


_COUNTS = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
_MOVE = pa.struct([("start", pa.int32()), ("state", pa.int32()), ("cost", pa.int64()), ("edits", pa.string())])
_PIECE = pa.struct([("numbers", pa.list_(pa.int64())), ("roles", pa.list_(pa.string())), ("texts", pa.list_(pa.binary())),
                    ("faults", pa.list_(pa.int32())), ("moves", pa.list_(_MOVE))])
_RESULT = pa.struct([*[(c, pa.int64()) for c in _COUNTS], ("audit", pa.string()), ("repaired_sha256", pa.string())])
_FOUND = pa.schema([("conv_id", pa.int64()), ("part", pa.int32()), ("piece_no", pa.int32()), ("piece", _PIECE), ("result", _RESULT)])
_FOUND_DDL = (
    "conv_id long, part int, piece_no int, piece struct<numbers: array<long>, roles: array<string>, texts: array<binary>, "
    "faults: array<int>, moves: array<struct<start: int, state: int, cost: long, edits: string>>>, "
    "result struct<gaps: long, blank: long, duplicate: long, truncated: long, illegal: long, cost: long, "
    "audit: string, repaired_sha256: string>")


def _cut(rows: Iterator[dict], most: int) -> Iterator[list[dict]]:
    piece, size = [], 0
    for row in rows:
        if len(piece) == most or size > PIECE_BYTES:
            yield piece
            piece, size = [], 0
        piece.append(row)
        size += len(row["text"] or b"")
    yield piece


def _in_batches(rows: Iterator[dict], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += sum(map(len, row["piece"]["texts"])) if row.get("piece") else 0
        if len(held) == 1000 or size > PIECE_BYTES:
            yield pa.RecordBatch.from_pylist(held, schema)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_pylist(held, schema)


def _pieces(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[pa.RecordBatch]:
    """Turns in order become pieces. A conversation that surely lies in this partition as a whole,
    in one piece, is repaired at once."""
    def found() -> Iterator[dict]:
        rows = (row for batch in batches for row in batch.to_pylist())
        held = None
        for nth, (conversation, own) in enumerate(groupby(rows, lambda row: row["conv_id"])):
            if held:  # another conversation follows, so this one has ended
                yield repaired(held) if nth > 1 and held["piece_no"] == 0 else held
            for piece_no, turns in enumerate(_cut(own, most)):
                if piece_no:
                    yield held
                starts = [START] if nth and not piece_no else list(NEXT)
                moves = moves_of_piece([(t["role"][:1], t["fault"]) for t in turns], starts)
                held = {"conv_id": conversation, "part": turns[0]["part"], "piece_no": piece_no, "piece": {
                    "numbers": [t["turn"] for t in turns], "roles": [t["role"] for t in turns],
                    "texts": [t["text"] or b"" for t in turns], "faults": [t["fault"] for t in turns],
                    "moves": [dict(zip(("start", "state", "cost", "edits"), m)) for m in moves]}}
        if held:
            yield held

    def repaired(row: dict) -> dict:
        repair = Repair()
        repair.add(row["piece"])
        return row | {"piece": None, "result": repair.result()}

    return _in_batches(found(), _FOUND)


def _joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pieces in order become repaired conversations."""
    def found() -> Iterator[dict]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for conversation, pieces in groupby(rows, lambda row: row["conv_id"]):
            repair = Repair()
            for row in pieces:
                if row["piece"]:
                    repair.add(row["piece"])
            yield {"conv_id": conversation} | (row["result"] or repair.result())

    return _in_batches(found(), pa.schema([("conv_id", pa.int64()), *_RESULT]))


def with_faults(turns: DataFrame) -> DataFrame:
    """Turns with ``id`` (any unique number), two hashes of role and text, and ``fault``.

    Blank: no character but ASCII white space. Duplicate: an earlier turn of the conversation
    has the same role and text. Truncated: the last character that isn't white space is none of
    ``.!?``. The first that holds counts. Only turns that may be repeated are shuffled.
    """
    spark, path = turns.sparkSession, scratch_path(turns.sparkSession, "turns")
    text = F.coalesce("text", F.lit(" "))
    turns.select("conv_id", F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit(" ")).alias("role"),
                 text.alias("text"), F.monotonically_increasing_id().alias("id")).write.parquet(path)
    bare = F.btrim("text", F.lit(WHITE))
    rows = spark.read.parquet(path).select(
        "*", *two_hashes(F.struct("role", "text")),
        F.when(bare == "", BLANK).when(~F.right(bare, F.lit(1)).isin(".", "!", "?"), TRUNCATED).otherwise(SOUND).alias("fault"))
    same = ["conv_id", "h1", "h2"]
    repeated = (rows.where(F.col("fault") != BLANK).groupBy(*same)
                .agg(F.min(F.struct("turn", "id")).alias("first"), F.count("*").alias("times")).where("times > 1")
                .select(F.xxhash64(*same).alias("key"), F.struct(*same, "first.id").alias("first")))
    rows = with_match_flag(rows, F.xxhash64(*same), repeated.select("key"), "near")
    found = rows.where("near").join(
        repeated, (F.xxhash64(*same) == F.col("key")) & F.struct(*same).eqNullSafe(F.struct(*[F.col(f"first.{c}") for c in same])), "left")
    again = found.withColumn("fault", F.when(F.col("first.id") != F.col("id"), DUPLICATE).otherwise(F.col("fault")))
    return again.drop("key", "first", "near").unionByName(rows.where("not near").drop("near"))


def repair_conversations(turns: DataFrame, piece_turns: int = PIECE_TURNS) -> DataFrame:
    """Find the cheapest repair of every conversation.

    ``turns`` has conv_id (whole numbers), turn, role and text; other columns are ignored. A null
    role or text counts as one space. Turns go by number, null first, then by role and text.
    Edits: Keep, Rerole to user or assistant, Delete, Insert of an empty turn. Returns per conv_id
    (null is one as well): gaps in the numbers, blank, duplicate and truncated turns, illegal
    neighbours, the cost, ``audit`` (initials of the edits; the first in ASCII of equally cheap
    ones) and repaired_sha256 (of ``role:text``, joined by newlines). ``piece_turns`` limits what a
    task searches in one go, not the result.
    """
    order = ["conv_id", "turn", "role", F.left("text", F.lit(100)), "h1", "h2", "id"]
    rows = with_faults(turns).repartitionByRange(*order).sortWithinPartitions(*order)
    goes = F.col("fault").isin(BLANK, DUPLICATE)
    pieces = rows.select("conv_id", "turn", "role", "fault", F.spark_partition_id().alias("part"),
                         F.when(~goes, F.col("text").cast("binary")).alias("text")).mapInArrow(
                             lambda batches: _pieces(batches, piece_turns), _FOUND_DDL)
    order = ["conv_id", "part", "piece_no"]
    result = ", ".join([*[f"{c} long" for c in _COUNTS], "audit string", "repaired_sha256 string"])
    return pieces.repartition("conv_id").sortWithinPartitions(*order).mapInArrow(_joined, f"conv_id long, {result}")
