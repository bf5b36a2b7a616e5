"""Chat records of any known layout as one training text with a loss mask.

Records arrive in different shapes: prompt and completion, instruction with input and
output, lists of messages under several names. A record's layout is the set of nested
fields that it fills, and its fingerprint is a hash of their paths. Fingerprints select
from a declared table of layouts how to read the record's turns, so mixed records can
stand in one table. The turns become one text whose control strings cannot be forged by
what a turn says.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import ArrayType, StructType

TURNS = "array<struct<role:string,text:string>>"
# The template's control strings. All begin with "<|", which escaped texts never hold.
START, MESSAGE, END = "<|start|>", "<|message|>", "<|end|>"


@dataclass(frozen=True)
class Said:
    """One turn, spoken by ``role``: the filled ones of some top-level fields, a blank line between them."""

    role: str
    fields: tuple[str, ...]


@dataclass(frozen=True)
class Listed:
    """Many turns: a list of structs with the speaker and the text in the named fields."""

    items: str
    role: str
    text: str
    roles: tuple[tuple[str, str], ...] = ()  # the layout's own names of speakers, and ours

    def turn(self, item: Column) -> Column:
        role = item[self.role].cast("string")
        for theirs, ours in self.roles:
            role = F.when(role == theirs, ours).otherwise(role)
        return F.struct(F.coalesce(role, F.lit("")).alias("role"),
                        F.coalesce(item[self.text].cast("string"), F.lit("")).alias("text"))


@dataclass(frozen=True)
class Layout:
    """A record layout: the turns to read, in order, and which of its fields may be missing."""

    name: str
    turns: tuple[Said | Listed, ...]
    optional: tuple[str, ...] = ()

    def paths(self) -> set[str]:
        found = set()
        for t in self.turns:
            found |= {f"{t.items}[].{t.role}", f"{t.items}[].{t.text}"} if isinstance(t, Listed) else set(t.fields)
        return found

    def variants(self) -> list[list[str]]:
        """Every set of filled fields that this layout allows."""
        may = [p for p in self.optional if p in self.paths()]
        return [sorted(self.paths() - set(gone)) for n in range(len(may) + 1) for gone in combinations(may, n)]


LAYOUTS = (
    Layout("messages", (Listed("messages", "role", "content"),)),
    Layout("turns", (Listed("turns", "role", "text"),)),
    Layout("conversations", (Listed("conversations", "from", "value", (("human", "user"), ("gpt", "assistant"))),)),
    Layout("instruction", (Said("system", ("system",)), Said("user", ("instruction", "input")), Said("assistant", ("output",))),
           optional=("system", "input")),
    Layout("prompt", (Said("system", ("system",)), Said("user", ("prompt",)), Said("assistant", ("completion",))),
           optional=("system",)),
    Layout("question", (Said("user", ("question",)), Said("assistant", ("answer",)))),
)


def _quoted(path: str) -> str:
    return ".".join(f"`{p}`" for p in path.split("."))


def _fills(schema: StructType, path: str) -> Column | None:
    """Whether a record fills a path; None if its table has no such field."""
    top, _, inner = path.partition("[].")
    field = next((f for f in schema.fields if f.name == top), None)
    if field is None or not inner:
        return None if field is None or isinstance(field.dataType, (ArrayType, StructType)) else F.col(_quoted(top)).isNotNull()
    kind = field.dataType
    if not isinstance(kind, ArrayType) or not isinstance(kind.elementType, StructType) or inner not in kind.elementType.names:
        return None
    return F.coalesce(F.exists(_quoted(top), lambda x: x[inner].isNotNull()), F.lit(False))


def _hash_of(paths: Sequence[Column]) -> Column:
    return F.xxhash64(F.concat_ws("\n", *paths))


def fingerprint(records: DataFrame, layouts: Sequence[Layout] = LAYOUTS) -> Column:
    """A hash of the nested fields that a record fills, among those that any layout reads."""
    known = sorted(set().union(*(x.paths() for x in layouts)))
    filled = [(p, _fills(records.schema, p)) for p in known]
    return _hash_of([F.when(there, F.lit(p)) for p, there in filled if there is not None] or [F.lit("")])


def _turns(layout: Layout, paths: Sequence[str]) -> Column:
    """The turns of a record that fills ``paths`` of a layout."""
    parts = []
    for t in layout.turns:
        if isinstance(t, Listed):
            parts.append(F.transform(_quoted(t.items), t.turn))
        elif any(f in paths for f in t.fields):
            said = F.concat_ws("\n\n", *(F.col(_quoted(f)).cast("string") for f in t.fields if f in paths))
            parts.append(F.array(F.struct(F.lit(t.role).alias("role"), said.alias("text"))))
    return F.concat(*parts).cast(TURNS)


def read_turns(records: DataFrame, layouts: Sequence[Layout] = LAYOUTS) -> DataFrame:
    """The records with their ``layout`` and its canonical ``turns`` (role, text).

    A missing role or text within a list is empty. A record that fills no known set of
    fields keeps both columns NULL. Other fields don't matter, except that columns named
    ``layout`` and ``turns`` are replaced.
    """
    schema = records.schema
    name, turns = F.lit(None).cast("string"), F.lit(None).cast(TURNS)
    mark = fingerprint(records, layouts)
    for layout in reversed(layouts):
        for paths in layout.variants():
            if all(_fills(schema, p) is not None for p in paths):
                fits = F.col("_fingerprint") == _hash_of([F.lit(p) for p in paths])
                name = F.when(fits, F.lit(layout.name)).otherwise(name)
                turns = F.when(fits, _turns(layout, paths)).otherwise(turns)
    marked = records.withColumn("_fingerprint", mark)
    return marked.withColumns({"layout": name, "turns": turns}).drop("_fingerprint")


def gather_turns(rows: DataFrame, conversation: str, order: str, role: str, text: str) -> DataFrame:
    """One record per conversation from a table with one row per turn: its id, and ``turns`` (role, text).

    Turns stand in ``order``, rows without one last; ties stand by role and text. Repeated
    rows are turns of their own. A missing role or text is empty.
    """
    turn = F.struct(F.col(order).isNull().alias("late"), F.col(order).alias("at"),
                    F.coalesce(F.col(role), F.lit("")).alias("role"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    return rows.groupBy(F.col(conversation)).agg(F.array_sort(F.collect_list(turn)).alias("_said")).select(
        conversation, F.transform("_said", lambda x: F.struct(x["role"].alias("role"), x["text"].alias("text"))).alias("turns"))


def escape(text: Column) -> Column:
    """Put one more backslash into every "<|", also where it already holds some."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    """Take back what ``escape`` put in."""
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def format_turns(records: DataFrame, learned: Sequence[str] = ("assistant",)) -> DataFrame:
    """The records with ``segments``: the training text in pieces (text, loss), to be put end to end.

    Every turn is written as its start, role, message and end marks around the escaped role
    and text. The loss covers the texts of the ``learned`` roles and nothing else. Records
    without turns have NULL segments.
    """
    def written(turn: Column) -> Column:
        opening = F.concat(F.lit(START), escape(turn["role"]), F.lit(MESSAGE))
        return F.array(F.struct(opening.alias("text"), F.lit(False).alias("loss")),
                       F.struct(escape(turn["text"]).alias("text"), turn["role"].isin(*learned).alias("loss")),
                       F.struct(F.lit(END).alias("text"), F.lit(False).alias("loss")))

    return records.withColumn("segments", F.flatten(F.transform("turns", written)))


def formatted_text(segments: str = "segments") -> Column:
    """The training text as a whole."""
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def parse_text(formatted: Column) -> Column:
    """The turns (role, text) that a formatted text holds."""
    pieces = F.split(formatted, r"<\|end\|>")
    return F.transform(F.slice(pieces, F.lit(1), F.size(pieces) - 1), lambda p: F.struct(
        unescape(F.substring_index(F.substring_index(p, MESSAGE, 1), START, -1)).alias("role"),
        unescape(F.substring_index(p, MESSAGE, -1)).alias("text")))


def learned_text(segments: str = "segments") -> Column:
    """All text under the loss mask, as it was said."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescape(s["text"])), "")


def chat_digest(records: DataFrame, key: str) -> DataFrame:
    """What each formatted record holds, read back from its text and mask: counts and hashes."""
    said = F.array_join(F.transform("_turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    whole = records.select(key, formatted_text().alias("_text"), learned_text().alias("_learned"))
    read = whole.select(key, "_text", "_learned", parse_text(F.col("_text")).alias("_turns"))
    return read.select(
        key, F.size("_turns").cast("bigint").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
        F.length("_learned").cast("bigint").alias("loss_chars"), F.sha2(F.col("_learned"), 256).alias("loss_sha256"),
        F.length("_text").cast("bigint").alias("formatted_chars"))
