"""Bring chat records of many layouts into one template.

Records come as JSON. The hash of a record's nested field paths selects a
declarative layout, which says where its turns are. The turns are written as

    <|im_start|>role
    text<|im_end|>

with the character spans that training should learn from (assistant texts).
A control string inside a text gets a backslash after its '<', which reading
takes away again."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
TURNS = "array<struct<role string, text string>>"


@dataclass(frozen=True)
class Layout:
    """Where a record keeps its turns: a list of messages with a role and a
    text each, or single fields whose roles are known. Fields in ``optional``
    may be missing."""
    name: str
    messages: tuple[str, str, str] | None = None  # list, role field, text field
    fields: tuple[tuple[str, str], ...] = ()  # role and field of each turn
    roles: dict[str, str] = field(default_factory=dict)  # names that mean a canonical role
    optional: tuple[str, ...] = ()

    def shapes(self) -> list[str]:
        """Nested field paths of such records, as ``record_shape`` gives them."""
        if self.messages:
            items, role, text = self.messages
            return [f"OBJECT<{items}: ARRAY<OBJECT<{', '.join(sorted({role, text}))}>>>"]
        names = {name for _, name in self.fields}
        return [f"OBJECT<{', '.join(sorted(names - set(missing)))}>"
                for n in range(len(self.optional) + 1) for missing in combinations(self.optional, n)]

    def turns(self, record: Column) -> Column:
        if self.messages:
            items, role, text = self.messages
            found = F.variant_get(record, f"$.{items}", f"array<struct<`{role}` string, `{text}` string>>")
            return F.transform(found, lambda m: F.struct(
                self._role(m[role]).alias("role"), F.coalesce(m[text], F.lit("")).alias("text")))
        turns = F.array(*[F.struct(F.lit(role).alias("role"), F.variant_get(record, f"$.{name}", "string").alias("text"))
                          for role, name in self.fields])
        return F.filter(turns, lambda t: t["text"].isNotNull())

    def _role(self, name: Column) -> Column:
        name = F.coalesce(name, F.lit(""))
        role = name
        for given, canonical in self.roles.items():
            role = F.when(name == given, F.lit(canonical)).otherwise(role)
        return role


LARGEST = 120_000_000  # bytes of a record
LAYOUTS = (
    Layout("messages", messages=("messages", "role", "content")),
    Layout("exchange", messages=("conversations", "from", "value"), roles={"human": "user", "gpt": "assistant"}),
    Layout("prompt", fields=(("user", "prompt"), ("assistant", "completion"))),
    Layout("instruction", fields=(("system", "system"), ("user", "instruction"), ("assistant", "output")), optional=("system",)),
)


def record_shape(record: Column) -> Column:
    """The nested field paths of a variant, in alphabetical order, without
    the types of their values."""
    return F.regexp_replace(F.schema_of_variant(record), r": (?!OBJECT<|ARRAY<OBJECT<)[A-Z_]+(<[A-Z_]*>)?(\([0-9,]+\))?", "")


def canonical_turns(records: DataFrame, layouts: Sequence[Layout] = LAYOUTS, id_column: str = "conv_id",
                    record_column: str = "record") -> DataFrame:
    """``id_column``, ``layout`` and ``turns`` (role and text) of every record.

    A record that is null, no JSON, or of a layout that none describes has a
    null layout and no turns; one of over 120 MB that can't be read is an error. A null text is an empty one, a null role an
    empty string. Repeated records each give a row, other columns are left
    out, and an empty table gives an empty one."""
    # Parsing gives up on texts of over 20 million characters unless told otherwise; a variant has 128 MB at most.
    record, size = F.col(record_column), F.octet_length(record_column)
    long = F.when(size > LARGEST, F.raise_error(F.concat(F.lit("A chat record is too large: "), size, F.lit(" bytes")))).when(
        size > 20_000_000, F.from_json(record, "variant", {"maxStringLen": str(LARGEST)}))
    parsed = (records.select(id_column, F.coalesce(F.try_parse_json(record), long).alias("record"))
              .withColumn("fingerprint", F.xxhash64(record_shape(F.col("record")))))
    name, turns = F.lit(None).cast("string"), F.array().cast(TURNS)
    for layout in layouts:
        known = F.lit(False)
        for shape in layout.shapes():
            known |= F.col("fingerprint") == F.xxhash64(F.lit(shape))
        known = known & F.col("record").isNotNull()
        name = F.when(known, F.lit(layout.name)).otherwise(name)
        turns = F.when(known, layout.turns(F.col("record"))).otherwise(turns)
    return parsed.select(id_column, name.alias("layout"), turns.alias("turns"))


def escape(text: Column) -> Column:
    """``text`` without '<|': every such pair, with any backslashes between,
    gets one more backslash."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def format_turns(conversations: DataFrame, id_column: str = "conv_id", learn: str = "assistant") -> DataFrame:
    """``id_column``, ``formatted`` and ``loss_spans`` (start and end, in code
    points, of the texts of the role ``learn``) of conversations with ``turns``.
    Without turns the text is empty. Line breaks in a role become spaces."""
    written = F.transform("turns", lambda t: F.struct(
        F.concat(F.lit(START), escape(F.regexp_replace(F.coalesce(t["role"], F.lit("")), "\n", " ")), F.lit("\n")).alias("head"),
        escape(F.coalesce(t["text"], F.lit(""))).alias("text"),
        F.coalesce(t["role"] == learn, F.lit(False)).alias("learn")))
    spans = F.aggregate(
        "written", F.struct(F.lit(0).cast("long").alias("at"), F.array().cast("array<struct<start long, end long, learn boolean>>").alias("spans")),
        lambda a, t: F.struct(
            (a["at"] + F.length(t["head"]) + F.length(t["text"]) + len(END) + 1).alias("at"),
            F.concat(a["spans"], F.array(F.struct(
                (a["at"] + F.length(t["head"])).alias("start"),
                (a["at"] + F.length(t["head"]) + F.length(t["text"])).alias("end"), t["learn"].alias("learn")))).alias("spans")),
        lambda a: F.transform(F.filter(a["spans"], lambda s: s["learn"]), lambda s: F.struct(s["start"], s["end"])))
    return conversations.select(id_column, written.alias("written")).select(
        id_column, F.array_join(F.transform("written", lambda t: F.concat(t["head"], t["text"], F.lit(END + "\n"))), "").alias("formatted"),
        spans.alias("loss_spans"))


def read_turns(formatted: DataFrame, id_column: str = "conv_id") -> DataFrame:
    """``id_column``, ``turns`` and ``learned`` (the unescaped texts under the
    loss spans) of formatted conversations."""
    parts = F.filter(F.split("formatted", r"<\|im_start\|>"), lambda p: p != "")

    def turn(part: Column) -> Column:
        role = F.substring_index(part, "\n", 1)
        text = F.substring(part, F.length(role) + 2, F.length(part) - F.length(role) - len(END) - 2)
        return F.struct(unescape(role).alias("role"), unescape(text).alias("text"))

    return formatted.select(
        id_column, F.transform(parts, turn).alias("turns"),
        F.transform("loss_spans", lambda s: unescape(F.substring(
            F.col("formatted"), (s["start"] + 1).cast("int"), (s["end"] - s["start"]).cast("int")))).alias("learned"))
