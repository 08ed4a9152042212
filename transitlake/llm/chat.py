"""Chat records of different layouts as canonical turns, formatted for training with a loss mask.

Everything here is column expressions. A record's layout is recognised by a
hash of the field paths that hold a value.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

START, SEPARATOR, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>\n"
#: Strings that chat templates and tokenizers take as control marks, split after their first character.
CONTROL = r"(\||/?s>|/?INST\]|/?<?/?SYS>>)"


@dataclass(frozen=True)
class Layout:
    """How to read one layout: either a list of messages, or one field for each turn.

    ``messages`` names the list and its role and text fields; ``turns`` pairs a
    role with a field. Fields in ``optional`` may be missing.
    """

    name: str
    turns: tuple[tuple[str, str], ...] = ()
    messages: tuple[str, str, str] | None = None
    optional: tuple[str, ...] = ()

    def paths(self) -> list[str]:
        if self.messages:
            return [f"{self.messages[0]}[].{field}" for field in self.messages[1:]]
        return [field for _, field in self.turns]

    def columns(self) -> list[str]:
        return [self.messages[0]] if self.messages else self.paths()


LAYOUTS = (
    Layout("messages", messages=("messages", "role", "content"), optional=("messages[].role", "messages[].content")),
    Layout("dialogue", messages=("conversations", "from", "value"), optional=("conversations[].from", "conversations[].value")),
    Layout("prompt", turns=(("system", "system"), ("user", "prompt"), ("assistant", "completion")), optional=("system",)),
    Layout("instruction", turns=(("user", "instruction"), ("user", "input"), ("assistant", "output")), optional=("input",)),
)


def present_paths(schema: T.StructType, top: str = "") -> list[Column]:
    """For each field of the schema, its path where the record holds a value there, else null."""
    found = []
    for field in schema.fields:
        path, column = f"{top}{field.name}", F.col(f"{top}`{field.name}`" if not top else f"{top}{field.name}")
        kind = field.dataType
        if isinstance(kind, T.StructType):
            found += present_paths(kind, f"{path}.")
        elif isinstance(kind, T.ArrayType) and isinstance(kind.elementType, T.StructType):
            found.append(F.when(column.isNotNull(), f"{path}[]"))
            found += [F.when(F.exists(column, element_has(part.name)), f"{path}[].{part.name}") for part in kind.elementType.fields]
        else:
            found.append(F.when(column.isNotNull(), path))
    return found


def element_has(field: str):
    return lambda element: element[field].isNotNull()


def layout_fingerprint(paths: list[str]) -> Column:
    return F.xxhash64(F.lit("\n".join(sorted(paths))))


def canonical_turns(records: DataFrame, keep: list[str], layouts: tuple[Layout, ...] = LAYOUTS) -> DataFrame:
    """``keep``, the ``layout`` of each record and its ``turns`` (role, text).

    All other columns are fields of the records. Null roles and texts in a
    message list become empty. A record whose fields fit no layout keeps its row with null
    ``layout`` and ``turns``.
    """
    fields = T.StructType([f for f in records.schema.fields if f.name not in keep])
    present = F.array_sort(F.array_compact(F.array(*present_paths(fields))))
    marked = records.withColumn("__layout", F.xxhash64(F.array_join(present, "\n")))
    name, turns = F.lit(None).cast("string"), F.lit(None).cast("array<struct<role:string,text:string>>")
    for layout in layouts:
        if not set(layout.columns()) <= set(fields.names):
            continue
        always = [p for p in layout.paths() if p not in layout.optional] + ([f"{layout.messages[0]}[]"] if layout.messages else [])
        accepted = [layout_fingerprint([*always, *extra]) for n in range(len(layout.optional) + 1) for extra in combinations(layout.optional, n)]
        fits = F.col("__layout").isin(*accepted)
        turns = F.when(fits, read_turns(layout)).otherwise(turns)
        name = F.when(fits, layout.name).otherwise(name)
    return marked.select(*keep, name.alias("layout"), turns.alias("turns"))


def read_turns(layout: Layout) -> Column:
    """The turns of a record as its layout describes them."""
    if layout.messages:
        column, role, text = layout.messages
        return F.transform(column, lambda m: F.struct(F.coalesce(m[role], F.lit("")).alias("role"), F.coalesce(m[text], F.lit("")).alias("text")))
    each = [F.when(F.col(field).isNotNull(), F.struct(F.lit(role).alias("role"), F.col(field).alias("text"))) for role, field in layout.turns]
    return F.array_compact(F.array(*each))


def escape(text: Column) -> Column:
    """Put a backslash into every control string, and one more where there are some already."""
    return F.regexp_replace(text, rf"([<\[])(\\*){CONTROL}", r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])\\(\\*){CONTROL}", "$1$2$3")


def format_chats(chats: DataFrame) -> DataFrame:
    """Add ``formatted`` and ``loss_mask`` to rows with ``turns``.

    The mask has an entry for each turn: how many characters of the turn to
    skip and how many then count for the loss, which are the (escaped) text of
    assistant turns and none of others. Null turns give nulls.
    """
    head = lambda turn: F.concat(F.lit(START), escape(turn["role"]), F.lit(SEPARATOR))
    whole = F.transform("turns", lambda turn: F.concat(head(turn), escape(turn["text"]), F.lit(END)))
    counts = lambda turn: F.when(turn["role"] == "assistant", F.char_length(escape(turn["text"]))).otherwise(0)
    mask = F.transform("turns", lambda turn: F.struct(F.char_length(head(turn)).alias("skip"), counts(turn).alias("take")))
    return chats.withColumns({"formatted": F.array_join(whole, ""), "loss_mask": mask})


def read_chats(formatted: DataFrame) -> DataFrame:
    """Read ``turns`` and ``loss_text`` (all text under the mask) back from ``formatted`` and ``loss_mask``."""
    pieces = F.split("formatted", END.replace("|", r"\|"), -1)
    pieces = F.slice(pieces, F.lit(1), F.size(pieces) - 1)
    parts = F.transform(pieces, lambda piece: F.split(F.substring(piece, F.lit(len(START) + 1), F.char_length(piece)), SEPARATOR.replace("|", r"\|"), 2))
    turns = F.transform(parts, lambda part: F.struct(unescape(part[0]).alias("role"), unescape(part[1]).alias("text")))
    under = F.zip_with(pieces, "loss_mask", lambda piece, mask: unescape(F.substring(piece, mask["skip"] + 1, mask["take"])))
    return formatted.withColumns({"turns": turns, "loss_text": F.array_join(under, "")})


def chat_digests(records: DataFrame, keep: list[str]) -> DataFrame:
    """Format records of any known layout and describe what reads back from the result."""
    chats = read_chats(format_chats(canonical_turns(records, keep)).drop("turns"))
    lines = F.array_join(F.transform("turns", lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n"))), "")
    return chats.select(
        *keep,
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.encode(lines, "UTF-8"), 256).alias("turns_sha256"),
        F.char_length("loss_text").cast("long").alias("loss_chars"),
        F.sha2(F.encode("loss_text", "UTF-8"), 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"),
        "layout",
    )
