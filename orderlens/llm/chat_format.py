"""Bring chat records of different layouts into one turn list and one training text.

Each record is a ``VARIANT`` value.  Its nested field paths are hashed, and the
hashes select a declarative ``Layout`` that says where its turns are: the
first one whose own paths the record has.  Further fields, such as an id,
change nothing.  Turns are then written with marks around them:

    <|im_start|>ROLE
    TEXT<|im_end|>

Marks inside roles and texts are escaped, so the formatted text can always be
read back.  Everything is a DataFrame expression.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>\n"
TURNS = "array<struct<role:string,text:string>>"


# Parts of a variant's schema: quoted and plain field names, what opens and closes a value, and plain types.
SCHEMA_PARTS = r"`(?:[^`]|``)*`: |[^<>:, ]+: |OBJECT<|ARRAY<|>|[A-Z_]+(?:\([0-9, ]+\))?"


def _paths(example: object, path: tuple[str, ...] = ()) -> list[str]:
    """Field paths of an example record, as ``field_paths`` names them."""
    if isinstance(example, dict):
        return [p for name, value in example.items() for p in _paths(value, (*path, name))]
    if isinstance(example, list):
        return _paths(example[0], (*path, "[]"))
    return [".".join(path)]


@dataclass(frozen=True)
class Layout:
    """An example record, whose field paths identify the layout, and how to read the turns from such a record."""

    name: str
    example: dict
    turns: Callable[[Column], Column]

    def fits(self, hashes: Column) -> Column:
        """Whether a record with these path hashes has all fields of the layout."""
        own = F.array(*[F.xxhash64(F.lit(path)) for path in _paths(self.example)])
        return F.size(F.array_except(own, hashes)) == 0


def _field(record: Column, name: str) -> Column:
    return F.try_variant_get(record, f"$.{name}", "string")


def _said(*turns: tuple[str, Column]) -> Column:
    return F.array(*[F.struct(F.lit(role).alias("role"), text.alias("text")) for role, text in turns])


def _messages(field: str, role: str, text: str, roles: dict[str, str] | None = None) -> Callable[[Column], Column]:
    """Turns kept as an array of objects, with their role names translated where ``roles`` has them."""
    def read(record: Column) -> Column:
        items = F.try_variant_get(record, f"$.{field}", f"array<struct<{role}:string,{text}:string>>")

        def turn(item: Column) -> Column:
            name = item[role]
            for old, new in (roles or {}).items():
                name = F.when(item[role] == old, new).otherwise(name)
            return F.struct(name.alias("role"), item[text].alias("text"))
        return F.transform(items, turn)
    return read


def _instruction(record: Column) -> Column:
    """An instruction with an optional input below it, then the answer."""
    context = F.coalesce(_field(record, "input"), F.lit(""))
    asked = F.coalesce(_field(record, "instruction"), F.lit(""))
    return _said(("user", F.when(context == "", asked).otherwise(F.concat(asked, F.lit("\n\n"), context))),
                 ("assistant", _field(record, "output")))


LAYOUTS = (
    Layout("messages", {"messages": [{"role": "", "content": ""}]}, _messages("messages", "role", "content")),
    Layout("turns", {"turns": [{"role": "", "text": ""}]}, _messages("turns", "role", "text")),
    Layout("conversations", {"conversations": [{"from": "", "value": ""}]},
           _messages("conversations", "from", "value", {"human": "user", "gpt": "assistant"})),
    Layout("prompt_response", {"prompt": "", "response": ""},
           lambda r: _said(("user", _field(r, "prompt")), ("assistant", _field(r, "response")))),
    Layout("prompt_completion", {"prompt": "", "completion": ""},
           lambda r: _said(("user", _field(r, "prompt")), ("assistant", _field(r, "completion")))),
    Layout("instruction", {"instruction": "", "input": "", "output": ""}, _instruction),
    Layout("instruction_output", {"instruction": "", "output": ""}, _instruction),
)


def field_paths(record: Column) -> Column:
    """Paths of a record's values, such as ``turns.[].text``; value types and nulls do not change them."""
    def step(state: Column, part: Column) -> Column:
        path, found = state["path"], state["found"]
        name, opens = part.endswith(": "), part.endswith("<")
        inner = (F.when(name, F.concat(path, F.array(F.left(part, F.length(part) - 2))))
                 .when(part == "ARRAY<", F.concat(path, F.array(F.lit("[]")))).when(opens, path)
                 .otherwise(F.slice(path, F.lit(1), F.greatest(F.size(path) - 1, F.lit(0)))))
        value = ~name & ~opens & (part != ">")
        return F.struct(inner.alias("path"), F.when(value, F.concat(found, F.array(F.array_join(path, "."))))
                        .otherwise(found).alias("found"))

    none = F.array().cast("array<string>")
    parts = F.regexp_extract_all(F.schema_of_variant(record), F.lit(SCHEMA_PARTS), F.lit(0))
    return F.aggregate(parts, F.struct(none.alias("path"), none.alias("found")), step, lambda state: state["found"])


def unread_layouts(records: DataFrame, record_col: str = "record", layouts: Sequence[Layout] = LAYOUTS) -> DataFrame:
    """``paths`` of records that no layout fits, and how many ``records`` have just these; null records have none."""
    paths = F.array_sort(F.coalesce(field_paths(F.col(record_col)), F.array().cast("array<string>")))
    known = F.lit(False)
    for layout in layouts:
        known |= layout.fits(F.transform("paths", lambda p: F.xxhash64(p)))
    return records.select(paths.alias("paths")).groupBy("paths").agg(F.count("*").alias("records")).where(~known)


def escaped(text: Column) -> Column:
    """Put one more backslash inside every ``<|``, ``<\\|``, ...: the result holds no mark."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def _one_line(role: Column) -> Column:
    return F.replace(F.replace(role, F.lit("\\"), F.lit("\\-")), F.lit("\n"), F.lit("\\n"))


def _any_line(role: Column) -> Column:
    return F.replace(F.replace(role, F.lit("\\n"), F.lit("\n")), F.lit("\\-"), F.lit("\\"))


def format_chats(records: DataFrame, id_col: str = "conv_id", record_col: str = "record",
                 layouts: Sequence[Layout] = LAYOUTS, loss_roles: Sequence[str] = ("assistant",)) -> DataFrame:
    """One row per record: id, ``layout``, ``formatted``, and ``loss_mask``.

    ``loss_mask`` has one entry per turn: how many characters (code points) of
    the formatted text to skip, and how many to train on after them.  Null
    roles and texts count as empty.  A record that no layout fits, or null,
    gets a null layout, an empty text and an empty mask; ``unread_layouts``
    lists these.  Repeated records are formatted each; other columns are ignored.
    """
    record = F.col(record_col)
    layout, turns = F.lit(None).cast("string"), F.lit(None).cast(TURNS)
    for known in reversed(layouts):
        found = known.fits(F.col("_hashes"))
        layout = F.when(found, known.name).otherwise(layout)
        turns = F.when(found, known.turns(record).cast(TURNS)).otherwise(turns)

    def written(turn: Column) -> Column:
        role, text = (F.coalesce(turn[x], F.lit("")) for x in ("role", "text"))
        return F.struct(
            F.concat(F.lit(START), escaped(_one_line(role)), F.lit("\n")).alias("head"),
            escaped(text).alias("body"), role.isin(list(loss_roles)).alias("loss"))

    def masked(turn: Column) -> Column:
        head, body = F.length(turn["head"]), F.length(turn["body"])
        return F.struct(F.when(turn["loss"], head).otherwise(head + body).alias("skip"),
                        F.when(turn["loss"], body).otherwise(0).alias("train"))

    none = F.array().cast("array<struct<head:string,body:string,loss:boolean>>")
    return (records.select(F.col(id_col), record, F.transform(field_paths(record), lambda p: F.xxhash64(p)).alias("_hashes"))
            .select(id_col, layout.alias("layout"), turns.alias("_turns"))
            .select(id_col, "layout", F.coalesce(F.transform("_turns", written), none).alias("_written"))
            .select(id_col, "layout",
                    F.array_join(F.transform("_written", lambda t: F.concat(t["head"], t["body"], F.lit(END))), "")
                    .alias("formatted"),
                    F.transform("_written", masked).alias("loss_mask")))


def read_chats(formatted: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """Read ``formatted`` and ``loss_mask`` back: id, ``turns`` (role, text) and ``loss_texts``, both unescaped."""
    parts = F.split("formatted", r"\Q" + END + r"\E")
    said = F.slice(parts, 1, F.size(parts) - 1)

    def turn(part: Column) -> Column:
        head = F.substring_index(part, "\n", 1)
        return F.struct(_any_line(unescaped(F.substring(head, F.lit(len(START) + 1), F.length(head)))).alias("role"),
                        unescaped(F.substring(part, F.length(head) + 2, F.length(part))).alias("text"))

    return formatted.select(
        id_col, F.transform(said, turn).alias("turns"),
        F.zip_with(said, "loss_mask", lambda part, m: unescaped(F.substring(part, m["skip"] + 1, m["train"])))
        .alias("loss_texts"))


def conversation_records(turns: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """Gather rows (id, turn, role, text) into one ``turns`` record per conversation, in order of ``turn``.

    Rows that share a turn number are ordered by role and text; repeated rows
    stay.  Null texts become empty.  One conversation becomes one row, so its
    text has to fit a row; there is no other limit.
    """
    rows = F.array_sort(F.collect_list(F.struct(
        "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))))
    said = F.transform(rows, lambda r: F.struct(r["role"].alias("role"), r["text"].alias("text")))
    return turns.groupBy(id_col).agg(F.to_variant_object(F.struct(said.alias("turns"))).alias("record"))
