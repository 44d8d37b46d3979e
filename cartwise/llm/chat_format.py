"""Chat records of any known layout as one template for training on conversations.

Records arrive as VARIANT values in many layouts: a prompt with a response, an
instruction with an output, a list of messages, or one message per row.  The
names of a record's nested fields, hashed, are its fingerprint; it selects a
declarative mapping that turns the record into turns of (role, text).  The
template then marks the turns and escapes control strings inside texts, so
that no text can end a turn or start one.

Everything here is SQL expressions over columns.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
LEARNED_ROLE = "assistant"

# Inside texts "<|" becomes "<\|" and every "<\...|" gets one more backslash, so
# "<|" marks control strings only.  A line break in a role is written as a
# control string, because the first line break ends the role.
_ESCAPED = (r"<(\\*)\|", r"<$1\\|")
_UNESCAPED = (r"<\\(\\*)\|", r"<$1|")
_BREAK = "<|n|>"

_TURNS = "array<struct<role string, text string>>"


@dataclass(frozen=True)
class Layout:
    """A layout: an example of its fields, and how they become turns.

    ``turns`` lists (role, field) pairs for single fields.  For a list of
    messages, ``messages`` is the list's field, and ``role`` and ``text`` are the
    fields of one message.  ``roles`` renames roles.
    """

    fields: str
    turns: tuple[tuple[str, str], ...] = ()
    messages: str = ""
    role: str = ""
    text: str = ""
    roles: tuple[tuple[str, str], ...] = ()


_SPEAKERS = (("human", "user"), ("gpt", "assistant"))

LAYOUTS = (
    Layout("role,text", role="role", text="text"),
    Layout("content,role", role="role", text="content"),
    Layout("prompt,response", turns=(("user", "prompt"), ("assistant", "response"))),
    Layout("completion,prompt", turns=(("user", "prompt"), ("assistant", "completion"))),
    Layout("answer,question", turns=(("user", "question"), ("assistant", "answer"))),
    Layout("instruction,output", turns=(("user", "instruction"), ("assistant", "output"))),
    Layout("input,instruction,output", turns=(("system", "instruction"), ("user", "input"), ("assistant", "output"))),
    Layout("messages[content,role]", messages="messages", role="role", text="content"),
    Layout("conversations[from,value]", messages="conversations", role="from", text="value", roles=_SPEAKERS),
)


def field_paths(record: Column) -> Column:
    """The nested field names of a VARIANT record, such as ``messages[content,role]``.

    Types do not count, so a record with a NULL text has the same paths.
    """
    schema = F.schema_of_variant(record)
    nested = F.regexp_replace(schema, r": ARRAY<OBJECT<([^<>]*)>>", "[$1]")
    named = F.regexp_replace(nested, r": [A-Z]+(\([0-9,]*\))?(<[A-Z]+>)?", "")
    return F.regexp_replace(F.regexp_replace(named, r"^OBJECT<|>$", ""), ", ", ",")


def fingerprint(paths: Column) -> Column:
    """The hash of a record's field paths."""
    return F.xxhash64(paths)


def canonical_turns(record: Column) -> Column:
    """The turns of a VARIANT record as an array of (role, text); NULL for an unknown layout.

    NULL texts are empty.  NULL roles are empty too.
    """
    found, turns = fingerprint(field_paths(record)), F.lit(None).cast(_TURNS)
    for layout in LAYOUTS:
        turns = F.when(found == fingerprint(F.lit(layout.fields)), _mapped(record, layout)).otherwise(turns)
    return turns


def _mapped(record: Column, layout: Layout) -> Column:
    def field(of: Column, name: str) -> Column:
        return F.coalesce(F.try_variant_get(of, f"$.{name}", "string"), F.lit(""))

    def turn(role: Column, text: Column) -> Column:
        renamed = role
        for old, new in layout.roles:
            renamed = F.when(role == old, new).otherwise(renamed)
        return F.struct(renamed.alias("role"), text.alias("text"))

    if layout.messages:
        messages = F.try_variant_get(record, f"$.{layout.messages}", "array<variant>")
        return F.transform(messages, lambda m: turn(field(m, layout.role), field(m, layout.text)))
    if layout.turns:
        return F.array(*(turn(F.lit(role), field(record, name)) for role, name in layout.turns))
    return F.array(turn(field(record, layout.role), field(record, layout.text)))


def formatted(turns: Column) -> Column:
    """Turns in the template: per turn a start mark, the role, a line break, the text and an end mark."""
    def one(turn: Column) -> Column:
        role = F.replace(F.regexp_replace(turn["role"], *map(F.lit, _ESCAPED)), F.lit("\n"), F.lit(_BREAK))
        return F.concat(F.lit(START), role, F.lit("\n"), F.regexp_replace(turn["text"], *map(F.lit, _ESCAPED)), F.lit(f"{END}\n"))
    return F.array_join(F.transform(turns, one), "")


def parsed(chat: Column) -> Column:
    """The turns back from the template, each with its text's place: (role, text, start, length).

    ``start`` counts characters of the formatted chat from 0, ``length`` those of
    the escaped text.
    """
    pieces = F.filter(F.split(chat, r"\Q" + START + r"\E"), lambda piece: piece != "")

    def one(piece: Column, before: Column) -> Column:
        role = F.substring_index(piece, "\n", 1)
        rest = F.length(role) + 1
        length = F.length(piece) - rest - len(END) - 1
        return F.struct(
            _plain(F.replace(role, F.lit(_BREAK), F.lit("\n"))).alias("role"),
            _plain(F.substring(piece, rest + 1, length)).alias("text"),
            (before + len(START) + rest).cast("bigint").alias("start"), length.cast("bigint").alias("length"))

    sizes = F.transform(pieces, lambda piece: F.length(piece) + len(START))
    sums = F.aggregate(sizes, F.array(F.lit(0)), lambda sums, n: F.concat(sums, F.array(F.element_at(sums, -1) + n)))
    return F.zip_with(pieces, F.slice(sums, 1, F.size(pieces)), one)


def _plain(text: Column) -> Column:
    return F.regexp_replace(text, *map(F.lit, _UNESCAPED))


def loss_mask(turns: Column) -> Column:
    """The stretches (start, length) of a formatted chat that a model learns to write."""
    learned = F.filter(turns, lambda t: t["role"] == LEARNED_ROLE)
    return F.transform(learned, lambda t: F.struct(t["start"].alias("start"), t["length"].alias("length")))


def masked_text(chat: Column, mask: Column) -> Column:
    """All text under the mask, unescaped, with nothing between."""
    return F.array_join(F.transform(mask, lambda m: _plain(F.substring(chat, m["start"] + 1, m["length"]))), "")


def formatted_conversations(records: DataFrame) -> DataFrame:
    """(conv_id, chat, loss): one formatted chat per conversation, with its loss mask.

    ``records`` holds (conv_id, turn, record); a conversation's records follow
    each other by ``turn``, NULL first, and where turns tie by their content.
    Records of unknown layouts raise an error rather than vanish.  A NULL
    conv_id is a conversation of its own.
    """
    turns = F.coalesce(canonical_turns(F.col("record")), F.raise_error(F.lit("a record has an unknown layout")).cast(_TURNS))
    gathered = records.select("conv_id", F.struct("turn", turns.alias("turns")).alias("part")).groupBy("conv_id").agg(
        F.sort_array(F.collect_list("part")).alias("parts"))
    chats = gathered.select("conv_id", formatted(F.flatten(F.col("parts.turns"))).alias("chat"))
    return chats.withColumn("loss", loss_mask(parsed(F.col("chat"))))
