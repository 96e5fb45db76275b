"""Format conversations of any common layout for chat training.

Datasets name their turns differently: a list of messages with role and content,
of turns with from and value, an instruction with its output, and so on. The
nested field paths that a row fills are hashed, and this fingerprint selects the
declared mapping that turns the row into canonical turns of role and text. A new
layout is one more entry in LAYOUTS. Everything is DataFrame operations.
"""

from __future__ import annotations

from hashlib import md5
from itertools import chain, combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from ludoscope.llm.positions import blocks_of, let, part, starts

START, STOP = "<|im_start|>", "<|im_end|>\n"
TURNS = "array<struct<role:string,text:string>>"


def _exchange(question: str, answer: str) -> str:
    return (f"array(struct('user' AS role, {question} AS text), "
            f"struct('assistant' AS role, {answer} AS text))")


#: Per layout: paths that every row has, paths that may be missing or null, and the
#: turns as SQL.
LAYOUTS = [
    (["turns.role"], ["turns.text"], "transform(turns, t -> struct(t.role, t.text))"),
    (["messages.role"], ["messages.content"], "transform(messages, m -> struct(m.role, m.content))"),
    (["conversations.from"], ["conversations.value"],
     """transform(conversations, c -> struct(
          CASE c.from WHEN 'human' THEN 'user' WHEN 'gpt' THEN 'assistant' ELSE c.from END, c.value))"""),
    (["prompt", "response"], [], _exchange("prompt", "response")),
    (["prompt", "completion"], [], _exchange("prompt", "completion")),
    (["instruction", "output"], [], _exchange("instruction", "output")),
    (["instruction", "input", "output"], [],
     _exchange("concat_ws('\\n\\n', instruction, input)", "output")),
]


def _roots() -> set[str]:
    return {p.split(".")[0] for always, more, _ in LAYOUTS for p in always + more}


def fingerprint(df: DataFrame) -> Column:
    """Hash of the layout fields that a row fills, as sorted nested paths."""
    filled = {}
    for field in df.schema.fields:
        kind = field.dataType
        if field.name not in _roots():
            continue
        if isinstance(kind, ArrayType) and isinstance(kind.elementType, StructType):
            for inner in kind.elementType.names:
                filled[f"{field.name}.{inner}"] = F.expr(
                    f"coalesce(exists(`{field.name}`, x -> x.`{inner}` IS NOT NULL), false)")
        else:
            filled[field.name] = F.col(field.name).isNotNull()
    return F.md5(F.concat_ws(",", *[F.when(filled[p], p) for p in sorted(filled)]))


def canonical_turns(df: DataFrame) -> Column:
    """The turns of each row of ``df``, with nulls as empty text.

    Null for a row whose fields match no layout, such as one without any turn.
    """
    available = set(df.columns)
    turns = F.lit(None).cast(TURNS)
    for always, more, mapping in LAYOUTS:
        if {p.split(".")[0] for p in always} <= available:
            names = {md5(",".join(sorted([*always, *some])).encode()).hexdigest() for some in
                     chain.from_iterable(combinations(more, k) for k in range(len(more) + 1))}
            turns = F.when(fingerprint(df).isin(*sorted(names)), F.expr(mapping).cast(TURNS)) \
                .otherwise(turns)
    return F.transform(turns, lambda t: F.struct(F.coalesce(t["role"], F.lit("")).alias("role"),
                                                 F.coalesce(t["text"], F.lit("")).alias("text")))


def escape(text: Column) -> Column:
    """Break every control string by one more backslash between its first characters."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\\\|", "<$1|")


def _role(role: Column) -> Column:
    return F.replace(escape(role), F.lit("\n"), F.lit("<|n|>"))


def format_chats(df: DataFrame, learn_from: str = "assistant") -> DataFrame:
    """Add formatted and loss_spans to the rows of ``df``.

    A turn is written as a start mark, the role, a line feed, the text and an end
    mark. Texts can't imitate marks: control strings in them are escaped, and
    ``read_chats`` restores them. loss_spans holds start and length (code points) of
    the texts of ``learn_from``. Both are null for rows of an unknown layout. Columns
    of ``df`` with these two names are replaced.
    """
    def write(turn: Column) -> Column:
        return F.struct(F.concat(F.lit(START), _role(turn["role"]), F.lit("\n")).alias("head"),
                        escape(turn["text"]).alias("text"), (turn["role"] == learn_from).alias("learn"))

    def join(turns: Column) -> Column:
        length = F.transform(turns, lambda t: F.length(t["head"]) + F.length(t["text"]) + len(STOP))
        spans = let(starts(length), lambda at: F.transform(turns, lambda t, i: F.when(t["learn"], F.struct(
            (F.get(at, i) + F.length(t["head"])).alias("start"), F.length(t["text"]).alias("length")))))
        return F.struct(
            F.array_join(F.transform(turns, lambda t: F.concat(t["head"], t["text"], F.lit(STOP))), "").alias("text"),
            F.filter(spans, lambda s: s.isNotNull()).alias("spans"))

    return df.withColumn("formatted", let(F.transform(canonical_turns(df), write), join)) \
        .withColumns({"loss_spans": F.col("formatted.spans"), "formatted": F.col("formatted.text")})


def read_chats(formatted: Column) -> Column:
    """The turns of a formatted conversation."""
    parts = F.filter(F.split(formatted, r"<\|im_end\|>\n"), lambda p: p != "")
    body = F.transform(parts, lambda p: F.substring(p, len(START) + 1, F.length(p)))
    return F.transform(body, lambda b: F.struct(
        unescape(F.replace(F.substring_index(b, "\n", 1), F.lit("<|n|>"), F.lit("\n"))).alias("role"),
        unescape(F.substring(b, F.length(F.substring_index(b, "\n", 1)) + 2, F.length(b))).alias("text")))


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format conversations given as rows (conv_id, turn, role, text) and check the output.

    Per conversation, all read back from its formatted text: the number and digest of
    its turns, and length and digest of the text under the loss mask. Turns are in the
    order of turn, then role and text. Rows with a null conv_id form one conversation.
    """
    chats = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(
        F.struct("turn", "role", "text"))).alias("turns"))
    # Rows that name neither role nor text are turns all the same.
    chats = chats.withColumn("turns", F.transform("turns", lambda t: F.struct(
        F.coalesce(t["role"], F.lit("")).alias("role"), t["text"].alias("text"))))
    written = format_chats(chats).select("conv_id", "formatted", "loss_spans")
    learned = let(blocks_of(F.col("formatted")), lambda blocks: F.array_join(F.transform(
        "loss_spans", lambda s: unescape(part(blocks, s["start"], s["length"]))), ""))
    read = written.select("conv_id", F.length("formatted").cast("long").alias("formatted_chars"),
                          read_chats(F.col("formatted")).alias("turns"), learned.alias("learned"))
    said = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(said, ""), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        "formatted_chars")
