"""Chat formatting with any template, and the spans of its turns.

The template is a black box that turns a list of turns into a text. It is
rendered for each beginning of a conversation, one turn more at a time, and
what a turn adds to the output is that turn's span. If an output does not start
with the one before it, the template has rewritten history (some drop earlier
reasoning, or number the turns left) and the conversation is marked, because
its spans then do not add up to what a model would have seen.
"""

import re
from collections.abc import Callable
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import ArrayType, BooleanType, IntegerType, StringType, StructField, StructType

Turns = list[tuple[str, str]]
Template = Callable[[Turns], str]

START, END = "<|im_start|>", "<|im_end|>"
#: Turns whose text a model learns to write.
LEARNED = ("assistant",)


def escape(text: str) -> str:
    r"""Without control strings: each ``<|`` gets a backslash, as does each
    ``<\|``, ``<\\|`` and so on, so that ``unescape`` can take it away again."""
    return re.sub(r"<(\\*)\|", r"<\1\\|", text) if "|" in text else text


def unescape(text: str) -> str:
    return re.sub(r"<(\\*)\\\|", r"<\1|", text)


def render_marked(turns: Turns) -> str:
    """Each turn as start mark, role, line break, text, end mark, line break."""
    role = lru_cache(maxsize=64)(lambda x: escape(x.replace("\\", "\\\\").replace("\n", "\\n")))
    return "".join(f"{START}{role(who)}\n{escape(text)}{END}\n" for who, text in turns)


def read_marked(formatted: str) -> Turns:
    """The turns that ``render_marked`` was given."""
    role = lambda x: re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(x))
    turns = (x.partition("\n") for x in formatted.split(START)[1:])
    return [(role(who), unescape(text.removesuffix(END + "\n"))) for who, _, text in turns]


def shared_length(a: str, b: str, back: bool = False) -> int:
    """How many characters ``a`` and ``b`` have in common from the start, or from
    the end; whole stretches are compared, half of what is left at a time."""
    done, most = 0, min(len(a), len(b))
    while done < most:
        upto = (done + most + 1) // 2
        part = (lambda x: x[len(x) - upto : len(x) - done]) if back else (lambda x: x[done:upto])
        if part(a) == part(b):
            done = upto
        else:
            most = upto - 1
    return done


def locate(turns: Turns, render: Template) -> tuple[str, list[tuple[int, int]], list[tuple[int, int]], bool]:
    """The rendered text; the span of each turn; the spans of the learned texts
    alone, without marks; and whether the template rewrites history."""
    spans, learned, rewrites, before = [], [], False, render([])
    for i, (role, _) in enumerate(turns):
        after = render(turns[: i + 1])
        start = len(before)
        if not after.startswith(before):
            rewrites, start = True, shared_length(before, after)
        spans.append((start, len(after)))
        if role in LEARNED:
            # Two texts without a common character show where the text lies.
            a, b = (render([*turns[:i], (role, x)]) for x in "ab")
            learned.append((shared_length(a, b), len(after) - shared_length(a, b, back=True)))
        before = after
    return before, spans, learned, rewrites


_SPANS = ArrayType(StructType([StructField("start", IntegerType()), StructField("end", IntegerType())]))
_FORMATTED = StructType(
    [StructField("formatted", StringType()), StructField("turns", _SPANS), StructField("learned", _SPANS), StructField("rewrites", BooleanType())]
)


def format_conversations(turns: DataFrame, render: Template = render_marked) -> DataFrame:
    """(conv_id, formatted, turns, learned, rewrites), one row per conversation.

    ``turns`` has conv_id, turn, role and text; null roles and texts count as
    empty, equal turn numbers go by role and text, and rows without a conv_id
    form one conversation. Spans count characters; ``learned`` is the loss mask.
    """

    @arrow_udf(_FORMATTED)
    def rendered(conversations: pa.Array) -> pa.Array:
        rows = []
        for conversation in conversations:
            found = locate([(x["role"], x["text"]) for x in conversation.as_py()], render)
            spans = lambda x: [{"start": a, "end": b} for a, b in x]
            rows.append({"formatted": found[0], "turns": spans(found[1]), "learned": spans(found[2]), "rewrites": found[3]})
        span = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
        return pa.array(rows, pa.struct([("formatted", pa.string()), ("turns", span), ("learned", span), ("rewrites", pa.bool_())]))

    text = lambda name: F.coalesce(name, F.lit("")).alias(name)
    ordered = F.sort_array(F.collect_list(F.struct("turn", text("role"), text("text"))))
    return turns.groupBy("conv_id").agg(ordered.alias("rows")).select("conv_id", rendered("rows").alias("x")).select("conv_id", "x.*")


def formatted_digest(conversations: DataFrame) -> DataFrame:
    """What a reader of the formatted texts gets back, as counts and digests:
    (conv_id, n_turns, turns_sha256, loss_chars, loss_sha256, formatted_chars)."""
    fields = StructType([StructField("n_turns", IntegerType()), StructField("read", StringType()), StructField("loss", StringType())])

    @arrow_udf(fields)
    def read(formatted: pa.Array, learned: pa.Array) -> pa.Array:
        rows = []
        for text, spans in zip(formatted.to_pylist(), learned.to_pylist()):
            turns = read_marked(text)
            loss = "".join(unescape(text[x["start"] : x["end"]]) for x in spans)
            rows.append({"n_turns": len(turns), "read": "".join(f"{who}\n{said}\n" for who, said in turns), "loss": loss})
        return pa.array(rows, pa.struct([("n_turns", pa.int32()), ("read", pa.string()), ("loss", pa.string())]))

    rows = conversations.select("conv_id", "formatted", read("formatted", "learned").alias("x"))
    return rows.select(
        "conv_id",
        F.col("x.n_turns").cast("long").alias("n_turns"),
        F.sha2("x.read", 256).alias("turns_sha256"),
        F.length("x.loss").cast("long").alias("loss_chars"),
        F.sha2("x.loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
