"""Rebuild conversations from an event log and render them for training.

The log holds what a chat service streamed: new messages, text deltas, edits and regenerations.
Each event names its conversation, its message and its sequence number. Folding the events of a
message gives its final text; the final messages, in order, are rendered into one string with
marks around each turn, and the assistant's texts are the spans that training learns from.

Marks all begin with ``<|``. Inside roles and texts one backslash is put into every ``<|`` (and one
more into ``<\\|``, ``<\\\\|`` and so on), so no text can look like a mark and the change can be undone.

Defined cases: a NULL text or role counts as empty; events without a sequence number come last;
events with the same number are ordered by message, kind, role and text, so repeated rows always
give the same result; an empty log gives no conversations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROLE_MARK, TEXT_MARK, END_MARK = "<|role|>", "<|text|>", "<|end|>"
#: Event kinds: delta adds to a message; message, edit and regenerate replace what it said so far.
KINDS = ("message", "delta", "edit", "regenerate")


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def final_messages(events: DataFrame) -> DataFrame:
    """Fold a log of (conv_id, message, seq, kind, role, text) into conv_id and its ordered turns.

    turns is an array of (role, text). The log is partitioned by conversation and sorted by
    sequence number; a message keeps the place of its first event and the role of its last one.
    """
    event = F.struct(
        F.col("seq").isNull().alias("unnumbered"), F.col("seq"), F.col("message"), F.col("kind"),
        F.coalesce(F.col("role"), F.lit("")).alias("role"), F.coalesce(F.col("text"), F.lit("")).alias("text"),
    )
    replaces = F.col("kind") != "delta"
    messages = (
        events.repartition("conv_id")
        .groupBy("conv_id", "message")
        .agg(F.sort_array(F.collect_list(event)).alias("events"))
    )
    start = F.array_max(F.transform("events", lambda e, i: F.when(e.kind != "delta", i + 1).otherwise(1)))
    live = F.slice("events", start, F.size("events"))
    turn = F.struct(
        F.col("events")[0].unnumbered.alias("unnumbered"), F.col("events")[0].seq.alias("seq"), F.col("message"),
        F.element_at("events", -1).role.alias("role"),
        F.array_join(F.transform(live, lambda e: e.text), "").alias("text"),
    )
    turns = messages.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    return turns.select("conv_id", F.transform("turns", lambda t: F.struct(t.role.alias("role"), t.text.alias("text"))).alias("turns"))


def render(conversations: DataFrame, learn_role: str = "assistant") -> DataFrame:
    """Add formatted (the whole conversation) and loss_spans: (start, length) of each learned text.

    Spans count characters from 0 and cover the escaped text without its marks.
    """
    parts = F.transform(
        "turns",
        lambda t: F.struct(
            F.concat(F.lit(ROLE_MARK), escape(t.role), F.lit(TEXT_MARK)).alias("head"),
            escape(t.text).alias("body"),
            (t.role == learn_role).alias("learn"),
        ),
    )
    measured = conversations.withColumn("_parts", parts)
    none = F.lit([]).cast("array<struct<start:bigint,length:bigint>>")
    place = F.struct(F.lit(0).cast("long").alias("at"), none.alias("spans"))

    def advance(state: Column, part: Column) -> Column:
        start = state["at"] + F.length(part["head"])
        length = F.length(part["body"]).cast("long")
        span = F.array(F.struct(start.alias("start"), length.alias("length")))
        return F.struct(
            (start + length + len(END_MARK)).alias("at"),
            F.when(part["learn"], F.concat(state["spans"], span)).otherwise(state["spans"]).alias("spans"),
        )

    text = F.array_join(F.transform("_parts", lambda p: F.concat(p["head"], p["body"], F.lit(END_MARK))), "")
    spans = F.aggregate("_parts", place, advance)["spans"]
    return measured.select(*conversations.columns, text.alias("formatted"), spans.alias("loss_spans"))


def read_turns(formatted: Column) -> Column:
    """The turns of a rendered conversation, as an array of (role, text)."""
    turns = F.filter(F.split(formatted, r"<\|end\|>"), lambda x: x != "")
    halves = F.transform(turns, lambda x: F.split(F.substr(x, F.lit(len(ROLE_MARK) + 1)), r"<\|text\|>"))
    return F.transform(halves, lambda h: F.struct(unescape(h[0]).alias("role"), unescape(h[1]).alias("text")))


def learned_text(formatted: Column, loss_spans: Column) -> Column:
    """All text under the loss mask, unescaped span by span."""
    cut = F.transform(loss_spans, lambda s: unescape(F.substr(formatted, (s["start"] + 1).cast("int"), s["length"].cast("int"))))
    return F.array_join(cut, "")


def format_digests(events: DataFrame) -> DataFrame:
    """Render every conversation and describe it by what can be read back from the rendered string."""
    out = render(final_messages(events)).select(
        "conv_id", "formatted", read_turns(F.col("formatted")).alias("read"),
        learned_text(F.col("formatted"), F.col("loss_spans")).alias("learned"),
    )
    told = F.array_join(F.transform("read", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return out.select(
        "conv_id",
        F.size("read").cast("long").alias("n_turns"),
        F.sha2(told, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2(F.col("learned"), 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
