"""Chats as training text, built and read back with column expressions only.

A chat becomes blocks, one per run of neighbouring turns with the same role:

    <|start|>user<|message|>first text<|next|>second text<|end|>

A control string inside a role or a text gets a backslash behind its first
character, one more than it had there, so that it stays text for the trainer
and reading back restores it exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, MESSAGE, NEXT, END = "<|start|>", "<|message|>", "<|next|>", "<|end|>"
# What follows the first character of a control string, in this template or in other common ones.
CONTROL = r"\|(?:start|message|next|end|im_start|im_end|endoftext)\|>|/?s>|/?INST\]|</?SYS>>"
TRAINED_ROLE = "assistant"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])(\\*)(?={CONTROL})", r"$1$2\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[]\\*)\\(?={CONTROL})", "$1")


def format_chats(turns: DataFrame) -> DataFrame:
    """One row per ``conv_id``: ``formatted`` and the ``segments`` it consists of.

    Turns are ordered by ``turn``, equal or null ones by role and text; null
    roles and texts are empty.  Each segment says whether a trainer computes
    the loss on it; these are exactly the assistant's texts.  Repeated rows are
    repeated turns.  Rows without a ``conv_id`` form one conversation.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    chats = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    n = F.size("turns")

    def opens(i: Column) -> Column:
        return (i == 0) | (F.col("turns")[i - 1]["role"] != F.col("turns")[i]["role"])

    # Merge neighbours of one role: where each run begins, then the slice up to the next run.
    chats = chats.withColumn("begins", F.filter(F.sequence(F.lit(0), n - 1), opens))
    chats = chats.withColumn("runs", F.transform("begins", lambda begin, i: F.slice(
        "turns", begin + 1, F.coalesce(F.get("begins", i + 1), n) - begin)))

    def segment(text: Column, loss: Column | bool = False) -> Column:
        return F.struct(text.alias("text"), (F.lit(loss) if isinstance(loss, bool) else loss).alias("loss"))

    def block(run: Column) -> Column:
        role = run[0]["role"]
        texts = F.flatten(F.transform(run, lambda t, i: F.array(
            segment(F.when(i == 0, F.concat(F.lit(START), escape(role), F.lit(MESSAGE))).otherwise(F.lit(NEXT))),
            segment(escape(t["text"]), role == TRAINED_ROLE))))
        return F.concat(texts, F.array(segment(F.lit(END))))

    chats = chats.withColumn("segments", F.flatten(F.transform("runs", block)))
    return chats.select("conv_id", F.array_join(F.col("segments.text"), "").alias("formatted"), "segments")


def read_chats(formatted: DataFrame) -> DataFrame:
    """``formatted`` rows plus ``turns``: the roles and texts parsed back from the formatted text."""
    blocks = F.split("formatted", r"<\|end\|>")

    def turns(block: Column) -> Column:
        parts = F.split(block, r"<\|message\|>", 2)
        role = unescape(F.regexp_replace(parts[0], r"^<\|start\|>", ""))
        return F.transform(F.split(parts[1], r"<\|next\|>"), lambda text: F.struct(
            role.alias("role"), unescape(text).alias("text")))

    return formatted.withColumn("turns", F.flatten(F.transform(F.slice(blocks, 1, F.size(blocks) - 1), turns)))


def chat_digests(turns: DataFrame) -> DataFrame:
    """Digests of each formatted chat, taken from what reading it back gives."""
    chats = read_chats(format_chats(turns))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    trained = F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescape(s["text"]))
    chats = chats.withColumn("trained", F.array_join(trained, ""))
    return chats.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("turns_sha256"),
        F.char_length("trained").cast("long").alias("loss_chars"),
        F.sha2(F.col("trained").cast("binary"), 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"),
    )
