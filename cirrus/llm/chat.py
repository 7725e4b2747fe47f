"""Format conversations as training windows with a token budget.

Each turn is written between marks. Marks that stand in a text are escaped, so the turns can be read back
exactly. A long conversation becomes several windows, cut between turns: running sums of the turns' tokens
show how far each window reaches. Every window begins with the conversation's system turn, then repeats a
limited part of the turns before it, and then has new turns. Only new assistant turns are targets, so
no target is trained on twice.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cirrus.llm.bpe import PATTERN

OPEN, CLOSE = "<turn {}>\n", "\n</turn>\n"
#: Tokens counted for the marks of a turn.
MARK_TOKENS = 12
#: A conversation is dealt with in stretches of so many budgets, so no task ever holds a very long one.
STRETCH = 32


def escape(text: str) -> str:
    """Put one more backslash before every mark in a text."""
    return re.sub(r"(\\*)(</?turn)", r"\\\1\2", text)


def unescape(text: str) -> str:
    return re.sub(r"\\(\\*</?turn)", r"\1", text)


def write_turn(role: str, text: str) -> tuple[str, int, int]:
    """A formatted turn, and where its text begins and ends."""
    head = OPEN.format(re.sub(r"([\\>])", r"\\\1", role).replace("\n", r"\n"))
    body = escape(text)
    return head + body + CLOSE, len(head), len(head) + len(body)


def read_turns(text: str) -> Iterator[tuple[str, str]]:
    """The (role, text) pairs of formatted turns."""
    at = 0
    while at < len(text):
        head = re.compile(r"<turn ((?:[^\\>]|\\.)*)>\n").match(text, at)
        end = text.index(CLOSE, head.end())
        role = re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], head[1])
        yield role, unescape(text[head.end() : end])
        at = end + len(CLOSE)


def _shortened(system, most: int):
    """A system turn of at most `most` tokens: its text is cut to as many bytes, as a token has one byte or more."""
    if system is None or system["size"] <= most:
        return system
    text = system["text"].encode()[: max(0, most - MARK_TOKENS)].decode(errors="ignore")
    return {"at": system["at"], "role": system["role"], "text": text, "size": len(text.encode()) + MARK_TOKENS}


def cut(turns: list, system, budget: int, history: int) -> list[dict]:
    """Windows over one stretch of a conversation.

    `turns` have `at`, the tokens before them in the conversation, `size`, `role`, `text` and `fresh`;
    those that are not fresh only serve as history. A turn that does not fit beside the system turn has a window
    to itself, the only kind that may exceed the budget. The system turn may take half of the budget in each
    window. A longer one is written in full once, where it stands, and after that only its beginning is repeated.
    """
    turns = sorted(turns, key=lambda t: t["at"])
    system = _shortened(system, budget // 2)
    begins = np.array([t["at"] for t in turns])
    ends = begins + np.array([t["size"] for t in turns])
    i, out = next((k for k, t in enumerate(turns) if t["fresh"]), len(turns)), []
    while i < len(turns):
        lead = [system] if system is not None and system["at"] < begins[i] else []
        room = budget - sum(t["size"] for t in lead)
        back = min(int(np.searchsorted(begins, begins[i] - min(history, room // 2))), i)
        stop = int(np.searchsorted(ends, begins[back] + room, "right"))
        if stop <= i:  # no new turn fits beside the history
            back, stop = i, max(i + 1, int(np.searchsorted(ends, begins[i] + room, "right")))
        if stop == i + 1 and turns[i]["size"] > room:
            lead, back = [], i
        lead += [t for t in turns[back:i] if not lead or t["at"] != system["at"]]
        fresh = turns[i:stop]
        text = "".join(write_turn(t["role"], t["text"])[0] for t in lead)
        fresh_from, loss = len(text), []
        for t in fresh:
            turn, start, end = write_turn(t["role"], t["text"])
            if t["role"] == "assistant":
                loss.append({"start": len(text) + start, "end": len(text) + end})
            text += turn
        size = sum(int(t["size"]) for t in lead + fresh)
        out.append({"at": int(begins[i]), "text": text, "fresh_from": fresh_from, "loss": loss, "n_tokens": size})
        i = stop
    return out


WINDOWS = "array<struct<at: long, text: string, fresh_from: int, loss: array<struct<start: int, end: int>>, n_tokens: long>>"


def windows(turns: DataFrame, ranks: dict[bytes, int], budget: int = 2048, history: int = 256) -> DataFrame:
    """(conv_id, at, text, fresh_from, loss, n_tokens): the windows of all conversations.

    `at` orders the windows of a conversation. New turns begin at character `fresh_from`, and `loss` lists
    the character ranges of the targets. Turns are taken by `turn`, then role and text, nulls first. A null role or
    text is empty; a repeated row is a turn of its own.
    """
    shared = turns.sparkSession.sparkContext.broadcast(ranks)

    @F.pandas_udf("long")
    def tokens(texts: pd.Series) -> pd.Series:
        bpe = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=shared.value, special_tokens={})
        return pd.Series([len(bpe.encode_ordinary(x)) + MARK_TOKENS for x in texts], dtype="int64")

    rows = turns.select(
        "conv_id", "turn", *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")), F.floor(F.col("turn") / 256).alias("block")
    ).withColumn("size", tokens("text"))
    # running sums in two levels: within blocks of turns, and over the sums of the blocks
    inner = Window.partitionBy("conv_id", "block").orderBy("turn", "role", "text").rowsBetween(Window.unboundedPreceding, -1)
    outer = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("at", F.coalesce(F.sum("size").over(inner), F.lit(0)))
    blocks = rows.groupBy("conv_id", "block").agg(F.sum("size").alias("all"))
    blocks = blocks.select(
        F.col("conv_id").alias("_conv"), F.col("block").alias("_block"), F.coalesce(F.sum("all").over(outer), F.lit(0)).alias("_before")
    )
    same = F.col("conv_id").eqNullSafe(F.col("_conv"))
    rows = rows.join(blocks, same & F.col("block").eqNullSafe(F.col("_block"))).withColumn("at", F.col("at") + F.col("_before"))
    rows = rows.drop("_conv", "_block", "_before")

    turn = F.struct("at", "size", "role", "text")
    system = rows.filter("role = 'system'").groupBy(F.col("conv_id").alias("_conv")).agg(F.min(turn).alias("system"))
    stretch = F.floor(F.col("at") / (STRETCH * budget))
    places = F.array(
        F.struct(stretch.alias("stretch"), F.lit(True).alias("fresh")),
        F.struct((stretch + 1).alias("stretch"), F.lit(False).alias("fresh")),
    )
    near = F.filter(places, lambda p: p["fresh"] | (F.col("at") >= p["stretch"] * STRETCH * budget - history))
    placed = rows.select("conv_id", "at", "size", "role", "text", F.explode(near).alias("place"))
    groups = placed.groupBy("conv_id", "place.stretch").agg(
        F.collect_list(F.struct("at", "size", "role", "text", "place.fresh")).alias("turns")
    )

    @F.pandas_udf(WINDOWS)
    def cut_all(groups: pd.Series, systems: pd.Series) -> pd.Series:
        return pd.Series([cut(list(t), s[0], budget, history) for t, s in zip(groups, systems)])

    joined = groups.join(system, same, "left")
    return joined.select("conv_id", F.explode(cut_all("turns", F.array("system"))).alias("window")).select("conv_id", "window.*")
