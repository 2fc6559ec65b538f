"""Chat formatting with a checked round trip.

A conversation becomes one text of marked turns. Every turn is rendered, parsed again and compared
with its source; where its content would be read as a control string, or as an escaped one, it is
escaped until the parser returns it unchanged.
"""

from __future__ import annotations

import hashlib
import re

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START, MIDDLE, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"

# Strings that this template or common tokenizers read as control tokens.
CONTROL_STRINGS = (START, MIDDLE, END, "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]",
                   "<<SYS>>", "<</SYS>>")

# A control string with any number of backslashes after its first character. Escaping adds one,
# unescaping takes one away, so both are exact for texts that hold backslashes themselves.
GUARDED = re.compile("|".join(
    f"{re.escape(c[0])}\\\\*{re.escape(c[1:])}" for c in CONTROL_STRINGS))
CONTROL = re.compile("|".join(map(re.escape, CONTROL_STRINGS)))
TRAINED_ROLE = "assistant"


def escape(content: str) -> str:
    return GUARDED.sub(lambda m: m[0][0] + "\\" + m[0][1:], content)


def unescape(content: str) -> str:
    return GUARDED.sub(lambda m: m[0][0] + m[0][2:], content)


def parse(formatted: str) -> list[tuple[str, str]] | None:
    """The (role, text) turns of a formatted text, or None where control strings are out of place."""
    marks = [(m.start(), m.end(), m[0]) for m in CONTROL.finditer(formatted)]
    if len(marks) % 3 or [m[2] for m in marks] != [START, MIDDLE, END] * (len(marks) // 3):
        return None
    edges = [0, *[m[1] for m in marks[2::3]]]
    if [m[0] for m in marks[::3]] + [len(formatted)] != edges:
        return None
    return [(unescape(formatted[a[1]:b[0]]), unescape(formatted[b[1]:c[0]]))
            for a, b, c in zip(marks[::3], marks[1::3], marks[2::3])]


def render_turn(role: str, text: str) -> str:
    """One marked turn that parses back to exactly (role, text)."""
    shown_role, shown_text = role, text
    while parse(turn := f"{START}{shown_role}{MIDDLE}{shown_text}{END}") != [(role, text)]:
        if (shown_role, shown_text) == (escape(role), escape(text)):
            raise ValueError("a turn does not survive the round trip")
        shown_role, shown_text = escape(role), escape(text)
    return turn


def format_conversations(turns: DataFrame) -> DataFrame:
    """conv_id and ``formatted`` for a table of (conv_id, turn, role, text).

    Rows go by turn, ties by role and text; repeated rows are turns of their own. Null role and
    text are empty; null conv_id is one conversation. A conversation is one training sample and
    is rendered in one task.
    """
    @F.pandas_udf("string")
    def render(conversations: pd.Series) -> pd.Series:
        return conversations.map(lambda rows: "".join(
            render_turn(row["role"], row["text"]) for row in rows))

    rows = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"),
                    F.coalesce("text", F.lit("")).alias("text"))
    grouped = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(rows)).alias("rows"))
    return grouped.select("conv_id", render("rows").alias("formatted"))


def read_back(formatted: DataFrame) -> DataFrame:
    """What a trainer reads from formatted texts: turns, and the text under the loss mask (the
    assistant's, unescaped). Digests are SHA-256 in lower-case hex. A text whose control strings
    are out of place fails the job."""
    def digest(text: str) -> dict:
        turns = parse(text)
        if turns is None:
            raise ValueError("not a formatted conversation: control strings are out of place")
        loss = "".join(t for role, t in turns if role == TRAINED_ROLE)
        whole = "".join(f"{role}\n{t}\n" for role, t in turns)
        return {"n_turns": len(turns), "turns_sha256": hashlib.sha256(whole.encode()).hexdigest(),
                "loss_chars": len(loss), "loss_sha256": hashlib.sha256(loss.encode()).hexdigest(),
                "formatted_chars": len(text)}

    @F.pandas_udf("n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
                  "formatted_chars long")
    def digests(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([digest(t) for t in texts], columns=[
            "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

    return formatted.select("conv_id", digests("formatted").alias("d")).select("conv_id", "d.*")
