"""Chat training examples: one for each assistant turn, with all turns before it as context.

Turns are written as ``<|im_start|>role``, a line break, the text and ``<|im_end|>``.  A text can't forge
these marks: ``<|`` inside it gets a backslash (``<\\|``), and one that already stands between the two
gets one more, so the text can be read back exactly.  Everything runs as DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from candlewick.llm.texts import whole

START, END = "<|im_start|>", "<|im_end|>\n"
#: A line break inside a role, where a plain one would end the role.
ROLE_BREAK = "<|br|>"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def examples(turns: DataFrame) -> DataFrame:
    """Expand conversations (conv_id, turn, role, text) into examples with one trainable reply each.

    Returns conv_id, ``last_turn`` (the number of turns in the example), ``text``, the code points
    ``loss_start`` and ``loss_end`` between which the reply stands, and ``complete`` (whether the example
    holds the whole conversation).  If a conversation doesn't end with an assistant turn, all its turns
    follow as one more example where nothing is trainable, so no turn is lost.

    Turns are ordered by ``turn``, null first, then by role and text; repeated rows stay.  A null role or
    text counts as empty, and rows with a null conv_id are one conversation.
    """
    rows = turns.select("conv_id", "turn", whole("role").alias("role"), whole("text").alias("text"))
    talks = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("turns"))
    written = F.transform("turns", lambda t: F.concat(F.lit(START), F.replace(escape(t["role"]), F.lit("\n"), F.lit(ROLE_BREAK)), F.lit("\n"), escape(t["text"]), F.lit(END)))
    n = F.size("turns")
    targets = F.filter(F.sequence(F.lit(1), n), lambda i: (F.get("turns", i - 1)["role"] == "assistant") | (i == n))
    each = talks.select("conv_id", written.alias("written"), F.transform("turns", lambda t: t["role"] == "assistant").alias("replies"), F.explode(targets).alias("last_turn"))
    head = len(START + "assistant\n")
    reply = F.when(F.get("replies", F.col("last_turn") - 1), F.length(F.get("written", F.col("last_turn") - 1)) - head - len(END)).otherwise(0)
    texts = each.select("conv_id", "last_turn", F.array_join(F.slice("written", F.lit(1), F.col("last_turn")), "").alias("text"), reply.alias("reply"), (F.col("last_turn") == F.size("written")).alias("complete"))
    end = F.length("text") - len(END)
    return texts.select("conv_id", "last_turn", "text", (end - F.col("reply")).alias("loss_start"), end.alias("loss_end"), "complete")


def trainable(text: str = "text") -> Column:
    """The reply that an example trains, as it stood in the conversation."""
    return unescape(F.substring(F.col(text), F.col("loss_start") + 1, F.col("loss_end") - F.col("loss_start")))


def turns_of(text: Column) -> Column:
    """The turns of an example's text, read back as an array of structs of role and text."""
    parts = F.split(text, r"<\|im_end\|>\n")
    bodies = F.transform(F.slice(parts, F.lit(1), F.size(parts) - 1), lambda part: F.substring(part, F.lit(len(START) + 1), F.length(part)))
    return F.transform(bodies, lambda body: F.struct(
        unescape(F.replace(F.substring_index(body, "\n", 1), F.lit(ROLE_BREAK), F.lit("\n"))).alias("role"),
        unescape(F.substring(body, F.instr(body, "\n") + 1, F.length(body))).alias("text"),
    ))
