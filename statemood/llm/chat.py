r"""Format conversations as training examples for one reply each.

Every assistant turn becomes an example of its own: all turns before it are
context, and only the reply's text is trained on.  A turn is written as
``<s>role``, a newline, the text and ``</s>``.  Control strings that occur inside
a text (``<s>``, ``</s>``, ``[INST]``, ``[/INST]``) get a backslash after their
bracket, and those that have backslashes there already get one more, so that
reading back gives every text as it was.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

AFTER_BRACKET = r"(?<=<){}(?=\\*/?s>)|(?<=\[){}(?=\\*/?INST\])"


def escape(text: Column) -> Column:
    """Text in which no control string is left."""
    return F.regexp_replace(text, AFTER_BRACKET.format("", ""), r"\\")


def unescape(text: Column) -> Column:
    """The text that :func:`escape` was given."""
    return F.regexp_replace(text, AFTER_BRACKET.format(r"\\", r"\\"), "")


def reply_examples(conversations: DataFrame, reply_role: str = "assistant") -> DataFrame:
    """One row per example: ``conv_id, n_turns, formatted, loss_start, loss_length``.

    ``loss_start`` (from 0) and ``loss_length`` mark the trainable characters of
    ``formatted``.  Turns after the last reply, or a conversation without one,
    come as a last example with nothing to train on, so that no turn is lost.
    Rows are taken by ``turn``, nulls first and ties by role and text; repeated
    rows are turns too.  A null role or text counts as empty.  The context is
    repeated for each reply: the output grows with the square of a
    conversation's turns, and a conversation is put together in one task.
    """
    turns = conversations.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct(
        "turn", F.coalesce("role", F.lit("")).alias("role"),
        escape(F.coalesce("text", F.lit(""))).alias("text")))).alias("turns"))
    written = F.transform("turns", lambda t: F.concat(
        F.lit("<s>"), F.url_encode(t["role"]), F.lit("\n"), t["text"], F.lit("</s>")))
    ends = F.filter(F.sequence(F.lit(1), F.size("turns")), lambda i: (
        (F.element_at("turns", i)["role"] == reply_role) | (i == F.size("turns"))))
    last = F.element_at("turns", F.col("n_turns"))
    trained = F.when(last["role"] == reply_role, F.length(last["text"])).otherwise(0)
    return (turns.withColumn("written", written)
            .withColumn("n_turns", F.explode(ends))
            .withColumn("formatted", F.array_join(F.slice("written", 1, F.col("n_turns")), ""))
            .withColumn("loss_length", trained)
            .select("conv_id", "n_turns", "formatted",
                    (F.length("formatted") - F.length(F.lit("</s>")) - F.col("loss_length")).alias("loss_start"),
                    "loss_length"))


def read_turns(formatted: Column) -> Column:
    """The turns in a formatted text: an array of ``role, text``."""
    pieces = F.split(formatted, "</s>")
    return F.transform(F.slice(pieces, 1, F.size(pieces) - 1), lambda piece: F.struct(
        F.url_decode(F.substring_index(F.substr(piece, F.lit(4)), "\n", 1)).alias("role"),
        unescape(F.substr(piece, F.locate("\n", piece) + 1)).alias("text")))


def conversation_digests(examples: DataFrame) -> DataFrame:
    """Read the examples back: per conversation its turns' and its trained texts' sizes and SHA-256 digests."""
    trained = unescape(F.substr("formatted", F.col("loss_start") + 1, F.col("loss_length")))
    whole = examples.groupBy("conv_id").agg(
        F.max(F.struct("n_turns", "formatted"))["formatted"].alias("formatted"),
        F.sort_array(F.collect_list(F.struct("n_turns", trained.alias("text"))))["text"].alias("trained"),
        F.sum(F.length("formatted").cast("bigint")).alias("formatted_chars"))
    turns = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return (whole.withColumn("turns", read_turns(F.col("formatted")))
            .withColumn("loss", F.array_join("trained", ""))
            .select("conv_id", F.size("turns").cast("bigint").alias("n_turns"),
                    F.sha2(F.array_join(turns, ""), 256).alias("turns_sha256"),
                    F.length("loss").cast("bigint").alias("loss_chars"),
                    F.sha2("loss", 256).alias("loss_sha256"), "formatted_chars"))
