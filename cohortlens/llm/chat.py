r"""Expand conversations into one training example per reply, with all earlier turns as context.

Each turn is formatted as ``<turn>role<says>text</turn>`` followed by a newline. If a role or text
contains one of these three markers, it is escaped by inserting a backslash after its ``<``, even if
backslashes are already there. This prevents turn injection, is reversible, and leaves other text unchanged.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

OPEN = "<turn>"
SAYS = "<says>"
CLOSE = "</turn>\n"
# Caps a task's output text at this multiple of its input, regardless of conversation length.
EXAMPLES_PER_ROW = 16

_MARKER_SUFFIX_PATTERN = r"(?=\\*+(?:/?turn|says)>)"


def escape(text: Column) -> Column:
    """Escape any chat template markers in the text."""
    return F.regexp_replace(text, "<" + _MARKER_SUFFIX_PATTERN, r"<\\")


def unescape(text: Column) -> Column:
    """Reverse ``escape``, restoring the original text."""
    return F.regexp_replace(text, r"<\\" + _MARKER_SUFFIX_PATTERN, "<")


def build_prefix_examples(
    conversations: DataFrame,
    reply_role: str = "assistant",
    keep_unanswered: bool = False,
) -> DataFrame:
    """Build one training example per reply from rows of conv_id, turn, role and text.

    Each example has conv_id, n_turns, the formatted text, loss_start and loss_length (the span of the
    last turn's text, in zero-based code points), and is_whole (true if it covers the full conversation).
    With ``keep_unanswered``, a conversation that does not end in a reply gets an extra example with
    all of its turns and an empty loss mask.

    A null role or text is treated as empty, and rows with a null conv_id form one conversation. Null
    turn numbers sort last, ties are broken by role and text, and duplicate rows count as separate turns.
    Nothing is truncated, so a conversation must fit in one string. Other columns are ignored, and
    empty input produces empty output.
    """
    turns = conversations.select("conv_id", "turn", "role", "text").fillna(
        "", ["role", "text"]
    )
    turn_window = Window.partitionBy("conv_id").orderBy(
        F.asc_nulls_last("turn"), "role", "text"
    )
    formatted_turn = F.concat(
        F.lit(OPEN), escape(F.col("role")), F.lit(SAYS), F.col("said"), F.lit(CLOSE)
    )
    turns_with_offsets = (
        turns.withColumn("said", escape(F.col("text")))
        .withColumns({"written": formatted_turn, "said": F.length("said")})
        .withColumns(
            {
                "n_turns": F.row_number().over(turn_window).cast("long"),
                "end": F.sum(F.length("written")).over(
                    turn_window.rowsBetween(Window.unboundedPreceding, 0)
                ),
            }
        )
    )
    reply_target = F.when(
        F.col("role") == reply_role,
        F.struct("n_turns", "end", F.col("said").alias("loss_length")),
    )
    transcripts = turns_with_offsets.groupBy("conv_id").agg(
        F.array_join(
            F.sort_array(F.collect_list(F.struct("n_turns", "written")))["written"], ""
        ).alias("transcript"),
        F.sort_array(F.collect_list(reply_target)).alias("targets"),
        F.struct(
            F.max("n_turns").alias("n_turns"),
            F.max("end").alias("end"),
            F.lit(0).alias("loss_length"),
        ).alias("last"),
    )
    if keep_unanswered:
        is_answered = F.array_contains("targets.n_turns", F.col("last.n_turns"))
        targets_with_last = F.array_append("targets", F.col("last"))
        transcripts = transcripts.withColumn(
            "targets",
            F.when(is_answered, F.col("targets")).otherwise(targets_with_last),
        )

    return _explode_targets(transcripts).select(
        "conv_id",
        "n_turns",
        F.substring("transcript", 1, F.col("end")).alias("text"),
        (F.col("end") - len(CLOSE) - F.col("loss_length")).alias("loss_start"),
        F.col("loss_length").cast("long"),
        (F.col("n_turns") == F.col("last.n_turns")).alias("is_whole"),
    )


def _explode_targets(transcripts: DataFrame) -> DataFrame:
    """Explode targets, repartitioning all but the first chunk since output is quadratic in conversation length."""
    chunk_starts = F.explode(
        F.sequence(
            F.lit(1 + EXAMPLES_PER_ROW), F.size("targets"), F.lit(EXAMPLES_PER_ROW)
        )
    )
    overflow_chunks = transcripts.filter(
        F.size("targets") > EXAMPLES_PER_ROW
    ).withColumn("first", chunk_starts)
    chunks = transcripts.withColumn("first", F.lit(1)).unionByName(
        overflow_chunks.repartition("conv_id", "first")
    )
    return chunks.select(
        "conv_id",
        "transcript",
        "last",
        F.inline(F.slice("targets", "first", EXAMPLES_PER_ROW)),
    )


def parse_turns(text: Column) -> Column:
    """Parse formatted text into an array of (role, text) structs."""

    def parse_turn(formatted_turn: Column) -> Column:
        parts = F.split(F.substr(formatted_turn, F.lit(len(OPEN) + 1)), SAYS)
        return F.struct(
            unescape(parts[0]).alias("role"), unescape(parts[1]).alias("text")
        )

    return F.transform(F.array_remove(F.split(text, CLOSE), ""), parse_turn)


def extract_trained_text() -> Column:
    """Return the unescaped text covered by an example's loss mask."""
    return unescape(F.substring("text", F.col("loss_start") + 1, F.col("loss_length")))
