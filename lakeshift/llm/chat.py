"""Chat formatting by prefix-target expansion, using only built-in DataFrame functions.

Each assistant turn becomes one training example: the preceding turns are the context, and only the turn's own text
is trainable. Each turn is escaped and formatted once, and each example is a prefix of the conversation transcript.
"""

import re
from dataclasses import dataclass
from itertools import groupby, permutations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeshift.functions.text import contains_any
from lakeshift.llm.documents import sanitize_text

EXAMPLES_PER_TASK = 16


@dataclass(frozen=True)
class ChatTemplate:
    r"""Template that formats a turn as ``<|turn|>role<|text|>text</s>``.

    A delimiter or ``reserved`` string in a role or text is escaped by inserting a backslash after its first
    character: ``</s>`` becomes ``<\/s>``, which in turn becomes ``<\\/s>``. All other text is unchanged.
    """

    turn_start: str = "<|turn|>"
    text_start: str = "<|text|>"
    turn_end: str = "</s>"
    reserved: tuple[str, ...] = (
        "<s>",
        "[INST]",
        "[/INST]",
        "<|endoftext|>",
        "<|im_start|>",
        "<|im_end|>",
    )

    def __post_init__(self) -> None:
        controls = self.control_strings
        if any(len(control) < 2 or "\\" in control for control in controls):
            raise ValueError(
                "A control string needs at least two characters, and no backslash"
            )
        suffix_chars = {character for control in controls for character in control[1:]}
        if any(
            first[0] in suffix_chars or first.startswith(second)
            for first, second in permutations(controls, 2)
        ):
            raise ValueError(
                "No control string may begin with another, or hold the first character of any inside"
            )

    @property
    def control_strings(self) -> tuple[str, ...]:
        return self.turn_start, self.text_start, self.turn_end, *self.reserved

    def escape(self, text: Column) -> Column:
        # Check for first characters up front: it is much faster than the regex, and most texts contain none.
        may_need_escape = contains_any(
            text, sorted({control[0] for control in self.control_strings})
        )
        return F.when(
            may_need_escape, F.regexp_replace(text, self._first_characters(), r"$1\\")
        ).otherwise(text)

    def unescape(self, text: Column) -> Column:
        unescaped = F.regexp_replace(text, self._first_characters() + r"\\", "$1")
        return F.when(text.contains("\\"), unescaped).otherwise(text)

    def heading(self, role: Column) -> Column:
        return F.concat(
            F.lit(self.turn_start), self.escape(role), F.lit(self.text_start)
        )

    def parse(self, formatted: Column | str) -> Column:
        """Parse formatted text into an array of turns with their original ``role`` and ``text``."""

        def parse_turn(formatted_turn: Column) -> Column:
            role = F.substring_index(formatted_turn, self.text_start, 1)
            text = F.substring_index(
                F.substring_index(formatted_turn, self.text_start, -1), self.turn_end, 1
            )
            return F.struct(
                self.unescape(role).alias("role"), self.unescape(text).alias("text")
            )

        return F.transform(
            F.array_remove(F.split(formatted, re.escape(self.turn_start)), ""),
            parse_turn,
        )

    def _first_characters(self) -> str:
        """Build a regex matching the first character of any control string, even if it is already escaped."""
        patterns = []
        for first_char, controls in groupby(
            sorted(self.control_strings), key=lambda control: control[0]
        ):
            suffixes = "|".join(re.escape(control[1:]) for control in controls)
            patterns.append(rf"{re.escape(first_char)}(?=\\*+(?:{suffixes}))")
        return f"({'|'.join(patterns)})"


def expand_replies(
    turns_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    reply_role: str = "assistant",
    keep_unanswered: bool = False,
) -> DataFrame:
    """Build one training example per reply from rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    Each example has ``conv_id``, a zero-based ``example_no``, ``is_last`` and the ``formatted`` text. Its loss mask
    covers the escaped text of its last turn: ``loss_length`` code points from the zero-based ``loss_start``.
    With ``keep_unanswered``, a conversation that does not end with a reply gets an extra example containing all
    its turns, with an empty mask.

    Null roles and texts are treated as empty strings. Turns are ordered by ``turn`` (nulls last), then by role and
    text. Duplicate rows are kept as separate turns. Rows with a null ``conv_id`` form one conversation.

    The last example contains the whole conversation, which must therefore fit in a single column value. Output size
    is quadratic in conversation length, so the examples of a long conversation are generated across multiple tasks.
    """
    transcripts_df = _build_transcripts(turns_df, template, reply_role, keep_unanswered)
    is_long = F.size("targets") > EXAMPLES_PER_TASK
    chunk_starts = F.sequence(F.lit(0), F.size("targets") - 1, F.lit(EXAMPLES_PER_TASK))
    long_df = (
        transcripts_df.filter(is_long)
        .withColumn("first", F.explode(chunk_starts))
        .repartition("conv_id", "first")
    )
    chunks_df = (
        transcripts_df.filter(~is_long)
        .withColumn("first", F.lit(0))
        .unionByName(long_df)
    )

    chunk_targets = F.posexplode(
        F.slice("targets", F.col("first") + 1, EXAMPLES_PER_TASK)
    )
    example_no = F.col("first") + F.col("place")
    return chunks_df.select("*", chunk_targets.alias("place", "target")).select(
        "conv_id",
        example_no.alias("example_no"),
        (example_no == F.size("targets") - 1).alias("is_last"),
        F.left("transcript", F.col("target.end")).alias("formatted"),
        "target.loss_start",
        "target.loss_length",
    )


def trainable_text(template: ChatTemplate = ChatTemplate()) -> Column:
    """Return the unescaped text covered by an example's loss mask."""
    return template.unescape(
        F.substring("formatted", F.col("loss_start") + 1, F.col("loss_length"))
    )


def _build_transcripts(
    turns_df: DataFrame, template: ChatTemplate, reply_role: str, keep_unanswered: bool
) -> DataFrame:
    """Build each conversation's formatted transcript, with the end offset and loss mask of each example."""
    turns_df = turns_df.select(
        "conv_id",
        "turn",
        sanitize_text("role").alias("role"),
        sanitize_text().alias("text"),
    )
    escaped_text = template.escape(F.col("text"))
    is_reply = F.col("role") == reply_role
    turn_window = Window.partitionBy("conv_id").orderBy(
        F.asc_nulls_last("turn"), "role", "text"
    )
    # Format after repartitioning to avoid shuffling a second copy of each text.
    formatted_df = turns_df.repartition("conv_id").withColumns(
        {
            "marked": F.concat(
                template.heading(F.col("role")), escaped_text, F.lit(template.turn_end)
            ),
            "loss_length": F.when(is_reply, F.length(escaped_text)).otherwise(0),
        }
    )
    is_last_turn = F.lead("role").over(turn_window).isNull()
    offsets_df = formatted_df.withColumns(
        {
            "end": F.sum(F.length("marked"))
            .over(turn_window.rowsBetween(Window.unboundedPreceding, 0))
            .cast("int"),
            "is_target": is_reply | (is_last_turn & F.lit(keep_unanswered)),
        }
    )
    loss_start = F.col("end") - len(template.turn_end) - F.col("loss_length")
    target = F.when(
        F.col("is_target"),
        F.struct("end", loss_start.alias("loss_start"), "loss_length"),
    )
    return offsets_df.groupBy("conv_id").agg(
        F.array_join(
            F.sort_array(F.collect_list(F.struct("end", "marked")))["marked"], ""
        ).alias("transcript"),
        F.sort_array(F.collect_list(target)).alias("targets"),
    )
