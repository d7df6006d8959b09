"""Training dialogues from the perspective of every participant.

Each participant in turn is the assistant: their turns carry the loss, everybody else becomes a named user,
and system turns stay.  Rendered turns remain rows, so a conversation of any length is never gathered in one
place; in order of ``position`` they make up the dialogue.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SYSTEM = "system"


def rotated_dialogues(turns: DataFrame) -> DataFrame:
    """``conv_id, perspective, position, speaker, rendered, loss_start, loss_end`` per perspective and turn.

    ``turns`` has ``conv_id, turn, role, text``; a role is a speaker.  ``loss_start`` and ``loss_end`` bound the
    characters of ``rendered`` to learn from, equal where there are none.  Rows equal in all four columns
    count once; turns with equal numbers are
    ordered by role and a hash of the text, the later fields of ``position``.
    A null role is the speaker ``unknown``, a null text is empty, and a null turn comes first.  Turns without a
    conversation are left out; one with only system turns has no perspective.
    """
    said = (
        turns.where("conv_id is not null")
        .select("conv_id", "turn", F.coalesce("role", F.lit("unknown")).alias("speaker"), F.coalesce("text", F.lit("")).alias("text"))
        .distinct()
    )
    people = said.where(F.col("speaker") != SYSTEM).select("conv_id", F.col("speaker").alias("perspective")).distinct()
    own = F.col("speaker") == F.col("perspective")
    header = F.when(own, "<|im_start|>assistant\n").when(F.col("speaker") == SYSTEM, "<|im_start|>system\n").otherwise(
        F.concat(F.lit("<|im_start|>user name="), F.regexp_replace("speaker", r"[^\p{L}\p{N}_-]+", "_"), F.lit("\n"))
    )
    # Marks inside a text are taken apart, so that it cannot end its own turn.
    body = F.regexp_replace("text", r"<\|(im_start|im_end)\|>", "< |$1| >")
    ended = F.concat(body, F.lit("<|im_end|>"))
    start = F.length(header).cast("long")
    return said.join(people, "conv_id").select(
        "conv_id",
        "perspective",
        F.struct("turn", "speaker", F.xxhash64("text").alias("text_hash")).alias("position"),
        "speaker",
        F.concat(header, ended, F.lit("\n")).alias("rendered"),
        start.alias("loss_start"),
        F.when(own, start + F.length(ended)).otherwise(start).alias("loss_end"),
    )
