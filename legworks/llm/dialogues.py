"""Chat examples from dialogues, once from the point of view of every participant.

In the rendering for a participant, their turns are the assistant's and are learned; all other
speakers are users with their name; system turns stay as they are. A rendering is a row per turn, so
that a dialogue of any length is spread over tasks; its text is that of its rows in order of turn.
All steps are DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"


def rotate_perspectives(turns: DataFrame, speaker: str = "role", system: str = "system") -> DataFrame:
    """Render each turn of ``turns`` once for every participant of its dialogue.

    ``turns`` has conv_id, turn, text and the column named by ``speaker``. Participants are all
    speakers but ``system``; a null speaker is called ``unknown``. A dialogue with system turns only has
    one rendering, with a null perspective, from which nothing is learned.

    Returns conv_id, perspective, turn, speaker, role, text, and the mask: the ``learn_length``
    characters from ``learn_start`` of text are learned, the reply and its end mark for the
    assistant's turns and none for others. Null texts count as empty; rows with a null conv_id form
    one dialogue; repeated turns are rendered as often as they occur. Markers inside a turn's text are
    taken apart by a space so that they can't end it. Other columns are not read.
    """
    turns = turns.select("conv_id", "turn", F.coalesce(F.col(speaker), F.lit("unknown")).alias("speaker"), F.coalesce("text", F.lit("")).alias("said"))
    # A dialogue's turns meet its few participants, so a long one is split like any skewed join.
    participants = turns.select(F.col("conv_id").alias("c"), F.when(F.col("speaker") != system, F.col("speaker")).alias("perspective")).distinct()
    spoken = turns.where(F.col("speaker") != system).select(F.col("conv_id").alias("c")).distinct()
    silent = participants.where("perspective is null").join(spoken.withColumnRenamed("c", "s"), F.col("c").eqNullSafe(F.col("s")), "left_anti")
    views = participants.where("perspective is not null").union(silent)
    role = F.when(F.col("speaker") == F.col("perspective"), "assistant").when(F.col("speaker") == system, "system").otherwise("user")
    head = F.concat(F.lit(START), "role", F.when(F.col("role") == "user", F.concat(F.lit(" name="), plain("speaker"))).otherwise(""), F.lit("\n"))
    reply = F.concat(plain("said"), F.lit(END))
    learned = F.col("role") == "assistant"
    return (
        turns.join(views, F.col("conv_id").eqNullSafe(F.col("c"))).withColumn("role", role)
        .select(
            "conv_id", "perspective", "turn", "speaker", "role", F.concat(head, reply, F.lit("\n")).alias("text"),
            F.when(learned, F.length(head)).otherwise(0).alias("learn_start"), F.when(learned, F.length(reply)).otherwise(0).alias("learn_length"),
        )
    )


def plain(column: str) -> Column:
    """A text without the marks that begin and end a turn."""
    return F.replace(F.col(column), F.lit("<|im_"), F.lit("<| im_"))
