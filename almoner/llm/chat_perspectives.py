"""Chat training text from every participant's point of view.

For each participant of a conversation the dialogue is rendered with that
speaker as the assistant and all others as named users; only the assistant's
words are to be learned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def rotate_perspectives(turns: DataFrame) -> DataFrame:
    """One row per conversation, participant and turn.

    ``segment`` is the rendered turn; a dialogue is its segments in order of
    ``turn``.  Characters ``mask_start`` to ``mask_end`` of it are learned from
    (equal when none are).  One row per turn keeps even an endless conversation
    spread over many tasks.  The system role is context, never a participant.
    A turn without a role is an unnamed user's, and never learned from.  Turns
    without a conversation are left out, as are conversations in which nobody but
    the system or an unnamed user speaks, since they have no perspective; a null text is empty; repeated rows
    stay repeated.
    """
    turns = turns.where("conv_id is not null").select("conv_id", "turn", "role", F.coalesce("text", F.lit("")).alias("text"))
    speakers = turns.where("role != 'system'").select("conv_id", F.col("role").alias("participant")).distinct()
    own = F.col("role") == F.col("participant")
    head = (
        F.when(own, F.lit("<|assistant|>\n"))
        .when(F.col("role") == "system", F.lit("<|system|>\n"))
        .when(F.col("role").isNull(), F.lit("<|user|>\n"))
        .otherwise(F.concat(F.lit("<|user|>\n"), "role", F.lit(": ")))
    )
    return turns.join(speakers, "conv_id").withColumn("head", head).select(
        "conv_id", "participant", "turn",
        F.concat("head", "text", F.lit("\n")).alias("segment"),
        F.length("head").alias("mask_start"),
        (F.length("head") + F.when(own, F.length("text")).otherwise(0)).alias("mask_end"),
    )
