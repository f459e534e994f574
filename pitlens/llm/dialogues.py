"""Dialogues as training examples, once from the side of every speaker.

In each example one speaker is the assistant, whose words are learnt, and the
others are users with their names. Everything is DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Speakers whose turns set the scene: always rendered as they are, never learnt.
SCENE = "system"


def speaker_perspectives(turns: DataFrame, speaker: str = "role", part_turns: int = 128) -> DataFrame:
    """``conv_id, part, perspective, text, learnt, n_turns``: one row per speaker and part.

    ``turns`` has ``conv_id, turn, text`` and the speaker's column. A turn is
    rendered as ``<|assistant|>`` for the row's perspective, as ``<|user:name|>``
    for anyone else, then its text and ``<|end|>``. ``learnt`` lists the
    ``start, length`` of the assistant's words in ``text``, end mark included,
    in characters from 0; a loss mask is 1 there and 0 elsewhere.

    A part covers ``part_turns`` turn numbers, so a conversation of any length is
    rendered whole, part by part, and none is gathered in one task. Every speaker of the
    conversation has a row for every part; ``learnt`` is empty where they are silent. Each turn
    is in one part only, the system's too, so a speaker's parts in order are the conversation.
    Equal turns that repeat count once. A NULL text is an empty turn, a NULL speaker an unnamed user, a NULL turn number comes
    first; rows without a conv_id are left out. ``<|`` inside a text or a name gets a
    space, as does ``|>`` inside a name, so that neither can pass for a mark.
    """
    said = turns.filter("conv_id IS NOT NULL").select(
        "conv_id", F.coalesce(F.floor(F.col("turn") / part_turns), F.lit(0)).alias("part"), "turn",
        F.col(speaker).alias("speaker"),
        F.replace(F.coalesce("text", F.lit("")), F.lit("<|"), F.lit("< |")).alias("text")).distinct()
    parts = said.groupBy("conv_id", "part").agg(
        F.array_sort(F.collect_list(F.struct("turn", "speaker", "text"))).alias("turns"))
    speakers = turns.select("conv_id", F.col(speaker).alias("perspective")).filter(
        F.col("perspective") != SCENE).distinct()
    return parts.join(speakers, "conv_id").withColumn(
        "said", F.expr(f"""transform(turns, t -> named_struct(
            'head', CASE WHEN t.speaker = perspective THEN '<|assistant|>'
                         WHEN t.speaker = '{SCENE}' THEN '<|{SCENE}|>'
                         ELSE concat('<|user', coalesce(concat(':', replace(replace(
                             t.speaker, '<|', '< |'), '|>', '| >')), ''), '|>') END,
            'body', concat(t.text, '<|end|>'), 'own', t.speaker <=> perspective))""")).select(
        "conv_id", "part", "perspective",
        F.expr("array_join(transform(said, t -> concat(t.head, t.body)), '')").alias("text"),
        F.expr("""filter(transform(said, (t, i) -> named_struct('start',
            aggregate(slice(said, 1, i), 0, (n, p) -> n + length(p.head) + length(p.body)) + length(t.head),
            'length', length(t.body), 'own', t.own)), s -> s.own)""").alias("spans"),
        F.size("turns").alias("n_turns")).withColumn(
        "learnt", F.expr("transform(spans, s -> named_struct('start', s.start, 'length', s.length))")).select(
        "conv_id", "part", "perspective", "text", "learnt", "n_turns")
