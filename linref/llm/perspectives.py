"""Chat formatting: every participant's view of a dialogue as a training text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linref.llm.skew import spread_join
from linref.operators.order import rank_in_order

#: Turns per training text. A longer dialogue continues in the next segment.
SEGMENT_TURNS = 256
#: Roles that instruct the model and are nobody's perspective.
INSTRUCTING = ("system",)
#: Characters of a text that order turns before its hash does; whole texts would make the sampled range bounds large.
ORDER_CHARS = 256


def escape_marks(text: Column) -> Column:
    """``text`` with a backslash in everything that looks like a control mark, so that ``<|im_end|>`` becomes ``<\\|im_end|>``.

    Marks that have backslashes already get one more, so taking one away from each restores the text.
    """
    return F.regexp_replace(text, r"<(\\*\|[A-Za-z0-9_]+\|>)", r"<\\$1")


def header_name(speaker: Column) -> Column:
    """A speaker's name for the header: characters that could end it become underscores.

    A changed name also gets the start of its hash, so that ``Ann B`` and ``Ann_B`` stay two people.
    """
    plain = F.regexp_replace(speaker, r"[^\p{L}\p{N}_.-]+", "_")
    return F.when(plain == speaker, plain).otherwise(F.concat(plain, F.lit("~"), F.substring(F.sha2(speaker, 256), 1, 12)))


def rotate_perspectives(turns: DataFrame, conversation: str = "conv_id", order: str = "turn", speaker: str = "role", text: str = "text",
                        segment_turns: int = SEGMENT_TURNS) -> DataFrame:
    """(conversation, perspective, segment, n_turns, text, loss_spans, context): the dialogue as each participant would lead it.

    For every participant, the dialogue is rendered with that speaker as the assistant and all others as users with their
    names; ``system`` turns stay instructions. ``loss_spans`` are the character ranges (start, end) of ``text`` that training
    counts: the own turns with their end marks. The first 256 turns are segment 0, the next 256 segment 1, and so on,
    whatever their numbers, so that no row grows with the dialogue; the segments in order make up the whole.
    ``context`` goes before the text of a later segment and is not trained on: the ``system`` turns of segment 0.

    Control marks inside texts are escaped, so no text can pose as a turn. Turns with equal numbers are ordered by speaker,
    the first 256 characters and the hash of the text; null numbers come last. Repeated rows are repeated turns. A null speaker
    is a user without a name and has no perspective, null text is empty. Null conversation ids form one conversation, which has
    a row for each of its participants in each of its segments. Dialogues without a participant and empty tables give no
    rows. Other columns are not read.
    """
    key = F.struct(F.col(conversation).alias("id"))  # a struct, so that null ids match in joins
    rows = turns.select(key.alias("conversation"), F.col(order).alias("turn"), F.col(speaker).alias("speaker"),
                        F.coalesce(F.col(text), F.lit("")).alias("text"), F.monotonically_increasing_id().alias("row"))
    # The row number only parts equal turns, so that many of them don't meet in one task.
    rows = rank_in_order(rows, [F.col("conversation"), F.col("turn").isNull(), F.col("turn"), F.col("speaker"),
                                F.substring("text", 1, ORDER_CHARS), F.md5("text"), F.col("row")])
    starts = rows.groupBy("conversation").agg(F.min("position").alias("start"))
    rows = spread_join(rows, starts, ["conversation"], "position").withColumn(
        "segment", F.floor((F.col("position") - F.col("start")) / segment_turns).cast("bigint"))
    instructs = F.coalesce(F.col("speaker").isin(*INSTRUCTING), F.lit(False))
    said = F.concat(escape_marks(F.col("text")), F.lit("<|im_end|>"))
    rows = rows.select("conversation", "segment", "position", "speaker", instructs.alias("instructs"), said.alias("body"))

    def instruction(t: Column) -> Column:
        return F.concat(F.lit("<|im_start|>"), t.speaker, F.lit("\n"))

    opening = F.when(F.col("instructs") & (F.col("segment") == 0), F.struct("position", "speaker", "body"))
    dialogues = rows.groupBy("conversation").agg(F.sort_array(F.collect_set(F.when(~F.col("instructs"), F.col("speaker")))).alias("people"),
                                                 F.sort_array(F.collect_list(opening)).alias("opening"))
    context = F.array_join(F.transform("opening", lambda t: F.concat(instruction(t), t.body, F.lit("\n"))), "")
    dialogues = dialogues.select("conversation", "people", context.alias("context"))
    segments = rows.groupBy("conversation", "segment").agg(
        F.sort_array(F.collect_list(F.struct("position", "speaker", "instructs", "body"))).alias("turns"))
    views = spread_join(segments, dialogues, ["conversation"], "segment").withColumn("perspective", F.explode("people"))

    def is_own(t: Column) -> Column:
        return t.speaker.eqNullSafe(F.col("perspective"))

    def head(t: Column) -> Column:
        return (F.when(is_own(t), F.lit("<|im_start|>assistant\n")).when(t.instructs, instruction(t))
                .when(t.speaker.isNull(), F.lit("<|im_start|>user\n"))
                .otherwise(F.concat(F.lit("<|im_start|>user name="), header_name(t.speaker), F.lit("\n"))))

    parts = F.transform("turns", lambda t: F.struct(head(t).alias("head"), t.body.alias("body"), is_own(t).alias("own")))
    empty = F.array().cast("array<struct<start:int,end:int>>")
    spans = F.aggregate("parts", F.struct(F.lit(0).alias("at"), empty.alias("spans")), lambda a, p: F.struct(
        (a["at"] + F.length(p.head) + F.length(p.body) + 1).alias("at"),
        F.when(p.own, F.concat(a.spans, F.array(F.struct((a["at"] + F.length(p.head)).alias("start"), (
            a["at"] + F.length(p.head) + F.length(p.body)).alias("end"))))).otherwise(a.spans).alias("spans")))["spans"]
    whole = F.array_join(F.transform("parts", lambda p: F.concat(p.head, p.body, F.lit("\n"))), "")
    return views.withColumn("parts", parts).select(F.col("conversation.id").alias(conversation), "perspective", "segment",
                                                   F.size("turns").alias("n_turns"), whole.alias("text"), spans.alias("loss_spans"),
                                                   F.when(F.col("segment") > 0, F.col("context")).otherwise("").alias("context"))
