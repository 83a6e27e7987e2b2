"""Build chat training examples from each participant's perspective.

Each speaker in a conversation takes the assistant role in turn, and the others become named users. Loss is computed
only on assistant messages, so each participant's turn is trained on exactly once across all examples.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    explode,
    isnull,
    length,
    lit,
    regexp_replace,
    replace,
    sequence,
    sort_array,
    transform,
    when,
)

from reelcast.functions.columns import floor_div, named_struct
from reelcast.llm.piece_model import PieceModel
from reelcast.llm.tokenization import encode_with_mask
from reelcast.operators.joins import lookup_join
from reelcast.operators.ranking import with_row_number_per_key
from reelcast.sources.scratch import stage


@dataclass(frozen=True)
class ChatTemplate:
    """Message format: ``begin``, the role and optional name, a newline, the content, ``end`` and a final newline."""

    begin: str = "<|im_start|>"
    end: str = "<|im_end|>"
    name_prefix: str = " name="

    def _defused(self, text: Column) -> Column:
        """Escape template markers in ``text`` by inserting a space, to prevent message injection."""
        for marker in (self.begin, self.end):
            text = replace(text, lit(marker), lit(f"{marker[:1]} {marker[1:]}"))
        return text

    def header(self, message: Column) -> Column:
        name = concat(
            lit(self.name_prefix),
            self._defused(regexp_replace(message["name"], r"\s", "_")),
        )
        return concat_ws("", lit(self.begin), message["role"], name, lit("\n"))

    def body(self, message: Column) -> Column:
        return concat(self._defused(message["content"]), lit(self.end))


def _chunk_conversations(
    turns: DataFrame, max_turns: int, overlap_turns: int, system_roles: Sequence[str]
) -> DataFrame:
    """Add the chunk index ``part``, and copy system and overlap turns into later chunks, flagged ``is_context``.

    Only conversations longer than ``max_turns`` get row numbers, using a sort that distributes each across tasks.
    """
    long_conv_ids = stage(
        turns.groupBy("conv_id")
        .count()
        .filter(col("count") > max_turns)
        .select("conv_id")
    )
    if long_conv_ids.isEmpty():
        return turns.withColumn("part", lit(0).cast("bigint"))
    short_convs, long_convs = (
        lookup_join(turns, long_conv_ids, ["conv_id"], how) for how in ("anti", "semi")
    )
    turn_index = col("place") - 1
    numbered = with_row_number_per_key(
        long_convs.distinct(), "conv_id", ["turn"], "place"
    )
    chunked = stage(numbered.withColumn("part", floor_div(turn_index, max_turns)))
    last_parts = stage(chunked.groupBy("conv_id").agg(F.max("part").alias("last_part")))
    is_system = col("turn.role").isin(*system_roles)
    is_overlap = turn_index % max_turns >= max_turns - overlap_turns
    next_part = col("part") + 1
    last_part = col("last_part")
    to_copy = lookup_join(
        chunked.filter(is_system | is_overlap), last_parts, ["conv_id"]
    ).filter(next_part <= last_part)
    target_part = explode(
        sequence(next_part, when(is_system, last_part).otherwise(next_part))
    ).alias("part")
    context = to_copy.select(
        "conv_id",
        target_part,
        col("turn").withField("is_context", lit(True)).alias("turn"),
    )
    return (
        chunked.select(context.columns)
        .union(context)
        .unionByName(short_convs.withColumn("part", lit(0)))
    )


def _loss_spans(pieces: Column) -> Column:
    """Return the character spans of the trained message bodies in the concatenation of ``pieces``."""

    def accumulate(acc: Column, piece: Column) -> Column:
        start = acc["length"] + length(piece["header"])
        end = start + length(piece["body"])
        spans = when(
            piece["trained"],
            array_append(acc["spans"], named_struct(start=start, end=end)),
        )
        return named_struct(length=end + 1, spans=spans.otherwise(acc["spans"]))

    initial = named_struct(
        length=0, spans=array().cast("array<struct<start: int, end: int>>")
    )
    return aggregate(pieces, initial, accumulate, lambda acc: acc["spans"])


def build_participant_examples(
    conversations: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    system_roles: Sequence[str] = ("system",),
    max_turns: int = 512,
    overlap_turns: int = 64,
) -> DataFrame:
    """Build one example per conversation participant from rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    Turns from ``system_roles`` remain system messages; every other role is a participant. The result has ``conv_id``,
    ``part``, ``speaker``, ``messages`` (role, name, content, trained), the rendered ``text``, and ``loss_spans``:
    the 0-based, end-exclusive character ranges of the speaker's message contents and end markers.

    Conversations longer than ``max_turns`` are split into consecutive chunks, numbered from 0 in ``part``. A chunk
    yields examples only for speakers of its non-context turns, since the others would have no training targets.
    Each later chunk is prefixed with all earlier system messages and the last ``overlap_turns`` turns of the previous
    chunk, in order and masked from the loss. Each turn is therefore trained on once, and only system messages can
    make a chunk exceed ``max_turns + overlap_turns`` turns.

    Turns are ordered by number (nulls last), then by role and text. Rows are deduplicated, null text is treated as
    empty, and text is never truncated. A turn with a null role is an unnamed user message in every example. Rows with
    a null ``conv_id``, conversations with no participants and empty input yield no examples. Other columns are ignored.
    """
    if max_turns < 1 or overlap_turns < 0:
        raise ValueError("max_turns must be at least 1, and overlap_turns at least 0")
    turn = named_struct(
        is_unnumbered=isnull("turn"),
        number=col("turn"),
        role=col("role"),
        text=coalesce("text", lit("")),
    ).withField("is_context", lit(False))
    turns = conversations.filter(col("conv_id").isNotNull()).select(
        "conv_id", turn.alias("turn")
    )
    grouped_turns = _chunk_conversations(
        turns, max_turns, overlap_turns, system_roles
    ).groupBy("conv_id", "part")
    chunks = grouped_turns.agg(sort_array(collect_set("turn")).alias("turns"))
    non_context_roles = array_distinct(
        F.filter("turns", lambda turn: ~turn["is_context"])["role"]
    )
    participants = F.filter(
        non_context_roles, lambda role: role.isNotNull() & ~role.isin(*system_roles)
    )

    def build_message(turn: Column) -> Column:
        is_speaker = turn["role"].eqNullSafe(col("speaker"))
        is_system = turn["role"].isin(*system_roles)
        role = when(is_speaker, "assistant").when(is_system, "system").otherwise("user")
        trained = is_speaker & ~turn["is_context"]
        return named_struct(
            role=role,
            name=when(role == "user", turn["role"]),
            content=turn["text"],
            trained=trained,
        )

    def render_message(message: Column) -> Column:
        return named_struct(
            header=template.header(message),
            body=template.body(message),
            trained=message["trained"],
        )

    rendered = transform(
        "pieces", lambda piece: concat(piece["header"], piece["body"], lit("\n"))
    )
    return (
        chunks.withColumn("speaker", explode(participants))
        .select(
            "conv_id",
            "part",
            "speaker",
            transform("turns", build_message).alias("messages"),
        )
        .withColumn("pieces", transform("messages", render_message))
        .withColumns(
            {"text": array_join(rendered, ""), "loss_spans": _loss_spans(col("pieces"))}
        )
        .drop("pieces")
    )


def tokenize_examples(examples: DataFrame, model: PieceModel) -> DataFrame:
    """Add the training inputs ``token_ids`` and ``loss_mask`` to the output of ``build_participant_examples``.

    Token ids are little-endian unsigned 32-bit integers. The mask has one byte per token, set to 1 for the speaker's
    tokens. Null text is treated as empty, and null spans give an all-zero mask. Each row is encoded independently,
    without truncation. Empty input returns no rows, and existing columns with either name are overwritten.
    """
    encoded = encode_with_mask("text", "loss_spans", model)
    return examples.withColumns(
        {"token_ids": encoded["ids"], "loss_mask": encoded["mask"]}
    )
