"""Deduplicate chat logs and render each conversation as training text.

A service that logs the full history with every request writes a snapshot of the conversation after each
turn, and training on all snapshots would repeat the early turns many times. To avoid this, every prefix of
every conversation gets a rolling hash, and an anti-join drops conversations that are a prefix of a longer one.

Only built-in functions are used. Before rendering, digests are shuffled instead of message text, and no step
holds more than one segment of a conversation's turns.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    bit_xor,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    conv,
    count,
    floor,
    length,
    lit,
    max_by,
    size,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from termtide.llm.columns import digest, null_to_empty
from termtide.operators.joins import lookup_join
from termtide.sources.scratch import Workspace, store

TURNS_PER_PART = 1024
UNKNOWN_ROLE = "unknown"

_TURNS_PER_SEGMENT = 64
_HASH_COLUMNS = ("hash_high", "hash_low")
_MESSAGE_COLUMNS = ("conv_id", "order")


@dataclass(frozen=True)
class ChatTemplate:
    """Turn delimiters and the roles included in the training loss. Defaults to ChatML."""

    before_role: str = "<|im_start|>"
    after_role: str = "\n"
    end_of_turn: str = "<|im_end|>"
    between_turns: str = "\n"
    trained_roles: tuple[str, ...] = ("assistant",)


def format_chats(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    *,
    turns_per_part: int = TURNS_PER_PART
) -> DataFrame:
    """Deduplicate and render a chat log with the columns ``conv_id``, ``turn``, ``role`` and ``text``.

    The output has ``conv_id``, ``part``, ``n_turns``, ``n_copies``, ``text`` and ``loss_spans``. Loss spans are
    zero-based, end-exclusive character ranges covering the text and end-of-turn markers of trained roles.
    Conversations longer than ``turns_per_part`` turns are split into multiple parts; all others have only part 0.

    Conversations are compared by their sequence of roles and texts, not by turn numbers, and any that is a prefix
    of a longer one is dropped. Among duplicates the smallest id is kept, and ``n_copies`` counts them. Duplicate
    rows count once. Different messages with the same turn number are all kept in a deterministic order, and null
    turn numbers sort last. A null role becomes ``unknown`` and a null text becomes empty; long texts are not
    truncated. Rows with a null ``conv_id`` are dropped. Other columns are ignored.
    """
    messages = _order_messages(turns)
    with Workspace(turns.sparkSession) as workspace:
        prefixes = workspace.store(
            _add_prefix_hashes(
                workspace.store(
                    messages.select(*_MESSAGE_COLUMNS, "stretch").distinct()
                )
            )
        )
        prefixes_with_part = prefixes.withColumn(
            "part", floor((col("length") - 1) / turns_per_part)
        )
        parts = store(
            prefixes_with_part.select("conv_id", "part")
            .distinct()
            .join(_find_maximal_conversations(prefixes, workspace), "conv_id")
        )
        overflow = store(
            prefixes_with_part.filter(col("part") > 0).select(
                struct(*_MESSAGE_COLUMNS).alias("message"), "part"
            )
        )

    keyed_messages = messages.withColumn("message", struct(*_MESSAGE_COLUMNS))
    messages_with_part = lookup_join(
        keyed_messages, overflow, "message", "left", salt_by="order"
    ).fillna(0, "part")
    sorted_messages = sort_array(collect_set(struct("order", "role", "text"))).alias(
        "said"
    )
    deduplicated = (
        messages_with_part.groupBy("conv_id", "part")
        .agg(sorted_messages)
        .join(parts, ["conv_id", "part"])
    )
    text, spans = _render(col("said"), template)
    n_turns = size("said").cast("bigint").alias("n_turns")
    return deduplicated.select(
        "conv_id",
        "part",
        n_turns,
        "n_copies",
        text.alias("text"),
        spans.alias("loss_spans"),
    )


def _order_messages(turns: DataFrame) -> DataFrame:
    """Normalize the turns, adding a sort key (``order``) and a segment key (``stretch``) that is monotonic in it."""
    role = coalesce("role", lit(UNKNOWN_ROLE))
    text = null_to_empty("text")
    turn = col("turn")
    content_hash = digest(concat_ws(":", length(role), role, text))
    sort_key = struct(
        turn.isNull().alias("unnumbered"), turn, content_hash.alias("content")
    )
    first_byte = conv(F.hex(substring(content_hash, 1, 1)), 16, 10).cast("bigint")
    segment_index = coalesce(floor(turn / _TURNS_PER_SEGMENT), first_byte)
    segment_key = struct(
        turn.isNull().alias("unnumbered"), segment_index.alias("number")
    )
    valid_turns = turns.filter(col("conv_id").isNotNull())
    return valid_turns.select("conv_id", sort_key, segment_key, role, text).toDF(
        "conv_id", "order", "stretch", "role", "text"
    )


def _add_prefix_hashes(messages: DataFrame) -> DataFrame:
    """Add the ``length`` and the 128-bit hash of the prefix that ends with each message.

    The prefix hash is the XOR of the per-message hashes, each of which includes the message's position.
    """
    with_lengths = _add_running_aggregates(
        messages, F.sum, length=lit(1).cast("bigint")
    )
    return _add_running_aggregates(
        with_lengths, bit_xor, **{name: _message_hash(name) for name in _HASH_COLUMNS}
    )


def _add_running_aggregates(
    messages: DataFrame, agg_func: Callable[[str], Column], **values: Column
) -> DataFrame:
    """Add a running aggregate of each value per conversation, seeding each segment with the preceding totals."""
    with_values = messages.withColumns(values)
    segment_totals = with_values.groupBy("conv_id", "stretch").agg(
        *(agg_func(name).alias(name) for name in values)
    )
    preceding_window = (
        Window.partitionBy("conv_id")
        .orderBy("stretch")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    seeds = segment_totals.withColumns(
        {name: agg_func(name).over(preceding_window) for name in values}
    ).dropna(subset=list(values))
    running_window = (
        Window.partitionBy("conv_id", "stretch")
        .orderBy("order")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    with_seeds = with_values.unionByName(seeds, allowMissingColumns=True)
    return with_seeds.withColumns(
        {name: agg_func(name).over(running_window) for name in values}
    ).filter(col("order").isNotNull())


def _find_maximal_conversations(prefixes: DataFrame, workspace: Workspace) -> DataFrame:
    """Return the ``conv_id`` and ``n_copies`` of each distinct conversation that isn't a proper prefix of another."""
    conversation_hashes = prefixes.groupBy("conv_id").agg(
        *(max_by(name, "length").alias(name) for name in _HASH_COLUMNS)
    )
    deduplicated = conversation_hashes.groupBy(*_HASH_COLUMNS).agg(
        F.min("conv_id").alias("conv_id"), count("*").alias("n_copies")
    )
    previous_hashes = (
        col(name).bitwiseXOR(_message_hash(name)).alias(name) for name in _HASH_COLUMNS
    )
    proper_prefixes = (
        prefixes.filter(col("length") > 1).select(*previous_hashes).distinct()
    )
    # Materialize first, or Spark pushes the anti-join below the aggregation and sends all duplicates to one task.
    return (
        workspace.store(deduplicated)
        .join(proper_prefixes, list(_HASH_COLUMNS), "left_anti")
        .select("conv_id", "n_copies")
    )


def _message_hash(hash_column: str) -> Column:
    return xxhash64(lit(hash_column), "length", "order.content")


def _render(messages: Column, template: ChatTemplate) -> tuple[Column, Column]:
    def render_header(message: Column) -> Column:
        return concat(
            lit(template.before_role), message["role"], lit(template.after_role)
        )

    def render_turn(message: Column) -> Column:
        return concat(
            render_header(message),
            message["text"],
            lit(template.end_of_turn + template.between_turns),
        )

    def accumulate_spans(state: Column, message: Column) -> Column:
        start = state["at"] + length(render_header(message))
        end = start + length(message["text"]) + len(template.end_of_turn)
        with_span = concat(
            state["spans"], array(struct(start.alias("start"), end.alias("end")))
        )
        spans = when(
            message["role"].isin(*template.trained_roles), with_span
        ).otherwise(state["spans"])
        return struct(
            (end + len(template.between_turns)).alias("at"), spans.alias("spans")
        )

    initial_state = struct(lit(0), array()).cast(
        "struct<at bigint, spans array<struct<start bigint, end bigint>>>"
    )
    return (
        array_join(transform(messages, render_turn), ""),
        aggregate(messages, initial_state, accumulate_spans)["spans"],
    )
