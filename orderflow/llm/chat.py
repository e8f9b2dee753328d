"""Format conversations as training windows within a token budget, using only DataFrame functions.

A turn is serialized as ``<turn role>text</turn>`` plus a newline. ``&``, ``<`` and ``>`` in roles and
texts are escaped as entities, so content cannot open or close a turn and parsing is lossless.
Python is needed only to hash conversations too large for one row, as Spark has no incremental SHA-256.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    array_min,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    count_if,
    desc,
    element_at,
    explode,
    expr,
    first,
    floor,
    get,
    greatest,
    inline,
    length,
    lit,
    octet_length,
    regexp_extract_all,
    replace,
    row_number,
    sequence,
    sha2,
    size,
    sort_array,
    struct,
    substr,
    transform,
    try_element_at,
    when,
    xxhash64,
    zip_with,
)

from orderflow.llm.arrays import iter_rows
from orderflow.llm.frames import store, text_or_empty
from orderflow.operators.relational import union_all

# Windows are computed in segments of this many turns, so that no row has to hold an entire conversation.
SEGMENT_TURNS = 256

# Conversations with more turns are sorted across tasks, in ranges of this many turn numbers.
TURNS_PER_SORT = 4096

# Caps the skewed conversations collected to the driver. Any beyond the cap holds under 0.01% of all turns.
MAX_SPLIT_CONVERSATIONS = 10_000

# Larger conversations are hashed incrementally instead of in one row. Does not affect results.
MAX_ROW_BYTES = 16 << 20

_ENTITIES = {"&": "&amp;", "<": "&lt;", ">": "&gt;"}
_CLOSING_TAG = "</turn>\n"
_TURN_PATTERN = "<turn ([^>]*)>([^<]*)</turn>"


def estimated_tokens(markup: Column) -> Column:
    """Estimate one token per three bytes, which is conservative for byte-level vocabularies on ordinary prose."""
    return ceil(octet_length(markup) / 3)


@dataclass(frozen=True)
class WindowSettings:
    """The token budget per window, the limits on repeated history, and the token counting function."""

    budget: int = 1024
    history_turns: int = 2
    history_budget: int = 384
    count_tokens: Callable[[Column], Column] = estimated_tokens

    def __post_init__(self) -> None:
        if not 0 <= self.history_turns < SEGMENT_TURNS:
            raise ValueError(f"history_turns must be between 0 and {SEGMENT_TURNS - 1}")


def chat_windows(
    turns: DataFrame, settings: WindowSettings = WindowSettings()
) -> DataFrame:
    """Format rows of ``conv_id``, ``turn``, ``role`` and ``text`` as windows of whole turns.

    A window packs as many new turns as fit in the ``budget`` and never crosses a multiple of
    :data:`SEGMENT_TURNS`. It is prefixed with the system turn, if the conversation starts with
    one, and up to ``history_turns`` preceding turns within ``history_budget``. The loss mask covers
    only the text of new assistant turns, so each is trained on once. Returns ``conv_id``, ``first_turn``
    (the zero-based position of the first new turn), ``n_repeated`` turns, ``n_tokens``, ``over_budget``,
    ``text`` and ``loss_spans`` (zero-based ``start`` and ``length``, in code points).

    A turn that exceeds the budget is never truncated: it gets its own window, flagged ``over_budget``.
    Null roles and texts become empty strings, and null ``conv_id`` rows form one conversation. Rows
    with a duplicate ``turn`` are all kept, ordered by role and text; a null ``turn`` sorts last. Other
    columns are ignored, and empty input returns no rows.
    """
    return union_all(
        _build_windows(numbered, settings) for numbered in _number_turns(turns)
    )


def round_trip_digests(
    turns: DataFrame, settings: WindowSettings = WindowSettings()
) -> DataFrame:
    """Compute the :func:`conversation_digests` of :func:`chat_windows`, reusing the partitioning to avoid a shuffle."""
    n_bytes = octet_length(
        concat_ws("", col("role").cast("string"), text_or_empty())
    ) + len(_CLOSING_TAG)
    return _compute_digests(
        turns,
        n_bytes,
        lambda df: [
            _build_windows(numbered, settings) for numbered in _number_turns(df)
        ],
    )


def parse_new_turns() -> Column:
    """Parse a window's ``text`` into the ``role`` and ``text`` of each turn, excluding repeated turns."""
    roles, texts = (
        regexp_extract_all("text", lit(_TURN_PATTERN), group) for group in (1, 2)
    )
    turns = zip_with(
        roles,
        texts,
        lambda role, text: struct(
            _unescape_markup(role).alias("role"), _unescape_markup(text).alias("text")
        ),
    )
    return F.filter(turns, lambda _, index: index >= col("n_repeated"))


def extract_loss_text() -> Column:
    """Return the window text covered by the loss mask, concatenated and unescaped."""
    parts = transform(
        "loss_spans",
        lambda span: substr(
            "text", span["start"].cast("int") + 1, span["length"].cast("int")
        ),
    )
    return _unescape_markup(array_join(parts, ""))


def conversation_digests(windows: DataFrame) -> DataFrame:
    """Reconstruct and hash each conversation from its windows, to verify that formatting was lossless.

    Returns ``conv_id``, ``n_turns``, ``turns_sha256`` (over every role and text, each followed by a
    newline), ``loss_chars``, ``loss_sha256``, ``formatted_chars`` and ``n_windows``. SHA-256 is sequential,
    so one task hashes each conversation, streaming its windows if it exceeds :data:`MAX_ROW_BYTES`.
    """
    return _compute_digests(windows, octet_length("text"), lambda df: [df])


def _compute_digests(
    df: DataFrame, n_bytes: Column, to_windows: Callable[[DataFrame], list[DataFrame]]
) -> DataFrame:
    """Hash large conversations as streams and the rest in one row each. Stream all if too many are large."""
    sizes = df.groupBy(xxhash64("conv_id")).agg(F.sum(n_bytes).alias("n_bytes"))
    large_keys = [
        key
        for key, _ in sizes.filter(col("n_bytes") > MAX_ROW_BYTES).take(
            MAX_SPLIT_CONVERSATIONS + 1
        )
    ]
    is_large = (
        xxhash64("conv_id").isin(large_keys)
        if len(large_keys) <= MAX_SPLIT_CONVERSATIONS
        else lit(True)
    )
    digests = [
        _gathered_digests(_parse_windows(windows))
        for windows in to_windows(df.filter(~is_large))
    ]
    if large_keys:
        digests += [
            _compute_streaming_digests(_parse_windows(windows))
            for windows in to_windows(df.filter(is_large))
        ]
    return union_all(digests)


def _parse_windows(windows: DataFrame) -> DataFrame:
    lines = transform(
        "turns", lambda turn: concat(turn["role"], lit("\n"), turn["text"], lit("\n"))
    )
    return windows.withColumn("turns", parse_new_turns()).select(
        "conv_id",
        size("turns").alias("n_turns"),
        length("text").alias("n_chars"),
        struct(
            "first_turn",
            array_join(lines, "").alias("turns"),
            extract_loss_text().alias("loss"),
        ).alias("part"),
    )


def _gathered_digests(parts: DataFrame) -> DataFrame:
    conversations = parts.groupBy("conv_id").agg(
        F.sum("n_turns").alias("n_turns"),
        F.sum("n_chars").alias("formatted_chars"),
        count("*").alias("n_windows"),
        sort_array(collect_list("part")).alias("parts"),
    )
    loss_text = array_join("parts.loss", "")
    return conversations.select(
        "conv_id",
        "n_turns",
        sha2(array_join("parts.turns", ""), 256).alias("turns_sha256"),
        length(loss_text).cast("bigint").alias("loss_chars"),
        sha2(loss_text, 256).alias("loss_sha256"),
        "formatted_chars",
        "n_windows",
    )


def _compute_streaming_digests(parts: DataFrame) -> DataFrame:
    """Sort the windows in Spark, spilling to disk if needed, and hash them incrementally.

    Materializing the result keeps the batches sent to Python small.
    """
    flattened = parts.select("conv_id", "n_turns", "n_chars", "part.*")
    sorted_windows = (
        flattened.repartition("conv_id")
        .sortWithinPartitions("conv_id", "first_turn")
        .drop("first_turn")
    )
    return store(
        sorted_windows.mapInArrow(
            _hash_conversations, _gathered_digests(parts).schema.toNullable()
        ),
        "chat-digests",
    )


def _hash_conversations(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    batches = iter(batches)
    if (first_batch := next(batches, None)) is None:
        return
    for conv_id, windows in groupby(
        iter_rows(chain([first_batch], batches)), itemgetter(0)
    ):
        turns_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        n_turns = loss_chars = formatted_chars = n_windows = 0
        for _, n_new_turns, n_chars, turns_text, loss_text in windows:
            turns_hash.update(turns_text.encode())
            loss_hash.update(loss_text.encode())
            n_turns += n_new_turns
            loss_chars += len(loss_text)
            formatted_chars += n_chars
            n_windows += 1
        yield pa.record_batch(
            {
                "conv_id": pa.array([conv_id], first_batch["conv_id"].type),
                "n_turns": [n_turns],
                "turns_sha256": [turns_hash.hexdigest()],
                "loss_chars": [loss_chars],
                "loss_sha256": [loss_hash.hexdigest()],
                "formatted_chars": [formatted_chars],
                "n_windows": [n_windows],
            }
        )


def _number_turns(turns: DataFrame) -> list[DataFrame]:
    """Add each turn's position (``place``) and ``n_turns``, returning any skewed conversations in a second DataFrame.

    The first DataFrame is partitioned by conversation, so later steps do not reshuffle its text.
    Results do not depend on which DataFrame a conversation is in.
    """
    role = coalesce(col("role").cast("string"), lit(""))
    df = turns.select(
        "conv_id", "turn", role.alias("role"), text_or_empty().alias("text")
    )
    sizes = (
        df.groupBy(xxhash64("conv_id")).count().filter(col("count") > TURNS_PER_SORT)
    )
    skewed_keys = [
        key for key, _ in sizes.orderBy(desc("count")).take(MAX_SPLIT_CONVERSATIONS)
    ]
    if not skewed_keys:
        return [_number_turns_by_conversation(df)]
    is_skewed = xxhash64("conv_id").isin(skewed_keys)
    return [
        _number_turns_by_conversation(df.filter(~is_skewed)),
        _number_turns_by_range(df.filter(is_skewed)),
    ]


def _number_turns_by_conversation(turns: DataFrame) -> DataFrame:
    order_window = _turn_order_window("conv_id")
    n_turns = count("*").over(
        order_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    position = row_number().over(order_window).cast("bigint") - 1
    return turns.select(
        "conv_id", n_turns.alias("n_turns"), position.alias("place"), "role", "text"
    )


def _number_turns_by_range(turns: DataFrame) -> DataFrame:
    """Rank each range of turn numbers independently, then offset by the row count of the preceding ranges."""
    turns = turns.withColumn(
        "block", struct("conv_id", expr(f"turn div {TURNS_PER_SORT}").alias("range"))
    )
    conv_window = Window.partitionBy("block.conv_id")
    offset = F.sum("count").over(
        conv_window.orderBy(asc_nulls_last("block.range"))
    ) - col("count")
    offsets = turns.groupBy("block").count()
    offsets = offsets.withColumns(
        {"offset": offset, "n_turns": F.sum("count").over(conv_window)}
    )
    ranked = turns.withColumn(
        "rank", row_number().over(_turn_order_window("block"))
    ).join(offsets, "block")
    position = col("offset") + col("rank") - 1
    return ranked.select("conv_id", "n_turns", position.alias("place"), "role", "text")


def _turn_order_window(group: str) -> WindowSpec:
    return Window.partitionBy(group).orderBy(asc_nulls_last("turn"), "role", "text")


def _build_windows(numbered: DataFrame, settings: WindowSettings) -> DataFrame:
    segments = _build_segments(
        _format_turns(numbered, settings.count_tokens), settings.history_turns
    )
    with_spans = segments.withColumn("before", _prefix_sums(col("turns.tokens")))
    with_spans = with_spans.withColumn("spans", _compute_window_spans(settings))
    windows = with_spans.select(
        "conv_id", inline(transform("spans", _build_window_struct))
    )

    windows = windows.withColumn(
        "offsets",
        _prefix_sums(transform("turns.markup", lambda markup: length(markup))),
    )
    loss_spans = transform(
        "turns",
        lambda turn, index: when(
            turn["is_target"] & (index >= col("n_repeated")),
            struct(
                (col("offsets")[index] + turn["opening"]).alias("start"),
                turn["length"].alias("length"),
            ),
        ),
    )
    return windows.select(
        "conv_id",
        "first_turn",
        "n_repeated",
        "n_tokens",
        (col("n_tokens") > settings.budget).alias("over_budget"),
        array_join("turns.markup", "").alias("text"),
        array_compact(loss_spans).alias("loss_spans"),
    )


def _format_turns(
    turns: DataFrame, count_tokens: Callable[[Column], Column]
) -> DataFrame:
    opening_tag = concat(lit("<turn "), _escape_markup(col("role")), lit(">"))
    escaped = turns.withColumns(
        {"opening": opening_tag, "text": _escape_markup(col("text"))}
    )
    formatted = escaped.withColumn(
        "markup", concat("opening", "text", lit(_CLOSING_TAG))
    )
    turn = struct(
        "place",
        "markup",
        count_tokens(col("markup")).cast("bigint").alias("tokens"),
        length("opening").alias("opening"),
        length("text").cast("bigint").alias("length"),
        (col("role") == "assistant").alias("is_target"),
        ((col("role") == "system") & (col("place") == 0)).alias("is_system"),
    )
    return formatted.select("conv_id", "n_turns", turn.alias("turn"))


def _build_segments(turns: DataFrame, history_turns: int) -> DataFrame:
    """Collect each segment's ``turns`` and ``system`` turn. The first ``n_borrowed`` overlap the previous segment."""
    first_segment, last_segment = (
        floor((col("turn.place") + offset) / SEGMENT_TURNS)
        for offset in (0, history_turns)
    )
    is_system = col("turn.is_system")
    is_overlap = first_segment < col("segment")
    last_segment = when(is_system, floor(col("n_turns") / SEGMENT_TURNS)).otherwise(
        last_segment
    )
    exploded = turns.withColumn(
        "segment", explode(sequence(first_segment, last_segment))
    )
    segments = exploded.groupBy("conv_id", "segment").agg(
        sort_array(collect_list(when(~(is_system & is_overlap), col("turn")))).alias(
            "turns"
        ),
        count_if(is_overlap & ~is_system).cast("int").alias("n_borrowed"),
        first(when(is_system, col("turn")), ignorenulls=True).alias("system"),
    )
    return segments.filter("n_borrowed < size(turns)")


def _compute_window_spans(settings: WindowSettings) -> Column:
    """Return, for each window in a segment, the start indices in ``turns`` of its ``history`` and ``new`` turns."""
    token_offsets = col("before")

    def start_window(new_start: Column) -> Column:
        valid_starts = F.filter(
            sequence(greatest(new_start - settings.history_turns, lit(0)), new_start),
            lambda history_start: ~col("turns")[history_start]["is_system"]
            & (
                token_offsets[new_start] - token_offsets[history_start]
                <= settings.history_budget
            )
            & (
                _count_window_tokens(history_start, new_start, new_start + 1)
                <= settings.budget
            ),
        )
        return struct(
            coalesce(array_min(valid_starts), new_start).alias("history"),
            new_start.alias("new"),
        )

    def add_turn(spans: Column, index: Column) -> Column:
        last_span = try_element_at(spans, lit(-1))
        fits_budget = (
            _count_window_tokens(last_span["history"], last_span["new"], index + 1)
            <= settings.budget
        )
        return when(fits_budget, spans).otherwise(
            concat(spans, array(start_window(index)))
        )

    empty_spans = array().cast("array<struct<history: int, new: int>>")
    return aggregate(sequence("n_borrowed", size("turns") - 1), empty_spans, add_turn)


def _build_window_struct(span: Column, number: Column) -> Column:
    history_start = span["history"]
    new_start = span["new"]
    end = coalesce(get("spans", number + 1)["new"], size("turns"))
    system_prefix = array_compact(array(_retained_system_turn(new_start)))
    return struct(
        col("turns")[new_start]["place"].alias("first_turn"),
        (size(system_prefix) + new_start - history_start).alias("n_repeated"),
        _count_window_tokens(history_start, new_start, end).alias("n_tokens"),
        concat(
            system_prefix, F.slice("turns", history_start + 1, end - history_start)
        ).alias("turns"),
    )


def _retained_system_turn(new_start: Column) -> Column:
    """Return the system turn to repeat in a window, or null for the first window, where it is a new turn."""
    return when(col("turns")[new_start]["place"] > 0, col("system"))


def _count_window_tokens(
    history_start: Column, new_start: Column, end: Column
) -> Column:
    return (
        coalesce(_retained_system_turn(new_start)["tokens"], lit(0))
        + col("before")[end]
        - col("before")[history_start]
    )


def _prefix_sums(values: Column) -> Column:
    initial = array(lit(0)).cast("array<bigint>")
    return aggregate(
        values,
        initial,
        lambda acc, value: concat(acc, array(element_at(acc, -1) + value)),
    )


def _escape_markup(text: Column) -> Column:
    for character, entity in _ENTITIES.items():
        text = replace(text, lit(character), lit(entity))
    return text


def _unescape_markup(text: Column) -> Column:
    for character, entity in reversed(_ENTITIES.items()):
        text = replace(text, lit(entity), lit(character))
    return text
