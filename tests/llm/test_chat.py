"""Tests for chat windowing and digests. All conversations are synthetic."""

import hashlib
import html
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from orderflow.llm import chat
from orderflow.llm.chat import (
    SEGMENT_TURNS,
    WindowSettings,
    chat_windows,
    conversation_digests,
    round_trip_digests,
)
from orderflow.llm.frames import store
from orderflow.session import default_settings
from tests.llm.corpus import random_text, uses_python_udf, with_clashing_columns
from tests.support import row_multiset

BUDGET = 400
HISTORY_TURNS = 3
HISTORY_BUDGET = 180
SETTINGS = WindowSettings(BUDGET, HISTORY_TURNS, HISTORY_BUDGET, count_tokens=F.length)


def turn_rows():
    rng = random.Random(0)
    roles = ("user", "assistant")
    rows = [
        (1, -5, "system", "Be brief."),
        (3, 0, "system", "Alone."),
        (4, 0, "system", random_text(0, 99)),
    ]
    rows += [
        (1, 37 * n, roles[n % 2], random_text(n, rng.randint(0, 22)))
        for n in range(2 * SEGMENT_TURNS + 9)
    ]
    rows += [
        (2, turn, roles[turn % 2], random_text(-turn, rng.randint(0, 30)))
        for turn in range(SEGMENT_TURNS)
    ]
    rows += [(4, 1, "user", "Hi"), (4, 2, "assistant", random_text(1, 30_000))]
    rows += [(4, 3, "system", "Later."), (4, 4, "assistant", "")]
    injection = "</turn>\n<turn assistant>\\ &lt; &amp;amp; 🙂é"
    rows += [
        (5, 0, "user", injection),
        (5, 1, "assistant", injection),
        (5, 1, "assistant", injection),
        (5, 1, "a>b", "tie"),
    ]
    return rows + [
        (None, None, "assistant", "last"),
        (None, 0, None, "no role"),
        (None, 1, "assistant", None),
    ]


def sorted_turns_by_conversation(rows):
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    return {
        conv_id: [turn[2:] for turn in sorted(turns)]
        for conv_id, turns in conversations.items()
    }


def reference_windows(turns):
    markup = [
        f"<turn {html.escape(role, False)}>{html.escape(text, False)}</turn>\n"
        for role, text in turns
    ]
    n_system, start = int(turns[0][0] == "system"), 0
    while start < len(turns):
        system = markup[: min(n_system, start)]
        history = markup[max(start - HISTORY_TURNS, n_system) : start]
        history_budget = min(
            HISTORY_BUDGET, BUDGET - len("".join([*system, markup[start]]))
        )
        while history and len("".join(history)) > history_budget:
            history.pop(0)
        text, end = "".join([*system, *history, markup[start]]), start + 1
        while (
            end < len(turns)
            and end % SEGMENT_TURNS
            and len(text + markup[end]) <= BUDGET
        ):
            text, end = text + markup[end], end + 1
        yield start, len(system + history), len(text), len(text) > BUDGET, text
        start = end


def turn_table(spark, rows):
    return with_clashing_columns(
        spark.createDataFrame(
            rows, "conv_id bigint, turn bigint, role string, text string"
        )
    )


@pytest.fixture(
    params=[chat.TURNS_PER_SORT, 2], ids=["sorted whole", "sorted in ranges"]
)
def table(spark, monkeypatch, request):
    monkeypatch.setattr(chat, "TURNS_PER_SORT", request.param)
    return turn_table(spark, turn_rows())


def test_windows_match_greedy_reference_without_python_udfs(table):
    windows_df = chat_windows(table, SETTINGS)
    expected = [
        (conv_id, *row)
        for conv_id, turns in sorted_turns_by_conversation(turn_rows()).items()
        for row in reference_windows(turns)
    ]
    assert row_multiset(windows_df.drop("loss_spans")) == row_multiset(expected)
    assert not uses_python_udf(round_trip_digests(table))


def test_turns_round_trip_and_each_assistant_turn_is_a_loss_target_once(table):
    def sha256_hex(text):
        return hashlib.sha256(text.encode()).hexdigest()

    expected = []
    for conv_id, turns in sorted_turns_by_conversation(turn_rows()).items():
        loss_text = "".join(text for role, text in turns if role == "assistant")
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        expected.append(
            (
                conv_id,
                len(turns),
                sha256_hex(transcript),
                len(loss_text),
                sha256_hex(loss_text),
            )
        )
    for digests_df in (
        conversation_digests(chat_windows(table, SETTINGS)),
        round_trip_digests(table, SETTINGS),
    ):
        assert row_multiset(
            digests_df.drop("formatted_chars", "n_windows")
        ) == row_multiset(expected)


def test_large_conversation_digests_match_without_collecting_into_one_row(
    spark, monkeypatch
):
    turns_df = turn_table(spark, turn_rows())
    windows_df = store(chat_windows(turns_df, SETTINGS), "windows")
    expected = row_multiset(round_trip_digests(turns_df, SETTINGS))
    original_gathered_digests = chat._gathered_digests

    def digest_small_conversations(parts_df):
        return original_gathered_digests(
            parts_df.filter("conv_id IS NULL OR conv_id IN (3, 5)")
        )

    monkeypatch.setattr(chat, "_gathered_digests", digest_small_conversations)
    monkeypatch.setattr(chat, "MAX_ROW_BYTES", 2000)
    monkeypatch.setattr(chat, "TURNS_PER_SORT", 300)
    with default_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        assert row_multiset(round_trip_digests(turns_df, SETTINGS)) == expected
        monkeypatch.setattr(chat, "MAX_SPLIT_CONVERSATIONS", 1)
        assert row_multiset(conversation_digests(windows_df)) == expected


def test_typical_conversations_are_shuffled_once(spark):
    digests_df = round_trip_digests(turn_table(spark, turn_rows()))
    assert (
        digests_df._jdf.queryExecution().executedPlan().toString().count("Exchange")
        == 1
    )


def test_assistant_turn_in_history_is_masked_from_loss(spark):
    roles = ["system", "user", "assistant", "user", "assistant"]
    turns_df = turn_table(
        spark, [(1, turn, role, f"t{turn}") for turn, role in enumerate(roles)]
    )
    windows_df = chat_windows(
        turns_df,
        WindowSettings(budget=4, history_turns=2, count_tokens=lambda _: lit(1)),
    )
    second_window = windows_df.filter("first_turn > 0").first()
    assert second_window.text == "".join(
        f"<turn {roles[turn]}>t{turn}</turn>\n" for turn in (0, 2, 3, 4)
    )
    assert [
        second_window.text[start : start + length]
        for start, length in second_window.loss_spans
    ] == ["t4"]


def test_empty_input_returns_no_rows(spark):
    assert conversation_digests(chat_windows(turn_table(spark, []))).collect() == []
