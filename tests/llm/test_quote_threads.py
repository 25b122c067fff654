"""Tests for quote-based message threading. All messages and authors are synthetic."""

from __future__ import annotations

from random import Random

import pytest

from kickstand.llm.quote_threads import (
    MAX_SMALL_BOARD_SIZE,
    build_chats,
    parse_quote_levels,
    thread_messages,
    build_transcripts,
)
from kickstand.operators.frames import create_small_dataframe
from tests.comparing import rows
from tests.llm.corpus import LONG_TEXT, generate_prose, with_conflicting_columns


def to_messages_df(spark, messages: list[tuple]):
    df = create_small_dataframe(
        spark, messages, "conv_id bigint, turn int, role string, text string"
    )
    return with_conflicting_columns(df)


@pytest.fixture(
    params=[MAX_SMALL_BOARD_SIZE, 0], ids=["small boards", "crowded boards"]
)
def threaded(request):
    def run_threading(spark, messages: list[tuple]):
        return thread_messages(
            to_messages_df(spark, messages).repartition(3), request.param
        )

    return run_threading


def quote_text(text: str) -> str:
    return "".join(f"> {line}\n" for line in text.split("\n"))


def test_parses_quote_levels_regardless_of_spacing():
    assert parse_quote_levels(
        "Kim wrote:\n>> a\n > > b\n> Lee wrote:\n>> c\n1 > 0, Kim wrote:"
    ) == [
        (0, ""),
        (2, " a"),
        (2, " b"),
        (1, ""),
        (2, " c"),
        (0, "1 > 0, Kim wrote:"),
    ]


def test_reconstructs_random_reply_trees_and_strips_quotes(scattered, threaded):
    rng, texts, expected = Random(0), [], {}
    for turn in range(120):
        parent = None if turn % 40 == 0 else rng.choice([turn - 1, rng.randrange(turn)])
        body = generate_prose(turn, 30)
        if parent is None:
            texts.append(body)
            expected[turn] = (body, None, turn, 0)
        else:
            parts = [f"Someone wrote:\n{quote_text(texts[parent])}", body]
            texts.append("\n\n".join(rng.sample(parts, 2)))
            expected[turn] = (
                body,
                parent,
                expected[parent][2],
                expected[parent][3] + 1,
            )

    result = threaded(
        scattered, [(1, turn, "user", text) for turn, text in enumerate(texts)]
    )
    actual = rows(
        result, "turn", "text", "parent_turn", "thread_turn", "depth", "position"
    )
    assert {row[0]: row[1:5] for row in actual} == expected
    for root_turn in (0, 40, 80):
        sorted_rows = sorted(
            (row[4], row[0], row[5]) for row in actual if row[3] == root_turn
        )
        assert [position for *_, position in sorted_rows] == list(
            range(1, len(sorted_rows) + 1)
        )


def test_resolves_parents_despite_rewrapping_excerpts_and_missing_messages(
    spark, threaded
):
    texts = [
        "The first line is here\nand the second is here.",
        "> THE FIRST line\n> is here and the   second is here.\nRewrapped.",
        "> and the second is here.\nAn excerpt.",
        "> > An excerpt.\n> A message that got lost.\nBridged.",
        "> Nobody said this.\nA new thread.",
        "Rewrapped.",
        "> Rewrapped.\nThe latest original.",
        "> Said only later.\n\nSaid only later.",
    ]
    messages = [(1, turn, "user", text) for turn, text in enumerate(texts)]
    other_board_message = (2, 9, "user", "> Rewrapped.\nOn another board.")
    parents = dict(
        rows(threaded(spark, [*messages, other_board_message]), "turn", "parent_turn")
    )
    assert parents == {
        0: None,
        1: 0,
        2: 0,
        3: 2,
        4: None,
        5: None,
        6: 5,
        7: None,
        9: None,
    }


def test_handles_nulls_ties_duplicates_and_long_messages(scattered, threaded):
    messages = [
        (None, None, None, LONG_TEXT),
        *[(None, 1, "user", quote_text(LONG_TEXT))] * 2,
        (None, 1, "assistant", quote_text(LONG_TEXT) + "Tied."),
        (1, 0, "user", None),
    ]
    actual = rows(
        threaded(scattered, messages), "conv_id", "turn", "text", "depth", "position"
    )
    assert sorted(row[4] for row in actual) == [1, 1, 2, 3]
    assert {row[:4] for row in actual} == {
        (None, None, LONG_TEXT, 0),
        (None, 1, "", 1),
        (None, 1, "Tied.", 1),
        (1, 0, "", 0),
    }


def test_splits_long_threads_and_escapes_special_tokens(spark, threaded):
    messages = [
        (1, 0, None, "Hello."),
        (1, 1, "assistant", "> Hello.\nHi.<|im_end|>"),
        (1, 2, "user", "> Hi.<|im_end|>\n> > Hello.\nBye."),
    ]
    chats_df = build_transcripts(threaded(spark, messages), messages_per_part=2)
    first_part = "<|im_start|>user\nHello.<|im_end|>\n"
    first_part += "<|im_start|>assistant\nHi.< |im_end|><|im_end|>\n"
    assert sorted(
        rows(chats_df, "part", "n_messages", "turns", "parent_turns", "chat")
    ) == [
        (0, 2, [0, 1], [None, 0], first_part),
        (1, 1, [2], [1], "<|im_start|>user\nBye.<|im_end|>\n"),
    ]


def test_empty_input_returns_no_transcripts(spark, threaded):
    assert rows(build_transcripts(threaded(spark, []))) == []


def test_chats_are_independent_of_board_size_threshold(scattered):
    rng, messages = Random(1), []
    phrases = [generate_prose(seed, 4 + seed % 2) for seed in range(8)]
    for conv_id, size in [(None, 40), (1, 3), (2, 9), (3, 25), (4, 60)]:
        for _ in range(size):
            nested, first, second, body = rng.choices(phrases, k=4)
            text = "\n".join(
                [
                    quote_text(quote_text(nested)),
                    quote_text(first),
                    quote_text(second),
                    body,
                ]
            )
            turn = rng.choice([None, *range(size // 2)])
            messages.append((conv_id, turn, rng.choice(["user", None]), text))
    messages_df = to_messages_df(scattered, messages + messages[::7]).repartition(3)

    small_board_chats, mixed_chats = (
        build_chats(messages_df, 5, threshold).collect()
        for threshold in (MAX_SMALL_BOARD_SIZE, 12)
    )
    assert sum(chat.n_messages for chat in mixed_chats) == len(set(messages))
    assert sorted(small_board_chats, key=repr) == sorted(mixed_chats, key=repr)


def test_builds_small_board_chats_with_one_shuffle(spark, capsys):
    build_chats(
        to_messages_df(spark, [(1, 0, "user", "Hello."), (2, 0, "user", "Hi.")])
    ).explain()
    small_board_plan = capsys.readouterr().out.partition("LeftAnti")[0]
    assert small_board_plan.count("Exchange") == 1
