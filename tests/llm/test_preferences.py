"""All chat turns in this file are synthetic test data."""

import random
import re
from itertools import takewhile

from flowlens.llm.preferences import ChatTemplate, format_pairs, format_turns
from flowlens.sources.tables import create_local_dataframe
from tests.support import collect_records

TURN_ARRAY_TYPE = "array<struct<role: string, text: string>>"
TURN_ROW_SCHEMA = "conv_id bigint, side string, turn bigint, role string, text string"


def fill_turn_defaults(turns) -> list[tuple]:
    return [
        ("unknown" if role is None else role, text or "") for role, text in turns or []
    ]


def render_chatml(turns) -> str:
    return "".join(f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in turns)


def assert_formatted(parts: list[dict], chosen, rejected) -> None:
    chosen = fill_turn_defaults(chosen)
    rejected = fill_turn_defaults(rejected)
    prefix_length = len(
        list(takewhile(lambda pair: pair[0] == pair[1], zip(chosen, rejected)))
    )
    assert sum(part["prompt_turns"] for part in parts) == prefix_length
    assert "".join(part["prompt"] for part in parts) == render_chatml(
        chosen[:prefix_length]
    )
    for side, completion_turns in (
        ("chosen", chosen[prefix_length:]),
        ("rejected", rejected[prefix_length:]),
    ):
        assert "".join(part[f"{side}_completion"] for part in parts) == render_chatml(
            completion_turns
        )
        mask_texts = [
            part[f"{side}_completion"][span["start"] : span["end"]]
            for part in parts
            for span in part[f"{side}_mask"]
        ]
        assert mask_texts == [
            f"{text}<|im_end|>"
            for role, text in completion_turns
            if role == "assistant"
        ]


def generate_preference_pair(rng, length: int) -> tuple[list, list]:
    def generate_turns(upper_bound):
        roles = ["user", "assistant", "assistant", None]
        texts = ["yes", "no 😀", "", None]
        return [
            (rng.choice(roles), rng.choice(texts))
            for _ in range(rng.randrange(upper_bound))
        ]

    prefix = generate_turns(length)
    return prefix + generate_turns(length), prefix + generate_turns(length)


def test_pairs_match_brute_force_with_nulls_duplicates_and_long_texts(spark):
    rng = random.Random(1)
    long_answer = [("user", "?"), ("assistant", "so " * 10**6)]
    pairs = [generate_preference_pair(rng, 4) for _ in range(300)] * 2 + [
        (None, None),
        (None, long_answer),
        (long_answer, []),
    ]
    df = create_local_dataframe(
        spark, pairs, f"chosen {TURN_ARRAY_TYPE}, rejected {TURN_ARRAY_TYPE}"
    )
    df = df.selectExpr("*", "1 AS prompt", "2 AS _chosen")
    for row, (chosen, rejected) in zip(
        collect_records(format_pairs(df)), pairs, strict=True
    ):
        assert_formatted([row], chosen, rejected)
        assert (
            row["trainable"] == bool(row["chosen_mask"] and row["rejected_mask"])
            and row["_chosen"] == 2
        )


def test_long_conversations_are_split_into_parts_losslessly(spark, either_join):
    rng = random.Random(2)
    shared_turns = [("assistant", "fine")] * 9
    pairs = [generate_preference_pair(rng, 12) for _ in range(60)]
    pairs += [
        ([("user", "a"), *shared_turns], [("user", "b"), *shared_turns]),
        (shared_turns, shared_turns),
    ]
    rows = [
        (conv_id, side, turn_number, *turn)
        for conv_id, pair in enumerate(pairs)
        for side, turns in zip(("chosen", "rejected"), pair)
        for turn_number, turn in enumerate(turns)
    ]
    turns_df = create_local_dataframe(
        spark, rng.sample(rows * 2, 2 * len(rows)), TURN_ROW_SCHEMA
    ).selectExpr("*", "'x' AS part")
    parts = sorted(
        collect_records(format_turns(turns_df, turns_per_part=4)),
        key=lambda part: part["part"],
    )
    assert max(part["prompt_turns"] for part in parts) == 4
    for conv_id, pair in enumerate(pairs):
        assert_formatted([part for part in parts if part["conv_id"] == conv_id], *pair)


def test_oversized_conversation_is_split_regardless_of_turn_numbering(
    spark, either_join
):
    chosen = [("assistant", f"answer {turn_number:03}") for turn_number in range(100)]
    rejected = [*chosen[:70], ("assistant", "answer 070, but worse"), *chosen[71:]]
    numberings = [
        ([7] * 100, [7] * 100),
        ([None] * 100, range(-100, 0)),
        (range(100), range(5, 1005, 10)),
    ]
    rows = [
        (conv_id, side, turn_number, *turn)
        for conv_id, numbering in enumerate(numberings)
        for side, turns, turn_numbers in zip(
            ("chosen", "rejected"), (chosen, rejected), numbering
        )
        for turn_number, turn in zip(turn_numbers, turns)
    ]
    formatted_df = format_turns(
        create_local_dataframe(spark, rows, TURN_ROW_SCHEMA), turns_per_part=8
    )
    parts = sorted(collect_records(formatted_df), key=lambda part: part["part"])
    for conv_id in range(len(numberings)):
        conv_parts = [part for part in parts if part["conv_id"] == conv_id]
        assert [part["part"] for part in conv_parts] == list(range(13))
        assert_formatted(conv_parts, chosen, rejected)


def test_orders_null_and_tied_turn_numbers_and_drops_invalid_rows(spark):
    chosen = [
        (None, "system", "s"),
        (3, "user", "a"),
        (3, "user", "b"),
        (9, "assistant", "good"),
    ]
    rejected = [
        (-1, "system", "s"),
        (0, "user", "a"),
        (1, "user", "b"),
        (2, "assistant", "bad"),
    ]
    rows = [
        (1, side, *turn)
        for side, turns in (("chosen", chosen), ("rejected", rejected))
        for turn in turns[::-1]
    ]
    invalid_rows = [
        (None, "chosen", 0, "user", "x"),
        (1, None, 0, "user", "x"),
        (1, "other", 0, "user", "x"),
    ]
    formatted = collect_records(
        format_turns(
            create_local_dataframe(spark, rows + invalid_rows, TURN_ROW_SCHEMA)
        )
    )
    assert_formatted(
        formatted, [turn[1:] for turn in chosen], [turn[1:] for turn in rejected]
    )


def test_custom_template_changes_text_and_masks(spark):
    template = ChatTemplate("[", "] ", "</s>", "", trained_roles=("bot",))
    pair = [("me", "hi"), ("bot", "hello")], [("me", "hi"), ("bot", "no")]
    row = format_pairs(
        create_local_dataframe(
            spark, [pair], f"chosen {TURN_ARRAY_TYPE}, rejected {TURN_ARRAY_TYPE}"
        ),
        template,
    ).first()
    assert (row.prompt, row.chosen_completion, row.chosen_mask) == (
        "[me] hi</s>",
        "[bot] hello</s>",
        [(6, 15)],
    )


def test_empty_input_returns_no_pairs(spark):
    assert (
        format_turns(create_local_dataframe(spark, [], TURN_ROW_SCHEMA)).collect() == []
    )


def test_query_plan_has_no_python_udfs(spark, capsys):
    format_turns(
        create_local_dataframe(spark, [(1, "chosen", 0, "user", "a")], TURN_ROW_SCHEMA)
    ).explain()
    assert not re.search("Python|Pandas|Arrow", capsys.readouterr().out)
