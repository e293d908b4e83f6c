"""All conversations in these tests are synthetic."""

import random
from collections import defaultdict

import pytest

from liveboard.llm.preferences import ChatTemplate, format_preferences
from liveboard.operators.sequences import HOT_KEY_ROWS_CONF
from liveboard.sources.tables import create_small_table
from tests.llm.corpus import PYTHON_NODES, with_clashing_columns
from tests.support import get_executed_plan

SHORT_TEMPLATE = ChatTemplate(opening="<", after_role=":", closing=">", after_turn="|")


def make_turns_df(spark, rows):
    schema = "pair_id long, side string, turn long, role string, text string"
    return with_clashing_columns(create_small_table(spark, rows, schema))


def render_conversation(conversation):
    return "".join(f"<{role}:{text}>|" for role, text in conversation)


def test_formats_single_preference_pair(spark):
    rows = [(1, side, 0, "user", "2+2?") for side in ("chosen", "rejected")]
    rows += [
        (1, "chosen", 1, "assistant", "4"),
        (1, "rejected", 1, "assistant", "five"),
    ]
    formatted_df = format_preferences(make_turns_df(spark, rows))
    assert formatted_df.first().asDict(recursive=True) == {
        "pair_id": 1,
        "segment": 0,
        "prompt": "<|im_start|>user\n2+2?<|im_end|>\n",
        "chosen": "<|im_start|>assistant\n4<|im_end|>\n",
        "rejected": "<|im_start|>assistant\nfive<|im_end|>\n",
        "chosen_mask": [{"start": 22, "stop": 33}],
        "rejected_mask": [{"start": 22, "stop": 36}],
        "n_prompt_turns": 1,
        "n_chosen_turns": 1,
        "n_rejected_turns": 1,
    }
    assert not any(node in get_executed_plan(formatted_df) for node in PYTHON_NODES)


@pytest.mark.parametrize("segment_turns, hot_rows", [(512, 10**6), (3, 100)])
def test_concatenated_segments_reconstruct_full_texts(
    spark, configure, segment_turns, hot_rows
):
    configure({HOT_KEY_ROWS_CONF: hot_rows})
    rng, rows, expected = random.Random(1), [], {}

    def make_turns(count):
        roles = ["user", "assistant"]
        texts = ["", "é😀", "a\nb"]
        return [(rng.choice(roles), rng.choice(texts)) for _ in range(count)]

    for pair_id, max_turns in enumerate([400, *[5] * 80]):
        prefix, suffix = make_turns(rng.randint(max_turns // 6, max_turns)), make_turns(
            rng.randint(0, max_turns)
        )
        sides = {
            side: prefix + make_turns(rng.randint(0, 2)) + suffix
            for side in ("chosen", "rejected")
        }
        prompt_len = [*(a == b for a, b in zip(*sides.values())), False].index(False)
        for step, (side, turns) in enumerate(sides.items(), 1):
            rows += [
                (pair_id, side, step ** (pair_id % 2) * i, *turn)
                for i, turn in enumerate(turns)
            ]
            expected[pair_id, "prompt"] = render_conversation(turns[:prompt_len])
            expected[pair_id, side] = render_conversation(turns[prompt_len:])
            responses = (
                f"{text}>" for role, text in turns[prompt_len:] if role == "assistant"
            )
            expected[pair_id, f"{side}_mask"] = "".join(responses)
    rng.shuffle(rows)

    actual = defaultdict(str)
    for row in sorted(
        format_preferences(
            make_turns_df(spark, rows), SHORT_TEMPLATE, segment_turns
        ).collect()
    ):
        actual[row.pair_id, "prompt"] += row.prompt
        for side in ("chosen", "rejected"):
            assert row.n_prompt_turns + row[f"n_{side}_turns"] <= segment_turns
            actual[row.pair_id, side] += row[side]
            for start, stop in row[f"{side}_mask"]:
                actual[row.pair_id, f"{side}_mask"] += row[side][start:stop]
    assert {key: actual[key] for key in expected} == expected


def test_handles_edge_case_rows(spark):
    long_text = "x" * 300_000
    rows = [
        *[(1, "chosen", 0, None, None)] * 2,
        (1, "rejected", 7, "", ""),
        (1, "chosen", None, "a", "last"),
        (1, "chosen", 1, "b", "tied"),
        (1, "chosen", 1, "a", "tied"),
        (2, "rejected", 0, "user", long_text),
        (None, "chosen", 0, "user", "no pair"),
        (3, None, 0, "user", "no side"),
    ]
    formatted_df = format_preferences(make_turns_df(spark, rows), SHORT_TEMPLATE).sort(
        "pair_id"
    )
    assert formatted_df.select("prompt", "chosen", "rejected").collect() == [
        ("<:>|", "<a:tied>|<b:tied>|<a:last>|", ""),
        ("", "", f"<user:{long_text}>|"),
    ]
    assert format_preferences(make_turns_df(spark, [])).collect() == []
