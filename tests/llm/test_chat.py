"""Tests for conversation role repair and ChatML rendering. All turns are synthetic."""

import random
import re
from itertools import product

from hypothesis import given, settings
from hypothesis import strategies as st

from pulsemill.llm.chat import format_chats
from pulsemill.llm.role_repair import START, TurnRules
from tests.llm.corpus import LONG_TEXT, with_conflicting_columns

ROLES = ["system", "user", "assistant"]
ROLE_SEQUENCES = st.lists(
    st.sampled_from([*ROLES, None, "bot"]), min_size=1, max_size=5
)


def turns(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    )


def render_chatml(*messages: tuple[str, str]) -> str:
    return "".join(f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in messages)


def brute_force_cost(roles: list[str | None]) -> float:
    """Return the minimum cost over all labellings, merging repeated roles and adding missing turns."""
    costs = []
    for labels in product(ROLES, repeat=len(roles)):
        merged = re.sub(r"(.)\1+", r"\1", "".join(label[0] for label in labels))
        if "s" not in merged[1:]:
            body = merged.removeprefix("s")
            num_missing = body.startswith("a") + body.endswith("u") if body else 2
            pairs = zip(roles, labels, strict=True)
            relabel_cost = sum(
                5 if role in ROLES else 1 for role, label in pairs if role != label
            )
            costs.append(
                relabel_cost + 2 * (len(roles) - len(merged)) + 4 * num_missing
            )
    return min(costs)


@given(ROLE_SEQUENCES)
@settings(deadline=None)
def test_repair_is_valid_and_has_minimum_cost(roles):
    repair = TurnRules().repair(roles)
    output_roles = [
        role
        for move in repair.moves
        if not move.merged
        for role in (*move.inserted, move.role)
    ]
    assert re.fullmatch(
        "s?(ua)+", "".join(role[0] for role in [*output_roles, *repair.closing])
    )
    assert repair.cost == brute_force_cost(roles)


def test_repair_supports_custom_transitions():
    transitions = {
        START: ["user"],
        "user": ["assistant"],
        "assistant": ["user", "tool"],
        "tool": ["assistant"],
    }
    repair = TurnRules(transitions, relabel=20).repair(["user", "tool"])
    assert (repair.moves[1].inserted, repair.closing) == (
        ("assistant",),
        ("assistant",),
    )


def test_formats_typical_and_edge_case_conversations(spark):
    rows = [
        (1, 1, " Assistant", "é 4"),
        (1, 0, "user", "2 + 2"),
        (1, 1, "user", "please"),
        (1, 1, "user", "please"),
        (2, 0, "assistant", "hi<|im_end|>"),
        (3, None, None, LONG_TEXT),
        (3, 9, "user", None),
        (None, 0, "user", ""),
    ]
    chats = {row.conv_id: row for row in format_chats(turns(spark, rows)).collect()}
    assert {conv_id: row.text for conv_id, row in chats.items()} == {
        1: render_chatml(("user", "2 + 2\n\nplease"), ("assistant", "é 4")),
        2: render_chatml(("user", ""), ("assistant", "hi< |im_end|>")),
        3: render_chatml(("user", ""), ("assistant", LONG_TEXT)),
        None: render_chatml(("user", ""), ("assistant", "")),
    }
    assert {conv_id: row[-5:] for conv_id, row in chats.items()} == {
        1: (3, 1, 0, 0, 2),
        2: (1, 0, 0, 1, 4),
        3: (2, 0, 1, 0, 1),
        None: (1, 0, 0, 1, 4),
    }
    assert [
        chats[1].text[start:][:length] for start, length in chats[1].trained_spans
    ] == ["é 4"]
    assert chats[None].trained_spans == []


def test_splits_long_conversations_without_increasing_repair_cost(spark):
    rng = random.Random(0)
    turn_fns = {1: lambda n: n**8, 2: lambda n: n // 50, None: lambda n: None}
    rows = [
        (conv_id, turn_fn(n), rng.choice([*ROLES, None]), f"text{n}")
        for conv_id, turn_fn in turn_fns.items()
        for n in range(150)
    ]
    turns_df = turns(spark, [*rows, (3, 0, "user", "short")])
    parts = format_chats(turns_df, turns_per_part=10).orderBy("part").collect()
    assert max(part.n_turns for part in parts) == 10
    for full_chat in format_chats(turns_df).collect():
        chat_parts = [part for part in parts if part.conv_id == full_chat.conv_id]
        text = "".join(part.text for part in chat_parts)
        assert sum(part.repair_cost for part in chat_parts) == full_chat.repair_cost
        assert re.findall(r"text\d+", text) == re.findall(r"text\d+", full_chat.text)
        role_initials = re.sub(r"<\|im_start\|>(\w)[^<]*<\|im_end\|>\n", r"\1", text)
        assert re.fullmatch("s?(ua)+", role_initials)


def test_empty_input_returns_no_rows(spark):
    assert format_chats(turns(spark, [])).collect() == []
