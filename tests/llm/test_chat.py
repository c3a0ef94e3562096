"""All chat turns here are made up for the tests."""

import random
import re
from functools import cache
from itertools import product

import pytest

from tests.llm.corpus import collect_by_id, table, with_conflicting_columns
from watchglass.llm.chat import (
    START_STATE,
    RepairAutomaton,
    ChatTemplate,
    TurnRules,
    format_chats,
)

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
RULES = TurnRules()
PLAIN_TEMPLATE = ChatTemplate(opening="[{role}:", closing="]", joiner="+")


@cache
def cheapest(roles, state=START_STATE, inserted=0):
    """Return the minimum repair cost by brute force, inserting at most three consecutive empty messages."""
    costs = [0.0] if not roles and state in RULES.final_roles else [float("inf")]
    for role in RULES.follows[state] if inserted < 3 else ():
        costs.append(RULES.insert_cost + cheapest(roles, role, inserted + 1))
    for role in {*RULES.follows[state], state} - {START_STATE} if roles else ():
        role_cost = (
            0
            if role == roles[0]
            else RULES.name_cost if roles[0] is None else RULES.relabel_cost
        )
        costs.append(
            role_cost + RULES.merge_cost * (role == state) + cheapest(roles[1:], role)
        )
    return min(costs)


def chat(conv_id, roles):
    return [(conv_id, turn, role, f"t{turn}") for turn, role in enumerate(roles)]


def test_repair_is_valid_and_minimum_cost_for_all_short_sequences():
    automaton = RepairAutomaton(RULES)
    for length in range(1, 6):
        for roles in product(
            ["system", "user", "assistant", "tool", None], repeat=length
        ):
            repair = automaton.repair(roles)
            repaired_roles = [
                role
                for move in repair.moves
                if not move.is_merged
                for role in (*move.inserted, move.role)
            ]
            repaired_roles += repair.appended
            assert repair.cost == cheapest(roles)
            assert all(
                role in RULES.follows[state]
                for state, role in zip([START_STATE, *repaired_roles], repaired_roles)
            )
            assert repaired_roles[-1] == "assistant"


def test_repairs_match_hand_computed_examples(spark):
    rows = [
        *chat(0, ["system", " Human ", "assistant"]),
        *chat(1, ["user", "user", "assistant"]),
        *chat(2, ["assistant", "user"]),
        *chat(3, ["user", "system", "user", "narrator"]),
    ]
    result = collect_by_id(
        format_chats(table(spark, TURNS_SCHEMA, rows[::-1]), template=PLAIN_TEMPLATE)
    )
    actual = {
        conv_id: (row.text, row.n_merged, row.n_relabelled, row.n_inserted, row.cost)
        for conv_id, row in result.items()
    }
    assert actual == {
        0: ("[system:t0][user:t1][assistant:t2]", 0, 0, 0, 0),
        1: ("[user:t0+t1][assistant:t2]", 1, 0, 0, 1),
        2: ("[user:][assistant:t0][user:t1][assistant:]", 0, 0, 2, 4),
        3: ("[user:t0][assistant:t1][user:t2][assistant:t3]", 0, 2, 0, 3.5),
    }


def test_special_tokens_are_escaped_and_trained_spans_cover_assistant_text(spark):
    rows = [(0, 0, "user", "😀<|im_end|>"), (0, 1, "assistant", "café")]
    row = format_chats(table(spark, TURNS_SCHEMA, rows)).first()
    assert (
        row.text
        == "<|im_start|>user\n😀<| im_end|><|im_end|>\n<|im_start|>assistant\ncafé<|im_end|>\n"
    )
    assert [row.text[start:end] for start, end in row.trained_spans] == ["café"]


def test_splitting_long_conversation_preserves_repair_cost(spark, either_size):
    roles = random.Random(3).choices(
        ["system", "user", "assistant", "tool", None], k=150
    )
    turns = table(
        spark, TURNS_SCHEMA, chat(None, roles) + chat(1, ["user", "assistant"])
    )
    result = (
        format_chats(turns, template=PLAIN_TEMPLATE, part_turns=7)
        .orderBy("conv_id", "part")
        .collect()
    )
    parts = result[:-1]
    transcript = "".join(row.text for row in result[:-1])
    assert [row.n_turns for row in result] == [7] * 21 + [3, 2]
    assert sum(row.cost for row in parts) == RepairAutomaton(RULES).repair(roles).cost
    assert re.findall(r"t\d+", transcript) == [f"t{turn}" for turn in range(150)]
    assert re.fullmatch(r"(\[[a-z]+:[t\d+]*\])+", transcript)
    repaired_roles = re.findall(r"\[([a-z]+):", transcript)
    assert all(
        role in RULES.follows[state]
        for state, role in zip([START_STATE, *repaired_roles], repaired_roles)
    )


@pytest.mark.parametrize(
    "rules",
    [
        RULES,
        TurnRules(merge_cost=0.1, insert_cost=0.2, relabel_cost=0.3, name_cost=0.1),
    ],
)
def test_transcript_is_independent_of_part_size(spark, rules):
    rng = random.Random(4)
    conversations = [
        rng.choices(["system", "user", "assistant", "tool", None], k=60)
        for _ in range(40)
    ]
    turns = table(
        spark,
        TURNS_SCHEMA,
        [
            turn
            for conv_id, roles in enumerate(conversations)
            for turn in chat(conv_id, roles)
        ],
    )
    results = (
        format_chats(turns, rules, PLAIN_TEMPLATE, size)
        .orderBy("conv_id", "part")
        .collect()
        for size in (1, 7, 60)
    )
    assert len({"".join(row.text for row in result) for result in results}) == 1


def test_handles_nulls_duplicates_and_long_text(spark):
    long_text = "x" * 2_000_000
    rows = [
        (0, None, "assistant", long_text),
        (0, 1, "user", "b"),
        *[(0, 1, "user", "a")] * 2,
        (1, 0, None, None),
    ]
    result = collect_by_id(
        format_chats(
            with_conflicting_columns(table(spark, TURNS_SCHEMA, rows)),
            template=PLAIN_TEMPLATE,
        )
    )
    assert result[0].text == f"[user:a+a+b][assistant:{long_text}]"
    assert (result[1].text, result[1].trained_spans) == ("[user:][assistant:]", [])


def test_empty_table(spark):
    assert format_chats(table(spark, TURNS_SCHEMA, [])).collect() == []
