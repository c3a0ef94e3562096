"""Chat formatting: apply a minimum-cost repair to a conversation's roles, then render it.

A small finite automaton defines the valid role sequences. Dynamic programming finds the lowest-cost
edits that make a conversation valid: merging a turn into the previous message, relabelling it, or
inserting an empty message. No text is ever dropped.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import lru_cache, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    count,
    create_map,
    expr,
    lit,
    lower,
    sort_array,
    struct,
    trim,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from watchglass.llm.texts import sanitize_text
from watchglass.operators.ordering import ordered_scan, row_count
from watchglass.operators.skew import file_backed_lookup_join
from watchglass.scratch import materialize, materialize_with

# The automaton's state before the first message. Every other state is the role of the latest message.
START_STATE = "<start>"
_RENDER_BATCH_SIZE = 256
_RENDERED_SCHEMA = (
    "part long, n_turns long, roles array<string>, n_merged long, n_relabelled long, n_inserted long, cost double,"
    " text string, trained_spans array<struct<start long, end long>>"
)


@dataclass(frozen=True)
class TurnRules:
    """Allowed role transitions, valid final roles, and the cost of each type of edit."""

    follows: Mapping[str, Sequence[str]] = field(
        default_factory=lambda: {
            START_STATE: ("user", "system"),
            "user": ("assistant",),
            "assistant": ("user", "tool"),
            "system": ("user",),
            "tool": ("assistant",),
        }
    )
    final_roles: Sequence[str] = ("assistant",)
    synonyms: Mapping[str, str] = field(
        default_factory=lambda: {
            "human": "user",
            "bot": "assistant",
            "model": "assistant",
            "function": "tool",
        }
    )
    merge_cost: float = 1.0
    insert_cost: float = 2.0
    relabel_cost: float = 3.0
    # Filling in a null or unknown role overwrites no valid label, so it costs less than relabelling.
    name_cost: float = 0.5


@dataclass(frozen=True)
class ChatTemplate:
    """Message format, ChatML by default. ``joiner`` is the separator between merged turns."""

    opening: str = "<|im_start|>{role}\n"
    closing: str = "<|im_end|>\n"
    joiner: str = "\n\n"
    trained_roles: Sequence[str] = ("assistant",)
    # Replacements applied to message text so that it cannot inject the template's special tokens.
    escapes: Sequence[tuple[str, str]] = (("<|im_", "<| im_"),)


class TurnEdit(NamedTuple):
    """The edit for one turn: empty messages inserted before it, its assigned role, and whether it is merged."""

    cost: float
    inserted: tuple[str, ...]
    role: str
    is_merged: bool


class Repair(NamedTuple):
    cost: float
    moves: list[TurnEdit]
    appended: tuple[str, ...]


class RepairAutomaton:
    """Finds minimum-cost repairs for a set of turn rules.

    Ties are broken at the last turn where the repairs differ, in favour of the role listed first in the rules.
    Costs are rounded to binary fractions so that ties do not depend on floating-point summation order.
    """

    def __init__(self, rules: TurnRules):
        costs = {
            name: round(cost * 2**20) / 2**20
            for name, cost in vars(rules).items()
            if name.endswith("_cost")
        }
        self.rules = replace(rules, **costs)
        self.states = list(rules.follows)
        self.walks = {state: self._shortest_walks(state) for state in self.states}

    def repair(
        self,
        roles: Sequence[str | None],
        entry: str = START_STATE,
        exit_role: str | None = None,
    ) -> Repair:
        """Repair ``roles`` starting from state ``entry``, ending in ``exit_role`` if given or else a final role."""
        costs, backpointers = self.forward(roles, entry)
        state = exit_role or self.cheapest_end(costs)
        appended = () if exit_role else self._ending(state)
        cost = costs[state] + self.rules.insert_cost * len(appended)
        edits = []
        for predecessors in reversed(backpointers):
            state, edit = predecessors[state]
            edits.append(edit)
        return Repair(cost, edits[::-1], appended)

    def forward(
        self, roles: Sequence[str | None], entry: str
    ) -> tuple[dict[str, float], list[dict]]:
        """Run the Viterbi forward pass, returning the minimum cost per end state and the backpointers per turn."""
        costs, backpointers = {entry: 0.0}, []
        for input_role in roles:
            next_costs, predecessors = {}, {}
            for state, cost in costs.items():
                for edit in self._moves(state, input_role):
                    if cost + edit.cost < next_costs.get(edit.role, math.inf):
                        next_costs[edit.role], predecessors[edit.role] = (
                            cost + edit.cost,
                            (state, edit),
                        )
            costs = {
                state: next_costs[state] for state in self.states if state in next_costs
            }
            backpointers.append(predecessors)
        return costs, backpointers

    def crossings(self, roles: Sequence[str | None]) -> np.ndarray:
        """Return matrices of the minimum repair cost and its tie-break rank for each (entry, exit) state pair."""
        costs, ranks = np.full((2, len(self.states), len(self.states)), math.inf)
        runs = [self.forward(roles, entry) for entry in self.states]
        for column, exit_role in enumerate(self.states):
            feasible = [
                row for row, (end_costs, _) in enumerate(runs) if exit_role in end_costs
            ]
            for rank, row in enumerate(
                sorted(
                    feasible, key=lambda row: [*self._way_back(runs[row][1], exit_role)]
                )
            ):
                costs[row, column], ranks[row, column] = runs[row][0][exit_role], rank
        return np.array([costs, ranks])

    def cheapest_end(self, costs: Mapping[str, float]) -> str:
        return min(
            costs,
            key=lambda state: costs[state]
            + self.rules.insert_cost * len(self._ending(state)),
        )

    def _way_back(self, backpointers: list[dict], state: str) -> Iterator[int]:
        for predecessors in reversed(backpointers):
            state = predecessors[state][0]
            yield self.states.index(state)

    def _moves(self, state: str, input_role: str | None) -> Iterator[TurnEdit]:
        rules = self.rules
        penalty = rules.name_cost if input_role is None else rules.relabel_cost
        if state != START_STATE:
            yield TurnEdit(
                rules.merge_cost + penalty * (state != input_role), (), state, True
            )
        for role, path in self.walks[state].items():
            yield TurnEdit(
                rules.insert_cost * (len(path) - 1) + penalty * (role != input_role),
                path[:-1],
                role,
                False,
            )

    def _ending(self, state: str) -> tuple[str, ...]:
        if state in self.rules.final_roles:
            return ()
        return min(
            (
                path
                for role, path in self.walks[state].items()
                if role in self.rules.final_roles
            ),
            key=len,
        )

    def _shortest_walks(self, state: str) -> dict[str, tuple[str, ...]]:
        """Return the shortest non-empty path from ``state`` to each reachable role, using breadth-first search."""
        paths = {}
        queue = [(role,) for role in self.rules.follows[state]]
        for path in queue:
            if path[-1] not in paths:
                paths[path[-1]] = path
                queue.extend((*path, role) for role in self.rules.follows[path[-1]])
        return paths


def format_chats(
    turns: DataFrame,
    rules: TurnRules = TurnRules(),
    template: ChatTemplate = ChatTemplate(),
    part_turns: int = 1024,
) -> DataFrame:
    """Repair and render the conversations in ``(conv_id, turn, role, text)``.

    Each output row has the rendered ``text``, its message ``roles``, the edit counts and their ``cost``,
    and ``trained_spans``, the code point ranges of the trained roles' text. Each conversation produces one
    row, ``part`` 0, unless it has more than ``part_turns`` turns. Longer conversations are split into parts
    and repaired across tasks. Concatenating the parts in order gives exactly the unsplit transcript.

    Turns are ordered by number, nulls last, with ties broken by role and text. Duplicate rows count as
    separate turns. Roles are trimmed and lower-cased; a null or unknown role is assigned the lowest-cost
    one. Null text is treated as empty, and text is never truncated. Turns with a null conv_id form one
    conversation. Other columns are ignored, and empty input returns no rows.
    """
    role_map = {role: role for role in rules.follows if role != START_STATE} | dict(
        rules.synonyms
    )
    role = create_map(*(lit(name) for pair in role_map.items() for name in pair))[
        lower(trim("role"))
    ]
    message = struct(
        col("turn").isNull().alias("is_last"),
        "turn",
        role.alias("role"),
        sanitize_text(),
    )
    # Wrap the join key in a struct to make joins null-safe.
    messages_df = turns.select(
        struct("conv_id").alias("chat"), message.alias("message")
    )
    sorted_turns = sort_array(collect_list("message")).alias("turns")
    automaton = RepairAutomaton(rules)

    counts_df = messages_df.groupBy("chat").count()
    long_keys_df, n_long = materialize_with(
        counts_df.where(col("count") > part_turns).select("chat"), count("*")
    )
    short_chats_df = (
        file_backed_lookup_join(messages_df, long_keys_df, ["chat"], "anti")
        if n_long
        else messages_df
    )
    defaults = {
        "part": lit(0).cast("long"),
        "entry": lit(START_STATE),
        "exit_role": lit(None).cast("string"),
    }
    parts_df = short_chats_df.groupBy("chat").agg(sorted_turns).withColumns(defaults)
    if n_long:
        long_chats_df = file_backed_lookup_join(
            messages_df, long_keys_df, ["chat"], "semi"
        )
        numbered_df = (
            ordered_scan(long_chats_df, ["chat"], ["message"])
            .before(earlier=row_count())
            .rows()
        )
        split_df = materialize(
            numbered_df.groupBy(
                "chat", expr(f"earlier DIV {part_turns:d} AS part")
            ).agg(sorted_turns)
        )
        parts_df = parts_df.unionByName(
            split_df.join(
                _compute_boundary_states(split_df, automaton), ["chat", "part"]
            )
        )

    schema = StructType(
        [turns.schema["conv_id"], *StructType.fromDDL(_RENDERED_SCHEMA)]
    ).toNullable()
    render = partial(
        _render_parts,
        automaton=automaton,
        template=template,
        schema=to_arrow_schema(schema),
    )
    return parts_df.select(
        "chat.conv_id", "part", "entry", "exit_role", "turns.role", "turns.text"
    ).mapInArrow(render, schema)


def _compute_boundary_states(
    parts_df: DataFrame, automaton: RepairAutomaton
) -> DataFrame:
    """Return each part's entry and exit state in the minimum-cost repair of a long conversation.

    Each part is reduced to state-to-state cost and rank matrices, and only those are combined across parts.
    """
    states = automaton.states

    @arrow_udf("array<double>")
    def compute_transition_costs(roles: pa.Array) -> pa.Array:
        return pa.array(
            [automaton.crossings(part_roles.as_py()).ravel() for part_roles in roles]
        )

    def resolve_boundaries(chat: pa.Table) -> pa.Table:
        chat = chat.sort_by("part")
        transitions = (
            pc.list_flatten(chat["costs"])
            .to_numpy()
            .reshape(-1, 2, len(states), len(states))
        )
        costs = transitions[0, 0, states.index(START_STATE)]
        backpointers = []
        for transition_costs, ranks in transitions[1:]:
            path_costs = costs[:, None] + transition_costs
            costs = path_costs.min(axis=0)
            backpointers.append(
                np.where(path_costs == costs, ranks, math.inf).argmin(axis=0)
            )
        state = states.index(automaton.cheapest_end(dict(zip(states, costs))))
        boundaries = []
        for predecessors in reversed(backpointers):
            state = predecessors[state]
            boundaries.append(states[state])
        boundary_columns = {
            "entry": [START_STATE, *boundaries[::-1]],
            "exit_role": [*boundaries[::-1], None],
        }
        return pa.table(
            {"chat": chat["chat"], "part": chat["part"], **boundary_columns}
        )

    costs_df = parts_df.select(
        "chat", "part", compute_transition_costs("turns.role").alias("costs")
    )
    schema = StructType(
        [*costs_df.schema[:2], *StructType.fromDDL("entry string, exit_role string")]
    )
    return costs_df.groupBy("chat").applyInArrow(resolve_boundaries, schema)


def _render_parts(
    batches: Iterator[pa.RecordBatch],
    automaton: RepairAutomaton,
    template: ChatTemplate,
    schema: pa.Schema,
) -> Iterator[pa.RecordBatch]:
    repair = lru_cache(maxsize=256)(automaton.repair)
    for batch in batches:
        for offset in range(0, len(batch), _RENDER_BATCH_SIZE):
            rendered = [
                part
                | _render_part(
                    part,
                    repair(tuple(part["role"]), part["entry"], part["exit_role"]),
                    template,
                )
                for part in batch.slice(offset, _RENDER_BATCH_SIZE).to_pylist()
            ]
            yield pa.RecordBatch.from_pylist(rendered, schema)


def _render_part(part: dict, repair: Repair, template: ChatTemplate) -> dict:
    """Render one repaired part of a conversation.

    A message is closed only when the next one opens or the conversation ends, so it may span parts.
    """
    fragments, roles, spans, offset = [], [], [], 0

    def write(fragment: str) -> None:
        nonlocal offset
        fragments.append(fragment)
        offset += len(fragment)

    def open_messages(*new_roles: str) -> None:
        for role in new_roles:
            if roles or part["entry"] != START_STATE:
                write(template.closing)
            write(template.opening.format(role=role))
            roles.append(role)

    for text, edit in zip(part["text"], repair.moves):
        if edit.is_merged:
            write(template.joiner)
        else:
            open_messages(*edit.inserted, edit.role)
        for marker, replacement in template.escapes:
            text = text.replace(marker, replacement)
        if text and edit.role in template.trained_roles:
            spans.append({"start": offset, "end": offset + len(text)})
        write(text)
    open_messages(*repair.appended)
    if part["exit_role"] is None:
        write(template.closing)
    return {
        "n_turns": len(repair.moves),
        "roles": roles,
        "n_merged": sum(edit.is_merged for edit in repair.moves),
        "n_relabelled": sum(
            edit.role != input_role
            for edit, input_role in zip(repair.moves, part["role"])
        ),
        "n_inserted": sum(len(edit.inserted) for edit in repair.moves)
        + len(repair.appended),
        "cost": repair.cost,
        "text": "".join(fragments),
        "trained_spans": spans,
    }
