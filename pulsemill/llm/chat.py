"""Format conversations as training text after a minimum-cost repair of their role sequences.

The input has one row per turn: ``conv_id``, ``turn``, ``role`` and ``text``. Turns are sorted by
``turn`` (nulls last), then by role (system, user, assistant), then by text. Exact duplicates are
dropped, null text is treated as empty, and rows with a null ``conv_id`` form one conversation. Role
matching ignores case and surrounding spaces.

A very long conversation is never collected into a single task. It is split into parts, a small
state transition cost matrix is computed for each part, and the boundary states are chosen from
those matrices. The repair cost is the same as for the unsplit conversation.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property, partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsemill.llm.role_repair import START, RepairPlan, TurnRules
from pulsemill.llm.tasks import (
    Batches,
    rows_to_batch,
    map_batches,
    map_groups,
    readable_text,
    rows_in,
)
from pulsemill.operators.joins import lookup_join
from pulsemill.operators.ordering import with_rank
from pulsemill.session import checkpointed

_PART_KEY_FIELDS = [("conv_id", pa.int64()), ("part", pa.int64())]
_TRANSITION_COST_SCHEMA = pa.schema(
    [*_PART_KEY_FIELDS, ("costs", pa.list_(pa.list_(pa.float64())))]
)
_BOUNDARY_STATE_SCHEMA = pa.schema(
    [*_PART_KEY_FIELDS, ("entry", pa.string()), ("leave", pa.string())]
)
_FORMATTED_SCHEMA = pa.schema(
    [
        *_PART_KEY_FIELDS,
        ("text", pa.string()),
        (
            "trained_spans",
            pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64())])),
        ),
        ("roles", pa.list_(pa.string())),
        *(
            (name, pa.int64())
            for name in ("n_turns", "n_merged", "n_relabelled", "n_inserted")
        ),
        ("repair_cost", pa.float64()),
    ]
)


@dataclass(frozen=True)
class ChatTemplate:
    """Renders each turn as ``opener``, role, newline, text, ``closer``, newline.

    Merged texts are joined by ``joiner``. Markers inside a text are escaped by inserting a space,
    which prevents the text from injecting a turn.
    """

    opener: str = "<|im_start|>"
    closer: str = "<|im_end|>"
    joiner: str = "\n\n"
    trained_roles: Sequence[str] = ("assistant",)

    @cached_property
    def _marker_starts(self) -> re.Pattern:
        return re.compile(
            f"(?={re.escape(self.opener)}|{re.escape(self.closer)}).", re.DOTALL
        )

    def render(
        self, texts: Sequence[str], plan: RepairPlan, entry_state: str, ends: bool
    ) -> tuple:
        """Return a part's rendered text, its training spans and the roles of the turns it opens."""
        segments, roles = [], []

        def open_turns(*new_roles: str) -> None:
            for role in new_roles:
                closer = f"{self.closer}\n" if roles or entry_state != START else ""
                segments.append((f"{closer}{self.opener}{role}\n", False))
                roles.append(role)

        for text, move in zip(texts, plan.moves, strict=True):
            if move.merged:
                segments.append((self.joiner, False))
            else:
                open_turns(*move.inserted, move.role)
            segments.append((self._defused(text), move.role in self.trained_roles))
        open_turns(*plan.closing)
        if ends:
            segments.append((f"{self.closer}\n", False))
        spans, offset = [], 0
        for text, is_trained in segments:
            if is_trained and text:
                spans.append((offset, len(text)))
            offset += len(text)
        return "".join(text for text, _ in segments), spans, roles

    def _defused(self, text: str) -> str:
        has_marker = self.opener in text or self.closer in text
        return self._marker_starts.sub(r"\g<0> ", text) if has_marker else text


def format_chats(
    turns_df: DataFrame,
    rules: TurnRules = TurnRules(),
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = 1000,
) -> DataFrame:
    """Return one row per conversation, or per ``part`` if it exceeds ``turns_per_part`` rows.

    ``text`` is the rendered conversation; concatenate parts in ``part`` order to get the full text.
    ``trained_spans`` locates the trained roles' text, in code points. ``roles`` lists the roles
    after repair, ``n_turns`` counts the input turns, and the remaining columns are repair
    statistics.
    """
    role = F.lower(F.trim(readable_text("role")))
    turn = F.struct(
        F.isnull("turn").alias("unnumbered"),
        F.col("turn").alias("number"),
        F.array_position(F.lit(rules.states), role).alias("precedence"),
        role.alias("role"),
        readable_text().alias("text"),
    )
    # Wrap the ID in a struct to make the join key null-safe.
    conversation_key = F.struct(F.col("conv_id").cast("long").alias("conv_id"))
    keyed_df = turns_df.select(
        conversation_key.alias("conversation"), turn.alias("turn")
    )
    turn_counts_df = keyed_df.groupBy("conversation").count()
    long_convs_df = checkpointed(turn_counts_df.filter(F.col("count") > turns_per_part))
    if long_convs_df.isEmpty():
        parts_df = _group_by_conversation(keyed_df)
    else:
        keyed_df = lookup_join(keyed_df, long_convs_df, "conversation", "left")
        is_long = F.isnotnull("count")
        split_df = _split_conversations(
            keyed_df.filter(is_long).drop("count"), rules, turns_per_part
        )
        parts_df = _group_by_conversation(keyed_df.filter(~is_long)).unionByName(
            split_df
        )
    columns = [
        "conversation.conv_id",
        "part",
        "turns.role",
        "turns.text",
        "entry",
        "leave",
    ]
    return map_batches(
        parts_df.select(*columns),
        partial(_format_batches, rules, template),
        _FORMATTED_SCHEMA,
    )


def _collect_sorted_turns() -> Column:
    return F.sort_array(F.collect_set("turn")).alias("turns")


def _group_by_conversation(df: DataFrame) -> DataFrame:
    single_part_cols = {
        "part": F.lit(0),
        "entry": F.lit(START),
        "leave": F.lit(None).cast("string"),
    }
    return (
        df.groupBy("conversation")
        .agg(_collect_sorted_turns())
        .withColumns(single_part_cols)
    )


def _split_conversations(
    df: DataFrame, rules: TurnRules, turns_per_part: int
) -> DataFrame:
    ranked_df = with_rank(df.distinct(), ["conversation"], ["turn"])
    part = F.floor((F.col("rank") - 1) / turns_per_part).alias("part")
    parts_df = checkpointed(
        ranked_df.groupBy("conversation", part).agg(_collect_sorted_turns())
    )
    return parts_df.join(
        _resolve_boundary_states(parts_df, rules), ["conversation", "part"]
    )


def _resolve_boundary_states(parts_df: DataFrame, rules: TurnRules) -> DataFrame:
    """Return each part's entry and exit states. The last exit state is null (unconstrained)."""

    def compute_transition_costs(batches: Batches) -> Batches:
        for batch in batches:
            costs = (
                (*part_key, rules.crossing_costs(roles))
                for *part_key, roles in rows_in(batch)
            )
            yield rows_to_batch(costs, _TRANSITION_COST_SCHEMA)

    def select_states(cost_table: pa.Table) -> pa.RecordBatch:
        conv_ids, part_ids, costs = zip(
            *rows_in(cost_table.sort_by("part")), strict=True
        )
        inner_states = rules.junctions(costs)[:-1]
        return rows_to_batch(
            zip(
                conv_ids,
                part_ids,
                [START, *inner_states],
                [*inner_states, None],
                strict=True,
            ),
            _BOUNDARY_STATE_SCHEMA,
        )

    roles_df = parts_df.select("conversation.conv_id", "part", "turns.role")
    states_df = map_groups(
        map_batches(roles_df, compute_transition_costs, _TRANSITION_COST_SCHEMA),
        ["conv_id"],
        select_states,
        _BOUNDARY_STATE_SCHEMA,
    )
    return states_df.select(
        F.struct("conv_id").alias("conversation"), "part", "entry", "leave"
    )


def _format_batches(
    rules: TurnRules, template: ChatTemplate, batches: Batches
) -> Batches:
    def format_part(conv_id, part, roles, texts, entry_state, exit_state) -> tuple:
        plan = rules.repair(roles, entry_state, exit_state)
        return (
            conv_id,
            part,
            *template.render(texts, plan, entry_state, ends=exit_state is None),
            len(roles),
            sum(move.merged for move in plan.moves),
            sum(move.relabelled for move in plan.moves),
            sum(len(move.inserted) for move in plan.moves) + len(plan.closing),
            plan.cost,
        )

    for batch in batches:
        yield rows_to_batch(
            (format_part(*row) for row in rows_in(batch)), _FORMATTED_SCHEMA
        )
