"""Formatting conversations for fine-tuning, in built-in functions only.

A template declares a finite-state machine over roles and the markers around a turn. The machine's state is the
role that spoke last, so a turn is checked against its predecessor alone and a conversation of any length is
validated and cut into segments without being gathered. Only ``render`` joins the segments, because a training
example is one value.

Turns are taken by ``turn`` with nulls last, then by role and text. Repeated rows are repeated turns. A null text
or role is the empty string, and rows with a null ``conv_id`` form one conversation. A turn that the machine
refuses is flagged and still formatted, so nothing is lost. Texts of any length are kept whole. Other columns are
ignored whatever their names, and an empty table gives an empty result.
"""

from __future__ import annotations

import re
import string
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    flatten,
    lit,
    max_by,
    replace,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
)

from tallyward.llm.frames import sanitize_text
from tallyward.operators.running import (
    detect_hot_groups,
    max_before,
    sum_before,
    with_running_aggregates,
)

# The state of the machine before the first turn.
START_STATE = None

ALTERNATING_TURNS = {
    START_STATE: ("system", "user"),
    "system": ("user",),
    "user": ("assistant",),
    "assistant": ("user",),
}


@dataclass(frozen=True)
class ChatTemplate:
    """A turn is written as ``opening``, role, ``separator``, text, ``closing``.

    ``transitions`` lists the roles that may speak in each state, and a conversation is complete if it ends in one
    of the ``final_states``. The loss covers the texts of ``trained_roles``, and with ``train_on_closing`` their
    closing markers. Inside texts and roles, ``escape`` and a digit stand for ``escape`` itself, the two markers
    and the ``reserved`` strings, so no text can forge a turn.
    """

    opening: str = "### "
    separator: str = ": "
    closing: str = "</turn>\n"
    reserved: tuple[str, ...] = ()
    escape: str = "\\"
    transitions: Mapping[str | None, Sequence[str]] = field(
        default_factory=lambda: ALTERNATING_TURNS
    )
    final_states: tuple[str, ...] = ("assistant",)
    trained_roles: tuple[str, ...] = ("assistant",)
    train_on_closing: bool = False

    def __post_init__(self) -> None:
        escape, *controls = self.role_controls
        if len(escape) != 1 or escape.isdigit() or len(controls) > 9:
            raise ValueError(
                "a template takes one escape character, not a digit, and at most six reserved strings"
            )
        if any(
            not control or escape in control or control[0].isdigit()
            for control in controls
        ):
            raise ValueError(
                "a control string must not be blank, begin with a digit or hold the escape character"
            )
        for marker in (self.separator, self.closing):
            if any(
                marker.endswith(marker[:length]) for length in range(1, len(marker))
            ):
                raise ValueError(
                    f"{marker!r} overlaps itself, so it cannot show where the text before it ends"
                )

    @property
    def text_controls(self) -> tuple[str, ...]:
        return self.escape, self.opening.strip(), self.closing.strip(), *self.reserved

    @property
    def role_controls(self) -> tuple[str, ...]:
        return *self.text_controls, self.separator


HEADINGS_TEMPLATE = ChatTemplate()
CHATML_TEMPLATE = ChatTemplate(
    "<|im_start|>",
    "\n",
    "<|im_end|>\n",
    reserved=("<|endoftext|>",),
    train_on_closing=True,
)


def format_turns(
    conversations: DataFrame, template: ChatTemplate = HEADINGS_TEMPLATE
) -> DataFrame:
    """One row per turn: conv_id, position from 0, role, allowed, and its ``segments`` of text and loss flag."""
    turns = conversations.select(
        "conv_id",
        struct(
            col("turn").isNull().alias("unnumbered"),
            "turn",
            sanitize_text("role").alias("role"),
        ).alias("place"),
        sanitize_text().alias("text"),
    )
    walked = with_running_aggregates(
        turns,
        ["conv_id"],
        ["place", "text"],
        hot=detect_hot_groups(conversations, "conv_id"),
        turns_before=sum_before(lit(1)),
        previous=max_before("place"),
    )
    state = col("previous.role")
    role = col("place.role")
    steps = [
        state.eqNullSafe(source) & role.isin(list(roles))
        for source, roles in template.transitions.items()
    ]
    return walked.select(
        "conv_id",
        coalesce("turns_before", lit(0)).alias("position"),
        role.alias("role"),
        reduce(lambda left, right: left | right, steps, lit(False)).alias("allowed"),
        _build_segments(role, col("text"), template).alias("segments"),
    )


def _build_segments(role: Column, text: Column, template: ChatTemplate) -> Column:
    trained = role.isin(list(template.trained_roles))
    header = concat(
        lit(template.opening),
        _escape(role, template.role_controls),
        lit(template.separator),
    )
    parts = (
        (header, lit(False)),
        (_escape(text, template.text_controls), trained),
        (lit(template.closing), trained & lit(template.train_on_closing)),
    )
    return array(
        *(struct(part.alias("text"), loss.alias("loss")) for part, loss in parts)
    )


def render_conversations(
    conversations: DataFrame, template: ChatTemplate = HEADINGS_TEMPLATE
) -> DataFrame:
    """One row per conversation, which must fit in a row; for larger ones, write out ``format_turns`` instead.

    Gives conv_id, the ``formatted`` text, the ``segments`` that make it up, ``first_refused`` (the position of
    the first turn that the machine refuses, or null), ``well_ordered`` (there is none) and ``accepted`` (it is
    well ordered and ends in a final state).
    """
    gathered = (
        format_turns(conversations, template)
        .groupBy("conv_id")
        .agg(
            flatten(
                sort_array(collect_list(struct("position", "segments")))["segments"]
            ).alias("segments"),
            F.min(when(~col("allowed"), col("position"))).alias("first_refused"),
            max_by("role", "position").alias("last_state"),
        )
    )
    well_ordered = col("first_refused").isNull()
    return gathered.select(
        "conv_id",
        array_join("segments.text", "").alias("formatted"),
        "segments",
        "first_refused",
        well_ordered.alias("well_ordered"),
        (well_ordered & col("last_state").isin(list(template.final_states))).alias(
            "accepted"
        ),
    )


def parse_turns(
    formatted: Column | str, template: ChatTemplate = HEADINGS_TEMPLATE
) -> Column:
    """Read a formatted conversation back as an array of role and text."""
    written = F.filter(
        split(formatted, re.escape(template.closing)), lambda turn: turn != ""
    )

    def read(turn: Column) -> Column:
        parts = split(
            substr(turn, lit(len(template.opening) + 1)),
            re.escape(template.separator),
            2,
        )
        role = _unescape(parts[0], template.role_controls)
        text = _unescape(parts[1], template.text_controls)
        return struct(role.alias("role"), text.alias("text"))

    return transform(written, read)


def extract_loss_text(
    segments: Column | str, template: ChatTemplate = HEADINGS_TEMPLATE
) -> Column:
    """All that the model is trained to write, unescaped, in order and with nothing between."""
    trained = F.filter(segments, lambda segment: segment["loss"])["text"]
    return _unescape(array_join(trained, ""), template.text_controls)


def _build_escape_pairs(controls: Sequence[str]) -> list[tuple[Column, Column]]:
    return [
        (lit(control), lit(controls[0] + digit))
        for control, digit in zip(controls, string.digits)
    ]


def _escape(text: Column, controls: Sequence[str]) -> Column:
    for control, code in _build_escape_pairs(controls):
        text = replace(text, control, code)
    return text


def _unescape(text: Column, controls: Sequence[str]) -> Column:
    for control, code in reversed(_build_escape_pairs(controls)):
        text = replace(text, code, control)
    return text
