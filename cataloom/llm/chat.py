"""Formatting conversations for fine-tuning with a state machine, in built-in functions only.

The machine's state is the role that spoke last. A `Template` declares which role may follow which
state, what each such step emits, how a role's text is framed and whether it is learned. Each turn
becomes three segments (opening, text, closing), each with a loss flag.

Control strings inside a text are escaped reversibly, so no text can pose as a turn.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    element_at,
    flatten,
    lag,
    lead,
    length,
    lit,
    regexp_extract_all,
    replace,
    shiftright,
    size,
    sort_array,
    struct,
    substring,
    when,
    zip_with,
)

START = None

# A conversation is handled in parts that span at most 2**10 turn numbers.
_PART_BITS = 10


@dataclass(frozen=True)
class RoleFormat:
    """The control strings around one role's text, and whether the model learns that text."""

    opening: str
    closing: str
    loss: bool = False


@dataclass(frozen=True)
class Template:
    """A chat format.

    Attributes:
        frames: how each known role's text is framed.
        transitions: for each allowed (state, role), what is emitted before the role's opening.
        final_states: where a complete conversation may end.
        other_role: the control strings before the name of an unknown role, between that and its
            text, and after the text.
        learn_closing: whether the closing of a learned text is under the loss as well.
        escape: the character that starts an escape, which goes on with a number and a semicolon.
    """

    frames: Mapping[str, RoleFormat]
    transitions: Mapping[tuple[str | None, str], str]
    final_states: tuple[str, ...]
    other_role: tuple[str, str, str] = ("[ROLE]", "[TEXT]", "[/ROLE]")
    learn_closing: bool = False
    escape: str = "\N{SYMBOL FOR ESCAPE}"

    def __post_init__(self) -> None:
        openings = [frame.opening for frame in self.frames.values()] + [
            self.other_role[0]
        ]
        closings = [frame.closing for frame in self.frames.values()]
        if len(set(openings)) < len(openings) or not all(
            [*openings, *closings, *self.other_role]
        ):
            raise ValueError("every role needs an opening of its own, and a closing")
        if set("".join(self.controls)) & set(f"{self.escape}0123456789;"):
            raise ValueError(
                "control strings must not hold the characters of an escape"
            )
        for one, other in product(self.controls, repeat=2):
            overlap = any(other.startswith(one[cut:]) for cut in range(1, len(one)))
            if overlap or (one != other and one in other):
                raise ValueError(
                    f"the control strings {one!r} and {other!r} can overlap"
                )

    @property
    def controls(self) -> list[str]:
        """Every string that has a meaning in the formatted text."""
        framing = [
            end
            for frame in self.frames.values()
            for end in (frame.opening, frame.closing)
        ]
        return sorted({*framing, *self.transitions.values(), *self.other_role} - {""})

    def escaped(self, text: Column) -> Column:
        """`text` without any control string."""
        return reduce(_apply_replacement, self._escapes(), text)

    def unescaped(self, text: Column) -> Column:
        """The inverse of `escaped`."""
        return reduce(
            _apply_replacement,
            [(code, plain) for plain, code in self._escapes()][::-1],
            text,
        )

    def _escapes(self) -> list[tuple[str, str]]:
        plain = [self.escape, *self.controls]
        return [(text, f"{self.escape}{number};") for number, text in enumerate(plain)]


INSTRUCT = Template(
    frames={
        "system": RoleFormat("[SYS]", "[/SYS]"),
        "user": RoleFormat("[INST]", "[/INST]"),
        "assistant": RoleFormat("[REPLY]", "</s>", loss=True),
    },
    transitions={
        (START, "system"): "<s>",
        (START, "user"): "<s>",
        ("system", "user"): "",
        ("user", "assistant"): "",
        ("assistant", "user"): "<s>",
    },
    final_states=("assistant",),
)


def format_parts(turns: DataFrame, template: Template = INSTRUCT) -> DataFrame:
    """Run the machine over rows of `conv_id, turn, role, text`, for conversations of any length.

    Gives per `conv_id` and `part` (a range of turn numbers, in ascending order with null last):
    `n_turns`, `n_violations`, the `state` at its end, its `segments` of `text, loss` and whether it
    is the `whole` conversation. A part needs only the state that the one before it ends in, so
    parts are formatted in separate tasks.

    A turn that the template does not allow counts as a violation, and is formatted all the same.
    Null texts and roles are empty. Null turn numbers come last, and ties are ordered by role and
    text. Every row is a turn, even if repeated, and rows with a null `conv_id` form a conversation.
    """
    role, text = (
        coalesce(col(name).cast("string"), lit("")) for name in ("role", "text")
    )
    number = col("turn").cast("bigint")
    rows = turns.select(
        "conv_id",
        shiftright(number, _PART_BITS).alias("part"),
        struct(number.alias("number"), role.alias("role"), text.alias("text")).alias(
            "turn"
        ),
    )
    in_order = Window.partitionBy("conv_id").orderBy(asc_nulls_last("part"))
    entries = (
        rows.groupBy("conv_id", "part")
        .agg(F.max(struct("turn.number", "turn.role"))["role"].alias("state"))
        .withColumn("entry", lag("state").over(in_order))
        .withColumn("continued", lead("state").over(in_order).isNotNull())
        .filter("entry IS NOT NULL OR continued")
    )
    parts = (
        rows.unionByName(entries, allowMissingColumns=True)
        .groupBy("conv_id", "part")
        .agg(
            sort_array(collect_list("turn")).alias("turns"),
            F.max("entry").alias("entry"),
            (count("continued") == 0).alias("whole"),
        )
    )
    states = F.slice(concat(array("entry"), col("turns.role")), 1, size("turns"))
    steps = zip_with(
        states, "turns", lambda state, turn: _apply_transition(template, state, turn)
    )
    return parts.withColumn("steps", steps).select(
        "conv_id",
        "part",
        size("turns").alias("n_turns"),
        size(F.filter("steps", lambda step: ~step["allowed"])).alias("n_violations"),
        element_at("turns", -1)["role"].alias("state"),
        flatten("steps.segments").alias("segments"),
        "whole",
    )


def format_conversations(turns: DataFrame, template: Template = INSTRUCT) -> DataFrame:
    """Join `format_parts` into one training example per conversation.

    Gives `conv_id, n_turns, n_violations, valid, segments, text`. A conversation is valid if the
    template allows all its turns and it ends in a final state. Where one may be too long to fit a
    row, use the parts themselves. Only conversations of several parts are shuffled a second time.
    """
    parts = format_parts(turns, template)
    part = struct(col("part").isNull().alias("unnumbered"), "part", "state", "segments")
    joined = (
        parts.filter("NOT whole")
        .groupBy("conv_id")
        .agg(
            F.sum("n_turns").alias("n_turns"),
            F.sum("n_violations").alias("n_violations"),
            sort_array(collect_list(part)).alias("parts"),
        )
        .withColumn("state", element_at("parts", -1)["state"])
        .withColumn("segments", flatten("parts.segments"))
        .drop("parts")
    )
    conversations = parts.filter("whole").select(joined.columns).unionByName(joined)
    complete = col("state").isin(*template.final_states)
    return conversations.select(
        "conv_id",
        "n_turns",
        "n_violations",
        ((col("n_violations") == 0) & complete).alias("valid"),
        "segments",
        array_join("segments.text", "").alias("text"),
    )


def parse_turns(formatted: Column, template: Template = INSTRUCT) -> Column:
    """The turns of a formatted text, as an array of unescaped `role, text`."""
    before_name, before_text, after_text = template.other_role
    frames = template.frames.values()
    named = f"{_escape_regex(before_name)}.*?{_escape_regex(before_text)}"
    openings = "|".join([*(_escape_regex(frame.opening) for frame in frames), named])
    closings = "|".join(
        map(_escape_regex, [*(frame.closing for frame in frames), after_text])
    )
    pattern = lit(f"(?s)({openings})(.*?)(?:{closings})")

    def turn(opening: Column, text: Column) -> Column:
        name_length = length(opening) - len(before_name + before_text)
        role = template.unescaped(substring(opening, len(before_name) + 1, name_length))
        for name, frame in template.frames.items():
            role = when(opening == frame.opening, name).otherwise(role)
        return struct(role.alias("role"), template.unescaped(text).alias("text"))

    return zip_with(
        *(regexp_extract_all(formatted, pattern, group) for group in (1, 2)), turn
    )


def learned_text(segments: Column, template: Template = INSTRUCT) -> Column:
    """All text under the loss mask, unescaped, with nothing between the segments."""
    learned = F.filter(segments, lambda segment: segment["loss"])
    return template.unescaped(array_join(learned["text"], ""))


def _apply_transition(template: Template, state: Column, turn: Column) -> Column:
    """One move of the machine: whether it is `allowed`, and the `segments` that it emits."""
    role = turn["role"]
    emitted = lit(None).cast("string")
    for (from_state, to_role), text in template.transitions.items():
        emitted = when(
            state.eqNullSafe(from_state) & (role == to_role), text
        ).otherwise(emitted)

    before_name, before_text, closing = map(lit, template.other_role)
    opening = concat(before_name, template.escaped(role), before_text)
    loss = lit(False)
    for name, frame in template.frames.items():
        opening = when(role == name, frame.opening).otherwise(opening)
        closing = when(role == name, frame.closing).otherwise(closing)
        loss = when(role == name, frame.loss).otherwise(loss)
    segments = (
        (concat_ws("", emitted, opening), lit(False)),
        (template.escaped(turn["text"]), loss),
        (closing, loss & lit(template.learn_closing)),
    )
    structs = (
        struct(text.alias("text"), flag.alias("loss")) for text, flag in segments
    )
    return struct(
        emitted.isNotNull().alias("allowed"), array(*structs).alias("segments")
    )


def _apply_replacement(text: Column, change: tuple[str, str]) -> Column:
    return replace(text, lit(change[0]), lit(change[1]))


def _escape_regex(literal: str) -> str:
    return "".join(char if char.isalnum() else f"\\{char}" for char in literal)
