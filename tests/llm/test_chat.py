"""Chat formatting tests. All conversations are synthetic."""

import hashlib
import random
from dataclasses import replace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from cataloom.llm import chat
from cataloom.llm.digests import chat_digests
from cataloom.sources.tables import create_small_df
from tests.llm.support import with_conflicting_columns
from tests.support import sorted_rows

ROLES = {"s": "system", "u": "user", "a": "assistant", "t": "tool"}


def make_turns_df(spark, rows):
    return create_small_df(
        spark, rows, "conv_id bigint, turn bigint, role string, text string"
    )


def with_parsed_turns(formatted):
    return formatted.withColumn("turns", chat.parse_turns(col("text")))


def test_loss_mask_covers_only_assistant_replies(spark):
    rows = [
        (1, 2, "assistant", "Hi"),
        (1, 0, "system", "Be brief"),
        (1, 1, "user", "Hello"),
    ]
    result = chat.format_conversations(make_turns_df(spark, rows)).first()
    assert result.text == "<s>[SYS]Be brief[/SYS][INST]Hello[/INST][REPLY]Hi</s>"
    assert [segment.text for segment in result.segments if segment.loss] == ["Hi"]
    eos_loss_template = replace(chat.INSTRUCT, learn_closing=True)
    result = chat.format_conversations(
        make_turns_df(spark, rows), eos_loss_template
    ).first()
    assert [segment.text for segment in result.segments if segment.loss] == [
        "Hi",
        "</s>",
    ]


def test_state_machine_validates_role_order(spark):
    cases = {"ua": 0, "suaua": 0, "uau": 0, "a": 1, "uua": 1, "usua": 1, "uta": 2}
    rows = [
        (conv_id, 700 * turn, ROLES[role], "x")
        for conv_id, order in enumerate(cases)
        for turn, role in enumerate(order)
    ]
    result = chat.format_conversations(make_turns_df(spark, rows)).select(
        "conv_id", "n_violations", "valid"
    )
    assert sorted_rows(result) == [(i, n, i < 2) for i, n in enumerate(cases.values())]


def test_escaping_prevents_turn_injection_via_text_or_role(spark):
    rng = random.Random(0)
    escape = chat.INSTRUCT.escape
    fragments = [
        *chat.INSTRUCT.controls,
        escape,
        f"{escape}1;",
        "0;",
        "[",
        "/INST]",
        "<",
        "s>",
        "\n",
    ]

    def make_adversarial_text():
        return "".join(rng.choices(fragments, k=rng.randrange(6)))

    conversations = [
        [
            (
                rng.choice([*ROLES.values(), make_adversarial_text()]),
                make_adversarial_text(),
            )
            for _ in range(rng.randint(1, 5))
        ]
        for _ in range(300)
    ]
    rows = [
        (conv_id, i, *turn)
        for conv_id, turns in enumerate(conversations)
        for i, turn in enumerate(turns)
    ]
    result = chat_digests(chat.format_conversations(make_turns_df(spark, rows)))
    assert "Python" not in result._jdf.queryExecution().executedPlan().toString()
    for row, turns in zip(sorted_rows(result), conversations, strict=True):
        full_text = "".join(f"{role}\n{text}\n" for role, text in turns)
        loss_text = "".join(text for role, text in turns if role == "assistant")
        full_sha, loss_sha = (
            hashlib.sha256(t.encode()).hexdigest() for t in (full_text, loss_text)
        )
        assert row[1:5] == (len(turns), full_sha, len(loss_text), loss_sha)


def test_formats_all_edge_case_turns_in_deterministic_order(spark):
    long_text = "very long 😀 " * 100_000
    ordered_turns = [
        (-5000, "user", None),
        (0, None, "no role"),
        (1, "assistant", "a"),
        (1, "assistant", "a"),
        (1, "assistant", long_text),
        (None, "user", ""),
    ]
    rows = [
        (conv_id, *turn) for turn in reversed(ordered_turns) for conv_id in (None, 1)
    ]
    result = with_parsed_turns(
        chat.format_conversations(with_conflicting_columns(make_turns_df(spark, rows)))
    )
    expected = [(role or "", text or "") for _, role, text in ordered_turns]
    assert dict(result.select("conv_id", "turns").collect()) == {
        None: expected,
        1: expected,
    }
    assert chat.format_conversations(make_turns_df(spark, [])).collect() == []


def test_long_conversation_is_split_into_bounded_parts(spark):
    role_expr = "if(id % 2 = 0, 'user', 'assistant') AS role"
    turns = spark.range(20_000).selectExpr(
        "1 AS conv_id", "id + 1 AS turn", role_expr, "'x' AS text"
    )
    part_stats = chat.format_parts(turns).agg(
        F.max("n_turns"), F.sum("n_turns"), F.sum("n_violations")
    )
    assert part_stats.first() == (1024, 20_000, 0)


def test_only_multipart_conversations_are_reshuffled(spark):
    turn_numbers = {1: (0, 1), 2: (0, 5000), 3: (0, None), 4: (None, None)}
    rows = [
        (conv_id, turn, "user", "x")
        for conv_id in turn_numbers
        for turn in turn_numbers[conv_id]
    ]
    parts = chat.format_parts(make_turns_df(spark, rows)).filter("whole")
    assert sorted_rows(parts.select("conv_id")) == [(1,), (4,)]
    result = chat.format_conversations(make_turns_df(spark, rows))
    assert [row[:2] for row in sorted_rows(result.collect())] == [
        (conv_id, 2) for conv_id in turn_numbers
    ]
    assert "ReusedExchange" in result._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("opening", ["[INST]", "[INST", "s><", "[T1]", ""])
def test_rejects_ambiguous_template(opening):
    with pytest.raises(ValueError):
        replace(
            chat.INSTRUCT,
            frames={**chat.INSTRUCT.frames, "tool": chat.RoleFormat(opening, "</s>")},
        )
