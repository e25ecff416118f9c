"""Tests for chat templating and target expansion. All chat turns are synthetic."""

import hashlib
import random
from functools import partial

import pytest
from pyspark.sql import functions as F

from reelhouse.llm.chat import (
    INSTRUCT_TEMPLATE,
    ChatTemplate,
    audit_examples,
    expand_targets,
    extract_target_text,
)
from tests.builders import get_final_plan
from tests.llm.corpus import collect_sorted_tuples, sort_rows
from tests.llm.dialogues import group_sorted_turns, make_edge_case_turns, make_turns_df

TAGGED_TEMPLATE = ChatTemplate(
    "<|start|>",
    {"assistant": ("<|bot|>", "<|end|>")},
    ("<|who|>", "<|says|>", "<|end|>"),
)


def expected_audit(conversations: dict) -> list[tuple]:
    """Compute the expected `audit_examples` output directly from the input turns."""

    def sha256(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    rows = []
    for conv_id, turns in conversations.items():
        target_text = "".join(text for role, text in turns if role == "assistant")
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        rows.append(
            (
                conv_id,
                len(turns),
                sha256(transcript),
                len(target_text),
                sha256(target_text),
            )
        )
    return sort_rows(rows)


def collect_audit(examples_df, template=INSTRUCT_TEMPLATE) -> list[tuple]:
    parsed_df = examples_df.select(
        "conv_id", template.read_turns(F.col("text")), extract_target_text(template)
    )
    return sort_rows(
        (row[0], list(map(tuple, row[1])), row[2]) for row in parsed_df.collect()
    )


def expected_examples(rows: list[tuple]) -> list[tuple]:
    return sort_rows(
        (conv_id, turns[:turn_number], text)
        for conv_id, turns in group_sorted_turns(rows).items()
        for turn_number, (role, text) in enumerate(turns, 1)
        if role == "assistant"
    )


def test_expand_targets_matches_hand_computed_examples(spark):
    roles = ("system", "user", "assistant", "tool", "assistant", "user")
    texts = ("Be 😀", "a</s>", "b\\", "[SYS]", "c", "d")
    turns_df = make_turns_df(
        spark, [(1, n, *turn) for n, turn in enumerate(zip(roles, texts))]
    )
    first = "<s>[SYS]Be 😀[/SYS][INST]a<\\/s>[/INST][REPLY]b\\\\</s>"
    second = f"{first}[ROLE]tool[/ROLE][\\SYS][/TURN][REPLY]c</s>"
    assert collect_sorted_tuples(expand_targets(turns_df)) == [
        (1, 3, first, 44, 47, False),
        (1, 5, second, 88, 89, True),
    ]
    assert collect_sorted_tuples(
        expand_targets(turns_df, keep_unanswered=True, train_on_closer=True)
    ) == [
        (1, 3, first, 44, 51, False),
        (1, 5, second, 88, 93, False),
        (1, 6, f"{second}[INST]d[/INST]", 107, 107, True),
    ]


@pytest.mark.parametrize("template", [INSTRUCT_TEMPLATE, TAGGED_TEMPLATE])
def test_text_containing_control_strings_round_trips(spark, template):
    rng = random.Random(1)
    controls = template.control_strings
    fragments = [
        *controls,
        *(control[:2] for control in controls),
        *(control[1:] for control in controls),
    ]

    def generate_adversarial_text() -> str:
        return "".join(
            rng.choices([*fragments, "\\", "\\\\", "\n", "$1", "é"], k=rng.randrange(6))
        )

    rows = [
        (
            n // 6,
            n,
            rng.choice(["user", "assistant", "assistant", generate_adversarial_text()]),
            generate_adversarial_text(),
        )
        for n in range(900)
    ]
    examples_df = expand_targets(make_turns_df(spark, rows), template)
    assert collect_audit(examples_df, template) == expected_examples(rows)
    escaped = (
        make_turns_df(spark, rows).select(template.escape(F.col("text"))).collect()
    )
    assert not any(control in text for (text,) in escaped for control in controls)


def test_edge_case_turns_round_trip(spark):
    turns_df = make_turns_df(spark, make_edge_case_turns())
    assert collect_audit(expand_targets(turns_df)) == expected_examples(
        make_edge_case_turns()
    )
    audit_df = audit_examples(expand_targets(turns_df, keep_unanswered=True))
    assert collect_sorted_tuples(audit_df, *audit_df.columns[:5]) == expected_audit(
        group_sorted_turns(make_edge_case_turns())
    )


def test_long_conversation_expands_across_partitions_without_python_udfs(spark):
    rows = [(1, n, ("user", "assistant")[n % 2], f"turn {n}") for n in range(301)]
    examples_df = expand_targets(make_turns_df(spark, rows), examples_per_task=7)
    assert collect_audit(examples_df) == expected_examples(rows)
    assert examples_df.select(F.spark_partition_id()).distinct().count() > 2
    assert not any(
        keyword in get_final_plan(audit_examples(examples_df))
        for keyword in ("Python", "Arrow")
    )


def test_per_conversation_transform_matches_applying_it_after_expansion(spark):
    long_conversation = [
        (4242, n, ("user", "assistant")[n % 2], f"turn {n}") for n in range(41)
    ]
    rows = [*make_edge_case_turns(), *long_conversation]
    expand = partial(
        expand_targets,
        make_turns_df(spark, rows),
        keep_unanswered=True,
        examples_per_task=7,
    )
    audit_df = expand(per_conversation=audit_examples)
    assert collect_sorted_tuples(audit_df) == collect_sorted_tuples(
        audit_examples(expand())
    )
    assert collect_sorted_tuples(audit_df, *audit_df.columns[:5]) == expected_audit(
        group_sorted_turns(rows)
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        audit_examples(
            expand_targets(make_turns_df(spark, []), keep_unanswered=True)
        ).count()
        == 0
    )


@pytest.mark.parametrize(
    "marks", [("<a>", "<a>"), ("<a>", "><b"), ("<a>", "\\e"), ("x<s>", "<b>")]
)
def test_rejects_ambiguous_template(marks):
    with pytest.raises(ValueError):
        ChatTemplate("<s>", {"assistant": marks}, INSTRUCT_TEMPLATE.other_role)
