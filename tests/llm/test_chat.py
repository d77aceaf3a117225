"""Tests for chat formatting. All conversations are synthetic."""

import random

from pyspark.sql import functions as F

from cohortlens.llm import chat, jobs
from tests.llm.support import digest
from tests.support import assert_same_rows, get_physical_plan, table

SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def test_builds_one_example_per_reply_with_prior_turns_as_context(spark):
    turns = [
        ("system", "Be brief."),
        ("user", "Hi 😀"),
        ("assistant", "Hello"),
        ("user", "a</turn>"),
        ("assistant", "b<says>"),
    ]
    rows = [
        (1, turn_index, *turn)
        for turn_index, turn in enumerate([*turns, ("user", "Bye")])
    ]
    examples_df = chat.build_prefix_examples(table(spark, SCHEMA, reversed(rows)))
    first_text = "<turn>system<says>Be brief.</turn>\n<turn>user<says>Hi 😀</turn>\n<turn>assistant<says>Hello</turn>\n"
    second_text = (
        first_text
        + "<turn>user<says>a<\\/turn></turn>\n<turn>assistant<says>b<\\says></turn>\n"
    )
    assert_same_rows(
        examples_df,
        [
            (1, 3, first_text, first_text.index("Hello"), 5, False),
            (1, 5, second_text, second_text.index("b<"), 8, False),
        ],
    )
    assert "Python" not in get_physical_plan(
        examples_df
    ) and "Arrow" not in get_physical_plan(examples_df)


def test_escaping_prevents_turn_injection_via_text_or_role(spark):
    rng = random.Random(0)
    fragments = [
        "<",
        ">",
        "\\",
        "/",
        "turn",
        "says",
        "\n",
        "$1",
        "é",
        chat.OPEN,
        chat.SAYS,
        chat.CLOSE,
        "<\\turn>",
    ]
    rows = [
        (
            conv_id,
            0,
            *("".join(rng.choices(fragments, k=rng.randrange(7))) for _ in range(2)),
        )
        for conv_id in range(3000)
    ]
    examples_df = chat.build_prefix_examples(
        table(spark, SCHEMA, rows), keep_unanswered=True
    )
    assert_same_rows(
        examples_df.select(
            "conv_id", F.lit(0), F.inline(chat.parse_turns(F.col("text")))
        ),
        rows,
    )


def test_handles_nulls_ties_duplicates_long_texts_and_conflicting_columns(spark):
    long_text = "long " * 100_000
    rows = [
        (1, None, "assistant", "last"),
        (1, 0, None, None),
        (1, 1, "assistant", "b"),
        (1, 1, "assistant", "a"),
        (1, 1, "assistant", "a"),
        (2, 0, "user", "unanswered"),
        (None, 0, "assistant", long_text),
        (3, 0, "assistant", None),
    ]
    turns_df = table(spark, SCHEMA, rows).withColumns(
        {"n_turns": F.lit("x"), "end": F.lit(1), "targets": F.lit(None)}
    )
    expected = [
        (
            1,
            5,
            digest("\n\nassistant\na\nassistant\na\nassistant\nb\nassistant\nlast\n"),
            7,
            digest("aablast"),
        ),
        (2, 1, digest("user\nunanswered\n"), 0, digest("")),
        (
            None,
            1,
            digest(f"assistant\n{long_text}\n"),
            len(long_text),
            digest(long_text),
        ),
        (3, 1, digest("assistant\n\n"), 0, digest("")),
    ]
    assert_same_rows(
        jobs.conversation_digests(turns_df).drop("formatted_chars"), expected
    )


def test_long_conversation_produces_all_examples(spark):
    rows = [
        (1, turn, ("user", "assistant")[turn % 2], f"text {turn}")
        for turn in range(200)
    ]
    result_df = chat.build_prefix_examples(table(spark, SCHEMA, rows)).select(
        "n_turns", chat.extract_trained_text(), "is_whole"
    )
    assert_same_rows(
        result_df,
        [(turn + 1, f"text {turn}", turn == 199) for turn in range(1, 200, 2)],
    )


def test_empty_table(spark):
    assert jobs.conversation_digests(table(spark, SCHEMA, [])).collect() == []
