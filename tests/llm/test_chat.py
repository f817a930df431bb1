"""Tests for conversation deduplication and rendering. All chat turns are synthetic."""

import random

import pyarrow as pa
import pytest

from tests.executions import executions
from tests.llm.corpus import PYTHON_OPERATORS, table, with_conflicting_columns
from tests.support import assert_same_table, run_sql, collect_tuples
from txlens.definitions import sql_definition
from txlens.llm import queries
from txlens.llm.chat import Template, format_chats
from txlens.sources.tables import read_dataset

PLAIN_TEMPLATE = Template(opening="", divider=":", closing=";")


def make_turns_df(spark, rows):
    column_types = {
        "conv_id": pa.int64(),
        "turn": pa.int64(),
        "role": pa.string(),
        "text": pa.string(),
    }
    return table(spark, rows, **column_types)


def make_conversation(conv_id: int, texts, step: int = 1) -> list[tuple]:
    return [(conv_id, i * step, "ua"[i % 2], text) for i, text in enumerate(texts)]


def run_transcripts_sql(turns_df):
    return run_sql(sql_definition("chat_transcripts"), conversations=turns_df.toArrow())


def test_drops_prefix_snapshots_and_keeps_branches_and_reorderings(spark):
    rows = [
        *make_conversation(1, "A"),
        *make_conversation(2, "AB"),
        *make_conversation(3, "ABC", step=10),
        *make_conversation(4, "ABD"),
        *make_conversation(5, "ABD"),
        *make_conversation(6, "CBA"),
        *make_conversation(7, ["A", "B and more"]),
        (8, 0, "a", "A"),
        (9, 0, "uA", ""),
    ]
    assert sorted(
        collect_tuples(format_chats(make_turns_df(spark, rows), PLAIN_TEMPLATE))
    ) == [
        (3, 0, 3, 1, "u:A;a:B;u:C;"),
        (5, 0, 3, 2, "u:A;a:B;u:D;"),
        (6, 0, 3, 1, "u:C;a:B;u:A;"),
        (7, 0, 2, 1, "u:A;a:B and more;"),
        (8, 0, 1, 1, "a:A;"),
        (9, 0, 1, 1, "uA:;"),
    ]


def test_handles_nulls_ties_and_duplicate_turns(spark, spread):
    rows = [
        (1, None, "u", "last"),
        (1, 5, None, None),
        (1, -1, "u", "x"),
        (1, -1, "u", "x"),
        (2, 0, "u", "tie"),
        (2, 0, "u", "draw"),
        (None, 0, "u", "stray"),
        (3, 0, "u", "é" * 300_000),
    ]
    result_df = format_chats(with_conflicting_columns(make_turns_df(spark, rows)))
    assert_same_table(result_df, run_transcripts_sql(make_turns_df(spark, rows)))
    assert dict(collect_tuples(result_df, "conv_id", "text"))[1] == (
        "<|im_start|>u\nx<|im_end|>\n<|im_start|>unknown\n<|im_end|>\n"
        "<|im_start|>u\nlast<|im_end|>\n"
    )


def test_splits_long_conversation_and_drops_its_prefix_snapshot(spark, spread):
    texts = [str(i % 50) for i in range(9000)]
    turns_df = make_turns_df(
        spark,
        make_conversation(1, texts)
        + make_conversation(2, texts[:5000])
        + make_conversation(3, [*texts[:4999], "other"]),
    )
    parts = sorted(
        collect_tuples(
            format_chats(turns_df, PLAIN_TEMPLATE), "conv_id", "part", "text"
        )
    )
    assert [part[:2] for part in parts] == [(1, 0), (1, 1), (1, 2), (3, 0), (3, 1)]
    full_transcript = "".join(
        f"{role}:{text};" for *_, role, text in make_conversation(1, texts)
    )
    assert "".join(text for *_, text in parts[:3]) == full_transcript


@pytest.mark.parametrize("part_turns", [1, 3])
def test_part_size_only_affects_split_boundaries(spark, spread, part_turns):
    rng = random.Random(0)
    conversations = ["".join(rng.choices("AB", k=rng.randint(1, 7))) for _ in range(60)]
    rows = [
        row
        for conv_id, texts in enumerate(conversations)
        for row in make_conversation(conv_id, texts)
    ]
    expected = []
    for texts, conv_id in {
        texts: conv_id for conv_id, texts in enumerate(conversations)
    }.items():
        if not any(
            other != texts and other.startswith(texts) for other in conversations
        ):
            lines = [
                f"{role}:{text};"
                for *_, role, text in make_conversation(conv_id, texts)
            ]
            for part, start in enumerate(range(0, len(lines), part_turns)):
                text = "".join(lines[start : start + part_turns])
                expected.append(
                    (conv_id, part, len(lines), conversations.count(texts), text)
                )
    result_df = format_chats(
        make_turns_df(spark, rows + rng.sample(rows, 80)), PLAIN_TEMPLATE, part_turns
    )
    assert sorted(collect_tuples(result_df)) == sorted(expected)


def test_empty_input_returns_no_transcripts(spark):
    assert format_chats(make_turns_df(spark, [])).isEmpty()


def test_sample_transcripts_match_sql_without_python_operators(spark, sample_dir):
    expected = run_transcripts_sql(read_dataset(spark, sample_dir, "conversations"))
    with executions(spark) as tracker:
        assert_same_table(queries.chat_transcripts(spark, sample_dir), expected)
    assert not tracker.steps_like(PYTHON_OPERATORS)
