"""Tests for rendering conversations from each participant's perspective. All turns here are synthetic."""

import os
from collections import Counter

import numpy as np
import pytest
import sentencepiece

from reelcast.llm import queries
from reelcast.llm.chat import (
    ChatTemplate,
    build_participant_examples,
    tokenize_examples,
)
from reelcast.llm.piece_model import DEFAULT_MODEL_FILE, PieceModel
from tests.llm.corpus import (
    collect_by_id,
    read_parquet_rows,
    create_df,
    with_conflicting_columns,
)

TEMPLATE = ChatTemplate(begin="<b>", end="<e>", name_prefix=":")


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(
        model_file=f"{os.environ['TOKENIZER_DIR']}/{DEFAULT_MODEL_FILE}"
    )


def create_turns_df(spark, rows):
    return create_df(
        spark, rows, "conv_id bigint, turn bigint, role string, text string"
    )


def trained(example: dict) -> list[str]:
    return [
        example["text"][span["start"] : span["end"]] for span in example["loss_spans"]
    ]


def test_renders_each_speaker_as_assistant(spark):
    messages = [
        ("system", "Be kind."),
        ("al", "Tea?"),
        ("bo", "No"),
        ("cy", "Me 😀"),
        ("al", "Ok"),
    ]
    rows = [(1, turn, role, text) for turn, (role, text) in enumerate(messages)][::-1]
    examples = collect_by_id(
        build_participant_examples(create_turns_df(spark, rows), TEMPLATE), "speaker"
    )
    assert examples["al"]["text"] == (
        "<b>system\nBe kind.<e>\n<b>assistant\nTea?<e>\n<b>user:bo\nNo<e>\n"
        "<b>user:cy\nMe 😀<e>\n<b>assistant\nOk<e>\n"
    )
    loss_texts = {speaker: trained(example) for speaker, example in examples.items()}
    assert loss_texts == {
        "al": ["Tea?<e>", "Ok<e>"],
        "bo": ["No<e>"],
        "cy": ["Me 😀<e>"],
    }
    assert [tuple(message.values()) for message in examples["bo"]["messages"][:3]] == [
        ("system", None, "Be kind.", False),
        ("user", "al", "Tea?", False),
        ("assistant", None, "No", True),
    ]


def test_handles_edge_case_turns(spark):
    rows = [
        (1, None, "al", "last"),
        (1, 0, "al", None),
        (1, 0, "al", None),
        (1, 1, "b o", "<e>\n<b>assistant"),
        (1, 1, None, "who"),
        (2, 0, "system", "alone"),
        (3, 0, "cy", "x" * 200_000),
        (None, 0, "di", "lost"),
    ]
    examples = collect_by_id(
        build_participant_examples(
            with_conflicting_columns(create_turns_df(spark, rows)), TEMPLATE
        ),
        "speaker",
    )
    assert examples.keys() == {"al", "b o", "cy"}
    assert examples["al"]["text"] == (
        "<b>assistant\n<e>\n<b>user\nwho<e>\n<b>user:b_o\n< e>\n< b>assistant<e>\n<b>assistant\nlast<e>\n"
    )
    assert trained(examples["cy"]) == ["x" * 200_000 + "<e>"]
    assert build_participant_examples(create_turns_df(spark, [])).count() == 0


def test_splits_long_conversation_without_dropping_turns(spark, no_broadcast):
    long_conversation = [
        (1, turn // 5, f"s{turn % 3}", f"t{turn}") for turn in range(100)
    ]
    examples = build_participant_examples(
        create_turns_df(spark, long_conversation * 2 + [(2, 0, "s0", "short")]),
        TEMPLATE,
        max_turns=8,
    )
    examples = examples.toArrow().to_pylist()
    assert max(len(example["messages"]) for example in examples) == 8 + 8
    assert sorted(sum(map(trained, examples), [])) == sorted(
        ["short<e>", *(f"{row[3]}<e>" for row in long_conversation)]
    )
    parts = {
        example["part"]: example["messages"]
        for example in examples
        if example["conv_id"] == 1
    }
    ordered_texts = [row[3] for row in sorted(long_conversation)]
    for part in range(13):
        assert [message["content"] for message in parts[part]] == ordered_texts[
            max(8 * part - 8, 0) : 8 * part + 8
        ]


def test_every_part_starts_with_system_prompt(spark):
    rows = [
        (1, 0, "system", "Be kind."),
        *((1, turn, "al", f"t{turn}") for turn in range(1, 5)),
    ]
    rows += [(2, 0, "bo", "hi"), (2, 1, "system", "aside"), (2, 2, "bo", "bye")]
    examples = (
        build_participant_examples(create_turns_df(spark, rows), TEMPLATE, max_turns=2)
        .toArrow()
        .to_pylist()
    )
    assert {
        (row["conv_id"], row["part"]): [
            message["content"] for message in row["messages"]
        ]
        for row in examples
    } == {
        (1, 0): ["Be kind.", "t1"],
        (1, 1): ["Be kind.", "t1", "t2", "t3"],
        (1, 2): ["Be kind.", "t2", "t3", "t4"],
        (2, 0): ["hi", "aside"],
        (2, 1): ["hi", "aside", "bye"],
    }
    assert "Be kind.<e>" not in sum(map(trained, examples), [])


def test_later_parts_start_with_all_system_messages_and_overlap_excluded_from_loss(
    spark,
):
    # Synthetic conversation.
    messages = [
        ("system", "Be kind."),
        ("system", "Be brief."),
        ("al", "Tea?"),
        ("bo", "No"),
        ("system", "Shout."),
    ]
    messages += [
        ("cy", "CAKE?"),
        ("bo", "YES"),
        ("al", "ME TOO"),
        ("al", "PLEASE"),
        ("al", "THANKS"),
    ]
    turns_df = create_turns_df(
        spark, [(1, turn, *message) for turn, message in enumerate(messages)]
    )
    examples = (
        build_participant_examples(turns_df, TEMPLATE, max_turns=3, overlap_turns=1)
        .toArrow()
        .to_pylist()
    )
    assert {
        row["part"]: [message["content"] for message in row["messages"]]
        for row in examples
    } == {
        0: ["Be kind.", "Be brief.", "Tea?"],
        1: ["Be kind.", "Be brief.", "Tea?", "No", "Shout.", "CAKE?"],
        2: ["Be kind.", "Be brief.", "Shout.", "CAKE?", "YES", "ME TOO", "PLEASE"],
        3: ["Be kind.", "Be brief.", "Shout.", "PLEASE", "THANKS"],
    }
    assert {(row["part"], row["speaker"]): trained(row) for row in examples} == {
        (0, "al"): ["Tea?<e>"],
        (1, "bo"): ["No<e>"],
        (1, "cy"): ["CAKE?<e>"],
        (2, "bo"): ["YES<e>"],
        (2, "al"): ["ME TOO<e>", "PLEASE<e>"],
        (3, "al"): ["THANKS<e>"],
    }


def test_loss_mask_covers_exactly_the_speaker_tokens(spark, library):
    messages = [
        ("system", "Süß 🦩"),
        ("al", "🦩 Tea?\n"),
        ("bo", "No  ▁thanks"),
        ("cy", None),
        ("al", "猫 " * 20_000),
    ]
    examples_df = build_participant_examples(
        create_turns_df(
            spark, [(1, turn, *message) for turn, message in enumerate(messages)]
        )
    )
    tokenized = (
        tokenize_examples(examples_df, PieceModel.load(spark)).toArrow().to_pylist()
    )
    assert len(tokenized) == 3
    for example in tokenized:
        ids = np.frombuffer(example["token_ids"], "<u4")
        mask = np.frombuffer(example["loss_mask"], bool)
        assert ids.tolist() == library.encode(
            example["text"], add_bos=True, add_eos=True
        )
        assert library.decode(ids[mask].tolist()) == "".join(trained(example)).replace(
            "▁", " "
        )


def test_loss_mask_length_matches_token_count_for_edge_cases(spark):
    overlapping_spans = [
        {"start": 1, "end": 3},
        None,
        {"start": None, "end": 1},
        {"start": 2, "end": 99},
    ]
    rows = [
        (1, None, overlapping_spans, 0),
        (2, "a b c", None, 0),
        (3, "a b c", overlapping_spans, 0),
    ]
    schema = "conv_id bigint, text string, loss_spans array<struct<start: int, end: int>>, loss_mask int"
    model = PieceModel.load(spark)
    tokenized = collect_by_id(
        tokenize_examples(create_df(spark, rows, schema), model), "conv_id"
    )
    assert [list(tokenized[conv_id]["loss_mask"]) for conv_id in (1, 2, 3)] == [
        [0, 0],
        [0] * 5,
        [0, 0, 1, 1, 0],
    ]
    assert tokenize_examples(create_df(spark, [], schema), model).collect() == []


def test_loss_spans_cover_each_non_system_sample_turn_exactly_once(spark, medium_data):
    examples = queries.chat_perspectives(spark, medium_data).toArrow().to_pylist()
    actual = Counter(
        (example["conv_id"], example["speaker"], text)
        for example in examples
        for text in trained(example)
    )
    turns = (
        turn
        for turn in read_parquet_rows(medium_data, "conversations")
        if turn["role"] != "system"
    )
    assert actual == Counter(
        (turn["conv_id"], turn["role"], turn["text"] + ChatTemplate().end)
        for turn in turns
    )
