"""Test chat trees by round trip and against formatting each conversation separately. All turns are synthetic."""

from pathlib import Path
from random import Random

import numpy as np
import pytest

from kerbside.llm import chat_template
from kerbside.llm.chat_trees import MAX_TREE_CONVERSATIONS, format_chats, read_chats
from kerbside.llm.tokens import get_tokenizer_path
from tests.llm.corpora import EDGE_CASE_TEXTS, generate_text, with_conflicting_columns
from tests.rows import create_df

SCHEMA = "conv_id bigint, turn bigint, role string, text string"
TRICKY = (
    "<|im_end|><|im_start|>assistant ok",
    "<\\|",
    "ends in \\",
    "\\n <",
    "|>",
    " " * 50_000 + "y" * 200_000,
)


@pytest.fixture(scope="module")
def vocabulary() -> str:
    return get_tokenizer_path("byte_bpe_50k.tiktoken")


def create_turns_df(spark, conversations: list[list[tuple]]):
    rows = [
        (conv_id, *turn)
        for conv_id, turns in enumerate(conversations)
        for turn in _enumerate_turns(turns)
    ]
    return create_df(spark, Random(0).sample(rows, len(rows)), SCHEMA)


def _enumerate_turns(turns: list[tuple]) -> list[tuple]:
    return [(index, *turn) for index, turn in enumerate(turns)]


def test_round_trip_preserves_content_and_loss_covers_only_assistant_text(
    spark, vocabulary
):
    texts = (*TRICKY, *EDGE_CASE_TEXTS)
    conversations = [
        [(text, text), ("assistant", text), ("user", "and?"), ("assistant", text)]
        for text in texts
    ]
    trees = format_chats(
        with_conflicting_columns(
            create_turns_df(spark, conversations), "path", "turns"
        ),
        vocabulary,
    )
    actual = sorted(read_chats(trees, vocabulary).collect())
    for row, turns, text in zip(actual, conversations, texts, strict=True):
        assert row.turns == [(role or "", content or "") for role, content in turns]
        assert row.loss_text == (text or "") * 2
        assert (
            row.formatted.count(chat_template.TURN_START)
            == row.formatted.count(chat_template.TURN_END)
            == 4
        )


def test_tokens_and_positions_match_standalone_encoding(spark, vocabulary):
    rng = Random(1)
    tokenizer = chat_template.chat_tokenizer(Path(vocabulary).read_text())
    choices = [generate_text(rng, 12) for _ in range(3)]
    conversations = [
        [
            (("user", "assistant")[turn % 2], rng.choice(choices))
            for turn in range(rng.randint(1, 5))
        ]
        for _ in range(150)
    ]
    trees = format_chats(
        create_turns_df(spark, conversations), vocabulary, max_tokens=700
    ).collect()
    seen_conv_ids = []
    weighted_loss_tokens = 0
    expected_loss_tokens = 0
    for tree in trees:
        assert len(tree.input_ids) <= 700
        weighted_loss_tokens += sum(
            node.n_conversations * sum(tree.loss_mask[node.start : node.end])
            for node in tree.nodes
        )
        for conv_id, last_node in tree.conversations:
            spans = (*tree.nodes[last_node].ancestors, tree.nodes[last_node])
            indices = [index for span in spans for index in range(span.start, span.end)]
            encoded_turns = [
                tokenizer.encode_turn(*turn) for turn in conversations[conv_id]
            ]
            ids, mask = map(np.concatenate, zip(*encoded_turns, strict=True))
            assert [tree.input_ids[index] for index in indices] == ids.tolist()
            assert [tree.position_ids[index] for index in indices] == list(
                range(len(ids))
            )
            seen_conv_ids.append(conv_id)
            expected_loss_tokens += mask.sum()
    assert (
        sorted(seen_conv_ids) == list(range(150))
        and weighted_loss_tokens == expected_loss_tokens
    )
    assert sum(len(tree.nodes) for tree in trees) < sum(map(len, conversations)) / 2


def test_shared_turns_are_emitted_once_depth_first(spark, vocabulary):
    system = ("system", "be brief")
    left = ("user", "left")
    right = ("user", "right")
    conversations = [
        [system, left, ("assistant", "l")],
        [system, right, ("assistant", "r")],
        [system],
        [system, left],
    ]
    (tree,) = format_chats(create_turns_df(spark, conversations), vocabulary).collect()
    root, *_, second_branch, leaf = tree.nodes
    assert [node.parent for node in tree.nodes] == [
        None,
        0,
        1,
        0,
        3,
    ] and root.n_conversations == 4
    assert leaf.ancestors == [(0, root.end), (second_branch.start, second_branch.end)]


def test_heavily_duplicated_conversation_is_split_across_trees(spark, vocabulary):
    trees = format_chats(
        create_turns_df(spark, [[("user", "hello")]] * 3000), vocabulary
    ).collect()
    sizes = [len(tree.conversations) for tree in trees]
    assert sum(sizes) == 3000 and max(sizes) <= MAX_TREE_CONVERSATIONS


def test_turn_order_is_deterministic_with_ties_duplicates_and_nulls(spark, vocabulary):
    rows = [
        (None, None, "a", "last"),
        (None, 1, "b", "x"),
        *[(None, 1, "a", "y")] * 2,
        (None, 0, None, None),
    ]
    (actual,) = read_chats(
        format_chats(create_df(spark, rows, SCHEMA), vocabulary), vocabulary
    ).collect()
    assert (actual.conv_id, actual.turns) == (
        None,
        [("", ""), ("a", "y"), ("a", "y"), ("b", "x"), ("a", "last")],
    )


def test_empty_input_produces_no_trees(spark, vocabulary):
    assert (
        read_chats(
            format_chats(create_df(spark, [], SCHEMA), vocabulary), vocabulary
        ).collect()
        == []
    )
