"""Format conversations as prefix trees so that shared leading turns are emitted only once.

Sorting conversations by their turns yields the depth-first order of their prefix tree. Range partitioning therefore
avoids skew even when they all share a system prompt, and each task builds its trees in one pass with only one tree
in memory. A full tree is flushed, and the next one starts with its own copy of the shared prefix.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    isnull,
    lit,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from kerbside.llm.chat_template import (
    ChatTokenizer,
    chat_tokenizer,
    parse_conversation,
    unescape,
)
from kerbside.llm.tasks import Batches, to_column_batches, map_partitions
from kerbside.llm.tokens import broadcast_file

MAX_TREE_TOKENS = 16_384
MAX_TREE_CONVERSATIONS = 1_024

_BATCH_ROWS = 256
_TREE_SCHEMA = """
    input_ids array<int>, position_ids array<int>, loss_mask array<boolean>,
    nodes array<struct<
        start: int, end: int, parent: int, n_conversations: int, ancestors: array<struct<start: int, end: int>>
    >>,
    conversations array<struct<conv_id: bigint, node: int>>
"""
_READ_SCHEMA = "conv_id bigint, formatted string, turns array<struct<role: string, text: string>>, loss_text string"


def format_chats(
    turns: DataFrame, tokenizer_path: str, max_tokens: int = MAX_TREE_TOKENS
) -> DataFrame:
    """Tokenize ``turns`` (conv_id, turn, role, text) with a tiktoken rank file and return one row per prefix tree.

    ``input_ids`` holds the turns in depth-first order, ``position_ids`` gives each token's position in its own
    conversation, and ``loss_mask`` marks assistant text. Each entry in ``nodes`` is a turn whose tokens attend causally
    to themselves and to the spans in ``ancestors``; ``n_conversations`` is the loss weight it would have without prefix
    merging. ``conversations`` maps each conversation to its final node. Conversations are never split, so a tree
    exceeds ``max_tokens`` only if a single conversation does. Like a document, a conversation must fit in one row.

    Null roles and texts are treated as empty. Ties in ``turn`` are broken by role and text, null turns sort last, and
    duplicate rows are retained. Rows with a null ``conv_id`` form one conversation. Other columns are ignored.
    """
    vocab_broadcast = broadcast_file(turns.sparkSession, tokenizer_path)
    role, text = (
        coalesce(col(name).cast("string"), lit("")).alias(name)
        for name in ("role", "text")
    )
    sorted_turns = sort_array(
        collect_list(struct(isnull("turn"), col("turn").cast("long"), role, text))
    )
    conversations = (
        turns.groupBy(col("conv_id").cast("long").alias("conv_id"))
        .agg(sorted_turns.alias("turns"))
        .withColumn(
            "path", transform("turns", lambda turn: xxhash64(turn.role, turn.text))
        )
        .repartitionByRange("path", "conv_id")
        .sortWithinPartitions("path", "conv_id")
        .select("conv_id", "turns.role", "turns.text")
    )

    def encode_partition(batches: Batches) -> Iterator[Sequence]:
        trees = _build_trees(batches, chat_tokenizer(vocab_broadcast.value), max_tokens)
        return to_column_batches(map(_Tree.row, trees), _BATCH_ROWS)

    return map_partitions(conversations, encode_partition, _TREE_SCHEMA)


def read_chats(trees: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode each conversation in ``trees`` from the tokens that its last turn attends to.

    Returns ``conv_id``, the ``formatted`` text, the original ``turns`` and ``loss_text``, the unescaped text
    selected by the loss mask.
    """
    vocab_broadcast = broadcast_file(trees.sparkSession, tokenizer_path)

    def decode_partition(batches: Batches) -> Iterator[Sequence]:
        return to_column_batches(
            _decode_conversations(batches, chat_tokenizer(vocab_broadcast.value)),
            _BATCH_ROWS,
        )

    return map_partitions(
        trees.select("input_ids", "loss_mask", "nodes", "conversations"),
        decode_partition,
        _READ_SCHEMA,
    )


@dataclass
class _Node:
    """One turn in a prefix tree. ``position`` is the offset of its first token within its conversations."""

    turn: tuple[str, str]
    ids: np.ndarray
    has_loss: np.ndarray
    number: int = 0
    start: int = 0
    position: int = 0
    parent: int | None = None
    ancestors: tuple[tuple[int, int], ...] = ()
    n_conversations: int = 0

    @property
    def end(self) -> int:
        return self.start + len(self.ids)

    def visible(self) -> tuple[tuple[int, int], ...]:
        """Return the token spans of this turn and its ancestors, merging adjacent spans."""
        if self.ancestors and self.ancestors[-1][1] == self.start:
            return (*self.ancestors[:-1], (self.ancestors[-1][0], self.end))
        return (*self.ancestors, (self.start, self.end))


@dataclass
class _Tree:
    """A prefix tree being built. ``path`` runs from the root to the final node of the last conversation added."""

    nodes: list[_Node] = field(default_factory=list)
    path: list[_Node] = field(default_factory=list)
    conversations: list[tuple[int | None, int]] = field(default_factory=list)

    @property
    def tokens(self) -> int:
        return self.nodes[-1].end if self.nodes else 0

    def shared_turns(self, turns: list[tuple[str, str]]) -> int:
        pairs = enumerate(zip(self.path, turns, strict=False))
        return next(
            (depth for depth, (node, turn) in pairs if node.turn != turn),
            min(len(self.path), len(turns)),
        )

    def add(self, conv_id: int | None, prefix_len: int, suffix: list[_Node]) -> None:
        """Add a conversation made of the first ``prefix_len`` turns of the current path followed by ``suffix``."""
        del self.path[prefix_len:]
        for node in suffix:
            node.number, node.start = len(self.nodes), self.tokens
            if self.path:
                parent = self.path[-1]
                node.parent, node.ancestors = parent.number, parent.visible()
                node.position = parent.position + len(parent.ids)
            self.nodes.append(node)
            self.path.append(node)
        for node in self.path:
            node.n_conversations += 1
        self.conversations.append((conv_id, self.path[-1].number))

    def row(self) -> tuple:
        return (
            np.concatenate([node.ids for node in self.nodes]),
            np.concatenate(
                [
                    node.position + np.arange(len(node.ids), dtype=np.int32)
                    for node in self.nodes
                ]
            ),
            np.concatenate([node.has_loss for node in self.nodes]),
            [
                (
                    node.start,
                    node.end,
                    node.parent,
                    node.n_conversations,
                    node.ancestors,
                )
                for node in self.nodes
            ],
            self.conversations,
        )


def _build_trees(
    batches: Batches, tokenizer: ChatTokenizer, max_tokens: int
) -> Iterator[_Tree]:
    tree = _Tree()
    for batch in batches:
        for conv_id, roles, texts in zip(
            *(column.to_pylist() for column in batch.columns), strict=True
        ):
            turns = list(zip(roles, texts, strict=True))
            prefix_len = tree.shared_turns(turns)
            suffix = [
                _Node(turn, *tokenizer.encode_turn(*turn))
                for turn in turns[prefix_len:]
            ]
            fits_budget = (
                not suffix
                or tree.tokens + sum(len(node.ids) for node in suffix) <= max_tokens
            )
            if tree.nodes and not (
                prefix_len
                and fits_budget
                and len(tree.conversations) < MAX_TREE_CONVERSATIONS
            ):
                yield tree
                prefix = [
                    _Node(node.turn, node.ids, node.has_loss)
                    for node in tree.path[:prefix_len]
                ]
                tree, prefix_len, suffix = _Tree(), 0, prefix + suffix
            tree.add(conv_id, prefix_len, suffix)
    if tree.nodes:
        yield tree


def _decode_conversations(
    batches: Batches, tokenizer: ChatTokenizer
) -> Iterator[tuple]:
    for batch in batches:
        for input_ids, loss_mask, nodes, conversations in zip(
            *batch.columns, strict=True
        ):
            tokens = input_ids.values.to_numpy()
            has_loss = loss_mask.values.to_numpy(zero_copy_only=False)
            for conversation in conversations.as_py():
                last_node = nodes[conversation["node"]].as_py()
                indices = np.concatenate(
                    [
                        np.arange(span["start"], span["end"])
                        for span in (*last_node["ancestors"], last_node)
                    ]
                )
                formatted = tokenizer.decode(tokens[indices])
                loss_text = tokenizer.decode(tokens[indices[has_loss[indices]]])
                yield conversation["conv_id"], formatted, parse_conversation(
                    formatted
                ), unescape(loss_text)
