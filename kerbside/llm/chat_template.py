"""Chat template and tokenizer. A turn consists of ``<|im_start|>``, the role, a newline, the text and ``<|im_end|>``.

In roles and texts, backslashes are doubled and ``<|`` is escaped as ``<\\|``, so content cannot be mistaken for a
special token and escaping is reversible. Newlines in a role are escaped as a backslash followed by ``n``.
"""

import base64
import re
from functools import lru_cache

import numpy as np
import tiktoken

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"
LOSS_ROLE = "assistant"

# Pre-tokenization pattern used by GPT-2 style byte-level BPE.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Split the text at long whitespace or non-whitespace runs to limit the pre-tokenizer's stack usage.
_LONG_RUN = re.compile(r"(\s{10000}|(?<!\S)\S{10000,})")
_TURN = re.compile(
    f"{re.escape(TURN_START)}([^\n]*)\n(.*?){re.escape(TURN_END)}", re.DOTALL
)
_ESCAPED = re.compile(r"\\(.)")


def escape(text: str) -> str:
    """Escape backslashes and special token prefixes in ``text``."""
    return text.replace("\\", "\\\\").replace("<|", "<\\|")


def unescape(text: str) -> str:
    """Restore an escaped role or text to its original form."""
    return _ESCAPED.sub(lambda match: "\n" if match[1] == "n" else match[1], text)


def parse_conversation(formatted: str) -> list[tuple[str, str]]:
    """Parse a formatted conversation into unescaped (role, text) pairs."""
    return [(unescape(role), unescape(text)) for role, text in _TURN.findall(formatted)]


class ChatTokenizer:
    """A byte-level BPE from the text of a tiktoken rank file, with the two next free ids for the markers."""

    def __init__(self, rank_file: str):
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(str.split, rank_file.splitlines())
        }
        self.start_id = max(ranks.values()) + 1
        self.end_id = max(ranks.values()) + 2
        special_tokens = {TURN_START: self.start_id, TURN_END: self.end_id}
        self._encoding = tiktoken.Encoding(
            "chat",
            pat_str=SPLIT_PATTERN,
            mergeable_ranks=ranks,
            special_tokens=special_tokens,
        )

    def encode_turn(self, role: str, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return a turn's token ids and loss mask. The text is encoded separately so the mask covers it exactly."""
        header = [
            self.start_id,
            *self._encode(escape(role).replace("\n", "\\n") + "\n"),
        ]
        token_ids = np.array(
            [*header, *self._encode(escape(text)), self.end_id], np.int32
        )
        loss_mask = np.zeros(len(token_ids), bool)
        loss_mask[len(header) : -1] = role == LOSS_ROLE
        return token_ids, loss_mask

    def decode(self, token_ids: np.ndarray) -> str:
        """Decode the token ids of complete turns or complete texts into formatted text."""
        return self._encoding.decode(token_ids.tolist())

    def _encode(self, text: str) -> list[int]:
        return [
            token
            for chunk in _LONG_RUN.split(text)
            for token in self._encoding.encode_ordinary(chunk)
        ]


@lru_cache(maxsize=1)
def chat_tokenizer(rank_file: str) -> ChatTokenizer:
    """Return a tokenizer, cached per Python worker."""
    return ChatTokenizer(rank_file)
