"""Helpers for loading Hugging Face ``tokenizers`` on executors and caching per-word results."""

import os
from collections.abc import Callable
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from kerbside.llm.worker_memory import kept_for_stage

# Maximum cache entries per Python worker (about 140 bytes each), and the longest word worth caching.
CACHED_WORDS, CACHED_WORD_BYTES = 650_000, 32

_CLOSING_PUNCTUATION = b".,;:!?"
_TO_SPACES = bytes.maketrans(b"\t\n\v\f\r", b"     ")


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"Give the folder that holds {name}, or set TOKENIZER_DIR.")
    return str(Path(folder, name))


def broadcast_file(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast the contents of a vocabulary file (a few megabytes), so executors need no local copy."""
    return spark.sparkContext.broadcast(Path(path).read_text(encoding="utf-8"))


@kept_for_stage
def load_tokenizer(definition: str) -> Tokenizer:
    """Load a tokenizer from its JSON ``definition``, with truncation and padding disabled."""
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def supports_word_caching(tokenizer: Tokenizer) -> bool:
    """Check for a case-insensitive BPE with end-of-word suffixes that drops whitespace and splits off punctuation."""
    if not getattr(tokenizer.model, "end_of_word_suffix", None):
        return False
    text_ids, *part_ids = (
        tokenizer.encode(text, add_special_tokens=False).ids
        for text in ("Up \n\tTO.", "up", "to", ".")
    )
    return text_ids == sum(part_ids, [])


class WordCache(dict[bytes, bytes]):
    """Per-word cache of ``compute`` results, for tokenizers that satisfy :func:`supports_word_caching`.

    A word and its trailing punctuation are looked up separately and the results concatenated. ASCII words are
    lowercased, so that variants of a word share one entry.
    """

    def __init__(self, compute: Callable[[str], bytes]):
        super().__init__()
        self._compute = compute

    def joined(self, texts: list[bytes], for_space: bytes = b"") -> list[bytes]:
        """Concatenate each text's per-word results, replacing each ASCII whitespace character with ``for_space``."""
        words = pc.split_pattern(
            pa.array([text.translate(_TO_SPACES) for text in texts], pa.large_binary()),
            " ",
        )
        encoded = words.flatten().dictionary_encode()
        results = pa.array(
            [self[word] for word in encoded.dictionary.to_numpy(False)],
            pa.large_binary(),
        )
        results_by_text = pa.ListArray.from_arrays(
            words.offsets, results.take(encoded.indices)
        )
        return pc.binary_join(
            results_by_text, pa.scalar(for_space, pa.large_binary())
        ).to_pylist()

    def __missing__(self, word: bytes) -> bytes:
        stem = word.rstrip(_CLOSING_PUNCTUATION)
        if len(stem) < len(word) and stem[-1:].isalpha():
            return self[stem] + self[word[len(stem) :]]
        if word.isalpha() and not word.islower():
            return self[word.lower()]
        if len(word) > CACHED_WORD_BYTES:
            return self._compute(word.decode(errors="replace"))
        if len(self) >= CACHED_WORDS:
            # Frequent words tend to be cached first, so evict the newer half.
            for _ in range(CACHED_WORDS // 2):
                self.popitem()
        result = self[word] = self._compute(word.decode(errors="replace"))
        return result
