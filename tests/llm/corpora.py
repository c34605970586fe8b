"""Small test corpora. All words and texts are synthetic."""

from collections.abc import Iterable
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.rows import create_df

SCHEMA = "doc_id bigint, text string"

_SYLLABLES = (
    "ka",
    "lo",
    "mir",
    "en",
    "stu",
    "vé",
    "ob",
    "ra",
    "ni",
    "zu",
    "pe",
    "gösh",
)

# Edge cases for splitting, decoding and counting.
EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n\v\f ",
    "one",
    "  Two joined   words\x1c\x85 ",
    "\x00 nul \x00",
    "İstanbul ΟΔΟΣ Straße étude 漢字 \U0001f68c",
    "it's <|endoftext|> WE'LL see... 1,024!",
    "x" * 20_000,
)


def words(rng: Random, count: int) -> list[str]:
    """Generate ``count`` words of one to four syllables. Shorter words recur more often."""
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def generate_text(rng: Random, count: int) -> str:
    """Generate a text of ``count`` words with some punctuation, capitals and line breaks."""
    formatted_words = (
        rng.choice([word, word, word, word.title(), f"{word},", f"{word}."])
        for word in words(rng, count)
    )
    return "".join(word + rng.choice("        \n") for word in formatted_words).strip()


def replace_random_words(rng: Random, text: str, n_edits: int) -> str:
    """Return ``text`` after ``n_edits`` random word replacements."""
    parts = text.split(" ")
    for word in words(rng, n_edits):
        parts[rng.randrange(len(parts))] = word
    return " ".join(parts)


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a three-partition DataFrame of ``texts``, with ``doc_id`` starting at 0."""
    return create_df(spark, enumerate(texts), SCHEMA).repartition(3, "doc_id")


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns to ``df`` whose names collide with an operator's internal columns."""
    return df.withColumns({name: lit("extra") for name in (*names, "odd.name")})
