"""Synthetic test corpora and helpers. All texts are synthetic, including the abusive ones."""

import random
import re
import string
import struct
import zlib
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

type Document = tuple[int | None, str | None]

_SYLLABLES = "an ber cho dé el fa gu hin ir jo ka lü mo ne ol pa qui ra ßo tu ve wi ño 文".split()
_LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

# Column names that collide with the operators' output and intermediate columns, or that need escaping.
CLASHING_COLUMNS = (
    *"row others found measured judged score predicted kept spans kept_bytes n_words passages contaminated".split(),
    *"label count digest item length block size key value _salt _right_doc_id c0".split(),
    "with.dot and `quote`",
)


def generate_text(rng: random.Random, num_words: int) -> str:
    """Generate sentences of synthetic words mixed with English stop words."""

    def generate_word() -> str:
        if rng.random() < 0.25:
            return rng.choice(["the", "of", "and", "to", "in"])
        return "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4)))

    return "".join(
        generate_word() + rng.choices([" ", ", ", ". ", ".\n"], [20, 2, 2, 1])[0]
        for _ in range(num_words)
    ).strip()


def replace_random_words(rng: random.Random, text: str, num_replacements: int) -> str:
    """Replace randomly chosen words with unique tokens that appear in no other text."""
    words = text.split(" ")
    for i in rng.sample(range(len(words)), num_replacements):
        words[i] = f"x{rng.getrandbits(40):x}"
    return " ".join(words)


def make_edge_case_documents() -> list[Document]:
    """Build rows with nulls, empty and very long texts, repeated IDs, exact and near duplicates and shared passages."""
    rng = random.Random(7)
    originals = [generate_text(rng, rng.randint(20, 300)) for _ in range(30)]
    footer = generate_text(rng, 60)
    texts = [
        *originals,
        *originals[:5],
        *(
            replace_random_words(rng, text, rng.randint(1, 6))
            for text in originals[3:18]
        ),
        *(f"{generate_text(rng, rng.randint(1, 40))}\n{footer}" for _ in range(20)),
        *(
            None,
            None,
            "",
            "",
            " \t\r\n\x0b\x0c",
            "one",
            "One",
            "one two",
            "ONE  two",
            "one two three",
        ),
        *("\x00", "a\x00 b"),
        *(
            "a" * 49,
            "a" * 50,
            "a" * 3000,
            "ab" * 400,
            "é" * 70,
            "xé" * 40 + "è",
            "xé" * 40 + "é",
            "ha " * 500,
        ),
        "It's <|endoftext|>, isn't it?! 12.5 km… İstanbul ΟΔΟΣ. J̌ é ́ 😀. end\x85",
        "- one...\n- two…  \n* three\n- one...\n\n \n- one...\r\n",
        generate_text(rng, 20_000) + originals[20],
    ]
    rng.shuffle(texts)
    rows = [(3 * i - 40, text) for i, text in enumerate(texts)]
    return [
        *rows,
        *rows[:4],
        (rows[5][0], originals[25]),
        (None, originals[26]),
        (None, None),
        (2**62, footer),
    ]


def frame(spark: SparkSession, rows: Iterable[Document]) -> DataFrame:
    """Create a documents DataFrame with at most three partitions."""
    return spark.createDataFrame(list(rows), "doc_id bigint, text string").coalesce(3)


def with_clashing_columns(docs: DataFrame) -> DataFrame:
    """Add every column in `CLASHING_COLUMNS`, each with its own name as a literal value."""
    return docs.select("*", *(F.lit(name).alias(name) for name in CLASHING_COLUMNS))


def lower(text: str | None) -> str:
    """Lowercase ASCII letters only, treating null as an empty string."""
    return (text or "").translate(_LOWER_CASE)


def split(text: str | None) -> list[str]:
    """Split the text on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def checksum(token_ids: Sequence[int]) -> int:
    """Return the CRC-32 of the token IDs, packed as little-endian unsigned 32-bit integers."""
    return zlib.crc32(struct.pack(f"<{len(token_ids)}I", *token_ids))
