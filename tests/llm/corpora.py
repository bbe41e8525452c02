"""Helpers for building small test corpora. All words and texts are synthetic."""

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c",
    "one",
    "one",
    " padded  twice \n\n and\ttabbed ",
    "No break   spaces   and\x1cseparators\x85here",
    "it's 3 o'clock, we'll see — ÉTÉ été 日本語のテキスト 🙂🙂 é",
    "<s> </s> <unk> <|endoftext|> ▁ marks▁ ▁▁inside",
    "zero\x00byte \x00 12345 67.8% ...",
]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_words(
    seed: int, num_words: int, syllables: str = "ka lo mi ru sen ta vo pel di an"
) -> list[str]:
    """Generate ``num_words`` random words of one to five syllables each."""
    rng = random.Random(seed)
    syllable_list = syllables.split()
    return [
        "".join(rng.choices(syllable_list, k=rng.randint(1, 5)))
        for _ in range(num_words)
    ]


def replace_random_words(words: list[str], num_edits: int, seed: int) -> str:
    """Replace ``num_edits`` randomly chosen words and return the space-joined text."""
    rng, result = random.Random(seed), list(words)
    for i in rng.sample(range(len(words)), num_edits):
        result[i] = f"edit{rng.getrandbits(40)}"
    return " ".join(result)


def create_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return spark.createDataFrame(list(rows), "doc_id bigint, text string")


def add_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add constant columns with the given names, plus one whose name requires quoting."""
    return df.withColumns({name: F.lit("mine") for name in (*names, "odd.name")})
