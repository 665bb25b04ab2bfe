"""Small synthetic corpora for the tests."""

import random
from collections.abc import Sequence
from functools import cache

import duckdb
import numpy as np
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from cardsift.llm.tokenizer import tokenizer_path
from cardsift.operators.rows import create_small_df

FUNCTION_WORDS = {
    "en": "the of and to a in is that it for".split(),
    "de": "der die und in den von zu das mit im".split(),
}
_SYLLABLES = "ka lo mi ren tu sha ver on is al po dé qu ing st".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\t\r\v\f ",
    "One",
    "a a a a a a a a a a a a",
    "same line\n\nsame line\n \n \nsame line\r",
    "nbsp\u00a0and\u2003wide  spaces ,\x00 <|endoftext|> ΟΔΟΣ İ e\u0301 😀 日本語 #*$%&|<>",
    "x" * 30_000,
]


def prose(seed: int, words: int = 120, lang: str = "en") -> str:
    """Generate sentences that mix pseudowords with real function words."""
    rng, parts = random.Random(seed), []
    for _ in range(words):
        pseudoword = "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))
        word = rng.choice(FUNCTION_WORDS[lang]) if rng.random() < 0.35 else pseudoword
        word = word.capitalize() if not parts or "." in parts[-1] else word
        parts.append(word + rng.choices([" ", ", ", ". ", ".\n"], [40, 3, 3, 1])[0])
    return "".join(parts).strip()


def junk(seed: int) -> str:
    """Generate low-quality text with one of four defects: excess symbols, all caps, keyword lists or repeated words."""
    words = prose(seed).split()
    return [
        " ".join(f"{word}$$$" for word in words),
        " ".join(f"{word.upper()}!!" for word in words),
        " | ".join(word for word in words if len(word) > 4),
        " ".join(word for word in words[:4] for _ in range(30)),
    ][seed % 4]


def replace_words(text: str, num_edits: int, seed: int) -> str:
    """Replace ``num_edits`` randomly chosen words in ``text``."""
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


def edge_case_rows() -> list[tuple]:
    """Return rows covering edge-case texts, a very long text, a duplicate row, an ID collision and null IDs."""
    rows = list(enumerate([*EDGE_CASE_TEXTS, prose(-1, 30_000)], 9_000))
    return [
        *rows,
        *[(9_100, prose(9_100))] * 2,
        (9_100, prose(9_101)),
        (None, prose(9_102)),
        (None, None),
    ]


def documents(
    spark: SparkSession, rows: Sequence[tuple], clashing: Sequence[str] = ()
) -> DataFrame:
    """Build a three-partition DataFrame from ``(doc_id, text[, lang])`` rows, adding the columns in ``clashing``."""
    df = create_small_df(
        spark,
        [(*row, "en")[:3] for row in rows],
        "doc_id bigint, text string, lang string",
    )
    return df.selectExpr(
        "*", *(f"'extra' AS `{name}`" for name in clashing)
    ).repartition(3)


def token_ids(file_name: str, text: str | None) -> list[int]:
    """Encode the full text with the ``tokenizers`` library and append the EOS token ID."""
    return [*_tokenizer(file_name).encode(text or "", add_special_tokens=False).ids, 0]


def unpacked(ids: bytes) -> list[int]:
    """Unpack little-endian uint32 token IDs into a list."""
    return np.frombuffer(ids, "<u4").tolist()


def query_duckdb(df: DataFrame, sql: str) -> list[tuple]:
    """Run ``sql`` in DuckDB with ``df`` registered as ``documents`` and return the rows."""
    with duckdb.connect() as connection:
        return connection.register("documents", df.toArrow()).sql(sql).fetchall()


@cache
def _tokenizer(file_name: str) -> Tokenizer:
    tokenizer = Tokenizer.from_file(tokenizer_path(file_name))
    tokenizer.encode_special_tokens = True
    return tokenizer
