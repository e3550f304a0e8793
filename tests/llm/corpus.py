"""Small test corpora. All texts are synthetic, including the corrupted ones."""

import random
import re
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caretier.operators.frames import create_local_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\v\f ",
    "one",
    "12 345 !?",
    "  padded\tand\n\nbroken  ",
    "no\u00a0break\u2003em\u3000wide \u0085next\x1cfile",
    "nul\x00byte nul nul\x00",
    "ÉCOLE Straße İstanbul ﬁne e\u0301",
    "漢字かな交じり文、句読点。 😀👩‍👩‍👧 𝒜",
    "▁marks▁▁ <s> </s> <unk> <0x41> <|endoftext|> \ufffd",
    "it's they'll don't ' s 1,000.50 a.b,c...",
    "x" * 20_000,
]

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "size count group shard fingerprint kept keep_id component_id n_shingles start spans position "
    "positions document score scores verdict features labels fold n node point part bitmap ids"
).split()


def split_words(text: str | None) -> list[str]:
    """Split text on ASCII whitespace, treating None as empty."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_words(
    rng: random.Random, num_words: int, vocab_size: int = 5000
) -> list[str]:
    """Generate random words, including some longer than 8 bytes and some longer than 16."""
    word_ids = rng.choices(range(vocab_size), k=num_words)
    return ["wörd" * (word_id % 5) + str(word_id) for word_id in word_ids]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add any missing ``CONFLICTING_COLUMN_NAMES`` as columns and repartition the DataFrame."""
    extra_columns = {
        name: F.lit(name) for name in CONFLICTING_COLUMN_NAMES if name not in df.columns
    }
    return df.withColumns(extra_columns).repartition(3)


def make_documents_df(
    spark: SparkSession, texts: Mapping[int, str | None]
) -> DataFrame:
    """The texts by id, with clashing columns, the last row repeated, and a row without an id."""
    rows = [*texts.items(), *list(texts.items())[-1:], (None, "a row without an id")]
    return with_conflicting_columns(
        create_local_df(spark, rows if texts else [], "doc_id long, text string")
    )


def find_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest id in its connected component."""
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
