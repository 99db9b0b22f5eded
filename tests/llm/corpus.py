"""Small synthetic corpora and reference implementations for testing the operators."""

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import create_df

DOCUMENTS_SCHEMA = "doc_id bigint, text string, lang string, source string"

# Syllables for three synthetic test languages.
SYLLABLES = {
    "aa": ["ka", "lo", "mi", "na", "to", "su", "ri", "pe"],
    "bb": ["sch", "ung", "ber", "ein", "keit", "zu", "ö", "ß"],
    "cc": ["жи", "ло", "ва", "ны", "ст", "ре", "ко", "да"],
}

# Column names the operators use internally, for testing name collisions.
CLASHING_COLUMNS = """
    digest claim winner place doc row size range target taken position text_hash guess score lang_pred held_out toxic
    spans start end owner bucket node key cell item copies count length offset piece votes root order dotted.name
""".split()


def generate_text(seed: object, num_words: int, lang: str = "aa") -> str:
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 4)))
        for _ in range(num_words)
    )


def apply_random_edits(text: str, num_edits: int, seed: object) -> str:
    rng = random.Random(str(seed))
    words = text.split(" ")
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"new{rng.randrange(10**6)}"
    return " ".join(words)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(F.lit("extra").alias(name) for name in CLASHING_COLUMNS))


def create_documents_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame of ``(doc_id, text[, lang[, source]])`` rows in three partitions, with clashing columns."""
    padded = [(*row, *[None] * (4 - len(row))) for row in rows]
    return with_clashing_columns(create_df(spark, DOCUMENTS_SCHEMA, padded).coalesce(3))


def reference_connected_components(
    ids: Sequence[int | None], edges: Iterable[tuple[int, int]]
) -> list[tuple]:
    """Return each node's ID, the minimum ID in its component and its degree. Edges are pairs of row indices."""
    components = [{node} for node in range(len(ids))]
    degrees = [0] * len(ids)
    for left, right in edges:
        degrees[left] += 1
        degrees[right] += 1
        if components[left] is not components[right]:
            for node in (merged := components[left] | components[right]):
                components[node] = merged
    min_ids = [
        min((ids[node] for node in nodes if ids[node] is not None), default=None)
        for nodes in components
    ]
    return list(zip(ids, min_ids, degrees))
