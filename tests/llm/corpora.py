"""Small test corpora. All texts are synthetic."""

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from runprism.llm.tables import SCHEMAS

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "\n\n",
    "x",
    "12 345 !!!",
    "naïve 東京 🙂 İǅ a b\x1cc\x85d",
    "a\x00 a",
]

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMN_NAMES = """anchor band block bucket component count decoded draw dropped epoch fields host kept kept_row key
    lang_pred limits lines n_lines n_words offset pass_no paths place plan position quality rank rate repeats root
    score slot start ticket token_ids turn v vector word words _fact_key a.b
    a_ids audit cost digest edit fault groups origin row_id spans starts step text_hash winner""".split()


def make_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a documents DataFrame from `(doc_id, text)` tuples with optional trailing language and source."""
    filled_rows = ((*row, *("en", "web")[len(row) - 2 :]) for row in rows)
    return spark.createDataFrame(
        [(*row, len(row[1] or "")) for row in filled_rows], SCHEMAS["documents"]
    ).coalesce(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*",
        *(
            lit("extra").alias(name)
            for name in CONFLICTING_COLUMN_NAMES
            if name not in df.columns
        ),
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_words(
    rng: random.Random, count: int, vocabulary: int = 100_000
) -> list[str]:
    return [f"w{rng.randrange(vocabulary)}" for _ in range(count)]


def apply_random_edits(
    rng: random.Random, words: list[str], num_edits: int, vocabulary: int = 100_000
) -> list[str]:
    """Return a copy of `words` after `num_edits` edits, each replacing one word with zero to two random words."""
    words = list(words)
    for _ in range(num_edits):
        index = rng.randrange(len(words))
        words[index : index + 1] = random_words(rng, rng.randrange(3), vocabulary)
    return words


def prose(
    rng: random.Random,
    num_words: int,
    syllables: str = "ta re mi so lu ven dor pa ki nel ost ra",
) -> str:
    """Generate text from random pseudo-words, with punctuation and line breaks."""
    syllable_list = syllables.split()
    separators = rng.choices([" ", ", ", ". ", ".\n"], [30, 3, 2, 1], k=num_words)
    return "".join(
        "".join(rng.choices(syllable_list, k=rng.randint(1, 4))) + separator
        for separator in separators
    ).strip()


def collect_by_id(df: DataFrame, *columns: str) -> dict:
    rows = df.select("doc_id", *columns).collect()
    assert len({row[0] for row in rows}) == len(rows)
    return {row[0]: row[1] if len(columns) == 1 else tuple(row[1:]) for row in rows}
