"""Small test corpora. All texts, hosts and insults in these tests are synthetic."""

import random
import re
import string

import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tensortables.sources.storage import create_small_dataframe

EDGE_CASE_TEXTS = [None, "", " \t\n", "one", "One", "Straße É é\u00a0x \x00"]
EDGE_CASE_TEXTS += ["a" * 70_000, "la " * 40_000]

# Column names that the operators use internally.
CLASHING_NAMES = (
    "block bucket component_id draw epoch group host keep language n n_tokens n_words path "
    "query_block rule score shard shingle threshold token toxic verdict weight"
).split()

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words_of(text: str | None, word: str = r"[^\x20\x09-\x0D]+") -> list[str]:
    return re.findall(word, (text or "").translate(_LOWER))


def generate_text(
    seed: int, n_words: int, vocab_size: int = 3000, stem: str = "w"
) -> str:
    """Generate text with Zipf-like word frequencies."""
    rng = random.Random(seed)
    return " ".join(f"{stem}{int(vocab_size ** rng.random())}" for _ in range(n_words))


def table(spark, rows, schema: str) -> DataFrame:
    """Create a three-partition DataFrame with extra columns to expose name collisions."""
    df = create_small_dataframe(spark, rows, schema).repartition(3)
    extra_columns = {
        name: F.lit("clash") for name in CLASHING_NAMES if name not in df.columns
    }
    return df.withColumns(extra_columns)


def documents(spark, rows) -> DataFrame:
    return table(spark, rows, "doc_id bigint, text string")


def read_stored_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()
