"""Small test corpora. All texts are synthetic."""

import random
import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from flightlake.llm.batches import arrow_schema, rows_to_batch

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "digest salt row node key size count unit copies copy place identity found keep_id group_size signature spans "
    "score ids partition language weight content payload original url_key tag odd.name"
).split()

# Null, empty, blank and short texts, a tie, a duplicate row and a null ID.
EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\n\x0b\x0c\r"),
    (9004, "one"),
    (9005, "One"),
    (9006, " two\xa0words  here\n"),
    (9007, "said twice"),
    (9007, "said twice"),
    (None, "no id at all"),
    (-5, "ÉCOLE école 数据 🙂"),
]


def generate_text(seed: int, num_words: int, vocabulary: int = 5000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{int(vocabulary ** rng.random())}" for _ in range(num_words))


def edited(text: str, seed: int, num_edits: int) -> str:
    rng, tokens = random.Random(seed), text.split()
    for i in range(num_edits):
        tokens[rng.randrange(len(tokens))] = f"edit{seed}x{i}"
    return " ".join(tokens)


def words(text: str | None) -> list[str]:
    return re.findall(
        r"[^ \t-\r]+", re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )


def table(
    spark: SparkSession, rows: list[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    """Create a DataFrame with up to three partitions and extra columns that expose name collisions."""
    df = spark.createDataFrame(
        pa.table(rows_to_batch(rows, arrow_schema(schema))), schema
    ).coalesce(3)
    return df.select("*", *(lit("extra").alias(name) for name in CONFLICTING_COLUMNS))
