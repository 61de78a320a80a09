"""Small test corpora and reference implementations of logic shared by several operators."""

import os
import random
import re
from functools import cache
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

SAMPLE_DIR = f"{os.environ['TEST_DATA_DIR']}/sf0.01"

# Names that collide with the operators' output or intermediate columns.
CONFLICTING_COLUMNS = (
    *(
        "score",
        "Predicted",
        "spans",
        "leaks",
        "row",
        "row_key",
        "computed",
        "results",
        "bits",
    ),
    *(
        "number",
        "count",
        "label",
        "size",
        "draw",
        "start",
        "shard",
        "prompt",
        "n_tokens",
        "a.b",
    ),
)


def generate_text(seed: int, n_words: int, alphabet: str = "aeioutnrslhdm") -> str:
    """Generate reproducible random sentences from the given alphabet."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(n_words)
    )
    return " ".join(word + rng.choice([""] * 12 + [",", ".", ".\n"]) for word in words)


EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n\x0b\x0c\r "),
    (4, "One"),
    (5, "two  Words"),
    (
        6,
        "ÉCOLE école İstanbul Straße 日本語の文 😀😀 a\u00a0b \u2003c \ufeffd \x00 \x1f it's",
    ),
    (7, "a b c a b c a b\na b\n\na b\n \n \n#|<>"),
    (8, generate_text(8, 40_000)),
    (9, "x" * 50_000),
    (10, generate_text(10, 90)),
    (10, generate_text(10, 90)),
    (10, generate_text(11, 70)),
    (None, generate_text(12, 80)),
    (None, None),
    (-5, "12 34"),
]


def make_documents_df(
    spark: SparkSession, rows: list[tuple], **extra_columns: list
) -> DataFrame:
    """Build a DataFrame from (doc_id, text) rows, adding each of the ``CONFLICTING_COLUMNS``."""
    ids, texts = zip(*rows) if rows else ((), ())
    columns = {
        "doc_id": pa.array(ids, pa.int64()),
        "text": pa.array(texts, pa.string()),
    }
    columns |= {
        name: pa.array(values, pa.string()) for name, values in extra_columns.items()
    }
    docs = spark.createDataFrame(pa.table(columns)).repartition(2)
    return docs.select(
        "*", *(F.lit("mine").alias(name) for name in CONFLICTING_COLUMNS)
    )


def make_labels_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build a DataFrame from (doc_id, quality) rows."""
    ids, labels = zip(*rows) if rows else ((), ())
    columns = {
        "doc_id": pa.array(ids, pa.int64()),
        "quality": pa.array(labels, pa.int32()),
    }
    return spark.createDataFrame(pa.table(columns))


@cache
def sample_rows(table: str = "documents") -> list[tuple]:
    """Return the first two columns of a sample table as row tuples."""
    columns = pq.read_table(f"{SAMPLE_DIR}/{table}.parquet").select([0, 1]).to_pydict()
    return list(zip(*columns.values()))


def split_text(text: str | None, lower: bool = False) -> list[str]:
    """Split on ASCII whitespace, optionally lowercasing ASCII letters."""
    text = (
        re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")
        if lower
        else text or ""
    )
    return re.findall(r"[^\x20\x09-\x0D]+", text)


@cache
def tokenizer(name: str = "byte_bpe_50k.json") -> Tokenizer:
    return Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"], name)))


def encode_text(text: str | None) -> list[int]:
    """Return token ids directly from the tokenizer, without appending the EOS token."""
    return tokenizer().encode(text or "", add_special_tokens=False).ids


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
