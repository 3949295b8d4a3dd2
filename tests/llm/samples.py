"""Synthetic test texts. None are real, including the toxic and the deliberately corrupted ones."""

import os
import random

import duckdb
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayline.llm.tokenizing import DEFAULT_MODEL_FILE
from stayline.operators.bounded import create_literal_df

DOCUMENTS_SCHEMA = "doc_id long, text string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c",
    "x",
    "Two words",
    "  padded  and   spaced \n",
    "nul\0byte and \ufeffmark and \ufffd",
    "no\u00a0break \u2003em ÉCOLE İstanbul",
    "e\u0301 \u0301 🧠 👩\u200d👩\u200d👧 𝔘𝔫𝔦",
    "日本語のテキスト 中文 한국어 العربية",
    "12 34 -- ?!",
    "again " * 40,
]

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    "id",
    "rank",
    "score",
    "fingerprint",
    "root",
    "key",
    "host",
    "shard",
    "content",
    "payload",
    "a.b",
)

SYLLABLES = {
    "aa": ("ka", "mi", "to", "ru", "shi", "no", "ya"),
    "bb": ("sch", "ung", "ber", "eit", "lich", "ö", "ge"),
    "cc": ("ст", "ов", "на", "ли", "пр", "ем", "ко"),
}


def prose(seed: int, n_words: int, lang: str = "aa") -> str:
    """Generate seeded random text in a synthetic language."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 4)))
        for _ in range(n_words)
    )


def make_documents(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """Build a documents DataFrame with list indices as ids, plus columns with conflicting names."""
    return with_conflicting_columns(
        create_literal_df(spark, enumerate(texts), DOCUMENTS_SCHEMA)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns named like the operators' own, to expose column name collisions."""
    return df.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMN_NAMES})


def collect_column_values(df: DataFrame, column) -> list:
    """Collect the values of a column expression, ordered by document id."""
    return [
        value
        for _, value in sorted(
            df.select("doc_id", column).collect(), key=lambda row: row[0]
        )
    ]


def run_corpus_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the documents and embeddings tables in a directory."""
    with duckdb.connect() as connection:
        for name in ("documents", "embeddings"):
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return pa.table(connection.sql(sql))


def count_tokens(texts: list[str | None]) -> list[int]:
    """Count the tokens in each text using the sentencepiece library and the default model."""
    processor = sentencepiece.SentencePieceProcessor(
        f"{os.environ['TOKENIZER_DIR']}/{DEFAULT_MODEL_FILE}"
    )
    return [len(processor.encode(text or "")) for text in texts]
