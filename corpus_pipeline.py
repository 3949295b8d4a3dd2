"""Preprocess raw documents into a packing plan: toxicity filter, language filter, near-deduplication, packing.

Each stage consumes the full output of the previous one. Its result is checkpointed as Parquet on shared storage and
read back, so losing an executor only recomputes that executor's tasks. The filtering stages preserve the input
schema, and an empty input produces an empty result.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayline.llm import language, packing, simhash, toxicity
from stayline.llm.queries import read_corpus_table, read_documents
from stayline.llm.tokenizing import Tokenizer
from stayline.sources.workspace import Workspace


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a toxicity model fitted on the labelled data in `sf_dir`. Null text counts as empty."""
    labelled_tables = [
        read_corpus_table(spark, sf_dir, name) for name in ("documents", "labels")
    ]
    return toxicity.drop_toxic(docs, toxicity.fit_toxicity_chain(*labelled_tables))


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents whose detected language occurs in `sf_dir`, ignoring `lang`. Texts without letters are dropped."""
    return language.filter_by_language(
        docs, language.fit_language_model(read_corpus_table(spark, sf_dir, "documents"))
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster, and deduplicate repeated rows."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each chunk of a document's tokens to a position in a sequence, with no source repeated in a sequence.

    Documents with the same minimum shingle hash are also separated, which covers most remaining near-duplicates.
    """
    return packing.pack_documents(
        packing.compute_document_stats(docs, Tokenizer.load(spark)),
        "n_tokens",
        cluster="least_hash",
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", remove_near_duplicates),
    ("best_fit_packing", pack_sequences),
]


def run(
    spark: SparkSession, sf_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`. Stage outputs are persisted in `workspace`, if given."""
    workspace = workspace or Workspace.temporary(spark, "corpus")
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = workspace.write(name, stage(spark, docs, sf_dir))
    return docs
