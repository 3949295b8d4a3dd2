"""Queries that apply each corpus operator to a full table in a directory of `<name>.parquet` tables."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayline.llm import (
    known_licences,
    language,
    licences,
    merkle,
    negatives,
    packing,
    quality,
    simhash,
    top_k,
    toxicity,
    url_filters,
    warc,
)
from stayline.llm.syncmers import extract_anchors
from stayline.llm.tokenizing import Tokenizer
from stayline.llm.vectors import quantize
from stayline.sources.scratch import create_scratch_folder
from stayline.sources.tables import spread
from stayline.sources.workspace import Workspace

URL_RULES = (
    "allow com/",
    "block example.com/en/",
    "allow www.example.com/en/",
    "block net/es/",
    "block net/fr/",
)

# DuckDB reference query for `url_verdicts`. Evaluates every rule against every page.
URL_VERDICTS_SQL = f"""
WITH rules AS (
    SELECT split_part(line, ' ', 1) AS verdict, split_part(line, ' ', 2) AS rule, split_part(rule, '/', 1) AS domain
    FROM unnest({list(URL_RULES)}) AS lines(line)
), urls AS (
    SELECT page_id,
        translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, host, path, arg_max(rule, length(rule)) AS rule,
    coalesce(arg_max(verdict, length(rule)), 'allow') AS verdict
FROM urls LEFT JOIN rules ON ends_with('.' || host, '.' || domain) AND starts_with(domain || path, rule)
GROUP BY page_id, host, path
"""

QUERY_STRIDE = 50
N_NEIGHBOURS = 5
N_LANGUAGE_FOLDS = 5
ANCHOR_STRIDE = 100
QUALITY_METRICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)

# Below this many documents per task, model initialization takes longer than processing the texts.
MIN_TASK_DOCUMENTS = 1_000


def read_corpus_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    """Read the `documents`, `labels`, `embeddings` or `pages` table."""
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def read_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read `documents`, partitioned so that per-word processing uses all cores even if the input is a single split."""
    return spread(read_corpus_table(spark, sf_dir, "documents"), MIN_TASK_DOCUMENTS)


def archived_pages(
    spark: SparkSession, sf_dir: str, archives: str | None = None
) -> DataFrame:
    """Write each page as a WARC response or revisit record, then read the archives back and list their contents."""
    archive_dir = archives or create_scratch_folder(spark, "archives")
    warc.write_warc(
        warc.pages_to_records(read_corpus_table(spark, sf_dir, "pages")), archive_dir
    )
    return warc.build_page_inventory(
        warc.read_warc(spark, archive_dir, where=warc.IS_PAGE_PREDICATE)
    )


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the five nearest neighbours of every 50th embedding by quantized inner product, excluding itself."""
    embeddings = read_corpus_table(spark, sf_dir, "embeddings")
    vectors = embeddings.select("vec_id", quantize("embedding").alias("vector"))
    return top_k.search_top_k(
        vectors.filter(F.col("vec_id") % QUERY_STRIDE == 0), vectors, N_NEIGHBOURS
    )


def document_tokens(
    spark: SparkSession, sf_dir: str, model_path: str | None = None
) -> DataFrame:
    """Return the token ids of each document."""
    tokens = Tokenizer.load(spark, model_path).encode("text")
    return read_documents(spark, sf_dir).select("doc_id", tokens.alias("tokens"))


def token_digests(
    spark: SparkSession, sf_dir: str, model_path: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of the token ids and decoded text."""
    round_trip = Tokenizer.load(spark, model_path).round_trip("text").alias("coded")
    documents = read_documents(spark, sf_dir).select("doc_id", round_trip)
    return documents.select(
        "doc_id",
        F.size("coded.ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("coded.ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("coded.decoded", 256).alias("decoded_sha256"),
    )


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language and language spans with a model trained without the 20% `held_out` fold."""
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % N_LANGUAGE_FOLDS == 0
    documents = read_documents(spark, sf_dir)
    prediction = language.detect_language(
        spark, "text", language.fit_language_model(documents.filter(~is_held_out))
    )
    labelled = documents.select(
        "doc_id", is_held_out.alias("held_out"), prediction.alias("found")
    )
    return labelled.select(
        "doc_id",
        "held_out",
        F.col("found.lang").alias("lang_pred"),
        "found.score",
        "found.spans",
    )


def packed_sequences(
    spark: SparkSession,
    sf_dir: str,
    model_path: str | None = None,
    capacity: int = packing.DEFAULT_CAPACITY,
) -> DataFrame:
    """Plan sequence packing for all documents so that no sequence repeats a source or near-duplicate cluster."""
    doc_stats = packing.compute_document_stats(
        read_documents(spark, sf_dir), Tokenizer.load(spark, model_path)
    )
    clustered = simhash.with_component_ids(
        doc_stats.select("doc_id", "source", "n_tokens", "fingerprint")
    )
    return packing.pack_documents(
        clustered, "n_tokens", capacity, cluster="component_id"
    )


def training_sequences(
    spark: SparkSession,
    sf_dir: str,
    model_path: str | None = None,
    capacity: int = packing.DEFAULT_CAPACITY,
) -> DataFrame:
    """Tokenize all documents and pack the token ids so that no sequence repeats a source or text."""
    documents = read_documents(spark, sf_dir)
    tokenizer = Tokenizer.load(spark, model_path)
    return packing.pack_sequences(
        documents, tokenizer.encode("text"), capacity, cluster=F.xxhash64("text")
    )


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SimHash in hexadecimal and the smallest id in its near-duplicate cluster."""
    clusters = simhash.find_near_duplicates(read_documents(spark, sf_dir))
    return clusters.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's toxicity flag, overall probability (`score`) and per-category probabilities."""
    documents = read_documents(spark, sf_dir)
    chain = toxicity.fit_toxicity_chain(
        documents, read_corpus_table(spark, sf_dir, "labels")
    )
    *per_category, overall = (
        F.col("p")[name].alias(f"p_{name}") for name in chain.categories
    )
    scored = documents.select("doc_id", toxicity.score(spark, "text", chain).alias("p"))
    return scored.select(
        "doc_id",
        toxicity.is_toxic(overall).alias("is_toxic"),
        overall.alias("score"),
        *per_category,
    )


def document_licences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Detect known licences in each document, either as its full text or as a mention within a line."""
    return licences.detect_licences(
        read_documents(spark, sf_dir), known_licences.load_builtin_licences(spark)
    )


def document_anchors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the positions and hashes of each document's closed syncmers."""
    return read_documents(spark, sf_dir).select(
        "doc_id", extract_anchors("text").alias("anchors")
    )


def url_verdicts(
    spark: SparkSession, sf_dir: str, rules: Iterable[str] = URL_RULES
) -> DataFrame:
    """Allow or block each page by the longest matching URL rule, keeping any credentials and port in the host."""
    pages = read_corpus_table(spark, sf_dir, "pages")
    return url_filters.apply_url_rules(
        pages, map(url_filters.UrlRule.parse, rules), bare_hosts=False
    )


def filtered_urls(spark: SparkSession, sf_dir: str, rules: Iterable[str]) -> DataFrame:
    """Allow or block each page by the longest matching URL rule, ignoring any credentials and port."""
    return url_filters.apply_url_rules(
        read_corpus_table(spark, sf_dir, "pages"), map(url_filters.UrlRule.parse, rules)
    )


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's basic metrics, whether it is too short or repetitive, and whether it passes all rules."""
    documents = read_documents(spark, sf_dir)
    evaluated = quality.RuleCascade.calibrate(
        documents, reported=QUALITY_METRICS
    ).judge(documents)
    base_failed = quality.TOO_SHORT.rejects(evaluated) | quality.REPEATED_WORDS.rejects(
        evaluated
    )
    return evaluated.select(
        "doc_id", *QUALITY_METRICS, base_failed.alias("base_failed"), "kept"
    )


def document_proofs(spark: SparkSession, sf_dir: str, manifest: str) -> DataFrame:
    """Build and save a Merkle manifest of the documents, and return each document's inclusion proof."""
    merkle_manifest = merkle.Manifest.build(
        read_corpus_table(spark, sf_dir, "documents")
    )
    merkle_manifest.save(Workspace(spark, manifest))
    return merkle_manifest.proofs()


def verified_documents(spark: SparkSession, sf_dir: str, manifest: str) -> DataFrame:
    """Verify each document against a saved Merkle manifest."""
    merkle_manifest = merkle.Manifest.load(Workspace(spark, manifest))
    return merkle_manifest.verify(read_corpus_table(spark, sf_dir, "documents")).drop(
        "proof"
    )


def hard_negatives(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top five positives for every 100th embedding, each with ten hard negatives."""
    return embedding_triplets(read_corpus_table(spark, sf_dir, "embeddings"))


def embedding_triplets(embeddings: DataFrame) -> DataFrame:
    """Compute `hard_negatives` for any (vec_id, embedding, label) DataFrame, scoring on quantized vectors."""
    vectors = embeddings.select(
        "vec_id", quantize("embedding").alias("vector"), "label"
    )
    return negatives.mine_hard_negatives(
        vectors.filter(F.col("vec_id") % ANCHOR_STRIDE == 0), vectors
    )
