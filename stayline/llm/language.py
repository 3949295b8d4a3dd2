"""Language identification with span-level labels for mixed-language texts.

A word's script restricts its candidates to the languages written in that script. Character n-grams score the
candidates, and Viterbi decoding assigns a language to each word, with a penalty for every language switch.
The model has a fixed size per language and is broadcast, so inference needs no shuffle.
"""

from collections.abc import Collection, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stayline.llm import batches
from stayline.llm.viterbi import viterbi_decode
from stayline.llm.words import (
    N_SCRIPTS,
    CodePointTable,
    TokenizedWords,
    unicode_alphabet,
)
from stayline.operators.bounded import collect_bounded, create_literal_df
from stayline.operators.ordering import top_n_per_group

UNDETERMINED = "und"
MAX_LANGUAGES = 256
MAX_TEXTS_PER_LANGUAGE = 5_000

NGRAM_ORDERS = 4
BUCKET_BITS = 16
N_BUCKETS = 2**BUCKET_BITS

# Minimum fraction of a language's words that must use a script for the language to be a candidate for that script.
MIN_SCRIPT_SHARE = 0.02

# In natural log units: a language switch costs as much as three words with maximum evidence against a language.
MAX_WORD_EVIDENCE = 5.0
SWITCH_PENALTY = 15.0

MIN_SCORE = 0.3

RESULT_TYPE = "struct<lang: string, score: double, spans: array<struct<start: int, end: int, lang: string>>>"


@dataclass(frozen=True)
class LanguageModel:
    """Log-probabilities by n-gram bucket and language, plus a mask of the languages written in each script."""

    languages: tuple[str, ...]
    log_probabilities: np.ndarray
    is_written_in: np.ndarray

    def word_scores(
        self, words: TokenizedWords, alphabet: CodePointTable
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's log-score per language (at most 0) and whether any language uses its script."""
        letters, offsets = words.letters()
        buckets, word_starts = _hash_ngrams(letters, offsets)
        scores = np.add.reduceat(
            sum(self.log_probabilities.take(bucket_ids, 0) for bucket_ids in buckets),
            word_starts,
        ) / len(buckets)
        candidate_mask = self.is_written_in[alphabet.script[letters[offsets[:-1]]]]
        has_known_script = candidate_mask.any(axis=1)
        scores[~candidate_mask] = -np.inf
        scores[~has_known_script] = 0
        scores -= scores.max(axis=1, keepdims=True)
        np.maximum(scores, -MAX_WORD_EVIDENCE, out=scores, where=candidate_mask)
        return scores.take(words.entry, 0), has_known_script[words.entry]


def fit_language_model(
    docs: DataFrame,
    text: str = "text",
    lang: str = "lang",
    max_texts_per_language: int = MAX_TEXTS_PER_LANGUAGE,
) -> LanguageModel:
    """Fit a model on up to `max_texts_per_language` distinct, untruncated texts per language, sampled by hash.

    Rows with a null language or no letters are ignored, and texts are deduplicated. Empty input produces a model
    with no languages. More than `MAX_LANGUAGES` languages raises an error.
    """
    labelled_df = docs.select(
        F.col(lang).cast("string").alias("lang"), F.col(text).alias("text")
    )
    labelled_df = labelled_df.filter(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
    )
    labelled_df = labelled_df.withColumn("draw", F.xxhash64("text"))
    sampled_hashes_df = top_n_per_group(
        labelled_df.select("lang", "draw").distinct(),
        ["lang"],
        ["draw"],
        max_texts_per_language,
    )
    hash_thresholds = sorted(
        collect_bounded(
            sampled_hashes_df.groupBy("lang").agg(F.max("draw")),
            MAX_LANGUAGES,
            "languages",
        )
    )
    indexed_thresholds = [(*row, index) for index, row in enumerate(hash_thresholds)]
    languages_df = create_literal_df(
        docs.sparkSession,
        indexed_thresholds,
        "lang string, last_draw bigint, language int",
    )
    sample_df = labelled_df.join(F.broadcast(languages_df), "lang").filter(
        F.col("draw") <= F.col("last_draw")
    )
    sample_df = sample_df.select(
        "language", batches.sanitize_text("text").alias("text")
    ).distinct()

    alphabet = unicode_alphabet()
    n_languages = len(hash_thresholds)
    partial_counts_df = sample_df.mapInArrow(
        lambda record_batches: _count_features(record_batches, alphabet, n_languages),
        "cell bigint, n double",
    )
    totals = partial_counts_df.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros((N_BUCKETS + N_SCRIPTS, n_languages))
    counts.flat[totals["cell"].to_numpy()] = totals["n"].to_numpy()

    ngram_probs, script_shares = (
        part / np.maximum(part.sum(axis=0), 1) for part in np.split(counts, [N_BUCKETS])
    )
    # Smooth towards the mean of all languages so that unseen n-grams do not favour low-resource languages.
    smoothed_probs = (
        0.99 * ngram_probs
        + 0.01 * ngram_probs.sum(axis=1, keepdims=True) / max(n_languages, 1)
        + 1e-9
    )
    language_names = tuple(name for name, _ in hash_thresholds)
    return LanguageModel(
        language_names,
        np.log(smoothed_probs).astype(np.float32),
        script_shares >= MIN_SCRIPT_SHARE,
    )


def detect_language(
    spark: SparkSession,
    text: Column | str,
    model: LanguageModel,
    switch_penalty: float = SWITCH_PENALTY,
) -> Column:
    """Return a struct with the text's primary `lang`, a `score` from 0 to 1, and its single-language `spans`.

    Spans are half-open ranges [`start`, `end`) of zero-based code point offsets. A language's score is the fraction of
    the text's letters in its spans, weighted by the model's confidence in each span. Letters in an unknown script are
    merged into the surrounding span and count towards no language. Ties are broken by language name. The result is
    `und`, 0 and no spans if the text is null or has no letters, or if the model has no languages. Each text is
    processed in full, in linear time, using about 45 times its size in Python worker memory.
    """
    broadcast_model = batches.broadcast(spark, (model, unicode_alphabet()))
    slice_bytes = 8 * batches.MAX_SLICE_BYTES // max(len(model.languages), 4)
    return batches.apply_text_kernel(
        text,
        lambda texts: _detect_language_batch(
            texts, *broadcast_model.value, switch_penalty
        ),
        RESULT_TYPE,
        slice_bytes,
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    allowed_languages: Collection[str] | None = None,
    min_score: float = MIN_SCORE,
    text: str = "text",
) -> DataFrame:
    """Keep rows whose primary language is in `allowed_languages` and scores at least `min_score`.

    Rows are returned unchanged, including duplicates. By default all of the model's languages are allowed, which
    drops texts that have no letters or are mostly in unknown scripts.
    """
    prediction = detect_language(docs.sparkSession, text, model)
    is_allowed = prediction["lang"].isin(
        *(model.languages if allowed_languages is None else allowed_languages)
    )
    return docs.filter(is_allowed & (prediction["score"] >= min_score))


def _detect_language_batch(
    texts: pa.Array,
    model: LanguageModel,
    alphabet: CodePointTable,
    switch_penalty: float,
) -> pa.Array:
    words = alphabet.words(texts)
    n_texts = len(texts)
    n_languages = len(model.languages)
    language_names = pa.array([*model.languages, UNDETERMINED])
    if not n_languages or not len(words.row):
        empty_offsets = np.zeros(0, np.int32)
        spans = batches.to_list_array(
            np.zeros(n_texts + 1, int),
            batches.to_struct_array(
                start=empty_offsets, end=empty_offsets, lang=language_names[:0]
            ),
        )
        return batches.to_struct_array(
            lang=pa.repeat(UNDETERMINED, n_texts), score=np.zeros(n_texts), spans=spans
        )

    scores, has_known_script = model.word_scores(words, alphabet)
    n_words = np.bincount(words.row, minlength=n_texts)
    labels = viterbi_decode(scores, n_words, switch_penalty)

    first_word_idx = np.flatnonzero(
        np.diff(words.row * n_languages + labels, prepend=-1)
    )
    last_word_idx = np.append(first_word_idx[1:], len(labels)) - 1
    span_scores = np.add.reduceat(scores, first_word_idx, dtype=np.float64)
    likelihoods = np.exp(span_scores - span_scores.max(axis=1, keepdims=True))
    confidence = likelihoods[
        np.arange(len(first_word_idx)), labels[first_word_idx]
    ] / likelihoods.sum(axis=1)
    weighted_letter_counts = np.zeros((n_texts, n_languages))
    np.add.at(
        weighted_letter_counts,
        (words.row[first_word_idx], labels[first_word_idx]),
        confidence * np.add.reduceat(words.length * has_known_script, first_word_idx),
    )

    spans = batches.to_struct_array(
        start=words.start[first_word_idx].astype(np.int32),
        end=(words.start[last_word_idx] + words.length[last_word_idx]).astype(np.int32),
        lang=language_names.take(labels[first_word_idx]),
    )
    return batches.to_struct_array(
        lang=language_names.take(
            np.where(n_words > 0, weighted_letter_counts.argmax(axis=1), n_languages)
        ),
        score=weighted_letter_counts.max(axis=1)
        / np.maximum(np.bincount(words.row, words.length, n_texts), 1),
        spans=batches.to_list_array(
            np.searchsorted(words.row[first_word_idx], np.arange(n_texts + 1)), spans
        ),
    )


def _hash_ngrams(
    letters: np.ndarray, offsets: np.ndarray
) -> tuple[list[np.ndarray], np.ndarray]:
    """Return, per order, the buckets of the n-grams ending at each letter or word end, plus the word start offsets."""
    symbols = np.insert(letters, offsets[1:], 0)
    hashes = np.ones(len(symbols), np.uint32)
    buckets = []
    for order in range(NGRAM_ORDERS):
        hashes = (hashes + symbols) * np.uint32(0x9E3779B1)
        buckets.append(hashes >> 32 - BUCKET_BITS)
        # Extend each n-gram one symbol to the left, without crossing the word boundary.
        symbols = np.roll(symbols, 1) * (symbols > 0 if order else True)
    return buckets, offsets[:-1] + np.arange(len(offsets) - 1)


def _count_features(
    record_batches: Iterator[pa.RecordBatch], alphabet: CodePointTable, n_languages: int
) -> Iterator[pa.RecordBatch]:
    """Yield one partition's n-gram and per-script word counts as nonzero cells of a feature-by-language matrix."""
    counts = np.zeros((N_BUCKETS + N_SCRIPTS, n_languages))
    for batch in record_batches:
        language_ids = batch["language"].to_numpy()
        for language_id in np.unique(language_ids):
            texts = batch["text"].filter(language_ids == language_id)
            for text_slice in batches.iter_text_slices(texts):
                words = alphabet.words(texts[text_slice])
                letters, offsets = words.letters()
                word_counts = np.bincount(words.entry)
                for bucket_ids in _hash_ngrams(letters, offsets)[0]:
                    counts[:N_BUCKETS, language_id] += np.bincount(
                        bucket_ids,
                        np.repeat(word_counts, np.diff(offsets) + 1),
                        N_BUCKETS,
                    )
                counts[N_BUCKETS:, language_id] += np.bincount(
                    alphabet.script[letters[offsets[:-1]]], word_counts, N_SCRIPTS
                )
    nonzero_indices = np.flatnonzero(counts)
    yield pa.record_batch({"cell": nonzero_indices, "n": counts.flat[nonzero_indices]})
