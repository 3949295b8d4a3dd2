"""Toxicity scoring with a classifier chain.

The chain has one logistic regression model per category. Each model's features are the terms of a text and the
probabilities of all earlier categories. Training uses out-of-fold probabilities, so their weights reflect how well
they generalize to unseen texts.

Everything is learned from the labels, in whichever languages they cover; there are no predefined word lists. The chain
therefore cannot detect types of abuse missing from the training data, or recognize harmless uses of a word that only
appears there abusively.

Spark draws a bounded sample of labelled texts, counts their terms and selects those associated with a label. The small
models are then fitted on the resulting table. Scoring broadcasts the chain and needs no shuffle.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stayline.errors import SourceError
from stayline.llm import batches
from stayline.llm.chains import SparseMatrix, fit_classifier_chain, sigmoid
from stayline.llm.terms import MAX_TERMS, Vocabulary, select_discriminative_terms
from stayline.llm.words import unicode_alphabet
from stayline.sources.scratch import checkpoint

CATEGORIES = (*(f"kind_{number}" for number in range(1, 7)), "toxic")

MAX_EXAMPLES = 20_000
N_FOLDS = 5
THRESHOLD = 0.5

# Minimum number of toxic texts needed to infer a category, and for a term to receive its category's shared weight.
MIN_KIND_EXAMPLES = 3
MIN_SHARING_EXAMPLES = 20


@dataclass(frozen=True)
class ToxicityChain:
    """A fitted classifier chain.

    A category's log-odds are its intercept plus a weighted sum of the term features and earlier probabilities. A term's
    feature value is log2(1 + n), where n is the number of distinct words or bigrams in the text that match it. A
    category with no training examples has a NaN intercept. `kinds` maps each inferred category to its terms.
    """

    categories: tuple[str, ...]
    terms: tuple[str, ...]
    kinds: Mapping[str, Sequence[str]]
    intercepts: np.ndarray
    term_weights: np.ndarray
    earlier_weights: np.ndarray

    def probabilities(self, features: SparseMatrix) -> np.ndarray:
        """Return the predicted probabilities as a matrix of shape (n_texts, n_categories)."""
        probs = np.zeros((features.shape[0], len(self.categories)))
        for i, intercept in enumerate(self.intercepts):
            chain_logits = np.nan_to_num(probs) @ self.earlier_weights[:, i]
            probs[:, i] = sigmoid(
                intercept + features.times(self.term_weights[:, i]) + chain_logits
            )
        return probs


def fit_toxicity_chain(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str] = CATEGORIES,
    max_examples: int = MAX_EXAMPLES,
    max_terms: int = MAX_TERMS,
    n_folds: int = N_FOLDS,
    id_column: str = "doc_id",
    text: str = "text",
) -> ToxicityChain:
    """Fit a chain over `categories`, in order, on up to `max_examples` labelled documents sampled by id hash.

    `labels` must contain the id and a 0/1 column for the last category, which is the overall toxicity label. Earlier
    categories without a column are inferred from the data, most frequent first: each is a group of terms that co-occur
    in toxic texts, and applies to the toxic texts containing any of them. All discriminative terms are kept, and
    exceeding `max_terms` raises an error.

    Labels without a matching document and rows with a null id or null overall label are ignored. Other null labels are
    treated as 0, and conflicting labels for an id resolve to the maximum. Duplicate texts are assigned to the same
    fold. Empty inputs leave every category untrained.
    """
    if categories[-1] not in labels.columns:
        raise SourceError(f"The labels lack the column {categories[-1]}")
    label_cols = [name for name in categories if name in labels.columns]
    examples = checkpoint(
        _sample_training_examples(
            docs, labels, label_cols, max_examples, n_folds, id_column, text
        )
    )
    terms = select_discriminative_terms(examples, len(label_cols), max_terms)

    # Most texts contain none of the terms, so grouping identical examples leaves a small table.
    featurized = examples.select(
        "fold",
        "targets",
        _extract_term_indices("text", Vocabulary(terms)).alias("places"),
    )
    table = (
        featurized.groupBy(*featurized.columns)
        .count()
        .orderBy(*featurized.columns)
        .limit(max_examples)
        .toArrow()
    )
    target_lists, term_indices = (
        table[name].combine_chunks() for name in ("targets", "places")
    )
    rows = batches.parent_indices(term_indices.value_lengths().to_numpy())
    sample_weights = table["count"].to_numpy()
    features = _build_feature_matrix(
        rows, term_indices.flatten().to_numpy(), (len(table), len(terms))
    )
    targets = dict(
        zip(
            label_cols,
            target_lists.flatten().to_numpy().reshape(len(table), len(label_cols)).T,
        )
    )

    unlabelled = [name for name in categories if name not in label_cols]
    toxic_counts = sample_weights * targets[label_cols[-1]]
    groups = _group_terms(features, toxic_counts, terms, len(unlabelled))
    category_terms = {
        name: list(compress(terms, group))
        for name, group in zip(unlabelled, groups)
        if group.any()
    }
    targets |= {
        name: (toxic_counts > 0) & (features.times(group) > 0)
        for name, group in zip(unlabelled, groups)
    }

    # Toxic texts contain several terms each, so no single term would appear decisive. A shared weight per group
    # compensates for this. Terms with few examples are excluded from it, since they may have been selected by chance.
    shared_mask = groups & (
        features.column_sums(toxic_counts, power=0) >= MIN_SHARING_EXAMPLES
    )
    group_features = SparseMatrix.of(
        np.reshape(
            list(map(features.times, shared_mask)), (len(shared_mask), len(table))
        ).T
    )
    target_matrix = np.column_stack([targets[name] for name in categories])
    intercepts, weights, chain_weights = fit_classifier_chain(
        features.beside(group_features),
        target_matrix,
        table["fold"].to_numpy(),
        sample_weights,
    )
    term_weights = weights[: len(terms)] + shared_mask.T @ weights[len(terms) :]
    return ToxicityChain(
        tuple(categories),
        tuple(terms),
        category_terms,
        intercepts,
        term_weights,
        chain_weights,
    )


def score(spark: SparkSession, text: Column | str, chain: ToxicityChain) -> Column:
    """Return a struct of per-category probabilities, with null for categories that had no training examples.

    Null text is treated as empty. The whole text is scored and each distinct word counts once, so neither repeating a
    word nor padding the text changes the result.
    """
    broadcast_model = batches.broadcast(
        spark, (chain, Vocabulary(chain.terms), unicode_alphabet())
    )

    def predict_batch(texts: pa.Array) -> pa.Array:
        model, vocabulary, alphabet = broadcast_model.value
        probs = model.probabilities(
            _build_feature_matrix(
                *vocabulary.uses(alphabet.words(texts)), (len(texts), len(model.terms))
            )
        )
        return pa.StructArray.from_arrays(
            [pa.array(p, mask=np.isnan(p)) for p in probs.T], model.categories
        )

    return batches.apply_text_kernel(
        text, predict_batch, ", ".join(f"`{name}` double" for name in chain.categories)
    )


def is_toxic(probability: Column, threshold: float = THRESHOLD) -> Column:
    """Return whether a probability is at or above the threshold, or false if it is null."""
    return F.coalesce(probability >= threshold, F.lit(False))


def drop_toxic(
    docs: DataFrame,
    chain: ToxicityChain,
    threshold: float = THRESHOLD,
    text: str = "text",
) -> DataFrame:
    """Filter out rows that the chain's last category classifies as toxic.

    The remaining rows are returned unchanged, including duplicates. An empty input yields an empty result.
    """
    return docs.filter(
        ~is_toxic(
            score(docs.sparkSession, text, chain)[chain.categories[-1]], threshold
        )
    )


def _sample_training_examples(
    docs: DataFrame,
    labels: DataFrame,
    label_cols: Sequence[str],
    max_examples: int,
    n_folds: int,
    id_column: str,
    text: str,
) -> DataFrame:
    """Sample labelled documents and return their `fold`, `targets` (one 0/1 entry per label column) and `text`."""
    texts = docs.select(
        F.col(id_column).alias("id"), batches.sanitize_text(text).alias("text")
    )
    targets = F.array(
        *[
            F.coalesce(F.max(F.col(name).cast("int") > 0).cast("int"), F.lit(0))
            for name in label_cols
        ]
    )
    labels_by_id = (
        labels.dropna(subset=label_cols[-1])
        .groupBy(F.col(id_column).alias("id"))
        .agg(targets.alias("targets"))
    )
    matched_labels = labels_by_id.join(texts.select("id").distinct(), "id", "left_semi")
    sampled_labels = matched_labels.orderBy(F.xxhash64("id"), "id").limit(max_examples)
    examples = (
        texts.join(F.broadcast(sampled_labels), "id")
        .groupBy("id", "targets")
        .agg(F.max("text").alias("text"))
    )
    return examples.select(
        F.pmod(F.xxhash64("text"), F.lit(n_folds)).alias("fold"), "targets", "text"
    )


def _extract_term_indices(text: str, vocabulary: Vocabulary) -> Column:
    """Return the sorted vocabulary indices of a text's terms, repeated once per distinct matching word or bigram."""
    alphabet = unicode_alphabet()

    def extract_batch(texts: pa.Array) -> pa.Array:
        rows, term_indices = vocabulary.uses(alphabet.words(texts))
        offsets = batches.sizes_to_offsets(np.bincount(rows, minlength=len(texts)))
        return batches.to_list_array(
            offsets, term_indices[np.lexsort((term_indices, rows))]
        )

    return batches.apply_text_kernel(text, extract_batch, "array<bigint>")


def _build_feature_matrix(
    rows: np.ndarray, term_indices: np.ndarray, shape: tuple[int, int]
) -> SparseMatrix:
    packed_indices, counts = np.unique(
        rows.astype(np.int64) << 32 | term_indices, return_counts=True
    )
    return SparseMatrix(
        packed_indices >> 32, packed_indices & 0xFFFFFFFF, np.log2(1 + counts), shape
    )


def _group_terms(
    features: SparseMatrix,
    toxic_counts: np.ndarray,
    terms: Sequence[str],
    n_groups: int,
) -> np.ndarray:
    """Greedily cluster words and stems by co-occurrence, returning a group-by-term membership mask.

    `toxic_counts` is the number of toxic texts each row represents. Each group is seeded with the term that occurs in
    the most toxic texts not yet covered by a group, and takes all unassigned terms that co-occur with the seed at least
    as often as expected by chance. Any remaining terms go to the last non-empty group.
    """
    groups = np.zeros((n_groups, len(terms)), bool)
    doc_freq = features.column_sums(toxic_counts, power=0)
    is_unassigned = (doc_freq > 0) & np.array([" " not in term for term in terms], bool)
    uncovered = toxic_counts
    for group in groups:
        coverage = features.column_sums(uncovered, power=0) * is_unassigned
        if coverage.max(initial=0) < MIN_KIND_EXAMPLES:
            break
        seed_counts = toxic_counts * (
            features.times(np.arange(len(terms)) == coverage.argmax()) > 0
        )
        group[:] = is_unassigned & (
            features.column_sums(seed_counts, power=0) * toxic_counts.sum()
            >= doc_freq * seed_counts.sum()
        )
        is_unassigned = is_unassigned & ~group
        uncovered = uncovered * (features.times(group) == 0)
    groups[np.flatnonzero(groups.any(axis=1))[-1:]] |= is_unassigned
    return groups
