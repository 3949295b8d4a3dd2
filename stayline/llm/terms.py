"""Term extraction and feature selection for labelled texts.

A term is a word, a stem or a bigram. A stem is a word prefix, written with a trailing hyphen, that lets the inflected
forms of a word share evidence. A bigram is two adjacent words separated by a space, and captures contexts in which a
word departs from its usual meaning.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from stayline.llm import batches
from stayline.llm.words import TokenizedWords, unicode_alphabet
from stayline.operators.bounded import collect_bounded
from stayline.sources.scratch import checkpoint

STEM_LENGTHS = (3, 4, 5, 6)
EMPTY_STEM = "-"

# A term is selected if its log-likelihood ratio is significant and it raises the odds of a label several times over.
# The odds ratio threshold excludes common words of a language in which a label merely happens to be more frequent.
MIN_EVIDENCE = 8.0
MIN_ODDS_RATIO = 4.0
MIN_PAIR_TEXTS = 3

MAX_TERMS = 200_000

TermCounter = Callable[
    [TokenizedWords, np.ndarray], Iterator[list[pa.Array | np.ndarray]]
]


@dataclass(frozen=True)
class Vocabulary:
    """A list of terms, with lookups for their occurrences in tokenized texts."""

    terms: Sequence[str]

    def uses(self, words: TokenizedWords) -> tuple[np.ndarray, np.ndarray]:
        """Return row indices and term indices, with one entry per distinct word or bigram of a text matching a term."""
        matches = [self._pair_uses(words)]
        for term_indices in self.places_by_word(words):
            rows, word_indices = words.distinct_uses(term_indices >= 0)
            matches.append((rows, term_indices[word_indices]))
        return tuple(np.concatenate(matches, axis=1))

    def places_by_word(self, words: TokenizedWords) -> list[np.ndarray]:
        """Return the term indices of each distinct word and its stems, with -1 for those not in the vocabulary."""
        return [
            indices[words.places_among(spellings, size)]
            for size, (spellings, indices) in self._by_size.items()
        ]

    def _pair_uses(self, words: TokenizedWords) -> tuple[np.ndarray, np.ndarray]:
        word_to_id, bigram_codes, term_indices = self._pairs
        word_ids = words.places_among(word_to_id).astype(np.int64)[words.entry]
        starts = np.flatnonzero(
            (word_ids[:-1] >= 0) & (word_ids[1:] >= 0) & (np.diff(words.row) == 0)
        )
        bigram_ids = (
            pc.index_in(
                word_ids[starts] * len(word_to_id) + word_ids[starts + 1], bigram_codes
            )
            .fill_null(-1)
            .to_numpy()
        )
        return batches.distinct_pairs(
            words.row[starts[bigram_ids >= 0]],
            term_indices[bigram_ids[bigram_ids >= 0]],
        )

    @cached_property
    def _by_size(self) -> dict[int | None, tuple[list[str], np.ndarray]]:
        """Spellings and term indices keyed by stem length (None for whole words). Index arrays end in a -1 sentinel."""
        terms_by_size = {size: {} for size in (None, *STEM_LENGTHS)}
        for index, term in enumerate(self.terms):
            terms_by_size[len(term) - 1 if term.endswith("-") else None][
                term.rstrip("-")
            ] = index
        return {
            size: (list(lookup), np.array([*lookup.values(), -1]))
            for size, lookup in terms_by_size.items()
        }

    @cached_property
    def _pairs(self) -> tuple[dict[str, int], pa.Array, np.ndarray]:
        bigrams = {
            index: term.split() for index, term in enumerate(self.terms) if " " in term
        }
        word_to_id = {
            word: i for i, word in enumerate(sorted(set().union(*bigrams.values())))
        }
        bigram_codes = [
            word_to_id[first] * len(word_to_id) + word_to_id[second]
            for first, second in bigrams.values()
        ]
        return (
            word_to_id,
            pa.array(bigram_codes, pa.int64()),
            np.array(list(bigrams), np.int64),
        )


def select_discriminative_terms(
    examples: DataFrame, n_labels: int, max_terms: int = MAX_TERMS
) -> list[str]:
    """Return all terms in `text` associated with one of the binary `targets`. Raise if there are over `max_terms`.

    Words and stems must be significantly more frequent among the words of a label's texts than among all words.
    Counting words rather than texts lets a few examples with many forms of a stem outweigh its incidental occurrences
    in long texts. A bigram must contain a word that matches a selected word or stem, and must significantly raise or
    lower the label rate among the texts containing that word.
    """
    term_counts = checkpoint(
        _aggregate_label_counts(examples, _count_terms, ["term"], n_labels)
    )
    totals = term_counts.where(F.col("term") == EMPTY_STEM).first()
    if totals is None:
        return []
    n = F.col("n")
    label_cols = [f"n_{label}" for label in range(n_labels)]

    def score_unigram(label_col: str) -> Column:
        rate = totals[label_col] / totals["n"]
        n_pos = F.col(label_col)
        return F.when(
            n_pos * (1 - rate) > MIN_ODDS_RATIO * rate * (n - n_pos),
            _log_likelihood_ratio(n, n_pos, F.lit(rate)),
        )

    scored_terms = term_counts.select(
        "term", F.greatest(F.lit(0), *map(score_unigram, label_cols)).alias("evidence")
    )
    selected_terms = _drop_redundant_word_forms(
        scored_terms.where(F.col("evidence") > MIN_EVIDENCE)
    )
    unigrams = sorted(
        row.term
        for row in collect_bounded(selected_terms, max_terms, "telling words and stems")
    )

    def score_bigram(label_col: str) -> Column:
        word_n = F.col("usual.n")
        n_pos = F.col(label_col)
        word_pos = F.col("usual")[label_col]
        return sum(
            _log_likelihood_ratio(*counts, word_pos / word_n)
            for counts in ((n, n_pos), (word_n - n, word_pos - n_pos))
        )

    vocabulary = Vocabulary(unigrams)
    bigram_counts = _aggregate_label_counts(
        examples,
        lambda *batch: _count_word_pairs(*batch, vocabulary),
        ["term", "word"],
        n_labels,
    )
    word_baselines = term_counts.select(
        F.col("term").alias("word"), F.struct("n", *label_cols).alias("usual")
    )
    candidates = bigram_counts.where(n >= MIN_PAIR_TEXTS).join(word_baselines, "word")
    bigrams = (
        candidates.where(
            F.greatest(F.lit(0), *map(score_bigram, label_cols)) > MIN_EVIDENCE
        )
        .select("term")
        .distinct()
    )
    return unigrams + sorted(
        row.term
        for row in collect_bounded(bigrams, max_terms - len(unigrams), "telling pairs")
    )


def _aggregate_label_counts(
    examples: DataFrame, count_fn: TermCounter, keys: Sequence[str], n_labels: int
) -> DataFrame:
    """Count occurrences per key, overall (`n`) and per label (`n_0`, `n_1`, ...), pre-aggregating within each task."""
    alphabet = unicode_alphabet()
    count_cols = ["n", *[f"n_{label}" for label in range(n_labels)]]
    schema = pa.schema(
        dict.fromkeys(keys, pa.string()) | dict.fromkeys(count_cols, pa.float64())
    )

    def count_partition(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in record_batches:
            row_counts = np.insert(
                batch["targets"].flatten().to_numpy().reshape(-1, n_labels),
                0,
                1,
                axis=1,
            )
            for row_slice in batches.iter_text_slices(
                batch["text"], 2 * batches.MAX_SLICE_BYTES
            ):
                for columns in count_fn(
                    alphabet.words(batch["text"][row_slice]), row_counts[row_slice]
                ):
                    yield pa.record_batch(columns, schema)

    return (
        examples.mapInArrow(count_partition, from_arrow_schema(schema))
        .groupBy(*keys)
        .sum()
        .toDF(*schema.names)
    )


def _count_terms(
    words: TokenizedWords, row_counts: np.ndarray
) -> Iterator[list[pa.Array | np.ndarray]]:
    """Yield every word and stem with its summed `row_counts`, counting each distinct word once per text."""
    spellings, (rows, word_indices) = (
        pa.array(words.spellings(), pa.string()),
        words.distinct_uses(),
    )
    word_counts = [np.bincount(word_indices, counts[rows]) for counts in row_counts.T]
    yield [spellings, *word_counts]
    for size in (0, *STEM_LENGTHS):
        stems = pc.utf8_slice_codeunits(spellings, 0, size).dictionary_encode()
        is_full_length = pc.utf8_length(stems.dictionary).to_numpy() == size
        terms = pc.binary_join_element_wise(
            stems.dictionary.filter(is_full_length), "", "-"
        )
        yield [
            terms,
            *[
                np.bincount(stems.indices.to_numpy(), counts)[is_full_length]
                for counts in word_counts
            ],
        ]


def _count_word_pairs(
    words: TokenizedWords, row_counts: np.ndarray, vocabulary: Vocabulary
) -> Iterator[list[pa.Array | np.ndarray]]:
    """Yield each bigram containing a `vocabulary` match, with that word and its text's `row_counts`, once per text."""
    spellings = pa.array(words.spellings(), pa.string())
    in_vocabulary = (np.max(vocabulary.places_by_word(words), axis=0) >= 0)[words.entry]
    for side, is_match in enumerate((in_vocabulary[:-1], in_vocabulary[1:])):
        starts = np.flatnonzero(is_match & (np.diff(words.row) == 0))
        rows, *word_indices = np.unique(
            [words.row[starts], words.entry[starts], words.entry[starts + 1]], axis=1
        )
        bigram_words = list(map(spellings.take, word_indices))
        yield [
            pc.binary_join_element_wise(*bigram_words, " "),
            bigram_words[side],
            *row_counts[rows].T.astype(float),
        ]


def _log_likelihood_ratio(n: Column, n_pos: Column, rate: Column) -> Column:
    cells = [(n_pos, n * rate), (n - n_pos, n * (1 - rate))]
    return sum(
        F.coalesce(observed * F.log(F.try_divide(observed, expected)), F.lit(0))
        for observed, expected in cells
    )


def _drop_redundant_word_forms(scored_terms: DataFrame) -> DataFrame:
    """Keep only terms that have at least half the evidence of each of their stems.

    The dropped terms are individual forms of a stem. They would take weight away from the stem, which it needs to
    generalize to unseen forms.
    """
    spelling = F.substring_index("term", "-", 1)
    stems = F.explode(
        F.array(
            *[
                F.concat(F.left(spelling, F.lit(size)), F.lit("-"))
                for size in STEM_LENGTHS
            ]
        )
    )
    with_stems = scored_terms.withColumn("stem", stems).join(
        scored_terms.toDF("stem", "stem_evidence"), "stem"
    )
    return scored_terms.join(
        with_stems.where(F.col("stem_evidence") > 2 * F.col("evidence")).select("term"),
        "term",
        "left_anti",
    )
