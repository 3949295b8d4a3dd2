"""Exact hard negative mining for contrastive training, using cover trees.

A hard negative has a different label from its anchor but scores almost as high as a positive. Higher-scoring
candidates are likely mislabelled, and much lower-scoring ones add no training signal, so each positive defines a
score window.

Candidates are partitioned into shards of bounded size, each indexed by a cover tree that anchors query in batches.
To find positives, an anchor searches only the shards that contain its label; large labels span multiple shards.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayline.functions.values import record
from stayline.llm import batches, vectors
from stayline.llm.cover_tree import CoverTree, ScoreWindows
from stayline.operators.bounded import join_lookup
from stayline.operators.ordering import top_n_per_group
from stayline.sources.scratch import checkpoint

N_POSITIVES, N_NEGATIVES = 5, 10

# Inclusive bounds on a negative's score, as percentages of its positive's score.
WINDOW_PERCENT = (30, 90)

ANCHOR_BATCH_SIZE = 512
HITS_SCHEMA = pa.schema(
    dict.fromkeys(["anchor_id", "window", "id", "score"], pa.int64())
)


def mine_hard_negatives(
    anchors: DataFrame,
    candidates: DataFrame,
    n_positives: int = N_POSITIVES,
    n_negatives: int = N_NEGATIVES,
    window_percent: tuple[int, int] = WINDOW_PERCENT,
    id_column: str = "vec_id",
    vector: str = "vector",
    label: str = "label",
    max_shard_values: int = vectors.MAX_SHARD_VALUES,
) -> DataFrame:
    """Return triplets: `anchor_id`, `positive_id`, 1-based `rank`, `negative_id`, `positive_score`, `negative_score`.

    Both inputs need an integer id, an integer array and a label; other columns are ignored. The score is the inner
    product with the anchor. An anchor's positives are the top `n_positives` candidates with the same label, excluding
    itself. Each positive gets up to `n_negatives` top candidates with a different label within its score window. Ties
    are broken by the smaller id. A positive with no such candidates, such as one with a negative score, produces no
    triplets. Empty input returns no rows.

    Rows with a null id, label, vector or component are dropped, and duplicate ids are resolved by keeping the largest
    row. Shorter vectors are zero-padded. Scores are exact, but are clamped to the bigint range.
    """
    if (
        min(n_positives, n_negatives) < 1
        or not 0 <= window_percent[0] <= window_percent[1] <= 100
    ):
        raise ValueError(
            "Mining needs a positive, a negative, and a window within 0 to 100 percent"
        )
    anchors, valid_candidates = (
        checkpoint(vectors.select_valid_vectors(df, id_column, vector, label=label))
        for df in (anchors, candidates)
    )
    n_shards = vectors.compute_shard_count(valid_candidates, max_shard_values)

    unbounded_windows = F.array(
        record(window=0, low=vectors.LOWEST_SCORE, high=vectors.HIGHEST_SCORE)
    )
    sharded_anchors, sharded_candidates = _shard_by_label(
        anchors.withColumn("windows", unbounded_windows), valid_candidates, n_shards
    )
    positives = _find_top_candidates(
        sharded_anchors, sharded_candidates, n_shards, n_positives, same_label=True
    )
    positives = checkpoint(
        positives.select("anchor_id", "id", "score").toDF(
            "anchor_id", "window", "positive_score"
        )
    )

    min_percent, max_percent = window_percent
    score_window = record(
        window=F.col("window"),
        low=_percent_of_positive_score(min_percent, F.ceil),
        high=_percent_of_positive_score(max_percent, F.floor),
    )
    windows_df = positives.groupBy(F.col("anchor_id").alias("id")).agg(
        F.collect_list(score_window).alias("windows")
    )
    sharded_anchors = vectors.replicate_to_all_shards(
        anchors.join(windows_df, "id"), n_shards
    )
    negatives = _find_top_candidates(
        sharded_anchors,
        vectors.assign_shard(valid_candidates, n_shards),
        n_shards,
        n_negatives,
        same_label=False,
    )
    return negatives.join(positives, ["anchor_id", "window"]).selectExpr(
        "anchor_id",
        "window as positive_id",
        "rank",
        "id as negative_id",
        "positive_score",
        "score as negative_score",
    )


class ShardIndex:
    """Reusable cover tree index over one shard's candidates, which must be sorted by id."""

    def __init__(self, candidates: pa.Table, k: int, same_label: bool):
        matrix = vectors.vectors_to_matrix(candidates["vector"])
        labels = candidates["label"].combine_chunks().dictionary_encode()
        retained_rows = vectors.limit_duplicate_rows(
            np.column_stack([matrix, labels.indices]), k + 1
        )
        self._ids = candidates["id"].to_numpy()[retained_rows]
        self._labels = labels.indices.to_numpy()[retained_rows]
        self._known_labels = labels.dictionary
        self._width = matrix.shape[1]
        self._tree = CoverTree(matrix[retained_rows])
        self._k = k
        self._same_label = same_label

    def hits(self, anchors: pa.Table) -> pa.Table:
        """Return this shard's top k candidates per anchor and score window, filtered according to `same_label`."""
        batch_starts = range(0, len(anchors), ANCHOR_BATCH_SIZE)
        return pa.concat_tables(
            self._descend(anchors[start : start + ANCHOR_BATCH_SIZE])
            for start in batch_starts
        )

    def _descend(self, anchors: pa.Table) -> pa.Table:
        anchor_labels = (
            pc.index_in(anchors["label"], self._known_labels).fill_null(-1).to_numpy()
        )
        anchor_ids = anchors["id"].to_numpy()
        window_lists = anchors["windows"].combine_chunks()
        window_counts = window_lists.value_lengths().to_numpy()
        # Pad shorter window lists with empty windows (low=1, high=0), which match no score.
        window_ids, lower_bounds, upper_bounds = (
            np.full((len(anchors), window_counts.max()), fill_value, np.int64)
            for fill_value in (0, 1, 0)
        )
        for matrix, field in zip(
            (window_ids, lower_bounds, upper_bounds), ("window", "low", "high")
        ):
            matrix[
                batches.parent_indices(window_counts),
                batches.local_indices(window_counts),
            ] = (
                window_lists.flatten().field(field).to_numpy()
            )

        def is_eligible(
            anchor_idx: np.ndarray, candidate_idx: np.ndarray
        ) -> np.ndarray:
            return (
                (anchor_labels[anchor_idx] == self._labels[candidate_idx])
                == self._same_label
            ) & (anchor_ids[anchor_idx] != self._ids[candidate_idx])

        windows = ScoreWindows(lower_bounds, upper_bounds, self._k)
        self._tree.search(
            vectors.vectors_to_matrix(anchors["vector"], self._width),
            windows,
            is_eligible,
        )
        anchor_idx, window_idx, candidate_idx, scores = windows.found()
        return pa.table(
            [
                anchor_ids[anchor_idx],
                window_ids[anchor_idx, window_idx],
                self._ids[candidate_idx],
                scores,
            ],
            HITS_SCHEMA,
        )


def _find_top_candidates(
    anchors: DataFrame, candidates: DataFrame, n_shards: int, k: int, same_label: bool
) -> DataFrame:
    hits = vectors.search_shards(
        anchors,
        candidates,
        n_shards,
        lambda shard: ShardIndex(shard, k, same_label).hits,
        HITS_SCHEMA,
    )
    return top_n_per_group(hits, ["anchor_id", "window"], [F.desc("score"), "id"], k)


def _shard_by_label(
    anchors: DataFrame, candidates: DataFrame, n_shards: int
) -> tuple[DataFrame, DataFrame]:
    """Assign anchors and candidates to shards, giving each label a shard range proportional to its candidate count."""
    shards_per_label = F.ceil(F.count("*") * n_shards / max(candidates.count(), 1))
    shard_ranges = checkpoint(
        candidates.groupBy("label").agg(
            shards_per_label.alias("n"), F.hash("label").cast("bigint").alias("first")
        )
    )

    def add_shard_column(df: DataFrame, shard_offset: Column) -> DataFrame:
        joined_df = join_lookup(df, shard_ranges, ["label"]).withColumn(
            "step", shard_offset
        )
        shard = F.pmod(F.col("first") + F.col("step"), F.lit(n_shards)).cast("int")
        return joined_df.select(*df.columns, shard.alias("shard"))

    return add_shard_column(
        anchors, F.explode(F.sequence(F.lit(0), F.col("n") - 1))
    ), add_shard_column(candidates, F.pmod(F.hash("id"), "n"))


def _percent_of_positive_score(
    percent: int, round_fn: Callable[[Column], Column]
) -> Column:
    return round_fn(
        F.col("positive_score").cast("decimal(20, 0)") * percent / 100
    ).cast("bigint")
