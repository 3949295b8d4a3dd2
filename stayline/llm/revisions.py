"""Fingerprint similarity between a document and its edited version, with another document as a baseline."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stayline.llm import syncmers

# Slice boundaries are ids sampled by hash, so slice sizes vary. Using many slices per partition reduces the skew.
SLICES_PER_PARTITION = 32


def compare_edit_similarity(
    docs: DataFrame, edit: Callable[[Column, Column], Column]
) -> DataFrame:
    """Return the fingerprint similarity of each (doc_id, text) row to its edited text and to the next document.

    Documents are ordered by descending id with nulls last, and the last one wraps around to the first non-null id.
    Rows with the same id, including duplicates, are ordered by text. `edit` builds the edited text from a document's
    full text and the next document's text. Null text is treated as empty, other columns are ignored, and empty input
    returns no rows. Texts are shuffled once.
    """
    documents = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    sort_keys = ["is_guest", F.desc("doc_id"), "text"]
    window = Window.partitionBy("slice").orderBy(*sort_keys)
    ordered = (
        _range_partition_with_overlap(documents)
        .repartition("slice")
        .sortWithinPartitions("slice", *sort_keys)
    )
    with_anchors = ordered.withColumn("own", syncmers.extract_anchors("text"))
    paired = with_anchors.withColumns(
        {f"next_{name}": F.lead(name).over(window) for name in ("text", "own")}
    )
    paired = paired.filter(~F.col("is_guest")).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )

    edited = F.coalesce(edit(F.col("text"), F.coalesce("next_text", "text")), F.lit(""))
    with_edits = paired.withColumn("edited_text", edited).withColumn(
        "edited", syncmers.extract_anchors("edited_text")
    )
    original, edited = F.col("own"), F.col("edited")
    return with_edits.select(
        "doc_id",
        "n_chars",
        F.sha2("edited_text", 256).alias("edited_sha256"),
        syncmers.digest(original).alias("fingerprint"),
        syncmers.digest(edited).alias("edited_fingerprint"),
        syncmers.likeness(original, edited).alias("near_edited"),
        syncmers.likeness(original, F.coalesce("next_own", original)).alias(
            "near_next"
        ),
        syncmers.aligned_likeness(original, edited).alias("aligned_edited"),
        F.size(original["positions"]).alias("n_anchors"),
    )


def _range_partition_with_overlap(documents: DataFrame) -> DataFrame:
    """Assign each document to a `slice` by id range.

    Rows with the largest id in a slice are also copied into the next slice and flagged `is_guest`. The last slice
    wraps around to the first.
    """
    n_slices = SLICES_PER_PARTITION * int(
        documents.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    ids = documents.select(F.col("doc_id").cast("bigint")).dropna()
    sampled = (
        ids.orderBy(F.xxhash64("doc_id"))
        .limit(n_slices)
        .union(ids.agg(F.coalesce(F.max("doc_id"), F.lit(0))))
    )
    bounds = sorted({row[0] for row in sampled.collect()})
    bounds_array = F.split(F.lit(",".join(map(str, bounds))), ",").cast("array<bigint>")

    def binary_search_step(index: Column, step: Column) -> Column:
        return F.when(
            F.get(bounds_array, index + step - 1) < F.col("doc_id"), index + step
        ).otherwise(index)

    steps = F.lit([2**power for power in reversed(range(len(bounds).bit_length()))])
    assigned = documents.withColumn(
        "home", F.aggregate(steps, F.lit(0), binary_search_step)
    )
    overlap_flags = F.when(
        F.get(bounds_array, F.col("home")) == F.col("doc_id"), F.lit([False, True])
    ).otherwise(F.lit([False]))
    exploded = assigned.withColumn("is_guest", F.explode(overlap_flags))
    return exploded.withColumn(
        "slice", (F.col("home") + F.col("is_guest").cast("int")) % len(bounds)
    ).drop("home")
