"""Normalise free-text city names and suggest corrections for likely typos."""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayline.domain import ID_COL
from stayline.functions.values import empty_to_null
from stayline.operators.bounded import join_lookup
from stayline.operators.ordering import top_n_per_group
from stayline.sources.scratch import checkpoint

# A suggested spelling must be at least this many times as frequent as the one it would replace.
SUGGESTION_RATIO = 10


def normalise_city_name(name: Column | str) -> Column:
    """Truncate at the first comma or newline, strip diacritics, lowercase, and collapse non-letters to single spaces.

    Returns null if no letters remain. Spark has no Unicode decomposition, so this runs in Arrow, once per distinct
    name in each batch.
    """

    @F.arrow_udf("string")
    def normalise_batch(names: pa.Array) -> pa.Array:
        encoded = names.dictionary_encode()
        stripped = pc.replace_substring_regex(
            pc.utf8_normalize(encoded.dictionary, "NFKD"), r"(?s)[,\n].*|\p{M}", ""
        )
        return pc.utf8_trim(
            pc.replace_substring_regex(pc.utf8_lower(stripped), r"\P{L}+", " "), " "
        ).take(encoded.indices)

    return empty_to_null(normalise_batch(name))


def normalise_cities(
    subscribers: DataFrame, ratio: float = SUGGESTION_RATIO
) -> DataFrame:
    """Return each subscriber's normalised `city`, its `n_subscribers`, and any more frequent `suggested_city`."""
    cities = checkpoint(
        subscribers.select(ID_COL, normalise_city_name("contact_city").alias("city"))
    )
    city_counts = checkpoint(
        cities.dropna(subset="city")
        .groupBy("city")
        .agg(F.count("*").alias("n_subscribers"))
    )
    city_lookup = city_counts.join(
        suggest_spellings(city_counts, ratio), "city", "left"
    )
    return join_lookup(cities, city_lookup, ["city"], "left").select(
        ID_COL, "city", "n_subscribers", "suggested_city"
    )


def suggest_spellings(
    city_counts: DataFrame, ratio: float = SUGGESTION_RATIO
) -> DataFrame:
    """Suggest the most frequent city at edit distance 1 that has at least `ratio` times as many subscribers.

    Cities without a suggestion are omitted. Two distinct names are one edit apart if and only if they share a
    single-wildcard pattern. Each pattern keeps only its two most frequent names, at least one of which differs from
    the name being looked up, which avoids a pairwise comparison.
    """
    candidates = city_counts.filter(F.col("n_subscribers") >= ratio).toDF(
        "suggested_city", "n_suggested"
    )
    candidate_patterns = candidates.withColumn(
        "pattern", F.explode(_wildcard_patterns("suggested_city"))
    )
    top_candidates = top_n_per_group(
        candidate_patterns, ["pattern"], [F.desc("n_suggested"), "suggested_city"], 2
    )

    # Each name explodes into about two patterns per character, so carry its hash to avoid repeating long names.
    is_matchable = (
        F.length("city")
        <= candidates.agg(F.max(F.length("suggested_city")) + 1).scalar()
    )
    hashed_cities = city_counts.filter(is_matchable).withColumn("digest", F.md5("city"))
    city_patterns = hashed_cities.select(
        "digest",
        "n_subscribers",
        F.explode(_wildcard_patterns("city")).alias("pattern"),
    )
    is_eligible = (F.md5("suggested_city") != F.col("digest")) & (
        F.col("n_suggested") >= ratio * F.col("n_subscribers")
    )
    best_match = F.min(F.struct(-F.col("n_suggested"), "suggested_city"))[
        "suggested_city"
    ].alias("suggested_city")
    suggestions = (
        city_patterns.join(top_candidates, "pattern")
        .filter(is_eligible)
        .groupBy("digest")
        .agg(best_match)
    )
    return hashed_cities.join(suggestions, "digest").select("city", "suggested_city")


def _wildcard_patterns(col_name: str) -> Column:
    """Return MD5 hashes of the value with a wildcard inserted at each position or substituted for each character."""

    def build_patterns(n_replaced: int) -> Column:
        def hash_pattern(prefix_length: Column) -> Column:
            suffix = F.substr(col_name, prefix_length + n_replaced + 1)
            return F.unhex(
                F.md5(F.concat(F.left(col_name, prefix_length), F.lit("*"), suffix))
            )

        return F.transform(
            F.sequence(F.lit(0), F.length(col_name) - n_replaced), hash_pattern
        )

    return F.concat(build_patterns(0), build_patterns(1))
