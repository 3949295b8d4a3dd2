"""Licence detection by hashing normalized text, using only built-in Spark functions.

Normalization loosely follows the SPDX matching guidelines: it ignores case, whitespace, punctuation, bullets,
copyright statements and holder names, and unifies spelling variants. The full-text digest then matches licence
files, and the per-line digests match notices such as "Released under the MIT License". Both are hash-joined to a
catalogue, so no text is shuffled and the cost does not grow with the number of licences.
"""

import itertools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayline.errors import SizeLimitError
from stayline.llm.expressions import let
from stayline.operators.bounded import MAX_BROADCAST_ROWS, broadcast_if_small

# Maps spelling variants that licences use interchangeably to their canonical form.
EQUIVALENT_SPELLINGS = {
    "acknowledgement": "acknowledgment",
    "analogue": "analog",
    "analyse": "analyze",
    "artefact": "artifact",
    "authorisation": "authorization",
    "authorised": "authorized",
    "cancelled": "canceled",
    "catalogue": "catalog",
    "centre": "center",
    "favour": "favor",
    "fulfil": "fulfill",
    "fulfilment": "fulfillment",
    "https": "http",
    "judgement": "judgment",
    "labelling": "labeling",
    "labour": "labor",
    "licence": "license",
    "licenced": "licensed",
    "licences": "licenses",
    "licencing": "licensing",
    "offence": "offense",
    "organisation": "organization",
    "owner": "holder",
    "owners": "holders",
    "practise": "practice",
    "programme": "program",
    "recognise": "recognize",
    "sublicence": "sublicense",
    "utilisation": "utilization",
    "whilst": "while",
    "wilful": "willful",
}

# Words that grant or restrict rights, or start a sentence about terms. A holder name match stops at any of them.
LICENCE_KEYWORDS = (
    "all",
    "any",
    "are",
    "available",
    "cannot",
    "commercial",
    "confidential",
    "consent",
    "distributed",
    "do",
    "everyone",
    "except",
    "forbidden",
    "internal",
    "is",
    "licen[cs]e[ds]?",
    "may",
    "must",
    "no",
    "non",
    "noncommercial",
    "not",
    "only",
    "permission",
    "prohibited",
    "proprietary",
    "provided",
    "redistribution",
    "released",
    "resale",
    "restricted",
    "rights",
    "see",
    "shall",
    "spdx",
    "subject",
    "this",
    "unauthori[sz]ed",
    "under",
    "unless",
    "use",
    "without",
    "you",
)
MAX_STATEMENT_WORDS = 16

# Matches a lowercased copyright statement. A copyright symbol, year or year placeholder is required, so the phrase
# "copyright notice" does not match. Years and names are consumed to the end of the line or sentence, continuing past
# initials and into a following "and" or <address>. A trailing "all rights reserved." is captured as group 1.
_COPYRIGHT_PREFIX_PATTERN = (
    r"(?:copyright[ \t:]*+(?=\(c\)|©|[0-9]{4}|[\[<{])|©|\(c\)(?=[ \t]*+[0-9]{4}))"
)
_HOLDER_TOKEN_PATTERN = rf"[ \t]*+(?![^\p{{L}}\p{{N}}\s<]*+(?:{'|'.join(LICENCE_KEYWORDS)})(?![\p{{L}}\p{{N}}]))\S++"
_CONTINUATION_PATTERN = r"(?:(?<![.;!])|(?<=[ .]\p{L}\.)|(?=[ \t]++(?:and\s|<)))"
COPYRIGHT_STATEMENT_PATTERN = (
    rf"{_COPYRIGHT_PREFIX_PATTERN}(?:{_HOLDER_TOKEN_PATTERN}{_CONTINUATION_PATTERN}){{0,{MAX_STATEMENT_WORDS - 1}}}+(?:{_HOLDER_TOKEN_PATTERN})?+"
    r"([ \t]*+all rights reserved\.)?"
)

# Normalized (prefix, suffix) pairs that surround the copyright holder's name in short licences.
HOLDER_DELIMITERS = (
    ("neitherthenameof", "northenames"),
    ("isprovidedby", "asis"),
    ("innoeventshall", "beliable"),
)
MAX_HOLDER_CHARS = 80

# The text after this heading explains how to apply the licence and is often omitted from copies.
END_OF_TERMS = "END OF TERMS AND CONDITIONS"

CLAUSE_NUMBER_PATTERN = r"(?m)^[ \t]*[0-9]{1,2}[.)]\s"
LINE_BREAK_PATTERN = r"[\n\r]+"
WORD_PATTERN = r"[\p{L}\p{N}]+"

# Normalized boilerplate that may surround a licence but is not part of its terms: the title and "all rights reserved".
BOILERPLATE_PATTERN = r"\A(?:(?:the)?(?:mit|isc|bsd[0-9]clause)license(?:mit|isc)?|allrightsreserved){1,50}+|allrightsreserved\z"


def normalize_lines(text: Column | str) -> Column:
    """Split a text into lines of concatenated, normalized words. Copyright statements become line breaks."""
    spelling_map = F.create_map(
        *map(F.lit, itertools.chain.from_iterable(EQUIVALENT_SPELLINGS.items()))
    )

    def normalize_line(line: Column) -> Column:
        words = F.regexp_extract_all(line, F.lit(WORD_PATTERN), 0)
        normalized_words = F.transform(
            words,
            lambda w: F.when(w.isin(*EQUIVALENT_SPELLINGS), spelling_map[w]).otherwise(
                w
            ),
        )
        return F.array_join(normalized_words, "")

    lowercase_text = F.replace(
        F.lower(F.coalesce(text, F.lit(""))), F.lit("&"), F.lit(" and ")
    )
    return F.transform(
        F.split(
            F.regexp_replace(lowercase_text, COPYRIGHT_STATEMENT_PATTERN, "\n$1\n"),
            LINE_BREAK_PATTERN,
        ),
        normalize_line,
    )


def text_digest(lines: Column | str) -> Column:
    """Compute the SHA-256 of a full text from its normalized lines, independent of how the terms are wrapped."""
    terms = F.regexp_replace(F.array_join(lines, ""), BOILERPLATE_PATTERN, "")
    for prefix, suffix in HOLDER_DELIMITERS:
        terms = _strip_copyright_holder(terms, prefix, suffix)
    return F.sha2(terms, 256)


def catalogue(texts: DataFrame, notices: DataFrame | None = None) -> DataFrame:
    """Build a lookup table (`licence`, `scope`, `digest`) from full licence texts and one-line notices.

    Both inputs have the columns `licence` and `text`. Each full text also gets variants truncated at the end of its
    terms, and variants without clause numbers, which copies often replace with bullets.
    """
    terms_only = F.substring_index("text", END_OF_TERMS, 1)
    length_variants = [
        F.col("text"),
        terms_only,
        F.left("text", F.length(terms_only) + len(END_OF_TERMS)),
    ]
    all_variants = F.array(
        *length_variants,
        *[
            F.regexp_replace(variant, CLAUSE_NUMBER_PATTERN, "")
            for variant in length_variants
        ],
    )
    variants_df = texts.withColumn("text", F.explode(F.array_distinct(all_variants)))
    digests_df = variants_df.select(
        "licence",
        F.lit("text").alias("scope"),
        text_digest(normalize_lines("text")).alias("digest"),
    )
    if notices is not None:
        normalized_notice = F.array_join(normalize_lines("text"), "")
        digests_df = digests_df.union(
            notices.select("licence", F.lit("line"), F.sha2(normalized_notice, 256))
        )
    return digests_df.filter(
        F.col("licence").isNotNull() & (F.col("digest") != F.sha2(F.lit(""), 256))
    )


def detect_licences(
    docs: DataFrame,
    catalogue_df: DataFrame,
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return each document's id, full-text `digest`, `licence`, all matched `licences`, and their `scope`.

    `scope` is `text` if the full text matches a known licence, otherwise `line` if a line matches a known notice.
    `licences` holds the matches in that scope, and `licence` is the first by name. If nothing matches, as for null and
    empty texts, `licence` and `scope` are null and `licences` is empty. Rows are deduplicated by id (including null)
    and normalized text, and empty input returns no rows. Other columns are ignored. Raises `SizeLimitError` if the
    catalogue is too large to broadcast.
    """
    lookup_df = broadcast_if_small(
        catalogue_df.select("scope", "digest", "licence").distinct()
    )
    if lookup_df is None:
        raise SizeLimitError(f"More than {MAX_BROADCAST_ROWS:,} licence digests")
    normalized_df = docs.select(
        F.col(id_column).alias("id"), normalize_lines(text).alias("lines")
    )
    hashed_df = normalized_df.select("id", text_digest("lines").alias("whole"), "lines")
    # Unit 0 represents the document's full text; the remaining units are its lines.
    units_df = hashed_df.select(
        "id",
        "whole",
        F.posexplode(F.concat(F.array(F.lit("")), "lines")).alias("unit", "line"),
    )
    is_full_text = F.col("unit") == 0
    keyed_df = units_df.withColumns(
        {
            "scope": F.when(is_full_text, "text").otherwise("line"),
            "digest": F.when(is_full_text, F.col("whole")).otherwise(
                F.sha2("line", 256)
            ),
        }
    )
    matched_df = keyed_df.join(lookup_df, ["scope", "digest"], "left").filter(
        is_full_text | F.col("licence").isNotNull()
    )
    text_matches, line_matches = (
        F.array_sort(F.collect_set(F.when(in_scope, F.col("licence"))))
        for in_scope in (is_full_text, ~is_full_text)
    )
    licences_df = matched_df.groupBy("id", "whole").agg(
        F.when(F.size(text_matches) > 0, text_matches)
        .otherwise(line_matches)
        .alias("licences"),
        F.when(F.size(text_matches) > 0, "text")
        .when(F.size(line_matches) > 0, "line")
        .alias("scope"),
    )
    output_columns = [
        F.col("whole").alias("digest"),
        F.get("licences", 0).alias("licence"),
        "licences",
        "scope",
    ]
    return licences_df.select(F.col("id").alias(id_column), *output_columns)


def _strip_copyright_holder(terms: Column, prefix: str, suffix: str) -> Column:
    holder_pattern = f"{prefix}.{{1,{MAX_HOLDER_CHARS}}}?{suffix}"
    return let(
        terms,
        lambda t: F.when(
            t.contains(prefix), F.regexp_replace(t, holder_pattern, prefix + suffix)
        ).otherwise(t),
    )
