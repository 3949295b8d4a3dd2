"""Load the built-in licence catalogue, or a larger one from a directory of licence texts."""

from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayline.llm.licences import catalogue
from stayline.operators.bounded import create_literal_df

ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

# Common phrases that precede the licence name in a notice.
NOTICE_SUBJECTS = (
    "",
    "This work is",
    "This software is",
    "This project is",
    "This file is",
    "Text is",
    "Content is",
)
NOTICE_VERBS = (
    "licensed under",
    "released under",
    "distributed under",
    "available under",
)
NOTICE_ARTICLES = ("", "a", "the")

# Licence families referenced in notices, as (SPDX prefix, full name, versions).
VERSIONED_FAMILIES = (
    ("AGPL", "GNU Affero General Public License", (3.0,)),
    ("Apache", "Apache License", (2.0,)),
    ("EPL", "Eclipse Public License", (1.0, 2.0)),
    ("GPL", "GNU General Public License", (2.0, 3.0)),
    ("LGPL", "GNU Lesser General Public License", (2.1, 3.0)),
    ("MPL", "Mozilla Public License", (2.0,)),
)
UNVERSIONED_LICENCES = ("BSD-2-Clause", "BSD-3-Clause", "CC0-1.0", "ISC", "MIT")
CREATIVE_COMMONS_VARIANTS = ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")
CREATIVE_COMMONS_TERMS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "ND": "NoDerivatives",
    "SA": "ShareAlike",
}


def load_builtin_licences(spark: SparkSession) -> DataFrame:
    """Return digests of the standard texts in `licence_texts` and of common one-line licence notices."""
    texts_dir = resources.files(__package__) / "licence_texts"
    schema = "licence string, text string"
    texts = [
        (file.name.removesuffix(".txt"), file.read_text(encoding="utf-8"))
        for file in texts_dir.iterdir()
    ]
    return catalogue(
        create_literal_df(spark, texts, schema),
        create_literal_df(spark, _generate_notices(), schema),
    )


def load_licences_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Return digests of the `<licence>.txt` files in `folder`, such as the texts of the SPDX licence list."""
    files_df = spark.read.text(folder, wholetext=True, pathGlobFilter="*.txt")
    licence = F.regexp_replace("_metadata.file_name", r"\.txt$", "")
    return catalogue(
        files_df.select(licence.alias("licence"), F.col("value").alias("text"))
    )


def _names() -> dict[str, list[str]]:
    aliases = {
        licence: [licence, f"{licence} License"] for licence in UNVERSIONED_LICENCES
    }
    for prefix, family, versions in VERSIONED_FAMILIES:
        for version in versions:
            suffixes = sorted(
                {
                    f"{label} {number}"
                    for label in ("", "v", "version")
                    for number in (version, f"{version:g}")
                }
            )
            aliases[f"{prefix}-{version}"] = [
                f"{name} {suffix}" for name in (prefix, family) for suffix in suffixes
            ]
    for variant in CREATIVE_COMMONS_VARIANTS:
        family = "Creative Commons " + " ".join(
            CREATIVE_COMMONS_TERMS[term] for term in variant.split("-")
        )
        for version, jurisdiction in ((3.0, "Unported"), (4.0, "International")):
            base_names = (
                f"CC {variant} {version}",
                f"{family} {version}",
                f"{family} {version} {jurisdiction}",
            )
            aliases[f"CC-{variant}-{version}"] = [
                name + suffix for name in base_names for suffix in ("", " License")
            ]
    return aliases


def _generate_notices() -> list[tuple[str, str]]:
    prefixes = [
        f"{subject} {verb} {article}"
        for subject in NOTICE_SUBJECTS
        for verb in NOTICE_VERBS
        for article in NOTICE_ARTICLES
    ]
    notices = [(ALL_RIGHTS_RESERVED, "All rights reserved")]
    for licence, aliases in _names().items():
        notices.append((licence, f"SPDX-License-Identifier: {licence}"))
        notices += [
            (licence, f"{prefix} {alias}") for prefix in prefixes for alias in aliases
        ]
    return notices
