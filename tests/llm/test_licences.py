"""Tests for the text variations that licence detection tolerates. Copyright holders and years are fictitious."""

import hashlib
import re
import textwrap
from importlib import resources
from pathlib import Path

import pytest

from stayline.llm import known_licences, licences, queries
from stayline.operators.bounded import create_literal_df
from tests.llm.samples import DOCUMENTS_SCHEMA, EDGE_CASE_TEXTS, make_documents, prose
from tests.support import assert_same_rows, collect_by_key, get_physical_plan

SYSTEM_LICENCES = Path("/usr/share/common-licenses")


def standard_text(licence: str) -> str:
    return (
        resources.files("stayline.llm") / "licence_texts" / f"{licence}.txt"
    ).read_text(encoding="utf-8")


@pytest.fixture(scope="module")
def known(spark):
    return spark.createDataFrame(known_licences.load_builtin_licences(spark).toArrow())


def test_matches_cosmetic_changes_but_not_substantive_ones(spark, known):
    terms = standard_text("MIT").split("\n\n", 2)[2]
    respelled = terms.replace("sublicense", "sub-licence").replace("HOLDERS", "OWNERS")
    equivalent_texts = [
        terms.upper(),
        f"The MIT Licence (MIT)\r\nCopyright © 2031 Nobody & Sons\r\nAll rights reserved.\r\n\r\n{terms}",
        "/*\n * (c) 2030 Someone\n"
        + textwrap.indent(textwrap.fill(terms, 18), " * ")
        + "\n */",
        respelled.replace('"', "“").replace(" and ", " & "),
    ]
    altered_texts = [
        terms.replace("free of charge", "for a fee"),
        f"{terms}\nNo commercial use.",
        terms[:-40],
    ]
    bulleted = re.sub(r"(?m)^\d\.", "*", standard_text("BSD-3-Clause"))
    rows_by_id = collect_by_key(
        licences.detect_licences(
            make_documents(spark, [*equivalent_texts, *altered_texts, bulleted]), known
        ),
        "doc_id",
    )
    expected = [("MIT", "text")] * 4 + [(None, None)] * 3 + [("BSD-3-Clause", "text")]
    assert [
        (rows_by_id[doc_id].licence, rows_by_id[doc_id].scope)
        for doc_id in sorted(rows_by_id)
    ] == expected
    assert len({row.digest for row in rows_by_id.values()}) == 5


def test_ignores_copyright_statement_but_not_rest_of_line(spark, known):
    terms = standard_text("MIT").split("\n\n", 2)[2]
    apache = standard_text("Apache-2.0")
    bsd_with_holder = re.sub(
        r"(?i)the copyright holders?",
        "the Regents",
        standard_text("BSD-3-Clause").split("\n\n", 2)[2],
    )
    cases = {
        f"Copyright 2024 Acme. Commercial use is forbidden.\n{terms}": [],
        f"Copyright 2024 Acme. Selling copies voids these terms.\n{terms}": [],
        f"Copyright 2024 Acme (non-commercial use only)\n{terms}": [],
        f"MIT License Copyright (c) 2020 J. R. Foo {' '.join(terms.split())}": ["MIT"],
        f"Copyright 2019-2024 Acme, Inc. and contributors <no-reply@acme.example>\n{terms}": [
            "MIT"
        ],
        "Copyright (c) 2020 Foo. Licensed under the MIT License.": ["MIT"],
        "Copyright 2024 Acme Inc. All rights reserved.": [
            known_licences.ALL_RIGHTS_RESERVED
        ],
        "© Acme. All rights reserved. Released under MIT": [
            known_licences.ALL_RIGHTS_RESERVED,
            "MIT",
        ],
        f"Copyright (c) The Regents of a University.\nAll rights reserved.\n\n{bsd_with_holder}": [
            "BSD-3-Clause"
        ],
        apache[: apache.index("APPENDIX")]: ["Apache-2.0"],
        apache[: apache.index("END OF TERMS")]: ["Apache-2.0"],
        apache.replace("[yyyy] [name of copyright owner]", "2031 Nobody Ltd."): [
            "Apache-2.0"
        ],
        apache[: apache.index("9. Accepting")]: [],
    }
    result = licences.detect_licences(make_documents(spark, list(cases)), known)
    assert_same_rows(result.select("doc_id", "licences"), enumerate(cases.values()))


def strip_copyright_statement(line: str) -> str:
    marker = re.search(
        r"copyright[ :]*(?=\(c\)|©|\d{4}|[\[<{])|©|\(c\)(?= *\d{4})", line
    )
    if not marker:
        return line
    remaining = line[marker.end() :].split()
    for _ in range(licences.MAX_STATEMENT_WORDS):
        if not remaining or any(
            re.match(rf"[^\w<]*{keyword}\b", remaining[0])
            for keyword in licences.LICENCE_KEYWORDS
        ):
            break
        word = remaining.pop(0)
        statement_continues = re.search(r"(^|\.)[a-z]\.$", word) or (
            remaining and (remaining[0] == "and" or remaining[0][0] == "<")
        )
        if word[-1] in ".;!" and not statement_continues:
            break
    return f"{line[: marker.start()]} {strip_copyright_statement(' '.join(remaining))}"


def reference_digest(text: str | None) -> str:
    """Normalize a full text word by word in pure Python and return its digest."""
    lines = re.split("[\r\n]", (text or "").lower().replace("&", " and "))
    words = [
        word
        for line in lines
        for word in re.findall(r"[^\W_]+", strip_copyright_statement(line))
    ]
    normalized = "".join(
        licences.EQUIVALENT_SPELLINGS.get(word, word) for word in words
    )
    for title in (
        "mitlicense",
        "isclicense",
        "bsd2clauselicense",
        "bsd3clauselicense",
        "allrightsreserved",
    ):
        normalized = normalized.removeprefix(title)
    for before, after in licences.HOLDER_DELIMITERS:
        head, *tails = normalized.split(before)
        tails = [
            tail[tail.find(after) :] if 0 < tail.find(after) <= 80 else tail
            for tail in tails
        ]
        normalized = before.join([head, *tails])
    return hashlib.sha256(
        normalized.removesuffix("allrightsreserved").encode()
    ).hexdigest()


def test_builtin_licence_and_sample_document_digests_match_reference(
    spark, known, data_dir
):
    names = sorted(
        file.name[:-4]
        for file in (resources.files("stayline.llm") / "licence_texts").iterdir()
    )
    result = licences.detect_licences(
        make_documents(spark, list(map(standard_text, names))), known
    ).drop("licences")
    assert len(names) == 15
    assert_same_rows(
        result,
        [
            (doc_id, reference_digest(standard_text(name)), name, "text")
            for doc_id, name in enumerate(names)
        ],
    )

    docs = queries.read_corpus_table(spark, data_dir, "documents").collect()
    digests = queries.document_licences(spark, data_dir).select("doc_id", "digest")
    assert_same_rows(
        digests, [(doc.doc_id, reference_digest(doc.text)) for doc in docs]
    )


def test_notices_match_full_lines_anywhere_in_text(spark, known):
    texts = [
        f"{prose(1, 100_000)}\n# Released under the MIT licence!\nLicensed under CC BY-NC 4.0.\nReleased under MIT",
        "This work is licensed under the GNU General Public License, version 3.",
        "// SPDX-License-Identifier: Apache-2.0",
        "Not released under the MIT License.",
    ]
    expected = [
        (0, ["CC-BY-NC-4.0", "MIT"], "line"),
        (1, ["GPL-3.0"], "line"),
        (2, ["Apache-2.0"], "line"),
        (3, [], None),
    ]
    assert_same_rows(
        licences.detect_licences(make_documents(spark, texts), known).select(
            "doc_id", "licences", "scope"
        ),
        expected,
    )


def test_handles_edge_case_rows_and_empty_tables(spark, known):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "Copyright 2031 Nobody")]
    docs = create_literal_df(spark, rows * 2, DOCUMENTS_SCHEMA)
    assert_same_rows(
        licences.detect_licences(docs, known).drop("digest"),
        [(doc_id, None, [], None) for doc_id, _ in rows],
    )
    assert licences.detect_licences(docs, known.limit(0)).count() == len(rows)
    assert licences.detect_licences(docs.limit(0), known).isEmpty()


def test_catalogue_loaded_from_folder_reports_all_aliases(spark, tmp_path):
    for name in ("Own-1.0", "Alias"):
        (tmp_path / f"{name}.txt").write_text("Do what\nyou like.")
    result = licences.detect_licences(
        make_documents(spark, ["do what you like"]),
        known_licences.load_licences_from_folder(spark, str(tmp_path)),
    )
    assert_same_rows(
        result.drop("digest"), [(0, "Alias", ["Alias", "Own-1.0"], "text")]
    )


@pytest.mark.skipif(
    not SYSTEM_LICENCES.is_dir(), reason="this system ships no licence texts"
)
def test_detects_system_licence_files(spark, known):
    licence_by_file = {
        "Apache-2.0": "Apache-2.0",
        "GPL-2": "GPL-2.0",
        "GPL-3": "GPL-3.0",
        "LGPL-2.1": "LGPL-2.1",
        "MPL-2.0": "MPL-2.0",
    }
    licence_by_file["BSD"] = "BSD-3-Clause"
    docs = make_documents(
        spark, [(SYSTEM_LICENCES / name).read_text() for name in licence_by_file]
    )
    assert_same_rows(
        licences.detect_licences(docs, known)
        .where("scope = 'text'")
        .select("doc_id", "licence"),
        enumerate(licence_by_file.values()),
    )


def test_detects_sample_document_notices_without_python_udfs(spark, each_data_dir):
    result = queries.document_licences(spark, each_data_dir)
    docs = queries.read_corpus_table(spark, each_data_dir, "documents").collect()
    notice_pattern = re.compile(
        r"(?im)^\W*(this work is licensed|licensed|released) under .*(\d|license)\W*$|^all rights reserved\W*$"
    )
    expected = [
        (doc.doc_id, bool(notice_pattern.search(doc.text or ""))) for doc in docs
    ]
    assert_same_rows(result.selectExpr("doc_id", "licence is not null"), expected)
    assert "BroadcastHashJoin" in get_physical_plan(result) and not re.search(
        "Python|Pandas|InArrow", get_physical_plan(result)
    )
