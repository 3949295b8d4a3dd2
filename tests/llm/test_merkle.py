"""Tests for the manifest against a pure-Python Merkle tree built level by level. The tampered texts are synthetic."""

import hashlib
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from stayline.llm import merkle
from stayline.llm.merkle import Manifest, TreeSpec
from stayline.operators.bounded import create_literal_df
from tests.llm.samples import EDGE_CASE_TEXTS, with_conflicting_columns
from tests.support import assert_same_rows, assert_scalable_plan

DOCUMENTS_SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"


def sha256(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def compute_leaf_hash(row: tuple) -> str:
    return sha256(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in row
        )
    )


def tree(nodes: list[str], arity: int) -> tuple[str, list[list[dict]]]:
    """Build a Merkle tree and return its root and the inclusion proof for each leaf."""
    proofs, leaves_per_node = [[] for _ in nodes], 1
    while len(nodes) > 1:
        for leaf_idx, proof in enumerate(proofs):
            node_idx = leaf_idx // leaves_per_node
            start = node_idx - node_idx % arity
            proof.append(
                {
                    "left": "".join(nodes[start:node_idx]),
                    "right": "".join(nodes[node_idx + 1 : start + arity]),
                }
            )
        nodes, leaves_per_node = [
            sha256(*nodes[start : start + arity])
            for start in range(0, len(nodes), arity)
        ], leaves_per_node * arity
    return nodes[0], proofs


def expected_proofs(rows: list[tuple], arity: int = 8) -> list[tuple]:
    """Return the expected id, leaf hash, subroot, root and proof for each row."""
    langs = sorted(
        {row[2] for row in rows},
        key=lambda lang: (lang is not None, (lang or "").encode()),
    )
    groups = [
        sorted(
            (row[0] is not None, row[0], compute_leaf_hash(row))
            for row in rows
            if row[2] == lang
        )
        for lang in langs
    ]
    subtrees = [tree([leaf for *_, leaf in group], arity) for group in groups]
    root, subroot_proofs = tree([subroot for subroot, _ in subtrees], arity)
    return [
        (doc_id, leaf, subroot, root, proof + subroot_proof)
        for group, (subroot, proofs), subroot_proof in zip(
            groups, subtrees, subroot_proofs
        )
        for (_, doc_id, leaf), proof in zip(group, proofs)
    ]


def make_grouped_rows(group_sizes: dict) -> list[tuple]:
    langs = [lang for lang, size in group_sizes.items() for _ in range(size)]
    return [
        (i * 7919 % 10_007 - 500, "s", lang, i, f"text {i}")
        for i, lang in enumerate(langs)
    ]


@pytest.mark.usefixtures("many_partitions")
@pytest.mark.parametrize(
    "spec", [TreeSpec(), TreeSpec(arity=3, block_levels=2)], ids=["wide", "deep"]
)
def test_proofs_at_sibling_group_block_and_tier_boundaries(spark, spec):
    group_sizes = {
        None: 9,
        "": 1,
        "a": 2,
        "B": 8,
        "é": 64,
        "\uffee": 65,
        "🧠": 81,
        "de": 82,
        "en": 512,
        "fr": 513,
    }
    rows = make_grouped_rows(group_sizes | {"hot": 1_100})
    manifest = Manifest.build(
        with_conflicting_columns(create_literal_df(spark, rows, DOCUMENTS_SCHEMA)), spec
    )
    assert_scalable_plan(manifest.proofs())
    assert_same_rows(manifest.proofs(), expected_proofs(rows, spec.arity))
    assert (
        manifest.proofs()
        .filter(merkle.compute_root_from_proof("leaf", "proof") != manifest.root())
        .isEmpty()
    )
    max_level_length = manifest.blocks.selectExpr(
        "max(length(get(levels, 0)))"
    ).first()[0]
    assert max_level_length == spec.block_nodes * merkle.DIGEST_CHARS


def test_verify_accepts_edge_case_rows_and_rejects_tampered_or_unknown_rows(
    spark, workspace
):
    rows = [
        (doc_id, None, "x", None, text)
        for doc_id, text in enumerate([*EDGE_CASE_TEXTS, "-", "é" * 3_000_000])
    ]
    rows += [
        rows[4],
        (4, "other", "y", 1, "same id"),
        (None, None, None, None, None),
        (None, "s", None, -1, ""),
    ]
    Manifest.build(
        with_conflicting_columns(create_literal_df(spark, rows, DOCUMENTS_SCHEMA))
    ).save(workspace)
    manifest = Manifest.load(workspace)
    assert_same_rows(manifest.proofs(), expected_proofs(rows))

    invalid_rows = [(0, None, "x", None, ""), (4, "other", "y", 1, "Same id")]
    invalid_rows += [(None, "t", None, 0, ""), (99, "s", "x", 1, "new")]
    result = manifest.verify(
        with_conflicting_columns(
            create_literal_df(spark, rows + invalid_rows, DOCUMENTS_SCHEMA)
        )
    )
    expected = [(row[0], row in rows, row[0] == 99) for row in rows + invalid_rows]
    assert_same_rows(
        result.selectExpr("doc_id", "verified", "folded_root is null"), expected
    )


def test_root_is_leaf_hash_for_single_row_and_none_for_empty_table(spark):
    row = (1, "s", "en", 3, "one")
    docs = create_literal_df(spark, [row], DOCUMENTS_SCHEMA)
    leaf = compute_leaf_hash(row)
    assert_same_rows(
        Manifest.build(docs).verify(docs), [(1, leaf, leaf, leaf, [], leaf, True)]
    )
    empty_manifest = Manifest.build(docs.limit(0))
    assert (
        empty_manifest.root() is None
        and empty_manifest.proofs().isEmpty()
        and empty_manifest.verify(docs.limit(0)).isEmpty()
    )
    with pytest.raises(ValueError):
        replace(empty_manifest.spec, arity=1)
