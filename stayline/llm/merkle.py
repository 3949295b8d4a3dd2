"""Merkle manifest for a dataset: a single root digest and a short inclusion proof for every row.

Each group of rows, such as a language, has its own tree, and the group subroots are the leaves of a top-level tree.
Trees are partitioned into aligned blocks of a few levels. A block stores each level as one string of hex digests, so
a parent is the hash of a fixed-width substring, and a node's siblings are the substrings on either side of it. The
block roots become the input nodes of the next tier of blocks, until a single block remains.

Only ids and digests are shuffled, no task holds more than one block of any group, and per-row proofs are expanded
only after the last join. The implementation uses only built-in Spark functions.
"""

from collections.abc import Sequence
from dataclasses import asdict, dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayline.functions.values import quoted, record
from stayline.llm.expressions import let
from stayline.operators.bounded import join_lookup, salted_join
from stayline.operators.ordering import SlicedOrder
from stayline.sources.scratch import checkpoint
from stayline.sources.workspace import Workspace

DIGEST_CHARS = 64
PROOF_TYPE = "array<struct<left: string, right: string>>"


@dataclass(frozen=True)
class TreeSpec:
    """The columns hashed into each leaf and the shape of the trees. `block_levels` does not affect any digest."""

    columns: Sequence[str] = ("doc_id", "source", "lang", "n_chars", "text")
    id_column: str = "doc_id"
    group_column: str = "lang"
    arity: int = 8
    block_levels: int = 3

    def __post_init__(self) -> None:
        if self.arity < 2 or self.block_levels < 1:
            raise ValueError(
                "A node needs at least two children, and a block at least one level"
            )

    @property
    def block_nodes(self) -> int:
        """The number of nodes on the lowest level of a full block."""
        return self.arity**self.block_levels

    def leaf(self) -> Column:
        """Return the SHA-256 of a row's columns, each encoded as `<UTF-8 byte length>:<text>`, or `-` if null."""
        values = [F.col(quoted(name)).cast("string") for name in self.columns]
        length_prefixed = [
            F.coalesce(
                F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")
            )
            for v in values
        ]
        return F.sha2(F.concat(*length_prefixed), 256)


@dataclass(frozen=True)
class Manifest:
    """The `leaves` with their positions, and the lowest tier of `blocks`, each with the proof for its block root."""

    spec: TreeSpec
    leaves: DataFrame
    blocks: DataFrame

    @classmethod
    def build(cls, df: DataFrame, spec: TreeSpec = TreeSpec()) -> Self:
        """Hash every row, regardless of length, and build the trees. Columns not in the spec are ignored.

        Leaves are sorted by id and subroots by group: ascending, nulls first, with strings compared by UTF-8 bytes.
        Rows with the same id are sorted by digest, and each duplicate gets its own leaf. While a level has more than
        one node, each run of up to `arity` nodes is hashed into a parent, even a final run of one. A single leaf is
        its own subroot. Empty input has no root.
        """
        tree_key = F.struct(F.col(quoted(spec.group_column)).alias("value")).alias(
            "tree"
        )
        leaves = _assign_positions(
            checkpoint(_hash_leaves(df, spec, tree_key)), ["id", "node"]
        )
        tiers = _build_tiers(leaves, spec)

        subroots = tiers[-1].select(
            F.lit(0).alias("tree"),
            F.col("tree").alias("group"),
            F.col("top").alias("node"),
        )
        subroots = _assign_positions(subroots, ["group"])
        top_level_tiers = _build_tiers(subroots, spec)
        root_df = top_level_tiers[-1].select(
            "tree",
            F.array().cast(PROOF_TYPE).alias("above"),
            F.col("top").alias("root"),
        )
        subroot_proofs = _assign_blocks(subroots, spec).join(
            _descend(top_level_tiers, root_df, spec), ["tree", "block"]
        )
        subroot_proofs = subroot_proofs.select(
            "group", _build_proof(spec), "node", "root"
        ).toDF("tree", "above", "subroot", "root")
        return cls(
            spec, leaves.drop("size"), checkpoint(_descend(tiers, subroot_proofs, spec))
        )

    @classmethod
    def load(cls, workspace: Workspace) -> Self:
        """Load a manifest written by `save`."""
        leaves = workspace.read("leaves")
        blocks = workspace.read("blocks")
        return cls(TreeSpec(**workspace.read_note("tree.json")), leaves, blocks)

    def save(self, workspace: Workspace) -> None:
        """Write the manifest to the workspace. Storage is about two digests per row."""
        workspace.write_note("tree.json", asdict(self.spec))
        workspace.write("leaves", self.leaves)
        workspace.write("blocks", self.blocks)

    def root(self) -> str | None:
        """Return the root digest of the dataset, or None if it is empty."""
        return next((row.root for row in self.blocks.select("root").take(1)), None)

    def proofs(self) -> DataFrame:
        """Return one row per leaf with the id, `leaf`, `subroot`, `root` and `proof`.

        A proof lists the `left` and `right` siblings at each level of the path from the leaf to the root.
        """
        return self._described(
            _assign_blocks(self.leaves, self.spec).join(self.blocks, ["tree", "block"])
        )

    def verify(self, df: DataFrame) -> DataFrame:
        """Return the columns of `proofs`, plus `folded_root` and `verified`, for each input row, including duplicates.

        Each row is rehashed and is verified if its hash and the stored proof for its id reproduce the root. Ids are
        matched null-safely. If several leaves share the id, the first with a matching digest is used, falling back to
        the first overall. Rows whose id is not in the manifest get nulls and fail verification. Empty input returns
        no rows.
        """
        first_location = F.min(F.struct("tree", "position", "node"))
        first_leaves = self.leaves.groupBy("id").agg(first_location.alias("first"))
        alternate_leaves = (
            self.leaves.groupBy("id", "node")
            .agg(first_location.alias("equal"))
            .join(first_leaves, "id")
        )
        alternate_leaves = alternate_leaves.filter(
            F.col("equal") != F.col("first")
        ).drop("first")

        hashed_df = checkpoint(_hash_leaves(df, self.spec))
        matched_df = join_lookup(
            salted_join(hashed_df, first_leaves, ["id"], "left"),
            alternate_leaves,
            ["id", "node"],
            "left",
        )
        located_df = matched_df.select(
            "id",
            F.col("node").alias("claim"),
            F.coalesce("equal", "first").alias("place"),
        )
        located_df = checkpoint(
            _assign_blocks(located_df.select("id", "claim", "place.*"), self.spec)
        )
        proofs_df = self._described(
            salted_join(located_df, self.blocks, ["tree", "block"], "left"), "claim"
        )
        recomputed_df = proofs_df.withColumn(
            "folded_root", compute_root_from_proof("claim", "proof")
        ).drop("claim")
        return recomputed_df.withColumn(
            "verified", F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False))
        )

    def _described(self, nodes: DataFrame, *extra_columns: str) -> DataFrame:
        row_id = F.col("id.value").alias(self.spec.id_column)
        return nodes.select(
            row_id,
            F.col("node").alias("leaf"),
            "subroot",
            "root",
            _build_proof(self.spec),
            *extra_columns,
        )


def compute_root_from_proof(leaf: Column | str, proof: Column | str) -> Column:
    """Recompute the Merkle root from a leaf digest and its inclusion proof."""
    return F.aggregate(
        proof,
        leaf,
        lambda node, step: F.sha2(F.concat(step["left"], node, step["right"]), 256),
    )


def proof_digest(proof: Column | str) -> Column:
    """Return the SHA-256 of all siblings in a proof, concatenated level by level from left to right."""
    return F.sha2(
        F.array_join(
            F.transform(proof, lambda step: F.concat(step["left"], step["right"])), ""
        ),
        256,
    )


def _hash_leaves(df: DataFrame, spec: TreeSpec, *extra_columns: Column) -> DataFrame:
    # Ids and groups are wrapped in structs so that joins and sorts are null-safe.
    id_key = F.struct(F.col(quoted(spec.id_column)).alias("value"))
    return df.select(id_key.alias("id"), spec.leaf().alias("node"), *extra_columns)


def _assign_positions(nodes: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Add each node's zero-based `position` in its tree and the `size` of the tree's lowest level."""
    ranked_df = (
        SlicedOrder.by_range(nodes, ["tree"], order_by)
        .with_rank("position", "size")
        .result()
    )
    return checkpoint(ranked_df.withColumn("position", F.col("position") - 1))


def _assign_blocks(nodes: DataFrame, spec: TreeSpec) -> DataFrame:
    return nodes.withColumn("block", F.expr(f"position div {spec.block_nodes}"))


def _build_tiers(nodes: DataFrame, spec: TreeSpec) -> list[DataFrame]:
    """Build tiers of blocks bottom-up from nodes with assigned positions. The last tier has one block per tree."""
    tiers = []
    max_tree_size = nodes.agg(F.max("size")).first()[0] or 0
    while not tiers or max_tree_size > spec.block_nodes ** len(tiers):
        tiers.append(checkpoint(_build_blocks(nodes, spec)))
        n_blocks = f"(size + {spec.block_nodes - 1}) div {spec.block_nodes}"
        nodes = tiers[-1].selectExpr(
            "tree", "block as position", "top as node", f"{n_blocks} as size"
        )
    return tiers


def _build_blocks(nodes: DataFrame, spec: TreeSpec) -> DataFrame:
    """Compute each block's `levels` as digest strings and its root, `top`, stopping early at the tree's root."""
    chars_per_parent = spec.arity * DIGEST_CHARS

    def hash_level(level: Column) -> Column:
        starts = F.sequence(F.lit(1), F.octet_length(level), F.lit(chars_per_parent))
        return F.array_join(
            F.transform(
                starts,
                lambda start: F.sha2(F.substring(level, start, chars_per_parent), 256),
            ),
            "",
        )

    def append_parent_level(levels: Column, subtree_size: Column) -> Column:
        extended_levels = F.array_append(
            levels, let(F.element_at(levels, -1), hash_level)
        )
        return F.when(F.col("size") > subtree_size, extended_levels).otherwise(levels)

    lowest_level = F.array_join(
        F.sort_array(F.collect_list(F.struct("position", "node")))["node"], ""
    )
    blocks = (
        _assign_blocks(nodes, spec)
        .groupBy("tree", "block", "size")
        .agg(lowest_level.alias("lowest"))
    )
    subtree_sizes = F.array(
        *[F.lit(spec.arity**level) for level in range(spec.block_levels)]
    )
    levels_df = blocks.withColumn(
        "grown",
        F.aggregate(
            subtree_sizes, F.array("lowest").cast("array<string>"), append_parent_level
        ),
    )
    levels = F.slice("grown", 1, F.size("grown") - 1)
    block_root = F.element_at("grown", -1)
    return levels_df.select(
        "tree", "block", "size", levels.alias("levels"), block_root.alias("top")
    )


def _descend(
    tiers: Sequence[DataFrame], root_proofs: DataFrame, spec: TreeSpec
) -> DataFrame:
    """Propagate proofs down to the lowest tier and return its blocks, with the proof for each block root in `above`.

    `root_proofs` holds the proof for each tree's root. Its other columns are passed through.
    """
    passthrough_columns = root_proofs.drop("tree", "above").columns
    blocks = tiers[-1].join(root_proofs, "tree")
    for tier in reversed(tiers[:-1]):
        child_blocks = _assign_blocks(
            tier.selectExpr("tree", "block as position", "levels as lower"), spec
        )
        joined_df = child_blocks.join(blocks, ["tree", "block"]).select(
            "tree", "position", "lower", _build_proof(spec), *passthrough_columns
        )
        blocks = joined_df.toDF(
            "tree", "block", "levels", "above", *passthrough_columns
        )
    return blocks.select("tree", "block", "levels", "above", *passthrough_columns)


def _build_proof(spec: TreeSpec) -> Column:
    """Build the proof for the node at `position`. The row must also have its block's `levels` and `above` columns."""

    def get_siblings(level: int) -> Column:
        def slice_level(start_index: Column, n_nodes: Column) -> Column:
            return F.substring(
                F.get("levels", level),
                start_index * DIGEST_CHARS + 1,
                n_nodes * DIGEST_CHARS,
            )

        node_index = F.expr(
            f"int(position % {spec.block_nodes} div {spec.arity**level})"
        )
        n_left = node_index % spec.arity
        siblings = record(
            left=slice_level(node_index - n_left, n_left),
            right=slice_level(node_index + 1, spec.arity - 1 - n_left),
        )
        return F.when(F.size("levels") > level, F.array(siblings)).otherwise(F.array())

    return F.concat(*map(get_siblings, range(spec.block_levels)), "above").alias(
        "proof"
    )
