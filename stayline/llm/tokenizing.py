"""SentencePiece encoding and decoding of whole texts, producing the same ids as the SentencePiece library.

A BPE model encodes a text by repeatedly merging the highest-scoring adjacent pair. The result is also the only
sequence of pieces in which every adjacent pair is compatible, meaning that encoding the pair in isolation yields the
same two pieces. It can therefore be found left to right: take the longest piece that is compatible with the previous
one, and backtrack from positions where there is none.

Texts are independent, so no shuffle is needed. Within a task, texts are split at boundaries that no piece can span,
and each distinct segment is encoded once.
"""

import itertools
import math
import os
from collections.abc import Callable, Collection, Iterator, Sequence
from functools import cached_property, lru_cache, partial
from pathlib import Path
from typing import Self

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from stayline.errors import SizeLimitError
from stayline.llm import batches
from stayline.llm.piece_counts import PieceCounter
from stayline.llm.piece_model import (
    BYTE,
    CONTROL,
    NORMAL,
    SPACE_MARKER,
    UNKNOWN,
    PieceModel,
)

DEFAULT_MODEL_FILE = "piece_bpe_32k.model"
MAX_MODEL_BYTES = 64 * 2**20

# Cache limits per Python worker: the number of segments and piece pairs, and the longest segment worth caching.
MAX_CACHE_ENTRIES = 2**18
MAX_CACHED_SEGMENT_BYTES = 64


class Tokenizer:
    """Column functions for tokenizing with a single model, which is broadcast once."""

    def __init__(self, spark: SparkSession, model: PieceModel):
        self._codec = batches.broadcast(spark, PieceCodec(model))

    @classmethod
    def load(cls, spark: SparkSession, path: str | None = None) -> Self:
        """Load a model from any path Spark can read, or by default from the `TOKENIZER_DIR` directory."""
        if path is None:
            return cls(
                spark,
                PieceModel.parse(
                    Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL_FILE).read_bytes()
                ),
            )
        file = (
            spark.read.format("binaryFile")
            .load(path)
            .filter(F.col("length") <= MAX_MODEL_BYTES)
            .first()
        )
        if file is None:
            raise SizeLimitError(
                f"{path} is empty or larger than {MAX_MODEL_BYTES:,} bytes"
            )
        return cls(spark, PieceModel.parse(bytes(file.content)))

    def encode(self, text: Column | str) -> Column:
        """Encode a text of any length as token ids, without BOS or EOS. Null and empty texts yield no ids.

        Ties between merges go to the leftmost pair. The names of control pieces are treated as ordinary text.
        """
        codec = self._codec
        return batches.apply_text_kernel(
            text, lambda texts: codec.value.encode(texts), "array<int>"
        )

    def counts(self, texts: pa.Array) -> pa.Array:
        """Return the token count of each text, for use by kernels running inside a task."""
        return self._codec.value.count(texts)

    def decode(self, ids: Column | str) -> Column:
        """Decode an array of token ids to text. A null array yields an empty string.

        Control ids are skipped, null and out-of-vocabulary ids decode as the unknown piece, and each byte piece that
        is not part of a valid UTF-8 character becomes U+FFFD.
        """
        codec = self._codec

        @F.arrow_udf("string")
        def decode(id_batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for batch in id_batches:
                for rows in batches.iter_bounded_slices(
                    batch.value_lengths().to_numpy() + 1, batches.MAX_SLICE_BYTES
                ):
                    yield codec.value.decode(batch[rows])

        return decode(F.coalesce(ids, F.array()).try_cast("array<int>"))

    def round_trip(self, text: Column | str) -> Column:
        """Return a struct of a text's token `ids` and their `decoded` text, computed in a single Python UDF call."""
        codec = self._codec

        def encode_and_decode(texts: pa.Array) -> pa.Array:
            ids = codec.value.encode(texts)
            return batches.to_struct_array(ids=ids, decoded=codec.value.decode(ids))

        return batches.apply_text_kernel(
            text, encode_and_decode, "struct<ids: array<int>, decoded: string>"
        )


class BacktrackingEncoder:
    """Splits a text into BPE pieces. A character that no piece covers is returned as its own piece."""

    def __init__(self, scores: dict[str, float]):
        self._scores = scores
        self._matcher = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        for piece in scores:
            self._matcher.add_word(piece)
        self._matcher.make_automaton()
        self._next_shorter = {
            piece: self._longest_prefix(piece) for piece in scores if len(piece) > 1
        }
        self.is_compatible = lru_cache(MAX_CACHE_ENTRIES)(
            partial(self._survives_merging, scores)
        )

    def pieces(self, text: str) -> list[str]:
        """Split the text into the unique sequence of pieces in which all adjacent pairs are compatible."""
        max_lengths = [1] * len(text)
        for last_index, size in self._matcher.iter(text):
            max_lengths[last_index - size + 1] = size

        # Only one valid sequence ends at each position, so a position that failed once never needs to be retried.
        failed_bitset = bytearray(len(text) // 8 + 1)
        stack, position, piece = [""], 0, None
        while position < len(text):
            if piece is None:
                piece = text[position : position + max_lengths[position]]
            end = position + len(piece)
            if not piece:
                failed_bitset[position >> 3] |= 1 << (position & 7)
                position -= len(stack[-1])
                piece = self._next_shorter.get(stack.pop(), "")
            elif not failed_bitset[end >> 3] >> (end & 7) & 1 and self.is_compatible(
                stack[-1], piece
            ):
                stack.append(piece)
                position, piece = end, None
            else:
                piece = self._next_shorter.get(piece, "")
        return stack[1:]

    def _longest_prefix(self, piece: str) -> str:
        return next(
            (
                piece[:size]
                for size in range(len(piece) - 1, 1, -1)
                if piece[:size] in self._scores
            ),
            piece[0],
        )

    @staticmethod
    def _survives_merging(scores: dict[str, float], left: str, right: str) -> bool:
        """Check whether BPE on `left + right` yields the same two pieces. `left` is empty at the start of a text."""
        get_score = scores.get
        no_merge = -math.inf
        parts = list(left + right)
        pair_scores = [
            get_score(first + second, no_merge)
            for first, second in itertools.pairwise(parts)
        ]
        while pair_scores and (best_score := max(pair_scores)) > no_merge:
            i = pair_scores.index(best_score)
            parts[i] += parts.pop(i + 1)
            del pair_scores[i]
            if i > 0:
                pair_scores[i - 1] = get_score(parts[i - 1] + parts[i], no_merge)
            if i < len(pair_scores):
                pair_scores[i] = get_score(parts[i] + parts[i + 1], no_merge)
        return parts == ([left, right] if left else [right])


class SegmentCountCache:
    """Counts tokens per segment and caches recent counts, which takes far less memory than caching the ids."""

    def __init__(self, encoder: BacktrackingEncoder, known: Collection[str]):
        self._search, self._known = encoder, known
        self._counter = PieceCounter(known, encoder.is_compatible)
        self._remembered = {}

    def of(self, segments: pa.Array) -> np.ndarray:
        """Return the token count of each segment.

        Short uncached segments are counted in one batch. Long segments and those that need byte fallback are encoded
        individually.
        """
        values = segments.to_numpy(zero_copy_only=False)
        counts = np.fromiter(
            map(self._remembered.get, values, itertools.repeat(0)), int
        )
        to_cache = np.flatnonzero(
            (counts == 0)
            & (pc.binary_length(segments).to_numpy() <= MAX_CACHED_SEGMENT_BYTES)
        )
        counts[to_cache] = self._counter.counts(
            list(map(bytes.decode, values[to_cache]))
        )
        for i in np.flatnonzero(counts == 0):
            pieces = self._search.pieces(values[i].decode())
            counts[i] = sum(
                1 if piece in self._known else len(piece.encode()) for piece in pieces
            )
        if len(self._remembered) >= 2 * MAX_CACHE_ENTRIES:
            self._remembered.clear()
        self._remembered.update(zip(values[to_cache], counts[to_cache].tolist()))
        return counts


class PieceCodec:
    """Encodes and decodes Arrow arrays in a Python worker. Only the model is pickled; workers rebuild the lookups."""

    def __init__(self, model: PieceModel):
        self._model = model
        self._kinds = np.array(model.kinds)
        self._ids = {
            model.pieces[piece_id]: piece_id
            for piece_id in np.flatnonzero(self._kinds == NORMAL).tolist()
        }
        self._surfaces = [
            self._surface(piece, kind) for piece, kind in zip(model.pieces, model.kinds)
        ]
        self._byte_ids = {
            self._surfaces[piece_id][0]: piece_id
            for piece_id in np.flatnonzero(self._kinds == BYTE).tolist()
        }
        self._search = BacktrackingEncoder(
            {piece: model.scores[piece_id] for piece, piece_id in self._ids.items()}
        )

        # The second half holds each piece's surface form at the start of a text, without the space added by encoding.
        strip_mask = (self._kinds == NORMAL) & model.adds_leading_space
        self._surfaces += [
            text.removeprefix(b" ") if strip else text
            for text, strip in zip(self._surfaces, strip_mask)
        ]
        self._surface_column = pa.array(self._surfaces, pa.large_binary())

        # Never split two bytes that are adjacent in some piece, and never split before a UTF-8 continuation byte.
        piece_bytes = np.frombuffer(
            b"\xff".join(piece.encode() for piece in self._ids), np.uint8
        )
        self._may_cut = np.ones((256, 256), bool)
        self._may_cut[piece_bytes[:-1], piece_bytes[1:]] = False
        self._may_cut[:, 0x80:0xC0] = False

    def __reduce__(self) -> tuple:
        return type(self), (self._model,)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text."""
        segments, row_offsets = self._segments(texts)
        ids_by_segment = [
            (
                self._remembered_ids(segment)
                if len(segment) <= MAX_CACHED_SEGMENT_BYTES
                else self._segment_ids(segment)
            )
            for segment in segments.dictionary.to_numpy(zero_copy_only=False)
        ]
        ids = pa.array(ids_by_segment, pa.list_(pa.int32())).take(segments.indices)
        return batches.to_list_array(ids.offsets.to_numpy()[row_offsets], ids.values)

    def count(self, texts: pa.Array) -> pa.Array:
        """Return the token count of each text."""
        segments, row_offsets = self._segments(texts)
        counts = self._counts.of(segments.dictionary)[segments.indices.to_numpy()]
        return pa.array(
            np.diff(batches.sizes_to_offsets(counts)[row_offsets]), pa.int32()
        )

    def _segments(self, texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Split texts at boundaries that no piece can span. Return the segments and each text's offset into them."""
        texts = pc.replace_substring(texts, SPACE_MARKER, " ")
        if self._model.adds_leading_space:
            texts = pc.if_else(
                pc.equal(texts, ""), texts, pc.binary_replace_slice(texts, 0, 0, " ")
            )
        data, text_offsets = batches.to_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = self._may_cut.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return batches.from_bytes(
            data, boundaries
        ).dictionary_encode(), np.searchsorted(boundaries, text_offsets)

    @cached_property
    def _counts(self) -> SegmentCountCache:
        return SegmentCountCache(self._search, self._ids)

    @cached_property
    def _remembered_ids(self) -> Callable[[bytes], tuple[int, ...]]:
        return lru_cache(MAX_CACHE_ENTRIES)(self._segment_ids)

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text."""
        n_pieces = len(self._kinds)
        offsets = batches.sizes_to_offsets(id_lists.value_lengths().to_numpy())
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        ids = np.where(
            (ids >= 0) & (ids < n_pieces), ids, self._model.kinds.index(UNKNOWN)
        )
        kinds = self._kinds[ids]
        non_control = np.append(np.flatnonzero(kinds != CONTROL), len(ids))
        first_positions = non_control[np.searchsorted(non_control, offsets[:-1])]
        ids[first_positions[first_positions < offsets[1:]]] += n_pieces

        data, piece_offsets = batches.to_bytes(self._surface_column.take(ids))
        if self._bytes_spell_characters(data, piece_offsets, kinds == BYTE, offsets):
            return batches.from_bytes(data, piece_offsets[offsets]).cast(pa.string())
        return pa.array(
            [
                self._repaired(ids[start:end].tolist())
                for start, end in itertools.pairwise(offsets)
            ],
            pa.string(),
        )

    @staticmethod
    def _bytes_spell_characters(
        data: np.ndarray,
        piece_offsets: np.ndarray,
        is_byte: np.ndarray,
        row_offsets: np.ndarray,
    ) -> bool:
        """Check whether every run of byte pieces within a row is valid UTF-8."""
        byte_positions = np.flatnonzero(is_byte)
        is_run_start = (np.diff(byte_positions, prepend=-2) > 1) | np.isin(
            byte_positions, row_offsets
        )
        runs = np.insert(
            data[piece_offsets[byte_positions]], np.flatnonzero(is_run_start), 0
        ).tobytes()
        return runs.decode(errors="ignore").encode() == runs

    def _repaired(self, ids: Sequence[int]) -> str:
        kinds = self._model.kinds
        runs = itertools.groupby(ids, lambda piece_id: kinds[piece_id % len(kinds)])
        text = "".join(
            b"".join(self._surfaces[i] for i in run).decode(errors="surrogateescape")
            for _, run in runs
        )
        return text.translate(dict.fromkeys(range(0xDC80, 0xDD00), "\ufffd"))

    def _segment_ids(self, segment: bytes) -> tuple[int, ...]:
        ids = []
        for piece in self._search.pieces(segment.decode()):
            if piece in self._ids:
                ids.append(self._ids[piece])
            else:
                ids.extend(self._byte_ids[byte] for byte in piece.encode())
        return tuple(ids)

    def _surface(self, piece: str, kind: int) -> bytes:
        if kind == BYTE:
            return bytes([int(piece.strip("<>"), 16)])
        return {NORMAL: piece, UNKNOWN: self._model.unknown_surface, CONTROL: ""}[
            kind
        ].encode()
