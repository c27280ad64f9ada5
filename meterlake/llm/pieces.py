"""SentencePiece BPE encoding and decoding (Kudo and Richardson, EMNLP 2018) on flat arrays.

Pieces never cross word boundaries, so the distinct words of a chunk are encoded together in
vectorized merge rounds. Each round looks up the rank of every adjacent pair, merges the leftmost
lowest-ranked pair of every word, and compacts the array, until no mergeable pair remains. The ids
match those of the ``sentencepiece`` library, which is only used to load and validate the model.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from sentencepiece import SentencePieceProcessor

from meterlake.errors import InvalidArgument
from meterlake.llm.batches import (
    flatten_to_bytes,
    lengths_to_offsets,
    map_texts,
    concat_ranges,
    to_struct_array,
)

# The character SentencePiece uses to represent a space.
SPACE_MARK = "▁"
# Each merge in a word costs a full round, so words longer than this are merged with a heap instead.
LONG_WORD = 256

_NO_MERGE = (1 << 31) - 1
_TEXTS_PER_BATCH = 512
# Placeholder for control ids until byte-piece sequences are validated. Never occurs in valid UTF-8.
_CONTROL_BYTE = b"\xff"
_SURROGATE_REPLACEMENTS = {0xDC00 + byte: "�" for byte in range(0x80, 0xFF)} | {
    0xDC00 + _CONTROL_BYTE[0]: None
}


@dataclass(frozen=True)
class PieceModel:
    """A BPE vocabulary stored as arrays.

    A symbol is a piece id, or ``size`` plus the code point of an out-of-vocabulary character.
    ``pairs`` lists the mergeable pairs of adjacent symbols. ``ranks`` and ``merged`` have one entry
    per pair, plus a trailing sentinel for all other pairs.
    """

    size: int
    unknown_id: int
    byte_ids: np.ndarray
    control_ids: np.ndarray
    characters: dict[int, int]
    pairs: np.ndarray
    ranks: np.ndarray
    merged: np.ndarray
    surfaces: pa.Array

    @classmethod
    def load(cls, path: str) -> PieceModel:
        """Load a BPE model with byte fallback and no normalization, rejecting any other model."""
        processor = SentencePieceProcessor(model_file=path)
        model = cls._of(processor)
        pieces = processor.id_to_piece(list(range(model.size)))
        probes = ["  Ａ\t\U0010fffd b ", " ".join(pieces), "".join(pieces[::50])]
        if model.encode(pa.array(probes)).to_pylist() != processor.encode(
            probes, num_threads=1
        ):
            raise InvalidArgument(
                f"{path} isn't a BPE model with byte fallback and no normaliser"
            )
        return model

    @classmethod
    def _of(cls, processor: SentencePieceProcessor) -> PieceModel:
        ids = list(range(len(processor)))
        pieces = processor.id_to_piece(ids)
        scores = np.array(processor.get_score(ids))
        byte_ids = np.array(
            [processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        )
        control_ids = np.flatnonzero(processor.is_control(ids))
        special_surfaces = {
            piece_id: bytes([byte]) for byte, piece_id in enumerate(byte_ids.tolist())
        }
        special_surfaces[byte_ids[_CONTROL_BYTE[0]]] = "�".encode()
        special_surfaces |= dict.fromkeys(control_ids.tolist(), _CONTROL_BYTE)
        special_surfaces[processor.unk_id()] = processor.decode(
            [processor.unk_id()]
        ).encode()

        vocab = {
            piece: piece_id
            for piece_id, piece in enumerate(pieces)
            if piece_id not in special_surfaces
        }
        merges = {
            vocab[piece[:split]] << 32 | vocab[piece[split:]]: piece_id
            for piece, piece_id in vocab.items()
            for split in range(1, len(piece))
            if piece[:split] in vocab and piece[split:] in vocab
        }
        merged = np.array(list(merges.values()), np.int64)
        # Each piece has two surface forms: mid-text, and start-of-text with a leading space dropped.
        surfaces = [
            special_surfaces.get(piece_id)
            or piece.removeprefix(prefix).replace(SPACE_MARK, " ").encode()
            for prefix in ("", SPACE_MARK)
            for piece_id, piece in enumerate(pieces)
        ]
        return cls(
            size=len(ids),
            unknown_id=processor.unk_id(),
            byte_ids=byte_ids,
            control_ids=control_ids,
            characters={
                ord(piece): piece_id
                for piece, piece_id in vocab.items()
                if len(piece) == 1
            },
            pairs=np.array(list(merges), np.int64),
            ranks=np.append(
                np.unique(-scores[merged], return_inverse=True)[1], _NO_MERGE
            ),
            merged=np.append(merged, -1),
            surfaces=pa.array(surfaces, pa.binary()),
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as token ids, without BOS or EOS ids."""
        texts = pc.replace_substring(texts.cast(pa.string()), SPACE_MARK, " ")
        dummy_prefix = pc.if_else(pc.equal(texts, ""), "", " ")
        data, offsets = flatten_to_bytes(
            pc.binary_join_element_wise(dummy_prefix, texts, "")
        )
        # A word is a run of spaces plus everything after it, up to the next space.
        is_word_start = np.append(data == ord(" "), True)
        is_word_start[1:-1] &= ~is_word_start[:-2]
        is_word_start[offsets] = True
        word_offsets = np.flatnonzero(is_word_start)
        buffers = [None, pa.py_buffer(word_offsets), pa.py_buffer(data)]
        words = pa.Array.from_buffers(pa.large_string(), len(word_offsets) - 1, buffers)
        dict_encoded = words.dictionary_encode()
        ids = self._encode_words(dict_encoded.dictionary).take(dict_encoded.indices)
        first_word_indices = np.searchsorted(word_offsets, offsets)
        return pa.ListArray.from_arrays(
            ids.offsets.take(first_word_indices), ids.values
        )

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text."""
        ids = pc.fill_null(id_lists.flatten(), self.unknown_id).to_numpy()
        ids = np.where((ids >= 0) & (ids < self.size), ids, self.unknown_id)
        offsets = lengths_to_offsets(
            pc.fill_null(pc.list_value_length(id_lists), 0).to_numpy()
        )
        non_control_indices = np.append(
            np.flatnonzero(~np.isin(ids, self.control_ids)), len(ids)
        )
        first_indices = non_control_indices[
            np.searchsorted(non_control_indices, offsets[:-1])
        ]
        ids[first_indices[first_indices < offsets[1:]]] += self.size

        raw_bytes = pc.binary_join(
            pa.ListArray.from_arrays(offsets, self.surfaces.take(ids)), b""
        )
        try:
            return raw_bytes.cast(pa.string())
        except pa.ArrowInvalid:
            escaped = [
                text.decode(errors="surrogateescape") for text in raw_bytes.to_pylist()
            ]
            return pa.array(
                [text.translate(_SURROGATE_REPLACEMENTS) for text in escaped],
                pa.string(),
            )

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        code_points = np.frombuffer(
            flatten_to_bytes(words)[0].tobytes().decode().encode("utf-32-le"), "<u4"
        )
        symbols, lengths = self._merge(
            self._symbols[code_points], pc.utf8_length(words).to_numpy()
        )

        # Byte fallback: encode out-of-vocabulary characters as their UTF-8 byte pieces.
        widths = 1 + np.searchsorted(
            [0x80, 0x800, 0x10000], symbols - self.size, "right"
        )
        oov_utf32 = (symbols[symbols >= self.size] - self.size).astype("<u4").tobytes()
        ids = np.repeat(symbols, widths).astype(np.int32)
        ids[ids >= self.size] = self.byte_ids[
            list(oov_utf32.decode("utf-32-le").encode())
        ]
        return pa.ListArray.from_arrays(
            lengths_to_offsets(widths)[lengths_to_offsets(lengths)], ids
        )

    def _merge(
        self, symbols: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply BPE merges to each word in a flat array and return the new symbols and lengths."""
        result = symbols.copy()
        word_starts = lengths_to_offsets(lengths)[:-1]
        merged_lengths = lengths.copy()
        is_short = lengths <= LONG_WORD
        for idx in np.flatnonzero(~is_short):
            merged = self._merge_by_heap(
                symbols[word_starts[idx] :][: lengths[idx]].tolist()
            )
            result[word_starts[idx] :][: len(merged)], merged_lengths[idx] = (
                merged,
                len(merged),
            )

        word_indices = np.flatnonzero(is_short)
        symbols = symbols[np.repeat(is_short, lengths)]
        lengths = lengths[is_short]
        while len(word_indices):
            offsets = lengths_to_offsets(lengths)
            pair_indices = self._pair_index.get_indexer(
                symbols << 32 | np.roll(symbols, -1)
            )
            pair_indices[offsets[1:] - 1] = -1
            best_merges = np.minimum.reduceat(
                self.ranks[pair_indices] << 32 | np.arange(len(pair_indices)),
                offsets[:-1],
            )
            is_active = best_merges >> 32 != _NO_MERGE
            keep_mask = np.repeat(is_active, lengths)

            finished = word_indices[~is_active]
            merged_lengths[finished] = lengths[~is_active]
            result[concat_ranges(word_starts[finished], merged_lengths[finished])] = (
                symbols[~keep_mask]
            )

            left = best_merges[is_active] & 0xFFFFFFFF
            symbols[left], keep_mask[left + 1] = self.merged[pair_indices[left]], False
            symbols = symbols[keep_mask]
            word_indices = word_indices[is_active]
            lengths = lengths[is_active] - 1
        return result[concat_ranges(word_starts, merged_lengths)], merged_lengths

    def _merge_by_heap(self, word: list[int]) -> list[int]:
        """Merge one word in O(n log n) time, with the same merge order as the vectorized path."""
        symbols = [-1, *word, -1]
        prev_idx = list(range(-1, len(word) + 1))
        next_idx = list(range(1, len(word) + 3))
        heap: list[tuple[int, int, int, int]] = []

        def push_candidate(left: int) -> None:
            pair = symbols[left] << 32 | symbols[next_idx[left]]
            if pair in self._merges:
                rank, merged = self._merges[pair]
                heapq.heappush(heap, (rank, left, pair, merged))

        for left in range(1, len(word)):
            push_candidate(left)
        while heap:
            _, left, pair, merged = heapq.heappop(heap)
            right = next_idx[left]
            if symbols[left] << 32 | symbols[right] == pair:
                symbols[left], symbols[right] = merged, -1
                next_idx[left], prev_idx[next_idx[right]] = next_idx[right], left
                push_candidate(prev_idx[left])
                push_candidate(left)
        return [symbol for symbol in symbols if symbol >= 0]

    @cached_property
    def _symbols(self) -> np.ndarray:
        """Lookup table from code point to symbol."""
        symbols = np.arange(0x110000) + self.size
        symbols[list(self.characters)] = list(self.characters.values())
        symbols[ord(" ")] = symbols[ord(SPACE_MARK)]
        return symbols

    @cached_property
    def _pair_index(self) -> pd.Index:
        return pd.Index(self.pairs)

    @cached_property
    def _merges(self) -> dict[int, tuple[int, int]]:
        return dict(
            zip(self.pairs.tolist(), zip(self.ranks.tolist(), self.merged.tolist()))
        )

    def __getstate__(self) -> dict[str, object]:
        """Exclude cached lookup tables from pickling; tasks rebuild them instead."""
        return {
            name: value
            for name, value in vars(self).items()
            if not name.startswith("_")
        }


def encode(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Add each text's token ``ids``, without truncation. Null and empty texts get an empty array.

    Ties on rank merge the leftmost pair first. Duplicate rows are each encoded, empty input
    produces empty output, and an existing ``ids`` column is overwritten.
    """
    return docs.withColumn("ids", map_texts("text", model.encode, "array<int>"))


def decode(rows: DataFrame, model: PieceModel) -> DataFrame:
    """Decode ``ids`` into a ``decoded`` column. A null array decodes to an empty string.

    Control ids are dropped, and each invalid UTF-8 byte is replaced with U+FFFD. Null and
    out-of-vocabulary ids are treated as the unknown id.
    """

    def decode_in_batches(id_lists: pa.Array) -> pa.Array:
        starts = range(0, len(id_lists), _TEXTS_PER_BATCH)
        return pa.concat_arrays(
            [model.decode(id_lists.slice(start, _TEXTS_PER_BATCH)) for start in starts]
        )

    return rows.withColumn("decoded", arrow_udf(decode_in_batches, "string")("ids"))


def round_trip(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Add the ``encode`` and ``decode`` columns with one transfer to Python instead of two."""

    def encode_and_decode(texts: pa.Array) -> pa.Array:
        ids = model.encode(texts)
        return to_struct_array(ids=ids, decoded=model.decode(ids))

    result = map_texts("text", encode_and_decode, "ids array<int>, decoded string")
    return docs.withColumns({name: result[name] for name in ("ids", "decoded")})
