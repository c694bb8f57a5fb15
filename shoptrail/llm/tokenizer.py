"""SentencePiece encoding and decoding for BPE vocabularies with byte fallback.

Adjacent symbol pairs are merged from a priority queue, highest score first. A merge cannot span two
characters that are never adjacent in any piece, so each batch is split at those boundaries and each
distinct segment is merged once. The sentencepiece library loads the model, normalises text and
validates the results.
"""

from __future__ import annotations

import re
from array import array
from heapq import heapify, heappop, heappush
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from shoptrail.llm.batches import broadcast_model, map_batches
from shoptrail.llm.corpus import pack_documents, unpack_documents, to_utf8_bytes

MAX_MODEL_BYTES = 64 << 20
MAX_CACHED_SEGMENTS = 600_000
MAX_CACHED_SEGMENT_BYTES = 48

_SPACE = "\u2581"
_INVALID_BYTE_PATTERN = re.compile("[\udc80-\udcff]")


class PieceCodec:
    """BPE encoder and decoder with a cache of merged segments in each Python worker."""

    def __init__(self, model_path: str | Path) -> None:
        if Path(model_path).stat().st_size > MAX_MODEL_BYTES:
            raise ValueError(f"{model_path} is too large to send to every executor")
        self._library = processor = SentencePieceProcessor(model_file=str(model_path))
        pieces = [processor.id_to_piece(i) for i in range(processor.get_piece_size())]
        self._byte_ids = [
            processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)
        ]
        if not all(map(processor.is_byte, self._byte_ids)):
            raise ValueError(f"{model_path} has no byte fallback")
        special_tokens = {i: b"" for i in range(len(pieces)) if processor.is_control(i)}
        special_tokens[processor.unk_id()] = processor.decode(
            [processor.unk_id()]
        ).encode()
        special_tokens.update(
            (i, bytes([byte])) for byte, i in enumerate(self._byte_ids)
        )

        self._ids = {
            piece: i for i, piece in enumerate(pieces) if i not in special_tokens
        }
        self._costs = {piece: -processor.get_score(i) for piece, i in self._ids.items()}
        self._surfaces = [
            special_tokens.get(i, piece.replace(_SPACE, " ").encode())
            for i, piece in enumerate(pieces)
        ]
        adds_dummy_prefix = processor.normalize("a").startswith(_SPACE)
        self._opens_with_added_space = {
            i
            for piece, i in self._ids.items()
            if adds_dummy_prefix and piece[0] == _SPACE
        }
        # Byte pairs that can occur inside one token: those within a UTF-8 character or a vocabulary piece.
        self._joinable = np.zeros((256, 256), bool)
        self._joinable[:, 0x80:0xC0] = True
        for piece in map(str.encode, self._ids):
            for pair in zip(piece, piece[1:]):
                self._joinable[pair] = True
        self._merged: dict[bytes, bytes] = {}

    def encode(self, texts: list[bytes]) -> pa.ListArray:
        """Return the token ids for each text, without BOS and EOS ids."""
        normalised = [self._library.normalize(text) if text else b"" for text in texts]
        text_offsets = np.cumsum([0, *map(len, normalised)])
        data = np.frombuffer(b"".join(normalised), np.uint8)
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~self._joinable.ravel().take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        is_boundary[text_offsets] = True
        segment_offsets = np.flatnonzero(is_boundary)
        segments = _binary_array(segment_offsets, data).dictionary_encode()

        get_cached = self._merged.get
        merged = [
            get_cached(segment) or self._remember(segment)
            for segment in segments.dictionary.to_numpy(False)
        ]
        id_offsets = np.cumsum([0, *map(len, merged)], dtype=np.int32) // 4
        ids = pa.ListArray.from_arrays(
            id_offsets, np.frombuffer(b"".join(merged), np.int32)
        ).take(segments.indices)
        return pa.ListArray.from_arrays(
            ids.offsets.take(np.searchsorted(segment_offsets, text_offsets)), ids.values
        )

    def decode(self, id_lists: pa.ListArray) -> list[str]:
        """Decode each list of token ids to text. Each invalid UTF-8 byte is replaced with U+FFFD."""
        surfaces = pa.array(self._surfaces, pa.large_binary())
        texts = []
        for id_list in id_lists:
            ids = (
                id_list.values.drop_null()
                if id_list.is_valid
                else pa.array([], pa.int32())
            )
            _, offsets, data = surfaces.take(ids).buffers()
            first_id = next((i for i in ids.to_numpy() if self._surfaces[i]), None)
            text = bytes(data)[
                first_id
                in self._opens_with_added_space : np.frombuffer(offsets, np.int64)[
                    len(ids)
                ]
            ]
            try:
                texts.append(text.decode())
            except UnicodeDecodeError:
                texts.append(
                    _INVALID_BYTE_PATTERN.sub(
                        "\ufffd", text.decode(errors="surrogateescape")
                    )
                )
        return texts

    def round_trip(self, texts: list[bytes], check_every: int) -> pa.StructArray:
        """Return ``(ids, decoded)`` for each text, validating the first and every n-th against sentencepiece."""
        ids = self.encode(texts)
        decoded = self.decode(ids)
        for i in range(0, len(texts), check_every):
            expected_ids = self._library.encode(texts[i])
            if ids[i].values.to_numpy().tolist() != expected_ids or decoded[
                i
            ] != self._library.decode(expected_ids):
                raise ValueError(
                    "the sentencepiece library disagrees; the model is no plain merge-type vocabulary"
                )
        return pa.StructArray.from_arrays(
            [ids, pa.array(decoded, pa.string())], ["ids", "decoded"]
        )

    def _remember(self, segment: bytes) -> bytes:
        ids = array("i", self._merge(segment.decode())).tobytes()
        if len(self._merged) >= MAX_CACHED_SEGMENTS:
            self._merged.clear()
        if len(segment) <= MAX_CACHED_SEGMENT_BYTES:
            self._merged[segment] = ids
        return ids

    def _merge(self, segment: str) -> list[int]:
        """Merge the highest-scoring adjacent pair (leftmost on ties) until no pair is in the vocabulary."""
        length, get_cost = len(segment), self._costs.get
        heap = [
            (cost, i, i + 2)
            for i in range(length - 1)
            if (cost := get_cost(segment[i : i + 2])) is not None
        ]
        heapify(heap)
        end_of = list(range(1, length + 2))
        start_of = list(range(-1, length))
        while heap:
            _, start, end = heappop(heap)
            middle = end_of[start]
            # A pair is stale if one of its symbols has since been merged with another.
            if end_of[middle] != end:
                continue
            end_of[start], end_of[middle], start_of[end] = end, length, start
            if start and (cost := get_cost(segment[start_of[start] : end])) is not None:
                heappush(heap, (cost, start_of[start], end))
            if (
                end < length
                and (cost := get_cost(segment[start : end_of[end]])) is not None
            ):
                heappush(heap, (cost, start, end_of[end]))

        ids, start = [], 0
        while start < length:
            symbol, start = segment[start : end_of[start]], end_of[start]
            if symbol in self._ids:
                ids.append(self._ids[symbol])
            else:
                ids.extend(self._byte_ids[byte] for byte in symbol.encode())
        return ids


def encode_texts(
    documents: DataFrame, model_path: str | Path, check_every: int = 1
) -> DataFrame:
    """Add the token ``ids`` of each untruncated text to ``documents``, along with the ``decoded`` text.

    ``model_path`` is read only on the driver. Each text is also encoded and decoded with sentencepiece, and
    any mismatch fails the job. Set ``check_every`` above 1 to validate only every n-th text in each Arrow batch.

    Null or empty text produces no ids and decodes to an empty string. All rows are preserved, including
    duplicates. Existing ``ids`` and ``decoded`` columns are overwritten. No shuffle is needed.
    """
    codec = broadcast_model(documents.sparkSession, PieceCodec(model_path))
    tokens = map_batches(
        lambda texts: codec.value.round_trip(texts.to_pylist(), check_every),
        "ids array<int>, decoded string",
        to_utf8_bytes("document.text"),
    )
    encoded_df = pack_documents(documents).withColumn("tokens", tokens)
    return unpack_documents(
        encoded_df, {"ids": F.col("tokens.ids"), "decoded": F.col("tokens.decoded")}
    )


def decode_ids(df: DataFrame, model_path: str | Path) -> DataFrame:
    """Decode the ``ids`` column into a ``decoded`` text column. Nulls and control ids are skipped."""
    codec = broadcast_model(df.sparkSession, PieceCodec(model_path))
    return df.withColumn(
        "decoded", map_batches(lambda ids: codec.value.decode(ids), "string", "ids")
    )


def _binary_array(offsets: np.ndarray, data: np.ndarray) -> pa.Array:
    """Split ``data`` at ``offsets`` into a zero-copy Arrow binary array."""
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )
