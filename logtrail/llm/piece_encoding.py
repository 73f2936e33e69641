"""Exact byte-pair encoding with a SentencePiece model, by backtracking.

Instead of merging a text pair by pair, the encoder walks over it with the longest
vocabulary pieces and steps back when two neighbours could not stand side by side:
a sequence of pieces is what merging would give exactly if merging each neighbouring
pair on its own gives that pair back. Start positions that led nowhere are marked in
a bit field, so a long unbroken text takes linear time.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtrail.llm.segments import SegmentStore

SPACE = "▁"
_RUNS = re.compile(f"\n|{SPACE}*[^{SPACE}\n]+|{SPACE}+")


class PieceEncoder:
    """Encodes and decodes texts with the SentencePiece BPE model file at ``path``.

    Needs a model with the identity normaliser, a leading space added and byte
    fallback, whose pieces hold a space only at their start; anything else is refused.
    """

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor
        from sentencepiece.sentencepiece_model_pb2 import ModelProto

        self.library = SentencePieceProcessor(model_file=path)
        model = ModelProto.FromString(self.library.serialized_model_proto())
        norm, kinds = model.normalizer_spec, ModelProto.SentencePiece
        self.pieces = {p.piece: (i, p.score) for i, p in enumerate(model.pieces) if p.type == kinds.NORMAL}
        self.bytes = {int(p.piece[1:-1], 16): i for i, p in enumerate(model.pieces) if p.type == kinds.BYTE}
        odd = any(p.type in (kinds.USER_DEFINED, kinds.UNUSED) for p in model.pieces)
        inside = any(SPACE in p.lstrip(SPACE) or "\n" in p for p in self.pieces)
        if odd or inside or norm.precompiled_charsmap or norm.remove_extra_whitespaces or not norm.add_dummy_prefix or len(self.bytes) < 256:
            raise ValueError(f"{path}: only plain BPE models with byte fallback are supported")
        self.end_id = self.library.eos_id()
        self._joined = {p[i : i + 2] for p in self.pieces for i in range(len(p) - 1)}  # neighbours that a piece can hold
        self._ids = {p: i.to_bytes(4, "little") for p, (i, _) in self.pieces.items()}
        self._matches = ahocorasick.Automaton()
        reachable = {p for p in self.pieces if self._merge(p) == [p]}  # others never come out of merging
        self._shorter: dict[str, str] = {}  # piece -> the next shorter one that it starts with
        for piece in reachable:
            self._matches.add_word(piece, (len(piece) - 1, piece))
            starts = (piece[:n] for n in range(len(piece) - 1, 0, -1))
            if shorter := next((p for p in starts if p in reachable or len(p) == 1), None):
                self._shorter[piece] = shorter
        self._matches.make_automaton()
        self._fits = SegmentStore(lambda pair: self._merge("".join(pair)) == list(pair), limit=200_000)
        self._segments = SegmentStore(self._encode_segment, limit=400_000)

    def _merge(self, text: str) -> list[str]:
        """Merge neighbours, the best-scored piece first and the leftmost among equals.

        Only short texts come here: single pieces and pairs of them.
        """
        parts = list(text)
        while len(parts) > 1:
            best = max(
                ((self.pieces[p][1], -i) for i in range(len(parts) - 1) if (p := parts[i] + parts[i + 1]) in self.pieces),
                default=None,
            )
            if best is None:
                break
            i = -best[1]
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def _encode_segment(self, segment: str) -> bytes:
        if len(segment) > 2 and segment[-1] in ",." and segment[-2:] not in self._joined:
            return self._segments[segment[:-1]] + self._segments[segment[-1]]
        longest = list(segment)  # the longest piece from each position on; an unknown character stands alone
        for end, (back, piece) in self._matches.iter(segment):  # of one start, the shorter come first
            longest[end - back] = piece
        ids = self._ids
        return b"".join([ids.get(p) or self._as_bytes(p) for p in self._walk(longest)])

    def _as_bytes(self, character: str) -> bytes:
        return b"".join(self.bytes[b].to_bytes(4, "little") for b in character.encode())

    def _walk(self, longest: list[str]) -> list[str]:
        path: list[str] = []
        at, n, fits, shorter = 0, len(longest), self._fits, self._shorter
        failed = bytearray(n // 8 + 1)
        piece = longest[0] if n else None
        while at < n:
            after = at + len(piece)
            if not failed[after >> 3] >> (after & 7) & 1 and (not path or fits[path[-1], piece]):
                path.append(piece)
                at = after
                piece = longest[at] if at < n else None
            elif not (piece := shorter.get(piece)):
                failed[at >> 3] |= 1 << (at & 7)
                piece = path.pop()  # its end has failed now, so a shorter one is next
                at -= len(piece)
        return path

    def _split(self, text: str) -> list[str]:
        """Segments of the text that no piece crosses; their concatenation is the normalised text."""
        text = SPACE + text.replace(" ", SPACE)
        if SPACE + SPACE in text:
            return _RUNS.findall(text)
        return text.replace(SPACE, " " + SPACE).replace("\n", " \n ").split(" ")

    def encode(self, text: str) -> bytes:
        """The ids of ``text`` as little-endian 32-bit integers, without the end id."""
        return b"".join(map(self._segments.__getitem__, self._split(text))) if text else b""


@lru_cache(maxsize=2)
def _encoder(path: str) -> PieceEncoder:
    return PieceEncoder(path)


def encode_documents(documents: DataFrame, model_path: str) -> DataFrame:
    """Token ids of every document, and the text that they decode to.

    ``documents`` needs doc_id and text. A null text counts as empty and gives the
    end id alone. Returns doc_id, ids (array of int, ending with the end id) and
    decoded (the model library's own decoding of ids), one row per input row.
    ``model_path`` must be readable on the executors.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(model_path)
        end = np.array([encoder.end_id], "<i4").tobytes()
        for batch in batches:
            ids = [encoder.encode(text or "") + end for text in batch.column(1).to_pylist()]
            offsets = np.cumsum([0] + [len(x) // 4 for x in ids]).astype(np.int32)
            flat = np.frombuffer(b"".join(ids), "<i4")
            decoded = [encoder.library.decode(np.frombuffer(x, "<i4").tolist()) for x in ids]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.ListArray.from_arrays(offsets, flat), pa.array(decoded, pa.string())],
                names=["doc_id", "ids", "decoded"],
            )

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        encode, "doc_id long, ids array<int>, decoded string"
    )
