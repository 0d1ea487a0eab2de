"""SentencePiece encoding and decoding as a weighted finite-state transducer.

Three machines are compiled from a published model: the normaliser (characters to
characters), the pieces with their byte fallback (characters to pieces), and the merge
order. The last one gives a piece weight 0 after a neighbour that merging would leave
beside it and infinite weight after any other. Composed with a text, they leave one path
of finite weight; the shortest path in the tropical semiring is the encoding.

The models served are those with merge order (BPE), where adding up piece scores would
not give the model's own pieces; the weight on neighbours does.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from sentencepiece import SentencePieceProcessor

SPACE = "▁"
#: Where no piece goes on from one of these to a character outside words, a part ends there.
LETTERS = "A-Za-zÀ-ÖØ-öø-ž"
INFINITE = float("inf")
#: Encoded parts that a task remembers before it starts anew.
REMEMBERED = 600_000


class PieceTransducer:
    """Encodes texts to piece ids and back; holds only plain tables, so tasks can get it."""

    def __init__(self, scores: dict[str, float], codes: dict[str | int, bytes], outputs: list[bytes]):
        self.scores, self.codes, self.outputs = scores, codes, outputs
        self.prefixes = {piece[:n] for piece in scores for n in range(1, len(piece) + 1)}
        controls = "".join(re.escape(chr(c)) for c in range(32) if chr(c) not in scores)
        part = f"[{controls}]|[ {SPACE}]*[^ {SPACE}{controls}]+|[ {SPACE}]+"
        if not any(re.search(f"[{LETTERS}]\\W", piece) for piece in scores):
            part = f"[ {SPACE}]*[{LETTERS}]+(?!\\w)|{part}"
        self.parts = re.compile(part)
        self._reset()

    def _reset(self) -> None:
        self.neighbours: dict[tuple[str, str], float] = {}
        self.known: dict[str, bytes] = {}

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k not in ("neighbours", "known")}

    def __setstate__(self, state: dict) -> None:
        self.__dict__.update(state)
        self._reset()

    @classmethod
    def load(cls, model_file: str) -> PieceTransducer:
        """Compile a model file. Models that rewrite characters other than spaces, or
        whose pieces have a space after another character, are refused."""
        model = SentencePieceProcessor(model_file=model_file)
        size = model.get_piece_size()
        names = [model.id_to_piece(i) for i in range(size)]
        plain = [i for i in range(size) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))]
        byte_ids = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        if not all(model.is_byte(i) for i in byte_ids):
            raise ValueError("the model has no byte fallback")
        if any(SPACE in names[i].lstrip(SPACE) for i in plain) or model.normalize(" ﬁ  Á ") != f"{SPACE * 2}ﬁ{SPACE * 2}Á{SPACE}":
            raise ValueError("the model normalises text in a way that isn't supported")
        outputs = [b""] * size
        for i in plain:
            outputs[i] = names[i].replace(SPACE, " ").encode()
        for b, i in enumerate(byte_ids):
            outputs[i] = bytes([b])
        codes = {names[i]: np.int32(i).tobytes() for i in plain} | {b: np.int32(i).tobytes() for b, i in enumerate(byte_ids)}
        return cls({names[i]: model.get_score(i) for i in plain}, codes, outputs)

    def merged(self, text: str) -> list[str]:
        """Pieces of a short text by the merge order itself: best score first, leftmost of equals."""
        symbols = list(text)
        while True:
            pairs = [(-self.scores[a + b], i) for i, (a, b) in enumerate(zip(symbols, symbols[1:])) if a + b in self.scores]
            if not pairs:
                return symbols
            i = min(pairs)[1]
            symbols[i:i + 2] = [symbols[i] + symbols[i + 1]]

    def weight(self, left: str, right: str) -> float:
        """0 if merging leaves the two pieces side by side, else infinite."""
        pair = (left, right)
        if pair not in self.neighbours:
            if len(self.neighbours) > REMEMBERED:
                self.neighbours.clear()
            self.neighbours[pair] = 0.0 if self.merged(left + right) == ([left, right] if left else [right]) else INFINITE
        return self.neighbours[pair]

    def shortest_path(self, part: str) -> list[str]:
        """Pieces on the lightest path through a part of a normalised text. Weights are 0 or
        infinite, so the first finite way to reach a place is the lightest."""
        last: list[str | None] = [""] + [None] * len(part)
        for start in range(len(part)):
            before = last[start]
            for end in range(start + 1, len(part) + 1):
                piece = part[start:end]
                if piece not in self.prefixes and end > start + 1:
                    break
                if last[end] is None and (piece in self.scores or end == start + 1) and not self.weight(before, piece):
                    last[end] = piece
        pieces, end = [], len(part)
        while end:
            pieces.append(last[end])
            end -= len(last[end])
        return pieces[::-1]

    def encode_part(self, part: str) -> bytes:
        """Ids of a part, as 32-bit integers; characters that are no piece become bytes."""
        return b"".join([self.codes.get(p) or b"".join(self.codes[b] for b in p.encode()) for p in self.shortest_path(part)])

    def encode(self, text: str) -> bytes:
        found = []
        for part in self.parts.findall(" " + text) if text else ():
            ids = self.known.get(part)
            if ids is None:
                if len(self.known) > REMEMBERED:
                    self.known.clear()
                ids = self.encode_part(part.replace(" ", SPACE))
                if len(part) < 64:
                    self.known[part] = ids
            found.append(ids)
        return b"".join(found)

    def decode(self, lists: pa.ListArray) -> pa.Array:
        """Texts of lists of ids; null stays null, and bytes that form no character become U+FFFD."""
        ids, offsets = lists.flatten(), np.concatenate([[0], np.cumsum(lists.value_lengths().fill_null(0).to_numpy())])
        written = pa.array(self.outputs, pa.large_binary()).take(ids)
        ends = np.frombuffer(written.buffers()[1], np.int64)[:len(ids) + 1][offsets].tolist()
        data = memoryview(written.buffers()[2] or b"")
        texts = [str(data[a:b], "utf-8", "replace") for a, b in zip(ends, ends[1:])]
        return pa.array([t[1:] if t.startswith(" ") else t for t in texts], pa.string(), mask=np.asarray(lists.is_null()))


def _with_column(frame: DataFrame, name: str, kind: T.DataType, source: str, convert) -> DataFrame:
    """The frame with a column made from ``source`` by ``convert``, array by array."""
    kept = [c for c in frame.columns if c != name]
    schema = T.StructType([*frame.select(*kept).schema.fields, T.StructField(name, kind)])

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 1000):
                part = batch.slice(start, 1000)
                yield pa.record_batch([*part.columns[:len(kept)], convert(part.column(len(kept)))], names=[*kept, name])

    return frame.select(*kept, F.col(source).alias("__source")).mapInArrow(apply, schema)


def encode_pieces(documents: DataFrame, model: PieceTransducer, *, text: str = "text", ids: str = "ids") -> DataFrame:
    """The documents with a column ``ids`` of piece ids. A null text has null ids, an
    empty one has none. An existing column of the new name is replaced."""
    def convert(texts: pa.Array) -> pa.Array:
        coded = [None if t is None else model.encode(t) for t in texts.to_pylist()]
        offsets = np.concatenate([[0], np.cumsum([len(c or b"") // 4 for c in coded])])
        values = pa.array(np.frombuffer(b"".join(c or b"" for c in coded), np.int32))
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values, mask=pa.array([c is None for c in coded]))

    return _with_column(documents, ids, T.ArrayType(T.IntegerType()), text, convert)


def decode_pieces(encoded: DataFrame, model: PieceTransducer, *, ids: str = "ids", text: str = "text") -> DataFrame:
    """The rows with a column ``text`` decoded from piece ids; null ids give null."""
    return _with_column(encoded, text, T.StringType(), ids, model.decode)
