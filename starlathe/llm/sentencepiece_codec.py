"""SentencePiece encoding that keeps track of the original text, and decoding.

The text is normalised by this module, not by the library: at each position the longest entry of
the model's compiled character map is replaced, and every normalised byte remembers how many bytes
of the original text had been read.  The library then only splits the normalised text into pieces,
and each piece is projected back to the bytes of the original text it stands for.
"""

from __future__ import annotations

import re
import struct
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from sentencepiece import sentencepiece_model_pb2

from starlathe.llm.batches import list_array, small_batches, texts_of

SPACE = "▁"


class CharacterMap:
    """The compiled character map of a model: a double-array trie over UTF-8 bytes whose leaves
    point into a block of replacement strings, each ended by a zero byte."""

    def __init__(self, blob: bytes):
        size = struct.unpack_from("<I", blob)[0] if blob else 0
        self.units = np.frombuffer(blob, "<u4", size // 4, 4).tolist() if blob else []
        self.replacements = blob[4 + size:]
        letters = [bytes([b]) for b in range(33, 127)]
        alone = self.units and not any(self.longest(a + b, 0) for a in letters for b in letters)
        self.plain = re.compile(rb"(?:[!-~](?![\x80-\xff]))+") if alone else None

    def longest(self, text: bytes, at: int) -> tuple[bytes, int] | None:
        """The replacement and length of the longest entry that starts at byte ``at``."""
        if not self.units:
            return None
        found = None
        node = self._children(0, 0)
        for length, byte in enumerate(text[at:], 1):
            node ^= byte
            unit = self.units[node] if node < len(self.units) else 0
            if unit & 0x800000FF != byte:
                break
            node = self._children(node, node)
            if unit >> 8 & 1:
                found = self.units[node] & 0x7FFFFFFF, length
        if found is None:
            return None
        start, length = found
        return self.replacements[start:self.replacements.index(b"\0", start)], length

    def untouched(self, text: bytes, at: int) -> bytes:
        """A run of printable ASCII from byte ``at`` on that no entry can change: entries for
        letters begin with one ASCII character at most, and go on with an accent."""
        run = self.plain.match(text, at) if self.plain else None
        return run[0] if run else b""

    def _children(self, node: int, base: int) -> int:
        unit = self.units[node]
        return base ^ (unit >> 10 << ((unit & 512) >> 6))


class Codec:
    """Encodes texts with one model.  Models with user-defined symbols are refused, because those
    symbols are matched before normalisation."""

    def __init__(self, model: bytes):
        proto = sentencepiece_model_pb2.ModelProto.FromString(model)
        if any(p.type == p.USER_DEFINED for p in proto.pieces):
            raise ValueError("models with user-defined symbols are not supported")
        spec = proto.normalizer_spec
        self.map = CharacterMap(spec.precompiled_charsmap)
        self.dummy_prefix, self.squeeze = spec.add_dummy_prefix, spec.remove_extra_whitespaces
        self.space = SPACE if spec.escape_whitespaces else " "
        spec.precompiled_charsmap = b""
        spec.name, spec.add_dummy_prefix, spec.remove_extra_whitespaces, spec.escape_whitespaces = "identity", False, False, False
        self.splitter = sentencepiece.SentencePieceProcessor(model_proto=proto.SerializeToString())
        self.widths = np.array([1 if p.type == p.BYTE else len(p.piece.encode()) for p in proto.pieces], np.int32)

    def normalise(self, text: str) -> tuple[bytes, np.ndarray]:
        """The normalised text, and for each of its byte boundaries the number of original bytes
        read so far."""
        source, mark = text.encode(), self.space.encode()
        out, read = bytearray(), []
        at, after_space, begun = 0, self.squeeze, False
        while at < len(source):
            leading = False
            if run := self.map.untouched(source, at):
                piece = run
                read_by = range(at, at + len(run))
                size = len(run)
            else:
                piece, size = self.map.longest(source, at) or self._character(source, at)
                leading = self.squeeze and piece == b" "
                if after_space:
                    piece = piece.lstrip(b" ")
                after_space = after_space if not piece else self.squeeze and piece.endswith(b" ")
                piece = piece.replace(b" ", mark)
                read_by = [at] * len(piece)
            if not begun and not leading:
                begun = True
                if self.dummy_prefix:
                    out += mark
                    read += [at] * len(mark)
            if run:
                after_space = False
            out += piece
            read += read_by
            at += size
        while self.squeeze and out.endswith(mark):
            del out[-len(mark):]
            at = read[len(out)]
            del read[len(out):]
        return bytes(out), np.array([*read, at], np.int64)

    def _spaces_only(self, text: str) -> tuple[bytes, np.ndarray]:
        """What :meth:`normalise` gives for a model that changes nothing but spaces."""
        mark = self.space.encode()
        source = np.frombuffer(text.encode(), np.uint8)
        widths = np.where(source == 32, len(mark), 1)
        read = np.repeat(np.arange(len(source)), widths)
        normal = text.replace(" ", self.space).encode()
        if self.dummy_prefix:
            normal, read = mark + normal, np.concatenate([np.zeros(len(mark), np.int64), read])
        return normal, np.append(read, len(source))

    @staticmethod
    def _character(source: bytes, at: int) -> tuple[bytes, int]:
        size = 1 + (source[at] >= 0xC0) + (source[at] >= 0xE0) + (source[at] >= 0xF0)
        return source[at:at + size], size

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the pieces, and the byte of the original text at which each one ends."""
        if not text:
            return np.empty(0, np.int32), np.empty(0, np.int32)
        changes = self.map.units or self.squeeze
        normal, read = self.normalise(text) if changes else self._spaces_only(text)
        ids = np.array(self.splitter.encode(normal), np.int32)
        widths = self.widths[ids]
        if widths.sum() != len(normal):  # unknown pieces are as wide as their own text
            widths = np.array([len(p.encode()) for p in self.splitter.encode(normal.decode(), out_type=str)], np.int64)
        return ids, read[np.cumsum(widths)].astype(np.int32)


@lru_cache(maxsize=2)
def _codec(model: bytes) -> Codec:
    return Codec(model)


@lru_cache(maxsize=2)
def _decoder(model: bytes) -> sentencepiece.SentencePieceProcessor:
    return sentencepiece.SentencePieceProcessor(model_proto=model)


def encode(documents: DataFrame, model_path: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Encode every text: ``(id, ids, ends)``, where ``ids`` are the library's ids without begin
    or end marks and ``ends[i]`` is the byte of the original UTF-8 text at which piece i ends (it
    starts where the one before ends).

    A null text counts as empty and gives empty lists.  Repeated rows stay, other columns are left
    out.  The model file is read once where the job is started and sent to the executors; its size
    does not depend on the documents.
    """
    model = documents.sparkSession.sparkContext.broadcast(Path(model_path).read_bytes())
    rows = documents.select(F.col(id_column), F.col(text_column).alias("text"))
    lists = T.ArrayType(T.IntegerType())
    schema = T.StructType([rows.schema[0], T.StructField("ids", lists), T.StructField("ends", lists)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(model.value)
        for batch in small_batches(batches):
            ids, ends = zip(*map(codec.encode, texts_of(batch)))
            yield pa.RecordBatch.from_arrays(
                [batch[0], list_array(ids, pa.int32()), list_array(ends, pa.int32())], names=schema.names
            )

    return rows.mapInArrow(run, schema)


def decode(encoded: DataFrame, model_path: str, ids_column: str = "ids") -> DataFrame:
    """Add column ``decoded``, the text that the library's decoder makes of the ids.  Null or empty
    ids give an empty text; an input column named ``decoded`` is replaced."""
    model = encoded.sparkSession.sparkContext.broadcast(Path(model_path).read_bytes())
    rows = encoded.drop("decoded")
    schema = T.StructType([*rows.schema, T.StructField("decoded", T.StringType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = _decoder(model.value)
        for whole in batches:
            for start in range(0, whole.num_rows, 500):
                batch = whole.slice(start, 500)
                lists = batch[ids_column]
                ids, ends = lists.flatten().to_pylist(), np.cumsum(pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False)).tolist()
                texts = [decoder.decode(ids[a:b]) if b > a else "" for a, b in zip([0, *ends], ends)]
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], names=schema.names)

    return rows.mapInArrow(run, schema)
