"""SentencePiece encoding that keeps the place of every piece in the source text.

A text is normalised by the model's compiled character map: at every place the
longest prefix that the map knows is replaced, and each byte written records the
byte it came from. Pieces follow one another in the normalised text, so their
lengths lead back to byte spans of the source.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from marketlens.llm import arrays
from marketlens.llm.word_ids import WordIds, word_pieces

MARK = "▁".encode()
_MARK_CODE = int.from_bytes(MARK, "big")


class CharacterMap:
    """A model's normaliser: its compiled map (a double-array trie and its replacements) and white-space rules."""

    def __init__(self, compiled: bytes, dummy_prefix: bool = True, squeeze: bool = False, escape: bool = True):
        size = struct.unpack_from("<I", compiled)[0] if compiled else 0
        self.units = struct.unpack_from(f"<{size // 4}I", compiled, 4) if size else ()
        self.texts = compiled[4 + size :]
        self.dummy_prefix, self.squeeze, self.space = dummy_prefix, squeeze, MARK if escape else b" "

    def longest_prefix(self, source: bytes, at: int) -> tuple[bytes, int]:
        """The replacement of the longest known prefix at ``at`` (else its one character), and how many bytes it takes."""
        found = None
        if self.units:
            node = self._child(0)
            for i in range(at, len(source)):
                node ^= source[i]
                if node >= len(self.units) or self.units[node] & 0x800000FF != source[i]:
                    break
                has_value = self.units[node] >> 8 & 1
                node = node ^ self._child(node)
                if has_value:
                    found = self.units[node] & 0x7FFFFFFF, i + 1 - at
        if found:
            return self.texts[found[0] : self.texts.index(b"\0", found[0])], found[1]
        lead = source[at]
        size = 1 if lead < 0x80 else 2 if lead < 0xE0 else 3 if lead < 0xF0 else 4
        return source[at : at + size], size

    def _child(self, node: int) -> int:
        unit = self.units[node]
        return unit >> 10 << (unit >> 6 & 8)

    def normalise(self, source: bytes) -> tuple[bytes, list[int]]:
        """The normalised text and, for each of its bytes and its end, the source byte it comes from."""
        out, origin, at = bytearray(), [], 0
        blank = self.squeeze
        if self.squeeze:
            while at < len(source) and (step := self.longest_prefix(source, at))[0] == b" ":
                at += step[1]
        if self.dummy_prefix and at < len(source):
            out += self.space
            origin += [at] * len(self.space)
        while at < len(source):
            text, size = self.longest_prefix(source, at)
            if blank:
                text = text.lstrip(b" ")
            if text:
                written = text.replace(b" ", self.space)
                out += written
                origin += range(at, at + size) if written == source[at : at + size] else [at] * len(written)
                blank = self.squeeze and text.endswith(b" ")
            at += size
        end = len(source)
        while self.squeeze and out.endswith(self.space):
            del out[-len(self.space) :]
            end = origin[len(out)]
            del origin[len(out) :]
        return bytes(out), [*origin, end]


class PieceEncoder:
    """The library's ids for whole texts, with each piece's byte span."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

        self.processor = SentencePieceProcessor(model_proto=model)
        spec = sentencepiece_model_pb2.ModelProto.FromString(model)
        rules = spec.normalizer_spec
        self.map = CharacterMap(rules.precompiled_charsmap, rules.add_dummy_prefix, rules.remove_extra_whitespaces, rules.escape_whitespaces)
        texts = [x.piece for x in spec.pieces]
        special = {x.type for x in spec.pieces} & {spec.SentencePiece.USER_DEFINED}
        #: Bytes of normalised text that each id stands for; bytes and unknown characters are handled one by one.
        self.is_byte = np.array([x.type == spec.SentencePiece.BYTE for x in spec.pieces])
        self.sizes = np.where(self.is_byte, 1, [len(x.encode()) for x in texts])
        self.marks = np.where(self.is_byte, 0, [x.count("▁") for x in texts])
        #: Whether no merge can cross the start of a word, so that words can be encoded apart.
        self.by_word = (
            spec.trainer_spec.model_type == spec.trainer_spec.BPE and not rules.precompiled_charsmap and rules.add_dummy_prefix
            and rules.escape_whitespaces and not rules.remove_extra_whitespaces and not special and spec.trainer_spec.byte_fallback
            and not any("▁" in x.lstrip("▁") for x in texts)
        )
        blank = [self.processor.piece_to_id("▁")]
        self.words = WordIds(lambda words: [x if w != " " else blank for w, x in zip(words, self.processor.encode([w[1:] for w in words], num_threads=1), strict=True)])

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """All ids, their begins and ends in the bytes of their texts, and where each text's ids start."""
        if not self.by_word:
            return self._encode_whole(column)
        # Each text gets the blank that the dummy prefix stands for; an empty text stays empty.
        led = pc.if_else(pc.greater(pc.binary_length(column), 0), pc.binary_join_element_wise(" ", column, ""), "")
        data, offsets = arrays.text_bytes(led)
        starts, ends, first = word_pieces(data, offsets, np.arange(256) == 0x20, (_MARK_CODE,))
        ids, counts = self.words(data, starts, ends)
        at = np.concatenate([[0], np.cumsum(counts)])[first]
        taken = self.sizes[ids] - 2 * self.marks[ids]
        upto = np.cumsum(taken)
        row = np.repeat(np.arange(len(column)), np.diff(at))
        before = np.concatenate([[0], upto])[at[:-1]]
        ends_in_text = upto - before[row] - 1
        begins = np.maximum(ends_in_text - taken, 0)
        marked = pc.fill_null(pc.match_substring(column, "▁"), False).to_numpy(zero_copy_only=False)
        for i in np.flatnonzero(marked):
            begins[at[i] : at[i + 1]], ends_in_text[at[i] : at[i + 1]] = self._project(column[i].as_py(), self.sizes[ids[at[i] : at[i + 1]]])
        return ids, begins, ends_in_text, at

    def _project(self, text: str, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        origin = np.array(self.map.normalise(text.encode())[1])
        edges = np.concatenate([[0], np.cumsum(sizes)])
        return origin[edges[:-1]], origin[edges[1:]]

    def _encode_whole(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        texts = column.to_pylist()
        ids = self.processor.encode(texts, num_threads=1)
        spans = []
        for text, own, pieces in zip(texts, ids, self.processor.encode(texts, out_type=str, num_threads=1), strict=True):
            sizes = [1 if self.is_byte[i] else len(p.encode()) for i, p in zip(own, pieces, strict=True)]
            spans.append(self._project(text, np.array(sizes, np.int64)))
        flat = np.array([i for own in ids for i in own], np.int32)
        begins, ends = (np.concatenate([s[k] for s in spans] or [np.zeros(0, np.int64)]) for k in (0, 1))
        return flat, begins, ends, np.concatenate([[0], np.cumsum([len(x) for x in ids])]).astype(np.int64)


@lru_cache(1)
def _encoder(model: bytes) -> PieceEncoder:
    return PieceEncoder(model)


def encode_pieces(docs: DataFrame, model: str, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row: ``id``, the piece ``ids``, their byte spans ``begins`` and ``ends``, and the ``decoded`` text.

    ``model`` is the path of a SentencePiece model; ids are the library's own, without
    begin or end ids and without sampling. Spans count bytes of the UTF-8 text; the
    blank that the model puts in front of a text takes none. A character that is
    written as several byte pieces is shared by their spans only where the map has
    replaced it.

    A null text counts as empty, and an empty text has no pieces. Repeated rows and
    null ids are encoded like all others; other columns are ignored.
    """
    with open(model, "rb") as file:
        blob = file.read()
    numbers = T.ArrayType(T.IntegerType())
    schema = T.StructType([T.StructField(id, docs.schema[id].dataType), *(T.StructField(c, numbers) for c in ("ids", "begins", "ends")), T.StructField("decoded", T.StringType())])
    arrow = to_arrow_schema(schema)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(blob)
        for batch in batches:
            for part in arrays.chunks(batch, "body", rows=1024):
                ids, begins, ends, at = encoder.encode(part.column("body"))
                edges = pa.array(at, pa.int32())
                lists = [pa.ListArray.from_arrays(edges, pa.array(x, pa.int32())) for x in (ids, begins, ends)]
                own = [ids[i:j].tolist() for i, j in zip(at[:-1], at[1:], strict=True)]
                yield pa.RecordBatch.from_arrays([part.column("name"), *lists, pa.array(encoder.processor.decode(own, num_threads=1) if own else [], pa.string())], schema=arrow)

    body = F.coalesce(F.col(text).cast("string"), F.lit(""))
    return docs.select(F.col(id).alias("name"), body.alias("body")).mapInArrow(encode, schema)
