"""Fill-in-the-middle training texts: a middle part moves to the end, behind its surroundings.

Cuts are drawn in code points and made in UTF-8 bytes. A sparse index holds only the
multibyte characters of a batch: where each stands and how many bytes exceed its code
point so far. A binary search in it converts either count to the other; between two
such characters, and in all-ASCII texts, the conversion is one addition.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from marketlens.llm import arrays

#: Marks in front of the text before the gap, the text after it, and the text that fills it.
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"


class CharacterIndex:
    """Converts between byte and code point positions of UTF-8 ``data``."""

    def __init__(self, data: np.ndarray):
        self.bytes = np.flatnonzero(data >= 0xC0)
        lead = data[self.bytes]
        excess = 1 + (lead >= 0xE0).astype(np.int64) + (lead >= 0xF0)
        #: Bytes beyond one per character, before each multibyte character and after the last.
        self.excess = np.concatenate([[0], np.cumsum(excess)])
        self.points = self.bytes - self.excess[:-1]

    def to_points(self, at: np.ndarray) -> np.ndarray:
        """Code points before byte ``at``, which must not lie inside a character."""
        return at - self.excess[np.searchsorted(self.bytes, at)]

    def to_bytes(self, at: np.ndarray) -> np.ndarray:
        """Bytes before code point ``at``."""
        return at + self.excess[np.searchsorted(self.points, at)]


def _draw(id: str, seed: int, part: int) -> Column:
    """The ``part``-th 32-bit number that the hash of seed and id gives."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id).cast("string"), F.lit(""))).cast("binary"), 256)
    return F.conv(F.substring(digest, 8 * part + 1, 8), 16, 10).cast("long")


def move_middles(
    docs: DataFrame, id: str = "doc_id", text: str = "text", percent: int = 90, suffix_first: int = 20, seed: int = 1, marks: Sequence[str] = (PREFIX, SUFFIX, MIDDLE)
) -> DataFrame:
    """Per row: ``id``, ``n`` (code points), ``form``, ``prefix_chars``, ``middle_chars`` and the ``output`` text.

    Of all texts, ``percent`` in a hundred are cut at two places, and of those
    ``suffix_first`` in a hundred put the suffix before the prefix (form ``spm``, else
    ``psm``); the middle always comes last. The others stay as they are (``plain``, the
    lengths null), and so do empty texts and those that contain a mark, so every output
    leads back to its text. Choices depend on ``seed`` and the id alone: reruns repeat
    them, and rows of equal ids make the same draws.

    A null text counts as empty, and a null id as an empty one; other columns are ignored.
    """
    schema = T.StructType(
        [T.StructField(id, docs.schema[id].dataType), T.StructField("n", T.LongType()), T.StructField("form", T.StringType())]
        + [T.StructField(c, T.LongType()) for c in ("prefix_chars", "middle_chars")]
        + [T.StructField("output", T.StringType())]
    )
    arrow = to_arrow_schema(schema)
    prefix, suffix, middle = marks

    def move(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in arrays.chunks(batch, "body", rows=4096):
                name, body, *drawn = part.columns
                first, second, stays, swaps = (x.to_numpy(zero_copy_only=False) for x in drawn)
                data, offsets = arrays.text_bytes(body)
                index = CharacterIndex(data)
                begins = index.to_points(offsets)
                n = np.diff(begins)
                cuts = np.sort(np.stack([first % (n + 1), second % (n + 1)]), axis=0)
                places = index.to_bytes(begins[:-1] + cuts)
                edges = np.append(np.stack([offsets[:-1], *places], axis=1).ravel(), offsets[-1])
                pieces = pa.LargeStringArray.from_buffers(len(edges) - 1, pa.py_buffer(edges.astype(np.int64)), pa.py_buffer(data.tobytes()))
                before, within, after = (pieces.take(pa.array(np.arange(k, len(pieces), 3))) for k in range(3))
                join = lambda *parts: pc.binary_join_element_wise(*(x if isinstance(x, pa.Array) else pa.scalar(x, pa.large_string()) for x in parts), pa.scalar("", pa.large_string()))
                plain = pa.array(stays | (n == 0))
                for mark in marks:
                    plain = pc.or_(plain, pc.match_substring(body, mark))
                form = pc.if_else(plain, "plain", pc.if_else(pa.array(swaps), "spm", "psm"))
                moved = pc.if_else(pa.array(swaps), join(suffix, after, prefix, before, middle, within), join(prefix, before, suffix, after, middle, within))
                output = pc.if_else(plain, body.cast(pa.large_string()), moved).cast(pa.string())
                sizes = [pc.if_else(plain, None, pa.array(x)) for x in (cuts[0], cuts[1] - cuts[0])]
                yield pa.RecordBatch.from_arrays([name, pa.array(n), form, *sizes, output], schema=arrow)

    draws = [_draw(id, seed, 0), _draw(id, seed, 1), _draw(id, seed, 2) % 100 >= percent, _draw(id, seed, 3) % 100 < suffix_first]
    rows = docs.select(F.col(id).alias("name"), F.coalesce(F.col(text).cast("string"), F.lit("")).alias("body"), *(d.alias(f"draw{i}") for i, d in enumerate(draws)))
    return rows.mapInArrow(move, schema)


def restored_text(output: Column, form: Column, marks: Sequence[str] = (PREFIX, SUFFIX, MIDDLE)) -> Column:
    """The text that ``move_middles`` made an output of, from the output and its form alone."""
    prefix, suffix, middle = (F.lit(m) for m in marks)
    head, within = F.split_part(output, middle, F.lit(1)), F.split_part(output, middle, F.lit(2))
    behind = lambda mark, end: F.split_part(F.split_part(head, mark, F.lit(2)), end, F.lit(1))
    psm = F.concat(behind(prefix, suffix), within, F.split_part(head, suffix, F.lit(2)))
    spm = F.concat(F.split_part(head, prefix, F.lit(2)), within, behind(suffix, prefix))
    return F.when(form == "psm", psm).when(form == "spm", spm).otherwise(output)
