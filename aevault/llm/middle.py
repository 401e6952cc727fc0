"""Fill-in-the-middle texts: cut texts in three and move the middle to the end.

Training texts are counted in characters but stored as bytes. In mostly plain text nearly
every character is one byte, so only the others are recorded, by position and surplus
bytes. A cut is turned from bytes into characters, or back, by looking up how many surplus
bytes come before it; everything else is subtraction.
"""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aevault.llm.blocks import slices
from aevault.llm.text import utf8

MARKS = ("<P>", "<S>", "<M>")
_MADE = {"n": "long", "form": "string", "prefix_chars": "long", "middle_chars": "long", "output": "string"}


class WideCharacters:
    """The characters of more than one byte in UTF-8 ``data``: where they begin, and their surplus bytes so far."""

    def __init__(self, data: np.ndarray):
        self.at = np.flatnonzero(data >= 0xC0)
        lead = data[self.at]
        self.surplus = np.concatenate([[0], np.cumsum(1 + (lead >= 0xE0) + (lead >= 0xF0), dtype=np.int64)])
        self.number = self.at - self.surplus[:-1]

    def characters(self, cut) -> np.ndarray:
        """Characters before each byte position ``cut``."""
        return cut - self.surplus[np.searchsorted(self.at, cut)]

    def bytes(self, cut) -> np.ndarray:
        """Bytes before each character number ``cut``."""
        return cut + self.surplus[np.searchsorted(self.number, cut)]


def _draws(seed: str, ids: list) -> np.ndarray:
    """Four numbers of 32 bits for each id."""
    digests = b"".join(hashlib.sha256(f"{seed}:{'' if i is None else i}".encode()).digest()[:16] for i in ids)
    return np.frombuffer(digests, ">u4").reshape(-1, 4).astype(np.int64)


def move_middles(
    df: DataFrame, id: str = "doc_id", text: str = "text", unit: str = "line", percent: int = 100, suffix_first: int = 50, seed: str = "7", marks: tuple[str, str, str] = MARKS
) -> DataFrame:
    """Cut each text at two places, drawn from its id, and put the part between them last.

    Texts consist of ``n`` units, lines with their ends or characters (``unit`` is ``line`` or
    ``char``), and are cut between units; any part may be empty. Of the texts, ``percent``
    percent are changed, of these ``suffix_first`` percent to suffix, prefix, middle (``form``
    ``spm``) and the others to prefix, suffix, middle (``psm``). Each part follows its mark of
    ``marks`` (prefix, suffix, middle). Empty texts, texts that hold a mark and the
    rest stay as they are (``plain``). Adds ``n, form, prefix_chars, middle_chars, output``;
    columns of these names are replaced, and the character counts are null for plain texts.

    A null text counts as empty, a null id as an id without digits. Rows of equal id are cut
    by the same draws.
    """
    if unit not in ("line", "char"):
        raise ValueError(f"unit must be line or char, not {unit}")
    df = df.drop(*_MADE)
    p_mark, s_mark, m_mark = (m.encode() for m in marks)

    def change(table: pa.Table) -> pa.Table:
        data, offsets = utf8(table[text])
        wide, raw, draws = WideCharacters(data), data.tobytes(), _draws(seed, table[id].to_pylist())
        begin, end = offsets[:-1], offsets[1:]
        if unit == "line":
            ends = np.flatnonzero(data == 10) + 1
            first = np.searchsorted(ends, begin, side="right")
            closed = np.searchsorted(ends, end, side="right") - first
            n = closed + ((end > begin) & (data[np.maximum(end, 1) - 1] != 10) if len(data) else 0)
        else:
            n = wide.characters(end) - wide.characters(begin)
        cuts = np.sort(draws[:, :2] % (n + 1)[:, None], axis=1)
        if unit == "line":
            # After k lines comes the k-th line end of the text, or the text's end.
            known = np.append(ends, 0)[np.minimum(first[:, None] + cuts - 1, len(ends))]
            places = np.where(cuts == 0, begin[:, None], np.where(cuts > closed[:, None], end[:, None], known))
        else:
            places = wide.bytes(wide.characters(begin)[:, None] + cuts)
        chars = wide.characters(np.column_stack([begin, places]))
        forms, outputs = [], []
        for (a, b), start, stop, (_, _, chosen, order) in zip(places.tolist(), begin.tolist(), end.tolist(), draws.tolist()):
            whole = raw[start:stop]
            if not whole or chosen % 100 >= percent or any(m in whole for m in (p_mark, s_mark, m_mark)):
                forms.append("plain")
                outputs.append(whole)
                continue
            prefix, middle, suffix = p_mark + raw[start:a], m_mark + raw[a:b], s_mark + raw[b:stop]
            forms.append("spm" if order % 100 < suffix_first else "psm")
            outputs.append(suffix + prefix + middle if forms[-1] == "spm" else prefix + suffix + middle)
        plain = np.array([f == "plain" for f in forms], bool)
        made = [
            pa.array(n, pa.int64()),
            pa.array(forms, pa.string()),
            *[pa.array(x, pa.int64(), mask=plain) for x in np.diff(chars, axis=1).T],
            pa.array(outputs, pa.binary()).cast(pa.string()),
        ]
        for name, column in zip(_MADE, made):
            table = table.append_column(name, column)
        return table

    def add(batches):
        for table in slices(batches, text):
            yield from change(table).to_batches()

    schema = df.select("*", *[F.lit(None).cast(t).alias(c) for c, t in _MADE.items()]).schema
    return df.mapInArrow(add, schema)


def restored(output: str = "output", form: str = "form", marks: tuple[str, str, str] = MARKS):
    """The text that ``move_middles`` changed into ``output``, as a column."""
    parts = F.split(F.col(output), "|".join(map(re.escape, marks)), -1)
    psm, spm = (F.concat(*[parts[i] for i in order]) for order in ((1, 3, 2), (2, 3, 1)))
    return F.when(F.col(form) == "plain", F.col(output)).when(F.col(form) == "psm", psm).otherwise(spm)


def middles_of_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document in fill-in-the-middle form, described by digests of the new and the restored text."""
    moved = move_middles(spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text"))
    digests = [F.sha2(c.cast("binary"), 256).alias(f"{n}_sha256") for n, c in (("output", F.col("output")), ("restored", restored()))]
    return moved.select("doc_id", "n", "form", "prefix_chars", "middle_chars", *digests)
