"""Fill-in-the-middle texts put together by a secondary sort.

A text is cut into prefix, middle and suffix at unit borders, and travels as
small pieces keyed by document and place in the output. One shuffle brings the
pieces of a document together in order. They then stream through a task into
texts or digests, so no task holds a long document whole for that. Restoring
needs no further shuffle: the pieces are sorted again where they are.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from hashlib import sha256
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.llm.words import BLANK, batches

PIECE_BYTES = 4096
MARKS = {"<P>": 0, "<M>": 1, "<S>": 2}  # they open prefix, middle and suffix; the number is the place in the source
LAYOUTS = {"plain": ("",), "psm": ("<P>", "<S>", "<M>"), "spm": ("<S>", "<P>", "<M>")}
ABOUT = ["n", "form", "prefix_chars", "middle_chars"]
ABOUT_SCHEMA = "n long, form string, prefix_chars long, middle_chars long"


def _slices(data: np.ndarray, begin: int, end: int) -> list[bytes]:
    """Bytes begin to end in slices that cut no character; at least one, even if empty."""
    cuts = np.arange(begin + PIECE_BYTES, end, PIECE_BYTES)
    for _ in range(3):
        cuts = cuts - ((data[cuts] & 0xC0) == 0x80)
    cuts = [begin, *cuts.tolist(), end]
    return [data[a:b].tobytes() for a, b in zip(cuts, cuts[1:])]


def _cut(frames: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pieces of every text in output order. A unit is a word with the blanks before it, or the blanks at the end."""
    for frame in frames:
        forms, draws = frame["form"].to_pylist(), frame["draws"].to_pylist()
        for at, end, data, bounds in batches(frame["text"]):
            blank = BLANK[data]
            unit_ends = ~blank & np.append(blank, True)[1:]
            unit_ends[bounds[1:][np.diff(bounds) > 0] - 1] = True
            ends = np.flatnonzero(unit_ends) + 1
            first = np.searchsorted(ends, bounds, "right").tolist()
            chars = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))
            rows, about, places, pieces = [], [], [], []
            for k, (low, high) in enumerate(zip(bounds.tolist(), bounds[1:].tolist())):
                n, form, sizes, parts = first[k + 1] - first[k], forms[at + k], (None, None), {"": (low, high)}
                if form != "plain":
                    units = sorted(draw % (n + 1) for draw in draws[at + k])
                    a, b = (int(ends[first[k] + u - 1]) if u else low for u in units)
                    sizes = int(chars[a] - chars[low]), int(chars[b] - chars[a])
                    parts = {"<P>": (low, a), "<M>": (a, b), "<S>": (b, high)}
                own = []
                for mark in LAYOUTS[form]:
                    part = _slices(data, *parts[mark])
                    own += [mark.encode() + part[0], *part[1:]]
                pieces += own
                places += range(len(own))
                rows += [at + k] * len(own)
                about += [(n, form, *sizes)] * len(own)
            keys = [frame[name].take(pa.array(rows, pa.int64())) for name in ("id", "row")]
            n, form, prefix, middle = zip(*about)
            yield pa.RecordBatch.from_arrays(
                [*keys, pa.array(n, pa.int64()), pa.array(form, pa.string()), pa.array(prefix, pa.int64()), pa.array(middle, pa.int64()),
                 pa.array(places, pa.int64()), pa.array(pieces, pa.binary()).cast(pa.string())],
                ["id", "row", *ABOUT, "place", "piece"])


def _documents(frames: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple, Iterator[tuple]]]:
    """The sorted rows of each document in turn, read as they are asked for."""
    rows = (row for frame in frames for at in range(0, frame.num_rows, 512)
            for row in zip(*(column.to_pylist() for column in frame.slice(at, 512).columns)))
    return groupby(rows, itemgetter(0, 1))


def _frames(rows: Iterable[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += 100 + sum(len(x) for x in row if isinstance(x, str))
        if size > 1 << 20:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)


def _streamed(step, fields: list[tuple[str, pa.DataType]]):
    """A mapInArrow function that passes each document's sorted rows through ``step``."""
    def run(frames: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        head = next(frames, None)
        if head is not None:
            schema = pa.schema([head.schema.field(i) for i in range(6)] + [pa.field(*f) for f in fields])
            every = (frame for part in ([head], frames) for frame in part)
            yield from _frames((row for _, rows in _documents(every) for row in step(rows)), schema)

    return run


def _once(rows: Iterator[tuple]) -> Iterator[tuple[tuple, int]]:
    """Each place of a document once, with the number of rows that hold it: equal rows have equal pieces."""
    for _, same in groupby(rows, itemgetter(6)):
        first, *others = same
        yield first, 1 + len(others)


def _join(rows: Iterator[tuple]) -> Iterator[tuple]:
    pieces = []
    for row, copies in _once(rows):
        pieces.append(row[7])
    yield from [(*row[:6], "".join(pieces))] * copies


def _read_back(rows: Iterator[tuple]) -> Iterator[tuple]:
    """The pieces without marks and with their place in the source, then the digest of the output as read."""
    digest, part = sha256(), 0
    for row, copies in _once(rows):
        piece = row[7]
        digest.update(piece.encode())
        if row[3] != "plain" and piece[:3] in MARKS:
            part, piece = MARKS[piece[:3]], piece[3:]
        yield *row[:6], part, row[6], piece, None, copies
    yield *row[:6], len(MARKS), 0, None, digest.hexdigest(), copies


def _digest(rows: Iterator[tuple]) -> Iterator[tuple]:
    digest = sha256()
    for row in rows:
        if row[8] is not None:
            digest.update(row[8].encode())
    yield from [(*row[:6], row[9], digest.hexdigest())] * row[10]


def fill_in_middle(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", *, plain: int = 50, spm: int = 80, seed: int = 42) -> DataFrame:
    """Pieces of the transformed texts, each document's together and in order.

    ``plain`` percent of the texts stay as they are. Of the others, ``spm``
    percent put the suffix first, the rest the prefix; the middle is always
    last, and ``<P>``, ``<S>`` and ``<M>`` open the parts. Two draws from the
    id and the seed cut the text at unit borders. Columns: id, row (a hash that
    tells rows with equal ids apart), n (units), form, prefix_chars,
    middle_chars (null if plain), place and piece (up to about 4 KB).

    Null and empty texts, and texts that hold one of the marks, stay plain. An
    empty text has one empty piece. Repeated rows repeat their pieces. Other
    columns are ignored.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))), 256)
    draw = lambda i: F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long")
    marked = text.contains("<P>") | text.contains("<S>") | text.contains("<M>")
    form = (F.when((text == "") | marked | (draw(2) % 100 >= 100 - plain), "plain").when(draw(3) % 100 < spm, "spm").otherwise("psm"))
    source = docs.select(F.col(id_col).alias("id"), F.xxhash64(text).alias("row"), text.alias("text"), form.alias("form"), F.array(draw(0), draw(1)).alias("draws"))
    kind = source.schema["id"].dataType.simpleString()
    pieces = source.mapInArrow(_cut, f"id {kind}, row long, {ABOUT_SCHEMA}, place long, piece string")
    return pieces.repartition("id", "row").sortWithinPartitions("id", "row", "place")


def middle_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **how) -> DataFrame:
    """The transformed texts: one row per document with id, n, form, prefix_chars, middle_chars and text."""
    pieces = fill_in_middle(docs, id_col, text_col, **how)
    kind = pieces.schema["id"].dataType.simpleString()
    whole = pieces.mapInArrow(_streamed(_join, [("text", pa.string())]), f"id {kind}, row long, {ABOUT_SCHEMA}, text string")
    return whole.select(F.col("id").alias(id_col), *ABOUT, "text")


def middle_digests(docs: DataFrame) -> DataFrame:
    """Form and part sizes of each transformed document, with digests of the output and of the source restored from it."""
    pieces = fill_in_middle(docs)
    kind = pieces.schema["id"].dataType.simpleString()
    about = f"id {kind}, row long, {ABOUT_SCHEMA}"
    back = pieces.mapInArrow(
        _streamed(_read_back, [("part", pa.int64()), ("place", pa.int64()), ("piece", pa.string()), ("output_sha256", pa.string()), ("copies", pa.int64())]),
        f"{about}, part long, place long, piece string, output_sha256 string, copies long")
    found = back.sortWithinPartitions("id", "row", "part", "place").mapInArrow(
        _streamed(_digest, [("output_sha256", pa.string()), ("restored_sha256", pa.string())]), f"{about}, output_sha256 string, restored_sha256 string")
    return found.select(F.col("id").alias("doc_id"), *ABOUT, "output_sha256", "restored_sha256")
