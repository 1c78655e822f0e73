"""Compression of vectors to one code per part, with memoised grid cells.

Each part of a vector is replaced by the nearest entry of its codebook. Parts
fall into cells of a coarse grid. The first part in a cell finds the entries
that can be nearest to any point of it: those whose least distance to the cell's
box is not above the smallest greatest distance of any entry. Later parts look
the list up and are compared with its entries only.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.llm.groups import saved

SCALE = 256
LARGEST = 1 << 26
CELL_BITS = 5
MOST_CELLS = 200_000


def _whole(vectors: pa.Array) -> np.ndarray:
    """Scaled vectors as whole numbers, rounded down."""
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(float)
    return np.clip(np.floor(flat * SCALE), -LARGEST, LARGEST).astype(np.int64).reshape(len(vectors), -1)


def _borders(length: int, parts: int) -> list[int]:
    return [length * i // parts for i in range(parts + 1)]


class Nearest:
    """Finds the nearest entry of one codebook, the first if several are equally near."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        self.cells: dict[bytes, int] = {}
        self.lists = np.zeros((0, len(entries)), bool)

    def _possible(self, cells: np.ndarray) -> np.ndarray:
        """For each cell, which entries can be nearest to a point of its box."""
        low = (cells << CELL_BITS)[:, None, :]
        high = low + (1 << CELL_BITS) - 1
        below, above = low - self.entries, self.entries - high
        least = (np.maximum(np.maximum(below, above), 0) ** 2).sum(axis=2)
        most = (np.maximum(np.abs(below), np.abs(above)) ** 2).sum(axis=2)
        return least <= most.min(axis=1, keepdims=True)

    def find(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Entry number and squared distance of every point."""
        cells, cell_of = np.unique(points >> CELL_BITS, axis=0, return_inverse=True)
        names = [cell.tobytes() for cell in cells]
        if len(self.cells) + len(cells) > MOST_CELLS:
            self.cells, self.lists = {}, self.lists[:0]
        new = [i for i, name in enumerate(names) if name not in self.cells]
        if new:
            self.cells.update((names[i], len(self.lists) + k) for k, i in enumerate(new))
            self.lists = np.concatenate((self.lists, self._possible(cells[new])))
        known = self.lists[[self.cells[name] for name in names]]
        point, entry = np.nonzero(known[cell_of.ravel()])
        distance = ((points[point] - self.entries[entry]) ** 2).sum(axis=1)
        first = np.searchsorted(point, np.arange(len(points)))
        best = np.minimum.reduceat(distance, first)
        at = np.flatnonzero(distance == best[point])
        return entry[at[np.searchsorted(point[at], np.arange(len(points)))]], best


class Codebooks:
    """One codebook per part, for vectors of one length; entries are whole numbers."""

    def __init__(self, length: int, books: list[np.ndarray]):
        self.length, self.books = length, books

    def digest(self) -> str:
        """SHA-256 of all components by part, entry and position, as decimals joined by commas."""
        return sha256(",".join(str(x) for book in self.books for x in book.ravel().tolist()).encode()).hexdigest()

    def _finders(self) -> list[tuple[int, int, Nearest]]:
        borders = _borders(self.length, len(self.books))
        return [(a, b, Nearest(book)) for a, b, book in zip(borders, borders[1:], self.books)]

    def refined(self, rows: DataFrame) -> Codebooks:
        """Codebooks whose entries are the rounded-down means of the parts nearest to them; unused entries stay.

        Tasks send sums per entry, so the driver gets a few numbers per entry only.
        """
        finders, books = self._finders, self.books

        def sums(frames: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            parts = finders()
            total = [np.zeros((len(book), book.shape[1] + 1), np.int64) for book in books]
            for frame in frames:
                whole = _whole(frame["vector"])
                for (a, b, nearest), own in zip(parts, total):
                    entry, _ = nearest.find(whole[:, a:b])
                    np.add.at(own, entry, np.column_stack((np.ones(len(whole), np.int64), whole[:, a:b])))
            used = [(part, entry, own[entry].tolist()) for part, own in enumerate(total) for entry in np.flatnonzero(own[:, 0]).tolist()]
            if used:
                part, entry, values = zip(*used)
                yield pa.RecordBatch.from_arrays([pa.array(part, pa.int64()), pa.array(entry, pa.int64()), pa.array(values, pa.list_(pa.int64()))],
                                                 ["part", "entry", "sums"])

        found = (rows.select("vector").mapInArrow(sums, "part long, entry long, sums array<long>")
                 .select("part", "entry", F.posexplode("sums")).groupBy("part", "entry", "pos").agg(F.sum(F.col("col").cast("decimal(38,0)")).alias("total")))
        new = [book.copy() for book in self.books]
        totals: dict[tuple[int, int], dict[int, int]] = {}
        for part, entry, place, total in found.collect():
            totals.setdefault((part, entry), {})[place] = int(total)
        for (part, entry), own in totals.items():
            new[part][entry] = [own[i + 1] // own[0] for i in range(new[part].shape[1])]
        return Codebooks(self.length, new)

    def encode(self, rows: DataFrame) -> DataFrame:
        """Add code (the entry number of each part) and error (squared distance to the entries) to rows with a ``vector``."""
        finders = self._finders
        other = [field for field in rows.schema.fields if field.name != "vector"]

        def encode(frames: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            parts = finders()
            for frame in frames:
                whole = _whole(frame["vector"])
                found = [nearest.find(whole[:, a:b]) for a, b, nearest in parts]
                code = np.column_stack([entry for entry, _ in found]).astype(np.int32)
                codes = pa.FixedSizeListArray.from_arrays(pa.array(code.ravel()), code.shape[1]).cast(pa.list_(pa.int32()))
                yield pa.RecordBatch.from_arrays([*(frame[f.name] for f in other), codes, pa.array(sum(error for _, error in found))],
                                                 [*(f.name for f in other), "code", "error"])

        kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in other)
        return rows.mapInArrow(encode, f"{kept}, code array<int>, error long")


def sound_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str | None = None) -> DataFrame:
    """Rows (id, label, vector) whose vector is filled, finite and free of nulls."""
    sound = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & (F.size(vector_col) > 0)
    label = F.col(label_col) if label_col else F.lit(None).cast("int")
    return vectors.where(sound).select(F.col(id_col).alias("id"), label.alias("label"), F.col(vector_col).alias("vector"))


def fit_codebooks(rows: DataFrame, *, parts: int = 16, entries: int = 64, rounds: int = 2) -> Codebooks | None:
    """Codebooks fitted on all rows (id, vector) of one length; None without rows.

    Each starts as that part of the vectors with the smallest ids and is
    refined ``rounds`` times.
    """
    first = rows.orderBy(F.col("id").isNull(), "id", "vector").select("vector").limit(entries).toArrow()["vector"].combine_chunks()
    if not len(first):
        return None
    whole = _whole(first)
    borders = _borders(whole.shape[1], parts)
    books = Codebooks(whole.shape[1], [whole[:, a:b] for a, b in zip(borders, borders[1:])])
    for _ in range(rounds):
        books = books.refined(rows)
    return books


def compress_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label", *,
                     parts: int = 16, entries: int = 64, rounds: int = 2) -> tuple[DataFrame, list[Codebooks]]:
    """Codes of all vectors, and the codebooks that decode them.

    Returns rows of id, label, length, code and error, and one set of codebooks
    per vector length, as vectors of different lengths share no codebook.
    Components are scaled by 256 and rounded down; beyond 262,144 they count
    as that. Vectors are cut into ``parts`` parts, as equal as their length allows.

    Vectors that are null or empty, or hold null or non-finite components, are
    left out. Repeated rows are encoded alike. Fewer vectors than entries give
    shorter codebooks. Other columns are ignored.
    """
    rows = sound_vectors(vectors, id_col, vector_col, label_col).withColumn("length", F.size("vector"))
    lengths = [r["length"] for r in rows.select("length").distinct().orderBy("length").collect()]
    books = [fit_codebooks(rows.where(F.col("length") == n), parts=parts, entries=entries, rounds=rounds) for n in lengths]
    coded = [book.encode(rows.where(F.col("length") == book.length)) for book in books]
    none = rows.where("false").select("id", "label", "length", F.lit(None).cast("array<int>").alias("code"), F.lit(None).cast("long").alias("error"))
    for part in coded:
        none = none.union(part)
    return none, books


def code_report(vectors: DataFrame) -> DataFrame:
    """Code and error of each vector as text and number, with the error of its label and a digest of all codebooks."""
    coded, books = compress_vectors(vectors)
    coded = saved(coded, "vector-codes")
    labels = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    digests = F.create_map(*[F.lit(x) for book in books for x in (book.length, book.digest())]) if books else F.lit(None).cast("map<int,string>")
    code = F.array_join(F.transform("code", lambda x: F.lower(F.lpad(F.hex(x), 2, "0"))), "")
    return (coded.join(labels, F.col("label").eqNullSafe(F.col("of")))
            .select(F.col("id").alias("vec_id"), code.alias("code"), "error", "label_error", digests[F.col("length")].alias("codebooks_sha256")))
