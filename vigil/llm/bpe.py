"""Byte-pair encoding and decoding with a public vocabulary of word-end tokens.

A word is encoded by taking the longest token that fits and stepping back where
that leads nowhere. All tokens inside a word come from one Aho-Corasick pass.
Two neighbours fit if merging their joined text gives the same two tokens
again; a sequence whose neighbours all fit is what the merges give for the
whole word, so no merge loop runs over it. Only the rules for normal forms and
word borders are taken from the tokenizers library. Decoding copies each token's text
out of one long string by an offset table.
"""

from __future__ import annotations

import json
import re
import struct
from functools import lru_cache
from itertools import accumulate

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

WORD_END = " "  # stands for the file's word-end suffix; no byte is written as a space
SEPARATORS = re.compile("[\x1c-\x1f]")  # str.split() takes these for white space, the vocabulary's rules don't
SOLID = re.compile(r"(?:\S|[\x1c-\x1f])+")
CACHED_CHUNKS = 400_000
CACHED_LENGTH = 60
CHUNKS_AT_ONCE = 4096


class Vocabulary:
    """Encoder and decoder of one vocabulary file, given as its JSON text."""

    def __init__(self, text: str):
        spec = json.loads(text)
        model, suffix = spec["model"], spec["model"]["end_of_word_suffix"]
        inner = lambda piece: piece.removesuffix(suffix) + WORD_END if piece.endswith(suffix) else piece
        self.pieces = {inner(piece): number for piece, number in model["vocab"].items()}
        pairs = (pair.split(" ") if isinstance(pair, str) else pair for pair in model["merges"])
        self.ranks = {(inner(a), inner(b)): rank for rank, (a, b) in enumerate(pairs)}
        self.special = {token["content"]: token["id"] for token in spec["added_tokens"]}
        self.at_special = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        rules = Tokenizer.from_str(text)
        self.normal, self.split = rules.normalizer, rules.pre_tokenizer
        self.made = {}
        for (a, b), rank in self.ranks.items():
            self.made.setdefault(a + b, (rank, a, b))
        self.names = {number: piece for piece, number in self.pieces.items()}
        lasting = {piece: (len(piece), number) for piece, number in self.pieces.items()
                   if piece not in self.made or self._apart(*self.made[piece][1:], self.made[piece][0])}
        self.matches = ahocorasick.Automaton()
        self.shorter: dict[int, tuple[int, int] | None] = {}  # the next shorter token that a token begins with
        for piece, match in lasting.items():
            self.matches.add_word(piece, match)
            self.shorter[match[1]] = next((lasting[piece[:n]] for n in range(len(piece) - 1, 0, -1) if piece[:n] in lasting), None)
        self.matches.make_automaton()
        self.fitting: dict[tuple[int, int], bool] = {}
        self.chunks: dict[str, bytes] = {}
        self.words: dict[str, bytes] = {}

        shown = {number: piece for piece, number in model["vocab"].items()} | {number: piece for piece, number in self.special.items()}
        encoded = [(shown.get(i, "") + " ").encode() for i in range(max(shown) + 1)]
        self.offsets = np.concatenate(([0], np.cumsum([len(x) for x in encoded])))
        self.blob = np.frombuffer(b"".join(encoded), np.uint8)

    def _apart(self, left: str, right: str, bound: int) -> bool:
        """Whether no merge ahead of rank ``bound`` joins two pieces at their border.

        Goes back in time: the piece made later is taken apart, and the parts
        that then met at the border must not have merged before it was made.
        """
        last = len(self.ranks)
        while self.ranks.get((left, right), last) >= bound:
            a, b = self.made.get(left), self.made.get(right)
            if not a and not b:
                return True
            if a and (not b or a[0] > b[0]):
                bound, left = a[0], a[2]
            else:
                bound, right = b[0] + 1, b[1]
        return False

    def _fit(self, left: int, right: int) -> bool:
        found = self.fitting.get((left, right))
        if found is None:
            found = self.fitting[left, right] = self._apart(self.names[left], self.names[right], len(self.ranks))
        return found

    def _encode_word(self, word: str) -> bytes:
        """Ids of one word: the longest token that fits at each place, stepping back where none does."""
        text = word + WORD_END
        longest = {end + 1 - match[0]: match for end, match in self.matches.iter_long(text)}
        longest[len(text)] = None
        closed: set[int] = set()
        path: list[tuple[int, int]] = []
        at, match = 0, longest.get(0)
        while at < len(text):
            while match and (at + match[0] in closed or (path and not self._fit(path[-1][1], match[1]))):
                match = self.shorter[match[1]]
            if match:
                path.append(match)
                at += match[0]
                if at not in longest:
                    end, match = next(self.matches.iter_long(text, at), (0, None))
                    longest[at] = match if match and end + 1 - match[0] == at else None  # the word end is no token
                match = longest[at]
            else:
                closed.add(at)
                last = path.pop()
                at -= last[0]
                match = self.shorter[last[1]]
        return struct.pack(f"<{len(path)}I", *[number for _, number in path])

    def _learn(self, chunks: list[str]) -> dict[str, bytes]:
        """Ids of runs without white space, which no token crosses; the rules are applied to all of them at once."""
        normal = self.normal.normalize_str(" ".join(chunks))
        ends = accumulate(len(part) + 1 for part in normal.split(" "))
        found: list[list[bytes]] = []
        end = 0
        for word, (begin, _) in self.split.pre_tokenize_str(normal):
            while begin >= end:
                end = next(ends)
                found.append([])
            ids = self.words.get(word)
            if ids is None:
                ids = self._encode_word(word)
                if len(word) <= CACHED_LENGTH:
                    self.words[word] = ids
            found[-1].append(ids)
        found += [[]] * (len(chunks) - len(found))
        return {chunk: b"".join(ids) for chunk, ids in zip(chunks, found)}

    def _encode_plain(self, text: str) -> bytes:
        chunks = SOLID.findall(text) if SEPARATORS.search(text) else text.split()
        ids = list(map(self.chunks.get, chunks))
        if None in ids:
            new = list(dict.fromkeys(chunk for chunk, known in zip(chunks, ids) if known is None))
            learned: dict[str, bytes] = {}
            for at in range(0, len(new), CHUNKS_AT_ONCE):
                learned |= self._learn(new[at:at + CHUNKS_AT_ONCE])
            ids = [learned[chunk] if known is None else known for chunk, known in zip(chunks, ids)]
            if max(len(self.chunks), len(self.words)) > CACHED_CHUNKS:
                for cache in (self.chunks, self.words, self.fitting):
                    cache.clear()
            self.chunks.update((chunk, known) for chunk, known in learned.items() if len(chunk) <= CACHED_LENGTH)
        return b"".join(ids)

    def encode(self, text: str) -> bytes:
        """Token ids as little-endian unsigned 32-bit integers."""
        if not self.at_special:
            return self._encode_plain(text)
        parts = self.at_special.split(text)
        return b"".join(np.array([self.special[part]], "<u4").tobytes() if i % 2 else self._encode_plain(part)
                        for i, part in enumerate(parts))

    def decode(self, ids: bytes) -> str:
        """The tokens as the vocabulary writes them, joined by spaces."""
        numbers = np.frombuffer(ids, "<u4").astype(np.int64)
        texts = []
        for low in range(0, len(numbers), 1 << 16):
            part = numbers[low:low + (1 << 16)]
            begin, size = self.offsets[part], self.offsets[part + 1] - self.offsets[part]
            place = np.arange(size.sum()) + np.repeat(begin - np.cumsum(size) + size, size)
            texts.append(self.blob[place].tobytes())
        return b"".join(texts)[:-1].decode()


@lru_cache(maxsize=2)
def _vocabulary(text: str) -> Vocabulary:
    return Vocabulary(text)


class Codec:
    """Column functions that encode and decode with one vocabulary file.

    The file is read once where the job is built and broadcast to the tasks;
    a vocabulary has a fixed size of a few megabytes.
    """

    def __init__(self, spark: SparkSession, path: str):
        with open(path, encoding="utf-8") as file:
            shared = spark.sparkContext.broadcast(file.read())

        @F.arrow_udf("binary")
        def encode(texts: pa.Array) -> pa.Array:
            vocabulary = _vocabulary(shared.value)
            return pa.array((vocabulary.encode(text.as_py() or "") for text in texts), pa.binary())

        @F.arrow_udf("string")
        def decode(ids: pa.Array) -> pa.Array:
            vocabulary = _vocabulary(shared.value)
            return pa.array((vocabulary.decode(x.as_py() or b"") for x in ids), pa.string())

        @F.arrow_udf("struct<token_ids: binary, text: string>")
        def round_trip(texts: pa.Array) -> pa.Array:
            vocabulary = _vocabulary(shared.value)
            ids = [vocabulary.encode(text.as_py() or "") for text in texts]
            return pa.StructArray.from_arrays([pa.array(ids, pa.binary()), pa.array(map(vocabulary.decode, ids), pa.string())], ["token_ids", "text"])

        self._encode, self._decode, self._round_trip = encode, decode, round_trip

    def encode(self, text: Column) -> Column:
        """Token ids of a text as packed little-endian unsigned 32-bit integers; null and empty texts have none."""
        return self._encode(text)

    def decode(self, ids: Column) -> Column:
        """Text of packed token ids, special tokens included; null and no ids give an empty text."""
        return self._decode(ids)

    def round_trip(self, text: Column) -> Column:
        """Struct of token_ids and the text decoded from them, which encodes each text once."""
        return self._round_trip(text)


def encode_documents(docs: DataFrame, path: str, text_col: str = "text") -> DataFrame:
    """Add token_ids (packed ids) and n_tokens to every row; columns of these names are replaced.

    Every text is encoded whole. Null and empty texts get no tokens, and
    repeated rows are encoded alike.
    """
    codec = Codec(docs.sparkSession, path)
    return (docs.withColumn("token_ids", codec.encode(F.col(text_col)))
            .withColumn("n_tokens", (F.octet_length("token_ids") / 4).cast("long")))


def token_digests(docs: DataFrame, path: str) -> DataFrame:
    """Token count of each document, with digests of its ids and of the text decoded from them."""
    both = docs.select("doc_id", Codec(docs.sparkSession, path).round_trip(F.col("text")).alias("both")).select("doc_id", "both.*")
    return both.select("doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
                       F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256"))
