"""Byte-level BPE encoding and decoding as tree reductions over each text.

A text is encoded half by half, down to leaves of some hundred characters.  Two neighbours are joined by encoding a
window around their border again; the window grows until both its ends are cuts
where a white-space character follows another character.  No piece of the split
pattern crosses such a cut, so tokens outside the window cannot change.
Decoding concatenates the halves' bytes on the way up.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from authtrail.llm.text import text_chunks

# The split pattern that belongs to the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# White space as the pattern sees it (the Unicode property White_Space).
WHITE = r"\t-\r\x20\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
CUT = re.compile(f"(?<=[^{WHITE}])(?=[{WHITE}])")
LEAF, WINDOW = 512, 32


def read_ranks(folder: str | None = None, name: str = "byte_bpe_50k.tiktoken") -> bytes:
    """The rank file ``name`` of a tokenizer folder (by default the one TOKENIZER_DIR names)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


class Codec:
    """Encoder and decoder of one rank file; strings in ``special`` become single ids."""

    def __init__(self, ranks: bytes, special: tuple[tuple[str, int], ...] = ()) -> None:
        table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        self.encoding = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=table, special_tokens=dict(special))
        self.token_bytes = {rank: token for token, rank in table.items()} | {i: s.encode() for s, i in special}
        self.lengths = np.zeros(max(self.token_bytes) + 1, np.int64)
        for rank, token in self.token_bytes.items():
            self.lengths[rank] = len(token)

    def _leaf(self, text: str) -> np.ndarray:
        return self.encoding.encode_to_numpy(text, allowed_special="all", disallowed_special=())

    def encode(self, text: str) -> np.ndarray:
        """Token ids of the whole text."""
        if len(text) <= LEAF:
            return self._leaf(text)
        middle = len(text) // 2
        return self._join(text, middle, self.encode(text[:middle]), self.encode(text[middle:]))

    def _join(self, text: str, middle: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        size, begin, end = WINDOW, None, None
        while begin is None or end is None:
            if begin is None:
                cuts = [m.start() for m in CUT.finditer(text, max(0, middle - size), middle + 1)]
                begin = cuts[-1] if cuts and cuts[-1] <= middle else 0 if size >= middle else None
            if end is None:
                cut = CUT.search(text, middle, middle + size)
                end = cut.start() if cut else len(text) if middle + size >= len(text) else None
            size *= 2
        keep = left.size - self._count(left[::-1], text[begin:middle])
        skip = self._count(right, text[middle:end])
        return np.concatenate([left[:keep], self._leaf(text[begin:end]), right[skip:]])

    def _count(self, ids: np.ndarray, text: str) -> int:
        """How many of the first ids make up the text; its end is a token's end."""
        return int(np.searchsorted(np.cumsum(self.lengths[ids]), len(text.encode()), "left")) + 1 if text else 0

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes of all ids."""
        if ids.size <= LEAF:
            return b"".join(map(self.token_bytes.__getitem__, ids.tolist()))
        middle = ids.size // 2
        return self.decode(ids[:middle]) + self.decode(ids[middle:])


@lru_cache(maxsize=2)
def codec(ranks: bytes, special: tuple[tuple[str, int], ...] = ()) -> Codec:
    """One codec per Python worker."""
    return Codec(ranks, special)


def encode_documents(docs: DataFrame, ranks: bytes) -> DataFrame:
    """doc_id and ``ids`` of every row's whole text: little-endian unsigned 32-bit numbers, one after the other.

    Null texts count as empty and give no ids; rows may repeat.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(shared.value)
        for batch in batches:
            for first, last, *_ in text_chunks(batch.column(1)):
                ids = [own.encode(text).tobytes() for text in batch.column(1)[first:last].to_pylist()]
                yield pa.RecordBatch.from_arrays([batch.column(0)[first:last], pa.array(ids, pa.binary())], names=["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")).mapInArrow(encoded, "doc_id long, ids binary")


def decode_documents(encoded: DataFrame, ranks: bytes) -> DataFrame:
    """Add ``decoded``, the bytes that ``ids`` stand for, to doc_id and ids; null ids give null."""
    shared = encoded.sparkSession.sparkContext.broadcast(ranks)

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(shared.value)
        for batch in batches:
            for start in range(0, batch.num_rows, 512):
                part = batch.slice(start, 512)
                texts = [None if ids is None else own.decode(np.frombuffer(ids, np.uint32)) for ids in part.column(1).to_pylist()]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.binary())], names=["doc_id", "ids", "decoded"])

    return encoded.select("doc_id", "ids").mapInArrow(decoded, "doc_id long, ids binary, decoded binary")
