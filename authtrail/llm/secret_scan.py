"""Secrets in texts: known forms of credentials, and random strings found by how badly they compress into tokens.

A tokenizer's vocabulary holds the pieces of ordinary language, so words and
identifiers take several characters per token, while the characters of a key or
password rarely occur together and fall apart into tokens of one or two.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from authtrail.llm.byte_bpe import codec
from authtrail.llm.text import text_chunks

KINDS = ("assign", "access", "hex", "random")
ASSIGNED = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
CANDIDATE = re.compile(r"[A-Za-z0-9+/_-]{20,}={0,2}")
# Not secret though random: digests in hex (MD5 to SHA-512) or as integrity
# attributes, universally unique ids, and numbers with their separators.
HARMLESS = re.compile(
    r"(?:[0-9a-f]{32}|[0-9a-f]{40}|[0-9a-f]{56}|[0-9a-f]{64}|[0-9a-f]{96}|[0-9a-f]{128}"
    r"|sha(?:1|256|384|512)-.*|[0-9a-f]{8}-(?:[0-9a-f]{4}-){3}[0-9a-f]{12}|[0-9+/_-]+)=*",
    re.IGNORECASE,
)
PIECE = 1024


def characters_per_token(text: str, encoding) -> float:
    """Mean length of the tokens of a string without white space; long ones are encoded piece by piece."""
    return len(text) / sum(len(encoding.encode_ordinary(text[k : k + PIECE])) for k in range(0, len(text), PIECE))


def scan(text: str, encoding, least: float) -> list[tuple[str, int, int]]:
    """(kind, start, end) of all finds in order of start, then of kind; offsets count characters."""
    found = [(m.start(), 0, m.end()) for m in ASSIGNED.finditer(text) if m.end(2) - m.start(2) >= 12]
    found += [(m.start(), kind, m.end()) for kind, form in ((1, ACCESS), (2, HEX)) for m in form.finditer(text)]
    found.sort()
    starts, reach = [f[0] for f in found], list(accumulate((f[2] for f in found), max))
    for m in CANDIDATE.finditer(text):
        before = bisect_right(starts, m.start())
        inside = before > 0 and reach[before - 1] >= m.end()
        if not inside and not HARMLESS.fullmatch(m.group()) and characters_per_token(m.group(), encoding) < least:
            found.append((m.start(), 3, m.end()))
    return [(KINDS[kind], start, end) for start, kind, end in sorted(found)]


def find_secrets(docs: DataFrame, ranks: bytes, least_characters: float = 1.75) -> DataFrame:
    """doc_id and ``spans`` (kind, start, end) of every row's whole text.

    Kinds: ``assign``, a value given to a password, secret, token or key;
    ``access``, an access key id; ``hex``, a long run of hex digits; ``random``, a
    string of 20 characters or more with fewer than ``least_characters``
    characters per token of ``ranks``, unless it is a digest, an id or a number,
    or lies inside another find.

    Null texts count as empty and have no spans; rows may repeat, and other
    columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)
    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])

    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = codec(shared.value).encoding
        for batch in batches:
            for first, last, *_ in text_chunks(batch.column(1)):
                spans = [[dict(zip(span.names, s)) for s in scan(text, encoding, least_characters)] for text in batch.column(1)[first:last].to_pylist()]
                yield pa.RecordBatch.from_arrays([batch.column(0)[first:last], pa.array(spans, pa.list_(span))], names=["doc_id", "spans"])

    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    return rows.mapInArrow(scanned, "doc_id long, spans array<struct<kind: string, start: long, end: long>>")
