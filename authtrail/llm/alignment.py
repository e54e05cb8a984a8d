"""Which tokens of two tokenizers stand for the same stretches of text.

Both tokenizers cut a text into consecutive pieces.  Where tokens of both end at
the same byte, the text is cut into groups; inside a group every token of one
corresponds to every token of the other.  The common ends are found by merging
both lists of ends.  Binary searches along diagonals of the merge divide it into
pieces of equal work; each piece reports the ends that it finds, and a group that
crosses a border is put together from its parts in both pieces.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from authtrail.llm.byte_bpe import codec
from authtrail.llm.lookups import split_by_use
from authtrail.llm.stored import Stored
from authtrail.llm.text import text_chunks

WORK = 1 << 15
LINKS = 1 << 21
SENT_PAIRS = 1 << 20
STRETCH = 1 << 16


def read_model(folder: str | None = None, name: str = "piece_bpe_32k.model") -> tuple[bytes, int]:
    """A sentence-piece model of a tokenizer folder (by default the one TOKENIZER_DIR names) and its number of ids."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        model = file.read()
    return model, SentencePieceProcessor(model_proto=model).get_piece_size()


def merge_pieces(a: np.ndarray, b: np.ndarray, work: int = WORK) -> list[tuple[int, int, int, int]]:
    """Divide the merging of two ascending arrays into independent parts of ``work`` entries.

    Returns (first of a, end in a, first of b, end in b) for each part; of two
    equal entries, a's comes first.
    """
    diagonal = np.append(np.arange(0, a.size + b.size, work), a.size + b.size)
    low, high = np.maximum(diagonal - b.size, 0), np.minimum(diagonal, a.size)
    while (open_ := low < high).any():
        middle = (low + high) // 2
        before = np.zeros(low.size, bool)
        before[open_] = a[middle[open_]] <= b[(diagonal - middle - 1)[open_]]
        low, high = np.where(open_ & before, middle + 1, low), np.where(open_ & ~before, middle, high)
    return list(zip(low[:-1].tolist(), low[1:].tolist(), (diagonal - low)[:-1].tolist(), (diagonal - low)[1:].tolist(), strict=True))


def common_ends(a: np.ndarray, b: np.ndarray, work: int = WORK) -> tuple[np.ndarray, np.ndarray]:
    """Places in a and in b of all values that both hold, piece by piece."""
    in_a, in_b = [np.empty(0, int)], [np.empty(0, int)]
    for first_a, end_a, first_b, end_b in merge_pieces(a, b, work):
        # An equal pair on the border: a's entry is the last here, b's the first of the next piece.
        left, right = a[first_a:end_a], b[first_b : end_b + 1]
        if left.size and right.size:
            at = np.minimum(np.searchsorted(right, left), right.size - 1)
            same = np.flatnonzero(right[at] == left)
            in_a.append(same + first_a), in_b.append(at[same] + first_b)
    return np.concatenate(in_a), np.concatenate(in_b)


def _tally(keys: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order and the sum of ``times`` of each."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[: keys.size])
    return keys[first], np.add.reduceat(times[order], first) if first.size else times[:0]


def _links(a: tuple[np.ndarray, ...], b: tuple[np.ndarray, ...], width: int, groups: int, text_of: np.ndarray, ids: int) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of tokens that share a group, as text * ids + id of a * width + id of b, and how often each occurs.

    ``a`` and ``b`` hold each distinct (group, id) once: groups, ids, times.
    """
    size = np.bincount(b[0], minlength=groups)
    first = np.cumsum(size) - size
    each = size[a[0]]
    ends, at = np.cumsum(each), 0
    keys, times = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    while at < each.size:
        done = ends[at - 1] if at else 0
        end = max(at + 1, int(np.searchsorted(ends, done + LINKS, "right")))
        of_a = np.repeat(np.arange(at, end), each[at:end])
        of_b = np.arange(of_a.size) - np.repeat(ends[at:end] - each[at:end] - done, each[at:end]) + first[a[0][of_a]]
        part = _tally(text_of[a[0][of_a]] * ids + a[1][of_a] * width + b[1][of_b], a[2][of_a] * b[2][of_b])
        keys.append(part[0]), times.append(part[1])
        at = end
    return _tally(np.concatenate(keys), np.concatenate(times)) if len(keys) > 2 else (keys[-1], times[-1])


class Aligner:
    """Two tokenizers: A, byte-level BPE by its ranks, and B, a sentence-piece model."""

    def __init__(self, ranks: bytes, model: bytes) -> None:
        self.a, self.b = codec(ranks), SentencePieceProcessor(model_proto=model)
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.b_bytes = [
            bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)
        ]
        self.b_lengths = np.array([len(p) for p in self.b_bytes])
        self.width = len(pieces)
        ids = self.a.lengths.size * self.width
        self.ids = ids
        # A group reads a1,a2|b1,b2 and ends with a semicolon.
        self.words = [f"{i}{sign}" for sign in ",|;" for i in range(max(self.a.lengths.size, self.width))]

    def align(self, texts: list[str]) -> dict[str, list | np.ndarray]:
        """Columns of one row per text: n_a, n_b, n_groups, groups, pairs and links."""
        size = len(texts)
        bodies = [" " + t for t in texts]
        b_ids = [np.array(i, np.int64) for i in self.b.encode(texts, num_threads=1)]
        a_ids = []
        for n, (text, own) in enumerate(zip(bodies, b_ids, strict=True)):
            fits = texts[n] and b"".join(map(self.b_bytes.__getitem__, own.tolist())) == text.encode()
            a_ids.append(self.a.encoding.encode_to_numpy(text, disallowed_special=()).astype(np.int64) if fits else np.empty(0, np.int64))
            if not fits:
                b_ids[n] = a_ids[n]
        n_a, n_b = (np.array([i.size for i in ids], np.int64) for ids in (a_ids, b_ids))
        a, b = np.concatenate(a_ids), np.concatenate(b_ids)
        # All texts as one: each ends where a group ends.
        cut_a, cut_b = common_ends(np.cumsum(self.a.lengths[a]), np.cumsum(self.b_lengths[b]))
        in_a, in_b = np.diff(cut_a, prepend=-1), np.diff(cut_b, prepend=-1)
        count = cut_a.size
        group_a, group_b = np.repeat(np.arange(count), in_a), np.repeat(np.arange(count), in_b)
        text_of = np.repeat(np.arange(size), n_a)[cut_a]
        n_groups = np.bincount(text_of, minlength=size)

        signs = len(self.words) // 3
        sign_a, sign_b = np.zeros(a.size, np.int64), np.zeros(b.size, np.int64)
        sign_a[cut_a], sign_b[cut_b] = signs, 2 * signs
        order = np.empty(a.size + b.size, np.int64)
        order[np.arange(a.size) + (np.cumsum(in_b) - in_b)[group_a]] = a + sign_a
        order[np.arange(b.size) + np.cumsum(in_a)[group_b]] = b + sign_b
        ends = np.cumsum(n_a + n_b)
        written = ["".join(map(self.words.__getitem__, order[end - n : end].tolist()))[:-1] for n, end in zip(n_a + n_b, ends, strict=True)]

        once = []
        for group, ids in ((group_a, a), (group_b, b)):
            keys, times = _tally(group << 32 | ids, np.ones(ids.size, np.int64))
            once.append((keys >> 32, keys & 0xFFFFFFFF, times))
        keys, links = _links(*once, self.width, count, text_of, self.ids)
        first = np.searchsorted(keys, np.arange(size + 1) * self.ids)
        lists = lambda values: pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(values, pa.int64()))
        return {"n_a": n_a, "n_b": n_b, "n_groups": n_groups, "groups": written, "pairs": lists(keys % self.ids), "links": lists(links)}


@lru_cache(maxsize=1)
def _aligner(ranks: bytes, model: bytes) -> Aligner:
    return Aligner(ranks, model)


def align_documents(docs: DataFrame, ranks: bytes, model: bytes) -> DataFrame:
    """Groups of corresponding tokens of every row's whole text.

    Tokenizer A reads a space and the text, B the text, before which it puts a
    space itself; strings of special tokens are plain text.  Returns row (a number
    of its own), doc_id, n_a, n_b, n_groups, ``groups`` (``a1,a2|b1;a3|b2,b3``) and
    the distinct linked pairs (id of a * size of b + id of b) with their number of
    links.  A text that is null, empty or not given back by B has no tokens.
    """
    shared = docs.sparkSession.sparkContext.broadcast((ranks, model))

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = _aligner(*shared.value)
        for batch in batches:
            for first, last, *_ in text_chunks(batch.column(2)):
                columns = own.align(batch.column(2)[first:last].to_pylist())
                keys = [batch.column(k)[first:last] for k in (0, 1)]
                yield pa.RecordBatch.from_arrays([*keys, *map(pa.array, columns.values())], names=["row", "doc_id", *columns])

    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    return rows.mapInArrow(aligned, "row long, doc_id long, n_a long, n_b long, n_groups long, groups string, pairs array<long>, links array<long>")


def rate_links(aligned: DataFrame, width: int, sent_pairs: int = SENT_PAIRS) -> DataFrame:
    """Add n_links, n_best and count_sum to aligned documents, in place of their pairs and links.

    A pair counts in how many rows it is linked.  ``n_best`` are the links whose
    pair counts highest for its id of tokenizer A, ``count_sum`` is the sum of all
    links' counts.  ``width`` is the number of ids of tokenizer B.  At most
    ``sent_pairs`` counts are sent to all tasks; rarer ones are joined.
    """
    spark = aligned.sparkSession
    run = Stored(spark, "token-links")
    aligned = run.put("aligned", aligned)
    counts = run.put("counts", aligned.select(F.explode("pairs").alias("key")).groupBy("key").agg(F.count(F.lit(1)).alias("uses")))
    id_a = F.floor(F.col("key") / width)
    # One row per id of a vocabulary.
    most = counts.groupBy(id_a.alias("id_a")).agg(F.max("uses").alias("most"))
    rated = run.put("rated", counts.withColumn("id_a", id_a).join(F.broadcast(most), "id_a").select("key", "uses", (F.col("uses") == F.col("most")).alias("best")))
    often, rest = split_by_use(rated, sent_pairs)
    shared = spark.sparkContext.broadcast([often[k].to_numpy() for k in ("key", "uses", "best")])

    def looked_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, uses, best = shared.value
        for batch in batches:
            pairs, links = (batch.column(k).flatten().to_numpy() for k in (1, 2))
            row = np.repeat(batch.column(0).to_numpy(), batch.column(1).value_lengths().to_numpy())
            at = np.minimum(np.searchsorted(known, pairs), max(0, known.size - 1))
            found = known[at] == pairs if known.size else np.zeros(pairs.size, bool)
            # Sums per row of what was found; the rest asks one by one.
            ends = np.cumsum(batch.column(1).value_lengths().to_numpy())
            summed = lambda values: np.diff(np.append(0, np.cumsum(values))[np.append(0, ends)])
            at, worth = at[found], np.zeros((2, pairs.size), np.int64)
            worth[:, found] = links[found] * best[at], links[found] * uses[at]
            # A row's own sums have a key that no pair has.
            own = batch.column(0).to_numpy()
            yield pa.RecordBatch.from_arrays([*map(pa.array, (own, -1 - own, summed(links), summed(worth[0]), summed(worth[1])))], names=names)
            row, pairs, links = row[~found], pairs[~found], links[~found]
            for k in range(0, row.size, STRETCH):
                part = slice(k, k + STRETCH)
                yield pa.RecordBatch.from_arrays([*map(pa.array, (row[part], pairs[part], links[part])), *[pa.nulls(row[part].size, pa.int64())] * 2], names=names)

    names = ["row", "key", "links", "best_links", "total"]
    asked = aligned.select("row", "pairs", "links").mapInArrow(looked_up, ", ".join(f"{n} long" for n in names))
    totals = asked.join(rest, "key", "left").groupBy("row").agg(
        F.sum(F.when(F.col("key") < 0, F.col("links")).otherwise(0)).alias("n_links"),
        F.sum(F.coalesce("best_links", F.col("links") * F.col("best").cast("long"))).alias("n_best"),
        F.sum(F.coalesce("total", F.col("links") * F.col("uses"))).alias("count_sum"),
    )
    return aligned.drop("pairs", "links").join(totals, "row").drop("row")
