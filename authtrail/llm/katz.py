"""Language-model scores by Katz backoff from runs of words to shorter ones.

Counts are discounted after Good and Turing; what a history's seen successors
leave over goes to all other words in proportion to their probability after the
history without its first word, with a weight that makes every distribution sum
to one.  Nearly every run of three words is rare, so counts take more room than
the texts.  They are never stored as a whole: texts are kept as chunks of word
hashes, and runs are counted for one range of their hashes after the other, in
sorted arrays.  What stays is how often each run of a chunk occurs in the texts
learned from.  Texts that are both learned from and scored are kept only once.
Weights are summed in the same way, from what each chunk adds to its histories.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from authtrail.llm.lookups import key_bits, may_hold
from authtrail.llm.stored import Stored
from authtrail.llm.text import combine, text_chunks, tokens

BEGIN, END = (np.uint64(0x243F6A8885A308D3), np.uint64(0x13198A2E03707344))
DISCOUNTED = 5
CHUNK_BYTES, SLICE_RUNS, LEAST_RUNS = 8 << 20, 1 << 21, 1 << 10
COUNT_PASSES, WEIGHT_PASSES = 3, 2
LEARNED = 1 << 62  # A model's own chunks are numbered from here.
SCORED = "doc_id long, n_tokens long, n_known long, base_score double, score double"
CHUNK = "chunk long, tokens long, learned long, ids array<long>, learn binary, sizes binary, words binary, codes binary"
ASKED = "part long, chunk long, keys binary, uses binary"
FOUND = "part long, chunk long, uses binary, seen array<long>"
WEIGHED = "part long, chunk long, keys binary, texts binary, given binary, share binary"
BEGUN = f"{WEIGHED}, ids array<long>, sums binary"
KINDS = {"long": pa.int64(), "double": pa.float64(), "binary": pa.binary(), "array<long>": pa.list_(pa.int64())}


def _table(rows: list[tuple], schema: str) -> pa.Table:
    fields = [c.split(" ") for c in schema.split(", ")]
    columns = zip(*rows, strict=True) if rows else [[]] * len(fields)
    return pa.table({name: pa.array(c, KINDS[kind]) for c, (name, kind) in zip(columns, fields, strict=True)})


def _packed(values: np.ndarray) -> bytes:
    """Compressed numbers, equal places of all numbers next to each other."""
    planes = np.empty((values.itemsize, values.size), np.uint8)
    for k, plane in enumerate(planes):
        plane[:] = values.view(np.uint8)[k :: values.itemsize]
    return planes.nbytes.to_bytes(8, "little") + pa.compress(planes, "zstd", asbytes=True)


def _unpacked(data: pa.Scalar, kind: type) -> np.ndarray:
    data = data.as_py()
    size, width = int.from_bytes(data[:8], "little"), np.dtype(kind).itemsize
    planes = np.frombuffer(pa.decompress(data[8:], size, "zstd"), np.uint8).reshape(width, size // width)
    values = np.empty(size, np.uint8)
    for k, plane in enumerate(planes):
        values[k::width] = plane
    return values.view(kind)


def _packed_keys(keys: np.ndarray) -> bytes:
    """Sorted hashes by their distances."""
    return _packed(np.diff(keys, prepend=np.uint64(0)))


def _unpacked_keys(data: pa.Scalar) -> np.ndarray:
    return np.cumsum(_unpacked(data, np.uint64), dtype=np.uint64)


def _sequences(buf: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All texts' words, each text between BEGIN and END; and the length of each."""
    words, first = tokens(buf, starts)
    count = np.diff(first)
    out = np.empty(words.size + 2 * count.size, np.uint64)
    ends = np.cumsum(count + 2)
    out[ends - 1], out[ends - count - 2] = END, BEGIN
    out[np.arange(words.size) + 2 * np.repeat(np.arange(count.size), count) + 1] = words
    return out, count + 2


def _chunks(limit: int, first_number: int):
    """Arrow function: the columns doc_id, text and learn as chunks of about ``limit`` bytes of text."""

    def chunked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = first_number + (TaskContext.get().partitionId() << 32)
        for batch in batches:
            for first, last, buf, starts in text_chunks(batch.column(1), limit):
                seq, sizes = _sequences(buf, starts)
                words, codes, count = np.unique(seq, return_inverse=True, return_counts=True)
                often = np.argsort(-count)
                rank = np.empty(words.size, np.uint32)
                rank[often] = np.arange(words.size)
                ids = batch.column(0)[first:last].to_pylist()
                learn = batch.column(2)[first:last].to_numpy(zero_copy_only=False)
                learned = int((sizes - 1)[learn].sum())
                row = (number, seq.size - sizes.size, learned, ids, _packed(learn), _packed(sizes), _packed(words[often]), _packed(rank[codes]))
                yield from _table([row], CHUNK).to_batches()
                number += 1

    return chunked


def _runs(row: dict[str, pa.Scalar], order: int) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """Hashes of the runs of 1 to ``order`` words that end at each entry of a chunk; the entry's text and its place there."""
    sizes = _unpacked(row["sizes"], np.int64)
    runs = [_unpacked(row["words"], np.uint64)[_unpacked(row["codes"], np.uint32)]]
    for _ in range(1, order):
        runs.append(combine(np.roll(runs[-1], 1), runs[-1]))
    place = np.arange(runs[0].size) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    return runs, np.repeat(np.arange(sizes.size), sizes), place


@dataclass(frozen=True)
class _Slices:
    """Equal ranges of hashes; a part is a length of runs and a range."""

    number: int

    def edge(self, at: int) -> np.uint64:
        return np.uint64(min((at << 64) // self.number, 2**64 - 1))

    def passes(self, most: int) -> list[tuple[int, int]]:
        """All ranges in at most ``most`` groups: the first of each, and the one after its last."""
        most = min(most, self.number)
        return [(self.number * k // most, self.number * (k + 1) // most) for k in range(most)]

    def hold(self, keys: np.ndarray, first: int, last: int) -> np.ndarray:
        """Which hashes lie in the ranges ``first`` to before ``last``."""
        here = keys >= self.edge(first)
        return here if last == self.number else here & (keys < self.edge(last))

    def cut(self, length: int, keys: np.ndarray, first: int = 0, last: int | None = None) -> Iterator[tuple[int, slice]]:
        """Parts of sorted hashes from the ranges ``first`` to before ``last``, and where they are."""
        last = self.number if last is None else last
        inner = np.array([self.edge(k) for k in range(first + 1, last)], np.uint64)
        ends = [0, *np.searchsorted(keys, inner).tolist(), keys.size]
        for k, (start, end) in enumerate(zip(ends[:-1], ends[1:], strict=True), first):
            if start < end:
                yield length * self.number + k, slice(start, end)


def _asked(order: int, slices: _Slices, first: int, last: int):
    """Arrow function: the different runs of each chunk with hashes in some ranges, and their counts in its texts to learn from, if any."""

    def asked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                row, rows = {name: batch.column(name)[k] for name in batch.schema.names}, []
                runs, text, place = _runs(row, order)
                learn = _unpacked(row["learn"], bool)
                other = None if learn.all() else ~learn[text]
                for n, run in enumerate(runs, 1):
                    here = (place >= n - 1) & slices.hold(run, first, last)
                    keys, count = np.unique(run[here], return_counts=True)
                    if other is not None and learn.any():
                        held, uses = np.unique(run[here & other], return_counts=True)
                        count[np.searchsorted(keys, held)] -= uses
                    for part, at in slices.cut(n, keys, first, last):
                        rows.append((part, row["chunk"].as_py(), _packed_keys(keys[at]), _packed(count[at]) if learn.any() else None))
                yield from _table(rows, ASKED).to_batches()

    return asked


def _summed(keys: list[np.ndarray], *values: list[np.ndarray]) -> tuple[np.ndarray, ...]:
    """All different keys of some arrays without repeats, and the sums of each kind of value."""
    # With counts, numpy sorts; without, it would use a hash table, which is far slower here.
    every, _ = np.unique(np.concatenate([np.empty(0, np.uint64), *keys]), return_counts=True)
    sums = [np.zeros(every.size, v[0].dtype if v else np.int64) for v in values]
    for k, own in enumerate(keys):
        at = np.searchsorted(every, own)
        for total, v in zip(sums, values, strict=True):
            total[at] += v[k]
    return every, *sums


def _counted(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Runs of a part that occur in texts to learn from, and how often."""
    table = table.filter(pc.is_valid(table["uses"]))
    every, total = _summed([_unpacked_keys(k) for k in table["keys"]], [_unpacked(u, np.int64) for u in table["uses"]])
    return every[total > 0], total[total > 0]


def _answered(table: pa.Table) -> pa.Table:
    """How often each run that a chunk asked for was counted; and in a row without chunk, how many runs were seen 0, 1, ... times or more."""
    every, total = _counted(table)
    words = total[every != BEGIN]
    part, seen = table["part"][0].as_py(), [words.size, *(int((words == r).sum()) for r in range(1, DISCOUNTED + 2))]
    rows = [(part, None, None, seen)]
    for chunk, keys in zip(table["chunk"], table["keys"], strict=True):
        keys = _unpacked_keys(keys)
        at = np.minimum(np.searchsorted(every, keys), max(every.size - 1, 0))
        uses = np.where(every[at] == keys, total[at], 0) if every.size else np.zeros(keys.size, np.int64)
        rows.append((part, chunk.as_py(), _packed(uses), None))
    return _table(rows, FOUND)


def _listed(table: pa.Table) -> pa.Table:
    every, total = _counted(table)
    return pa.table({"key": every.view(np.int64), "uses": total})


def good_turing(seen: list[int]) -> list[float]:
    """Factor for counts 1, 2, ... given how many things were seen that often (one number more).

    Where the sample is too small for the estimate to lie between 0 and 1, half
    a count is taken off instead.
    """
    limit = len(seen) - 1
    factors = []
    for r in range(1, limit + 1):
        factor = -1.0
        if seen[0] and seen[r - 1]:
            tail = (limit + 1) * seen[limit] / seen[0]
            factor = ((r + 1) * seen[r] / seen[r - 1] / r - tail) / (1 - tail) if tail < 1 else -1.0
        factors.append(factor if 0 < factor < 1 else 1 - 0.5 / r)
    return factors


@dataclass(frozen=True)
class _Rates:
    """Numbers for the whole model: discounted small counts of each length of runs, and what single words have."""

    small: list[np.ndarray]
    words: float
    unknown: float
    smooth: float

    def discounted(self, counts: list[np.ndarray]) -> list[np.ndarray]:
        return [np.where(c <= DISCOUNTED, s[np.minimum(c, DISCOUNTED)], c) for c, s in zip(counts, self.small, strict=True)]


def _rates(seen: dict[int, list[int]], order: int, total: int) -> _Rates:
    """Derive the rates from the numbers of runs by length: all, and those seen 1, 2, ... times."""
    seen = [seen.get(n, [0] * (DISCOUNTED + 2)) for n in range(1, order + 1)]
    factors = [good_turing(s[1:]) for s in seen]
    kept = total - sum(n * r * (1 - f) for r, (n, f) in enumerate(zip(seen[0][1:], factors[0], strict=False), 1))
    unknown = (1 - kept / total) if total and kept < total else 1 / (total + 1)
    small = [np.array([0.0, *(r * f for r, f in enumerate(fs, 1))]) for fs in factors]
    return _Rates(small, max(kept, 1) / (1 - unknown) if unknown < 1 else 1.0, unknown, total + 0.1 * (seen[0][0] + 1))


def _numbered_words(row: dict[str, pa.Scalar]) -> tuple[np.ndarray, np.ndarray]:
    """The different words of a chunk in order, and which of them each entry has."""
    words = _unpacked(row["words"], np.uint64)
    order = np.argsort(words)
    rank = np.empty(words.size, np.int64)
    rank[order] = np.arange(words.size)
    return words[order], rank[_unpacked(row["codes"], np.uint32)]


def _numbered(run: np.ndarray, here: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different runs of the entries ``here``, and which of them each entry has; others have a number beyond."""
    keys, at = np.unique(run[here], return_inverse=True)
    of = np.full(run.size, keys.size)
    of[here] = at
    return keys, of


def _with_counts(table: pa.Table, order: int, slices: _Slices):
    """A chunk's row; its runs, texts and places as in ``_runs``; the counts of these runs; all different runs of each length and which of them each entry has."""
    own = table.filter(pc.is_valid(table["words"]))
    row = {name: own[name][0] for name in own.schema.names}
    found = table.filter(pc.is_valid(table["part"])).sort_by("part")
    runs, text, place = _runs(row, order)
    length, counts, different = found["part"].to_numpy() // slices.number, [], []
    for n, run in enumerate(runs, 1):
        keys, of = _numbered_words(row) if n == 1 else _numbered(run, place >= n - 1)
        uses = [_unpacked(found["uses"][int(k)], np.int64) for k in np.flatnonzero(length == n)]
        # Entries too near to their text's start for such a run come last.
        counts.append(np.concatenate([*uses, np.zeros(1, np.int64)])[of])
        different.append((keys, of))
    return row, runs, text, place, counts, different


def _keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for keys in batch.column(0):
            yield pa.RecordBatch.from_arrays([pa.array(np.unique(_unpacked_keys(keys)).view(np.int64))], names=["key"])


def _learned(order: int, slices: _Slices, rates: _Rates, needed: Broadcast, first: int, last: int):
    """Arrow function: what a chunk adds to the discounted counts of its histories' successors, and of these after the shorter history.

    Only for histories with hashes in some ranges; those that are surely not ``needed`` are left out.
    """

    def learned(table: pa.Table) -> pa.Table:
        row, _, text, place, counts, different = _with_counts(table, order, slices)
        less, rows = rates.discounted(counts), []
        learn = _unpacked(row["learn"], bool)[text]
        for n in range(1, order):
            at = np.flatnonzero((place >= n) & learn)
            keys, of = different[n - 1]
            # A run counts once in all chunks together, so each occurrence adds its share.
            given, share = (np.bincount(of[at - 1], less[k][at] / counts[n][at], keys.size) for k in (n, n - 1))
            used = slices.hold(keys, first, last) & may_hold(needed.value, keys) & (given > 0)
            keys, given, share = keys[used], given[used], share[used]
            for part, cut in slices.cut(n, keys, first, last):
                rows.append((part, None, _packed_keys(keys[cut]), None, _packed(given[cut]), _packed(share[cut])))
        return _table(rows, WEIGHED)

    return learned


def _begun(order: int, slices: _Slices, rates: _Rates):
    """Arrow function: the sums of a chunk's texts without weights, and the histories whose weights they need."""

    def begun(table: pa.Table) -> pa.Table:
        row, runs, text, place, counts, _ = _with_counts(table, order, slices)
        less, rows = rates.discounted(counts), []
        known = counts[0] > 0
        score = np.log10(np.where(known, less[0] / rates.words, rates.unknown))
        for n in range(1, order):
            before = np.roll(counts[n - 1], 1)
            hit = counts[n] > 0
            # A history is followed as often as it occurs; half a count more keeps a rest for new words.
            score[hit] = np.log10(less[n][hit] / (before[hit] + 0.5))
            at = np.flatnonzero((place >= n) & ~hit & (before > 0))
            at = at[np.argsort(runs[n - 1][at - 1])]
            keys, followed = runs[n - 1][at - 1], before[at] + 0.5
            shorter = counts[n - 2][at - 1] + 0.5 if n > 1 else np.full(at.size, rates.words)
            for part, cut in slices.cut(n, keys):
                rows.append((part, row["chunk"].as_py(), _packed_keys(keys[cut]), _packed(text[at[cut]]), _packed(followed[cut]), _packed(shorter[cut])))
        base = np.log10((counts[0] + 0.1) / rates.smooth)
        word = place > 0
        sums = [np.bincount(text[word], v[word], len(row["ids"])) for v in (np.ones(text.size), known, base, score)]
        rows = [(*r, None, None) for r in rows]
        rows.append((None, row["chunk"].as_py(), *[None] * 4, row["ids"].as_py(), _packed(np.concatenate(sums))))
        return _table(rows, BEGUN)

    return begun


def _weighed(table: pa.Table) -> pa.Table:
    """Log weights of the histories in a part, summed for each text that needs them."""
    rows, asked = [], table.filter(pc.is_valid(table["chunk"]))
    if asked.num_rows:
        table = table.filter(pc.is_null(table["chunk"]))
        every, given, share = _summed([_unpacked_keys(k) for k in table["keys"]], *[[_unpacked(v, np.float64) for v in table[c]] for c in ("given", "share")])
        for r in range(asked.num_rows):
            keys, text = _unpacked_keys(asked["keys"][r]), _unpacked(asked["texts"][r], np.int64)
            followed, shorter = (_unpacked(asked[c][r], np.float64) for c in ("given", "share"))
            at = np.searchsorted(every, keys)
            weight = np.log10((1 - given[at] / followed) / np.maximum(1 - share[at] / shorter, 1e-12))
            texts, of = np.unique(text, return_inverse=True)
            rows.append((None, asked["chunk"][r].as_py(), None, _packed(texts), _packed(np.bincount(of, weight)), None))
    return _table(rows, WEIGHED)


def _ended(table: pa.Table) -> pa.Table:
    """Add the weights to the sums of a chunk's texts."""
    own = table.filter(pc.is_valid(table["sums"]))
    n_tokens, n_known, base, score = _unpacked(own["sums"][0], np.float64).reshape(4, -1).copy()
    table = table.filter(pc.is_null(table["sums"]))
    for texts, weight in zip(table["texts"], table["given"], strict=True):
        score[_unpacked(texts, np.int64)] += _unpacked(weight, np.float64)
    ids = pa.array(own["ids"][0].as_py(), pa.int64())
    return pa.table({"doc_id": ids, "n_tokens": n_tokens.astype(np.int64), "n_known": n_known.astype(np.int64), "base_score": base, "score": score})


@dataclass
class KatzModel:
    """Chunks of the texts to learn from; their runs are counted where they are needed."""

    chunks: DataFrame
    order: int
    train_tokens: int

    @property
    def runs(self) -> DataFrame:
        """Every run of 2 to ``order`` words by its hash ``key``, and how often it occurs."""
        slices = _Slices(max(1, self.train_tokens * self.order // SLICE_RUNS))
        asked = self.chunks.drop("ids").mapInArrow(_asked(self.order, slices, 0, slices.number), ASKED)
        return asked.filter(F.col("part") >= 2 * slices.number).groupBy("part").applyInArrow(_listed, "key long, uses long")


def _stored(run: Stored, name: str, texts: DataFrame, learn: Column, chunk_bytes: int, first_number: int) -> DataFrame:
    doc_id = F.col("doc_id") if "doc_id" in texts.columns else F.lit(None)
    rows = texts.select(doc_id.cast("long"), F.coalesce("text", F.lit("")), F.coalesce(learn, F.lit(False)))
    return run.put(name, rows.mapInArrow(_chunks(chunk_bytes, first_number), CHUNK))


def train_katz(texts: DataFrame, order: int = 3, learn: Column | None = None) -> KatzModel:
    """Prepare a model of the column ``text`` (null: empty) for runs of up to ``order`` words.

    A word's probability depends on the ``order`` - 1 words before it; ``order`` is at least 2.
    Only rows where ``learn`` is true are learned from, by default all; the
    others are kept with them, to be scored by ``score_texts`` without ``docs``.
    """
    if order < 2:
        raise ValueError(f"order must be at least 2, not {order}")
    chunks = _stored(Stored(texts.sparkSession, "katz"), "learned", texts, F.lit(True) if learn is None else learn, CHUNK_BYTES, LEARNED)
    return KatzModel(chunks, order, chunks.agg(F.sum("learned")).first()[0] or 0)


def score_texts(docs: DataFrame | None, model: KatzModel, chunk_bytes: int = CHUNK_BYTES, slice_runs: int = SLICE_RUNS) -> DataFrame:
    """doc_id, n_tokens, n_known, base_score and score of every row's whole ``text``.

    Without ``docs``, all texts given to ``train_katz`` are scored; they are not
    stored and counted a second time then.
    Tokens are the words and one end of text.  ``base_score`` is the log10
    probability under smoothed word counts, ``score`` under the Katz model.
    Null texts count as empty; repeated rows are scored one by one.  A task
    holds about ``chunk_bytes`` of text (or one longer text) or ``slice_runs``
    runs at a time, though never fewer than LEAST_RUNS.
    """
    run, order = Stored(model.chunks.sparkSession, "katz"), model.order
    tables, learned = [model.chunks], F.col("chunk") >= LEARNED
    if docs is not None:
        tables.append(_stored(run, "chunks", docs, F.lit(False), chunk_bytes, 0))
    chunks, scored = tables[-1], learned if docs is None else ~learned
    total = sum(t.agg(F.sum("tokens")).first()[0] or 0 for t in tables)
    slices = _Slices(1 + total // max(slice_runs, LEAST_RUNS))
    found = []
    for first, last in slices.passes(COUNT_PASSES):
        asked = [t.drop("ids").mapInArrow(_asked(order, slices, first, last), ASKED) for t in tables]
        found.append(run.put(f"found-{first}", reduce(DataFrame.union, asked).groupBy("part").applyInArrow(_answered, FOUND)))
    found = reduce(DataFrame.union, found)
    length = F.expr(f"part div {slices.number}").alias("length")
    seen = found.filter("chunk IS NULL").groupBy(length).agg(*[F.sum(F.col("seen")[r]) for r in range(DISCOUNTED + 2)])
    rates = _rates({r[0]: list(r[1:]) for r in seen.collect()}, order, model.train_tokens)

    joined = lambda chunks, of: chunks.unionByName(found.filter(of).drop("seen"), allowMissingColumns=True).groupBy("chunk")
    begun = run.put("begun", joined(chunks, scored).applyInArrow(_begun(order, slices, rates), BEGUN))
    if docs is not None:
        run.drop("chunks")
    sums = begun.filter("part IS NULL")
    for first, last in slices.passes(WEIGHT_PASSES):
        asked = begun.filter(f"part % {slices.number} >= {first} AND part % {slices.number} < {last}").drop("ids", "sums")
        needed = run.spark.sparkContext.broadcast(key_bits(asked.select("keys").mapInArrow(_keys, "key long")))
        added = joined(model.chunks.drop("ids"), learned).applyInArrow(_learned(order, slices, rates, needed, first, last), WEIGHED)
        weighed = run.put(f"weighed-{first}", added.union(asked).groupBy("part").applyInArrow(_weighed, WEIGHED))
        sums = sums.unionByName(weighed, allowMissingColumns=True)
    scores = run.put("scores", sums.groupBy("chunk").applyInArrow(_ended, SCORED))
    run.drop("begun", *[f"found-{k}" for k, _ in slices.passes(COUNT_PASSES)], *[f"weighed-{k}" for k, _ in slices.passes(WEIGHT_PASSES)])
    return scores
