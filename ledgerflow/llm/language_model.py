"""A hierarchical Pitman-Yor language model over the characters of a corpus.

A text is read as its lower-cased words joined by single spaces, then an end mark, in UTF-8 bytes.
Every context (up to five preceding bytes) is a restaurant whose dishes are the next byte. A
restaurant's base distribution is that of its parent, the context without its oldest byte, so all
contexts that end alike share one parent. Seatings are sampled by Gibbs sweeps in several chains,
and the predictive probabilities are averaged over sweeps and chains.

Every context of the corpus has its restaurant. Contexts of three bytes or more lie in a table,
dealt out by their last three bytes, so that a task holds whole branches of the tree. In a sweep the
tasks seat the customers of their branches from the longest contexts up; the tables, summed over
all tasks, are the customers of the contexts of two bytes, of which there are few however large the
corpus is. The sequences to be scored lie in the same table, those without customers too, so each
gets its exact probability. The commonest sequences and words go to every task; all others meet
their probabilities and counts in a join.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.tables import read, stored
from ledgerflow.llm.words import LOWER, blocks, owners, ragged, slice_hashes, spans

END = ord("\n")
END_KEY = 0  # stands for the end mark among word hashes
ORDER = 5
BRANCH = 3  # bytes that the contexts of a branch have in common
BRANCH_ROWS = 50_000  # sequences that a task seats at once, about
KNOWN = 1024  # customers up to which the weights of table counts are computed exactly
FEW = 64  # customers of a dish up to which all its table counts are weighed
POINTS = 48
_LOWER_BYTES = np.arange(256, dtype=np.uint8)
_LOWER_BYTES[ord("A"):ord("Z") + 1] += 32


@dataclass(frozen=True)
class Settings:
    frequent_words: int = 1_000_000
    frequent_sequences: int = 1_000_000
    discount: float = 0.6
    strength: float = 1.0
    chains: int = 3
    sweeps: int = 6
    burn_in: int = 2


def _read_out(data: np.ndarray, begin: np.ndarray, end: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes that the model reads, each text led by end marks as its context, and each text's start."""
    size = end - begin + 1
    count = np.diff(first)
    length = np.concatenate([[0], np.cumsum(size)])
    length = length[first[1:]] - length[first[:-1]] + ORDER + (count == 0)
    start = np.concatenate([[0], np.cumsum(length)])
    out = np.full(start[-1], END, np.uint8)
    word_at = np.cumsum(size) - size
    shift = (start[:-1] + ORDER - np.append(word_at, size.sum())[first[:-1]])[owners(first)]
    out[ragged(word_at + shift, size)] = 32
    out[ragged(word_at + shift, size - 1)] = _LOWER_BYTES[data[ragged(begin, size - 1)]]
    out[start[1:] - 1] = END
    return out, start


def _sequences(data: np.ndarray, begin: np.ndarray, end: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every byte that the model reads, with the ORDER bytes before it in its higher bits, and its text's index."""
    text, start = _read_out(data, begin, end, first)
    out = np.zeros(len(text) - ORDER, np.uint64)
    for back in range(ORDER + 1):
        out = (out << np.uint64(8)) | text[back:len(text) - ORDER + back]
    read_from = np.ones(len(out), bool)
    read_from[(start[1:-1, None] + np.arange(-ORDER, 0)).ravel()] = False
    return out[read_from], np.repeat(np.arange(len(start) - 1), np.diff(start) - ORDER)


class _Tally:
    """Counts of 64-bit keys, compacted whenever many are waiting."""

    def __init__(self, most: int = 1 << 22):
        self.most, self.waiting, self.parts = most, 0, []

    def add(self, keys: np.ndarray) -> None:
        keys, counts = np.unique(keys, return_counts=True)
        self.parts.append((keys, counts))
        self.waiting += len(keys)

    @property
    def full(self) -> bool:
        return self.waiting > self.most

    def take(self) -> tuple[np.ndarray, np.ndarray]:
        if not self.parts:
            return np.zeros(0, np.uint64), np.zeros(0, np.int64)
        keys, counts = (np.concatenate(x) for x in zip(*self.parts))
        self.waiting, self.parts = 0, []
        keys, at = np.unique(keys, return_inverse=True)
        return keys, np.bincount(at, counts, len(keys)).astype(np.int64)


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of the words (kind 0) and six-byte sequences (1) of training texts and of the others' sequences (2)."""
    tallies = [_Tally() for _ in range(3)]

    def out(kind: int) -> pa.RecordBatch:
        keys, counts = tallies[kind].take()
        return pa.RecordBatch.from_arrays([pa.array(np.full(len(keys), kind, np.int32)), pa.array(keys.view(np.int64)),
                                           pa.array(counts)], ["kind", "key", "n"])

    for batch in batches:
        held_out = batch.column(1).to_numpy(zero_copy_only=False)
        for row, stop, data, offsets in blocks(batch.column(0)):
            begin, end, first = spans(data, offsets)
            held = held_out[row:stop]
            tallies[0].add(np.concatenate([slice_hashes(LOWER[data], begin, end)[~held[owners(first)]],
                                           np.full(np.sum(~held), END_KEY, np.uint64)]))
            keys, doc = _sequences(data, begin, end, first)
            tallies[1].add(keys[~held[doc]])
            tallies[2].add(keys[held[doc]])
        yield from (out(kind) for kind in range(3) if tallies[kind].full)
    yield from (out(kind) for kind in range(3))


def _least_count(counts: DataFrame, most: int) -> int:
    """The least power-of-two fraction step m such that at most ``most`` rows have ``n >= m``."""
    steps = (counts.groupBy(F.floor(8 * F.log2("n")).alias("step")).agg(F.count("*").alias("rows"), F.min("n").alias("n"))
             .orderBy(F.desc("step")).collect())
    total, least = 0, None
    for s in steps:
        total += s["rows"]
        if total > most:
            return least or s["n"] + 1
        least = s["n"]
    return least or 1


def _columns(df: DataFrame, *names: str) -> list[np.ndarray]:
    """Columns of a table of known bound as arrays, without a Python object for any value."""
    table = df.select(*names).toArrow()
    return [table.column(c).to_numpy() for c in names]


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Logarithm of the gamma function for positive numbers, by Stirling's series eight steps further up."""
    steps = np.log(x[..., None] + np.arange(8)).sum(axis=-1)
    x = x + 8
    return (x - 0.5) * np.log(x) - x + 0.5 * np.log(2 * np.pi) + 1 / (12 * x) - 1 / (360 * x ** 3) - steps


@lru_cache
def _arrangements(discount: float) -> np.ndarray:
    """Logarithms of the weight of all ways to seat n customers at t tables (row n - 1, column t - 1)."""
    out = np.full((KNOWN, KNOWN), -np.inf)
    out[0, 0] = 0
    tables = np.arange(1, KNOWN + 1)
    for n in range(1, KNOWN):
        with np.errstate(divide="ignore"):
            joined = out[n - 1] + np.log(np.maximum(n - discount * tables, 0))
        out[n] = np.logaddexp(joined, np.append(-np.inf, out[n - 1, :-1]))
    return out


@lru_cache
def _saddles(discount: float) -> tuple[np.ndarray, np.ndarray]:
    """Logarithms of customers per table, ascending, and of the distance between saddle point and singularity."""
    far = np.linspace(-1e-6, -60 / (1 - discount), 20_000)
    return np.log(discount * -np.expm1(far) * np.exp((discount - 1) * far) / -np.expm1(discount * far)), far


def _many_arrangements(n: np.ndarray, t: np.ndarray, discount: float) -> np.ndarray:
    """What ``_arrangements`` has, for many customers: a saddle-point estimate from the generating function."""
    y = np.interp(np.log(n / t), *_saddles(discount))
    x, f = -np.expm1(y), -np.expm1(discount * y) / discount
    slope = x * np.exp((discount - 1) * y) / f
    spread = t * (slope + x * x * (1 - discount) * np.exp((discount - 2) * y) / f - slope ** 2)
    return (_log_gamma(n + 1) - _log_gamma(t + 1) + t * np.log(f) - n * np.log(x)
            - 0.5 * np.log(2 * np.pi * np.maximum(spread, 1e-9)))


@lru_cache
def _corrections(discount: float) -> np.ndarray:
    """What the estimate lacks at few tables, where it hardly depends on the number of customers."""
    t = np.arange(1, KNOWN // 8 + 1)
    return _arrangements(discount)[-1, :len(t)] - _many_arrangements(np.full(len(t), float(KNOWN)), t.astype(float), discount)


def _drawn(logs: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """A column for every row, with probabilities in proportion to the exponentials."""
    total = np.exp(logs - logs.max(axis=1, keepdims=True)).cumsum(axis=1)
    return (total < rng.random(len(logs))[:, None] * total[:, -1:]).sum(axis=1)


def _seat(customers: np.ndarray, others: np.ndarray, share: np.ndarray, how: Settings, rng: np.random.Generator) -> np.ndarray:
    """The tables of every dish, drawn from their distribution given its customers and the other dishes' tables.

    For few customers all table counts are weighed. For more, ``POINTS`` counts around the likeliest one
    are, and a count between two points is drawn evenly.
    """
    used = np.minimum(customers, 1).astype(float)
    before, gain = how.strength / how.discount + others, np.log(how.discount * share)
    weights, corrections, width = _arrangements(how.discount), _corrections(how.discount), 2
    while width <= FEW:
        rows = np.flatnonzero((customers > width // 2) & (customers <= width))
        for at in np.array_split(rows, 1 + len(rows) * width // 2_000_000):
            if len(at):
                tables = np.log(before[at, None] + np.arange(width)).cumsum(axis=1) + gain[at, None] * np.arange(1, width + 1)
                used[at] = 1 + _drawn(tables + weights[customers[at].astype(np.int64) - 1, :width], rng)
        width *= 2

    for at in np.array_split(rows := np.flatnonzero(customers > FEW), 1 + len(rows) // 20_000):
        if not len(at):
            continue
        n, start, each = customers[at, None].astype(float), before[at, None], gain[at, None]

        def weight(t: np.ndarray) -> np.ndarray:
            whole = t.astype(np.int64)
            ways = np.where(n <= KNOWN, weights[np.minimum(n, KNOWN).astype(np.int64) - 1, np.minimum(whole, KNOWN) - 1],
                            _many_arrangements(n, t, how.discount) + corrections[np.minimum(whole, len(corrections)) - 1])
            return ways + _log_gamma(start + t) + each * t

        low, high = np.ones_like(n), n - 1
        while np.any(low < high):
            middle = np.floor((low + high) / 2)
            rising = weight(middle + 1) > weight(middle)
            low, high = np.where(rising & (low < high), middle + 1, low), np.where(rising, high, np.minimum(middle, high))
        best = np.clip(low, 2, n - 2)
        bend = 2 * weight(best) - weight(best - 1) - weight(best + 1)
        step = np.maximum(1, np.round(12 / np.sqrt(np.maximum(bend, 1 / n)) / POINTS))
        points = best + step * (np.arange(POINTS) - POINTS // 2)
        logs = np.where((points >= 1) & (points < n), weight(np.clip(points, 1, n - 1)), -np.inf)
        drawn = points[np.arange(len(at)), _drawn(logs, rng)]
        used[at] = np.clip(drawn + np.round((rng.random(len(at)) - 0.5) * (step[:, 0] - 1)), 1, n[:, 0])
    return used


class Restaurants:
    """Contexts of ``longest`` down to ``shortest`` bytes with the dishes observed or asked for there.

    A dish in its context is one number, the context's bytes and then the dish, so without its highest
    byte it is the same dish at the parent. Lists have one array for each length, the longest first.
    """

    def __init__(self, dishes: np.ndarray, longest: int, shortest: int):
        self.context, self.above = [], []
        for length in range(longest, shortest - 1, -1):
            self.context.append(np.unique(dishes >> 8, return_inverse=True)[1])
            dishes, above = np.unique(dishes & ((1 << 8 * length) - 1), return_inverse=True)
            self.above.append(above)
        self.parents = dishes  # the dishes that the shortest contexts here send customers to

    def split(self, tables: np.ndarray) -> list[np.ndarray]:
        return np.split(tables, np.cumsum([len(c) for c in self.context])[:-1])

    def seated(self, customers: np.ndarray, tables: list[np.ndarray] | None, shares: list[np.ndarray], how: Settings,
               rng: np.random.Generator) -> tuple[list[np.ndarray], np.ndarray]:
        """New tables, and the customers they send to ``parents``; without earlier tables, one for each dish.

        ``shares`` are those of the earlier seating, with the parents' at the end.
        """
        out = []
        for i, (context, above) in enumerate(zip(self.context, self.above)):
            if tables is None:
                out.append(np.minimum(customers, 1))
            else:
                others = np.bincount(context, tables[i])[context] - tables[i]
                out.append(_seat(customers, others, shares[i + 1][above], how, rng))
            customers = np.bincount(above, out[-1])
        return out, customers

    def shares(self, customers: np.ndarray, tables: list[np.ndarray], base: np.ndarray, how: Settings) -> list[np.ndarray]:
        """The predictive probability of every dish, given those of ``parents``, which come last."""
        guests = [customers, *(np.bincount(a, t) for a, t in zip(self.above[:-1], tables))]
        out = [base]
        for context, above, n, t in zip(*(reversed(x) for x in (self.context, self.above, guests, tables))):
            back = how.strength + how.discount * np.bincount(context, t)
            out.append((n - how.discount * t + back[context] * out[-1][above]) / (how.strength + np.bincount(context, n))[context])
        return out[::-1]


def _swept(shared, how: Settings, sweep: int):
    """One sweep over branches; ``shared`` has the dishes of the contexts above and their shares in each chain.

    Shares of the seating before are added to ``total`` once the chains have burnt in.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                branch = batch.column(0)[row].as_py()
                key, n, before, total = (batch.column(c)[row].values.to_numpy() for c in range(1, 5))
                tree = Restaurants(key, ORDER, BRANCH)
                tables, sent, total = [], [], total if len(total) else np.zeros(len(key))
                for chain in range(how.chains):
                    old, shares = None, []
                    if sweep >= 0:
                        dishes, base = shared.value
                        old = tree.split(before.reshape(how.chains, -1)[chain])
                        shares = tree.shares(n, old, base[chain][np.searchsorted(dishes, tree.parents)], how)
                        if sweep > how.burn_in:
                            total = total + shares[0]
                    if sweep < how.sweeps:
                        new, up = tree.seated(n, old, shares, how, np.random.default_rng([chain, sweep + 1, branch]))
                        tables += new
                        sent.append(up)
                parents = (np.arange(len(sent))[:, None] << 8 * BRANCH | tree.parents).ravel()
                yield pa.RecordBatch.from_arrays(
                    [pa.array([branch], pa.int32()), *(pa.array([x], pa.list_(pa.int64())) for x in (
                        key, n, np.concatenate([*tables, []]).astype(np.int64))), pa.array([total], pa.list_(pa.float64())),
                     *(pa.array([x], pa.list_(pa.int64())) for x in (parents, np.concatenate([*sent, []]).astype(np.int64)))],
                    ["branch", "key", "n", "tables", "total", "parent", "sent"])
    return run


def _letters(counts: DataFrame, how: Settings) -> DataFrame:
    """(key, log): log10 of the probability of every sequence's last byte after the others, from counts (key, n)."""
    spark = counts.sparkSession
    branches = max(1, -(-counts.count() // BRANCH_ROWS))
    suffix = F.expr(f"(key >> 8) & {(1 << 8 * BRANCH) - 1}")
    state = (counts.withColumn("branch", F.pmod(F.xxhash64(suffix), F.lit(branches)).cast("int"))
             .repartition(branches, "branch").groupBy("branch").agg(F.collect_list(F.struct("key", "n")).alias("rows"))
             .select("branch", "rows.key", "rows.n", F.expr("cast(array() as array<long>) as tables"),
                     F.expr("cast(array() as array<double>) as total")))
    columns = ("branch int, key array<long>, n array<long>, tables array<long>, total array<double>, "
               "parent array<long>, sent array<long>")
    top, seatings, shares = None, [None] * how.chains, [[] for _ in range(how.chains)]
    shared = None
    for sweep in range(-1, how.sweeps + 1):
        state = stored(state.select("branch", "key", "n", "tables", "total").mapInArrow(_swept(shared, how, sweep), columns),
                       "seatings")
        if shared:
            shared.destroy()
        if sweep == how.sweeps:
            break
        parent, sent = _columns(state.select(F.inline(F.arrays_zip("parent", "sent"))).groupBy("parent")
                                .agg(F.sum("sent").alias("sent")), "parent", "sent")
        sent = sent[np.argsort(parent)].reshape(how.chains, -1)
        dishes = np.sort(parent)[:sent.shape[1]]
        top = top or Restaurants(dishes, BRANCH - 1, 0)
        for chain, customers in enumerate(sent):
            rng = np.random.default_rng([chain, sweep + 1])
            seatings[chain], _ = top.seated(customers, seatings[chain], shares[chain], how, rng)
            shares[chain] = top.shares(customers, seatings[chain], np.full(1, 1 / 256), how)
        shared = spark.sparkContext.broadcast((dishes, [s[0] for s in shares]))
    samples = how.chains * (how.sweeps - how.burn_in)
    return (state.select(F.inline(F.arrays_zip("key", "total")))
            .select("key", F.log10(F.col("total") / samples).alias("log")))


@dataclass
class Common:
    """What every task needs to score texts: the commonest sequences and words, sorted, with what they add to a score."""

    sequences: np.ndarray
    logs: np.ndarray
    words: np.ndarray
    counts: np.ndarray


def _found(keys: np.ndarray, among: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The place of each key in a sorted array, and whether it is there."""
    if not len(among):
        return np.zeros(len(keys), np.int64), np.zeros(len(keys), bool)
    at = np.minimum(np.searchsorted(among, keys), len(among) - 1)
    return at, among[at] == keys


def _scored(shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            for row, stop, data, offsets in blocks(batch.column(1)):
                begin, end, first = spans(data, offsets)
                doc, count = np.arange(stop - row), np.diff(first)
                sequence, owner = _sequences(data, begin, end, first)
                # A sequence has 48 bits and a block at most 4,096 texts, so both fit one number.
                packed, times = np.unique(sequence << np.uint64(12) | owner.astype(np.uint64), return_counts=True)
                sequence, reader = packed >> np.uint64(12), (packed & np.uint64(4095)).astype(np.int64)
                at, common = _found(sequence, model.sequences)
                score = np.bincount(reader[common], times[common] * model.logs[at[common]], len(doc)).astype(float)

                keys = np.concatenate([slice_hashes(LOWER[data], begin, end), np.full(len(doc), END_KEY, np.uint64)])
                owner = np.concatenate([owners(first), doc])
                at, seen = _found(keys, model.words)
                base = np.bincount(owner[seen], np.log10(model.counts[at[seen]] + 0.1), len(doc)).astype(float)
                ids, held = (batch.column(i).slice(row, stop - row) for i in (0, 2))
                rare = np.concatenate([owner[~seen], reader[~common]])
                total = pa.StructArray.from_arrays(
                    [pa.array(count + 1), pa.array(np.bincount(owner[seen], minlength=len(doc))), pa.array(base),
                     pa.array(score), held], ["n_tokens", "n_known", "base", "score", "held_out"])
                # A text's own row needs a key of its own too, or all of them would meet in one task.
                yield pa.RecordBatch.from_arrays(
                    [pa.concat_arrays([ids, ids.take(pa.array(rare))]),
                     pa.array(np.arange(len(doc) + len(rare)) >= len(doc) + np.sum(~seen)),
                     pa.array(np.concatenate([slice_hashes(keys, first[:-1], first[1:]), keys[~seen], sequence[~common]])
                              .view(np.int64)),
                     pa.array(np.concatenate([np.ones(len(doc) + np.sum(~seen), np.int64), times[~common]])),
                     pa.concat_arrays([total, pa.nulls(len(rare), total.type)])],
                    ["doc_id", "sequence", "key", "times", "total"])
    return run


def scored(docs: DataFrame, how: Settings = Settings()) -> DataFrame:
    """Scores every text of ``docs`` (doc_id, text, held_out) by a model of those that aren't held out.

    Returns doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score and perplexity (of a
    token). Tokens are the words and one end mark. ``base_score`` is that of smoothed word frequencies;
    both scores are log10 probabilities. A null or empty text is an end mark alone. Rows that share a
    doc_id count as parts of one document. Without training texts every byte is equally likely.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"),
                       F.coalesce("held_out", F.lit(False)).alias("held_out"))
    counts = stored(docs.select("text", "held_out").mapInArrow(_counted, "kind int, key long, n long")
                    .groupBy((F.col("kind") > 0).alias("sequence"), "key")
                    .agg(F.sum(F.when(F.col("kind") < 2, F.col("n")).otherwise(0)).alias("n"), F.sum("n").alias("uses")), "counts")
    words, sequences = (counts.where(F.col("sequence") == s).select("key", "n", "uses") for s in (False, True))
    letters = stored(_letters(sequences.select("key", "n"), how).join(sequences.select("key", F.col("uses").alias("n")), "key"),
                     "letters")

    about = words.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("tokens"), F.count("*").alias("words")).first()
    least_word, least_sequence = _least_count(words, how.frequent_words), _least_count(letters, how.frequent_sequences)
    word, times = _columns(words.where(F.col("n") >= least_word), "key", "n")
    sequence, logs = _columns(letters.where(F.col("n") >= least_sequence), "key", "log")
    by_word, by_sequence = np.argsort(word.view(np.uint64)), np.argsort(sequence)
    model = Common(sequence.view(np.uint64)[by_sequence], logs[by_sequence], word.view(np.uint64)[by_word], times[by_word])

    rows = docs.mapInArrow(_scored(spark.sparkContext.broadcast(model)), (
        "doc_id long, sequence boolean, key long, times long, "
        "total struct<n_tokens: long, n_known: long, base: double, score: double, held_out: boolean>"))
    rare = (words.where(F.col("n") < least_word).select(F.lit(False).alias("sequence"), "key", F.log10(F.col("n") + 0.1).alias("log"))
            .union(letters.where(F.col("n") < least_sequence).select(F.lit(True), "key", "log")))
    known, unknown = F.col("log").isNotNull(), F.lit(-1.0)  # a word that training texts lack counts as a tenth
    of_word = F.col("total").isNull() & ~F.col("sequence")
    parts = rows.join(rare, ["sequence", "key"], "left")
    sums = parts.groupBy("doc_id").agg(
        F.max("total.held_out").alias("held_out"), F.sum("total.n_tokens").alias("n_tokens"),
        F.sum(F.when(of_word, known.cast("long")).otherwise(F.col("total.n_known"))).alias("n_known"),
        F.sum(F.when(of_word, F.coalesce("log", unknown)).otherwise(F.col("total.base"))).alias("base"),
        F.sum(F.when(F.col("sequence"), F.col("times") * F.col("log")).otherwise(F.col("total.score"))).alias("score"))
    every = float(np.log10(about["tokens"] + 0.1 * (about["words"] + 1)))
    return sums.select("doc_id", "held_out", "n_tokens", "n_known", F.lit(about["tokens"]).cast("long").alias("train_tokens"),
                       (F.col("base") - F.col("n_tokens") * every).alias("base_score"), "score",
                       F.pow(F.lit(10.0), -F.col("score") / F.col("n_tokens")).alias("perplexity"))


def document_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Scores all documents; a tenth of them, by a checksum of their id, is held out of training."""
    docs = read(spark, source_dir, "documents")
    checksum = F.crc32(F.col("doc_id").cast("string").cast("binary"))
    return scored(docs.select("doc_id", "text", (checksum % 10 == 0).alias("held_out")))
