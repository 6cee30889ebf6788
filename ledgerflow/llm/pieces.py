"""SentencePiece BPE encoding and decoding with numpy.

The vocabulary comes from a model file; the merging is done here. A text is cut where a space
follows something else, which no piece crosses, and every distinct chunk of a block is encoded
once. All chunks are merged together in rounds over flat arrays: each round finds the best-ranked
pair of every chunk, merges its leftmost non-overlapping occurrences and closes the gaps, until no
chunk has a pair left. Where a merge would make a pair that ranks at least as well as the one just
merged (as in long runs of spaces), merging many at once could change the order of merges; such a
chunk is encoded one merge at a time.
"""

from __future__ import annotations

import hashlib
import heapq
import os
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructType

from ledgerflow.llm.tables import read
from ledgerflow.llm.words import EXACT, blocks, owners, ragged, slice_hashes

MODEL_FILE = "piece_bpe_32k.model"
SPACE = "▁"
# Larger blocks repeat more of their chunks, so fewer are merged for each MB of text.
TEXT_BLOCK = 1 << 21
_NONE = np.int64(1) << 40
_SHIFT = 21  # a symbol is a piece or, above the pieces, a code point: fewer than 2 ** 21


@dataclass
class Pieces:
    """A BPE vocabulary with byte fallback, a leading space added and white space kept as it is."""

    texts: list[str]
    scores: list[float]
    byte_ids: list[int]
    silent: list[int]
    unknown: int

    @classmethod
    def load(cls, path: str) -> "Pieces":
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        return cls([model.id_to_piece(i) for i in ids], [model.get_score(i) for i in ids],
                   [i for i in ids if model.is_byte(i)], [i for i in ids if model.is_control(i)], model.unk_id())

    @cached_property
    def symbols(self) -> np.ndarray:
        """The first symbol of every code point: its piece, or a number above all pieces."""
        table = np.arange(0x110000, dtype=np.int64) + len(self.texts)
        for i, text in self._normal:
            if len(text) == 1:
                table[ord(text)] = i
        table[ord(" ")] = table[ord(SPACE)]
        return table

    @cached_property
    def _normal(self) -> list[tuple[int, str]]:
        special = {*self.byte_ids, *self.silent, self.unknown}
        return [(i, t) for i, t in enumerate(self.texts) if i not in special]

    @cached_property
    def merges(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Every mergeable pair (sorted), its rank and the piece it makes."""
        ids = {t: i for i, t in self._normal}
        order = {s: r for r, s in enumerate(sorted({self.scores[i] for i in ids.values()}, reverse=True))}

        def symbol(text: str) -> int | None:
            return ids.get(text, int(self.symbols[ord(text)]) if len(text) == 1 else None)

        found = {}
        for text, i in ids.items():
            for cut in range(1, len(text)):
                a, b = symbol(text[:cut]), symbol(text[cut:])
                if a is not None and b is not None:
                    found[a << _SHIFT | b] = (order[self.scores[i]], i)
        keys = np.array(sorted(found), np.int64)
        values = np.array([found[k] for k in keys.tolist()], np.int64).reshape(-1, 2)
        return keys, values[:, 0].copy(), values[:, 1].copy()

    @cached_property
    def surfaces(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The bytes of all pieces on end, and each one's start and length."""
        out = [t.replace(SPACE, " ").encode() for t in self.texts]
        for value, i in enumerate(self.byte_ids):
            out[i] = bytes([value])
        for i in self.silent:
            out[i] = b""
        out[self.unknown] = " ⁇ ".encode()
        size = np.array([len(x) for x in out])
        return np.frombuffer(b"".join(out), np.uint8), np.cumsum(size) - size, size

    @cached_property
    def numerals(self) -> tuple[np.ndarray, np.ndarray]:
        """Each id in decimal with a comma, padded, and which bytes of it count."""
        out = [b"%d," % i for i in range(len(self.texts))]
        width = max(map(len, out))
        return (np.frombuffer(b"".join(x.ljust(width) for x in out), np.uint8).reshape(-1, width),
                np.arange(width) < np.array([len(x) for x in out])[:, None])

    def _rank(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        keys, ranks, made = self.merges
        key = left << _SHIFT | right
        at = np.minimum(np.searchsorted(keys, key), len(keys) - 1)
        hit = keys[at] == key
        return np.where(hit, ranks[at], _NONE), made[at]

    def merge(self, symbols: np.ndarray, chunk: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merges the symbols of all chunks; ``chunk`` numbers the chunk of each symbol, ascending."""
        start, done = symbols, []
        rank, made = np.full(len(symbols), _NONE), np.zeros(len(symbols), np.int64)
        same = np.flatnonzero(chunk[1:] == chunk[:-1])
        rank[same], made[same] = self._rank(symbols[same], symbols[same + 1])
        number, redo = chunk, []
        while len(symbols):
            new = np.ones(len(number), bool)
            new[1:] = number[1:] != number[:-1]
            heads = np.flatnonzero(new)
            best = np.repeat(np.minimum.reduceat(rank, heads), np.diff(np.append(heads, len(number))))
            over = best == _NONE
            done.append((symbols[over], number[over]))
            live = ~over
            symbols, number, rank, made, best = (x[live] for x in (symbols, number, rank, made, best))
            hits = np.flatnonzero(rank == best)
            if not len(hits):
                continue
            # Of hits that follow each other, every second one overlaps the one before.
            first = np.ones(len(hits), bool)
            first[1:] = np.diff(hits) > 1
            head = np.flatnonzero(first)
            hits = hits[(np.arange(len(hits)) - np.repeat(head, np.diff(np.append(head, len(hits))))) % 2 == 0]
            keep = np.ones(len(symbols), bool)
            keep[hits + 1] = False
            symbols[hits] = made[hits]
            places = (np.cumsum(keep) - 1)[hits]
            symbols, number, rank, made, best = (x[keep] for x in (symbols, number, rank, made, best))
            near = np.concatenate([places, places[places > 0] - 1])
            rank[near] = _NONE
            near = near[near + 1 < len(symbols)]
            near = near[number[near] == number[near + 1]]
            rank[near], made[near] = self._rank(symbols[near], symbols[near + 1])
            early = near[rank[near] <= best[near]]
            if len(early):
                again = np.unique(number[early])
                redo.append(again)
                stay = ~np.isin(number, again)
                symbols, number, rank, made = (x[stay] for x in (symbols, number, rank, made))
        for c in np.concatenate(redo).tolist() if redo else []:
            a, b = np.searchsorted(chunk, [c, c + 1])
            one = self._merge_singly(start[a:b].tolist())
            done.append((np.array(one, np.int64), np.full(len(one), c)))
        symbols, number = (np.concatenate(x) for x in zip(*done)) if done else (symbols, chunk)
        order = np.argsort(number, kind="stable")
        return symbols[order], number[order]

    def _merge_singly(self, symbols: list[int]) -> list[int]:
        after, before = list(range(1, len(symbols) + 1)), list(range(-1, len(symbols) - 1))
        queue: list[tuple[int, int, int, int, int]] = []

        def offer(lefts: list[int]) -> None:
            lefts = [i for i in lefts if i >= 0 and after[i] < len(symbols)]
            pairs = [(symbols[i], symbols[after[i]]) for i in lefts]
            if pairs:
                rank, made = self._rank(*np.array(pairs, np.int64).T)
                for i, (a, b), r, m in zip(lefts, pairs, rank.tolist(), made.tolist()):
                    if r < _NONE:
                        heapq.heappush(queue, (r, i, a, b, m))

        offer(list(range(len(symbols))))
        while queue:
            _, i, a, b, made = heapq.heappop(queue)
            j = after[i]
            if symbols[i] != a or j >= len(symbols) or symbols[j] != b:
                continue
            symbols[i], symbols[j], after[i] = made, -1, after[j]
            if after[j] < len(symbols):
                before[after[j]] = i
            offer([before[i], i])
        return [s for s in symbols if s >= 0]

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts of a block, one text after the other, and each text's first id."""
        marks = np.flatnonzero((data[:-2] == 0xE2) & (data[1:-1] == 0x96) & (data[2:] == 0x81))
        if len(marks):  # the space sign itself reads as a space
            keep = np.ones(len(data), bool)
            keep[marks + 1] = keep[marks + 2] = False
            data = data.copy()
            data[marks] = 32
            data, offsets = data[keep], np.concatenate([[0], np.cumsum(keep)])[offsets]
        size = np.diff(offsets)
        led = size > 0
        starts = np.concatenate([[0], np.cumsum(size + led)])
        text = np.full(starts[-1], 32, np.uint8)
        text[ragged(starts[:-1] + led, size)] = data
        blank = text == 32
        cut = blank.copy()
        cut[1:] &= ~blank[:-1]
        cut[starts[:-1][led]] = True
        begin = np.flatnonzero(cut)
        end = np.append(begin[1:], len(text))
        _, which, chunk = np.unique(slice_hashes(EXACT[text], begin, end), return_index=True, return_inverse=True)

        length = end[which] - begin[which]
        letters = text[ragged(begin[which], length)]
        points = np.frombuffer(letters.tobytes().decode().encode("utf-32-le"), np.uint32)
        owner = np.repeat(np.arange(len(which)), length)[(letters & 0xC0) != 0x80]
        symbols, owner = self.merge(self.symbols[points], owner)
        symbols, owner = self._spelled(symbols, owner)

        bounds = np.searchsorted(owner, np.arange(len(which) + 1))
        count = np.diff(bounds)[chunk]
        first = np.concatenate([[0], np.cumsum(count)])[np.searchsorted(begin, starts)]
        return symbols[ragged(bounds[:-1][chunk], count)], first

    def _spelled(self, symbols: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Replaces code points that have no piece by the pieces of their bytes."""
        odd = np.flatnonzero(symbols >= len(self.texts))
        if not len(odd):
            return symbols, owner
        spelled = [chr(s - len(self.texts)).encode() for s in symbols[odd].tolist()]
        times = np.ones(len(symbols), np.int64)
        times[odd] = [len(x) for x in spelled]
        at = np.repeat(times > 1, times)
        at[(np.cumsum(times) - times)[odd]] = True
        symbols, owner = np.repeat(symbols, times), np.repeat(owner, times)
        symbols[at] = np.array(self.byte_ids)[np.frombuffer(b"".join(spelled), np.uint8)]
        return symbols, owner

    def decode(self, ids: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """UTF-8 bytes of all texts, one after the other, and each text's first byte."""
        data, start, size = self.surfaces
        size = size[ids]
        heads = first[:-1][np.diff(first) > 0]
        lead = np.zeros(len(ids), np.int64)
        lead[heads] = np.array([t.startswith(SPACE) for t in self.texts])[ids[heads]]  # the space that encoding adds
        return (data[ragged(start[ids] + lead, size - lead)],
                np.concatenate([[0], np.cumsum(size - lead)])[first])


def _coded(shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = shared.value
        numeral, counts = pieces.numerals
        for batch in batches:
            for row, stop, data, offsets in blocks(batch.column(1), TEXT_BLOCK):
                ids, first = pieces.encode(data, offsets)
                listed = numeral[ids][counts[ids]]
                commas = np.concatenate([[0], np.cumsum(counts.sum(axis=1)[ids])])[first]
                text, at = pieces.decode(ids, first)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, stop - row), pa.array(np.diff(first)),
                     pa.array([hashlib.sha256(listed[a:max(a, b - 1)]).hexdigest() for a, b in zip(commas, commas[1:])]),
                     pa.array([hashlib.sha256(text[a:b]).hexdigest() for a, b in zip(at, at[1:])])],
                    ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])
    return run


def _ids(shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, stop, data, offsets in blocks(batch.column(1), TEXT_BLOCK):
                ids, first = shared.value.encode(data, offsets)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, stop - row),
                     pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(ids, pa.int32())),
                     *(column.slice(row, stop - row) for column in batch.columns[2:])],
                    ["doc_id", "ids", *batch.schema.names[2:]])
    return run


def model_path(folder: str | None = None) -> str:
    """The model file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], MODEL_FILE)


def _prepared(docs: DataFrame, path: str | None, keep: Sequence[str] = ()):
    """The columns read, and the vocabulary (a few MB whatever the corpus) sent to every executor."""
    shared = docs.sparkSession.sparkContext.broadcast(Pieces.load(path or model_path()))
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), *keep), shared


def encoded(docs: DataFrame, path: str | None = None, keep: Sequence[str] = ()) -> DataFrame:
    """(doc_id, ids) and the columns ``keep`` for every row of ``docs``: the pieces of its whole text, without begin or end marks.

    A null or empty text has no ids. Rows are independent, so repeats stay; other columns are ignored.
    """
    docs, shared = _prepared(docs, path, keep)
    ids = StructType().add("doc_id", "long").add("ids", ArrayType(IntegerType()))
    return docs.mapInArrow(_ids(shared), StructType([*ids.fields, *docs.select(*keep).schema.fields]))


def encoding_digests(docs: DataFrame, path: str | None = None) -> DataFrame:
    """(doc_id, n_tokens, ids_sha256, decoded_sha256): a check of every text's ids and of their decoding.

    The first digest is of the decimal ids joined by commas, the second of the decoded text in UTF-8.
    A null or empty text has no ids and two digests of nothing.
    """
    docs, shared = _prepared(docs, path)
    return docs.mapInArrow(_coded(shared), "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def document_encodings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Token count and digests of every document's encoding."""
    return encoding_digests(read(spark, source_dir, "documents"))
