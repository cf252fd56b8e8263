"""Pack tokenized documents into as few fixed-length training sequences as possible."""

from __future__ import annotations

import os
import zlib
from bisect import bisect_right
from collections import defaultdict
from itertools import chain

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.common import number_rows, scan_rows
from tessera.session import ensure_checkpoint_dir
from tessera.sources.tables import read_table

END = 0
# Words whose ids a Python worker remembers, and the longest word that it remembers.
CACHED_WORDS, CACHED_LENGTH = 600_000, 64
MARKS = (",", ".")


class WordTokenizer:
    """Token ids of many texts at once: each distinct word is tokenized once and its ids are copied.

    The vocabulary must be one that ignores case and never joins characters across a space or line feed,
    nor letters with a punctuation mark."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self._forget()

    def _forget(self) -> None:
        self.index: dict[str | None, int] = {None: 0}
        self.ids = np.array([END], dtype=np.uint32)
        self.starts, self.sizes = np.array([0]), np.array([1])

    def _learn(self, words: list[str]) -> None:
        """Remember new words. A word of letters and one mark is two tokens' worth of text that the
        vocabulary never joins, so its letters are tokenized once for all marks. (In lower case some
        letters, such as a dotted capital I, end in an accent that the vocabulary may join with a mark.)"""
        split = [(w[:-1], w[-1]) if w[-1:] in MARKS and w[:-1].isalpha() and w[:-1].lower()[-1].isalpha() else (w, "") for w in words]
        parts = [p for p in dict.fromkeys(chain.from_iterable(split)) if p not in self.index]
        # the text of plain words is what the model splits; others have to be normalized first
        plain = [p for p in parts if p.isascii() and p.isalpha() and p.islower()]
        tokenize = self.tokenizer.model.tokenize
        self._store(plain, [[t.id for t in tokenize(p)] for p in plain])
        others = [p for p in parts if p not in self.index]
        self._store(others, [e.ids for e in self.tokenizer.encode_batch_fast(others, add_special_tokens=False)])
        joined = {w: self._ids(stem) + self._ids(mark) for w, (stem, mark) in zip(words, split, strict=True) if mark}
        self._store(list(joined), list(joined.values()))

    def _ids(self, word: str) -> list[int]:
        row = self.index[word]
        return self.ids[self.starts[row]:self.starts[row] + self.sizes[row]].tolist()

    def _store(self, words: list[str], ids: list) -> None:
        sizes = np.array([len(i) for i in ids], dtype=np.int64)
        self.index.update(zip(words, range(len(self.sizes), len(self.sizes) + len(words)), strict=True))
        self.starts = np.concatenate((self.starts, len(self.ids) + np.cumsum(sizes) - sizes))
        self.sizes = np.concatenate((self.sizes, sizes))
        self.ids = np.concatenate((self.ids, np.fromiter(chain.from_iterable(ids), np.uint32, int(sizes.sum()))))

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text, followed by the id that ends a document."""
        if len(self.index) > CACHED_WORDS:
            self._forget()
        words: list[str | None] = []
        ends = []
        for text in texts:
            if text.isascii() and "<|" not in text:
                text = text.lower()  # as the vocabulary does; fewer words to tell apart
            words += text.replace("\n", " ").split(" ")
            words.append(None)
            ends.append(len(words))
        if new := [w for w in set(words) if w not in self.index]:
            self._learn(new)
        rows = np.fromiter(map(self.index.__getitem__, words), np.int64, len(words))
        sizes = self.sizes[rows]
        after = np.cumsum(sizes)
        ids = self.ids[np.repeat(self.starts[rows] - after + sizes, sizes) + np.arange(after[-1] if len(after) else 0)]
        for w in new:
            if len(w) > CACHED_LENGTH:
                del self.index[w]
        return np.split(ids, after[np.array(ends[:-1], dtype=np.int64) - 1]) if texts else []


_TOKENIZERS: dict[str, WordTokenizer] = {}


def token_pieces(docs: DataFrame, tokenizer: str, length: int = 2048, with_ids: bool = False) -> DataFrame:
    """Token ids of whole texts, each closed by id 0, cut into pieces of at most ``length`` ids.

    (doc_id, piece, start, length, ids_crc32) and, on request, ``ids``. ``tokenizer`` is the path of a
    vocabulary file on every worker. A null text counts as empty: one piece with the closing id alone."""
    def cut(doc_ids: list, texts: list) -> dict:
        if tokenizer not in _TOKENIZERS:
            os.environ["TOKENIZERS_PARALLELISM"] = "false"
            _TOKENIZERS[tokenizer] = WordTokenizer(tokenizer)
        out: dict = defaultdict(list)
        for doc_id, ids in zip(doc_ids, _TOKENIZERS[tokenizer].encode([t or "" for t in texts]), strict=True):
            for piece, start in enumerate(range(0, len(ids), length)):
                part = ids[start:start + length]
                for name, value in (("doc_id", doc_id), ("piece", piece), ("start", start), ("length", len(part)),
                                    ("ids_crc32", zlib.crc32(part.astype("<u4").tobytes()))):
                    out[name].append(value)
                if with_ids:
                    out["ids"].append(part.astype(np.int32))
        return out

    return scan_rows(docs.select("doc_id", "text"), cut,
                     "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * with_ids)


Placement = tuple[int, int, int, int, int, int]


class _Sequences:
    """Groups of sequences with equal contents, and which pieces of each length go into them."""

    def __init__(self, counts: dict[int, int], capacity: int):
        self.left = {n: c for n, c in counts.items() if c > 0}
        self.used: dict[int, int] = defaultdict(int)
        self.capacity = capacity
        self.total = 0
        self.placements: list[Placement] = []
        self.open: dict[int, list[tuple[int, int]]] = defaultdict(list)  # free tokens: (first sequence, sequences)

    def put(self, length: int, copies: int, first: int, sequences: int, offset: int) -> None:
        """Place ``copies`` pieces of ``length``, one after the other, in each of the sequences from ``first``."""
        begin = self.used[length]
        self.used[length] += copies * sequences
        self.left[length] -= copies * sequences
        if not self.left[length]:
            del self.left[length]
        self.placements.append((length, begin, begin + copies * sequences, first, sequences, offset))

    def new(self, sequences: int) -> int:
        self.total += sequences
        return self.total - sequences

    def fix(self, lengths: list[int], sequences: int) -> None:
        """Close sequences with exactly these pieces."""
        first, offset = self.new(sequences), 0
        for n in lengths:
            self.put(n, 1, first, sequences, offset)
            offset += n

    def best_fit(self, length: int) -> None:
        """Place all pieces of ``length`` where they leave the least room."""
        while count := self.left.get(length, 0):
            room = min((r for r, groups in self.open.items() if groups and r >= length), default=None)
            if room is None:
                copies = min(count, self.capacity // length)
                sequences = max(1, count // copies)
                first, room = self.new(sequences), self.capacity
            else:
                first, sequences = self.open[room].pop()
                copies = min(count, room // length)
                fits = min(sequences, count // copies)
                if fits < sequences:
                    self.open[room].append((first + fits, sequences - fits))
                    sequences = fits
            self.put(length, copies, first, sequences, self.capacity - room)
            if room > copies * length:
                self.open[room - copies * length].append((first, sequences))


def _dominating_set(counts: dict[int, int], item: int, capacity: int) -> list[int] | None:
    """The partners that ``item`` has in some optimal packing whatever the rest does, or None if that
    can't be told.

    A set of pieces dominates another with ``item`` if the other's partners fit into the places of its own."""
    room = capacity - item
    available = dict(counts)
    available[item] -= 1
    if available.get(room, 0) > 0:
        return [room]  # fills the sequence: whatever else could stand there fits into the partner's place
    lengths = sorted(n for n, c in available.items() if c > 0 and n <= room)
    if not lengths:
        return []
    best = lengths[-1]
    smallest = [n for n in lengths[:3] for _ in range(min(3, available[n]))][:3]
    if len(smallest) == 3 and sum(smallest) <= room:
        return None
    # two partners at most: the largest single one takes their places unless some pair fills more
    for a in lengths:
        i = bisect_right(lengths, room - a) - 1
        if i >= 0 and lengths[i] == a and available[a] < 2:
            i -= 1
        if i >= 0 and a + lengths[i] > best:
            return None
    return [best]


def pack_lengths(counts: dict[int, int], capacity: int = 2048) -> tuple[list[Placement], int]:
    """Pack pieces given by how many there are of each length; returns placements and sequences used.

    Martello-Toth reduction first: from the longest piece down, sets that dominate every alternative are
    fixed for good and leave the instance. What remains is packed best-fit, longest first. A placement
    (length, begin, end, first, sequences, offset) deals the pieces of that length numbered from
    ``begin`` over the sequences from ``first``, in rounds that each start ``length`` further on."""
    packing = _Sequences(counts, capacity)
    item = max(packing.left, default=0)
    while item:
        partners = _dominating_set(packing.left, item, capacity)
        if partners is not None:
            # stays true while the partner lasts, as fewer pieces leave fewer alternatives
            count = packing.left[item]
            for n in partners:
                count = count // 2 if n == item else min(count, packing.left[n])
            packing.fix([item, *partners], count)
        if partners is None or item not in packing.left:
            item = max((n for n in packing.left if n < item), default=0)
    for n in sorted(packing.left, reverse=True):
        packing.best_fit(n)
    return packing.placements, packing.total


def pack_documents(docs: DataFrame, tokenizer: str, length: int = 2048, with_ids: bool = False) -> DataFrame:
    """Every piece of every document with its ``sequence_id`` and ``offset`` in the sequence.

    Packing depends only on how many pieces there are of each length, so a histogram of at most ``length``
    counts is solved in one place, however large the corpus; each piece finds its sequence by its number
    among the pieces of its length. Offsets within a sequence leave no gaps. Repeated rows are packed
    each; null ids are kept; an empty table gives an empty result."""
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    pieces = token_pieces(docs, tokenizer, length, with_ids).checkpoint()
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    placements, _ = pack_lengths(counts, length)
    table = spark.createDataFrame(
        placements, "length long, begin long, end long, first long, sequences long, shift long")
    order = ["doc_id", "piece", "start", "ids_crc32"]
    numbered = number_rows(pieces, ["length"], order, "number").alias("p")
    rank = F.col("number") - F.col("begin")
    placed = numbered.join(F.broadcast(table).alias("t"), (F.col("p.length") == F.col("t.length"))
                           & (F.col("number") >= F.col("begin")) & (F.col("number") < F.col("end")))
    return placed.select("doc_id", "piece", "start", "p.length", "ids_crc32",
                         (F.col("first") + rank % F.col("sequences")).alias("sequence_id"),
                         (F.col("shift") + F.floor(rank / F.col("sequences")) * F.col("p.length")).cast("long").alias("offset"),
                         *(["ids"] if with_ids else []))


def packed_documents(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Where every piece of every document stands in sequences of 2048 tokens. The vocabulary is
    word_bpe_49k.json in the folder named by TOKENIZER_DIR unless a path is given."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_documents(read_table(spark, folder, "documents"), tokenizer)
