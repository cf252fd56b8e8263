"""Group the spelling variants of a corpus' words: each rare word with the common word it was meant to be."""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import ensure_checkpoint_dir, ship_package

LETTERS = r"A-Za-zÀ-ÿ"
# Levels of the trie: how often a word holds the letters of each group, a letter's group being its code modulo GROUPS.
GROUPS = 16
# Groups in the order of the trie's levels: those of the commonest letters first, as they tell most words apart.
ORDER = (5, 14, 4, 9, 1, 15, 8, 3, 2, 12, 7, 6, 13, 10, 11, 0)
# A node of the trie with at most this many words is a leaf.
LEAF = 64
# Words that share one part of the trie, on average; the parts are searched by separate tasks.
PART_WORDS = 20_000
# Words counted, or pairs verified, at a time.
BLOCK = 1 << 18


def count_words(docs: DataFrame, text: str = "text", min_length: int = 7, min_count: int = 2) -> DataFrame:
    """(word, n) for the runs of letters in all texts, A-Z in lower case, of at least ``min_length`` letters and
    ``min_count`` occurrences. Null and empty texts hold no words; repeated rows count each time."""
    ship_package(docs.sparkSession)
    run = re.compile(f"[{LETTERS}]{{{max(1, min_length)},}}")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[str] = Counter()

        def counted() -> pa.RecordBatch:
            return pa.RecordBatch.from_pydict({"word": pa.array(seen.keys(), pa.string()), "n": pa.array(seen.values(), pa.int64())})

        for batch in batches:
            for value in batch.column(0):
                # bytes.lower() changes A-Z alone
                seen.update(run.findall((value.as_py() or "").encode().lower().decode()))
                if len(seen) > BLOCK:
                    yield counted()
                    seen.clear()
        yield counted()

    counts = docs.select(F.col(text).alias("text")).mapInArrow(count, "word string, n long")
    return counts.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


class Words:
    """Words side by side as arrays: code points, letter-group counts, and both ends for a quick comparison."""

    def __init__(self, words: list[str]):
        self.length = np.array([len(w) for w in words], dtype=np.int64)
        self.codes = np.frombuffer("".join(words).encode("utf-32-le"), dtype=np.uint32)
        self.end = np.cumsum(self.length)
        self.start = self.end - self.length
        owner = np.repeat(np.arange(len(words)), self.length)
        counts = np.bincount(owner * GROUPS + self.codes % GROUPS, minlength=len(words) * GROUPS)
        self.counts = counts.reshape(-1, GROUPS)[:, ORDER]
        half = int(self.length.min()) // 2 if words else 0
        self.head = np.zeros(len(words), dtype=np.uint64)
        self.tail = np.zeros(len(words), dtype=np.uint64)
        for k in range(half):
            self.head = self.head * np.uint64(1_000_003) + self.codes[self.start + k]
            self.tail = self.tail * np.uint64(1_000_003) + self.codes[self.end - 1 - k]

    def one_edit(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether the different words ``a[i]`` and ``b[i]`` differ by one inserted, deleted or replaced letter:
        what they share at both ends then leaves out at most one letter of the longer word."""
        shared = np.zeros(len(a), dtype=np.int64)
        shorter = np.minimum(self.length[a], self.length[b])
        for origin, way in ((self.start, 1), (self.end - 1, -1)):
            live = np.arange(len(a))
            step = 0
            while len(live):
                live = live[shorter[live] > step]
                same = self.codes[origin[a[live]] + way * step] == self.codes[origin[b[live]] + way * step]
                live = live[same]
                shared[live] += 1
                step += 1
        longer = np.maximum(self.length[a], self.length[b])
        return (longer - shorter <= 1) & (shared >= longer - 1)


def near_words(words: Words, home: np.ndarray, surplus: np.ndarray, deficit: np.ndarray,
               first_level: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (any word, home word) one edit apart, each once.

    The home words form a trie: one level for each letter group, one branch for each count. A depth-first search
    takes along all words that can still reach a node. One edit adds a letter at most (a surplus of one) and
    removes one at most (a deficit of one), so a word spends this budget on branches with other counts than its
    own; ``surplus`` and ``deficit`` are what it has spent before ``first_level``. Words of a leaf are compared
    by their ends, of which an edit leaves one as it was, then letter by letter."""
    tree = home[np.lexsort(words.counts[home].T[::-1])]
    found: list[np.ndarray] = []
    waiting: list[np.ndarray] = []

    def verify() -> None:
        if waiting:
            a, b = np.concatenate(waiting, axis=1)
            good = words.one_edit(a, b)
            found.append(np.stack([a[good], b[good]]))
            waiting.clear()

    is_home = np.zeros(len(words.length), dtype=bool)
    is_home[home] = True
    everyone = np.arange(len(words.length))
    stack = [(first_level, 0, len(tree), everyone, surplus, deficit)] if len(tree) else []
    pending = 0
    while stack:
        level, low, high, who, more, less = stack.pop()
        if high - low <= LEAF or level == GROUPS:
            for start in range(0, high - low, LEAF):
                leaf = tree[low + start:min(high, low + start + LEAF)]
                alike = (words.head[who, None] == words.head[leaf]) | (words.tail[who, None] == words.tail[leaf])
                i, j = np.nonzero(alike)
                a, b = who[i], leaf[j]
                once = ~is_home[a] | (a < b)
                waiting.append(np.stack([a[once], b[once]]))
                pending += int(once.sum())
                if pending > BLOCK:
                    verify()
                    pending = 0
            continue
        column = words.counts[tree[low:high], level]
        cuts = np.flatnonzero(np.diff(column)) + 1
        own = words.counts[who, level]
        for a, b in zip([0, *cuts], [*cuts, high - low], strict=True):
            change = column[a] - own
            now_more, now_less = more + np.maximum(change, 0), less + np.maximum(-change, 0)
            able = (now_more <= 1) & (now_less <= 1)
            if able.any():
                stack.append((level + 1, low + a, low + b, who[able], now_more[able], now_less[able]))
    verify()
    if not found:
        return everyone[:0], everyone[:0]
    return tuple(np.unique(np.concatenate(found, axis=1), axis=1))


def _part_keys(counts: np.ndarray, levels: int) -> tuple[np.ndarray, ...]:
    """Where each word lives and which other parts of the trie it visits: (word, part, surplus, deficit) arrays,
    home parts first. A part is the counts of the first levels, added up as multiples of fixed odd numbers. Of
    two near words in different parts, only the one with the smaller count at the first difference visits."""
    unit = np.random.default_rng(1).integers(1 << 62, size=levels) * 2 + 1
    home = (counts[:, :levels] * unit).sum(axis=1)
    who = np.arange(len(counts))
    rows = [(who, home, 0, 0)]
    for i in range(levels):
        rows.append((who, home + unit[i], 1, 0))
        for j in range(i + 1, levels):
            has = np.flatnonzero(counts[:, j])
            rows.append((has, home[has] + unit[i] - unit[j], 1, 1))
    return tuple(np.concatenate([np.broadcast_to(r[k], len(r[0])) for r in rows]) for k in range(4))


def near_pairs(words: DataFrame, levels: int) -> DataFrame:
    """(word, n, near, near_n), both ways, for the distinct ``words`` (word, n) that are one edit apart. The first
    ``levels`` levels of the trie cut it into parts, one group each."""
    ship_package(words.sparkSession)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                who, part, more, less = _part_keys(Words(batch.column("word").to_pylist()).counts, levels)
                rows = batch.take(pa.array(who))
                yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(part), pa.array(more, pa.int32()), pa.array(less, pa.int32())],
                                                 ["word", "n", "part", "more", "less"])

    def search(group: pa.Table) -> pa.Table:
        more, less = (group.column(c).to_numpy() for c in ("more", "less"))
        home = np.flatnonzero(more + less == 0)
        if len(home):
            a, b = near_words(Words(group.column("word").to_pylist()), home, more, less, levels)
        else:
            a = b = home
        left, right = group.select(["word", "n"]).take(np.concatenate([a, b])), group.select(["word", "n"]).take(np.concatenate([b, a]))
        return pa.table([*left.columns, *right.columns], names=["word", "n", "near", "near_n"])

    placed = words.select("word", "n").mapInArrow(place, "word string, n long, part long, more int, less int")
    return placed.groupBy("part").applyInArrow(search, "word string, n long, near string, near_n long")


def group_spellings(words: DataFrame, ratio: int = 10) -> DataFrame:
    """For distinct ``words`` (word, n): the word each was probably meant to be.

    ``n_near`` counts the words one inserted, deleted or replaced letter away, ``form`` is the commonest of them
    (the first in code-point order of equally common ones) if it occurs at least ``ratio`` times as often, with
    its count ``form_n``; ``root`` follows forms to the last one and is the word itself if it has none. An empty
    table gives an empty result; words without letters in common with others come back alone."""
    ensure_checkpoint_dir(words.sparkSession)
    words = words.select("word", "n").checkpoint()
    levels = min(GROUPS, max(3, math.ceil(math.log(max(1.0, words.count() / PART_WORDS), 4))))
    best = near_pairs(words, levels).groupBy("word", "n").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("top"))
    form_n = -F.col("top.less")
    found = best.select("word", "n_near", F.when(form_n >= ratio * F.col("n"), F.struct(F.col("top.near").alias("form"), form_n.alias("form_n")))
                        .alias("to")).checkpoint()
    # each form is at least ``ratio`` times as common as its word, so chains are short; every round halves them
    roots = found.where("to is not null").select("word", F.col("to.form").alias("root")).checkpoint()
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if roots.join(further, "root", "left_semi").isEmpty():
            break
        roots = roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")).checkpoint()
    return (words.join(found, "word", "left").join(roots, "word", "left")
            .select("word", "to.form", F.coalesce("root", "word").alias("root"), "n",
                    F.coalesce("n_near", F.lit(0)).alias("n_near"), "to.form_n"))
