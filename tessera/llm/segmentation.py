"""Sample distinct subword segmentations of texts, and decode them."""

from __future__ import annotations

import heapq
import os
import re
from itertools import chain, pairwise

import numpy as np
import xxhash
from pyspark.sql import DataFrame, SparkSession

from tessera.llm.common import scan_rows
from tessera.sources.tables import read_table

SPACE = "▁"
CACHED_UNITS = 120_000
UNITS_AT_ONCE = 2048
_BYTE = re.compile(r"<0x([0-9A-F]{2})>")
# Letters and other characters are cut apart, as in the vocabulary, and a space stands before what follows it.
_UNIT = re.compile(rf"{SPACE}?(?:[^\W\d_]+|(?:(?!{SPACE})[\W\d_])+)|{SPACE}")


def units_of(text: str) -> list[str]:
    """The parts of a text that are segmented on their own."""
    return _UNIT.findall(SPACE + text.replace(" ", SPACE)) if text else []


class Lattice:
    """All ways to cut words into pieces of a SentencePiece vocabulary, as choices with probabilities.

    A piece's weight falls with its rank in the vocabulary (Zipf's law). From the end of a word back, each
    place gets the total weight of all its continuations; a piece's chance is its part of that total, so
    one walk from choice to choice draws a whole segmentation. Characters that are no piece are spelled in bytes."""

    def __init__(self, path: str):
        import ahocorasick
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        rank: dict[str, int] = {}
        self.bytes: dict[int, int] = {}
        self.text: list[bytes] = []
        for i in range(model.get_piece_size()):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                value = int(_BYTE.fullmatch(piece)[1], 16)
                self.bytes[value] = i
                self.text.append(bytes([value]))
                continue
            special = model.is_control(i) or model.is_unknown(i)
            self.text.append(b"" if special else piece.replace(SPACE, " ").encode())
            if not special and not piece.startswith(2 * SPACE):
                rank[piece] = i
        first = min(rank.values(), default=0)
        self.weight = -np.log(np.maximum(np.arange(len(self.text)) - first, 0) + 50.0)
        self.length = np.zeros(len(self.text), np.int64)
        self.pieces_in = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for piece, i in rank.items():
            self.length[i] = len(piece)
            self.pieces_in.add_word(piece, i)
        self.pieces_in.make_automaton()
        used = set("".join(rank))
        self.gap = next(c for c in map(chr, range(0xD800)) if c not in used)
        # by node: its first choice. By choice: the chance of it or an earlier one, the next node (-1: none),
        # log chance, and piece (-1: spelled in bytes)
        self.first, self.upto, self.next = np.zeros(1, np.int32), np.zeros(0), np.zeros(0, np.int32)
        self.chance, self.piece = np.zeros(0), np.zeros(0, np.int32)
        self._forget()

    def _forget(self) -> None:
        self.roots: dict[str, int] = {}
        self.nodes = self.choices = 0
        self.spelled: dict[int, list[int]] = {}

    def _put(self, name: str, at: int, values: np.ndarray) -> None:
        """Write ``values`` into an array from place ``at`` on. It grows by doubling and is used again after forgetting."""
        array, end = getattr(self, name), at + len(values)
        if end > len(array):
            larger = np.empty(2 * end, array.dtype)
            larger[:at] = array[:at]
            setattr(self, name, larger)
            array = larger
        array[at:end] = values

    def learn(self, units: set[str]) -> None:
        """Add the choices of all ``units``; those of a node stand together, likeliest first."""
        if len(self.roots) > CACHED_UNITS:
            self._forget()
        new = list(units - self.roots.keys())
        for start in range(0, len(new), UNITS_AT_ONCE):
            first, *learnt = self._choices(new[start:start + UNITS_AT_ONCE], self.nodes, self.choices)
            self._put("first", self.nodes + 1, first)
            for name, values in zip(("upto", "next", "chance", "piece"), learnt, strict=True):
                self._put(name, self.choices, values)
            self.nodes += len(first)
            self.choices += len(learnt[0])

    def _choices(self, new: list[str], base: int, made: int) -> tuple[np.ndarray, ...]:
        """What ``new`` units add to the arrays after ``base`` nodes and ``made`` choices.

        The units stand in one text, each with a gap behind it. All pieces in it are found in one pass, and the
        totals of all places equally far from the end of their unit are summed together."""
        text = self.gap.join(new) + self.gap
        ends = np.cumsum([len(u) + 1 for u in new]) - 1
        starts = np.concatenate(([0], ends[:-1] + 1))
        self.roots.update(zip(new, (starts + base).tolist(), strict=True))
        left = np.repeat(ends, ends - starts + 1) - np.arange(len(text))

        found = np.fromiter(chain.from_iterable(self.pieces_in.iter(text)), np.int64).reshape(-1, 2)
        after, piece = found[:, 0] + 1, found[:, 1]
        at, weight = after - self.length[piece], self.weight[piece]
        spelled = left > 0
        spelled[at[after == at + 1]] = False
        spelled = np.flatnonzero(spelled)
        code = np.frombuffer(text.encode("utf-32-le"), np.uint32)[spelled]
        size = 1 + (code >= 0x80) + (code >= 0x800) + (code >= 0x10000)
        at, after = np.concatenate((at, spelled)), np.concatenate((after, spelled + 1))
        piece, weight = np.concatenate((piece, np.full(len(spelled), -1))), np.concatenate((weight, -12.0 * size))

        # stable, so that the sums of a unit don't depend on the others it is learned with
        order = np.argsort(left[at] * len(text) + at, kind="stable")
        at, after, piece, weight = at[order], after[order], piece[order], weight[order]
        heads = np.flatnonzero(np.diff(at, prepend=-1))
        counts = np.diff(heads, append=len(at))
        levels = np.searchsorted(left[at[heads]], np.arange(1, left.max() + 2))
        total = np.zeros(len(text))
        for low, high in pairwise(levels.tolist()):
            begin, end = heads[low], heads[high] if high < len(heads) else len(at)
            own = weight[begin:end] = weight[begin:end] + total[after[begin:end]]
            top = np.maximum.reduceat(own, heads[low:high] - begin)
            sums = np.add.reduceat(np.exp(own - np.repeat(top, counts[low:high])), heads[low:high] - begin)
            total[at[heads[low:high]]] = top + np.log(sums)

        order = np.lexsort((-weight, at))
        at, after, piece = at[order], after[order], piece[order]
        chance = weight[order] - total[at]
        counts = np.bincount(at, minlength=len(text))
        first = np.cumsum(counts)
        upto = np.cumsum(np.exp(chance))
        upto -= np.concatenate(([0.0], upto))[(first - counts)[at]]
        upto[first[counts > 0] - 1] = 2.0
        for choice in np.flatnonzero(piece < 0).tolist():
            self.spelled[made + choice] = [self.bytes[b] for b in text[at[choice]].encode()]
        return made + first, upto, np.where(left[after] > 0, base + after, -1), chance, piece

    def walk(self, nodes: np.ndarray, rng: np.random.Generator) -> np.ndarray:
        """Draw a segmentation: choices for all units in order, each walked from its node (-1: already at its end)."""
        owner, taken = [], []
        at = np.flatnonzero(nodes >= 0)
        nodes = nodes[at]
        while len(at):
            choice, drawn = self.first[nodes], rng.random(len(nodes))
            late = np.flatnonzero(drawn >= self.upto[choice])
            while len(late):
                choice[late] += 1
                late = late[drawn[late] >= self.upto[choice[late]]]
            owner.append(at)
            taken.append(choice)
            nodes = self.next[choice]
            more = nodes >= 0
            at, nodes = at[more], nodes[more]
        if not taken:
            return np.zeros(0, np.int64)
        return np.concatenate(taken)[np.argsort(np.concatenate(owner), kind="stable")]

    def options(self, node: int) -> np.ndarray:
        return np.arange(self.first[node], self.first[node + 1])

    def pieces(self, choices: np.ndarray) -> list[int]:
        ids = self.piece[choices].tolist()
        if min(ids, default=0) >= 0:
            return ids
        return [i for choice, piece in zip(choices.tolist(), ids, strict=True)
                for i in ([piece] if piece >= 0 else self.spelled[choice])]


def _capped(gumbel: np.ndarray, cap: float) -> np.ndarray:
    """Gumbel values given that none exceeds ``cap``."""
    return -np.logaddexp(-gumbel, -cap)


def sample_segmentations(lattice: Lattice, text: str, k: int, seed: int) -> list[tuple[list[int], float, float, float]]:
    """Up to ``k`` distinct segmentations drawn without replacement: (piece ids, log probability, perturbed
    value, log of the chance to be among those above the first value left out).

    Best-first search over sets of segmentations. A set shares its first choices and avoids some at the
    next; the largest perturbed value in it is drawn from its total probability, below that of the set
    it came from. The best set gives up a member, and what remains of it is split by the first choice that differs."""
    if not text:
        return [([], 0.0, 0.0, 0.0)]
    rng = np.random.Generator(np.random.PCG64(seed))
    roots = np.array([lattice.roots[u] for u in units_of(text)])
    heap = [(-rng.gumbel(), 0, np.zeros(0, np.int64), ())]
    found: list[tuple[np.ndarray, float, float]] = []
    pushed = 1
    while heap and len(found) < k:
        value, _, prefix, avoided = heapq.heappop(heap)
        value = -value
        done = int((lattice.next[prefix] < 0).sum())
        rest = roots[done:].copy()
        if len(prefix) and lattice.next[prefix[-1]] >= 0:
            rest[0] = lattice.next[prefix[-1]]
        if avoided:
            options = np.setdiff1d(lattice.options(int(rest[0])), avoided)
            chance = np.exp(lattice.chance[options] - lattice.chance[options].max())
            choice = options[min(np.searchsorted(np.cumsum(chance), rng.random() * chance.sum(), side="right"), len(options) - 1)]
            rest[0] = lattice.next[choice]
            path = np.concatenate((prefix, [choice], lattice.walk(rest, rng)))
        else:
            path = np.concatenate((prefix, lattice.walk(rest, rng)))
        chance = lattice.chance[path]
        before = np.cumsum(chance) - chance
        found.append((path, float(chance.sum()), value))
        # what is left: the same choices up to some place, and another one there
        free = np.arange(len(prefix), len(path))
        other = -np.expm1(np.minimum(chance[free], 0))
        if avoided:
            other[0] = np.exp(lattice.chance[np.setdiff1d(options, [choice])]).sum()
        some = np.flatnonzero(other > 1e-12)
        values = _capped(before[free[some]] + np.log(other[some]) + rng.gumbel(size=len(some)), value)
        # no more than the best k of these sets can come to be opened
        for i in np.argsort(-values)[:k + 1 - len(found) + 1]:
            place = free[some[i]]
            gone = (*avoided, int(path[place])) if place == len(prefix) else (int(path[place]),)
            heapq.heappush(heap, (-values[i], pushed, path[:place], gone))
            pushed += 1
    limit = -heap[0][0] if heap else -np.inf
    out = []
    for path, chance, value in found:
        above = chance - limit
        included = 0.0 if above > 40 else above if above < -30 else float(np.log(-np.expm1(-np.exp(above))))
        out.append((lattice.pieces(path), chance, value, included))
    return out


_LATTICES: dict[str, Lattice] = {}


def _lattice(path: str) -> Lattice:
    if path not in _LATTICES:
        _LATTICES[path] = Lattice(path)
    return _LATTICES[path]


def encode_samples(docs: DataFrame, model: str, k: int = 2, seed: int = 0) -> DataFrame:
    """(doc_id, sample, ids, log_probability, perturbed, log_inclusion): ``k`` distinct segmentations of each
    whole text, fewer if it has fewer, best perturbed value first.

    Sampling is seeded by ``seed``, the id and the text, so reruns and retried tasks agree. ``model`` is the
    path of a SentencePiece file on every worker. A null text counts as empty and has one segmentation
    without pieces; repeated rows get equal samples; null ids are kept."""
    def encode(doc_ids: list, texts: list) -> dict:
        lattice = _lattice(model)
        texts = [t or "" for t in texts]
        lattice.learn({u for t in texts for u in units_of(t)})
        out: dict = {c: [] for c in ("doc_id", "sample", "ids", "log_probability", "perturbed", "log_inclusion")}
        for doc_id, text in zip(doc_ids, texts, strict=True):
            own = xxhash.xxh3_64_intdigest(f"{seed} {doc_id} {text}".encode())
            for sample, values in enumerate(sample_segmentations(lattice, text, k, own)):
                for name, value in zip(out, (doc_id, sample, *values), strict=True):
                    out[name].append(value)
        return out

    return scan_rows(docs.select("doc_id", "text"), encode, "doc_id long, sample int, ids array<int>, "
                     "log_probability double, perturbed double, log_inclusion double")


def decode_samples(samples: DataFrame, model: str) -> DataFrame:
    """(doc_id, sample, text): the text that the pieces ``ids`` stand for; null without ids."""
    def decode(doc_ids: list, numbers: list, ids: list) -> dict:
        pieces = _lattice(model).text
        texts = [None if own is None else b"".join(map(pieces.__getitem__, own))[1:].decode(errors="replace") for own in ids]
        return {"doc_id": doc_ids, "sample": numbers, "text": texts}

    return scan_rows(samples.select("doc_id", "sample", "ids"), decode, "doc_id long, sample int, text string")


def document_segmentations(spark: SparkSession, folder: str, model: str | None = None) -> DataFrame:
    """Two sampled segmentations of every document, for subword regularization. The vocabulary is piece_bpe_32k.model
    in the folder named by TOKENIZER_DIR unless a path is given."""
    model = model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return encode_samples(read_table(spark, folder, "documents"), model)
