"""Language identification by cross-parsing: how few phrases of a language's text make up a document."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.common import packed_row, unpacked_row
from tessera.session import ship_package
from tessera.sources.tables import read_table

UNKNOWN = "und"
# Length in bytes of the stretches in which a text is parsed side by side.
STRETCH = 2048
# Bytes of text parsed at a time.
BLOCK = 1 << 22
# Byte classes: 0 is a byte that no sample holds, 1 stands for everything between words.
UNSEEN, GAP = 0, 1


@dataclass
class CrossParser:
    """Automata of all languages in one table. An entry is twice the offset of the next state's row, plus 1
    if the byte starts a new phrase."""

    languages: list[str]
    roots: np.ndarray
    bits: np.ndarray  # log2 of each sample's length: what it takes to point at a phrase in it
    classes: np.ndarray
    table: np.ndarray


def _suffix_automaton(symbols: list[int]) -> list[dict[int, int]]:
    """Transitions of the smallest automaton that follows exactly the substrings of ``symbols`` from state 0."""
    moves: list[dict[int, int]] = [{}]
    link, length, last = [-1], [0], 0
    for symbol in symbols:
        state, p = len(moves), last
        moves.append({})
        length.append(length[last] + 1)
        link.append(0)
        while p >= 0 and symbol not in moves[p]:
            moves[p][symbol] = state
            p = link[p]
        if p >= 0:
            q = moves[p][symbol]
            if length[q] != length[p] + 1:
                clone = len(moves)
                moves.append(dict(moves[q]))
                length.append(length[p] + 1)
                link.append(link[q])
                while p >= 0 and moves[p].get(symbol) == q:
                    moves[p][symbol] = clone
                    p = link[p]
                link[q] = q = clone
            link[state] = q
        last = state
    return moves


def _plain(text: str) -> np.ndarray:
    """Lower-cased UTF-8 bytes with one space for each run of characters that are no letters."""
    data = np.frombuffer(text.lower().encode(), dtype=np.uint8)
    letter = (data >= 0x80) | (data >= 97) & (data <= 122)
    data = np.where(letter, data, 32).astype(np.uint8)
    return data[letter | np.concatenate(([True], letter[:-1]))] if len(data) else data


def build_parser(samples: dict[str, list[str]]) -> CrossParser:
    """The parser for samples of text by language. Phrases don't reach from one sample into the next."""
    languages = sorted(samples)
    plain = {lang: [_plain(s) for s in samples[lang]] for lang in languages}
    used = sorted({b for parts in plain.values() for p in parts for b in np.unique(p).tolist()} | {32})
    classes = np.full(256, UNSEEN, dtype=np.int32)
    classes[[b for b in used if b != 32]] = np.arange(2, len(used) + 1)
    classes[32] = GAP
    width = len(used) + 1
    rows, roots, bits, first = [], [], [], 0
    for lang in languages:
        symbols: list[int] = []
        for part in plain[lang]:
            symbols += [-1, *classes[part].tolist()]
        moves = _suffix_automaton(symbols)
        root = np.full(width, first * width * 2 + 1, dtype=np.int64)
        for symbol, state in moves[0].items():
            if symbol >= 0:
                root[symbol] = (first + state) * width * 2 + 1
        table = np.tile(root, (len(moves), 1))
        for state, out in enumerate(moves[1:], 1):
            for symbol, target in out.items():
                if symbol >= 0:
                    table[state, symbol] = (first + target) * width * 2
        rows.append(table)
        roots.append(first * width * 2)
        bits.append(np.log2(max(2, len(symbols))))
        first += len(moves)
    table = np.concatenate(rows).ravel() if rows else np.zeros(0, dtype=np.int64)
    if first * width * 2 < 1 << 31:
        table = table.astype(np.int32)
    return CrossParser(languages, np.array(roots, dtype=table.dtype), np.array(bits), classes, table)


def phrase_counts(parser: CrossParser, texts: list[np.ndarray]) -> np.ndarray:
    """Phrases (texts x languages) into which greedy longest matches cut each text. All texts advance
    together, a byte at a time; stretches of a long text are parsed side by side."""
    owner = np.repeat(np.arange(len(texts)), [-(-len(t) // STRETCH) for t in texts])
    parts = [t[i:i + STRETCH] for t in texts for i in range(0, len(t), STRETCH)]
    total = np.zeros((len(texts), len(parser.languages)), dtype=np.int64)
    if not parts or not parser.languages:
        return total
    lengths = np.array([len(p) for p in parts])
    order = np.argsort(-lengths, kind="stable")
    steps = np.zeros((lengths.max(), len(parts)), dtype=np.int32)
    for lane, i in enumerate(order):
        steps[:lengths[i], lane] = parser.classes[parts[i]]
    active = np.searchsorted(-lengths[order], -np.arange(lengths.max()), side="left")
    state = np.repeat(parser.roots[:, None], len(parts), axis=1)
    count = np.zeros(state.shape, dtype=np.int32)
    for step, n in enumerate(active):
        entry = parser.table.take((state[:, :n] >> 1) + steps[step, :n])
        state[:, :n] = entry
        count[:, :n] += entry & 1
    np.add.at(total, owner[order], count.T)
    return total


def learn_languages(labelled: DataFrame, extracts: int = 32, length: int = 512) -> CrossParser:
    """Fit a parser on (text, lang): a sample of at most ``extracts`` passages of ``length`` characters for
    each language. Texts are dealt into ``extracts`` cells by hash and the lowest hash of a cell is taken,
    so the sample is chosen from all rows but its size is fixed. Rows without a language or text don't count."""
    rows = labelled.where("lang is not null and length(text) > 0").select(
        "lang", F.xxhash64("text").alias("h"), F.length("text").alias("n"), "text")
    start = F.pmod(F.shiftright("h", 8), F.greatest(F.col("n") - length, F.lit(0)) + 1).cast("int") + 1
    taken = rows.select("lang", F.pmod("h", F.lit(extracts)).alias("cell"),
                        F.struct("h", F.substring(F.col("text"), start, F.lit(length)).alias("passage")).alias("pick"))
    picked = taken.groupBy("lang", "cell").agg(F.min("pick").alias("pick")).orderBy("lang", "cell").collect()
    samples: dict[str, list[str]] = {}
    for row in picked:
        samples.setdefault(row["lang"], []).append(row["pick"]["passage"])
    return build_parser(samples)


def _blocks(texts: pa.Array) -> Iterator[list[str]]:
    """Runs of texts (null: empty) of about BLOCK bytes, so that memory doesn't grow with the batch; a longer
    text stands alone."""
    sizes = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False))
    start = 0
    while start < len(texts):
        before = sizes[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(sizes, before + BLOCK, side="right")))
        yield [t or "" for t in texts.slice(start, end - start).to_pylist()]
        start = end


def identify_languages(docs: DataFrame, parser: CrossParser, text: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred``, ``score``, the margin over the second-best language (0 to 1), and ``has_letters``.

    The language wins whose sample needs the fewest phrases, each weighed by the bits that point to it.
    A tie goes to the first language by name. Texts that are null or have no letter, and all texts if no
    language was learned, are ``und`` with score 0; ``has_letters`` tells these cases, and a label of that name, apart.
    Input columns of the three names are replaced."""
    spark = docs.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(parser)

    def predict(texts: pa.Array) -> pa.Array:
        parser = shared.value
        best_of: list[str] = []
        margins: list[float] = []
        letters: list[bool] = []
        for block in _blocks(texts):
            cost = phrase_counts(parser, [_plain(t) for t in block]) * parser.bits
            for t, c in zip(block, cost, strict=True):
                letters.append(any(map(str.isalpha, t)))
                known = len(c) and letters[-1]
                best = int(np.argmin(c)) if known else -1
                second = np.delete(c, best).min() if known and len(c) > 1 else np.inf
                best_of.append(parser.languages[best] if known else UNKNOWN)
                margins.append(float(1 - c[best] / second) if known else 0.0)
        return pa.StructArray.from_arrays([pa.array(best_of, pa.string()), pa.array(margins, pa.float64()), pa.array(letters, pa.bool_())],
                                          ["lang_pred", "score", "has_letters"])

    found = F.arrow_udf(predict, "lang_pred string, score double, has_letters boolean")
    rows = docs.select(packed_row(docs), found(F.col(text)).alias("found"))
    return unpacked_row(rows, {c: F.col(f"found.{c}") for c in ("lang_pred", "score", "has_letters")})


def held_out(doc_id: str, parts: int) -> F.Column:
    """Whether a document is kept from learning: one in ``parts``, by a checksum of its id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % parts == 1, F.lit(False))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document, learned from two thirds of the documents' labels."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    parser = learn_languages(docs.where(~held_out("doc_id", 3)))
    found = identify_languages(docs.select("doc_id", "text"), parser)
    return found.select("doc_id", held_out("doc_id", 3).alias("held_out"), "lang_pred", "score")
