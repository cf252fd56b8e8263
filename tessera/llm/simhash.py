"""SimHash near-duplicate detection with bit-sliced comparison of fingerprints."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.common import packed_row, row_key, unpacked_row
from tessera.operators.graph import connected_components
from tessera.session import ensure_checkpoint_dir, ship_package
from tessera.sources.tables import read_table

BITS = 64
SEED = 42
# Bit planes read between two checks for blocks that are out of reach.
PLANES_PER_CHECK = 8


def fingerprint(text: str, shingle: int = 3) -> int:
    """The 64-bit SimHash of the word shingles of ``text``, A-Z in lower case; 0 if it has no words.

    A bit is set if it is set in more than half of the shingles' XXH64 values, repeats counted."""
    words = text.encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    if len(words) <= shingle:
        return xxhash.xxh64_intdigest(joined, SEED)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    last = ends[shingle - 1:]
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], SEED) for a, b in zip(starts.tolist(), last.tolist(), strict=False)),
                         np.uint64, len(last))
    ones = np.zeros(BITS, dtype=np.int64)
    for at in range(0, len(hashes), 1 << 16):
        block = hashes[at:at + (1 << 16)].astype(">u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(block, axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(ones * 2 > len(hashes)).tobytes(), "big")


def _signed(value: int) -> int:
    return value - (1 << 64) if value >= 1 << 63 else value


def _shifted(planes: np.ndarray, by: int) -> np.ndarray:
    """Bit planes (planes x 64-bit words) with every lane replaced by the lane ``by`` places after it."""
    words, bits = divmod(by, 64)
    moved = np.zeros_like(planes)
    width = planes.shape[1] - words
    if width > 0:
        moved[:, :width] = planes[:, words:] >> np.uint64(bits)
        if bits and width > 1:
            moved[:, :width - 1] |= planes[:, words + 1:] << np.uint64(64 - bits)
    return moved


def near_lanes(planes: np.ndarray, others: np.ndarray, radius: int) -> np.ndarray:
    """64 comparisons a word: a set bit marks a lane whose fingerprints differ in ``radius`` bits or fewer.

    ``planes`` and ``others`` hold bit b of every fingerprint in row b. Each lane has a counter spread
    over a few words, started so that it overflows at one difference too many; a carry-save step
    adds a plane of differences to all lanes at once. Words whose lanes have all overflowed are abandoned."""
    n = planes.shape[1]
    digits = max(1, radius.bit_length())
    start = (1 << digits) - 1 - radius
    full = np.uint64(0xFFFFFFFFFFFFFFFF)
    live = np.arange(n)
    over = np.zeros(n, dtype=np.uint64)
    counter = [np.full(n, full if start >> d & 1 else 0, dtype=np.uint64) for d in range(digits)]
    near = np.zeros(n, dtype=np.uint64)
    for b in range(0, BITS, PLANES_PER_CHECK):
        for p in range(b, b + PLANES_PER_CHECK):
            carry = planes[p, live] ^ others[p, live]
            for d in range(digits):
                counter[d], carry = counter[d] ^ carry, counter[d] & carry
            over |= carry
        within = over != full
        if not within.all():
            live, over, counter = live[within], over[within], [c[within] for c in counter]
            if not len(live):
                break
    near[live] = ~over
    return near


def _union(parent: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Join the trees of each pair (a[i], b[i]); every node points to its root, the smallest of its tree."""
    while True:
        ra, rb = parent[a], parent[b]
        apart = ra != rb
        if not apart.any():
            return parent
        a, b, ra, rb = a[apart], b[apart], ra[apart], rb[apart]
        np.minimum.at(parent, np.maximum(ra, rb), np.minimum(ra, rb))
        while not np.array_equal(up := parent[parent], parent):
            parent = up


def link_buckets(buckets: np.ndarray, prints: np.ndarray, radius: int) -> np.ndarray:
    """For each fingerprint the index of the smallest one it is linked to within its bucket.

    ``buckets`` is sorted. Buckets of similar size are laid out side by side and compared with
    themselves moved by 1, 2, ... lanes, so one pass compares all of them."""
    parent = np.arange(len(prints))
    starts = np.flatnonzero(np.concatenate(([True], buckets[1:] != buckets[:-1])))
    sizes = np.diff(np.concatenate((starts, [len(buckets)])))
    classes = np.ceil(np.log2(sizes)).astype(int)
    for c in np.unique(classes[sizes > 1]):
        own = classes == c
        rows = np.flatnonzero(np.repeat(own, sizes))
        left = np.repeat(sizes[own], sizes[own]) - (np.arange(len(rows)) - np.repeat(np.cumsum(sizes[own]) - sizes[own], sizes[own]))
        lanes = -len(rows) % 64
        bits = np.unpackbits(prints[rows].astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)
        bits = np.pad(bits, ((0, lanes), (0, 0)))
        planes = np.ascontiguousarray(np.packbits(bits.T, axis=1, bitorder="little")).view(np.uint64)
        for by in range(1, int(sizes[own].max())):
            near = near_lanes(planes, _shifted(planes, by), radius)
            hit = np.flatnonzero(np.unpackbits(near.view(np.uint8), bitorder="little")[:len(rows)] & (left > by))
            if len(hit):
                parent = _union(parent, rows[hit], rows[hit + by])
    return parent


def _fields(radius: int, width: int) -> list[list[tuple[int, int]]]:
    """All pairs of the radius + 2 fields into which ``width`` bits are cut. Two fingerprints within
    ``radius`` agree in at least two of the fields, so in all bits of one pair."""
    cuts = [width * i // (radius + 2) for i in range(radius + 3)]
    return [list(pair) for pair in combinations(list(zip(cuts, cuts[1:], strict=False)), 2)]


def _mask(ranges: list[tuple[int, int]]) -> int:
    return sum(((1 << (b - a)) - 1) << a for a, b in ranges)


def _keyed(prints: DataFrame, masks: list[int]) -> DataFrame:
    """One row for each mask: the fingerprint's bits under it are the bucket."""
    def entry(i: int, m: int) -> Column:
        return F.struct(F.lit(i).alias("mask"), F.col("print").bitwiseAND(F.lit(_signed(m))).alias("bucket"))

    return prints.select("print", F.explode(F.array(*(entry(i, m) for i, m in enumerate(masks)))).alias("k")).select("print", "k.*")


def near_links(prints: DataFrame, radius: int = 2, bucket_limit: int = 4096) -> DataFrame:
    """Links (src, dst) that join all distinct fingerprints (column ``print``) within ``radius`` bits.

    Two fingerprints within the radius agree in at least two of radius + 2 fields, so they meet in a
    bucket of one pair of fields. A bucket of up to ``bucket_limit`` is compared in one task, which
    returns one link a fingerprint, not all pairs. The fingerprints of a larger bucket agree in half of
    their bits; they are dealt again by pairs of fields of the remaining bits, until a bucket has so few
    free bits that it can't hold more than the limit."""
    ship_package(prints.sparkSession)
    masks = [_mask(r) for r in _fields(radius, BITS)]
    dealt = _keyed(prints, masks)
    links = None

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for batch in batches:
            batch = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
            key = batch[["mask", "bucket"]].to_numpy()
            last = np.flatnonzero((key != key[-1]).any(axis=1))
            cut = int(last[-1]) + 1 if len(last) else 0
            rest = batch.iloc[cut:]
            if cut:
                yield linked(batch.iloc[:cut])
        if rest is not None and len(rest):
            yield linked(rest)

    def linked(rows: pd.DataFrame) -> pd.DataFrame:
        key = rows[["mask", "bucket"]].to_numpy()
        bucket = np.concatenate(([0], np.cumsum((key[1:] != key[:-1]).any(axis=1))))
        prints = rows["print"].to_numpy()
        parent = link_buckets(bucket, prints.view(np.uint64), radius)
        child = np.flatnonzero(parent != np.arange(len(parent)))
        return pd.DataFrame({"src": prints[child], "dst": prints[parent[child]]})

    while True:
        sizes = dealt.groupBy("mask", "bucket").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
        small = dealt.join(sizes.where(F.col("n") <= bucket_limit).drop("n"), ["mask", "bucket"])
        found = (small.select("mask", "bucket", "print").repartition("mask", "bucket")
                 .sortWithinPartitions("mask", "bucket", "print").mapInPandas(compare, "src long, dst long"))
        links = found if links is None else links.unionByName(found)
        large = sizes.where(F.col("n") > bucket_limit).drop("n")
        if large.isEmpty():
            return links
        # the free bits of each mask, gathered into fields that are cut again in pairs
        finer = []
        for m in masks:
            free = [b for b in range(BITS) if not m >> b & 1]
            finer.append([m | sum(1 << free[i] for a, b in pair for i in range(a, b))
                          for pair in _fields(radius, len(free))])
        again = dealt.join(large, ["mask", "bucket"]).select("mask", "print").checkpoint()
        masks = [m for group in finer for m in group]
        per = len(finer[0])
        finer_mask = F.element_at(F.lit([_signed(m) for m in masks]), F.col("next") + 1)
        dealt = (again.select("print", F.explode(F.sequence(F.col("mask") * per, F.col("mask") * per + per - 1)).alias("next"))
                 .select("print", F.col("next").alias("mask"), F.col("print").bitwiseAND(finer_mask).alias("bucket")))


def with_fingerprints(docs: DataFrame, shingle: int = 3, text: str = "text") -> DataFrame:
    """``docs`` with the SimHash of each whole text in the long column ``print``; a null text counts as empty."""
    ship_package(docs.sparkSession)

    @F.pandas_udf("long")
    def prints(texts: pd.Series) -> pd.Series:
        return pd.Series([_signed(fingerprint(t or "", shingle)) for t in texts], dtype="int64")

    return docs.withColumn("print", prints(F.col(text)))


def near_duplicates(docs: DataFrame, radius: int = 2, doc_id: str = "doc_id") -> DataFrame:
    """Label rows that have a fingerprint in ``print`` with their near-duplicate component.

    ``print`` gives way to ``fingerprint`` (16 hex digits), ``component`` (the smallest fingerprint that can
    be reached over links of at most ``radius`` differing bits, ordered as signed numbers) and
    ``component_id`` (the smallest document id there). Copies share a fingerprint, so links are sought among
    distinct fingerprints only. Texts without words have fingerprint 0 and are linked like others; repeated
    rows are kept; ``component_id`` is null where no document of the component has an id. ``docs`` is read
    several times and should be materialized. Input columns of the three names are replaced."""
    ensure_checkpoint_dir(docs.sparkSession)
    first = docs.groupBy("print").agg(F.min(doc_id).alias("first_id")).checkpoint()
    components = connected_components(first, near_links(first.select("print"), radius), "print").join(first, "print")
    smallest = components.groupBy("component").agg(F.min("first_id").alias("component_id"))
    labels = components.join(smallest, "component").select("print", "component", "component_id")
    rows = docs.select(packed_row(docs.drop("print")), "print")
    return unpacked_row(rows.join(labels, "print"), {
        "fingerprint": F.lower(F.lpad(F.hex("print"), 16, "0")), "component_id": F.col("component_id"),
        "component": F.lower(F.lpad(F.hex("component"), 16, "0"))})


def drop_near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 2,
                         doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row of ``docs`` for each near-duplicate component: that with the smallest id (a missing id last).

    Which row stays is decided on ids and fingerprints; texts are shuffled once, to pick those that stay."""
    ensure_checkpoint_dir(docs.sparkSession)
    keyed = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), row_key(doc_id, text).alias("row_key"))
    labelled = near_duplicates(with_fingerprints(keyed, shingle).drop("text").checkpoint(), radius)
    first = F.min(F.struct(F.isnull("doc_id").alias("no_id"), "doc_id", "row_key")).alias("first")
    stays = labelled.groupBy("component").agg(first).select("first.row_key")
    rows = docs.select(packed_row(docs), row_key(doc_id, text).alias("row_key"))
    return unpacked_row(rows.join(stays, "row_key").dropDuplicates(["row_key"]), {})


def document_components(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint and near-duplicate component: 3-word shingles, at most 2 bits apart."""
    ensure_checkpoint_dir(spark)
    docs = with_fingerprints(read_table(spark, folder, "documents").select("doc_id", "text"))
    return near_duplicates(docs.select("doc_id", "print").checkpoint())
