"""Near-duplicate documents by SimHash fingerprints, compared in vertical bit planes.

Two fingerprints that differ in at most 3 of 64 bits agree in 2 of 5 blocks of bits. So equal pairs of blocks bring
together all fingerprints to compare, and a group holds few others. A group is compared 64 fingerprints at a time: plane
k holds bit k of all of them in one word, and carry-save counters add up how many planes differ for each.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bourse.llm.components import connected_components, look_up, spanning_links
from bourse.llm.groups import pair_cells, whole_groups
from bourse.llm.text import SPACE, split_words, text_slices
from bourse.session import ensure_checkpoint_dir

SHINGLE = 3  # words
SEED = 42
DISTANCE = 3  # bits in which linked fingerprints differ at most; the counters below and BLOCKS rest on it
BLOCKS = ((0, 13), (13, 26), (26, 39), (39, 52), (52, 64))
CELL = 1024  # fingerprints of a large group that are compared with as many others in one piece

_LANES = np.uint64(0x0001000100010001)


def fingerprints(texts: pa.Array) -> np.ndarray:
    """The SimHash of each text: a bit is set if it is set in over half the hashes of the text's word shingles.

    Words are lower-cased (A-Z); shingles count as often as they occur. A text with fewer words has one shingle of all
    its words, and a text without words the fingerprint zero.
    """
    words = split_words(texts)
    if not len(words.start):
        return np.zeros(len(texts), np.uint64)
    space = SPACE[words.data]
    kept = ~space
    kept[1:] |= ~space[:-1]  # one byte of white space after each word
    data = np.where(space, np.uint8(32), words.data)[kept].tobytes()
    size = words.end - words.start
    start = np.cumsum(size + 1) - size - 1
    end = start + size
    count = np.diff(words.first)
    shingles = np.where(count > 0, np.maximum(1, count - SHINGLE + 1), 0)
    offset = np.concatenate([[0], np.cumsum(shingles)])
    first = np.arange(offset[-1]) + np.repeat(words.first[:-1] - offset[:-1], shingles)
    last = np.minimum(first + SHINGLE, np.repeat(words.first[1:], shingles)) - 1
    digest = xxhash.xxh64_intdigest
    spans = zip(start[first].tolist(), end[last].tolist())
    hashes = np.fromiter((digest(data[i:j], SEED) for i, j in spans), np.uint64, len(first))

    # Four 16-bit sums in each word: pieces short enough not to overflow are added up, then the pieces of a text.
    cut = np.unique(np.concatenate([offset[:-1][shingles > 0], np.arange(0, offset[-1], 60_000)]))
    owner = np.searchsorted(offset, cut, "right") - 1
    begin = np.flatnonzero(np.diff(owner, prepend=-1))
    some = owner[begin]
    result = np.zeros(len(texts), np.uint64)
    for k in range(16):
        sums = np.add.reduceat(hashes >> np.uint64(k) & _LANES, cut)
        for lane in range(4):
            ones = np.add.reduceat(sums >> np.uint64(16 * lane) & np.uint64(0xFFFF), begin)
            result[some] |= (2 * ones > shingles[some]).astype(np.uint64) << np.uint64(16 * lane + k)
    return result


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """(doc_id, digest, print) per row of ``docs`` (doc_id, text): a hash of the text and the fingerprint, both signed."""

    def prints(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_slices(batches, 2 << 20):
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), fingerprints(texts).view(np.int64)], ["doc_id", "digest", "print"])

    rows = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("digest"), "text")
    return rows.mapInArrow(prints, "doc_id long, digest long, print long")


def close_pairs(prints: np.ndarray, group: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (i < j) of fingerprints in the same group, given in order of groups, that differ in at most 3 bits."""
    begin = np.flatnonzero(np.diff(group, prepend=group[0] - 1))
    size = np.diff(np.append(begin, len(group)))
    blocks = -(-size // 64)
    first = np.cumsum(blocks) - blocks
    slot = np.arange(len(prints)) - np.repeat(begin, size) + 64 * np.repeat(first, size)
    padded = np.zeros(64 * int(blocks.sum()), np.uint64)
    padded[slot] = prints
    member = np.full(len(padded), -1)
    member[slot] = np.arange(len(prints))
    bits = np.unpackbits(padded.view(np.uint8).reshape(-1, 64, 8), axis=2, bitorder="little")  # (block, member, bit)
    packed = np.ascontiguousarray(np.packbits(bits.transpose(2, 0, 1), axis=2, bitorder="little"))
    planes = packed.view(np.uint64)[:, :, 0]

    # One comparison: a fingerprint against a block of its group that holds later ones.
    own = slot // 64
    many = np.repeat(first + blocks, size) - own
    query = np.repeat(np.arange(len(prints)), many)
    block = np.arange(len(query)) + np.repeat(own - np.cumsum(many) + many, many)
    beyond = np.zeros(len(query), np.uint64)
    ones, twos = np.zeros_like(beyond), np.zeros_like(beyond)
    full = ~np.uint64(0)
    for k in range(64):
        differs = planes[k][block] ^ (np.uint64(0) - (prints[query] >> np.uint64(k) & np.uint64(1)))
        carry = ones & differs
        ones ^= differs
        beyond |= twos & carry
        twos ^= carry
        if k % 8 == 7:  # blocks in which all are too far are abandoned
            going = beyond != full
            query, block, beyond, ones, twos = query[going], block[going], beyond[going], ones[going], twos[going]
    near = np.unpackbits((~beyond).view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    row, place = np.nonzero(near)
    other = member[64 * block[row] + place]
    later = other > query[row]
    return query[row][later], other[later]


def link_fingerprints(prints: DataFrame) -> DataFrame:
    """Links (a, b) that join the near-duplicates among distinct fingerprints (print), though not every pair of them."""
    keys = []
    for i, pair in enumerate(combinations(BLOCKS, 2)):
        mask = sum((1 << end) - (1 << start) for start, end in pair)
        mask -= (mask >> 63) << 64
        keys.append(F.struct(F.lit(i).alias("blocks"), F.col("print").bitwiseAND(F.lit(mask).cast("long")).alias("bits")))
    rows = prints.select("print", F.explode(F.array(*keys)).alias("key")).select("print", "key.*")
    cells = pair_cells(rows, ["blocks", "bits"], "print", CELL).select("print", "cell")

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "cell"):
            value, group = table["print"].to_numpy().view(np.uint64), table["cell"].to_numpy()
            a, b = close_pairs(value, group)
            node, root = spanning_links(a, b, len(value))
            yield pa.RecordBatch.from_arrays([value[node].view(np.int64), value[root].view(np.int64)], ["a", "b"])

    dealt = cells.repartition("cell").sortWithinPartitions("cell")
    return dealt.mapInArrow(compare, "a long, b long")


def group_documents(docs: DataFrame) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id, digest, print, and the print that names its group of near-duplicates."""
    ensure_checkpoint_dir(docs.sparkSession)
    rows = fingerprint_documents(docs).checkpoint()  # so that texts are read once
    named = rows.groupBy("print").agg(F.count("*").alias("_rows")).checkpoint()
    found = connected_components(link_fingerprints(named.select("print")))
    named = named.join(found.withColumnRenamed("node", "print"), "print", "left").select("print", F.coalesce("component", "print").alias("group"), "_rows")
    return look_up(rows, named, "print", rows.count()).checkpoint()


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id, fingerprint (16 hexadecimal digits) and component_id.

    Documents link if their fingerprints differ in at most 3 bits; component_id is the smallest doc_id that links
    lead to, the document's own included. Null and empty texts have fingerprint zero and link like any other. A group
    in which no row has a doc_id has a null component_id; other columns are ignored.
    """
    rows = group_documents(docs)
    least = rows.groupBy("group").agg(F.min("doc_id").alias("component_id"), F.count("*").alias("_rows"))
    shown = F.lower(F.lpad(F.hex("print"), 16, "0"))
    return look_up(rows, least, "group", rows.count()).select("doc_id", shown.alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of near-duplicates, that of the smallest doc_id; all columns stay.

    Texts decide, not ids: unlike texts stay even if they share a doc_id or have none. Null and empty texts are one group.
    """
    rows = group_documents(docs.select("doc_id", "text"))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "digest")).alias("first")
    kept = rows.groupBy("group").agg(first).select(F.col("first.doc_id").alias("id"), F.col("first.digest").alias("digest"))
    whole = docs.select(F.struct("*").alias("row"), F.col("doc_id").cast("long").alias("doc"), F.xxhash64("text").alias("text"))
    same = F.col("id").eqNullSafe(F.col("doc")) & (F.col("digest") == F.col("text"))
    return whole.join(kept, same).dropDuplicates(["doc", "text"]).select("row.*")


def document_near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's fingerprint and group: doc_id, fingerprint, component_id."""
    return near_duplicates(spark.read.parquet(f"{base_dir}/documents.parquet"))
