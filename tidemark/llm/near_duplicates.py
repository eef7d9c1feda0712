"""Near-duplicate documents by b-bit MinHash, with every link confirmed on the full sets of shingles.

1. Each document becomes its set of word shingles, 576 minima of it, hashes of bands of minima, and a signature that
   keeps four bits of each minimum, packed so that two signatures are compared by counting bits.
2. Documents with equal sets are one class from then on, however many there are.
3. Classes that share a band are candidates. In each bucket, all are first compared with its hub, the class that
   shares most buckets with others; that settles most of a large group with one comparison per member.
4. Only classes whose groups are still apart though they share a bucket are compared one by one. All buckets of one hub are
   a crowd. Large crowds are split in blocks and each pair of blocks is a task, which returns one link for two groups at most.

Signatures sort out pairs that are clearly too different; links are decided by the exact sizes of intersection and
union.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.words import LOWER, shingle_set, texts, word_hashes
from tidemark.operators.graph import connected_components
from tidemark.session import shared_dir

MINIMA, BANDS, BAND_ROWS, KEPT_BITS = 576, 38, 5, 4
WORDS64 = MINIMA // 64
#: Links need a similarity of 80 %. If the few shingles that differ never agree by chance, such a pair is estimated at 0.787
#: on average with a standard error of 0.018, so about one in a million falls below the least estimate.
LEAST_PERCENT, LEAST_ESTIMATE = 80, 0.70
#: A side of a join is sent to all executors if it has no more rows (of an id) than this.
BROADCAST_ROWS = 1_000_000
#: Shingles in a block of a crowd; each of its documents counts as so many more, so that a block of short texts is bounded too.
BLOCK_SHINGLES, OWN_SHINGLES = 500_000, 250
_random = np.random.default_rng(7)
FLIPS = _random.integers(0, 2**32, MINIMA, dtype=np.uint32)[:, None]
FACTORS = _random.integers(0, 2**31, MINIMA, dtype=np.uint32)[:, None] * np.uint32(2) + np.uint32(1)


def minima(shingles: np.ndarray) -> np.ndarray:
    values, lowest = (shingles >> np.uint64(32)).astype(np.uint32), np.full(MINIMA, 2**32 - 1, np.uint32)
    for start in range(0, len(values), 2048):
        np.minimum(lowest, ((values[None, start : start + 2048] ^ FLIPS) * FACTORS).min(1), out=lowest)
    return lowest


def signature(lowest: np.ndarray) -> np.ndarray:
    """The low bits of all minima, one plane of bits after the other, as 64-bit integers."""
    return np.concatenate([np.packbits((lowest >> np.uint32(bit)) & np.uint32(1)).view(np.int64) for bit in range(KEPT_BITS)])


def bands(lowest: np.ndarray) -> np.ndarray:
    rows = lowest[: BANDS * BAND_ROWS].reshape(BANDS, BAND_ROWS)
    return np.array([xxhash.xxh3_64_intdigest(row.tobytes(), seed=i) for i, row in enumerate(rows)], np.uint64).view(np.int64)


def estimate(a: str, b: str) -> Column:
    """Similarity of two signature columns."""
    planes = lambda w: [F.col(a)[p * WORDS64 + w].bitwiseXOR(F.col(b)[p * WORDS64 + w]) for p in range(KEPT_BITS)]
    differ = F.lit(0)
    for w in range(WORDS64):
        x, *others = planes(w)
        for y in others:
            x = x.bitwiseOR(y)
        differ = differ + F.bit_count(x)
    return corrected(differ)


def corrected(differ):
    """Similarity from the number of minima that differ, less those whose kept bits agree by chance."""
    chance = 2.0**-KEPT_BITS
    return ((1 - differ / MINIMA) - chance) / (1 - chance)


def sketches(docs: DataFrame, width: int) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``set_key`` (128-bit hash of the set), ``signature`` and ``bands``; the last three null for an empty set."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in texts(batch):
                found = shingle_set(word_hashes(text.translate(LOWER)), width)
                lowest = minima(found) if len(found) else None
                rows.append((0, None, None, None) if lowest is None else (len(found), xxhash.xxh3_128_digest(found.tobytes()), signature(lowest), bands(lowest)))
            columns = [pa.array(x, t) for x, t in zip(zip(*rows, strict=True), kinds, strict=True)] if rows else [pa.array([], t) for t in kinds]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["doc_id", "n_shingles", "set_key", "signature", "bands"])

    kinds = [pa.int64(), pa.binary(), pa.list_(pa.int64()), pa.list_(pa.int64())]
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_shingles long, set_key binary, signature array<long>, bands array<long>")


def shingle_sets(docs: DataFrame, ids: DataFrame, width: int) -> DataFrame:
    """``id`` and ``shingles`` (not empty) of the documents in ``ids``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array([shingle_set(word_hashes(text.translate(LOWER)), width).view(np.int64) for text in texts(batch)], pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([batch.column(0), found], ["id", "shingles"])

    wanted = ids.toDF("doc_id").distinct().checkpoint()
    wanted = F.broadcast(wanted) if wanted.count() <= BROADCAST_ROWS else wanted
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").join(wanted, "doc_id", "leftsemi").mapInArrow(run, f"id {kind}, shingles array<long>").where(F.size("shingles") > 0)


def links_in_block(members: pa.Table) -> pa.Table:
    """Pairs of groups (``a``, ``b``) that a link between a member that asks and another joins; no two pairs join the same groups.

    Members with ``bands`` and ``signature`` are compared only if they share a band and their signatures are alike enough.
    """
    members = members.combine_chunks()
    names, links = members["group"], []
    groups = pc.dictionary_encode(members["group"]).combine_chunks().indices.to_numpy().copy()
    sizes = pc.list_value_length(members["shingles"]).to_numpy()
    starts = np.cumsum(sizes) - sizes
    distinct, codes = np.unique(pc.list_flatten(members["shingles"]).to_numpy(), return_inverse=True)
    has = np.zeros(len(distinct), bool)
    of = lambda name: None if members[name].null_count else pc.list_flatten(members[name]).to_numpy().reshape(len(members), -1)
    bands, signatures = of("bands"), of("signature")
    for a in np.flatnonzero(members["asks"].to_numpy()):
        others = np.flatnonzero((groups != groups[a]) & (100 * np.minimum(sizes, sizes[a]) >= LEAST_PERCENT * np.maximum(sizes, sizes[a])))
        if bands is not None:
            others = others[(bands[others] == bands[a]).any(1)]
            differ = np.bitwise_or.reduce((signatures[others] ^ signatures[a]).reshape(-1, KEPT_BITS, WORDS64), axis=1)
            others = others[corrected(np.bitwise_count(differ).sum(1)) >= LEAST_ESTIMATE]
        if not len(others):
            continue
        own = codes[starts[a] : starts[a] + sizes[a]]
        has[own] = True
        common = np.add.reduceat(has[codes], starts, dtype=np.int64)[others]
        has[own] = False
        for b in others[100 * common >= LEAST_PERCENT * (sizes[others] + sizes[a] - common)]:
            if groups[a] != groups[b]:
                links.append((a, b))
                groups[groups == groups[b]] = groups[a]
    one, two = (pa.array([link[side] for link in links], pa.int64()) for side in (0, 1))
    return pa.table({"a": names.take(one), "b": names.take(two)})


def links_in_crowds(members: DataFrame, sets: DataFrame) -> DataFrame:
    """Pairs of groups joined by exact links between members of one ``crowd`` that ask (``asks``) and others in another ``group``.

    ``members`` also has ``id``, ``n_shingles``, ``bands`` and ``signature``. The members that ask and all members are dealt
    to blocks, and each pair of blocks is compared in a task of its own.
    """
    weight = F.col("n_shingles") + OWN_SHINGLES
    blocks = lambda weight: F.greatest(F.lit(1), F.ceil(weight / BLOCK_SHINGLES).cast("int"))
    counted = members.groupBy("crowd").agg(blocks(F.sum(F.when(F.col("asks"), weight))).alias("n_asking"), blocks(F.sum(weight)).alias("n_all"))
    members = members.join(counted, "crowd")
    own = lambda n: F.pmod(F.xxhash64("id"), F.col(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    data = [F.col(name) for name in ("crowd", "id", "group", "bands", "signature")]
    asking = members.where("asks").select(*data, "asks", own("n_asking").alias("one"), every("n_all").alias("two"))
    others = members.select(*data, F.lit(False).alias("asks"), own("n_all").alias("two"), every("n_asking").alias("one"))
    kind = members.schema["id"].dataType.simpleString()
    return asking.unionByName(others).join(sets, "id").groupBy("crowd", "one", "two").applyInArrow(links_in_block, f"a {kind}, b {kind}")


def near_duplicates(docs: DataFrame, width: int = 5) -> DataFrame:
    """Groups of documents that are linked by a similarity of at least 80 % of their sets of ``width``-word shingles.

    Words are runs of bytes other than white space, A-Z in lower case; a text with fewer words than ``width`` is one
    shingle. Returns ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in the group) and ``kept`` (whether that is
    the document itself). A text without words, null too, is linked with nothing. Rows of one ``doc_id`` are one
    document of several texts; a row without ``doc_id`` is kept and has no group.
    """
    shared_dir(docs.sparkSession)
    known = sketches(docs, width).checkpoint()
    classes = known.where(F.col("set_key").isNotNull() & F.col("doc_id").isNotNull())
    classes = classes.groupBy("set_key").agg(F.min(F.struct("doc_id", "n_shingles", "signature", "bands")).alias("first")).select("set_key", "first.*").checkpoint()
    entries = classes.select(F.col("doc_id").alias("id"), F.explode("bands").alias("bucket"))
    shared = entries.groupBy("bucket").agg(F.count("*").alias("members")).where("members > 1")
    entries = entries.join(shared, "bucket").checkpoint()
    rank = entries.groupBy("id").agg(F.sum("members").alias("rank"))
    hubs = entries.join(rank, "id").groupBy("bucket").agg(F.min(F.struct((-F.col("rank")).alias("rank"), "id"))["id"].alias("hub"))
    signatures = classes.select(F.col("doc_id").alias("id"), "signature")

    starred = entries.join(hubs, "bucket").select("bucket", "id", "hub").checkpoint()
    stars = starred.where("id <> hub").select(F.col("id").alias("a"), F.col("hub").alias("b")).distinct()
    stars = stars.join(signatures.toDF("a", "sig_a"), "a").join(signatures.toDF("b", "sig_b"), "b")
    stars = stars.where(estimate("sig_a", "sig_b") >= LEAST_ESTIMATE).select("a", "b").checkpoint()
    crowds = stars.select("a", "b", F.lit(False).alias("asks")).unionByName(stars.select(F.col("b").alias("a"), "b", F.lit(True).alias("asks")).distinct())
    crowds = crowds.select(F.col("a").alias("id"), F.col("b").alias("crowd"), F.col("a").alias("group"), "asks").join(classes.select(F.col("doc_id").alias("id"), "n_shingles"), "id")
    crowds = crowds.withColumns({"bands": F.lit(None).cast("array<long>"), "signature": F.lit(None).cast("array<long>")})
    links = links_in_crowds(crowds, shingle_sets(docs, crowds.select("id"), width)).checkpoint()

    members = entries.select(F.col("id").alias("v")).distinct()
    groups = connected_components(members, links.toDF("src", "dst")).toDF("id", "group")
    groups = groups.checkpoint()
    placed = starred.join(groups, "id").join(groups.toDF("hub", "hub_group"), "hub")
    placed = placed.select("bucket", "id", F.col("hub").alias("crowd"), "group", (F.col("group") != F.col("hub_group")).alias("asks")).checkpoint()
    unsettled = placed.join(placed.where("asks").select("bucket").distinct(), "bucket", "leftsemi").drop("bucket").distinct()
    unsettled = unsettled.join(classes.select(F.col("doc_id").alias("id"), "n_shingles", "bands", "signature"), "id").checkpoint()
    links = links_in_crowds(unsettled, shingle_sets(docs, unsettled.select("id"), width)).checkpoint()

    joined = connected_components(links.select(F.explode(F.array("a", "b")).alias("v")), links.toDF("src", "dst")).toDF("group", "component_id")
    components = groups.join(joined, "group", "left").select(F.col("id").alias("doc_id"), F.coalesce("component_id", "group").alias("component_id"))
    grouped = classes.select("set_key", "doc_id").join(components, "doc_id", "left").select("set_key", F.coalesce("component_id", "doc_id").alias("component_id"))
    result = known.select("doc_id", "n_shingles", "set_key").join(grouped, "set_key", "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return result.select("doc_id", "n_shingles", component.alias("component_id"), F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"))
