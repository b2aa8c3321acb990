"""Near-duplicate documents by b-bit MinHash, confirmed on full shingle sets.

Minima of several hash functions give band keys, and texts that share a key are
candidates. For the sketch, hashes are dealt into bins by their high bits, and
of each bin's minimum only the low bits are kept. In a bucket, sketches are
compared by bit counts, corrected for chance matches; what looks similar enough
is confirmed on the full sets.

Texts with equal sets form one class from the start, so thousands of copies
cost as much as one. At first each text is tried with its most similar partner
outside its component only, one for all its buckets, which joins most groups. So
full sets are fetched for at most as many pairs as there are texts, however many
buckets a group of near copies fills. What looks similar but is
still apart is gathered in clusters, whose full sets are compared in place, so no
link is lost. Tasks hand on links that join two groups, never all pairs of one.

Pages of one template may fill a bucket without being near-duplicates. Such
buckets are split by a prefix filter: of two similar sets, the rarest shingles
have one in common. What is still large is dealt into blocks, and each pair of
blocks is compared by itself.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from anomalog.llm import hashing
from anomalog.llm.components import components
from anomalog.llm.storage import Tables

#: 32 bands of 4 minima miss a pair of similarity 0.8 once in 20 million.
BANDS, ROWS = 32, 4
HASHES = BANDS * ROWS
#: A sketch has so many bins of four bits: 0 for an empty one, else one of 15 values.
BINS, VALUES = 256, 15
#: Buckets are dealt into blocks of about so many texts; a group compares one block or two.
BLOCK = 2000
#: Clusters are dealt into blocks of about so many shingles, eight bytes each, of full sets.
VOLUME = 1_000_000
#: Shingles are counted by their high bits in so many slots, which is enough to tell common from rare ones.
SLOT_BITS = 18
#: Set sizes are divided into zones; the largest of a zone is about so many times the smallest.
ZONE = 1.05
#: Sketches may fall short of the true similarity by four standard deviations.
SLACK = 4.0

_random = np.random.default_rng(11)
FACTORS = _random.integers(1, 2**63, (HASHES, 1), np.uint64) * np.uint64(2) + np.uint64(1)
OFFSETS = _random.integers(0, 2**63, (HASHES, 1), np.uint64)
LANES = np.uint64(0x1111111111111111)

SKETCHES = "doc_id long, n_shingles long, digest binary, bands array<long>, sketch binary"


def shingles(text: str | None, size: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of `size` lower-cased words; a shorter text is one shingle."""
    words = hashing.words(text or "", lower=True)
    return np.unique(hashing.windows(words, min(size, len(words)))) if len(words) else words


def minima(found: np.ndarray) -> np.ndarray:
    lowest = np.full(HASHES, 2**32 - 1, np.uint32)
    for at in range(0, len(found), 4096):
        hashes = (found[at:at + 4096] * FACTORS + OFFSETS) >> np.uint64(32)
        np.minimum(lowest, hashes.min(axis=1).astype(np.uint32), out=lowest)
    return lowest


def pack_sketch(found: np.ndarray) -> bytes:
    """The low bits of the least hash in each bin, two bins to a byte; `found` is sorted."""
    bins = (found >> np.uint64(64 - BINS.bit_length() + 1)).astype(np.int64)
    first = np.flatnonzero(np.diff(bins, prepend=-1))
    low = np.zeros(BINS, np.uint8)
    low[bins[first]] = found[first] % np.uint64(VALUES) + np.uint64(1)
    return (low[::2] | low[1::2] << 4).tobytes()


def lanes(packed: np.ndarray) -> np.ndarray:
    """One bit for each bin that is not zero."""
    packed = packed | packed >> np.uint64(2)
    return (packed | packed >> np.uint64(1)) & LANES


def count(bits: np.ndarray) -> np.ndarray:
    return np.bitwise_count(bits).sum(axis=0, dtype=np.uint16).astype(np.float64)


def similarity(sketches: np.ndarray, filled: np.ndarray, n: int, start: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Estimated Jaccard similarity of sketch n to all from `start` on, and how many bins each estimate rests on.

    It is the share of equal minima, less chance matches, in the bins that
    either fills. Each sketch is a column; `filled` are their lanes.
    """
    both = filled[:, start:] & filled[:, n:n + 1]
    shared = count(both)
    used = count(filled[:, start:]) + count(filled[:, n:n + 1]) - shared
    equal = shared - count(lanes(sketches[:, start:] ^ sketches[:, n:n + 1]) & both)
    return (equal - shared / VALUES) / (1 - 1 / VALUES) / used, used


def shortfall(threshold: float, used: np.ndarray, union: np.ndarray) -> np.ndarray:
    """How far an estimate may fall below a true similarity of `threshold`.

    Bins sample the union without putting back, so short texts are known
    almost exactly; chance matches and one odd bin come on top.
    """
    sampled = threshold * (1 - threshold) * np.maximum(1 / used - 1 / union, 0)
    return SLACK * np.sqrt(sampled + (1 - threshold) / (VALUES - 1) / used) + 1 / used


def sketch(documents: DataFrame, size: int) -> DataFrame:
    """Class digest, band keys and sketch of each (doc_id, text); texts without words have none of them."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                own = shingles(text, size)
                if not len(own):
                    found.append((doc_id, 0, None, None, None))
                    continue
                lowest = minima(own)
                bands = hashing.mix(lowest.astype(np.uint64)).reshape(BANDS, ROWS) * hashing.powers(ROWS)[0]
                keys = hashing.mix(bands.sum(axis=1, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64))
                found.append((doc_id, len(own), hashlib.blake2b(own.tobytes(), digest_size=16).digest(),
                              keys.view(np.int64), pack_sketch(own)))
            kinds = pa.int64(), pa.int64(), pa.binary(), pa.list_(pa.int64()), pa.binary()
            columns = zip(*found) if found else [[]] * 5
            yield pa.RecordBatch.from_arrays([pa.array(list(column), kind) for column, kind in zip(columns, kinds)],
                                             ["doc_id", "n_shingles", "digest", "bands", "sketch"])

    return documents.select("doc_id", "text").mapInArrow(rows, SKETCHES)


def groups(batches: Iterator[pa.RecordBatch], keys: int) -> Iterator[list[np.ndarray | list]]:
    """Columns of each run of rows that agree in the first `keys` columns, also across batches."""
    held = None
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch] if held is None else [held, batch]).combine_chunks()
        batch = table.to_batches()[0]
        marks = np.column_stack([batch.column(n).to_numpy(zero_copy_only=False) for n in range(keys)])
        cuts = np.flatnonzero((marks[1:] != marks[:-1]).any(axis=1)) + 1
        for start, stop in zip([0, *cuts[:-1]], cuts):
            yield batch.slice(start, stop - start)
        held = batch.slice(cuts[-1] if len(cuts) else 0)
    if held is not None:
        yield held


def joining(groups: np.ndarray, n: int, others: np.ndarray) -> np.ndarray:
    """Of text n's partners one for each other group; `groups` are then joined in place."""
    found, first = np.unique(groups[others], return_index=True)
    new = found != groups[n]
    if new.any():
        groups[np.isin(groups, found)] = groups[n]
    return others[first[new]]


def candidate_pairs(members: DataFrame, threshold: float, best_only: bool) -> DataFrame:
    """Pairs (a, b) of different components whose sketches look similar.

    Either each text's best one of all its blocks only, or enough of them to connect
    all texts of a block that look similar, which are fewer than its texts.

    `members` has bucket, block, doc_id, component, asks, n_shingles, sketch.
    Texts that ask are compared with those that do not, or with each other
    where all ask. There each text asks those of larger ids only, in every block,
    so that the best ones of a group form a tree and not many separate pairs.
    """
    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = []
        for group in groups(batches, 2):
            if group.num_rows < 2:
                continue
            asks = group.column(4).to_numpy(zero_copy_only=False)
            asking = int(asks.sum())
            if asking < len(asks):
                group = group.take(pa.array(np.argsort(~asks, kind="stable")))
            ids, labels, sizes = (group.column(n).to_numpy(zero_copy_only=False) for n in (2, 3, 5))
            sketches = np.ascontiguousarray(np.frombuffer(b"".join(group.column(6).to_pylist()), np.uint64).reshape(len(ids), -1).T)
            filled, clusters = lanes(sketches), np.arange(len(ids))
            for n in range(asking):
                start = asking if asking < len(ids) else n + 1
                rest = sizes[start:]
                fits = (labels[start:] != labels[n]) & (np.minimum(rest, sizes[n]) >= threshold * np.maximum(rest, sizes[n]) - 1e-6)
                if not fits.any():
                    continue
                likeness, used = similarity(sketches, filled, n, start)
                fits &= likeness >= threshold - shortfall(threshold, used, (rest + sizes[n]) / (1 + threshold))
                others = np.flatnonzero(fits)
                if best_only and len(others):
                    others = others[[int(np.argmax(likeness[others]))]]
                likeness = likeness[others]
                others += start
                if not best_only:
                    others = joining(clusters, n, others)
                    likeness = np.zeros(len(others))
                found.append((np.full(len(others), ids[n]), ids[others], likeness))
            if len(found) >= 2000:
                yield batch_of(found)
                found = []
        if found:
            yield batch_of(found)

    def batch_of(found: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate(column)) for column in zip(*found)], ["text", "other", "likeness"])

    columns = "bucket", "block", "doc_id", "component", "asks", "n_shingles", "sketch"
    ordered = members.select(*columns).repartition("bucket", "block").sortWithinPartitions("bucket", "block", "doc_id")
    found = ordered.mapInArrow(pairs, "text long, other long, likeness double")
    if best_only:
        found = found.groupBy("text").agg(F.max(F.struct("likeness", "other")).alias("best")).select("text", "best.other")
    return found.select(F.least("text", "other").alias("a"), F.greatest("text", "other").alias("b")).distinct()


def confirm(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs whose full sets share at least `percent` of their union."""

    @F.arrow_udf("boolean")
    def linked(left: pa.Array, right: pa.Array) -> pa.Array:
        found = []
        for a, b in zip(left, right):
            a, b = np.frombuffer(a.as_buffer(), np.uint64), np.frombuffer(b.as_buffer(), np.uint64)
            both = np.concatenate([a, b])
            both.sort(kind="stable")
            common = int((both[1:] == both[:-1]).sum())
            found.append(100 * common >= percent * (len(both) - common))
        return pa.array(found, pa.bool_())

    left = sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("left"))
    right = sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("right"))
    return pairs.join(left, "a").join(right, "b").where(linked("left", "right")).select("a", "b")


def links_between(members: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) that join the components of each group, found on full sets.

    `members` has cluster, block, doc_id, component, asks, shingles; texts that
    ask are compared as in candidate_pairs. A group gives fewer links than it has texts.
    """
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in groups(batches, 2):
            asks = group.column(4).to_numpy(zero_copy_only=False)
            asking, links = int(asks.sum()), []
            group = group.take(pa.array(np.argsort(~asks, kind="stable")))
            ids, labels = (group.column(n).to_numpy(zero_copy_only=False).copy() for n in (2, 3))
            sets = [np.frombuffer(own.as_buffer(), np.uint64) for own in group.column(5)]
            sizes = np.array([len(own) for own in sets])
            stops = np.cumsum(sizes)
            shingle, numbers = np.unique(np.concatenate(sets), return_inverse=True)
            own = np.zeros(len(shingle), bool)
            for n in range(asking):
                start = asking if asking < len(ids) else n + 1
                rest = sizes[start:]
                fits = (labels[start:] != labels[n]) & (100 * np.minimum(rest, sizes[n]) >= percent * np.maximum(rest, sizes[n]))
                if not fits.any():
                    continue
                first, mine = stops[start] - sizes[start], numbers[stops[n] - sizes[n]:stops[n]]
                own[mine] = True
                common = np.add.reduceat(own[numbers[first:]], stops[start:] - rest - first, dtype=np.int64)
                own[mine] = False
                linked = fits & (100 * common >= percent * (rest + sizes[n] - common))
                links += [(ids[n], ids[other]) for other in joining(labels, n, np.flatnonzero(linked) + start)]
            yield pa.RecordBatch.from_arrays([pa.array([link[side] for link in links], pa.int64()) for side in (0, 1)], ["a", "b"])

    columns = "cluster", "block", "doc_id", "component", "asks", "shingles"
    ordered = members.select(*columns).repartition("cluster", "block").sortWithinPartitions("cluster", "block")
    return ordered.mapInArrow(compare, "a long, b long")


def confirm_clusters(pairs: DataFrame, labels: DataFrame, sets: DataFrame, percent: int, tables: Tables) -> DataFrame:
    """Links between components among texts that pairs connect; large clusters are compared block by block."""
    clusters = components(pairs, tables).select(F.col("node").alias("doc_id"), F.col("component").alias("cluster"))
    members = tables.save(clusters.join(sets, "doc_id").join(labels.withColumnRenamed("node", "doc_id"), "doc_id", "left")
                          .withColumn("component", F.coalesce("component", "doc_id")))
    volumes = members.groupBy("cluster").agg(F.ceil(F.sum(F.length("shingles") / 8) / VOLUME).cast("int").alias("blocks"))
    dealt = members.join(volumes, "cluster").withColumn("own", F.pmod(F.xxhash64("doc_id"), "blocks").cast("int")).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    block = F.least("own", "other").cast("long") * F.col("blocks") + F.greatest("own", "other")
    return links_between(dealt.withColumn("block", block).withColumn("asks", F.col("own") <= F.col("other")), percent)


def full_sets(documents: DataFrame, ids: DataFrame, size: int) -> DataFrame:
    """Shingle hashes, sorted, eight bytes each, of the documents with these ids."""

    @F.arrow_udf("binary")
    def hashes(texts: pa.Array) -> pa.Array:
        return pa.array([shingles(text.as_py(), size).tobytes() for text in texts], pa.binary())

    return documents.select("doc_id", "text").join(ids, "doc_id", "left_semi").select("doc_id", hashes("text").alias("shingles"))


def zone_starts() -> np.ndarray:
    """The smallest set size of each zone."""
    starts = [1]
    while starts[-1] < 2**40:
        starts.append(max(starts[-1] + 1, int(starts[-1] * ZONE)))
    return np.array(starts)


def rarest_keys(sets: DataFrame, percent: int) -> DataFrame:
    """(doc_id, bucket) such that any two sets as similar as `percent` share a bucket.

    With all shingles in one order, sets that have c shingles in common also
    have one in common among the first n - c + 1 of each. Rare ones come first.
    Partners of a zone of sizes tell how large c must be.
    """
    slots, starts = np.uint64(64 - SLOT_BITS), zone_starts()

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << SLOT_BITS, np.int64)
        for batch in batches:
            for own in batch.column(0):
                np.add.at(counts, np.frombuffer(own.as_buffer(), np.uint64) >> slots, 1)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["slot", "n"])

    found = sets.select("shingles").mapInArrow(tally, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    common = np.zeros(1 << SLOT_BITS, np.int64)
    common[found["slot"].to_numpy()] = found["n"].to_numpy()

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, own in zip(batch.column(0).to_pylist(), batch.column(1)):
                own = np.frombuffer(own.as_buffer(), np.uint64)
                size = len(own)
                own = own[np.argsort(common[own >> slots], kind="stable")]
                least, most = -(-percent * size // 100), 100 * size // percent
                zone, low, high = np.searchsorted(starts, [size, least, most], "right").tolist()
                parts = []
                for other in range(low, high + 1):
                    shared = -(-percent * (size + max(least, int(starts[other - 1]))) // (100 + percent))
                    pair = np.uint64(min(zone, other) << 32 | max(zone, other))
                    parts.append(hashing.mix(own[:size - shared + 1] + hashing.mix(np.array([pair]))))
                buckets = np.concatenate(parts).view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(buckets), doc_id)), pa.array(buckets)], ["doc_id", "bucket"])

    return sets.select("doc_id", "shingles").mapInArrow(keys, "doc_id long, bucket long")


def near_duplicates(spark: SparkSession, documents: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Each document with its number of distinct shingles and its component, the smallest doc_id linked to it.

    Null and blank texts have no shingles and are linked with nothing. Rows of
    one doc_id count as one document each and keep their number.
    """
    tables = Tables(spark, "near-duplicates")
    sketches = tables.save(sketch(documents, size))
    filled = sketches.where("digest is not null")
    classes = tables.save(filled.groupBy("digest").agg(F.min("doc_id").alias("doc_id")))
    heads = filled.join(classes.select("doc_id"), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    entries = heads.select("doc_id", F.explode("bands").alias("bucket"))
    shared = entries.groupBy("bucket").agg(F.count("*").alias("texts")).where("texts > 1")
    held = tables.save(entries.join(tables.save(shared), "bucket"))
    members = tables.save(held.join(heads.select("doc_id", "n_shingles", "sketch"), "doc_id"))
    sets = tables.save(full_sets(documents, held.select("doc_id").distinct(), size).dropDuplicates(["doc_id"]))

    blocks = F.ceil(F.col("texts") / BLOCK).cast("int")
    own_block = F.pmod(F.xxhash64("doc_id"), blocks).cast("int")
    single = members.withColumns({"block": own_block, "component": F.col("doc_id"), "asks": F.lit(True)})
    links = tables.save(confirm(tables.save(candidate_pairs(single, percent / 100, best_only=True)), sets, percent))
    labels = components(links, tables)

    def outside() -> tuple[DataFrame, DataFrame]:
        """Members with their components, and buckets of several: the largest one, and how many texts are in and outside it."""
        known = tables.save(members.join(labels.withColumnRenamed("node", "doc_id"), "doc_id", "left")
                            .withColumn("component", F.coalesce("component", "doc_id")))
        parts = known.groupBy("bucket", "component").agg(F.count("*").alias("size"))
        largest = parts.groupBy("bucket").agg(F.max(F.struct("size", "component")).alias("top"), F.sum("size").alias("texts"))
        return known, tables.save(largest.where("top.size < texts").select(
            "bucket", F.col("top.component").alias("top"), F.col("top.size").alias("inner"), (F.col("texts") - F.col("top.size")).alias("outer")))

    def still_apart() -> DataFrame:
        """Pairs of blocks, at least one of them of texts outside the bucket's largest component."""
        known, largest = outside()
        outer, inner = (F.ceil(F.col(name) / BLOCK).cast("long") for name in ("outer", "inner"))
        minor, place = F.col("component") != F.col("top"), F.xxhash64("doc_id")
        own = F.when(minor, F.pmod(place, outer)).otherwise(outer + F.pmod(place, inner))
        others = F.sequence(F.lit(0).cast("long"), F.when(minor, outer + inner).otherwise(outer) - 1)
        dealt = known.join(largest, "bucket").withColumn("own", own).withColumn("blocks", outer + inner).withColumn("other", F.explode(others))
        return (dealt.withColumn("block", F.least("own", "other") * F.col("blocks") + F.greatest("own", "other"))
                .withColumn("asks", F.col("own") <= F.col("other")))

    crowded = outside()[1].where(F.col("outer") > BLOCK).select("bucket")
    if not crowded.isEmpty():
        texts = members.join(crowded, "bucket", "left_semi").select("doc_id").distinct()
        keys = tables.save(rarest_keys(tables.save(sets.join(texts, "doc_id", "left_semi")), percent))
        again = tables.save(keys.groupBy("bucket").agg(F.count("*").alias("texts")).where("texts > 1").select("bucket"))
        split = keys.join(again, "bucket").join(heads.select("doc_id", "n_shingles", "sketch"), "doc_id")
        columns = "bucket", "doc_id", "n_shingles", "sketch"
        members = tables.save(members.join(crowded, "bucket", "left_anti").select(*columns).union(split.select(*columns)))
        tables.drop(keys)

    # components grow by their texts' best partners outside; when few are confirmed, all that look similar are compared
    apart, best_only = still_apart(), True
    while True:
        pairs = tables.save(candidate_pairs(apart, percent / 100, best_only))
        more = tables.save(confirm(pairs, sets, percent) if best_only else confirm_clusters(pairs, labels, sets, percent, tables))
        found = more.count()
        if found:
            links = links.union(more)
            labels = components(links, tables)
        if not best_only:
            break
        if found:
            apart = still_apart()
        best_only = 2 * found > pairs.count()

    joined = classes.join(labels.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    placed = tables.save(joined.select("digest", F.coalesce("component", "doc_id").alias("component")))
    return (sketches.select("doc_id", "n_shingles", "digest").join(placed, "digest", "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")))
