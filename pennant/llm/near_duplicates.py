"""Near-duplicate documents by min-max hashing, confirmed on whole shingle sets.

Every permutation of a document's shingles gives two signature values, its
minimum and its maximum, which agree between two documents with a probability
equal to their Jaccard similarity.  That halves the hash evaluations of plain
MinHash.  Values are banded: documents that agree in all values of a band meet
in a bucket.

Documents that buckets connect form a family, and only members of one family
can be linked.  A task gets a family's shingle sets, counts the common shingles
of all its members at once and puts out its groups: a row for each member,
never one for each pair.  A family too large for a task is dealt over several
blocks, each with the family's most central members, which connects most of it.
Only members that are still apart from the family's main group then meet all
others.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from pennant.llm.components import connected_components
from pennant.llm.stored import stored
from pennant.llm.textbytes import mix, shingles, slices, utf8, words

#: Words in a shingle, and the least similarity of a link in hundredths.
SHINGLE_WORDS = 5
SIMILARITY = 75
#: A band holds the minima and maxima of two permutations.  A pair at the
#: threshold misses all of 32 bands with a probability of 5 in a million.
BANDS = 32
#: Members of a family, and their shingles, that a task compares at once.
BLOCK_MEMBERS, BLOCK_SHINGLES = 3000, 1 << 22
#: Most central members of a large family, which all of its blocks have in common.
CENTRES = 20
#: Bits for each id in the filter that finds the members' texts, and the power of two that ends its growth (128 MB).
FILTER_SHARE, MOST_FILTER_BITS = 8, 30
#: Shingles that more members than this hold are counted by matrix products of so many columns.
_FREQUENT, _COLUMNS = 8, 2048

_PERMUTATIONS = 2 * BANDS
_KEYS = np.random.default_rng(7).integers(0, 1 << 63, (2, _PERMUTATIONS), np.uint64) * np.uint64(2) + np.uint64(1)


def min_max_signatures(runs: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """For each text with shingles a row of minima and maxima, next to each other by permutation."""
    starts = bounds[:-1][np.diff(bounds) > 0]
    out = np.empty((len(starts), _PERMUTATIONS, 2), np.uint64)
    if len(starts):
        for k in range(_PERMUTATIONS):
            values = (runs ^ _KEYS[0, k]) * _KEYS[1, k]
            out[:, k, 0] = np.minimum.reduceat(values, starts)
            out[:, k, 1] = np.maximum.reduceat(values, starts)
    return out.reshape(len(starts), 2 * _PERMUTATIONS)


def _sets(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, bounds = utf8(column)
    hashes, _, _, first = words(data, bounds)
    return shingles(hashes, first, SHINGLE_WORDS)


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, stop in slices(batch.column(1)):
            runs, bounds = _sets(batch.column(1).slice(start, stop - start))
            n = stop - start
            full = np.flatnonzero(np.diff(bounds) > 0)
            values = min_max_signatures(runs, bounds)
            # Both sums run over distinct shingles, so copies share them whatever repeats.
            sizes, sums, mixed = np.zeros(n, np.int64), np.zeros(n, np.int64), np.zeros(n, np.int64)
            for t in full:
                own = np.unique(runs[bounds[t] : bounds[t + 1]])
                sizes[t], sums[t], mixed[t] = len(own), own.sum().astype(np.int64), mix(own).sum().astype(np.int64)
            keys = np.zeros((len(full), BANDS), np.uint64)
            for k in range(4):
                keys = mix(keys + values[:, k::4] + np.arange(BANDS, dtype=np.uint64))
            bands = np.full(n + 1, 0, np.int32)
            bands[full + 1] = BANDS
            yield pa.RecordBatch.from_arrays([
                batch.column(0).slice(start, n), pa.array(sizes), pa.array(sums), pa.array(mixed),
                pa.ListArray.from_arrays(pa.array(np.cumsum(bands, dtype=np.int32)), pa.array(keys.ravel().view(np.int64))),
            ], names=["id", "n_shingles", "sum_a", "sum_b", "bands"])


def _id_filter(ids: DataFrame) -> np.ndarray:
    """A bitmap with a bit for the hash of each id, of a size that follows their number."""
    size = 1 << min(max(int(FILTER_SHARE * ids.count()), 1 << 15).bit_length(), MOST_FILTER_BITS)
    place = F.pmod(F.xxhash64("id"), F.lit(size)) + 1  # the bitmap functions count from 1
    parts = ids.groupBy(F.bitmap_bucket_number(place).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
    bits = np.zeros(size // 8, np.uint8)
    for row in parts.collect():
        own = np.frombuffer(bytes(row["bits"]), np.uint8)
        start = (row["part"] - 1) * len(own)
        bits[start : start + len(own)] = own
    return bits


def _member_sets(texts: DataFrame, members: DataFrame) -> DataFrame:
    """``members`` with their shingle sets.

    The members' ids travel to the texts as a bitmap, so that texts are not
    shuffled.  It lets a few other texts through, whose sets the join drops, as
    it does where a row has a member's id but another text.
    """
    bits = _id_filter(members)
    bitmap = texts.sparkSession.sparkContext.broadcast(bits)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = np.asarray(batch.column("at"))
            batch = batch.filter(pa.array((bitmap.value[at >> 3] >> (at & 7) & 1).astype(bool)))
            for start, stop in slices(batch.column("text")):
                runs, bounds = _sets(batch.column("text").slice(start, stop - start))
                own = [np.unique(runs[a:b]) for a, b in pairwise(bounds)]
                ends = pa.array(np.cumsum([0, *map(len, own)]).astype(np.int32))
                sums = pa.array([x.sum().astype(np.int64) for x in own], pa.int64())
                sets = pa.ListArray.from_arrays(ends, pa.array(np.concatenate(own).view(np.int64)))
                yield pa.RecordBatch.from_arrays([batch.column("id").slice(start, stop - start), sums, sets], names=["id", "sum_a", "shingles"])

    place = F.pmod(F.xxhash64("id"), F.lit(8 * len(bits))).alias("at")
    sets = texts.where("id is not null").select("id", "text", place).mapInArrow(run, "id long, sum_a long, shingles array<long>")
    return sets.join(members, ["id", "sum_a"]).select("id", "family", "n_blocks", "shingles")


def common_shingles(values: np.ndarray, owner: np.ndarray, members: int) -> np.ndarray:
    """How many shingles each two members share; each member's values are distinct."""
    common = np.zeros((members, members), np.float32)
    order = np.argsort(values, kind="stable")
    values, owner = values[order], owner[order]
    first = np.flatnonzero(np.append(True, values[1:] != values[:-1]))
    held = np.diff(np.append(first, len(values)))
    place = np.repeat(np.arange(len(first)), held)
    rare = (held <= _FREQUENT)[place]
    for apart in range(1, min(_FREQUENT, members)):
        pairs = np.flatnonzero((place[apart:] == place[:-apart]) & rare[apart:])
        np.add.at(common, (owner[pairs], owner[pairs + apart]), 1)
    common += common.T
    column = np.cumsum(held > _FREQUENT) - 1
    place, owner = column[place[~rare]], owner[~rare]  # in order of the columns
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, _COLUMNS):
        part = slice(*np.searchsorted(place, [start, start + _COLUMNS]))
        holds = np.zeros((members, _COLUMNS), np.float32)
        holds[owner[part], place[part] - start] = 1
        common += holds @ holds.T
    return common


def _groups(ids: np.ndarray, values: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Members that links connect to one with a smaller id, and the smallest such id."""
    common = common_shingles(values, np.repeat(np.arange(len(ids)), sizes), len(ids))
    links = np.zeros(common.shape, bool)
    for k in range(len(ids)):
        row = common[k].astype(np.int64)
        links[k] = 100 * row >= SIMILARITY * (sizes[k] + sizes - row)
    group = np.full(len(ids), -1)
    for k in range(len(ids)):
        if group[k] < 0:
            reached = np.array([k])
            while len(reached):
                group[reached] = k
                reached = np.flatnonzero(links[reached].any(0) & (group < 0))
    moved = np.flatnonzero(group != np.arange(len(ids)))
    return ids[moved], ids[group[moved]]


def _connected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The groups of each block; the rows of a block follow each other."""
    def finish(parts: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = pa.Table.from_batches(parts).combine_chunks()
        ids, rows = np.unique(np.asarray(block["id"]), return_index=True)  # central members may be there twice
        if len(ids) > 1:
            lists = block["shingles"].take(pa.array(rows)).combine_chunks()
            lists = lists.chunk(0) if isinstance(lists, pa.ChunkedArray) else lists
            a, b = _groups(ids, np.asarray(lists.flatten()), np.diff(np.asarray(lists.offsets)))
            if len(a):
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["id", "component"])

    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        keys = np.stack([np.asarray(batch.column("family")), np.asarray(batch.column("block"))], axis=1)
        cuts = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1
        for start, stop in pairwise([0, *cuts.tolist(), len(batch)]):
            if stop > start:
                if held and tuple(keys[start]) != last:
                    yield from finish(held)
                    held = []
                held.append(batch.slice(start, stop - start))
                last = tuple(keys[start])
    if held:
        yield from finish(held)


def _linked(blocks: DataFrame) -> DataFrame:
    """``id, component`` of the members that are linked to one with a smaller id in their ``family, block``."""
    dealt = blocks.select("family", F.col("block").cast("long").alias("block"), "id", "shingles")
    return dealt.repartition("family", "block").sortWithinPartitions("family", "block").mapInArrow(_connected, "id long, component long")


def _with_heads(groups: DataFrame) -> DataFrame:
    """``groups`` and a row for each smallest member, which names the group."""
    return groups.union(groups.select(F.col("component").alias("id"), "component").distinct())


def _meetings(classes: DataFrame) -> DataFrame:
    """``id, least, n``: for each bucket with several texts, all of them beside the smallest one and their number."""
    rows = classes.select("id", F.explode("bands").alias("bucket"))
    shared = rows.groupBy("bucket").agg(F.min("id").alias("least"), F.count("*").alias("n")).where("n > 1")
    return rows.join(shared, "bucket").groupBy("id", "least").agg(F.sum("n").alias("n"))


def _large_families(sets: DataFrame, meetings: DataFrame) -> DataFrame:
    """``id, component`` of the members of families that are dealt over several blocks."""
    own = F.pmod(F.xxhash64("id"), F.col("n_blocks"))
    every = F.explode(F.sequence(F.lit(0).cast("long"), F.col("n_blocks") - 1))
    # Texts that meet many others are close to the middle of their family.
    weight = meetings.groupBy("id").agg(F.sum("n").alias("weight"))
    place = F.row_number().over(Window.partitionBy("family").orderBy(F.desc("weight"), "id"))
    central = sets.select("id", "family").join(weight, "id").withColumn("place", place).where(F.col("place") <= CENTRES).select("id")
    dealt = sets.withColumn("block", own).unionByName(sets.join(central, "id", "left_semi").withColumn("block", every))
    groups = stored(connected_components(_linked(dealt).toDF("a", "b")), "near-large-groups")
    # Whoever is not in its family's largest group meets all other members.
    named = sets.select("id", "family").join(groups, "id", "left").select("id", "family", F.coalesce("component", "id").alias("component"))
    main = named.groupBy("family", "component").agg(F.count("*").alias("n")).groupBy("family").agg(F.max_by("component", F.struct("n", "component")).alias("main"))
    apart = named.join(main, "family").where("component <> main").select("id")
    apart = stored(sets.join(apart, "id", "left_semi"), "near-apart")
    sides = apart.groupBy("family").agg(F.greatest(
        F.ceil(F.count("*") / BLOCK_MEMBERS), F.ceil(F.sum(F.size("shingles")) / BLOCK_SHINGLES)).alias("n_sides"))
    block = lambda side: F.col("n_sides") * F.col("part") + side
    all_sides = F.explode(F.sequence(F.lit(0).cast("long"), F.col("n_sides") - 1)).alias("side")
    others = sets.join(sides, "family").withColumn("part", own).select("*", all_sides).withColumn("block", block(F.col("side")))
    moved = apart.join(sides, "family").withColumn("part", every).withColumn("block", block(F.pmod(F.xxhash64("id"), F.col("n_sides"))))
    columns = ["family", "block", "id", "shingles"]
    found = _linked(others.select(columns).union(moved.select(columns)))
    return connected_components(groups.union(found).toDF("a", "b"))


def link_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each document's shingle count, group and whether it is the one its group keeps.

    Words are parted by ASCII white space, with A-Z lower-cased.  Documents are
    linked if their sets of distinct five-word shingles have a Jaccard
    similarity of at least 0.75; a group is what links connect, named by its
    smallest id.  A text of one to four words has its whole sequence as its one
    shingle.  Null, empty and blank texts have no shingles and no links.

    Returns ``doc_id, n_shingles, component_id, kept``, one row per input row.
    A row without an id has no component and is kept.  Rows that repeat an id
    with other texts each belong to the group of their text.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    signed = stored(texts.mapInArrow(_signatures, "id long, n_shingles long, sum_a long, sum_b long, bands array<long>"), "near-signatures")
    same_set = ["n_shingles", "sum_a", "sum_b"]
    classes = stored(
        signed.where("id is not null and n_shingles > 0").groupBy(*same_set).agg(F.min("id").alias("id"), F.first("bands").alias("bands")), "near-classes")
    meetings = stored(_meetings(classes), "near-meetings")
    families = stored(_with_heads(connected_components(meetings.select(F.col("id").alias("a"), F.col("least").alias("b")))), "near-families")
    members = families.withColumnRenamed("component", "family").join(classes.select("id", "n_shingles", "sum_a"), "id")
    blocks = members.groupBy("family").agg(F.greatest(
        F.ceil(F.count("*") / BLOCK_MEMBERS), F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES)).alias("n_blocks"))
    members = stored(members.join(blocks, "family").select("id", "family", "n_blocks", "sum_a"), "near-members")
    sets = stored(_member_sets(texts, members), "near-sets")
    groups = _linked(sets.where("n_blocks = 1").withColumn("block", F.lit(0)))
    if not members.where("n_blocks > 1").isEmpty():
        groups = groups.union(_large_families(sets.where("n_blocks > 1"), meetings))
    groups = stored(groups, "near-groups")
    return (
        signed.join(classes.select(*same_set, F.col("id").alias("class")), same_set, "left")
        .join(groups.withColumnRenamed("id", "class"), "class", "left")
        .withColumn("group", F.when(F.col("id").isNotNull(), F.coalesce("component", "class", "id")))
        .select(
            F.col("id").alias("doc_id"), "n_shingles", F.col("group").alias("component_id"),
            F.coalesce(F.col("id") == F.col("group"), F.lit(True)).alias("kept"),
        )
    )
