"""Documents whose word-shingle sets have a Jaccard similarity of at least 0.75.

Method: parity sketches. A set's hashes are dealt into blocks and each block
keeps the XOR of its hashes. A block differs between two sets only if it holds
an element of their symmetric difference, so the number of differing blocks is
a lower bound of that difference. Similar sets differ in at most D blocks, which
their sizes bound; so among any D + 1 blocks of one set at least one is equal in
the other (pigeonhole). Sets are compared per size band, which fixes the blocks.

Which D + 1 blocks a set offers is free as long as all sets use one order. Blocks
that occur once in the corpus come first, and they can match nothing: a
text with more than D of them has no partner and sends no rows at all. Wording
that very many texts share comes last and is hardly ever needed.

Candidates are checked exactly on their full sets. Groups are not expanded into
pairs: of blocks with the same sets one is kept, and its sets are compared with one
hub while that still joins many. What is left between different groups is compared
by bit sketches, large blocks in parts, and only pairs that may link are sent on.

Texts: null and blank texts have no shingles and link with nothing. Equal sets
always link. Repeated doc_ids are kept as rows of their own and share a component.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roleboard.llm.repeats import Levels, count_repeats, sketch_bits
from roleboard.llm.store import components, keep, keep_for_now, look_up
from roleboard.llm.words import STEP_BYTES, bound_batches, column_bytes, find_words, hash_windows, hash_words, mix, release_memory, slices
from roleboard.sources.tables import read_table

SHINGLE = 5
#: Texts link when 100 * intersection >= SIMILAR * union.
SIMILAR = 75
#: A block seen this often is offered last.
COMMON = 32
PARITY_BITS = 1024
#: Sets of a block that are compared in one go; larger blocks are dealt into parts of about this size.
PART = 512
#: Hubs are tried again while they link more than one in so many members of the blocks that are left.
FEW = 20


def shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of all texts in a row, and where each text's begin."""
    raw, at = column_bytes(texts)
    starts, ends, first = find_words(raw, at)
    words = hash_words(raw, starts, ends, fold_case=True)
    windows = hash_windows(words, SHINGLE)
    count = np.diff(first)
    parts = []
    for i in range(len(count)):
        a, n = first[i], count[i]
        if n >= SHINGLE:
            part = windows[a : a + n - SHINGLE + 1]
            part.sort()
        elif n:
            part = mix(hash_windows(words[a : a + n], int(n)) + np.uint64(n))
        else:
            part = words[:0]
        parts.append(part)
    sets = np.concatenate(parts) if parts else words[:0]
    owner = np.repeat(np.arange(len(parts)), [len(p) for p in parts])
    new = np.ones(len(sets), dtype=bool)
    new[1:] = (sets[1:] != sets[:-1]) | (owner[1:] != owner[:-1])
    return sets[new], np.searchsorted(owner[new], np.arange(len(parts) + 1))


def _most_different(a, b):
    """The largest symmetric difference of linked sets with a and b elements."""
    return (a + b) * (100 - SIMILAR) // (100 + SIMILAR)


def block_keys(sets: np.ndarray, at: np.ndarray) -> list[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Block keys of each set for its own size band and, where a partner can be there, the next.

    Each entry: owner of each key, the keys, whether the block is an empty one,
    and per text the number D of blocks that may differ (-1: text not in this entry).
    """
    size = np.diff(at)
    band = np.zeros(len(size), dtype=np.int64)
    band[size > 0] = np.floor(np.log2(size[size > 0])).astype(np.int64)
    out = []
    for step in (0, 1):
        blocks = np.int64(1) << (band + step)
        largest = size * 100 // SIMILAR
        here = size > 0 if step == 0 else (size > 0) & (largest >= blocks)
        limit = np.minimum(largest, 2 * blocks - 1)
        differ = np.where(here, _most_different(size, limit), -1)
        owner = np.repeat(np.arange(len(size)), size)
        chosen = here[owner]
        owner, values = owner[chosen], sets[chosen]
        block = ((values >> np.uint64(32)) * blocks[owner].astype(np.uint64)) >> np.uint64(32)
        new = np.ones(len(values), dtype=bool)
        new[1:] = (block[1:] != block[:-1]) | (owner[1:] != owner[:-1])
        first = np.flatnonzero(new)
        xor = np.bitwise_xor.reduceat(values, first) if len(first) else values
        owner, block = owner[first], block[first]
        place = mix(block * np.uint64(64) + (band[owner] + step).astype(np.uint64) + np.uint64(1))
        keys, empty = mix(xor + place), np.zeros(len(first), dtype=bool)
        # Texts with too few filled blocks to be sure of a match offer their empty blocks too.
        filled = np.bincount(owner, minlength=len(size))
        owners, more = [owner], [keys]
        for i in np.flatnonzero(here & (filled <= differ)):
            rest = np.setdiff1d(np.arange(blocks[i], dtype=np.uint64), block[owner == i])
            owners.append(np.full(len(rest), i))
            more.append(mix(mix(rest * np.uint64(64) + np.uint64(band[i] + step + 1)) ^ np.uint64(0x5851F42D4C957F2D)))
        out.append((np.concatenate(owners), np.concatenate(more),
                    np.concatenate([empty, np.ones(sum(map(len, more[1:])), dtype=bool)]), differ))
    return out


def _all_keys(batch: pa.RecordBatch) -> np.ndarray:
    steps = (block_keys(*shingle_sets(part.column("text"))) for part in slices([batch], size=STEP_BYTES))
    return np.concatenate([np.zeros(0, np.uint64), *[keys for step in steps for _, keys, _, _ in step]])


def _offered(sets: np.ndarray, at: np.ndarray, levels: Levels) -> tuple[np.ndarray, np.ndarray]:
    """Owners and keys of the blocks that each set has to offer for a match."""
    owners, offered = [], []
    for owner, keys, empty, differ in block_keys(sets, at):
        level = levels.of(keys)
        single = np.bincount(owner[(level == 0) & ~empty], minlength=len(differ))
        open_ = (single <= differ)[owner]
        owner, keys, level, empty = owner[open_], keys[open_], level[open_], empty[open_]
        order = np.lexsort((keys, level, empty, owner))
        owner, keys, level = owner[order], keys[order], level[order]
        rank = np.arange(len(owner)) - np.searchsorted(owner, owner)
        use = (rank <= differ[owner]) & (level > 0)
        owners.append(owner[use])
        offered.append(keys[use])
    return np.concatenate(owners), np.concatenate(offered)


_SET_SCHEMA = "doc_id long, n_shingles long, set_xor long, set_sum long, keys array<long>, shingles binary, parity binary"


def _describe(documents: DataFrame, levels) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, size=STEP_BYTES):
            sets, at = shingle_sets(batch.column("text"))
            owner, keys = _offered(sets, at, levels.value)
            order = np.argsort(owner, kind="stable")
            keys = keys[order].view(np.int64)
            cut = np.searchsorted(owner[order], np.arange(len(at)))
            size, ids = np.diff(at), batch.column("doc_id")
            sums = np.concatenate([[np.uint64(0)], np.cumsum(mix(sets))])
            total = (sums[at[1:]] - sums[at[:-1]]).view(np.int64)
            xors = np.zeros(len(size), dtype=np.uint64)
            full = np.flatnonzero(size)
            if len(full):
                xors[full] = np.bitwise_xor.reduceat(sets, at[:-1][full])
            with_keys = np.diff(cut) > 0
            yield pa.RecordBatch.from_arrays(
                [
                    ids,
                    pa.array(size, pa.int64()),
                    pa.array(xors.view(np.int64)),
                    pa.array(total),
                    pa.ListArray.from_arrays(pa.array(cut, pa.int32()), pa.array(keys)),
                    pa.array([sets[at[i] : at[i + 1]].tobytes() if with_keys[i] else None for i in range(len(size))], pa.binary()),
                    pa.array([_parity(sets[at[i] : at[i + 1]]) if with_keys[i] else None for i in range(len(size))], pa.binary()),
                ],
                names=["doc_id", "n_shingles", "set_xor", "set_sum", "keys", "shingles", "parity"],
            )

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, _SET_SCHEMA)


def _parity(values: np.ndarray) -> bytes:
    """A bit sketch: each element flips one bit, so sketches of sets differ in no more bits than the sets in elements."""
    odd = np.bincount((values & np.uint64(PARITY_BITS - 1)).astype(np.int64), minlength=PARITY_BITS) & 1
    return np.packbits(odd.astype(np.uint8)).tobytes()


def _verify(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) that link: first by sizes and bit sketches, then exactly by their sets."""
    brief = sets.select("doc_id", "n_shingles", "parity")

    def side(df: DataFrame, name: str) -> DataFrame:
        return df.select(*[F.col(c).alias(name if c == "doc_id" else f"{name}_{c}") for c in df.columns])

    def maybe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            if not b.num_rows:
                continue
            x, y = (np.frombuffer(b"".join(b.column(f"{s}_parity").to_pylist()), np.uint64).reshape(b.num_rows, -1) for s in "ab")
            n = b.column("a_n_shingles").to_numpy() + b.column("b_n_shingles").to_numpy()
            near = np.bitwise_count(x ^ y).sum(axis=1) <= _most_different(n, 0)
            yield pa.RecordBatch.from_arrays([b.column("a").filter(pa.array(near)), b.column("b").filter(pa.array(near))], names=["a", "b"])
        release_memory()

    def exact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            good = []
            for x, y in zip(b.column("a_shingles"), b.column("b_shingles"), strict=True):
                x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                both = len(x) + len(y) - len(np.union1d(x, y))
                good.append(100 * both >= SIMILAR * (len(x) + len(y) - both))
            keep_ = pa.array(good, pa.bool_())
            yield pa.RecordBatch.from_arrays([b.column("a").filter(keep_), b.column("b").filter(keep_)], names=["a", "b"])
        release_memory()

    likely = pairs.join(side(brief, "a"), "a").join(side(brief, "b"), "b").mapInArrow(maybe, "a long, b long")
    full = sets.select("doc_id", "shingles")
    return likely.join(side(full, "a"), "a").join(side(full, "b"), "b").mapInArrow(exact, "a long, b long")


def _across(members: DataFrame) -> DataFrame:
    """Pairs of a block's members that lie in different groups and whose sketches allow a link.

    A large block is dealt into parts, and each two parts are compared on their own.
    """

    def compare(rows: pa.Table) -> pa.RecordBatch:
        """All rows of some cells, sorted by cell: compare each row with its 1st, 2nd, ... follower."""
        cell, ids, comp, n, part, own = (rows[c].to_numpy() for c in ("cell", "doc_id", "component", "n_shingles", "part", "own"))
        bits = np.frombuffer(b"".join(rows["parity"].to_pylist()), np.uint64).reshape(len(ids), -1)
        left, right, i, step = [], [], np.arange(len(ids)), 1
        while True:
            i = i[: np.searchsorted(i, len(ids) - step)]
            i = i[cell[i] == cell[i + step]]
            if not len(i):
                break
            a = i[(comp[i] != comp[i + step]) & (own[i] | (part[i] != part[i + step]))]
            b = a + step
            small, large = np.minimum(n[a], n[b]), np.maximum(n[a], n[b])
            sized = 100 * small >= SIMILAR * large
            a, b = a[sized], b[sized]
            near = np.bitwise_count(bits[a] ^ bits[b]).sum(axis=1) <= _most_different(n[a], n[b])
            left.append(ids[a[near]])
            right.append(ids[b[near]])
            step += 1
        a, b = (np.concatenate([np.zeros(0, np.int64), *x]) for x in (left, right))
        return pa.RecordBatch.from_arrays([pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b))], names=["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            cells = batch.column("cell").to_numpy()
            cut = int(np.searchsorted(cells, cells[-1]))
            if cut or held and held[-1].column("cell")[-1].as_py() != cells[0]:
                yield compare(pa.Table.from_batches([*held, batch.slice(0, cut)]))
                held = []
            held.append(batch.slice(cut))
        if held:
            yield compare(pa.Table.from_batches(held))
        held = []
        release_memory()

    parts = F.ceil(F.col("n_members") / PART)
    cells = members.withColumn("part", F.pmod(F.xxhash64("doc_id"), parts)).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), parts - 1)))
    return (
        cells.select(
            F.xxhash64("key", F.least("part", "other"), F.greatest("part", "other")).alias("cell"),
            "doc_id", "component", "n_shingles", "parity", "part", (F.col("part") == F.col("other")).alias("own"))
        .repartition("cell").sortWithinPartitions("cell").mapInArrow(run, "a long, b long").distinct()
    )


def _different_blocks(sets: DataFrame) -> DataFrame:
    """(doc_id, key) of blocks that several sets offer; of blocks with the same sets, one is enough."""
    offers = sets.select("doc_id", F.xxhash64("doc_id", "set_xor", "set_sum").alias("x"), F.xxhash64("set_sum", "doc_id").alias("y"), F.explode("keys").alias("key"))
    shared = offers.groupBy("key").agg(
        F.min("doc_id").alias("low"), F.max("doc_id").alias("high"), F.count("*").alias("n"), F.bit_xor("x").alias("x"), F.bit_xor("y").alias("y"))
    one = shared.where("low < high").groupBy("low", "high", "n", "x", "y").agg(F.min("key").alias("key")).select("key")
    return offers.select("doc_id", "key").join(one, "key")


def link_similar(documents: DataFrame) -> DataFrame:
    """Per row of ``documents`` (doc_id, text): n_shingles and component_id, the smallest linked doc_id."""
    spark = documents.sparkSession
    bound_batches(spark)
    bits = sketch_bits(documents, 0.13)
    levels = spark.sparkContext.broadcast(count_repeats(documents, _all_keys, bits, (2, COMMON)))
    described, forget = keep_for_now(_describe(documents, levels), "shingle-sets")
    same = ["n_shingles", "set_xor", "set_sum"]
    classes = described.where("n_shingles > 0 and doc_id is not null").groupBy(*same).agg(F.min("doc_id").alias("first"))
    rows = keep(look_up(described.select("doc_id", *same), classes, same).select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.col("first")).alias("first")), "equal-sets")
    copies = rows.where("first is not null")
    # A doc_id with several texts links their classes; any other row just takes the label of its class.
    lowest = copies.groupBy("doc_id").agg(F.min("first").alias("low"), F.max("first").alias("high"))
    links = copies.join(lowest.where("low < high"), "doc_id").where("first > low").select(F.col("first").alias("a"), F.col("low").alias("b"))
    firsts = copies.select(F.col("first").alias("doc_id")).distinct()
    sets, forget_sets = keep_for_now(described.where("shingles is not null").join(firsts, "doc_id", "left_semi").dropDuplicates(["doc_id", *same]), "distinct-sets")
    forget()
    brief = sets.select("doc_id", "n_shingles", "parity")
    members = keep(_different_blocks(sets), "shared-blocks").withColumn("component", F.col("doc_id"))
    turns = []
    while True:
        # Every set starts as a group of its own. A block whose sets are all in one group is done for good.
        hub = F.xxhash64("doc_id", F.lit(len(turns))) if turns else F.col("doc_id")
        mixed = members.groupBy("key").agg(
            F.min("component").alias("low"), F.max("component").alias("high"), F.count("*").alias("n_members"),
            F.min_by(F.struct("doc_id", "component"), hub).alias("hub"),
        ).where("low < high").select("key", "n_members", "hub")
        members = keep(members.join(mixed, "key"), "mixed-blocks")
        pairs = members.where("component <> hub.component").select(
            F.least("doc_id", "hub.doc_id").alias("a"), F.greatest("doc_id", "hub.doc_id").alias("b")).distinct()
        new = keep(_verify(pairs, sets), "verified")
        found = new.count()
        if found:
            turns.append(new)
            groups = components(reduce(DataFrame.union, turns)).withColumnRenamed("id", "doc_id")
            members = members.select("doc_id", "key", "n_members").join(groups, "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id"))
        # Hubs save work while they join many sets; the comparison below finds what they leave.
        if found * FEW <= members.count():
            break
        members = members.drop("n_members", "hub")
    last = _verify(_across(members.join(brief, "doc_id")), sets)
    groups = components(reduce(DataFrame.union, [links, *turns, last])).withColumnRenamed("id", "low")
    forget_sets()
    labels = look_up(lowest.select("doc_id", "low"), groups, ["low"]).select("doc_id", F.coalesce("component", "low").alias("component"))
    return rows.select("doc_id", "n_shingles").join(labels, "doc_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: doc_id, n_shingles, component_id."""
    return link_similar(read_table(spark, data_dir, "documents"))
