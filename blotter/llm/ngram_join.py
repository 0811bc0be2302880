"""Near-duplicate documents by an exact Jaccard join on word shingles.

Two documents link when ``100 * intersection >= 85 * union`` of their shingle sets. The join has
two parts, and neither compares all pairs or drops a link:

1. *Neighbourhoods.* The shingle space is cut into more classes than two linked documents can
   differ in, so linked documents agree completely on the content of at least one class. Each
   document is filed under a signature of every class; documents under one signature belong to one
   neighbourhood. Shingles of very common passages are left out of the signatures, except for documents that
   consist of little else, so such passages don't tie documents together. What is filed is a label of the
   document's rarer shingles. Copies and most near copies have the same label, so they are neighbours from the
   start, and no signature has to say so again.
2. *T-occurrence search* inside each neighbourhood (DivideSkip). A document needs at least
   T = 85 % of its shingles in common with a partner. Its T - 1 longest inverted lists are set aside;
   the short rest is heap-merged into candidates, and each candidate is looked up in the long lists
   by binary search. Partners already known to be connected are skipped, so a large group of near
   copies costs one pass.

Neighbourhoods above ``CHUNK_SHINGLES`` are dealt over several tasks, first each part alone, then
every two parts that still hold unconnected documents.
"""

from __future__ import annotations

import heapq
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.llm.components import connected_components
from blotter.llm.marks import rows_with_marks
from blotter.llm.shingles import mixed, shingle_codes
from blotter.llm.staging import shuffle_width, staged

WORDS = 4
PERCENT = 85

CHUNK_SHINGLES = 4_000_000
HEAP_ENTRIES = 500
MOST_LEVELS = 80  # up to some 10**14 shingles
BATCH_SHINGLES = 1_000_000
LABEL_SHINGLES = 2

# Shingles are counted in buckets by their leading bits, to find those in over a thousandth of all documents.
COMMON_BITS = 20
COMMON_BUCKETS, COMMON_SHIFT = 2**COMMON_BITS, np.uint64(64 - COMMON_BITS)
COMMON_SHARE = 1000
STRIPES = 64

FILED_SCHEMA = "slot int, codes binary, labels binary, documents binary, sizes binary, digests binary"
MATCHED_SCHEMA = "doc_id long, label long, leader long, n_shingles long, digest long"


def size_level(size: int) -> int:
    """Sizes fall into levels that grow by half: 1, 2, 3, 4-6, 7-10, ..."""
    level, upper = 0, 1
    while size > upper:
        level, upper = level + 1, upper + max(1, upper // 2)
    return level


def largest_size(level: int) -> int:
    upper = 1
    for _ in range(level):
        upper += max(1, upper // 2)
    return upper


def most_different(size: int, percent: int) -> int:
    """Most shingles that only one of two linked documents holds, if neither holds more than ``size``."""
    union = 200 * size // (100 + percent)
    return (100 - percent) * union // 100


@lru_cache(maxsize=None)
def class_count(level: int, percent: int) -> int:
    """Into how many classes a level cuts the shingle space: as few as leave more with content than documents differ in.

    Reckons with the smallest document filed at the level, whose shingles fall into classes by chance.
    """
    different, smallest = most_different(largest_size(level), percent), percent * (largest_size(level - 1) + 1) / 100
    for classes in range(different + 1, 4 * different + 4):
        empty = classes * np.exp(-smallest / classes)
        if classes - empty - 2 * np.sqrt(empty) > different:
            return classes
    return 2 * different + 2


def _class_codes(codes: np.ndarray, different: int, classes: int, base: np.uint64, with_empty: bool) -> tuple[np.ndarray, bool]:
    """Signatures of the classes with content, and whether those are too few to rely on.

    There are more than ``different`` classes, so linked documents agree on one. That one might be empty in both,
    but only if neither has more than ``different`` classes with content.
    """
    numbers = ((codes >> np.uint64(32)) * np.uint64(classes)) >> np.uint64(32)
    starts = np.flatnonzero(np.diff(numbers, prepend=np.uint64(2**40)))
    own = numbers[starts]
    found = mixed(np.add.reduceat(mixed(codes ^ base), starts) + own + base) if len(codes) else codes
    few = len(starts) <= different
    if few and with_empty:
        empty = np.setdiff1d(np.arange(classes, dtype=np.uint64), own)
        found = np.concatenate([found, mixed(empty + base + np.uint64(1 << 60))])
    return found, few


def signatures(codes: np.ndarray, percent: int = PERCENT, common: np.ndarray | None = None) -> np.ndarray:
    """One code per class of the shingle space, for each size level a linked document may be filed in.

    ``common`` marks buckets of very common shingles. They are left out, which only lowers how much linked
    documents differ. Documents with too little else are filed with all their shingles too.
    """
    size, found = len(codes), []
    rare = codes if common is None else codes[~common[codes >> COMMON_SHIFT]]
    for level in range(size_level(size), size_level(100 * size // percent) + 1) if size else ():
        different = most_different(largest_size(level), percent)
        if not different:
            continue  # such small documents link only if equal
        filed, few = _class_codes(rare, different, class_count(level, percent), np.uint64(level << 40), False)
        found.append(filed)
        if few:
            found.append(_class_codes(codes, different, class_count(level, percent), np.uint64((level << 40) + (1 << 50)), True)[0])
    return np.concatenate(found) if found else np.empty(0, np.uint64)


def neighbour_label(codes: np.ndarray, common: np.ndarray) -> int:
    """A number that documents have in common if their smallest rarer shingles agree, as those of most near copies do."""
    rare = codes[~common[codes >> COMMON_SHIFT]]
    least = (rare if len(rare) >= LABEL_SHINGLES else codes)[:LABEL_SHINGLES]
    return int(np.bitwise_xor.reduce(least).view(np.int64)) if len(least) else 0


def _sketching(words: int):
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, documents, held, size = np.zeros(COMMON_BUCKETS, np.int64), 0, [], 0

        def count() -> None:
            np.add(counts, np.bincount((np.concatenate(held) >> COMMON_SHIFT).astype(np.int64), minlength=COMMON_BUCKETS), out=counts)

        for batch in batches:
            documents += batch.num_rows
            for text in batch.column("text"):
                held.append(shingle_codes(text.as_py(), words))
                size += len(held[-1])
                if size > BATCH_SHINGLES:
                    count()
                    held, size = [], 0
        if held:
            count()
        if documents:
            small = counts.astype(np.uint16 if counts.max() < 2**16 else np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(range(STRIPES), pa.int32()), pa.array([documents] * STRIPES, pa.int64()),
                 pa.array([stripe.tobytes() for stripe in np.split(small, STRIPES)], pa.binary())], names=["stripe", "documents", "counts"])

    return sketch


def _add_stripes(table: pa.Table) -> pa.Table:
    """Buckets of one stripe that hold more than their share and a thousandth of all documents."""
    width, documents, total = COMMON_BUCKETS // STRIPES, 0, np.zeros(COMMON_BUCKETS // STRIPES, np.int64)
    for count, data in zip(table.column("documents").to_pylist(), table.column("counts")):
        documents += count
        total += np.frombuffer(data.as_py(), np.uint16 if len(data.as_py()) == 2 * width else np.int64)
    common = total > total.mean() + documents / COMMON_SHARE
    return pa.table({"stripe": table.column("stripe").slice(0, 1), "common": pa.array([np.packbits(common).tobytes()], pa.binary())})


def common_buckets(texts: DataFrame, words: int) -> np.ndarray:
    """Which of ``COMMON_BUCKETS`` buckets of shingles hold one that very many documents share.

    Counts all shingles of all documents. What reaches the Spark driver is one bit per bucket.
    """
    stripes = texts.mapInArrow(_sketching(words), "stripe int, documents long, counts binary").groupBy("stripe").applyInArrow(
        _add_stripes, "stripe int, common binary").collect()
    common = np.zeros((STRIPES, COMMON_BUCKETS // STRIPES), bool)
    for stripe, bits in stripes:
        common[stripe] = np.unpackbits(np.frombuffer(bits, np.uint8)).astype(bool)
    return common.ravel()


def _first_holders(codes: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each distinct code with its smallest label, and (label, smallest label) of the others."""
    if not len(codes):
        return codes, labels, np.empty((0, 2), np.int64)
    order = np.argsort(codes)
    codes, labels = codes[order], labels[order]
    starts = np.flatnonzero(np.append(True, codes[1:] != codes[:-1]))
    first = np.minimum.reduceat(labels, starts)
    if len(starts) == len(codes):
        return codes, labels, np.empty((0, 2), np.int64)
    leaders = np.repeat(first, np.diff(np.append(starts, len(codes))))
    other = labels != leaders
    return codes[starts], first, np.unique(np.column_stack([labels[other], leaders[other]]), axis=0)


def spanning_pairs(pairs: np.ndarray) -> np.ndarray:
    """Pairs that connect what the given ones do: every node but the smallest of its group, with the smallest."""
    nodes, places = np.unique(pairs, return_inverse=True)
    one, other = places.reshape(-1, 2).T
    least = np.arange(len(nodes))
    while True:
        before = least.copy()
        low = np.minimum(least[one], least[other])
        np.minimum.at(least, least[one], low)
        np.minimum.at(least, least[other], low)
        while not np.array_equal(least, least[least]):
            least = least[least]
        if np.array_equal(before, least):
            away = least != np.arange(len(nodes))
            return np.column_stack([nodes[away], nodes[least[away]]])


def _filing(words: int, percent: int, slots: int, common: np.ndarray):
    """Batches of ``(doc_id, text)`` to signatures by slot, and labels and sizes of documents, as packed arrays."""
    def file(codes: list, summary: list) -> pa.RecordBatch:
        counts = np.array([len(c) for c in codes], np.int64)
        ids, labels, sizes, digests = (np.array(x, t) for x, t in zip(zip(*summary), (np.int64, np.int64, np.int64, np.uint64)))
        keys, holders, pairs = _first_holders(np.concatenate(codes), np.repeat(labels, counts))
        pairs = spanning_pairs(pairs)
        slot = (keys >> np.uint64(32)) * np.uint64(slots) >> np.uint64(32)
        cuts = np.searchsorted(slot, np.arange(slots + 1, dtype=np.uint64))
        rows = [(i, keys[a:b].tobytes(), holders[a:b].tobytes(), None, None, None)
                for i, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])) if b > a]
        target = int(ids[0]) % slots
        rows.append((target, None, labels.tobytes(), ids.tobytes(), sizes.tobytes(), digests.tobytes()))
        rows.append((target, None, pairs.tobytes(), None, None, None))
        names = [part.split()[0] for part in FILED_SCHEMA.split(", ")]
        types = (pa.int32(), *[pa.binary()] * 5)
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, summary, held = [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                shingles = shingle_codes(text.as_py(), words)
                digest = mixed(np.add.reduce(mixed(shingles), keepdims=True) + np.uint64(len(shingles)))[0]
                summary.append((doc_id, neighbour_label(shingles, common), len(shingles), digest))
                codes.append(signatures(shingles, percent, common))
                held += len(codes[-1])
                if held > BATCH_SHINGLES:
                    yield file(codes, summary)
                    codes, summary, held = [], [], 0
        if summary:
            yield file(codes, summary)

    return run


def _match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All signatures of a slot to pairs of neighbouring labels; documents and pairs found before pass through."""
    def rows(*columns) -> pa.RecordBatch:
        size = len(columns[1])
        return pa.RecordBatch.from_arrays(
            [pa.array(c) if c is not None else pa.nulls(size, pa.int64()) for c in columns],
            names=[part.split()[0] for part in MATCHED_SCHEMA.split(", ")])

    codes, holders, found = [np.empty(0, np.uint64)], [np.empty(0, np.int64)], []
    for batch in batches:
        for row in batch.to_pylist():
            labels = np.frombuffer(row["labels"], np.int64)
            if row["codes"] is not None:
                codes.append(np.frombuffer(row["codes"], np.uint64))
                holders.append(labels)
            elif row["documents"] is not None:
                ids, sizes, digests = (np.frombuffer(row[name], np.int64) for name in ("documents", "sizes", "digests"))
                yield rows(ids, labels, None, sizes, digests)
            else:
                found.append(labels.reshape(-1, 2))
    pairs = spanning_pairs(np.concatenate([_first_holders(np.concatenate(codes), np.concatenate(holders))[2], *found]))
    yield rows(None, pairs[:, 0], pairs[:, 1], None, None)


def _merged(lists: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The entries of ascending lists in order, each once, and how many lists hold it.

    A heap merges few entries faster than an array sort, which takes over for many.
    """
    if sum(map(len, lists)) > HEAP_ENTRIES:
        return np.unique(np.concatenate(lists), return_counts=True)
    found = Counter(heapq.merge(*(x.tolist() for x in lists)))
    return np.array([*found], np.int64), np.array([*found.values()], np.int64)


def divide_skip_links(sets: list[np.ndarray], labels: np.ndarray, percent: int = PERCENT) -> list[tuple[int, int]]:
    """Links between the positions of ``sets`` that connect every two linked sets with unlike labels.

    A T-occurrence search per set over inverted lists of all sets; see the module docstring. Links
    inside one connected group are not repeated. Empty sets link with nothing.
    """
    sizes = np.array([len(s) for s in sets], np.int64)
    flat = np.concatenate(sets) if len(sets) else np.empty(0, np.uint64)
    del sets  # a group may be large, so nothing is kept twice and numbers take 32 bits
    order = np.argsort(flat, kind="stable")
    flat = flat[order]
    begins = np.append(np.flatnonzero(np.append(True, flat[1:] != flat[:-1])[:len(flat)]), len(flat))
    del flat
    lengths = np.diff(begins)
    members = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)[order]  # every inverted list in turn, each ascending
    lists = np.empty(len(order), np.int32)  # the lists of every set in turn, each ascending
    lists[order] = np.repeat(np.arange(len(lengths), dtype=np.int32), lengths)
    del order
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    groups = np.unique(labels, return_inverse=True)[1]
    left, links = len(np.unique(groups)), []
    for query in range(len(sizes)):
        if left == 1:
            break
        size = int(sizes[query])
        own = lists[offsets[query]:offsets[query + 1]]
        own = own[np.argsort(lengths[own], kind="stable")]
        short = size - (-(-percent * size // 100) - 1)
        inverted = (members[begins[i]:begins[i + 1]] for i in own[:short] if lengths[i] > 1)
        # Only later sets of other groups can add a link.
        others, counts = _merged([x[(x > query) & (groups[x] != groups[query])] for x in inverted])
        long_lists = own[short:]
        # Overlap that a pair of these sizes needs, and whether the long lists can still supply it.
        needed = -(-percent * (size + sizes[others]) // (100 + percent))
        open_pairs = (counts + len(long_lists) >= needed) & (np.minimum(size, sizes[others]) >= needed)
        for other, count, least in zip(*(x[open_pairs].tolist() for x in (others, counts, needed))):
            if groups[other] == groups[query]:
                continue
            if len(long_lists):
                held = lists[offsets[other]:offsets[other + 1]]
                at = np.minimum(np.searchsorted(held, long_lists), len(held) - 1)
                count += int(np.count_nonzero(held[at] == long_lists))
            if count >= least:
                groups[groups == groups[other]] = groups[query]
                left -= 1
                links.append((query, other))
    return links


def _solving(words: int, percent: int):
    def solve(table: pa.Table) -> pa.Table:
        nodes, labels, texts = (table.column(name) for name in ("node", "label", "text"))
        order = np.argsort(nodes.to_numpy())
        nodes, labels = nodes.to_numpy()[order], labels.to_numpy()[order]
        links = divide_skip_links([shingle_codes(texts[i].as_py(), words) for i in order.tolist()], labels, percent)
        pairs = nodes[np.array(links, np.int64).reshape(-1, 2)]
        return pa.table({"a": pa.array(pairs[:, 0], pa.int64()), "b": pa.array(pairs[:, 1], pa.int64())})

    return solve


def _links(parts: DataFrame, words: int, percent: int) -> DataFrame:
    return parts.groupBy("hood", "part").applyInArrow(_solving(words, percent), "a long, b long")


def near_duplicates(documents: DataFrame, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """``(doc_id, n_shingles, component_id)`` per row of ``documents``.

    ``component_id`` is the smallest ``doc_id`` reachable over links, the document itself included. Takes
    ``doc_id`` and ``text``; other columns are ignored. Empty and NULL texts have no shingles and link
    with nothing. Rows without a ``doc_id`` are left out; repeated rows come back repeated, in one
    component. An empty table gives an empty result.
    """
    spark = documents.sparkSession
    texts = documents.where("doc_id is not null").select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    slots = shuffle_width(spark)
    matched = staged(texts.mapInArrow(_filing(words, percent, slots, common_buckets(texts, words)), FILED_SCHEMA)
                     .repartitionById(slots, F.col("slot")).mapInArrow(_match, MATCHED_SCHEMA), "shingle-neighbours")
    summary = matched.where("leader is null").select("doc_id", "label", "n_shingles", "digest")
    hoods = connected_components(matched.where("leader is not null").select(
        F.col("label").alias("a"), F.col("leader").alias("b"))).withColumnRenamed("node", "label")

    # Equal sets link without a search; the smallest document stands for them.
    equal = summary.where("n_shingles > 0").groupBy("digest", "n_shingles").agg(
        F.min("doc_id").alias("node"), F.min("label").alias("label"))
    # Linked documents are of similar size, so each size level of a neighbourhood is searched by itself.
    level = _level(F.col("n_shingles")), _level(F.floor(100 * F.col("n_shingles") / percent))
    members = equal.join(hoods, "label", "left").withColumn("level", F.explode(F.sequence(*level))).withColumn(
        "hood", F.xxhash64(F.coalesce("component", "label"), "level"))
    weights = members.groupBy("hood").agg(F.count("*").alias("members"), F.sum("n_shingles").alias("weight"))
    members = staged(members.join(weights.where("members > 1"), "hood").select(
        "hood", "node", F.ceil(F.col("weight") / CHUNK_SHINGLES).cast("int").alias("parts")), "shingle-members")
    own_part = F.pmod(F.xxhash64("node"), F.col("parts")).cast("int")
    # Spares most texts the shuffle to their neighbourhoods.
    wanted, repeats = rows_with_marks(texts, F.col("doc_id"), members, "node"), _has_repeats(summary)
    placed = members.join(wanted.dropDuplicates(["doc_id"]) if repeats else wanted, F.col("node") == F.col("doc_id")).select(
        "hood", own_part.alias("part"), "parts", "node", F.col("node").alias("label"), "text")
    if members.where("parts > 1").isEmpty():
        links = _links(placed, words, percent)
    else:
        links = _split_links(staged(placed, "shingle-texts"), words, percent)
    same = summary.join(equal, ["digest", "n_shingles"]).select(F.col("doc_id").alias("a"), F.col("node").alias("b"))
    # Copies follow the document that stands for them. Only repeated ids can connect several of those.
    groups = connected_components(links.unionByName(same) if repeats else links)
    named = same.join(groups, F.col("b") == F.col("node"), "left").select("a", F.coalesce("component", "b").alias("component")).distinct()
    return summary.join(named, F.col("doc_id") == F.col("a"), "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))


def _level(size: Column) -> Column:
    """``size_level`` as an expression."""
    return F.size(F.filter(F.array(*(F.lit(largest_size(i)) for i in range(MOST_LEVELS))), lambda largest: largest < size))


def _has_repeats(summary: DataFrame) -> bool:
    return not summary.groupBy("doc_id").count().where("count > 1").isEmpty()


def _split_links(placed: DataFrame, words: int, percent: int) -> DataFrame:
    """Links of neighbourhoods dealt over several parts, and of all others.

    The smallest node of a neighbourhood joins every part, so near copies of it connect at once. Nodes that stay apart then meet part by part: each is copied to the pairs of parts it belongs to.
    """
    pivots = placed.where("parts > 1").groupBy("hood").agg(F.min("node").alias("pivot"))
    spread = (placed.join(pivots, "hood").where("node = pivot")
              .select("hood", "part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other"), "parts", "node", "label", "text")
              .where("other <> part").select("hood", F.col("other").alias("part"), "parts", "node", "label", "text"))
    first = staged(_links(placed.unionByName(spread), words, percent), "shingle-links")
    groups = connected_components(first).withColumnRenamed("node", "known")
    labelled = placed.where("parts > 1").join(groups, F.col("node") == F.col("known"), "left").withColumn(
        "label", F.coalesce("component", "node"))
    apart = labelled.groupBy("hood").agg(F.min("label").alias("low"), F.max("label").alias("high")).where("low < high")
    pairs = (labelled.join(apart, "hood", "left_semi")
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).where("other <> part")
             .select("hood", (F.least("part", "other") * F.col("parts") + F.greatest("part", "other")).alias("part"),
                     "node", "label", "text"))
    return first.unionByName(_links(pairs, words, percent))
