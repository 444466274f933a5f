"""Exact search for similar sets of word shingles, for whole documents or single lines.

An item is a document or a line; its set holds the hashes of its runs of five words. Two
items can only be similar if they share one of their rarest shingles. Tasks exchange those
as signatures. Items with equal sets meet under their rarest shingle and count as one from
there on. Items that share a signature with few others are paired with each of them, where
lengths, places and small sketches of the sets allow it. Larger groups are first compared with a few leaders, and only
items that this leaves open with the rest, in tiles of bounded size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opsight.llm.blocks import (
    Words,
    blocks,
    bucket_count,
    bucket_of,
    encoded,
    mix,
    packed,
    span_hashes,
    split_words,
    unpacked,
    window_hashes,
)
from opsight.llm.components import components
from opsight.sources.sinks import SMALL_BATCHES, settings

WIDTH = 5
PERCENT = 80
COUNTERS = 1 << 20
SLICE = 1 << 14
TILE = 1000
ENTRIES = 1 << 19
# Items that may share a signature and still be paired with each other.
GROUP = 64
# Bits that tell which items may be wanted: 2 MB, whatever the corpus.
BITS = 1 << 24

KINDS = ("equal", "likely", "first", "large")

EDGE = "a long, a_line int, b long, b_line int"


def _as_edges(found: DataFrame, *others: str) -> DataFrame:
    """Edges between items, each item as one value of its id and line."""
    return found.select(
        F.struct(F.col("a").alias("id"), F.col("a_line").alias("line")).alias("a"),
        F.struct(F.col("b").alias("id"), F.col("b_line").alias("line")).alias("b"),
        *others,
    )


def items(frame: pd.DataFrame, by_line: bool) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
    """Ids, line numbers and texts of the items in some documents."""
    texts = encoded(frame["text"])
    ids = frame["id"].to_numpy(np.int64)
    if not by_line:
        return ids, np.zeros(len(ids), np.int32), texts
    split = [t.split(b"\n") for t in texts]
    count = np.array([len(s) for s in split], np.int64)
    line = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    return np.repeat(ids, count), line.astype(np.int32), [line for s in split for line in s]


def shingles(words: Words, width: int = WIDTH) -> tuple[np.ndarray, np.ndarray]:
    """Every shingle of every item, repeats included, and the item each belongs to.

    An item with fewer words than ``width`` has one shingle, its whole sequence.
    """
    item = words.text_of
    found = window_hashes(words.hashes, width)
    whole = item[: len(found)] == item[width - 1 :] if len(found) else np.zeros(0, bool)
    size = np.diff(words.first)
    short = np.flatnonzero((size > 0) & (size < width))
    ends = words.first[short + 1]
    found = np.append(found[whole], mix(span_hashes(words.hashes, words.first[short], ends)))
    return found, np.append(item[: len(whole)][whole], short)


def distinct(found: np.ndarray, item: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each item's distinct values, sorted by item and value."""
    order = np.argsort(found)
    # Numbers of 16 bits are sorted by radix.
    few = item[order].astype(np.uint16 if item.max(initial=0) < 1 << 16 else np.int64)
    order = order[np.argsort(few, kind="stable")]
    found, item = found[order], item[order]
    new = np.ones(len(found), bool)
    new[1:] = (found[1:] != found[:-1]) | (item[1:] != item[:-1])
    return found[new], item[new]


def shingle_sets(words: Words, width: int = WIDTH) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of every item and the item each belongs to, sorted by both."""
    return distinct(*shingles(words, width))


def rarity(rows: DataFrame, by_line: bool) -> np.ndarray:
    """How common each shingle is in the whole corpus, as powers of two by hash.

    Counts every shingle of every item into a table of fixed size. Shingles that share a
    counter look more common than they are, which costs time but no results.
    """

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(COUNTERS, np.int64)
        for frame in frames:
            for part in blocks(frame):
                found, _ = shingles(split_words(items(part, by_line)[2], fold_case=True))
                total += np.bincount((found % np.uint64(COUNTERS)).astype(np.int64), minlength=COUNTERS)
        if total.any():
            share = TaskContext.get().partitionId() % 64
            data = [total[k : k + SLICE].tobytes() for k in range(0, COUNTERS, SLICE)]
            yield pd.DataFrame({"slice": range(len(data)), "share": share, "counts": data})

    def add(part: pd.DataFrame) -> pd.DataFrame:
        total = np.sum([np.frombuffer(c, np.int64) for c in part["counts"]], axis=0)
        return part.head(1).assign(counts=[total.tobytes()])

    schema = "slice int, share int, counts binary"
    sums = rows.mapInPandas(count, schema).groupBy("slice", "share").applyInPandas(add, schema)
    total = np.zeros(COUNTERS, np.int64)
    with settings(rows.sparkSession, SMALL_BATCHES):
        for row in sums.groupBy("slice").applyInPandas(add, schema).toLocalIterator():
            total[row.slice * SLICE : (row.slice + 1) * SLICE] = np.frombuffer(row.counts, np.int64)
    return total


def by_rarity(found: np.ndarray, item: np.ndarray, common: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each item's distinct shingles with the rarest first, the item, and each one's place in its set.

    The upper bits of a shingle become its frequency class, so that plain order is rarity.
    """
    kind = common[(found % np.uint64(COUNTERS)).astype(np.int64)].astype(np.uint64)
    found, item = distinct((kind << np.uint64(58)) | (found >> np.uint64(6)), item)
    return found, item, np.arange(len(item)) - np.searchsorted(item, item)


def prefix_length(size: np.ndarray, percent: int = PERCENT) -> np.ndarray:
    """How many of its rarest shingles a set must offer to share one with each similar set."""
    return size - (size * percent + 99) // 100 + 1


def _set_marks(found: np.ndarray, item: np.ndarray, n: int) -> np.ndarray:
    """One hash for each of ``n`` items' whole sets; equal sets have equal ones."""
    total = np.zeros(len(found) + 1, np.uint64)
    np.cumsum(mix(found ^ np.uint64(0x5BD1E995)), out=total[1:])
    bounds = np.searchsorted(item, np.arange(n + 1))
    return total[bounds[1:]] - total[bounds[:-1]]


def _equal_sets(table: dict[str, np.ndarray]) -> tuple[dict[str, np.ndarray], pd.DataFrame]:
    """The earliest item of each set in each signature group, and edges from it to its copies.

    Copies share all their signatures. The one of their rarest shingle is enough for an edge.
    """
    order = np.lexsort((table["line"], table["id"], table["mark"], table["signature"]))
    table = {c: values[order] for c, values in table.items()}
    first = np.ones(len(order), bool)
    first[1:] = (table["signature"][1:] != table["signature"][:-1]) | (table["mark"][1:] != table["mark"][:-1])
    copy = np.flatnonzero(~first & (table["rest"] == table["size"]))
    of = np.flatnonzero(first)[np.cumsum(first)[copy] - 1]
    edges = _edge_frame(table["id"], table["line"], of, copy, equal=True)
    return {c: values[first] for c, values in table.items()}, edges


def _edge_frame(ids: np.ndarray, lines: np.ndarray, one: np.ndarray, other: np.ndarray, **kinds) -> pd.DataFrame:
    """Edges between the items at ``one`` and ``other``, from the earlier to the later item."""
    later = (ids[one] > ids[other]) | ((ids[one] == ids[other]) & (lines[one] > lines[other]))
    a, b = np.where(later, other, one), np.where(later, one, other)
    kinds = dict.fromkeys(KINDS, False) | kinds
    edges = pd.DataFrame({"a": ids[a], "a_line": lines[a], "b": ids[b], "b_line": lines[b], **kinds})
    return edges[(ids[a] != ids[b]) | (lines[a] != lines[b])].drop_duplicates()


def _groups(table: dict[str, np.ndarray], percent: int) -> dict[str, np.ndarray]:
    """Signature groups of a bucket: only items that can be similar to another of their group.

    ``rest`` counts the shingles from the signature's place on. A similar pair shares no more
    than the lesser of these at its first common signature. That bounds the size that a
    partner can have: ``reach``, in percent. Groups are cut where no smaller item reaches a
    larger one, and items that do not reach the smallest other one are dropped.
    """
    order = np.lexsort((table["line"], table["id"], table["size"], table["signature"]))
    table = {c: values[order] for c, values in table.items()}
    table["need"] = table["size"].astype(np.int64) * percent
    table["reach"] = table["rest"].astype(np.int64) * (100 + percent) - table["need"]
    group = np.unique(table["signature"], return_inverse=True)[1]
    while len(group):
        new = np.ones(len(group), bool)
        new[1:] = group[1:] != group[:-1]
        run = np.cumsum(new) << 42
        most = np.maximum.accumulate(table["reach"] + run) - run
        new[1:] |= most[:-1] < table["need"][1:]
        first = np.flatnonzero(new)
        group = np.cumsum(new) - 1
        # The smallest other item: the second for the first item of a group, else the first.
        smallest = table["need"][first][group]
        smallest[first] = table["need"][np.minimum(first + 1, len(group) - 1)]
        kept = (np.bincount(group)[group] > 1) & (table["reach"] >= smallest)
        if kept.all():
            break
        table, group = {c: values[kept] for c, values in table.items()}, group[kept]
    return {"group": group, **table}


def _leaders(table: dict[str, np.ndarray]) -> list[np.ndarray]:
    """For each item the place of its group's first item, and of its most typical one.

    The most typical item is that whose shingles are the most common: near copies of one text
    mostly resemble that text more than each other.
    """
    ranks = [], [-table["spread"]]
    orders = [np.lexsort((table["line"], table["id"], *rank, table["group"])) for rank in ranks]
    return [order[np.searchsorted(table["group"], table["group"])] for order in orders]


def _pairs(table: dict[str, np.ndarray]) -> pd.DataFrame:
    """Edges between all items of each group that can be similar, by their sizes and places.

    Those with a leader come ``first``: they mostly leave few of the others to be compared.
    """
    group, need, reach = table["group"], table["need"], table["reach"]
    leads = np.zeros(len(group), bool)
    for leader in _leaders(table):
        leads[leader] = True
    one, other = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for step in range(1, int(np.bincount(group).max(initial=0))):
        at = np.flatnonzero(group[:-step] == group[step:])
        at = at[(reach[at] >= need[at + step]) & (reach[at + step] >= need[at])]
        one.append(at)
        other.append(at + step)
    one, other = np.concatenate(one), np.concatenate(other)
    first = leads[one] | leads[other]
    return pd.concat([_edge_frame(table["id"], table["line"], one[k], other[k], likely=True, first=kind) for k, kind in ((first, True), (~first, False))])


def _stars(table: dict[str, np.ndarray]) -> pd.DataFrame:
    """Edges from two leaders of each group to all its items."""
    need, reach = table["need"], table["reach"]
    edges = []
    for leader in _leaders(table):
        likely = (reach[leader] >= need) & (reach >= need[leader])
        for k, kind in ((likely, True), (~likely, False)):
            edges.append(_edge_frame(table["id"], table["line"], leader[k], np.flatnonzero(k), likely=kind, first=kind, large=True))
    return pd.concat(edges)


def candidate_edges(rows: DataFrame, by_line: bool, signatures: Callable, common: np.ndarray, percent: int) -> DataFrame:
    """Edges from earlier items (``a``) to later ones (``b``) that share a signature with them.

    ``equal`` edges join items with the same set. ``likely`` ones are to be confirmed: lengths
    and places do not rule out that the two are similar; ``first`` marks those worth comparing
    before the rest, a few for each item. ``large`` ones hold together groups
    whose items are too many to be paired; such groups need ``tiled_links``. Every similar pair
    is equal, likely, or within one connected group of large edges, up to equal sets.
    """
    count = bucket_count(rows.sparkSession)
    entry = {"signature": np.uint64, "mark": np.uint64, "id": np.int64, "line": np.int32, "size": np.int32, "rest": np.int32, "spread": np.float32}

    def offer(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for part in blocks(frame):
                ids, line, texts = items(part, by_line)
                found, item, place = by_rarity(*shingles(split_words(texts, fold_case=True)), common)
                if not len(found):
                    continue
                size = np.bincount(item, minlength=len(ids)).astype(np.int32)
                spread = np.bincount(item, (found >> np.uint64(58)).astype(float), len(ids)) / np.maximum(size, 1)
                mark = _set_marks(found, item, len(ids))
                # Of equal sets in a block only the earliest offers all its signatures.
                order = np.lexsort((line, ids, mark))
                again = np.zeros(len(ids), bool)
                again[order[1:]] = mark[order[1:]] == mark[order[:-1]]
                signature, at = signatures(found, item, place, size)
                kept = ~again[item[at]] | (place[at] == 0)
                signature, at = signature[kept], at[kept]
                owner = item[at]
                yield packed(
                    bucket_of(mix(signature), count),
                    count,
                    signature=signature,
                    mark=mark[owner],
                    id=ids[owner],
                    line=line[owner],
                    size=size[owner],
                    rest=(size[owner] - place[at]).astype(np.int32),
                    spread=spread.astype(np.float32)[owner],
                )

    def meet(frame: pd.DataFrame) -> pd.DataFrame:
        table, copies = _equal_sets({c: unpacked(frame[c], kind) for c, kind in entry.items()})
        table = _groups(table, percent)
        large = np.bincount(table["group"])[table["group"]] > GROUP
        few, many = ({c: values[k] for c, values in table.items()} for k in (~large, large))
        return pd.concat([copies, _pairs(few), _stars(many)])

    edges = (
        rows.mapInPandas(offer, "bucket int, " + ", ".join(f"{c} binary" for c in entry))
        .groupBy("bucket")
        .applyInPandas(meet, EDGE + "".join(f", {kind} boolean" for kind in KINDS))
        .groupBy("a", "a_line", "b", "b_line")
        .agg(*[F.max(kind).alias(kind) for kind in KINDS])
    )
    return _as_edges(edges, *KINDS)


def _possible_items(rows: DataFrame, nodes: DataFrame, by_line: bool) -> DataFrame:
    """``id``, ``line`` and ``text`` of the items in ``nodes``, and of few others.

    Nodes are marked in a table of fixed size, so that no text is shuffled to find them. The
    more there are, the more other items stay. The table is looked up without Python: a step
    that describes the items then needs one worker for each task, not two.
    """
    place = F.pmod(F.xxhash64("id", "line"), F.lit(BITS))
    bits = nodes.select("node.id", "node.line").select(place.alias("place")).groupBy(F.expr("place div 64").alias("at"))
    table = bits.agg(F.expr("bit_or(shiftleft(1L, cast(place % 64 as int)))").alias("bits"))
    line = F.posexplode(F.split("text", "\n", -1)).alias("line", "text") if by_line else F.expr("0 as line")
    found = rows.select("id", line) if by_line else rows.select("id", line, "text")
    marked = (F.shiftright(place, 6) == F.col("at")) & (F.getbit("bits", (place % 64).cast("int")) == 1)
    return found.join(F.broadcast(table), marked, "left_semi")


def _ends(edges: DataFrame) -> DataFrame:
    return edges.select(F.explode(F.array("a", "b")).alias("node"))


def sketches(found: np.ndarray, item: np.ndarray, size: np.ndarray) -> list[bytes]:
    """Bits that tell sets apart: each shingle of a set flips one of two to four bits per shingle."""
    width = 1 << np.ceil(np.log2(np.maximum(2 * size, 64))).astype(np.int64)
    end = np.cumsum(width)
    at = (end - width)[item] + (found & (width[item] - 1).astype(np.uint64)).astype(np.int64)
    data = np.packbits(np.bincount(at, minlength=int(width.sum())) & 1, bitorder="little").tobytes()
    return [data[(e - w) // 8 : e // 8] for e, w in zip(end.tolist(), width.tolist())]


def least_difference(one: bytes, other: bytes) -> int:
    """At least so many shingles are in only one of the two sets that these sketches stand for."""
    x, y = int.from_bytes(one, "little"), int.from_bytes(other, "little")
    wide, bits = (x, len(one) * 8) if len(one) > len(other) else (y, len(other) * 8)
    narrow = y if wide is x else x
    while bits > 8 * min(len(one), len(other)):
        bits //= 2
        wide = (wide >> bits) ^ (wide & ((1 << bits) - 1))
    return (wide ^ narrow).bit_count()


def narrowed(edges: DataFrame, rows: DataFrame, by_line: bool, percent: int) -> DataFrame:
    """``edges`` without the ``likely`` ones whose ends differ too much, by sketches of their sets.

    A sketch has a small part of its text's size. It never rules out a similar pair.
    """
    likely = edges.where("likely and not equal")

    def sketch(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for part in blocks(frame):
                found, item = shingle_sets(split_words(encoded(part["text"]), fold_case=True))
                size = np.bincount(item, minlength=len(part))
                yield part[["id", "line"]].assign(size=size, bits=sketches(found, item, size))

    @F.pandas_udf("boolean")
    def close(sizes: pd.Series, one: pd.Series, other: pd.Series) -> pd.Series:
        apart = np.array([least_difference(x, y) for x, y in zip(one, other)], np.int64)
        return pd.Series(apart * (100 + percent) <= sizes.to_numpy(np.int64) * (100 - percent))

    # Else Spark would compare all pairs twice, to filter them and for the column.
    close = close.asNondeterministic()

    known = _possible_items(rows, _ends(likely), by_line).mapInPandas(sketch, "id long, line int, size long, bits binary")
    for end in ("a", "b"):
        own = known.select(F.struct("id", "line").alias(end), F.col("size").alias(f"size_{end}"), F.col("bits").alias(f"bits_{end}"))
        likely = likely.join(own, end)
    likely = likely.withColumn("likely", close(F.col("size_a") + F.col("size_b"), "bits_a", "bits_b"))
    likely = likely.withColumn("first", F.expr("first and likely")).where("likely or large")
    return edges.where("equal or not likely").union(likely.select(edges.columns))


def item_texts(rows: DataFrame, edges: DataFrame, by_line: bool) -> DataFrame:
    """``node`` and text of the items on ``edges`` that are to be compared, and of few others."""
    found = _possible_items(rows, _ends(edges.where("large or (likely and not equal)")), by_line)
    return found.dropDuplicates(["id", "line"]).select(F.struct("id", "line").alias("node"), "text")


def _keyed(texts: pd.Series, tile: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Shingle sets of ``texts``, with hashes that only match within a tile."""
    found, item = shingle_sets(split_words(encoded(texts), fold_case=True))
    return mix(found + mix(tile.astype(np.uint64))[item]), item


def confirmed(edges: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """The ``edges`` whose ends are similar, by their exact Jaccard similarity."""

    def check(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for part in blocks(frame, "text_a"):
                row = np.arange(len(part))
                left, at = _keyed(part["text_a"], row)
                right, other = _keyed(part["text_b"], row)
                shared = np.bincount(at[np.isin(left, right)], minlength=len(part))
                union = np.bincount(at, minlength=len(part)) + np.bincount(other, minlength=len(part)) - shared
                yield part.loc[(shared * 100 >= union * percent) & (shared > 0), ["a", "a_line", "b", "b_line"]]

    rows = (
        edges.select("a", "b").join(texts.select(F.col("node").alias("b"), F.col("text").alias("text_b")), "b")
        .join(texts.select(F.col("node").alias("a"), F.col("text").alias("text_a")), "a")
        .select(
            F.col("a.id").alias("a"),
            F.col("a.line").alias("a_line"),
            F.col("b.id").alias("b"),
            F.col("b.line").alias("b_line"),
            "text_a",
            "text_b",
        )
    )
    found = rows.mapInPandas(check, EDGE)
    return _as_edges(found)


def tiled_links(members: DataFrame, texts: DataFrame, earlier_only: bool, percent: int) -> DataFrame:
    """Links from open items to others of their cluster.

    ``members`` has ``node``, ``cluster``, ``part`` (items with the same one need no link)
    and ``open``. A cluster's open items and all its items are dealt over tiles of about
    ``TILE`` by ``TILE``, so a task holds bounded sets however large a cluster is. Returns
    one edge from each open item to each other part that it is similar to, or with
    ``earlier_only`` to any earlier item.
    """
    count = bucket_count(members.sparkSession)
    sizes = members.groupBy("cluster").agg(
        F.ceil(F.count("*") / TILE).cast("int").alias("wide"),
        F.ceil(F.count_if("open") / TILE).cast("int").alias("high"),
    )
    placed = (
        members.join(sizes.where("high > 0"), "cluster")
        .join(texts, "node")
        .withColumn("x", F.pmod(F.xxhash64("node"), "wide").cast("int"))
        .withColumn("y", F.pmod(F.xxhash64("node"), "high").cast("int"))
    )
    columns = ["node.id", "node.line", F.xxhash64("part").alias("part"), "text"]
    others = placed.select(*columns, F.lit(False).alias("asks"), "cluster", "x", F.explode(F.expr("sequence(0, high - 1)")).alias("y"))
    asking = placed.where("open").select(*columns, F.lit(True).alias("asks"), "cluster", F.explode(F.expr("sequence(0, wide - 1)")).alias("x"), "y")
    dealt = (
        others.union(asking)
        .withColumn("tile", F.xxhash64("cluster", "x", "y"))
        .withColumn("bucket", F.pmod("tile", F.lit(16 * count)))
        .drop("cluster", "x", "y")
    )

    def compare(part: pd.DataFrame) -> pd.DataFrame:
        part = part.reset_index(drop=True)
        is_open = part["asks"].to_numpy()
        queries, others = part[is_open].reset_index(drop=True), part[~is_open].reset_index(drop=True)
        hashes, owner = _keyed(others["text"], others["tile"].to_numpy())
        order = np.argsort(hashes, kind="stable")
        hashes, owner, size = hashes[order], owner[order], np.bincount(owner, minlength=len(others))
        wanted, item = _keyed(queries["text"], queries["tile"].to_numpy())
        begin, end = np.searchsorted(hashes, wanted, "left"), np.searchsorted(hashes, wanted, "right")
        bounds = np.searchsorted(item, np.arange(len(queries) + 1))
        ids, lines, parts = (others[c].to_numpy() for c in ("id", "line", "part"))
        links = []
        for k, (low, high) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist())):
            width = end[low:high] - begin[low:high]
            if not width.sum():
                continue
            shared = np.zeros(len(others), np.int64)
            total = np.cumsum(width)
            cuts = np.searchsorted(total, np.arange(ENTRIES, total[-1], ENTRIES)).tolist()
            for x, y in zip([0, *cuts], [*cuts, len(width)]):
                some = width[x:y]
                at = np.repeat(begin[low + x : low + y] - np.cumsum(some) + some, some) + np.arange(some.sum())
                shared += np.bincount(owner[at], minlength=len(others))
            near = np.flatnonzero((shared > 0) & (shared * 100 >= (size + high - low - shared) * percent))
            if earlier_only:
                mine = (queries["id"][k], queries["line"][k])
                near = near[(ids[near] < mine[0]) | ((ids[near] == mine[0]) & (lines[near] < mine[1]))][:1]
            else:
                near = near[parts[near] != queries["part"][k]]
                near = near[np.unique(parts[near], return_index=True)[1]]
            links += [(k, n) for n in near.tolist()]
        mine, near = np.array(links, np.int64).reshape(-1, 2).T
        return pd.DataFrame({
            "a": ids[near], "a_line": lines[near],
            "b": queries["id"].to_numpy()[mine], "b_line": queries["line"].to_numpy()[mine],
        })

    found = dealt.groupBy("bucket").applyInPandas(compare, EDGE)
    return _as_edges(found)


def clusters(edges: DataFrame) -> DataFrame:
    """The items of large signature groups, each with the ``cluster`` that holds all it may be similar to."""
    return components(edges.where("large").select("a", "b")).withColumnRenamed("component", "cluster")


def frequency_classes(counts: np.ndarray) -> np.ndarray:
    """Counters as powers of two, in one byte each."""
    return np.minimum(63, np.log2(counts + 1)).astype(np.uint8)


def prefix_signatures(found: np.ndarray, item: np.ndarray, place: np.ndarray, size: np.ndarray, percent: int = PERCENT):
    """Each set's rarest shingles, and where they are: every similar pair shares one."""
    at = np.flatnonzero(place < prefix_length(size, percent)[item])
    return found[at], at
