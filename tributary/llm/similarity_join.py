"""Groups of documents whose word shingles nearly agree, exactly.

Two documents are linked when their sets of word shingles have at least a given
Jaccard similarity.  A T-occurrence search finds the links: a document with n
shingles can only be linked with one that shares at least a known number T of
them, so inverted lists are merged and counted, and lists that are too long to
merge are only probed for what the short ones brought up (DivideSkip).

Around that search, Spark keeps the work small and lossless:

* Documents with equal sets are one member, whatever their number.
* With all shingles in one fixed order, by how often all texts have them and
  frequent ones last, two linked members share several of their first few.  Members without enough shared ones among
  them have no partner and drop out, which most do.
* Members that share a leading shingle meet in the group of its smallest
  member, the hub.  Each is first compared with the hub alone, so copies of one
  text with small edits cost one comparison each, not one per pair.
* Only members that the hub does not link go through the search, against the
  members that they can still reach, in cells of bounded size.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.graph import connected_components
from ..sources.tables import table_path
from ..workspace import new_run_dir, work_root
from .arrays import SortedTable, broadcast_if_small, shard_bits
from .words import WordReader, Words, gather, mix, pair, runs, spans

HELD = 500_000
CELL_MEMBERS = 500

_PRINTS = "doc_id {id}, text_hash long, member long, size int, first binary"
_PACKED = "shard int, keys binary, sizes binary, items binary"


def shingles(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all shingles and the texts that they are from.  A text with
    fewer words than ``width`` has its whole sequence as one."""
    counts = np.diff(words.bounds)
    texts = np.arange(len(counts))
    chains = [words.hashes]
    for k in range(1, width):
        chains.append(pair(chains[-1][:len(words.hashes) - k], words.hashes[k:]))
    many = np.maximum(counts - width + 1, 0)
    keys, owners = [chains[-1][spans(words.bounds[:-1], many)]], [np.repeat(texts, many)]
    for k in range(1, width):
        short = np.flatnonzero(counts == k)
        keys.append(chains[k - 1][words.bounds[short]])
        owners.append(short)
    return np.concatenate(keys), np.concatenate(owners)


def shingle_sets(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text, ascending, and their bounds."""
    keys, owners = shingles(words, width)
    order = np.lexsort((keys, owners))
    keys, owners = keys[order], owners[order]
    new = np.ones(len(keys), bool)
    new[1:] = (keys[1:] != keys[:-1]) | (owners[1:] != owners[:-1])
    return keys[new], np.searchsorted(owners[new], np.arange(len(words.bounds)))


def set_hashes(keys: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One hash per set, the same for equal sets; 0 for an empty one."""
    sums = np.append(np.uint64(0), np.cumsum(mix(keys + np.uint64(7))))
    return np.where(np.diff(bounds) > 0, mix(sums[bounds[1:]] - sums[bounds[:-1]]), 0)


def least_shared(sizes: np.ndarray, percent: int) -> np.ndarray:
    """Shingles that a linked partner must share with a set of this size."""
    return -(-percent * sizes // 100)


def spare(sizes: np.ndarray, percent: int) -> np.ndarray:
    """Leading shingles that linked sets share at least, if each shows as many
    more as it may lack in the other."""
    return (sizes - least_shared(sizes, percent)) // 2 + 1


def _packed(values: list[np.ndarray]) -> pa.Array:
    return pa.array([v.tobytes() for v in values], pa.binary())


def _unpacked(column: pa.Array | pa.ChunkedArray, dtype: str) -> np.ndarray:
    return np.concatenate([np.zeros(0, dtype), *(np.frombuffer(v.as_buffer(), dtype) for v in column)])


def _sets_together(reader: WordReader, texts: pa.Array, width: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """First row, row after the last, shingles and their bounds of consecutive
    texts with about ``HELD`` shingles, so that one look-up serves many texts."""
    held, low, size = [], 0, 0
    for _, stop, words in reader.read(texts):
        held.append(shingle_sets(words, width))
        size += len(held[-1][0])
        if size >= HELD or stop == len(texts):
            counts = np.concatenate([np.diff(bounds) for _, bounds in held])
            yield low, stop, np.concatenate([keys for keys, _ in held]), np.append(0, np.cumsum(counts))
            held, low, size = [], stop, 0


class ShingleCounts:
    """How often each shingle occurs in all texts; 0 for those that occur once.

    Shingles that agree in their shard and the next 32 bits count as one, which
    halves what is shuffled and touches only their place in the order."""

    def __init__(self, docs: DataFrame, width: int, root: str, bits: int):
        self.rest = np.uint64(32 - bits)
        self.table = SortedTable(root, bits, {"n": "u4"})
        (docs.select("text").mapInArrow(self._collect(width), "shard int, keys binary, counts binary")
         .groupBy("shard").applyInArrow(lambda block: self._merge(block), "n long").agg(F.sum("n")).first())

    def _collect(self, width: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
        def counted(held: list[np.ndarray]) -> pa.RecordBatch:
            keys = np.sort(np.concatenate(held) >> self.rest)
            first = runs(keys)
            keys, counts = keys[first], np.diff(np.append(first, len(keys)))
            cuts = self.table.cuts(keys << self.rest)
            shards = np.flatnonzero(np.diff(cuts))
            cut = lambda values: _packed([values[cuts[s]:cuts[s + 1]].astype(np.uint32) for s in shards])
            return pa.RecordBatch.from_arrays([pa.array(shards, pa.int32()), cut(keys), cut(counts)], names=["shard", "keys", "counts"])

        def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            reader, held, size = WordReader(), [], 0
            for batch in batches:
                for _, _, words in reader.read(batch.column(0)):
                    held.append(shingles(words, width)[0])
                    size += len(held[-1])
                    if size >= HELD:
                        yield counted(held)
                        held, size = [], 0
            if size:
                yield counted(held)

        return collect

    def _merge(self, block: pa.Table) -> pa.Table:
        keys, counts = _unpacked(block["keys"], "u4"), _unpacked(block["counts"], "u4")
        order = np.argsort(keys)
        keys = keys[order]
        first = runs(keys)
        counts = np.add.reduceat(counts[order], first)
        shared = counts > 1
        shard = block["shard"][0].as_py()
        self.table.write(shard, key=(np.uint64(shard << 32) + keys[first[shared]]) << self.rest, n=counts[shared])
        return pa.table({"n": pa.array([int(shared.sum())], pa.int64())})

    def get(self, keys: np.ndarray) -> np.ndarray:
        found, where = np.unique(keys >> self.rest, return_inverse=True)
        return self.table.get(found << self.rest, "n")[0].astype(np.int64)[where]


def _first_shingles(docs: DataFrame, width: int, percent: int, counts: ShingleCounts) -> DataFrame:
    """Each document's member, set size and leading shingles, the rarest first."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = WordReader()
        for batch in batches:
            for start, stop, keys, bounds in _sets_together(reader, batch.column(2), width):
                sizes = np.diff(bounds)
                members = set_hashes(keys, bounds)
                keys = keys[np.argsort(np.repeat(np.arange(len(sizes)) << 32, sizes) | counts.get(keys), kind="stable")]
                shown = np.minimum(sizes, sizes - least_shared(sizes, percent) + spare(sizes, percent))
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(k).slice(start, stop - start) for k in (0, 1)), pa.array(members.view(np.int64)),
                     pa.array(sizes.astype(np.int32)), _packed([keys[b:b + n] for b, n in zip(bounds, shown)])],
                    names=["doc_id", "text_hash", "member", "size", "first"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text").mapInArrow(read, _PRINTS.format(id=kind))


def _ends(keys: np.ndarray, members: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Of all members with a key only the smallest and the largest."""
    order = np.lexsort((members, keys))
    keys, members = keys[order], members[order]
    first = runs(keys)
    last = np.append(first[1:], len(keys))[:len(first)] - 1
    more = last[members[last] != members[first]]
    at = np.sort(np.concatenate([first, more]))
    return keys[at], members[at]


def _shared_shingles(prints: DataFrame, root: str, bits: int) -> SortedTable:
    """Leading shingles that at least two members have, with the smallest of these."""
    table = SortedTable(root, bits, {"hub": "u8"})

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []

        def flush() -> pa.RecordBatch:
            keys, members = _ends(*(np.concatenate([h[k] for h in held]) for k in range(2)))
            held.clear()
            cuts = table.cuts(keys)
            shards = np.flatnonzero(np.diff(cuts))
            cut = lambda values: _packed([values[cuts[s]:cuts[s + 1]] for s in shards])
            return pa.RecordBatch.from_arrays([pa.array(shards, pa.int32()), cut(keys), cut(members)], names=["shard", "keys", "members"])

        for batch in batches:
            first = [np.frombuffer(v.as_buffer(), np.uint64) for v in batch.column(1)]
            members = batch.column(0).to_numpy().view(np.uint64)
            for low in range(0, len(first), 2000):
                part = first[low:low + 2000]
                held.append((np.concatenate(part), np.repeat(members[low:low + 2000], list(map(len, part)))))
                if sum(len(h[0]) for h in held) >= HELD:
                    yield flush()
        if held:
            yield flush()

    def merge(block: pa.Table) -> pa.Table:
        keys, members = _ends(_unpacked(block["keys"], "u8"), _unpacked(block["members"], "u8"))
        first = runs(keys)
        first = first[np.diff(np.append(first, len(keys))) > 1]
        table.write(block["shard"][0].as_py(), key=keys[first], hub=members[first])
        return pa.table({"n": pa.array([len(first)], pa.int64())})

    (prints.select("member", "first").mapInArrow(collect, "shard int, keys binary, members binary")
     .groupBy("shard").applyInArrow(merge, "n long").agg(F.sum("n")).first())
    return table


def _with_hubs(prints: DataFrame, table: SortedTable, percent: int) -> DataFrame:
    """Members with enough shared leading shingles, and ``hubs``: the smallest
    members with which they share one that no partner of theirs can lack."""
    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep, hubs = [], []
            for low in range(0, batch.num_rows, 2000):
                part = batch.slice(low, 2000)
                first = [np.frombuffer(v.as_buffer(), np.uint64) for v in part.column(3)]
                counts = np.array(list(map(len, first)), np.int64)
                keys, where = np.unique(np.concatenate(first), return_inverse=True)
                found, = table.get(keys, "hub")
                hub = found[where]
                bounds = np.append(0, np.cumsum(counts))
                sizes = part.column(2).to_numpy().astype(np.int64)
                hits = np.append(0, np.cumsum(hub > 0))
                need = spare(least_shared(sizes, percent), percent)  # what the smallest possible partner shows
                prefix = sizes - least_shared(sizes, percent) + 1
                for row in np.flatnonzero((np.diff(hits[bounds]) >= need) & (sizes > 0)):
                    own = np.unique(hub[bounds[row]:bounds[row] + prefix[row]])
                    keep.append(low + row)
                    hubs.append(own[own > 0])
            yield pa.RecordBatch.from_arrays([*batch.take(pa.array(keep, pa.int64())).columns, pa.array(
                [h.view(np.int64) for h in hubs], pa.list_(pa.int64()))], names=["text_hash", "member", "size", "first", "hubs"])

    return prints.select("text_hash", "member", "size", "first").mapInArrow(
        look, "text_hash long, member long, size int, first binary, hubs array<long>")


class SetStore:
    """Shingle sets by member, in sorted arrays that tasks map."""

    def __init__(self, table: SortedTable):
        self.table = table

    def get(self, members: np.ndarray) -> dict[int, np.ndarray]:
        out = {}
        members = np.unique(members)
        for shard, here, there in self.table.find(members):
            starts, sizes, items = (self.table.column(shard, c) for c in ("start", "size", "items"))
            for member, start, size in zip(members[here].tolist(), starts[there].tolist(), sizes[there].tolist()):
                out[member] = items[start:start + size]
        return out


def _store_sets(docs: DataFrame, wanted: DataFrame, width: int, root: str, bits: int) -> SetStore:
    """Keep the whole sets of the wanted texts (``text_hash``)."""
    table = SortedTable(root, bits, {"start": "u8", "size": "u4", "items": "u8"})

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader, seen = WordReader(), np.zeros(0, np.uint64)
        for batch in batches:
            for _, _, words in reader.read(batch.column(0)):
                keys, bounds = shingle_sets(words, width)
                members, first = np.unique(set_hashes(keys, bounds), return_index=True)
                new = ~np.isin(members, seen)
                members, first, seen = members[new], first[new], np.union1d(seen, members)
                cuts, sizes = table.cuts(members), np.diff(bounds)[first]
                parts = [slice(cuts[s], cuts[s + 1]) for s in np.flatnonzero(np.diff(cuts))]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.flatnonzero(np.diff(cuts)), pa.int32()), _packed([members[p] for p in parts]),
                     _packed([sizes[p].astype(np.uint32) for p in parts]),
                     _packed([gather(keys, bounds[:-1][first[p]], sizes[p]) for p in parts])], names=["shard", "keys", "sizes", "items"])

    def merge(block: pa.Table) -> pa.Table:
        keys, sizes, items = _unpacked(block["keys"], "u8"), _unpacked(block["sizes"], "u4").astype(np.int64), _unpacked(block["items"], "u8")
        order = np.argsort(keys, kind="stable")
        order = order[runs(keys[order])]
        starts = np.cumsum(sizes) - sizes
        table.write(block["shard"][0].as_py(), key=keys[order], start=np.cumsum(sizes[order]) - sizes[order],
                    size=sizes[order], items=gather(items, starts[order], sizes[order]))
        return pa.table({"n": pa.array([len(order)], pa.int64())})

    (docs.withColumn("text_hash", F.xxhash64("text")).join(broadcast_if_small(wanted), "text_hash", "left_semi").select("text")
     .mapInArrow(cut, _PACKED).groupBy("shard").applyInArrow(merge, "n long").agg(F.sum("n")).first())
    return SetStore(table)


def shared_count(one: np.ndarray, other: np.ndarray) -> int:
    """Size of the intersection of two ascending arrays."""
    if len(one) > len(other):
        one, other = other, one
    at = np.searchsorted(other, one)
    return int(np.count_nonzero(other[np.minimum(at, len(other) - 1)] == one))


def search(queries: list[np.ndarray], sets: list[np.ndarray], percent: int) -> Iterator[tuple[int, int]]:
    """Pairs (query, set) with the similarity, by T-occurrence search.

    For each query the longest inverted lists are set aside; the others are
    merged, and what they bring up often enough is looked for in the long ones
    by binary search."""
    sizes = np.array([len(s) for s in sets])
    keys, owners = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
    order = np.lexsort((owners, keys))
    keys, owners = keys[order], owners[order]
    for number, query in enumerate(queries):
        need = int(least_shared(np.int64(len(query)), percent))
        low, high = np.searchsorted(keys, query), np.searchsorted(keys, query, side="right")
        lists = high - low
        some = np.flatnonzero(lists)
        if len(some) < need:
            continue
        by_length = some[np.argsort(lists[some], kind="stable")]
        # Merging costs a list's length and probing a search per candidate, so only lists far above the usual are worth it.
        aside = min(need - 1, int(np.count_nonzero(lists[some] > 8 * lists[some].mean())))
        short, long = by_length[:len(by_length) - aside], by_length[len(by_length) - aside:]
        counts = np.bincount(owners[spans(low[short], lists[short])], minlength=len(sets))
        near = np.flatnonzero((counts >= need - aside) & (100 * np.minimum(sizes, len(query)) >= percent * np.maximum(sizes, len(query))))
        for item in long:
            if not len(near):
                break
            held = owners[low[item]:high[item]]
            at = np.minimum(np.searchsorted(held, near), len(held) - 1)
            counts[near] += held[at] == near
        union = len(query) + sizes[near] - counts[near]
        yield from ((number, int(m)) for m in near[100 * counts[near] >= percent * union])


def _compare_with_hubs(pairs: DataFrame, store: SetStore, percent: int) -> DataFrame:
    """Add each member's exact Jaccard distance from its hub and whether they are linked."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hubs, members = (batch.column(k).to_numpy().view(np.uint64) for k in (0, 1))
            far, linked = np.zeros(len(hubs)), np.zeros(len(hubs), bool)
            for low in range(0, len(hubs), 1000):
                sets = store.get(np.concatenate([hubs[low:low + 1000], members[low:low + 1000]]))
                for i in range(low, min(low + 1000, len(hubs))):
                    hub, own = sets[int(hubs[i])], sets[int(members[i])]
                    both = shared_count(hub, own)
                    union = len(hub) + len(own) - both
                    far[i], linked[i] = 1 - both / union, 100 * both >= percent * union
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(far), pa.array(linked)], names=["hub", "member", "far", "linked"])

    return pairs.mapInArrow(compare, "hub long, member long, far double, linked boolean")


class _Forest:
    """Joins linked members into trees, so that a group of many near copies
    leaves one link for each member instead of one for each pair."""

    def __init__(self):
        self.above: dict[int, int] = {}

    def root(self, member: int) -> int:
        above = self.above
        while (up := above.setdefault(member, member)) != member:
            above[member] = member = above[up]
        return member

    def join(self, one: int, other: int) -> None:
        one, other = self.root(one), self.root(other)
        if one != other:
            self.above[max(one, other)] = min(one, other)

    def links(self) -> list[tuple[int, int]]:
        return [(top, member) for member in list(self.above) if (top := self.root(member)) != member]


def _search_cells(store: SetStore, percent: int) -> Callable[[pa.Table], pa.Table]:
    def find(table: pa.Table) -> pa.Table:
        rows = table.to_pandas()
        forest = _Forest()
        for _, cell in rows.groupby(["hub", "left", "right"], sort=False):
            ask, held = (np.unique(cell.member[cell.asks == a].to_numpy(np.int64)).view(np.uint64) for a in (True, False))
            if len(ask) and len(held):
                sets = store.get(np.concatenate([ask, held]))
                ask, held = ask.tolist(), held.tolist()
                for a, b in search([sets[m] for m in ask], [sets[m] for m in held], percent):
                    forest.join(ask[a], held[b])
        found = np.array(forest.links(), np.uint64).reshape(-1, 2).view(np.int64)
        return pa.table({"src": found[:, 0], "dst": found[:, 1]})

    return find


def _other_links(compared: DataFrame, store: SetStore, percent: int) -> DataFrame:
    """Links among the members of a hub that the hub itself does not show,
    thinned out to those that keep linked members connected.

    Jaccard distance is a metric: a member that the hub links can only be
    linked with one whose distance from the hub is at most twice the limit."""
    limit = 1 - percent / 100
    loose = ~F.col("linked")
    groups = (compared.groupBy("hub").agg(F.count("*").alias("members"), F.count_if(loose).alias("loose"), F.min(F.when(loose, F.col("far"))).alias("nearest"))
              .filter("loose > 0 and members > 1"))
    rows = compared.join(groups, "hub")
    # Rounding must not lose a pair at the very limit.
    held = rows.filter(loose | (F.col("far") + limit + 1e-9 >= F.col("nearest")))
    side = lambda count, seed: F.pmod(F.xxhash64("member", F.lit(seed)), F.ceil(F.col(count) / CELL_MEMBERS))
    every = lambda count: F.explode(F.sequence(F.lit(0).cast("long"), F.ceil(F.col(count) / CELL_MEMBERS) - 1))
    asked = rows.filter(loose).select("hub", "member", F.lit(True).alias("asks"), side("loose", 1).alias("left"), every("members").alias("right"))
    held = held.select("hub", "member", F.lit(False).alias("asks"), every("loose").alias("left"), side("members", 2).alias("right"))
    cells = asked.unionAll(held)
    tasks = cells.count() // CELL_MEMBERS + 1
    return (cells.withColumn("task", F.pmod(F.xxhash64("hub", "left", "right"), F.lit(tasks)))
            .groupBy("task").applyInArrow(_search_cells(store, percent), "src long, dst long"))


def _components(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """``doc_id``, ``text_hash``, ``size`` and ``component`` of each row; rows of
    ``size`` 0 have no words, and their component says nothing."""
    spark = docs.sparkSession
    work_root(spark)
    root = new_run_dir(spark, "similar-groups")
    docs = docs.select("doc_id", "text")
    bits = shard_bits(docs, "text")
    _first_shingles(docs, width, percent, ShingleCounts(docs, width, f"{root}/counts", bits)).write.parquet(f"{root}/prints")
    prints = spark.read.parquet(f"{root}/prints")
    near = prints
    for step in ("all", "near"):  # the second time among those that the first left
        near = _with_hubs(near, _shared_shingles(near, f"{root}/{step}", bits), percent).checkpoint()
    pairs = near.select(F.explode("hubs").alias("hub"), "member").distinct().filter("hub != member")
    # A hub may have dropped out itself; its set is still what the others are measured from.
    members = near.select("member").union(pairs.select("hub")).distinct().checkpoint()
    texts = (prints.join(broadcast_if_small(members), "member", "left_semi")
             .groupBy("member").agg(F.min("text_hash").alias("text_hash")).select("text_hash").checkpoint())
    store = _store_sets(docs, texts, width, f"{root}/sets", bits)
    compared = _compare_with_hubs(pairs, store, percent).checkpoint()
    links = (compared.filter("linked").select(F.col("hub").alias("src"), F.col("member").alias("dst"))
             .unionAll(_other_links(compared, store, percent)).distinct().checkpoint())
    nodes = links.select(F.col("src").alias("node")).union(links.select("dst")).distinct()
    groups = connected_components(nodes, links).withColumnRenamed("node", "member")
    rows = prints.select("doc_id", "text_hash", "member", "size")
    return rows.join(groups, "member", "left").select("doc_id", "text_hash", "size", F.coalesce("component", "member").alias("component"))


def similar_groups(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id``, ``text_hash``, ``n_shingles`` and ``component_id`` of each row.

    ``component_id`` is the smallest ``doc_id`` that can be reached over links,
    the row's own included.  Rows without words are linked with nothing.
    Repeated rows are kept, a null ``doc_id`` is never the smallest unless all
    are null, and columns other than ``doc_id`` and ``text`` are ignored."""
    named = _components(docs, width, percent)
    smallest = named.filter("size > 0").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return (named.join(smallest, (named["component"] == smallest["component"]) & (named["size"] > 0), "left")
            .select("doc_id", "text_hash", F.col("size").cast("long").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id")))


def one_of_each(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """The documents, with all their columns, but of each group of similar ones
    only that with the smallest ``doc_id``, and of those with the same ``doc_id``
    only one.  Of repeated rows without words one is kept as well.  A null
    ``doc_id`` comes after all others."""
    found = _components(docs, width, percent).select("doc_id", "text_hash", F.when(F.col("size") > 0, F.col("component")).alias("component")).checkpoint()
    text = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash")
    best = found.filter("component is not null").groupBy("component").agg(F.min(text).alias("best"))
    others = found.join(best, "component").filter(~text.eqNullSafe(F.col("best"))).select("doc_id", "text_hash").distinct()
    repeated = found.groupBy("doc_id", "text_hash").count().filter("count > 1").select("doc_id", "text_hash").checkpoint()
    # Whole rows travel as one column, so no name of theirs can clash.
    rows = docs.select(F.struct("*").alias("row"), F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("text"))
    named = lambda texts: broadcast_if_small(texts.select(F.struct("doc_id", "text_hash").alias("other")))
    same = F.col("text").eqNullSafe(F.col("other"))
    kept = rows.join(named(others), same, "left_anti")
    if not repeated.isEmpty():
        again = kept.join(named(repeated), same, "left_semi").groupBy("text").agg(F.any_value("row").alias("row"))
        kept = kept.join(named(repeated), same, "left_anti").unionByName(again)
    return kept.select("row.*")


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents that share nine tenths of their three-word shingles."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    return similar_groups(docs, width=3, percent=90).drop("text_hash")
