"""Groups of vectors whose cosine reaches a threshold, exactly.

Every vector is compared with every other, but hardly ever in full:

* Vectors are turned so that the directions in which they differ most (principal
  components of a bounded sample) come first.  What the leading ones add to a
  cosine is summed first; the rest can add at most the product of the norms of
  both remainders.  A pair is dropped as soon as that cannot reach the threshold.
  With the remainder's norm as one more coordinate, this bound is itself a product
  of two short unit vectors, so whole tiles of pairs take one matrix product.
* Vectors are sorted by the signs of their leading components and cut into tiles.
  Two tiles whose centres lie too far apart for their spread are skipped whole.

Tiles are files in the shared folder.  A unit of work is one tile against a span of
others, so no task holds more than two tiles' worth of vectors, and a lost one is
simply done again.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.graph import connected_components
from ..sources.tables import table_path
from ..workspace import new_run_dir, work_root
from .arrays import load, save

#: Values, not vectors, of the sample that sets the directions.  Any directions give the same links.
SAMPLE_VALUES = 4_000_000
#: Leading components in the first bound and in the second.
FIRST, SECOND = 16, 32
SIGNS = 16
TILE = 2048
TILES_PER_FILE = 8
#: Tiles on the other side of a unit of work.
SPAN = 256
#: Bounds are single precision; this is far above their rounding.
SLACK = 1e-4

_TURNED = "member long, copies long, width int, code int, vector binary, leading binary"


def _usable(vector: Column) -> Column:
    """Whether a cosine is defined: all components finite, and one not zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _scaled(vectors: np.ndarray) -> np.ndarray:
    """Vectors times a power of two each, which changes no cosine and lets no square overflow."""
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1))[1][:, None])


def _unit(vectors: np.ndarray) -> np.ndarray:
    vectors = _scaled(vectors)
    return vectors / np.linalg.norm(vectors, axis=1)[:, None]


def _matrix(column: pa.Array) -> np.ndarray:
    """Vectors of one length as a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _directions(vectors: DataFrame) -> np.ndarray:
    """The leading principal components of a sample of the vectors that have the
    most usual length, as columns."""
    sizes = vectors.groupBy("width").count().orderBy(F.desc("count"), "width").first()
    if not sizes:
        return np.zeros((0, 0))
    width, count = sizes
    share = SAMPLE_VALUES / (width * count)
    drawn = vectors.filter((F.col("width") == width) & (F.pmod(F.xxhash64("vector"), F.lit(1 << 30)) < int(min(1, share) * (1 << 30))))
    rows = drawn.select("vector").limit(max(1, 2 * SAMPLE_VALUES // width)).toArrow()["vector"].combine_chunks()
    if not len(rows):
        return np.eye(width)[:, :SECOND]
    units = _unit(_matrix(rows))
    _, _, axes = np.linalg.svd(np.cov(units, rowvar=False).reshape(width, width) if len(units) > 1 else np.eye(width))
    return axes[:SECOND].T


def _turned(vectors: DataFrame, directions: np.ndarray) -> DataFrame:
    """Leading components of each vector and the code by which it is sorted."""
    def turn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            widths = batch.column("width").to_numpy()
            for width in np.unique(widths):
                part = batch.filter(pa.array(widths == width))
                values = _scaled(_matrix(part.column("vector")))
                leading = np.zeros((len(values), SECOND), np.float32)
                # Of another length: its own first components, which bound its cosines as well.
                turned = _unit(values) @ (directions if width == len(directions) else np.eye(width)[:, :SECOND])
                leading[:, :turned.shape[1]] = turned
                code = (leading[:, :SIGNS] > 0) @ (1 << np.arange(SIGNS)[::-1])
                pack = lambda rows: pa.array([r.tobytes() for r in rows], pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [part.column("member"), part.column("copies"), part.column("width"), pa.array(code.astype(np.int32)), pack(values), pack(leading)],
                    names=["member", "copies", "width", "code", "vector", "leading"])

    return vectors.mapInArrow(turn, _TURNED)


@dataclass
class Tile:
    """Some vectors of one length, with the number of rows that share each."""

    members: np.ndarray
    copies: np.ndarray
    vectors: np.ndarray
    leading: np.ndarray

    def __post_init__(self):
        self.norms = np.linalg.norm(self.vectors, axis=1)
        self.bounds = [self._bound(count) for count in (FIRST, SECOND)]

    def _bound(self, count: int) -> np.ndarray:
        """Leading components, then the norm of the others: the product of two
        such rows is at least the cosine."""
        part = self.leading[:, :count]
        return np.column_stack([part, np.sqrt(np.maximum(0, 1 - np.square(part).sum(axis=1)))])

    def save(self, uri: str) -> None:
        save(uri, np.concatenate([np.ascontiguousarray(v).view(np.uint8).ravel() for v in (self.members, self.copies, self.vectors, self.leading)]))

    @classmethod
    def load(cls, uri: str, rows: int, width: int) -> "Tile":
        cuts = np.cumsum([8 * rows, 8 * rows, 8 * rows * width])
        members, copies, vectors, leading = np.split(np.array(load(uri, "u1")), cuts)
        return cls(members.view("i8"), copies.view("i8"), vectors.view("f8").reshape(rows, width), leading.view("f4").reshape(rows, SECOND))

    def centre(self) -> tuple[np.ndarray, float]:
        """Mean direction of the bounds, and the largest angle from it."""
        mean = self.bounds[1].mean(axis=0, dtype=float)
        mean /= max(np.linalg.norm(mean), 1e-300)
        return mean, float(np.arccos(np.clip(self.bounds[1] @ mean, -1, 1)).max())


def _write_tiles(turned: DataFrame, root: str, size: int) -> DataFrame:
    """Sort the vectors and keep them in tiles.  Returns file and place in it,
    size and length of the vectors of each tile."""
    count = turned.count()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        file, place, centres = TaskContext.get().partitionId(), 0, []
        for tile in _tiles(batches, size):
            tile.save(f"{root}/{file}-{place}")
            mean, spread = tile.centre()
            rows, width = tile.vectors.shape
            centres.append([rows, width, spread, *mean])
            yield pa.RecordBatch.from_pylist([{"file": file, "place": place, "rows": rows, "width": width}])
            place += 1
        save(f"{root}/{file}-centres", np.array(centres, float).reshape(place, SECOND + 4))

    order = ["width", "code", "member"]
    (turned.repartitionByRange(count // (size * TILES_PER_FILE) + 1, *order).sortWithinPartitions(*order)
     .mapInArrow(write, "file long, place long, rows long, width long").write.parquet(f"{root}-list"))
    return turned.sparkSession.read.parquet(f"{root}-list")


def _tiles(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[Tile]:
    held: list[pa.RecordBatch] = []

    def cut() -> Tile:
        table = pa.Table.from_batches(held)
        held.clear()
        read = lambda name, dtype: np.frombuffer(b"".join(table[name].to_pylist()), dtype).reshape(len(table), -1)
        return Tile(table["member"].to_numpy(), table["copies"].to_numpy(), read("vector", "f8"), read("leading", "f4"))

    for batch in batches:
        while batch.num_rows:
            room = most - sum(b.num_rows for b in held)
            widths = batch.column("width").to_numpy()
            if not room or held and held[0].column("width")[0].as_py() != widths[0]:
                yield cut()
                continue
            rows = min(room, int(np.searchsorted(widths, widths[0], side="right")))
            held.append(batch.slice(0, rows))
            batch = batch.slice(rows)
    if held:
        yield cut()


def close_pairs(one: Tile, other: Tile, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Positions in both tiles of all pairs with at least that cosine."""
    found = [np.zeros((2, 0), np.int64)]
    for low in range(0, len(one.members), 256):
        near = one.bounds[0][low:low + 256] @ other.bounds[0].T >= least - SLACK
        rows, columns = np.nonzero(near)
        for start in range(0, len(rows), 1 << 14):
            a, b = rows[start:start + (1 << 14)] + low, columns[start:start + (1 << 14)]
            left = np.einsum("ij,ij->i", one.bounds[1][a], other.bounds[1][b]) >= least - SLACK
            a, b = a[left], b[left]
            exact = np.einsum("ij,ij->i", one.vectors[a], other.vectors[b]) / (one.norms[a] * other.norms[b]) >= least
            found.append(np.stack([a[exact], b[exact]]))
    return tuple(np.concatenate(found, axis=1))


def _grouped(one: Tile, other: Tile, a: np.ndarray, b: np.ndarray) -> pa.RecordBatch:
    """For each vector of these links: the rows linked with it, and the smallest
    vector that the links lead to."""
    members, at = np.unique(np.concatenate([one.members[a], other.members[b]]), return_inverse=True)
    a_at, b_at = at[:len(a)], at[len(a):]
    links = np.bincount(a_at, other.copies[b], len(members)) + np.bincount(b_at, one.copies[a], len(members))
    root = np.arange(len(members))
    while True:
        before = root.copy()
        low = np.minimum(root[a_at], root[b_at])
        np.minimum.at(root, a_at, low)
        np.minimum.at(root, b_at, low)
        root = root[root]
        if (root == before).all():
            return pa.RecordBatch.from_arrays([pa.array(members), pa.array(links.astype(np.int64)), pa.array(members[root])], names=["member", "links", "root"])


def _compare(tiles: DataFrame, root: str, least: float) -> DataFrame:
    """Links of all pairs of tiles, summed up for each pair."""
    files = (tiles.agg(F.max("file")).first()[0] or 0) + 1
    span = max(1, SPAN // TILES_PER_FILE)
    units = tiles.select("*", F.explode(F.sequence(F.lit(0), F.lit(files - 1), F.lit(span))).alias("first"))
    angle = np.arccos(max(-1.0, least - SLACK))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for unit in (u for batch in batches for u in batch.to_pylist()):
            own = (unit["file"], unit["place"])
            one = Tile.load(f"{root}/{own[0]}-{own[1]}", unit["rows"], unit["width"])
            centre, spread = one.centre()
            for file in range(unit["first"], min(files, unit["first"] + span)):
                centres = np.array(load(f"{root}/{file}-centres", "f8")).reshape(-1, SECOND + 4)
                apart = np.arccos(np.clip(centres[:, 3:] @ centre, -1, 1))
                near = (centres[:, 1] == unit["width"]) & (apart <= spread + centres[:, 2] + angle + SLACK)
                for place in np.flatnonzero(near).tolist():
                    # Each pair of tiles is compared once, by either one of the two in turn, so all have as much to do.
                    ahead = (file, place) > own
                    if (file, place) != own and ahead == ((file + place + sum(own)) % 2 == 0):
                        continue
                    same = (file, place) == own
                    other = one if same else Tile.load(f"{root}/{file}-{place}", int(centres[place, 0]), unit["width"])
                    a, b = close_pairs(one, other, least)
                    if same:
                        a, b = a[a < b], b[a < b]
                    if len(a):
                        yield _grouped(one, other, a, b)

    work = units.count()
    return units.repartition(min(max(1, work), 20_000)).mapInArrow(compare, "member long, links long, root long")


def vector_groups(rows: DataFrame, least: float = 0.9, tile: int = TILE) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` of each row of
    ``rows(vec_id, embedding)``.

    ``n_links`` counts the other rows whose vector has at least the cosine
    ``least`` with this one, in double precision.  ``component_id`` is the
    smallest ``vec_id`` that can be reached over links, the row's own included, and
    ``kept`` marks the row that has it.  Vectors that are null, empty, zero or hold
    null or non-finite components are linked with nothing, nor are vectors of
    different lengths.  Repeated rows are all returned and linked with each other; a
    null ``vec_id`` is never the smallest unless all are null."""
    work_root(rows.sparkSession)
    root = new_run_dir(rows.sparkSession, "vector-groups")
    vector = F.col("embedding").cast("array<double>")
    rows = rows.select("vec_id", F.when(_usable(vector), vector).alias("vector"))
    prints = [F.when(F.col("vector").isNotNull(), F.xxhash64(F.lit(seed), "vector")).alias(f"print{seed}") for seed in (1, 2)]
    keys = ["print1", "print2"]
    (rows.filter("vector is not null").groupBy(*prints)
     .agg(F.count("*").alias("copies"), F.min("vec_id").alias("smallest"), F.any_value("vector").alias("vector"))
     .select("*", F.monotonically_increasing_id().alias("member"), F.size("vector").alias("width")).write.parquet(f"{root}/distinct"))
    distinct = rows.sparkSession.read.parquet(f"{root}/distinct")
    turned = _turned(distinct.select("member", "copies", "width", "vector"), _directions(distinct))
    found = _compare(_write_tiles(turned, f"{root}/tiles", tile), f"{root}/tiles", least).checkpoint()
    links = found.groupBy("member").agg(F.sum("links").alias("links"))
    edges = found.filter("member != root").select(F.col("root").alias("src"), F.col("member").alias("dst")).distinct()
    groups = connected_components(links.select(F.col("member").alias("node")), edges).withColumnRenamed("node", "member")
    linked = (distinct.select(*keys, "member", "copies", "smallest").join(links, "member", "left").join(groups, "member", "left")
              .filter("copies > 1 or links > 0").withColumn("component", F.coalesce("component", "member")))
    firsts = linked.groupBy("component").agg(F.min("smallest").alias("component_id"))
    known = linked.join(firsts, "component").select(*keys, (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id")
    return (rows.select("vec_id", *prints).join(known, keys, "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id"))))


def embedding_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near copies among all embeddings."""
    return vector_groups(spark.read.parquet(table_path(folder, "embeddings")))
