"""Near-duplicate documents: an exact Jaccard join on word shingles.

The corpus is a sparse 0/1 matrix with a row per distinct shingle set and a column per
shingle. The join is its product with itself, computed in blocks:

1. Column blocks find how many rows use each column. A column of one row adds nothing to any
   overlap and is dropped, which removes most of the matrix. An entry is sent as its column's
   hash and its row's place in the batch of texts it comes from, six bytes whatever the size.
2. The batches gather what is left of their rows. A row can only reach the similarity with someone if it
   shares that part of its own size, so rows below this bound are dropped. For the others,
   any partner must share one of their few rarest columns.
3. Rows that meet in a rare column form candidate groups. Within a group, tiles of bounded
   size accumulate overlap counts and compare them with the bound that the two sizes give. A
   tile returns one link per row and found class, never all pairs.

Documents with equal shingle sets are one row from the start, so copies cost nothing.
Columns used by a large part of the corpus are dealt out by row instead of meeting in one
column block.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellcast.llm.components import connected_components
from cellcast.llm.tables import stored
from cellcast.llm.words import mix, shingles, signed, small_batches, word_hashes

BLOCK_ENTRIES = 2_000_000
CUT_BYTES = 4 << 20  # text whose shingles are sorted into column blocks at once
TILE_ROWS = 512
HEAVY_SHARE = 256  # a column is heavy if over one in so many rows uses it
_HEAVY = np.uint64(1 << 62)
_ALWAYS = 255  # stands for the use of a heavy column
_SEED = np.uint64(0xD6E8FEB86659FD93)

_CATALOG = pa.schema([("id", pa.int64()), ("size", pa.int64()), ("row", pa.int64()), ("col", pa.int64()), ("uses", pa.int64())])
_BLOCK = pa.schema([("block", pa.int64()), ("batch", pa.int64()), ("at", pa.binary()), ("low", pa.binary()), ("rows", pa.binary()), ("sizes", pa.binary())])
_PART = pa.schema([*_BLOCK, ("uses", pa.binary())])
_ALIVE = pa.schema([("row", pa.int64()), ("size", pa.int64()), ("cols", pa.binary()), ("keys", pa.list_(pa.int64()))])


def _ddl(schema: pa.Schema) -> str:
    names = {pa.int64(): "bigint", pa.binary(): "binary", pa.list_(pa.int64()): "array<bigint>"}
    return ", ".join(f"`{f.name}` {names[f.type]}" for f in schema)


def _sets(texts: pa.Array, width: int) -> Iterator[tuple[int, np.ndarray]]:
    """(signature, sorted distinct shingles) of every text; the signature tells sets apart."""
    for _, bounds, words in word_hashes(texts):
        for a, b in zip(bounds[:-1], bounds[1:], strict=True):
            cols = np.unique(shingles(words[a:b], width))
            total = mix(cols ^ _SEED).sum(dtype=np.uint64) + np.uint64(len(cols))
            yield int(signed(mix(np.array([total])))[0]), cols


def _catalog(width: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, 1):
            rows, sizes, distinct = [], [], {}
            for row, cols in _sets(batch.column(1), width):
                rows.append(row)
                sizes.append(len(cols))
                distinct[row] = cols
            yield pa.record_batch([batch.column(0), pa.array(sizes, pa.int64()), pa.array(rows, pa.int64()), pa.nulls(len(rows), pa.int64()), pa.nulls(len(rows), pa.int64())], schema=_CATALOG)
            if distinct:
                cols, uses = np.unique(np.concatenate(list(distinct.values())), return_counts=True)
                often = uses >= max(8, len(distinct) / (4 * HEAVY_SHARE))
                cols, uses = cols[often], uses[often]
                none = pa.nulls(len(cols), pa.int64())
                yield pa.record_batch([none, none, none, pa.array(signed(cols)), pa.array(uses)], schema=_CATALOG)

    return run


def _column_blocks(width: int, blocks: int, heavy) -> Callable:
    """Cut each batch of documents into its share of every column block.

    One more record holds the batch's rows with their sizes and heavy columns.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common = heavy.value
        for batch in small_batches(batches, 0, CUT_BYTES):
            distinct = {row: cols for row, cols in _sets(batch.column(0), width) if len(cols)}
            if not distinct:
                continue
            number = batch.column(1)[0].as_py()
            rows = np.fromiter(distinct, np.int64, len(distinct))
            sizes = np.array([len(c) for c in distinct.values()], np.int32)
            cols = np.concatenate(list(distinct.values()))
            at = np.repeat(np.arange(len(rows), dtype=np.uint16 if len(rows) < 1 << 16 else np.uint32), sizes)
            place = np.searchsorted(common, cols)
            often = common[np.minimum(place, len(common) - 1)] == cols if len(common) else np.zeros(len(cols), bool)
            out = [(blocks + number % blocks, number, at[often].tobytes(), place[often].astype(np.uint32).tobytes(), rows.tobytes(), sizes.tobytes())]
            at, cols = at[~often], cols[~often]
            block = ((cols >> np.uint64(33)) % np.uint64(blocks)).astype(np.int64)
            order = np.argsort(block, kind="stable")
            cuts = np.flatnonzero(np.diff(block[order])) + 1
            for mine in np.split(order, cuts) if len(order) else []:
                out.append((int(block[mine[0]]), number, at[mine].tobytes(), cols[mine].astype(np.uint32).tobytes(), None, None))
            yield pa.record_batch([pa.array(x, f.type) for x, f in zip(zip(*out, strict=True), _BLOCK, strict=True)], schema=_BLOCK)

    return run


def _entries(at: bytes, low: bytes) -> tuple[np.ndarray, np.ndarray]:
    low = np.frombuffer(low, np.uint32)
    return np.frombuffer(at, np.uint16 if len(at) == 2 * len(low) else np.uint32), low


def _count_uses(blocks: int) -> Callable:
    """Drop the columns that one row uses; send the others back to their batches with their use.

    Copies of a set in several batches count as several rows, which only keeps more of them.
    """

    def run(table: pa.Table) -> pa.Table:
        chunks = table.to_pylist()
        if chunks[0]["block"] >= blocks:
            return pa.table([*table.columns, pa.array([bytes([_ALWAYS]) * (len(c["low"]) // 4) for c in chunks], pa.binary())], schema=_PART)
        entries = [_entries(c["at"], c["low"]) for c in chunks]
        _, column, count = np.unique(np.concatenate([low for _, low in entries]), return_inverse=True, return_counts=True)
        uses = np.minimum(count, _ALWAYS - 1).astype(np.uint8)[column]
        out = []
        for chunk, (at, low), mine in zip(chunks, entries, np.split(uses, np.cumsum([len(at) for at, _ in entries])[:-1]), strict=True):
            shared = mine > 1
            if shared.any():
                out.append(chunk | {"at": at[shared].tobytes(), "low": low[shared].tobytes(), "uses": mine[shared].tobytes()})
        return pa.Table.from_pylist(out, schema=_PART)

    return run


def _live_rows(blocks: int, percent: int) -> Callable:
    """Keep rows of a batch whose shared columns allow the similarity; name their rarest columns."""

    def run(table: pa.Table) -> pa.Table:
        at, cols, uses = [], [], []
        for chunk in table.to_pylist():
            if chunk["rows"] is not None:
                rows, sizes = np.frombuffer(chunk["rows"], np.int64), np.frombuffer(chunk["sizes"], np.int32)
            place, low = _entries(chunk["at"], chunk["low"])
            at.append(place.astype(np.uint32))
            cols.append(low | (_HEAVY if chunk["block"] >= blocks else np.uint64(chunk["block"] << 32)))
            uses.append(np.frombuffer(chunk["uses"], np.uint8))
        at, cols, uses = (np.concatenate(x) for x in (at, cols, uses))
        need = -(-percent * sizes.astype(np.int64) // 100)
        order = np.lexsort((cols, uses, at))
        bounds = np.searchsorted(at[order], np.arange(len(rows) + 1))
        out = []
        for row in np.flatnonzero(np.diff(bounds) >= need):
            mine = cols[order[bounds[row] : bounds[row + 1]]]
            out.append((int(rows[row]), int(sizes[row]), mine.tobytes(), mine[: len(mine) - need[row] + 1].astype(np.int64)))
        return pa.table([pa.array([x[k] for x in out], f.type) for k, f in enumerate(_ALIVE)], schema=_ALIVE)

    return run


def _tile_links(rows: np.ndarray, sizes: np.ndarray, sets: list[bytes], percent: int) -> list[tuple[int, int]]:
    """Accumulate the overlaps of one tile row by row; link each row to its class in the tile."""
    bounds = np.cumsum([0, *(len(s) // 8 for s in sets)])
    _, cols = np.unique(np.frombuffer(b"".join(sets), np.uint64), return_inverse=True)
    order = np.argsort(cols, kind="stable")
    users = np.repeat(np.arange(len(rows)), np.diff(bounds))[order]
    begin = np.searchsorted(cols[order], np.arange(cols.max(initial=-1) + 2))
    label = np.arange(len(rows))
    for i in range(len(rows)):
        mine = cols[bounds[i] : bounds[i + 1]]
        overlap = np.bincount(np.concatenate([users[begin[c] : begin[c + 1]] for c in mine]), minlength=len(rows))
        linked = 100 * overlap >= percent * (sizes + sizes[i] - overlap)
        classes = np.unique(label[linked])
        if len(classes) > 1:
            label[np.isin(label, classes)] = classes[0]
    return [(int(rows[i]), int(rows[k])) for i, k in enumerate(label) if i != k]


def _tiles(percent: int) -> Callable:
    schema = pa.schema([("a", pa.int64()), ("b", pa.int64())])

    def run(table: pa.Table) -> pa.Table:
        tile = table.column("tile").to_numpy()
        order = np.argsort(tile, kind="stable")
        rows, sizes, sets = table.column("row").to_numpy(), table.column("size").to_numpy(), table.column("cols").to_pylist()
        links = []
        for mine in np.split(order, np.flatnonzero(np.diff(tile[order])) + 1):
            links += _tile_links(rows[mine], sizes[mine], [sets[k] for k in mine], percent)
        return pa.table([pa.array([x[k] for x in links], pa.int64()) for k in (0, 1)], schema=schema)

    return run


def _deal_tiles(live: DataFrame, groups: DataFrame) -> DataFrame:
    """Give each row its tiles: a small group is one tile, a large one is cut by size and hash.

    Two rows can only be similar if their sizes differ by at most a quarter, so rows of one
    size class meet their own class and the two beside it, in pairs of bounded sub-blocks.
    """
    spread = F.floor(F.log(F.col("size")) / math.log(1.26)).cast("int")
    member = live.join(groups.withColumnRenamed("node", "row"), "row")
    count = member.groupBy("root", spread.alias("band")).agg(F.count("*").alias("n"))
    whole = count.groupBy("root").agg(F.sum("n").alias("total"))
    small = member.join(whole.where(F.col("total") <= 2 * TILE_ROWS), "root").select("row", "size", "cols", F.xxhash64("root").alias("tile"))
    cut = F.ceil(F.col("n") / TILE_ROWS).cast("int")
    blocks = count.join(whole.where(F.col("total") > 2 * TILE_ROWS), "root").select("root", "band", cut.alias("cuts"))
    large = member.withColumn("band", spread).join(blocks, ["root", "band"])
    large = large.withColumn("own", F.pmod(F.xxhash64("row"), F.col("cuts")).cast("int"))
    large = large.withColumn("other", F.explode(F.array(*(F.col("band") + k for k in (-1, 0, 1)))))
    facing = blocks.select("root", F.col("band").alias("other"), F.explode(F.sequence(F.lit(0), F.col("cuts") - 1)).alias("theirs"))
    large = large.join(facing, ["root", "other"])
    mine, theirs = F.struct(F.col("band").alias("x"), F.col("own").alias("y")), F.struct(F.col("other").alias("x"), F.col("theirs").alias("y"))
    tile = F.xxhash64("root", F.least(mine, theirs), F.greatest(mine, theirs))
    return small.unionAll(large.select("row", "size", "cols", tile.alias("tile")))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose sets of ``width``-word shingles have a Jaccard index of ``percent``.

    Returns one row per input row: the id column, ``n_shingles`` (size of its set) and
    ``component_id``, the smallest id reachable over links, its own included. Ids are integers.

    * A null or empty text has no shingles and links with nothing, not even another empty one.
    * A text of fewer than ``width`` words has one shingle, its whole word sequence.
    * Rows with a null id get their size and a component only through other rows' ids; alone,
      it is null. Rows that share an id but not a text are separate rows of their classes.
    * Other columns are ignored; an empty table gives an empty result.

    Shingles are compared by 32-bit hashes within their column block, sets by 64-bit signatures.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
    catalog = stored(texts.mapInArrow(_catalog(width), _ddl(_CATALOG)), "shingle-sets")
    sets = catalog.where("row is not null").select("id", "size", "row")
    total, n_docs = sets.agg(F.coalesce(F.sum("size"), F.lit(0)), F.count("*")).first()
    blocks = max(1, math.ceil(total / BLOCK_ENTRIES))
    uses = catalog.where("col is not null").groupBy("col").agg(F.sum("uses").alias("uses"))
    # Each heavy column fills over n_docs / HEAVY_SHARE places of the matrix, so there are at
    # most HEAVY_SHARE times the mean set size of them.
    heavy = uses.where(F.col("uses") > max(8, n_docs / HEAVY_SHARE)).select("col").toPandas()["col"].to_numpy(np.int64)
    common = spark.sparkContext.broadcast(np.sort(heavy.view(np.uint64)))

    live = stored(
        texts.select("text", F.monotonically_increasing_id().alias("number"))
        .mapInArrow(_column_blocks(width, blocks, common), _ddl(_BLOCK))
        .groupBy("block")
        .applyInArrow(_count_uses(blocks), _ddl(_PART))
        .groupBy("batch")
        .applyInArrow(_live_rows(blocks, percent), _ddl(_ALIVE))
        .dropDuplicates(["row"]),  # copies of a set from several batches
        "live-rows",
    )
    keys = live.select("row", F.explode("keys").alias("key"))
    hubs = keys.groupBy("key").agg(F.min("row").alias("hub"))
    groups = connected_components(keys.join(hubs, "key").select(F.col("row").alias("a"), F.col("hub").alias("b")))
    tiles = _deal_tiles(live.select("row", "size", "cols"), stored(groups, "candidates"))
    bundles = tiles.withColumn("bundle", F.pmod("tile", F.lit(8 * blocks)))
    links = connected_components(bundles.groupBy("bundle").applyInArrow(_tiles(percent), "a bigint, b bigint"))

    first = sets.where("size > 0").groupBy("row").agg(F.min("id").alias("first"))
    first = first.join(links.withColumnRenamed("node", "row"), "row", "left").withColumn("root", F.coalesce("root", "row"))
    lowest = first.groupBy("root").agg(F.min("first").alias("lowest"))
    classes = first.join(lowest, "root").select("row", "lowest")
    return sets.join(classes, "row", "left").select(
        F.col("id").alias(id_col),
        F.col("size").alias("n_shingles"),
        F.when(F.col("size") > 0, F.col("lowest")).otherwise(F.col("id")).alias("component_id"),
    )
