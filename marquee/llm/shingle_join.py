"""Link documents whose sets of five-word shingles are similar, and group what is linked.

Two texts of Jaccard similarity 0.75 or more share a shingle among the first
quarter of their shingles in any common order, so only texts that meet at such a
shingle are compared. The order puts frequent shingles last, which keeps lines
that many texts share from bringing those texts together. Each text is first compared
with one other that meets many texts. What this leaves apart meets in tiles of texts
that share a shingle and are of comparable size. The bits in which two
signatures differ bound the overlap from above; what passes is counted
exactly on the sorted shingle arrays.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.components import components
from marquee.llm.tables import discard, flag_members, written
from marquee.llm.texts import Hashes, flat, mix, slices, with_gaps, words

WORDS = 5
#: Bytes of text looked at together; several arrays of 8 bytes for each are held.
SLICE = 1 << 20
#: Shingles are counted in so many cells, whatever the corpus; those in crowded cells come last in the order.
CELLS = 1 << 20
CELL_PARTS = 64
#: So many times items are compared with one item each before whole tiles are.
PIVOT_ROUNDS = 2
#: Sizes of a band differ by a factor below this, which is over 4/3: rounding never parts similar sets by two bands.
BAND = 1.34
SIGNATURE_WORDS = 8
SIGNS = [f"s{k}" for k in range(SIGNATURE_WORDS)]
#: Sets of more shingles fill a signature of 512 bits, so they have a longer one too.
LONG_SET = 500
LONG_SIGNATURE_WORDS = 64

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32


def all_shingles(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A hash of every shingle of the texts, repeats included, and the text it belongs to.

    A text with fewer than five words has one shingle: all its words.
    """
    text, starts = with_gaps(LOWER[data[offsets[0] : offsets[-1]]], offsets - offsets[0])
    first, last = words(text)
    doc = np.searchsorted(starts, first, "right") - 1
    word = Hashes(text).of(first, last)
    count = np.bincount(doc, minlength=len(starts) - 1)
    begin = np.concatenate([[0], np.cumsum(count)[:-1]])

    def chain(at: np.ndarray, length: int) -> np.ndarray:
        value = np.full(len(at), length, np.uint64)
        for k in range(length):
            value = mix(value + word[at + k])
        return value

    whole = np.flatnonzero(doc[: 1 - WORDS] == doc[WORDS - 1 :]) if len(doc) >= WORDS else np.zeros(0, np.int64)
    values, owners = [chain(whole, WORDS)], [doc[whole]]
    for length in range(1, WORDS):
        short = np.flatnonzero(count == length)
        values.append(chain(begin[short], length))
        owners.append(short)
    return np.concatenate(values), np.concatenate(owners)


def cell(value: np.ndarray) -> np.ndarray:
    return (value >> np.uint64(43)).astype(np.int64)


def shingle_sets(data: np.ndarray, offsets: np.ndarray, crowded: np.ndarray | None = None) -> tuple[np.ndarray, ...]:
    """Distinct shingles sorted by text and order, their texts, and the number of each text.

    Shingles in ``crowded`` cells come after all others of their text.
    """
    value, doc = all_shingles(data, offsets)
    value >>= np.uint64(1)
    if crowded is not None:
        value |= crowded[cell(value)].astype(np.uint64) << np.uint64(63)
    order = np.argsort(value)
    small = np.uint16 if len(offsets) < 1 << 16 else np.int64
    order = order[np.argsort(doc[order].astype(small), kind="stable")]
    value, doc = value[order], doc[order]
    new = np.ones(len(value), bool)
    new[1:] = (value[1:] != value[:-1]) | (doc[1:] != doc[:-1])
    value, doc = value[new], doc[new]
    return value, doc, np.bincount(doc, minlength=len(offsets) - 1)


def set_numbers(value: np.ndarray, doc: np.ndarray, size: np.ndarray) -> np.ndarray:
    """One number for each text's set, the same for equal sets."""
    clean = mix(value & np.uint64(2**63 - 1))
    sums = np.concatenate([[np.uint64(0)], np.cumsum(clean, dtype=np.uint64)])
    ends = np.cumsum(size)
    return mix(sums[ends] - sums[ends - size] + size.astype(np.uint64)).view(np.int64)


def signatures(value: np.ndarray, doc: np.ndarray, count: int, length: int = SIGNATURE_WORDS) -> np.ndarray:
    """A map of ``length`` (a power of 2) times 64 bits for each text, in which every shingle flips one bit.

    The shingles that two texts share flip the same bits in both, so the maps of long texts still differ.
    """
    bit = (mix(value & np.uint64(2**63 - 1)) % np.uint64(64 * length)).astype(np.int64)
    place, times = np.unique(doc * (64 * length) + bit, return_counts=True)
    bits = np.zeros((count, 64 * length), bool)
    bits.flat[place[times % 2 == 1]] = True
    return np.packbits(bits, axis=1).view(np.int64)


def long_signatures(value: np.ndarray, doc: np.ndarray, size: np.ndarray) -> pa.Array:
    """The longer signature of each text with a large set; an empty list for the others."""
    large = size > LONG_SET
    chosen = large[doc]
    place = np.cumsum(large) - 1
    maps = signatures(value[chosen], place[doc[chosen]], int(large.sum()), LONG_SIGNATURE_WORDS)
    ends = np.concatenate([[0], np.cumsum(large * LONG_SIGNATURE_WORDS)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(maps.ravel()))


def _each_slice(docs: DataFrame, make, schema: str) -> DataFrame:
    """Rows made from slices of texts; ``docs`` has the text as its last column."""

    def run(batches):
        for batch in batches:
            data, offsets = flat(batch.column(batch.num_columns - 1))
            for i, j in slices(offsets, SLICE):
                columns = make(data, offsets[i : j + 1], [c.slice(i, j - i) for c in batch.columns[:-1]])
                yield pa.RecordBatch.from_arrays([pa.array(c) if isinstance(c, np.ndarray) else c for c in columns],
                                                 names=[f.split()[0] for f in schema.split(",")])

    return docs.mapInArrow(run, schema)


def crowded_cells(texts: DataFrame) -> np.ndarray:
    """For each cell, whether it holds clearly more shingles than most: some of them occur in many texts."""
    schema = "part int, counts binary"

    def count(batches):
        total = np.zeros(CELLS, np.int64)
        for batch in batches:
            data, offsets = flat(batch.column(0))
            for i, j in slices(offsets, SLICE):
                total += np.bincount(cell(all_shingles(data, offsets[i : j + 1])[0] >> np.uint64(1)), minlength=CELLS)
        yield from packed(enumerate(total.reshape(CELL_PARTS, -1)))

    def add(batches):
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, counts in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                sums[part] = sums.get(part, 0) + np.frombuffer(counts, np.int32)
        yield from packed(sums.items())

    def packed(parts):
        for part, counts in parts:
            yield pa.RecordBatch.from_pydict({"part": pa.array([part], pa.int32()), "counts": [np.asarray(counts, np.int32).tobytes()]})

    rows = texts.mapInArrow(count, schema).repartition(CELL_PARTS, "part").mapInArrow(add, schema).collect()  # CELLS counts in all
    total = np.zeros((CELL_PARTS, CELLS // CELL_PARTS), np.int64)
    for part, counts in rows:
        total[part] = np.frombuffer(counts, np.int32)
    usual = np.median(total)
    return total.ravel() > usual + 4 * np.sqrt(usual) + 8


def meeting_points(texts: DataFrame, crowded: np.ndarray) -> DataFrame:
    """shingle, item, size, rank, met: texts (as set numbers) in the tiles of shingles that several different sets begin with.

    ``met`` is how many texts the tile holds.
    """
    shared = texts.sparkSession.sparkContext.broadcast(crowded)

    def begin(data, offsets, _):
        value, doc, size = shingle_sets(data, offsets, shared.value)
        rank = np.arange(len(value)) - np.repeat(np.cumsum(size) - size, size)
        chosen = rank <= size[doc] // 4
        item = set_numbers(value, doc, size)
        return [value[chosen].view(np.int64), item[doc[chosen]], size[doc[chosen]].astype(np.int32), rank[chosen].astype(np.int32)]

    def meet(batches):
        if not (batches := list(batches)):
            return
        table = pa.Table.from_batches(batches)
        columns = [table[c].to_numpy() for c in table.column_names]
        order = np.lexsort((columns[1], columns[0]))
        shingle, item, *_ = columns = [c[order] for c in columns]
        new = np.ones(len(order), bool)
        new[1:] = (shingle[1:] != shingle[:-1]) | (item[1:] != item[:-1])
        shingle, item, *_ = columns = [c[new] for c in columns]
        starts = np.flatnonzero(np.concatenate([[True], shingle[1:] != shingle[:-1]]))
        met = np.diff(np.append(starts, len(shingle)))
        met = np.repeat(met, met).astype(np.int32)
        yield pa.RecordBatch.from_arrays([pa.array(c[met > 1]) for c in (*columns, met)], names=[*table.column_names, "met"])

    schema = "shingle long, item long, size int, rank int"
    return _each_slice(texts, begin, schema).repartition("shingle").mapInArrow(meet, f"{schema}, met int")


def early_enough() -> Column:
    """Whether a and b can be similar if no shingle before their ranks in this tile is common: 3/7 of their sizes' sum must follow."""
    total = F.col("a_size") + F.col("b_size")
    return (7 * F.col("a_rank") <= 7 * F.col("a_size") - 3 * total) & (7 * F.col("b_rank") <= 7 * F.col("b_size") - 3 * total)


def pivot_pairs(tiles: DataFrame, seed: int) -> tuple[DataFrame, DataFrame]:
    """a, b: each item with the first items of its tiles, if they are of another part.

    At first the item that meets most others comes first in all its tiles: of copies with changes of
    their own, the one closest to all others. Later each tile has a first item by chance, so that
    what is not similar to that one finds others. Also returns the table that the pairs are read from.
    """
    if seed:
        order = F.xxhash64("item", "shingle", F.lit(seed))
    else:
        tiles = tiles.join(tiles.groupBy("item").agg(F.sum("met").alias("company")), "item")
        order = -F.col("company")
    columns = ("item", "part", "size", "rank")
    first = written(tiles.groupBy("shingle").agg(F.min(F.struct(order, *columns)).alias("first")).select(
        "shingle", *[F.col(f"first.{c}").alias(f"b_{c}") for c in columns]))
    others = tiles.select("shingle", *[F.col(c).alias(f"a_{c}") for c in columns])
    met = others.join(first, "shingle").where((F.col("a_part") != F.col("b_part")) & early_enough())
    return met.select(F.col("a_item").alias("a"), F.col("b_item").alias("b")).distinct(), first


def tile_pairs(tiles: DataFrame) -> DataFrame:
    """a, b: items of different parts that can be similar, by their ranks in a common tile.

    Tiles are cut into bands of sizes, so that the larger of two similar sets is in the same band as the
    smaller or the next one. Their first common shingle comes early enough in both to leave 3/7 of their sizes' sum.
    """
    rows = tiles.withColumn("band", F.floor(F.log("size") / F.log(F.lit(BAND))))
    side = lambda frame, name: frame.select("shingle", "band", *[F.col(c).alias(f"{name}_{c}") for c in ("item", "part", "size", "rank")])
    small = rows.where("7 * rank <= size").withColumn("band", F.explode(F.array("band", F.col("band") + 1)))
    possible = (
        (F.col("a_part") != F.col("b_part"))
        & ((F.col("a_size") < F.col("b_size")) | ((F.col("a_size") == F.col("b_size")) & (F.col("a_item") < F.col("b_item"))))
        & early_enough()
    )
    pairs = side(small, "a").join(side(rows, "b"), ["shingle", "band"]).where(possible)
    return pairs.select(F.col("a_item").alias("a"), F.col("b_item").alias("b")).distinct()


def differing_bits() -> Column:
    """In how many bits the signatures of a and b differ. Each takes at least one shingle that only one of the sets has."""
    short = sum((F.bit_count(F.col(f"a_{s}").bitwiseXOR(F.col(f"b_{s}"))) for s in SIGNS), F.lit(0))
    each = F.zip_with("a_long", "b_long", lambda x, y: F.bit_count(x.bitwiseXOR(y)))
    both = F.size("a_long") == F.size("b_long")
    return F.when(both, F.greatest(short, F.aggregate(each, F.lit(0), lambda total, n: total + n))).otherwise(short)


def similar_pairs(pairs: DataFrame, items: DataFrame, closest: bool = False, spent: tuple[DataFrame, ...] = ()) -> DataFrame:
    """Those pairs (a, b) of ``items`` whose shingle sets have a Jaccard similarity of at least 0.75.

    With ``closest``, each a is only compared with the b whose signature is the most like its own.
    The tables ``spent``, which nothing but ``pairs`` reads, are removed before texts are moved.
    """
    side = lambda name, columns: items.select(F.col("item").alias(name), *[F.col(c).alias(f"{name}_{c}") for c in columns])
    total = F.col("a_size") + F.col("b_size")
    columns = ["size", *SIGNS, "long"]
    narrow = pairs.join(side("a", columns), "a").join(side("b", columns), "b").select(
        "a", "b", total.alias("total"), differing_bits().alias("differ"))
    # The overlap is (total - differ) / 2 at most and must be 3/7 of the total.
    narrow = narrow.where("7 * (total - differ) >= 6 * total")
    if closest:
        narrow = narrow.groupBy("a").agg(F.min(F.struct(F.col("differ") / F.col("total"), "b")).alias("best")).select("a", "best.b")
    # Written, so that the planner knows its size, and only texts of these pairs are moved.
    possible = written(narrow.select("a", "b"))
    discard(*spent)
    ends = possible.select("a").unionByName(possible.select(F.col("b").alias("a")))
    texts = flag_members(items.select("item", "packed"), ends, "item", "_chosen_").where("_chosen_")
    text = lambda name: texts.select(F.col("item").alias(name), F.col("packed").alias(f"{name}_packed"))
    whole = possible.join(text("a"), "a").join(text("b"), "b")

    def verify(batches):
        unpack = zstandard.ZstdDecompressor().decompress
        for batch in batches:
            lengths = [sum(map(zstandard.frame_content_size, pair)) for pair in zip(batch["a_packed"].to_pylist(), batch["b_packed"].to_pylist())]
            for i, j in slices(np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)]), SLICE):
                part = batch.slice(i, j - i)
                found = []
                for column in ("a_packed", "b_packed"):
                    data, offsets = flat(pa.array([unpack(x) for x in part[column].to_pylist()], pa.large_binary()))
                    found.append(shingle_sets(data, offsets))
                (va, da, na), (vb, db, nb) = found
                value, doc = np.concatenate([va, vb]), np.concatenate([da, db])
                order = np.lexsort((value, doc))
                value, doc = value[order], doc[order]
                both = np.bincount(doc[1:][(value[1:] == value[:-1]) & (doc[1:] == doc[:-1])], minlength=len(na))
                linked = pa.array(100 * both >= 75 * (na + nb - both))
                yield part.select(["a", "b"]).filter(linked)

    return whole.select("a", "b", "a_packed", "b_packed").mapInArrow(verify, "a long, b long")


def link_similar(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, n_shingles and component_id, the smallest ``key`` that a document reaches over links.

    Documents without words have no shingles and link with nothing. Documents with
    equal sets are one item in all comparisons. Each item is first compared with
    the closest of the items at the head of its tiles, which joins most groups of near
    copies; then tiles that still hold several groups are compared across these groups. Large
    groups of copies thus cost few comparisons, and no link is lost. ``key`` must be a number; rows without one
    form no groups.
    """

    def describe(data, offsets, columns):
        value, doc, size = shingle_sets(data, offsets)
        return [*columns, set_numbers(value, doc, size), size]

    def pack(data, offsets, _):
        value, doc, size = shingle_sets(data, offsets)
        press = zstandard.ZstdCompressor(3).compress
        packed = [press(data[a:b].tobytes()) for a, b in zip(offsets, offsets[1:])]
        signs = signatures(value, doc, len(size)).T.copy()
        return [set_numbers(value, doc, size), size, *signs, long_signatures(value, doc, size), pa.array(packed, pa.binary())]

    def texts_of(ids: DataFrame) -> DataFrame:
        return flag_members(docs.select(F.col(key).alias("id"), text), ids, "id", "_chosen_").where("_chosen_").select(text)

    members = written(_each_slice(docs.select(F.col(key).cast("long").alias("id"), text), describe, "id long, item long, size long"))
    one = written(members.where("size > 0").groupBy("item").agg(F.min("id").alias("id")))
    texts = texts_of(one.select("id"))
    tiles = written(meeting_points(texts, crowded_cells(texts)))

    schema = ", ".join(["item long, size long", *[f"{s} long" for s in SIGNS], "long array<long>", "packed binary"])
    chosen = one.join(tiles.select("item").distinct(), "item", "left_semi").select("id")
    items = written(_each_slice(texts_of(chosen), pack, schema).dropDuplicates(["item"]))
    discard(one)

    links, open_tiles = None, tiles.withColumn("part", F.col("item"))
    for seed in range(PIVOT_ROUNDS + 1):
        last = seed == PIVOT_ROUNDS
        pairs, *spent = (tile_pairs(open_tiles), open_tiles, tiles) if last else pivot_pairs(open_tiles, seed)
        found = similar_pairs(pairs, items, closest=not last, spent=tuple(spent))
        before, links = links, written(found if links is None else links.unionByName(found))
        discard(*([before] if before else []))
        groups = components(links)  # whole groups, as all pairs across the parts of an unfinished one would be compared
        if not last:
            placed = tiles.join(groups, tiles["item"] == groups["node"], "left").select(
                "shingle", "item", "size", "rank", "met", F.coalesce("component", "item").alias("part"))
            mixed = placed.groupBy("shingle").agg(F.min("part").alias("p"), F.max("part").alias("q")).where("p <> q").select("shingle")
            before, open_tiles = open_tiles, written(placed.join(mixed, "shingle", "left_semi"))
            if seed:
                discard(before)
    discard(items)

    parts = members.join(groups, members["item"] == groups["node"], "left").select(
        "id", "size", F.when(F.col("size") > 0, F.coalesce("component", "item")).alias("part"))
    least = parts.where("part IS NOT NULL").groupBy("part").agg(F.min("id").alias("least"))
    return parts.join(least, "part", "left").select(
        F.col("id").alias(key), F.col("size").alias("n_shingles"), F.coalesce("least", "id").alias("component_id"))
