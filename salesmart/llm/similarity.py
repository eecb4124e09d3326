"""Groups of documents that share most of their word shingles.

The join is exact. Each set's shingles are put in one order, frequent ones last, and two
similar sets must share one of the first few; only those are listed by shingle. Sets are then
joined in two steps that use how they relate to each other: a set is first compared with the
most central set among those it meets, and its membership of that set's group answers for all pairs within the
group. Of the remaining pairs, blocks of the lists are skipped by group, by set size and by how many of the first shingles
two sets share, and the rest is verified on whole sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.llm.columns import lists, pieces
from salesmart.llm.shards import new_folder, shuffles_released
from salesmart.llm.words import find_words, window_hashes, window_starts, word_hashes
from salesmart.plans.storage import checkpoint_dir

SHINGLE = 5
#: Least percentage of the union that two sets share to be linked.
PERCENT = 80
#: Occurrences from which on a shingle counts as frequent, and how many of the most frequent are told apart.
FREQUENT, MOST_FREQUENT = 100, 500_000
#: Times that a set which isn't yet in the main group of its lists is compared with one more member of it.
TURNS = 2
#: Bits by which documents are picked when read again.
ID_BITS = 1 << 23
_LATER = np.uint64(1 << 63)


def similar_groups(documents: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """For each document: its id, `n_shingles`, and `component_id`, the smallest id it is linked with directly or through others.

    A document's set holds its distinct runs of five words, without ASCII case; a text of fewer words is one shingle.
    Two documents link when they share at least 80 % of the union of their sets. Texts without words have an
    empty set and link with nothing. A document with a null id has a null component and links with nothing.

    Sets are told apart by 64-bit fingerprints. Only the order of the shingles, never a result,
    depends on which of them are known to be frequent.
    """
    with shuffles_released(documents.sparkSession):
        sets, groups = _sets_and_groups(documents.select(F.col(id).cast("long").alias("id"), F.col(text).alias("text")))
    labelled = sets.select("id", "set", "n").join(groups, "set", "left").withColumn("group", F.coalesce("group", "set"))
    smallest = labelled.where("n > 0").groupBy("group").agg(F.min("id").alias("smallest"))
    return labelled.join(smallest, "group", "left").select(
        F.col("id").alias(id), F.col("n").alias("n_shingles"),
        F.when((F.col("n") > 0) & F.col("id").isNotNull(), F.col("smallest")).otherwise(F.col("id")).alias("component_id"))


def _sets_and_groups(source: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Every document's set, and the group of each set that is linked with another."""
    spark = source.sparkSession
    folder = new_folder(spark, "similar-groups")
    frequent = spark.sparkContext.broadcast(_frequent_shingles(source))
    sets = _stored(source.mapInArrow(
        lambda batches: _sets(batches, frequent.value),
        "id long, set long, n long, shingles array<long>"), folder, "sets")

    listed = _stored(_shared_lists(sets.where("id is not null")), folder, "lists")
    hubs = _stored(_central_neighbours(listed), folder, "hubs")
    near = _linked(hubs, _whole_sets(source, sets, hubs, frequent)).checkpoint()
    for turn in range(TURNS):
        hubs = _stored(_other_neighbours(listed, near, turn), folder, f"hubs-{turn}")
        near = near.unionByName(_linked(hubs, _whole_sets(source, sets, hubs, frequent))).checkpoint()
    met = _stored(_pairs_between_groups(listed, near), folder, "met")
    between = _stored(_sharing_enough(met, listed), folder, "between")
    further = _linked(between, _whole_sets(source, sets, between, frequent))
    return sets, connected(near.unionByName(further))


def one_of_each_group(documents: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents without those that have a similar one with a smaller id; of repeated rows one stays. Rows without id stay."""
    groups = similar_groups(documents, id, text)
    first = groups.where(F.col(id) == F.col("component_id")).select(id).distinct()
    kept = documents.where(F.col(id).isNotNull()).join(first, id, "left_semi")
    kept = kept.withColumn("_text_hash", F.xxhash64(text)).dropDuplicates([id, "_text_hash"]).drop("_text_hash")
    return kept.select(documents.columns).unionByName(documents.where(F.col(id).isNull()))


def _stored(frame: DataFrame, folder: str, name: str) -> DataFrame:
    frame.write.parquet(f"{folder}/{name}")
    return frame.sparkSession.read.schema(frame.schema).parquet(f"{folder}/{name}")


def _shingles(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of all shingles, and the text that each is in."""
    words = find_words(column, lower=True)
    hashes = word_hashes(words)
    starts = window_starts(words, SHINGLE)
    values, owners = [window_hashes(hashes, SHINGLE)[starts] if len(starts) else hashes[:0]], [words.text_of[starts]]
    for n in range(1, SHINGLE):
        short = np.flatnonzero(words.count == n)
        if len(short):
            values.append(window_hashes(hashes, n)[words.first[short]])
            owners.append(short)
    return np.concatenate(values), np.concatenate(owners)


def _frequent_shingles(documents: DataFrame) -> np.ndarray:
    """Sorted fingerprints of the most frequent shingles, from those that recur within the texts a task reads at once."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, 0):
            values, counts = np.unique(_shingles(piece.column(0))[0], return_counts=True)
            often = counts > 2
            yield pa.RecordBatch.from_arrays(
                [pa.array(values[often].view(np.int64)), pa.array(counts[often])], names=["shingle", "seen"])

    counted = documents.select("text").mapInArrow(count, "shingle long, seen long").groupBy("shingle").agg(F.sum("seen").alias("seen"))
    top = counted.where(F.col("seen") >= FREQUENT).orderBy(F.desc("seen"), "shingle").limit(MOST_FREQUENT).select("shingle")
    return np.sort(top.toArrow().column(0).to_numpy().view(np.uint64))


def _sets(batches: Iterator[pa.RecordBatch], frequent: np.ndarray, whole: bool = False) -> Iterator[pa.RecordBatch]:
    """Each document's set: fingerprint, size, and its shingles in order, or the first of them.

    Of equal sets that a task meets, only the first brings its shingles.
    """
    met: set[int] = set()
    for piece in pieces(batches, 1):
        values, owners = _shingles(piece.column(1))
        common = np.zeros(len(values), bool)
        if len(frequent):
            common = frequent[np.minimum(np.searchsorted(frequent, values), len(frequent) - 1)] == values
        # As signed numbers, those with the highest bit come first.
        keys = ((values >> np.uint64(1)) | np.where(common, np.uint64(0), _LATER)).view(np.int64)
        order = np.lexsort((keys, owners))
        keys, owners = keys[order], owners[order]
        distinct = np.r_[True, (keys[1:] != keys[:-1]) | (owners[1:] != owners[:-1])][: len(keys)]
        keys, owners = keys[distinct], owners[distinct]
        n = np.bincount(owners, minlength=len(piece))
        mixed = keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
        sums = np.r_[np.uint64(0), np.cumsum(mixed ^ (mixed >> np.uint64(32)), dtype=np.uint64)]
        ends = np.cumsum(n)
        name = (sums[ends] - sums[ends - n]).view(np.int64)
        named = piece.column(0).is_valid().to_pylist()
        fresh = np.array([whole or v and x not in met and not met.add(x) for x, v in zip(name.tolist(), named)], bool)
        taken = np.where(fresh, n if whole else np.where(n > 3, n - -(-n * PERCENT // 100) + 1, 0), 0)
        place = np.arange(len(keys)) - np.repeat(ends - n, n)
        first = keys[place < np.repeat(taken, n)]
        yield pa.RecordBatch.from_arrays(
            [piece.column(0), pa.array(name), pa.array(n), lists(pa.array(first), taken)], names=["id", "set", "n", "shingles"])


def _shared_lists(sets: DataFrame) -> DataFrame:
    """Sets by first shingle, for shingles that at least two different sets list.

    Columns: `shingle`, `set`, `n`, how many of the set's shingles are `left` from this one on, and the list's `size`.
    """
    together = Window.partitionBy("shingle")
    posted = sets.select("set", "n", F.posexplode("shingles").alias("place", "shingle"))
    return (posted.withColumns({"low": F.min("set").over(together), "high": F.max("set").over(together)}).where("low < high")
            .groupBy("shingle", "set").agg(F.first("n").alias("n"), F.first(F.col("n") - F.col("place")).alias("left"))
            .withColumn("size", F.count(F.lit(1)).over(together)))


def _central_neighbours(listed: DataFrame) -> DataFrame:
    """For each set the one to compare it with first: that which leads most of its lists. The set that shares most leads a list."""
    together = Window.partitionBy("shingle")
    weight = listed.groupBy("set").agg(F.sum("size").alias("weight"))
    led = listed.join(weight, "set").withColumn("hub", F.max(F.struct("weight", "set")).over(together)["set"])
    return _most_met(led.where("hub <> set"), listed)


def _other_neighbours(listed: DataFrame, near: DataFrame, turn: int) -> DataFrame:
    """For each set outside the main group of a list, a member of such a group to compare it with; another one in each turn."""
    member = F.when(F.col("group") == F.col("main"), F.struct(F.xxhash64("set", F.lit(turn)).alias("draw"), "set"))
    led = _lists_between_groups(listed, near).withColumn("hub", F.max(member).over(Window.partitionBy("shingle"))["set"])
    return _most_met(led.where("group <> main"), listed)


def _most_met(led: DataFrame, listed: DataFrame) -> DataFrame:
    """Each set of some lists with the `hub` that leads most of them, where the two may link."""
    votes = led.groupBy("set", "hub").agg(F.count(F.lit(1)).alias("votes"))
    best = votes.groupBy("set").agg(F.max(F.struct("votes", "hub")).alias("best"))
    pairs = best.select(F.col("set").alias("a"), F.col("best.hub").alias("b"))
    one, two = listed.select("shingle", F.col("set").alias("a"), "n"), listed.select("shingle", F.col("set").alias("b"), F.col("n").alias("m"))
    return _may_link(pairs.join(one, "a").join(two, ["shingle", "b"]).where(_sizes_fit(F.col("n"), F.col("m"))))


def _may_link(shared: DataFrame) -> DataFrame:
    """Pairs `a`, `b` that may still link, from a row for each listed shingle that they share; `n` and `m` are their sizes."""
    return _can_reach(shared.groupBy("a", "b").agg(F.count(F.lit(1)).alias("met"), F.first("n").alias("n"), F.first("m").alias("m")))


def _can_reach(met: DataFrame) -> DataFrame:
    """Of pairs that share `met` of their listed shingles, those that can share enough in all.

    Of the set whose listed shingles end first, all that the other one shares are among these; the rest
    of its shingles is the most that can still be shared.
    """
    most = F.col("met") + F.ceil(F.greatest("n", "m") * PERCENT / 100) - 1
    return met.where((100 + PERCENT) * most >= PERCENT * (F.col("n") + F.col("m"))).select("a", "b")


def _whole_sets(documents: DataFrame, sets: DataFrame, pairs: DataFrame, frequent) -> DataFrame:
    """All shingles of the sets in some pairs: `set`, `n`, `shingles`.

    They are made anew from one document each. A bit for every remainder of the wanted ids lets tasks
    leave out most other documents as they read; a join then leaves out the rest.
    """
    wanted = pairs.select(F.col("a").alias("set")).unionByName(pairs.select(F.col("b").alias("set"))).distinct()
    members = sets.select("id", "set").join(wanted, "set", "left_semi").groupBy("set").agg(F.min("id").alias("id"))
    bits = np.zeros(ID_BITS, bool)
    bits[members.select(F.pmod("id", F.lit(ID_BITS)).cast("int").alias("bit")).distinct().toArrow().column(0).to_numpy()] = True
    shared = documents.sparkSession.sparkContext.broadcast(np.packbits(bits))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = np.unpackbits(shared.value).view(bool)
        chosen = (b.filter(pa.array(bits[b.column(0).to_numpy() % ID_BITS])) for b in batches)
        yield from _sets(chosen, frequent.value, whole=True)

    read_again = documents.where("id is not null").mapInArrow(read, "id long, set long, n long, shingles array<long>")
    return read_again.join(members, ["id", "set"], "left_semi").select("set", "n", "shingles")


def _sizes_fit(n: Column, m: Column) -> Column:
    return 100 * F.least(n, m) >= PERCENT * F.greatest(n, m)


def _lists_between_groups(listed: DataFrame, near: DataFrame) -> DataFrame:
    """The lists that sets of more than one group share, with each set's `group` and the list's largest, `main`.

    Sets with the same group are connected by `near`; those of different ones may be.
    """
    hub = near.groupBy(F.col("a").alias("set")).agg(F.min("b").alias("group"))
    second = hub.select(F.col("set").alias("group"), F.col("group").alias("further"))
    known = hub.join(second, "group", "left").select("set", F.coalesce("further", "group").alias("group"))
    together = Window.partitionBy("shingle")
    return (listed.join(known, "set", "left").withColumn("group", F.coalesce("group", "set"))
            .withColumns({"low": F.min("group").over(together), "high": F.max("group").over(together)}).where("low < high")
            .withColumn("part", F.count(F.lit(1)).over(Window.partitionBy("shingle", "group")))
            .withColumn("main", F.max(F.struct("part", "group")).over(together)["group"])
            .select("shingle", "set", "n", "left", "group", "main"))


def _pairs_between_groups(listed: DataFrame, near: DataFrame) -> DataFrame:
    """Pairs that meet in a list and that `near` doesn't already join.

    Two sets share nothing before the first shingle that both list, so enough of either must be left from there
    on. Blocks of the lists that stand too late for that are skipped; a similar pair always keeps its first row.
    """
    grouped = _lists_between_groups(listed, near)
    outside = grouped.where("group <> main").alias("x")
    enough = (100 + PERCENT) * F.least("x.left", "y.left") >= PERCENT * (F.col("x.n") + F.col("y.n"))
    pairs = outside.join(grouped.alias("y"), (
        (F.col("x.shingle") == F.col("y.shingle")) & (F.col("x.group") != F.col("y.group")) & enough
        & ((F.col("y.group") == F.col("y.main")) | (F.col("x.set") < F.col("y.set"))) & _sizes_fit(F.col("x.n"), F.col("y.n"))))
    return pairs.select(F.greatest("x.set", "y.set").alias("a"), F.least("x.set", "y.set").alias("b")).distinct()


def _sharing_enough(pairs: DataFrame, listed: DataFrame) -> DataFrame:
    """Those pairs that may still link by all the listed shingles that they share. Shingles that only one set lists aren't looked at."""
    first = listed.groupBy("set").agg(F.first("n").alias("n"), F.collect_list("shingle").alias("shingles"))
    both = (pairs.join(first.select(F.col("set").alias("a"), "n", F.col("shingles").alias("one")), "a")
            .join(first.select(F.col("set").alias("b"), F.col("n").alias("m"), F.col("shingles").alias("two")), "b"))
    return _can_reach(both.select("a", "b", F.size(F.array_intersect("one", "two")).alias("met"), "n", "m"))


def _linked(pairs: DataFrame, whole: DataFrame) -> DataFrame:
    """Those pairs whose sets share enough."""
    one = whole.select(F.col("set").alias("a"), F.col("n").alias("n"), F.col("shingles").alias("left"))
    two = whole.select(F.col("set").alias("b"), F.col("n").alias("m"), F.col("shingles").alias("right"))
    both = F.size(F.array_intersect("left", "right"))
    return (pairs.join(one, "a").join(two, "b").where(_sizes_fit(F.col("n"), F.col("m"))).withColumn("both", both)
            .where(100 * F.col("both") >= PERCENT * (F.col("n") + F.col("m") - F.col("both"))).select("a", "b"))


def connected(links: DataFrame) -> DataFrame:
    """For each linked node (`set`) the smallest node of its component (`group`).

    In turns, every node hands its larger neighbours, then its smaller ones, to the smallest it knows, until
    each component is a star. Each turn is kept in the session's shared checkpoint folder.
    """
    checkpoint_dir(links.sparkSession)
    edges, before = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint(), None
    while True:
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("a").alias("set"), F.col("b").alias("group")).unionByName(
                edges.select(F.col("b").alias("set"), F.col("b").alias("group"))).distinct()
        before = now
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        down = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = down.groupBy("a").agg(F.min("b").alias("least"))
        across = down.join(least, "a").where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        edges = across.unionByName(least.select("a", F.col("least").alias("b"))).distinct().checkpoint()
