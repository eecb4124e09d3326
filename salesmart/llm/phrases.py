"""Fixed phrases of each language: words that stand together far more often than apart.

Phrases are counted by Rabin-Karp fingerprints, which numpy takes from prefix polynomials over the words' hashes. Longer
phrases are counted only where both phrases of one word less are frequent. Each count carries a pointer to one occurrence, a
document and a word in it; the text of a phrase is built once, from there, and only if the phrase is frequent.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.llm.columns import lists, pieces
from salesmart.llm.shards import new_folder, shuffles_released
from salesmart.llm.words import find_words, window_hashes, word_hashes
from salesmart.plans.storage import delete_own_folder

#: Phrases don't pass these characters.
ENDS = b".,;:!?\n\x0b\x0c\r"
_ENDS = np.zeros(256, bool)
_ENDS[list(ENDS)] = True
_IN_WORD = ~_ENDS
_IN_WORD[[9, 32]] = False

#: Bits of the filters that tasks hold: 8 MB, whatever the size of the data. Fuller filters let more rare phrases
#: through to the counts; they never lose one.
FILTER_BITS = 26
#: Parts into which a language's phrases are dealt for the first ranking.
PARTS = 64
_SECOND_BASE = 0xA0761D6478BD642F
_KEY = ["phrase", "check"]
_PARTS = "array<struct<phrase long, check int>>"


def find_phrases(documents: DataFrame, id: str = "doc_id", text: str = "text", lang: str = "lang", least: int = 10,
                 longest: int = 3, top: int = 2000) -> DataFrame:
    """The `top` phrases of each language, of two to `longest` words that occur at least `least` times.

    ASCII letters count as lower case. A null language is `und`; null texts have no words. Occurrences may overlap, but don't
    pass the characters of `ENDS`. Columns: `lang`, `rank` from 1, `phrase` (joined by single spaces), `a` (its occurrences), `l` and `r` (those
    of its two parts), `n` (words of the language) and `score`, a * a / (l * r) in whole millionths.

    Each phrase is cut where its score is lowest, and as early as possible. A phrase doesn't count if it lies inside a longer one that has
    at least half as many occurrences. Ties in score go to the more frequent phrase, then to the one that is first in byte order.

    Phrases are told apart by 96-bit fingerprints, which are checked against the text that a phrase is built from. Rows with equal ids,
    or none, are different documents unless they also have equal texts. The result is written to the session's shared folder.
    """
    with shuffles_released(documents.sparkSession):
        return _found(documents, id, text, lang, least, longest, top)


def _found(documents: DataFrame, id: str, text: str, lang: str, least: int, longest: int, top: int) -> DataFrame:
    spark, folder = documents.sparkSession, new_folder(documents.sparkSession, "phrases")
    texts = documents.select(F.coalesce(F.col(text), F.lit("")).alias("text"), F.coalesce(F.col(lang), F.lit("und")).alias("lang"),
                             F.xxhash64(id, lang, text).alias("doc"))

    counted, frequent = [], None
    for size in range(1, longest + 1):
        found = texts.mapInArrow(_counter(size, frequent), "phrase long, check int, seen long, doc long, place int")
        # Document and place are of the same row.
        found = found.repartition(*_KEY).groupBy(*_KEY).agg(
            F.sum("seen").alias("seen"), F.first("doc").alias("doc"), F.first("place").alias("place")).where(F.col("seen") >= least)
        found.withColumn("size", F.lit(size)).write.parquet(f"{folder}/counted/{size}")
        counted.append(spark.read.parquet(f"{folder}/counted/{size}"))
        frequent = _filter(counted[-1])
    seen = spark.read.parquet(*(f"{folder}/counted/{size}" for size in range(1, longest + 1)))

    wanted = seen.where("size > 1").select(*_KEY, "doc", F.col("seen").alias("a"), (F.col("place").cast("long") * (longest + 1) + F.col("size")).alias("run"))
    standing = texts.join(wanted.groupBy("doc").agg(F.collect_list("run").alias("wanted")), "doc")
    built = standing.select("text", "lang", "doc", "wanted").mapInArrow(
        _builder(longest), f"phrase long, check int, lang string, words string, heads {_PARTS}, tails {_PARTS}, inside {_PARTS}")
    built = built.dropDuplicates(_KEY).join(wanted.drop("doc", "run"), _KEY)
    built.write.parquet(f"{folder}/built")
    built = spark.read.parquet(f"{folder}/built")

    scored = _scored(built, seen).join(_covered(built), _KEY, "left_anti")
    n_words = texts.groupBy("lang").agg(F.sum(_n_words(F.col("text"))).alias("n"))
    best = [F.desc("score"), F.desc("a"), "words"]
    part = F.pmod("phrase", F.lit(PARTS))
    for group in (["lang", part], ["lang"]):
        scored = scored.withColumn("rank", F.row_number().over(Window.partitionBy(*group).orderBy(*best))).where(F.col("rank") <= top)
    result = scored.join(n_words, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), F.col("words").alias("phrase"), "a", "l", "r", "n", "score")
    result.write.parquet(f"{folder}/result")
    for part_folder in ("counted", "built"):
        delete_own_folder(spark, f"{folder}/{part_folder}")
    return spark.read.schema(result.schema).parquet(f"{folder}/result")


def _n_words(text) -> Column:
    return F.regexp_count(text, F.lit(r"[^\x20\x09.,;:!?\x0A-\x0D]++"))


class _Slice:
    """Words of a slice of the documents, and the fingerprints of all runs of them."""

    def __init__(self, batch: pa.RecordBatch):
        self.words = find_words(batch.column(0), _IN_WORD, lower=True)
        self.text_of = self.words.text_of
        #: Runs whose first and last words have equal numbers here don't pass a text or one of `ENDS`.
        self.stretch = np.searchsorted(np.flatnonzero(_ENDS[self.words.data]), self.words.start) + self.text_of
        self.langs = batch.column(1).dictionary_encode()
        by_lang = np.array([int.from_bytes(blake2b(x.encode(), digest_size=8).digest()) for x in self.langs.dictionary.to_pylist()], np.uint64)
        self.docs = batch.column(2).to_numpy().view(np.uint64)
        self.hashes = word_hashes(self.words)
        if len(self.hashes):
            self.hashes = self.hashes + by_lang[self.langs.indices.to_numpy()][self.text_of]

    def phrases(self, size: int) -> np.ndarray:
        return window_hashes(self.hashes, size)

    def checks(self, size: int) -> np.ndarray:
        return (window_hashes(self.hashes, size, _SECOND_BASE) >> np.uint64(32)).astype(np.uint32).view(np.int32)

    def whole(self, size: int) -> np.ndarray:
        """Which runs are phrases."""
        return self.stretch[: max(len(self.stretch) - size + 1, 0)] == self.stretch[size - 1 :]


def _counter(size: int, frequent: Broadcast | None):
    """Counts the phrases of a size whose two shorter ones may be frequent, each with a document that holds it and the word there at which it begins.

    Each slice of the text sends one row for a phrase. Few of them recur in a task's other slices, so they aren't added up before the shuffle.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, 0):
            part = _Slice(batch)
            whole = part.whole(size)
            if frequent:
                shorter = _held(frequent.value, part.phrases(size - 1))
                whole &= shorter[: len(whole)] & shorter[1 : len(whole) + 1]
            at = np.flatnonzero(whole)
            phrases, first, seen = np.unique(part.phrases(size)[at], return_index=True, return_counts=True)
            at = at[first]
            yield pa.RecordBatch.from_arrays(
                [pa.array(phrases.view(np.int64)), pa.array(part.checks(size)[at]), pa.array(seen, pa.int64()),
                 pa.array(part.docs[part.text_of[at]].view(np.int64)), pa.array((at - part.words.first[part.text_of[at]]).astype(np.int32))],
                names=[*_KEY, "seen", "doc", "place"])

    return count


def _builder(longest: int):
    """Builds the text of each document's wanted phrases, with the keys of all phrases inside them.

    A wanted phrase is given by its first word's place in the document, times `longest + 1`, plus its size.
    """
    names = [*_KEY, "lang", "words", "heads", "tails", "inside"]

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, 0):
            part = _Slice(batch)
            owner = np.repeat(np.arange(len(batch)), batch.column(3).value_lengths().to_numpy())
            place, sizes = np.divmod(batch.column(3).flatten().to_numpy(), longest + 1)
            begins = part.words.first[owner] + place
            phrases = {size: part.phrases(size) for size in range(1, longest + 1)}
            checks = {size: part.checks(size) for size in range(1, longest + 1)}

            def keys(places: list[tuple[int, np.ndarray]], rows: int) -> pa.ListArray:
                """For each row, the keys of the runs of the given sizes that begin at the given words."""
                taken = [np.stack([table[size][at] for size, at in places], 1).reshape(-1) if places else np.zeros(0, kind)
                         for table, kind in ((phrases, np.uint64), (checks, np.int32))]
                both = pa.StructArray.from_arrays([pa.array(taken[0].view(np.int64)), pa.array(taken[1])], names=_KEY)
                return lists(both, np.full(rows, len(places)))

            for size in range(2, longest + 1):
                at = begins[sizes == size]
                text = part.words.data.tobytes()
                bounds = np.stack([x[at + i] for i in range(size) for x in (part.words.start, part.words.end)], 1).tolist()
                texts = [b" ".join(text[b[i] : b[i + 1]] for i in range(0, 2 * size, 2)).decode(errors="replace") for b in bounds]
                cuts = range(1, size)
                inside = [(n, at + i) for n in range(2, size) for i in range(size - n + 1)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(phrases[size][at].view(np.int64)), pa.array(checks[size][at]),
                     batch.column(1).take(pa.array(part.text_of[at])), pa.array(texts, pa.string()), keys([(k, at) for k in cuts], len(at)),
                     keys([(size - k, at + k) for k in cuts], len(at)), keys(inside, len(at))], names=names)

    return build


def _filter(counted: DataFrame) -> Broadcast:
    """A bit for the first `FILTER_BITS` bits of each phrase's fingerprint, so that tasks can leave out most others."""
    bit = counted.select(F.shiftrightunsigned("phrase", 64 - FILTER_BITS).alias("bit"))
    cells = bit.groupBy(F.shiftright("bit", 6).alias("cell")).agg(F.bit_or(F.expr("shiftleft(1L, int(bit & 63))")).alias("bits")).toArrow()
    bits = np.zeros(1 << FILTER_BITS - 6, np.uint64)
    bits[cells["cell"].to_numpy()] = cells["bits"].to_numpy().view(np.uint64)
    return counted.sparkSession.sparkContext.broadcast(bits)


def _held(bits: np.ndarray, values: np.ndarray) -> np.ndarray:
    bit = values >> np.uint64(58 - (len(bits) - 1).bit_length())
    return (bits[bit >> np.uint64(6)] >> (bit & np.uint64(63)) & np.uint64(1)).astype(bool)


def _scored(built: DataFrame, seen: DataFrame) -> DataFrame:
    """Each phrase with `l`, `r` and `score` of its lowest cut."""
    cuts = built.select(*_KEY, "lang", "words", "a", F.posexplode(F.arrays_zip("heads", "tails")).alias("cut", "parts"))
    for side, count in (("heads", "l"), ("tails", "r")):
        counts = seen.select(F.col("phrase").alias("p"), F.col("check").alias("c"), F.col("seen").alias(count))
        part = F.col("parts")[side]
        cuts = cuts.join(counts, (part["phrase"] == F.col("p")) & (part["check"] == F.col("c"))).drop("p", "c")
    a, l, r = ("cast({} as decimal(13,0))".format(x) for x in "alr")
    score = F.expr(f"(cast(1000000 as decimal(7,0)) * ({a} * {a})) div ({l} * {r})")
    lowest = cuts.withColumn("score", score).groupBy(*_KEY).agg(F.min(F.struct("score", "cut", "l", "r", "lang", "words", "a")).alias("low"))
    return lowest.select(*_KEY, "low.lang", "low.words", "low.a", "low.l", "low.r", "low.score")


def _covered(built: DataFrame) -> DataFrame:
    """The phrases inside a longer one that occurs at least half as often."""
    longer = built.select("a", F.explode("inside").alias("part")).groupBy("part").agg(F.max("a").alias("longer"))
    longer = longer.select("part.phrase", "part.check", "longer")
    return built.select(*_KEY, "a").join(longer, _KEY).where(100 * F.col("longer") >= 50 * F.col("a")).select(*_KEY)
