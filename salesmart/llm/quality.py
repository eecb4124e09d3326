"""Finding documents of poor quality by rules on their statistics, and by how odd those statistics are together."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.llm.columns import add_columns
from salesmart.llm.shards import new_folder
from salesmart.llm.words import covered, find_words, per_text, text_bytes, window_hashes, window_starts, word_hashes
from salesmart.plans.storage import delete_own_folder

REPEAT_WINDOW = 8
SYMBOLS = b"#*$%&|<>"
STATISTICS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, traits array<float>"
TREES = 100
ROWS_PER_TREE = 256
#: Good documents lost weigh so many times as much as bad ones kept.
GOOD_WEIGHT = 4
#: Decimal places of the anomalies between which the threshold is sought.
PLACES = 5


def rule_statistics(documents: DataFrame, text: str = "text") -> DataFrame:
    """Add the counts that the rules look at; words are runs of anything but ASCII white space.

    `word_chars`: characters in words. `n_symbols`: characters out of `#*$%&|<>`. `n_dup_lines`: lines with a word that
    equal an earlier line. `n_repeat_words`: words within eight-word passages that the text holds more than
    once. `traits`: shares derived from these and from letter case, digits and distinct words, for the
    forest. Null texts count as empty: all zero.
    """
    return add_columns(documents, STATISTICS, _statistics, text)


def _statistics(column: pa.Array) -> list:
    words = find_words(column)
    data, bounds = text_bytes(column)
    hashes = word_hashes(words)
    owner = words.text_of

    def count(table: np.ndarray) -> np.ndarray:
        return np.diff(np.r_[0, np.cumsum(table[data], dtype=np.int64)][bounds])

    def bytes_in(chosen: bytes) -> np.ndarray:
        table = np.zeros(256, bool)
        table[list(chosen)] = True
        return count(table)

    begins_character = (np.arange(256) & 0xC0) != 0x80
    begins_character[[9, 10, 11, 12, 13, 32]] = False
    chars, symbols = count(begins_character), bytes_in(SYMBOLS)
    starts = window_starts(words, REPEAT_WINDOW)
    passages = window_hashes(hashes, REPEAT_WINDOW)[starts] if len(starts) else np.zeros(0, np.uint64)
    repeated = covered(starts[_met(owner[starts], passages, first_too=True)], REPEAT_WINDOW, len(hashes))
    repeat_words = per_text(words, repeated)
    distinct = words.count - per_text(words, _met(owner, hashes, first_too=False))
    lines = [_equal_lines(x) if b"\n" in x else 0 for x in _contents(data, bounds)]
    n = np.maximum(words.count, 1)
    traits = np.stack([
        chars / n, symbols / np.maximum(chars, 1), bytes_in(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ") / np.maximum(chars, 1),
        bytes_in(b"0123456789") / np.maximum(chars, 1), bytes_in(b"!?") / np.maximum(chars, 1),
        np.array(lines) / n, repeat_words / n, distinct / np.sqrt(n) / np.sqrt(np.maximum(distinct, 1)),
    ], axis=1).astype(np.float32)
    table = pa.FixedSizeListArray.from_arrays(pa.array(traits.ravel()), traits.shape[1]).cast(pa.list_(pa.float32()))
    return [words.count, chars, symbols, pa.array(lines, pa.int64()), repeat_words, table]


def _contents(data: np.ndarray, bounds: np.ndarray) -> list[bytes]:
    whole = data.tobytes()
    return [whole[a:b] for a, b in zip(bounds, bounds[1:])]


def _equal_lines(text: bytes) -> int:
    lines = [x for x in text.split(b"\n") if x.strip()]
    return len(lines) - len(set(lines))


def _met(owner: np.ndarray, values: np.ndarray, first_too: bool) -> np.ndarray:
    """Which values their owner holds more than once; with `first_too` false, all but one of each."""
    order = np.lexsort((values, owner))
    same = (owner[order][1:] == owner[order][:-1]) & (values[order][1:] == values[order][:-1])
    met = np.zeros(len(values), bool)
    met[order[1:][same]] = True
    if first_too:
        met[order[:-1][same]] = True
    return met


def fails_rules() -> Column:
    """Fewer than 20 words, or over 30 % of the words in repeated passages."""
    return (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))


@dataclass
class Forest:
    """Isolation forest: trees that split a few rows at random until each stands alone. Odd rows do so early."""

    feature: np.ndarray
    value: np.ndarray
    depth: np.ndarray
    scale: float

    @classmethod
    def fit(cls, rows: np.ndarray, trees: int = TREES, per_tree: int = ROWS_PER_TREE, seed: int = 11) -> "Forest":
        random = np.random.default_rng(seed)
        per_tree = min(per_tree, len(rows))
        height = max(1, int(np.ceil(np.log2(max(2, per_tree)))))
        nodes = 2 ** (height + 1) - 1
        feature, value = np.zeros((trees, nodes), np.int8), np.full((trees, nodes), np.inf, np.float32)
        depth = np.zeros((trees, nodes), np.float32)
        for t in range(trees):
            held = {0: rows[random.choice(len(rows), per_tree, replace=False)]}
            for node in range(nodes):
                own = held.pop(node, None)
                if own is None:
                    continue
                level = (node + 1).bit_length() - 1
                spread = np.flatnonzero(own.min(axis=0) < own.max(axis=0)) if len(own) > 1 else []
                if level == height or not len(spread):
                    # Rows in a leaf go down the left-most path below it.
                    low = node
                    while low < nodes:
                        depth[t, low] = level + _mean_path(len(own))
                        low = 2 * low + 1
                    continue
                f = random.choice(spread)
                cut = random.uniform(own[:, f].min(), own[:, f].max())
                feature[t, node], value[t, node] = f, cut
                held[2 * node + 1], held[2 * node + 2] = own[own[:, f] <= cut], own[own[:, f] > cut]
        return cls(feature, value, depth, _mean_path(per_tree) or 1.0)

    def __call__(self, rows: np.ndarray) -> np.ndarray:
        """Anomaly of each row, from 0 to 1: two to the power of minus its mean path length over the usual one."""
        total = np.zeros(len(rows), np.float32)
        each = np.arange(len(rows))
        for feature, value, depth in zip(self.feature, self.value, self.depth):
            node = np.zeros(len(rows), np.int64)
            for _ in range((len(feature) + 1).bit_length() - 2):
                node = 2 * node + 1 + (rows[each, feature[node]] > value[node])
            total += depth[node]
        return 2.0 ** (-total / len(self.depth) / self.scale)


def _mean_path(n: int) -> float:
    """Mean depth at which a search in a random tree of n rows fails."""
    return 2 * (np.log(n - 1) + 0.5772156649) - 2 * (n - 1) / n if n > 2 else float(n == 2)


def best_threshold(anomaly: np.ndarray, good: np.ndarray, rows: np.ndarray | None = None) -> float:
    """The anomaly above which to reject: where the share of bad rows found most exceeds `GOOD_WEIGHT` times that of good rows lost.

    Each entry stands for one row, or for as many as `rows` says.
    """
    if good.all() or not good.any():
        return float("inf") if good.all() else 0.0
    rows = np.ones(len(good)) if rows is None else rows
    order = np.argsort(-anomaly, kind="stable")
    gain = np.cumsum((rows * np.where(good, -GOOD_WEIGHT / rows[good].sum(), 1 / rows[~good].sum()))[order])
    last = np.r_[anomaly[order][1:] != anomaly[order][:-1], True]
    best = int(np.argmax(np.where(last, gain, -np.inf)))
    if gain[best] <= 0:
        return float("inf")
    return float((anomaly[order][best] + anomaly[order][min(best + 1, len(order) - 1)]) / 2)


def fit(documents: DataFrame, labels: DataFrame, id: str = "doc_id", text: str = "text", label: str = "quality") -> tuple[Forest | None, float]:
    """Forest and threshold from all labelled documents.

    Each tree of an isolation forest splits a few rows only; they are drawn from all labelled documents, by the hashes of their ids. The
    threshold weighs every labelled document. Without any there is no forest, and nothing is rejected by it.
    """
    spark = documents.sparkSession
    known = labels.where(F.col(id).isNotNull() & F.col(label).isNotNull()).groupBy(id).agg(F.min(label).alias("_label"))
    folder = new_folder(spark, "quality-traits")
    try:
        rule_statistics(documents.select(id, text), text).select(id, "traits").join(known, id).write.parquet(folder)
        labelled = spark.read.parquet(folder)
        drawn = labelled.orderBy(F.xxhash64(id), id, "traits").limit(TREES * ROWS_PER_TREE).orderBy(id, "traits").select("traits").toArrow()
        if not drawn.num_rows:
            return None, float("inf")
        forest = Forest.fit(np.stack(drawn.column(0).to_numpy()))
        counted = (labelled.groupBy(F.round(_anomaly(labelled, forest), PLACES).alias("anomaly"), (F.col("_label") == 1).alias("good"))
                   .agg(F.count(F.lit(1)).alias("rows")).orderBy("anomaly", "good").toArrow())
    finally:
        delete_own_folder(spark, folder)
    return forest, best_threshold(*(counted.column(name).to_numpy() for name in ("anomaly", "good", "rows")))


def _anomaly(measured: DataFrame, forest: Forest) -> Column:
    shared = measured.sparkSession.sparkContext.broadcast(forest)

    @F.pandas_udf("double")
    def anomaly(traits):
        return type(traits)(shared.value(np.stack(traits)).astype(float), index=traits.index)

    return anomaly("traits")


def judge(measured: DataFrame, forest: Forest | None, threshold: float) -> DataFrame:
    """Add `anomaly` and `kept`: whether a document passes the rules and isn't too odd. Takes `rule_statistics` rows."""
    if forest is None:
        return measured.withColumns({"anomaly": F.lit(0.0), "kept": ~fails_rules()})
    return (measured.withColumn("anomaly", _anomaly(measured, forest))
            .withColumn("kept", ~fails_rules() & (F.col("anomaly") <= threshold)))
