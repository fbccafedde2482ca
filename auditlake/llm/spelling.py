"""Spelling variants: rare words that are one letter away from much more frequent ones.

Words are points in a space of letter counts.  One inserted, deleted or replaced letter
adds one to at most one count and takes one from at most one other, so all neighbours of a
word lie in a small box around it.  K-d trees find them: a coarse tree, built from a sample,
deals all words out to cells that Spark works on side by side; in each cell, one tree for
each word length answers range searches by its bounding boxes, and the letters' order settles
what is left.  The sample only decides how even the cells are, never the result.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditlake.llm.batches import hand_back_memory, map_batches
from auditlake.sources.workspace import materialize

#: Letters of Latin scripts, accented ones included.
LETTERS = r"A-Za-zÀ-ÿ"
MIN_LETTERS = 7
MIN_COUNT = 2
#: A form is this many times as frequent as the words it stands for.
TIMES = 10
#: Words in a cell, on average, and sampled words for each cell.
CELL = 10_000
SAMPLE_PER_CELL = 32
#: Letter counts of a word; letters that share one can only bring words closer.
COUNTS = 32
LEAF = 32
#: Bytes of letters compared at a time.
COMPARED = 1 << 24


@dataclass
class Node:
    """A box of letter counts, with two halves or the ``rows`` of its points."""

    low: np.ndarray
    high: np.ndarray
    rows: np.ndarray
    number: int = -1
    halves: tuple[Node, Node] | None = None


def letter_codes(word: str) -> np.ndarray:
    return np.frombuffer(word.encode("utf-32-le"), np.uint32)


def letter_counts(words: list[str]) -> np.ndarray:
    """How often each letter occurs, one row of ``COUNTS`` numbers for each word."""
    codes = letter_codes("".join(words)) % COUNTS
    rows = np.repeat(np.arange(len(words)), [len(word) for word in words])
    return np.bincount(rows * COUNTS + codes, minlength=len(words) * COUNTS).reshape(-1, COUNTS).astype(np.int32)


def build_tree(points: np.ndarray, leaf: int, fitted: bool = True) -> Node:
    """Halve ``points`` by their most even letter until ``leaf`` or equal ones are left.

    Boxes close around their points if ``fitted``, else they fill all space.
    """
    edge = np.iinfo(np.int32).max // 2
    root = Node(np.full(COUNTS, -edge, np.int32), np.full(COUNTS, edge, np.int32), np.arange(len(points)))
    open_nodes = [root]
    while open_nodes:
        node = open_nodes.pop()
        own = points[node.rows]
        if fitted and len(own):
            node.low, node.high = own.min(0), own.max(0)
        if len(own) <= leaf:
            continue
        middle = np.median(own, axis=0).astype(np.int32)
        cuts = np.concatenate((middle, middle + 1))
        above = (np.tile(own, 2) >= cuts).mean(0)
        best = int(np.argmin(abs(above - 0.5)))
        if above[best] in (0, 1):
            continue
        letter, cut = best % COUNTS, cuts[best]
        upper = own[:, letter] >= cut
        below, over = Node(node.low.copy(), node.high.copy(), node.rows[~upper]), Node(node.low.copy(), node.high.copy(), node.rows[upper])
        below.high[letter], over.low[letter] = cut - 1, cut
        node.halves, node.rows = (below, over), node.rows[:0]
        open_nodes += node.halves
    return root


def leaves(node: Node) -> Iterator[Node]:
    open_nodes = [node]
    while open_nodes:
        node = open_nodes.pop()
        if node.halves:
            open_nodes += node.halves
        else:
            yield node


def reached(tree: Node, counts: np.ndarray, fewer: int) -> Iterator[tuple[Node, np.ndarray]]:
    """Leaves whose box holds points with one letter more and up to ``fewer`` letters less
    than some of ``counts``, and the rows of those."""
    open_nodes = [(tree, np.arange(len(counts)))]
    while open_nodes:
        node, rows = open_nodes.pop()
        own = counts[rows]
        near = np.maximum(node.low - own, 0).sum(1, dtype=np.int64) <= 1
        near &= np.maximum(own - node.high, 0).sum(1, dtype=np.int64) <= fewer
        rows = rows[near]
        if not len(rows):
            continue
        if node.halves:
            open_nodes += [(half, rows) for half in node.halves]
        else:
            yield node, rows


def one_edit(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Which rows of letters differ by one replaced letter or one more on the right."""
    if left.shape[1] == right.shape[1]:
        return (left != right).sum(1) == 1
    start = np.logical_and.accumulate(left == right[:, :-1], axis=1).sum(1)
    end = np.logical_and.accumulate((left == right[:, 1:])[:, ::-1], axis=1).sum(1)
    return start + end >= left.shape[1]


def near_pairs(words: list[str], home: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of a word and one that is at ``home``, a single edit apart.

    Pairs of equal length are found from each side whose other side is at home; a longer
    word at home is found once, from the shorter one.
    """
    lengths = np.array([len(word) for word in words])
    by_length = {int(length): np.flatnonzero(lengths == length) for length in np.unique(lengths)}
    letters = {length: letter_codes("".join(words[i] for i in rows)).reshape(-1, length) for length, rows in by_length.items()}
    for length, rows in by_length.items():
        points = np.flatnonzero(home[rows])
        if not len(points):
            continue
        counts = letter_counts([words[i] for i in rows[points]])
        tree, few = build_tree(counts, LEAF), np.minimum(counts, 127).astype(np.int8)
        for other, fewer in ((length, 1), (length - 1, 0)):
            if other not in by_length:
                continue
            others = by_length[other]
            asked = letter_counts([words[i] for i in others])
            asked_few = np.minimum(asked, 127).astype(np.int8)
            for leaf, found in reached(tree, asked, fewer):
                for at in range(0, len(found), 1024):
                    more = np.maximum(few[leaf.rows][None] - asked_few[found[at : at + 1024]][:, None], 0)
                    i, j = np.nonzero(more.sum(2, dtype=np.int16) <= 1)
                    left, right = found[at + i], points[leaf.rows[j]]
                    step = max(1, COMPARED // length)
                    for k in range(0, len(left), step):
                        a, b = left[k : k + step], right[k : k + step]
                        same = one_edit(letters[other][a], letters[length][b])
                        yield others[a[same]], rows[b[same]]


def nearest_in_cell(cell: pa.Table) -> pa.Table:
    """For each word with neighbours in this cell: their number and the most frequent one."""
    words = cell.column("word").to_pylist()
    n = cell.column("n").to_numpy()
    order = sorted(range(len(words)), key=lambda i: (-n[i], words[i]))
    place = np.empty(len(words), np.int64)
    place[order] = np.arange(len(words))
    near, best = np.zeros(len(words), np.int64), np.full(len(words), len(words))
    for left, right in near_pairs(words, cell.column("home").to_numpy()):
        longer = np.array([len(words[a]) < len(words[b]) for a, b in zip(left, right, strict=True)], bool)
        for own, other in ((left, right), (right[longer], left[longer])):
            np.add.at(near, own, 1)
            np.minimum.at(best, own, place[other])
    rows = np.flatnonzero(near)
    forms = [order[i] for i in best[rows]]
    result = pa.table(
        {
            "word": pa.array([words[i] for i in rows], pa.string()),
            "n_near": pa.array(near[rows]),
            "form": pa.array([words[i] for i in forms], pa.string()),
            "form_n": pa.array(n[forms], pa.int64()),
        }
    )
    hand_back_memory()
    return result


def word_counts(words: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT) -> DataFrame:
    """``word, n`` of the words with enough letters that occur often enough; nulls are left out."""
    return words.where(F.length("word") >= min_letters).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= min_count)


def letter_runs(docs: DataFrame, min_letters: int = MIN_LETTERS) -> DataFrame:
    """``doc_id, word`` for every run of at least ``min_letters`` letters in whole texts.

    Only A-Z are lower-cased.  Null texts have no runs; other columns are ignored.
    """
    found = F.regexp_extract_all("text", F.lit(f"[{LETTERS}]{{{min_letters},}}"), F.lit(0))
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return docs.select("doc_id", F.explode(found).alias("word")).withColumn("word", F.translate("word", upper, upper.lower()))


def spelling_variants(counted: DataFrame, times: int = TIMES) -> DataFrame:
    """Each word's neighbours, its form and its root, from unique non-null words ``word, n``.

    Words are near if they differ by one inserted, deleted or replaced character.  ``form``
    is the most frequent near word (of ties, the first in code-point order) if it is at least
    ``times`` as frequent, else null.  ``root`` follows forms to the last one; a word without
    a form is its own root.  ``n_near`` counts the near words.  An empty table gives no rows.

    A word of k letters has at most one neighbour for each letter and place, so no word
    gathers more than that many rows, however frequent it is.
    """
    counted, size = materialize(counted.select("word", "n"), "spelling-words", n=F.count("*"), most=F.max("n"))
    cells = -(-(size["n"] or 0) // CELL)
    every = max(1, (size["n"] or 0) // max(1, cells * SAMPLE_PER_CELL))
    sample = counted.where(F.pmod(F.xxhash64("word"), F.lit(every)) == 0).select("word").toPandas()["word"].tolist() if cells > 1 else []
    tree = build_tree(letter_counts(sample), SAMPLE_PER_CELL, fitted=False)
    for number, leaf in enumerate(leaves(tree)):
        leaf.number, leaf.rows = number, leaf.rows[:0]

    def deal(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = letter_counts(batch.column(0).to_pylist())
            for leaf, rows in reached(tree, counts, 1):
                own = counts[rows]
                home = ((own >= leaf.low) & (own <= leaf.high)).all(1)
                part = batch.take(pa.array(rows))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(rows), leaf.number)), pa.array(home), *part.columns], names=["cell", "home", "word", "n"]
                )

    dealt = map_batches(counted, deal, "cell long, home boolean, word string, n long")
    found = dealt.groupBy("cell").applyInArrow(nearest_in_cell, "word string, n_near long, form string, form_n long")
    best = F.min(F.struct((-F.col("form_n")).alias("less"), "form")).alias("best")
    near = found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best)
    frequent = -F.col("best.less") >= times * F.col("n")
    forms = materialize(
        counted.join(near, "word", "left").select(
            "word",
            F.when(frequent, F.col("best.form")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(frequent, -F.col("best.less")).alias("form_n"),
        ),
        "spelling-forms",
    )
    # Counts grow by ``times`` with every step, so chains of forms are short.
    steps, reach = 0, size["most"] or 0
    while reach >= times * times:
        steps, reach = steps + 1, reach // times
    links = forms.where("form is not null").select(F.col("word").alias("root"), F.col("form").alias("next"))
    rooted = forms.withColumn("root", F.coalesce("form", "word"))
    for _ in range(steps):
        rooted = rooted.join(links, "root", "left").withColumn("root", F.coalesce("next", "root")).drop("next")
    return rooted.select("word", "form", "root", "n", "n_near", "form_n")
