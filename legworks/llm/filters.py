"""How the filters of a cleaning run overlap, for every order in which they could be applied.

A filter's yield depends on what the filters before it have removed already. Documents are therefore
counted once by the set of filters that they fail. Per part of the corpus these counts form a decision
diagram: a level per filter, equal parts shared, every node weighted with the documents below it.
The path on which all filters pass tells what is left after each step. Exchanging two neighbouring
levels gives the diagram of another order, and all orders follow from one another in this way.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WORD_GAP = r"[\x20\x09-\x0D]+"
COUNTED = ("documents", "good", "toxic")
FOUND = ["part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]


def standard_filters() -> dict[str, Column]:
    """When a document fails, by filter name, from its ``text`` and ``words``."""
    n_words = F.size("words")
    capitals = F.length(F.regexp_replace("text", "[^A-Z]+", ""))
    return {
        "A": n_words < 200,
        "B": 100 * F.size(F.array_distinct("words")) < 50 * n_words,
        "C": 100 * capitals > 3 * F.length("text"),
        "D": F.col("text").rlike(r"[#$%&*|]"),
    }


class Node:
    """Documents that pass (``low``) and fail (``high``) a level's filter; ``weight`` counts all of them."""

    def __init__(self, low: Node | None, high: Node | None, weight: np.ndarray):
        self.low, self.high, self.weight = low, high, weight


class Diagram:
    """A count-weighted decision diagram over failure masks.

    ``counts`` has a row for each mask -- bit k is set for documents that fail filter k -- and a column
    for each kind of document counted.
    """

    def __init__(self, counts: np.ndarray):
        self.order = list(range(len(counts).bit_length() - 1))
        shared: dict[bytes, Node] = {}
        row = [shared.setdefault(w.tobytes(), Node(None, None, w)) for w in counts]
        self.levels: list[list[Node]] = []
        # The first filter is on top, so halves are joined from the last one on.
        for _ in self.order:
            half, made = len(row) // 2, {}
            row = [self.made(made, a, b) for a, b in zip(row[:half], row[half:], strict=True)]
            self.levels.insert(0, list(made.values()))
        self.root = row[0]

    @staticmethod
    def made(known: dict[tuple[int, int], Node], low: Node, high: Node) -> Node:
        """The level's node with these two below it."""
        return known.setdefault((id(low), id(high)), Node(low, high, low.weight + high.weight))

    def swap(self, level: int) -> None:
        """Exchange a level with the one below it. Nodes of all other levels stay as they are."""
        below: dict[tuple[int, int], Node] = {}
        for node in self.levels[level]:
            passed, failed = node.low, node.high
            node.low = self.made(below, passed.low, failed.low)
            node.high = self.made(below, passed.high, failed.high)
        self.levels[level + 1] = list(below.values())
        self.order[level], self.order[level + 1] = self.order[level + 1], self.order[level]

    def steps(self) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Along the path where all filters pass: each filter, what it leaves and what it removes."""
        node = self.root
        for number in self.order:
            yield number, node.low.weight, node.high.weight
            node = node.low

    def all_orders(self) -> Iterator[list[tuple[int, np.ndarray, np.ndarray]]]:
        """The steps of every order, each order one exchange of neighbours away from the one before."""
        yield list(self.steps())
        for level in exchanges(len(self.order)):
            self.swap(level)
            yield list(self.steps())


def exchanges(n: int) -> Iterator[int]:
    """Exchanges of neighbours that lead through all orders of n items: the last one wanders through each order of the others."""
    if n < 2:
        return
    inner, leftwards = exchanges(n - 1), True
    while True:
        yield from range(n - 2, -1, -1) if leftwards else range(n - 1)
        step = next(inner, None)
        if step is None:
            return
        yield step + leftwards
        leftwards = not leftwards


def failure_masks(docs: DataFrame, labels: DataFrame, filters: dict[str, Column]) -> DataFrame:
    """Documents counted by part and by the filters they fail: part, mask, documents, good, toxic.

    Bit k of the mask belongs to the k-th of ``filters``. One more bit, the highest, marks texts that a row
    with a smaller doc_id has too.
    """
    text = F.coalesce("text", F.lit(""))
    split = docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"), text.alias("text"), F.array_remove(F.split(text, WORD_GAP), "").alias("words"))
    mask = sum((F.when(fails, 1 << k).otherwise(0) for k, fails in enumerate(filters.values())), F.lit(0))
    rows = split.select("doc_id", "part", mask.alias("mask"), F.sha2("text", 256).alias("digest"))
    # Rows without an id have no label; their digest spreads them over the join's tasks.
    rows = rows.withColumn("labelled", F.coalesce(F.col("doc_id").cast("string"), "digest"))
    marks = labels.where("doc_id is not null").groupBy(F.col("doc_id").cast("string").alias("labelled")).agg(
        *(F.max((F.col(c) == 1).cast("int")).alias(kind) for c, kind in (("quality", "good"), ("toxic", "toxic")))
    )
    sums = [F.sum(F.coalesce(c, F.lit(0)).cast("long")).alias(c) for c in COUNTED]
    by_id = rows.join(marks, "labelled", "left").withColumn("documents", F.lit(1)).groupBy("digest", "mask", "part", "doc_id").agg(*sums)
    # Copies are counted before their first row is looked for, so that a frequent text is a few rows by then.
    first = F.min(F.struct(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id").alias("place"), *COUNTED))
    by_part = by_id.groupBy("digest", "mask", "part").agg(*sums, first.alias("first"))
    leads = F.min("first.place").over(Window.partitionBy("digest")).eqNullSafe(F.col("first.place"))
    by_part = by_part.withColumn("leads", leads)
    passing = {c: F.when(F.col("leads"), F.col(f"first.{c}")).otherwise(0) for c in COUNTED}
    both = F.array(
        F.struct("mask", *(n.alias(c) for c, n in passing.items())),
        F.struct((F.col("mask") + (1 << len(filters))).alias("mask"), *((F.col(c) - n).alias(c) for c, n in passing.items())),
    )
    return by_part.select("part", F.inline(both)).groupBy("part", "mask").agg(*sums)


def audit_filters(docs: DataFrame, labels: DataFrame, filters: dict[str, Column] | None = None, duplicates: str = "E") -> DataFrame:
    """What every filter removes in every order of the filters, for each part (``lang``) of ``docs``.

    ``filters`` names conditions on ``text`` and ``words`` under which a document fails (default:
    ``standard_filters``); ``duplicates`` names one more filter, which fails texts that a row with a
    smaller doc_id has too, anywhere in the table. Names are single letters. All orders are listed, so
    their number grows with the factorial of the number of filters.

    Returns, per part, filter_order and step, counts of documents: kept after this step, removed here,
    redundant (they fail the filter but are gone already), unique_fails (they fail no other filter),
    good_lost and toxic_lost (removed here, with ``labels`` quality 1 or toxic 1), and shapley, the
    documents that the filter removes, summed over all orders. A null text counts as empty, a null lang
    as the part ''. A null doc_id is larger than any other and has no label; of equal texts, all rows
    that share the smallest id pass. An empty table gives no rows.
    """
    filters = standard_filters() if filters is None else filters
    names = [*filters, duplicates]

    def audit(table: pa.Table) -> pa.Table:
        counts = np.zeros((1 << len(names), len(COUNTED)), np.int64)
        counts[table["mask"].to_numpy()] = np.stack([table[c].to_numpy() for c in COUNTED], 1)
        failing = [counts[(np.arange(len(counts)) >> k & 1).astype(bool), 0].sum() for k in range(len(names))]
        rows, total = [], np.zeros(len(names), np.int64)
        for steps in Diagram(counts).all_orders():
            order = "".join(names[k] for k, *_ in steps)
            for step, (k, kept, removed) in enumerate(steps, 1):
                total[k] += removed[0]
                rows.append((k, order, step, kept[0], removed[0], failing[k] - removed[0], counts[1 << k, 0], removed[1], removed[2]))
        k, *columns = zip(*rows, strict=True)
        return pa.table([[table["part"][0].as_py()] * len(rows), *columns, total[list(k)]], FOUND)

    schema = "part string, filter_order string, " + ", ".join(f"{c} long" for c in FOUND[2:])
    audited = failure_masks(docs, labels, filters).groupBy("part").applyInArrow(audit, schema)
    return audited.withColumn("step", F.col("step").cast("int"))
