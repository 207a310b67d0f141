"""How far the words of each source lie from those of the others, and which words set it apart.

Every task folds the documents it reads into stripes: for each term of a language, in how many documents it
stands and how often each source uses it. A task that holds many stripes sends them off and starts anew.
Spark sorts the stripes by term, so those of one term are merged as they stream past. Merged stripes
of frequent terms then give the divergences directly, block by block.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from legworks.llm.graph import stored

#: Bytes of text folded at a time, and terms in a block.
BYTES_AT_ONCE, BLOCK_TERMS = 4 << 20, 4096
#: Shares are in billionths, with so many uses added to every term.
WHOLE, ADDED = 1_000_000_000, 5
#: Letters A to Z in lower case; ASCII characters other than letters part terms.
LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c > 127 else 32 for c in range(256))
COUNTS = ["lang", "term", "source", "docs", "uses"]
STRIPES = "lang string, term string, docs long, sources array<string>, uses array<long>"


def summed(counts: list[pa.Table]) -> pa.Table:
    """One row per language, term and source."""
    merged = pa.concat_tables(counts).group_by(COUNTS[:3], use_threads=False).aggregate([("docs", "sum"), ("uses", "sum")])
    return merged.rename_columns(COUNTS)


def stripes(counts: pa.Table) -> pa.Table:
    """One row per language and term, with lists of its sources and their uses."""
    rows = counts.group_by(["lang", "term"], use_threads=False).aggregate([("docs", "sum"), ("source", "list"), ("uses", "list")])
    return rows.rename_columns(["lang", "term", "docs", "sources", "uses"])


def unfolded(rows: pa.Table) -> pa.Table:
    """The counts in some stripes. Each stripe's number of documents stands with its first source."""
    rows = rows.combine_chunks()
    owner = pc.list_parent_indices(rows["sources"]).combine_chunks()
    first = np.diff(owner.to_numpy(), prepend=-1) > 0
    docs = pc.if_else(pa.array(first), rows["docs"].take(owner), 0)
    return pa.table([rows["lang"].take(owner), rows["term"].take(owner), pc.list_flatten(rows["sources"]), docs, pc.list_flatten(rows["uses"])], COUNTS)


def counted(langs: list[str], sources: list[str], texts: list[str]) -> pa.Table:
    """Terms of some documents by language and source."""
    words = [t.encode().translate(LETTERS).split() for t in texts]
    owner = np.repeat(np.arange(len(words)), [len(w) for w in words])
    terms = pa.array([w for found in words for w in found], pa.binary()).cast(pa.string())
    per_doc = pa.table({"doc": owner, "term": terms}).group_by(["doc", "term"], use_threads=False).aggregate([([], "count_all")])
    doc = per_doc["doc"]
    ones = pa.array(np.ones(len(doc), np.int64))
    return summed([pa.table([pa.array(langs).take(doc), per_doc["term"], pa.array(sources).take(doc), ones, per_doc["count_all"]], COUNTS)])


def folded(batches: Iterable[pa.RecordBatch], held_counts: int) -> Iterator[pa.RecordBatch]:
    """Stripes of the documents of a partition, sent whenever many are held."""
    held: list[pa.Table] = []
    for batch in batches:
        sizes = np.cumsum(pc.binary_length(batch["text"]).to_numpy())
        cuts = np.flatnonzero(np.diff(sizes // BYTES_AT_ONCE, prepend=0)) + 1
        for start, end in zip([0, *cuts], [*cuts, len(sizes)], strict=True):
            part = batch.slice(start, end - start)
            held.append(counted(*(part[c].to_pylist() for c in ("lang", "source", "text"))))
            if sum(map(len, held)) > held_counts:
                held = [summed(held)]
                if len(held[0]) > held_counts // 2:
                    yield from stripes(held.pop()).to_batches()
    if held:
        yield from stripes(summed(held)).to_batches()


def merged(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One stripe per language and term from stripes sorted by them."""
    last = None
    for batch in batches:
        if batch.num_rows:
            counts = summed([*([last] if last else []), unfolded(pa.Table.from_batches([batch]))])
            # The last term may go on in the next batch.
            ends = pc.and_(*(pc.equal(counts[c], batch[c][-1]) for c in ("lang", "term")))
            last = counts.filter(ends)
            yield from stripes(counts.filter(pc.invert(ends))).to_batches()
    if last:
        yield from stripes(last).to_batches()


def shares(uses: np.ndarray, total: np.ndarray | int, terms: int) -> np.ndarray:
    """1 + floor(WHOLE * (uses + ADDED) / (total + ADDED * terms)), exact for totals up to 9e15."""
    rest, whole = uses + ADDED, total + ADDED * terms
    out = np.zeros_like(rest)
    for _ in range(3):
        digits, rest = np.divmod(rest * 1000, whole)
        out = out * 1000 + digits
    return out + 1


def diverging(rows: pa.Table, groups: pa.Table, top_terms: int) -> pa.Table:
    """Differences summed over a block's terms for every two sources of a language, and every source's leading terms."""
    groups = groups.sort_by("source")
    names, totals, terms = groups["source"].to_pylist(), groups["total"].to_numpy(), groups["terms"][0].as_py()
    rows = rows.sort_by("term").combine_chunks()
    owner = pc.list_parent_indices(rows["sources"]).to_numpy()
    place = pc.index_in(pc.list_flatten(rows["sources"]), groups["source"].combine_chunks()).to_numpy()
    uses = np.zeros((len(rows), len(names)), np.int64)
    uses[owner, place] = pc.list_flatten(rows["uses"]).to_numpy()
    own, common = shares(uses, totals, terms) if terms else uses, shares(uses.sum(1), totals.sum(), terms)[:, None] if terms else uses
    out = []
    for k, name in enumerate(names):
        apart = np.abs(own - own[:, k:k + 1]).sum(0)
        out += [(name, "pair", other, int(apart[j])) for j, other in enumerate(names) if j != k]
        more = np.flatnonzero((uses[:, k] > 0) & (own[:, k] > common[:, 0])) if terms else []
        value = own[more, k] - common[more, 0] if terms else np.empty(0, np.int64)
        lead = np.argsort(-value, kind="stable")[:top_terms]  # rows are in order of their terms
        out += [(name, "term", rows["term"][more[i]].as_py(), int(value[i])) for i in lead]
    source, part, item, value = zip(*out, strict=True) if out else ([],) * 4
    return pa.table({
        "lang": pa.array([groups["lang"][0].as_py()] * len(out), pa.string()), "source": pa.array(source, pa.string()),
        "part": pa.array(part, pa.string()), "item": pa.array(item, pa.string()), "value": pa.array(value, pa.int64()),
    })


def source_divergence(docs: DataFrame, least_docs: int = 30, top_terms: int = 50, held_counts: int = 1 << 20) -> DataFrame:
    """How the sources of each language differ in the terms that at least ``least_docs`` of its documents use.

    Terms are runs of letters and non-ASCII characters, with A-Z in lower case. Each source of a language
    gives every such term a share in billionths, 1 + floor(1e9 (uses + 5) / (all uses + 5 terms)), and so
    does the whole language. Rows with ``part`` "pair" hold, for each other source (``item``), the sum of the
    differences over all terms. Rows with "term" hold the terms that the source uses more than its language
    does, by how much, only the first ``top_terms`` of them. ``rank`` counts from 1 per lang, source and part,
    by value descending, then item. Returns lang, source, part, item, value, rank.

    Null text, lang and source count as ''. A language without frequent terms has pairs of value 0; one with a
    single source has no pairs. An empty table gives no rows. Other columns are not read.
    A task sends its stripes off when they hold more than about ``held_counts`` counts.
    """
    docs = docs.select(*(F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")))
    kept = stored(
        docs.mapInArrow(lambda batches: folded(batches, held_counts), STRIPES).repartition("lang", "term").sortWithinPartitions("lang", "term")
        .mapInArrow(merged, STRIPES).where(F.col("docs") >= least_docs), "stripes",
    )
    totals = kept.select("lang", F.inline(F.arrays_zip("sources", "uses"))).groupBy("lang", F.col("sources").alias("source")).agg(F.sum("uses").alias("total"))
    blocks = 1 + kept.count() // BLOCK_TERMS
    groups = (
        docs.select("lang", "source").distinct().join(totals, ["lang", "source"], "left")
        .join(kept.groupBy("lang").agg(F.count("*").alias("terms")), "lang", "left").na.fill(0, ["total", "terms"])
        .withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))))
    )
    by_block = kept.withColumn("block", F.pmod(F.xxhash64("term"), F.lit(blocks)))
    found = stored(
        by_block.groupBy("lang", "block").cogroup(groups.groupBy("lang", "block"))
        .applyInArrow(lambda rows, known: diverging(rows, known, top_terms), "lang string, source string, part string, item string, value long"),
        "divergences",
    )
    ranked = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    pairs = found.where("part = 'pair'").groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    terms = found.where("part = 'term'").withColumn("rank", ranked).where(F.col("rank") <= top_terms)
    return pairs.withColumn("rank", ranked).union(terms)
