"""Near-duplicate documents by MinHash signatures joined on their coordinates.

Two documents are linked if their sets of ``SHINGLE``-word shingles have a Jaccard similarity
of ``SIMILARITY`` or more; linked documents form groups.  Steps:

1. Every document gets a signature of ``COORDINATES`` minima.  Documents with equal sets are
   one class from then on, represented by its smallest doc_id.
2. Each class is posted under every pair of coordinate and value.  A posting held by one class
   only is skipped.  Two linked classes agree in at least ``MATCHES`` coordinates (the chance
   of fewer is below one in a million), so a class with fewer shared postings has no partner.
3. The smallest member of a posting is its pivot.  Linked classes have the same pivot in every
   posting they share.  So each class keeps only the prefix of its most frequent pivots that
   leaves out fewer than half of ``MATCHES`` coordinates, and still meets all its partners.
4. The classes of a pivot are compared in blocks of bounded size, first by matching coordinates,
   then by their full shingle sets.  Each block also has the smallest class of all, its centre.
   A block hands on only the links that join parts not joined yet, never all pairs.
5. If a pivot needs several blocks, classes that are not joined to its centre by then are
   compared with all others of the pivot.  Near copies of one text are joined already, so the rows sent
   grow in proportion to their number, not with its square.  Matching coordinates come first here too, in
   rows of their own, so that full sets are only sent of classes that may be linked.
6. Connected components of these links are the groups.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.llm.components import connected_components
from vitrine.llm.sketches import bits_for, sketch_of
from vitrine.llm.texts import Words, from_texts, mixed, stored

SHINGLE = 5
SIMILARITY = 0.75
COORDINATES = 48
MATCHES = 20
BLOCK = 256
"""Classes compared with one another in a task; a long text counts as one more for each LONG shingles."""
LONG = 16_384

_SEEDS = mixed(np.arange(1, COORDINATES + 1, dtype=np.uint64)) | np.uint64(1)


def shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of all texts, one text after another, and how many each has.

    A text of fewer words than a shingle has its whole sequence as the only one; a text
    without words has none.  A-Z count as a-z.
    """
    words = Words(texts, fold=True)
    starts = words.runs(SHINGLE)
    short = np.flatnonzero((words.count > 0) & (words.count < SHINGLE))
    text = np.r_[words.text[starts], short]
    hashes = np.r_[words.stretches.of(starts, starts + SHINGLE), words.stretches.of(words.first[short], words.first[short] + words.count[short])]
    order = np.lexsort((hashes, text))
    text, hashes = text[order], hashes[order]
    new = np.ones(len(text), bool)
    new[1:] = (text[1:] != text[:-1]) | (hashes[1:] != hashes[:-1])
    return hashes[new], np.bincount(text[new], minlength=len(texts)).astype(np.int64)


def _minima(hashes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Per text, the smallest value of its set under each of COORDINATES hash functions."""
    full = sizes > 0
    minima = np.zeros((len(sizes), COORDINATES), np.uint64)
    if full.any():
        starts = (np.cumsum(sizes) - sizes)[full]
        for k, seed in enumerate(_SEEDS):
            product = hashes * seed
            minima[full, k] = np.minimum.reduceat(product ^ (product >> np.uint64(32)), starts)
    return mixed(minima ^ _SEEDS)


def _signatures(piece: pa.RecordBatch) -> list:
    hashes, sizes = shingle_sets(piece.column("text"))
    prints = []
    for values in (mixed(hashes), mixed(~hashes)):
        sums = np.r_[np.uint64(0), np.cumsum(values, dtype=np.uint64)]
        ends = np.cumsum(sizes)
        prints.append((sums[ends] - sums[ends - sizes]).view(np.int64))
    offsets = np.arange(len(sizes) + 1, dtype=np.int32) * COORDINATES
    return [sizes, *prints, pa.ListArray.from_arrays(offsets, _minima(hashes, sizes).view(np.int64).ravel())]


def _kept_pivots(classes: DataFrame) -> DataFrame:
    """Pivots under which a class can meet all its partners: ``rep``, ``pivot``, ``weight``."""
    postings = classes.select("rep", F.expr(f"1 + n_shingles div {LONG}").alias("weight"), F.explode("signature").alias("posting"))
    pivots = postings.groupBy("posting").agg(F.min("rep").alias("pivot"), F.count("*").alias("n")).where("n > 1").drop("n")
    counted = postings.join(pivots, "posting").groupBy("rep", "pivot").agg(F.count("*").alias("n"), F.first("weight").alias("weight"))
    by_rep = Window.partitionBy("rep")
    before = by_rep.orderBy(F.desc("n"), "pivot").rowsBetween(Window.unboundedPreceding, -1)
    return (
        counted.withColumn("shared", F.sum("n").over(by_rep))
        .withColumn("covered", F.coalesce(F.sum("n").over(before), F.lit(0)))
        .where((F.col("shared") >= MATCHES) & (F.col("shared") - F.col("covered") >= MATCHES // 2))
        .select("rep", "pivot", "weight")
    )


def _own(blocks: str) -> Column:
    return F.pmod(F.xxhash64("rep"), F.greatest(F.col(blocks), F.lit(1))).cast("int")


def _first_blocks(members: DataFrame) -> DataFrame:
    """Deal the classes of each pivot out to blocks, the smallest class to all of them: ``pivot``, ``blocks``, ``i``, ``j``, ``rep``."""
    sizes = members.groupBy("pivot").agg(F.count("*").alias("n"), F.ceil(F.sum("weight") / BLOCK).cast("int").alias("blocks"), F.min("rep").alias("centre")).where("n > 1")
    places = F.when(F.col("rep") == F.col("centre"), F.expr("sequence(0, blocks - 1)")).otherwise(F.array(_own("blocks")))
    return members.join(sizes, "pivot").select("pivot", "blocks", F.explode(places).alias("i"), F.lit(0).alias("j"), "rep")


def _later_blocks(members: DataFrame, links: DataFrame) -> DataFrame:
    """Blocks in which classes that are not joined to their pivot's centre meet all others: ``pivot``, ``i``, ``j``, ``rep``, ``joined``.

    Classes apart have the first blocks to themselves.  Two blocks meet unless all their classes are joined.
    """
    centres = members.groupBy("pivot").agg(F.min("rep").alias("centre"))
    joined = links.select(F.col("a").alias("centre"), F.col("b").alias("rep"), F.lit(True).alias("linked")).distinct()
    known = members.join(centres, "pivot").join(joined, ["centre", "rep"], "left")
    known = stored(known.select("pivot", "rep", "weight", F.coalesce("linked", F.col("rep") == F.col("centre")).alias("joined")))
    blocks = lambda which: F.coalesce(F.ceil(F.sum(F.when(which, F.col("weight"))) / BLOCK).cast("int"), F.lit(0))
    sizes = known.groupBy("pivot").agg(blocks(~F.col("joined")).alias("apart"), blocks(F.col("joined")).alias("together")).where("apart > 0")
    own = F.when(F.col("joined"), F.col("apart") + _own("together")).otherwise(_own("apart"))
    others = F.expr("sequence(0, apart - 1 + if(joined, 0, together))")
    dealt = known.join(sizes, "pivot").select("pivot", "rep", "joined", own.alias("own"), F.explode(others).alias("other"))
    return dealt.select("pivot", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "rep", "joined")


def _may_be_linked(members: DataFrame, links: DataFrame, classes: DataFrame) -> DataFrame:
    """The rows of ``_later_blocks`` whose class has a likely partner in its block, unless both are joined already."""
    # Seven bits of a coordinate tell nearly all values apart.
    short = F.expr("transform(signature, x -> cast(x & 127 as tinyint))").alias("coordinates")
    rows = _later_blocks(members, links).join(classes.select("rep", "n_shingles", short), "rep")
    return rows.groupBy("pivot", "i", "j").applyInPandas(_with_partner, "pivot long, i int, j int, rep long")


def _with_partner(group: pd.DataFrame) -> pd.DataFrame:
    coordinates = np.stack(group["coordinates"].to_list()).astype(np.int8)
    sizes, apart = group["n_shingles"].to_numpy(), ~group["joined"].to_numpy(bool)
    found = np.zeros(len(group), bool)
    for k in range(len(group) - 1):
        near = (coordinates[k + 1 :] == coordinates[k]).sum(axis=1) >= MATCHES
        near &= (apart[k + 1 :] | apart[k]) & (np.minimum(sizes[k + 1 :], sizes[k]) >= SIMILARITY * np.maximum(sizes[k + 1 :], sizes[k]))
        found[k] |= near.any()
        found[k + 1 :] |= near
    return group.loc[found, ["pivot", "i", "j", "rep"]]


def spanning_links(reps: list, coordinates: np.ndarray, sets: list[np.ndarray]) -> list[tuple]:
    """Links from the first class of each linked part to its others; ``reps`` come in order.

    The likeliest pairs are compared first, and none that is joined already.
    """
    parent = list(range(len(reps)))

    def root(x: int) -> int:
        while parent[x] != x:
            parent[x] = x = parent[parent[x]]
        return x

    sizes = np.array([len(s) for s in sets])
    a, b, matches = [], [], []
    for i in range(len(reps) - 1):
        n = (coordinates[i + 1 :] == coordinates[i]).sum(axis=1)
        smaller, larger = np.minimum(sizes[i + 1 :], sizes[i]), np.maximum(sizes[i + 1 :], sizes[i])
        near = np.flatnonzero((n >= MATCHES) & (smaller >= SIMILARITY * larger))
        a.append(np.full(len(near), i))
        b.append(near + i + 1)
        matches.append(n[near])
    if a:
        a, b = np.concatenate(a), np.concatenate(b)
        for k in np.argsort(-np.concatenate(matches), kind="stable").tolist():
            x, y = int(a[k]), int(b[k])
            if root(x) == root(y):
                continue
            both = np.concatenate((sets[x], sets[y]))
            both.sort()
            common = int((both[1:] == both[:-1]).sum())
            if 100 * common >= 100 * SIMILARITY * (len(both) - common):
                low, high = sorted((root(x), root(y)))
                parent[high] = low
    return [(reps[root(k)], reps[k]) for k in range(len(reps)) if root(k) != k]


def _linked(group: pd.DataFrame) -> pd.DataFrame:
    group = group.sort_values(["rep", "shingles"])
    sets = [np.frombuffer(s, np.uint64) for s in group["shingles"]]
    coordinates = np.stack([np.frombuffer(s, np.uint8) for s in group["coordinates"]])
    return pd.DataFrame(spanning_links(group["rep"].tolist(), coordinates, sets), columns=["a", "b"])


def _full_sets(docs: DataFrame, reps: DataFrame) -> DataFrame:
    """Shingle sets and short coordinates of the documents in ``reps``, and of few others."""
    members = docs.sparkSession.sparkContext.broadcast(sketch_of(reps.select(F.xxhash64("rep")), bits_for(reps.count())))

    def compute(piece: pa.RecordBatch) -> list:
        wanted = members.value.repeated(piece.column("rep_hash").to_numpy().view(np.uint64))
        hashes, sizes = shingle_sets(piece.column("text").filter(pa.array(wanted)))
        # One byte per coordinate tells nearly all values apart; the full sets decide.
        minima = _minima(hashes, sizes).astype(np.uint8)
        sets, coordinates = [None] * len(wanted), [None] * len(wanted)
        for k, own, least in zip(np.flatnonzero(wanted), np.split(hashes, np.cumsum(sizes)[:-1]), minima):
            sets[k], coordinates[k] = own.tobytes(), least.tobytes()
        return [sets, coordinates]

    named = docs.select(F.col("doc_id").alias("rep"), F.xxhash64("doc_id").alias("rep_hash"), "text")
    return from_texts(named, ["rep"], "shingles binary, coordinates binary", compute, needs=["rep_hash"]).where("length(shingles) > 0")


def _links(docs: DataFrame, blocks: DataFrame) -> DataFrame:
    """Links that join all linked classes within each block (``pivot``, ``i``, ``j``): ``a``, ``b``."""
    return blocks.join(_full_sets(docs, blocks), "rep").groupBy("pivot", "i", "j").applyInPandas(_linked, "a long, b long")


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles``, ``component_id``, ``kept``.

    ``component_id`` is the smallest doc_id of the document's group; the document that has it
    is kept.  A document without words is a group of its own.  Rows that share a doc_id are
    grouped each by its own text.  Rows without a doc_id belong to no group and are kept.
    """
    docs = docs.select("doc_id", "text")
    prints = stored(from_texts(docs, ["doc_id"], "n_shingles long, print_a long, print_b long, signature array<long>", _signatures))
    key = ["n_shingles", "print_a", "print_b"]
    named = prints.where("doc_id is not null and n_shingles > 0")
    classes = stored(named.groupBy(*key).agg(F.min("doc_id").alias("rep"), F.first("signature").alias("signature")))
    members = stored(_kept_pivots(classes))
    first = stored(_first_blocks(members))
    links = stored(_links(docs, first.drop("blocks")))
    large = first.where("blocks > 1").select("pivot").distinct()
    if not large.isEmpty():
        later = stored(_may_be_linked(members.join(large, "pivot", "left_semi"), links, classes))
        links = links.union(_links(docs, later))
    groups = connected_components(links)

    component = F.coalesce("component", "rep", "doc_id")
    return (
        prints.drop("signature")
        .join(classes.drop("signature"), key, "left")
        .join(groups, F.col("rep") == F.col("node"), "left")
        .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), component).alias("component_id"))
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
    )


def keep_one_of_each_group(docs: DataFrame) -> DataFrame:
    """The documents without those that another one of their group stands for.

    Of rows that repeat both doc_id and text one stays; all rows without a doc_id stay.
    """
    kept = near_duplicate_groups(docs).where("kept").select("doc_id").distinct()
    named = docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return named.union(docs.where("doc_id is null"))
