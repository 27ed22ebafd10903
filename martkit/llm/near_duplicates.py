"""Near-duplicate documents: an exact Jaccard join on word shingles, and its connected groups.

Two sets of shingles that are similar enough must share some of the first few shingles under any fixed
order of all shingles. Two opposite orders are used, and only pairs that share enough under both are
compared. Shingles that very many texts have produce no pairs; their share in the count is allowed for.
Texts made up mostly of such shingles are brought together by them in groups instead. Whatever remains
connected is compared in full, text by text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from martkit.llm.components import connected_components
from martkit.llm.words import BLANK_SEPARATED, chunks, hash_windows, mix, text_words
from martkit.plans.stages import materialize
from martkit.session import run_folder

SHINGLE_WORDS = 4
SIMILARITY = 85  # per cent
# Shingles in the looked-at part of more texts than this make no pairs. Results don't depend on it.
COMMON = 40
# Texts are compared in tiles of about this many shingles, which bounds a task's memory.
TILE_SHINGLES = 4_000_000


def shingle_sets(texts: list[str | None], width: int) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text; fewer words than `width` make one shingle."""
    out = []
    for _, raw in chunks(texts):
        words, counts = text_words(raw, BLANK_SEPARATED)
        at = 0
        for n in counts:
            own = words[at : at + n]
            out.append(np.unique(hash_windows(own, min(width, n))) if n else own)
            at += n
    return out


def _set_id(shingles: np.ndarray) -> int:
    """Equal for equal sets; -1 to -2**63 and 1 to 2**63 - 1 by chance otherwise."""
    total = mix(np.array([shingles.sum(), np.bitwise_xor.reduce(shingles), len(shingles)], dtype=np.uint64))
    return int(mix(total + np.arange(3, dtype=np.uint64)).sum(dtype=np.uint64).astype(np.int64))


def first_part(n: np.ndarray | int, similarity: int):
    """(needed, looked at): of n shingles in order, how many are looked at so that a similar set
    shares at least `needed` of them."""
    prefix = n - -(-similarity * n // 100) + 1
    needed = -(-prefix // 3)
    return needed, np.minimum(n, prefix + needed - 1)


def _read_sets(docs: DataFrame, width: int) -> DataFrame:
    """(doc_id, n_shingles, set_id) per row; doc_id may have any type."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = shingle_sets(batch.column("text").to_pylist(), width)
            sizes = pa.array([len(s) for s in sets], pa.int64())
            ids = pa.array([_set_id(s) if len(s) else 0 for s in sets], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), sizes, ids], ["doc_id", "n_shingles", "set_id"])

    schema = StructType([docs.schema["doc_id"]]).add("n_shingles", LongType()).add("set_id", LongType())
    return docs.select("doc_id", "text").mapInArrow(read, schema)


def _postings(docs: DataFrame, width: int, similarity: int, parts: int) -> DataFrame:
    """Packed lists of (shingle, set, set size), dealt by shingle: one row per batch, order and part."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            known = {}
            for s in shingle_sets(batch["text"].tolist(), width):
                if len(s):
                    known.setdefault(_set_id(s), s)
            ids, sizes = np.array([*known], dtype=np.int64), np.array([len(s) for s in known.values()], dtype=np.int64)
            looked_at = first_part(sizes, similarity)[1] if len(ids) else sizes
            for order in (0, 1):  # smallest hashes first, largest hashes first
                picked = [s[:k] if order == 0 else s[-k:] for s, k in zip(known.values(), looked_at, strict=True)]
                shingles = np.concatenate([np.empty(0, np.uint64), *picked])
                part = (shingles % np.uint64(parts)).astype(np.int64)
                by_part = np.argsort(part, kind="stable")
                edges = np.searchsorted(part[by_part], np.arange(parts + 1))
                owner = np.repeat(np.arange(len(ids)), looked_at)[by_part]
                shingles = shingles[by_part]
                cut = [(edges[p], edges[p + 1]) for p in range(parts)]
                rows = [
                    (order, p, shingles[a:b].tobytes(), ids[owner[a:b]].tobytes(), sizes[owner[a:b]].astype("<i4").tobytes())
                    for p, (a, b) in enumerate(cut)
                    if b > a
                ]
                yield pd.DataFrame(rows, columns=["order", "part", "shingles", "sets", "sizes"])

    schema = "order int, part int, shingles binary, sets binary, sizes binary"
    return docs.select("text").mapInPandas(read, schema)


def _meet(rows: pd.DataFrame, similarity: int) -> pd.DataFrame:
    """Sets that share shingles of one part: pairs for rare shingles, links to one set for common ones.

    Sets whose sizes differ too much to be similar make no pair.
    """
    join = lambda column, kind: np.frombuffer(b"".join(rows[column]), dtype=kind)
    shingles, sets, sizes = join("shingles", "<u8"), join("sets", "<i8"), join("sizes", "<i4")
    order = np.lexsort((sets, shingles))
    shingles, sets, sizes = shingles[order], sets[order], sizes[order]
    new = np.ones(len(sets), dtype=bool)
    new[1:] = (shingles[1:] != shingles[:-1]) | (sets[1:] != sets[:-1])  # copies have the same sets
    shingles, sets, sizes = shingles[new], sets[new], sizes[new]
    starts = np.flatnonzero(np.r_[True, shingles[1:] != shingles[:-1]])
    counts = np.diff(np.r_[starts, len(shingles)])
    found = []
    for m in range(2, COMMON + 1):
        runs = starts[counts == m]
        if len(runs):
            i, j = np.triu_indices(m, 1)
            found.append(np.stack([(runs[:, None] + i).ravel(), (runs[:, None] + j).ravel()]))
    a, b = np.concatenate(found, axis=1) if found else np.empty((2, 0), dtype=np.int64)
    near = 100 * np.minimum(sizes[a], sizes[b]).astype(np.int64) >= similarity * np.maximum(sizes[a], sizes[b]).astype(np.int64)
    a, b = a[near], b[near]
    pairs = pd.DataFrame({"a": sets[a], "b": sets[b], "n_a": sizes[a], "n_b": sizes[b]})
    pairs = pairs.groupby(["a", "b", "n_a", "n_b"], as_index=False).size().assign(common=False)
    common = counts > COMMON
    members = np.repeat(common, counts)
    links = pd.DataFrame({"a": sets[members], "b": np.repeat(sets[starts], counts)[members], "n_a": sizes[members]})
    links = links.groupby(["a", "b", "n_a"], as_index=False).size().assign(common=True, n_b=0)
    out = pd.concat([pairs, links], ignore_index=True).rename(columns={"size": "shared"})
    return out.assign(order=int(rows["order"].iloc[0]))[["order", "common", "a", "b", "n_a", "n_b", "shared"]]


def _candidates(met: DataFrame, similarity: int) -> DataFrame:
    """Edges (a, b) that connect all sets which may be similar."""
    needed = lambda n: F.ceil((n - F.ceil(F.lit(similarity) * n / 100) + 1) / 3)
    under = lambda order: F.sum(F.when(F.col("order") == order, F.col("shared")).otherwise(0))
    common = met.where("common").groupBy("a").agg(
        F.max("n_a").alias("n"), under(0).alias("common_0"), under(1).alias("common_1")
    )
    pairs = met.where("not common").groupBy("a", "b").agg(
        F.least(F.max("n_a"), F.max("n_b")).alias("n"), under(0).alias("shared_0"), under(1).alias("shared_1")
    )
    of = lambda side: common.select(F.col("a").alias(side), *[F.col(f"common_{o}").alias(f"{side}_{o}") for o in (0, 1)])
    pairs = pairs.join(of("a"), "a", "left").join(of("b"), "b", "left")
    # What a similar pair shares beyond the common shingles that both have.
    enough = lambda o: F.col(f"shared_{o}") >= needed(F.col("n")) - F.least(
        F.coalesce(f"a_{o}", F.lit(0)), F.coalesce(f"b_{o}", F.lit(0))
    )
    pairs = pairs.where(enough(0) & enough(1)).select("a", "b")
    # Sets that could share nothing but common shingles with a similar one, which may be this much smaller.
    least = needed(F.ceil(F.lit(similarity) * F.col("n") / 100))
    dense = common.where((F.col("common_0") >= least) & (F.col("common_1") >= least)).select("a")
    return pairs.union(met.where("common and order = 0").join(dense, "a", "left_semi").select("a", "b"))


def similar_groups(sets: list[np.ndarray], similarity: int) -> np.ndarray:
    """For each set the index of the first set that it is connected with by similar pairs.

    Similar sets share one of their rarest shingles, so a set is compared only with those that do.
    """
    sizes = np.array([len(s) for s in sets], dtype=np.int64)
    shingles, flat = np.unique(np.concatenate(sets), return_inverse=True)
    rarity = np.empty(len(shingles), dtype=np.int64)
    rarity[np.argsort(np.bincount(flat), kind="stable")] = np.arange(len(shingles))
    owner = np.repeat(np.arange(len(sets)), sizes)
    flat = rarity[flat]
    flat = flat[np.lexsort((flat, owner))]
    begins = np.cumsum(sizes) - sizes
    prefix = sizes - -(-similarity * sizes // 100) + 1
    in_prefix = np.arange(len(flat)) - begins[owner] < prefix[owner]
    by_shingle = np.argsort(flat[in_prefix], kind="stable")
    holders = owner[in_prefix][by_shingle]
    cuts = np.searchsorted(flat[in_prefix][by_shingle], np.arange(len(shingles) + 1))
    root, marked = np.full(len(sets), -1), np.zeros(len(shingles), dtype=bool)
    for first in range(len(sets)):
        if root[first] >= 0:
            continue
        root[first], todo = first, [first]
        while todo:
            at = todo.pop()
            own = flat[begins[at] : begins[at] + sizes[at]]
            near = np.concatenate([holders[cuts[s] : cuts[s + 1]] for s in own[: prefix[at]]])
            near = np.unique(near[root[near] < 0])
            if not len(near):
                continue
            ends = np.cumsum(sizes[near])
            places = np.repeat(begins[near] - ends + sizes[near], sizes[near]) + np.arange(ends[-1])
            marked[own] = True
            both = np.add.reduceat(marked[flat[places]], ends - sizes[near], dtype=np.int64)
            marked[own] = False
            near = near[100 * both >= similarity * (sizes[near] + sizes[at] - both)]
            root[near] = first
            todo += near.tolist()
    return root


def link_documents(docs: DataFrame, similarity: int = SIMILARITY, width: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, n_shingles, component_id): documents linked by similar sets of word shingles.

    Words are separated by blanks, A-Z lower-cased. Two documents are linked when they share at least
    `similarity` per cent of the shingles that either has; `component_id` is the smallest doc_id that
    links lead to. A text without words, or null, has no shingles and is linked with nothing. Rows with
    equal doc_id count as one document each. Columns other than doc_id and text are ignored.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "near-duplicates")
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    sets = materialize(_read_sets(docs, width), f"{folder}/sets")
    met = _postings(docs, width, similarity, parts).groupBy("order", "part").applyInPandas(
        lambda rows: _meet(rows, similarity), "order int, common boolean, a long, b long, n_a long, n_b long, shared long"
    )
    met = materialize(met, f"{folder}/met")
    maybe = connected_components(_candidates(met, similarity), f"{folder}/maybe")

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        found = zip(rows["set_id"], shingle_sets(rows["text"].tolist(), width), strict=True)
        # Different texts can share a doc_id; each set is taken from its own text, once.
        sets = {i: s for i, s in found if len(s) and _set_id(s) == i}
        if not sets:
            return pd.DataFrame({"a": [], "b": []}, dtype="int64")
        roots = similar_groups([*sets.values()], similarity)
        ids = np.array([*sets], dtype=np.int64)
        return pd.DataFrame({"a": ids, "b": ids[roots]})

    firsts = sets.where("n_shingles > 0").groupBy("set_id").agg(F.min("doc_id").alias("doc_id"), F.max("n_shingles").alias("n"))
    members = firsts.join(maybe.withColumnRenamed("node", "set_id"), "set_id")
    tiles = members.groupBy("root").agg(F.ceil(F.sum("n") / TILE_SHINGLES).cast("int").alias("tiles"))
    members = members.join(tiles, "root").withColumn("tile", F.pmod(F.xxhash64("set_id"), F.col("tiles")).cast("int"))
    texts = docs.select("doc_id", "text").join(members, "doc_id").withColumn("other", F.explode(F.expr("sequence(0, tiles - 1)")))
    near = (
        texts.select("root", "tile", "other", "set_id", "text")
        .groupBy("root", F.least("tile", "other").alias("i"), F.greatest("tile", "other").alias("j"))
        .applyInPandas(compare, "a long, b long")
    )
    near = connected_components(near, f"{folder}/near").withColumnRenamed("node", "set_id")
    linked = firsts.join(near, "set_id", "left").withColumn("root", F.coalesce("root", "set_id"))
    lowest = linked.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return sets.join(linked.select("set_id", "root").join(lowest, "root").drop("root"), "set_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def keep_one_per_group(
    docs: DataFrame, row: Column, similarity: int = SIMILARITY, width: int = SHINGLE_WORDS
) -> DataFrame:
    """One row of each group of similar texts, with all its columns: the one with the smallest doc_id.

    `row` tells the rows of `docs` apart and stays the same when they are read again, such as a file and
    the position in it. Every row counts as a document of its own: of repeated rows one is kept, different
    texts with equal doc_id are all kept, and a row without doc_id is kept unless it is similar to another.
    """
    rows = docs.withColumn("_row", row)
    # Ordered by doc_id, those without one last.
    own_id = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "_row").alias("doc_id")
    linked = link_documents(rows.select(own_id, "text"), similarity, width)
    kept = linked.where("doc_id._row = component_id._row").select("doc_id._row")
    return rows.join(kept, "_row", "left_semi").drop("_row")


def link_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return link_documents(spark.read.parquet(f"{data_dir}/documents.parquet"))
