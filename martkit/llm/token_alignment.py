"""Alignment of two tokenizers: which tokens of one cover the same bytes as which tokens of the other.

Places where tokens of both end are cuts. A text is divided at a cut near its middle, then both halves in the
same way; a part without a cut inside is a group, the smallest piece that both tokenizers agree on.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martkit.llm.byte_tokens import ByteTokens, byte_tokens
from martkit.llm.token_pieces import tokenizer_file
from martkit.session import run_folder

# Texts are handled in runs of about this many bytes; a longer text is a run of its own.
CHUNK_BYTES = 4_000_000
CHUNK_TEXTS = 50_000
NEAR_PROBES = 4


def shared_ends(ends_a: np.ndarray, ends_b: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Which tokens of A end where a token of B ends, found by dividing the parts `first` to `last`.

    Both arrays of ends rise, and the last token of every part is known to end at a cut. All parts of one
    depth are divided at once.
    """
    is_cut = np.zeros(len(ends_a), dtype=bool)
    is_cut[last] = True
    shared = lambda at: ends_b[np.searchsorted(ends_b, ends_a[at])] == ends_a[at]
    lo, hi = first, last
    while True:
        lo, hi = lo[hi > lo], hi[hi > lo]
        if not len(lo):
            return is_cut
        middle = (lo + hi - 1) // 2
        cut, open_ = np.full(len(lo), -1), np.arange(len(lo))
        for step in range(NEAR_PROBES):  # the middle, then the nearest ends on both sides
            at = middle[open_] + (step + 1) // 2 * (1 if step % 2 else -1)
            inside = (at >= lo[open_]) & (at < hi[open_])
            found = np.zeros(len(open_), dtype=bool)
            found[inside] = shared(at[inside])
            cut[open_[found]] = at[found]
            open_ = open_[~found]
        open_ = open_[hi[open_] - lo[open_] > NEAR_PROBES - 1]
        if len(open_):  # all ends of what is left; the one nearest to the middle counts
            sizes = hi[open_] - lo[open_]
            begins = np.cumsum(sizes) - sizes
            at = np.arange(sizes.sum()) + np.repeat(lo[open_] - begins, sizes)
            away = np.where(shared(at), np.abs(at - np.repeat(middle[open_], sizes)), len(ends_a))
            nearest = np.minimum.reduceat(away * len(ends_a) + at, begins)
            some = nearest < len(ends_a) ** 2
            cut[open_[some]] = nearest[some] % len(ends_a)
        lo, hi, cut = lo[cut >= 0], hi[cut >= 0], cut[cut >= 0]
        is_cut[cut] = True
        lo, hi = np.concatenate([lo, cut + 1]), np.concatenate([cut, hi])


def number_texts(largest: int, separators: str) -> np.ndarray:
    """Decimal numbers with each separator behind them, as fixed-width bytes: row by separator."""
    return np.array([[f"{i}{s}" for i in range(largest + 1)] for s in separators], dtype=f"S{len(str(largest)) + 1}")


class Aligner:
    """Aligns runs of texts between two tokenizers."""

    def __init__(self, path_a: str, path_b: str):
        self.a, self.b = byte_tokens(path_a), byte_tokens(path_b)
        self.numbers = number_texts(max(len(self.a.entries), len(self.b.entries)) - 1, ",|;")
        self.digits = np.char.str_len(self.numbers[0])

    @staticmethod
    def _tokens(tokens: ByteTokens, texts: list[str]) -> list[list[int]]:
        return tokens.ids(texts if tokens.own_space else [f" {t}" for t in texts])

    def align(self, texts: list[str | None]) -> dict[str, object]:
        """Counts and the group digest of every text, and how often the texts link each pair of ids.

        Pairs are a * (size of B) + b, in rising order; `n_docs` says how many texts link each one, `docs` and
        `times` which ones and how often.
        """
        n = len(texts)
        out = {name: np.zeros(n, dtype=np.int64) for name in ("n_a", "n_b", "n_groups", "n_links")}
        digests = [""] * n
        known = [i for i, t in enumerate(texts) if t]
        both = [self._tokens(tokens, [texts[i] for i in known]) for tokens in (self.a, self.b)]
        kept, ids = [], ([], [])
        for i, *own in zip(known, *both, strict=True):
            raw = f" {texts[i]}".encode()
            if all(b"".join(map(t.entries.__getitem__, o)) == raw for t, o in zip((self.a, self.b), own, strict=True)):
                kept.append(i)
                for all_ids, o in zip(ids, own, strict=True):
                    all_ids.append(np.array(o, dtype=np.int64))
        none = np.empty(0, dtype=np.int64)
        pairs, n_docs, docs, times = none, none, none, none
        if kept:
            a, b = np.concatenate(ids[0]), np.concatenate(ids[1])
            out["n_a"][kept], out["n_b"][kept] = n_a, n_b = [np.array([len(o) for o in own]) for own in ids]
            ends_a, ends_b = np.cumsum(self.a.sizes[a]), np.cumsum(self.b.sizes[b])
            last_a, last_b = np.cumsum(n_a) - 1, np.cumsum(n_b) - 1
            cuts = np.flatnonzero(shared_ends(ends_a, ends_b, last_a - n_a + 1, last_a))
            cuts_b = np.searchsorted(ends_b, ends_a[cuts])
            out["n_groups"][kept] = np.diff(np.searchsorted(cuts, last_a, "right"), prepend=0)
            for i, digest in zip(kept, self._digests(a, b, cuts, cuts_b, last_a, last_b), strict=True):
                digests[i] = digest
            # Each stretch between two ends of either tokenizer links the two tokens that cover it.
            ends = np.sort(np.concatenate([ends_a, np.delete(ends_b, cuts_b)]), kind="stable")
            out["n_links"][kept] = np.diff(np.searchsorted(ends, ends_a[last_a], "right"), prepend=0)
            links = a[np.searchsorted(ends_a, ends)] * len(self.b.entries) + b[np.searchsorted(ends_b, ends)]
            keys = np.sort(links * n + np.repeat(kept, out["n_links"][kept]))
            starts = np.flatnonzero(np.diff(keys, prepend=-1))
            times, (of_pair, docs) = np.diff(starts, append=len(keys)), np.divmod(keys[starts], n)
            firsts = np.flatnonzero(np.diff(of_pair, prepend=-1))
            pairs, n_docs = of_pair[firsts], np.diff(firsts, append=len(of_pair))
        return out | {"groups_sha256": digests, "pairs": pairs, "n_docs": n_docs, "docs": docs, "times": times}

    def _digests(self, a, b, cuts, cuts_b, last_a, last_b) -> Iterator[str]:
        """Digest of every text's groups, written as `a1,a2|b1;a3|b2,b3`."""
        size_a, size_b = np.diff(cuts, prepend=-1), np.diff(cuts_b, prepend=-1)
        place_a = np.arange(len(a)) + np.repeat(cuts_b - size_b + 1, size_a)
        place_b = np.arange(len(b)) + np.repeat(cuts + 1, size_b)
        ids, separators = np.empty(len(a) + len(b), dtype=np.int64), np.zeros(len(a) + len(b), dtype=np.int64)
        ids[place_a], ids[place_b] = a, b
        separators[place_a[cuts]], separators[place_b[cuts_b]] = 1, 2
        written = self.numbers[separators, ids].tobytes().replace(b"\0", b"")
        stops = np.cumsum(self.digits[ids])[last_a + last_b + 1].tolist()
        start = 0
        for stop in stops:
            yield hashlib.sha256(written[start : stop - 1]).hexdigest()
            start = stop


COUNTS = ["n_a", "n_b", "n_groups", "n_links"]


def _aligned_runs(docs: DataFrame, path_a: str, path_b: str) -> DataFrame:
    """One row per run of texts, with what `Aligner.align` gives as arrays."""
    doc_type = docs.schema["doc_id"].dataType
    schema = T.StructType([T.StructField("doc_id", T.ArrayType(doc_type))])
    for name in [*COUNTS, "pairs", "n_docs"]:
        schema = schema.add(name, T.ArrayType(T.LongType()))
    schema = schema.add("groups_sha256", T.ArrayType(T.StringType())).add("docs", "binary").add("times", "binary")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(path_a, path_b)

        def row(rows: list[pa.RecordBatch]) -> pa.RecordBatch:
            table = pa.Table.from_batches(rows)
            found = aligner.align(table["text"].to_pylist())
            found |= {c: found[c].astype("<u4").tobytes() for c in ("docs", "times")}
            ids = table["doc_id"].combine_chunks()
            found["doc_id"] = ids
            columns = []
            for field in schema.fields:
                value = found[field.name]
                if isinstance(value, bytes):
                    columns.append(pa.array([value], pa.binary()))
                else:
                    value = value if isinstance(value, pa.Array) else pa.array(value)
                    columns.append(pa.ListArray.from_arrays(pa.array([0, len(value)], pa.int32()), value))
            return pa.RecordBatch.from_arrays(columns, schema.fieldNames())

        held, size, count = [], 0, 0
        for batch in batches:
            lengths = np.array([len(t.as_py() or "") for t in batch["text"]], dtype=np.int64)
            start = 0
            for i, length in enumerate(lengths.tolist()):
                if count and (size + length > CHUNK_BYTES or count >= CHUNK_TEXTS):
                    yield row([*held, batch.slice(start, i - start)])
                    held, size, count, start = [], 0, 0, i
                size, count = size + length, count + 1
            held.append(batch.slice(start))
        if count:
            yield row(held)

    return docs.select("doc_id", "text").mapInArrow(run, schema)


def align_tokens(docs: DataFrame, path_a: str, path_b: str) -> DataFrame:
    """Per document how the tokens of two tokenizer files cover each other, and how usual their links are.

    Two tokens are linked where their bytes overlap. Returns doc_id, n_a, n_b (tokens), n_groups, n_links,
    n_best (links that no other one of the same A id beats in the number of documents that hold it),
    count_sum (that number, summed over the links) and groups_sha256, the digest of the groups.

    A null or empty text, or one that a tokenizer changes, has no tokens: zeros and an empty digest. Repeated
    rows each count as a document. Columns other than doc_id and text are ignored. Counts of id pairs are
    summed per run of texts before they are shuffled, and only what a run needs is sent back to it.
    """
    spark = docs.sparkSession
    folder = f"{run_folder(spark, 'alignment')}/runs"
    runs = _aligned_runs(docs, path_a, path_b).withColumn("run", F.monotonically_increasing_id())
    runs.write.option("compression", "zstd").parquet(folder)
    runs = spark.read.schema(runs.schema).parquet(folder)

    size_b = len(byte_tokens(path_b).entries)
    each = F.explode(F.arrays_zip("pairs", "n_docs")).alias("p")
    counts = runs.select(each).groupBy(F.col("p.pairs").alias("pair")).agg(F.sum("p.n_docs").alias("n"))
    of_same_a = Window.partitionBy(F.expr(f"pair div {size_b}"))
    counts = counts.withColumn("best", F.col("n") == F.max("n").over(of_same_a))
    wanted = runs.select("run", F.explode("pairs").alias("pair")).join(counts, "pair")
    answers = wanted.groupBy("run").agg(F.sort_array(F.collect_list(F.struct("pair", "n", "best"))).alias("c"))
    answers = answers.select("run", F.col("c.n").alias("n"), F.col("c.best").alias("best"))

    kept = ["doc_id", *COUNTS, "groups_sha256"]
    joined = runs.drop("pairs").join(answers, "run", "left")
    types = {f.name: f.dataType.elementType for f in runs.schema.fields if isinstance(f.dataType, T.ArrayType)}
    schema = T.StructType([T.StructField(c, types[c]) for c in kept]).add("n_best", "long").add("count_sum", "long")
    return joined.mapInArrow(_sum_links, schema).select(
        "doc_id", *COUNTS, "n_best", "count_sum", "groups_sha256"
    )


def _sum_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Turns runs with their answers into documents."""
    names = ["doc_id", *COUNTS, "groups_sha256"]
    for batch in batches:
        for i in range(len(batch)):
            row = {c: batch[c][i] for c in batch.schema.names}
            columns = [row[c].values for c in names]
            docs, times = (np.frombuffer(row[c].as_py(), dtype="<u4").astype(np.int64) for c in ("docs", "times"))
            best, total = np.zeros((2, len(columns[0])), dtype=np.int64)
            if len(docs):
                of_pair = np.repeat(np.arange(len(row["n"].values)), row["n_docs"].values.to_numpy())
                np.add.at(total, docs, times * row["n"].values.to_numpy()[of_pair])
                np.add.at(best, docs, times * row["best"].values.to_numpy(zero_copy_only=False)[of_pair])
            yield pa.RecordBatch.from_arrays([*columns, pa.array(best), pa.array(total)], [*names, "n_best", "count_sum"])


def align_tokens_job(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return align_tokens(docs, tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"))
