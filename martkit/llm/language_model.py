"""Language-model scores of texts: deleted interpolation of word pair, word and uniform estimates.

The probability of a word after another mixes what the pair's, the word's and no counts at all say. How
much each is trusted depends on how often the word before was seen; those weights are learned by
expectation maximisation on texts whose own counts are taken out first.

No count table is ever sent whole. Texts are kept in chunks of hashed words; each chunk asks for the
counts of its distinct words and pairs, dealt by hash over all tasks, and gets them back.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.llm.words import BLANK_SEPARATED, chunks, hash_windows, text_words
from martkit.session import run_folder

FOLDS = 10
HELD_OUT_FOLD, TUNING_FOLD = 0, 1
END = np.uint64(0x656E64)  # the hash of the end of a text, which also stands before its first word
CHUNK_BYTES = 2_000_000
FREQUENCY_BUCKETS = 16
STEPS_PER_OCTAVE = 4
ROUNDS = 100


def to_planes(numbers: np.ndarray) -> bytes:
    """Numbers as all their first bytes, then all second bytes and so on; small numbers then compress well."""
    return numbers.view(np.uint8).reshape(-1, numbers.itemsize).T.tobytes()


def from_planes(raw: bytes, kind: str) -> np.ndarray:
    """The numbers of type `kind` that `to_planes` was given."""
    planes = np.frombuffer(raw, dtype=np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(planes.T).view(kind).ravel()


def _chunked(docs: DataFrame) -> DataFrame:
    """Texts as runs of word numbers, with the hash of each number; tuning texts in chunks of their own."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        made = TaskContext.get().partitionId() << 32
        for batch in batches:
            for tuning, group in batch.groupby(batch["fold"] == TUNING_FOLD):
                held, size, first = [], 0, 0
                texts = group["text"].tolist()
                for at, raw in chunks(texts):
                    held.append(text_words(raw, BLANK_SEPARATED))
                    size += sum(map(len, raw))
                    done = at + len(raw)
                    if size >= CHUNK_BYTES or done == len(texts):
                        words, counts = (np.concatenate(x) for x in zip(*held, strict=True))
                        ends = np.cumsum(counts)
                        tokens = np.insert(words, ends, END)
                        known, numbers = np.unique(tokens, return_inverse=True)
                        own = group.iloc[first:done]
                        yield pd.DataFrame(
                            {
                                "chunk": [made],
                                "tuning": [bool(tuning)],
                                "doc_ids": [own["doc_id"].to_numpy(dtype=np.int64)],
                                "unnamed": [own["unnamed"].to_numpy(dtype=bool)],
                                "held_out": [(own["fold"] == HELD_OUT_FOLD).to_numpy()],
                                "sizes": [counts.astype(np.int64) + 1],
                                "words": [known.tobytes()],
                                "numbers": [zlib.compress(numbers.astype("<u4").tobytes(), 1)],
                            }
                        )
                        made, held, size, first = made + 1, [], 0, done

    schema = "chunk long, tuning boolean, doc_ids array<long>, unnamed array<boolean>, held_out array<boolean>, sizes array<long>, words binary, numbers binary"
    fold = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % FOLDS, F.lit(HELD_OUT_FOLD)).cast("int")
    # A null among whole numbers would turn all of them into floats in pandas.
    doc_id = F.coalesce(F.col("doc_id").cast("long"), F.lit(0)).alias("doc_id")
    rows = docs.select(doc_id, F.col("doc_id").isNull().alias("unnamed"), "text", fold.alias("fold"))
    return rows.mapInPandas(read, schema)


class Chunk:
    """A chunk's tokens, and the distinct words and pairs that it needs counts of."""

    def __init__(self, row: pd.Series):
        self.words, numbers = np.frombuffer(row["words"], dtype="<u8"), np.frombuffer(zlib.decompress(row["numbers"]), dtype="<u4")
        self.numbers = numbers.astype(np.int64)
        self.sizes = np.array(row["sizes"], dtype=np.int64)
        self.doc_ids = pd.arrays.IntegerArray(np.array(row["doc_ids"], dtype=np.int64), np.array(row["unnamed"], dtype=bool))
        self.held_out = np.array(row["held_out"], dtype=bool)
        self.before = np.r_[np.searchsorted(self.words, END), self.numbers[:-1]]
        pairs, self.pair_numbers = np.unique(self.before * len(self.words) + self.numbers, return_inverse=True)
        left, right = np.divmod(pairs, len(self.words))
        sides = np.stack([self.words[left], self.words[right]], axis=1).ravel()
        self.keys = np.concatenate([self.words, hash_windows(sides, 2)[::2]])
        trained = np.repeat(~self.held_out, self.sizes)
        count = lambda numbers, n: np.bincount(numbers[trained], minlength=n)
        self.own = np.concatenate([count(self.numbers, len(self.words)), count(self.pair_numbers, len(pairs))])

    def parts(self, parts: int) -> np.ndarray:
        return (self.keys % np.uint64(parts)).astype(np.int64)


def _requests(chunked: DataFrame, parts: int) -> DataFrame:
    def ask(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, row in batch.iterrows():
                chunk = Chunk(row)
                part, n_words = chunk.parts(parts), len(chunk.words)
                order = np.argsort(part, kind="stable")
                edges = np.searchsorted(part[order], np.arange(parts + 1))
                cut = [order[edges[p] : edges[p + 1]] for p in range(parts)]
                yield pd.DataFrame(
                    {
                        "chunk": row["chunk"],
                        "part": np.arange(parts),
                        "n_words": [int((at < n_words).sum()) for at in cut],
                        "keys": [chunk.keys[at].tobytes() for at in cut],
                        "own": [to_planes(chunk.own[at].astype("<u4")) for at in cut],
                    }
                )

    return chunked.mapInPandas(ask, "chunk long, part long, n_words long, keys binary, own binary")


def _answer(rows: pd.DataFrame) -> pd.DataFrame:
    """Sums of the chunks' own counts, in the order that each chunk asked; `distinct` words on the first."""
    keys = [np.frombuffer(k, dtype="<u8") for k in rows["keys"]]
    own = np.concatenate([from_planes(c, "<u4") for c in rows["own"]])
    known, at = np.unique(np.concatenate(keys), return_inverse=True)
    total = np.bincount(at, weights=own, minlength=len(known)).astype("<u8")
    cuts = np.cumsum([len(k) for k in keys])[:-1]
    is_word = np.zeros(len(known), dtype=bool)
    answers = np.split(at, cuts)
    for numbers, n in zip(answers, rows["n_words"], strict=True):
        is_word[numbers[:n]] = True
    distinct = np.zeros(len(rows), dtype=np.int64)
    distinct[0] = (is_word & (total > 0)).sum()
    return pd.DataFrame(
        {"chunk": rows["chunk"], "part": rows["part"], "distinct": distinct, "counts": [to_planes(total[a]) for a in answers]}
    )


def _counts(chunk: Chunk, answers: pd.DataFrame, parts: int) -> np.ndarray:
    """The answers put back in the order of the chunk's keys."""
    part, out = chunk.parts(parts), np.zeros(len(chunk.keys), dtype=np.int64)
    order = np.argsort(part, kind="stable")
    out[order] = np.concatenate([from_planes(c, "<u8") for c in answers.sort_values("part")["counts"]])
    return out


def _estimates(chunk: Chunk, counts: np.ndarray, n: int, v: int) -> tuple[np.ndarray, ...]:
    """Per token: frequency bucket of the word before, and the pair's, the word's and the uniform estimate."""
    words, pairs = counts[: len(chunk.words)], counts[len(chunk.words) :]
    before = words[chunk.before]
    bucket = np.minimum(np.log2(before + 1).astype(np.int64), FREQUENCY_BUCKETS - 1)
    return bucket, pairs[chunk.pair_numbers] / np.maximum(before, 1), words[chunk.numbers] / max(n, 1), 1 / (v + 1)


def learn_weights(cells: pd.DataFrame) -> np.ndarray:
    """Weights (frequency bucket x pair, word, uniform) that make held-out counts most likely.

    `cells` counts tokens by bucket and by how many steps the pair's and the word's estimates lie above
    the uniform one (-1: estimate 0). Buckets without tokens share the weights of all tokens.
    """

    def fit(rows: pd.DataFrame, weights: np.ndarray) -> np.ndarray:
        above = lambda steps: np.where(steps < 0, 0.0, 2.0 ** ((steps + 0.5) / STEPS_PER_OCTAVE))
        estimates = np.stack([above(rows["pair"].to_numpy()), above(rows["word"].to_numpy()), np.ones(len(rows))])
        n = rows["n"].to_numpy()
        for _ in range(ROUNDS):
            share = weights[:, None] * estimates
            weights = (share / share.sum(axis=0) * n).sum(axis=1) + 1e-3  # no estimate is ever ruled out
            weights /= weights.sum()
        return weights

    start = np.full(3, 1 / 3)
    overall = fit(cells, start) if len(cells) else start
    groups = dict(list(cells.groupby("bucket")))
    return np.stack([fit(groups[b], overall) if b in groups else overall for b in range(FREQUENCY_BUCKETS)])


def score_texts(docs: DataFrame) -> DataFrame:
    """Score every text under a model learned from the documents outside the held-out tenth.

    Returns doc_id, held_out (crc32 of the id as text, modulo 10, is 0), n_tokens (words and one end),
    n_known (tokens seen in training), train_tokens, base_score (log10 probability under smoothed word
    counts alone) and score (log10 probability under the mixed model). Words are separated by blanks,
    A-Z lower-cased; a null text has only its end. A row without
    doc_id keeps none and is held out; repeated rows are scored, and learned from, one by one. Columns other than doc_id and text are ignored.
    """
    spark = docs.sparkSession
    folder, parts = run_folder(spark, "language-model"), int(spark.conf.get("spark.sql.shuffle.partitions"))
    _chunked(docs).write.option("compression", "zstd").parquet(f"{folder}/chunks")
    chunked = spark.read.parquet(f"{folder}/chunks")
    answers = _requests(chunked, parts).groupBy("part").applyInPandas(
        _answer, "chunk long, part long, distinct long, counts binary"
    )
    answers.write.option("compression", "zstd").parquet(f"{folder}/counts")
    answers = spark.read.parquet(f"{folder}/counts")
    v = answers.agg(F.sum("distinct")).first()[0] or 0
    training = F.expr("aggregate(zip_with(sizes, held_out, (n, h) -> if(h, 0L, n)), 0L, (a, b) -> a + b)")
    n = chunked.agg(F.sum(training)).first()[0] or 0

    def compare(rows: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        if rows.empty:
            return pd.DataFrame(columns=["bucket", "pair", "word", "n"])
        chunk = Chunk(rows.iloc[0])
        rest = _counts(chunk, answers, parts) - chunk.own  # a text must not be judged by its own counts
        bucket, pair, word, uniform = _estimates(chunk, rest, n - int(chunk.sizes.sum()), v)
        steps = lambda p: np.where(p > 0, np.log2(np.maximum(p / uniform, 1)) * STEPS_PER_OCTAVE, -1).astype(np.int64)
        cells = pd.DataFrame({"bucket": bucket, "pair": steps(pair), "word": steps(word)})
        return cells.groupby(["bucket", "pair", "word"], as_index=False).size().rename(columns={"size": "n"})

    tuning = chunked.where("tuning")
    cells = (
        tuning.groupBy("chunk")
        .cogroup(answers.join(tuning.select("chunk"), "chunk", "left_semi").groupBy("chunk"))
        .applyInPandas(compare, "bucket long, pair long, word long, n long")
        .groupBy("bucket", "pair", "word")
        .agg(F.sum("n").alias("n"))
    )
    weights = learn_weights(cells.toPandas())  # at most a few steps and buckets, whatever the input

    def score(rows: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        chunk = Chunk(rows.iloc[0])
        counts = _counts(chunk, answers, parts)
        bucket, pair, word, uniform = _estimates(chunk, counts, n, v)
        mixed = weights[bucket, 0] * pair + weights[bucket, 1] * word + weights[bucket, 2] * uniform
        seen = counts[chunk.numbers]
        begins = np.cumsum(chunk.sizes) - chunk.sizes
        per_text = lambda x: np.add.reduceat(x, begins)
        return pd.DataFrame(
            {
                "doc_id": chunk.doc_ids,
                "held_out": chunk.held_out,
                "n_tokens": chunk.sizes,
                "n_known": per_text((seen > 0).astype(np.int64)),
                "train_tokens": n,
                "base_score": per_text(np.log10((seen + 0.1) / (n + 0.1 * (v + 1)))),
                "score": per_text(np.log10(mixed)),
            }
        )

    schema = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    return chunked.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInPandas(score, schema)


def score_texts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return score_texts(spark.read.parquet(f"{data_dir}/documents.parquet"))
