"""Token files: the ids of every text, in order, in a compact binary form.

A token folder holds two Parquet tables. `vocabulary` (token, rank) ranks the token ids by how often
they occur. `texts` has one row per text in file order: id columns, part and start_in_part (its place),
n_tokens, and the ranks as control bytes and data bytes. Each control byte says for four ranks how many
bytes (1 to 4) each takes in the data; frequent tokens have small ranks and take one byte.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martkit.llm.token_pieces import largest_id, text_encoder, tokenizer_file
from martkit.session import run_folder

# Byte lengths of the four ranks that each control byte stands for.
LENGTHS = np.array([[(c >> 2 * k & 3) + 1 for k in range(4)] for c in range(256)], dtype=np.int64)


def pack(ranks: np.ndarray) -> tuple[bytes, bytes]:
    """(control bytes, data bytes) of an array of unsigned 32-bit numbers."""
    ranks = ranks.astype("<u4")
    extra = (ranks >= 1 << 8).astype(np.uint8) + (ranks >= 1 << 16) + (ranks >= 1 << 24)
    codes = np.zeros((-(-len(ranks) // 4), 4), dtype=np.uint8)
    codes.ravel()[: len(ranks)] = extra
    control = (codes << np.array([0, 2, 4, 6], dtype=np.uint8)).sum(axis=1, dtype=np.uint8)
    used = np.arange(4) <= extra[:, None]
    return control.tobytes(), ranks.view(np.uint8).reshape(-1, 4)[used].tobytes()


def unpack(control: bytes, data: bytes, n: int) -> np.ndarray:
    """The `n` numbers that `pack` was given."""
    lengths = LENGTHS[np.frombuffer(control, dtype=np.uint8)].ravel()[:n]
    starts = np.cumsum(lengths) - lengths
    raw, ranks = np.frombuffer(data, dtype=np.uint8), np.zeros(n, dtype=np.uint32)
    for k in range(4):
        longer = lengths > k
        ranks[longer] |= raw[starts[longer] + k].astype(np.uint32) << np.uint32(8 * k)
    return ranks


def token_frequencies(encoded: DataFrame, id_type: str) -> DataFrame:
    """(token, n): how often each token id occurs in `ids`, each task sending only its own sums."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(0, dtype=np.int64)
        for batch in batches:
            found = np.bincount(np.frombuffer(b"".join(batch["ids"]), dtype=id_type), minlength=len(total))
            found[: len(total)] += total
            total = found
        seen = np.flatnonzero(total)
        yield pd.DataFrame({"token": seen, "n": total[seen]})

    return encoded.select("ids").mapInPandas(count, "token long, n long").groupBy("token").agg(F.sum("n").alias("n"))


def write_tokens(texts: DataFrame, folder: str, tokenizer: str, end_token: int, order: list[str]) -> None:
    """Write the token ids of all texts to a new `folder`, sorted by the columns in `order`.

    Each text (null: empty) ends with `end_token`. The `order` columns are stored with the tokens,
    others are not; rows that are equal in them keep a fixed order by their tokens. `tokenizer` is a
    file that the driver and every executor can read. Nothing but the vocabulary's ranks reaches the driver.

    Texts are encoded once, into a table in a run folder of its own; ranking, sorting and packing read that.
    Ids are stored and sorted there in two bytes each where the tokenizer has no larger ones.
    """
    spark = texts.sparkSession
    id_type = "<u2" if max(end_token, largest_id(tokenizer)) < 1 << 16 else "<u4"
    width = np.dtype(id_type).itemsize

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode_text, end = text_encoder(tokenizer), np.array([end_token], dtype=id_type).tobytes()
        stored = lambda text: np.frombuffer(encode_text(text), dtype="<u4").astype(id_type).tobytes()
        for batch in batches:
            ids = [stored(text) + end if text else end for text in batch["text"]]
            yield batch.drop(columns="text").assign(ids=ids)

    columns = lambda df, *more: df.select(*order, *[F.lit(None).cast(t).alias(c) for c, t in more]).schema
    encoded_folder = f"{run_folder(spark, 'encoded')}/ids"
    encoded = texts.select(*order, "text").mapInPandas(encode, columns(texts, ("ids", "binary")))
    encoded.write.option("compression", "zstd").parquet(encoded_folder)
    encoded = spark.read.schema(encoded.schema).parquet(encoded_folder)

    frequencies = token_frequencies(encoded, id_type).toPandas()  # a row per known token id
    ranked = frequencies.sort_values(["n", "token"], ascending=[False, True])["token"].to_numpy(dtype=np.int64)
    rank_of = np.zeros(max([end_token, *ranked]) + 1, dtype="<u4")
    rank_of[ranked] = np.arange(len(ranked))
    vocabulary = pd.DataFrame({"token": ranked, "rank": np.arange(len(ranked))})
    spark.createDataFrame(vocabulary, "token long, rank long").coalesce(1).write.parquet(f"{folder}/vocabulary")

    def pack_in_order(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part, start = TaskContext.get().partitionId(), 0
        for batch in batches:
            packed = [pack(rank_of[np.frombuffer(ids, dtype=id_type)]) for ids in batch["ids"]]
            n_tokens = batch["ids"].map(len) // width
            ends = start + n_tokens.cumsum()
            yield batch.drop(columns="ids").assign(
                n_tokens=n_tokens, control=[c for c, _ in packed], data=[d for _, d in packed],
                part=part, start_in_part=ends - n_tokens,
            )
            start = int(ends.iloc[-1]) if len(ends) else start

    written = [("n_tokens", "long"), ("control", "binary"), ("data", "binary"), ("part", "long"), ("start_in_part", "long")]
    in_order = encoded.repartitionByRange(*order).sortWithinPartitions(*order, "ids")
    in_order.mapInPandas(pack_in_order, columns(texts, *written)).write.parquet(f"{folder}/texts")


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """One row per text: its order columns, start (ids of all texts before it), n_tokens and `ids`,
    the token ids as little-endian unsigned 32-bit integers."""
    vocabulary = spark.read.parquet(f"{folder}/vocabulary").toPandas()
    token_of = np.zeros(len(vocabulary), dtype="<u4")
    token_of[vocabulary["rank"]] = vocabulary["token"]
    texts = spark.read.parquet(f"{folder}/texts")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = texts.groupBy("part").agg(F.sum("n_tokens").alias("n"))  # a row per file at most
    parts = parts.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("part_start"))
    placed = texts.join(F.broadcast(parts), "part").withColumn("start", F.col("part_start") + F.col("start_in_part"))
    placed = placed.drop("part", "part_start", "start_in_part")

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = zip(batch["control"], batch["data"], batch["n_tokens"], strict=True)
            yield batch.drop(columns=["control", "data"]).assign(ids=[token_of[unpack(*r)].tobytes() for r in rows])

    schema = placed.drop("control", "data").withColumn("ids", F.lit(None).cast("binary")).schema
    return placed.mapInPandas(decode, schema)


def token_digests(tokens: DataFrame) -> DataFrame:
    """What `read_tokens` gave, with the ids replaced by their unsigned crc32."""
    return tokens.withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def encode_documents(docs: DataFrame, tokenizer: str, end_token: int = 1, order: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Write the documents' tokens to a new run folder and return the digests of what the files hold."""
    folder = run_folder(docs.sparkSession, "tokens")
    write_tokens(docs, folder, tokenizer, end_token, list(order))
    return token_digests(read_tokens(docs.sparkSession, folder))


def encode_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return encode_documents(docs, tokenizer_file("word_bpe_49k.json")).select(
        "doc_id", "start", "n_tokens", "ids_crc32"
    )
