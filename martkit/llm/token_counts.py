"""Token counts of every prefix of a text, from one pass over it.

The count at a token's end is the number of tokens up to there. With these running counts stored, where to
cut a text to a token budget, and whether it fits one, are look-ups: no text is encoded again.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.llm.byte_tokens import byte_tokens, is_byte_level
from martkit.llm.token_pieces import load_tokenizer, tokenizer_file

# Texts are counted and handed on in runs of about this many characters.
RUN_CHARS = 1_000_000


def _by_bytes(path: str) -> Callable[[str], tuple[np.ndarray, np.ndarray]]:
    """Running counts from the bytes of each token: a character is complete where the next token begins one."""
    tokens = byte_tokens(path)
    begun = np.array([sum(b & 0xC0 != 0x80 for b in entry) for entry in tokens.entries])
    goes_on = np.array([entry[:1] != b"" and entry[0] & 0xC0 == 0x80 for entry in tokens.entries])

    def count(text: str) -> tuple[np.ndarray, np.ndarray]:
        ids = np.array(tokens.ids([text], special=True)[0], dtype=np.int64)
        whole = np.flatnonzero(~np.append(goes_on[ids[1:]], False))
        return np.cumsum(begun[ids])[whole].astype(np.int32), (whole + 1).astype(np.int32)

    return count


def _by_offsets(path: str) -> Callable[[str], tuple[np.ndarray, np.ndarray]]:
    """Running counts from where the tokenizer's library says that each token ends."""
    encode, _ = load_tokenizer(path, ends=True)

    def count(text: str) -> tuple[np.ndarray, np.ndarray]:
        ends = np.array(encode([text])[0], dtype=np.int64)
        if not len(ends):
            return np.array([len(text)], np.int32), np.zeros(1, np.int32)
        ends[-1] = len(text)
        # Tokens that share a character all end with it: only the last of them completes it.
        whole = np.flatnonzero((np.diff(ends, append=len(text) + 1) > 0) & (ends > 0))
        return ends[whole].astype(np.int32), (whole + 1).astype(np.int32)

    return count


def running_counts(path: str) -> Callable[[str], tuple[np.ndarray, np.ndarray]]:
    """Gives for a text (code points, tokens) of every prefix that ends with a token; the last is the whole text."""
    return _by_bytes(path) if is_byte_level(path) else _by_offsets(path)


def prefix_token_counts(texts: DataFrame, tokenizer: str) -> DataFrame:
    """`texts` (with a string column text) plus `prefix_ends` and `prefix_tokens`, replacing columns of these names.

    The k-th entries say how many code points a prefix of the text has, and how many tokens. There is an
    entry for every token that ends with a character, inside words and long texts without blanks too;
    the last entry is the whole text. A null or empty text has none, and every row is counted by itself.
    `tokenizer` is a file that every executor can read.
    """
    texts = texts.drop("prefix_ends", "prefix_tokens")
    empty = F.lit(None).cast("array<int>")
    schema = texts.select("*", empty.alias("prefix_ends"), empty.alias("prefix_tokens")).schema

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, none = running_counts(tokenizer), np.empty(0, np.int32)
        for batch in batches:
            start, size, found = 0, 0, []
            for i, text in enumerate(batch["text"]):
                text = text.as_py()
                found.append(counts(text) if text else (none, none))
                size += len(text or "")
                if size >= RUN_CHARS or i == len(batch) - 1:
                    added = [pa.array(column, pa.list_(pa.int32())) for column in zip(*found, strict=True)]
                    own = batch.slice(start, i + 1 - start).columns
                    yield pa.RecordBatch.from_arrays([*own, *added], schema.fieldNames())
                    start, size, found = i + 1, 0, []

    return texts.mapInArrow(count, schema)


def total_tokens() -> Column:
    """Tokens of the whole text: the last stored count, 0 for an empty text."""
    return F.coalesce(F.try_element_at("prefix_tokens", F.lit(-1)), F.lit(0)).cast("long")


def chars_within(budget: int) -> Column:
    """Code points of the longest stored prefix that has at most `budget` tokens."""
    fitting = F.size(F.filter("prefix_tokens", lambda n: n <= budget))
    return F.when(fitting == 0, F.lit(0)).otherwise(F.get("prefix_ends", fitting - 1)).cast("long")


def count_tokens(docs: DataFrame, tokenizer: str, limit: int = 512) -> DataFrame:
    """Per document: doc_id, n_bytes (UTF-8), n_tokens, over_limit, and chars_in_limit: where a cut
    to `limit` tokens would fall. A null or empty text has zeros; repeated rows each give a row."""
    return prefix_token_counts(docs.select("doc_id", "text"), tokenizer).select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        total_tokens().alias("n_tokens"),
        (total_tokens() > limit).alias("over_limit"),
        chars_within(limit).alias("chars_in_limit"),
    )


def count_tokens_job(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return count_tokens(docs, tokenizer_file("byte_bpe_50k.json"))
