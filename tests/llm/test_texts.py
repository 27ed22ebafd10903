"""Text operators against brute force on small made-up rows."""

import os
import re
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from martkit.llm import decontamination, language_model, near_duplicates, quality, token_counts, token_files
from martkit.llm.token_pieces import load_tokenizer


def words(text):
    return re.findall("[^\x20\x09-\x0d]+", (text or "").encode().lower().decode())


def test_quality_statistics_match_brute_force(documents):
    for row in quality.judge_quality(documents).join(documents.distinct(), "doc_id").collect():
        own = re.findall("[^\x20\x09-\x0d]+", row.text or "")
        runs = Counter(tuple(own[i : i + 5]) for i in range(len(own) - 4))
        covered = {i + k for i in range(len(own) - 4) if runs[tuple(own[i : i + 5])] > 1 for k in range(5)}
        assert (row.n_words, row.word_chars, row.n_repeat_words) == (len(own), sum(map(len, own)), len(covered))
        assert row.base_failed == (len(own) < 10 or 100 * len(covered) > 20 * len(own))
        assert not (row.kept and row.base_failed)


def test_rules_on_lines_and_letters(spark):
    # Made up: texts that each break one of the rules, and one that breaks none.
    line = lambda i: " ".join(f"word{i}x{k}" for k in range(12))
    texts = {
        "few_letters": " ".join(f"{i}12" for i in range(40)),
        "bullet_list": "\n".join(f"- {line(i)}" for i in range(6)),
        "cut_off_lines": "\n".join(f"{line(i)}..." for i in range(6)),
        "repeated_lines": "\n".join([*map(line, range(2)), *["same"] * 5]),
        None: "\n".join(map(line, range(6))),
    }
    rows = spark.createDataFrame([*texts.items()], "broken string, text string")
    found = rows.select("broken", quality.first_broken(quality.QUALITY_RULES, rows.text).alias("found")).collect()
    assert [r.found for r in found] == [r.broken for r in found]


def test_quality_filter_keeps_columns_and_clean_text(documents):
    kept = quality.keep_good(documents)
    assert kept.columns == documents.columns
    assert {0, 1, 2, 3} <= {r.doc_id for r in kept.collect()}
    assert not {4, 5, 6, 7, 9} & {r.doc_id for r in kept.collect()}


def test_token_counts_of_every_stored_prefix_are_exact(documents, bpe):
    tokenizer = Tokenizer.from_file(bpe)
    count = lambda text: len(tokenizer.encode(text, add_special_tokens=False).ids)
    for row in token_counts.prefix_token_counts(documents.select("doc_id", "text"), bpe).collect():
        text = row.text or ""
        assert (row.prefix_tokens or [0])[-1] == count(text)
        for end, tokens in list(zip(row.prefix_ends, row.prefix_tokens, strict=True))[:50]:
            if not text[end - 1].isspace():
                assert tokens == count(text[:end])


def test_a_cut_to_a_budget_falls_inside_texts_without_blanks(spark, bpe):
    # Made up: a special string inside a text, and long runs without white space.
    texts = ["one two three<|endoftext|>four five six seven", "\u65e5\u672c\u8a9e\u306e\u6587\u7ae0" * 50, "QmFzZTY0IGRhdGE" * 50]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for file in (bpe, os.path.join(os.path.dirname(bpe), "piece_bpe_32k.model")):
        encode, _ = load_tokenizer(file)
        for row in token_counts.count_tokens(rows, file, limit=7).collect():
            cut = texts[row.doc_id][: row.chars_in_limit]
            assert row.n_tokens == len(encode([texts[row.doc_id]])[0]) and row.over_limit
            assert cut and 4 < len(encode([cut])[0]) <= 7


def test_packed_numbers_come_back():
    numbers = np.array([0, 255, 256, 65535, 65536, 2**24, 2**32 - 1, 3, 9], dtype=np.uint32)
    for n in range(len(numbers) + 1):
        assert token_files.unpack(*token_files.pack(numbers[:n]), n).tolist() == numbers[:n].tolist()


def test_token_files_round_trip(documents, bpe):
    tokenizer = Tokenizer.from_file(bpe)
    rows = sorted(token_files.encode_documents(documents, bpe).collect(), key=lambda r: r.start)
    texts = {r.doc_id: r.text or "" for r in documents.collect()}
    assert [r.doc_id for r in rows] == [0, *range(12)]
    start = 0
    for row in rows:
        ids = np.array([*tokenizer.encode(texts[row.doc_id], add_special_tokens=False).ids, 1], dtype="<u4")
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_links_match_brute_force(documents):
    sets = {}
    for row in documents.collect():
        own = words(row.text)
        sets[row.doc_id] = {tuple(own[i : i + 4]) for i in range(max(1, len(own) - 3))} if own else set()
    root = {i: i for i in sets}
    for _ in sets:
        for a, b in combinations(sets, 2):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                root[a] = root[b] = min(root[a], root[b])
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates.link_documents(documents).collect()}
    assert got == {i: (len(s), root[i]) for i, s in sets.items()}


def test_different_texts_with_one_id_join_no_groups(spark):
    # Made up: id 5 stands for two texts, each of them like another document.
    text = lambda name, n=50: " ".join(f"{name}{i}" for i in range(n))
    rows = [(1, text("a")), (2, text("b")), (5, text("a", 49)), (5, text("b", 49))]
    linked = near_duplicates.link_documents(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted((r.doc_id, r.component_id) for r in linked.collect()) == [(1, 1), (2, 2), (5, 1), (5, 2)]


def test_common_shingles_lose_no_link(spark):
    # Made up: 120 near copies and 120 texts that share half of their words with them.
    passage = [f"p{i}" for i in range(100)]
    near = [" ".join([*passage[:i], "new", *passage[i:]]) for i in range(100)]
    mixed = [" ".join([*passage, *(f"own{k}x{i}" for i in range(100))]) for k in range(100)]
    docs = spark.createDataFrame(list(enumerate(near + mixed)), "doc_id long, text string")
    got = {r.doc_id: r.component_id for r in near_duplicates.link_documents(docs).collect()}
    assert got == {i: 0 if i < 100 else i for i in range(200)}


def test_one_document_of_each_group_is_kept(spark, scratch):
    # Made up: a text, its copy without the end (82 per cent alike), repeated rows and rows without an id.
    text = lambda name, n=1000: " ".join(f"{name}{i}" for i in range(n))
    rows = [
        (2, text("a")), (1, text("a", 820)), (3, text("b")), (3, text("b")), (3, text("c")), (None, text("c")),
        (None, text("d")), (None, text("d")), (None, text("e")), (None, None), (4, text("f")), (5, text("f", 780)),
    ]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{scratch}/docs")
    kept = corpus_pipeline.keep_one_per_group(spark, spark.read.parquet(f"{scratch}/docs"), scratch)
    assert kept.columns == ["doc_id", "text"]
    assert Counter(map(tuple, kept.collect())) == Counter({rows[i] for i in (1, 2, 4, 6, 8, 9, 10, 11)})


def test_benchmark_runs_are_found_exactly(spark, documents):
    item = " ".join(f"Word{i}" for i in range(20, 33))
    benchmark = spark.createDataFrame([(1, item), (2, "short, text"), (None, "thing3"), (4, None), (5, "--")], "item_id long, text string")
    for block in (4_000_000, 5):  # one pass, and one pass per item
        found = decontamination.find_benchmark_text(documents, benchmark, block_chars=block)
        got = {r.doc_id: (r["items"], [tuple(s) for s in r.hit_spans]) for r in found.collect() if r.hit_spans}
        assert got == {
            0: (["1"], [(20, 33)]),
            1: (["1"], [(20, 33)]),
            2: (["1"], [(20, 30)]),
            3: ([], [(3, 4)]),
            7: (["2"], [(0, 2)]),
            8: (["2"], [(0, 2)]),
        }


def test_byte_planes_come_back():
    for kind in ("<u4", "<u8"):
        for numbers in (np.array([0, 1, 255, 256, 2**31], dtype=kind), np.array([], dtype=kind)):
            assert language_model.from_planes(language_model.to_planes(numbers), kind).tolist() == numbers.tolist()


def test_language_model_counts_and_gain(spark):
    texts = [(i, " ".join(f"w{(i + k) % 7} then" for k in range(50))) for i in range(200)] + [(900, None)]
    rows = language_model.score_texts(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    held_out = lambda i: zlib.crc32(str(i).encode()) % 10 == 0
    training = Counter(w for i, t in texts if not held_out(i) for w in [*words(t), None])
    n, v = sum(training.values()), len(training)
    for row in rows:
        tokens = [*words(dict(texts)[row.doc_id]), None]
        base = sum(np.log10((training[w] + 0.1) / (n + 0.1 * (v + 1))) for w in tokens)
        assert (row.held_out, row.n_tokens, row.train_tokens) == (held_out(row.doc_id), len(tokens), n)
        assert row.base_score == pytest.approx(base)
    assert sum(r.score for r in rows if r.held_out) > sum(r.base_score for r in rows if r.held_out)


def test_empty_tables(no_documents, bpe):
    benchmark = no_documents.selectExpr("doc_id as item_id", "text")
    assert quality.judge_quality(no_documents).count() == 0
    assert token_files.encode_documents(no_documents, bpe).count() == 0
    assert near_duplicates.link_documents(no_documents).count() == 0
    assert decontamination.contamination_report(no_documents, benchmark).count() == 0
    assert language_model.score_texts(no_documents).count() == 0


def test_language_model_keeps_ids_beside_null(spark):
    large = 2**60 + 1
    docs = spark.createDataFrame([(large, "a b"), (None, "a c"), (0, "b"), (large, "a b")], "doc_id long, text string").coalesce(1)
    rows = language_model.score_texts(docs).collect()
    assert sorted((r.doc_id is None, r.doc_id or 0) for r in rows) == [(False, 0), (False, large), (False, large), (True, 0)]
    assert all(r.held_out for r in rows if r.doc_id is None)


def test_small_token_ids_are_sorted_in_two_bytes_each(spark, documents, bpe, scratch, monkeypatch):
    monkeypatch.setattr(token_files, "run_folder", lambda spark, job: f"{scratch}/{job}")
    n_tokens = sum(r["n_tokens"] for r in token_files.encode_documents(documents, bpe).collect())
    assert sum(len(r["ids"]) for r in spark.read.parquet(f"{scratch}/encoded/ids").collect()) == 2 * n_tokens
