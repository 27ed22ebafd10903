"""Alignments are compared with plain loops over the token bytes of made-up texts."""

import hashlib
import os
from collections import Counter

import pytest

from martkit.llm.byte_tokens import byte_tokens
from martkit.llm.token_alignment import align_tokens


@pytest.fixture(scope="module")
def files():
    return [os.path.join(os.environ["TOKENIZER_DIR"], f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def spans(tokens, text):
    ids = tokens.ids([text if tokens.own_space else f" {text}"])[0]
    at, out = 0, []
    for i in ids:
        out.append((i, at, at + len(tokens.entries[i])))
        at = out[-1][2]
    joined = b"".join(tokens.entries[i] for i in ids)
    return out if joined == f" {text}".encode() else None


def plain_alignment(texts, files):
    a, b = map(byte_tokens, files)
    found, holders = [], Counter()
    for text in texts:
        own = [spans(t, text) if text else None for t in (a, b)]
        if None in own:
            found.append(None)
            continue
        links = [(i, j) for i, s, e in own[0] for j, t, f in own[1] if max(s, t) < min(e, f)]
        cuts = sorted({e for *_, e in own[0]} & {e for *_, e in own[1]})
        groups, start = [], 0
        for cut in cuts:
            inside = [",".join(str(i) for i, s, _ in side if start <= s < cut) for side in own]
            groups.append("|".join(inside))
            start = cut
        holders.update(set(links))
        found.append((len(own[0]), len(own[1]), len(groups), links, hashlib.sha256(";".join(groups).encode()).hexdigest()))
    most = Counter()
    for (i, _), n in holders.items():
        most[i] = max(most[i], n)
    for one in found:
        if one is None:
            yield 0, 0, 0, 0, 0, 0, ""
        else:
            n_a, n_b, n_groups, links, digest = one
            best = sum(holders[link] == most[link[0]] for link in links)
            yield n_a, n_b, n_groups, len(links), best, sum(holders[link] for link in links), digest


def test_alignment_equals_plain_loops(spark, documents, files):
    rows = documents.collect()
    odd = ["<|endoftext|> plain", "a▁b", "日本語のテキスト🙂🙂", "x" * 3000, "  two  blanks \n\n", "unbelievable misalignment"]
    texts = [r["text"] for r in rows] + odd
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, run int")
    found = {r[0]: tuple(r[1:]) for r in align_tokens(docs, *files).collect()}
    assert found == dict(enumerate(plain_alignment(texts, files)))


def test_runs_share_their_counts(spark, files):
    texts = ["alignment of tokens", "tokens", "", "tokens of alignment"] * 5
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string").repartition(7)
    found = {r[0]: tuple(r[1:]) for r in align_tokens(docs, *files).collect()}
    assert found == dict(enumerate(plain_alignment(texts, files)))
    assert align_tokens(docs.where("false"), *files).count() == 0


def test_ids_equal_the_tokenizer_library(files):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(files[0])
    texts = [chr(c) + "a " + chr(c) + chr(c) for c in range(1, 0x3000) if not 0xD800 <= c < 0xE000]
    texts += ["it's <|endoftext|>we'll", " \n x\t\t y"]
    own = byte_tokens(files[0])
    assert own.ids(texts, special=True) == [e.ids for e in library.encode_batch(texts, add_special_tokens=False)]
    library.encode_special_tokens = True
    assert own.ids(texts) == [e.ids for e in library.encode_batch(texts, add_special_tokens=False)]


def test_encoder_of_marked_words_equals_the_library():
    from tokenizers import Tokenizer

    from martkit.llm.token_pieces import text_encoder

    for name in ("word_bpe_49k.json", "byte_bpe_50k.json"):
        path = os.path.join(os.environ["TOKENIZER_DIR"], name)
        library, encode = Tokenizer.from_file(path), text_encoder(path)
        texts = ["It's A  test's\n\nEND.", "ΟΔΟΣ Σ", "<|EndOfText|> x <|endoftext|>", "", "  ", "é ﬁ 12345 ... I'LL"]
        texts += ["".join(f"{chr(c)}a {chr(c)}" for c in range(s, s + 50)) for s in range(1, 0x3000, 50)]
        for text in texts:
            ids = library.encode(text, add_special_tokens=False).ids
            assert [int.from_bytes(encode(text)[i : i + 4], "little") for i in range(0, 4 * len(ids), 4)] == ids, text
            assert len(encode(text)) == 4 * len(ids)
