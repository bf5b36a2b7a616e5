"""Token alignment against a plain comparison of all byte ranges, on made-up texts."""

import hashlib
import os
import random
from collections import Counter

import pytest

from strata.llm import tokenizer_alignment as alignment

TEXTS = [None, "", " ", "a", "Hello world, hello again", "  two  spaces\n\n and\ttabs ", "▁x", "naïve façade 漢字 🙂🙂", "<s> </s><|endoftext|>",
         "x" * 5000, " " * 3000, "Hello world, hello again", "don't 12345 it's"]


def paths():
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


def spans(ids, vocabulary):
    at, out = 0, []
    for i in ids:
        out.append((at, at + len(vocabulary.tokens[i]), i))
        at = out[-1][1]
    return out


def plain(texts):
    from tokenizers import Tokenizer
    byte_path, piece_path = paths()
    a_voc, b_voc = alignment.byte_vocabulary(byte_path), alignment.piece_vocabulary(piece_path)
    slow = Tokenizer.from_file(byte_path)
    slow.encode_special_tokens = True
    rows, counts = [], Counter()
    for text in texts:
        a = slow.encode(" " + (text or ""), add_special_tokens=False).ids
        b = b_voc.encode([text or ""])[0]
        if not text or b"".join(b_voc.tokens[i] for i in b) != (" " + text).encode():
            rows.append(None)
            continue
        a_spans, b_spans = spans(a, a_voc), spans(b, b_voc)
        links = [(x[2], y[2]) for x in a_spans for y in b_spans if x[0] < y[1] and y[0] < x[1]]
        ends = sorted({x[1] for x in a_spans} & {y[1] for y in b_spans})
        groups = ";".join(",".join(str(i) for s, e, i in a_spans if low < e <= high) + "|"
                          + ",".join(str(i) for s, e, i in b_spans if low < e <= high) for low, high in zip([0, *ends], ends))
        counts.update(links)
        rows.append((len(a), len(b), len(ends), links, hashlib.sha256(groups.encode()).hexdigest()))
    most = Counter()
    for (_, b), n in counts.items():
        most[b] = max(most[b], n)
    return [(0, 0, 0, 0, 0, 0, "") if r is None else
            (*r[:3], len(r[3]), sum(counts[x] == most[x[1]] for x in r[3]), sum(counts[x] for x in r[3]), r[4]) for r in rows]


@pytest.mark.parametrize("common_pairs", [250_000, 20])
def test_equals_plain_comparison(spark, common_pairs):
    rng = random.Random(3)
    syllables = ["the", "tion", " ", " ", "ing", "é", "\n", "Ab", "9", ".", " of"]
    texts = TEXTS + ["".join(rng.choices(syllables, k=rng.randrange(1, 120))) for _ in range(40)]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "1 AS pair", "2 AS n", "3 AS row")
    got = {r[0]: tuple(r)[1:] for r in alignment.token_alignment(df, *paths(), common_pairs=common_pairs).collect()}
    assert [got[i] for i in range(len(texts))] == plain(texts)


def test_a_very_long_run_of_spaces_and_forgotten_windows(spark, monkeypatch):
    monkeypatch.setattr(alignment, "_REMEMBERED", 10)
    monkeypatch.setattr(alignment, "GROUP_BYTES", 50)
    texts = [" " * 1_000_000 + "end", "the same text", "the same text"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    got = {r["doc_id"]: r for r in alignment.align_documents(df, *paths()).collect()}
    assert got[0]["n_links"] > 60_000 and got[1][1:] == got[2][1:] and got[1]["n_groups"] == 3


def test_empty_table(spark):
    assert alignment.token_alignment(spark.createDataFrame([], "doc_id long, text string"), *paths()).count() == 0


def test_token_counts_of_a_very_long_run_of_spaces(spark):
    from strata.llm.token_counts import token_counts
    texts = [" " * 1_000_000, "a <|endoftext|> b", None]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: r["n_tokens"] for r in token_counts(df, paths()[0]).collect()}
    assert got == {0: 1_000_000, 1: 4, 2: 0}
