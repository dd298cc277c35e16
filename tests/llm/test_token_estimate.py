"""Token counts without encoding against the encoder's."""

import random
from collections import Counter

from ledgerlens.llm import byte_bpe, token_counts


def test_sums_per_language_are_close(spark, data_root):
    codec = byte_bpe.Codec(byte_bpe.read_ranks(byte_bpe.rank_file()))
    docs = spark.read.parquet(f"{data_root}/sf0.1/documents.parquet").select("doc_id", "text", "lang")
    real = Counter()
    for row in docs.toLocalIterator():
        real[row.lang] += len(codec.ids(row.text or ""))
    assert {r.lang: r.tokens for r in token_counts.count_tokens(docs, codec, ["lang"]).collect()} == real


def test_odd_rows(spark):
    codec = byte_bpe.Codec(byte_bpe.read_ranks(byte_bpe.rank_file()))
    rng = random.Random(1)
    rows = [(i, " ".join(rng.choices(["red", "mug", "7", "é,"], k=i)), None) for i in range(100)] + [(None, None, "en"), (7, "mug " * 100_000, "xx")]
    # Made up for the test: long runs without a boundary, odd white space and scripts.
    odd = ["b" * 3000 + "=-" * 700, "你好世界" * 400, " " * 2000 + "x", "it's they've\x1c  мир 🙂🙂 don't'll", "".join(rng.choices("abcdefgh", k=5000))]
    rows += [(1000 + i, text, "en") for i, text in enumerate(odd)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = {(r.doc_id, r.lang): r.tokens for r in token_counts.count_tokens(docs, codec, ["doc_id", "lang"]).collect()}
    assert found == {(i, lang): len(codec.ids(text or "")) for i, text, lang in rows}
    assert token_counts.count_tokens(docs.limit(0), codec, ["doc_id"]).count() == 0
