"""Chunked encoding against the encoder run over each whole text, and the round trip."""

import random

import pytest

from ledgerlens.llm import byte_bpe

# Made up for the test: contractions, runs without boundaries, odd white space and scripts.
WORDS = ["it's", "they've", "don't'll", "12345", "héllo", "мир", "你好世界", "  ", "\n\n ", "\t", "!!!'s", "'", "a" * 90,
         " ", "\x1c", "🙂🙂", "x_y", "<|endoftext|>", "'re're"]


@pytest.fixture(scope="module")
def codec():
    return byte_bpe.Codec(byte_bpe.read_ranks(byte_bpe.rank_file()))


def texts():
    rng = random.Random(5)
    made = ["".join(rng.choice(WORDS) + rng.choice([" ", "", "\n"]) for _ in range(n)) for n in (1, 5, 80, 400, 900)]
    return [None, "", " ", *made, made[-1], "b" * 3000 + " tail of it's text " * 20, " " * 2000 + "end", "'s" * 700]


def test_chunks_give_the_ids_of_the_whole_text(spark, codec):
    rows = list(enumerate(texts()))
    df = spark.createDataFrame(rows + rows[:5], "doc_id long, text string")
    encoded = byte_bpe.encode_texts(df, codec, chunk_chars=256, overlap_chars=64)
    found = byte_bpe.decode_ids(encoded, codec).collect()
    assert len(found) == len(rows) + 5
    for row in found:
        text = row.text or ""
        assert row.token_ids == codec.ids(text).tolist()
        assert bytes(row.decoded) == text.encode()


def test_chunks_that_meet_after_blank_lines(spark, codec):
    rows = [(n, "a" * n + "\n\nXyz foo bar\n\n\nBaz  qux \n quux") for n in range(1, 60)]
    encoded = byte_bpe.encode_texts(spark.createDataFrame(rows, "doc_id long, text string"), codec, chunk_chars=20, overlap_chars=12)
    assert all(row.token_ids == codec.ids(row.text).tolist() for row in encoded.collect())


def test_empty_table(spark, codec):
    df = spark.createDataFrame([], "doc_id long, text string, token_ids string")
    assert byte_bpe.encoding_digests(byte_bpe.encode_texts(df, codec), codec).collect() == []
