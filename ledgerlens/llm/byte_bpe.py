"""Byte-level BPE encoding and decoding with overlapping chunks.

A text of up to `chunk_chars` characters is one chunk and is encoded where it
lies.  A longer text is cut into chunks that each run `overlap_chars` into the
next one, and the chunks are dealt over the cluster.  Every chunk is split into
pre-tokens from its own start.  Pattern matches depend only on what follows
them, so once two neighbouring chunks share a pre-token boundary they agree from
there on: the first shared boundary in their overlap becomes a cut.  The pieces
between cuts are encoded apart from each other and their ids joined in order.
No cut follows white space, because how a run of it is split depends on whether
more text comes after it.

If two chunks share no boundary in their overlap (one pre-token longer than the
overlap), later chunks have no proven anchor; the rest of that text is then
encoded as one piece, which is slower but gives the same ids.
"""

from __future__ import annotations

import base64
import functools
import os

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The published split pattern of the byte-level vocabularies.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Up to this many characters before a chunk's end a match may still change with
# the characters that follow ("'r" could become "'re").
_LOOKAHEAD = 4


def rank_file(name: str = "byte_bpe_50k.tiktoken", folder: str | None = None) -> str:
    """Path of a rank file; the folder defaults to the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ranks, one base64 token and its rank per line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (x.split() for x in lines if x.strip())}


class Codec:
    """The vocabulary as shipped to the tasks; its encoder is built once per Python worker."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.ranks, self.pattern = ranks, pattern

    def __getstate__(self):
        return {"ranks": self.ranks, "pattern": self.pattern}

    @functools.cached_property
    def _encoding(self):
        import tiktoken

        return tiktoken.Encoding("ranks", pat_str=self.pattern, mergeable_ranks=self.ranks, special_tokens={})

    @functools.cached_property
    def _splitter(self):
        import regex

        # The same white space as the encoder's: the Unicode property.
        return regex.compile(self.pattern.replace(r"\s", r"\p{White_Space}").replace(r"\S", r"\P{White_Space}"))

    @functools.cached_property
    def _token_bytes(self) -> dict[int, bytes]:
        return {rank: token for token, rank in self.ranks.items()}

    def ids(self, text: str) -> np.ndarray:
        return np.asarray(self._encoding.encode_ordinary(text), dtype=np.int32)

    def boundaries(self, text: str, first: int, last: int) -> list[int]:
        """Starts of pre-tokens in [first, last] that do not follow white space, counted in characters."""
        found = []
        for match in self._splitter.finditer(text):
            if match.start() > last:
                break
            if match.start() >= first and not text[max(match.start() - 1, 0)].isspace():
                found.append(match.start())
        return found

    def decoded(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self._token_bytes.__getitem__, ids.tolist()))


def encode_texts(df: DataFrame, codec: Codec, text_col: str = "text", ids_col: str = "token_ids",
                 chunk_chars: int = 32_768, overlap_chars: int = 1_024) -> DataFrame:
    """Add the token ids (array<int>) of every whole text.

    A null or empty text has no tokens.  Repeated rows stay repeated.  An
    existing column named `ids_col` is replaced; all other columns are kept.
    """
    model = df.sparkSession.sparkContext.broadcast(codec)
    df = df.drop(ids_col)
    text = F.coalesce(F.col(text_col), F.lit(""))

    @F.arrow_udf("array<int>")
    def ids_of(texts: pa.Array) -> pa.Array:
        own = model.value
        found = [own.ids(t.as_py()) for t in texts]
        ends = np.cumsum([0, *map(len, found)]).astype(np.int32)
        return pa.ListArray.from_arrays(ends, np.concatenate([np.empty(0, np.int32), *found]))

    short = df.where(F.length(text) <= chunk_chars).withColumn(ids_col, ids_of(text))
    long = df.where(F.length(text) > chunk_chars).withColumn("_bpe_key", F.sha2(text, 256))
    texts = long.groupBy("_bpe_key").agg(F.any_value(text_col).alias("_bpe_text"))
    pieces = (_pieces(texts, model, chunk_chars, overlap_chars)
              .repartition("_bpe_key", "_bpe_start")
              .select("_bpe_key", "_bpe_start", ids_of("_bpe_piece").alias("_bpe_ids")))
    whole = (pieces.groupBy("_bpe_key")
             .agg(F.array_sort(F.collect_list(F.struct("_bpe_start", "_bpe_ids"))).alias("_bpe_parts"))
             .select("_bpe_key", F.flatten("_bpe_parts._bpe_ids").alias(ids_col)))
    return short.unionByName(long.join(whole, "_bpe_key").drop("_bpe_key"))


def _pieces(texts: DataFrame, model, chunk_chars: int, overlap_chars: int) -> DataFrame:
    """Texts cut where the pre-tokens of neighbouring chunks fall together again."""

    @F.arrow_udf("array<struct<at: int, chunk: string>>")
    def chunks_of(column: pa.Array) -> pa.Array:
        out = [[{"at": at, "chunk": t[at:at + chunk_chars + overlap_chars]} for at in range(0, len(t), chunk_chars)]
               for t in column.to_pylist()]
        return pa.array(out, pa.list_(pa.struct([("at", pa.int32()), ("chunk", pa.string())])))

    @F.arrow_udf("struct<head: array<int>, tail: array<int>>")
    def edges_of(starts: pa.Array, column: pa.Array) -> pa.Array:
        own, out = model.value, []
        for at, chunk in zip(starts.to_pylist(), column.to_pylist()):
            found = own.boundaries(chunk, 0, len(chunk) - _LOOKAHEAD)
            out.append({"head": [at + b for b in found if b <= overlap_chars],
                        "tail": [at + b for b in found if b >= chunk_chars]})
        edges = pa.list_(pa.int32())
        return pa.array(out, pa.struct([("head", edges), ("tail", edges)]))

    @F.arrow_udf("array<struct<start: int, piece: string>>")
    def cut(column: pa.Array, cuts: pa.Array) -> pa.Array:
        out = []
        for text, at in zip(column.to_pylist(), cuts.to_pylist()):
            stops = [0, *at, len(text)]
            out.append([{"start": a, "piece": text[a:b]} for a, b in zip(stops, stops[1:])])
        return pa.array(out, pa.list_(pa.struct([("start", pa.int32()), ("piece", pa.string())])))

    chunks = (texts.select("_bpe_key", F.explode(chunks_of("_bpe_text")).alias("_c"))
              .select("_bpe_key", "_c.at", "_c.chunk").repartition("_bpe_key", "at"))
    # One row per chunk with a few hundred offsets: bounded by the text's length.
    edges = (chunks.select("_bpe_key", "at", edges_of("at", "chunk").alias("e"))
             .groupBy("_bpe_key").agg(F.array_sort(F.collect_list(F.struct("at", "e.head", "e.tail"))).alias("e")))
    shared = F.transform(
        F.expr("sequence(1, size(e) - 1)"),
        lambda i: F.array_min(F.array_intersect(F.get(F.col("e.tail"), i - 1), F.get(F.col("e.head"), i))))
    stop = F.array_position(F.transform(shared, lambda c: c.isNull()), True).cast("int")
    cuts = F.when(F.size("e") < 2, F.array().cast("array<int>")).otherwise(
        F.when(stop > 0, F.slice(shared, F.lit(1), stop - 1)).otherwise(shared))
    return (texts.join(edges.select("_bpe_key", cuts.alias("_cuts")), "_bpe_key")
            .select("_bpe_key", F.explode(cut("_bpe_text", "_cuts")).alias("_p"))
            .select("_bpe_key", F.col("_p.start").alias("_bpe_start"), F.col("_p.piece").alias("_bpe_piece")))


def decode_ids(df: DataFrame, codec: Codec, ids_col: str = "token_ids", out_col: str = "decoded") -> DataFrame:
    """Add the bytes (binary) that the ids stand for: the raw bytes of the tokens, joined.

    Bytes, not text: a run of ids may begin or end inside a character.  Null
    ids give no bytes.
    """
    model = df.sparkSession.sparkContext.broadcast(codec)

    @F.arrow_udf("binary")
    def bytes_of(column: pa.Array) -> pa.Array:
        # One text at a time: a batch may hold thousands of long ones.
        runs = (ids.values for ids in column)
        return pa.array((b"" if ids is None else model.value.decoded(ids.to_numpy()) for ids in runs), pa.binary())

    return df.withColumn(out_col, bytes_of(ids_col))


def encoding_digests(encoded: DataFrame, codec: Codec, id_col: str = "doc_id",
                     ids_col: str = "token_ids") -> DataFrame:
    """Per document: token count, digest of its ids and digest of the bytes decoded from them."""
    return decode_ids(encoded, codec, ids_col, "_decoded").select(
        id_col, F.size(ids_col).cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col(ids_col).cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("_decoded", 256).alias("decoded_sha256"))
