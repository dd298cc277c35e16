"""Exact token counts of whole texts by joins and column functions, without encoding the texts.

Most words of a text are tokens themselves.  The others are counted once per
distinct word: its bytes become one character each, and every merge of the
vocabulary whose token occurs in the word replaces a pair of characters by one,
in the order of the ranks.  The characters that are left are the tokens.

A merge of a higher rank never makes room for one of a lower rank, since every
token was learnt after the two it consists of.  One pass in rank order is
therefore the whole encoding, also for words of any length.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.byte_bpe import Codec
from ledgerlens.llm.tables import written

_BLOCK = 512  # long words are searched for tokens in blocks of this many bytes
_FREQUENT = 200_000  # so many words are looked up where the texts lie; all others are joined by a shuffle


def _merges(ranks: dict[bytes, int]) -> list[tuple[str, str]]:
    """Token and merge of every token of two or more bytes.

    A merge is three characters: the one that stands for the token, then the pair
    that it replaces.  Merges sort by rank.
    """

    def symbol(token: bytes) -> str:
        return token.decode("latin-1") if len(token) == 1 else chr(0x10000 + ranks[token])

    found = []
    for token, rank in ranks.items():
        parts = [token[i:i + 1] for i in range(len(token))]
        while len(parts) > 2:
            at = min(range(len(parts) - 1), key=lambda i: ranks.get(parts[i] + parts[i + 1], rank))
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        if len(parts) == 2:
            if max(ranks.get(p, rank) for p in parts) >= rank:
                raise ValueError(f"token {rank} does not consist of two earlier tokens")
            found.append((token.decode("latin-1"), symbol(token) + "".join(map(symbol, parts))))
    return found


def _whole_words(ranks: dict[bytes, int]) -> list[tuple[str]]:
    """The tokens that are text; the others begin or end inside a character."""
    texts = (token.decode(errors="replace") for token in ranks)
    return [(text,) for token, text in zip(ranks, texts) if text.encode() == token]


def _with_further_tokens(words: DataFrame, codec: Codec) -> DataFrame:
    """Add `further`, a word's tokens beyond the first, to a table of distinct words."""
    merges = _merges(codec.ranks)
    longest = max((len(token) for token, _ in merges), default=1)
    vocabulary = F.broadcast(words.sparkSession.createDataFrame(merges, "token string, merge string"))
    symbols = F.decode(F.encode("word", "UTF-8"), "ISO-8859-1")

    def merges_in(texts: DataFrame, key: str) -> DataFrame:
        """The merges whose tokens occur in `symbols`, in order, per key."""
        starts = (texts.select(key, "symbols", F.explode(F.sequence(F.lit(1), F.least(F.length("symbols"), F.lit(_BLOCK)))).alias("at"))
                  .select(key, F.substring("symbols", F.col("at"), F.lit(longest)).alias("rest")).where(F.length("rest") > 1))
        parts = (starts.select(key, "rest", F.explode(F.sequence(F.lit(2), F.length("rest"))).alias("n"))
                 .select(key, F.substring("rest", F.lit(1), F.col("n")).alias("token")))
        return parts.join(vocabulary, "token").groupBy(key).agg(F.array_sort(F.collect_set("merge")).alias("merges"))

    def further(df: DataFrame):
        left = F.aggregate("merges", symbols, lambda done, m: F.replace(done, F.substring(m, 2, 2), F.substring(m, 1, 1)))
        return df.select(*words.columns, (F.length(F.coalesce(left, symbols)) - 1).alias("further"))

    # Dealt out by word first, so that the merges found for a word are collected where they are found.
    short = words.where(F.octet_length("word") <= _BLOCK).repartition("word")
    long = words.where(F.octet_length("word") > _BLOCK).withColumn("key", F.sha2("word", 256))
    blocks = (long.select("key", symbols.alias("all"), F.explode(F.sequence(F.lit(1), F.octet_length("word"), F.lit(_BLOCK))).alias("from"))
              .select("key", F.substring("all", F.col("from"), F.lit(_BLOCK + longest - 1)).alias("symbols")))
    return (further(short.join(merges_in(short.select("word", symbols.alias("symbols")), "word"), "word", "left"))
            .union(further(long.join(merges_in(blocks.repartition("key", "symbols"), "key"), "key", "left"))))


def count_tokens(df: DataFrame, codec: Codec, by: list[str], text_col: str = "text") -> DataFrame:
    """The columns in `by` and `tokens` (long), the number of tokens of all texts with these values.

    Null and empty texts have no tokens.  The texts themselves are not moved.
    """
    spark, text = df.sparkSession, F.coalesce(F.col(text_col), F.lit(""))
    pattern = F.lit(codec.pattern.replace(r"\s", r"\p{IsWhite_Space}").replace(r"\S", r"\P{IsWhite_Space}"))
    whole = F.broadcast(spark.createDataFrame(_whole_words(codec.ranks), "word string"))
    # Texts are split once: after its words, each has a row without a word that holds their number.
    texts = df.select(*by, F.regexp_extract_all(text, pattern, F.lit(0)).alias("_words"))
    split = written(texts.select(*by, F.size("_words").alias("_found"), F.explode(F.array_append("_words", F.lit(None).cast("string"))).alias("word"))
                    .join(whole, "word", "left_anti")
                    .select(*by, "word", F.when(F.col("word").isNull(), F.col("_found")).alias("found")), "split-words")
    others = split.where("word is not null")
    words = written(others.groupBy("word").agg(F.count(F.lit(1)).alias("n")), "distinct-words")
    words = written(_with_further_tokens(words, codec), "word-tokens")

    frequent = F.broadcast(words.orderBy(F.desc("n"), "word").limit(_FREQUENT).select("word", "further"))
    looked_up = split.join(frequent, "word", "left").select(*by, F.coalesce("found", "further", F.lit(0)).cast("long").alias("tokens"))
    joined = others.join(frequent, "word", "left_anti").join(words, "word").select(*by, F.col("further").cast("long"))
    return looked_up.union(joined).groupBy(*by).agg(F.sum("tokens").alias("tokens"))
