"""Secrets in texts: wide candidates, thinned out by a random forest.

Every run of at least 16 key-like characters with a digit in it is a candidate,
and so is the whole value assigned to a credential's name and the password in a
URL, whatever their length and characters.
A random forest trained on labelled findings tells secrets from order numbers,
paths, addresses and long words.  It looks at the candidate's length and
character transitions, at how much of it common word parts explain, at path
marks and at the words around it.  Known key formats are secrets wherever they
stand.  Only column functions run on the texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.spans import bound, match_spans, replace_spans
from ledgerlens.llm.tables import hash_share, written
from ledgerlens.llm.trees import random_forest

# An equals sign ends a name, as in `API_KEY=...`, or pads a value; the name is no part of the candidate.
CANDIDATE = r"(?<![A-Za-z0-9_+/.-])(?=[A-Za-z_+/.-]*+[0-9])[A-Za-z0-9_+/.-]{16,}+(?!=[A-Za-z0-9_+/.-])={0,2}"
# Access keys and tokens of well-known services, and JSON web tokens.
KNOWN_FORMAT = (r"^((AKIA|ASIA)[0-9A-Z]{16}|gh[opsur]_[A-Za-z0-9]{36,}|github_pat_\w{22,}|glpat-[\w-]{20,}|npm_[A-Za-z0-9]{36}|"
                r"xox[abeoprs]-[A-Za-z0-9-]{10,}|[rs]k_(live|test)_[A-Za-z0-9]{16,}|AIza[\w-]{35}|SG\.[\w-]{16,}\.[\w-]{16,}|"
                r"eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]*)\.?$")
FEATURES = ["length", "transitions", "digit_share", "symbol_share", "distinct_share", "dictionary_share", "path_marks", "named",
            "quoted", "address_around"]
# Frequent short words and word parts of English and other European languages.
DICTIONARY = ("the|and|ing|tion|ion|ent|ter|for|that|est|ver|mail|www|http|com|org|net|index|page|file|data|user|name|test|"
              "der|die|und|sch|ein|que|los|les|des|mente|ment|con|per|pro|pre|sub|able|ness|ful|log|web|img|html")
# A credential's name right before its value, as in `api_key = "..."` or `Authorization: Bearer ...`.
_NAMES = r"(?:token|secret|passw(?:or)?d|pwd|api[_\x20-]?key|access[_\x20-]?key|private[_\x20-]?key|credentials?|auth(?!ors?\b))"
_ASSIGNED = _NAMES + r"[\w\x20-]{0,16}[\"']?\s*(?::=|=>|[:=])\s*"
_LEAD = rf"(?:{_ASSIGNED}(?:(?:bearer|basic)\s+)?|://[^\s/:@]*:)"
# In quotes, or up to white space or the next parameter of a URL.
_VALUE = (r"""(?:"(?:[^"\\\r\n]++|\\.)++"|'(?:[^'\\\r\n]++|\\.)++'|`[^`\r\n]++`|"""
          r"""["'`]?[^\s"`&]++(?:&(?![\w.-]+=)[^\s"`&]*+)*+)""")
PATTERN = rf"(?i:://[^\s/:@]*:[^\s/]+@|{_ASSIGNED}(?:(?:bearer|basic)\s+)?{_VALUE})|{CANDIDATE}"
_NAMED = rf"(?i)({_ASSIGNED}[\"']?(bearer\s+|basic\s+)?|\bbearer\s+)$"
_AROUND = 48


def _share(part: Column, value: Column) -> Column:
    return F.length(part) / F.greatest(F.length(value), F.lit(1))


def candidates(text: Column) -> Column:
    """array<struct<start, end, features...>> of all candidates; positions count code points."""

    def describe(m: Column) -> Column:
        lead = F.regexp_extract(m["value"], rf"(?i)^{_LEAD}[\"'`]?", 0)
        rest = F.substring(m["value"], F.length(lead) + 1, F.length(m["value"]))
        in_url, in_quotes = lead.startswith("://"), lead.rlike("[\"'`]$")
        value = F.when(in_url, F.regexp_replace(rest, "@$", "")).when(in_quotes, F.regexp_replace(rest, "[\"'`]$", "")).otherwise(
            F.regexp_replace(rest, "[,;.)\\]}>']+$", ""))
        return bound(F.struct(value.alias("value"), (m["start"] + F.length(lead)).alias("start"), (lead != "").alias("assigned"),
                              (in_url | lead.endswith("=")).alias("tight"), F.right(F.concat(m["before"], lead), F.lit(_AROUND)).alias("before"),
                              F.substring(F.concat(m["value"], m["after"]), F.length(lead) + F.length(value) + 1, F.lit(1)).alias("after")),
                     features)

    def features(m: Column) -> Column:
        value, start, before, after = m["value"], m["start"], m["before"], m["after"]
        end = start + F.length(value)
        runs = F.regexp_replace(F.regexp_replace(F.regexp_replace(value, "[a-z]+", "a"), "[A-Z]+", "A"), "[0-9]+", "0")
        number = {
            "length": F.length(value).cast("double"), "transitions": _share(runs, value),
            "digit_share": _share(F.regexp_replace(value, "[^0-9]", ""), value),
            "symbol_share": _share(F.regexp_replace(value, "[A-Za-z0-9]", ""), value),
            "distinct_share": F.size(F.array_distinct(F.split(F.lower(value), ""))) / F.length(value),
            "dictionary_share": 1 - _share(F.regexp_replace(F.lower(value), DICTIONARY, ""), value),
            "path_marks": F.length(F.regexp_replace(value, "[^/.]", "")).cast("double"),
            "named": (m["assigned"] | before.rlike(_NAMED)).cast("double"),
            # In quotes, or right after `name=` or `://user:`.
            "quoted": (m["tight"] | after.isin("'", '"', "`")).cast("double"),
            "address_around": (~m["assigned"] & (before.rlike("(://|@|www)\\S*$") | (after == "@"))).cast("double"),
        }
        return F.struct(start.alias("start"), end.alias("end"), value.rlike(KNOWN_FORMAT).alias("known"),
                        *[number[f].alias(f) for f in FEATURES])

    return F.filter(F.transform(match_spans(text, PATTERN, _AROUND), describe), lambda c: c["end"] > c["start"])


def example_texts(spark: SparkSession) -> DataFrame:
    """Made-up passwords of many lengths, and words that only follow a credential's name.

    They teach the forest forms that the texts at hand may lack.
    """
    noise = F.base64(F.unhex(F.sha2(F.col("id").cast("string"), 256)))
    password = F.substring(F.translate(noise, "ABCDEFGH/=", "!&$#%?*-^"), F.lit(1), (F.col("id") % 20 + 5).cast("int"))
    word = F.substring(F.regexp_replace(noise, "[^a-z]", ""), F.lit(1), (F.col("id") % 9 + 2).cast("int"))
    forms = [("password = \"", password, "\""), ("db://user:", password, "@host"), ("pwd: ", password, " "), ("secret = '", word, "'"),
             ("password=", word, " "), ("The secret: ", word, " and so on"), ("no token: ", word, " ")]
    return spark.range(300).select(F.explode(F.array(*[F.concat(F.lit(a), v, F.lit(b)) for a, v, b in forms])).alias("text"))


def labelled_by_assignment(found: DataFrame) -> DataFrame:
    """Label candidates where no labelled findings are at hand.

    A known key format is a secret (1), and so is a value assigned to a
    credential's name if it is in quotes, follows the name without a space or has
    letters and digits in turn.  A plain word after such a name is none (0), like
    anything without a name, unless letters and digits take turns in it: that may
    be a secret without a name, and stays unlabelled.
    """
    named, quoted, short_path = F.col("named") == 1, F.col("quoted") == 1, F.col("path_marks") < 4
    letters = 1 - F.col("digit_share") - F.col("symbol_share")
    in_turn = (F.col("transitions") > 0.25) & (F.col("digit_share") > 0) & (letters > 1e-9)
    # Each symbol between words or numbers makes two transitions of its own.
    mixed = (F.col("transitions") - 2 * F.col("symbol_share") > 0.25) & short_path
    secret = F.col("known") | named & short_path & (quoted | in_turn)
    none = ~named & ~mixed | named & ~quoted & (letters > 1 - 1e-9)
    return found.withColumn("label", F.when(secret, 1.0).when(none, 0.0)).where("label is not null")


def scan_secrets(df: DataFrame, text_col: str = "text", out_col: str = "secrets", findings: DataFrame | None = None,
                 max_training_rows: int = 20_000, threshold: float = 0.5) -> DataFrame:
    """Add array<struct<start: int, end: int, score: double>> of the secrets in every whole text.

    `findings` holds the FEATURES of labelled candidates and a label (1.0 secret,
    0.0 not); without it, the texts' own candidates are labelled by
    `labelled_by_assignment`, with those of `example_texts` added.  About `max_training_rows` of them train the
    forest.  Known key formats score 1 whatever the forest says.  A null or empty text has no secrets.  A column named `out_col` is replaced.
    """
    found = candidates(F.coalesce(F.col(text_col), F.lit("")))
    examples = None
    if findings is None:
        own = written(df.select(F.explode(found).alias("c")).select("c.*"), "secret-candidates")
        findings = labelled_by_assignment(own)
        examples = labelled_by_assignment(example_texts(df.sparkSession).select(F.explode(candidates(F.col("text"))).alias("c")).select("c.*"))
    share = min(1.0, max_training_rows / max(findings.count(), 1))
    sample = findings.where(hash_share(*FEATURES) < share).select(*FEATURES, "label")
    sample = written(sample if examples is None else sample.unionByName(examples.select(*FEATURES, "label")), "secret-findings")
    probability = random_forest(sample, FEATURES)
    scored = F.transform(found, lambda c: F.struct(
        c["start"].alias("start"), c["end"].alias("end"),
        F.when(c["known"], 1.0).otherwise(probability(lambda f: c[f])).alias("score")))
    return df.withColumn(out_col, F.filter(scored, lambda c: c["score"] >= threshold))


def redact_secrets(df: DataFrame, text_col: str = "text", label: str = "[SECRET]", **options) -> DataFrame:
    """The same rows and columns with every secret in the text replaced by a label."""
    scanned = scan_secrets(df, text_col, "_secrets", **options)
    return scanned.withColumn(text_col, replace_spans(F.col(text_col), F.col("_secrets"), label)).drop("_secrets")
