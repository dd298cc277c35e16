"""Strict spans against the plain patterns run by Python's own engine, on made-up texts."""

import hashlib
import random
import re

from pyspark.sql import functions as F

from ledgerlens.llm import personal_data as pd

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
PARTS = ["a.b@c.de", "x@y", "@", ".", "a@b.c_d@e.f", "1.2.3.4", "300.1.1.1", "001.2.3.0004", "1.2.3.4.5.6.7.8", "4111 1111 1111 1111",
         "4111-1111-1111-1112", "+1 (555) 010-9999", "+49 30 1234567890123", "(407) 555-7710", "tel", "ü🙂", "0" * 30, "-", " ", "me [at] site.org"]


def luhn(digits):
    return sum(sum(divmod(2 * int(c), 10)) if i % 2 else int(c) for i, c in enumerate(reversed(digits))) % 10 == 0


def expected(text):
    out = []
    for kind, pattern in PLAIN.items():
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            ok = {"email": True, "ip": all(int(p) <= 255 for p in m[0].split(".")) if kind == "ip" else True,
                  "card": 13 <= len(digits) <= 19 and luhn(digits), "phone": 9 <= len(digits) <= 15}[kind]
            if ok:
                out.append(f"{kind}:{m.start()}:{m.end()}")
    return out


def test_strict_spans(spark):
    rng = random.Random(4)
    texts = [None, "", *PARTS] + ["".join(rng.choice(PARTS) + rng.choice(["", " ", " word "]) for _ in range(12)) for _ in range(150)]
    texts += ["9" * 20_000, "a" * 20_000 + "@", texts[30]]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "1 as found", "2 as base")
    rows = pd.span_report(pd.find_personal_data(df)).collect()
    assert len(rows) == len(texts)
    for r in rows:
        base = expected(texts[r.doc_id] or "")
        assert r.base_sha256 == hashlib.sha256(",".join(base).encode()).hexdigest(), texts[r.doc_id]
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [sum(b.startswith(k) for b in base) for k in PLAIN]
        assert set(base) <= set(r.spans.split(","))


def test_empty_table(spark):
    df = spark.createDataFrame([], "doc_id long, text string")
    assert pd.span_report(pd.find_personal_data(df)).count() == 0


def test_every_strict_match_counts(spark, monkeypatch):
    seen = []

    def counted(rows, features, weight):
        seen.append(rows.agg(F.sum(weight)).first()[0])
        return lambda value: F.lit(1.0)

    monkeypatch.setattr(pd, "boosted_trees", counted)
    # Made-up addresses: 40,000 strict matches, of which seven in ten train the trees.
    texts = spark.range(40).select(F.col("id").alias("doc_id"), F.repeat(F.lit("1.1.2.3, "), 1_000).alias("text"))
    pd.find_personal_data(texts)
    assert 27_000 < seen[0] < 29_000
