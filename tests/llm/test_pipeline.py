"""The whole pipeline on a small made-up corpus."""

import random

import corpus_pipeline


def test_stages(spark, tmp_path):
    rng = random.Random(6)
    words = ["w%d" % i for i in range(400)]
    docs, labels = [], []
    for i in range(240):
        text = [rng.choice(words) for _ in range(60)]
        toxic = i % 6 == 0
        if toxic:
            text[5:5] = ["snorkhead"] * 3  # a made-up insult
        if i % 6 == 1:
            text = text[:50] + ['token = "%040x"' % rng.getrandbits(160)] + text[50:]  # a random value, made for the test
        docs.append((i, " ".join(text), "en", f"s{i % 3}", len(" ".join(text))))
        labels.append((i, 1, int(toxic)))
    docs += [(1000 + i, docs[8][1] + f" tail{i}", "en", "s0", 1) for i in range(20)] + [(2000, None, None, None, None), (2001, "", "en", "s1", 0)]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    rows = {r.doc_id: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert not any(i % 6 == 0 and i < 240 for i in rows)
    assert not any(1000 <= i < 1020 for i in rows)
    assert 120 < len(rows) <= 202
    assert all("token = \"[SECRET]\"" in r.text for i, r in rows.items() if i < 240 and i % 6 == 1)
    assert all((r.text or "") == "" or r.token_ids for r in rows.values())
