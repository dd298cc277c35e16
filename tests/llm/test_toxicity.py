"""Ordinal severity model on made-up documents: held-out accuracy and odd inputs."""

import random

from ledgerlens.llm import toxicity

NEUTRAL = [a + b for a in ("lo", "mi", "ta", "ru", "ne", "ka") for b in ("ran", "sel", "dor", "vim", "pex", "tul")]
INSULTS = ["grubling", "snorkhead", "muckface"]  # made up for the test


def made(n, seed):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        text = [rng.choice(NEUTRAL) for _ in range(rng.randint(5, 200))]
        toxic = i % 5 == 0
        for _ in range(rng.choice([1, 2, 8]) if toxic else 0):
            text.insert(rng.randrange(len(text)), rng.choice(INSULTS))
        rows.append((i, " ".join(text), int(toxic)))
    return rows


def test_held_out_accuracy_and_order(spark):
    schema = "doc_id long, text string, toxic int"
    train = spark.createDataFrame(made(600, 1) + [(9001, None, 1), (9002, "", 0), (9003, "x", None)], schema)
    model = toxicity.fit_severity(train.drop("toxic"), train.select("doc_id", "toxic"))
    assert model.thresholds[0] <= model.thresholds[1]
    test = spark.createDataFrame(made(400, 2) + [(9001, None, 0), (9002, "", 0)], schema)
    rows = toxicity.score_severity(test, model).collect()
    assert len(rows) == 402
    assert sum(r.is_toxic == (r.toxic > 0) for r in rows) >= 0.98 * len(rows)
    mild, severe = model.at_least("loran grubling misel"), model.at_least("grubling muckface snorkhead " * 4)
    assert sum(mild) < sum(severe)


def test_every_telling_word_counts(spark):
    """Hundreds of rare insults, made up for the test: each is learnt from a few texts."""
    rng = random.Random(5)
    rare = ["".join(rng.choice("bdfgklmnprstvz") + rng.choice("aeiou") for _ in range(4)) for _ in range(300)]
    texts = [(" ".join(rng.choices(NEUTRAL, k=30) + [word]), 1) for word in rare for _ in range(5)]
    texts += [(" ".join(rng.choices(NEUTRAL, k=30)), 0) for _ in range(3_000)]
    rows = spark.createDataFrame([(i, *t) for i, t in enumerate(texts)], "doc_id long, text string, toxic int")
    model = toxicity.fit_severity(rows.drop("toxic"), rows.select("doc_id", "toxic"))
    assert all(model.at_least(f"loran {word} misel")[0] > 0.5 for word in rare)
    assert model.at_least("loran misel")[0] < 0.5


def test_columns_of_the_input_can_be_kept(spark):
    one = spark.createDataFrame([(1, "anything", "mine")], "doc_id long, text string, severity string")
    row = toxicity.score_severity(one, toxicity.SeverityModel(), prefix="found_").first()
    assert (row.severity, row.found_severity, row.found_is_toxic) == ("mine", 0, False)


def test_nothing_to_learn(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, toxic int")
    model = toxicity.fit_severity(empty.drop("toxic"), empty.select("doc_id", "toxic"))
    assert toxicity.score_severity(empty, model).count() == 0
    one = spark.createDataFrame([(1, "anything")], "doc_id long, text string")
    assert toxicity.score_severity(one, model).collect()[0].expected_severity == 0.0
