"""Secret scan on made-up texts; all credentials below are random strings made for the test."""

import random

from ledgerlens.llm import secret_scan


def made(n, seed):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        key = "".join(rng.choice("0123456789abcdef") for _ in range(40))
        number = "".join(rng.choice("0123456789") for _ in range(16))
        secret = i % 3 == 0
        rows.append((i, f"Ünder some words {number} " + (f'token = "{key}" and more' if secret else "see www.example.org/page/12345/index.html"),
                     key if secret else None))
    return rows


def test_finds_and_redacts(spark):
    rows = made(300, 1)
    df = spark.createDataFrame([*rows, (900, None, None), (901, "", None), rows[0]], "doc_id long, text string, secrets string")
    found = secret_scan.scan_secrets(df.drop("secrets").join(df.select("doc_id", "secrets").distinct(), "doc_id")).collect()
    keys = {r[0]: r[2] for r in rows}
    texts = {r[0]: r[1] for r in rows}
    assert len(found) == 303
    for r in found:
        assert [texts[r.doc_id][s.start:s.end] for s in r.secrets] == ([keys[r.doc_id]] if keys.get(r.doc_id) else [])
    clean = {r.doc_id: r.text for r in secret_scan.redact_secrets(df).collect()}
    for i, text in texts.items():
        assert clean[i] == (text.replace(keys[i], "[SECRET]") if keys[i] else text)
    assert clean[900] is None and clean[901] == ""


def test_empty_table(spark):
    assert secret_scan.scan_secrets(spark.createDataFrame([], "text string")).count() == 0


def found_values(spark, texts):
    """The values found in each text, next to many texts with and without a named token."""
    rows = [r[:2] for r in made(300, 2)] + [(1000 + i, t) for i, t in enumerate(texts)]
    found = secret_scan.scan_secrets(spark.createDataFrame(rows, "doc_id long, text string")).where("doc_id >= 1000").collect()
    return [[r.text[s.start:s.end] for s in r.secrets] for r in sorted(found, key=lambda r: r.doc_id)]


def test_other_names_and_known_formats(spark):
    rng = random.Random(4)
    key = "".join(rng.choice("0123456789abcdef") for _ in range(40))
    mixed = "".join(rng.choice("ABCDEFGHJKLMNPQRSTUVWXYZabcdefghkmnpqrstuvwxyz23456789") for _ in range(36))
    aws, hub, web = "AKIA" + mixed[:16].upper(), "ghp_" + mixed, f"eyJ{mixed}.eyJ{mixed}.{key}"
    texts = {f"export API_KEY={key} now": key, f"see /page?access_token={key}&x=1": key, f"Authorization: Bearer {key}": key,
             f"sent as Bearer {key} then": key, f"we saw {aws} there": aws, f"and {hub} too": hub, f"or {web} here": web}
    assert found_values(spark, texts) == [[v] for v in texts.values()]


def test_short_passwords_with_any_characters(spark):
    texts = {'password = "Tr0ub4dor&3" here': "Tr0ub4dor&3", "at db://admin:s3cr!t;x@host/db now": "s3cr!t;x", "my_pwd='open sesame'": "open sesame",
             "PASSWORD=letmein": "letmein", r'{"password": "a\"b c", "n": 1}': r'a\"b c', "see ?password=k9&3x&user=me": "k9&3x"}
    prose = ["The secret: she left early.", "The author: Anna Smith", "see http://example.org:8080/a and b@c.org"]
    assert found_values(spark, [*texts, *prose]) == [[v] for v in texts.values()] + [[]] * 3
