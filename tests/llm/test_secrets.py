"""Secret findings on made-up texts: held-out accuracy, masks and odd rows."""

from __future__ import annotations

import random

from halfstar.llm import secrets


def made_up(n: int, seed: int) -> list[tuple[int, str, int]]:
    """Texts with one candidate each: a made-up key, or a harmless number, date or path."""
    random_ = random.Random(seed)
    words = ["".join(random_.choices("aeioulnrst", k=random_.randint(2, 8))) for _ in range(300)]
    rows = []
    for i in range(n):
        secret = i % 2
        value = random_.choice(
            [
                "AKIA" + "".join(random_.choices("ABCDEFGHIJ0123456789", k=16)),
                'token = "' + "".join(random_.choices("0123456789abcdef", k=40)) + '"',
                "password=" + "".join(random_.choices("0123456789abcdefXYZ", k=18)),
            ]
            if secret
            else ["".join(random_.choices("0123456789", k=16)), "www.site.example/" + "/".join(random_.choices(words, k=4)) + "/2020", "2021-01-01-" + random_.choice(words)]
        )
        rows.append((i, " ".join([*random_.choices(words, k=20), value, *random_.choices(words, k=20)]), secret))
    return rows


def test_new_secrets_are_told_from_false_alarms(spark):
    schema = "doc_id long, text string, score string"
    known, new = made_up(600, 1), made_up(200, 2)
    model = secrets.fit_secrets(spark.createDataFrame([(i, t, "") for i, t, _ in known], schema))
    df = spark.createDataFrame([(i, t, "") for i, t, _ in new], schema)
    flagged = {r["doc_id"] for r in secrets.find_secrets(df, model).where("secret").collect()}
    assert sum((i in flagged) == bool(secret) for i, _, secret in new) >= 0.97 * len(new)
    masked = secrets.mask_secrets(df, model)
    assert masked.columns == df.columns
    assert {r["doc_id"] for r in masked.where("text like '%[secret]%'").collect()} == flagged


def test_odd_rows(spark):
    rows = [(1, None), (2, ""), (None, "password=abc123def456ghi"), (3, "a1" * 100_000), (3, "a1" * 100_000)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    model = secrets.fit_secrets(df)
    assert secrets.mask_secrets(df, model).count() == len(rows)
    assert {r["doc_id"] for r in secrets.find_secrets(df, model).collect()} == {None, 3}
    empty = secrets.fit_secrets(df.limit(0))
    assert secrets.find_secrets(df.limit(0), empty).count() == 0


def test_a_rare_key_is_found_in_a_large_corpus(spark, monkeypatch):
    monkeypatch.setattr(secrets, "MAX_FINDINGS", 50)
    # Made up for the test, as are all keys and passwords here.
    key = "ghp_" + "a1B2c3" * 6
    df = spark.range(5_000).selectExpr("id as doc_id", f"if(id = 4321, 'see lib/{key} here', concat('order ', 100000000000000 + id)) as text")
    model = secrets.fit_secrets(df)
    assert [r["doc_id"] for r in secrets.find_secrets(df, model).where("secret").collect()] == [4321]
    assert secrets.label_findings(df, model.prose).where("secret = 0").count() < 100
    # A format that no document had when the model was fitted.
    new = spark.createDataFrame([(1, "id AKIA" + "ABCDEFGH" * 2)], "doc_id long, text string")
    assert secrets.mask_secrets(new, model).first()["text"] == "id [secret]"


def test_the_dictionary_counts_all_documents(spark, monkeypatch):
    monkeypatch.setattr(secrets, "WORDS_AT_ONCE", 10)
    df = spark.range(30_000).selectExpr("if(id % 10000 = 7, 'seldom', concat('w', id)) as text")
    assert secrets.learn_prose(df).words == {"seldom"}


def test_short_and_odd_passwords_are_masked(spark):
    random_ = random.Random(5)
    # Made-up passwords, and prose and code that only look like an assignment.
    made = ["hunter%d", "correct-horse-battery-%s", "p!a@%s$$w", "%s-%s", "xy%d"]
    rows = [(i, t) for i, t, _ in made_up(400, 3)]
    for i in range(400):
        word, n = "".join(random_.choices("aeioulnrst", k=6)), random_.randint(1, 99)
        value = random_.choice(made).replace("%d", str(n)).replace("%s", word)
        rows.append((1000 + i, random_.choice([f"password={value} then", f"pwd: {value} then", f'"secret": "{value}" then'])))
        rows.append((2000 + i, random_.choice(["the password: required for all", "token = reader.next_token() then", "token = required"])))
    model = secrets.fit_secrets(spark.createDataFrame(rows, "doc_id long, text string"))
    texts = {
        "password=hunter2": "password=[secret]",
        "pwd: correct-horse-battery, then": "pwd: [secret], then",
        "password = 'my dog! @home'": "password = '[secret]'",
        "Password: p!a@s$$w0rd": "Password: [secret]",
        "the password: required for all": "the password: required for all",
        "token = reader.next_token() then": "token = reader.next_token() then",
    }
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    assert [r["text"] for r in secrets.mask_secrets(df, model).orderBy("doc_id").collect()] == [*texts.values()]


def test_very_many_secrets_in_one_text(spark):
    # A made-up key, repeated.
    df = spark.createDataFrame([(1, ("AKIA" + "ABCDEFGH" * 2 + " ") * 100_000)], "doc_id long, text string")
    assert secrets.mask_secrets(df, secrets.fit_secrets(df)).first()["text"] == "[secret] " * 100_000
