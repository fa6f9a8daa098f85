"""Findings and redaction on texts with made-up credentials, and held-out accuracy."""

from __future__ import annotations

import hashlib
import random

from pyspark.sql import functions as F

from gradeflow.llm import secrets

RNG = random.Random(2)
WORDS = ["stone", "river", "under", "bridge", "small", "green", "house", "the", "of", "walking"]


def made_up_secret(i):
    return hashlib.sha1(str(i).encode()).hexdigest()


def texts(n=400):
    """Made-up credentials, commit ids without a credential's name, addresses, numbers and long words."""
    rows = []
    for i in range(n):
        kind = i % 5
        extra = {0: f'token = "{made_up_secret(i)}"', 1: f"api_key: {made_up_secret(i)[:30]}",
                 2: f"mail{i}.person@server{i}.example.com", 3: "".join(RNG.choices(WORDS, k=4)),
                 4: str(RNG.randrange(10**15, 10**16))}[kind]
        words = RNG.choices(WORDS, k=30)
        words.insert(RNG.randrange(30), extra)
        rows.append((i, " ".join(words), kind < 2))
    return rows


def test_forest_separates_held_out_findings(spark):
    rows = texts()
    docs = spark.createDataFrame(rows, "doc_id long, text string, secret boolean")
    candidates = secrets.with_features(secrets.find_candidates(docs), secrets.dictionary(docs))
    findings = candidates.join(docs.select(F.col("doc_id").alias("id"), "secret"), "id").checkpoint()
    labelled = findings.filter("id % 2 = 0").withColumn("label", F.col("secret").cast("double"))
    scored = secrets.judge(findings.filter("id % 2 = 1"), labelled, trees=15).collect()
    assert len(scored) >= 190
    assert sum((r.probability >= 0.5) == r.secret for r in scored) / len(scored) > 0.97
    words = [r.dictionary_share for r in scored if r.candidate.isalpha()]
    assert sum(words) / len(words) > 0.7
    assert not any(r.dictionary_share for r in scored if r.candidate.isdigit())


def test_redaction_changes_secrets_only(spark):
    rows = [(i, t, "a") for i, t, _ in texts(200)] + [
        (1000, None, "a"), (1001, "", "b"), (None, f'\n secret="{made_up_secret(7)}"\t{made_up_secret(7)}, end ', None),
        (1002, " ".join(WORDS * 3000), None), (0, texts(1)[0][1], "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, word string")
    cleaned = secrets.redact(docs, trees=15)
    assert cleaned.columns == docs.columns
    got = sorted(map(tuple, cleaned.collect()), key=str)
    expected = []
    for i, text, extra in rows:
        for n in range(200):
            text = text and text.replace(made_up_secret(n), "[SECRET]").replace(made_up_secret(n)[:30], "[SECRET]")
        expected.append((i, text, extra))
    assert got == sorted(expected, key=str)


def test_without_candidates_or_rows(spark):
    docs = spark.createDataFrame([(1, "short words"), (2, None)], "doc_id int, text string")
    assert secrets.scan(docs).count() == 0
    assert secrets.redact(docs).count() == 2
    assert secrets.redact(docs.limit(0)).count() == 0


def test_labels_of_one_kind(spark):
    docs = spark.createDataFrame([(1, f"commit {made_up_secret(1)}")], "doc_id int, text string")
    assert [r.probability for r in secrets.scan(docs).collect()] == [1.0]


def test_assigned_values_of_any_length_and_symbols(spark):
    # Made-up credentials and look-alikes.
    found = {'password = "Summer2024!" # x': "Summer2024!", "pwd: a#9, then": "a#9", "DB_PASSWD='it is; 4 me'": "it is; 4 me",
             '{"password":"p$1","user":"x"}': "p$1", "/login?auth_token=k%7&user=x": "k%7", 'my_api_key => "q"': "q",
             "postgres://bob:hunter-2@db/x": "hunter-2", 'password = ""': None, "the password was short": None, "ratio: 5%": None}
    docs = spark.createDataFrame(list(enumerate(found)), "doc_id int, text string")
    got = {r.id: (r.candidate, r.near_name, r.near_assignment) for r in secrets.scan(docs).collect()}
    assert got == {i: (value, 1.0, 1.0) for i, value in enumerate(found.values()) if value}


def slow_candidates(text):
    """Every run of key characters by a plain loop."""
    found, run = [], ""
    for letter in text + " ":
        if letter.isascii() and (letter.isalnum() or letter in "+/_.-"):
            run += letter
        else:
            found, run = found + [run] * (len(run) >= 16), ""
    return found


def test_candidates_and_their_context(spark):
    rng = random.Random(8)
    rows = [(i, "".join(rng.choices(["stone", "Green7", "+/", " ", "  ", "\n", ",", "é", "(", "-1."], k=200))) for i in range(60)]
    got = {}
    for r in secrets.find_candidates(spark.createDataFrame(rows, "doc_id int, text string")).orderBy("id", "nth").collect():
        got.setdefault(r.id, []).append(r.candidate)
        assert (r.lead[-20:] + r.candidate + r.after[:20]) in rows[r.id][1] and r.before.endswith(r.lead)
    assert got == {i: slow_candidates(text) for i, text in rows if slow_candidates(text)}


def test_long_text_without_spaces(spark):
    text = ",".join(f'"{made_up_secret(i)}":{i}' for i in range(22_000))
    docs = spark.createDataFrame([(1, text)], "doc_id int, text string")
    found = secrets.find_candidates(docs).agg(F.count("*"), F.max(F.length("before"))).first()
    assert len(text) > 1_000_000 and tuple(found) == (22_000, secrets.CONTEXT)


def test_credentials_without_context(spark):
    """Made-up credentials of kinds that the training texts do not have, with nothing beside them that names them."""
    rng = random.Random(3)
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
    pick = lambda n, of=letters: "".join(rng.choices(of, k=n))
    kinds = [lambda: "AKIA" + pick(16, letters[:26] + letters[52:]), lambda: "ghp_" + pick(36),
             lambda: f"eyJ{pick(33)}.eyJ{pick(60)}.{pick(43)}", lambda: "xoxb-" + pick(12, letters[52:]) + "-" + pick(24)]
    rows = [(i, t) for i, t, _ in texts(300)] + [(1000 + i, f"stone river {kinds[i % 4]()} under") for i in range(80)]
    found = secrets.scan(spark.createDataFrame(rows, "doc_id int, text string"), trees=15).filter("id >= 1000").collect()
    assert len(found) == 80 and sum(r.probability >= 0.5 for r in found) >= 72


def test_short_passwords_are_redacted(spark):
    # Made-up passwords among the made-up texts.
    rows = [(i, t) for i, t, _ in texts(200)]
    rows += [(1000 + i, f'stone password = "Sum{i}mer!" river') for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id int, text string")
    got = {r.text for r in secrets.redact(docs, trees=15).filter("doc_id >= 1000").collect()}
    assert got == {'stone password = "[SECRET]" river'}
