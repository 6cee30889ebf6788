"""Encoding, scoring, quality, secrets, mixing, addresses and page texts on small rows."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from ledgerflow.llm import language_model, mixing, pieces, quality, secret_scan, urls
from ledgerflow.llm.main_text import extracted, main_text

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
QUICK = language_model.Settings(frequent_words=20, frequent_sequences=500, chains=1, sweeps=3, burn_in=1)


def test_ids_equal_those_of_the_library(spark):
    model = SentencePieceProcessor(model_file=pieces.model_path())
    rng = random.Random(1)
    parts = [*"abcdethnios  ▁\n\t.,-_=é日🎉0123AB\"", "the", "ing", "    ", "return", "=="]
    texts = [None, "", " ", "▁", " " * 50 + "x", "ab" * 400, "<s> <0x0A>"]
    texts += ["".join(rng.choices(parts, k=rng.randint(0, 60))) for _ in range(500)]
    got = dict(pieces.encoded(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect())
    assert got == {i: model.encode(t or "") for i, t in enumerate(texts)}
    digests = pieces.encoding_digests(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    want = spark.createDataFrame([(i, ",".join(map(str, ids)), model.decode(ids)) for i, ids in got.items()], "i long, ids string, t string")
    same = digests.join(want, F.col("doc_id") == F.col("i")).where(
        (F.sha2("ids", 256) == F.col("ids_sha256")) & (F.sha2("t", 256) == F.col("decoded_sha256")))
    assert same.count() == len(texts)


def test_scores(docs, texts):
    held = {i: i % 4 == 0 for i in texts}
    got = {r.doc_id: r for r in language_model.scored(docs.withColumn("held_out", F.col("doc_id") % 4 == 0), QUICK).collect()}
    words = {i: [*WORDS.findall(re.sub("[A-Z]", lambda m: m[0].lower(), t or "")), ""] for i, t in texts.items()}
    count = Counter(w for i, ws in words.items() if not held[i] for w in ws)
    total = sum(count.values())
    for i, ws in words.items():
        base = sum(math.log10((count[w] + 0.1) / (total + 0.1 * (len(count) + 1))) for w in ws)
        assert (got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (len(ws), sum(count[w] > 0 for w in ws), total)
        assert got[i].base_score == pytest.approx(base, rel=1e-9)
        assert -8 * (len((texts[i] or "").encode()) + 2) < got[i].score < 0


@pytest.mark.parametrize("customers, others, share", [(2, 0, 0.5), (5, 5, 0.5), (64, 5, 0.5), (200, 5, 0.5), (1000, 50, 0.1), (5000, 3, 0.9)])
def test_tables_follow_their_exact_distribution(customers, others, share):
    how = language_model.Settings()
    tables, weight = np.arange(customers + 2), np.zeros(customers + 2)
    weight[1] = 1.0
    for seated in range(1, customers):  # one customer after another, over all ways to seat them
        opened = weight * (how.strength + how.discount * (others + tables)) * share
        weight = weight * np.maximum(seated - how.discount * tables, 0) + np.append(0, opened[:-1])
        weight /= weight.sum()
    n = 20_000
    drawn = language_model._seat(np.full(n, customers), np.full(n, others), np.full(n, share), how, np.random.default_rng(4))
    mean = weight @ tables
    spread = (weight @ tables ** 2 - mean ** 2) ** 0.5
    assert drawn.mean() == pytest.approx(mean, abs=0.04 * spread)
    assert drawn.std() == pytest.approx(spread, rel=0.03)


def test_predictive_probabilities_sum_to_one(spark):
    seen = {3: 30, 5: 2}
    rows = [(0x6162636465 << 8 | byte, seen.get(byte, 0)) for byte in range(256)] + [(0x7A62636465 << 8 | 5, 9)]
    logs = dict(language_model._letters(spark.createDataFrame(rows, "key long, n long"), QUICK).collect())
    shares = [10 ** logs[0x6162636465 << 8 | byte] for byte in range(256)]
    assert sum(shares) == pytest.approx(1, abs=1e-9) and shares[3] > shares[5] > shares[6]


def test_rare_contexts_and_rare_bytes_are_learned(spark):
    # Made-up texts: printable ASCII makes up nearly all of them, one phrase in another script the rest.
    common = " ".join(map(chr, range(33, 127)))
    rows = [(i, common, False) for i in range(50)] + [(50, "日本語の文章", False), (51, "日本語の文章", True), (52, "章文の語本日", True)]
    got = {r.doc_id: r.score for r in language_model.scored(spark.createDataFrame(rows, "doc_id long, text string, held_out boolean")).collect()}
    assert got[51] > got[52] + 5


def test_scores_without_training_text(docs, none):
    assert language_model.scored(none.withColumn("held_out", F.lit(False)), QUICK).count() == 0
    alone = language_model.scored(docs.withColumn("held_out", F.lit(True)), QUICK)
    assert alone.where("n_known = 0 and train_tokens = 0 and score < 0").count() == docs.count()


def test_quality_measures(docs, texts):
    for r in quality.judged(docs).select("doc_id", "quality.*").collect():
        text = texts[r.doc_id] or ""
        words = WORDS.findall(text)
        windows = [tuple(words[j:j + 5]) for j in range(len(words) - 4)]
        seen = Counter(windows)
        again = {k for j, w in enumerate(windows) if seen[w] > 1 for k in range(j, j + 5)}
        lines = [x for x in text.split("\n") if WORDS.search(x)]
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(again)), r.doc_id
        assert r.base_failed == (len(words) < 10 or 100 * len(again) > 20 * len(words))
        assert r.kept == (not r.base_failed and not r.broken)


def test_rules_name_what_is_wrong(spark):
    rows = [(1, "the price *** of ### this $$$ is || in a <<>> now we see it again"), (2, "all of this is plain text that reads well enough to stay")]
    got = {r.doc_id: r for r in quality.judged(spark.createDataFrame(rows, "doc_id long, text string")).select("doc_id", "quality.*").collect()}
    assert got[1].broken == ["symbols_to_words"] and got[2].kept


def test_forest_judges_held_out_examples(spark):
    found = secret_scan.examples(spark, 6000).cache()
    judged = secret_scan.judged(found.where("pmod(xxhash64(doc_id), 3) = 0"), found.where("pmod(xxhash64(doc_id), 3) > 0"))
    n = {(r.label, r.is_secret): r["count"] for r in judged.groupBy("label", "is_secret").count().collect()}
    right = n[1.0, True]
    assert right / (right + n.get((1.0, False), 0)) >= 0.97  # recall
    assert right / (right + n.get((0.0, True), 0)) >= 0.95  # precision
    texts = spark.createDataFrame([(0, "a", 1.0)], "doc_id long, text string, label double")
    assert secret_scan.judged(secret_scan.candidates(texts)).count() == 0


def test_secrets_of_many_formats_are_found_and_look_alikes_are_not(spark):
    # All credentials are drawn at random here; none was ever issued.
    rng = random.Random(11)
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"

    def some(n, of=letters):
        return "".join(rng.choices(of, k=n))

    upper, digits, hexes = letters[:26] + "234567", "0123456789", "0123456789abcdef"
    secret = {
        "He pasted the key {} into the chat by mistake.": "AKIA" + some(16, upper),
        "git clone with {} as usual": "ghp_" + some(36),
        "Charges failed until we put {} back.": "sk_live_" + some(24),
        "The bot uses {} to post.": "-".join(["xoxb", some(12, digits), some(12, digits), some(24)]),
        "curl -H 'Authorization: Basic {}' https://service.org": "dXNlcjpw" + some(16),
        "aws_secret_access_key = {}": some(40, letters + "+/"),
        "For example, the token {} was accepted.": some(32),
        "Maps need {} in the page": "AIza" + some(35),
        "DATABASE_URL=postgres://admin:{}@db.internal:5432/shop": "S3cr" + some(8),
        'password: "{}"': "Tr0ub4dor&3".replace("&", "_"),
        '{{"user": "me", "client_secret": "{}"}}': some(28),
        "we set token=\"{}\" here": some(40, hexes),
    }
    harmless = ["Fixed in commit " + some(40, hexes) + " last week", "sha256: " + some(64, hexes), "card 4539 or 4539578763621486 was declined",
                "Donaudampfschifffahrtsgesellschaft and internationalisation", "https://news.org/2024/05/how-to-choose-a-good-password",
                "password = os.environ.get", "see /usr/share/dictionaries/english/words", "token: required", "The secret of good bread is time.",
                "a password must never be written down", "AbstractSingletonProxyFactoryBean is a class", "MAXIMUM_CONNECTIONS_PER_HOST",
                "https://shop.org/articles/" + some(24, hexes), "id 123e4567-e89b-12d3-a456-426614174000"]
    rows = [(i, text.format(value)) for i, (text, value) in enumerate(secret.items())] + [(100 + i, t) for i, t in enumerate(harmless)]
    clean = {r.doc_id: r.text for r in secret_scan.redacted(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [clean[i] for i in range(len(secret))] == [t.format("[SECRET]") for t in secret]
    assert [clean[100 + i] for i in range(len(harmless))] == harmless


def test_every_secret_of_a_word_is_found(spark):
    # All credentials here are made up for this test.
    one, two = "q7Rk2LmX9vTz4BnW8sYd", "Zp3Hc6Jf1Ge5Ua0Ko9Ix"
    jwt = "eyJhbGciOiJIUzI1NiJ9.eyJzdWIiOiIxMjM0NTY3In0.dBjftJeZ4CVPmB92K27uhbUJU1p1r"
    texts = {f'{{"id":"{one}","api_key":"{two}"}}': [two], f"https://api.example.com/v1/organisations/members?token={one}": [one],
             f"token={jwt} is sent": [jwt], f"run with token={one} now": [one], 'password = "hunter2x"': ["hunter2x"],
             "user: me\npassword: tr0ub4dor\nport: 1": ["tr0ub4dor"], "a token: something that stands for a word": []}
    rows = spark.createDataFrame([(None if i % 2 else i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    found = secret_scan.candidates(rows.withColumn("doc_id", F.xxhash64("text"))).where("named = 1 and assigned = 1 and in_path = 0")
    assert sorted(r.value for r in found.collect()) == sorted(v for values in texts.values() for v in values)
    plain = spark.range(200).select(F.lit(None).cast("long").alias("doc_id"), F.concat(F.lit("an internationalisation note "), "id").alias("text"))
    clean = {r.text for r in secret_scan.redacted(rows.union(plain)).collect()}
    for text, values in texts.items():
        for value in values:
            text = text.replace(value, "[SECRET]")
        assert text in clean or '"id"' in text and not any(two in t for t in clean), text


def test_stop_words_count_only_where_their_language_is_listed(spark):
    text = " ".join(f"слово{i} река{i} камень{i}" for i in range(50))
    rows = spark.createDataFrame([("ru", text), (None, text), ("en", text), ("EN-gb", text)], "lang string, text string")
    assert [r.quality.kept for r in quality.judged(rows).collect()] == [True, True, False, False]
    assert quality.judged(rows.drop("lang")).where("quality.kept").count() == 4


def test_secrets_of_odd_texts(docs, none):
    assert secret_scan.scanned(none).count() == 0
    assert secret_scan.redacted(docs).exceptAll(docs).count() == 0


def test_mix_meets_the_targets(spark):
    text = F.repeat(F.lit("word "), 10)
    docs = spark.range(6000).select(F.col("id").alias("doc_id"), text.alias("text"), F.when(F.col("id") % 3 == 0, "a").otherwise("b").alias("source"),
                                    F.when(F.col("id") % 5 == 0, "de").otherwise("en").alias("lang"), F.lit("news").alias("topic"))
    targets = spark.createDataFrame([("source", "a", 1.0), ("source", "b", 1.0), ("lang", "de", 0.3), ("lang", "en", 0.7), ("topic", "news", 1.0)],
                                    "side string, value string, share double")
    drawn = mixing.mixed(docs, targets, mixing.Settings(keep=0.4)).where("mix.drawn")
    total = drawn.count()
    assert total == pytest.approx(2400, rel=0.07)
    assert drawn.where("source = 'a'").count() / total == pytest.approx(0.5, abs=0.04)
    assert drawn.where("lang = 'de'").count() / total == pytest.approx(0.3, abs=0.04)


def test_mix_draws_as_much_as_the_targets_allow(spark):
    docs = spark.range(4000).select("id", F.when(F.col("id") % 4 == 0, F.col("id")).alias("doc_id"), F.concat(F.lit("a b c d "), "id").alias("text"),
                                    F.when(F.col("id") % 5 == 0, "small").otherwise("big").alias("source"), F.lit(None).alias("lang"))
    targets = spark.createDataFrame([("source", "small", 0.5), ("source", "big", 0.5), ("lang", "unknown", 1.0), ("topic", "note", 1.0)],
                                    "side string, value string, share double")
    drawn = dict(mixing.mixed(docs, targets).where("mix.drawn").groupBy("source").count().collect())
    assert drawn["small"] == 800 and drawn["big"] == pytest.approx(800, rel=0.1)


def test_mix_of_odd_rows(docs, none):
    got = mixing.mixed(docs)
    assert got.count() == docs.count() and got.where("mix.drawn").count() == docs.count()
    assert mixing.mixed(none).count() == 0


def test_addresses(spark):
    cases = {
        None: ("", "", None, "allow"), "no scheme": ("", "", None, "allow"), "http://a.com": ("a.com", "", None, "allow"),
        "HTTPS://WWW.Example.com/en/1?x#y": ("www.example.com", "/en/1", "www.example.com/en/", "allow"),
        "http://blog.example.com/en/": ("blog.example.com", "/en/", "example.com/en/", "block"),
        "http://a.net/es/1": ("a.net", "/es/1", "net/es/", "block"), "http://planet/es/1": ("planet", "/es/1", None, "allow"),
        "http://big-casino.org/": ("big-casino.org", "/", None, "block"), "http://essex.org/sextet": ("essex.org", "/sextet", None, "allow"),
        "http://free.org/free": ("free.org", "/free", None, "allow"), "http://free.org/poker?a://b": ("free.org", "/poker", None, "block"),
    }
    rows = spark.createDataFrame([(i, u) for i, u in enumerate(cases)], "page_id long, url string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in urls.filtered(rows).select("page_id", "address.*").collect()}
    assert got == dict(enumerate(cases.values()))


PAGE = """<html><head><title>T</title><style>p{}</style><script>var a="</p>";</script></head><body><header>Site name</header>
<nav><ul><li><a href=/>Home</a><li><a href=/b>More</a></ul></nav><div class="cookie-notice"><p>We use cookies.</div>
<div id=page><article><h1>A &amp; B</h1><p><b>First   long paragraph of the text,<br>with more words in it.<p>Short.</p>
<form><input><button>Send</button></form><p>Another paragraph with quite some words.</p><section class="comments"><p>I disagree with all of it.</section>
</article><aside>Read also this</aside></div><footer>&copy; Site</footer>"""


def test_main_text(spark):
    want = "A & B\n\nFirst long paragraph of the text, with more words in it.\n\nShort.\n\nAnother paragraph with quite some words."
    assert main_text(PAGE) == want
    rows = spark.createDataFrame([(1, PAGE), (2, None), (3, ""), (4, "<p"), (5, "plain words")], "page_id long, html string")
    assert dict(extracted(rows).select("page_id", "main_text").collect()) == {1: want, 2: "", 3: "", 4: "", 5: "plain words"}
