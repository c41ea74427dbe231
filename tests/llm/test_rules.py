"""URL filter, personal data, quality rules and secrets against brute-force versions."""

import os
import random
import re
from collections import Counter

import duckdb

from roadwatch.llm import personal_data, quality, queries, secrets, url_filter
from ..helpers import rows_of, sql_rows

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def test_url_verdicts_match_the_sql(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    con = duckdb.connect()
    con.execute(f"CREATE VIEW pages AS SELECT * FROM '{folder}/pages.parquet'")
    assert rows_of(queries.url_verdicts(spark, folder)) == sql_rows(con, url_filter.URL_FILTER_SQL)


def test_url_rules_on_odd_urls(spark):
    urls = ["http://A.Net/x", "http://a.net", "x://b.a.net/en/?q", "net/", None, "http://anet/x", "://net/"]
    pages = spark.createDataFrame([(u, "clash") for u in urls + urls], "url string, host string")
    rules = spark.createDataFrame([("net/", "block"), ("a.net/en/", "allow"), ("net/", "block")], "rule string, verdict string")
    found = Counter((r.url, r.rule, r.verdict) for r in url_filter.filter_urls(pages, rules, blocks=1).collect())
    blocked = {"http://A.Net/x": "net/", "://net/": "net/"}
    want = {(u, blocked.get(u), "block" if u in blocked else "allow"): 2 for u in urls} | {("x://b.a.net/en/?q", "a.net/en/", "allow"): 2}
    want.pop(("x://b.a.net/en/?q", None, "allow"))
    assert found == want
    assert url_filter.filter_urls(pages, rules.limit(0)).where("verdict = 'allow'").count() == 2 * len(urls)


def test_text_unlike_its_language_is_dropped(spark):
    words = "the cat of a house and its dog in some garden is with that hen for one walk on wet grass to".split()
    prose = [" ".join(random.Random(i).choices(words, k=100)) for i in range(40)]
    shouted = " ".join(f"{word.upper()}%%{k}" for k, word in enumerate(prose[0].split()))
    table = spark.createDataFrame([(i, t, "en") for i, t in enumerate([*prose, shouted])], "doc_id long, text string, lang string")
    assert {r.doc_id for r in quality.keep_good(table).collect()} == set(range(40))


def test_contexts_reveal_an_unusual_identifier(spark):
    # Made-up addresses; the last one has no dot in its domain, so only its context shows what it is.
    texts = [f"please write to user{i}@site{i}.example.com today" for i in range(30)] + ["please write to admin@localhost today"]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    added = {r.doc_id: [texts[r.doc_id][s.start : s.end] for s in r.added] for r in personal_data.find_personal_data(table).collect() if r.added}
    assert added == {30: ["admin@localhost"]}


def test_copies_of_one_text_do_not_decide_what_is_normal(spark):
    words = "the cat of a house and its dog in some garden is with that hen for one walk on wet grass to".split()
    prose = [" ".join(random.Random(i).choices(words, k=100)) for i in range(40)]
    # Made-up junk whose copies are a third of all rows.
    junk = " ".join(f"{word.upper()}%%{k}" for k, word in enumerate(prose[0].split()))
    table = spark.createDataFrame([(i, t, "en") for i, t in enumerate([*prose, *[junk] * 20])], "doc_id long, text string, lang string")
    assert {r.doc_id for r in quality.keep_good(table).collect()} == set(range(40))


def test_secrets_are_redacted_to_their_end():
    # Made-up credentials: very long, with escapes, and with characters that end the fixed pattern early.
    long = "aB3x9Kq7Lm" * 600
    texts = {
        f"credentials={long} end": "credentials=[REDACTED] end",
        f'credentials = "{long}" end': 'credentials = "[REDACTED]" end',
        r'db_pwd = "aB3\\x9Kq7Lm" end': 'db_pwd = "[REDACTED]" end',
        r"auth_pwd = 'aB3\'x9Kq7Lm' end": "auth_pwd = '[REDACTED]' end",
        'password = "hunter2XyZ99q!tail7" end': '[REDACTED]" end',
        'db_pwd = """aB3x9Kq7Lm2Z""" end': 'db_pwd = """[REDACTED]""" end',
        'db_pwd = """aB3x\n"9Kq7"\nLm2Z""" end': 'db_pwd = """aB3x\n"9Kq7"\nLm2Z""" end',
        "<pwd>aB3x9Kq7Lm2Z</pwd> end": "<pwd>[REDACTED]</pwd> end",
        "<name>aB3x9Kq7Lm2Z</name> end": "<name>aB3x9Kq7Lm2Z</name> end",
        "credentials=aB3x9Kq7Lm2Z(tail9Xq) end": "credentials=[REDACTED] end",
        "auth = sha256(data) end": "auth = sha256(data) end",
    }
    for text, want in texts.items():
        base, added = secrets.scan(text)
        assert secrets.redact(text, base + added) == want


def test_unseen_values_do_not_speak_against_a_context(spark):
    # Made-up numbers: a third of those to call are national; most order numbers fail the check digit of a card.
    calls = [f"please call me +49 170 55{i:05} today" for i in range(20)] + [f"please call me 0170-55{i:05} today" for i in range(10)]
    orders = [f"see order number {4000000000000000 + 7 * i} today" for i in range(200)]
    mixed = [f"our new code +49 171 55{i:05} today" for i in range(20)] + [f"our new code {i}x today" for i in range(10)] + ["our new code 0171-5500001 today"]
    texts = calls + orders + mixed
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    added = {r.doc_id: [texts[r.doc_id][s.start : s.end] for s in r.added] for r in personal_data.find_personal_data(table).collect() if r.added}
    assert added == {20 + i: [f"0170-55{i:05}"] for i in range(10)}


def test_few_texts_are_judged_like_many(spark):
    common = ["the"] * 6 + ["of"] * 3 + ["and"] * 3 + ["to"] * 2 + ["in", "is", "that", "for"]
    other = "garden window river slowly carried across yellow morning letter under three bridges while nobody looked again".split() * 3

    def prose(seed):
        return " ".join(" ".join(random.Random(seed + k).choices(common + other, k=10)).capitalize() + "." for k in range(10))

    for n in (0, 3, 18, 40):
        # Made-up junk: shouted texts in a listed language and in others.
        rows = [(i, prose(100 * i), ["en", "it", None][i % 3]) for i in range(n)]
        rows += [(1000 + k, prose(-100 * k - 100).upper(), lang) for k, lang in enumerate(["en", "it", None])]
        kept = quality.keep_good(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
        assert {r.doc_id for r in kept.collect()} == set(range(n))


def test_hosts_of_very_many_labels_are_quick(spark):
    host = "a." * 5000 + "example.net"
    rows = [(1, f"http://{host}/en/x", "x"), (2, f"http://{host}.com/", "x"), (3, "http://xexample.net/en/", "x")] + [(9, None, "x")] * 3
    pages = spark.createDataFrame(rows, "page_id long, url string, rule string")
    rules = spark.createDataFrame([("example.net/en/", "block"), ("net/", "allow")], "rule string, verdict string")
    found = {r.page_id: (r.rule, r.verdict) for r in url_filter.filter_urls(pages, rules, default="none").collect()}
    assert found == {1: ("example.net/en/", "block"), 2: (None, "none"), 3: ("net/", "allow"), 9: (None, "none")}
    assert url_filter.filter_urls(pages.limit(0), rules).count() == 0
    assert url_filter.filter_urls(pages, rules.limit(0)).count() == len(rows)
