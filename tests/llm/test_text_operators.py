"""Text operators against plain versions of the same rules.  All texts, secrets and personal data are made up for the tests."""

import random
import re
import zlib

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from tickertape.llm import language_id, personal_data, quality, secret_scan

random.seed(4)


def _frame(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


def test_quality_measures_match_a_plain_count(spark):
    words = ["a", "b", "cé", "d#", "e|", " x"]
    texts = ["".join(random.choice(words) + random.choice([" ", "\n", "\t", "  "]) for _ in range(random.randint(0, 60))) for _ in range(300)]
    texts += [None, "", "\n\n", "w " * 50_000]
    for row in quality.measure(_frame(spark, texts)).collect():
        text = texts[row.doc_id] or ""
        found = re.findall("[^ \t-\r]+", text)
        runs = [tuple(found[i:i + 5]) for i in range(len(found) - 4)]
        twice = {r for r in runs if runs.count(r) > 1} if len(found) < 1000 else set(runs)
        lines = [line for line in text.split("\n") if re.search("[^ \t-\r]", line)]
        assert row.n_words == len(found) and row.word_chars == sum(map(len, found))
        assert row.n_symbols == len(re.findall("[#*$%&|<>]", text))
        assert row.n_dup_lines == len(lines) - len(set(lines))
        assert row.n_repeat_words == len({i + k for i, r in enumerate(runs) if r in twice for k in range(5)})


def test_hosts_that_often_fail_get_strict_limits_and_clean_documents_stay(spark):
    clean = " ".join(f"word{i}" for i in range(40))
    marked = clean + " ###"  # three symbols in 41 words: allowed, but not to a strict host
    rows = [("bad", "x")] * 80 + [("bad", clean), ("bad", marked)] + [("good", clean)] * 80 + [("good", marked), (None, clean)]
    measured = quality.measure(spark.createDataFrame(rows, "source string, text string"), drop_text=False)
    judged = quality.judge(measured, quality.host_rates(measured))
    kept = {(r.source, r.text): r.kept for r in judged.collect()}
    assert kept == {("bad", "x"): False, ("bad", clean): True, ("bad", marked): False,
                    ("good", clean): True, ("good", marked): True, (None, clean): True}


def test_secret_spans_match_plain_patterns():
    parts = ["password", "Token", "é", "api_key", "=", " : ", '"', "'", "AKIA", "ABCDEFGH12", "0123abcdef", "deadbeef", " ", "\n", "passwd", "日本"]
    plain = {"assign": (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", lambda m: len(m[1]) >= 6),
             "access": ("AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 20), "hex": ("[0-9a-f]+", lambda m: len(m[0]) >= 24)}
    for _ in range(5000):
        text = "".join(random.choice(parts) for _ in range(random.randint(0, 25)))
        data = text.encode()
        want = sorted((m.start(), kind, m.end()) for kind, (p, ok) in plain.items() for m in re.finditer(p, text, re.A) if ok(m))
        assert sorted(secret_scan.to_code_points(data, secret_scan.find_secrets(data))) == want


def test_tokens_with_a_checksum_count_only_if_it_holds():
    body, value, check = "0123456789ABCDEFGHIJKLMNOPQRST", 0, ""
    value = zlib.crc32(body.encode())
    for _ in range(6):
        value, digit = divmod(value, 62)
        check = secret_scan.BASE62[digit] + check
    assert [s[1] for s in secret_scan.find_secrets(f"x ghp_{body}{check} y".encode())] == ["code_host"]
    assert secret_scan.find_secrets(f"x ghp_{body}zzzzzz y".encode()) == []


def test_private_keys_with_headers_and_blocks_are_found_whole():
    pem = "-----BEGIN RSA PRIVATE KEY-----\nProc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,00FF\n\nbWFkZSB1cA==\n-----END RSA PRIVATE KEY-----"
    pgp = "-----BEGIN PGP PRIVATE KEY BLOCK-----\nComment: made-up - not a key\n\nbWFkZSB1cA==\n-----END PGP PRIVATE KEY BLOCK-----"
    cut = "-----BEGIN RSA PRIVATE KEY-----\nbWFk and well-known prose "
    text = f"a {pem} b {pgp} c {cut}{pem} d {cut}"
    assert secret_scan.redact_bytes(text.encode()).decode() == f"a [private_key] b [private_key] c {cut}[private_key] d {cut}"
    assert secret_scan.find_secrets(("-----BEGIN PRIVATE KEY-----" * 20_000).encode()) == []


def test_redaction_keeps_everything_else(spark):
    rows = _frame(spark, ["é password=hunter2hunter2 end", "plain", None, ""])
    assert [r.text for r in secret_scan.redact(rows).orderBy("doc_id").collect()] == ["é [assign] end", "plain", None, ""]


def test_personal_data_matches_plain_patterns(spark):
    parts = ["4111 1111 1111 1111", "a.b@c.d", "@", ".", "1", "+1 (555) 123-4567", "256.1.1.1", "1.2.3.4", "é", "x@y-z.uk", "_", "-", " ", "012.3.4.5", "+", "\n", "(", "378282246310005"]
    texts = ["".join(random.choice(parts) for _ in range(random.randint(0, 14))) for _ in range(3000)] + [None, "", "7" * 100_000, "a" * 100_000]

    def luhn(digits):
        return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0

    def count(m):
        return len(re.sub("[^0-9]", "", m[0]))

    plain = {"email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
             "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(x) <= 255 for x in m[0].split("."))),
             "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 12 <= count(m) <= 19 and luhn(re.sub("[^0-9]", "", m[0]))),
             "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= count(m) <= 15)}
    for row in personal_data.propose(_frame(spark, texts)).select("doc_id", "base").collect():
        text = texts[row.doc_id] or ""
        want = [] if len(text) > 99_999 else sorted((kind, *m.span()) for kind, (p, ok) in plain.items() for m in re.finditer(p, text) if ok(m))
        assert sorted((s.kind, s.start, s.end) for s in row.base) == want, text[:200]


def test_trees_add_numbers_that_look_like_the_sure_ones(spark):
    phone = lambda: f"{random.randint(200, 999)} {random.randint(200, 999)}-{random.randint(1000, 9999)}"
    sure = [f"please call +1 {phone()} today" for _ in range(300)]
    wrong = [f"order {random.randint(10**14, 10**15 - 1)}9 shipped" for _ in range(300)]
    found = personal_data.find(_frame(spark, [*sure, *wrong, f"please call 1 {phone()} today"])).where("doc_id = 600").first()
    assert found.base == [] and [s.kind for s in found.added] == ["number"]


def test_numbers_side_by_side_are_found_one_by_one(spark):
    cards = ["4111 1111 1111 1111", "5500000000000004", "4012-8888-8888-1881", "378282246310005"]
    sure = [f"my card {random.choice(cards)} is new" for _ in range(300)]
    wrong = [f"order {random.randint(10**14, 10**15 - 1)}{i % 10} shipped" for i in range(300)]
    pair = "my card 4111111111111111 5500000000000004 is new"
    found = personal_data.find(_frame(spark, [*sure, *wrong, pair])).where("doc_id = 600").first()
    assert found.base == [] and sorted(pair[s.start:s.end] for s in found.added) == ["4111111111111111", "5500000000000004"]


def test_a_table_of_one_text_is_judged_too(spark):
    text = "my card 4111111111111111 5500000000000004 is new"
    found = personal_data.find(_frame(spark, [text])).first()
    assert sorted(text[s.start:s.end] for s in found.added) == ["4111111111111111", "5500000000000004"]


def test_trees_learn_from_every_settled_proposal(spark):
    # Made-up proposals: 200,000 different numbers that are not personal, and one repeated phone number of a form of its own.
    rare = F.col("id") >= 200_000
    form = dict.fromkeys(personal_data.FEATURES, 12.0)
    proposal = F.struct(
        F.lit("number").alias("kind"), F.lit(0).cast("long").alias("start"), F.lit(9).cast("long").alias("end"),
        F.when(rare, "555 0142").otherwise(F.col("id").cast("string")).alias("value"), F.lit("").alias("before"), F.lit("").alias("after"))
    rows = spark.range(0, 220_000, 1, 1).select(proposal.alias("p"), rare.cast("double").alias("known"), *[
        (F.lit(value) + F.when(rare, 28 if name == "first_group" else 0).otherwise(0)).alias(name) for name, value in form.items()])
    model, _ = personal_data.fit(rows)
    assert [model.predict(Vectors.dense([*(form | {"first_group": first}).values()])) for first in (12.0, 40.0)] == [0, 1]


def test_language_of_held_out_texts_and_of_texts_without_letters(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text", "lang")
    filters = language_id.fit(docs.where(~language_id.held_out()))
    right = language_id.identify(docs.where(language_id.held_out()), filters).agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.97
    odd = language_id.identify(_frame(spark, [None, "", "12 !? 3", "a", "日本"]), filters).orderBy("doc_id").collect()
    assert [r.lang_pred for r in odd[:3]] == ["und"] * 3 and {odd[3].lang_pred, odd[4].lang_pred} <= set(filters.languages)
    assert all(0 <= r.score <= 1 for r in odd)


@pytest.mark.parametrize("count", [1, 9, 17])
def test_filters_find_every_gram_they_hold(count):
    typical = {f"l{i:02}": np.arange(i * 1000, i * 1000 + 500, dtype=np.uint64) for i in range(count)}
    filters = language_id.LanguageFilters.build(typical)
    for i, codes in enumerate(typical.values()):
        assert ((filters.masks(codes)[:, i // 8] >> (i % 8)) & 1).all()


def test_open_proposals_are_told_apart_by_form_and_surroundings(spark):
    personal = ["my new mobile 555 0142 works", "reach jo.li (at) mail-host.net", "her phone: 5550177", "fax 555 0163 at work", "ask kim [at] shop.example"]
    ordinary = ["order 5550100 shipped", "see page 1234567 of it", "x@override", "looked (at) her", "commit 3f9ac5550100", "took 8400123 steps",
                "deadbeef0123456789 is a hash", "invoice 7700123 is paid", "the total 1200300 is right", "stay (at) home."]
    rows = personal_data.find(_frame(spark, personal + ordinary)).orderBy("doc_id").collect()
    assert [bool(r.added) for r in rows] == [True] * len(personal) + [False] * len(ordinary)
