"""Phrases, host rules and fill-in-middle against brute force, on small made-up tables with odd rows."""

import collections
import random
import re

import pytest
from pyspark.sql import functions as F

from daybook.llm import hosts, middle, phrases

SCHEMA = "doc_id long, text string, lang string, source string, form string, n string"  # some names clash with results


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up texts: two languages, hot words, repeated runs and lines, markers, odd characters, nulls and repeated rows."""
    draw = random.Random(4)
    words = ["The", "sea", "of", "sand", "NEW", "york", "é🙂", "x#y", "50%", "a"]
    rows = []
    for k in range(150):
        text = " ".join(draw.choice(words[:4 + k % 7]) for _ in range(k)) + draw.choice([".", "\n", "; ", "\t"])
        rows.append((k, text * draw.choice([1, 1, 3]), draw.choice(["en", "fr", None]), draw.choice(["s1", "s2", None])))
    rows += [(200 + k, "junk " * 5, "en", "bad.example") for k in range(40)]
    rows += [(300, None, "en", "s1"), (301, "", None, "s1"), (302, " \t\r\n", "en", None), (303, "has <S> in it", "fr", "s2"),
             (304, "one two three four five six seven eight " * 3000, "en", "s1"), (5, rows[5][1], "en", "s1"), (None, "no id", "en", "s1")]
    return spark.createDataFrame([(*r, "x", "x") for r in rows], SCHEMA).repartition(3)


def strongest(rows, least, most):
    """Phrases by brute force: (lang, rank, phrase, a, l, r, n, score)."""
    count, total, out = collections.defaultdict(collections.Counter), collections.Counter(), []
    for lang, text in rows:
        small = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\n-\r]", small):
            w = tuple(re.findall(r"[^ \t]+", piece))
            total[lang or "und"] += len(w)
            for size in (1, 2, 3):
                count[lang or "und"].update(w[k:k + size] for k in range(len(w) - size + 1))
    for lang, c in count.items():
        found = []
        for p, a in c.items():
            inside = any(len(q) == 3 and b >= least and p in (q[:2], q[1:]) and 100 * b >= 50 * a for q, b in c.items())
            if len(p) > 1 and a >= least and not inside:
                score, k = min((1000000 * a * a // (c[p[:k]] * c[p[k:]]), k) for k in range(1, len(p)))
                found.append((-score, -a, " ".join(p).encode(), c[p[:k]], c[p[k:]]))
        out += [(lang, k + 1, p.decode(), -a, l, r, total[lang], -s) for k, (s, a, p, l, r) in enumerate(sorted(found)[:most])]
    return sorted(out)


@pytest.mark.parametrize("numbered, dense", [(1 << 20, 1), (5, 1 << 13), (0, 1 << 13)])
def test_phrases_equal_brute_force(docs, monkeypatch, numbered, dense):
    """With all words numbered and counted by direct address, with a few, and with none."""
    monkeypatch.setattr(phrases, "DENSE_PAIRS", dense)
    monkeypatch.setattr(phrases, "GATHERED", 1000)
    expected = strongest([(r["lang"], r["text"]) for r in docs.collect()], 10, 12)
    found = phrases.phrases(docs, most=12, numbered=numbered).collect()
    assert sorted(map(tuple, found)) == expected and len({r[0] for r in expected}) == 3


def test_cohesion_is_exact_beyond_64_bits(spark):
    row = spark.range(1).select(F.lit(3 * 10**12).alias("a"), F.lit(4 * 10**12).alias("l"), F.lit(5 * 10**12 + 1).alias("r"))
    assert row.select(phrases.cohesion("a", "l", "r")).first()[0] == 1000000 * 9 * 10**24 // (4 * 10**12 * (5 * 10**12 + 1))


def measured(text):
    text = text or ""
    w = re.findall(r"[^ \t-\r]+", text)
    runs = collections.Counter(tuple(w[k:k + 8]) for k in range(len(w) - 7))
    again = {j for k in range(len(w) - 7) if runs[tuple(w[k:k + 8])] > 1 for j in range(k, k + 8)}
    lines = [x for x in text.split("\n") if re.search(r"[^ \t-\r]", x)]
    return len(w), sum(map(len, w)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(again)


def test_measures_equal_brute_force_and_hosts_are_judged(docs):
    texts = collections.Counter((r["doc_id"], measured(r["text"])) for r in docs.collect())
    found = hosts.judge_by_host(docs).collect()
    assert collections.Counter((r["doc_id"], tuple(r)[1:6]) for r in found) == texts
    for r in found:
        assert r["base_failed"] == (r["n_words"] < 20 or 100 * r["n_repeat_words"] > 30 * r["n_words"])
        assert r["kept"] == (not r["base_failed"] and not r["host_failed"])
        assert not r["host_failed"] or r["doc_id"] >= 200


def test_small_hosts_are_drawn_towards_the_rate_of_all(spark):
    rows = [(f"h{k}", i < 5 * (k % 5 + 1)) for k in range(40) for i in range(50)] + [("tiny", True), ("big", True)] + [("big", True)] * 99
    rates = {r["host"]: r["failed"] for r in hosts.failure_rates(spark.createDataFrame(rows, "host string, failed boolean"), ["failed"]).collect()}
    assert rates["big"] > 0.9 and 0.3 < rates["tiny"] < 0.6 and 0.1 < rates["h0"] < 0.2


def test_fill_in_middle_cuts_where_told_and_can_be_undone(docs):
    rows = middle.fill_in_middle(docs.withColumn("before", F.col("text"))).withColumn("parts", middle.parts_of(F.col("text"), F.col("form")))
    forms = collections.Counter()
    for r in rows.collect():
        before, forms[r["form"]] = r["before"] or "", forms[r["form"]] + 1
        unit = re.findall("[A-Za-z]+|[^A-Za-z]", before)
        assert r["n_units"] == len(unit) and r["n"] == "x"
        if r["form"] == "plain":
            assert r["text"] == before
            continue
        prefix, mid, suffix = r["parts"]
        assert prefix + mid + suffix == before
        assert r["text"] == (f"<P>{prefix}<S>{suffix}<M>{mid}" if r["form"] == "psm" else f"<S>{suffix}<P>{prefix}<M>{mid}")
        ends = {sum(map(len, unit[:k])) for k in range(len(unit) + 1)}
        assert {len(prefix), len(prefix) + len(mid)} <= ends
    assert forms["psm"] > forms["spm"] > 0 and forms["plain"] >= 3


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    for run in (phrases.phrases, hosts.judge_by_host, middle.fill_in_middle):
        assert run(none).count() == 0
