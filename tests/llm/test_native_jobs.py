"""Source mix, licences, repeated lines and address verdicts."""

import collections
import re
import textwrap

import pytest

from pathlight.llm import licenses, mixing, site_lines, text, url_filter
from tests.llm.helpers import CLASHING, SCHEMA, documents, prose


def test_word_count(spark):
    rows = [("a b\tc", 3), ("", 0), (None, 0), (" \n ", 0), ("é x  y", 2), ("w" * 5000, 1)]
    got = spark.createDataFrame(rows, "text string, n long").select(text.word_count("text").alias("got"), "n").collect()
    assert all(r["got"] == r["n"] for r in got)


@pytest.fixture(scope="module")
def shelf(spark):
    rows = [(i, prose(i, 5 + i % 40), "en", None if i % 7 == 0 else f"s{i % 3}") for i in range(1500)]
    rows += [(2000, None, "en", "s0"), (2001, "", "en", "s1"), (2002, " \n", None, "empty"), (5, prose(5, 10), "en", "s2")]
    return documents(spark, rows, **CLASHING)


def test_mix_meets_targets_and_agrees_on_reruns(shelf):
    rows = mixing.mix_sources(shelf).collect()
    assert len(rows) == shelf.count()
    assert all(r["taken"] in (0, r["size"], 2 * r["size"]) for r in rows)
    totals = {}
    for r in rows:
        totals[r["source_size"], r["target"]] = totals.get((r["source_size"], r["target"]), 0) + r["taken"]
    assert sum(t for _, t in totals) == pytest.approx(1.5 * sum(r["size"] for r in rows))
    for (size, target), taken in totals.items():
        assert target <= 2 * size
        assert abs(taken - target) <= 50
    assert sorted(map(str, rows)) == sorted(map(str, mixing.mix_sources(shelf.repartition(7)).collect()))


def test_mix_leaves_in_the_order_of_finish_times(shelf, monkeypatch):
    monkeypatch.setattr(mixing, "CELL_DOCUMENTS", 20)
    monkeypatch.setattr(mixing, "TIME_CELLS", 8)
    rows = mixing._mix(shelf, (3, 1, 2), 1.5, 2).collect()
    budget, sent = 1.5 * sum(r["size"] for r in rows), 0
    taken = dict.fromkeys((r["k1"] for r in rows), 0)
    queues = {}
    for r in sorted(rows, key=lambda r: r["k1"]):
        queues.setdefault(r["source"], []).append(r)
    times = []
    for queue in queues.values():
        total = 0
        for _ in range(2):
            for r in queue:
                total += r["size"]
                if r["size"]:
                    times.append((total / r["target"], r["k1"], r["size"]))
    for _, key, size in sorted(times):
        sent += size
        if sent > budget:
            break
        taken[key] += 1
    times_there = collections.Counter(r["k1"] for r in rows)
    assert {r["k1"]: r["copies"] for r in rows} == {k: n / times_there[k] for k, n in taken.items()}


def test_rows_without_an_id_of_their_own_stay_in_the_mix(spark):
    rows = [(None if i % 3 else 7, prose(i, 20), "en", "a") for i in range(60)] + [(None, prose(1, 20), "en", "a")]
    docs = documents(spark, rows)
    got = mixing.mixed_rows(docs, share=2.0)
    assert sorted(r["text"] for r in got.collect()) == sorted(r[1] for r in rows)
    assert {r["copies"] for r in got.collect()} == {2}


def test_targets_share_out_what_small_sources_cannot_use(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 100), (None, 190)], "source string, size long")
    got = {r["source"]: r["target"] for r in mixing.source_targets(sizes).collect()}
    # 450 words by 3 : 1 : 2; a stops at 20, and the other 430 go by 1 : 2.
    assert got == {"a": 20, "b": pytest.approx(430 / 3), None: pytest.approx(860 / 3)}


def test_mixed_rows_keep_columns(shelf):
    got = mixing.mixed_rows(shelf)
    assert set(got.columns) == set(shelf.columns)
    assert {r["copies"] for r in got.select("copies").distinct().collect()} <= {1, 2}


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert mixing.mix_sources(empty).count() == 0
    assert site_lines.drop_boilerplate(empty).count() == 0
    known = spark.createDataFrame([("MIT", "Released under the MIT License.")], "license string, text string")
    assert licenses.find_licenses(empty, known).count() == 0
    assert url_filter.judge_urls(spark.createDataFrame([], "page_id long, url string")).count() == 0


def test_licenses_ignore_case_punctuation_copyright_and_spelling(spark):
    mit = licenses.KNOWN_TEXTS[0][1]
    docs = documents(spark, [
        (1, "Copyright (c) 2031 Someone\n" + mit.upper().replace(",", " ;"), "en", "a"),
        (2, "Some prose.\nreleased under the M.I.T licence!" , "en", "a"),
        (3, "Some prose.\nReleased under the MIT Licence\nMore.", "en", "a"),
        (4, mit + "\nAnd one more sentence.", "en", "a"),
        (5, None, None, None), (6, "", "en", "a"), (7, "--- !!!", "en", "a"),
        (3, "Some prose.\nReleased under the MIT Licence\nMore.", "en", "a"),
    ], license="clash")
    known = spark.createDataFrame(licenses.KNOWN_TEXTS, "license string, text string")
    got = sorted((r["doc_id"], r["license"], r["entire"]) for r in licenses.find_licenses(docs, known).collect())
    assert got == [(1, "MIT", True), (3, "MIT", False)]


def test_full_texts_of_long_licenses_in_other_line_lengths(spark):
    full = {}
    for name, words in licenses.KNOWN_TEXTS:
        full[name] = max(full.get(name, ""), words, key=len)
    full = {n: t for n, t in full.items() if len(t) > 500}
    assert {"MIT", "ISC", "BSD-2-Clause", "BSD-3-Clause", "Apache-2.0", "GPL-2.0", "GPL-3.0", "MPL-2.0", "CC-BY-4.0", "CC-BY-SA-4.0", "CC0-1.0"} == set(full)
    # Copyright lines stay lines of their own.
    rewrapped = lambda t: "\n".join(
        p if "Copyright (C)" in p else textwrap.fill(p, 61, break_on_hyphens=False) for p in re.split(r"\n\s*\n", t)
    )
    names = list(full)
    docs = documents(spark, [(i, rewrapped(full[n]), "en", "a") for i, n in enumerate(names)] + [(99, "Some prose.\nAll rights reserved.", "en", "a")])
    known = spark.createDataFrame(licenses.KNOWN_TEXTS, "license string, text string")
    got = {(r["doc_id"], r["license"], r["entire"]) for r in licenses.find_licenses(docs, known).collect()}
    assert got >= {(i, n, True) for i, n in enumerate(names)} | {(99, "All-Rights-Reserved", False)}


def test_site_lines_go_where_their_site_repeats_them(spark):
    menu = "Home | About"
    rows = [(i, f"{prose(i, 9)}\n{menu}\n{prose(i + 500, 12)}", "en", "a") for i in range(40)]
    rows += [(100 + i, f"{prose(100 + i, 9)}\n{menu if i == 0 else prose(i + 900, 3)}", "en", "b") for i in range(40)]
    rows += [(200 + i, prose(7777, 30) + "\n" + prose(8888, 20), "en", "a") for i in range(20)]  # copies of one page
    rows += [(300, None, "en", "a"), (301, "", "en", None), (302, menu, "en", "a")]
    docs = documents(spark, rows, **CLASHING)
    got = {r["doc_id"]: r for r in site_lines.drop_boilerplate(docs).collect()}
    assert len(got) == len(rows)
    for i, line, _, _ in rows:
        expected = None if line is None else "\n".join(x for x in line.split("\n") if x != menu or i in range(100, 200))
        assert got[i]["text"] == expected
        assert got[i]["lines_dropped"] == (1 if i < 40 or i == 302 else 0)
        assert got[i]["size"] == 1


@pytest.mark.parametrize("pages", [2, 4, 5, 30])
def test_site_lines_go_on_sites_of_any_size(spark, pages):
    docs = documents(spark, [(i, f"Home | About\n{prose(i, 9)}", "en", "a") for i in range(pages)])
    assert {r["doc_id"]: r["text"] for r in site_lines.drop_boilerplate(docs).collect()} == {i: prose(i, 9) for i in range(pages)}


def test_site_lines_go_where_a_notice_is_the_longest_line(spark):
    menu, notice = "Home | About", prose(1, 80)
    docs = documents(spark, [(i, f"{menu}\n{prose(i + 10, 9)}\n{notice}", "en", "a") for i in range(100)])
    got = {r["doc_id"]: (r["text"], r["lines_dropped"]) for r in site_lines.drop_boilerplate(docs).collect()}
    assert got == {i: (prose(i + 10, 9), 2) for i in range(100)}


def test_address_fields_and_rules(spark):
    urls = [
        "https://A.Example.ORG/es/x?q=/en/1", "http://example.org/en/12", "//example.org/es/", "http://xexample.org/es/1",
        "http://shop.com/de", "http://shop.com/de/#top", "http://org", None, "mailto:x@y", "http://é.com:80/fr/ü?x",
        "http://shop.com/de/#top",
    ]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").selectExpr("*", "'x' AS rule", "1 AS address")
    got = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in url_filter.judge_urls(pages).collect()}
    assert got[0] == ("a.example.org", "/es/x", "example.org/es/", "block")
    assert got[1] == ("example.org", "/en/12", "example.org/en/1", "block")
    assert got[2][:3] == ("", "", None)
    assert got[3] == ("xexample.org", "/es/1", "org/", "allow")
    assert got[4][:3] == ("shop.com", "/de", None)
    assert got[5] == got[10] == ("shop.com", "/de/", "com/de/", "block")
    assert got[6][:3] == ("org", "", None)
    assert got[7][:3] == got[8][:3] == ("", "", None)
    assert got[9] == ("é.com:80", "/fr/ü", None, got[9][3])


def test_address_model_follows_the_examples(spark):
    kinds = {"good": "articles/reading", "bad": "casino-bonus-spin"}
    pages = [(i, f"http://www.{k}{i}.net/{v}/{prose(i, 1)}") for i in range(300) for k, v in [list(kinds.items())[i % 2]]]
    pages += [(1000 + i, f"http://new{i}.info/{kinds['good' if i % 2 else 'bad']}/{prose(i, 1)}") for i in range(60)]
    rules = [(f"{k}{i}.net", "/", "allow" if k == "good" else "block") for i in range(300) for k in [list(kinds)[i % 2]]]
    df = spark.createDataFrame(pages, "page_id long, url string")
    got = {r["page_id"]: r["verdict"] for r in url_filter.judge_urls(df, rules[:120]).collect()}
    new = [got[1000 + i] == ("allow" if i % 2 else "block") for i in range(60)]
    assert sum(new) >= 57


@pytest.mark.parametrize("digit", range(4))
def test_address_model_learns_from_two_examples(spark, digit):
    rows = [(i, f"http://good{i}.net/articles/reading/{i}") for i in range(20)]
    rows += [(100 + i, f"http://bad{i}.net/casino-bonus-spin/{digit}{i}") for i in range(2)]
    rows += [(200 + i, f"http://new.info/{'articles/reading' if i % 2 else 'casino-bonus-spin'}/{i}") for i in range(20)]
    rules = [(f"good{i}.net", "/", "allow") for i in range(20)] + [(f"bad{i}.net", "/", "block") for i in range(2)]
    got = {r["page_id"]: r["verdict"] for r in url_filter.judge_urls(spark.createDataFrame(rows, "page_id long, url string"), rules).collect()}
    assert [got[200 + i] for i in range(20)] == ["block", "allow"] * 10


def test_address_model_reads_the_query(spark):
    topics = {"allow": "reading-articles", "block": "casino-bonus-spin"}
    sides = [list(topics)[i % 2] for i in range(240)]
    rows = [(i, f"http://{side}.net/index.php?topic={topics[side]}&n={i}") for i, side in enumerate(sides)]
    rows += [(1000 + i, f"http://new.info/index.php?topic={topics[side]}&n={i}") for i, side in enumerate(sides[:40])]
    rules = [(f"{side}.net", "/", side) for side in topics]
    got = {r["page_id"]: r for r in url_filter.judge_urls(spark.createDataFrame(rows, "page_id long, url string"), rules).collect()}
    assert [got[1000 + i]["verdict"] for i in range(40)] == sides[:40]
    assert {r["path"] for r in got.values()} == {"/index.php"}
