"""Language identification, line labelling, benchmark leaks and main texts."""

import collections
import re
import tracemalloc

import numpy as np
import pytest

from pathlight.llm import decontamination, language_id, line_quality, main_text
from tests.llm.helpers import CLASHING, SCHEMA, documents, prose


def test_network_gradient_is_right():
    rng = np.random.default_rng(0)
    net = language_id.new_network(["a", "b", "c"])
    net.by_byte, net.by_state, net.label, net.bias = (w.astype(float) for w in net.weights)
    spans, there, truth = rng.integers(0, 5, (6, 7)).astype(np.uint8), np.ones((6, 7)), rng.integers(0, 3, 6)
    _, found = language_id.gradients(net, spans, there, truth)
    for weight, gradient, at in zip(net.weights, found, [(1, int(spans[0, 0]), 3), (0, 4, 18), (6, 1), (2,)], strict=True):
        weight[at] += 0.01
        above, _ = language_id.gradients(net, spans, there, truth)
        weight[at] -= 0.02
        below, _ = language_id.gradients(net, spans, there, truth)
        weight[at] += 0.01
        assert (above - below) / 0.02 == pytest.approx(gradient[at], rel=1e-2, abs=1e-5)


def test_languages_of_held_out_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang").toPandas().set_index("doc_id")["lang"]
    got = language_id.document_languages(spark, sf001).toPandas()
    assert len(got) == len(docs)
    assert got["score"].between(0, 1).all()
    unseen = got[got["held_out"] & got["doc_id"].map(docs).notna()]
    assert (unseen["lang_pred"] == unseen["doc_id"].map(docs)).mean() > 0.95


def test_languages_of_odd_texts(spark):
    docs = documents(spark, [(1, None, None, None), (2, "", "x", None), (3, "12 - 3!", None, None), (4, "é" * 100_000, None, None), (4, "abc", None, None)], **CLASHING)
    got = sorted((r["doc_id"], r["lang_pred"]) for r in language_id.identify(docs, language_id.new_network(["x"])).collect())
    assert got == [(1, "und"), (2, "und"), (3, "und"), (4, "x"), (4, "x")]
    assert {r["lang_pred"] for r in language_id.identify(docs, None).collect()} == {"und"}
    assert language_id.train(docs.where("false")) is None


def _plain_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    runs = collections.Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
    covered = {k for i in range(len(words) - 4) if runs[tuple(words[i : i + 5])] > 1 for k in range(i, i + 5)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)


@pytest.mark.parametrize("text", [
    "", "\n\n", "a b c d e", "a b c d e f a b c d e", "x y\x1cz | <b>\n| <b>\n\n x", "é è\n" * 7, "1 2 3 4 5 6 " * 40 + prose(1, 5000),
])
def test_basic_counts(text):
    assert line_quality.basic_counts(text.encode()) == _plain_counts(text)


def test_viterbi_finds_the_best_labels():
    rng = np.random.default_rng(2)
    for _ in range(20):
        model = line_quality.LineModel(rng.normal(size=(line_quality.FEATURES, 2)), rng.normal(size=(2, 2)) * 2)
        x = rng.normal(size=(6, line_quality.FEATURES))
        scores = x @ model.emit
        value = lambda y: sum(scores[i, k] for i, k in enumerate(y)) + sum(model.move[a, b] for a, b in zip(y, y[1:]))
        best = max(np.ndindex(*[2] * 6), key=value)
        assert tuple(line_quality.decode(model, x).astype(int)) == best


def test_quality_model_separates_labelled_documents(spark, sf001):
    labels = spark.read.parquet(f"{sf001}/labels.parquet").toPandas().set_index("doc_id")["quality"]
    got = line_quality.document_quality(spark, sf001).toPandas().set_index("doc_id")
    known = got[got.index.isin(labels.index) & ~got["base_failed"]]
    assert (known["kept"] == (labels[known.index] == 1)).mean() > 0.97


def test_quality_of_odd_rows(spark):
    docs = documents(spark, [(1, None, None, None), (2, "", None, None), (3, prose(1, 60), "en", "a"), (3, prose(1, 60), "en", "a"), (4, "one two three four five " * 9, "en", "a")], **CLASHING)
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert [r["doc_id"] for r in line_quality.keep_content(docs, labels).collect()] == [3, 3]
    assert line_quality.keep_content(spark.createDataFrame([], SCHEMA), labels).count() == 0


def test_leaks_are_found_also_when_edited(spark):
    items = [(i, prose(i, 18 + i)) for i in range(40)] + [(90, None), (91, "too short"), (92, prose(3, 21))]
    rows = []
    for i, text in items[:40]:
        words = text.split()
        words[i % len(words)] = "changed"
        rows.append((i, f"{prose(i + 500, 200)} {text.upper()}!!! {prose(i + 600, 30)}", "en", "a"))
        rows.append((100 + i, f"{prose(i + 700, 50)} {' '.join(words)}", "en", "a"))
        rows.append((200 + i, f"{prose(i + 800, 50)} {' '.join(text.split()[: len(words) // 2])} {prose(i, 8)[::-1]}", "en", "a"))
    rows += [(300, None, None, None), (301, "", None, None), (302, prose(901, 3), None, None)]
    docs, benchmark = documents(spark, rows, **CLASHING), spark.createDataFrame(items, "item_id long, text string")
    clean = {r["doc_id"] for r in decontamination.drop_contaminated(docs, benchmark).collect()}
    prepared = decontamination.prepare(items, decontamination.shingle_weights(benchmark))
    by_hand = {
        i for i, text, _, _ in rows if text
        for words in [decontamination._shingles(decontamination.plain_words(text))]
        for item in prepared.shingles for n in [len(item)] if len(words) >= n
        if max(decontamination.similarity(words[k : k + n], item, prepared.weight) for k in range(len(words) - n + 1)) >= 0.8
    }
    assert set(range(40)) <= by_hand
    assert clean == {r[0] for r in rows} - by_hand
    assert decontamination.drop_contaminated(docs, benchmark.where("false")).count() == len(rows)


def test_leaks_do_not_depend_on_passes_and_pieces(spark, monkeypatch):
    rng = np.random.default_rng(1)
    items = [(i, f"{prose(i % 3, 7)} {prose(i + 50, 9)}") for i in range(12)] + [(90, "Short question?"), (91, "")]
    rows = [(n, " ".join(items[k][1] if k < 13 else prose(100 * n + int(k), 40) for k in rng.permutation(20)), None, None) for n in range(5)]
    docs, benchmark = documents(spark, [*rows, (9, "a short answer", None, None), (9, "one short question", None, None)]), spark.createDataFrame(items, "item_id long, text string")
    whole = sorted(map(tuple, decontamination.leaks(docs, benchmark).collect()))
    assert {r[:2] for r in whole} == {(n, i) for n in range(5) for i in (*range(12), 90)} | {(9, 90)}
    assert whole[-1] == (9, 90, 1.0, 1, 2)
    prepared = decontamination.prepare(items, decontamination.shingle_weights(benchmark))
    once = [decontamination.leaks_in(r[1], prepared) for r in rows]
    monkeypatch.setattr(decontamination, "PIECE", 100)
    monkeypatch.setattr(decontamination, "WINDOWS_AT_ONCE", 3)
    assert [decontamination.leaks_in(r[1], prepared) for r in rows] == once
    monkeypatch.setattr(decontamination, "ITEMS_AT_ONCE", 5)
    assert sorted(map(tuple, decontamination.leaks(docs, benchmark).collect())) == whole
    assert {r["doc_id"] for r in decontamination.drop_contaminated(docs, benchmark).collect()} == {9}


def test_long_texts_are_searched_in_bounded_memory():
    items = decontamination.prepare([(i, prose(i, 30)) for i in range(40)])
    text = " ".join(prose(i % 40, 30) for i in range(4_000))
    tracemalloc.start()
    found = decontamination.leaks_in(text, items)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert [r[:3] for r in found] == [(i, 1.0, 30 * i) for i in range(40)]
    assert peak < 60e6


def test_text_blocks():
    page = """<html><head><title>T</title></head><body><header>x</header><nav>m</nav><p>intro<main><article><h1>A &amp; B</h1>
      <p>one<br>two  three<p>four <b>x</b>y<ul><li>1<li class="ad">2<li>3</ul><script>"</p>"</script><form>f</form>
      <article>comment</article><div id="comments">c</div><!-- <p>no</p> --><div class=SideBar><p>q</div>&eacute;nd</article></main><footer>f"""
    assert main_text.text_blocks(page) == [("intro", False), *[(t, True) for t in ("A & B", "one two three", "four xy", "1", "3", "énd")]]


@pytest.mark.parametrize("page", [
    "<!-- <article> --><p>text</p>", "<script>'<main>'</script><p>text", "<p title='<article>'>text", "<div class='main'>text</div>",
])
def test_marks_count_only_as_tags(page):
    assert main_text.text_blocks(page) == [("text", False)]


def test_class_names_count_as_a_whole():
    page = "<article><div class='social-science'>a</div><p id='related-work'>b</p><div class='big related'>c</div></article>"
    assert main_text.text_blocks(page) == [("a", True), ("b", True)]


def _plain_main_text(pages):
    """Looks up every string of every page of a host by brute force."""
    size, out = main_text.REPEATED_BYTES, {}
    loose = {i: "\n".join(t for t, marked in main_text.text_blocks(html or "") if not marked).encode() for i, _, html in pages}
    hosts = collections.defaultdict(set)
    for i, url, _ in pages:
        if loose[i]:
            hosts[url.split("/")[2]].add(loose[i])
    for i, url, html in pages:
        data, texts = loose[i], hosts[url.split("/")[2]]
        gone = set()
        for at in range(len(data) - size + 1):
            n = sum(data[at : at + size] in other for other in texts)
            if n > 1 and n > main_text.REPEATED_SHARE * len(texts):
                gone.update(range(at, at + size))
        place, lines = 0, []
        for line in data.split(b"\n"):
            words = []
            for word in line.split(b" "):
                if not gone.issuperset(range(place, place + len(word))) or not word:
                    words.append(word.decode())
                place += len(word) + 1
            lines.append(" ".join(words))
        rest = iter(lines)
        blocks = [t if marked else next(rest) for t, marked in main_text.text_blocks(html or "")]
        out[i] = "\n".join(b for b in blocks if b)
    return out


def test_main_text_equals_a_plain_search(spark):
    menus = ["Home page of our great site with all of the entries", "Other menu that leads to every section of the site"]
    notice, article, quote = "All rights to everything here belong to the owner of this site", prose(900, 60), prose(901, 14)
    pages = []
    for i in range(24):
        text = article if i in (3, 4) else f"{prose(i, 12)} {quote} {prose(i + 50, 9)}" if i in (5, 6) else prose(i, 30)
        body = f"<article><p>{text}</p><p>{notice}</p></article>" if i % 3 == 0 else f"<!-- <main> --><p>{text}</p>"
        pages.append((i, f"http://{'ab'[i % 2]}.example/{i}", f"<body><div>{menus[i % 4 // 2]}</div>{body}<div>{notice} {i:02}</div>"))
    pages += [(30, "http://c.example/", pages[1][2]), (31, "http://a.example/", None), (32, "http://a.example/", ""), (33, "http://d.example/", f"<p>{prose(7, 60_000)}")]
    table = spark.createDataFrame(pages, "page_id long, url string, html string").selectExpr("*", "'y' AS text", "1 AS scope", "2 AS blocks")
    got = {r["page_id"]: r["text"] for r in main_text.main_text(table).collect()}
    assert {i: t for i, t in got.items() if i != 33} == {i: t for i, t in _plain_main_text(pages[:-1]).items()}
    assert got[33] == prose(7, 60_000)
    assert got[3].startswith(article) and notice not in got[1] and menus[0] not in got[4] and got[31] == ""
    assert main_text.main_text(table.where("false")).count() == 0
