"""Near duplicates, quality, HTML and archives against brute force, held-out labels and round trips."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import functions as F

from clipyard.llm import html_text, quality_classifier, quality_rules, simhash, warc


def plain_simhash(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", re.sub(rb"[A-Z]", lambda m: m[0].lower(), (text or "").encode()))
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i:i + 4]), 42) for i in range(max(1, len(words) - 3))] if words else []
    return sum(1 << i for i in range(64) if 2 * sum(h >> i & 1 for h in hashes) > len(hashes))


def test_simhash_equals_the_definition(spark):
    texts = [None, "", "One", "a b C", " A b\tc\x0bd É\x1c f  a b c d ", "w " * 5000]
    rows = spark.createDataFrame([(t,) for t in texts], "text string").select("text", simhash.simhash("text").alias("h")).collect()
    assert [r.h % 2**64 for r in rows] == [plain_simhash(r.text) for r in rows]


def test_near_duplicate_groups_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(simhash, "PART", 64)  # several parts in one group
    rng = random.Random(5)
    centres = [rng.getrandbits(64) for _ in range(40)]
    values = [rng.choice(centres[:1] * 30 + centres) for _ in range(500)]
    for i in range(500):
        for _ in range(rng.randrange(5)):
            values[i] ^= 1 << rng.randrange(64)
    signed = [v - (1 << 64) * (v >> 63) for v in values]
    got = {r.doc_id: r.component_id for r in simhash.near_duplicate_groups(
        spark.createDataFrame(list(enumerate(signed)), "doc_id long, fingerprint long")).collect()}
    label = list(range(500))
    for i in range(500):
        for j in range(i):
            if bin(values[i] ^ values[j]).count("1") <= 4 and label[i] != label[j]:
                a, b = sorted((label[i], label[j]))
                label = [a if x == b else x for x in label]
    assert got == dict(enumerate(label))


def plain_counts(text):
    words, lines, seen, repeated = re.findall(r"[^\x20\x09-\x0D]+", text), text.split("\n"), set(), 0
    for line in lines:
        if line.strip(" \t\n\x0b\f\r"):
            repeated += line in seen
            seen.add(line)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    times = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(3)}
    return len(words), sum(map(len, words)), sum(text.count(x) for x in "#*$%&|<>"), repeated, len(covered)


def test_rule_statistics_and_verdicts(spark):
    rng = random.Random(6)
    clean = [" ".join("".join(rng.choice("abcdefgh") for _ in range(rng.randrange(3, 9))) for _ in range(120)) for _ in range(60)]
    texts = clean + [t.replace(" ", " ### ") for t in clean[:8]] + ["", "a b a b a b\n\nx\nx\n \n", "one two three " * 40, None]
    df = spark.createDataFrame([(i, t, 1, True) for i, t in enumerate(texts)], "doc_id long, text string, n_words int, kept boolean")
    rows = {r.doc_id: r for r in quality_rules.judge(df).collect()}
    for i, text in enumerate(texts):
        r = rows[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == plain_counts(text or "")
    assert all(rows[i].kept for i in range(60)) and rows[70].base_failed and not rows[71].kept
    assert quality_rules.judge(df.limit(0)).count() == 0


def plain_posteriors(votes, rounds=200):
    """Chance of each document to be good, by expectation-maximisation over single documents."""
    votes = np.array(votes)
    is_vote = np.stack([votes == v for v in (-1, 0, 1)], 2)
    share, chances = 0.5, np.broadcast_to(np.array([[[0.5, 0.4, 0.1]], [[0.05, 0.45, 0.5]]]), (2, votes.shape[1], 3))
    for done in range(rounds + 1):
        weight = np.log(chances[1] / chances[0])
        weight[:, 0], weight[:, 2] = np.minimum(0, weight[:, 0]), np.maximum(0, weight[:, 2])
        if done == rounds:
            weight[:, 1] = 0
        good = 1 / (1 + np.exp(-np.log(share / (1 - share)) - (is_vote * weight).sum((1, 2))))
        counts = np.stack([(is_vote * g[:, None, None]).sum(0) + 0.5 for g in (1 - good, good)])
        share, chances = min(0.99, max(0.5, good.mean())) if done < rounds else share, counts / counts.sum(2, keepdims=True)
    return good


def test_votes_reject_documents_that_pass_the_base_checks(spark):
    """Made-up texts: good ones are sentences, bad ones hold symbols and open lines."""
    rng = random.Random(16)
    word = lambda: "".join(rng.choice("abcdefghij") for _ in range(rng.randrange(3, 9)))
    rows = []
    for i in range(400):
        good = rng.random() < 0.85
        words = [word() + ("" if good or rng.random() < 0.5 else rng.choice(["***", "$$$"])) for _ in range(100)]
        ends = [rng.random() < (0.999 if good else 0.4) for _ in range(10)]
        rows.append((i, "\n".join(" ".join(words[10 * k:10 * k + 10]) + "." * end for k, end in enumerate(ends)), good))
    df = spark.createDataFrame(rows, "doc_id long, text string, good boolean")
    judged = {r.doc_id: r for r in quality_rules.judge(df).collect()}
    votes = [judged[i].votes for i in range(400)]
    np.testing.assert_allclose([judged[i].posterior for i in range(400)], plain_posteriors(votes), atol=1e-6)
    assert not any(r.base_failed for r in judged.values())
    assert np.mean([judged[i].kept for i, _, good in rows if good]) >= 0.99
    assert np.mean([judged[i].kept for i, _, good in rows if not good]) <= 0.02


def test_classifier_on_held_out_labels(spark):
    rng = random.Random(7)
    rows = []
    for i in range(600):
        good = rng.random() < 0.8
        words = ["".join(rng.choice("abcdeinorst") for _ in range(5)) + ("" if good else rng.choice(["***", "$$$"])) for _ in range(40)]
        rows.append((i, " ".join(words), rng.choice(["en", None]), rng.choice(["s1", "s2", None]), 240, good))
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, good boolean")
    labels = df.where("doc_id < 200").select("doc_id", F.col("good").cast("int").alias("quality"))
    model = quality_classifier.train(df, labels)
    tested = df.where("doc_id >= 200").select("good", (quality_classifier.quality_score(model) >= 0.5).alias("said")).collect()
    assert np.mean([r.good == r.said for r in tested]) > 0.97
    nothing = quality_classifier.train(df, labels.limit(0))
    assert df.select(quality_classifier.quality_score(nothing).alias("p")).agg(F.min("p")).first()[0] == 1.0


def test_classifier_learns_from_every_unlabelled_document(spark):
    rng = random.Random(9)
    rows = []
    for i in range(3000):
        source = "rare" if i % 150 == 149 else rng.choice(["s1", "s2"])
        good = source != "rare" and rng.random() < (0.9 if source == "s1" else 0.5)
        words = ["".join(rng.choice("abcdeinorst") for _ in range(5)) + ("" if good else "***") for _ in range(20)]
        rows.append((i, " ".join(words), "en", source, 120, int(good)))
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, quality int")
    model = quality_classifier.train(df, df.where("source != 'rare'").select("doc_id", "quality"), labelled_rows=200)
    rare, usual = (model.metadata.log_odds(quality_classifier.metadata_view("en", x, 120)) for x in ("rare", "s2"))
    assert rare < usual - 1


PAGE = """<!DOCTYPE html><html><head><title>T {n}</title><style>p{{}}</style><script>var t="</p>";</script></head><body>
<nav><ul><li><a href="/">Home {n}</a><li>About</ul></nav><div class="ad">Buy {n}</div>{open}<h1>Title&nbsp;{n}</h1><p><b>First</b>
  part {n} &amp; more<br><p>Second &lt;b&gt; x<sub>2</sub></p><form><input>Sign {n}</form><div class="comments"><p>Nice {n}</div>{close}
<footer>&copy; {n}</footer>"""


def test_main_text_with_and_without_article_elements(spark):
    article = lambda n: PAGE.format(n=n, open="<article>", close="</article>")
    plain = lambda n: PAGE.format(n=n, open='<div class="story">', close="</div>")
    want = lambda n: f"Title {n} First part {n} & more Second <b> x2"
    rows = [(i, f"http://a.example/{i}", article(i)) for i in range(6)] + [(i, f"http://b.example/{i}", plain(i)) for i in range(6, 12)]
    rows += [(12, None, None), (13, "no host", ""), (14, "http://c.example", "<p>" * 3000 + "deep"), (14, "http://c.example", "a < b")]
    df = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("host", F.lit("clash"))
    got = [(r.page_id, r.text, r.n_chars) for r in html_text.extract_main_text(df).collect()]
    texts = {i: want(i) for i in range(12)} | {12: "", 13: ""}
    assert sorted(got) == sorted([(i, t, len(t)) for i, t in texts.items()] + [(14, "deep", 4), (14, "a < b", 5)])


def host_texts(spark, pages):
    """Main texts of pages that make up one host, in their order."""
    df = spark.createDataFrame([(i, "http://d.example/", x) for i, x in enumerate(pages)], "page_id long, url string, html string")
    return [r.text for r in html_text.extract_main_text(df).orderBy("page_id").collect()]


def test_frames_named_after_a_sidebar_keep_their_article(spark):
    side = '<div class="sidebar"><article>Teaser {n}</article></div><div class="comments"><p>' + "Nice {n} " * 40 + "</div>"
    frames = ['<body class="has-sidebar">{}', '<body><div id="content-with-sidebar">{}</div>', '<body><form id="page">{}</form>',
              '<body><main><div class="layout has-sidebar">{}</div></main>', '<body><article class="post with-sidebar">{}</article>']
    for article in ("<article><h1>Title {n}</h1><p>Some text {n}</article>", '<div class="story"><h1>Title {n}</h1><p>Some text {n}</div>'):
        for frame in frames[:None if "<article>" in article else 2]:
            pages = [frame.format(article + side * ("<article>" in article)).format(n=n) for n in range(3)]
            assert host_texts(spark, pages) == [f"Title {n} Some text {n}" for n in range(3)], pages[0]


def test_article_split_over_sibling_blocks_stays_whole(spark):
    page = ('<body><div class="page"><div class="head"><h1>Title {n}</h1></div><div class="intro">Lead {n}</div>'
            '<div class="story"><p>' + "Long text {n} " * 30 + '</p><p>End {n}</p></div></div><div class="legal">All rights</div>')
    want = "Title {n} Lead {n} " + "Long text {n} " * 30 + "End {n}"
    assert host_texts(spark, [page.format(n=n) for n in range(4)]) == [want.format(n=n) for n in range(4)]


def test_pages_without_changing_text_stay_whole(spark):
    page = "<body><div><h1>T</h1><p>One paragraph.</p></div>"
    assert host_texts(spark, [page]) == ["T One paragraph."]
    assert host_texts(spark, [page] * 3) == ["T One paragraph."] * 3
    # The leads differ behind their fortieth character only.
    lead = "<body><div><p>" + "Same start " * 5 + "{n}</p></div><section><p>Story {n}</p><p>End {n}</p></section>"
    want = "Same start " * 5 + "{n} Story {n} End {n}"
    assert host_texts(spark, [lead.format(n=n) for n in range(3)]) == [want.format(n=n) for n in range(3)]


def test_deep_elements_are_still_told_apart(spark):
    parts = '<p>Story {n}</p><div class="ad">Buy {n}</div><form>Sign {n}</form><p>End {n}</p>'
    for page in ("<body>" + "<div>" * 60 + parts, "<body>" + "<div>" * 60 + f"Beside {{n}}<article>{parts}</article>"):
        assert host_texts(spark, [page.format(n=n) for n in range(3)]) == [f"Story {n} End {n}" for n in range(3)]


def test_archive_round_trip_over_small_ranges(spark, tmp_path):
    rng = random.Random(8)
    noise = ["".join(chr(rng.randrange(32, 3000)) for _ in range(rng.randrange(4000))) for _ in range(40)]
    rows = [(i, f"http://e.example/{i}", t) for i, t in enumerate(noise + noise[:5] + [None, ""])] + [(-7, None, "minus")]
    pages = spark.createDataFrame([(*r, 1, "clash") for r in rows], "page_id long, url string, html string, first_page int, digest string")
    archives = warc.write_archives(pages, f"file://{tmp_path}")
    records = {r.page_id: r for r in warc.read_archives(archives, split=3000).collect()}
    assert len(records) == len(rows) == warc.read_archives(archives, split=3000).count()
    for i, url, text in rows:
        first = min(j for j, _, other in rows if (other or "") == (text or ""))
        r = records[i]
        assert r.record_type == ("response" if i == first else "revisit") and r.refers_to == (None if i == first else first)
        assert r.url == url and r.payload_bytes == len((text or "").encode()) and (i != first or r.payload == (text or "").encode())


def test_bytes_like_a_member_are_passed_over():
    data = b"junk" + warc.MEMBER + b"no member" + warc.write_record(3, "u", "text", 3)
    found = list(warc.records_from(pa.BufferReader(data), 0, len(data)))
    assert [r["page_id"] for r in found] == [3]


def test_names_are_hints_and_the_wrapper_decides(spark):
    """Topics in ids stay, what comes again on the host goes, and replies are known by the host's lists of them."""
    page = ('<body><article><h1 class="article-title">Title {n}</h1><h2 id="social-impact">Impact {n}</h2><p class="share-price">Price {n}</p>'
            '<p>Look <a class="ad" href="/x">buy <a>this</a> now</a> here<span class=advert>Offer</span></p>{more}<div id="share">Send {n}</div>'
            '<div class="reader-responses">{replies}</div></article>')
    reply = "<div><h4>Reader</h4><p>Nice</p></div>"
    topic = '<section id="cookies"><h2 id="related-work">Baking</h2><p>Use butter.</p></section>'
    pages = [page.format(n=n, more=topic if n == 2 else "", replies=reply * (2 if n == 1 else 1)) for n in range(5)]
    want = ["Title {n} Impact {n} Price {n} Look here".format(n=n) + " Baking Use butter." * (n == 2) for n in range(5)]
    assert host_texts(spark, pages) == want
    # Names alone would lose the section and keep the reply.
    assert html_text.main_text(pages[2], ["body>article"]) == "Title 2 Impact 2 Price 2 Look here Reader Nice"
