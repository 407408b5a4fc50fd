"""What each stage of the corpus pipeline keeps, on documents made up for the test."""

import random

import pytest

import corpus_pipeline


BAD = set(random.Random(20).sample([i for i in range(300) if i not in (1, 2)], 40))


@pytest.fixture(scope="module")
def docs(spark):
    """Documents 0 to 299: those in BAD are full of symbols; 300 repeats 1 and 301 nearly does; row 2 comes twice."""
    rng = random.Random(21)
    word = lambda: "".join(rng.choice("abcdefghij") for _ in range(rng.randrange(3, 9)))
    texts = [" ".join(word() + ("$$$" if i in BAD else "") for _ in range(200)) + "." * (i not in BAD) for i in range(300)]
    texts += [texts[1], texts[1] + " end."]
    rows = [(i, t, "en", "s", len(t)) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows + [rows[2], (302, None, None, None, None), (303, "", "en", None, 0)],
                                 "doc_id long, text string, lang string, source string, n_chars long")


def ids(df):
    return sorted(r.doc_id for r in df.select("doc_id").collect())


def test_classifier_drops_documents_like_those_labelled_bad(spark, docs, tmp_path):
    labels = [(i, int(i not in BAD), 0) for i in range(150)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    kept = corpus_pipeline.classify(spark, docs, str(tmp_path))
    assert kept.columns == docs.columns
    assert [i for i in ids(kept) if i < 300] == sorted([i for i in range(300) if i not in BAD] + [2])


def test_rules_drop_documents_that_votes_or_base_checks_reject(spark, docs):
    kept = corpus_pipeline.apply_rules(spark, docs, "")
    assert kept.columns == docs.columns and ids(kept) == sorted([i for i in range(302) if i not in BAD] + [2])


def test_one_document_of_each_group_stays(spark, docs):
    kept = corpus_pipeline.drop_near_copies(spark, docs, "")
    # Documents without words have one fingerprint, so they are one group.
    assert kept.columns == docs.columns and ids(kept) == [*range(300), 302]


def test_every_token_is_packed_once(spark, docs):
    pieces = corpus_pipeline.pack(spark, docs.where("doc_id < 20").dropDuplicates(["doc_id"]), "").collect()
    for i in range(20):
        own = sorted((p.start, p.length, p.doc_tokens) for p in pieces if p.doc_id == i)
        assert [s for s, _, _ in own] == [sum(n for _, n, _ in own[:k]) for k in range(len(own))] and sum(n for _, n, _ in own) == own[0][2]
    assert corpus_pipeline.pack(spark, docs.limit(0), "").count() == 0
