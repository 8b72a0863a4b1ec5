"""Toxicity, language, perplexity and quality scores, over texts made up for the tests."""

import itertools
import random
import re
from collections import Counter

import numpy as np
import pytest
from llm_rows import documents
from pyspark.sql import functions as F
from deedflow.llm.language import fit_centroids, identify_language
from deedflow.llm.perplexity import judge_quality
from deedflow.llm.quality import fit_quality, good_documents, score_quality

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SOUNDS = {"aa": ["ba", "lo", "mi", "tu"], "bb": ["sch", "ung", "zei", "cht"], "cc": ["éa", "que", "oi", "ç"]}
ODD = [None, "", " \n", "7 8 9", "x" * 200_000, "\n\n\n"]


def prose(rng: random.Random, lang: str = "aa", n: int = 80) -> str:
    return " ".join("".join(rng.choice(SOUNDS[lang]) for _ in range(rng.randrange(1, 4))) + rng.choice(["", "", ",", "."]) for _ in range(n))


def base_figures(text: str | None) -> tuple:
    text = text or ""
    w = WORD.findall(text)
    count = Counter(zip(w, w[1:], w[2:]))
    again = {i + k for i in range(len(w) - 2) if count[tuple(w[i : i + 3])] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    failed = len(w) < 50 or 100 * len(again) > 50 * len(w)
    return len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(again), failed


def test_quality_figures_match_brute_force(spark):
    rng = random.Random(6)
    texts = dict(enumerate(ODD))
    for i in range(10, 90):
        parts = [prose(rng, rng.choice(list(SOUNDS)), rng.randrange(1, 40)) for _ in range(3)] + ["a b a b a b", "# $$ é|"]
        texts[i] = "\n".join(rng.choice(parts) for _ in range(rng.randrange(8)))
    columns = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")
    rows = judge_quality(documents(spark, texts, perplexity="mine")).collect()
    assert {r["doc_id"]: tuple(r[c] for c in columns) for r in rows} == {i: base_figures(t) for i, t in texts.items()}
    assert not any(r["kept"] and r["base_failed"] for r in rows)


def test_perplexity_bands_reject_junk(spark):
    rng = random.Random(7)
    texts = {i: prose(rng) for i in range(200)}
    texts[900] = " ".join("".join(rng.choice("qxzjkvw") for _ in range(6)) for _ in range(80))
    kept = {r["doc_id"] for r in judge_quality(documents(spark, texts)).where("kept").collect()}
    assert kept == set(range(200))


def test_perplexity_tells_junk_in_any_script(spark):
    """Words of Cyrillic syllables against the same letters at random, both made up for the test."""
    rng = random.Random(17)
    cyrillic = {x: 0x430 + x - 0x61 for x in range(0x61, 0x7B)}
    texts = {i: prose(rng, n=200).translate(cyrillic) for i in range(400)}
    for i in range(500, 520):
        letters = sorted(set(texts[0]) - set(" .,"))
        texts[i] = re.sub(r"[^ .,]", lambda _: rng.choice(letters), prose(rng, n=200))
    kept = {r["doc_id"] for r in judge_quality(documents(spark, texts)).where("kept").collect()}
    assert kept == set(range(400))


def test_languages_of_unseen_texts(spark):
    rng = random.Random(8)
    made = {i: list(SOUNDS)[i % 3] for i in range(240)}
    docs = documents(spark, {i: prose(rng, lang) for i, lang in made.items()})
    names = F.element_at(F.array(*[F.lit(x) for x in SOUNDS]), (F.col("doc_id") % 3 + 1).cast("int"))
    model = fit_centroids(docs.withColumn("lang", names).where("doc_id < 180"))
    got = {r["doc_id"]: r["lang_pred"] for r in identify_language(docs.where("doc_id >= 180"), model).collect()}
    assert got == {i: made[i] for i in range(180, 240)}
    odd = {r["doc_id"]: (r["lang_pred"], r["score"]) for r in identify_language(documents(spark, dict(enumerate(ODD))), model).collect()}
    assert all(odd[i] == ("und", 0.0) for i in (0, 1, 2, 3, 5)) and odd[4][0] != "und"
    nothing = fit_centroids(docs.where("false"))
    assert {r["lang_pred"] for r in identify_language(docs, nothing).collect()} == {"und"}


def test_texts_of_an_unknown_language_are_not_accepted(spark):
    rng = random.Random(18)
    made = {i: list(SOUNDS)[i % 3] for i in range(600)}

    def text(lang: str) -> str:
        # The unknown language shares most of its words with a known one.
        return f"{prose(rng, n=60)} {prose(rng, lang, 20)}" if lang == "cc" else prose(rng, lang, rng.randrange(2, 60))

    docs = documents(spark, {i: text(lang) for i, lang in made.items()})
    names = F.element_at(F.array(*[F.lit(x) for x in SOUNDS]), (F.col("doc_id") % 3 + 1).cast("int"))
    model = fit_centroids(docs.withColumn("lang", names).where("doc_id < 450 and lang != 'cc'"))
    accepted = {r["doc_id"]: r["accepted"] for r in identify_language(docs.where("doc_id >= 450"), model).collect()}
    assert not any(accepted[i] for i in accepted if made[i] == "cc")
    assert sum(accepted[i] for i in accepted if made[i] != "cc") >= 90


@pytest.mark.parametrize("junk", ["$$$ *** &&&", "SHOUT!! LOUD!!", "word word word"])
def test_quality_without_labels(spark, junk):
    rng = random.Random(10)
    texts = {i: prose(rng).replace(".", ".\n") for i in range(200)} | {500 + i: " ".join([junk] * (40 + i)) for i in range(20)} | {900: None}
    docs = documents(spark, texts, good="mine")
    kept = good_documents(docs)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == set(range(200))
    empty = documents(spark, {})
    assert score_quality(empty, fit_quality(empty)).count() == 0
