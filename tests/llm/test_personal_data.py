"""Addresses and numbers in these tests are made up."""

import hashlib
import random
import re

import pytest
from llm_rows import documents
from pyspark.sql import functions as F

from deedflow.llm.personal_data import candidates, find_personal_data, fit_personal_data, Groups, personal_data_report
from deedflow.llm.personal_rules import KINDS, passes_luhn, spans_of_fixed_form

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def by_pattern(text: str) -> list[tuple[int, int, int]]:
    out = []
    for k, (kind, pattern) in enumerate(PATTERNS.items()):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            if {
                "email": True, "ip": kind == "ip" and all(int(p) <= 255 for p in m[0].split(".")),
                "card": 14 <= len(digits) <= 19 and passes_luhn(digits), "phone": 10 <= len(digits) <= 15,
            }[kind]:
                out.append((m.start(), k, m.end()))
    return sorted(out)


def test_fixed_forms_equal_patterns():
    rng = random.Random(13)
    parts = ["a", "b.c", "@", "@x.org", ".", "+", "+1 ", "(212)", " ", "-", "12", "255", "256", "1.2.3.4", "007", "4111111111111111", "4111 1111 1111 1111", "555-0199", "é", "_", "\n"]
    for _ in range(4000):
        text = "".join(rng.choice(parts) for _ in range(rng.randrange(1, 14)))
        assert spans_of_fixed_form(text) == by_pattern(text), text


@pytest.mark.parametrize("text", ["x" * 300_000, "1" * 300_000, "1." * 150_000, "+1" * 150_000, "a@" * 150_000, "+1" + " " * 300_000, "1 2 " * 50_000, "(at) " * 50_000])
def test_long_runs_take_linear_time(text):
    spans_of_fixed_form(text)
    groups = Groups()
    groups.add(0, text, [])
    if groups.word:
        candidates(groups)


def item(rng: random.Random, kind: str) -> str:
    n = lambda k: "".join(rng.choice("0123456789") for _ in range(k))
    if kind == "phone":
        return f"+1 ({n(3)}) {n(3)}-{n(4)}"
    if kind == "ip":
        return ".".join(str(rng.randrange(256)) for _ in range(4))
    if kind == "email":
        return f"{rng.choice(['anna', 'tom'])}.{n(2)}@{rng.choice(['post', 'web'])}.example.org"
    first = f"4{n(14)}"
    return next(first + d for d in "0123456789" if passes_luhn(first + d))


def test_finds_other_spellings(spark):
    rng = random.Random(14)
    words = ["the", "call", "of", "river", "at", "house", "we", "late"]
    prose = lambda n=8: " ".join(rng.choice(words) for _ in range(n))
    texts = {i: f"{prose()} {item(rng, KINDS[i % 4])} {prose()} {rng.randrange(10**15, 10**16)}" for i in range(800)}
    weights = fit_personal_data(documents(spark, texts))
    unseen = {
        1: ("phone", "(212) 555-0143"), 2: ("phone", "212-555-0143"), 3: ("ip", "97[.]51[.]17[.]173"), 4: ("email", "maria.12 [at] post [dot] example [dot] org"),
        5: (None, "2024-05-17 12:30"), 6: (None, "1,250,000"), 7: (None, "1998"), 8: ("card", "4111.1111.1111.1111"), 9: (None, "12 13 14 15 16 17"),
    }
    new = {i: f"{prose()} {x} {prose()}" for i, (_, x) in unseen.items()}
    for r in find_personal_data(documents(spark, new, found="mine"), weights).collect():
        kind, written = unseen[r["doc_id"]]
        assert [(f["kind"], new[r["doc_id"]][f["start"] : f["end"]], f["by_rule"]) for f in r["found"]] == ([(kind, written, False)] if kind else [])


def test_report_and_odd_rows(spark, tmp_path):
    rng = random.Random(15)
    texts = [(i, f"é {item(rng, 'phone')}, {item(rng, 'ip')} {item(rng, 'email')}") for i in range(40)]
    texts += [(90, None), (91, ""), (92, "\n"), (93, "7" * 200_000), (1, "again"), (None, "x@y.org")]
    documents(spark, texts, spans="mine").write.parquet(f"{tmp_path}/documents.parquet")
    rows = personal_data_report(spark, str(tmp_path)).collect()
    assert len(rows) == len(texts)
    by_id = {r["doc_id"]: r for r in rows}
    for i, text in texts[2:]:
        ruled = by_pattern(text or "") if i != 93 else []
        listed = ",".join(f"{KINDS[k]}:{a}:{b}" for a, k, b in ruled)
        assert by_id[i]["base_sha256"] == hashlib.sha256(listed.encode()).hexdigest()
        assert by_id[i]["n_phone"] == sum(KINDS[k] == "phone" for _, k, _ in ruled)
        assert set(listed.split(",")) <= set(by_id[i]["spans"].split(","))
    docs = documents(spark, {1: "a@b.org (212) 555-0143"})
    assert find_personal_data(docs.limit(0), fit_personal_data(docs.limit(0))).count() == 0
    nothing = fit_personal_data(docs.where(F.lit(False)))
    assert [f["by_rule"] for f in find_personal_data(docs, nothing).first()["found"]] == [True]
