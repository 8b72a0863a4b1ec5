import random

from llm_rows import documents

from deedflow.llm import jaccard


def sets(text: str | None) -> frozenset:
    w = "".join(c.lower() if c.isascii() else c for c in text or "").split()
    return frozenset(tuple(w[i : i + 5]) for i in range(max(len(w) - 4, min(len(w), 1))))


def expected(texts: dict[int, str | None]) -> dict[int, tuple[int, int]]:
    s = {i: sets(t) for i, t in texts.items()}
    near = {i: {j for j in s if j != i and s[i] and s[j] and len(s[i] & s[j]) >= 0.8 * len(s[i] | s[j])} for i in s}
    out = {}
    for i in s:
        seen, todo = {i}, [i]
        while todo:
            new = near[todo.pop()] - seen
            seen |= new
            todo += new
        out[i] = (min(seen), len(near[i]))
    return out


def test_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "BLOCK", 7)  # so that groups are split
    rng = random.Random(2)
    texts: dict[int, str | None] = {900: None, 901: "", 902: " \n", 903: "one", 904: "ONE", 905: "a b c"}
    for g in range(12):
        base = [f"w{rng.randrange(5000)}" for _ in range(rng.randrange(5, 200))]
        for _ in range(rng.randrange(1, 25)):
            w = list(base)
            for _ in range(rng.randrange(4)):
                w[rng.randrange(len(w))] = f"new{rng.randrange(9)}"
            texts[rng.randrange(10_000)] = " ".join(w)
    docs = documents(spark, texts, class_id="mine", bands="b")
    got = {r["doc_id"]: (r["class_id"], r["n_links"]) for r in jaccard.similar_documents(docs).collect()}
    assert got == expected(texts)
    kept = jaccard.one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == {c for c, _ in got.values()}


def test_repeated_ids_keep_every_text(spark):
    rows = [(1, "a b c d e f"), (2, "a b c d e f"), (2, "other words that stand here alone"), (3, "g h i j k"), (3, "g h i j k"), (3, "a b c d e f"), (None, "g h i j k"), (4, None), (4, None)]
    kept = jaccard.one_of_each_group(documents(spark, rows, row="mine"))
    assert sorted(((r["doc_id"] or 0, r["text"] or "") for r in kept.collect())) == [
        (0, "g h i j k"), (1, "a b c d e f"), (2, "other words that stand here alone"), (3, "g h i j k"), (4, "")
    ]


def test_odd_tables(spark):
    assert jaccard.similar_documents(documents(spark, {})).count() == 0
    rows = jaccard.similar_documents(documents(spark, [(None, "a b"), (1, "a b"), (1, "a b"), (2, "c")])).collect()
    assert sorted((r["doc_id"], r["class_id"]) for r in rows) == [(1, 1), (1, 1), (2, 2)]
