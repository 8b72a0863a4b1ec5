import random
import re

from llm_rows import documents, rows_by_id

from deedflow.llm.phrase_dedup import drop_repeated_passages, without_repeated_passages

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def expected(texts: dict[int, str | None], size: int) -> dict[int, tuple]:
    split = {i: WORD.findall(t or "") for i, t in texts.items()}
    first: dict[tuple, int] = {}
    for i, w in split.items():
        for a in range(len(w) - size + 1):
            first[tuple(w[a : a + size])] = min(i, first.get(tuple(w[a : a + size]), i))
    out = {}
    for i, w in split.items():
        gone = {b for a in range(len(w) - size + 1) if first[tuple(w[a : a + size])] < i for b in range(a, a + size)}
        out[i] = (len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone))
    return out


def made_texts(seed: int) -> dict[int, str | None]:
    rng = random.Random(seed)
    word = lambda: rng.choice(["wörd", "tea", "Nbsp\xa0in", "x"]) + str(rng.randrange(400))
    passages = [[word() for _ in range(rng.randrange(5, 160))] for _ in range(12)]
    passages += [["same"] * 120, ["a", "b"] * 60]
    texts: dict[int, str | None] = {}
    for i in range(70):
        parts = []
        for _ in range(rng.randrange(5)):
            p = rng.choice(passages)
            a = rng.randrange(len(p))
            parts += p[a:] if rng.random() < 0.5 else p[: a + 1]
            parts += [word() for _ in range(rng.randrange(4))]
        texts[i * 3 % 71] = rng.choice([" ", "\n", "\t "]).join(parts)
    return texts | {200: None, 201: "", 202: " \n ", 203: texts[0], 204: texts[0]}


def test_matches_brute_force(spark):
    for size in (50, 8):
        texts = made_texts(size)
        got = {r["doc_id"]: (r["n_words"], r["n_removed"], r["kept"]) for r in drop_repeated_passages(documents(spark, texts), size).collect()}
        assert got == expected(texts, size)
        assert sum(x[1] for x in got.values()) > 500


def test_odd_tables(spark):
    text = " ".join(f"w{i}" for i in range(60))
    docs = documents(spark, [(None, text), (1, text), (1, text), (2, text + " end")], kept="mine", starts="s")
    out = without_repeated_passages(docs)
    assert out.columns == docs.columns
    assert rows_by_id(out, "text") == [(None, text), (1, text), (1, text), (2, "end")]
    assert drop_repeated_passages(documents(spark, {})).count() == 0
