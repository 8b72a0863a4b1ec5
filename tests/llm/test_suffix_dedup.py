import random

from llm_rows import documents

from deedflow.llm.suffix_dedup import drop_repeated_bytes, merge_runs


def expected(texts: dict[int, str | None], size: int = 100) -> dict[int, tuple]:
    seen, out = set(), {}
    for i in sorted(texts):
        b = (texts[i] or "").encode()
        gone = bytearray(len(b))
        for a in range(len(b) - size + 1):
            if b[a : a + size] in seen:
                gone[a : a + size] = b"\1" * size
            seen.add(b[a : a + size])
        spans = sum(1 for k, g in enumerate(gone) if g and not (k and gone[k - 1]))
        out[i] = (len(b), sum(gone), spans, bytes(x for x, g in zip(b, gone, strict=True) if not g))
    return out


def test_matches_brute_force(spark):
    rng = random.Random(4)
    word = lambda: rng.choice(["the ", "Übung ", "of\n", "é", "\x00\x00", "x"]) * rng.randrange(1, 3) + str(rng.randrange(99))
    passages = ["".join(word() for _ in range(rng.randrange(5, 120))) for _ in range(10)] + ["ab" * 150, "z" * 260, "same words " * 30]
    texts: dict[int, str | None] = {}
    for i in range(80):
        parts = []
        for _ in range(rng.randrange(5)):
            p = rng.choice(passages)
            a, b = sorted(rng.randrange(len(p) + 1) for _ in range(2))
            parts += [rng.choice([p, p[a:], p[:b], p[a:b]]), word() if rng.random() < 0.7 else ""]
        texts[i * 7 % 83] = "".join(parts)
    texts |= {200: None, 201: "", 202: texts[0], 203: texts[0]}
    docs = documents(spark, texts, kept="mine", ranges="r")
    got = {r["doc_id"]: (r["n_bytes"], r["n_removed"], r["n_spans"], bytes(r["kept"])) for r in drop_repeated_bytes(docs).collect()}
    want = expected(texts)
    assert {i for i in want if got[i] != want[i]} == set()
    assert sum(x[1] for x in want.values()) > 5000


def test_merges_runs_with_their_common_prefixes():
    rng = random.Random(8)
    prefix = lambda a, b: next((i for i in range(min(len(a), len(b))) if a[i] != b[i]), min(len(a), len(b)))
    for _ in range(60):
        runs = [sorted(bytes(rng.choice(b"ab") for _ in range(rng.randrange(40))) for _ in range(rng.randrange(9))) for _ in range(rng.randrange(1, 8))]
        shared = [[0] + [prefix(a, b) for a, b in zip(r, r[1:])] for r in runs]
        order, prefixes = merge_runs(runs, shared)
        merged = [runs[r][i] for r, i in order]
        assert merged == sorted(x for r in runs for x in r)
        assert prefixes == [0, *(prefix(a, b) for a, b in zip(merged, merged[1:]))][: len(merged)]


def test_odd_tables(spark):
    text = "".join(map(str, range(200)))
    got = drop_repeated_bytes(documents(spark, [(None, text), (1, text), (1, text), (2, text)])).collect()
    assert sorted((r["doc_id"] or 0, r["n_removed"]) for r in got) == [(0, 0), (1, 0), (1, 0), (2, len(text))]
    assert drop_repeated_bytes(documents(spark, {})).count() == 0
