import random

from llm_rows import documents, rows_by_id

from deedflow.llm.line_dedup import drop_shared_lines, without_shared_lines

BLANKS = " \t\n\x0b\x0c\r"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def expected(texts: dict[int, str | None], min_chars: int = 20, min_documents: int = 3) -> dict[int, tuple]:
    key = lambda line: line.strip(BLANKS).translate(LOWER)
    holders: dict[str, set[int]] = {}
    for doc_id, text in texts.items():
        for line in (text or "").split("\n"):
            if len(key(line)) >= min_chars:
                holders.setdefault(key(line), set()).add(doc_id)
    out = {}
    for doc_id, text in texts.items():
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(holders.get(key(x), ())) < min_documents or max(holders[key(x)]) == doc_id]
        out[doc_id] = (len(lines), len(lines) - len(kept), "\n".join(kept))
    return out


def test_matches_brute_force(spark):
    rng = random.Random(3)
    pool = [f"{'Ünïcode' if i % 3 else 'Plain'} line number {i} of the shared pool" for i in range(30)] + ["short", "", " \t ", "é" * 20, "é" * 19]
    texts: dict[int, str | None] = {
        i: "\n".join(rng.choice(["", " ", "\t"]) + (x := rng.choice(pool), x.upper())[rng.random() < 0.2 and x.isascii()] + rng.choice(["", "\r", "  "]) for _ in range(rng.randrange(9)))
        for i in range(60)
    }
    texts |= {100: None, 101: "", 102: "\n\n", 103: "x" * 300_000 + "\n" + pool[0]}
    got = {r["doc_id"]: (r["n_lines"], r["n_dropped"], r["kept"]) for r in drop_shared_lines(documents(spark, texts)).collect()}
    assert got == expected(texts)
    assert sum(x[1] for x in got.values()) > 20


def test_odd_tables(spark):
    line = "a line that four documents hold in full"
    docs = documents(spark, [(None, line), (1, line), (1, line), (2, line), (3, line)], kept="mine", row="r", drop="d")
    out = without_shared_lines(docs)
    assert out.columns == docs.columns
    assert rows_by_id(out, "text") == [(None, line), (1, ""), (1, ""), (2, ""), (3, line)]
    assert drop_shared_lines(documents(spark, {})).count() == 0
