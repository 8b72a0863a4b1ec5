import random

import sentencepiece
from llm_rows import documents

from deedflow.llm.sentencepieces import PieceBytes, decode_pieces, encode_pieces, model_bytes

ODD = ["", " ", "   ", " a", "a ", "a  b   c", "▁x", "x▁y ▁", "a\tb\n c\r\n", "\xa0nb sp\xa0", "ﬁ é é", "a\x00b", "\U0001f600\U0001f600 你好", "<s> </s> <unk> <0x41>", "x" * 5000]


def test_equals_the_library(spark):
    rng = random.Random(9)
    parts = [*ODD, "the", "tion", "Häuser", "...", "12345", "\n", "\n\n"]
    texts: dict[int, str | None] = dict(enumerate(ODD))
    texts |= {100 + i: rng.choice(["", " "]).join(rng.choice(parts[:-8] if rng.random() < 0.1 else parts[-7:]) + rng.choice(["", " ", "  "]) for _ in range(80)) for i in range(60)}
    texts[999] = None
    model = model_bytes()
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    docs = documents(spark, texts, ids="mine", decoded="d")
    for r in decode_pieces(encode_pieces(docs, model).select("doc_id", "ids"), model).collect():
        assert r["ids"] == library.encode(texts[r["doc_id"]] or ""), texts[r["doc_id"]]
        assert r["decoded"] == library.decode(r["ids"])
    assert encode_pieces(documents(spark, {}), model).count() == 0


def test_decodes_any_ids():
    import numpy as np

    model = model_bytes()
    library, table = sentencepiece.SentencePieceProcessor(model_proto=model), PieceBytes(model)
    rng = random.Random(1)
    for _ in range(300):
        ids = [rng.randrange(300 if rng.random() < 0.5 else 32_000) for _ in range(rng.randrange(12))]
        assert table.decode(np.array(ids, np.int32)) == library.decode(ids), ids
