from llm_rows import documents

from corpus_pipeline import STAGES, run


def test_cleans_a_small_corpus(spark, tmp_path):
    clean = {i: " ".join(f"Word{chr(97 + (i * 7 + j * j) % 26)}{chr(97 + j % 26)} reads" for j in range(60)) + "." for i in range(1, 5)}
    question = "Which of the seven small rivers runs past the old mill before it meets the sea near the harbour town?"
    line = "Copyright notice that stands in every one of these documents."
    texts = {i: f"{t}\n{line}" for i, t in clean.items()}
    texts |= {10: texts[1], 20: f"{clean[3][:200]} {question}", 30: None}
    texts |= {100 + i: " ".join(["$$$ *** &&&"] * 40) for i in range(3)}
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, question)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    ids = {r["doc_id"]: r["n_tokens"] for r in run(spark, str(tmp_path)).collect()}
    assert set(ids) == {1, 2, 3, 4}
    assert len(STAGES) == 5
