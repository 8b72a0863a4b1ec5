from llm_rows import documents, rows_by_id

from deedflow.llm.decontamination import benchmark_leaks, without_leaks

# Made up for the test.
QUESTION = "A shop in town sells 12 apples to Anna for 3 dollars. Then it sells 12 pears to Anna at half the price of the apples. How much did she pay?"


def changed(number: str, again: str, name: str, name_again: str) -> str:
    text = QUESTION.replace("12 apples", f"{number} apples").replace("12 pears", f"{again} pears")
    return text.replace("to Anna for", f"to {name} for").replace("to Anna at", f"to {name_again} at").replace("3 dollars", "4.50 euros")


def test_finds_changed_questions(spark):
    noise = "Some other words come before this and have nothing to do with it at all."
    docs = documents(
        spark,
        {
            1: f"{noise} {QUESTION} {noise}",
            2: f"{noise}\n{changed('1,250', '1,250', 'Émile Jean', 'Émile Jean')}",
            3: changed("7", "9", "Bob", "Carl"),  # neither slot is filled consistently
            4: noise, 5: None, 6: "", 7: " ".join(QUESTION.split()[:9]), 8: "12 12 12 12 12 12 12 12 12 12 12",
        },
        item_id="mine", covered="c",
    )
    benchmark = spark.createDataFrame([(5, QUESTION), (5, QUESTION), (6, "too short"), (7, None), (None, QUESTION), (8, "1 2 3 4 5 6 7 8 9 10")], "item_id long, text string")
    assert rows_by_id(benchmark_leaks(docs, benchmark), "item_id") == [(1, 5), (2, 5)]
    clean = without_leaks(docs, benchmark)
    assert clean.columns == docs.columns
    assert [i for i, _ in rows_by_id(clean, "lang")] == [3, 4, 5, 6, 7, 8]


def test_short_questions(spark):
    asked = {1: "How many apples does Anna have left?", 2: "Is it 3 or 4?", 3: "Why?", 4: "12 13 14 15 16 17 18 19 20"}
    texts = {
        1: "So: How many apples does Anna have left? Three.", 2: "So: How many apples does Bob have left? Three.", 3: "Tell me, is it 3 or 4? Four.",
        4: "Tell me, is it 5 or 6? Five.", 5: "Why? How many apples?", 6: "20 21 22 23 24 25 26 27 28", 7: "so 12 13 14 15 16 17 18 19 20",
    }
    benchmark = spark.createDataFrame(list(asked.items()), "item_id long, text string")
    assert rows_by_id(benchmark_leaks(documents(spark, texts), benchmark), "item_id") == [(1, 1), (2, 1), (3, 2), (7, 4)]


def test_repeated_ids(spark):
    docs = documents(spark, [(1, QUESTION), (1, "clean"), (None, QUESTION), (None, "clean")])
    benchmark = spark.createDataFrame([(5, QUESTION)], "item_id long, text string")
    assert rows_by_id(without_leaks(docs, benchmark), "text") == [(None, "clean"), (1, "clean")]


def test_empty_tables(spark):
    none = spark.createDataFrame([], "item_id long, text string")
    assert benchmark_leaks(documents(spark, {1: QUESTION}), none).count() == 0
    assert benchmark_leaks(documents(spark, {}), none).count() == 0
