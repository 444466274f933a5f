"""Benchmark items are found in documents however they are written. All questions are made up."""

from opsight.llm.decontamination import leaks

ITEM = "La niña compró 12 manzanas con su amigo Ángel Núñez y después vendió 5 kg de peras en la plaza"


def found(spark, item, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = leaks(docs, spark.createDataFrame([(7, item)], "item_id long, text string")).collect()
    return {r.doc_id: r.share for r in rows}


def test_copies_in_any_case(spark):
    texts = [ITEM, ITEM.upper(), ITEM.lower(), ITEM.title(), ITEM.replace("Ángel Núñez", "Iván Gómez").replace("12", "31"), "La niña vendió peras"]
    assert found(spark, ITEM, texts) == {k: 1.0 for k in range(5)}


def test_copy_after_a_similar_question(spark):
    item = "then Anna buys 3 pens and 5 books for her class and gives 3 pens to her brother before lunch today"
    other = item.replace("3", "4").replace("5", "4")
    part = " ".join(item.replace("3", "8").split()[:14])
    longer = item.replace("class", "very small class")
    texts = [f"{other} {item}", f"{part} {item}", f"{other} {longer}", f"{item} {other}", other, f"{other} {other}", part.replace("5", "8")]
    assert set(found(spark, item, texts)) == {0, 1, 2, 3}
