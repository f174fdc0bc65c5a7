"""The cleaning pipeline's decisions on small made-up documents."""

import corpus_pipeline

SCHEMA = "doc_id long, text string, kept string"  # the last clashes with a result name


def test_no_text_is_lost_to_a_copy_with_the_same_id(spark):
    story = " ".join(f"word{i}" for i in range(60))
    rows = [(1, story, "x"), (2, story, "x"), (3, story, "x"), (3, "Another text.", "x"), (None, "No id.", "x"), (None, None, "x"), (4, story + " more", "x")]
    docs = spark.createDataFrame(rows, SCHEMA)
    exact = corpus_pipeline.distinct_texts(spark, docs, "")
    assert exact.columns == docs.columns
    assert {r["doc_id"] for r in exact.collect()} == {1, 3, 4, None}
    near = corpus_pipeline.distinct_contents(spark, docs, "")
    assert {r["doc_id"] for r in near.collect()} == {1, 3, None}
    assert {"Another text.", "No id.", story} <= {r["text"] for r in near.collect()}


def test_texts_in_an_unknown_script_have_no_language(spark):
    """Made-up texts: two learned languages, new words in their letters, and a script that no labelled text has."""
    known = [(i, text, lang) for i, (text, lang) in enumerate([("the cat and the dog", "en"), ("der Hund und die Katze", "de")] * 9)]
    rows = [*known, (50, "Godot chant", None), (51, "Γάτα και σκύλος", None), (52, "Γάτα the", None), (53, "12", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert {r["doc_id"] for r in corpus_pipeline.identified_language(spark, docs, "").collect()} == {*range(18), 50, 52}
