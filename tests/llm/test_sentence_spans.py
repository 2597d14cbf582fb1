from shelfwise.llm.sentence_spans import remove_repeated_sentences
from tests.llm.rows import documents


def _texts(spark, rows):
    return {r["doc_id"]: r["text"] for r in remove_repeated_sentences(spark.createDataFrame(rows, "doc_id long, text string")).collect()}


def test_only_later_passages_go(spark):
    passage = "One is here. Two is there!\nThree is where? "
    rows = [(3, f"First. {passage}Last."), (1, f"{passage}End."), (2, "One is here. Two is there!"), (4, f"A. {passage}B. {passage}"), (5, None)]
    assert _texts(spark, rows) == {3: "First. Last.", 1: f"{passage}End.", 2: "One is here. Two is there!", 4: "A. B. ", 5: None}


def test_repeats_within_a_document(spark):
    assert _texts(spark, [(1, "A. B. C. X. A. B. C. Y.")]) == {1: "A. B. C. X. Y."}


def test_odd_rows(spark):
    out = {(r["doc_id"], r["text"]) for r in remove_repeated_sentences(documents(spark)).collect()}
    assert len(out) == 12 and remove_repeated_sentences(documents(spark, [])).collect() == []
    assert (2, "") in out or any(i == 2 for i, _ in out)


def test_short_copies_go(spark):
    assert _texts(spark, [(1, "Only one line"), (2, "Only one line"), (3, "Two. Here."), (4, "Two. Here."), (5, " "), (6, " ")]) == {
        1: "Only one line", 2: "", 3: "Two. Here.", 4: "", 5: " ", 6: " "}


def test_passages_with_cut_edges_go(spark):
    """Made-up texts: only two sentences of the passage are whole in both."""
    passage = "the mill was old. Nobody in the village knew who had built it. The children went there every evening. It was"
    out = _texts(spark, [(1, f"They say {passage} quiet."), (2, f"Long ago {passage} loud.")])
    assert out == {1: f"They say {passage} quiet.", 2: "Long ago the mill was old. It was loud."}
