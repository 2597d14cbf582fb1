"""Small documents for the tests, all made up: odd texts, ties, repeated rows and columns with clashing names."""

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, doc string, kept int, words string, block int, rest string, row int, fp long, found string"

ENGLISH = "The river runs past the old mill and the children watch it from the bridge. They come back each evening with bread for the ducks. Nobody knows who built the mill. "
GERMAN = "Der Fluss fließt an der alten Mühle vorbei und die Kinder schauen ihm von der Brücke aus zu. Sie kommen jeden Abend mit Brot für die Enten wieder. "


def row(doc_id, text, lang=None, source=None):
    return (doc_id, text, lang, source, None if text is None else len(text), "a", 1, "b", 2, "c", 3, 4, "d")


ROWS = [
    row(1, ENGLISH, "en", "web"), row(2, ENGLISH, "en", "web"), row(2, ENGLISH, "en", "web"), row(3, GERMAN, "de", "web"),
    row(4, None), row(5, ""), row(6, " \n\t "), row(7, "7 | 8 | 9"), row(8, "word " * 30_000, "en", "long"),
    row(None, "no id", "en", "web"), row(None, None), row(9, ENGLISH + GERMAN, "de", None), row(10, "日本語 𠀀 é \U0001f600", None, "web"),
]


def documents(spark, rows=ROWS):
    return spark.createDataFrame(rows, SCHEMA)
