import numpy as np

from shelfwise.llm import language
from tests.llm.rows import ENGLISH, GERMAN, documents


def test_held_out_accuracy(spark, mid_dir, data_root):
    found = language.identify_languages(spark, mid_dir).join(spark.read.parquet(f"{mid_dir}/documents.parquet"), "doc_id")
    rows = found.where("held_out").select("lang", "lang_pred").collect()
    assert len(rows) > 200 and sum(r["lang"] == r["lang_pred"] for r in rows) >= 0.98 * len(rows)


def test_mixtures_and_texts_without_letters(spark):
    langs, table = language.train(documents(spark).where("source = 'web' AND doc_id < 4"))
    share = language.language_shares([ENGLISH, GERMAN, (ENGLISH + GERMAN) * 3, "12 %", "", ENGLISH * 5 + "Mühle Brücke"], table)
    assert langs == ["de", "en"]
    assert share[0, 1] == 1 and share[1, 0] == 1 and 0.3 < share[2, 0] < 0.7 and not share[3:5].any() and share[5, 1] > 0.9


def test_nothing_learned(spark):
    docs = documents(spark).drop("lang").selectExpr("doc_id", "text", "CAST(NULL AS STRING) AS lang")
    langs, table = language.train(docs)
    assert langs == [] and {r[0]["lang_pred"] for r in docs.select(language.predicted(langs, table)("text")).collect()} == {"und"}
    assert language.keep_identified(docs).count() == 8


def test_all_languages_of_a_text_are_found():
    """Made-up texts in four languages, and one that holds all of them."""
    french = "La rivière passe devant le vieux moulin et les enfants la regardent depuis le pont. Ils reviennent chaque soir avec du pain pour les canards. "
    spanish = "El río pasa junto al viejo molino y los niños lo miran desde el puente. Vuelven cada tarde con pan para los patos. "
    texts = [ENGLISH, GERMAN, french, spanish]
    sums = np.stack([np.bincount(language.word_grams([t])[0], minlength=language.BUCKETS) + 0.5 for t in texts], axis=1)
    share = language.language_shares([*texts, "".join(texts) * 3], np.log(sums / sums.sum(axis=0)))
    assert (share[:4] > 0).sum(axis=1).tolist() == [1] * 4 and (share[4] > 0.1).all()
