"""Every stage takes odd rows and empty tables, and returns the columns it got."""

import os

import pytest

from shelfwise.llm import language, mixing, packing, repeats, simhash
from tests.llm.rows import documents


@pytest.mark.parametrize("stage", [language.keep_identified, simhash.keep_one_of_each, repeats.drop_repeats, mixing.sample_mixture])
def test_columns_stay(spark, stage):
    docs = documents(spark)
    out = stage(docs)
    assert out.columns == docs.columns and [t for _, t in out.dtypes] == [t for _, t in docs.dtypes]
    assert 0 < out.count() <= docs.count()
    assert stage(documents(spark, [])).collect() == []


def test_languages_keep_all_texts_with_letters(spark):
    out = [(r["doc_id"], r["lang"]) for r in language.keep_identified(documents(spark)).collect()]
    assert sorted(str(i) for i, _ in out) == sorted(map(str, [1, 2, 2, 3, 8, None, 9, 10]))
    assert dict(out)[3] == "de" and None not in dict(out).values()


def test_one_of_each_group_stays(spark):
    ids = [r["doc_id"] for r in simhash.keep_one_of_each(documents(spark)).collect()]
    # Texts without words are alike; of rows without an id only equal texts are.
    assert sorted(map(str, ids)) == sorted(map(str, [1, 3, 4, 7, 8, 9, 10, None, None]))


def test_repeats_are_cut(spark):
    texts = {r["doc_id"]: r["text"] for r in repeats.drop_repeats(documents(spark)).where("doc_id > 1").collect()}
    assert 2 not in texts and 9 not in texts  # both hold nothing new
    assert texts[3].startswith("Der Fluss") and len(texts[8]) == 150_000


def test_empty_tables_pack_to_nothing(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    assert packing.pack_documents(documents(spark, []), path).collect() == []
