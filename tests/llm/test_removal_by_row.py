"""Removal of documents whose ids are missing or shared. All texts are made up."""

from heatline.llm.decontamination import benchmark_matches, drop_contaminated
from heatline.llm.simhash import keep_one_of_each_group

DOCS = "doc_id long, text string"
ITEMS = "item_id long, text string"
CLEAN = "a text about something else entirely that nobody asked for"


def texts_left(kept):
    return sorted(((r.doc_id, r.text) for r in kept.collect()), key=repr)


def test_short_and_unspaced_items_are_found(spark):
    items = [(1, "What is 7 times 8?"), (2, "東京は日本の首都ですか、それとも京都ですか"), (3, ""), (4, None), (5, "?!")]
    docs = [(1, f"{CLEAN}. what is 7 times 8 {CLEAN}"), (2, f"{CLEAN} what was 7 times 8"), (3, "問題：東京は日本の首都です。それとも京都ですか？答え"), (4, "京都"), (None, "What is 7 times 8"), (5, None)]
    found = benchmark_matches(spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, ITEMS)).collect()
    assert sorted(((r.doc_id, r.item_id, r.distance) for r in found), key=repr) == [(1, 1, 0), (3, 2, 1), (None, 1, 0)]


def test_contaminated_rows_go_and_others_of_their_id_stay(spark):
    item = "how many apples are left if you eat three of ten"
    docs = spark.createDataFrame([(1, f"{CLEAN} {item}"), (1, CLEAN), (None, item), (None, CLEAN), (2, None)], DOCS)
    kept = drop_contaminated(docs, spark.createDataFrame([(1, item)], ITEMS))
    assert texts_left(kept) == [(1, CLEAN), (2, None), (None, CLEAN)]


def test_near_copies_go_and_others_of_their_id_stay(spark):
    other, third = "quite another text with words that the first one lacks", "a lonely row that has no id but a copy in capitals"
    docs = [(1, CLEAN), (2, CLEAN.upper()), (2, other), (None, CLEAN), (None, third), (None, third.upper()), (3, None), (4, "")]
    kept = texts_left(keep_one_of_each_group(spark.createDataFrame(docs, DOCS)))
    assert [(i, (t or "").lower()) for i, t in kept] == [(1, CLEAN), (2, other), (3, ""), (None, third)]
