"""Stages of the corpus pipeline on rows with repeated, missing and clashing ids. All texts are made up for the test."""

from __future__ import annotations

import random

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, component_id string"


def sentence(seed: int, words: int = 60) -> str:
    r = random.Random(seed)
    return " ".join("".join(r.choice("abcdefghijklmnop") for _ in range(6)) for _ in range(words))


def frame(spark, rows):
    return spark.createDataFrame([(i, t, "en", "web", len(t or ""), "own") for i, t in rows], SCHEMA)


def kept(df):
    return sorted(((r.doc_id, r.text) for r in df.collect()), key=repr)


def test_one_row_of_each_group_stays(spark):
    a, b, c, d = map(sentence, range(4))
    docs = frame(spark, [(3, a), (7, a), (7, b), (7, b), (8, c), (None, c), (None, d), (9, None), (10, "")])
    left = corpus_pipeline.keep_one_of_near_duplicates(spark, docs, "")
    assert left.columns == docs.columns
    found = kept(left)
    # Row 7 with text b is no copy of row 3, though another row 7 is.
    assert (3, a) in found and (7, b) in found and (None, d) in found and (7, a) not in found
    assert len(found) == 5 and sum(t == c for _, t in found) == 1 and sum(not t for _, t in found) == 1


def test_empty_table(spark):
    assert kept(corpus_pipeline.keep_one_of_near_duplicates(spark, frame(spark, []), "")) == []


def test_contaminated_rows_go_and_others_with_their_id_stay(spark, tmp_path):
    item, clean = sentence(11, 40), sentence(12)
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    quoted = f"{sentence(13)} {item} {sentence(14)}"
    docs = frame(spark, [(1, quoted), (1, clean), (None, quoted), (2, None), (3, clean), (3, clean)])
    left = corpus_pipeline.drop_contaminated(spark, docs, str(tmp_path))
    assert left.columns == docs.columns
    assert kept(left) == sorted([(1, clean), (2, None), (3, clean), (3, clean)], key=repr)


def test_only_repeated_passages_are_cut(spark):
    passage = sentence(20)
    odd = [(None, None), (2, None), (3, ""), (4, "café � naïve"), (5, sentence(21)), (5, sentence(21))]
    docs = frame(spark, [(1, f"one � {passage}"), (6, f"two {passage} end"), *odd[:4]])
    left = corpus_pipeline.cut_repeated_passages(spark, docs, "")
    assert left.columns == docs.columns
    found = {r.doc_id: r for r in left.collect()}
    assert kept(left.where("doc_id is null or doc_id in (2, 3, 4)")) == sorted(odd[:4], key=repr)
    assert found[6].text == "two end" or found[6].text.replace(" ", "") == "twoend"
    assert passage not in found[1].text and found[1].n_chars == len(found[1].text)
    assert [t for _, t in kept(corpus_pipeline.cut_repeated_passages(spark, frame(spark, odd[4:]), ""))] == ["", ""]


def test_all_stages_on_odd_rows(spark, tmp_path):
    """Each stage finds its own document to drop or cut; NULL, empty, long and repeated texts go through."""
    item, passage = sentence(30, 40), sentence(31)
    insult = "grobnik"  # made up
    clean = {i: sentence(100 + i) for i in range(40)}
    toxic = {i: f"{sentence(100 + i)}. You {insult}!" for i in range(40, 80)}
    others = [(90, clean[3]), (91, f"{sentence(32)} {item}"), (92, f"{sentence(33)} {passage}"), (93, f"{sentence(34)} {passage}"),
              (94, None), (95, " ".join(sentence(200 + i) for i in range(300)))]
    frame(spark, [*clean.items(), *toxic.items(), *others, others[-1]]).write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(i, 0) for i in clean] + [(i, 1) for i in toxic]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in packed} == {*clean, 92, 93, 94, 95}
    assert len({(r.doc_id, r.piece) for r in packed}) == len(packed) and all(r.length <= 4096 for r in packed)
