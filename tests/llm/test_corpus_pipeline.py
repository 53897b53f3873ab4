"""Pipeline stages on rows whose ids repeat or are missing."""

import corpus_pipeline

WORDS = [f"w{i}" for i in range(200)]
SCHEMA = "doc_id long, text string, source string"


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_one_row_stays_of_each_group_of_near_equal_texts(spark):
    text, other, third = (" ".join(WORDS[i : i + 50]) for i in (0, 60, 120))
    rows = [(1, text, "a"), (1, text, "a"), (2, text + " end", "a"), (None, text, "b"),
            (None, other, "c"), (None, other, "c"), (1, third, "d"), (7, None, "e"), (7, None, "e")]
    kept = corpus_pipeline.drop_near_duplicates(spark, spark.createDataFrame(rows, SCHEMA), "")
    assert kept.columns == ["doc_id", "text", "source"]
    assert _rows(kept) == sorted(
        [(1, text, "a"), (None, other, "c"), (1, third, "d"), (7, None, "e"), (7, None, "e")], key=repr)


def test_a_rejected_text_takes_no_other_with_its_id_along(spark, tmp_path):
    passage = " ".join(WORDS[:12])
    spark.createDataFrame([(0, passage)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    clean = [(1, "nothing of it", "a"), (None, "nor here", "b"), (None, None, "c"), (2, "nor here", "b")]
    rows = clean + [(1, "x " + passage, "a"), (None, passage, "b"), (3, passage, "b")]
    kept = corpus_pipeline.drop_contaminated(spark, spark.createDataFrame(rows, SCHEMA), str(tmp_path))
    assert _rows(kept) == sorted(clean, key=repr)
