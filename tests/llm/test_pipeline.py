import random

from pyspark.sql import functions as F

import corpus_pipeline


def test_stages(spark, scratch_dir):
    """Made-up documents: toxic ones, a near copy and a phone number."""
    pick = random.Random(8)
    text = lambda: " ".join("".join(pick.choice(["ba", "do", "ki", "lu"]) for _ in range(3)) + str(i % 7 * "e") for i in range(80))
    rows = [(i, text() + (" you idiot, stupid moron" if i % 10 == 0 else ""), "en", f"s{i % 3}", 0) for i in range(200)]
    rows += [(200, rows[1][1] + " end", "en", "s1", 0), (201, "call +1 (415) 555-0132 now", None, None, None), (202, None, None, "s1", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([(i, 1, int(i % 10 == 0)) for i in range(200)], "doc_id long, quality int, toxic int").write.parquet(
        f"{scratch_dir}/labels.parquet")
    for name, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, scratch_dir)
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"], name
    assert {r.doc_id for r in docs.select("doc_id").collect()} == {i for i in range(203) if i % 10 or i == 200} - {200}
    assert docs.where("doc_id = 201").first().text == "call [PHONE] now"
    out = corpus_pipeline.run(spark, scratch_dir)
    assert out.columns == ["doc_id", "text", "lang", "source", "n_chars", "piece_ids"]
    assert out.where((F.size("piece_ids") == 0) != (F.coalesce("text", F.lit("")) == "")).count() == 0 < out.count()
