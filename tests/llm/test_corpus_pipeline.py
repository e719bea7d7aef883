import random
from collections import Counter

from pyspark.sql import functions as F

import corpus_pipeline
from corpus_pipeline import near_duplicates, quality_rules, secret_scan, source_mix
from feedlake.llm.queries import vocabulary_file
from made_texts import edited, prose


def test_stages_keep_columns_and_act_on_their_decisions(spark, odd_docs, tmp_path):
    """Each stage returns documents as they came, whatever rows and columns they have."""
    labels = spark.createDataFrame([(1, 1)], "doc_id long, quality int")
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    docs, sizes = odd_docs.withColumn("n_chars", odd_docs["doc_id"]), []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, str(tmp_path))
        assert out.columns == docs.columns, name
        docs = spark.createDataFrame(out.collect(), out.schema)
        sizes.append(docs.count())
    assert odd_docs.count() > sizes[0] > sizes[1] == sizes[2] > 0


def test_no_column_name_can_clash(spark, odd_docs, tmp_path):
    """Columns with the names that stages use inside come back unchanged; an empty table passes all stages."""
    spark.createDataFrame([(1, 1)], "doc_id long, quality int").write.parquet(str(tmp_path / "labels.parquet"))
    names = ["copies", "copy", "times", "row_key", "row", "first", "spans_", "n_chars"]
    docs = odd_docs.select("doc_id", "text", "lang", "source", *(F.concat(F.lit(n), F.hash("text", "doc_id")).alias(n) for n in names))
    expected = {tuple(r) for r in docs.drop("text", "n_chars").collect()}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, str(tmp_path))
        assert out.columns == docs.columns and {tuple(r) for r in out.drop("text", "n_chars").collect()} <= expected, name
        assert stage(spark, docs.limit(0), str(tmp_path)).count() == 0, name


def test_one_document_of_each_group_stays(spark):
    rng = random.Random(12)
    bases = [prose(rng, 200) for _ in range(5)]
    rows = [(10 * i + k, edited(rng, base, k % 3)) for i, base in enumerate(bases) for k in range(6)]
    rows += [rows[0], (99, prose(rng, 50)), (None, prose(rng, 50))]
    kept = near_duplicates(spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect()
    assert sorted((r.doc_id for r in kept), key=str) == sorted([0, 10, 20, 30, 40, 99, None], key=str)


def test_documents_without_an_own_id_are_judged_by_themselves(spark, tmp_path):
    """Ids are null or shared; each text is good or poor, and kept or dropped, for itself."""
    rng = random.Random(13)
    spark.createDataFrame([(1, 1)], "doc_id long, quality int").write.parquet(str(tmp_path / "labels.parquet"))
    good = [(doc_id, prose(rng, 60 + i), "en", "ab"[i % 2]) for i, doc_id in enumerate([None, None, None, 7, 7, 8])]
    poor = [(None, "too short", "en", "a"), (7, "short too", "en", "b")]
    docs = spark.createDataFrame(good + poor, "doc_id long, text string, lang string, source string")
    passed = quality_rules(spark, docs, str(tmp_path))
    assert sorted(r.text for r in passed.collect()) == sorted(g[1] for g in good)
    again = spark.createDataFrame([*good, good[0], good[3]], docs.schema)
    assert sorted(r.text for r in near_duplicates(spark, again, "").collect()) == sorted(g[1] for g in good)
    assert max(Counter(r.text for r in source_mix(spark, docs, "").collect()).values()) <= 3


def test_secrets_are_masked_and_mix_repeats_documents(spark):
    """The password is made up."""
    docs = spark.createDataFrame([(i, "password = hunter22 and more", "ab"[i % 9 == 0], 1) for i in range(900)], "doc_id long, text string, source string, n_chars long")
    clean = secret_scan(spark, docs, "")
    assert {r.text for r in clean.collect()} == {"[secret] and more"}
    counts = {r.source: r["count"] for r in source_mix(spark, docs, "").groupBy("source").count().collect()}
    assert counts == {"a": 600, "b": 300}


def test_the_vocabulary_comes_from_the_environment(monkeypatch):
    monkeypatch.setenv("TOKENIZER_DIR", "/vocabularies")
    assert vocabulary_file() == "/vocabularies/byte_bpe_50k.tiktoken"
