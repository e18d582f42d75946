"""Test the effect of each pipeline stage. All injected junk, PII and secrets are synthetic."""

import re

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from tests.llm.support import documents, library_ids, collect_sorted_rows
from tests.support import simulate_executor_loss
from vicinal.llm.tables import read_table
from vicinal.plans.scratch import stored


def test_drops_or_redacts_injected_cases_and_keeps_clean_documents(
    spark, sample_tables, tmp_path
):
    source_table = pq.read_table(f"{sample_tables}/documents.parquet")
    labels = collect_sorted_rows(
        pq.read_table(f"{sample_tables}/labels.parquet"), "doc_id", "quality"
    )
    texts = dict(collect_sorted_rows(source_table, "doc_id", "text"))
    words = " ".join(
        texts[doc_id] for doc_id, is_good in sorted(labels) if is_good
    ).split()
    clean_text, pii_text, secret_text = (
        " ".join(filter(str.isalpha, words[n::37][:900])) for n in range(3)
    )
    injected_cases = [
        (-9, clean_text),
        (-9, clean_text),
        (-8, clean_text.replace(" ", "  ")),
        (-7, f"{clean_text} too"),
        (-6, f"{pii_text} jo@mail.example"),
        (-5, clean_text.replace(" ", "### ")),
        (-4, None),
        (-3, f'{secret_text} token = "{"5e" * 20}"'),
    ]
    rows = [
        {"doc_id": key, "text": text, "lang": "en", "n_chars": 0}
        for key, text in injected_cases
    ]
    input_table = pa.concat_tables(
        [source_table, pa.Table.from_pylist(rows, source_table.schema)]
    )
    docs = spark.createDataFrame(
        input_table.append_column("spans", input_table["source"])
    )
    input_dtypes, remaining_ids = docs.dtypes, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        result_df = stage(spark, docs, sample_tables)
        simulate_executor_loss(spark)
        stage_input_df, docs = docs, stored(result_df, str(tmp_path / name))
        remaining_ids[name] = sorted(
            key for (key,) in collect_sorted_rows(docs.where("doc_id < 0"), "doc_id")
        )

    assert (
        remaining_ids["quality_rules"]
        == remaining_ids["quality_classifier"]
        == [-9, -9, -8, -7, -6, -3]
    )
    assert remaining_ids["simhash_near_dedup"] == remaining_ids["pii"] == [-9, -6, -3]
    final_docs = {row.doc_id: row for row in stage_input_df.collect()}
    assert (final_docs[-9].text, final_docs[-6].text) == (
        clean_text,
        f"{pii_text} [EMAIL]",
    )
    assert final_docs[-6].n_chars == len(final_docs[-6].text)
    assert final_docs[-3].text.startswith(secret_text[:-80]) and final_docs[
        -3
    ].text.endswith('= "[SECRET]"')
    assert not any(re.search("[0-9a-f]{40}", row.text) for row in final_docs.values())
    assert not any(doc_id in final_docs for doc_id, is_good in labels if not is_good)
    assert sum(doc_id in final_docs for doc_id, _ in labels) > 0.75 * sum(
        is_good for _, is_good in labels
    )
    token_counts = dict(docs.groupBy("doc_id").sum("length").collect())
    assert token_counts == {
        doc_id: len(library_ids(row.text)) + 1 for doc_id, row in final_docs.items()
    }


def test_classifier_drops_low_quality_documents_typical_of_their_source(
    spark, sample_tables
):
    labelled_df = read_table(spark, sample_tables, "documents").join(
        read_table(spark, sample_tables, "labels"), "doc_id"
    )
    passed_rules_df = corpus_pipeline.apply_quality_rules(
        spark, labelled_df.where("quality = 0"), ""
    )
    mixed_df = passed_rules_df.union(labelled_df.where("quality = 1")).checkpoint()
    assert mixed_df.where("quality = 0").count() > 10
    filtered_df = corpus_pipeline.apply_quality_classifier(
        spark, mixed_df, sample_tables
    )
    assert set(collect_sorted_rows(filtered_df, "quality")) == {(1,)}


def test_redaction_works_without_n_chars_column(spark):
    docs = documents(spark, [(1, "see postgres://admin:S3cr3tPw9x@db/app now")])
    (text,) = (
        corpus_pipeline.remove_personal_data(spark, docs, "").select("text").first()
    )
    assert text == "see postgres://admin:[SECRET]@db/app now"


def test_empty_tables(spark, sample_tables, tmp_path):
    for name in ("documents.parquet", "labels.parquet"):
        pq.write_table(
            pq.read_table(f"{sample_tables}/{name}").slice(0, 0), tmp_path / name
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
