"""End-to-end tests for the corpus pipeline, from raw documents to shards."""

from collections import Counter

import corpus_pipeline
from skytally.llm import queries
from skytally.llm.tables import read_corpus_table
from skytally.sources.workspace import materialize
from tests.compare import assert_rows, collect_rows
from tests.llm.brute_force import contained_items, fingerprint, hamming_groups
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    generate_text,
    read_sample_rows,
    table,
    with_conflicting_columns,
)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_each_stage_processes_previous_stage_output(spark, sample_dir):
    edge_case_rows = [
        (None,) * 5,
        (900, "", "en", None, 0),
        *[(901, generate_text(1, 50_000), None, "src0", None)] * 2,
    ]
    docs = with_conflicting_columns(
        read_corpus_table(spark, sample_dir, "documents").union(
            table(spark, edge_case_rows, SCHEMA)
        )
    )
    input_dtypes = docs.dtypes
    rows_by_stage = [collect_rows(docs.select("doc_id", "text"))]
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = materialize(stage(spark, docs, sample_dir), name)
        rows_by_stage.append(collect_rows(docs.select("doc_id", "text")))
    raw, non_toxic, deduplicated, decontaminated, mixed, sharded = rows_by_stage

    toxic_ids = {
        row.doc_id
        for row in queries.toxicity_scores(spark, sample_dir)
        .filter("predicted = 1")
        .collect()
    }
    assert toxic_ids
    assert_rows(non_toxic, [row for row in raw if row[0] not in toxic_ids])
    clusters = hamming_groups({fingerprint(text) for _, text in non_toxic}, 4)
    retained_simhashes = [fingerprint(text) for _, text in deduplicated]
    assert [
        sum(simhash in cluster for simhash in retained_simhashes)
        for cluster in clusters
    ] == [1] * len(clusters)
    contaminated_ids = {
        row[0]
        for row in contained_items(
            deduplicated, read_sample_rows(sample_dir, "benchmark", "item_id", "text")
        )
    }
    assert contaminated_ids
    assert_rows(
        decontaminated, [row for row in deduplicated if row[0] not in contaminated_ids]
    )
    assert set(mixed) < set(decontaminated) and max(Counter(mixed).values()) <= 2
    assert_rows(sharded, mixed)
    assert_extra_columns_preserved(docs, "run", "shard")


def test_empty_tables_produce_no_shards(spark, sample_dir, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        read_corpus_table(spark, sample_dir, name).limit(0).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    result_df = corpus_pipeline.run(spark, str(tmp_path))
    assert result_df.collect() == [] and result_df.columns[-3:] == [
        "shard",
        "run",
        "slot",
    ]
