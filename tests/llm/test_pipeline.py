"""End-to-end tests for the pipeline from documents to tokens. The insults are test input."""

from random import Random

import corpus_pipeline
from duecourse.llm.queries import read_corpus_table
from duecourse.storage.scratch import materialize
from tests.llm.corpus import reference_token_ids, generate_text, write_corpus
from tests.support import assert_rows_equal


def test_each_stage_drops_only_its_target_documents(spark, tmp_path):
    rng = Random(21)
    texts = {doc_id: generate_text(rng, 60) for doc_id in range(120)}
    labels = [(doc_id, int(doc_id < 30)) for doc_id in texts]
    for doc_id in [*range(30), 200]:
        texts[doc_id] = (
            f"{generate_text(rng, 20)} dimwit {generate_text(rng, 20)} blockhead {generate_text(rng, 20)}"
        )
    benchmark_item = generate_text(rng, 40)
    long_text = generate_text(rng, 5000)
    texts |= {
        201: texts[50].replace("a", "A"),
        202: long_text,
        203: f"{long_text} more",
        204: f"{generate_text(rng, 90)} {benchmark_item}",
    }
    data_dir = write_corpus(
        tmp_path, list(texts.items()), labels, [(1, benchmark_item)]
    )

    docs_df, remaining_ids = read_corpus_table(spark, data_dir), set(texts)
    for (name, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, [{*range(30), 200}, {50}, {203}, {204}]
    ):
        docs_df, remaining_ids = (
            materialize(stage(spark, docs_df, data_dir), name),
            remaining_ids - dropped_ids,
        )
        assert_rows_equal(
            docs_df,
            [
                row
                for row in read_corpus_table(spark, data_dir).collect()
                if row.doc_id in remaining_ids
            ],
        )
    tokens_df = corpus_pipeline.run(spark, data_dir).select("doc_id", "token_ids")
    assert_rows_equal(
        tokens_df,
        [(doc_id, reference_token_ids(texts[doc_id])) for doc_id in remaining_ids],
    )


def test_pipeline_handles_edge_case_rows_and_empty_tables(
    spark, odd_corpus, empty_corpus
):
    result = corpus_pipeline.run(spark, odd_corpus).collect()
    assert len({row.decoded_sha256 for row in result}) == len(result)
    assert [row.doc_id for row in result].count(8) == 1 and 2**63 - 1 not in {
        row.doc_id for row in result
    }
    assert corpus_pipeline.run(spark, empty_corpus).isEmpty()
