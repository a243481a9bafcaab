import corpus_pipeline
from ratelake.llm.corpus import materialize
from tests.llm import brute_force
from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    apply_random_edits,
    generate_text,
    with_conflicting_columns,
)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
CLEAN_TEXTS = {n: generate_text(n, 150) for n in range(100, 400)}
PASSAGE = generate_text(1, 60)
QUESTION = generate_text(2, 15)
# Synthetic documents, each designed to be dropped or cleaned by one pipeline stage.
INJECTED_TEXTS = {
    1: None,
    2: "too short",
    3: "spam " * 200,
    4: " ".join(f"{word}$$$" for word in generate_text(3, 600).split()),
    1000: CLEAN_TEXTS[100],
    1001: apply_random_edits(CLEAN_TEXTS[101], 1, 2),
    5: f"{generate_text(4, 100)}<{PASSAGE}>",
    6: f"[{PASSAGE}]{generate_text(5, 100)}",
    7: f"{generate_text(6, 100)} {QUESTION}",
}


def write_tables(spark, data_dir, documents):
    rows = [
        (doc_id, text, None, "web", text and len(text)) for doc_id, text in documents
    ]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{data_dir}/documents.parquet")
    labels = [(doc_id, 1, 0) for doc_id, _ in documents if doc_id in CLEAN_TEXTS]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    spark.createDataFrame([(1, QUESTION)], "item_id long, text string").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return str(data_dir)


def test_each_stage_removes_its_injected_defects(spark, tmp_path, word_tokenizer):
    data_dir = write_tables(
        spark,
        tmp_path,
        [*CLEAN_TEXTS.items(), *INJECTED_TEXTS.items(), (102, CLEAN_TEXTS[102])],
    )
    docs = original_docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    expected = CLEAN_TEXTS | INJECTED_TEXTS
    changes_per_stage = [
        dict.fromkeys([1, 2, 3, 4]),
        dict.fromkeys([1000, 1001]),
        {5: f"{generate_text(4, 100)}<>", 6: f"[]{generate_text(5, 100)}"},
        {7: None},
    ]
    for (stage_name, apply_stage), changes in zip(
        corpus_pipeline.STAGES, changes_per_stage
    ):
        input_df = with_conflicting_columns(docs)
        output_df = apply_stage(spark, input_df, data_dir)
        assert output_df.dtypes == input_df.dtypes
        materialized_df = materialize(
            output_df.toDF(*map(str, range(len(output_df.columns)))), stage_name
        )
        assert {row[5:] for row in materialized_df.collect()} == {
            tuple(range(len(CONFLICTING_COLUMN_NAMES)))
        }
        docs = materialized_df.select(materialized_df.columns[:5]).toDF(
            *original_docs.columns
        )
        expected = {
            doc_id: text
            for doc_id, text in (expected | changes).items()
            if text is not None
        }
        assert docs.dtypes == original_docs.dtypes
        assert set(docs.collect()) == {
            (doc_id, text, None, "web", len(text)) for doc_id, text in expected.items()
        }
    packed = {}
    for sequence in corpus_pipeline.pack_sequences(
        spark, with_conflicting_columns(docs), data_dir
    ).collect():
        ids = iter(sequence.input_ids)
        for doc_id, start, length in zip(
            sequence.doc_ids, sequence.starts, sequence.piece_lengths
        ):
            packed |= {
                (doc_id, position): next(ids)
                for position in range(start, start + length)
            }
    encoded = {
        doc_id: brute_force.token_ids(word_tokenizer, text) + [1]
        for doc_id, text in expected.items()
    }
    assert packed == {
        (doc_id, position): token
        for doc_id, ids in encoded.items()
        for position, token in enumerate(ids)
    }


def test_output_is_empty_when_first_stage_drops_all_rows(spark, tmp_path):
    assert corpus_pipeline.run(
        spark, write_tables(spark, tmp_path, [(None, None), (1, "short")])
    ).isEmpty()
