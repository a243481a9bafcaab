from pathlib import Path
from urllib.parse import urlparse

import pytest

from ratelake.llm import corpus


@pytest.mark.parametrize(
    "n_words, max_suspects", [(1 << 20, 1010), (4, 50_000)], ids=["roomy", "saturated"]
)
def test_bloom_filter_split_preserves_all_rows(
    spark, monkeypatch, n_words, max_suspects
):
    monkeypatch.setattr(corpus, "_FILTER_WORDS", n_words)
    split_dfs = corpus.split_by_bloom_filter(
        spark.range(50_000), spark.range(0, 50_000, 50), "id"
    )
    candidate_ids, unmatched_ids = (
        [row.id for row in df.collect()] for df in split_dfs
    )
    assert sorted(candidate_ids + unmatched_ids) == list(range(50_000))
    assert (
        set(range(0, 50_000, 50)) <= set(candidate_ids)
        and len(candidate_ids) <= max_suspects
    )


def test_step_deletes_intermediate_files_and_keeps_input_and_result(spark):
    intermediate_dfs = []

    @corpus.settled
    def step(df):
        intermediate_dfs.append(corpus.materialize(df, "step"))
        return intermediate_dfs[0]

    def input_files_exist(df):
        return all(Path(urlparse(file).path).exists() for file in df.inputFiles())

    input_df = corpus.materialize(spark.range(3), "given")
    result_df = step(input_df)
    assert (
        result_df.count() == 3
        and input_files_exist(input_df)
        and not input_files_exist(intermediate_dfs[0])
    )
