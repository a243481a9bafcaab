"""Check the physical plan properties that keep jobs efficient at scale."""

import contextlib
import io
import re

import pytest
from ratelake.queries import archives, elements, reports
from ratelake.sinks import formats
from ratelake.sources.remote import classify_responses
from ratelake.sources.tables import load_table


def get_query_plan(df):
    with contextlib.redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def test_flatten_rates_avoids_shuffles_and_python_udfs(spark, sample_dir):
    plan = get_query_plan(elements.flatten_rates(spark, sample_dir))
    assert not re.search("Exchange|Python|Arrow", plan)
    assert "description" not in re.search("ReadSchema.*", plan)[0]


def test_filters_are_pushed_down_to_scan(spark, sample_dir):
    single_code_plan = get_query_plan(archives.scan_rates_for_code(spark, sample_dir))
    assert "EqualTo(file_path,in_network/in_network_0002M.csv)" in single_code_plan
    assert "In(negotiation_arrangement" in get_query_plan(
        elements.filter_negotiated_rates(spark, sample_dir)
    )


def test_reading_one_code_scans_only_its_partition(spark, odd_dir, tmp_path):
    path = str(tmp_path / "rates")
    rates = load_table(spark, odd_dir, "rate_rows").withColumnRenamed(
        "document_id", "file_id"
    )
    formats.write_rates(formats.repartition_by_code(rates), path)
    assert {
        file.split("/")[-2]
        for file in formats.read_rates(spark, [path], "0731").inputFiles()
    } == {"code=0731"}


def test_classify_responses_avoids_python_udfs(spark, sample_dir):
    assert not re.search(
        "Python|Arrow",
        get_query_plan(
            classify_responses(load_table(spark, sample_dir, "remote_payloads"))
        ),
    )
