"""Check that published and appended files are matched in place and partial writes are rejected (synthetic data)."""

import pytest

from ratelake.cli import main
from ratelake.plans import matching, publishing
from ratelake.plans.appending import AppendableCsvFiles
from ratelake.schemas import (
    PROVIDER_ROW_SCHEMA,
    RATE_ROW_SCHEMA,
    REGISTRY_COLUMNS,
    REGISTRY_HEADERS,
)
from tests.support import (
    assert_rows_equal,
    read_csv_folder,
    make_document,
    create_files_df,
)

CODE = "A/*1"
MODIFIER = '26,"50"\n'


@pytest.fixture
def registry(spark):
    npis = spark.range(111, 334, 111, 1).selectExpr("string(id) AS npi")
    return npis.selectExpr("npi", *[f"'' AS {name}" for name in REGISTRY_COLUMNS[1:]])


def publish(spark, output_dir, *prices):
    """Publish CSV files from (document, billing code, rate, NPI) tuples, with each NPI in its document's group 1."""
    df = spark.createDataFrame(
        prices,
        "document string, billing_code string, negotiated_rate double, npi string",
    )
    blank_columns = {*PROVIDER_ROW_SCHEMA.names[2:], *RATE_ROW_SCHEMA.names[3:-1]}
    df = df.coalesce(1).selectExpr(
        "*",
        "1L AS provider_group_id",
        "1L AS provider_reference",
        f"'{MODIFIER}' AS billing_code_modifier",
        *[f"'' AS {name}" for name in blank_columns],
    )
    publishing.publish_csv_files(df, df, df, "document", str(output_dir))


def run_match(tmp_path, input_dir):
    (tmp_path / "registry.csv").write_text(
        ",".join(REGISTRY_HEADERS.values()) + "\n111,,,,,,,,\n"
    )
    return main(
        [
            "match",
            str(input_dir),
            CODE,
            f"{tmp_path}/matched",
            "--registry",
            f"{tmp_path}/registry.csv",
        ]
    )


def count_matched_rows(tmp_path):
    return sum(
        len(records) - 1 for records in read_csv_folder(tmp_path / "matched").values()
    )


def test_each_document_is_matched_with_its_own_providers(spark, tmp_path, registry):
    bucket = tmp_path / "bucket [1]"
    output_dir = str(tmp_path / "out")
    publish(
        spark,
        bucket,
        ("may 1%", CODE, 1.0, "111"),
        (".june", CODE, 2.0, "222"),
        ("_july", CODE, 4.0, "333"),
    )
    publish(spark, bucket, ("other", "B", 3.0, "333"))
    # Corrupt this file deliberately: documents without the requested code must not be read.
    (bucket / "other" / publishing.PROVIDER_FILE).write_text('"')
    matches = matching.match_published(str(bucket), registry, CODE, output_dir).matches
    expected = [("may 1%", "111", 1.0), (".june", "222", 2.0), ("_july", "333", 4.0)]
    assert_rows_equal(matches.select("document", "npi", "negotiated_rate"), expected)
    assert (
        matching.match_published(
            str(bucket), registry, "unknown", output_dir
        ).summary.n_records
        == 0
    )
    (bucket / "stray").mkdir()
    (bucket / "stray/in_network_C.csv").touch()
    with pytest.raises(FileNotFoundError, match="beside .*stray/in_network_C.csv"):
        matching.match_published(str(bucket), registry, "C", output_dir)


def test_describe_csv_files_aggregates_across_input_splits(spark, tmp_path):
    publish(
        spark, tmp_path, *[("may", CODE, float(amount), "111") for amount in range(50)]
    )
    expected = [
        ("may/in_network_A%2F%2A1.csv", "may", 50, 49.0),
        ("may/provider_groups.csv", "may", 50, None),
    ]
    assert_rows_equal(
        publishing.describe_csv_files(spark, str(tmp_path), split_bytes=100), expected
    )


def test_match_handles_file_names_and_quoting_of_appended_output(
    spark, tmp_path, capsys
):
    document = make_document(CODE) | {
        "provider_references": make_document("111")["provider_references"]
    }
    document["in_network"][0]["negotiated_rates"][0]["negotiated_prices"][0][
        "billing_code_modifier"
    ] = [MODIFIER]
    assert (
        run_match(tmp_path, tmp_path / "grown") == 2
        and "holds no output" in capsys.readouterr().err
    )
    AppendableCsvFiles(spark, str(tmp_path / "grown")).append(
        create_files_df(spark, document)
    )
    assert (
        run_match(tmp_path, tmp_path / "grown") == 0
        and count_matched_rows(tmp_path) == 1
    )
    (tmp_path / "grown/_runs/run-000002").mkdir()
    assert (
        run_match(tmp_path, tmp_path / "grown") == 2
        and "is unfinished" in capsys.readouterr().err
    )
