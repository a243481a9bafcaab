"""Test record linkage across NPIs. The people, practices and typos injected into the sample registry are synthetic."""

import random

from ratelake.analytics import duplicates
from ratelake.analytics.duplicates import find_duplicate_providers
from ratelake.sources.tables import load_table
from tests.brute_force import table
from tests.support import assert_rows_equal
from tests.task_metrics import capture_task_metrics

COLUMNS = "npi org_name last_name first_name street city zip phone state entity_type taxonomy_code".split()


def find_duplicates(spark, rows):
    padded_rows = [(*row, *[None] * (len(COLUMNS) - len(row))) for row in rows]
    return find_duplicate_providers(
        spark.createDataFrame(
            padded_rows, ", ".join(f"{name} string" for name in COLUMNS)
        )
    )


def test_duplicates_require_similar_name_and_shared_contact(spark):
    rows = [
        (
            "1",
            None,
            "NÚÑEZ",
            "MARTA",
            "12 ELM ST, STE 2",
            "ALPHA",
            "012345678",
            "2125550100",
            "QA",
        ),
        ("2", None, " nunez", "Marta", None, None, None, "+1 (212) 555-0100"),
        (
            "3",
            None,
            "NUNZE",
            "MARTA",
            "12 Elm Street\nrear door",
            None,
            "01234-0000",
            None,
        ),
        ("4", None, "MARTA", "NUNEZ", "12 ELM ST", "Alpha", "1234", "2125550199", "qa"),
        (
            "5",
            None,
            "NUNEZ",
            "PABLO",
            "12 ELM ST, STE 2",
            "ALPHA",
            "012345678",
            "2125550100",
        ),
        ("6", None, "NUNEZ", "MARTA", "9 OAK RD", "BETA", "98765", "3125550101"),
        ("7", "Birch & Partners, L.L.C.", None, None, None, None, None, "4125550102"),
        ("8", "BIRCH AND PARTNER", None, None, None, None, None, "4125550102"),
        *[
            (npi, None, None, None, None, None, None, "4125550102")
            for npi in ("9", "10")
        ],
        *[(npi, None, "ROE", "KIM", "", "", "", "") for npi in ("11", "12")],
        ("13", None, "CHEN", "LI", "3 ASH LN", "GAMMA", "55555", "5125550103"),
        ("14", None, "CHNE", "LI", "3 ASH LN", "GAMMA", "55555", "5125550103"),
    ]
    expected = [
        *((npi, "1", 4) for npi in "1234"),
        ("7", "7", 2),
        ("8", "7", 2),
        ("13", "13", 2),
        ("14", "13", 2),
    ]
    assert_rows_equal(find_duplicates(spark, rows * 2), expected)


def test_distinct_providers_with_similar_names_are_not_linked(spark):
    def make_colocated_provider(last_name, first_name, *extra_fields):
        return (
            None,
            last_name,
            first_name,
            "5 FIR ST",
            "DELTA",
            "44444",
            "6125550104",
            *extra_fields,
        )

    rows = [
        (None, "JONES", "DAVID", "1 W OAK ST", "Springfield", "62701"),
        (None, "JONES", "DAVID", "1 W PINE RD", "Springfield", "01101"),
        (None, "JONES", "RUTH", "100 N MAIN ST", "ALPHA", "77002", "7135550100"),
        (None, "JONES", "RUTH", "100 N SHEPHERD DR", "ALPHA", "77002", "7135550100"),
        (None, "JONES", "ANNE", "1 MAIN ST", "Springfield", "62701", None, "IL"),
        (None, "JONES", "ANNE", "1 MAIN ST", "Springfield", "01101", None, "MA"),
        *[make_colocated_provider("GARCIA", first) for first in ("MARIA", "MARIO")],
        *[
            make_colocated_provider(last, first)
            for last in ("ADAMS", "BAKER", "CLARK")
            for first in ("JOHN", "JOAN")
        ],
        *[
            make_colocated_provider("WEBER", "KARL", "QA", "1", specialty)
            for specialty in ("A", "B", None)
        ],
        *[
            make_colocated_provider("ROSSI", "LUCA", "QA", entity_type)
            for entity_type in "12"
        ],
    ]
    assert find_duplicates(
        spark, [(str(npi), *row) for npi, row in enumerate(rows)]
    ).isEmpty()


def test_precision_and_recall_on_injected_duplicates(spark, sample_dir):
    rng = random.Random(1)
    records = table(sample_dir, "provider_registry")

    def inject_typo(name):
        pos = rng.randrange(len(name) - 2)
        replacements = ["", "X", name[pos] * 2]
        transposed = name[:pos] + name[pos + 1] + name[pos] + name[pos + 2 :]
        return rng.choice(
            [
                transposed,
                *(
                    name[:pos] + replacement + name[pos + 1 :]
                    for replacement in replacements
                ),
            ]
        )

    def make_near_duplicate(record):
        field = rng.choice(
            [
                name
                for name in ("org_name", "last_name", "first_name")
                if len(record[name] or "") > 2
            ]
        )
        null_override = {
            rng.choice(["phone", "zip", "taxonomy_code", "street", "credential"]): None
        }
        street = (
            record["street"]
            .replace(" AVE", " Avenue")
            .replace(" RD", " Road")
            .replace(", STE", " Suite")
        )
        return (
            record
            | {field: inject_typo(record[field].strip()).title(), "street": street}
            | null_override
        )

    eligible_records = [
        record
        for record in records
        if record["entity_type"] and record["phone"] and record["taxonomy_code"]
    ]
    sampled_records = rng.sample(
        list({record["npi"]: record for record in eligible_records}.values()), 400
    )
    near_duplicates = [
        make_near_duplicate(record) | {"npi": f"twin {record['npi']}"}
        for record in sampled_records[:200]
    ]
    changes = [
        {"street": "1 OTHER WAY"},
        {"taxonomy_code": "other"},
        {"first_name": "QQQ", "org_name": None},
    ]
    non_duplicates = [
        record | rng.choice(changes) | {"npi": f"decoy {record['npi']}"}
        for record in sampled_records[200:]
    ]
    registry_df = load_table(spark, sample_dir, "provider_registry")
    linked_rows = find_duplicate_providers(
        registry_df.union(
            spark.createDataFrame(near_duplicates + non_duplicates, registry_df.schema)
        )
    ).collect()
    canonical_by_npi = {row.npi: row.canonical_npi for row in linked_rows}
    injected_matches = [npi.split() for npi in canonical_by_npi if " " in npi.strip()]
    n_true_positives = sum(
        kind == "twin" and canonical_by_npi.get(npi) == canonical_by_npi[f"twin {npi}"]
        for kind, npi in injected_matches
    )
    assert (
        n_true_positives / len(near_duplicates) >= 0.97
        and n_true_positives / len(injected_matches) >= 0.99
    )


def make_near_duplicate_organizations(n_pairs):
    """Build pairs of organizations whose names differ by one typo, with a unique address per pair."""
    names = [
        "QUICK BROWN FOX AND LAZY DOG VETERINARY SURGERY",
        "QUICK BROWN FOX AND LAZY DOG VETERINRY SURGERY",
    ]
    return [
        (
            f"{n}-{variant}",
            name,
            None,
            None,
            f"{n} ELM ST",
            "ALPHA",
            "11111",
            f"212555{n:04d}",
            "QA",
        )
        for n in range(n_pairs)
        for variant, name in enumerate(names)
    ]


def test_name_variants_are_not_shuffled(spark):
    rows = make_near_duplicate_organizations(200)
    with capture_task_metrics(spark) as tasks:
        assert_rows_equal(
            find_duplicates(spark, rows), [(npi, npi[:-1] + "0", 2) for npi, *_ in rows]
        )
    assert 0 < sum(task.rows_shuffled for task in tasks) < 25 * len(rows)


def test_links_are_preserved_with_skewed_contacts_and_exact_duplicates(
    spark, monkeypatch
):
    monkeypatch.setattr(duplicates, "MAX_NAMES_PER_CONTACT", 1)
    rows = make_near_duplicate_organizations(3)
    rows += [(f"0-{n}", *rows[1][1:]) for n in range(2, 10)]
    assert_rows_equal(
        find_duplicates(spark, rows),
        [(npi, npi[:-1] + "0", 10 if npi[0] == "0" else 2) for npi, *_ in rows],
    )
