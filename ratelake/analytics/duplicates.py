"""Entity resolution for registry NPIs that refer to the same person or organization."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_distinct,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_distinct,
    explode,
    explode_outer,
    greatest,
    least,
    lit,
    map_from_arrays,
    nullif,
    overlay,
    regexp_extract,
    regexp_replace,
    sequence,
    size,
    split,
    struct,
    substring,
    transform,
    translate,
    try_element_at,
    upper,
    when,
)

from ratelake.operators.graph import label_components
from ratelake.storage import stage, estimate_task_count

_ACCENTED = "ÀÁÂÃÄÅÇÈÉÊËÌÍÎÏÑÒÓÔÕÖØÙÚÛÜÝ"
_UNACCENTED = "AAAAAACEEEEIIIINOOOOOOUUUUY"
_LEGAL_FORM_PATTERN = (
    r"\b(AND|THE|LLC|LLP|PLLC|INC|INCORPORATED|CORP|CORPORATION|LTD|PC)\b"
)
# Matches a unit designator or an additional address line.
_SECONDARY_ADDRESS_PATTERN = r"(?s)([,#\r\n]|\b(STE|SUITE|UNIT|APT|ROOM|FLOOR)\b).*"
# Postal abbreviations for directionals and common street suffixes.
_ABBREVIATIONS = {
    "NORTH": "N",
    "SOUTH": "S",
    "EAST": "E",
    "WEST": "W",
    "AVENUE": "AVE",
    "BOULEVARD": "BLVD",
    "COURT": "CT",
    "DRIVE": "DR",
    "HIGHWAY": "HWY",
    "LANE": "LN",
    "PARKWAY": "PKWY",
    "PLACE": "PL",
    "ROAD": "RD",
    "STREET": "ST",
}
# A first name seen with at least this many distinct last names is treated as a real name rather than a typo.
_FAMILIES_PER_NAME = 3
_MATCH_COLUMNS = ["street", "state", "entity_type", "taxonomy_code", "known_first"]
# A phone number or address with more name variants than this is a skewed key and is split across tasks.
MAX_NAMES_PER_CONTACT = 100_000


def _normalize_text(text: Column | str) -> Column:
    return translate(upper(text), _ACCENTED + ".", _UNACCENTED)


def _strip_non_alphanumeric(text: Column) -> Column:
    return nullif(regexp_replace(text, r"[^\p{L}\p{N}]", ""), lit(""))


def _normalize_street() -> Column:
    abbreviations = map_from_arrays(
        lit(list(_ABBREVIATIONS)), lit(list(_ABBREVIATIONS.values()))
    )
    words = split(
        regexp_replace(_normalize_text("street"), _SECONDARY_ADDRESS_PATTERN, ""),
        r"\s+",
    )
    return _strip_non_alphanumeric(
        array_join(
            transform(words, lambda w: coalesce(try_element_at(abbreviations, w), w)),
            "",
        )
    )


def _normalize_registry(registry: DataFrame) -> DataFrame:
    normalized_cols = {
        name: _strip_non_alphanumeric(_normalize_text(name))
        for name in ("city", "state", "entity_type", "taxonomy_code")
    }
    records = registry.select(
        "npi",
        _strip_non_alphanumeric(
            regexp_replace(_normalize_text("org_name"), _LEGAL_FORM_PATTERN, "")
        ).alias("org"),
        _strip_non_alphanumeric(_normalize_text("last_name")).alias("last"),
        _strip_non_alphanumeric(_normalize_text("first_name")).alias("first"),
        _normalize_street().alias("street"),
        substring(_strip_non_alphanumeric(col("zip")), 1, 5).alias("zip"),
        _strip_non_alphanumeric(
            regexp_extract(regexp_replace("phone", r"\D", ""), r"\A1?(\d{10})", 1)
        ).alias("phone"),
        *[value.alias(name) for name, value in normalized_cols.items()],
    )
    records = stage(records.distinct(), "provider-records")
    last_name_counts = records.groupBy("first").agg(
        count_distinct("last").alias("n_families")
    )
    known_first_names = last_name_counts.filter(
        col("n_families") >= _FAMILIES_PER_NAME
    ).select(col("first").alias("known_first"))
    return records.join(
        stage(known_first_names, "first-names"),
        col("first") == col("known_first"),
        "left",
    )


def _deletion_variants(name: Column, n_fixed: int = 0) -> Column:
    """Return the name and its single-character deletions, leaving the last ``n_fixed`` characters intact.

    Names that differ by one typo share a variant.
    """
    length = F.length(name)
    positions = array_append(
        F.slice(sequence(lit(1), length), 1, length - n_fixed), length + 1
    )
    return transform(
        coalesce(positions, array()), lambda pos: overlay(name, lit(""), pos, 1)
    )


def _name_blocking_keys() -> Column:
    """Build typo-tolerant blocking keys from organization and person names.

    The last letter of a first name is never deleted, because it can distinguish names such as Maria and Mario.
    """

    def build_person_key(name_a: Column, name_b: Column) -> Column:
        sorted_names = concat_ws(",", least(name_a, name_b), greatest(name_a, name_b))
        return when(name_a.isNotNull() & name_b.isNotNull(), sorted_names)

    variants = concat(
        _deletion_variants(col("org")),
        transform(
            _deletion_variants(col("last")),
            lambda last: build_person_key(last, col("first")),
        ),
        transform(
            _deletion_variants(col("first"), n_fixed=1),
            lambda first: build_person_key(col("last"), first),
        ),
    )
    return array_distinct(array_compact(variants))


def _contact_blocking_keys() -> Column:
    contacts = array(
        concat(lit("phone "), "phone"),
        concat("street", lit(" zip "), "zip"),
        concat("street", lit(" city "), "city", lit(" "), "state"),
    )
    return array_compact(contacts)


def _generate_candidates(records: DataFrame) -> DataFrame:
    """Return one row per record, shared ``contact`` and ``name`` variant, partitioned by contact and ``lane``.

    A name has dozens of variants, so they are exploded after the shuffle. Only skewed contacts are exploded
    before it, with each variant acting as a salt in ``lane``.
    """
    contact_records = records.withColumn("contact", explode(_contact_blocking_keys()))
    salt = col("lane")
    n_names = F.sum(F.length(concat_ws(" ", "org", "last", "first")) + 1).alias(
        "n_names"
    )
    contact_counts = contact_records.groupBy("contact").agg(
        count("*").alias("n_records"), n_names
    )
    shared_contacts = stage(
        contact_counts.filter(col("n_records") > 1), "provider-contacts"
    )
    (n_rows,) = shared_contacts.select(F.sum("n_names")).fillna(0).first()
    return (
        contact_records.join(shared_contacts, "contact")
        .withColumn(
            "lane",
            explode_outer(
                when(col("n_names") > MAX_NAMES_PER_CONTACT, _name_blocking_keys())
            ),
        )
        .repartition(
            estimate_task_count(records.sparkSession, n_rows), "contact", "lane"
        )
        .withColumn(
            "name",
            explode(when(salt.isNull(), _name_blocking_keys()).otherwise(array(salt))),
        )
        .select("npi", "name", "contact", "lane", *_MATCH_COLUMNS)
    )


def _build_match_edges(candidates: DataFrame) -> DataFrame:
    """Build edges between candidates with the same name, contact and match attributes, without another shuffle."""
    blocking_key = ["name", "contact", "lane"]

    def impute_from_block(name: str) -> Column:
        min_value, max_value = (
            agg_fn(name).over(Window.partitionBy(blocking_key))
            for agg_fn in (F.min, F.max)
        )
        return coalesce(name, when(min_value == max_value, min_value))

    return (
        candidates.withColumn(
            "n_alike", count("*").over(Window.partitionBy(blocking_key))
        )
        .filter(col("n_alike") > 1)
        .withColumns({name: impute_from_block(name) for name in _MATCH_COLUMNS})
        .select(
            col("npi").alias("high"),
            F.min("npi")
            .over(Window.partitionBy(*blocking_key, *_MATCH_COLUMNS))
            .alias("low"),
        )
        .filter(col("high") != col("low"))
    )


def find_duplicate_providers(registry: DataFrame) -> DataFrame:
    """Return likely duplicate NPIs, each with its cluster's canonical (lowest) NPI and size.

    Records are candidates if they share a phone number or address and their names differ by about one typo,
    ignoring case, accents, punctuation and legal forms. They are linked only if they also match on the full
    street, state, entity type, specialty and any known first name. A missing value matches if all other
    candidates in the block agree. All checks are equalities on derived keys, so there are no pairwise
    comparisons and block sizes need no cap.
    """
    has_name = col("org").isNotNull() | (
        col("last").isNotNull() & col("first").isNotNull()
    )
    records = _normalize_registry(registry).filter(
        has_name & (size(_contact_blocking_keys()) > 0)
    )
    records = records.select(
        "npi", struct(*records.drop("npi").columns).alias("profile")
    )
    # Link records that differ only by NPI directly, using the lowest NPI as their representative.
    profiles = stage(
        records.groupBy("profile").agg(
            F.min("npi").alias("low"), count("*").alias("n")
        ),
        "profiles",
    )
    exact_duplicates = records.join(profiles.filter(col("n") > 1), "profile").select(
        col("npi").alias("high"), "low"
    )
    edges = _build_match_edges(
        _generate_candidates(profiles.select(col("low").alias("npi"), "profile.*"))
    )
    edges = edges.union(exact_duplicates.filter(col("high") != col("low")))
    components = label_components(
        registry.select("npi").distinct(), "npi", edges, "canonical_npi"
    )
    sizes = (
        components.groupBy("canonical_npi")
        .agg(count("*").alias("n_npis"))
        .filter(col("n_npis") > 1)
    )
    return components.join(stage(sizes, "provider-sets"), "canonical_npi").select(
        "npi", "canonical_npi", "n_npis"
    )
