"""Schemas for rate documents and the flat tables derived from them."""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

TEXT = StringType()
WHOLE = LongType()
NUMBER = DoubleType()
ANY_JSON = VariantType()


def record(**fields: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


# The two top-level arrays of a document and the declared JSON types of their elements.
ENTRY_SECTION = "provider_references"
ITEM_SECTION = "in_network"
PROVIDER_GROUP_SCHEMA = record(
    npi=ArrayType(ANY_JSON), tin=record(type=TEXT, value=TEXT)
)
ENTRY_SCHEMA = record(
    provider_group_id=WHOLE,
    provider_groups=ArrayType(PROVIDER_GROUP_SCHEMA),
    location=TEXT,
)
PRICE_SCHEMA = record(
    negotiated_rate=NUMBER,
    negotiated_type=TEXT,
    billing_class=TEXT,
    billing_code_modifier=ArrayType(TEXT),
    service_code=ArrayType(TEXT),
    expiration_date=TEXT,
    additional_information=TEXT,
)
RATE_SCHEMA = record(
    provider_references=ArrayType(WHOLE),
    negotiated_prices=ArrayType(PRICE_SCHEMA),
    provider_groups=ArrayType(PROVIDER_GROUP_SCHEMA),
)
ITEM_SCHEMA = record(
    negotiation_arrangement=TEXT,
    name=TEXT,
    billing_code_type=TEXT,
    billing_code_type_version=TEXT,
    billing_code=TEXT,
    description=TEXT,
    negotiated_rates=ArrayType(RATE_SCHEMA),
)
SECTION_SCHEMAS = {ENTRY_SECTION: ENTRY_SCHEMA, ITEM_SECTION: ITEM_SCHEMA}
ITEM_TEXT_COLUMNS = [field.name for field in ITEM_SCHEMA if field.dataType == TEXT]

# The subset of item fields needed to build rate rows.
_PRUNED_PRICE_SCHEMA = record(
    negotiated_rate=NUMBER,
    negotiated_type=TEXT,
    billing_class=TEXT,
    billing_code_modifier=ArrayType(TEXT),
)
PRUNED_ITEM_SCHEMA = record(
    negotiation_arrangement=TEXT,
    billing_code_type=TEXT,
    billing_code=TEXT,
    negotiated_rates=ArrayType(
        record(
            provider_references=ArrayType(WHOLE),
            negotiated_prices=ArrayType(_PRUNED_PRICE_SCHEMA),
        )
    ),
)

# Flat table schemas. Stored rows are prefixed with the ID of their source file, document or run.
PROVIDER_ROW_SCHEMA = record(
    provider_group_id=WHOLE, npi=TEXT, tin_type=TEXT, tin_value=TEXT
)
RATE_ROW_SCHEMA = record(
    provider_reference=WHOLE,
    negotiated_rate=NUMBER,
    billing_code=TEXT,
    billing_code_type=TEXT,
    negotiation_arrangement=TEXT,
    negotiated_type=TEXT,
    billing_class=TEXT,
    billing_code_modifier=TEXT,
)

# Registry columns used for matching, mapped to their headers in the national provider file.
REGISTRY_HEADERS = {
    "npi": "NPI",
    "org_name": "Provider Organization Name (Legal Business Name)",
    "last_name": "Provider Last Name (Legal Name)",
    "first_name": "Provider First Name",
    "city": "Provider Business Practice Location Address City Name",
    "state": "Provider Business Practice Location Address State Name",
    "zip": "Provider Business Practice Location Address Postal Code",
    "phone": "Provider Business Practice Location Address Telephone Number",
    "taxonomy_code": "Healthcare Provider Taxonomy Code_1",
}
REGISTRY_COLUMNS = list(REGISTRY_HEADERS)


def with_file_id(schema: StructType) -> StructType:
    return StructType([StructField("file_id", WHOLE), *schema.fields])
