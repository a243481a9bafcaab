"""In-memory, pure-Python reference implementation of the conversion rules."""

import csv
import gzip
import hashlib
import io
import json
import re
import zlib
from dataclasses import dataclass
from datetime import datetime
from functools import cache
from urllib.parse import quote

import pyarrow.parquet as pq

PROVIDER_GROUP_SCHEMA = {"npi": [object], "tin": {"type": str, "value": str}}
ENTRY_SCHEMA = {
    "provider_group_id": int,
    "provider_groups": [PROVIDER_GROUP_SCHEMA],
    "location": str,
}
PRICE_SCHEMA = {
    "negotiated_rate": float,
    "billing_code_modifier": [str],
    "service_code": [str],
} | dict.fromkeys(
    ["negotiated_type", "billing_class", "expiration_date", "additional_information"],
    str,
)
ITEM_TEXT_COLUMNS = "negotiation_arrangement name billing_code_type billing_code_type_version billing_code description".split()
ITEM_SCHEMA = dict.fromkeys(ITEM_TEXT_COLUMNS, str) | {
    "negotiated_rates": [
        {
            "provider_references": [int],
            "negotiated_prices": [PRICE_SCHEMA],
            "provider_groups": [PROVIDER_GROUP_SCHEMA],
        }
    ]
}
SECTION_SCHEMAS = {"provider_references": ENTRY_SCHEMA, "in_network": ITEM_SCHEMA}


def table(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def matches_schema(value, schema):
    if value is None or schema is object:
        return True
    if isinstance(schema, dict):
        return type(value) is dict and all(
            matches_schema(value.get(key), field_schema)
            for key, field_schema in schema.items()
        )
    if isinstance(schema, list):
        return type(value) is list and all(
            matches_schema(element, schema[0]) for element in value
        )
    if schema is int:
        return type(value) is int and -(2**63) <= value < 2**63
    return type(value) in ((int, float) if schema is float else (str,))


def infer_json_type(value):
    json_types = {
        dict: "object",
        list: "array",
        str: "string",
        bool: "boolean",
        type(None): "null",
    }
    return json_types.get(type(value), "number")


def iter_nested_values(value, path):
    """Recursively yield the path and JSON type of every nested value."""
    children = []
    if isinstance(value, dict):
        children = [(f"{path}.{key}", child) for key, child in value.items()]
    elif isinstance(value, list):
        children = [(f"{path}[]", child) for child in value]
    for child_path, child in children:
        yield child_path, infer_json_type(child)
        yield from iter_nested_values(child, child_path)


def find_type_mismatches(value, schema, path):
    if isinstance(schema, dict) and type(value) is dict:
        for key, field_schema in schema.items():
            yield from find_type_mismatches(
                value.get(key), field_schema, f"{path}.{key}"
            )
    elif isinstance(schema, list) and type(value) is list:
        for index, element in enumerate(value):
            yield from find_type_mismatches(element, schema[0], f"{path}[{index}]")
    elif not matches_schema(value, schema):
        expected_type = (
            "integer"
            if schema is int
            else infer_json_type(schema() if isinstance(schema, type) else schema)
        )
        yield path, "wrong_type", expected_type, infer_json_type(value)


def get_field(value, key, default=()):
    return (value or {}).get(key) or default


def parse_strict_json(text):
    return json.loads(text, parse_constant=int)


def flatten_item(item):
    service = [
        get_field(item, key, "")
        for key in ("billing_code", "billing_code_type", "negotiation_arrangement")
    ]
    return [
        (
            group_id or 0,
            round(float(get_field(price, "negotiated_rate", 0)), 6),
            *service,
            get_field(price, "negotiated_type", ""),
            get_field(price, "billing_class", ""),
            "|".join(
                modifier or "" for modifier in get_field(price, "billing_code_modifier")
            ),
        )
        for rate in get_field(item, "negotiated_rates")
        for price in get_field(rate, "negotiated_prices")
        for group_id in get_field(rate, "provider_references")
    ]


def npi_text(value):
    if type(value) in (int, float):
        return f"{value:.0f}"
    return value if isinstance(value, str) else json.dumps(value, separators=(",", ":"))


@dataclass
class Delivery:
    file_id: int
    file_name: str
    received_at: datetime
    content: bytes
    payloads: dict

    def __post_init__(self):
        self.text = self.root = None
        self.reason = self._judge()
        self.ok = self.reason is None
        entries, self.items = (
            get_field(self.root, key) if self.ok else () for key in SECTION_SCHEMAS
        )
        remote = [entry for entry in entries if get_field(entry, "location")]
        fetched = [entry for entry in remote if entry["location"] in self.payloads]
        self.n_failed = len(remote) - len(fetched)
        self.references = [
            *(
                (get_field(e, "provider_group_id", 0), get_field(e, "provider_groups"))
                for e in entries
                if e not in remote
            ),
            *{
                get_field(entry, "provider_group_id", 0): self.payloads[
                    entry["location"]
                ]
                for entry in fetched
            }.items(),
        ]
        self.providers = [
            (
                group_id,
                npi,
                *(
                    get_field(get_field(group, "tin"), key, "")
                    for key in ("type", "value")
                ),
            )
            for group_id, groups in self.references
            for group in groups
            for npi in map(npi_text, get_field(group, "npi"))
            if npi not in ("", "null", "<nil>")
        ]
        self.rates = [row for item in self.items for row in flatten_item(item)]
        self.codes = {rate[2] for rate in self.rates}

    def _judge(self):
        try:
            self.text = gzip.decompress(self.content or b"?").decode()
            root = parse_strict_json(self.text)
        except (OSError, EOFError, zlib.error):
            return "bad_gzip"
        except ValueError:
            return "bad_json"
        if not isinstance(root, dict):
            return "root_not_object"
        self.root = root
        if not isinstance(root.get("provider_references", "absent"), list | None):
            return "bad_provider_references"
        if not isinstance(root.get("in_network"), list):
            return "bad_in_network"
        return (
            None
            if all(
                matches_schema(root[key], [schema])
                for key, schema in SECTION_SCHEMAS.items()
            )
            else "wrong_type"
        )

    def faults(self):
        if self.reason == "root_not_object":
            yield "$", self.reason, "object", infer_json_type(json.loads(self.text))
        elif self.root is None:
            yield "$", self.reason, None, None
        for key, schema in SECTION_SCHEMAS.items() if self.root is not None else ():
            actual_type = (
                infer_json_type(self.root[key]) if key in self.root else "absent"
            )
            if actual_type == "array":
                yield from find_type_mismatches(self.root[key], [schema], f"$.{key}")
            elif (key, actual_type) != ("provider_references", "null"):
                yield f"$.{key}", f"bad_{key}", "array", actual_type

    def arrays(self):
        return {
            key: self.root[key]
            for key in SECTION_SCHEMAS
            if isinstance((self.root or {}).get(key), list)
        }


@cache
def load_deliveries(data_dir):
    payloads = {}
    for response in table(data_dir, "remote_payloads"):
        try:
            body = parse_strict_json(response["body"] or "")
        except ValueError:
            continue
        if (
            response["http_status"] == 200
            and response["elapsed_ms"] <= 30000
            and body is not None
            and matches_schema(body, ENTRY_SCHEMA)
        ):
            payloads[response["location"]] = get_field(body, "provider_groups")
    return [Delivery(**row, payloads=payloads) for row in table(data_dir, "rate_files")]


def matches(scope, rates, providers, records):
    records_by_npi = {}
    for record in set(records):
        records_by_npi.setdefault(record[0], []).append(record)
    return [
        (scope, *record, group_id, tin_type, tin_value, *rate[1:-1])
        for group_id, npi, tin_type, tin_value in set(providers)
        if npi is not None
        for record in records_by_npi.get(npi, ())
        for rate in rates
        if rate[0] == group_id
    ]


def encode_name_part(text, max_bytes=240):
    encoded = quote(text, safe="").replace("~", "%7E")
    return (
        encoded
        if len(encoded) <= max_bytes
        else f"~{hashlib.md5(text.encode()).hexdigest()}"
    )


def sniff_and_parse_csv(text):
    """Detect the CSV dialect and return the header, the records, and whether a partial line follows the last newline."""
    complete_lines, newline, partial_line = text.removeprefix("\ufeff").rpartition("\n")
    complete_lines += newline
    delimiter = max(",;\t|", key=complete_lines.partition("\n")[0].count)
    unquoted = re.sub(
        rf'(?<![^{delimiter}\n])(?:"[^"]*")+(?=[{delimiter}]|\r?\n)', "", complete_lines
    )
    if '"' in complete_lines and '"' not in unquoted:
        records = list(
            csv.reader(io.StringIO(complete_lines, newline=""), delimiter=delimiter)
        )
    else:
        records = [
            line.removesuffix("\r").split(delimiter)
            for line in complete_lines.split("\n")[:-1]
        ]
    return (
        records[0] if records else [],
        records[1:],
        bool(complete_lines and partial_line),
    )
