"""Small tables covering many edge cases. All values, including the malformed ones, are synthetic."""

import csv
import gzip
import io
import json
import random
from datetime import date, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from ratelake.schemas import RATE_ROW_SCHEMA, REGISTRY_HEADERS
from tests.support import gzip_document

NPIS = [str(9000000000 + 7 * n) for n in range(12)]
EDGE_CASE_NPIS = [
    "0",
    "",
    " ",
    " 9000000000",
    "9000000007\xa0",
    "9999999999",
    "900000000",
    "9000000000\n",
    "９000000000",
]
NPI_TOKENS = [
    *NPIS,
    *map(json.dumps, NPIS[:4] + EDGE_CASE_NPIS),
    "null",
    '"null"',
    '"<nil>"',
    "9000000007.0",
    "9.000000014e9",
    "12.5",
    "13.5",
    "-7",
    "1e22",
    "12345678901234567890",
    '"12.5"',
    "true",
    "[1,2]",
    '{"a":1}',
    r'"a\"b\\cé"',
]
TINS = [None, "", "01-1", "011", "02-2", "03-3", "é", "\U0001f600", "\uffee"]
CODES = ["0002M"] * 4 + [
    None,
    "",
    "0731",
    "731",
    "0002m",
    "K7/B2",
    "A%=B C",
    "..",
    "é" * 300,
]
TEXTS = [
    None,
    "",
    " ",
    "null",
    " null ",
    "<nil>",
    "NULL",
    "\u3000a\u200b\x85",
    'a,"b"',
    "a\\",
    "a\r\nb",
    "a\rb",
    "#a",
    "\x1fa",
]
MODIFIERS = [None] * 6 + ["", "26", "26|59", "59|26", '"80"']
AMOUNTS = [
    0.0,
    -0.0,
    -5.0,
    0.01,
    10.0,
    10.0,
    10.0,
    10.5,
    12.25,
    12.25,
    100.0,
    101.0,
    999999.99,
    1e-7,
    1e21,
]
TYPES = ["negotiated"] * 4 + ["fee schedule", "percentage", "Negotiated", "", None]
CLASSES = ["professional"] * 5 + ["institutional", "", None]
ARRANGEMENTS = ["ffs", "ffs", "", None, "FFS", " ffs", "bundle"]
DATES = [
    None,
    "",
    "9999-12-31",
    "0000-01-01",
    "0001-01-01",
    "2025-02-30",
    "2025-1-1",
    "2025-04-01",
    "2025-04-02 ",
    "2024-02-29",
]
IDS = [0, 1, 2, 3, 4, 2**62 + 1]
RESPONSE_BODIES = [
    None,
    "",
    "null",
    "[]",
    "{}",
    "{} x",
    "{}{}",
    "{'a': 1}",
    '{"a": NaN}',
    '{"provider_groups": [{"npi": [',
    '{"provider_groups": "none"}',
    '{"provider_group_id": 1.0}',
    '{"location": 5}',
    '{"provider_groups": [null]}',
    '{"provider_groups": [{"tin": {"value": 5}}]}',
    '{"provider_groups": [{"tin": []}]}',
]
BAD_ITEMS = [
    "5",
    '"x"',
    '""',
    "[]",
    "[{}]",
    "true",
    '{"name": 5}',
    '{"name": {}}',
    '{"billing_code": true}',
    '{"negotiated_rates": {}}',
    '{"negotiated_rates": ""}',
    '{"negotiated_rates": [[]]}',
    '{"negotiated_rates": [""]}',
    *(
        f'{{"negotiated_rates": [{{"provider_references": [{value}]}}]}}'
        for value in ('"1"', "1.0", "1e2", '""', 2**63)
    ),
    *(
        f'{{"negotiated_rates": [{{"negotiated_prices": [{{"negotiated_rate": {value}}}]}}]}}'
        for value in ('"1"', '"NaN"', "[]")
    ),
    '{"negotiated_rates": [{"negotiated_prices": [{"service_code": [11]}]}]}',
    '{"negotiated_rates": [{"provider_groups": [{"npi": 5}]}]}',
    r'{"negotiated_rates": [{"negotiated_prices": [{"service_code": ["]", null, "\"]", true]}]}]}',
    r'{"n\u0061me": 5}',
    '{"name"\n:\t[]}',
]
EMPTY_DOCUMENT = '{"provider_references": [], "in_network": []}'
EDGE_CASE_DOCUMENTS = [
    "",
    " ",
    "null",
    "5",
    "[{}]",
    "[",
    "{}",
    EMPTY_DOCUMENT,
    EMPTY_DOCUMENT + " x",
    EMPTY_DOCUMENT + EMPTY_DOCUMENT,
    EMPTY_DOCUMENT[:-1],
    EMPTY_DOCUMENT[:-1] + ",}",
    '{"provider_references": null, "in_network": [null, {}, {"_unreadable": "x"}]}',
    '{"provider_references": [null, {}], "in_network": null}',
    '{"provider_references": [{"x": {"type": 1}}], "in_network": [{"x": {"name": 5, "negotiated_rate": "1"}}]}',
    '{"provider_references": {}, "in_network": [{"name": 1}]}',
    '{"provider_references": [{"provider_group_id": "7"}], "in_network": [], "plan_name": 5}',
    '{"provider_references": [], "in_network": [{}, {"x": NaN}]}',
    '{"x": {"in_network": [1], "plan_name": "inner"}, "provider_references": [], "in_networ\\u006b": [{}]}',
    *(
        f'{{"provider_references": [], "in_network": [{{}}, {item}]}}'
        for item in BAD_ITEMS
    ),
]


class _TableGenerator:
    def __init__(self, seed):
        self.random = random.Random(seed)
        self.pick = self.random.choice
        self.urls = [
            f"https://rosters.example/{n}" for n in range(len(RESPONSE_BODIES) + 14)
        ]

    def some(self, factory, max_size=3):
        """Return None or a random-length list, which may be empty or contain nulls."""
        if self.random.random() < 0.08:
            return None
        return [
            factory() if self.random.random() > 0.08 else None
            for _ in range(self.random.randint(0, max_size))
        ]

    def moment(self, *day_offsets):
        return datetime(2025, 3, 9, 2, 30) + timedelta(
            days=self.pick(day_offsets), microseconds=self.pick([0, 0, 1])
        )

    def group(self, convert_npi):
        tin = {
            "type": self.pick(["ein", "EIN", "", None]),
            "value": self.pick(TINS + TEXTS),
        }
        return {
            "npi": self.some(lambda: convert_npi(self.pick(NPI_TOKENS)), 6),
            "tin": self.pick([tin, tin, tin, None]),
        }

    def entry(self, convert_npi):
        return {
            "provider_group_id": self.pick([*IDS, None]),
            "provider_groups": self.some(lambda: self.group(convert_npi)),
            "location": self.pick(
                [None, "", " ", self.pick(self.urls), self.pick(self.urls)]
            ),
        }

    def price(self):
        return {
            "negotiated_rate": self.pick([*AMOUNTS, None]),
            "negotiated_type": self.pick(TYPES),
            "billing_class": self.pick(CLASSES + TEXTS),
            "billing_code_modifier": self.some(lambda: self.pick(TEXTS)),
            "service_code": self.some(lambda: self.pick(["11", "11", "22", "", " 11"])),
            "expiration_date": self.pick(DATES),
            "additional_information": self.pick(TEXTS),
        }

    def item(self, convert_npi):
        def make_rate():
            return {
                "provider_references": self.some(lambda: self.pick(IDS), 4),
                "negotiated_prices": self.some(self.price),
                "provider_groups": self.some(lambda: self.group(convert_npi), 1),
            }

        field_names = (
            "name",
            "billing_code_type",
            "billing_code_type_version",
            "description",
        )
        text_fields = {name: self.pick(TEXTS) for name in field_names}
        return text_fields | {
            "negotiation_arrangement": self.pick(ARRANGEMENTS),
            "billing_code": self.pick(CODES),
            "negotiated_rates": self.some(make_rate),
        }

    def rate_files(self):
        contents = [gzip_document(text) for text in EDGE_CASE_DOCUMENTS] + [
            b"",
            EMPTY_DOCUMENT.encode(),
            gzip_document(EMPTY_DOCUMENT)[:-3],
            gzip_document("[x")[:-3],
        ]
        for _ in range(14):
            sections = [
                ("provider_references", [self.entry(json.loads) for _ in range(12)]),
                ("in_network", [self.item(json.loads) for _ in range(6)]),
                ("plan_name", self.pick(TEXTS)),
            ]
            document = dict(self.random.sample(sections, 3))
            json_bytes = json.dumps(
                document,
                indent=self.pick([None, 1]),
                ensure_ascii=self.pick([True, False]),
            ).encode()
            contents += [
                gzip.compress(json_bytes[:99], mtime=0)
                + gzip.compress(json_bytes[99:], mtime=0)
            ] * self.pick([1, 1, 3])
        self.random.shuffle(contents)
        return [
            (n, f"{self.pick('abcdefgA')}.gz", self.moment(0, 23, 90), content)
            for n, content in enumerate(contents)
        ]

    def remote_payloads(self):
        # Use compact JSON because DuckDB does not preserve whitespace when an NPI value is an array.
        valid_bodies = [
            json.dumps(self.entry(json.loads), separators=(",", ":")) for _ in range(13)
        ]
        responses = [(200, 5)] * (len(RESPONSE_BODIES) + 9) + [
            (200, 30000),
            (200, 30001),
            (404, 5),
            (None, 40000),
        ]
        return [
            (url, *response, body)
            for url, response, body in zip(
                self.urls, responses, RESPONSE_BODIES + valid_bodies
            )
        ]

    def rate_documents(self):
        plans = [("Ash", "PPO")] * 3 + [
            ("Ash", "HMO"),
            ("Élan", "PPO"),
            ("Birch", "PPO"),
        ]
        months = [date(2025, month, 1) for month in range(1, 7)]
        return [
            (n, *self.pick(plans), self.pick(months), self.moment(0, 30, 60))
            for n in range(1, 19)
        ]

    def provider_references(self):
        return [
            (
                n,
                self.pick([1, 2, 3, 99]),
                *self.entry(str).values(),
                self.moment(0, 2, 4),
            )
            for n in range(200)
        ]

    def in_network_items(self):
        return [
            {
                "item_id": n,
                "document_id": self.pick([1, 2, 99]),
                "received_at": self.moment(-2, 0, 2),
                **self.item(str),
            }
            for n in range(150)
        ]

    def rate_rows(self):
        choices = [
            [*range(1, 17), 99],
            IDS,
            AMOUNTS,
            CODES,
            ["CPT", "CPT", None],
            ["ffs"],
            TYPES,
            CLASSES,
            MODIFIERS,
        ]
        rows = [tuple(map(self.pick, choices)) for _ in range(2500)]
        copied_group_rows = [(row[0], 7, *row[2:]) for row in rows if row[1] == 1]
        hot_key_row = (
            1,
            2,
            10.0,
            "731",
            "CPT",
            "ffs",
            "negotiated",
            "professional",
            None,
        )
        return rows + rows[:200] + copied_group_rows + [hot_key_row] * 150

    def group_members(self):
        choices = [
            [*range(2, 18), 99],
            [*IDS[1:], 9],
            NPIS * 3 + EDGE_CASE_NPIS,
            ["ein", "ein", None],
            TINS,
        ]
        rows = [tuple(map(self.pick, choices)) for _ in range(260)]
        return rows + rows[:30] + [(row[0], 8, *row[2:]) for row in rows if row[1] == 2]

    def record(self):
        return {name: self.pick(TEXTS) for name in REGISTRY_HEADERS} | {
            "npi": self.pick(NPIS[:9] * 2 + ["0", ""]),
            "state": self.pick(["QA", "QA", "QB", "qa", "", None]),
            "zip": self.pick(["01234", "012345678", "01299", "9876", "98765-1", None]),
            "taxonomy_code": self.pick(["A", "A", "B", "", None]),
        }

    def provider_registry(self):
        rows = [self.record() for _ in range(20)]
        return rows + [row | {"street": "1 ELM ST"} for row in rows[:5]]

    def registry_files(self):
        files = ["", "\ufeff", "NPI\n1\n"]
        for _ in range(10):
            columns = self.random.sample([*REGISTRY_HEADERS, "other"], 10)
            buffer = io.StringIO()
            line_terminator = self.pick(["\n", "\r\n"])
            quoting = self.pick([csv.QUOTE_ALL, csv.QUOTE_MINIMAL])
            writer = csv.writer(buffer, lineterminator=line_terminator, quoting=quoting)
            writer.writerow(REGISTRY_HEADERS.get(name, name) for name in columns)
            for _ in range(self.pick([0, 3, 6])):
                record = self.record() | {"npi": self.pick([*NPIS[3:], ""])}
                fields = [record.get(name) for name in columns]
                variants = [
                    [fields],
                    [fields],
                    [fields] * 2,
                    [fields[1:]],
                    [[*fields, ""]],
                    [[], fields],
                ]
                writer.writerows(self.pick(variants))
            files.append(
                self.pick(["", "\ufeff"])
                + buffer.getvalue().rstrip(self.pick(["", "\r\n"]))
            )
        return [
            (n, "extract.csv", self.moment(0, 1), text) for n, text in enumerate(files)
        ]

    def run_csv_files(self):
        ids, rows = ["1", "1", "2", "-3", "007", "", " 1", "1.0", str(2**63)], []
        for run_id in range(4):
            member_lines = [
                f"{self.pick(ids)},{self.pick(NPIS)},ein,{self.pick(['', '01'])}"
                for _ in range(20 * run_id)
            ]
            member_lines += [
                '1,"a, ""b""",,""',
                '"2", ,x,"a\nb"',
                "1,2,3",
                "1,2,3,4,5",
                "",
                "1,5'7\",x,y",
            ][: 3 * run_id]
            rows.append(
                (
                    run_id,
                    "provider_references/provider_groups.csv",
                    "\n".join(["a,b,c,d", *member_lines, ""]),
                )
            )
            for code in ("0002M", "0002m", "K7/B2"):
                amounts = [
                    "1.500000",
                    "1.500000",
                    "-2",
                    "10",
                    "1e3",
                    "1.",
                    ".5",
                    "NaN",
                    "",
                ]
                rate_lines = [
                    f"{self.pick(ids)},{self.pick(amounts)},{code},CPT,, x,professional,"
                    + self.pick(["", "26,50", '"80', "a\r"])
                    for _ in range(15 * run_id)
                ]
                ending = self.pick(["", "\n", "\n\n"])
                content = (
                    "\n".join([",".join(RATE_ROW_SCHEMA.names), *rate_lines]) + ending
                )
                rows.append((run_id, f"in_network/in_network_{code}.csv", content))
        rows += [(0, "in_network/in_network_.csv", ""), (0, "notes.txt", "a\nb\n")]
        return [(n, *row) for n, row in enumerate(rows)]


TABLES = [
    "rate_files",
    "remote_payloads",
    "rate_documents",
    "provider_references",
    "in_network_items",
    "rate_rows",
    "group_members",
    "provider_registry",
    "registry_files",
    "run_csv_files",
]


def write_edge_case_tables(target_dir, sample_dir, seed=7, empty=False):
    """Write each edge-case table as Parquet, using the schema of the matching table in ``sample_dir``."""
    generator = _TableGenerator(seed)
    for name in TABLES:
        schema = pq.read_schema(f"{sample_dir}/{name}.parquet")
        rows = [
            row if isinstance(row, dict) else dict(zip(schema.names, row))
            for row in getattr(generator, name)()
        ]
        pq.write_table(
            pa.Table.from_pylist([] if empty else rows, schema),
            f"{target_dir}/{name}.parquet",
        )
    return target_dir
