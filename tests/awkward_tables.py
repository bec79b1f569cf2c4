"""Copies of the smallest test tables with skewed keys and edge-case values. All injected anomalies are synthetic."""

import math
import random
from datetime import timedelta

import pyarrow as pa
import pyarrow.parquet as pq

EDGE_CASE_NUMBERS = [None, math.nan, math.inf, -math.inf, 0.0, -0.0, -250.0]
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "N/A",
    "it's",
    'a "b", c',
    "back\\slash",
    "${spark.master}",
    "two\nlines",
    "é",
    "é",
    "😀",
    "￮",
]
EDGE_CASE_DATES = [
    None,
    "",
    "2019",
    "2019-02-30",
    "2019-1-5",
    "13/01/2019",
    "0000-01-01",
    "1900-01-01",
    "2019-06-01\n",
    "2019-06-01 10:00",
    "2019-06-01 24:00:00",
    "2019-03-10 02:30:00",
    "2019-11-03T01:30:00-03:30",
    "2019-12-31T23:59:59.9999999Z",
]
SKEWED_VALUES = {
    "listing_key": "HOT",
    "member_key": "BROKER",
    "borrower_region": "Ardomark",
    "listing_creation_date": "2020-01-06 00:00:00",
    "estimated_loss": 0.25,
}
LONG_FIELD = '"' + 'long "" note ' * 5000 + '"'
EDGE_CASE_LINES = [
    "",
    " ",
    ",",
    '"',
    '""',
    'a"b,"c""d"e',
    "," * 39,
    "," * 40,
    LONG_FIELD,
    'x,"cut ""',
]
EDGE_CASE_FILES = [
    b"",
    b"\r\n\r\n",
    b"loan_status",
    b"\nloan_status,loan_status,loan_original_amount,lp_net_principal_loss\r\n"
    + b"Defaulted,x,1e3, 250 \r\n\r\nCompleted,y,5",
    b'occupation,lp_notes,Extra Status\ncaf\xe9,"one\r\ntwo",\x85\na,b,c,d\nshort\nx,"never closed\nlost,too\n',
]


def write_edge_case_tables(source_dir, target_dir):
    rng = random.Random(7)

    def rewrite_table(name, transform):
        table = pq.read_table(f"{source_dir}/{name}.parquet")
        rows = transform(table.to_pylist(), table.schema)
        rng.shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema),
            f"{target_dir}/{name}.parquet",
            row_group_size=200,
        )

    def corrupt_loans(rows, schema):
        for row in rows:
            row.update(
                {
                    name: value
                    for name, value in SKEWED_VALUES.items()
                    if rng.random() < 1 / 3
                }
            )
            for column in schema:
                if (
                    column.name in ("row_id", "update_id", "sent_at")
                    or rng.random() > 0.04
                ):
                    continue
                is_date = column.name.endswith("_date")
                values_by_type = {
                    "double": EDGE_CASE_NUMBERS,
                    "string": EDGE_CASE_DATES if is_date else EDGE_CASE_TEXTS,
                }
                row[column.name] = rng.choice(
                    values_by_type.get(str(column.type), [None])
                )
        return rows

    def corrupt_feed(rows, schema):
        updates = corrupt_loans(
            list({row["update_id"]: row for row in rows}.values()), schema
        )
        return updates + updates[::7] + updates[:1] * 50

    def add_lines(rows, _):
        base_id = max(row["line_id"] for row in rows) + 10
        texts = [rows[0]["line_text"], *EDGE_CASE_LINES]
        extra_lines = [
            (base_id + line_no, "odd/näme.csv", line_no, text)
            for line_no, text in enumerate(texts, start=1)
        ]
        return rows + [
            dict(zip(rows[0], line))
            for line in [*extra_lines, (base_id + 100, "header only", 1, texts[0])]
        ]

    def add_files(rows, _):
        extra_files = [
            {"file_id": -n, "file_name": "odd.csv", "file_bytes": data}
            for n, data in enumerate(EDGE_CASE_FILES, 1)
        ]
        return rows + extra_files

    def add_revisions(rows, _):
        return rows + [
            row
            | {
                "release_id": -row["release_id"],
                "published_at": row["published_at"] + timedelta(n % 2 * 200),
            }
            for n, row in enumerate(rows[::9])
        ]

    rewrite_table("loan_book", corrupt_loans)
    rewrite_table("loan_updates", corrupt_feed)
    rewrite_table("export_lines", add_lines)
    rewrite_table("legacy_files", add_files)
    rewrite_table("region_economy", add_revisions)
