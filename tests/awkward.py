"""Edge-case test tables. All data here, including the malformed lines, is synthetic."""

from datetime import date, datetime, timedelta, timezone
from random import Random

from stocktally.schemas import FIELDS
from tests.support import HEADER_LINE, make_count_line, make_raw_count, stock_count

BLANKS = [
    None,
    "",
    " ",
    "\t",
    "NULL",
    " null ",
    "Null",
    "N/A",
    "#N/A N/A",
    "-1.#IND",
    "\u00a0",
]
IDS = [
    "0",
    "2",
    "3",
    "4",
    "007",
    "0" * 40 + "1",
    "9" * 30,
    "+1",
    "-1",
    " 1 ",
    "1\n",
    "1.0",
    "A-1",
    "１",
    "1 0",
    "9223372036854775807",
    "9223372036854775808",
    *BLANKS,
]
NUMBERS = [
    "0",
    "-0",
    "1,5",
    "1.234,56",
    ".5",
    "8.",
    ".",
    "-",
    "+3",
    "-5",
    "5-",
    "1-2",
    "0.0009",
    "0.001",
    "0.009",
    "-0.009",
    "12.34567891",
    "999999999.999",
    "999999999.9999999",
    "1000000000",
    "-1000000000",
    "0" * 60 + "7",
    "9" * 60,
    "0." + "9" * 60,
    "1E3",
    "2e-2",
    "-1.5E-3",
    "1E+99",
    "0E99",
    "1E100",
    "E5",
    "1" + "0" * 50 + "e-50",
    "1e",
    "9.99e8",
    "R$ 12.50",
    "10 UN",
    " 4 ",
    "\t4",
    "4\n",
    "1.2.3",
    "..5",
    "５",
    "abc",
    "Infinity",
    *BLANKS,
]
DATES = [
    "2024-01-31",
    "2024/01/31",
    "2024/01-31",
    "2023-02-29",
    "1900-02-29",
    "2024-1-5",
    "31/12/2024",
    "0000-01-01",
    "0001-01-01",
    "1582-10-10",
    "9999-12-31",
    "2024-13-01",
    "2024-01-31 10:30:00",
    "2024-01-31T00:00",
    " 2024-01-31",
    "2024-01-31\n",
    "d2024-02-20",
    "2024-01-3 1",
    "20240131",
    *BLANKS,
]
TEXTS = [
    'say "hi"',
    '"',
    '""',
    "a;b",
    "back\\slash\\",
    '\\"',
    "line\nfeed",
    "carriage\rreturn",
    "both\r\nends",
    "#hash",
    " padded ",
    "x" * 99 + " y",
    "📦" * 301,
    "açúcar",
    "e\u0301",
    "\ufeffmark",
    "%s",
    "word " * 2000,
    *BLANKS,
]
CODES = [
    "OLD-1",
    "old-1",
    "OLD-2",
    " OLD-1",
    "OLD-9",
    "Ç",
    "📦",
    "～",
    "C" * 100,
    "C" * 101,
    "",
]
LOTS = [None, None, None, "", " ", "L1", "l1", "L2", "GERAL", "geral"]
FLAGS = ["F", "F", "F", "F", "T", "T", "t", "", None]
COSTS = [None, 0, 0, -3, "0.000001", "0.004", 1, 2, "2.5", "12.5", "999999999.999999"]
FILE_NAMES = [
    "a.csv",
    "B.csv",
    "with space+plus.csv",
    "100%;[x]*.csv",
    "ç📦.csv",
    "_hidden",
    "sub/folder.csv",
    "",
]
START_TIME = datetime(2025, 1, 29, 23, 30, tzinfo=timezone.utc)


def build_edge_case_tables() -> dict[str, list]:
    choice = Random(5).choice

    def random_variant() -> tuple[int, int]:
        return choice(
            [
                (1, 10),
                (1, 10),
                (1, 11),
                (2, 10),
                (2, 2),
                (3, 3),
                (0, 0),
                (-1, -1),
                (7, 7),
                (4, 2**63 - 100),
            ]
        )

    def random_dirty_variant() -> tuple:
        return choice(
            [
                random_variant(),
                random_variant(),
                random_variant(),
                (None, 10),
                (1, None),
                (99, 99),
            ]
        )

    def random_barcode() -> int | None:
        return choice([None, None, 0, 1, 2, 3, 4, 7, 10, -1, 2**63 - 1])

    def random_price_policy() -> tuple:
        small_costs = [*COSTS[:-1], "0.0000001"]
        large_costs = [*COSTS, 1000000000, "9" * 24]
        return (
            *random_variant(),
            choice([1, 1, 2, 3, 9]),
            choice(COSTS),
            choice(small_costs),
            choice([*COSTS, 1000000000]),
            choice(large_costs),
        )

    def random_stock_count() -> dict:
        return stock_count(
            choice([1, 2, 3, 5, 9, 65535, 65537, -4, 2**40]),
            **dict(
                zip(
                    ["product_id", "variant_id"],
                    choice([random_variant(), random_variant(), (98, 98)]),
                )
            ),
            sheet_id=choice([-2, 1, 1, 5, 900]),
            company_id=choice([1, 1, 2, 9]),
            location_id=choice([1, 1, 2, 9]),
            count_date=choice(
                [
                    date(2024, 2, 29),
                    date(2023, 12, 1),
                    date(2023, 12, 2),
                    date(1999, 10, 3),
                ]
            ),
            lot_id=choice([*LOTS, "📦" * 30, 'a";\r\nb']),
            processed_flag=choice(["F", "F", "T", "f", ""]),
            quantity=choice([None, 0, -2, 1, "0.001", "7.125", "999999999.999"]),
            unit_cost=choice(COSTS),
            count_description=choice(TEXTS),
        )

    def random_stock_balance() -> tuple:
        movement_date = choice(
            [None, date(2020, 1, 1), date(2024, 2, 29), date(2030, 1, 1)]
        )
        return (
            *random_dirty_variant(),
            choice([1, 2, 9, None]),
            choice([1, 2, 0, None]),
            movement_date,
        )

    other_variants = [
        ids for ids in (random_variant() for _ in range(16)) if ids != (1, 10)
    ]
    names = [
        "Rice  White 1kg",
        "RICE WHITE 1KG ",
        "Rice White 1kg.",
        "ab",
        "",
        "abab",
        "ababab",
        "📦📦📦",
        "Água 5L",
    ]
    return {
        "raw_counts": _generate_raw_counts(choice),
        "file_lines": _generate_file_lines(choice),
        "stock_counts": [random_stock_count() for _ in range(300)]
        + [stock_count()] * 40,
        "products": [
            (choice([0, 1, 2, 3, 5, 6, 8, 9, 2000]), name) for name in names * 2
        ]
        + list(enumerate(names, 20)),
        "product_variants": [(1, 10, "Blue", 1, 1, "RICE", "F", "F")] * 2
        + [
            (
                *ids,
                choice(TEXTS),
                random_barcode(),
                random_barcode(),
                choice(TEXTS),
                choice(FLAGS),
                choice(FLAGS),
            )
            for ids in other_variants
        ],
        "box_barcodes": [
            (*random_dirty_variant(), random_barcode()) for _ in range(12)
        ],
        "product_lots": [(choice(LOTS), *random_dirty_variant()) for _ in range(25)],
        "price_policies": [random_price_policy() for _ in range(30)],
        "product_crosswalk": [
            (code, choice([code, code, "A", None]), *random_dirty_variant())
            for code in [*CODES, None] * 3
        ],
        "stock_balances": [random_stock_balance() for _ in range(80)],
        "companies": [(1, 'A;"B"'), (1, "A again"), (2, None), (3, ""), (3, "")],
        "stock_locations": [
            (1, 1, " x"),
            (1, 2, None),
            (2, None, "y"),
            (2, 1, "y"),
            (3, 0, ""),
            (4, 77, "z"),
            (7, 3, ""),
        ],
        "selling_prices": [
            (
                *random_price_policy()[:3],
                choice([None, -1, 0, 1, 4, 20, "9999999999999.99"]),
            )
            for _ in range(40)
        ],
        "supplier_register": [
            (choice(range(5)), choice(TEXTS), choice(FLAGS)) for _ in range(8)
        ]
        + [(6, None, "T")],
        "product_suppliers": [
            (choice([None, *range(10)]), choice([None, *range(7)])) for _ in range(30)
        ],
    }


def _generate_edge_case_fields(choice) -> list[dict]:
    """Generate field overrides for a valid row: each edge-case value on its own, then combinations of several."""
    values_by_field = {
        "key_mode": ["cpd", " CPD\t", "CPE", "CBA", "CCO", "XXX", *BLANKS],
        "description": TEXTS,
        "date_text": DATES,
        "lot_text": [*LOTS, "L" * 30, "L" * 31, *BLANKS],
        **dict.fromkeys(
            ["product_code", "variant_code", "company_text", "location_text"], IDS
        ),
        **dict.fromkeys(["quantity_text", "cost_text"], NUMBERS),
    }
    product_keys = [
        *({"key_mode": "CPE", "external_code": code} for code in IDS),
        *({"key_mode": "CBA", "barcode_text": code} for code in IDS),
        *(
            {"key_mode": "CCO", "product_code": code, "variant_code": variant_code}
            for code in CODES
            for variant_code in (code, "A")
        ),
        *({"product_code": code, "variant_code": code} for code in "0235678" * 3),
    ]
    rows = [
        {field: value} for field, values in values_by_field.items() for value in values
    ]
    for key in product_keys * 3:
        site = {"company_text": choice("123"), "location_text": "2"}
        rows.append(
            key
            | site
            | {
                "cost_text": choice([None, "0", "-3", "6"]),
                "lot_text": choice([*LOTS[:7], "L" * 31]),
            }
        )
    for _ in range(150):
        rows.append(
            {
                field: choice(values_by_field[field])
                for field in (choice(list(values_by_field)) for _ in range(3))
            }
        )
    return rows


def _generate_raw_counts(choice) -> list[dict]:
    delays = [timedelta(days) for days in (0, 1, 9, -25000)] + [
        timedelta(days=2, microseconds=1)
    ]
    rows = [
        row
        | {"file_name": choice(FILE_NAMES), "received_at": START_TIME + choice(delays)}
        for row in _generate_edge_case_fields(choice)
    ]
    lot_row = {"lot_text": "1"}
    empty_lot_row = {"lot_text": ""}
    shifted_row = {"description": "1"}
    rows_by_file = {
        "first": [lot_row, lot_row, empty_lot_row],
        "resent": [empty_lot_row, lot_row, lot_row],
        "other repeats": [lot_row, empty_lot_row, empty_lot_row],
        "null for empty": [lot_row, lot_row, {}],
        "shifted": [shifted_row, shifted_row, empty_lot_row],
    }
    rows += [
        row | {"file_name": name}
        for name, file_rows in rows_by_file.items()
        for row in file_rows
    ]
    return [make_raw_count((index - 50) ** 5, **row) for index, row in enumerate(rows)][
        ::-1
    ]


def _generate_file_lines(choice) -> list[tuple]:
    valid_line = make_count_line()
    headers = [
        HEADER_LINE,
        f"\ufeff{HEADER_LINE}\r",
        ' empresa ;"LOTE"',
        ";".join(reversed(HEADER_LINE.split(";"))),
        "",
        "Lote;Lote",
        '"Lote;Empresa',
        "Quantidade",
    ]
    data_lines = [
        make_count_line(**row).replace("\n", "")
        for row in _generate_edge_case_fields(choice)[::3]
    ] + 8 * [
        "",
        "\r",
        "\r\r",
        " ",
        valid_line + "\r",
        valid_line + ";",
        ";" * (len(FIELDS) - 1),
        "1;NULL",
        '"a""b";""',
        "7",
        HEADER_LINE,
        f"\ufeff{valid_line}",
        make_count_line(description='"a;b"'),
        make_count_line(description='"a"b'),
        make_count_line(description=' "a"'),
        make_count_line(cost_text='"open'),
        make_count_line(description='"' + 'a""' * 9000 + '"'),
    ]
    codes = [
        "'OLD-1'",
        "'OLD-2'",
        "'NEW'",
        "'a,b'",
        "'it''s'",
        "''",
        "",
        "bare",
        "'a'b'",
    ]
    codes += [f"'{'📦' * 100}'", f"'{'C' * 101}'"]
    ids = ["1", "1", "10", "10", "007", "", "9" * 18, "9" * 19, "-1", " 1"]
    flags = ["'T'"] * 8 + ["'J'", "'D'", "'F'", "'t'", "", "T", "'T'\r", "'T',"]
    lines = [
        *(
            ("counts", name, header)
            for name, header in zip(FILE_NAMES, headers, strict=True)
        ),
        *(("counts", choice(FILE_NAMES), line) for line in data_lines),
        ("counts", "only header.csv", HEADER_LINE),
        *(
            (
                "legacy_products",
                "a.csv",
                f"{choice(codes)},{choice(ids)},{choice(ids)},{choice(flags)}",
            )
            for _ in range(200)
        ),
        *(
            (
                "legacy_parties",
                "a.csv",
                f"{choice(codes)},{choice(ids)},{choice(flags)}",
            )
            for _ in range(150)
        ),
        *(
            (folder, "b.csv", line)
            for folder in ("legacy_products", "legacy_parties")
            for line in ("", ",,", ",,,")
        ),
    ]
    return [(index * 3 - 20, *line) for index, line in enumerate(lines)][::-1]
