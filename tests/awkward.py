"""A small edge-case dataset, skewed so that one hot key accounts for a third of each table.

All names, contact details and malformed records are synthetic.
"""

import csv
import io
import random
from datetime import datetime, timedelta

from casemart.sources.schemas import BOOLEAN, FLOAT, INTEGER, TEXT
from casemart.warehouse.layouts import LAYOUTS

STATUSES = ["Pending", "Verifikasi", "On Progress", "Selesai", "Ditolak"] * 4
STATUSES += ["SELESAI", "verifikasi", "Selesai ", "Dialihkan", "unknown", "", None]
TYPES = ["public", "private"] * 3 + ["PUBLIC", "private ", "all", "", None]
TEXTS = [
    "The road is full of holes",
    " the ROAD is full of holes ",
    "The road is full of deep holes",
    'They said "tomorrow", again',
    '"quoted" from the start',
    "two\nlines",
    "windows\r\nline end\r\n",
    "lone\rreturn",
    "• one\n\n• two\n",
    "back\\slash\\",
    '\\"',
    "# not a comment",
    "café 入口 🚧",
    "\tTabs and\u00a0other spaces\u00a0",
    "long " * 900,
    '""',
    ",",
    " ",
    "NA",
    "null",
    "",
    None,
]
ADDRESSES = [
    "Jl. Satu 1, 00111",
    "JL. SATU 1, 00111",
    "Jl. Dua 2, 00222",
    "Jl. Tiga 3, 100333",
]
ADDRESSES += [
    "Jl. Dua 2, 00222 ",
    "Jl. Dua 2, 00222\n",
    "Jl. Empat ٠٠١١١",
    "0111",
    "-",
    "",
    None,
]
PHONES = ["+628001", "628001", "0800-1", "08001 ", "08001\n", " 08001", "8e3"]
PHONES += [
    "9223372036854775807",
    "09223372036854775807",
    "09223372036854775808",
    "0" * 30 + "7",
]
PHONES += ["812.0", "0٨٠", "000", "", None]

# Date boundaries used by the jobs, plus a daylight saving transition.
BOUNDARY_DATES = [
    datetime(2024, 6, day) for day in (1, 16, 18, 19, 20, 20, 20, 21, 21, 22, 23)
]
BOUNDARY_DATES += [datetime(2024, 4, 17), datetime(2024, 5, 15), datetime(2024, 3, 10)]
OFFSETS = [timedelta(microseconds=n) for n in (0, 0, -1, 1, 1000, 123456)]
OFFSETS += [timedelta(hours=n) for n in (2.5, 18, 24, -48, -72)]


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    choice = rng.choice

    def random_timestamp() -> datetime:
        if rng.random() < 0.6:
            return choice(BOUNDARY_DATES) + choice(OFFSETS)
        return datetime(2024, 3, 1) + timedelta(minutes=rng.randrange(114 * 24 * 60))

    def make_audit_fields() -> dict:
        deleted_at = random_timestamp() if rng.random() < 0.1 else None
        return {
            "created_at": random_timestamp(),
            "updated_at": random_timestamp(),
            "deleted_at": deleted_at,
        }

    def skewed_choice(values: list):
        return values[0] if rng.random() < 1 / 3 else choice(values)

    def make_account(account_id: int) -> dict:
        local_phone = f"{choice(['0', ''])}800{rng.randrange(60)}"
        email = f"{choice(['', ' '])}{choice(['user', 'USER'])}{rng.randrange(60)}@mail.example"
        return {
            "id": account_id,
            "name": choice(TEXTS),
            "email": choice([email] * 6 + ["", " ", "8001", None]),
            "telephone_number": choice([local_phone, local_phone, choice(PHONES)]),
            "is_super_admin": choice([0, 1, 2, -1, None]),
            **make_audit_fields(),
        }

    def make_complaint(complaint_id: str) -> dict:
        return {
            "id": complaint_id,
            "user_id": skewed_choice([*range(1, 90), None, None]),
            "description": skewed_choice(
                TEXTS + [f"Matter number {n}" for n in range(30)]
            ),
            "address": skewed_choice(ADDRESSES),
            "type": choice(TYPES),
            "status": choice(STATUSES),
            "total_likes": choice([0, 0, 1, 5, 2**40, None]),
            **make_audit_fields(),
        }

    ids = [f"C-{name}" for name in ("hot", "a", "A", "b", "C-a")] + [
        "a",
        "b",
        "c-a",
        "",
        " C-a",
    ]
    ids += [f"{choice(['C-', 'C-', 'C-', ''])}k{i}" for i in range(230)]
    referenced_ids = [*ids, "C-gone", "hot", None, None, None]
    complaints = [make_complaint(complaint_id) for complaint_id in ids]
    process_steps = [
        {
            "id": i * 3 - 30,
            "complaint_id": skewed_choice(referenced_ids),
            "admin_id": skewed_choice([*range(1, 34), None, None]),
            "status": choice(STATUSES),
            "message": choice(TEXTS),
            **make_audit_fields(),
        }
        for i in range(1100)
    ]
    versions = [
        make_complaint(skewed_choice([*ids[:160], "C-purged", "hot"]))
        for _ in range(500)
    ]
    versions += [
        row | choice([{}, {}, {"type": choice(TYPES)}]) for row in complaints[150:230]
    ]
    changes = [
        row | {"change_id": n, "captured_at": random_timestamp()}
        for n, row in enumerate(versions)
    ]
    user_input_ids = [
        *referenced_ids,
        "C-",
        "c-hot",
        " C-hot ",
        "HOT",
        "  ",
        "C-k1 please",
    ]
    requests = [
        {
            "request_id": i,
            "id_complaint": skewed_choice(user_input_ids),
            "requested_at": random_timestamp(),
        }
        for i in range(300)
    ]
    category_names = [
        "Roads",
        "Roads",
        "roads",
        "",
        None,
        "unknown",
        "Fêtes, Fairs",
        "Unused",
    ]
    news = [
        {
            "id": i,
            "admin_id": skewed_choice([*range(1, 34), None]),
            "category_id": skewed_choice([*range(7), 99, None]),
            "title": choice(TEXTS),
            "total_likes": choice([0, 1, 1, 7, None]),
            **make_audit_fields(),
        }
        for i in range(90)
    ]
    tables = {
        "complaints": complaints,
        "complaint_processes": process_steps,
        "users": [make_account(i) for i in range(1, 81)],
        "admins": [make_account(i) for i in range(1, 31)],
        "news": news,
        "categories": [
            {"id": n, "name": name} for n, name in enumerate(category_names)
        ],
        "complaint_changes": changes + [skewed_choice(changes) for _ in range(150)],
        "reply_requests": requests + [skewed_choice(requests) for _ in range(90)],
        "staged_records": _generate_staged_records(rng),
    }
    for rows in tables.values():
        rng.shuffle(rows)
    return tables


VALID_VALUES = {
    INTEGER: ["0", "-0", "007", "-9223372036854775808", "9223372036854775807", ""],
    FLOAT: ["0", "-2.0", "13.25", ""],
    BOOLEAN: ["0", "1", ""],
    TEXT: TEXTS,
}
MALFORMED_VALUES = [
    "",
    " 1",
    "1\n",
    "+1",
    "1.",
    "1e3",
    "true",
    "2",
    "٣",
    "9223372036854775808",
]
MALFORMED_VALUES += [
    "2024-02-30 10:00:00.000",
    "2024-03-10 24:00:00.000",
    "2024-03-10 10:00:00",
]
MALFORMED_VALUES += ["2024-03-10 10:00:00.000001", "0000-01-01 10:00:00.000"]
MALFORMED_VALUES += ["2020-01-01 10:00:00.000"]


def _generate_staged_records(rng: random.Random) -> list[dict]:
    def make_csv_record(layout, day: str, inject_errors: bool) -> str:
        timestamps = [
            f"{day} {time}" for time in ("00:00:00.000", "02:30:00.120", "23:59:59.999")
        ]
        fields = [
            rng.choice(VALID_VALUES.get(f.dataType, timestamps))
            for f in layout.staged_schema
        ]
        for _ in range(rng.randrange(3) if inject_errors else 0):
            fields[rng.randrange(len(fields))] = rng.choice(MALFORMED_VALUES)
        buffer = io.StringIO()
        csv.writer(
            buffer, quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        ).writerow(fields)
        text = buffer.getvalue().removesuffix("\r\n")
        if inject_errors and rng.random() < 0.3:
            malformed_records = [
                text[:9],
                f"{text},",
                f'x"{text}',
                f'"a"b{text}',
                f"\n{text}",
                "",
            ]
            return rng.choice(malformed_records)
        return text

    records_by_path = {}
    for layout in LAYOUTS:
        for directory, suffix, day, n_rows, inject_errors in [
            ("2024-03-09", "", "2024-03-09", 6, False),
            ("2024-03-10", "", "2024-03-10", 6, False),
            ("2024-03-11", "", "2024-03-11", 6, False),
            ("2024-03-12", "_emptied", "2024-03-11", 0, False),
            ("2024-03-12", "_resent", "2024-03-10", 25, False),
            ("2024-03-13", "", "2024-03-09", 60, True),
        ]:
            path = f"{directory}/{layout.name}{suffix}_{day}.csv"
            records_by_path[path] = [
                make_csv_record(layout, day, inject_errors) for _ in range(n_rows)
            ]
    for path in [
        "notes.txt",
        "2024-03-09.csv",
        "users_2024-03-09/Users_2024-03-09.csv",
        "a/users_backup.csv",
        "a/users_2024-3-9.csv",
        "a/complaints_2024-02-30.csv",
        "a/newsletter_2024-03-08.csv.bak",
        "a/",
    ]:
        records_by_path[path] = ["1,2,3"]
    lines = [
        (path, line_index == 0, text)
        for path, rows in records_by_path.items()
        for line_index, text in enumerate(["header", *rows])
    ]
    return [
        {
            "record_id": record_id,
            "file_path": path,
            "is_header": is_header,
            "raw_text": text,
        }
        for record_id, (path, is_header, text) in enumerate(lines)
    ]
