"""Small input tables covering edge-case values.

All names, IDs and files are synthetic test data, and many are deliberately malformed.
"""

import csv
import io
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
from studytrail.schema import DATA_COLUMNS, EXPORT_HEADERS, TABLE_SCHEMAS
from tests.support import HEADER, arrow_table

NAMES = [
    *(
        None,
        "",
        " ",
        "　",
        "_",
        "N A",
        "None",
        "nan",
        "がくせい",
        "ガクセイ々",
        "a b",
        "a_b",
        "A B",
    ),
    *(
        "学生 甲",
        "学生　甲",
        " 学生\t\n甲 ",
        "学生甲",
        "学生＿甲",
        "学生 乙",
        "学生丙",
        "𠮷生丙",
        "ｚ生丙",
    ),
    *(
        "../../up",
        "a/b",
        ".hidden",
        "<b>&amp;",
        '"quoted", too',
        "x|y\\",
        "{field}",
        "長" * 300,
    ),
    *("nul\x00byte", "next\x85line", "100%", "\N{BYTE ORDER MARK}mark", "#hash"),
]
IDS = [
    None,
    "",
    "P1",
    " P00001",
    "P00001",
    "P0000116",
    "p00001",
    "Ｐ００００２",
    "000003",
    "𠮷" * 7,
    "../x",
]
FIELDS = [
    None,
    "",
    "algebra",
    "Algebra",
    "algebra ",
    "a.b`c",
    "法規,倫理",
    'R&D <i>|"x"',
    "{score}",
    "two\r\nlines",
]
DATES = [
    *(
        None,
        "",
        "不明",
        "2026/2/30",
        "2026/13/1",
        "2026/2/9 24:00",
        "2026-02-09 9:00",
        " 2026/2/9",
    ),
    *(
        "2026/2/9\n",
        "２０２６/2/9",
        "2026/2-9",
        "1677/12/31",
        "1678/1/1",
        "2261/12/31",
        "2262/1/1",
    ),
    *(
        "2024/2/29",
        "1969/12/31",
        "2026/02/09 9:05:01",
        "2026-2-9",
        "2026/9/6",
        "2026/002/9",
    ),
]
TIMES = [
    None,
    "",
    "午後",
    "24:00",
    "9:5",
    "9:05",
    "09:05:00",
    "9:35",
    "10:05:01",
    "0:00",
    "0:15",
    "23:59:59",
]
COUNTS = [
    *(
        None,
        "",
        " ",
        "0",
        "-0",
        "-1",
        "-0.5",
        "+4",
        " 10 ",
        "10.0",
        "1e1",
        "10.",
        ".5",
        "2.5",
        "7d",
    ),
    *(
        "NaN",
        "inf",
        "0x0A",
        "１０",
        "1,000",
        "\t10",
        "10\n",
        "1e9",
        "1e400",
        "1_0",
        "e",
        ".",
    ),
]
NOTES = [
    None,
    None,
    None,
    "",
    "a,b",
    'say "hi"',
    "one\ntwo",
    "cr\ronly",
    "back\\slash",
    "NA",
    "長" * 5000,
]
FOLDERS = ["20260209-0213", "20260216-0220", "0223", "予備 a=b%", "..", ""]

_MONDAY = date(2026, 2, 9)


def _record(rng: random.Random) -> dict:
    """Generate a session record in which each value has a 30% chance of being an edge case."""
    student = rng.randrange(30)
    day = _MONDAY + timedelta(days=rng.randrange(16))
    questions = rng.choice([5, 8, 10, 16])
    defaults = {
        "student_id": f"Q{student % 24:05}" + rng.choice(["", "", "16"]),
        "student_name": f"生徒 {student % 26}",
        "date_raw": f"{day.year}/{day.month}/{day.day}",
        "time_raw": f"{rng.choice([9, 10])}:{rng.choice(['00', '05', '30', '31'])}",
        "field": rng.choice(["algebra", "biology", "法規,倫理"]),
        "questions": str(questions),
        "correct": str(rng.randint(0, questions)),
        "note": None,
    }
    edge_cases = dict(
        zip(DATA_COLUMNS, (IDS, NAMES, DATES, TIMES, FIELDS, COUNTS, COUNTS, NOTES))
    )
    return {
        name: rng.choice(edge_cases[name]) if rng.random() < 0.3 else defaults[name]
        for name in edge_cases
    }


def _generate_records(rng: random.Random, count: int, seen: list[dict]) -> list[dict]:
    """Generate new records mixed with exact and near duplicates, appending each to `seen`."""
    records = []
    for _ in range(count):
        record = _record(rng)
        if seen and rng.random() < 0.3:
            changed_columns = rng.sample(DATA_COLUMNS, rng.choice([0, 0, 1]))
            record = {
                **rng.choice(seen),
                **{name: record[name] for name in changed_columns},
            }
            if record["questions"] == "10":
                record["questions"] = rng.choice(["10", "10.0", "1e1"])
        seen.append(record)
        records.append(record)
    return records


def _generate_sessions(rng: random.Random, seen: list[dict]) -> list[dict]:
    rows = [
        {
            "upload_id": upload_id,
            "line_no": line_no,
            "period_folder": FOLDERS[upload_id % 6],
            **record,
        }
        for upload_id in range(1, 61)
        for line_no, record in enumerate(
            _generate_records(rng, rng.choice([1, 2, 3, 60, 150]), seen), 1
        )
    ]
    return rng.sample(rows, len(rows)) + rng.sample(rows, 100)


def _csv_bytes(
    rng: random.Random, records: list[dict], with_schema_drift: bool
) -> bytes:
    columns = [(EXPORT_HEADERS[name], name) for name in DATA_COLUMNS]
    if with_schema_drift:
        columns = rng.sample(columns, rng.choice([7, 8, 8]))
        columns += rng.sample(
            [("端末", "time_raw"), ("端末", "field"), ("氏名", "note"), ("", "")], 2
        )
    else:
        rng.shuffle(columns)
    buffer = io.StringIO()
    writer = csv.writer(buffer, quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]))
    writer.writerow([header for header, _ in columns])
    writer.writerows([record.get(name) for _, name in columns] for record in records)
    return buffer.getvalue().encode(
        rng.choice(["utf-8", "utf-8", "utf-8-sig", "cp932"]), "replace"
    )


def _generate_export_files(rng: random.Random, seen: list[dict]) -> list[tuple]:
    valid_line = "P00001,学生 甲,2026/2/9,9:00,algebra,10,9"
    contents = [
        b"",
        b"\xef\xbb\xbf",
        b"\r\n\n",
        b"\x81",
        HEADER.encode(),
        f'{HEADER}\n{valid_line}\nP2,"never closed'.encode(),
        f"{HEADER}\n{valid_line}\n{valid_line},\n".encode(),
        f'\n{HEADER}\n\n{valid_line}\r\nP2,short\n \n""\n,,\nP3,a"b,"c"d,cr\rinside\r'.encode(),
        "氏名|分野\nonly one column\n".encode(),
    ]
    for _ in range(50):
        records = _generate_records(rng, rng.choice([1, 3, 40, 80]), seen)
        contents += [
            _csv_bytes(rng, records, rng.random() < 0.4)
            for _ in range(rng.choice([1, 2]))
        ]
    contents += rng.sample(contents, 10)
    dir_templates = [
        "{}/",
        "{}/",
        "{}/",
        "{}/",
        "{}/student_data/",
        "{}/student_data/old/",
        "{}/コピー/",
        "",
    ]
    filename_templates = ["a_学習記録_フィルター済み_{}.csv"] * 4 + [
        *(
            "学習記録_フィルター済み_{} のコピー.csv",
            "_log {}.csv",
            "log+{}.csv",
            "{}.CSV",
            "{}.txt",
        ),
    ]
    return [
        (
            rng.choice(dir_templates).format(rng.choice(FOLDERS))
            + rng.choice(filename_templates).format(index),
            datetime(2026, 2, rng.randint(9, 12)),
            content,
        )
        for index, content in enumerate(contents)
    ]


def _generate_daily_records(rng: random.Random) -> list[tuple]:
    rows = []
    for record in _generate_records(rng, 2500, []):
        day = _MONDAY + timedelta(
            days=rng.choice([*range(-100, -63), *range(-56, -49), 0, 3])
        )
        questions = rng.choice([None, 0, 0, -3, 1, 8, 10, 10, 16, 16, 80])
        correct = rng.choice(
            [None, -1, 23, *[rng.randint(0, max(questions or 0, 0))] * 20]
        )
        day = None if rng.random() < 0.05 else day
        rows.append(
            (
                record["student_id"],
                record["student_name"],
                day,
                record["field"],
                questions,
                correct,
            )
        )
    rows += [
        (None, "no field", _MONDAY, None, 10, 7),
        ("P9", "no questions", _MONDAY, "unused", 0, 0),
    ]
    return rows + rng.sample(rows, 80)


def write_tables(folder: Path, tables: dict[str, list]) -> str:
    """Write all input tables as Parquet. Any missing from `tables` are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            arrow_table(schema, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def write_empty_tables(folder: Path) -> str:
    return write_tables(folder, {})
