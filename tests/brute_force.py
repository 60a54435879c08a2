"""Plain Python reference implementations of the export jobs, independent and written for clarity."""

import re
from collections import Counter, defaultdict
from dataclasses import dataclass, field
from datetime import date, datetime
from functools import cache

import pyarrow.parquet as pq

COLUMNS = ("学籍番号", "氏名", "日付", "時刻", "分野", "問題数", "正答数", "備考")
ID, NAME, DATE, TIME, FIELD, QUESTIONS, CORRECT, NOTE = range(8)
MISSING_MARKERS = {
    *(
        "",
        "NA",
        "N/A",
        "n/a",
        "#N/A",
        "#NA",
        "<NA>",
        "NULL",
        "null",
        "NaN",
        "nan",
        "None",
    ),
    *("-NaN", "-nan", "#N/A N/A", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN"),
}


def parse_csv(text: str) -> list[list[str]] | None:
    """Parse CSV text character by character. Return None if a quote is unterminated."""
    records = []
    cells = []
    cell = ""
    in_quotes = False
    at_cell_start = True
    pos = 0
    while pos < len(text):
        character, pos = text[pos], pos + 1
        if in_quotes and character == '"' and text[pos : pos + 1] == '"':
            cell, pos = cell + '"', pos + 1
        elif character == '"' and (in_quotes or at_cell_start):
            in_quotes, at_cell_start = not in_quotes, False
        elif not in_quotes and character == ",":
            cells = [*cells, cell]
            cell = ""
            at_cell_start = True
        elif not in_quotes and character == "\n":
            records += [[*cells, cell]] if cells or not at_cell_start else []
            cells, cell, at_cell_start = [], "", True
        elif in_quotes or text[pos - 1 : pos + 1] != "\r\n":
            cell, at_cell_start = cell + character, False
    return (
        None
        if in_quotes
        else records + ([[*cells, cell]] if cells or not at_cell_start else [])
    )


def number(text):
    is_numeric = text is not None and re.fullmatch(
        r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *", text, re.A
    )
    return float(text) if is_numeric and abs(float(text)) < 1e9 else None


def day(text, slashes_only=False):
    time_pattern = r"( ([01]?\d|2[0-3]):[0-5]\d(:[0-5]\d)?)?"
    patterns = [r"(\d{4})/(\d\d?)/(\d\d?)"]
    for pattern in (
        patterns
        if slashes_only
        else [patterns[0] + time_pattern, r"(\d{4})-(\d\d?)-(\d\d?)"]
    ):
        if (match := re.fullmatch(pattern, text or "", re.A)) and 1678 <= int(
            match[1]
        ) <= 2261:
            try:
                return date(*map(int, match.groups()[:3]))
            except ValueError:
                return None
    return None


def tidy(name):
    return name and " ".join(name.split())


def solid(name):
    return name and "".join(name.split())


def bare(name):
    return name and solid(name).replace("_", "").replace("＿", "")


def bare_name_of(record):
    return bare(record[NAME])


def most_frequent(values):
    counts = Counter(value for value in values if value is not None)
    return min(counts, key=lambda value: (-counts[value], value), default=None)


def group_by(items, key):
    """Group items by key, dropping those whose key is or contains None."""
    groups = defaultdict(list)
    for item in items:
        group_key = key(item)
        if None not in (group_key if isinstance(group_key, tuple) else (group_key,)):
            groups[group_key].append(item)
    return groups


def sum_counts(records):
    return tuple(
        sum(int(number(record[index]) or 0) for record in records)
        for index in (QUESTIONS, CORRECT)
    )


def accuracy_pct(records):
    questions, correct = sum_counts(records)
    return correct / questions * 100 if questions > 0 else 0.0


def round_to_tenth(value):
    return round(value * 10) / 10


def content(record):
    counts = [
        text if number(text) is None else number(text)
        for text in record[QUESTIONS:NOTE]
    ]
    return (*record[:QUESTIONS], *counts, *record[NOTE:])


def once(records):
    return list({content(record): record for record in records}.values())


@dataclass
class ParsedExport:
    """A parsed export file. Each record holds the eight standard cells and a set of extra cells."""

    path: str
    modified_at: datetime
    data: bytes
    encoding: str | None = None
    defect: str | None = None
    header: list[str] | None = None
    records: list[tuple] = field(default_factory=list)

    def __post_init__(self):
        *self.folders, self.name = self.path.split("/")
        self.period = self.folders[0] if self.folders else None
        for encoding, codec in (("windows-31j", "cp932"), ("utf-8", "utf-8-sig")):
            try:
                text = self.data.decode(codec)
            except UnicodeDecodeError:
                continue
            if codec != "cp932" or not set(text) & set(
                b"\x80\xa0\xfd\xfe\xff".decode(codec)
            ):
                rows, self.encoding = parse_csv(text), encoding
        if self.encoding is None:
            self.defect = "undecodable"
        elif rows == []:
            self.defect = "empty"
        elif rows is None or any(len(row) > len(rows[0]) for row in rows):
            self.defect = "malformed"
        else:
            self.header = rows[0]
            self.records = [self._bind(row) for row in rows[1:]]

    def _bind(self, row):
        column_keys = [
            (name, self.header[:index].count(name))
            for index, name in enumerate(self.header)
        ]
        cells = {
            key: cell
            for key, cell in zip(column_keys, row)
            if cell not in MISSING_MARKERS
        }
        return (
            *[cells.pop((name, 0), None) for name in COLUMNS],
            frozenset(cells.items()),
        )

    def complete(self):
        return {"氏名", "分野"} <= set(self.header or ())

    def picked_by(self, job):
        is_top_level = len(self.folders) == 1
        return {
            "by_id": True,
            "organize": is_top_level,
            "by_name": is_top_level and "学習記録_フィルター済み_" in self.name,
            "summarize": (is_top_level and "コピー" not in self.name)
            or self.folders[1:] == ["student_data"],
        }[job]

    def used_by(self, job):
        readable = self.defect is None and (job == "by_id" or self.encoding == "utf-8")
        return (
            self.picked_by(job) and readable and (job != "summarize" or self.complete())
        )


class Exports:
    """The exports in a data directory, with one method per query that yields its expected rows."""

    def __init__(self, data_dir):
        self.data_dir = data_dir
        self.files = [
            ParsedExport(*row)
            for row in self._table("export_files")
            if row[0].endswith(".csv")
        ]
        self.readable = [file for file in self.files if file.defect is None]
        self.excluded = {name for name, _ in self._table("excluded_students")} - {None}

    def _table(self, name):
        return [
            tuple(row.values())
            for row in pq.read_table(f"{self.data_dir}/{name}.parquet").to_pylist()
        ]

    def _runs(self, job):
        by_period = group_by(
            [file for file in self.files if file.used_by(job)], lambda file: file.period
        )
        return {
            period: [r for file in files for r in file.records]
            for period, files in by_period.items()
        }

    def _numbered(self):
        for file in sorted(self.readable, key=lambda file: file.path):
            for record_no, record in enumerate(file.records, 1):
                yield file.path, record_no, record

    def _students(self, records):
        students = group_by(records, lambda record: tidy(record[NAME]))
        return {
            name: student_records
            for name, student_records in students.items()
            if name not in self.excluded
        }

    def export_file_manifest(self):
        for file in self.files:
            status = file.defect or ("ok" if file.complete() else "missing_columns")
            layout = (
                (None, None)
                if file.defect
                else ("|".join(file.header), len(file.records))
            )
            yield file.path, len(file.data), file.encoding, file.data[
                :3
            ] == b"\xef\xbb\xbf", status, *layout

    def read_export_tree(self):
        for path, record_no, (*cells, extra_cells) in self._numbered():
            extra = "|".join(
                sorted(f"{name}={value}" for (name, _), value in extra_cells)
            )
            yield path, record_no, *cells, extra or None

    def export_bad_values(self):
        checks = {
            "date_raw": (DATE, day),
            "questions": (QUESTIONS, number),
            "correct": (CORRECT, number),
        }
        for path, record_no, record in self._numbered():
            for name, (index, parse) in checks.items():
                if record[index] is not None and parse(record[index]) is None:
                    yield path, record_no, name, record[index]

    def export_header_drift(self):
        for header, files in group_by(
            self.readable, lambda file: "|".join(file.header)
        ).items():
            columns, modified_times = files[0].header, [
                file.modified_at for file in files
            ]
            missing = "|".join(name for name in COLUMNS[:7] if name not in columns)
            added = "|".join(name for name in columns if name not in COLUMNS[:7])
            record_count = sum(len(file.records) for file in files)
            yield header, len(files), record_count, min(modified_times), max(
                modified_times
            ), missing, added

    def export_coverage_by_job(self):
        for period, files in group_by(self.files, lambda file: file.period).items():
            for job in ("by_id", "organize", "by_name", "summarize"):
                used_counts = [len(file.records) for file in files if file.used_by(job)]
                missed_count = sum(len(file.records) for file in files) - sum(
                    used_counts
                )
                yield period, job, sum(file.picked_by(job) for file in files), len(
                    used_counts
                ), sum(used_counts), missed_count

    def duplicate_export_files(self):
        non_empty_files = [file for file in self.readable if file.records]
        for duplicate_group in group_by(
            non_empty_files, lambda file: frozenset(Counter(file.records).items())
        ).values():
            original, *duplicates = sorted(
                duplicate_group, key=lambda file: (file.modified_at, file.path)
            )
            for file in duplicates:
                same_bytes = file.data == original.data
                yield file.path, original.path, len(
                    file.records
                ), same_bytes, "コピー" in file.name

    def student_file_drift(self):
        used_files = [
            file for file in self.files if file.used_by("summarize") and file.records
        ]
        for period, files in group_by(used_files, lambda file: file.period).items():
            export_records, student_records = (
                {
                    content(r)
                    for file in files
                    if len(file.folders) == depth
                    for r in file.records
                }
                for depth in (1, 2)
            )
            exports_without_id = {record[1:] for record in export_records}
            rewritten_count = sum(
                record[1:] in exports_without_id
                for record in student_records - export_records
            )
            yield period, len(student_records), rewritten_count, len(
                student_records - export_records
            ) - rewritten_count

    def stream_export_ingest(self):
        for file in self.files:
            yield file.path, file.defect or "loaded", len(file.records), *sum_counts(
                file.records
            )

    def append_new_sessions(self):
        seen = {content(row[3:]) for row in self._table("practice_sessions")}
        for path, record_no, record in self._numbered():
            if content(record[:8]) not in seen:
                seen.add(content(record[:8]))
                yield path, record_no, *record[:8]

    def integrate_by_name(self):
        for period, records in self._runs("by_name").items():
            for name, student_records in group_by(
                records, lambda record: bare(record[NAME])
            ).items():
                student_id = most_frequent(record[ID] for record in student_records)
                for key, group in group_by(
                    student_records, lambda record: (day(record[DATE]), record[FIELD])
                ).items():
                    questions, correct = sum_counts(group)
                    accuracy = (
                        round_to_tenth(correct / questions * 100) if questions else None
                    )
                    yield period, student_id, name, *key, questions, correct, accuracy

    def integrate_by_id(self):
        records = [record for _, _, record in self._numbered()]
        for short_id, student_records in group_by(
            records, lambda record: record[ID] and record[ID][:6]
        ).items():
            names = [solid(record[NAME]) for record in student_records]
            name = most_frequent(
                [n for n in names if re.search("[一-龯]", n or "")] or names
            )
            for key, group in group_by(
                student_records, lambda record: (day(record[DATE]), record[FIELD])
            ).items():
                questions, correct = sum_counts(group)
                yield short_id, name, *key, questions, correct, questions and round(
                    correct / questions * 100
                )

    def split_records(self):
        """Return the records expected in the per-student files, grouped by period."""
        records_by_period = defaultdict(list)
        for period, records in self._runs("organize").items():
            for student_records in group_by(
                once(records), lambda record: record[NAME]
            ).values():
                if (
                    student_id := most_frequent(
                        record[ID] for record in student_records
                    )
                ) is not None:
                    records_by_period[period] += [
                        (student_id, *record[1:]) for record in student_records
                    ]
        return records_by_period

    def organize_by_student(self):
        for period, records in self.split_records().items():
            for student_id, student_records in group_by(
                records, lambda record: record[ID]
            ).items():
                name_prefix = re.sub(
                    "[ 　]", "_", min(record[NAME] for record in student_records)
                )
                file_key = f"{name_prefix}_{student_id.replace(' ', '')}"
                for key, group in group_by(
                    student_records, lambda record: (record[NAME], record[FIELD])
                ).items():
                    yield period, student_id, *key, *sum_counts(group), file_key

    def summarize_cohort(self):
        for period, records in self._runs("summarize").items():
            for name, student_records in self._students(once(records)).items():
                by_field = group_by(student_records, lambda record: record[FIELD])
                field_accuracies = sorted(
                    (f, round_to_tenth(accuracy_pct(group)))
                    for f, group in by_field.items()
                    if sum_counts(group)[0] >= 10
                )
                worst_and_best = [
                    agg_func(
                        field_accuracies,
                        key=lambda entry: entry[1],
                        default=("N/A", 0.0),
                    )
                    for agg_func in (min, max)
                ]
                dates = list(
                    group_by(
                        student_records,
                        lambda record: day(record[DATE], slashes_only=True),
                    )
                )
                date_range = (
                    f"{min(dates):%m/%d}〜{max(dates):%m/%d}" if dates else "N/A〜N/A"
                )
                student = (
                    period,
                    name,
                    most_frequent(record[ID] for record in student_records),
                )
                yield *student, *sum_counts(student_records), round_to_tenth(
                    accuracy_pct(student_records)
                ), len(by_field), *worst_and_best[0], *worst_and_best[
                    1
                ], date_range, len(
                    student_records
                )

    def split_then_summarize(self):
        split_by_period = self.split_records()
        files_by_period = group_by(self.files, lambda file: file.period)
        for period, files in files_by_period.items():
            top_level_records = [
                r
                for f in files
                if f.used_by("summarize") and f.used_by("organize")
                for r in f.records
            ]
            originals = set(map(content, top_level_records))
            for name, student_records in self._students(
                once(top_level_records + split_by_period[period])
            ).items():
                split_only_count = sum(
                    content(record) not in originals for record in student_records
                )
                yield period, name, len(student_records), split_only_count, *sum_counts(
                    student_records
                ), round_to_tenth(accuracy_pct(student_records))

    def exports_to_feedback(self):
        labels = {row[0]: row[1] for row in self._table("report_periods")}
        for period, records in self._runs("by_name").items():
            by_name = group_by(records, lambda record: bare(record[NAME]))
            valid_records = [
                record
                for name in by_name.keys() - self.excluded
                for record in by_name[name]
                if day(record[DATE]) and record[FIELD] is not None
            ]
            school_accuracy = {
                f: accuracy_pct(group)
                for f, group in group_by(
                    valid_records, lambda record: record[FIELD]
                ).items()
            }
            for name, student_records in group_by(
                valid_records, lambda record: bare(record[NAME])
            ).items():
                by_field = group_by(student_records, lambda record: record[FIELD])
                gap, weakest_field = min(
                    (accuracy_pct(group) - school_accuracy[f], f)
                    for f, group in by_field.items()
                )
                grade_index = sum(
                    accuracy_pct(student_records) >= threshold
                    for threshold in (35, 50, 70)
                )
                evaluation = (
                    ("要改善", "要注意", "良好", "優秀")[grade_index],
                    weakest_field if gap <= -10 else None,
                )
                student = (name, most_frequent(record[ID] for record in by_name[name]))
                if name not in MISSING_MARKERS:
                    yield period, labels.get(period, period), *student, *sum_counts(
                        student_records
                    ), accuracy_pct(student_records), *evaluation

    def close_week_folder(self):
        root_files = [
            file for file in self.files if file.folders in ([], ["student_data"])
        ]
        files = self.files + [
            ParsedExport(f"./{file.path}", None, file.data) for file in root_files
        ]
        for folder, folder_files in group_by(files, lambda file: file.period).items():
            report_records, summary_records = (
                [
                    record
                    for file in folder_files
                    if file.used_by(job)
                    for record in file.records
                ]
                for job in ("by_name", "summarize")
            )
            report_records = [
                r for r in report_records if day(r[DATE]) and r[FIELD] is not None
            ]
            sides = [
                group_by(
                    [r for r in rows if normalize(r[NAME]) not in self.excluded],
                    bare_name_of,
                )
                for rows, normalize in (
                    (report_records, bare),
                    (once(summary_records), tidy),
                )
            ]
            for name in sides[0].keys() | sides[1].keys():
                report_totals, summary_totals = (
                    sum_counts(side[name]) if name in side else (None, None)
                    for side in sides
                )
                summary_row_count = len(
                    {tidy(record[NAME]) for record in sides[1].get(name, [])}
                )
                yield folder, name, *report_totals, *summary_totals, summary_row_count, report_totals == summary_totals and summary_row_count == 1

    def _uploads_by_file(self):
        sorted_uploads = sorted(
            self._table("uploads"), key=lambda upload: (upload[2], upload[0])
        )
        upload_groups = group_by(sorted_uploads, lambda upload: upload[1]).values()
        return [[upload[0] for upload in uploads] for uploads in upload_groups]

    def refresh_after_corrections(self):
        def build_daily_table(version):
            upload_ids = {uploads[version] for uploads in self._uploads_by_file()}
            table = {}
            records = [
                row[3:]
                for row in set(self._table("practice_sessions"))
                if row[0] in upload_ids
            ]
            for short_id, student_records in group_by(
                records, lambda r: r[ID] and r[ID][:6]
            ).items():
                names = [solid(record[NAME]) for record in student_records]
                name = most_frequent(
                    [n for n in names if re.search("[一-龯]", n or "")] or names
                )
                for key, group in group_by(
                    student_records, lambda r: (day(r[DATE]), r[FIELD])
                ).items():
                    table[short_id, *key] = (name, *sum_counts(group))
            return table

        old = build_daily_table(0)
        new = build_daily_table(-1)
        null_row = (None, None, None)
        for key in old.keys() | new.keys():
            change_type = (
                "inserted"
                if key not in old
                else "deleted" if key not in new else "updated"
            )
            if old.get(key) != new.get(key):
                yield *key, change_type, *old.get(key, null_row), *new.get(
                    key, null_row
                )

    def term_reports(self):
        superseded_ids = {
            upload for uploads in self._uploads_by_file() for upload in uploads[:-1]
        }
        records = [
            row[3:]
            for row in self._table("practice_sessions")
            if row[0] not in superseded_ids
        ]
        originals = [
            file for file in self.readable if "student_data" not in file.folders
        ]
        records = once(
            records + [record[:-1] for file in originals for record in file.records]
        )
        archived = self._table("daily_records")
        records += [
            (*row[:2], str(row[2]), None, row[3], *map(str, row[4:]))
            for row in archived
        ]
        bounds = [
            bound for period in self._table("report_periods") for bound in period[2:]
        ]
        valid_records = [
            record
            for record in records
            if None not in (record[FIELD], record[NAME], day(record[DATE]))
            and bare_name_of(record) not in self.excluded
            and min(bounds) <= day(record[DATE]) <= max(bounds)
        ]
        school_accuracy = {
            f: accuracy_pct(group)
            for f, group in group_by(valid_records, lambda r: r[FIELD]).items()
        }
        for name, student_records in group_by(valid_records, bare_name_of).items():
            by_field = group_by(student_records, lambda record: record[FIELD])
            gap, weakest_field = min(
                (accuracy_pct(group) - school_accuracy[f], f)
                for f, group in by_field.items()
            )
            grade_index = sum(
                accuracy_pct(student_records) >= threshold for threshold in (35, 50, 70)
            )
            evaluation = (
                ("要改善", "要注意", "良好", "優秀")[grade_index],
                weakest_field if gap <= -10 else None,
            )
            active_days = len({day(record[DATE]) for record in student_records})
            yield name, most_frequent(
                r[ID] for r in student_records
            ), active_days, *sum_counts(student_records), accuracy_pct(
                student_records
            ), *evaluation


@cache
def exports_in(data_dir: str) -> Exports:
    return Exports(data_dir)
