"""Column names, table schemas and the Japanese headers used in user-facing files."""

# Maps each data column to its CSV export header, in the standard export order.
EXPORT_HEADERS = {
    "student_id": "学籍番号",
    "student_name": "氏名",
    "date_raw": "日付",
    "time_raw": "時刻",
    "field": "分野",
    "questions": "問題数",
    "correct": "正答数",
    "note": "備考",
}
DATA_COLUMNS = tuple(EXPORT_HEADERS)
COUNT_COLUMNS = ("questions", "correct")
TEXT_COLUMNS = tuple(name for name in DATA_COLUMNS if name not in COUNT_COLUMNS)

# Composite key of an uploaded row; loader retries produce exact duplicates of the row.
LINE_KEY = ("upload_id", "line_no")

# Composite key of a record in an export file.
RECORD_KEY = ("file_path", "record_no")

# Pass as `within` to make an operator process each period folder independently.
PER_PERIOD = ("period_folder",)

# Column-to-header mappings for the CSV reports published for staff.
DAILY_SHEET = {
    "student_id": "学籍番号",
    "student_name": "氏名",
    "study_date": "日付",
    "field": "分野",
    "questions": "問題数",
    "correct": "正答数",
    "accuracy_pct": "正答率(%)",
}
TOTALS_SHEET = {
    name: header
    for name, header in DAILY_SHEET.items()
    if name not in ("study_date", "field")
}
FIELD_DETAIL_SHEET = {
    "student_name": "氏名",
    "student_id": "学籍番号",
    "field": "分野",
    "questions": "問題数合計",
    "correct": "正答数合計",
    "accuracy_pct": "正答率(%)",
    "sessions": "取り組み回数",
}
SUMMARY_SHEET = {
    "student_name": "氏名",
    "student_id": "学籍番号",
    "questions": "総問題数",
    "correct": "総正答数",
    "accuracy_pct": "総合正答率(%)",
    "field_count": "取り組み分野数",
    "weakest_field": "最弱分野",
    "weakest_pct": "最弱分野正答率(%)",
    "strongest_field": "最強分野",
    "strongest_pct": "最強分野正答率(%)",
    "study_period": "学習期間",
    "sessions": "総取り組み回数",
}
RECORDS_SHEET = {**EXPORT_HEADERS, "extra": "その他の列"}

DATA_SCHEMA = ", ".join(f"{name} string" for name in DATA_COLUMNS)

TABLE_SCHEMAS = {
    "practice_sessions": f"upload_id bigint, line_no bigint, period_folder string, {DATA_SCHEMA}",
    "uploads": "upload_id bigint, file_path string, received_at timestamp_ntz",
    "export_files": "file_path string, modified_at timestamp_ntz, file_bytes binary",
    "daily_records": (
        "student_id string, student_name string, study_date date, field string, "
        "questions bigint, correct bigint"
    ),
    "excluded_students": "student_name string, reason string",
    "report_periods": "period_folder string, period_label string, starts_on date, ends_on date",
    "feedback_messages": "message_key string, wording string",
}
