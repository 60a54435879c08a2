"""Readers that load CSV exports as a file manifest and records with columns mapped by header."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, isnull

from studytrail.schema import EXPORT_HEADERS
from studytrail.sources.csv_cells import BLOCK_SCHEMA, parse_files
from studytrail.sources.file_rules import ALL_CSV_FILES, FileRule, is_csv, period_folder
from studytrail.storage.scratch import materialize, spool

# Strings that spreadsheets and exporters use for missing values.
MISSING_MARKERS = (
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
    "-NaN",
    "-nan",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)


def _sql_list(values) -> str:
    return ", ".join(f"'{value}'" for value in values)


def _cell_sql(index_expr: str) -> str:
    """Build SQL for the cell at a zero-based index, or null if it is absent or a missing marker."""
    cell_expr = f"get(cells, {index_expr})"
    return f"IF({cell_expr} IN ({_sql_list(MISSING_MARKERS)}), NULL, {cell_expr})"


# Columns that don't map to a data column: unrecognized headers and duplicates of any header.
_UNKNOWN_COLUMNS = f"""
    sort_array(filter(
        transform(header, (name, position) -> struct(
            name,
            size(filter(slice(header, 1, position), earlier -> earlier = name)) AS repeat,
            position)),
        c -> c.repeat > 0 OR c.name NOT IN ({_sql_list(EXPORT_HEADERS.values())})))
"""
_EXTRA_CELLS = f"""
    filter(
        transform(unknown_columns, c -> struct(c.name, c.repeat, {_cell_sql("c.position")} AS value)),
        extra -> extra.value IS NOT NULL)
"""


@dataclass(frozen=True)
class Exports:
    """Parsed CSV files matching a rule, stored as one row per record block.

    `bound` holds the precomputed result of `records()`, if available.
    """

    blocks: DataFrame
    rule: FileRule
    bound: DataFrame | None = None

    def spread(self) -> "Exports":
        """Repartition the blocks evenly to avoid skew from very large files."""
        return replace(
            self, blocks=self.blocks.repartition("file_path", "records_before")
        )

    def materialized(self) -> "Exports":
        """Materialize the blocks so jobs that read both the manifest and records parse only once."""
        return replace(self, blocks=materialize(self.spread().blocks))

    def narrowed(self, rule: FileRule) -> "Exports":
        """Filter to the files matching another rule, without parsing them again."""
        return Exports(self.blocks.filter(rule.picks()), rule)

    def manifest(self) -> DataFrame:
        """Return one row per file, with its `encoding`, `header`, `records` and `skip_reason`.

        `defect` is `undecodable`, `empty` or `malformed` for a file that no job can read.
        """
        files_df = self.blocks.filter("records_before = 0").drop(
            "records_before", "block"
        )
        return files_df.withColumns(
            {
                "skip_reason": self.rule.skip_reason(),
                "unknown_columns": expr(_UNKNOWN_COLUMNS),
            }
        )

    def skipped(self) -> DataFrame:
        """Return the matched files that the job cannot use, each with its `reason`."""
        skipped_df = self.manifest().filter("skip_reason IS NOT NULL")
        return skipped_df.selectExpr("file_path", "skip_reason AS reason")

    def records(self, *file_columns: str) -> DataFrame:
        """Return the records of valid files as raw strings, numbered from 1 within each file.

        Each record has its source file, any `file_columns`, the data columns and `extra`: the
        non-null cells of unknown columns as (name, repeat, value), sorted by name and repeat.
        """
        if self.bound is not None and not file_columns:
            return self.bound
        index_exprs = [
            f"int(array_position(header, '{header}')) - 1 AS {name}_at"
            for name, header in EXPORT_HEADERS.items()
        ]
        return (
            self.blocks.filter(isnull(self.rule.skip_reason()))
            .selectExpr("*", *index_exprs, f"{_UNKNOWN_COLUMNS} AS unknown_columns")
            .selectExpr("*", "posexplode(block) AS (place, cells)")
            .selectExpr(
                "period_folder",
                "file_path",
                *file_columns,
                "records_before + place + 1 AS record_no",
                *[f"{_cell_sql(f'{name}_at')} AS {name}" for name in EXPORT_HEADERS],
                f"{_EXTRA_CELLS} AS extra",
            )
        )


def read_exports(
    files_df: DataFrame, rule: FileRule = ALL_CSV_FILES, with_cells: bool = True
) -> Exports:
    """Parse the CSV files matching `rule` from a DataFrame of `file_path` and `file_bytes`.

    Other columns pass through to the manifest. If there is no `period_folder` column, it is derived
    from the first folder of each path. If `with_cells` is false, only the manifest has rows.
    """
    matched_df = files_df.filter(is_csv() & rule.picks())
    if "period_folder" not in files_df.columns:
        matched_df = matched_df.withColumn("period_folder", period_folder())
    passthrough_schema = matched_df.drop("file_bytes").schema.toNullable().toDDL()
    parse = partial(parse_files, with_cells)
    return Exports(
        matched_df.mapInArrow(parse, f"{passthrough_schema}, {BLOCK_SCHEMA}"), rule
    )


def read_shared_exports(
    files_df: DataFrame, rules: Sequence[FileRule]
) -> list[Exports]:
    """Return each rule's exports. Files matching several rules are parsed and mapped only once."""
    any_rule = FileRule(
        "any", lambda: reduce(or_, [r.picks() for r in rules]), utf8_only=False
    )
    exports = read_exports(files_df, any_rule).materialized()
    flags = {
        f"used_{i}": r.picks() & isnull(r.skip_reason()) for i, r in enumerate(rules)
    }
    used_df = exports.blocks.withColumns(flags).filter(" OR ".join(flags))
    records_df = spool(Exports(used_df, any_rule).records(*flags))
    return [
        replace(exports.narrowed(rule), bound=records_df.filter(flag).drop(*flags))
        for rule, flag in zip(rules, flags)
    ]


def get_or_parse_exports(source: DataFrame | Exports, rule: FileRule) -> Exports:
    """Parse the files matching `rule`, or reuse exports from `read_shared_exports`."""
    if not isinstance(source, Exports):
        return read_exports(source, rule).materialized()
    if source.rule != rule:
        raise ValueError(
            f"these exports were picked for {source.rule.job}, not for {rule.job}"
        )
    return source


def format_extra_cells() -> Column:
    """Format `extra` as sorted, pipe-delimited `header=value` entries, or null if it is empty."""
    entries_expr = (
        "sort_array(transform(extra, cell -> concat(cell.name, '=', cell.value)))"
    )
    return expr(f"IF(size(extra) > 0, array_join({entries_expr}, '|'), NULL)")
