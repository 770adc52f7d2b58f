"""File-based jobs: exports, multi-format scans, and CSV and JSON ingestion."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tableferry.functions.lines import CsvLayout, JsonLayout
from tableferry.jobs.shaping import FEED_FORMATS
from tableferry.jobs.workspace import Workspace, union_with_label
from tableferry.plans.landing import write_landing_lines, read_landing_lines, load_lines
from tableferry.plans.launch import run_settings, build_source, build_target
from tableferry.plans.load import Load
from tableferry.session import run_concurrently
from tableferry.sources.files import get_lossless_read_options
from tableferry.targets import FileTarget

FEED_CSV_LAYOUT = CsvLayout(["src_timestamp", "src_date", "keycol", "valuecol"])
TIME_CLOCK_JSON_LAYOUT = JsonLayout(
    "emp_no bigint, work_date string, pay_code string, work_hours double,"
    " device struct<site: string>"
)


def file_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the feed in four formats under one base URI and read each back losslessly."""
    workspace = Workspace(spark, data_dir)
    feed_df = workspace.table("keyed_feed")

    def round_trip(file_format: str) -> DataFrame:
        FileTarget(workspace.path(f"feed_{file_format}"), file_format).append(feed_df)
        settings = workspace.settings(
            dataSourceURI=f"{workspace.folder}/",
            dataSet=f"/feed_{file_format}",
            readerFormat=file_format,
            readerOptions=",".join(
                map("=".join, get_lossless_read_options(file_format).items())
            ),
            sourceColumns=feed_df.schema.toDDL(),
        )
        return build_source(settings).read(spark)

    formats = ["parquet", "orc", "json", "csv"]
    scan_dfs = run_concurrently(spark, round_trip, formats, len(formats))
    return union_with_label("source_format", dict(zip(formats, scan_dfs)))


FILE_SCAN_SQL = """
SELECT unnest(['parquet', 'orc', 'json', 'csv']) AS source_format, * FROM keyed_feed
"""


def file_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export pay lines as ORC files partitioned by extract date."""
    settings = Workspace(spark, data_dir).settings(
        dataSet="pay_lines",
        writerFormat="orc",
        writerOptions="compression=snappy",
        targetPartitionColumns="extract_date",
    )
    run_settings(spark, settings)
    return build_target(settings).read(spark)


FILE_WRITE_SQL = "SELECT * FROM pay_lines"


def csv_file_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the feed's CSV landing files into a typed table, quarantining malformed lines."""
    workspace = Workspace(spark, data_dir)
    write_landing_lines(workspace.table("csv_lines"), workspace.path("landing"))
    target = workspace.target("feed").create(
        spark,
        "dataset string, src_timestamp timestamp_ntz, src_date date, keycol string,"
        " valuecol string",
    )
    lines_df = read_landing_lines(spark, workspace.path("landing"))
    load = Load(lines_df, target, formats=FEED_FORMATS, trim_to_target=True)
    load_lines(
        spark, load, FEED_CSV_LAYOUT, quarantine=workspace.target("rejected_lines")
    )
    return target.read(spark)


CSV_FIELDS_SQL = """
SELECT dataset, file_name,
       trim(line_text, ' ') = '' OR line_text = 'src_timestamp,src_date,keycol,valuecol' AS skipped,
       len(pieces) = 4 AND array_to_string(pieces, '') = line_text || ',' AS well_formed,
       [nullif(if(p LIKE '"%', replace(p[2:-3], '""', '"'), p[:-2]), '') FOR p IN pieces] AS fields
FROM (SELECT *, regexp_extract_all(line_text || ',', '("([^"]|"")*"|[^,"][^,]*|),') AS pieces
      FROM csv_lines)
"""

CSV_FILE_LOAD_SQL = f"""
SELECT dataset,
       CASE WHEN strftime(moment, '%Y/%m/%d %H:%M:%S') = fields[1] THEN moment END AS src_timestamp,
       CASE WHEN strftime(day, '%d/%m/%Y') = fields[2] THEN day::DATE END AS src_date,
       fields[3] AS keycol, fields[4] AS valuecol
FROM (SELECT *, try_strptime(fields[1], '%Y/%m/%d %H:%M:%S') AS moment,
             try_strptime(fields[2], '%d/%m/%Y') AS day
      FROM ({CSV_FIELDS_SQL}) WHERE well_formed AND NOT skipped)
"""


def json_file_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the time clock JSON landing files into a flat table, quarantining malformed lines."""
    workspace = Workspace(spark, data_dir)
    write_landing_lines(workspace.table("json_lines"), workspace.path("landing"))
    target = workspace.target("clockings").create(
        spark,
        "dataset string, emp_no bigint, worked_at timestamp_ntz, pay_code string,"
        " work_hours double, site string",
    )
    load = Load(
        read_landing_lines(spark, workspace.path("landing")),
        target,
        formats={"work_date": "yyyy/MM/dd HH:mm:ss"},
        renames={"work_date": "worked_at"},
        trim_to_target=True,
    )
    load_lines(
        spark,
        load,
        TIME_CLOCK_JSON_LAYOUT,
        quarantine=workspace.target("rejected_lines"),
    )
    return target.read(spark)


JSON_OBJECTS_SQL = """
SELECT * FROM (SELECT dataset, file_name, TRY_CAST(line_text AS JSON) AS record FROM json_lines)
WHERE json_type(record) = 'OBJECT'
"""

JSON_FILE_LOAD_SQL = f"""
SELECT dataset, (record ->> 'emp_no')::BIGINT AS emp_no,
       CASE WHEN strftime(moment, '%Y/%m/%d %H:%M:%S') = (record ->> 'work_date') THEN moment END
           AS worked_at,
       record ->> 'pay_code' AS pay_code, (record ->> 'work_hours')::DOUBLE AS work_hours,
       record ->> '$.device.site' AS site
FROM (SELECT *, try_strptime(record ->> 'work_date', '%Y/%m/%d %H:%M:%S') AS moment
      FROM ({JSON_OBJECTS_SQL}))
WHERE coalesce(json_type(record, '$.emp_no'), 'NULL') IN ('NULL', 'BIGINT', 'UBIGINT')
  AND coalesce(json_type(record, '$.work_hours'), 'NULL') IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE')
"""
