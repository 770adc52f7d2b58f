"""Profile a source before its first load: column widths, types, date patterns and JSON fields."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType, IntegralType, StringType

from tableferry.functions.casting import lenient_cast
from tableferry.functions.dates import parse_datetime
from tableferry.functions.lines import END_FIELD, add_json_end_marker
from tableferry.functions.names import column, columns
from tableferry.session import create_local_dataframe

# The date patterns to try, in order of preference.
DATE_PATTERNS = ("yyyy-MM-dd", "dd/MM/yyyy", "MM/dd/yyyy", "yyyy/MM/dd")
# Maps Spark variant type names to JSON type names.
JSON_TYPES = {
    "STRING": "string",
    "BIGINT": "integer",
    "DECIMAL": "number",
    "DOUBLE": "number",
    "BOOLEAN": "boolean",
    "OBJECT": "object",
    "ARRAY": "array",
    "VOID": "null",
}


def profile_text_columns(df: DataFrame) -> DataFrame:
    """Return row, null, empty and distinct counts and maximum lengths for each string column."""
    column_names = [
        field.name for field in df.schema if isinstance(field.dataType, StringType)
    ]
    # Seed with zero counts so that every column is reported even if the table is empty.
    value_counts_df = create_local_dataframe(
        df.sparkSession,
        [(name, None, 0) for name in column_names],
        "column_name string, value string, copies bigint",
    )
    if column_names:
        value_counts_df = _value_counts(df, column_names).unionByName(value_counts_df)
    value = F.col("value")
    return value_counts_df.groupBy("column_name").agg(
        F.sum("copies").alias("row_count"),
        _sum_counts_where(value.isNull()).alias("null_count"),
        _sum_counts_where(value == "").alias("empty_count"),
        F.count(value).alias("distinct_count"),
        F.max(F.length(value)).alias("max_chars"),
        F.max(F.octet_length(value)).alias("max_bytes"),
    )


def count_cast_losses(
    df: DataFrame, types: Mapping[str, str], by: Sequence[str] = ()
) -> DataFrame:
    """Count the values that casting to ``types`` would lose or round, per group and column."""
    cast_outcomes = [
        F.struct(
            F.lit(name).alias("column_name"),
            _classify_cast(column(name), ddl).alias("fate"),
        )
        for name, ddl in types.items()
    ]
    count_exprs = [
        F.count_if(F.col("fate") == outcome).alias(f"{outcome}_rows")
        for outcome in ("null", "lost", "altered", "intact")
    ]
    outcomes_df = df.select(*columns(by), F.inline(F.array(*cast_outcomes)))
    return outcomes_df.groupBy(*columns(by), "column_name").agg(*count_exprs)


def detect_date_formats(
    df: DataFrame,
    column_names: Sequence[str],
    by: Sequence[str] = (),
    patterns: Sequence[str] = DATE_PATTERNS,
) -> DataFrame:
    """Find the pattern that parses the most values per group and column; the first wins ties.

    ``ambiguous_rows`` counts the values that two patterns parse as different dates. Each distinct
    value is parsed once, however often it occurs.
    """
    parsed_dates = F.array(
        *(parse_datetime(F.col("value"), pattern) for pattern in patterns)
    )
    days = F.col("days")
    match_counts = [
        _sum_counts_where(days[index].isNotNull()) for index in range(len(patterns))
    ]
    stats_df = (
        _value_counts(df, column_names, by)
        .withColumn("days", parsed_dates)
        .groupBy(*columns(by), "column_name")
        .agg(
            _sum_counts_where(F.col("value").isNotNull()).alias("filled_rows"),
            F.array(*match_counts).alias("fits"),
            _sum_counts_where(F.array_min(days) != F.array_max(days)).alias(
                "ambiguous_rows"
            ),
        )
    )
    max_matches = F.array_max("fits")
    best_pattern = F.element_at(
        F.lit(list(patterns)), F.array_position("fits", max_matches).cast("int")
    )
    return stats_df.select(
        *columns(by),
        "column_name",
        F.when(max_matches > 0, best_pattern).alias("best_pattern"),
        "filled_rows",
        max_matches.alias("fitting_rows"),
        "ambiguous_rows",
    )


def profile_json_fields(
    lines_df: DataFrame, declared_fields: Sequence[str]
) -> DataFrame:
    """Count the top-level fields and types in landed JSON lines, per dataset.

    ``lines_df`` has ``dataset``, ``file_name`` and ``line_text``. Lines that are not a single JSON
    object are ignored. In the result, ``first_file`` shows where a field first appeared, and
    ``declared`` whether loads keep it.
    """
    # A huge integer and 6.0 both parse as decimals. Only types matter here, so first truncate
    # digit sequences outside strings so that every integer fits in 64 bits.
    line = F.regexp_replace("line_text", r'("(?:[^"\\]++|\\.)*+")|(\d{18})\d++', "$1$2")
    fields = F.try_parse_json(add_json_end_marker(F.col("line"))).try_cast(
        "map<string,variant>"
    )
    has_end_marker = F.try_element_at("fields", F.lit(END_FIELD)).try_cast(
        "bigint"
    ) == F.xxhash64("line")
    spark_type = F.regexp_extract(F.schema_of_variant("content"), "^[A-Z]+", 0)
    json_type_map = F.create_map(
        *(F.lit(type_name) for pair in JSON_TYPES.items() for type_name in pair)
    )
    return (
        lines_df.withColumn("line", line)
        .withColumn("fields", fields)
        .select(
            "dataset",
            "file_name",
            F.explode(F.when(has_end_marker, F.col("fields"))).alias(
                "field_name", "content"
            ),
        )
        .filter(F.col("field_name") != END_FIELD)
        .groupBy(
            "dataset",
            "field_name",
            json_type_map[spark_type].alias("json_type"),
            "file_name",
        )
        .count()
        .groupBy("dataset", "field_name", "json_type")
        .agg(F.sum("count").alias("line_count"), F.min("file_name").alias("first_file"))
        .withColumn("declared", F.col("field_name").isin(list(declared_fields)))
    )


def _value_counts(
    df: DataFrame, column_names: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    unpivoted_df = df.unpivot(
        columns(by), columns(column_names), "column_name", "value"
    )
    return unpivoted_df.groupBy(*columns(by), "column_name", "value").agg(
        F.count("*").alias("copies")
    )


def _sum_counts_where(condition: Column) -> Column:
    return F.sum(F.when(condition, F.col("copies")).otherwise(0))


def _classify_cast(text: Column, ddl: str) -> Column:
    data_type = DataType.fromDDL(ddl)
    outcome = F.when(text.isNull(), "null").when(
        lenient_cast(text, StringType(), data_type).isNull(), "lost"
    )
    if isinstance(data_type, (IntegralType, DecimalType)):
        # Detect lost digits from the string, since no numeric type has arbitrary precision.
        scale = data_type.scale if isinstance(data_type, DecimalType) else 0
        outcome = outcome.when(text.rlike(rf"\.\d{{{scale}}}0*+[1-9]"), "altered")
    return outcome.otherwise("intact")
