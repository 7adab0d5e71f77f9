"""Export stored tables in the formats required by downstream tools."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tickbook.operators.columns import prefix_columns, quote_identifier
from tickbook.operators.joins import union_all
from tickbook.schemas import ROSTER, TABLE_FIELDS, to_ddl
from tickbook.session import run_concurrently
from tickbook.sinks.tables import read_csv_table, write_csv_table, write_table
from tickbook.sources.tables import read_table
from tickbook.storage import new_scratch_path, require_different_dirs

COMBINED_TABLES = ("player_death", "player_hurt", "round_end")


def publish_prefixed_tables(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    names: Sequence[str] = COMBINED_TABLES,
) -> DataFrame:
    """Write tables with their columns renamed to ``TABLE.COLUMN``, and return row and non-null counts per column."""
    require_different_dirs(spark, data_dir, output_dir)

    def publish_table(name: str) -> DataFrame:
        published = write_table(
            prefix_columns(read_table(spark, data_dir, name), name), output_dir, name
        )
        stats_sql = ", ".join(
            f"struct('{column}' AS column_name, {position} AS column_no, count({quote_identifier(column)}) AS filled_rows)"
            for position, column in enumerate(published.columns, start=1)
        )
        table_stats = published.selectExpr(
            f"array({stats_sql}) AS filled", "count(*) AS row_count"
        )
        return table_stats.selectExpr(
            f"'{name}' AS table_name", "row_count", "inline(filled)"
        )

    column_stats = union_all(*run_concurrently(spark, publish_table, names))
    return column_stats.select(
        "table_name", "column_name", "column_no", "row_count", "filled_rows"
    )


def publish_roster_csv(
    spark: SparkSession, data_dir: str, output_dir: str
) -> DataFrame:
    """Write the roster as a CSV table, overwriting any previous export, then read it back and return it."""
    write_csv_table(read_table(spark, data_dir, ROSTER), output_dir, ROSTER)
    return read_csv_table(spark, output_dir, ROSTER, to_ddl(TABLE_FIELDS[ROSTER]))


def prefix_columns_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`publish_prefixed_tables`, writing to a new scratch folder."""
    return publish_prefixed_tables(spark, data_dir, new_scratch_path(spark, "prefixed"))


def roster_csv_round_trip_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`publish_roster_csv`, writing to a new scratch folder."""
    return publish_roster_csv(spark, data_dir, new_scratch_path(spark, "roster"))
