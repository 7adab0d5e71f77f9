"""Operators for enriching and aggregating data with the map and date from match headers."""

from pyspark.sql import DataFrame

from tickbook.functions.dates import parse_strict_date
from tickbook.functions.expressions import aliased_exprs
from tickbook.operators.joins import lookup

MONTH_SQL = "left(cast(match_date AS string), 7)"


def parse_match_dates(header: DataFrame) -> DataFrame:
    """Parse the header's raw ``match_date`` string as a date, or null if it is invalid."""
    return header.withColumn("match_date", parse_strict_date("match_date"))


def match_map(header: DataFrame) -> DataFrame:
    """Return each match's map and parsed date as ``match_id, match_map, match_date``."""
    return parse_match_dates(header).selectExpr(
        "match_id", "map_name AS match_map", "match_date"
    )


def filter_dated_matches(df: DataFrame, header: DataFrame, *columns: str) -> DataFrame:
    """Keep rows from matches with a valid date, adding ``match_date`` and any requested header columns."""
    dated_matches = (
        parse_match_dates(header)
        .filter("match_date IS NOT NULL")
        .select("match_id", "match_date", *columns)
    )
    return lookup(df, dated_matches, ["match_id"], "inner")


def attach_map_and_month(df: DataFrame, header: DataFrame) -> DataFrame:
    """Add ``map_name`` and ``month`` (``yyyy-MM``) from the header, filling missing values with ``unknown``."""
    match_dims = parse_match_dates(header).selectExpr(
        "match_id", "map_name", f"{MONTH_SQL} AS month"
    )
    return lookup(df, match_dims, ["match_id"]).fillna("unknown", ["map_name", "month"])


def aggregate_with_subtotals(df: DataFrame, *keys: str, **measures: str) -> DataFrame:
    """Aggregate by map and month, with subtotals for each and a grand total, in one pass using grouping sets.

    ``level`` identifies the grouping set, and a rolled-up map or month is labelled ``all``.
    """
    grouping_sets = [
        ["map_name", "month", *keys],
        ["map_name", *keys],
        ["month", *keys],
        list(keys),
    ]
    level_expr = "elt(1 + 2 * grouping(map_name) + grouping(month), 'map_month', 'map', 'month', 'total')"
    return (
        df.groupingSets(grouping_sets, "map_name", "month", *keys)
        .agg(*aliased_exprs(level=level_expr, **measures))
        .select("level", "map_name", "month", *keys, *measures)
        .fillna("all", ["map_name", "month"])
    )


def attach_match_dates(matches: DataFrame, dates: DataFrame | None) -> DataFrame:
    """Add a ``match_date`` column holding each match's earliest valid date in ``dates``, or null if there is none."""
    if dates is None:
        return matches.selectExpr("*", "date(NULL) AS match_date")
    earliest_dates = dates.groupBy("match_id").agg(
        *aliased_exprs(match_date="min(try_cast(match_date AS date))")
    )
    return matches.join(earliest_dates, "match_id", "left")
