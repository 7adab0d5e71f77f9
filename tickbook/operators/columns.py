"""Generic column operators for pruning, renaming, filling nulls and serialising to JSON."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, NumericType

from tickbook.functions.expressions import aliased_exprs

KEEP_NULLS_OPTIONS = "map('ignoreNullFields', 'false')"


def quote_identifier(name: str) -> str:
    """Quote a column name with backticks so that dots are not parsed as nested field access."""
    return "`" + name.replace("`", "``") + "`"


def _drop_uninformative_columns(
    df: DataFrame, keep_conditions: dict[str, Column]
) -> DataFrame:
    """Drop each listed column whose condition is false for every row. An empty DataFrame keeps all its columns."""
    if not keep_conditions:
        return df
    keep_flags = df.agg(
        *(F.bool_or(condition) for condition in keep_conditions.values())
    ).first()
    cols_to_drop = {
        name for name, keep in zip(keep_conditions, keep_flags) if keep is False
    }
    return df.select(
        *(quote_identifier(name) for name in df.columns if name not in cols_to_drop)
    )


def drop_null_columns(df: DataFrame) -> DataFrame:
    """Drop columns that are null in every row."""
    return _drop_uninformative_columns(
        df, {name: F.isnotnull(quote_identifier(name)) for name in df.columns}
    )


def drop_zero_columns(df: DataFrame) -> DataFrame:
    """Drop numeric and boolean columns that are 0 or false in every row. Columns mixing zeros and nulls are kept."""
    keep_conditions = {
        field.name: ~F.col(quote_identifier(field.name)).eqNullSafe(
            F.lit(0).cast(field.dataType)
        )
        for field in df.schema
        if isinstance(field.dataType, (NumericType, BooleanType))
    }
    return _drop_uninformative_columns(df, keep_conditions)


def prefix_columns(df: DataFrame, prefix: str) -> DataFrame:
    """Rename every column to upper-case ``PREFIX.COLUMN`` to avoid name collisions when combining tables."""
    return df.toDF(*(f"{prefix}.{name}".upper() for name in df.columns))


def fill_zero(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace nulls with 0 in the given columns."""
    return df.fillna(0, list(columns))


def json_array_sql(
    fields: Sequence[str], order_by: Sequence[str], where: str = "true"
) -> str:
    """Build SQL that aggregates a group's rows into a compact JSON array of objects, with nulls kept and sorted last.

    The array is collected into a single value, so the input should be pre-aggregated, e.g. to one row per player.
    """
    sort_keys = ", ".join(f"{column} IS NULL, {column}" for column in order_by)
    entries = f"collect_list(struct({sort_keys}, struct({', '.join(fields)}) AS record)) FILTER (WHERE {where})"
    return f"to_json(sort_array({entries}).record, {KEEP_NULLS_OPTIONS})"


def aggregate_json_records(
    df: DataFrame, order_by: Sequence[str], fields: Sequence[str] | None = None
) -> DataFrame:
    """Aggregate each match's rows into a JSON array in ``data``. ``fields`` defaults to all columns but ``match_id``."""
    fields = fields or [name for name in df.columns if name != "match_id"]
    json_expr = json_array_sql(
        [quote_identifier(name) for name in fields],
        [quote_identifier(name) for name in order_by],
    )
    return df.groupBy("match_id").agg(*aliased_exprs(data=json_expr))
