"""Iterative message passing over a graph without reshuffling its edges."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickbook.functions.expressions import aliased_exprs
from tickbook.session import cached
from tickbook.storage import checkpoint

# Both the maximum number of node values to broadcast and the number of edges one task can comfortably process.
TASK_ROWS = 1_000_000


@contextmanager
def message_passing(
    links: DataFrame, nodes: int, task_rows: int = TASK_ROWS
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Partition and cache the ``source, target`` edges, and yield a function that joins each source's ``value`` to them.

    The function takes a DataFrame with two columns, node and value. If ``nodes`` is at most ``task_rows``, values are
    broadcast and edges are partitioned by target, so aggregating by target needs no shuffle. Otherwise, edges are
    partitioned by source and only the values are shuffled. The edges of high-degree nodes (hubs) are then salted,
    and their values are replicated to each salt.
    """
    if nodes <= task_rows:
        with cached(links.repartition("target")) as edges_by_target:
            yield lambda values: edges_by_target.join(
                F.broadcast(values.toDF("source", "value")), "source"
            )
        return

    # Safe to broadcast: there is at most one hub per ``task_rows`` edges.
    salt_counts = links.groupBy("source").agg(
        *aliased_exprs(salts=f"int(ceil(count(*) / {task_rows}))")
    )
    hubs = F.broadcast(checkpoint(salt_counts.filter("salts > 1")))

    def add_salt(df: DataFrame, salt_expr: str) -> DataFrame:
        return df.join(hubs, "source", "left").selectExpr(
            *df.columns, f"{salt_expr} AS salt"
        )

    join_keys = ["source", "salt"]
    salted_edges = (
        add_salt(links, "pmod(hash(target), nvl(salts, 1))")
        .repartition(*join_keys)
        .sortWithinPartitions(*join_keys)
    )
    with cached(salted_edges) as edges_by_source:

        def send_messages(values: DataFrame) -> DataFrame:
            replicated_values = add_salt(
                values.toDF("source", "value"),
                "explode(sequence(0, nvl(salts, 1) - 1))",
            )
            return edges_by_source.join(
                replicated_values.hint("merge"), join_keys
            ).drop("salt")

        yield send_messages
