"""State of a job that runs again and again, saved as layers of changes.

A run writes only the entries that it changed, as a new layer, and a short list of the
layers that make up its state.  What a run writes thus follows its own input, not all that
earlier runs have seen.  Once the list is long, its newest layers are merged into one, back
to the first that outweighs all newer ones.  So an entry is copied a few times at most, and
the number of layers grows with the logarithm of the state's size.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from cardsentry.session import folder_bytes, is_written, remove_folder

LAYERS = "version bigint, state string, part string, bytes bigint"
MOST = 8  # layers that are kept without merging


class Layer(NamedTuple):
    """The changes of one run, or of several after a merge: folder ``part`` of the state that wrote them."""

    version: int
    state: str
    part: str
    bytes: int


class Table(NamedTuple):
    """A table of the state, and how to make one row of all rows that an entry has in several layers."""

    schema: T.StructType | str
    merge: Callable[[DataFrame], DataFrame]


def layers_of(spark: SparkSession, state: str | None) -> list[Layer]:
    """The layers of a saved state, oldest first; before the first run there are none."""
    return sorted(Layer(*r) for r in spark.read.schema(LAYERS).parquet(f"{state}/layers").collect()) if state else []


def next_version(layers: list[Layer]) -> int:
    return layers[-1].version + 1 if layers else 0


def read_layers(spark: SparkSession, layers: list[Layer], name: str, table: Table) -> DataFrame:
    """The rows of one table in all ``layers``; not merged, so an entry may have several."""
    folders = [f"{x.state}/{x.part}/{name}" for x in layers]
    return spark.read.schema(table.schema).parquet(*folders) if folders else spark.createDataFrame([], table.schema)


def is_saved(spark: SparkSession, state: str) -> bool:
    return is_written(spark, f"{state}/layers")


def save_layers(spark: SparkSession, before: list[Layer], state: str, tables: dict[str, Table], most: int = MOST) -> None:
    """Complete the state that follows ``before``; its changes lie in the folder ``changed``, one table each."""
    version = next_version(before)
    layers = [*before, Layer(version, state, "changed", folder_bytes(spark, f"{state}/changed"))]
    if len(layers) > most:
        first = len(layers) - 1
        while first and layers[first - 1].bytes <= sum(x.bytes for x in layers[first:]):
            first -= 1
        if first < len(layers) - 1:
            for name, table in tables.items():
                table.merge(read_layers(spark, layers[first:], name, table)).write.mode("overwrite").parquet(f"{state}/merged/{name}")
            layers[first:] = [Layer(version, state, "merged", folder_bytes(spark, f"{state}/merged"))]
    spark.createDataFrame(layers, LAYERS).coalesce(1).write.mode("overwrite").parquet(f"{state}/layers")


def drop_unused(spark: SparkSession, made: list[str], latest: str) -> None:
    """Remove those of the states ``made`` by this process on which the latest no longer builds."""
    layers = layers_of(spark, latest)
    if layers[-1].part == "merged":  # only a merge leaves layers behind
        used = {latest, *(x.state for x in layers)}
        for state in [x for x in made if x not in used]:
            remove_folder(spark, state)
            made.remove(state)
