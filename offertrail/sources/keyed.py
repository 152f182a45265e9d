"""A Parquet table with upserts by key, for environments without a MERGE-capable table format."""

import math
import re
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc, lit, rank, struct
from pyspark.sql.types import StructType

from offertrail.functions.columns import all_not_null
from offertrail.scale.joins import semi_join, anti_join
from offertrail.sources import files
from offertrail.sources.notes import MetadataFile
from offertrail.sources.schemas import LONG, extend_schema, empty_dataframe

_LAYERS_PER_MERGE = 4
# Parquet stores min/max statistics per page, so a point lookup reads one small page per key.
_ROWS_PER_PAGE = 32
_SMALL_PAGE_OPTIONS = {
    "parquet.page.row.count.limit": _ROWS_PER_PAGE,
    "parquet.enable.dictionary": False,
}
_MAX_FILTER_KEYS = 1000
_MAX_IN_LIST_SIZE = 10


class Layer(NamedTuple):
    """Metadata for the merged result of batches ``first`` through ``last``."""

    first: int
    last: int
    rows: int


class KeyedTable:
    """A merge-on-read table in which each batch replaces all rows for the keys it contains.

    Each batch is written as a new layer, and layers are merged at read time. A layer is compacted
    only once newer layers hold three times its row count, so small batches merge with each other
    and the layer count stays low. A metadata file tracks the layers, so finding them needs no
    directory listing. Key comparison is null-safe. A ``searchable`` table is sorted by its first
    key, which must be a string column.
    """

    def __init__(
        self,
        spark: SparkSession,
        table_dir: str,
        schema: StructType,
        *keys: str,
        searchable: bool = False,
    ):
        self.spark = spark
        self.folder = table_dir
        self.schema = schema
        self.keys, self.searchable = keys, searchable
        self.layers_per_merge = _LAYERS_PER_MERGE
        self._note = MetadataFile(spark, f"{table_dir}/_layers")

    def layers(self, before: int | None = None) -> list[Layer]:
        """Return active layers, oldest first. Pass the last batch ID as ``before`` to exclude it."""
        layers = [Layer(*fields) for fields in self._note.read().get("layers", [])]
        if before is not None and layers and before < layers[-1].last:
            raise ValueError(f"{self.folder} has moved on since batch {before}.")
        return [layer for layer in layers if layer.last != before]

    def next_number(self) -> int:
        """Return the next batch ID, or 0 if no batch has been written."""
        return max((layer.last + 1 for layer in self.layers()), default=0)

    def upsert(self, batch_id: int, df: DataFrame) -> None:
        """Upsert ``df`` by key. Reusing the last batch ID overwrites that batch."""
        layers = self._merged(self.layers(before=batch_id))
        self._note.write({"layers": layers})
        self._note.write({"layers": [*layers, self._write(batch_id, batch_id, df)]})

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current snapshot or, with ``before``, the one preceding the last batch."""
        return self._overlay(self.layers(before))

    def last_batch(self) -> DataFrame:
        """Read the rows written by the last batch."""
        return self._overlay(self.layers()[-1:])

    def matching(self, keys_df: DataFrame, before: int | None = None) -> DataFrame:
        """Return the rows whose first key appears in ``keys_df``. Null keys never match.

        Small key sets are pushed down to Parquet as a filter. Every row in the matching pages is
        then compared with every key, so for larger sets a full scan and semi join is cheaper.
        """
        layers, key = self.layers(before), self.keys[0]
        row_count = sum(layer.rows for layer in layers)
        if not row_count:
            return empty_dataframe(self.spark, self.schema)
        pushdown_limit = min(
            row_count // _ROWS_PER_PAGE, math.isqrt(row_count), _MAX_FILTER_KEYS
        )
        hex_keys = (
            keys_df.filter(all_not_null(key))
            .select(F.hex(key))
            .distinct()
            .limit(pushdown_limit + 1)
            .collect()
        )
        if len(hex_keys) > pushdown_limit:
            return semi_join(self._overlay(layers), keys_df, key)
        # For a long IN list, Parquet prunes pages using only the list's min and max values.
        literals = [f"string(x'{hex_key}')" for (hex_key,) in hex_keys]
        chunks = (
            literals[i : i + _MAX_IN_LIST_SIZE]
            for i in range(0, len(literals), _MAX_IN_LIST_SIZE)
        )
        predicates = [f"{key} IN ({', '.join(chunk)})" for chunk in chunks]
        return self._overlay(layers, " OR ".join(predicates) or "false")

    def superseded_folders(self) -> list[str]:
        """Return the layer directories that are no longer in use, for a retention job to delete."""
        next_batch_id = self.next_number()
        active_dirs = {self._path(layer.first, layer.last) for layer in self.layers()}
        batch_ranges = re.findall(
            r"batches-(\d+)-(\d+)", " ".join(files.names(self.spark, self.folder))
        )
        # A directory whose range ends at the last batch may be a compaction still in progress.
        older_dirs = {
            self._path(first, last)
            for first, last in batch_ranges
            if int(last) + 1 < next_batch_id
        }
        return sorted(older_dirs - active_dirs)

    def _merged(self, layers: list[Layer]) -> list[Layer]:
        for index, layer in enumerate(layers[: 1 - self.layers_per_merge]):
            newer_row_count = sum(
                newer_layer.rows for newer_layer in layers[index + 1 :]
            )
            if newer_row_count >= layer.rows * (self.layers_per_merge - 1):
                merged_layer = self._write(
                    layer.first, layers[-1].last, self._overlay(layers[index:])
                )
                return [*layers[:index], merged_layer]
        return layers

    def _path(self, first_batch_id: int, last_batch_id: int) -> str:
        return f"{self.folder}/batches-{first_batch_id}-{last_batch_id}"

    def _write(self, first_batch_id: int, last_batch_id: int, df: DataFrame) -> Layer:
        df = df.to(self.schema).withColumn("_batch", lit(last_batch_id).cast("long"))
        df, options = (
            (df.orderBy(*self.keys), _SMALL_PAGE_OPTIONS)
            if self.searchable
            else (df, {})
        )
        observation = Observation()
        writer = df.observe(observation, count("*").alias("rows")).write.options(
            **options
        )
        writer.parquet(self._path(first_batch_id, last_batch_id), mode="overwrite")
        return Layer(first_batch_id, last_batch_id, observation.get["rows"])

    def _overlay(self, layers: Sequence[Layer], condition: str = "true") -> DataFrame:
        def read_layers(*selected_layers: Layer) -> DataFrame:
            reader = self.spark.read.schema(extend_schema(self.schema, _batch=LONG))
            return reader.parquet(
                *(self._path(*layer[:2]) for layer in selected_layers)
            ).filter(condition)

        non_empty = [layer for layer in layers if layer.rows]
        if len(non_empty) < 2:
            return (
                read_layers(*non_empty).drop("_batch")
                if non_empty
                else empty_dataframe(self.spark, self.schema)
            )
        # Wrap the keys in a struct for a null-safe join; plain null keys never compare equal.
        base_df, updates_df = (
            read_layers(*layer_group).withColumn("_key", struct(*self.keys))
            for layer_group in (non_empty[:1], non_empty[1:])
        )
        unchanged_df = anti_join(base_df, updates_df, "_key")
        if len(non_empty) > 2:
            recency_rank = rank().over(
                Window.partitionBy(*self.keys).orderBy(desc("_batch"))
            )
            updates_df = (
                updates_df.withColumn("_age", recency_rank)
                .filter("_age = 1")
                .drop("_age")
            )
        return unchanged_df.unionByName(updates_df).select(*self.schema.names)
