"""Fixtures that build small corpora for the training-data operator tests."""

from collections.abc import Callable, Iterable

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Column names that the operators use themselves, added to inputs to expose name collisions.
CONFLICTING_COLUMN_NAMES = """
    block part row key size shard slot range score label seed rule host path set root spans kept
    start place count rank query_id component_id n_shingles contaminated token_ids content stays
""".split()


@pytest.fixture(scope="session")
def frame(spark: SparkSession) -> Callable[..., DataFrame]:
    """Return a factory that builds a DataFrame from tuples.

    Each DataFrame also gets every conflicting column and a column with a dot in its name.
    """

    def create_df(
        rows: Iterable[tuple], schema: str = "doc_id long, text string"
    ) -> DataFrame:
        struct_type = StructType.fromDDL(schema)
        records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
        df = spark.createDataFrame(
            pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
        )
        extra_cols = [
            name
            for name in (*CONFLICTING_COLUMN_NAMES, "a.b")
            if name not in struct_type.names
        ]
        return df.select("*", *(lit("extra").alias(name) for name in extra_cols))

    return create_df
