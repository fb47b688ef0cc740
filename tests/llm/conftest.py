from collections.abc import Callable, Iterable

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Column names that the operators use internally, plus one that requires quoting.
CONFLICTING_COLUMN_NAMES = (
    "key Key_ count size rank node words tokens plan source_key digest a.b".split()
)


@pytest.fixture(scope="session")
def table_of(spark) -> Callable[..., DataFrame]:
    """Return a factory for three-partition DataFrames with extra columns that expose column name collisions."""

    def create_df(
        rows: Iterable[tuple], schema: str = "doc_id bigint, text string"
    ) -> DataFrame:
        arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
        arrow_table = pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, row, strict=True)) for row in rows],
            arrow_schema,
        )
        df = spark.createDataFrame(arrow_table).repartition(3)
        return df.select(
            "*", *(lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES)
        )

    return create_df
