"""Parquet tables bucketed by join key, so that only the other side of a join is shuffled."""

import json
from collections.abc import Sequence
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    sequence,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.types import StructType

from ordermill import filesystem, schemas
from ordermill.operators.joins import compute_hot_key_salts, salt_count
from ordermill.session import get_shuffle_partitions

_SALT = "_salt"


def register_bucketed_table(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    key: Sequence[str],
    num_buckets: int,
) -> str:
    """Register ``folder`` as a bucketed table and return its name. Spark reads bucket specs only from the catalog."""
    folder = filesystem.qualify_path(spark, folder)
    table_name = f"ordermill_{sha256(folder.encode()).hexdigest()[:16]}_{num_buckets}"
    table_ddl = f"({schema.toDDL()}) USING parquet CLUSTERED BY ({', '.join(key)}) INTO {num_buckets} BUCKETS"
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table_name} {table_ddl} LOCATION {{folder}}",
        folder=folder,
    )
    spark.catalog.refreshTable(table_name)
    return table_name


class SaltedBuckets:
    """Full rows bucketed by ``key``. Hot keys are salted across buckets and recorded in ``metadata_path``."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        metadata_path: str,
        schema: StructType,
        key: Sequence[str],
    ):
        self.spark = spark
        self._folder, self._note = folder, metadata_path
        self._schema = schema
        self._key = list(key)
        self._salted_key = [*key, _SALT]

    def exists(self) -> bool:
        return filesystem.exists(self.spark, self._note)

    def write(self, df: DataFrame) -> None:
        df = schemas.conform_to_schema(df, self._schema)
        num_buckets = get_shuffle_partitions(self.spark)
        hot_key_salts = compute_hot_key_salts(df, xxhash64(*self._key), num_buckets)
        filesystem.write_text(
            self.spark,
            self._note,
            json.dumps({"buckets": num_buckets, "pieces": list(hot_key_salts.items())}),
        )
        salted_df = df.withColumn(
            _SALT,
            spark_partition_id() % salt_count(xxhash64(*self._key), hot_key_salts),
        )
        salted_df.repartition(num_buckets, *self._salted_key).write.insertInto(
            self._table(num_buckets), overwrite=True
        )

    def join(self, keys_df: DataFrame, how: str) -> DataFrame:
        """Filter the table in a single scan with a ``left_semi`` or ``left_anti`` join on the distinct ``keys_df``."""
        metadata = json.loads(filesystem.read_text(self.spark, self._note))
        keys_df = keys_df.select(
            [col(name).cast(self._schema[name].dataType) for name in self._key]
        )
        salts = sequence(
            lit(0), salt_count(xxhash64(*self._key), dict(metadata["pieces"])) - 1
        )
        salted_keys_df = keys_df.withColumn(_SALT, explode(salts)).repartition(
            metadata["buckets"], *self._salted_key
        )
        bucketed_df = self.spark.table(self._table(metadata["buckets"]))
        return bucketed_df.join(salted_keys_df, self._salted_key, how).select(
            self._schema.names
        )

    def _table(self, num_buckets: int) -> str:
        schema = schemas.table(self._schema, **{_SALT: schemas.INT})
        return register_bucketed_table(
            self.spark, self._folder, schema, self._salted_key, num_buckets
        )
