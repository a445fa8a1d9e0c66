"""Label encoding: each label maps to its index in the field's sorted vocabulary."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col

from farelake.operators.frames import create_small_dataframe
from farelake.operators.joins import join_lookup
from farelake.operators.profiling import count_labels, with_label_position
from farelake.sources.storage import checkpoint_dataframe
from farelake.sources.tables import overwrite_table

# Maximum total number of labels to collect and broadcast. Larger vocabularies stay distributed.
SMALL_VOCABULARY = 5_000
UNSEEN_CODE = 0

_SCHEMA = "field string, label string, code int, n bigint"


@dataclass(frozen=True)
class CategoryCodes:
    """Fitted label encoders: a table of ``field``, ``label``, ``code`` and row count ``n``."""

    table: DataFrame
    is_small: bool

    @classmethod
    def fit(cls, df: DataFrame, fields: Sequence[str]) -> "CategoryCodes":
        """Assign zero-based codes to each field's distinct labels in code-point order."""
        counts = count_labels(df, fields)
        head = counts.take(SMALL_VOCABULARY + 1)
        if len(head) > SMALL_VOCABULARY:
            code = (col("position") - 1).alias("code")
            table = checkpoint_dataframe(
                with_label_position(counts).select("field", "label", code, "n")
            )
            return cls(table, is_small=False)
        code_rows = (
            (field, row.label, code, row.n)
            for field, field_rows in groupby(sorted(head), key=lambda row: row.field)
            for code, row in enumerate(field_rows)
        )
        return cls(
            create_small_dataframe(df.sparkSession, code_rows, _SCHEMA), is_small=True
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "CategoryCodes":
        """Load the lookup table written by ``save``."""
        table = spark.read.schema(_SCHEMA).parquet(path)
        head = table.take(SMALL_VOCABULARY + 1)
        if len(head) > SMALL_VOCABULARY:
            return cls(checkpoint_dataframe(table), is_small=False)
        return cls(create_small_dataframe(spark, head, _SCHEMA), is_small=True)

    def save(self, path: str) -> None:
        """Overwrite the lookup table at ``path``."""
        overwrite_table(self.table.coalesce(1) if self.is_small else self.table, path)

    def encode(self, df: DataFrame, code_columns: Mapping[str, str]) -> DataFrame:
        """Add a code column per field, plus an ``unseen`` count of unknown labels per row.

        Labels that are null or were not seen during fitting fall back to ``UNSEEN_CODE``.
        """
        for field, column in code_columns.items():
            lookup_df = self.table.filter(col("field") == field).select(
                col("label").alias(field), col("code").alias(column)
            )
            if self.is_small:
                df = df.join(broadcast(lookup_df), field, "left")
            else:
                df = join_lookup(df, lookup_df, [field], "left")
        columns = list(code_columns.values())
        unseen_count = sum(col(column).isNull().cast("int") for column in columns)
        return df.withColumn("unseen", unseen_count).fillna(UNSEEN_CODE, columns)
