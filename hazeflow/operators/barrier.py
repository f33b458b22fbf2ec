"""An optimizer barrier that prevents repeated evaluation of an expensive expression."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_computed_once(df: DataFrame, col_name: str, expr: Column) -> DataFrame:
    """Add a column like ``withColumn``, evaluating it once per row. Use for parsing and decoding.

    The optimizer inlines a projected expression into every filter that references it. It does not
    inline a generator, and still pushes filters on other columns down to the scan.
    """
    return df.withColumn(col_name, F.explode_outer(F.array(expr)))
