"""Column expressions. All use built-in Spark functions and run in generated code."""

from pyspark.sql import Column
from pyspark.sql.functions import col

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Coerce a column or column name to a Column, as built-in Spark functions do."""
    return col(column) if isinstance(column, str) else column
