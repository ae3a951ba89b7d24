"""Report labels carried as column metadata.

Dashboard outputs keep snake_case column names so that they compose with
other DataFrames; the header a report shows is stored in the column's
metadata under ``label`` and applied only at presentation time.
"""

from pyspark.sql import Column, DataFrame


def labelled(col: Column, name: str, label: str) -> Column:
    """``col`` named ``name`` and carrying the report header ``label``."""
    return col.alias(name, metadata={"label": label})


def with_report_labels(df: DataFrame) -> DataFrame:
    """Rename every labelled column to its report header, values unchanged."""
    return df.select(
        [df[f.name].alias(f.metadata.get("label", f.name)) for f in df.schema.fields]
    )
