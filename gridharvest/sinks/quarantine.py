"""Separate valid rows from rows quarantined for manual review."""

from pyspark.sql import DataFrame


def write_with_quarantine(
    df: DataFrame, is_valid_expr: str, output_dir: str, table_name: str
) -> DataFrame:
    """Overwrite `table_name` with the partitions `verdict=sound` and `verdict=quarantine`, and read both back.

    A single write produces both partitions, so each row ends up in exactly one of them.
    """
    path = f"{output_dir}/{table_name}"
    labeled_df = df.selectExpr(
        "*", f"IF({is_valid_expr}, 'sound', 'quarantine') AS verdict"
    )
    labeled_df.write.mode("overwrite").option(
        "partitionOverwriteMode", "static"
    ).partitionBy("verdict").parquet(path)
    return df.sparkSession.read.schema(labeled_df.schema).parquet(path)
