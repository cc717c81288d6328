"""Cell-level reports."""

from pyspark.sql import DataFrame, SparkSession

from gridharvest.operators import cells
from gridharvest.operators.footnotes import resolve_cell_footnotes
from gridharvest.plans.inputs import landed, read_landed_tables
from gridharvest.sources.tables import CELL_KEY


def clean_cell_text(spark: SparkSession, folder: str) -> DataFrame:
    """Strip footnote markers from each cell and normalize minus signs and whitespace."""
    return cells.clean_cells(landed(spark, folder, "raw_cells")).withColumnRenamed(
        "text", "clean_text"
    )


def parse_cell_values(spark: SparkSession, folder: str) -> DataFrame:
    """Parse each non-empty cell into a number, unit and note, handling both European and US number formats."""
    parsed = cells.with_parsed_value(
        cells.clean_non_empty_cells(landed(spark, folder, "raw_cells"))
    )
    return parsed.selectExpr(*CELL_KEY, "value_num", "value_unit AS unit", "note")


def split_label_units(spark: SparkSession, folder: str) -> DataFrame:
    """Split each distinct cell text into a base label and a trailing unit."""
    return cells.build_label_vocabulary(landed(spark, folder, "raw_cells"))


def cell_parse_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile cell parsing results per document to show where numeric values are lost."""
    return cells.profile_cell_parsing(landed(spark, folder, "raw_cells"))


def resolve_ambiguous_numbers(spark: SparkSession, folder: str) -> DataFrame:
    """Parse ambiguous numbers such as 1.234 using both the default rule and the document's inferred number format."""
    return cells.resolve_ambiguous_numerals(landed(spark, folder, "raw_cells"))


def approx_frequent_units(spark: SparkSession, folder: str) -> DataFrame:
    """Find the most frequent units in cells and show which are missing from the conversion table."""
    return cells.find_frequent_units(
        *read_landed_tables(spark, folder, "raw_cells", "unit_factors")
    )


def link_footnotes(spark: SparkSession, folder: str) -> DataFrame:
    """Join each cell's footnote markers to the footnote text on the same page."""
    return resolve_cell_footnotes(
        *read_landed_tables(spark, folder, "raw_cells", "page_text")
    )
