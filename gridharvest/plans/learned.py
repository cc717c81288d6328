"""Predictions from models that are retrained on the landed tables on every run."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from gridharvest.learning import catalogue, families, layout, text_labels
from gridharvest.operators.topics import Topics
from gridharvest.plans.inputs import landed, read_landed_grids, read_landed_tables


def learn_page_topics(
    spark: SparkSession, folder: str, year: str = "2024"
) -> DataFrame:
    """Predict a topic for each page of the given year's documents, training on manifest entries from other years."""
    tables = read_landed_tables(
        spark, folder, "page_text", "manifest", "report_files", "topic_spec"
    )
    return text_labels.predict_page_topics(*tables, year)


def learn_grid_layout(
    spark: SparkSession, folder: str, held_out_year: str = "2024"
) -> DataFrame:
    """Predict each grid's first body row and label column, holding out one year's reviews for evaluation."""
    reviews, report_files = read_landed_tables(
        spark, folder, "grid_reviews", "report_files"
    )
    training_reviews = reviews.join(
        report_files.filter(col("year") == held_out_year), "doc", "left_anti"
    )
    return layout.predict_layouts(read_landed_grids(spark, folder), training_reviews)


def learn_kpi_categories(
    spark: SparkSession, folder: str, first_year: int = 2022
) -> DataFrame:
    """Predict categories from KPI name and unit, to impute missing ones and validate rows from `first_year` onward."""
    return text_labels.predict_categories(
        landed(spark, folder, "published_kpis"), first_year
    )


def discover_table_families(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster similar grids into families; families not covered by any topic are candidates for new topics."""
    report_files, topic_spec = read_landed_tables(
        spark, folder, "report_files", "topic_spec"
    )
    return families.cluster_table_families(
        catalogue.with_source_id(read_landed_grids(spark, folder), report_files),
        Topics(topic_spec),
    )


def align_kpi_meanings(spark: SparkSession, folder: str) -> DataFrame:
    """Map indicator names from published rows and grids to a single catalogue by semantic similarity."""
    published, report_files = read_landed_tables(
        spark, folder, "published_kpis", "report_files"
    )
    return catalogue.align_names_to_catalogue(
        catalogue.collect_name_usages(
            published, read_landed_grids(spark, folder), report_files
        )
    )
