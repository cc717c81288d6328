"""Group documents into amendment families: an original and its direct and indirect amendments."""

from pyspark.sql import DataFrame

from gridharvest.functions.expressions import aliased_columns
from gridharvest.functions.times import interval_since_epoch
from gridharvest.operators.graphs import find_roots
from gridharvest.operators.scaling import attach


def resolve_amendment_families(report_files: DataFrame) -> DataFrame:
    """Return each document's original, amendment depth and latest family member. All three are null for cycles."""
    parents = report_files.selectExpr("doc AS amends_doc", "doc AS parent")
    edges = report_files.join(parents, "amends_doc", "left").selectExpr(
        "doc AS node", "parent"
    )
    roots = find_roots(edges).selectExpr(
        "node AS doc", "root AS original_doc", "int(depth) AS depth"
    )
    files = report_files.select("doc", "landed_at").join(roots, "doc", "left")
    sort_key = f"struct(-depth, -{interval_since_epoch('landed_at')}, doc)"
    latest_docs = files.groupBy("original_doc").agg(
        *aliased_columns(newest_doc=f"min_by(doc, {sort_key})")
    )
    return attach(files, latest_docs, "original_doc", "left").select(
        "doc", "original_doc", "depth", "newest_doc"
    )
