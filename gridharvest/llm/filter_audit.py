"""Filter overlap audit: how many documents, and how many good ones, each filter removes in every filter order.

Texts are scanned once and never shuffled. Each document is reduced to a bitmask of the filters it fails, the
bitmasks are counted, and the statistics for every order are derived from those counts alone.
"""

from collections.abc import Mapping
from itertools import permutations
from math import factorial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from gridharvest.functions.expressions import aliased_columns, quoted
from gridharvest.llm.byte_transducer import COUNT_COLUMNS, ByteTransducer
from gridharvest.llm.tasks import TEXT_BYTES, with_computed_column
from gridharvest.operators.scaling import attach
from gridharvest.workspace import stored

SYMBOLS = "#$%&*|"
# Failure conditions of the default filters: too short, repetitive, too much uppercase, contains symbols, duplicate.
FILTERS = {
    "A": "n_words < 200",
    "B": "100 * n_distinct_words < 50 * n_words",
    "C": "100 * n_capitals > 3 * n_code_points",
    "D": "n_symbols > 0",
    "E": "is_copy",
}
# Seven filters already have 5,040 permutations.
MAX_FILTERS = 7


def compute_document_metrics(
    docs: DataFrame, group_col: str = "lang", symbols: str = SYMBOLS
) -> DataFrame:
    """Return `doc_id`, `part` (from `group_col`), the `byte_transducer.COUNT_COLUMNS` and `is_copy` for each row.

    Counts cover the full text. `is_copy` is true if a row with a smaller id, in any group, has the same SHA-256 text
    hash. A null text or group is treated as empty. All rows are kept: repeated rows are not flagged as duplicates of
    each other, and a row with a null id is neither a duplicate nor an original. Other columns are ignored, and empty
    input returns no rows. A long text is processed in chunks, and needs memory for one extra copy of the text and
    for its distinct words.
    """
    transducer = ByteTransducer(symbols)

    def compute_counts(texts: pa.Array) -> pa.Array:
        return pa.StructArray.from_arrays(
            list(transducer.count(texts).T), COUNT_COLUMNS
        )

    texts = docs.selectExpr(
        "bigint(doc_id) AS doc_id",
        f"coalesce(string(`{group_col}`), '') AS part",
        "text",
    )
    counts = with_computed_column(
        texts,
        "counts",
        ", ".join(f"{name} bigint" for name in COUNT_COLUMNS),
        compute_counts,
    )
    metrics = stored(
        counts.selectExpr(
            "doc_id", "part", "counts.*", f"unhex(sha2({TEXT_BYTES}, 256)) AS digest"
        )
    )
    duplicates = (
        metrics.groupBy("digest")
        .agg(*aliased_columns(first_id="min(doc_id)", size="count(*)"))
        .filter("size > 1")
    )
    return attach(metrics, duplicates, "digest", "left").selectExpr(
        "doc_id", "part", *COUNT_COLUMNS, "(doc_id > first_id) IS TRUE AS is_copy"
    )


def audit_filters(
    metrics: DataFrame, labels: DataFrame, filters: Mapping[str, str] = FILTERS
) -> DataFrame:
    """Return one row per `part`, `filter_order` and 1-based `step`, with the step's `filter` and these row counts:

        kept                  remaining after this step
        removed               removed by this step
        redundant             failing this filter, but removed by an earlier step
        unique_fails          failing only this filter
        good_lost, toxic_lost removed by this step and labelled `quality` = 1 or `toxic` = 1, respectively
        shapley               this filter's `removed`, summed over all orders

    `filters` maps a letter to a SQL condition on `metrics` that is true when a row fails; null counts as a pass.
    A document has a label if it is 1 in any of the document's rows in `labels`. Duplicate documents are counted
    separately, and empty input returns no rows.
    """
    filter_ids = "".join(filters)
    if not (
        0 < len(filters) <= MAX_FILTERS
        and all(len(name) == 1 and name.isalnum() for name in filters)
    ):
        raise ValueError(
            f"Give one to {MAX_FILTERS} filters, each named by a single letter or digit."
        )
    failure_mask = " + ".join(
        f"IF({condition}, {1 << bit}, 0)"
        for bit, condition in enumerate(filters.values())
    )
    doc_labels = labels.groupBy(*aliased_columns(doc_id="bigint(doc_id)")).agg(
        *aliased_columns(
            good="bool_or(int(quality) = 1)", toxic="bool_or(int(toxic) = 1)"
        )
    )
    mask_counts = (
        metrics.selectExpr("doc_id", "part", f"{failure_mask} AS failed")
        .transform(attach, doc_labels.filter("good OR toxic"), "doc_id", "left")
        .groupBy("part", "failed")
        .agg(
            *aliased_columns(
                size="count(*)", good="count_if(good)", toxic="count_if(toxic)"
            )
        )
    )
    orders = quoted(" ".join(map("".join, permutations(filter_ids))))
    filter_bits = f"transform(split(filter_order, ''), letter -> shiftleft(1, instr({quoted(filter_ids)}, letter) - 1))"
    steps = (
        mask_counts.selectExpr("*", f"explode(split({orders}, ' ')) AS filter_order")
        .selectExpr(
            "*", f"transform({filter_bits}, bit -> failed & bit > 0) AS verdicts"
        )
        .selectExpr(
            "*",
            "array_position(verdicts, true) AS removed_at",
            "posexplode(verdicts) AS (before, fails)",
        )
        .selectExpr("*", "before + 1 AS step")
    )
    # Among the filters that a document fails, each comes first in the same number of permutations.
    shapley_weight = f"{factorial(len(filters))} div bit_count(failed)"
    return (
        steps.groupBy("part", "filter_order", "step")
        .agg(
            *aliased_columns(
                kept="sum(IF(removed_at BETWEEN 1 AND step, 0, size))",
                removed="sum(IF(removed_at = step, size, 0))",
                redundant="sum(IF(fails AND removed_at < step, size, 0))",
                unique_fails="sum(IF(fails AND bit_count(failed) = 1, size, 0))",
                good_lost="sum(IF(removed_at = step, good, 0))",
                toxic_lost="sum(IF(removed_at = step, toxic, 0))",
                shapley=f"sum(IF(fails, size * ({shapley_weight}), 0))",
            )
        )
        .withColumn("filter", expr("substr(filter_order, step, 1)"))
    )
