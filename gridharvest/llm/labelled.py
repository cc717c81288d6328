"""Training data sampling for the document classifiers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, pmod, xxhash64

from gridharvest.llm.tasks import select_id_and_text, checkpoint_and_cleanup


def sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, label_col: str, max_rows: int
) -> DataFrame:
    """Return `doc_id`, binary `text` and `label` for at most `max_rows` labelled documents, sampled by id hash.

    Labels other than 0 and 1 are ignored, and a document with both is labelled 1. The row limit allows the
    sampled labels to be broadcast, which avoids shuffling the texts.
    """
    doc_labels = labels.selectExpr(
        "bigint(doc_id) AS doc_id", f"int(`{label_col}`) AS label"
    ).filter("label IN (0, 1)")
    texts = select_id_and_text(docs)
    doc_labels = checkpoint_and_cleanup(
        doc_labels.groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .join(texts, "doc_id", "semi")
    )
    fraction = max_rows / max(doc_labels.count(), 1)
    sampled_labels = doc_labels.filter(
        pmod(xxhash64("doc_id"), 1 << 32) / (1 << 32) < fraction
    )
    return texts.join(
        broadcast(sampled_labels.orderBy(xxhash64("doc_id")).limit(max_rows)), "doc_id"
    )
