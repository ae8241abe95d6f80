"""Draw size-limited samples of labelled documents for classifier training."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, xxhash64

from staymart.llm.tasks import sanitize_text
from staymart.sources.scratch import materialise


def prefilter_sample_candidates(labels: DataFrame, max_samples: int) -> DataFrame:
    """Prefilter to the rows with the lowest id hashes, keeping about 10% more than `max_samples`.

    A sort with a limit moves `max_samples` rows from every partition into a single one. Hashes are
    uniformly distributed, so a threshold can discard non-candidates before that shuffle.
    """
    fraction = (1.1 * max_samples + 100) / max(labels.count(), 1)
    return labels.filter(xxhash64("doc_id") / 2.0**64 + 0.5 <= fraction)


def sample_labelled_documents(
    documents: DataFrame, labels: DataFrame, label_col: str, max_samples: int
) -> DataFrame:
    """Return `doc_id`, `text` and `label` for up to `max_samples` labels from `label_col`.

    Selects the labels of existing documents with the lowest id hashes, so the sample is independent
    of partitioning. Null and duplicate labels are dropped. Only the sample is broadcast, and no
    text is shuffled.
    """
    valid_labels = materialise(
        labels.select("doc_id", col(label_col).alias("label"))
        .dropna()
        .join(documents.select("doc_id"), "doc_id", "semi")
        .distinct()
    )
    sample = (
        prefilter_sample_candidates(valid_labels, max_samples)
        .orderBy(xxhash64("doc_id"), "doc_id", "label")
        .limit(max_samples)
    )
    return documents.select("doc_id", sanitize_text()).join(broadcast(sample), "doc_id")
