"""Test that the training sample matches a full sort while prefiltering limits the rows sorted."""

import pyarrow as pa
import pytest
from pyspark.sql.functions import xxhash64

from staymart.llm.labelled import prefilter_sample_candidates, sample_labelled_documents
from tests.compare import assert_same_rows
from tests.llm.rows import documents, table


@pytest.mark.parametrize("bound", [1, 500, 30_000])
def test_samples_rows_with_lowest_id_hashes(spark, bound):
    df = spark.range(20_000, numPartitions=7).selectExpr(
        "id AS doc_id", "'' AS text", "1 AS tag"
    )
    expected_df = df.orderBy(xxhash64("doc_id")).limit(bound)
    assert_same_rows(
        sample_labelled_documents(df, df, "tag", bound), expected_df.collect()
    )
    assert prefilter_sample_candidates(df, bound).count() < 1.2 * bound + 150


def test_unmatched_labels_do_not_count_towards_sample_limit(spark):
    docs_df = documents(spark, [(1, "one"), (2, None), (3, "three"), (None, "no id")])
    labels = [
        (1, 1),
        (1, 1),
        (2, 0),
        (3, None),
        (None, 1),
        *((n, 1) for n in range(10, 5000)),
    ]
    labels = table(spark, labels, doc_id=pa.int64(), tag=pa.int32())
    assert_same_rows(
        sample_labelled_documents(docs_df, labels, "tag", 2),
        [(1, "one", 1), (2, "", 0)],
    )
