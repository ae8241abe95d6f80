"""Corpus table access and the configuration shared by the jobs and the pipeline."""

import os
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, size

from staymart.llm.additive_model import AdditiveModel
from staymart.llm.domains import DomainClassifier, fit_domain_classifier
from staymart.llm.mixing import Mixture
from staymart.llm.quality import fit_quality_model
from staymart.llm.token_store import read_tokens, write_tokens
from staymart.sources.store import Warehouse

TOKENIZER_FILE = "byte_bpe_50k.json"

# Domains are languages. English is downsampled in favour of the others; no document is repeated.
DOMAIN_COLUMN = "lang"
MIXTURE = Mixture(
    {"en": 0.52, "de": 0.18, "fr": 0.18, "es": 0.12}, token_share=0.7, max_rate=1.0
)


def is_holdout() -> Column:
    """Check whether a document is in the 20% holdout set, whose labels are never trained on."""
    return crc32(col("doc_id").cast("string")) % 5 == 0


@dataclass(frozen=True)
class Corpus:
    """The tables `<data_dir>/<name>.parquet`: documents, labels, benchmark, pages, embeddings."""

    spark: SparkSession
    data_dir: str

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.data_dir}/{name}.parquet")

    def quality_model(self, documents: DataFrame) -> AdditiveModel:
        """Fit the quality model on the labelled `documents`, excluding the holdout set."""
        return fit_quality_model(documents, self.table("labels").filter(~is_holdout()))

    def domain_classifier(self, documents: DataFrame) -> DomainClassifier:
        """Fit the domain classifier on the domain tags of the labelled `documents`."""
        tags = documents.select("doc_id", col(DOMAIN_COLUMN).alias("domain"))
        return fit_domain_classifier(
            documents, tags.join(self.table("labels"), "doc_id", "semi")
        )

    def store_tokens(
        self, documents: DataFrame, tokenizer_dir: str | None = None
    ) -> DataFrame:
        """Write a new token store under the warehouse's `tokens/` and read back its metadata."""
        tokenizer_path = (
            f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/{TOKENIZER_FILE}"
        )
        output_dir = f"{Warehouse.of(self.spark).root}/tokens/{uuid4().hex}"
        write_tokens(documents, output_dir, tokenizer_path)
        n_tokens = size("ids").cast("bigint").alias("n_tokens")
        return read_tokens(self.spark, output_dir).select(
            "doc_id", "start", n_tokens, "ids_crc32"
        )
