"""From raw documents to training tokens: filter, deduplicate, decontaminate, mix and encode.

    python corpus_pipeline.py /data/corpus /data/warehouse

Each stage consumes the output of the previous one. All but the last preserve the input schema, so
extra columns pass through. Null text is treated as empty, and empty input produces empty output.
Rows with null or duplicate ids are dropped in the near-duplicate stage. See each operator's
docstring for its edge-case handling.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from staymart.llm import mixing
from staymart.llm.corpus import MIXTURE, Corpus
from staymart.llm.decontamination import drop_contaminated
from staymart.llm.quality import drop_low_quality
from staymart.llm.simhash import drop_near_duplicates
from staymart.session import build_session
from staymart.sources.scratch import materialise
from staymart.sources.store import WAREHOUSE_SETTING


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier. Keep all if there are no labels."""
    return drop_low_quality(docs, Corpus(spark, sf_dir).quality_model(docs))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each group of near duplicates."""
    return drop_near_duplicates(docs, shingle=3, max_distance=3)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return drop_contaminated(docs, Corpus(spark, sf_dir).table("benchmark"))


def mix_domains(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to match each domain's target share of tokens."""
    classifier = Corpus(spark, sf_dir).domain_classifier(docs)
    plan = mixing.fit_rates(
        mixing.compute_memberships(docs, classifier), classifier.domains, MIXTURE
    )
    return mixing.resample(docs, classifier, plan)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the token store and return each document's stored location, length and checksum."""
    return Corpus(spark, sf_dir).store_tokens(docs)


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("mixing", mix_domains),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materialising each result to shared storage."""
    docs = Corpus(spark, sf_dir).table("documents")
    for _, stage in STAGES:
        docs = materialise(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "corpus", help="folder with the tables documents, labels and benchmark"
    )
    parser.add_argument(
        "warehouse", help="the token store is written below its tokens/"
    )
    args = parser.parse_args()
    spark = build_session("corpus pipeline", {WAREHOUSE_SETTING: args.warehouse})
    totals = count("*").alias("documents"), F.sum("n_tokens").alias("tokens")
    run(spark, args.corpus).agg(*totals).show()


if __name__ == "__main__":
    main()
