"""Jobs that run each operator on a full corpus table and format the result for reporting."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    array_position,
    col,
    concat_ws,
    get,
    length,
    lit,
    lower,
    lpad,
    map_from_arrays,
    regexp_replace,
    sha2,
    size,
    to_json,
    transform,
    trim,
)

from staymart.llm import licences, mixing, neighbours
from staymart.llm.corpus import MIXTURE, Corpus, is_holdout
from staymart.llm.decontamination import flag_contaminated
from staymart.llm.main_text import extract_main_text
from staymart.llm.quality import QUALITY_THRESHOLD, score_quality
from staymart.llm.secret_scan import PATTERNS, scan_secrets
from staymart.llm.simhash import find_near_duplicate_groups
from staymart.llm.substrings import remove_repeated_passages
from staymart.sources.scratch import materialise


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for every twentieth embedding."""
    vectors = Corpus(spark, data_dir).table("embeddings")
    queries = vectors.filter(col("vec_id") % 20 == 0)
    return neighbours.search(neighbours.build_index(vectors), queries, k=20)


def domain_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's domain posteriors, sampling rate and copy count for the target mix."""
    corpus = Corpus(spark, data_dir)
    documents = corpus.table("documents")
    classifier = corpus.domain_classifier(documents)
    memberships = materialise(mixing.compute_memberships(documents, classifier))
    plan = mixing.fit_rates(memberships, classifier.domains, MIXTURE)
    domain_names = lit(classifier.domains).cast("array<string>")
    posteriors = col("posteriors")
    top_domain_position = array_position(posteriors, array_max(posteriors)).cast("int")
    return memberships.withColumn("rate", plan.rate(posteriors)).select(
        "doc_id",
        get(domain_names, top_domain_position - 1).alias("domain"),
        array_max(posteriors).alias("confidence"),
        "n_tokens",
        "rate",
        mixing.copies(col("rate"), col("doc_id")).alias("copies"),
        to_json(map_from_arrays(domain_names, posteriors)).alias("posteriors"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, either verbatim or with different values."""
    corpus = Corpus(spark, data_dir)
    return flag_contaminated(corpus.table("documents"), corpus.table("benchmark"))


def licence_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licences that each document declares or matches in full."""
    licence_catalogue = licences.catalogue(licences.load_common_licences(spark))
    findings = licences.scan_licences(
        Corpus(spark, data_dir).table("documents"), licence_catalogue
    )
    return findings.withColumn("licences", array_join("licences", ","))


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each web page as plain text."""
    texts = extract_main_text(Corpus(spark, data_dir).table("pages"))
    return texts.withColumn("n_chars", length("text").cast("bigint"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's SimHash fingerprint and near-duplicate group."""
    groups = find_near_duplicate_groups(Corpus(spark, data_dir).table("documents"))
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def _format_spans(spans: Column) -> Column:
    def format_span(span: Column) -> Column:
        return concat_ws(":", span["kind"], span["start"], span["end"])

    return array_join(transform(spans, format_span), ",")


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locate credentials in each document using pattern matching and entropy checks."""
    findings = scan_secrets(Corpus(spark, data_dir).table("documents"))
    spans = col("spans")

    def filter_spans(*kinds: str) -> Column:
        return F.filter(spans, lambda span: span["kind"].isin(*kinds))

    return findings.select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in PATTERNS
        ),
        sha2(_format_spans(filter_spans(*PATTERNS)), 256).alias("base_sha256"),
        _format_spans(spans).alias("spans"),
    )


def token_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the corpus as compressed token ids, and list every document from the stored files."""
    corpus = Corpus(spark, data_dir)
    return corpus.store_tokens(corpus.table("documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate passages and report each document's word counts and remaining-text digest."""
    deduplicated = remove_repeated_passages(Corpus(spark, data_dir).table("documents"))
    normalised_text = trim(regexp_replace("text", r"\s\s+|[\t-\r]", " "))
    digest = sha2(normalised_text, 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_words", "n_removed", digest)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, predicted label and holdout flag."""
    corpus = Corpus(spark, data_dir)
    documents = corpus.table("documents")
    scores = score_quality(documents, corpus.quality_model(documents))
    prediction = (col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted")
    return scores.select("doc_id", is_holdout().alias("held_out"), "score", prediction)
