"""Predefined corpus jobs. Each takes a SparkSession and a directory of Parquet tables.

The tables are ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, and quality and toxic
as 0 or 1) and ``embeddings`` (vec_id, embedding).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbflow.llm import language, mixing, packing, pii, quality, token_store, toxicity
from kerbflow.llm.exact_dedup import exact_duplicate_groups
from kerbflow.llm.neighbours import nearest_neighbours
from kerbflow.llm.simhash import near_duplicate_groups
from kerbflow.llm.tokenizing import Vocabulary
from kerbflow.sources.scratch import materialize, new_scratch_path

# Mixing weights, assigned round-robin to the sources sorted by name.
SOURCE_WEIGHTS = (1, 2, 3)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def is_held_out() -> Column:
    """Flag the 25% holdout split, whose labels are never trained on. Null ids are not held out."""
    return (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2).alias("held_out")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest cosine neighbours of each embedding whose id is divisible by 50."""
    embeddings = read_table(spark, data_dir, "embeddings")
    neighbours = nearest_neighbours(
        embeddings.filter(F.col("vec_id") % 50 == 0), embeddings, k=5
    )
    return neighbours.sortWithinPartitions("query_id", "rank")


def stored_token_digests(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Write all token ids to ``output_path``, read them back, and checksum them per document."""
    output_path = output_path or new_scratch_path(spark, "tokens")
    vocabulary = Vocabulary.from_file("byte_bpe_50k.json", end_id=2)
    token_store.write_tokens(
        read_table(spark, data_dir, "documents"), output_path, vocabulary
    )
    return _with_ids_checksum(token_store.read_tokens(spark, output_path))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and near-duplicate group."""
    groups = near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grade documents as low quality (0), good but toxic (1) or good (2); select grades 1 and 2."""
    documents = read_table(spark, data_dir, "documents")
    grade = F.when(F.col("quality") == 0, 0).when(
        F.col("quality") == 1, 2 - F.col("toxic")
    )
    ratings = _read_training_labels(spark, data_dir).select(
        "doc_id", grade.alias("grade")
    )
    graded = quality.with_grades(documents, quality.train(documents, ratings, grades=3))
    return graded.select(
        "doc_id", is_held_out(), "expected_grade", "tail_probability", "selected"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each document's language with character models fitted on the training split."""
    documents = read_table(spark, data_dir, "documents")
    predictions = language.identify(
        documents, language.train(documents.filter(~is_held_out()))
    )
    return predictions.select(
        "doc_id", is_held_out(), "lang_pred", "score", "cross_entropy", "accepted"
    )


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's PII spans, with counts and a digest of those marked ``certain``."""

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(formatted, ",")

    def count_spans(kind: str) -> Column:
        return F.size(F.filter(certain_spans, lambda span: span.kind == kind)).cast(
            "long"
        )

    certain_spans = F.filter("spans", lambda span: span.certain)
    return pii.find_personal_data(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(count_spans(kind).alias(f"n_{kind}") for kind in pii.CERTAIN_KINDS),
        F.sha2(format_spans(certain_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document when mixing by `SOURCE_WEIGHTS`."""
    plan = mixing.build_mixing_plan(
        read_table(spark, data_dir, "documents"), SOURCE_WEIGHTS
    )
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity and apply both the default and per-language thresholds."""
    documents = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", "lang"
    )
    classified = classify_toxicity(spark, documents, data_dir)
    predicted = (
        (F.col("score") >= toxicity.DEFAULT_THRESHOLD).cast("int").alias("predicted")
    )
    return classified.select(
        "doc_id", is_held_out(), "score", predicted, "threshold", "rejected"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document chunk in packed 4,096-token training sequences."""
    return pack_documents(read_table(spark, data_dir, "documents"))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group, in which the largest id is marked as kept."""
    digest = F.sha2(F.coalesce("text", F.lit("")), 256)
    documents = read_table(spark, data_dir, "documents").withColumn(
        "text_sha256", digest
    )
    return exact_duplicate_groups(documents, carry=("text_sha256",))


def classify_toxicity(
    spark: SparkSession, documents: DataFrame, data_dir: str
) -> DataFrame:
    """Return ``documents`` with ``text`` replaced by a toxicity verdict. Each text is scored once.

    The classifier is trained on the labelled documents in ``data_dir``. Thresholds are tuned on
    the labelled subset of ``documents``.
    """
    corpus = read_table(spark, data_dir, "documents")
    labels = _read_training_labels(spark, data_dir)
    model = toxicity.train(corpus, labels)
    scores = materialize(toxicity.with_score(documents, model).drop("text"))
    return toxicity.with_verdict(
        scores, toxicity.tune_language_thresholds(scores, labels)
    )


def pack_documents(documents: DataFrame) -> DataFrame:
    """Tokenize, chunk and pack ``documents``, replacing each chunk's token ids with a checksum."""
    vocabulary = Vocabulary.from_file("word_bpe_49k.json", end_id=1)
    return packing.pack_best_fit(
        _with_ids_checksum(packing.tokenize_and_split(documents, vocabulary))
    )


def _read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "labels").filter(~is_held_out())


def _with_ids_checksum(df: DataFrame) -> DataFrame:
    return df.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
