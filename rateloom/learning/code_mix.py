"""Specialty classification and peer clustering of TINs based on their priced codes."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import CountVectorizer, Normalizer, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    col,
    collect_list,
    count,
    expr,
    get,
    isnull,
    lit,
    sort_array,
    to_json,
    when,
)

from rateloom.functions.digests import is_held_out
from rateloom.model.bundle import Bundle
from rateloom.model.providers import tin_specialties
from rateloom.operators.joins import lookup_join
from rateloom.schemas import CODE_KEY
from rateloom.session import log_report
from rateloom.sources import files
from rateloom.sources.scratch import materialize
from rateloom.sources.stored import StoredTable

_MAX_VOCAB_SIZE = 2**31 - 1


def predict_specialty(
    bundle: Bundle, facilities: DataFrame, model_path: str
) -> DataFrame:
    """Predict each priced TIN's specialty from its codes with a naive Bayes classifier.

    The model is fitted on the ``train`` split, saved to ``model_path`` and reloaded for inference.
    Its accuracy on the ``test`` split is logged.
    """
    labels = tin_specialties(bundle, facilities).toDF("tin_id", "known_specialty")
    split = (
        when(isnull("known_specialty"), "unlabelled")
        .when(is_held_out("tin_id"), "test")
        .otherwise("train")
    )
    tins = tin_codes(bundle).join(labels, "tin_id", "left")
    tins = materialize(tins.withColumn("data_split", split))
    train_df = tins.filter("data_split = 'train'")
    columns = ("tin_id", "known_specialty", "data_split")
    if train_df.isEmpty():
        return tins.selectExpr(
            *columns,
            "string(NULL) AS predicted_specialty",
            "double(NULL) AS confidence",
        )
    with files.publishing(tins.sparkSession, model_path) as staging_path:
        _build_specialty_pipeline().fit(train_df).save(staging_path)
    predictions = apply_specialty_model(tins, PipelineModel.load(model_path))
    predictions = materialize(
        predictions.select(*columns, "predicted_specialty", "confidence")
    )
    log_report("test accuracy", specialty_accuracy(predictions))
    return predictions


def apply_specialty_model(tins: DataFrame, model: PipelineModel) -> DataFrame:
    """Add ``predicted_specialty`` and ``confidence`` to the output of ``tin_codes``."""
    indexer, vectorizer, classifier = model.stages
    return classifier.transform(vectorizer.transform(tins)).select(
        *tins.columns,
        get(lit(indexer.labels), col("prediction").cast("int")).alias(
            "predicted_specialty"
        ),
        array_max(vector_to_array(col("probability"))).alias("confidence"),
    )


def specialty_accuracy(predictions: DataFrame) -> DataFrame:
    """Compute the accuracy on the test split for each specialty."""
    return (
        predictions.filter("data_split = 'test'")
        .groupBy("known_specialty")
        .agg(
            count("*").alias("test_rows"),
            expr("avg(int(predicted_specialty = known_specialty)) AS accuracy"),
        )
    )


def provider_peer_groups(
    bundle: Bundle, centroid_table: StoredTable, num_clusters: int = 8
) -> DataFrame:
    """Cluster the priced TINs with k-means on their L2-normalized code vectors.

    Centroids are written to ``centroid_table`` as rows of ``peer_group, code, mean``. ``distance``
    is the Euclidean distance from each TIN to its stored centroid.
    """
    tins = materialize(tin_codes(bundle))
    if tins.isEmpty():
        assignments = tins.withColumn("peer_group", lit(0))
    else:
        assignments = _build_clustering_pipeline(num_clusters).fit(tins).transform(tins)
    assignments = materialize(assignments.select("tin_id", "codes", "peer_group"))
    entries = assignments.selectExpr(
        "tin_id",
        "peer_group",
        "1 / sqrt(size(codes)) AS entry",
        "explode(codes) AS code",
    )
    sums = entries.groupBy("peer_group", "code").agg(F.sum("entry").alias("entries"))
    sums_with_counts = lookup_join(
        sums, assignments.groupBy("peer_group").count(), "peer_group"
    )
    centroid_table.replace(
        sums_with_counts.selectExpr("peer_group", "code", "entries / count AS mean")
    )

    centroids = centroid_table.read()
    squared_norms = centroids.groupBy("peer_group").agg(
        expr("sum(mean * mean) AS mean_square")
    )
    dot_products = lookup_join(entries, centroids, ["peer_group", "code"]).groupBy(
        "tin_id", "peer_group"
    )
    dot_products = dot_products.agg(
        count("*").alias("code_count"), expr("sum(entry * mean) AS dot")
    )
    return lookup_join(dot_products, squared_norms, "peer_group").selectExpr(
        "tin_id",
        "code_count",
        "peer_group",
        "sqrt(greatest(1 - 2 * dot + mean_square, 0)) AS distance",
    )


def tin_codes(bundle: Bundle) -> DataFrame:
    """Collect the distinct ``codes`` in each TIN's base offers, bounded by the code set's size."""
    pairs = bundle.priced_tins(*CODE_KEY, base_only=True)
    codes = sort_array(collect_list(to_json(array(*CODE_KEY))))
    return pairs.groupBy("tin_id").agg(codes.alias("codes"))


def _build_specialty_pipeline() -> Pipeline:
    return Pipeline(
        stages=[
            StringIndexer(inputCol="known_specialty", outputCol="label"),
            CountVectorizer(
                inputCol="codes", outputCol="features", vocabSize=_MAX_VOCAB_SIZE
            ),
            NaiveBayes(smoothing=0.5),
        ]
    )


def _build_clustering_pipeline(num_clusters: int) -> Pipeline:
    return Pipeline(
        stages=[
            CountVectorizer(
                inputCol="codes", outputCol="flags", vocabSize=_MAX_VOCAB_SIZE
            ),
            Normalizer(inputCol="flags", outputCol="features"),
            KMeans(
                k=num_clusters,
                predictionCol="peer_group",
                maxIter=100,
                tol=1e-3,
                seed=1,
            ),
        ]
    )
