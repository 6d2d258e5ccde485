"""Case segmentation by activity volume and activity mix."""

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame, SparkSession

from caseledger.functions.events import IS_SUBEVENT
from caseledger.functions.sql import literal
from caseledger.functions.times import plausible
from caseledger.operators.frames import aggregate
from caseledger.sources.tables import read_table
from caseledger.workspace import materialize

FEATURES = {
    "log_activities": "ln(count(*))",
    "sub_share": f"count_if({IS_SUBEVENT}) / count(*)",
    "standalone_share": "count_if(id_workflow_instancia IS NULL) / count(*)",
    "open_share": f"count_if({plausible('cumprido_em')} IS NULL) / count(*)",
}


def build_case_features(activities: DataFrame, cases: DataFrame) -> DataFrame:
    """Compute ``FEATURES`` for every registered case that has activities."""
    return aggregate(activities, ["id_processo AS pj"], **FEATURES).join(
        cases.selectExpr("pj"), "pj"
    )


def segment_cases(features: DataFrame, n_segments: int = 5, seed: int = 0) -> DataFrame:
    """Assign each case a ``segment`` by running k-means on the standardized features."""
    features = materialize(features)
    feature_stats = features.selectExpr(
        *(
            f"array(avg({f}), IF(min({f}) < max({f}), stddev_pop({f}), 0))"
            for f in FEATURES
        )
    ).first()
    scaled_exprs = [
        f"coalesce(({name} - {literal(mean)}) / {literal(stddev)}, 0)"
        for name, (mean, stddev) in zip(FEATURES, feature_stats, strict=True)
        if stddev
    ]
    if not scaled_exprs:
        return features.selectExpr("*", "0 AS segment")
    feature_vectors = features.selectExpr(
        "*", f"array({', '.join(scaled_exprs)}) AS features"
    )
    k_means = KMeans(
        k=n_segments, seed=seed, maxIter=100, tol=0.01, predictionCol="segment"
    )
    return k_means.fit(feature_vectors).transform(feature_vectors).drop("features")


def case_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster cases into five segments by activity volume and activity mix."""
    activities = read_table(spark, data_dir, "tramitacao")
    return segment_cases(
        build_case_features(activities, read_table(spark, data_dir, "cad_processo"))
    )
