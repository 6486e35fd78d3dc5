"""Member segmentation and recommendations for promotions, based on category usage.

Both use a sparse representation with one row per member and used category, so their cost does not
depend on the total number of categories.
"""

from datetime import date
from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    inline,
    lit,
    min_by,
    row_number,
    sequence,
    sort_array,
    struct,
    transform,
)
from pyspark.sql.types import StructType

from chargebook import defaults
from chargebook.functions.dates import start_of_day
from chargebook.functions.money import coalesce_zero
from chargebook.operators.ordered import with_row_number
from chargebook.session import run_concurrently
from chargebook.sources.ledger import Ledger, publish_table
from chargebook.sources.scratch import (
    materialize,
    materialize_lookup,
    materialize_parquet,
)

_K_MEANS_STARTS = 4
_USE = ["member_no", "category_no"]


def segment_members(
    spark: SparkSession,
    ledger_dir: str,
    segments: int = 5,
    output_dir: str | None = None,
) -> DataFrame:
    """Cluster members with k-means on the share of their charges in each category.

    Each segment's size and mean share per category are written to `segment_profiles`.
    """
    ledger = Ledger.open(spark, ledger_dir)
    categories = ledger.categories.select("category_no")
    usage = materialize(_count_category_usage(ledger, ledger.charges))
    features = _build_member_features(usage, categories)
    if features.isEmpty():
        assignments = features.withColumn("segment", lit(0))
    else:
        assignments = _fit_best_kmeans(features, segments).transform(features)
    assignments = materialize(assignments.drop("features"))

    sizes = assignments.groupBy("segment").agg(F.count("*").alias("member_count"))
    all_sizes = sizes.agg(collect_list(struct(*sizes.columns))).scalar()
    share_totals = (
        usage.join(assignments, "member_no")
        .groupBy("segment", "category_no")
        .agg(F.sum(col("charges") / col("charge_count")).alias("shares"))
    )
    mean_shares = (
        categories.withColumn("sizes", all_sizes)
        .select("category_no", inline("sizes"))
        .join(share_totals, ["segment", "category_no"], "left")
        .withColumn("mean_share", coalesce_zero("shares") / col("member_count"))
    )
    publish_table("segment_profiles", mean_shares.drop("shares"), output_dir)
    return assignments


def recommend_categories(
    spark: SparkSession,
    ledger_dir: str,
    learn_until: date = defaults.HOLDOUT_START,
    count: int = 2,
) -> DataFrame:
    """Recommend categories each member has not used, ranked by popularity among their peers.

    Peers are members with the same most frequent category. Categories that no peer uses are a
    fallback, ranked by overall member count. Training uses only charges before `learn_until`; `hit`
    indicates whether the member used the recommended category afterwards.
    """
    ledger = Ledger.open(spark, ledger_dir)
    is_train = col("charge_dt") < start_of_day(learn_until)
    usage = materialize(_count_category_usage(ledger, ledger.charges.where(is_train)))
    members = materialize(
        usage.groupBy("member_no").agg(_top_category(), F.count("*").alias("used"))
    )
    peer_counts = materialize(
        usage.join(members, "member_no")
        .groupBy("top_category_no", "category_no")
        .count()
    )
    totals = peer_counts.groupBy("category_no").agg(F.sum("count").alias("count"))
    global_counts = materialize(
        ledger.categories.join(totals, "category_no", "left").fillna(0, "count")
    )

    # A member's top `count` unused categories are always within the first `used + count` ranks.
    member_ranks = members.withColumn(
        "rank", explode(sequence(lit(1), col("used") + count))
    )

    def generate_candidates(
        counts: DataFrame, group_cols: list[str], tier: int
    ) -> DataFrame:
        ranking = with_row_number(
            counts, "rank", [-col("count"), "category_no"], group_cols
        )
        ranked = member_ranks.join(materialize_lookup(ranking), [*group_cols, "rank"])
        return ranked.select(
            *_USE, struct(lit(tier).alias("tier"), "rank").alias("merit")
        )

    recommendations = (
        generate_candidates(peer_counts, ["top_category_no"], 1)
        .union(generate_candidates(global_counts, [], 2))
        .join(usage, _USE, "left_anti")
        .groupBy(_USE)
        .agg(F.min("merit").alias("merit"))
        .withColumn(
            "place", row_number().over(Window.partitionBy("member_no").orderBy("merit"))
        )
        .where(col("place") <= count)
    )
    holdout_usage = ledger.charges.where(~is_train).groupBy(_USE).count()
    return recommendations.join(holdout_usage, _USE, "left").select(
        "member_no", "place", "category_no", col("count").isNotNull().alias("hit")
    )


def _count_category_usage(ledger: Ledger, charges: DataFrame) -> DataFrame:
    """Count `charges` per member and category, excluding unknown members and categories."""
    counts = charges.groupBy(_USE).agg(F.count("*").alias("charges"))
    matched = counts.join(ledger.categories, "category_no", "left_semi")
    return matched.join(ledger.members, "member_no", "left_semi")


def _top_category() -> Column:
    most_used = min_by("category_no", struct(-col("charges"), "category_no"))
    return most_used.alias("top_category_no")


def _build_member_features(usage: DataFrame, categories: DataFrame) -> DataFrame:
    """Compute each member's `charge_count`, top category and shares as a sparse `features` vector."""
    category_index = materialize_lookup(
        with_row_number(categories, "number", ["category_no"])
    )
    entry = struct((col("number") - 1).cast("int").alias("index"), "charges")
    members = (
        usage.join(category_index, "category_no")
        .groupBy("member_no")
        .agg(
            F.sum("charges").alias("charge_count"),
            _top_category(),
            sort_array(collect_list(entry)).alias("features"),
        )
    )
    # No built-in function creates a sparse vector, so round-trip its four fields through Parquet.
    vector = struct(
        lit(0).cast("byte").alias("type"),
        lit(category_index.count()).alias("size"),
        col("features.index").alias("indices"),
        transform("features.charges", lambda n: n / col("charge_count")).alias(
            "values"
        ),
    )
    schema = StructType(members.schema.fields[:-1]).add("features", VectorUDT())
    return materialize_parquet(members.withColumn("features", vector), schema)


def _fit_best_kmeans(vectors: DataFrame, segments: int) -> KMeansModel:
    """Return the lowest-cost fit across several seeds, as one run often hits a poor local optimum."""

    def fit(seed: int) -> KMeansModel:
        kmeans = KMeans(
            k=segments, predictionCol="segment", maxIter=30, tol=5e-3, seed=seed
        )
        return kmeans.fit(vectors)

    models = run_concurrently(
        vectors.sparkSession, [partial(fit, n) for n in range(_K_MEANS_STARTS)]
    )
    return min(models, key=lambda model: model.summary.trainingCost)
