"""Mine frequent service bundles and recommend services to customers."""

import math
from datetime import date
from fractions import Fraction

import numpy as np
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    bool_or,
    ceil,
    col,
    collect_list,
    collect_set,
    count_if,
    desc,
    explode,
    hypot,
    inline,
    lit,
    log2,
    posexplode,
    product,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from starloom.functions.columns import all_not_null
from starloom.functions.times import date_of
from starloom.operators.clustering import (
    coordinate,
    fit_centroids,
    nearest_centroid,
    numeric_array_literal,
)
from starloom.operators.frames import literal_rows
from starloom.runtime.scratch import materialise, materialise_with_metrics

NUM_CLUSTERS = 8
NUM_HASH_FEATURES = 1 << 12

# Customer count at which a cluster's own usage rates and the global prior have equal weight.
PRIOR_CUSTOMERS = 50

_BUNDLE_SCHEMA = (
    "service_ids string, bundle_size int, sessions long, support double, lift double"
)


def find_frequent_bundles(
    session_services: DataFrame,
    min_support: Fraction = Fraction(1, 200),
    min_sessions: int = 3,
) -> DataFrame:
    """Return every frequent itemset of two or more services, with its support and lift.

    Infrequent services are dropped before baskets are built, and single-item baskets after, as
    neither can contribute to a bundle. This bounds basket size at the mean size divided by
    ``min_support``, and FP-growth finds the itemsets without enumerating any basket's subsets.
    """
    session_count = session_services.select("sessionid").distinct().count()
    min_count = max(min_sessions, math.ceil(min_support * session_count))
    frequent_services = materialise(
        session_services.groupBy("serviceid").count().filter(col("count") >= min_count)
    )
    baskets, metrics = materialise_with_metrics(
        session_services.join(frequent_services, "serviceid", "left_semi")
        .groupBy("sessionid")
        .agg(collect_set("serviceid").alias("items"))
        .filter("size(items) > 1")
        .select("items"),
        size=F.count("*"),
    )
    if metrics["size"] < min_count:
        return literal_rows(session_services.sparkSession, [], _BUNDLE_SCHEMA)

    # MLlib uses ceil(minSupport * basket count); subtract 0.5 to absorb floating-point error.
    itemsets = (
        FPGrowth(minSupport=(min_count - 0.5) / metrics["size"])
        .fit(baskets)
        .freqItemsets
    )
    support = col("freq") / session_count
    return (
        itemsets.filter("size(items) > 1")
        .select(
            sort_array("items").alias("ids"),
            "freq",
            explode("items").alias("serviceid"),
        )
        .join(frequent_services, "serviceid")
        .groupBy("ids", "freq")
        .agg(product(col("count") / session_count).alias("by_chance"))
        .select(
            array_join(col("ids").cast("array<string>"), ",").alias("service_ids"),
            size("ids").alias("bundle_size"),
            col("freq").alias("sessions"),
            support.alias("support"),
            (support / col("by_chance")).alias("lift"),
        )
    )


def recommend_unused_services(
    sessions: DataFrame, session_services: DataFrame, cutoff: date, top_k: int = 3
) -> DataFrame:
    """Recommend the ``top_k`` services that each customer had not used before ``cutoff``.

    Customers are clustered by service usage, and ``score`` is the smoothed share of their cluster
    that uses the service. For a customer who has used n services, all recommendations are in the
    cluster's top n + ``top_k``, so only those candidates are scored. ``taken`` indicates whether
    the customer used the service on or after the cutoff, and is never used for scoring.
    """
    before_cutoff = date_of("starttime") < cutoff
    usage = materialise(
        session_services.join(
            sessions.filter(all_not_null("customerid", "starttime")), "sessionid"
        )
        .groupBy("customerid", "serviceid")
        .agg(
            count_if(before_cutoff).alias("times"),
            bool_or(~before_cutoff).alias("taken"),
        )
    )
    past_usage = usage.filter("times > 0")
    customer_clusters = _cluster_customers(past_usage)
    ranked_services = _rank_services(past_usage, customer_clusters)

    candidate_ranks = sequence(lit(1), (col("services") + top_k).cast("int"))
    candidates = customer_clusters.withColumn("rank", explode(candidate_ranks))
    recommendation_rank = row_number().over(
        Window.partitionBy("customerid").orderBy("rank")
    )
    return (
        candidates.join(ranked_services, ["taste", "rank"])
        .join(usage, ["customerid", "serviceid"], "left")
        .fillna({"times": 0, "taken": False})
        .filter("times = 0")
        .select(
            "customerid",
            recommendation_rank.alias("place"),
            "serviceid",
            "score",
            "taken",
        )
        .filter(col("place") <= top_k)
    )


def _cluster_customers(past_usage: DataFrame) -> DataFrame:
    """Cluster customers by TF-IDF vector, returning ``services`` (count) and ``taste`` (cluster)."""
    # Feature hashing bounds both the vector size and the data collected to the driver.
    feature = (
        xxhash64("serviceid")
        .bitwiseAND(NUM_HASH_FEATURES - 1)
        .cast("int")
        .alias("feature")
    )
    log_tf = ceil(log2(F.sum("times") + 1)).alias("weight")
    tf_vector = sort_array(collect_list(struct("feature", "weight"))).alias("habits")
    customers, metrics = materialise_with_metrics(
        past_usage.groupBy("customerid", feature)
        .agg(log_tf, F.count("*").alias("services"))
        .groupBy("customerid")
        .agg(tf_vector, F.sum("services").alias("services")),
        size=F.count("*"),
    )
    doc_freq = np.zeros(NUM_HASH_FEATURES)
    for index, count in (
        customers.select(inline("habits")).groupBy("feature").count().collect()
    ):
        doc_freq[index] = count
    idf = numeric_array_literal(
        np.log((metrics["size"] + 1) / (doc_freq + 1)) * (doc_freq > 0)
    )
    dense_index = numeric_array_literal(np.cumsum(doc_freq > 0) - 1)

    def tf_idf(term: Column) -> Column:
        return term["weight"] * idf[term["feature"]]

    def normalise(norm: Column) -> Column:
        def to_coordinate(term: Column) -> Column:
            value = when(norm > 0, tf_idf(term) / norm).otherwise(0.0)
            return coordinate(dense_index[term["feature"]].cast("int"), value)

        return transform("habits", to_coordinate)

    point = aggregate(
        "habits", lit(0.0), lambda acc, x: hypot(acc, tf_idf(x)), normalise
    )
    customer_vectors = materialise(
        customers.select("customerid", "services", point.alias("point"))
    )
    point_counts = materialise(customer_vectors.groupBy("point").count())
    centroids = fit_centroids(
        point_counts, int(np.count_nonzero(doc_freq)), NUM_CLUSTERS, passes=10
    )
    cluster = nearest_centroid(col("point"), centroids).alias("taste")
    return materialise(customer_vectors.select("customerid", "services", cluster))


def _rank_services(past_usage: DataFrame, customer_clusters: DataFrame) -> DataFrame:
    """Score and rank every service per cluster. Each window partition has one row per service."""
    cluster_sizes = dict(customer_clusters.groupBy("taste").count().collect())
    cluster_size = lit([cluster_sizes.get(i, 0) for i in range(NUM_CLUSTERS)])[
        col("taste")
    ]
    user_counts = array(*(count_if(col("taste") == i) for i in range(NUM_CLUSTERS)))
    prior_share = col("all_users") / max(1, sum(cluster_sizes.values()))
    score = (col("users") + PRIOR_CUSTOMERS * prior_share) / (
        cluster_size + PRIOR_CUSTOMERS
    )
    rank_window = Window.partitionBy("taste").orderBy(desc("score"), "serviceid")
    return materialise(
        past_usage.join(customer_clusters, "customerid")
        .groupBy("serviceid")
        .agg(F.count("*").alias("all_users"), user_counts.alias("users"))
        .select("serviceid", "all_users", posexplode("users").alias("taste", "users"))
        .select("taste", "serviceid", score.alias("score"))
        .withColumn("rank", row_number().over(rank_window))
    )
