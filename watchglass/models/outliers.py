"""Unsupervised outlier detection that compares merchants with their peer group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count_distinct,
    count_if,
    greatest,
    lit,
    log,
    log1p,
    mode,
    nvl2,
    percentile_approx,
    sqrt,
    stddev_samp,
    struct,
    try_divide,
    upper,
)

from watchglass.functions.grades import round_score
from watchglass.functions.text import null_to_empty
from watchglass.functions.times import DAY, event_ms, floor_to, is_night
from watchglass.operators.ordering import ordered_scan, row_count
from watchglass.operators.skew import lookup_join
from watchglass.scratch import materialize

# Minimum z-score denominator for each feature, which applies when peers are nearly identical.
FEATURE_MIN_SCALES = {
    "volume": 0.25,
    "amount_level": 0.1,
    "amount_spread": 0.05,
    "night_share": 0.03,
    "refund_share": 0.03,
    "peak_day_share": 0.03,
    "repeat_sender_share": 0.05,
}
# A category with fewer merchants than this is compared with all merchants instead.
MIN_PEERS = 8
ALL_MERCHANTS = "*"
# Payment count at which a merchant's shares and averages get half weight.
SHRINKAGE_PRIOR_PAYMENTS = 10
OUTLIER_Z_THRESHOLD = 3.5
# The interquartile range of a normal distribution, in standard deviations.
_NORMAL_IQR = 1.349


def build_merchant_features(payments: DataFrame) -> DataFrame:
    """Compute features for each merchant, defined as any receiver of a payment with a merchant category."""
    valid_payments = payments.where(col("receiver_id").isNotNull()).select(
        "receiver_id",
        "sender_id",
        "merchant_category",
        "amount",
        upper(null_to_empty("currency")).alias("currency"),
        log1p(F.abs("amount")).alias("size"),
        event_ms().alias("event_ms"),
    )
    # Centre log amounts on the per-currency mean, so no exchange rates are needed.
    currency_means = valid_payments.groupBy("currency").agg(
        avg("size").alias("usual_size")
    )
    centred_log_amount = col("size") - col("usual_size")
    count = F.count("*")
    receiver_stats = (
        lookup_join(valid_payments, currency_means, ["currency"])
        .groupBy("receiver_id")
        .agg(
            mode("merchant_category", deterministic=True).alias("category"),
            count.alias("payment_count"),
            log(count).alias("volume"),
            avg(centred_log_amount).alias("amount_level"),
            stddev_samp(centred_log_amount).alias("amount_spread"),
            (count_if(is_night(col("event_ms"))) / count).alias("night_share"),
            (count_if(col("amount") < 0) / count).alias("refund_share"),
        )
    )
    daily_counts = valid_payments.groupBy(
        "receiver_id", floor_to(col("event_ms"), DAY)
    ).count()
    peak_shares = daily_counts.groupBy("receiver_id").agg(
        ((F.max("count") - 1) / F.sum("count")).alias("peak_day_share")
    )
    distinct_sender_ratio = try_divide(
        count_distinct("sender_id"), F.count("sender_id")
    )
    repeat_shares = valid_payments.groupBy("receiver_id").agg(
        (1 - distinct_sender_ratio).alias("repeat_sender_share")
    )
    return (
        receiver_stats.where(col("category").isNotNull())
        .join(peak_shares, "receiver_id")
        .join(repeat_shares, "receiver_id")
    )


def rank_outliers(payments: DataFrame) -> DataFrame:
    """Rank all merchants by how far their features deviate from their category's baseline.

    The baseline is the peer group's median and interquartile range, which are robust to outliers.
    ``outlier_score`` is the L2 norm of the z-scores, ``main_trait`` is the feature with the largest
    absolute z-score, and ``is_outlier`` is true if that value exceeds 3.5.
    """
    merchants = materialize(build_merchant_features(payments))
    quartiles = [
        percentile_approx(feature, [0.25, 0.5, 0.75]).alias(feature)
        for feature in FEATURE_MIN_SCALES
    ]
    baseline = struct(F.count("*").alias("peer_count"), *quartiles)
    by_category = (
        merchants.groupBy("category")
        .agg(baseline.alias("own"))
        .where(col("own.peer_count") >= MIN_PEERS)
    )
    with_baseline = lookup_join(
        merchants, by_category, ["category"], "left"
    ).withColumn("norm", coalesce("own", merchants.select(baseline).scalar()))
    z_scores = with_baseline.select(
        "receiver_id",
        nvl2("own", "category", lit(ALL_MERCHANTS)).alias("peer_group"),
        "norm.peer_count",
        "payment_count",
        *(_z_score(feature).alias(f"{feature}_z") for feature in FEATURE_MIN_SCALES),
    )
    l2_norm = round_score(
        sqrt(sum(col(f"{feature}_z") ** 2 for feature in FEATURE_MIN_SCALES))
    )
    top_feature = greatest(
        *(
            struct(F.abs(f"{feature}_z").alias("z"), lit(feature).alias("trait"))
            for feature in FEATURE_MIN_SCALES
        )
    )
    scored = z_scores.withColumns(
        {
            "outlier_score": l2_norm,
            "main_trait": top_feature.trait,
            "is_outlier": top_feature.z > OUTLIER_Z_THRESHOLD,
            "order": -l2_norm,
        }
    )
    ranked = (
        ordered_scan(scored, [], ["order", "receiver_id"])
        .before(ahead=row_count())
        .rows()
    )
    return ranked.select(
        (col("ahead") + 1).alias("rank_no"), *scored.drop("order").columns
    )


def _z_score(feature: str) -> Column:
    q1, median, q3 = (col("norm")[feature][i] for i in range(3))
    z = (col(feature) - median) / greatest(
        (q3 - q1) / _NORMAL_IQR, lit(FEATURE_MIN_SCALES[feature])
    )
    # Volume is exact at any sample size; the other features are noisy with few payments, so shrink them.
    shrinkage_factor = (
        1.0
        if feature == "volume"
        else sqrt(
            col("payment_count") / (col("payment_count") + SHRINKAGE_PRIOR_PAYMENTS)
        )
    )
    return round_score(coalesce(z * shrinkage_factor, lit(0.0)))
