"""Suggest imputed values for quarantined rows based on the feed's history.

Both models train only on rows older than the feed's last week and use that week as a holdout set, so every run reports
out-of-sample performance.
"""

import logging
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersieve.functions.columns import is_finite, zero_if_null
from ordersieve.functions.days import timestamp_ntz_literal
from ordersieve.operators.joins import join_lookup
from ordersieve.operators.ranking import lower_median
from ordersieve.orders import COUNTRIES, read_orders
from ordersieve.sources.sinks import overwrite
from ordersieve.sources.tables import ROW_TAG, join_path, read_table
from ordersieve.sources.workspace import resolve_output_path, staged

log = logging.getLogger(__name__)

HOLDOUT_PERIOD = timedelta(hours=168)

HOME_PRIOR_WEIGHT = 3
"""Weight of the home-country prior, as an equivalent number of the customer's own orders."""

HOME_SMOOTHING_WEIGHT = 10
"""Pseudo-count of customers that smooths each prior towards the home country when history is sparse."""


def estimate_missing_amount(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Estimate the amount for rows where it is null and for all rows in the holdout week.

    The estimate is the product's median, which minimises absolute error and is robust to the feed's extreme outliers.
    Unknown products fall back to the overall median.
    """
    root = resolve_output_path(spark, output_root)
    orders = _with_recent_flag(
        read_orders(spark, data_dir, keep=["received_at", ROW_TAG])
    )
    is_labelled = is_finite("amount") & (F.col("amount") >= 0)

    medians = _compute_median_amounts(orders.where(is_labelled & ~F.col("recent")))
    model = overwrite(medians, join_path(root, "models/order_amount"))
    overall_row = model.where("product_id IS NULL").first()

    scoring_df = orders.where("recent OR amount IS NULL")
    estimate = F.coalesce(
        "median", F.lit(overall_row["median"] if overall_row else 0.0)
    ).alias("estimated_amount")
    estimates = join_lookup(
        scoring_df, model, ["product_id"], spread_by=[ROW_TAG]
    ).select("order_id", "product_id", "received_at", "amount", estimate)
    stored_df = overwrite(estimates, join_path(root, "suggestions/order_amount"))
    _log_holdout_metric(
        "mean absolute error",
        stored_df.where(is_labelled),
        F.abs(F.col("amount") - F.col("estimated_amount")),
    )
    return stored_df


def suggest_missing_country(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Suggest a country, with its probability, for rows without a valid country and for all rows in the holdout week.

    The prior comes from customers with the same home country; a customer's own order history gradually outweighs it.
    """
    orders = _with_recent_flag(
        read_orders(spark, data_dir, keep=["received_at", ROW_TAG])
    )
    is_labelled = F.isnotnull("country") & F.col("country").isin(*COUNTRIES)

    country_counts = (
        orders.where(is_labelled & ~F.col("recent") & F.isnotnull("customer_id"))
        .groupBy("customer_id")
        .agg(
            *(
                F.count_if(F.col("country") == country).alias(country)
                for country in COUNTRIES
            )
        )
    )
    home_countries = read_table(spark, data_dir, "customers").where(
        F.col("home_country").isin(*COUNTRIES)
    )
    with staged(
        country_counts.join(
            home_countries.select("customer_id", "home_country"), "customer_id", "full"
        )
    ) as customers:
        suggestions = _predict_countries(
            orders.where(F.col("recent") | ~is_labelled), customers
        )
        stored_df = overwrite(
            suggestions,
            resolve_output_path(spark, output_root, "suggestions/order_country"),
        )
    _log_holdout_metric(
        "accuracy",
        stored_df.where(is_labelled),
        (F.col("country") == F.col("suggested_country")).cast("int"),
    )
    return stored_df


def _predict_countries(orders: DataFrame, customers: DataFrame) -> DataFrame:
    priors = _country_priors(customers)
    weights = F.array(
        *(
            zero_if_null(country) + priors[index] * HOME_PRIOR_WEIGHT
            for index, country in enumerate(COUNTRIES)
        )
    )
    weighted_df = join_lookup(
        orders, customers, ["customer_id"], spread_by=[ROW_TAG]
    ).withColumn("weights", weights)
    max_weight = F.array_max("weights")
    return weighted_df.select(
        "order_id",
        "customer_id",
        "received_at",
        "country",
        F.element_at(
            F.lit(list(COUNTRIES)), F.array_position("weights", max_weight).cast("int")
        ).alias("suggested_country"),
        (
            max_weight / sum(F.col("weights")[index] for index in range(len(COUNTRIES)))
        ).alias("confidence"),
    )


def _compute_median_amounts(orders: DataFrame) -> DataFrame:
    """Compute the exact ``median`` amount per product, plus the overall median under a null ``product_id``."""
    exploded_df = orders.select(
        F.explode(F.array_distinct(F.array("product_id", F.lit(None)))).alias(
            "product_id"
        ),
        "amount",
    )
    return lower_median(exploded_df, ["product_id"], "amount").withColumnRenamed(
        "amount", "median"
    )


def _country_priors(customers: DataFrame) -> Column:
    """Return the prior distribution over order countries, given a row's ``home_country``.

    Customers are weighted equally, so a guest account with millions of orders can't dominate its home country's prior.
    Customers without a home country get the overall distribution, smoothed towards the first of ``COUNTRIES``.
    """
    order_count = sum(F.col(country) for country in COUNTRIES)
    shares_df = customers.groupBy("home_country").agg(
        *(F.sum(F.col(name) / order_count) for name in COUNTRIES)
    )
    shares_by_home = {
        home_country: [share or 0.0 for share in shares]
        for home_country, *shares in shares_df.collect()
    }

    def build_prior(share_vectors: list[list[float]], default_country: str) -> Column:
        counts = [
            sum(vector[index] for vector in share_vectors)
            + (HOME_SMOOTHING_WEIGHT if country == default_country else 0)
            for index, country in enumerate(COUNTRIES)
        ]
        return F.lit([count / sum(counts) for count in counts])

    home_country = F.col("home_country")
    home_priors = (
        F.when(
            home_country == name,
            build_prior([shares_by_home[name]] if name in shares_by_home else [], name),
        )
        for name in COUNTRIES
    )
    return F.coalesce(
        *home_priors, build_prior(list(shares_by_home.values()), COUNTRIES[0])
    )


def _with_recent_flag(orders: DataFrame) -> DataFrame:
    (max_received_at,) = orders.agg(F.max("received_at")).first()
    return orders.withColumn(
        "recent",
        (
            F.col("received_at")
            > timestamp_ntz_literal(max_received_at - HOLDOUT_PERIOD)
            if max_received_at
            else F.lit(False)
        ),
    )


def _log_holdout_metric(
    metric_name: str, holdout_df: DataFrame, row_metric: Column
) -> None:
    row_count, metric_value = holdout_df.agg(F.count("*"), F.avg(row_metric)).first()
    log.info("%s on %d held-out rows: %s", metric_name, row_count, metric_value)
