"""Every job with a SQL statement of the same result gives the same rows in DuckDB."""

import pytest

from tablekit.plans import customers, heroes, ingest, products, retail
from tablekit.streaming import invoices
from tests.sqlcompare import assert_same, duck

JOBS = {
    "heroes_per_race": (heroes.heroes_per_race, heroes.HEROES_PER_RACE_SQL),
    "heroes_of_race": (heroes.heroes_of_race, heroes.HEROES_OF_RACE_SQL),
    "heroes_missing_weight": (heroes.heroes_missing_weight, heroes.HEROES_MISSING_WEIGHT_SQL),
    "hero_valid_weights": (heroes.hero_valid_weights, heroes.HERO_VALID_WEIGHTS_SQL),
    "hero_race_cleaned": (heroes.hero_race_cleaned, heroes.HERO_RACE_CLEANED_SQL),
    "hero_weight_imputed": (heroes.hero_weight_imputed, heroes.HERO_WEIGHT_IMPUTED_SQL),
    "hero_weight_median": (heroes.hero_weight_median, heroes.HERO_WEIGHT_MEDIAN_SQL),
    "hero_weight_quartiles": (heroes.hero_weight_quartiles, heroes.HERO_WEIGHT_QUARTILES_SQL),
    "hero_weight_histogram": (heroes.hero_weight_histogram, heroes.HERO_WEIGHT_HISTOGRAM_SQL),
    "hero_weight_in_kg": (heroes.hero_weight_in_kg, heroes.HERO_WEIGHT_IN_KG_SQL),
    "hero_heavy_flag": (heroes.hero_heavy_flag, heroes.HERO_HEAVY_FLAG_SQL),
    "hero_measure_fences": (heroes.hero_measure_fences, heroes.HERO_MEASURE_FENCES_SQL),
    "hero_weight_outliers": (heroes.hero_weight_outliers, heroes.HERO_WEIGHT_OUTLIERS_SQL),
    "hero_measure_outliers": (heroes.hero_measure_outliers, heroes.HERO_MEASURE_OUTLIERS_SQL),
    "hero_weight_cut_index": (heroes.hero_weight_cut_index, heroes.HERO_WEIGHT_CUT_INDEX_SQL),
    "hero_weight_percentile_score": (heroes.hero_weight_percentile_score,
                                     heroes.HERO_WEIGHT_PERCENTILE_SCORE_SQL),
    "hero_weight_band_assign": (heroes.hero_weight_band_assign, heroes.HERO_WEIGHT_BAND_ASSIGN_SQL),
    "hero_weight_user_functions": (heroes.hero_weight_user_functions,
                                     heroes.HERO_WEIGHT_USER_FUNCTIONS_SQL),
    "hero_weight_band_counts": (heroes.hero_weight_band_counts, heroes.HERO_WEIGHT_BAND_COUNTS_SQL),
    "hero_weight_band_counts_imputed": (heroes.hero_weight_band_counts_imputed,
                                        heroes.HERO_WEIGHT_BAND_COUNTS_IMPUTED_SQL),
    "hero_weight_scaled": (heroes.hero_weight_scaled, heroes.HERO_WEIGHT_SCALED_SQL),
    "unmatched_hero_names": (heroes.unmatched_hero_names, heroes.UNMATCHED_HERO_NAMES_SQL),
    "hero_powers_join": (heroes.hero_powers_join, heroes.HERO_POWERS_JOIN_SQL),
    "hero_weight_features": (heroes.hero_weight_features, heroes.HERO_WEIGHT_FEATURES_SQL),
    "distinct_races": (heroes.distinct_races, heroes.DISTINCT_RACES_SQL),
    "race_distinct_count": (heroes.race_distinct_count, heroes.RACE_DISTINCT_COUNT_SQL),
    "hero_distinct_profile": (heroes.hero_distinct_profile, heroes.HERO_DISTINCT_PROFILE_SQL),
    "hero_null_profile": (heroes.hero_null_profile, heroes.HERO_NULL_PROFILE_SQL),
    "hero_weight_summary": (heroes.hero_weight_summary, heroes.HERO_WEIGHT_SUMMARY_SQL),
    "hero_valid_weight_summary": (heroes.hero_valid_weight_summary,
                                  heroes.HERO_VALID_WEIGHT_SUMMARY_SQL),
    "weight_stats_by_race": (heroes.weight_stats_by_race, heroes.WEIGHT_STATS_BY_RACE_SQL),
    "weight_stats_by_gender": (heroes.weight_stats_by_gender, heroes.WEIGHT_STATS_BY_GENDER_SQL),
    "duplicate_hero_names": (heroes.duplicate_hero_names, heroes.DUPLICATE_HERO_NAMES_SQL),
    "powers_per_hero": (heroes.powers_per_hero, heroes.POWERS_PER_HERO_SQL),
    "hero_name_repairs": (heroes.hero_name_repairs, heroes.HERO_NAME_REPAIRS_SQL),
    "power_prevalence": (heroes.power_prevalence, heroes.POWER_PREVALENCE_SQL),
    "retail_ingest_clean": (ingest.retail_ingest_clean, ingest.RETAIL_INGEST_CLEAN_SQL),
    "invalid_invoice_lines": (retail.invalid_invoice_lines, retail.INVALID_INVOICE_LINES_SQL),
    "cleaning_audit": (retail.cleaning_audit_of_lines, retail.CLEANING_AUDIT_SQL),
    "invoice_null_profile": (retail.invoice_null_profile, retail.INVOICE_NULL_PROFILE_SQL),
    "invoice_distinct_profile": (retail.invoice_distinct_profile,
                                 retail.INVOICE_DISTINCT_PROFILE_SQL),
    "repeated_invoice_lines": (retail.repeated_invoice_lines, retail.REPEATED_INVOICE_LINES_SQL),
    "distinct_invoice_lines": (retail.distinct_invoice_lines, retail.DISTINCT_INVOICE_LINES_SQL),
    "stock_description_variants": (retail.stock_description_variants,
                                   retail.STOCK_DESCRIPTION_VARIANTS_SQL),
    "cancellation_rate_by_country": (retail.cancellation_rate_by_country,
                                     retail.CANCELLATION_RATE_BY_COUNTRY_SQL),
    "invoice_totals": (retail.invoice_totals, retail.INVOICE_TOTALS_SQL),
    "country_return_rate": (retail.country_return_rate, retail.COUNTRY_RETURN_RATE_SQL),
    "basket_size_by_country_2010": (retail.basket_size_by_country_2010,
                                    retail.BASKET_SIZE_BY_COUNTRY_2010_SQL),
    "country_period_metrics": (retail.country_period_metrics, retail.COUNTRY_PERIOD_METRICS_SQL),
    "country_sales_growth": (retail.country_sales_growth, retail.COUNTRY_SALES_GROWTH_SQL),
    "country_basket_growth": (retail.country_basket_growth, retail.COUNTRY_BASKET_GROWTH_SQL),
    "weekly_country_monitor": (retail.weekly_country_monitor, retail.WEEKLY_COUNTRY_MONITOR_SQL),
    "customer_last_purchase": (retail.customer_last_purchase, retail.CUSTOMER_LAST_PURCHASE_SQL),
    "country_average_recency": (retail.country_average_recency,
                                retail.COUNTRY_AVERAGE_RECENCY_SQL),
    "daily_country_sales": (retail.daily_country_sales, retail.DAILY_COUNTRY_SALES_SQL),
    "basket_size_trend_monthly": (retail.basket_size_trend_monthly,
                                  retail.BASKET_SIZE_TREND_MONTHLY_SQL),
    "customer_value_summary": (retail.customer_value_summary, retail.CUSTOMER_VALUE_SUMMARY_SQL),
    "customers_in_several_countries": (retail.customers_in_several_countries,
                                       retail.CUSTOMERS_IN_SEVERAL_COUNTRIES_SQL),
    "top_customers_by_sales": (retail.top_customers_by_sales, retail.TOP_CUSTOMERS_BY_SALES_SQL),
    "top_products_by_sales": (retail.top_products_by_sales, retail.TOP_PRODUCTS_BY_SALES_SQL),
    "line_amount_outliers": (retail.line_amount_outliers, retail.LINE_AMOUNT_OUTLIERS_SQL),
    "line_amount_deciles": (retail.line_amount_deciles, retail.LINE_AMOUNT_DECILES_SQL),
    "invoice_value_histogram": (retail.invoice_value_histogram,
                                retail.INVOICE_VALUE_HISTOGRAM_SQL),
    "products_bought_together": (products.products_bought_together,
                                 products.PRODUCTS_BOUGHT_TOGETHER_SQL),
    "returns_matched_to_purchases": (products.returns_matched_to_purchases,
                                     products.RETURNS_MATCHED_TO_PURCHASES_SQL),
    "customer_cohort_retention": (customers.customer_cohort_retention,
                                  customers.CUSTOMER_COHORT_RETENTION_SQL),
    "customer_rfm_scores": (customers.customer_rfm_scores, customers.CUSTOMER_RFM_SCORES_SQL),
    "country_growth_drivers": (customers.country_growth_drivers, customers.COUNTRY_GROWTH_DRIVERS_SQL),
    "streaming_clean_lines": (invoices.streaming_clean_lines, invoices.STREAMING_CLEAN_LINES_SQL),
    "streaming_daily_country_sales": (invoices.streaming_daily_country_sales,
                                      invoices.STREAMING_DAILY_COUNTRY_SALES_SQL),
    "customer_last_purchase_upsert": (invoices.customer_last_purchase_upsert,
                                      invoices.CUSTOMER_LAST_PURCHASE_UPSERT_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_sql(spark, data_dir, folder, name):
    job, sql = JOBS[name]
    root = f"{data_dir}/{folder}"
    assert_same(job(spark, root).toPandas(), duck(root).execute(sql).df())


def test_ordered_reports_are_sorted(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    basket = [r.basket_size for r in retail.basket_size_by_country_2010(spark, root).collect()]
    assert basket == sorted(basket, reverse=True)
    growth = [r.sales_growth for r in retail.country_sales_growth(spark, root).collect()]
    assert growth == sorted(growth, reverse=True)
    baskets = [r.basket_growth for r in retail.country_basket_growth(spark, root).collect()]
    assert baskets == sorted(baskets, reverse=True)
    monitor = [r.sales_ytd for r in retail.weekly_country_monitor(spark, root).collect()]
    assert monitor == sorted(monitor, reverse=True)
    recency = [r.avg_days_since_last_purchase
               for r in retail.country_average_recency(spark, root).collect()]
    assert recency == sorted(recency)
    ranks = [r["rank"] for r in retail.top_customers_by_sales(spark, root).collect()]
    assert ranks == list(range(1, len(ranks) + 1))
    labels = [r.label for r in heroes.hero_weight_band_counts(spark, root).collect()]
    assert labels[0] is None and labels[1:] == sorted(labels[1:])
