"""SQL queries that read only the published tables."""

from pyspark.sql import DataFrame, SparkSession

SALES_BY_MONTH_AND_SELLER_STATE = """
WITH sales AS (
    SELECT
        fact.year_month,
        seller.seller_state,
        count(*) AS item_rows,
        double(sum(fact.item_total)) AS revenue,
        max(fact.order_purchase_timestamp) AS last_purchase,
        count(DISTINCT customer.customer_unique_id) AS person_count,
        count(listed.product_id) AS listed_product_rows,
        count(top.product_category) AS top_category_rows
    FROM fact_order_items fact
    LEFT JOIN dim_sellers seller ON fact.seller_id = seller.seller_id
    LEFT JOIN dim_customers customer ON fact.customer_id = customer.customer_id
    -- Comparing null-safely gives this join its own shuffle, in which a hot product can be split.
    LEFT JOIN (SELECT DISTINCT product_id FROM dim_products) listed
        ON fact.product_id <=> listed.product_id
    LEFT JOIN top_categories top ON fact.product_category_name_english = top.product_category
    GROUP BY fact.year_month, seller.seller_state
)
SELECT sales.*, double(month.revenue) AS month_revenue, avg_delivery_days, avg_review_score
FROM sales
LEFT JOIN monthly_revenue month ON sales.year_month = month.year_month
LEFT JOIN delivery_metrics delivery ON sales.year_month = delivery.year_month
LEFT JOIN reviews_monthly reviews ON sales.year_month = reviews.year_month
"""


def sales_by_month_and_seller_state(spark: SparkSession) -> DataFrame:
    """Query the registered tables for sales by month and seller state, with the monthly metrics."""
    return spark.sql(SALES_BY_MONTH_AND_SELLER_STATE)
