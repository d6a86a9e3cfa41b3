"""DuckDB reference SQL for the queries in ``reports``."""

from starloom.queries.shared_sql import MONTH, REVENUE, SALES_CTES, TOTALS, normalized

REVENUE_CALENDAR_ROLLUP = f"""
WITH {SALES_CTES}
SELECT CASE grouping(year, quarter, month) WHEN 0 THEN 'month' WHEN 1 THEN 'quarter'
            WHEN 3 THEN 'year' ELSE 'total' END AS grain,
       year, quarter, month, {TOTALS}, count(DISTINCT nullif(customer_id, 0)) AS customers
FROM (SELECT *, year(sale_date)::INTEGER AS year, quarter(sale_date)::INTEGER AS quarter,
             month(sale_date)::INTEGER AS month FROM dated)
GROUP BY ROLLUP (year, quarter, month) HAVING count(*) > 0"""

SALES_CUBE = f"""
WITH labelled AS (
    SELECT f.*, {normalized("s.country")} AS country, {normalized("c.pet_type")} AS pet_type,
           {normalized("p.category")} AS category
    FROM star_fact f LEFT JOIN star_store s USING (store_id)
    LEFT JOIN star_customer c USING (customer_id) LEFT JOIN star_product p USING (product_id)
)
SELECT country, pet_type, category, {TOTALS}
FROM labelled GROUP BY CUBE (country, pet_type, category) HAVING count(*) > 0"""

STORE_MONTHLY_GROWTH = f"""
WITH {SALES_CTES}, monthly AS (
    SELECT store_id, {MONTH} AS month_start, {REVENUE}
    FROM dated WHERE store_id IS NOT NULL GROUP BY ALL
)
SELECT m.*, p.revenue AS previous_revenue,
       if(p.revenue > 0, (m.revenue - p.revenue)::DOUBLE / p.revenue::DOUBLE, NULL) AS growth,
       (sum(m.revenue) OVER (PARTITION BY m.store_id, year(m.month_start) ORDER BY m.month_start)
       )::DECIMAL(22, 2) AS year_to_date
FROM monthly m LEFT JOIN monthly p
  ON p.store_id = m.store_id AND p.month_start + INTERVAL 1 MONTH = m.month_start"""

ROLLING_CATEGORY_REVENUE = f"""
WITH {SALES_CTES}, labelled AS (
    SELECT sale_date, total_price, {normalized("p.category")} AS category
    FROM dated LEFT JOIN star_product p USING (product_id)
), calendar AS (
    SELECT unnest(generate_series(min(sale_date), max(sale_date), INTERVAL 1 DAY))::DATE
           AS sale_date
    FROM labelled
), daily AS (
    SELECT category, sale_date, {REVENUE}
    FROM (FROM calendar, (SELECT DISTINCT category FROM labelled))
    LEFT JOIN labelled USING (category, sale_date) GROUP BY ALL
)
SELECT *, (sum(revenue) OVER (days ROWS 6 PRECEDING))::DECIMAL(22, 2) AS revenue_7d,
       (sum(revenue) OVER (days ROWS 27 PRECEDING))::DECIMAL(22, 2) AS revenue_28d
FROM daily WINDOW days AS (PARTITION BY category ORDER BY sale_date)"""

CUSTOMER_VALUE = f"""
WITH {SALES_CTES}, customers AS (
    SELECT customer_id, count(*) AS sales, {REVENUE}, min(sale_date) AS first_date,
           max(sale_date) AS last_date, count(DISTINCT sale_date)::INTEGER AS active_days
    FROM sales WHERE customer_id <> 0 GROUP BY ALL
)
SELECT *, ((SELECT max(sale_date) FROM dated) - last_date)::INTEGER AS recency_days,
       row_number() OVER ranking AS place,
       (sum(revenue) OVER ranking)::DOUBLE / nullif(sum(revenue) OVER (), 0)::DOUBLE
       AS running_share
FROM customers WINDOW ranking AS (ORDER BY revenue DESC, customer_id)"""

COHORT_RETENTION = f"""
WITH {SALES_CTES}, cohorts AS (
    SELECT customer_id, min({MONTH}) AS cohort_month,
           count(*) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM dated WHERE customer_id <> 0 GROUP BY customer_id
)
SELECT cohort_month, date_diff('month', cohort_month, sale_date)::INTEGER AS months_after,
       count(DISTINCT customer_id) AS active_customers, cohort_size,
       active_customers / cohort_size AS retention
FROM dated JOIN cohorts USING (customer_id) GROUP BY cohort_month, months_after, cohort_size"""

SELLER_RANKING = f"""
WITH sellers AS (
    SELECT seller_id, {normalized("s.country")} AS country, count(sale_id) AS sales, {REVENUE}
    FROM star_seller s LEFT JOIN star_fact USING (seller_id) WHERE seller_id <> 0 GROUP BY ALL
)
SELECT *, rank() OVER (PARTITION BY country ORDER BY revenue DESC) AS place,
       revenue::DOUBLE / nullif(sum(revenue) OVER (PARTITION BY country), 0)::DOUBLE
       AS country_share
FROM sellers"""

SUPPLIER_SCORECARD = f"""
WITH ratings AS (
    SELECT supplier_id, avg(nullif(rating, 0)) AS mean_rating
    FROM (SELECT DISTINCT supplier_id, product_id FROM star_fact)
    JOIN star_product USING (product_id) GROUP BY ALL
)
SELECT supplier_id, name, {TOTALS}, count(DISTINCT product_id) AS products,
       count(DISTINCT store_id) AS stores, mean_rating
FROM star_supplier LEFT JOIN star_fact USING (supplier_id) LEFT JOIN ratings USING (supplier_id)
GROUP BY ALL"""

TOP_PRODUCTS_PER_CATEGORY = f"""
WITH sold AS (
    SELECT {normalized("p.category")} AS category, product_id, name, {TOTALS}
    FROM star_fact JOIN star_product p USING (product_id) GROUP BY ALL
)
SELECT category,
       (row_number() OVER (PARTITION BY category ORDER BY revenue DESC, product_id))::INTEGER
       AS place, * EXCLUDE (category)
FROM sold QUALIFY place <= 10"""

PRODUCTS_BOUGHT_TOGETHER = f"""
WITH {SALES_CTES}, items AS (
    SELECT DISTINCT dense_rank() OVER (ORDER BY customer_id, store_id, sale_date) AS basket,
           product_id
    FROM dated
    WHERE quantity > 0 AND product_id IS NOT NULL AND store_id IS NOT NULL AND customer_id <> 0
), held AS (SELECT *, count(*) OVER (PARTITION BY product_id) AS holding FROM items)
SELECT a.product_id, b.product_id AS other_id, count(*) AS baskets,
       baskets * (SELECT max(basket) FROM items) / max(a.holding * b.holding) AS lift
FROM held a JOIN held b ON a.basket = b.basket AND a.product_id < b.product_id
GROUP BY a.product_id, b.product_id HAVING baskets > 1"""

SALES_OUTSIDE_SHELF_LIFE = f"""
WITH {SALES_CTES}
SELECT sale_id, product_id, store_id, sale_date,
       if(sale_date > expiry_date, 'expired', 'unreleased') AS problem,
       if(problem = 'expired', sale_date - expiry_date, release_date - sale_date)::INTEGER
       AS days_outside
FROM dated JOIN star_product USING (product_id)
WHERE sale_date > expiry_date OR sale_date < release_date"""
