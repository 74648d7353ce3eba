-- name: clv_clean_lines
WITH raw AS (
  SELECT *, file_row_number AS _row FROM read_parquet('{src}/retail_lines.parquet', file_row_number = true)
), kept AS (
  SELECT * FROM raw
  WHERE customer_id IS NOT NULL AND NOT starts_with(invoice_id, 'C')
    AND stock_code NOT IN ('POST','D','M','DOT','BANK CHARGES','AMAZONFEE','S','PADS','C2')
    AND unit_price > 0 AND quantity > 0
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY invoice_id, stock_code, customer_id ORDER BY _row) AS rn FROM kept
)
SELECT invoice_id, stock_code, description, quantity, ts, unit_price, CAST(customer_id AS BIGINT) AS customer_id,
       country, quantity * unit_price AS line_total
FROM ranked WHERE rn = 1;
-- name: engagement_clean_lines
WITH raw AS (
  SELECT *, file_row_number AS _row FROM read_parquet('{src}/retail_lines.parquet', file_row_number = true)
), kept AS (
  SELECT * FROM raw
  WHERE customer_id IS NOT NULL AND NOT starts_with(invoice_id, 'C') AND quantity >= 0
    AND stock_code NOT IN ('POST','D','M','BANK CHARGES','ADJUST','ADJUST2','DOT')
    AND NOT starts_with(stock_code, 'TEST') AND country = 'United Kingdom'
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY invoice_id, stock_code, customer_id ORDER BY _row) AS rn FROM kept
)
SELECT invoice_id, stock_code, description, quantity, ts, unit_price, CAST(customer_id AS BIGINT) AS customer_id,
       country, quantity * unit_price AS line_total
FROM ranked WHERE rn = 1;
-- name: send_time_customer_features
WITH lines AS ({engagement_clean_lines}),
ref AS (SELECT CAST(max(ts) AS DATE) AS ref_day FROM lines),
base AS (
  SELECT customer_id, count(*) AS n_lines, count(DISTINCT CAST(ts AS DATE)) AS frequency,
         sum(line_total) AS monetary_total, count(DISTINCT stock_code) AS unique_products,
         CAST(min(ts) AS DATE) AS first_day, CAST(max(ts) AS DATE) AS last_day
  FROM lines GROUP BY customer_id
), hours AS (
  SELECT customer_id, hour(ts) AS h, count(*) AS n FROM lines GROUP BY 1, 2
), dows AS (
  SELECT customer_id, isodow(ts) - 1 AS d, count(*) AS n FROM lines GROUP BY 1, 2
), mode_h AS (
  SELECT customer_id, arg_max(h, n * 100 - h) AS modal_purchase_hour FROM hours GROUP BY 1
), mode_d AS (
  SELECT customer_id, arg_max(d, n * 100 - d) AS modal_purchase_dow FROM dows GROUP BY 1
), ent AS (
  SELECT h.customer_id, -sum((h.n / t.total) * log2(h.n / t.total)) / log2(24) AS purchase_hour_entropy
  FROM hours h JOIN (SELECT customer_id, sum(n) AS total FROM hours GROUP BY 1) t USING (customer_id)
  GROUP BY 1
)
SELECT b.customer_id, modal_purchase_hour, modal_purchase_dow, purchase_hour_entropy,
       n_lines / greatest(last_day - first_day, 1) AS avg_daily_txn_count,
       CAST(ref_day - last_day AS INTEGER) AS recency_days, frequency, monetary_total,
       CAST(last_day - first_day AS INTEGER) AS tenure_days, 1 AS country_uk, unique_products,
       0.0 AS cancellation_rate
FROM base b JOIN mode_h USING (customer_id) JOIN mode_d USING (customer_id) JOIN ent USING (customer_id), ref;
-- name: rfm_segments
WITH f AS ({send_time_customer_features}),
edges AS (
  SELECT quantile_cont(recency_days, 0.25) AS e1, quantile_cont(recency_days, 0.5) AS e2,
         quantile_cont(recency_days, 0.75) AS e3 FROM f
), ranked AS (
  SELECT f.*, row_number() OVER (ORDER BY frequency, customer_id) AS r, count(*) OVER () AS n,
         4 - len(list_filter(list_distinct([e1, e2, e3]), lambda e: e < recency_days)) AS r_score
  FROM f, edges
), scored AS (
  SELECT customer_id, r_score,
         CASE WHEN n = 1 THEN 1 ELSE greatest(1, CAST(ceil((r - 1) * 4.0 / (n - 1)) AS INTEGER)) END AS f_score,
         monetary_total
  FROM ranked
)
SELECT customer_id, CAST(r_score AS INTEGER) AS r_score, CAST(f_score AS INTEGER) AS f_score, monetary_total,
       CASE WHEN r_score = 4 AND f_score >= 3 THEN 'Champions'
            WHEN f_score >= 3 AND r_score >= 2 THEN 'Loyal'
            WHEN r_score <= 2 AND f_score >= 2 THEN 'At Risk'
            WHEN r_score = 1 AND f_score <= 2 THEN 'Hibernating'
            ELSE 'Other' END AS segment
FROM scored;
-- name: cleaning_waterfall
WITH raw AS (
  SELECT *, file_row_number AS _row FROM read_parquet('{src}/retail_lines.parquet', file_row_number = true)
), tagged AS (
  SELECT *, CASE WHEN customer_id IS NULL THEN 1
                 WHEN starts_with(invoice_id, 'C') THEN 2
                 WHEN stock_code IN ('POST','D','M','DOT','BANK CHARGES','AMAZONFEE','S','PADS','C2') THEN 3
                 WHEN unit_price <= 0 THEN 4
                 WHEN quantity <= 0 THEN 5 END AS step
  FROM raw
), dups AS (
  SELECT count(*) - count(DISTINCT (invoice_id, stock_code, customer_id)) AS n FROM tagged WHERE step IS NULL
), per_step AS (
  SELECT s.step, s.rule, CAST(coalesce(c.n, 0) AS BIGINT) AS dropped
  FROM (VALUES (1, 'null_customer'), (2, 'cancelled_invoice'), (3, 'non_product_code'),
               (4, 'non_positive_price'), (5, 'non_positive_quantity')) s(step, rule)
  LEFT JOIN (SELECT step, count(*) AS n FROM tagged WHERE step IS NOT NULL GROUP BY step) c USING (step)
  UNION ALL SELECT 6, 'duplicate_line', CAST(n AS BIGINT) FROM dups
)
SELECT CAST(step AS INTEGER) AS step, rule, dropped,
       CAST((SELECT count(*) FROM raw) - sum(dropped) OVER (ORDER BY step) AS BIGINT) AS remaining
FROM per_step;
-- name: customer_cancellation_rate
SELECT CAST(customer_id AS BIGINT) AS customer_id, count(DISTINCT invoice_id) AS n_invoices,
       count(DISTINCT CASE WHEN starts_with(invoice_id, 'C') THEN invoice_id END) AS n_cancelled,
       count(DISTINCT CASE WHEN starts_with(invoice_id, 'C') THEN invoice_id END) / count(DISTINCT invoice_id)
         AS cancellation_rate
FROM read_parquet('{src}/retail_lines.parquet') WHERE customer_id IS NOT NULL GROUP BY 1;
-- name: top_countries
WITH per AS (
  SELECT country, count(*) AS n_lines, count(DISTINCT customer_id) AS n_customers
  FROM read_parquet('{src}/retail_lines.parquet') GROUP BY country
)
SELECT CAST(row_number() OVER (ORDER BY n_lines DESC, country) AS INTEGER) AS rank, country, n_lines, n_customers,
       n_lines / (SELECT count(*) FROM read_parquet('{src}/retail_lines.parquet')) AS line_share
FROM per ORDER BY n_lines DESC, country LIMIT 15;
-- name: cancellations_by_year
SELECT CAST(year(ts) AS INTEGER) AS year, count(*) AS n_lines,
       CAST(sum(CASE WHEN starts_with(invoice_id, 'C') THEN 1 ELSE 0 END) AS BIGINT) AS cancelled_lines,
       sum(CASE WHEN starts_with(invoice_id, 'C') THEN 1 ELSE 0 END) / count(*) AS cancel_rate
FROM read_parquet('{src}/retail_lines.parquet') GROUP BY 1;
-- name: retail_duplicate_profile
WITH raw AS (SELECT * FROM read_parquet('{src}/retail_lines.parquet'))
SELECT count(*) AS total_rows, count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM raw)) AS duplicate_rows,
       (count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM raw))) / count(*) AS duplicate_share,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT invoice_id, stock_code, customer_id FROM raw)) AS key_repeats
FROM raw;
-- name: clv_labels
WITH l AS ({clv_clean_lines})
SELECT customer_id,
       count(DISTINCT CASE WHEN ts >= TIMESTAMP '2009-12-01' AND ts < TIMESTAMP '2010-12-01' THEN invoice_id END) AS n_obs_purchases,
       coalesce(sum(CASE WHEN ts >= TIMESTAMP '2010-12-01' AND ts < TIMESTAMP '2011-12-10' THEN line_total END), 0.0) AS clv_12m,
       CASE WHEN count(DISTINCT CASE WHEN ts >= TIMESTAMP '2009-12-01' AND ts < TIMESTAMP '2010-12-01' THEN invoice_id END) < 2
            THEN 1 ELSE 0 END AS is_cold_start
FROM l GROUP BY customer_id
HAVING count(CASE WHEN ts >= TIMESTAMP '2009-12-01' AND ts < TIMESTAMP '2010-12-01' THEN 1 END) > 0;
-- name: observation_lines
SELECT * FROM ({clv_clean_lines}) WHERE ts >= TIMESTAMP '2009-12-01' AND ts < TIMESTAMP '2010-12-01';
-- name: clv_rfm_features
WITH o AS ({observation_lines}),
inv AS (SELECT customer_id, invoice_id, sum(line_total) AS tot, min(ts) AS start FROM o GROUP BY 1, 2),
gaps AS (SELECT customer_id, floor(epoch(start - lag(start) OVER (PARTITION BY customer_id ORDER BY start, invoice_id)) / 86400) AS g FROM inv),
gs AS (SELECT customer_id, coalesce(avg(g), 0.0) AS a, CASE WHEN count(g) >= 2 THEN stddev_samp(g) ELSE 0.0 END AS s FROM gaps GROUP BY 1),
base AS (SELECT customer_id, count(DISTINCT invoice_id) AS frequency, sum(line_total) AS monetary_total,
                count(DISTINCT stock_code) AS unique_products, avg(quantity) AS avg_quantity_per_item,
                CAST(min(ts) AS DATE) AS f, CAST(max(ts) AS DATE) AS l FROM o GROUP BY 1)
SELECT b.customer_id, CAST(DATE '2010-11-30' - l AS INTEGER) AS recency_days, frequency, monetary_total,
       monetary_total / frequency AS monetary_avg, (SELECT max(tot) FROM inv WHERE inv.customer_id = b.customer_id) AS monetary_max,
       CAST(l - f AS INTEGER) AS tenure_days,
       CASE WHEN l - f = 0 THEN frequency * 1.0 ELSE frequency / ((l - f) / 30.44) END AS purchase_velocity,
       gs.a AS inter_purchase_days_avg, gs.s AS inter_purchase_days_std, unique_products, avg_quantity_per_item
FROM base b JOIN gs USING (customer_id);
-- name: clv_behaviour_features
SELECT customer_id, max(CASE WHEN country = 'United Kingdom' THEN 1 ELSE 0 END) AS uk_customer,
       max(CASE WHEN month(ts) >= 10 THEN 1 ELSE 0 END) AS purchased_in_q4,
       avg(CASE WHEN isodow(ts) >= 6 THEN 1.0 ELSE 0.0 END) AS weekend_purchase_ratio,
       avg(CASE WHEN hour(ts) >= 17 THEN 1.0 ELSE 0.0 END) AS evening_purchase_ratio,
       CAST(month(min(ts)) AS INTEGER) AS acquisition_month, CAST(quarter(min(ts)) AS INTEGER) AS acquisition_quarter,
       0.0 AS cancellation_rate
FROM ({observation_lines}) GROUP BY customer_id;
-- name: rfm_scores
WITH f AS ({clv_rfm_features}),
r AS (SELECT customer_id, count(*) OVER () AS n,
             row_number() OVER (ORDER BY recency_days, customer_id) AS rr,
             row_number() OVER (ORDER BY frequency, customer_id) AS rf,
             row_number() OVER (ORDER BY monetary_total, customer_id) AS rm FROM f),
b AS (SELECT customer_id,
             CASE WHEN n = 1 THEN 1 ELSE greatest(1, CAST(ceil((rr - 1) * 5.0 / (n - 1)) AS INTEGER)) END AS br,
             CASE WHEN n = 1 THEN 1 ELSE greatest(1, CAST(ceil((rf - 1) * 5.0 / (n - 1)) AS INTEGER)) END AS bf,
             CASE WHEN n = 1 THEN 1 ELSE greatest(1, CAST(ceil((rm - 1) * 5.0 / (n - 1)) AS INTEGER)) END AS bm FROM r)
SELECT customer_id, CAST(6 - br AS INTEGER) AS rfm_recency_score, CAST(bf AS INTEGER) AS rfm_frequency_score,
       CAST(bm AS INTEGER) AS rfm_monetary_score, CAST(6 - br + bf + bm AS INTEGER) AS rfm_combined_score FROM b;
-- name: cohort_retention
WITH l AS ({engagement_clean_lines}),
a AS (SELECT DISTINCT customer_id, year(ts) * 12 + month(ts) AS m FROM l),
c AS (SELECT customer_id, min(m) AS cm FROM a GROUP BY 1),
sz AS (SELECT cm, count(*) AS cohort_size FROM c GROUP BY 1),
act AS (SELECT cm, m - cm AS idx, count(*) AS active FROM a JOIN c USING (customer_id) GROUP BY 1, 2),
grid AS (SELECT cm, cohort_size, unnest(range(0, (SELECT max(m) FROM a) - cm + 1)) AS idx FROM sz)
SELECT make_date(CAST((cm - 1) // 12 AS INTEGER), CAST((cm - 1) % 12 + 1 AS INTEGER), 1) AS cohort_month,
       CAST(idx AS INTEGER) AS month_index, cohort_size, CAST(coalesce(active, 0) AS BIGINT) AS active,
       coalesce(active, 0) / cohort_size AS retention
FROM grid LEFT JOIN act USING (cm, idx);
-- name: reactivation_gaps
WITH l AS ({engagement_clean_lines}),
g AS (SELECT floor(epoch(ts - lag(ts) OVER (PARTITION BY customer_id ORDER BY ts, invoice_id, stock_code)) / 86400) AS d FROM l),
v AS (SELECT d FROM g WHERE d IS NOT NULL)
SELECT CAST(t AS INTEGER) AS threshold_days, (SELECT count(*) FROM v) AS n_gaps,
       (SELECT count(*) FROM v WHERE d >= t) AS n_reached,
       coalesce((SELECT count(*) FROM v WHERE d >= t) / nullif((SELECT count(*) FROM v), 0), 0.0) AS share
FROM (VALUES (30), (60), (90)) x(t);
-- name: purchase_patterns
WITH l AS ({clv_clean_lines})
SELECT customer_id, count(DISTINCT invoice_id) AS n_invoices, sum(line_total) AS total_spend,
       CAST(sum(quantity) AS BIGINT) AS units, avg(line_total) AS avg_line_revenue,
       CAST(floor(epoch((SELECT max(ts) FROM l) + INTERVAL 1 DAY - max(ts)) / 86400) AS INTEGER) AS days_since_last
FROM l GROUP BY customer_id;
-- name: monthly_revenue_rollup
WITH l AS ({clv_clean_lines}),
h AS (SELECT date_trunc('month', ts)::DATE AS month, hour(ts) AS hr, count(*) AS n FROM l GROUP BY 1, 2),
p AS (SELECT month, arg_max(hr, n * 100 - hr) AS peak_hour FROM h GROUP BY 1)
SELECT date_trunc('month', ts)::DATE AS month, count(*) AS n_lines, count(DISTINCT invoice_id) AS n_invoices,
       count(DISTINCT customer_id) AS n_customers, sum(line_total) AS revenue, CAST(any_value(p.peak_hour) AS INTEGER) AS peak_hour
FROM l JOIN p ON date_trunc('month', l.ts)::DATE = p.month GROUP BY 1;
-- name: acquisition_cohorts
WITH c AS (SELECT customer_id, date_trunc('month', min(ts))::DATE AS cohort_month FROM ({clv_clean_lines}) GROUP BY 1),
n AS (SELECT cohort_month, count(*) AS new_customers FROM c GROUP BY 1)
SELECT cohort_month, new_customers, CASE WHEN cohort_month < DATE '2010-12-01' THEN 'observation' ELSE 'prediction' END AS "window",
       CAST(sum(new_customers) OVER (ORDER BY cohort_month) AS BIGINT) AS cumulative_customers FROM n;
-- name: spend_percentile_rank
WITH f AS ({clv_rfm_features})
SELECT customer_id, monetary_total,
       round_even(100.0 * (SELECT count(*) FROM f f2 WHERE f2.monetary_total <= f.monetary_total) / (SELECT count(*) FROM f), 1) AS percentile
FROM f;
-- name: value_concentration
WITH l AS ({clv_labels}),
r AS (SELECT *, row_number() OVER (ORDER BY clv_12m, customer_id) AS rk, count(*) OVER () AS n FROM l),
d AS (SELECT *, CASE WHEN n = 1 THEN 1 ELSE greatest(1, CAST(ceil((rk - 1) * 10.0 / (n - 1)) AS INTEGER)) END AS decile FROM r)
SELECT decile, count(*) AS n, avg(clv_12m) AS mean_clv, quantile_cont(clv_12m, 0.5) AS median_clv, sum(clv_12m) AS total_clv,
       CASE WHEN (SELECT sum(clv_12m) FROM l) = 0 THEN 0.0 ELSE sum(clv_12m) / (SELECT sum(clv_12m) FROM l) END AS value_share
FROM d GROUP BY decile;
-- name: clv_label_summary
WITH l AS ({clv_labels})
SELECT count(*) AS n_customers, avg(CASE WHEN clv_12m = 0 THEN 1.0 ELSE 0.0 END) AS zero_share, avg(clv_12m) AS mean_clv,
       quantile_cont(clv_12m, 0.5) AS median_clv, max(clv_12m) AS max_clv, avg(clv_12m) FILTER (WHERE clv_12m > 0) AS mean_positive,
       avg(clv_12m) FILTER (WHERE is_cold_start = 1) AS mean_cold_start, avg(clv_12m) FILTER (WHERE is_cold_start = 0) AS mean_repeat
FROM l;
-- name: value_box_stats
WITH l AS ({clv_labels}),
cap AS (SELECT CAST(floor(quantile_cont(n_obs_purchases, 0.95)) AS BIGINT) AS c FROM l),
g AS (SELECT least(n_obs_purchases, c) AS purchase_group, clv_12m AS v FROM l, cap),
q AS (SELECT purchase_group, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q3 FROM g GROUP BY 1)
SELECT purchase_group, count(*) AS n, q1, median, q3, q3 - q1 AS iqr,
       min(v) FILTER (WHERE v >= q1 - 1.5 * (q3 - q1)) AS lower_whisker, max(v) FILTER (WHERE v <= q3 + 1.5 * (q3 - q1)) AS upper_whisker,
       count(*) FILTER (WHERE v < q1 - 1.5 * (q3 - q1) OR v > q3 + 1.5 * (q3 - q1)) AS n_outliers
FROM g JOIN q USING (purchase_group) GROUP BY purchase_group, q1, median, q3;
-- name: retail_null_profile
WITH s AS (SELECT * FROM read_parquet('{src}/retail_lines.parquet')),
c AS (SELECT count(*) AS t, count(*) - count(invoice_id) AS a1, count(*) - count(stock_code) AS a2, count(*) - count(description) AS a3,
             count(*) - count(quantity) AS a4, count(*) - count(ts) AS a5, count(*) - count(unit_price) AS a6,
             count(*) - count(customer_id) AS a7, count(*) - count(country) AS a8 FROM s)
SELECT CAST(p AS INTEGER) AS position, name AS column_name, CAST(n AS BIGINT) AS n_null, 100.0 * n / t AS pct_null
FROM c, (SELECT 1, 'invoice_id', a1 FROM c UNION ALL SELECT 2, 'stock_code', a2 FROM c UNION ALL SELECT 3, 'description', a3 FROM c
         UNION ALL SELECT 4, 'quantity', a4 FROM c UNION ALL SELECT 5, 'ts', a5 FROM c UNION ALL SELECT 6, 'unit_price', a6 FROM c
         UNION ALL SELECT 7, 'customer_id', a7 FROM c UNION ALL SELECT 8, 'country', a8 FROM c) x(p, name, n);
-- name: retail_quality_report
WITH s AS (SELECT * FROM read_parquet('{src}/retail_lines.parquet')),
t AS (SELECT count(*) AS total FROM s),
dup AS (SELECT count(*) - 1 AS extra, any_value(quantity * unit_price) AS r FROM s
         GROUP BY invoice_id, stock_code, description, quantity, ts, unit_price, customer_id, country HAVING count(*) > 1),
r AS (SELECT 'null_customer' AS issue, count(*) AS n, sum(quantity * unit_price) AS rev FROM s WHERE customer_id IS NULL
      UNION ALL SELECT 'cancelled', count(*), sum(quantity * unit_price) FROM s WHERE starts_with(invoice_id, 'C')
      UNION ALL SELECT 'negative_quantity', count(*), sum(quantity * unit_price) FROM s WHERE quantity < 0
      UNION ALL SELECT 'non_positive_price', count(*), sum(quantity * unit_price) FROM s WHERE unit_price <= 0
      UNION ALL SELECT 'non_product_code', count(*), sum(quantity * unit_price) FROM s
                WHERE regexp_matches(stock_code, '^[A-Za-z]') AND NOT regexp_matches(stock_code, '^C[0-9]')
      UNION ALL SELECT 'duplicate_row', coalesce(sum(extra), 0), sum(extra * r) FROM dup)
SELECT issue, CAST(n AS BIGINT) AS n_rows, n / total AS share, coalesce(rev, 0.0) AS revenue FROM r, t;
-- name: value_histogram
WITH v AS (SELECT log10(clv_12m) AS v FROM ({clv_labels}) WHERE clv_12m > 0),
s AS (SELECT min(v) AS lo, max(v) AS hi, count(*) AS total FROM v),
b AS (SELECT CASE WHEN hi = lo THEN 1 ELSE least(30, CAST(floor((v - lo) / ((hi - lo) / 30)) AS INTEGER) + 1) END AS bin, count(*) AS n
      FROM v, s GROUP BY 1),
g AS (SELECT k AS bin, lo, hi, total FROM s, range(1, 31) t(k))
SELECT CAST(g.bin AS INTEGER) AS bin, lo + (g.bin - 1) * (hi - lo) / 30 AS lower,
       CASE WHEN g.bin = 30 THEN hi ELSE lo + g.bin * (hi - lo) / 30 END AS upper, coalesce(n, 0) AS n,
       CASE WHEN hi = lo THEN NULL ELSE coalesce(n, 0) / (total * (hi - lo) / 30) END AS density
FROM g LEFT JOIN b USING (bin);
-- name: send_feature_medians
WITH f AS ({send_time_customer_features})
SELECT CAST(round_even(quantile_cont(modal_purchase_hour, 0.5), 0) AS INTEGER) AS modal_purchase_hour,
       CAST(round_even(quantile_cont(modal_purchase_dow, 0.5), 0) AS INTEGER) AS modal_purchase_dow,
       quantile_cont(purchase_hour_entropy, 0.5) AS purchase_hour_entropy, quantile_cont(avg_daily_txn_count, 0.5) AS avg_daily_txn_count,
       CAST(round_even(quantile_cont(recency_days, 0.5), 0) AS INTEGER) AS recency_days,
       CAST(round_even(quantile_cont(frequency, 0.5), 0) AS BIGINT) AS frequency, quantile_cont(monetary_total, 0.5) AS monetary_total,
       CAST(round_even(quantile_cont(tenure_days, 0.5), 0) AS INTEGER) AS tenure_days,
       CAST(round_even(quantile_cont(country_uk, 0.5), 0) AS INTEGER) AS country_uk,
       CAST(round_even(quantile_cont(unique_products, 0.5), 0) AS BIGINT) AS unique_products,
       quantile_cont(cancellation_rate, 0.5) AS cancellation_rate
FROM f;
