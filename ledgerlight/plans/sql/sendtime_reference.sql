-- name: campaign_contract_checks
WITH s AS (SELECT * FROM read_parquet('{src}/campaign_sends.parquet')),
t AS (SELECT count(*) AS total FROM s),
r AS (
  SELECT 'campaign_id_repeated' AS rule, count(*) - count(DISTINCT campaign_id) AS v FROM s
  UNION ALL SELECT 'customer_id_null', count(*) FILTER (WHERE customer_id IS NULL) FROM s
  UNION ALL SELECT 'send_hour_out_of_range', count(*) FILTER (WHERE send_hour IS NULL OR send_hour NOT BETWEEN 0 AND 23) FROM s
  UNION ALL SELECT 'send_dow_out_of_range', count(*) FILTER (WHERE send_dow IS NULL OR send_dow NOT BETWEEN 0 AND 6) FROM s
  UNION ALL SELECT 'hour_mismatch', count(*) FILTER (WHERE send_hour IS DISTINCT FROM hour(send_datetime)) FROM s
  UNION ALL SELECT 'dow_mismatch', count(*) FILTER (WHERE send_dow IS DISTINCT FROM isodow(send_datetime) - 1) FROM s
  UNION ALL SELECT 'flag_not_binary', count(*) FILTER (WHERE NOT coalesce(opened IN (0, 1) AND clicked IN (0, 1) AND purchased IN (0, 1), false)) FROM s
  UNION ALL SELECT 'click_without_open', count(*) FILTER (WHERE clicked = 1 AND opened <> 1) FROM s
  UNION ALL SELECT 'purchase_without_click', count(*) FILTER (WHERE purchased = 1 AND clicked <> 1) FROM s
  UNION ALL SELECT 'channel_not_email', count(*) FILTER (WHERE channel IS DISTINCT FROM 'email') FROM s)
SELECT rule, CAST(v AS BIGINT) AS violations, total AS total_rows, v = 0 AS passed FROM r, t;
-- name: sends
SELECT DISTINCT ON (campaign_id) * FROM read_parquet('{src}/campaign_sends.parquet');
-- name: engagement_funnel
WITH s AS ({sends}), seg AS (SELECT customer_id, segment FROM ({rfm_segments}))
SELECT coalesce(segment, 'Unsegmented') AS segment, count(*) AS sent, CAST(sum(opened) AS BIGINT) AS opened,
       CAST(sum(clicked) AS BIGINT) AS clicked, CAST(sum(purchased) AS BIGINT) AS purchased,
       coalesce(sum(opened) / nullif(count(*), 0), 0.0) AS open_rate, coalesce(sum(clicked) / nullif(sum(opened), 0), 0.0) AS click_rate,
       coalesce(sum(purchased) / nullif(sum(clicked), 0), 0.0) AS purchase_rate
FROM s LEFT JOIN seg USING (customer_id) GROUP BY 1;
-- name: best_observed_slot
WITH s AS ({sends}), seg AS (SELECT customer_id, segment FROM ({rfm_segments})),
p AS (SELECT segment, CAST(isodow(send_datetime) - 1 AS INTEGER) AS send_dow, CAST(hour(send_datetime) AS INTEGER) AS send_hour,
             count(*) AS n_sends, avg(opened) AS open_rate FROM s JOIN seg USING (customer_id) GROUP BY 1, 2, 3)
SELECT segment, arg_max(send_dow, (open_rate, -send_hour, -send_dow)) AS send_dow,
       arg_max(send_hour, (open_rate, -send_hour, -send_dow)) AS send_hour,
       arg_max(n_sends, (open_rate, -send_hour, -send_dow)) AS n_sends, max(open_rate) AS open_rate
FROM p GROUP BY 1;
-- name: send_target_lookup
WITH ids AS (SELECT DISTINCT customer_id FROM read_parquet('{src}/campaign_sends.parquet')),
f AS ({send_time_customer_features})
SELECT i.customer_id, CASE WHEN f.customer_id IS NULL THEN 'customer_not_found' WHEN f.frequency < 5 THEN 'insufficient_history' ELSE 'ok' END AS status,
       f.frequency, f.recency_days
FROM ids i LEFT JOIN f USING (customer_id);
-- name: slot_stability
WITH s AS ({sends}),
m AS (SELECT quantile_cont(epoch_us(send_datetime), 0.5) AS med FROM s),
h AS (SELECT customer_id, CASE WHEN epoch_us(send_datetime) <= med THEN 'early' ELSE 'late' END AS half,
             CAST(isodow(send_datetime) - 1 AS INTEGER) AS d, CAST(hour(send_datetime) AS INTEGER) AS hr, opened FROM s, m),
p AS (SELECT customer_id, half, d, hr, avg(opened) AS rate FROM h GROUP BY 1, 2, 3, 4),
b AS (SELECT customer_id, half, arg_max((d, hr), (rate, -hr, -d)) AS slot FROM p GROUP BY 1, 2),
j AS (SELECT e.slot = l.slot AS same FROM b e JOIN b l ON e.customer_id = l.customer_id AND e.half = 'early' AND l.half = 'late')
SELECT count(*) AS n_customers, count(*) FILTER (WHERE same) AS n_same, coalesce(count(*) FILTER (WHERE same) / nullif(count(*), 0), 0.0) AS stability FROM j;
