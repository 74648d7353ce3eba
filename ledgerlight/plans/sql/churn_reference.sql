-- name: churn_threshold_metrics
WITH s AS (SELECT DISTINCT * FROM read_parquet('{src}/churn_scores.parquet') WHERE score IS NOT NULL AND churned IS NOT NULL),
c AS (
  SELECT model_name, sum((score >= 0.5 AND churned = 1)::INT) AS tp, sum((score >= 0.5 AND churned = 0)::INT) AS fp,
         sum((score < 0.5 AND churned = 0)::INT) AS tn, sum((score < 0.5 AND churned = 1)::INT) AS fn
  FROM s GROUP BY 1
)
SELECT model_name, CAST(tp AS BIGINT) AS tp, CAST(fp AS BIGINT) AS fp, CAST(tn AS BIGINT) AS tn, CAST(fn AS BIGINT) AS fn,
       coalesce(tp / nullif(tp + fp, 0), 0.0) AS precision, coalesce(tp / nullif(tp + fn, 0), 0.0) AS recall,
       coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0.0) AS f1
FROM c;
-- name: churn_model_comparison
WITH s AS (SELECT DISTINCT * FROM read_parquet('{src}/churn_scores.parquet') WHERE score IS NOT NULL AND churned IS NOT NULL),
ranked AS (SELECT *, rank() OVER (PARTITION BY model_name ORDER BY score) AS r0,
                  count(*) OVER (PARTITION BY model_name, score) AS ties FROM s),
mid AS (SELECT *, r0 + (ties - 1) / 2.0 AS r FROM ranked),
auc AS (
  SELECT model_name, count(*) AS n, CAST(sum(churned) AS BIGINT) AS positives,
         (sum(CASE WHEN churned = 1 THEN r END) - sum(churned) * (sum(churned) + 1) / 2.0)
           / nullif(sum(churned) * (count(*) - sum(churned)), 0) AS auc,
         avg((score - churned) * (score - churned)) AS brier
  FROM mid GROUP BY 1
),
thr AS (
  SELECT model_name, score, sum(churned) AS pos, count(*) AS cnt FROM s GROUP BY 1, 2
),
cum AS (
  SELECT *, sum(pos) OVER (PARTITION BY model_name ORDER BY score DESC) AS cp,
         sum(cnt) OVER (PARTITION BY model_name ORDER BY score DESC) AS cc,
         sum(pos) OVER (PARTITION BY model_name) AS p_all FROM thr
),
ap AS (SELECT model_name, CASE WHEN max(p_all) > 0 THEN sum(pos / p_all * cp / cc) END AS average_precision
       FROM cum GROUP BY 1)
SELECT a.model_name, a.n, a.positives, a.auc, ap.average_precision, a.brier FROM auc a JOIN ap USING (model_name);
-- name: churn_reliability
WITH s AS (SELECT DISTINCT * FROM read_parquet('{src}/churn_scores.parquet') WHERE score IS NOT NULL AND churned IS NOT NULL),
b AS (SELECT model_name, CAST(least(floor(score * 10), 9) AS INTEGER) AS bin, count(*) AS n, avg(score) AS mean_score,
             avg(churned) AS churn_rate FROM s GROUP BY 1, 2)
SELECT model_name, bin, n, mean_score, churn_rate,
       sum(n * abs(mean_score - churn_rate)) OVER (PARTITION BY model_name) / sum(n) OVER (PARTITION BY model_name) AS ece
FROM b;
-- name: scored
SELECT DISTINCT * FROM read_parquet('{src}/churn_scores.parquet') WHERE score IS NOT NULL AND churned IS NOT NULL;
-- name: churn_gain_curve
WITH s AS ({scored}),
o AS (SELECT model_name, churned, row_number() OVER (PARTITION BY model_name ORDER BY score DESC, customer_id, scored_at) AS pos,
             count(*) OVER (PARTITION BY model_name) AS n, sum(churned) OVER (PARTITION BY model_name) AS p FROM s),
c AS (SELECT *, sum(churned) OVER (PARTITION BY model_name ORDER BY pos) AS cum FROM o),
g AS (SELECT DISTINCT model_name, n, p FROM o),
want AS (SELECT model_name, n, p, pct, CAST(floor(n * pct / 100) AS BIGINT) AS n_contact FROM g, range(1, 101) t(pct))
SELECT w.model_name, CAST(w.pct AS INTEGER) AS pct, w.n_contact, CAST(coalesce(c.cum, 0) AS BIGINT) AS caught,
       CASE WHEN w.p > 0 THEN coalesce(c.cum, 0) / w.p END AS gain
FROM want w LEFT JOIN c ON c.model_name = w.model_name AND c.pos = w.n_contact;
-- name: churn_top_fraction_lift
WITH s AS ({scored}),
o AS (SELECT model_name, churned, row_number() OVER (PARTITION BY model_name ORDER BY score DESC, customer_id, scored_at) AS pos,
             count(*) OVER (PARTITION BY model_name) AS n FROM s),
a AS (SELECT model_name, max(n) AS n, greatest(1, CAST(ceil(0.2 * max(n)) AS BIGINT)) AS n_top, sum(churned) AS p,
             sum(CASE WHEN pos <= greatest(1, ceil(0.2 * n)) THEN churned ELSE 0 END) AS hit FROM o GROUP BY 1)
SELECT model_name, n_top, hit / n_top AS top_rate, p / n AS base_rate,
       CASE WHEN p > 0 THEN (hit / n_top) / (p / n) END AS lift, CASE WHEN p > 0 THEN hit / p END AS capture FROM a;
-- name: churn_cost_threshold
WITH s AS ({scored}),
t AS (SELECT model_name, k / 100 AS threshold, k FROM (SELECT DISTINCT model_name FROM s), range(10, 91) r(k)),
c AS (SELECT t.model_name, t.threshold, t.k,
             sum(CASE WHEN s.score < t.threshold AND s.churned = 1 THEN 1 ELSE 0 END) AS fn,
             sum(CASE WHEN s.score >= t.threshold AND s.churned = 0 THEN 1 ELSE 0 END) AS fp,
             sum(CASE WHEN s.score >= t.threshold AND s.churned = 1 THEN 1 ELSE 0 END) AS tp,
             sum(s.churned) AS p
      FROM t JOIN s USING (model_name) GROUP BY 1, 2, 3),
m AS (SELECT *, 200 * fn + 20 * fp AS cost FROM c)
SELECT model_name, threshold, CAST(fn AS BIGINT) AS fn, CAST(fp AS BIGINT) AS fp, CAST(cost AS BIGINT) AS cost,
       coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0.0) AS f1, CAST(200 * p - cost AS BIGINT) AS saving,
       k = min(k) FILTER (WHERE cost = min_cost) OVER (PARTITION BY model_name) AS is_best
FROM (SELECT *, min(cost) OVER (PARTITION BY model_name) AS min_cost FROM m);
-- name: churn_rate_deciles
WITH s AS ({scored}),
e AS (SELECT model_name, list_distinct(quantile_cont(score, [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9])) AS edges,
             avg(churned) AS rate FROM s GROUP BY 1),
d AS (SELECT s.*, CAST(len(e.edges) + 1 - len(list_filter(e.edges, lambda x: x < s.score)) AS INTEGER) AS decile, e.rate
      FROM s JOIN e USING (model_name))
SELECT model_name, decile, count(*) AS n, CAST(sum(churned) AS BIGINT) AS positives, avg(churned) AS churn_rate,
       CASE WHEN any_value(rate) > 0 THEN avg(churned) / any_value(rate) END AS lift, avg(score) AS mean_score
FROM d GROUP BY 1, 2;
-- name: churn_ks_separation
WITH s AS ({scored}),
tot AS (SELECT model_name, sum(churned) AS p, count(*) - sum(churned) AS q FROM s GROUP BY 1 HAVING sum(churned) > 0 AND count(*) > sum(churned)),
v AS (SELECT model_name, score, sum(churned) AS pos, count(*) - sum(churned) AS neg FROM s GROUP BY 1, 2),
c AS (SELECT v.model_name, score, abs(sum(pos) OVER w / p - sum(neg) OVER w / q) AS d, p, q FROM v JOIN tot USING (model_name)
      WINDOW w AS (PARTITION BY v.model_name ORDER BY score)),
best AS (SELECT model_name, max(d) AS ks FROM c GROUP BY 1),
atk AS (SELECT c.model_name, min(score) AS ks_at, any_value(best.ks) AS ks, any_value(p) AS p, any_value(q) AS q
       FROM c JOIN best USING (model_name) WHERE d >= best.ks - 1e-12 GROUP BY 1),
means AS (SELECT model_name, avg(CASE WHEN churned = 1 THEN score END) AS mean_pos, avg(CASE WHEN churned = 0 THEN score END) AS mean_neg FROM s GROUP BY 1),
pv AS (SELECT model_name, sum(power(-1, j - 1) * exp(-2 * j * j * (p * q / (p + q)) * ks * ks)) AS series
       FROM atk, range(1, 101) r(j) GROUP BY 1)
SELECT atk.model_name, ks, ks_at, mean_pos, mean_neg,
       CASE WHEN ks = 0 THEN 1.0 ELSE least(1.0, greatest(0.0, 2 * series)) END AS p_value
FROM atk JOIN means USING (model_name) JOIN pv USING (model_name);
-- name: churn_score_psi
WITH s AS (SELECT DISTINCT * FROM read_parquet('{src}/churn_scores.parquet') WHERE score IS NOT NULL),
b AS (SELECT model_name, min(scored_at) AS base FROM s GROUP BY 1),
e AS (SELECT s.model_name, quantile_cont(score, [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]) AS edges
      FROM s JOIN b ON s.model_name = b.model_name AND s.scored_at = b.base GROUP BY 1),
t AS (SELECT s.model_name, s.scored_at, len(list_filter(e.edges, lambda x: x <= s.score)) AS bin FROM s JOIN e USING (model_name)),
sh AS (SELECT model_name, scored_at, bin, count(*) / sum(count(*)) OVER (PARTITION BY model_name, scored_at) AS c FROM t GROUP BY 1, 2, 3),
runs AS (SELECT model_name, scored_at, count(*) AS n FROM t GROUP BY 1, 2),
grid AS (SELECT model_name, scored_at, n, bin FROM runs, range(0, 10) r(bin)),
fl AS (SELECT g.model_name, g.scored_at, g.n, coalesce(x.c, 0.0) AS c, coalesce(y.c, 0.0) AS bb
         FROM grid g JOIN b ON g.model_name = b.model_name
         LEFT JOIN sh x ON x.model_name = g.model_name AND x.scored_at = g.scored_at AND x.bin = g.bin
         LEFT JOIN sh y ON y.model_name = g.model_name AND y.scored_at = b.base AND y.bin = g.bin),
p AS (SELECT model_name, scored_at, any_value(n) AS n, sum((c - bb) * ln((c + 1e-8) / (bb + 1e-8))) AS psi FROM fl GROUP BY 1, 2)
SELECT model_name, scored_at, n, psi,
       CASE WHEN psi < 0.1 THEN 'stable' WHEN psi < 0.2 THEN 'moderate' ELSE 'significant' END AS status FROM p;
-- name: churn_clean_snapshot
WITH d AS (SELECT DISTINCT * FROM read_parquet('{src}/telco_subscribers.parquet')),
k AS (SELECT *, upper(trim(customerID)) AS cid, count(*) OVER (PARTITION BY upper(trim(customerID))) AS copies,
             TRY_CAST(trim(TotalCharges) AS DOUBLE) AS tc FROM d),
c AS (SELECT * FROM k WHERE copies = 1 AND (tc IS NOT NULL OR tenure = 0))
SELECT cid AS customer_id, (gender IS NOT DISTINCT FROM 'Male')::INT AS gender_male, SeniorCitizen AS senior_citizen,
       (Partner IS NOT DISTINCT FROM 'Yes')::INT AS partner, (Dependents IS NOT DISTINCT FROM 'Yes')::INT AS dependents, tenure,
       (PhoneService IS NOT DISTINCT FROM 'Yes')::INT AS phone_service, (MultipleLines IS NOT DISTINCT FROM 'Yes')::INT AS multiple_lines,
       (OnlineSecurity IS NOT DISTINCT FROM 'Yes')::INT AS online_security, (OnlineBackup IS NOT DISTINCT FROM 'Yes')::INT AS online_backup,
       (DeviceProtection IS NOT DISTINCT FROM 'Yes')::INT AS device_protection, (TechSupport IS NOT DISTINCT FROM 'Yes')::INT AS tech_support,
       (StreamingTV IS NOT DISTINCT FROM 'Yes')::INT AS streaming_tv, (StreamingMovies IS NOT DISTINCT FROM 'Yes')::INT AS streaming_movies,
       (PaperlessBilling IS NOT DISTINCT FROM 'Yes')::INT AS paperless_billing, MonthlyCharges AS monthly_charges,
       coalesce(tc, 0.0) AS total_charges,
       (InternetService IS NOT DISTINCT FROM 'DSL')::INT AS internet_dsl, (InternetService IS NOT DISTINCT FROM 'Fiber optic')::INT AS internet_fiber_optic,
       (InternetService IS NOT DISTINCT FROM 'No')::INT AS internet_no,
       (Contract IS NOT DISTINCT FROM 'Month-to-month')::INT AS contract_month_to_month, (Contract IS NOT DISTINCT FROM 'One year')::INT AS contract_one_year,
       (Contract IS NOT DISTINCT FROM 'Two year')::INT AS contract_two_year,
       (PaymentMethod IS NOT DISTINCT FROM 'Bank transfer (automatic)')::INT AS payment_bank_transfer,
       (PaymentMethod IS NOT DISTINCT FROM 'Credit card (automatic)')::INT AS payment_credit_card,
       (PaymentMethod IS NOT DISTINCT FROM 'Electronic check')::INT AS payment_electronic_check,
       (PaymentMethod IS NOT DISTINCT FROM 'Mailed check')::INT AS payment_mailed_check,
       (Churn IS NOT DISTINCT FROM 'Yes')::INT AS churn
FROM c;
-- name: charge_density_by_class
WITH f AS (SELECT churn, monthly_charges AS v FROM ({churn_clean_snapshot})),
r AS (SELECT min(v) AS lo, max(v) AS hi FROM f),
b AS (SELECT churn, count(*) AS n, stddev_samp(v) * power(count(*), -0.2) AS h FROM f GROUP BY 1),
g AS (SELECT p AS point, lo + (hi - lo) * p / 99 AS x FROM r, range(0, 100) t(p))
SELECT f.churn, CAST(g.point AS INTEGER) AS point, g.x,
       avg(exp(-power((g.x - f.v) / b.h, 2) / 2) / (b.h * sqrt(2 * pi()))) AS density
FROM f JOIN b USING (churn), g GROUP BY 1, 2, 3;
-- name: snapshot_dims
WITH c AS ({churn_clean_snapshot}),
r AS (SELECT DISTINCT upper(trim(customerID)) AS customer_id, Contract, InternetService, PaymentMethod
      FROM read_parquet('{src}/telco_subscribers.parquet'))
SELECT c.*, r.Contract, r.InternetService, r.PaymentMethod,
       phone_service + multiple_lines + online_security + online_backup + device_protection + tech_support
         + streaming_tv + streaming_movies AS num_services
FROM c LEFT JOIN r USING (customer_id);
-- name: churn_rate_by_segment
WITH s AS ({snapshot_dims}),
l AS (SELECT 'overall' AS dimension, 'all' AS value, churn FROM s
      UNION ALL SELECT 'contract', Contract, churn FROM s
      UNION ALL SELECT 'internet_service', InternetService, churn FROM s
      UNION ALL SELECT 'payment_method', PaymentMethod, churn FROM s
      UNION ALL SELECT 'tenure_band', CASE WHEN tenure <= 12 THEN '0-12' WHEN tenure <= 24 THEN '13-24' WHEN tenure <= 36 THEN '25-36'
                                           WHEN tenure <= 48 THEN '37-48' WHEN tenure <= 60 THEN '49-60' WHEN tenure <= 72 THEN '61-72' END, churn FROM s
      UNION ALL SELECT 'num_services', CAST(num_services AS VARCHAR), churn FROM s)
SELECT dimension, value, count(*) AS n, CAST(sum(churn) AS BIGINT) AS churners, sum(churn) / count(*) AS churn_rate
FROM l GROUP BY 1, 2;
-- name: churn_two_way_grid
WITH s AS ({snapshot_dims})
SELECT Contract AS contract, avg(CASE WHEN InternetService = 'DSL' THEN churn END) AS dsl,
       avg(CASE WHEN InternetService = 'Fiber optic' THEN churn END) AS fiber_optic,
       avg(CASE WHEN InternetService = 'No' THEN churn END) AS no_internet
FROM s GROUP BY 1;
-- name: subscriber_describe
WITH s AS ({churn_clean_snapshot}),
l AS (SELECT 'tenure' AS column_name, CAST(tenure AS DOUBLE) AS v, churn FROM s
      UNION ALL SELECT 'monthly_charges', monthly_charges, churn FROM s
      UNION ALL SELECT 'total_charges', total_charges, churn FROM s),
g AS (SELECT column_name, 'all' AS grp, v FROM l UNION ALL
      SELECT column_name, CASE WHEN churn = 1 THEN 'churn' ELSE 'stay' END, v FROM l)
SELECT column_name, grp, count(v) AS count, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
       quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q75, max(v) AS max
FROM g GROUP BY 1, 2;
-- name: latest_gbm
WITH s AS (SELECT DISTINCT * FROM read_parquet('{src}/churn_scores.parquet') WHERE model_name = 'churn_gbm' AND score IS NOT NULL)
SELECT * FROM s WHERE scored_at = (SELECT max(scored_at) FROM s);
-- name: score_group_disparity
WITH s AS ({latest_gbm}),
c AS ({churn_clean_snapshot}),
r AS (SELECT upper(trim(customerID)) AS cid, any_value(gender) AS gender, any_value(SeniorCitizen) AS senior
      FROM (SELECT DISTINCT * FROM read_parquet('{src}/telco_subscribers.parquet')) GROUP BY 1),
j AS (SELECT s.score, r.gender, r.senior FROM s JOIN c ON upper(trim(s.customer_id)) = c.customer_id JOIN r ON r.cid = c.customer_id),
l AS (SELECT 'gender' AS dimension, gender AS value, score FROM j UNION ALL SELECT 'senior', CAST(senior AS VARCHAR), score FROM j)
SELECT dimension, value, count(*) AS n, avg(score) AS mean_score, avg(CASE WHEN score > 0.4 THEN 1.0 ELSE 0.0 END) AS intervention_rate
FROM l GROUP BY 1, 2;
-- name: representative_subscribers
WITH s AS ({latest_gbm}),
q AS (SELECT quantile_cont(score, 0.05) AS p5, quantile_cont(score, 0.45) AS p45, quantile_cont(score, 0.55) AS p55,
             quantile_cont(score, 0.95) AS p95 FROM s),
c AS (SELECT 'high' AS kind, customer_id, score, p95 AS target FROM s, q WHERE score >= p95
      UNION ALL SELECT 'middle', customer_id, score, (p45 + p55) / 2 FROM s, q WHERE score BETWEEN p45 AND p55
      UNION ALL SELECT 'low', customer_id, score, p5 FROM s, q WHERE score <= p5)
SELECT kind, arg_min(customer_id, (abs(score - target), customer_id)) AS customer_id,
       arg_min(score, (abs(score - target), customer_id)) AS score, any_value(target) AS target
FROM c GROUP BY kind;
-- name: churn_contact_economics
WITH g AS ({churn_gain_curve}),
n AS (SELECT *, caught * 0.4 * 200 - 20 * n_contact AS net FROM g),
f AS (SELECT model_name, min(pct) FILTER (WHERE net >= 0) AS first_pct, arg_max(pct, (net, -pct)) AS best_pct FROM n GROUP BY 1)
SELECT n.model_name, pct, n_contact, caught, CAST(net AS DOUBLE) AS net, coalesce(pct = first_pct, false) AS is_first_positive,
       pct = best_pct AS is_best
FROM n JOIN f USING (model_name);
-- name: churn_roc_points
WITH s AS ({scored}),
v AS (SELECT model_name, score, sum(churned) AS pos, count(*) - sum(churned) AS neg FROM s GROUP BY 1, 2),
t AS (SELECT model_name, sum(pos) AS p, sum(neg) AS q FROM v GROUP BY 1 HAVING sum(pos) > 0 AND sum(neg) > 0),
pts AS (SELECT v.model_name, sum(neg) OVER w / q AS fpr, sum(pos) OVER w / p AS tpr FROM v JOIN t USING (model_name)
        WINDOW w AS (PARTITION BY v.model_name ORDER BY score DESC)
        UNION ALL SELECT model_name, 0.0, 0.0 FROM t),
grid AS (SELECT model_name, k / 10 AS g FROM t, range(0, 11) r(k)),
x AS (SELECT grid.model_name, grid.g,
             max(tpr) FILTER (WHERE fpr = g) AS eq,
             arg_max(fpr, (fpr, tpr)) FILTER (WHERE fpr < g) AS lf, arg_max(tpr, (fpr, tpr)) FILTER (WHERE fpr < g) AS lt,
             arg_min(fpr, (fpr, tpr)) FILTER (WHERE fpr > g) AS hf, arg_min(tpr, (fpr, tpr)) FILTER (WHERE fpr > g) AS ht
      FROM grid JOIN pts USING (model_name) GROUP BY 1, 2)
SELECT model_name, g AS fpr, coalesce(eq, CASE WHEN hf IS NULL THEN lt ELSE lt + (g - lf) * (ht - lt) / (hf - lf) END) AS tpr FROM x;
-- name: revenue_at_risk
WITH s AS ({latest_gbm}),
c AS ({churn_clean_snapshot}),
r AS (SELECT upper(trim(customerID)) AS cid, any_value(Contract) AS contract, any_value(MonthlyCharges) AS mc
      FROM (SELECT DISTINCT * FROM read_parquet('{src}/telco_subscribers.parquet')) GROUP BY 1),
j AS (SELECT CASE WHEN score > 0.6 THEN 'High Risk' WHEN score > 0.4 THEN 'Medium-High Risk' WHEN score > 0.2 THEN 'Medium-Low Risk'
                  ELSE 'Low Risk' END AS risk_tier, r.contract, r.mc, s.score, c.tenure
      FROM s JOIN c ON upper(trim(s.customer_id)) = c.customer_id JOIN r ON r.cid = c.customer_id)
SELECT risk_tier, contract, count(*) AS n, sum(mc) AS monthly_at_risk, avg(score) AS mean_score, avg(tenure) AS mean_tenure
FROM j GROUP BY ROLLUP (risk_tier, contract);
-- name: churn_drift_alerts
WITH s AS (SELECT DISTINCT * FROM read_parquet('{src}/churn_scores.parquet')),
p AS (SELECT model_name, scored_at, avg(score) AS mean_score, avg(CASE WHEN score > 0.6 THEN 1.0 ELSE 0.0 END) FILTER (WHERE score IS NOT NULL) AS high_share,
             avg(churned) AS churn_rate, avg((score - churned) * (score - churned)) FILTER (WHERE score IS NOT NULL AND churned IS NOT NULL) AS brier
      FROM s GROUP BY 1, 2),
psi AS (SELECT model_name, scored_at, psi FROM ({churn_score_psi})),
b AS (SELECT model_name, arg_min(mean_score, scored_at) AS bm, arg_min(high_share, scored_at) AS bh,
             arg_min(churn_rate, scored_at) AS bc, arg_min(brier, scored_at) AS bb FROM p GROUP BY 1)
SELECT p.model_name, p.scored_at, mean_score, high_share, churn_rate, brier, psi.psi,
       coalesce(abs(mean_score - bm) * 100 > 3, false) AS score_shift, coalesce(abs(high_share - bh) * 100 > 5, false) AS risk_shift,
       coalesce(abs(churn_rate - bc) * 100 > 5, false) AS outcome_shift, coalesce(psi.psi > 0.1, false) AS psi_warn,
       coalesce(psi.psi > 0.2, false) AS psi_alert, coalesce(brier - bb > 0.02, false) AS brier_alert
FROM p JOIN b USING (model_name) LEFT JOIN psi USING (model_name, scored_at);
-- name: churn_slice_metrics
WITH s AS ({scored}), c AS ({churn_clean_snapshot}),
r AS (SELECT upper(trim(customerID)) AS cid, any_value(Contract) AS Contract, any_value(InternetService) AS InternetService,
             any_value(PaymentMethod) AS PaymentMethod FROM (SELECT DISTINCT * FROM read_parquet('{src}/telco_subscribers.parquet')) GROUP BY 1),
j AS (SELECT s.model_name, s.score, s.churned, r.Contract, r.InternetService, r.PaymentMethod, c.tenure
      FROM s JOIN c ON upper(trim(s.customer_id)) = c.customer_id JOIN r ON r.cid = c.customer_id),
l AS (SELECT model_name, 'contract' AS dimension, Contract AS value, score, churned FROM j
      UNION ALL SELECT model_name, 'internet_service', InternetService, score, churned FROM j
      UNION ALL SELECT model_name, 'payment_method', PaymentMethod, score, churned FROM j
      UNION ALL SELECT model_name, 'tenure_band', CASE WHEN tenure <= 12 THEN '0-12' WHEN tenure <= 24 THEN '13-24' WHEN tenure <= 36 THEN '25-36'
                 WHEN tenure <= 48 THEN '37-48' WHEN tenure <= 60 THEN '49-60' WHEN tenure <= 72 THEN '61-72' END, score, churned FROM j),
rk AS (SELECT *, rank() OVER w + (count(*) OVER (PARTITION BY model_name, dimension, value, score) - 1) / 2.0 AS r
       FROM l WINDOW w AS (PARTITION BY model_name, dimension, value ORDER BY score))
SELECT model_name, dimension, value, count(*) AS n, avg(churned) AS churn_rate, avg(score) AS mean_score,
       (sum(r) FILTER (WHERE churned = 1) - sum(churned) * (sum(churned) + 1) / 2.0) / nullif(sum(churned) * (count(*) - sum(churned)), 0) AS auc
FROM rk GROUP BY 1, 2, 3 HAVING count(*) >= 20;
-- name: churn_error_cohorts
WITH s AS (SELECT * FROM ({scored}) WHERE model_name = 'churn_gbm'), c AS ({churn_clean_snapshot}),
j AS (SELECT s.score, s.churned, c.contract_month_to_month AS m2m, c.internet_fiber_optic AS fib, c.payment_electronic_check AS ec,
             c.tenure, c.monthly_charges FROM s JOIN c ON upper(trim(s.customer_id)) = c.customer_id),
l AS (SELECT 'all' AS cohort, * FROM j UNION ALL SELECT 'missed', * FROM j WHERE churned = 1 AND score < 0.3
      UNION ALL SELECT 'false_alarm', * FROM j WHERE churned = 0 AND score > 0.7),
a AS (SELECT cohort, count(*) AS n, avg(m2m) AS share_month_to_month, avg(fib) AS share_fiber, avg(ec) AS share_electronic_check,
             quantile_cont(tenure, 0.5) AS median_tenure, avg(monthly_charges) AS mean_monthly_charges, avg(score) AS mean_score FROM l GROUP BY 1)
SELECT k.cohort, coalesce(n, 0) AS n, share_month_to_month, share_fiber, share_electronic_check, median_tenure, mean_monthly_charges, mean_score
FROM (VALUES ('missed'), ('false_alarm'), ('all')) k(cohort) LEFT JOIN a USING (cohort);
-- name: subscriber_id_validation
SELECT raw_id, upper(trim(raw_id)) AS customer_id,
       CASE WHEN regexp_full_match(upper(trim(raw_id)), '[0-9]{4}-[A-Z0-9]{5}') THEN 'ok' ELSE 'bad_format' END AS status,
       upper(trim(raw_id)) IS DISTINCT FROM raw_id AS changed
FROM (SELECT DISTINCT customerID AS raw_id FROM read_parquet('{src}/telco_subscribers.parquet'));
-- name: churn_feature_correlations
WITH s AS ({snapshot_dims}),
f AS (SELECT tenure::DOUBLE AS tenure, monthly_charges, total_charges, num_services::DOUBLE AS num_services,
             monthly_charges / (tenure + 1) AS monthly_per_tenure, monthly_charges * tenure - total_charges AS total_charges_gap,
             churn::DOUBLE AS churn FROM s),
l AS (UNPIVOT (SELECT row_number() OVER () AS rid, * FROM f) ON COLUMNS(* EXCLUDE (rid)) INTO NAME col VALUE v)
SELECT a.col AS col_a, b.col AS col_b, CASE WHEN stddev_samp(a.v) > 0 AND stddev_samp(b.v) > 0 THEN corr(a.v, b.v) END AS r
FROM l a JOIN l b USING (rid) GROUP BY 1, 2;
