-- name: media_channels_long
WITH w AS (SELECT DISTINCT * FROM read_parquet('{src}/media_weeks.parquet'))
SELECT market, date_week, channel, spend, revenue FROM (
  SELECT market, date_week, revenue, 'tv' AS channel, tv_spend AS spend FROM w UNION ALL
  SELECT market, date_week, revenue, 'ooh', ooh_spend FROM w UNION ALL
  SELECT market, date_week, revenue, 'print', print_spend FROM w UNION ALL
  SELECT market, date_week, revenue, 'facebook', facebook_spend FROM w UNION ALL
  SELECT market, date_week, revenue, 'search', search_spend FROM w);
-- name: media_spend_trendline
WITH l AS ({media_channels_long})
SELECT market, channel, count(*) AS n,
       CASE WHEN var_pop(spend) > 0 THEN regr_slope(revenue, spend) END AS slope,
       CASE WHEN var_pop(spend) > 0 THEN regr_intercept(revenue, spend) END AS intercept,
       CASE WHEN var_pop(spend) > 0 THEN corr(revenue, spend) END AS r
FROM l WHERE spend IS NOT NULL GROUP BY 1, 2;
-- name: media_parameter_hdi
WITH d AS (SELECT market, param, channel, value FROM read_parquet('{src}/media_draws.parquet')),
r AS (SELECT *, row_number() OVER (PARTITION BY market, param, channel ORDER BY value) AS i,
             count(*) OVER (PARTITION BY market, param, channel) AS n FROM d),
p AS (SELECT * FROM r, (VALUES (0.94), (0.95)) x(prob)),
pairs AS (SELECT a.market, a.param, a.channel, a.prob, a.i, a.value AS lo, b.value AS hi
          FROM p a JOIN r b ON a.market = b.market AND a.param = b.param AND a.channel IS NOT DISTINCT FROM b.channel
           AND b.i = a.i + CAST(floor(a.prob * a.n) AS BIGINT)),
best AS (SELECT market, param, channel, prob, arg_min(lo, (hi - lo, i)) AS hdi_low, arg_min(hi, (hi - lo, i)) AS hdi_high
         FROM pairs GROUP BY 1, 2, 3, 4),
m AS (SELECT market, param, channel, avg(value) AS mean FROM d GROUP BY 1, 2, 3)
SELECT b.market, b.param, b.channel, CAST(b.prob AS DOUBLE) AS prob, m.mean, b.hdi_low, b.hdi_high
FROM best b JOIN m ON b.market = m.market AND b.param = m.param AND b.channel IS NOT DISTINCT FROM m.channel;
-- name: media_trend_fourier
WITH w AS (SELECT DISTINCT market, date_week FROM read_parquet('{src}/media_weeks.parquet')),
s AS (SELECT market, min(date_week) AS f, max(date_week) AS l FROM w GROUP BY 1),
g AS (SELECT market, CAST(unnest(generate_series(f, l, INTERVAL 7 DAY)) AS DATE) AS date_week, f, l FROM s),
x AS (SELECT g.*, CAST((date_week - f) / 7 AS INTEGER) AS i, CAST((l - f) / 7 AS INTEGER) + 1 AS n FROM g)
SELECT x.market, x.date_week, i, i / greatest(n - 1, 1) AS t, sin(2 * pi() * i / 52) AS sin1, cos(2 * pi() * i / 52) AS cos1,
       sin(4 * pi() * i / 52) AS sin2, cos(4 * pi() * i / 52) AS cos2, w.market IS NOT NULL AS present
FROM x LEFT JOIN w ON w.market = x.market AND w.date_week = x.date_week;
-- name: media_seasonal_profile
WITH w AS (SELECT DISTINCT * FROM read_parquet('{src}/media_weeks.parquet')), l AS ({media_channels_long})
SELECT market, 'revenue_by_week' AS kind, CAST(weekofyear(date_week) AS INTEGER) AS period, NULL::VARCHAR AS channel,
       avg(revenue) AS value, count(*) AS n FROM w GROUP BY 1, 3
UNION ALL
SELECT market, 'spend_by_quarter', CAST(quarter(date_week) AS INTEGER), channel, avg(spend), count(spend) FROM l GROUP BY 1, 3, 4;
-- name: media_split_comparison
WITH w AS (SELECT DISTINCT * FROM read_parquet('{src}/media_weeks.parquet')),
f AS (SELECT market, min(date_week) AS f FROM w GROUP BY 1),
t AS (SELECT w.*, CASE WHEN (date_week - f.f) / 7 < 156 THEN 'train' ELSE 'test' END AS side FROM w JOIN f USING (market)),
l AS (UNPIVOT t ON revenue, tv_spend, ooh_spend, print_spend, facebook_spend, search_spend, newsletter_sends, competitor_index
      INTO NAME column_name VALUE v),
s AS (SELECT market, column_name, side, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min, max(v) AS max FROM l GROUP BY 1, 2, 3),
m AS (SELECT market, column_name, max(mean) FILTER (WHERE side = 'train') AS tr, max(mean) FILTER (WHERE side = 'test') AS te FROM s GROUP BY 1, 2)
SELECT s.market, s.column_name, side, mean, std, min, max, CASE WHEN tr <> 0 THEN 100 * (te - tr) / tr END AS pct_diff
FROM s JOIN m USING (market, column_name);
-- name: media_draw_diagnostics
WITH d AS (SELECT *, row_number() OVER (PARTITION BY market, param, channel, chain ORDER BY draw) AS r,
                  count(*) OVER (PARTITION BY market, param, channel, chain) AS n FROM read_parquet('{src}/media_draws.parquet')),
h AS (SELECT *, n // 2 AS L, CASE WHEN r <= n // 2 THEN 0 WHEN r > n - n // 2 THEN 1 END AS half FROM d),
hc AS (SELECT market, param, channel, chain, half, avg(value) AS m, var_samp(value) AS v, max(L) AS L FROM h WHERE half IS NOT NULL
       GROUP BY 1, 2, 3, 4, 5),
p AS (SELECT market, param, channel, avg(v) AS W, var_samp(m) AS vm, max(L) AS L, count(DISTINCT chain) AS n_chains FROM hc GROUP BY 1, 2, 3),
r AS (SELECT market, param, channel, CAST(n_chains AS INTEGER) AS n_chains,
             CASE WHEN W > 0 THEN sqrt(((L - 1) / L * W + L * vm / L) / W) END AS rhat FROM p)
SELECT r.*, max(rhat) OVER (PARTITION BY market) AS market_max_rhat, coalesce(max(rhat) OVER (PARTITION BY market) < 1.05, false) AS passes FROM r;
-- name: media_decay_profile
WITH h AS (SELECT market, channel, hdi_low, hdi_high, mean FROM ({media_parameter_hdi}) WHERE param = 'alpha' AND prob = 0.94)
SELECT market, channel, mean AS alpha_mean, hdi_low AS alpha_low, hdi_high AS alpha_high,
       [power(mean, i) / (1 + mean + power(mean, 2) + power(mean, 3) + power(mean, 4) + power(mean, 5) + power(mean, 6)
                          + power(mean, 7)) FOR i IN range(0, 8)] AS weights FROM h;
-- name: media_plan_rebalance
WITH l AS ({media_channels_long}),
p AS (SELECT market, channel, floor(avg(coalesce(spend, 0.0)) + 0.5) AS old FROM l GROUP BY 1, 2),
t AS (SELECT market, floor(1.5 * old + 0.5) - old AS d FROM p WHERE channel = 'tv'),
o AS (SELECT market, sum(old) AS others FROM p WHERE channel <> 'tv' GROUP BY 1)
SELECT p.market, p.channel, CAST(old AS BIGINT) AS old_spend,
       CAST(CASE WHEN channel = 'tv' THEN old + d WHEN coalesce(others, 0) = 0 THEN old
                 ELSE greatest(0.0, floor(old - d * old / others + 0.5)) END AS BIGINT) AS new_spend
FROM p LEFT JOIN t USING (market) LEFT JOIN o USING (market);
