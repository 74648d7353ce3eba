-- name: events
SELECT DISTINCT timestamp, visitorid, lower(trim(event)) AS event, itemid, transactionid
FROM read_parquet('{src}/site_events.parquet') WHERE lower(trim(event)) IN ('view', 'addtocart', 'transaction');
-- name: clickstream_sessions
WITH e AS ({events}),
g AS (SELECT *, CASE WHEN lag(timestamp) OVER w IS NULL OR timestamp - lag(timestamp) OVER w > 1800000 THEN 1 ELSE 0 END AS st
      FROM e WINDOW w AS (PARTITION BY visitorid ORDER BY timestamp, itemid, event, transactionid)),
n AS (SELECT *, sum(st) OVER (PARTITION BY visitorid ORDER BY timestamp, itemid, event, transactionid) AS sid FROM g)
SELECT visitorid, min(timestamp) AS session_start, max(timestamp) AS session_end, count(*) AS n_events,
       count(DISTINCT itemid) AS n_items, count(DISTINCT CASE WHEN event = 'view' THEN itemid END) AS n_viewed_items,
       bool_or(event = 'transaction') AS has_transaction
FROM n GROUP BY visitorid, sid;
-- name: item_property_snapshot
WITH p AS (SELECT itemid, property, arg_max(value, (timestamp, value)) AS value, max(timestamp) AS ts
           FROM read_parquet('{src}/item_props.parquet') WHERE property IN ('categoryid', 'available', '790') GROUP BY 1, 2),
w AS (SELECT itemid, max(CASE WHEN property = 'categoryid' THEN value END) AS cat,
             max(CASE WHEN property = 'available' THEN value END) AS av,
             max(CASE WHEN property = '790' THEN value END) AS price, max(ts) AS snapshot_ts FROM p GROUP BY 1)
SELECT itemid, TRY_CAST(trim(cat) AS BIGINT) AS category_id,
       CASE WHEN TRY_CAST(trim(av) AS INTEGER) IN (0, 1) THEN TRY_CAST(trim(av) AS INTEGER) END AS available,
       TRY_CAST(regexp_replace(trim(price), '^n', '') AS DOUBLE) / 1000 AS price, snapshot_ts
FROM w;
-- name: category_depth
WITH RECURSIVE t AS (SELECT DISTINCT categoryid, CAST(parentid AS BIGINT) AS parent FROM read_parquet('{src}/category_tree.parquet')),
k AS (SELECT t.*, t.parent IN (SELECT categoryid FROM t) AS known FROM t),
walk(categoryid, depth, root_id, path) AS (
  SELECT categoryid, 1, categoryid, [categoryid] FROM k WHERE parent IS NULL OR NOT known
  UNION ALL
  SELECT k.categoryid, walk.depth + 1, walk.root_id, list_append(walk.path, k.categoryid)
  FROM k JOIN walk ON k.parent = walk.categoryid WHERE k.known
)
SELECT k.categoryid, CAST(w.depth AS INTEGER) AS depth, w.root_id, coalesce(k.parent IS NOT NULL AND NOT k.known, false) AS orphan, w.path
FROM k LEFT JOIN walk w USING (categoryid);
-- name: windows
SELECT CAST(floor(min(timestamp) / 86400000) AS BIGINT) * 86400000 AS d1,
       CAST(floor(min(timestamp) / 86400000) AS BIGINT) * 86400000 + 120::BIGINT * 86400000 AS train_end,
       CAST(floor(min(timestamp) / 86400000) AS BIGINT) * 86400000 + 135::BIGINT * 86400000 AS test_end FROM ({events});
-- name: bestseller_fallback
WITH e AS ({events}), w AS ({windows}),
tr AS (SELECT e.* FROM e, w WHERE timestamp < train_end),
top AS (SELECT itemid FROM tr, w WHERE event = 'transaction' AND timestamp >= train_end - 30::BIGINT * 86400000
        GROUP BY itemid ORDER BY count(*) DESC, itemid LIMIT 20),
items AS (SELECT list(itemid ORDER BY r) AS items FROM (SELECT itemid, row_number() OVER () AS r FROM top)),
cold AS (SELECT visitorid FROM tr GROUP BY 1 HAVING count(*) BETWEEN 1 AND 4)
SELECT visitorid, items, true AS is_cold_start FROM cold, items;
-- name: offer_baseline_metrics
WITH e AS ({events}), w AS ({windows}),
tr AS (SELECT e.* FROM e, w WHERE timestamp < train_end),
te AS (SELECT e.* FROM e, w WHERE timestamp >= train_end AND timestamp < test_end),
act AS (SELECT visitorid FROM tr GROUP BY 1 HAVING sum((event = 'view')::INT) >= 5 OR sum((event <> 'view')::INT) > 0),
top AS (SELECT itemid, row_number() OVER (ORDER BY count(*) DESC, itemid) AS rank FROM tr WHERE event = 'transaction' GROUP BY itemid
        ORDER BY count(*) DESC, itemid LIMIT 5),
rel AS (SELECT DISTINCT visitorid, itemid FROM te WHERE event = 'transaction' AND visitorid IN (SELECT visitorid FROM act)),
per AS (SELECT v.visitorid, v.nrel, count(top.itemid) AS hits, coalesce(sum(1 / log2(top.rank + 1)), 0) AS dcg
        FROM (SELECT visitorid, count(*) AS nrel FROM rel GROUP BY 1) v
        LEFT JOIN rel USING (visitorid) LEFT JOIN top ON top.itemid = rel.itemid GROUP BY 1, 2),
m AS (SELECT *, (SELECT sum(1 / log2(p + 1)) FROM range(1, least(5, nrel) + 1) t(p)) AS idcg FROM per)
SELECT count(*) AS n_visitors, avg(hits / 5) AS precision_at_5, avg(hits / nrel) AS recall_at_5,
       avg(CASE WHEN hits > 0 THEN 1.0 ELSE 0.0 END) AS hit_rate_at_5, avg(dcg / idcg) AS ndcg_at_5 FROM m;
-- name: catalog_quadrants
WITH e AS ({events}),
c AS (SELECT itemid, sum((event = 'view')::INT) AS views, sum((event = 'transaction')::INT) AS transactions FROM e GROUP BY 1 HAVING sum((event = 'view')::INT) > 0),
s AS ({item_property_snapshot}),
j AS (SELECT c.*, transactions / views AS conversion, s.category_id FROM c LEFT JOIN s USING (itemid)),
m AS (SELECT quantile_cont(views, 0.5) AS mv, quantile_cont(conversion, 0.5) AS mc FROM j)
SELECT itemid, CAST(views AS BIGINT) AS views, CAST(transactions AS BIGINT) AS transactions, conversion, category_id,
       CASE WHEN views >= mv AND conversion >= mc THEN 'Stars' WHEN views < mv AND conversion >= mc THEN 'Hidden Gems'
            WHEN views >= mv AND conversion < mc THEN 'Browsers Picks' ELSE 'Dead Stock' END AS quadrant,
       CAST(row_number() OVER (ORDER BY transactions DESC, itemid) AS INTEGER) AS txn_rank
FROM j, m;
-- name: category_event_counts
WITH e AS ({events}), s AS ({item_property_snapshot})
SELECT s.category_id, sum((event = 'view')::INT) AS views, sum((event = 'addtocart')::INT) AS carts, sum((event = 'transaction')::INT) AS transactions,
       count(DISTINCT e.itemid) AS n_items,
       CASE WHEN sum((event = 'view')::INT) > 0 THEN sum((event = 'addtocart')::INT) / sum((event = 'view')::INT) ELSE 0.0 END AS cart_rate,
       CASE WHEN sum((event = 'view')::INT) > 0 THEN sum((event = 'transaction')::INT) / sum((event = 'view')::INT) ELSE 0.0 END AS purchase_rate
FROM e LEFT JOIN s USING (itemid) GROUP BY 1;
-- name: offer_user_features
WITH e AS ({events}), w AS ({windows}),
tr AS (SELECT e.* FROM e, w WHERE timestamp < train_end),
s AS ({item_property_snapshot}),
fav AS (SELECT visitorid, arg_max(category_id, (n, -category_id)) AS cat FROM
          (SELECT visitorid, category_id, count(*) AS n FROM tr JOIN s USING (itemid) WHERE event = 'view' AND category_id IS NOT NULL GROUP BY 1, 2)
        GROUP BY 1),
ses AS (SELECT visitorid, avg(n_viewed_items) AS a FROM ({clickstream_sessions}), w WHERE session_start < train_end GROUP BY 1)
SELECT visitorid, sum((event = 'view')::INT)::BIGINT AS user_total_views, sum((event = 'addtocart')::INT)::BIGINT AS user_total_addtocarts,
       sum((event = 'transaction')::INT)::BIGINT AS user_total_transactions,
       CASE WHEN sum((event = 'view')::INT) > 0 THEN sum((event = 'transaction')::INT) / sum((event = 'view')::INT) ELSE 0.0 END AS user_transaction_rate,
       (max(timestamp) - min(timestamp)) / 86400000 AS user_days_active, any_value(fav.cat) AS user_favorite_category,
       (any_value(x.train_end) - max(timestamp)) / 3600000 AS user_recency_hours, any_value(ses.a) AS user_avg_session_items
FROM (SELECT tr.*, w.train_end FROM tr, w) x LEFT JOIN fav USING (visitorid) LEFT JOIN ses USING (visitorid) GROUP BY visitorid;
-- name: offer_item_features
WITH e AS ({events}), w AS ({windows}),
tr AS (SELECT e.* FROM e, w WHERE timestamp < train_end),
s AS ({item_property_snapshot}),
d AS (SELECT categoryid, depth FROM ({category_depth})),
c AS (SELECT itemid, sum((event = 'view')::INT) AS v, sum((event = 'transaction')::INT) AS t,
             max(CASE WHEN event = 'view' THEN timestamp END) AS lv FROM tr GROUP BY 1),
items AS (SELECT itemid FROM c UNION SELECT itemid FROM s)
SELECT i.itemid, coalesce(v, 0)::BIGINT AS item_total_views_global, coalesce(t, 0)::BIGINT AS item_total_transactions_global,
       CASE WHEN coalesce(v, 0) > 0 THEN t / v ELSE 0.0 END AS item_conversion_rate, s.category_id AS item_category_id,
       s.available AS item_is_available, d.depth AS item_category_depth, (w.train_end - lv) / 86400000 AS item_recency_days
FROM items i LEFT JOIN c USING (itemid) LEFT JOIN s USING (itemid) LEFT JOIN d ON d.categoryid = s.category_id, w;
