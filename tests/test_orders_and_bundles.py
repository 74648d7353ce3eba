"""Order values, bundles and survival against plain Python over the small and odd tables."""

from collections import defaultdict
from itertools import combinations

import pytest

from ledgerlight.operators.subscribers import decoded
from ledgerlight.plans import churn, offers, retail
from ledgerlight.sources.tables import read_table


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request, data_dir):
    return f"{data_dir}/{request.param}"


def test_orders_are_valued_at_the_price_of_their_time(spark, folder):
    prices = defaultdict(dict)
    for row in read_table(spark, folder, "item_props").where("property = '790'").collect():
        try:
            price = float(row.value.strip().removeprefix("n")) / 1000
        except ValueError:
            continue
        prices[row.itemid][row.timestamp] = min(price, prices[row.itemid].get(row.timestamp, price))
    orders = defaultdict(list)
    for row in offers.events(spark, folder).where("event = 'transaction'").collect():
        known = prices.get(row.itemid, {})
        before = [t for t in known if t <= row.timestamp]
        price = known[max(before) if before else min(known)] if known else None
        orders[row.visitorid, row.transactionid, row.timestamp if row.transactionid is None else None].append((row.timestamp, price))
    found = {(r.visitorid, r.transactionid, r.order_ts): r for r in offers.shop_order_values(spark, folder).collect()}
    assert len(found) == len(orders) > 0
    for (visitor, order, _), rows in orders.items():
        row, paid = found[visitor, order, min(t for t, _ in rows)], [p for _, p in rows if p is not None]
        assert (row.n_items, row.n_priced) == (len(rows), len(paid))
        assert row.order_value == (pytest.approx(sum(paid)) if paid else None)


def test_bundles_match_all_pairs_of_each_basket(spark, folder):
    baskets = defaultdict(set)
    for row in retail.value_lines(spark, folder).select("invoice_id", "stock_code").collect():
        baskets[row.invoice_id].add(row.stock_code)
    single, pairs = defaultdict(int), defaultdict(int)
    for basket in baskets.values():
        for product in basket:
            single[product] += 1
        for pair in combinations(sorted(basket), 2):
            pairs[pair] += 1
    expected = {(a, b): (n, single[a], single[b], n * len(baskets) / (single[a] * single[b])) for (a, b), n in pairs.items()
                if n >= 3 and n * len(baskets) > single[a] * single[b]}
    found = {(r.product_a, r.product_b): (r.n_together, r.n_a, r.n_b, r.lift) for r in retail.product_bundles(spark, folder, 3).collect()}
    assert found.keys() == expected.keys() and len(found) > 0
    assert all(found[k] == pytest.approx(v) for k, v in expected.items())


def test_time_to_leave_follows_the_survival_of_the_contract(spark, folder):
    rows = churn.clean_subscribers(spark, folder).select("customer_id", decoded("Contract").alias("contract"), "tenure", "churn").collect()
    groups = defaultdict(list)
    for row in rows:
        groups[row.contract].append(row)

    def staying(contract, months):
        share = 1.0
        for u in range(min(months, max(r.tenure for r in groups[contract])) + 1):
            here = [r for r in groups[contract] if r.tenure >= u]
            share *= 1 - sum(r.churn for r in here if r.tenure == u) / len(here)
        return share

    curves = {c: [staying(c, m) for m in range(160)] for c in groups}
    found = {r.customer_id: r for r in churn.churn_time_to_leave(spark, folder).collect()}
    assert found.keys() == {r.customer_id for r in rows if not r.churn}
    for row in found.values():
        curve = [x / curves[row.contract][row.tenure] for x in curves[row.contract][row.tenure:]]
        assert (row.leave_1m, row.leave_3m, row.leave_6m) == pytest.approx((1 - curve[1], 1 - curve[3], 1 - curve[6]))
        assert row.median_months_left == next((k for k in range(1, len(curve)) if curve[k] <= 0.5 + 1e-9), None)
