"""Choices within limits and breakdowns, on made-up loans and on a whole book."""

from collections import Counter
from decimal import Decimal
from random import Random

import pytest

from loanpool import jobs
from loanpool.operators.pool_limits import choose_within_limits
from loanpool.plans.selected_pool import pool_stratification


def assert_complete(rows, amount, limits, group_of):
    """No group is over its limit, and every loan left out would put one over it."""
    used = Counter()
    for row in rows:
        for name in limits:
            used[name, group_of(row, name)] += row[amount] if row["in_pool"] else 0
    assert all(total <= limits[name] for (name, _), total in used.items())
    for row in rows:
        assert row["in_pool"] or any(used[name, group_of(row, name)] + row[amount] > limits[name] for name in limits), row


@pytest.mark.parametrize("seed", [1, 2])
def test_no_limit_is_broken_and_nothing_more_fits(spark, seed):
    """One group holds half of the loans, many amounts are equal, and some are too large for any choice."""
    random = Random(seed)
    loans = [(i, "r0" if random.random() < 0.5 else f"r{random.randint(1, 5)}", f"c{random.randint(0, 40)}", 0,
              Decimal(random.choice([100, 100, 250, random.randint(1, 90_000)])) / 100) for i in range(600)]
    total = sum(row[-1] for row in loans)
    limits = {"region": total / 8, "customer": total / 50, "whole": total / 2}
    frame = spark.createDataFrame(loans, "id int, region string, customer string, whole int, amount decimal(18,2)")
    rows = choose_within_limits(frame, "amount", limits, ["id"]).collect()
    assert sorted(r["id"] for r in rows) == list(range(600))
    assert_complete(rows, "amount", limits, lambda row, name: row[name])


def test_a_limit_may_be_reached_but_not_passed(spark):
    frame = spark.createDataFrame([(1, 0, Decimal("5.00")), (2, 0, Decimal("5.01"))], "id int, whole int, amount decimal(18,2)")
    chosen = lambda limit: {r["id"] for r in choose_within_limits(frame, "amount", {"whole": Decimal(limit)}, ["id"]).collect() if r["in_pool"]}
    assert (chosen("10.01"), chosen("10.00"), chosen("4.99")) == ({1, 2}, {1}, set())
    assert choose_within_limits(frame.limit(0), "amount", {"whole": Decimal(1)}, ["id"]).count() == 0


def test_the_pool_of_a_book_keeps_its_limits(spark, book_dir):
    rows = jobs.pool_within_limits(spark, book_dir, mode="all").collect()
    total = sum(r["principal_outstanding"] for r in rows)
    groups = {"whole": lambda r: 0, "region": lambda r: r["region"],
              "customer": lambda r: (r["pool_type"], r["sz_customer_no"] or ("", r["sz_loan_account_no"]))}
    assert len(rows) > 50 and any(r["in_pool"] for r in rows)
    assert_complete(rows, "principal_outstanding", {"whole": total / 2, "region": total / 8, "customer": total / 20},
                    lambda row, name: groups[name](row))


def test_bands_add_up_to_the_pool(spark):
    rows = [("P", "N", " nach", Decimal(2_500_000), 9.5, "2020-05-01", Decimal(100)), ("P", None, "NACH ", Decimal(999_999), None, None, Decimal(300)),
            ("P", "N", None, None, 11.0, "2020-01-01", None), ("Q", "N", "ECS", Decimal(1), 8.0, "2021-01-01", None)]
    selected = spark.createDataFrame([(p, r, "LAP", m, t, i, d, o) for p, r, m, t, i, d, o in rows],
                                     "pool_type string, region string, sz_product_desc string, sz_repayment_mode string, loan_amount_with_insurance decimal(18,2), "
                                     "f_curr_interestrate double, d string, principal_outstanding decimal(18,2)").selectExpr("*", "date(d) first_disbursement_date")
    found = {(r.pool_type, r.dimension, r.band): (r.loans, int(r.principal), r.share, r.average_rate) for r in pool_stratification(selected).collect()}
    assert found["P", "all", "all"] == (3, 400, 1.0, 9.5) and found["Q", "all", "all"] == (1, 0, None, None)
    assert found["P", "region", "N"] == (2, 100, 0.25, 9.5) and found["P", "region", None] == (1, 300, 0.75, None)
    assert found["P", "repayment", "NACH"][0] == 2 and found["P", "ticket", "2"][0] == 1 and found["P", "ticket", "0"][0] == 1
    assert found["P", "rate", "9"][0] == 1 and found["P", "year", "2020"][:2] == (2, 100)
    for pool in "PQ":
        for dimension in {d for p, d, _ in found}:
            own = [v for (p, d, _), v in found.items() if (p, d) == (pool, dimension)]
            assert [sum(v[k] for v in own) for k in (0, 1)] == list(found[pool, "all", "all"][:2])
