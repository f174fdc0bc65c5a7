"""Skill sets against a brute-force search, and pay estimates against what made-up postings pay."""

import random
from itertools import combinations
from math import prod
from statistics import median

import pytest

from jobmarket.operators.bundles import skill_bundles
from jobmarket.operators.pay_estimates import estimate_pay

PAY_DDL = (
    "job_id string, job_title string, state string, min_salary double, max_salary double, salary_period string, "
    "extracted_min_years_experience double"
)


def closed_sets(arrays, percent):
    """Every set that is what some postings have in common, by trying all sets of skills."""
    held = [frozenset(a or ()) - {None} for a in arrays]
    share = {s: sum(s in h for h in held) / len(held) for h in held for s in h}
    found = {}
    for size in range(2, len(share) + 1):
        for skills in combinations(sorted(share), size):
            support = [h for h in held if h.issuperset(skills)]
            if len(support) >= 2 and 100 * len(support) >= percent * len(held) and frozenset.intersection(*support) == set(skills):
                found[skills] = (len(support), len(support) / len(held) / prod(share[s] for s in skills))
    return found


@pytest.mark.parametrize(("seed", "percent"), [(1, 1), (2, 10), (3, 30), (4, 12.5)])
def test_bundles_equal_a_search_of_all_sets(spark, seed, percent):
    rng = random.Random(seed)
    arrays = [rng.choices(["a", "b", "B", "é", "c d", "𝄞", "z", None], k=rng.randrange(9)) for _ in range(40)] + [None, [], ["a", "b", "z"], ["a", "b", "z"]]
    rows = skill_bundles(spark.createDataFrame([(a,) for a in arrays], "skills array<string>"), percent).collect()
    found = {tuple(r["skills"]): (r["postings"], pytest.approx(r["lift"])) for r in rows}
    assert len(found) == len(rows) and closed_sets(arrays, percent) == found


def test_long_equal_arrays_are_one_bundle(spark):
    skills = [f"s{i:02}" for i in range(60)]
    rows = skill_bundles(spark.createDataFrame([(skills,), (skills[::-1],)], "skills array<string>")).collect()
    assert [tuple(r) for r in rows] == [(skills, 2, 1.0)]
    for few in ([], [(["a", "b"],)], [(None,), ([],)]):
        assert skill_bundles(spark.createDataFrame(few, "skills array<string>")).isEmpty()


def postings(pay, n, seed=5):
    """Made-up postings; ``pay`` gives the yearly pay from a random generator and the number of the state."""
    rng = random.Random(seed)
    for i in range(n):
        state = i % 25
        amount = pay(rng, state)
        yield (f"j{i}", rng.choice(["Senior Engineer", "Engineer", None]), f"S{state}", amount - 500, amount + 500, "YEAR", rng.choice([None, 1.0, 4.0, 9.0]))


def error_ratio(spark, rows):
    """Mean error of the estimates as a share of that of the median."""
    found = [r for r in estimate_pay(spark.createDataFrame(rows, PAY_DDL)).collect() if r["actual_pay"] is not None]
    middle = median(r["actual_pay"] for r in found)
    return sum(abs(r["estimated_pay"] - r["actual_pay"]) for r in found) / sum(abs(middle - r["actual_pay"]) for r in found)


def test_estimates_follow_the_state_and_not_chance(spark):
    levels = random.Random(6).sample(range(50_000, 200_000), 25)
    assert error_ratio(spark, list(postings(lambda rng, state: float(levels[state]), 500))) < 0.5
    for seed in (1, 2):
        assert error_ratio(spark, list(postings(lambda rng, state: rng.lognormvariate(11, 1), 500, seed))) < 1.1


def test_own_pay_never_enters_an_estimate(spark):
    rows = list(postings(lambda rng, state: rng.uniform(1, 9) * 1e4, 60))
    before = {r["job_id"]: r["estimated_pay"] for r in estimate_pay(spark.createDataFrame(rows, PAY_DDL)).collect()}
    for k, changed in ((3, (1e9, 2e9, "HOUR")), (4, (None, None, None)), (5, (float("nan"), 1.0, "YEAR"))):
        other = [(*r[:3], *changed, r[6]) if i == k else r for i, r in enumerate(rows)]
        after = {r["job_id"]: r["estimated_pay"] for r in estimate_pay(spark.createDataFrame(other, PAY_DDL)).collect()}
        assert after[f"j{k}"] == before[f"j{k}"] is not None


def test_few_postings_with_pay(spark):
    frame = lambda paid: spark.createDataFrame([(f"j{i}", "x", None, *([8.0, 12.0, "YEAR"] if i < paid else [None, float("inf"), "YEAR"]), None) for i in range(6)], PAY_DDL)
    for paid in range(4):
        found = {r["job_id"]: r["estimated_pay"] for r in estimate_pay(frame(paid)).collect()}
        assert found == {f"j{i}": 10.0 if paid - (i < paid) > 0 else None for i in range(6)}
    assert estimate_pay(frame(0).limit(0)).isEmpty()
