"""Compare connected components, hop distances and set similarity with brute-force results."""

import random
from fractions import Fraction
from itertools import combinations

import pytest

from rateloom.operators.graph import connected_components, nearest_sources
from rateloom.operators.similarity import find_similar_sets
from rateloom.session import MIN_SPLIT_ROWS, create_small_dataframe
from tests.comparing import collect_sorted_rows


def generate_memberships(chain: int) -> list[tuple]:
    """Generate a chain with random IDs, one large group, random pairs and ungrouped members."""
    rng = random.Random(3)
    member_ids = rng.sample(range(5000), chain + 200)
    pairs = [
        (member_ids[n + offset], f"link {n}")
        for n in range(chain - 1)
        for offset in (0, 1)
    ]
    pairs += [(member_id, "crowd") for member_id in member_ids[chain : chain + 100]]
    pairs += [
        (rng.choice(member_ids[chain + 90 :]), f"g{rng.randrange(90)}")
        for _ in range(90)
    ]
    return pairs + pairs[:5] + [(9001, None), (9002, None)]


def compute_distances(pairs: list[tuple], source: int) -> dict[int, int]:
    distances, hops = {source: 0}, 0
    while hops in distances.values():
        groups = {
            group for member, group in pairs if distances.get(member) == hops and group
        }
        hops += 1
        distances = {
            member: hops for member, group in pairs if group in groups
        } | distances
    return distances


def test_connected_components_merge_chains_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set(MIN_SPLIT_ROWS, "20")
    pairs = generate_memberships(chain=120)
    expected = {}
    for member in sorted({member for member, _ in pairs}):
        if member not in expected:
            expected |= dict.fromkeys(compute_distances(pairs, member), member)
    memberships_df = create_small_dataframe(session, pairs, "m bigint, g string")
    assert collect_sorted_rows(
        connected_components(memberships_df, "m", "g")
    ) == sorted(expected.items())


@pytest.mark.parametrize(("session", "chain"), [("spark", 25), ("at_scale", 8)])
def test_nearest_source_minimizes_hops_and_breaks_ties_by_lowest_id(
    request, session, chain
):
    spark = request.getfixturevalue(session)
    pairs = generate_memberships(chain)
    sources = [
        pairs[0][0],
        pairs[7][0],
        pairs[2 * chain + 9][0],
        pairs[2 * chain][0],
        9001,
        9999,
    ]
    nearest_by_member = {}
    for source in sources:
        for member, hops in compute_distances(pairs, source).items():
            nearest_by_member[member] = min(
                nearest_by_member.get(member, (hops, source)), (hops, source)
            )
    memberships_df = create_small_dataframe(spark, pairs, "m bigint, g string")
    sources_df = create_small_dataframe(
        spark, [(source,) for source in sources * 2], "m bigint"
    )
    expected = sorted(
        (member, *nearest) for member, nearest in nearest_by_member.items()
    )
    assert (
        collect_sorted_rows(nearest_sources(memberships_df, sources_df, "m", "g"))
        == expected
    )


@pytest.mark.parametrize("threshold", [Fraction(7, 10), Fraction(1, 2)])
def test_similar_sets_match_brute_force_jaccard(at_scale, threshold):
    rng = random.Random(5)
    sets = {
        (scope, set_id): {0, *rng.sample(range(1, 13), rng.randint(0, 10))}
        for scope in "ab"
        for set_id in range(40)
    }
    expected = [
        (
            a[0],
            a[1],
            b[1],
            len(sets[a] & sets[b]),
            len(sets[a] & sets[b]) / len(sets[a] | sets[b]),
        )
        for a, b in combinations(sets, 2)
        if a[0] == b[0] and len(sets[a] & sets[b]) >= threshold * len(sets[a] | sets[b])
    ]
    elements = [(*key, element) for key in sets for element in sets[key]]
    elements_df = create_small_dataframe(
        at_scale, elements, "scope string, id int, element int"
    )
    assert (
        collect_sorted_rows(
            find_similar_sets(elements_df, "scope", "id", ["element"], threshold)
        )
        == expected
    )
