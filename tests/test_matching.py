"""Test fuzzy name matching and connected component queries against brute-force implementations."""

from collections import Counter

from route_adherence.functions.text import WHITE_SPACE
from route_adherence.networks.queries import customer_families, route_territories
from route_adherence.quality.queries import unmapped_supervisor_matches
from tests import brute_force
from tests.support import bag, connect_duckdb, select


def test_unmapped_supervisors(spark, any_dir):
    visit_counts = Counter(
        name
        for (name,) in connect_duckdb(any_dir)
        .execute("SELECT supervisor FROM visits")
        .fetchall()
    )
    mapped_names = {
        name
        for (name,) in connect_duckdb(any_dir)
        .execute("SELECT supervisor FROM area_map")
        .fetchall()
    }

    def normalize(name):
        return (name or "").strip(" ").lower()

    expected = []
    for name in filter(normalize, visit_counts.keys() - mapped_names):
        distances = [
            (
                brute_force.edit_distance(normalize(name), normalize(candidate)),
                candidate,
            )
            for candidate in filter(normalize, mapped_names)
        ]
        distance, closest = min(distances)
        expected.append(
            (
                name,
                visit_counts[name],
                *((closest, distance) if distance <= 2 else (None, None)),
            )
        )
    assert expected and bag(unmapped_supervisor_matches(spark, any_dir)) == bag(
        expected
    )


def test_customer_families(spark, any_dir):
    def fetch_rows(table):
        return (
            connect_duckdb(any_dir)
            .execute(f"FROM {table} WHERE customer_code IS NOT NULL")
            .fetchall()
        )

    memberships = [
        (code, (name or "").strip(WHITE_SPACE) or None)
        for code, name in fetch_rows("customer_groups")
    ]
    memberships += fetch_rows("customers")
    expected = []
    for family in set(brute_force.connected_sets(memberships).values()):
        type_counts = Counter(
            map(type, {unit for code, unit in memberships if code in family})
        )
        expected += [
            (code, min(family), len(family), type_counts[str], type_counts[int])
            for code in family
        ]
    assert bag(customer_families(spark, any_dir)) == bag(expected)


def test_route_territories(spark, any_dir):
    stops = select(any_dir, "person, customer_code", "regular_stops")
    expected = [
        (
            person,
            min(component),
            len(component),
            len({store for visitor, store in stops if visitor in component}),
        )
        for person, component in brute_force.connected_sets(stops).items()
    ]
    assert bag(route_territories(spark, any_dir)) == bag(expected)
