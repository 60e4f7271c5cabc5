import json
import random
import re

from fleetlake import schemas
from fleetlake.operators import lake_health
from fleetlake.operators.components import connected_components
from fleetlake.operators.lines import explode_lines, filter_lake_files, parse_lines
from fleetlake.plans.lake import gateway_groups
from tests.support import assert_rows, naive_utc, make_df, table


def merge_overlapping_sets(sets):
    """Merge sets that overlap, directly or transitively, into disjoint groups."""
    groups = []
    for members in sets:
        overlapping = [group for group in groups if group & members]
        groups = [group for group in groups if not group & members] + [
            members.union(*overlapping)
        ]
    return groups


def test_connected_components_handles_chains_hubs_and_isolated_nodes(spark):
    rng = random.Random(2)
    edges = [(f"chain{n:04}", f"chain{n + 1:04}") for n in range(1000)]
    edges += [("hub", f"spoke{n}") for n in range(500)] + [
        ("alone", "alone"),
        ("x", "y"),
        ("y", "x"),
    ]
    edges += [(f"n{rng.randrange(400)}", f"n{rng.randrange(400)}") for _ in range(200)]
    components = {}
    for node, component in connected_components(
        make_df(spark, "a string, b string", edges)
    ).collect():
        components.setdefault(component, []).append(node)
    assert sorted(map(sorted, components.values())) == sorted(
        map(sorted, merge_overlapping_sets(map(set, edges)))
    )


def test_gateway_groups_ignore_missing_device_ids_bad_lines_and_non_lake_files(spark):
    def to_jsonl(*devices):
        return "".join(json.dumps({"device_id": device}) + "\n" for device in devices)

    # The truncated line is synthetic test data.
    contents = {
        "raw/dt=2024-01-01/one": to_jsonl("b", "\U0001f321", "b", None, ""),
        "raw/dt=2024-01-02/two": to_jsonl("\U0001f321", "B"),
        "raw/dt=2024-01-02/three": to_jsonl("c", None, "") + to_jsonl("b")[:-2],
        "raw/dt=2024-01-02/empty": "",
        "raw/dt=latest/stray": to_jsonl("b", "c", "d"),
    }
    objects = make_df(
        spark,
        schemas.OBJECTS,
        [(key, naive_utc("2024-01-03"), text) for key, text in contents.items()],
    )
    expected = [("B", "B", 3), ("b", "B", 3), ("\U0001f321", "B", 3), ("c", "c", 1)]
    readings = parse_lines(explode_lines(filter_lake_files(objects))).select(
        "object_key", "reading.device_id"
    )
    assert_rows(lake_health.find_gateway_groups(readings, "object_key"), expected)


def test_gateway_groups_match_reference_implementation(spark, medium_tables):
    def parse_device_id(line):
        try:
            return json.loads(line)["device_id"]
        except (ValueError, TypeError, KeyError):
            return None

    key_pattern = re.compile(r"raw/dt=\d{4}-01-([0-2]\d|3[01])/")
    files = [
        row
        for row in table(medium_tables, "lake_objects")
        if key_pattern.match(row["object_key"])
    ]
    groups = merge_overlapping_sets(
        set(map(parse_device_id, file["content"].split("\n"))) - {None, ""}
        for file in files
    )
    expected = [
        (member, min(group), len(group)) for group in groups for member in group
    ]
    assert_rows(gateway_groups(spark, medium_tables), expected)
