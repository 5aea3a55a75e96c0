import random

from pyspark.sql.functions import expr, lit

from tablewright import Period
from tablewright.operators import graph, impact
from tablewright.periods import to_epoch_millis
from tests.support import bag


def reference_distances(start, edges):
    distances, frontier, distance = {}, {start}, 0
    while frontier:
        distance += 1
        frontier = {
            dst
            for src, dst in edges
            if src in frontier and dst != start and dst not in distances
        }
        distances.update(dict.fromkeys(frontier, distance))
    return distances


def test_transitive_closure_matches_breadth_first_search(frame):
    rng = random.Random(1)
    random_edges = [(rng.randrange(25), rng.randrange(25)) for _ in range(45)]
    edges = random_edges + [(n, n + 1) for n in range(24, 60)]
    expected = [
        (src, dst, d)
        for src in range(61)
        for dst, d in reference_distances(src, edges).items()
    ]
    assert bag(
        graph.transitive_closure(frame("upstream INT, downstream INT", *edges))
    ) == bag(expected)


def test_propagation_converges_on_cyclic_graph(frame):
    edges = frame(
        "upstream INT, downstream INT, cost INT",
        *[(0, 1, 9), (0, 2, 1), (2, 3, 1), (3, 1, 1), (1, 4, 1), (4, 0, 1), (7, 0, 1)],
    )
    seeds = frame("node INT, total INT", (0, 0))
    result_df = graph.propagate_values(
        seeds, edges, lowest={"total": expr("total + cost")}
    )
    assert bag(result_df) == bag([(0, 0), (2, 1), (3, 2), (1, 3), (4, 4)])


def test_propagation_traverses_long_chain(frame):
    edges = frame("upstream INT, downstream INT", *((n, n + 1) for n in range(40)))
    assert graph.propagate_values(frame("node INT", (0,)), edges).count() == 41


def test_freshness_stops_at_external_models_and_ignores_isolated_cycles(frame):
    catalog = frame(
        "model_name STRING, kind_name STRING, last_altered_ts LONG, parents ARRAY<STRING>",
        ("raw", "external", 5, ["new"]),
        ("stale", "full", 4, ["raw", "raw", None, "unlisted"]),
        ("tied", "full", 5, ["raw"]),
        ("child", "view", 9, ["stale"]),
        ("new", "full", None, None),
        ("ping", "full", 1, ["pong"]),
        ("pong", "full", 1, ["ping"]),
    )
    assert bag(impact.check_freshness(catalog)) == bag(
        [
            ("stale", 5, "source_changed"),
            ("tied", 5, "fresh"),
            ("child", None, "upstream_due"),
            ("new", None, "never_built"),
            ("ping", None, "fresh"),
            ("pong", None, "fresh"),
        ]
    )


def test_restatement_ranges_expand_only_as_required(frame):
    catalog = frame(
        """model_name STRING, kind_name STRING, interval_unit STRING, depends_on_past BOOLEAN,
        parents ARRAY<STRING>""",
        ("hourly", "time_range", "hour", False, []),
        ("unaligned", "time_range", "week", False, ["hourly"]),
        ("whole", "full", "day", False, ["hourly"]),
        ("after_whole", "time_range", "day", False, ["whole"]),
        ("keyed", "unique_key", "day", False, ["hourly"]),
        ("after_keyed", "time_range", "day", True, ["keyed"]),
        ("kept", "history", "day", False, ["hourly"]),
        ("after_kept", "time_range", "day", False, ["kept"]),
    ).withColumn("start_ts", lit(to_epoch_millis("2024-01-01 06:00")))
    requested_period = Period.of("2024-01-10 10:20", "2024-01-10 11:40")
    ranges = impact.restatement_ranges(
        catalog, "model_name = 'hourly'", requested_period, "2024-01-20"
    )
    expected = {
        "hourly": ("2024-01-10 10:00", "2024-01-10 12:00"),
        "unaligned": ("2024-01-10 10:00", "2024-01-10 12:00"),
        "whole": ("2024-01-01", "2024-01-11"),
        "after_whole": ("2024-01-10", "2024-01-11"),
        "keyed": ("2024-01-01", "2024-01-11"),
        "after_keyed": ("2024-01-01", "2024-01-20"),
    }
    assert bag(ranges) == bag(
        (name, *map(to_epoch_millis, bounds)) for name, bounds in expected.items()
    )
