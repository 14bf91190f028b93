"""Test non-SQL marketing queries against brute force, synthetic ground truth or holdout orders."""

import math
import random
from collections import Counter, defaultdict
from datetime import date
from decimal import Decimal
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from pathspan.functions.paths import DIRECT_CHANNEL, NODE_LISTS
from pathspan.plans.marketing import queries, values
from pathspan.plans.marketing.markov import compute_markov_attribution
from pathspan.plans.marketing.peers import assign_peer_groups
from pathspan.plans.marketing.spellings import group_spelling_variants
from pathspan.plans.marketing.weights import learn_position_weights
from pathspan.sources.inputs import read_input
from tests.compare import assert_same_rows
from tests.messy import generate_messy_rows
from tests.rows import make_df, path


def deduplicate_rows(rows: list[dict]) -> list[dict]:
    first_by_key = {}
    for row in sorted(rows, key=lambda row: row["row_ord"]):
        if row["transaction_id"] not in (None, "(not set)"):
            first_by_key.setdefault(
                (row["website"], row["ga_date"], row["transaction_id"]), row
            )
    return list(first_by_key.values())


def group_mediums_by_site(rows: list[dict]) -> dict[str, list[list[str]]]:
    paths_by_site = defaultdict(list)
    for row in deduplicate_rows(rows):
        touches = list(
            zip(*[[node or "" for node in row[name] or []] for name in NODE_LISTS])
        )
        if (
            eligible_touches := [touch for touch in touches if touch != DIRECT_CHANNEL]
            or touches
        ):
            paths_by_site[row["website"]].append(
                [medium for _, medium, _ in eligible_touches]
            )
    return paths_by_site


def compute_visit_probability(target: str, paths: list[list[str]]) -> float:
    """Return the probability of reaching ``target``, iterating with it as an absorbing state."""
    transition_counts = Counter(
        edge for nodes in paths for edge in zip([None, *nodes], nodes)
    )
    outgoing_counts = Counter(node for nodes in paths for node in [None, *nodes])
    state_probs, visit_prob = {None: 1.0}, 0.0
    while sum(state_probs.values()) > 1e-14:
        next_probs = defaultdict(float)
        for (src, dst), count in transition_counts.items():
            next_probs[dst] += state_probs.get(src, 0.0) * count / outgoing_counts[src]
        visit_prob += next_probs.pop(target)
        state_probs = next_probs
    return visit_prob


@pytest.fixture(scope="module")
def sample_rows(spark, medium_dir) -> list[dict]:
    return read_input(spark, medium_dir, "conversion_paths").toArrow().to_pylist()


@pytest.mark.parametrize("targets_per_block", [64, 2])
def test_removal_effects_match_brute_force_for_any_block_size(spark, targets_per_block):
    edge_cases = {"lone": "A", "loop": "AAAA", "pair": "ABAB"}
    rows = generate_messy_rows("conversion_paths")
    rows += [
        path(edge_cases[site], 9000 + n, website=site)
        for n, site in enumerate(edge_cases)
    ]
    expected = []
    for site, paths in group_mediums_by_site(rows).items():
        effects = {
            medium: compute_visit_probability(medium, paths)
            for medium in set().union(*paths)
        }
        scale = len(paths) / sum(effects.values())
        expected += [
            (site, medium, effect, effect * scale) for medium, effect in effects.items()
        ]
    actual = compute_markov_attribution(
        make_df(spark, "conversion_paths", rows), targets_per_block
    )
    assert_same_rows(actual.collect(), expected)


def test_removal_effects_scale_to_thousands_of_mediums(spark):
    num_spokes = 2000
    rows = [path(["hub", f"spoke{n}", "hub"], n) for n in range(num_spokes)]
    actual = compute_markov_attribution(
        make_df(spark, "conversion_paths", rows)
    ).collect()
    # From the hub, a random walk is equally likely to terminate or to visit a spoke and return.
    expected = {f"spoke{n}": 1 / (num_spokes + 1) for n in range(num_spokes)} | {
        "hub": 1
    }
    assert {row.medium: row.removal_effect for row in actual} == pytest.approx(expected)


def test_frequent_sequences_match_brute_force(spark, messy_dir):
    paths = sum(
        group_mediums_by_site(generate_messy_rows("conversion_paths")).values(), []
    )
    counts = Counter()
    for nodes in paths:
        counts.update(
            {
                pattern
                for size in range(len(nodes))
                for pattern in combinations(nodes, size + 1)
            }
        )
    expected = [
        (" > ".join(pattern), len(pattern), count, count / len(paths))
        for pattern, count in counts.items()
        if count * 100 >= len(paths) * 3
    ]
    assert_same_rows(
        queries.frequent_medium_sequences(spark, messy_dir).collect(), expected
    )


def test_spelling_variants_match_on_single_edits_but_not_transpositions(spark):
    long_name = "x" * 700
    groups = [
        ["abcdefgh", "abcdefghi", "Xabcdefghi", "a-b-c-d-e-f-g-Z"],
        ["bacdefgh"],
        ["abcdefg"],
        [long_name + "a", long_name + "b"],
        ["é"],
        [""],
    ]
    names = sum(groups, [group[0] for group in groups])
    actual = group_spelling_variants(
        make_df(spark, "conversion_paths", [path("", campaign_path=names)])
    )
    expected = [(name, group[0], len(group)) for group in groups for name in group]
    assert_same_rows(actual.drop("uses").collect(), expected)


def test_quantiles_are_observed_values_within_rank_tolerance(spark, sample_rows):
    rng = random.Random(0)
    rows = sample_rows + [
        path("", -n, website="large.example", conversion_value=Decimal(cents) / 100)
        for n, cents in enumerate(rng.sample(range(10**12), 30_000), 1)
    ]
    values_by_site = defaultdict(list)
    for row in deduplicate_rows(rows):
        if row["conversion_value"] is not None:
            values_by_site[row["website"]].append(row["conversion_value"])
    actual = values.estimate_value_quantiles(
        make_df(spark, "conversion_paths", rows)
    ).collect()
    assert {row.website: row.n_values for row in actual} == {
        k: len(v) for k, v in values_by_site.items()
    }
    for row in actual:
        site_values = np.array(values_by_site[row.website])
        for name, quantile in values.QUANTILES.items():
            assert row[name] in site_values
            assert (
                (site_values < row[name]).mean() - 0.005
                <= quantile
                <= (site_values <= row[name]).mean() + 0.005
            )


def test_value_model_beats_mean_baseline_on_holdout_orders(
    spark, medium_dir, sample_rows
):
    orders = deduplicate_rows(sample_rows)
    train_values = [
        row["conversion_value"] or 0 for row in orders if row["ga_date"].year < 2025
    ]
    baseline = np.mean([math.log(value) for value in train_values if value > 0])
    predictions = queries.conversion_value_model(spark, medium_dir).collect()
    assert len(predictions) == len(orders) - len(train_values)
    assert all(0 < row.predicted_value < math.inf for row in predictions)
    labeled_rows = [row for row in predictions if (row.conversion_value or 0) > 0]
    actual = np.log([float(row.conversion_value) for row in labeled_rows])
    predicted = np.log([row.predicted_value for row in labeled_rows])
    assert np.mean((actual - predicted) ** 2) <= 0.6 * np.mean((actual - baseline) ** 2)


def test_value_model_ignores_holdout_values_and_handles_unseen_sites(spark, folder):
    train_fields = {"ga_date": date(2024, 1, 1), "conversion_value": Decimal("20.00")}
    holdout_fields = {"website": "new.example", "conversion_value": Decimal("9000.00")}
    rows = [
        path("A", 1, **train_fields),
        path("XYZ", 2, **holdout_fields),
        path("", 3, source_path=None),
    ]
    paths = make_df(spark, "conversion_paths", rows)
    values.train_value_model(paths, date(2025, 1, 1), folder)
    predicted = [
        row.predicted_value for row in values.predict_values(paths, folder).collect()
    ]
    assert predicted == pytest.approx([20.0] * 3)


def test_peer_groups_are_compact_with_exact_centroid_distances(
    spark, medium_dir, sample_rows
):
    medium_counts = defaultdict(Counter)
    for row in sample_rows:
        medium_counts[row["website"]].update(
            node for node in row["medium_path"] or [] if node is not None
        )
    actual = queries.site_mix_clusters(spark, medium_dir).collect()
    node_counts = {
        site: counts.total()
        for site, counts in medium_counts.items()
        if counts.total() >= 100
    }
    assert {row.website: row.n_nodes for row in actual} == node_counts

    mediums = sorted(set().union(*medium_counts.values()))
    mixes = np.array(
        [
            [medium_counts[row.website][m] / row.n_nodes for m in mediums]
            for row in actual
        ]
    )
    labels = np.array([row.peer_group for row in actual])
    centroids = np.array([mixes[labels == group].mean(axis=0) for group in range(4)])
    distances = np.linalg.norm(mixes[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(actual)), labels]
    assert [row.distance for row in actual] == pytest.approx(
        assigned_distances, abs=1e-7
    )
    assert (distances.argmin(axis=1) == labels).all()
    assert (assigned_distances**2).sum() <= 0.25 * (
        (mixes - mixes.mean(axis=0)) ** 2
    ).sum()


@pytest.mark.parametrize(
    "mixes", [["A"], ["A", "B", "AB"], ["A", "B", "C", "C" * 99 + "A"]]
)
def test_few_distinct_mixes_get_separate_peer_groups(spark, mixes):
    rows = [path(mediums, n, website=f"site{n}") for n, mediums in enumerate(mixes * 2)]
    actual = assign_peer_groups(
        make_df(spark, "conversion_paths", rows), min_nodes=1
    ).collect()
    assert sorted(row.peer_group for row in actual) == sorted(
        list(range(len(mixes))) * 2
    )
    assert max(row.distance for row in actual) < 1e-7


def test_peer_groups_distinguish_mixes_differing_only_in_rare_mediums(spark):
    names = spark.range(1000).select(F.concat(F.lit("rare"), "id").alias("name"))
    hash_collisions = names.filter(F.pmod(F.xxhash64("name"), F.lit(128)) == 0).take(4)
    common_mediums = [f"common{n}" for n in range(200)]
    rows = [
        path([*common_mediums, name], n, website=name)
        for n, (name,) in enumerate(hash_collisions)
    ]
    actual = assign_peer_groups(make_df(spark, "conversion_paths", rows)).collect()
    assert sorted(row.peer_group for row in actual) == [0, 1, 2, 3]


def test_two_touch_paths_determine_first_to_last_weight_ratio(spark):
    rng = random.Random(0)
    effects = {"A": 0.8, "B": 0.2, "C": -0.3, "E": -0.7}
    rows = []
    for row_ord in range(3000):
        mediums = rng.choices(list(effects), k=rng.choice((1, 2)))
        lift = (
            0.8 * effects[mediums[0]] + 0.2 * effects[mediums[-1]] + rng.gauss(0, 0.2)
        )
        rows.append(
            path(
                mediums,
                row_ord,
                conversion_value=round(Decimal(50 * math.exp(lift)), 2),
            )
        )
    actual = learn_position_weights(make_df(spark, "conversion_paths", rows)).first()
    assert actual.first_weight / actual.last_weight == pytest.approx(4, rel=0.15)
    assert actual.middle_weight == pytest.approx(0.3, abs=0.03)


def test_recovers_ground_truth_position_weights(spark):
    rng = random.Random(0)
    effects = {"A": 0.8, "B": 0.2, "C": -0.3, "E": -0.7}
    true_weights = {
        "opener.example": (0.7, 0.2, 0.1),
        "closer.example": (0.1, 0.3, 0.6),
    }
    rows = [path("AB", -1, website="quiet.example")]
    for row_ord in range(6000):
        site = rng.choice(list(true_weights))
        mediums = rng.choices(list(effects), k=rng.choice((1, 3, 5)))
        path_effects = [effects[medium] for medium in mediums]
        lift = np.dot(
            true_weights[site],
            (
                path_effects[0],
                np.mean(path_effects[1:-1] or path_effects),
                path_effects[-1],
            ),
        )
        value = 50 * math.exp(lift + 0.1 * len(mediums) + rng.gauss(0, 0.2))
        rows.append(
            path(
                mediums,
                row_ord,
                website=site,
                conversion_value=round(Decimal(value), 2),
            )
        )
    actual = learn_position_weights(make_df(spark, "conversion_paths", rows)).collect()
    true_weights["quiet.example"] = (0.4, 0.25, 0.35)
    assert {row.website for row in actual} == set(true_weights)
    for site, _, *weights in actual:
        assert weights == pytest.approx(true_weights[site], abs=0.03)
        assert sum(weights) == pytest.approx(1)
