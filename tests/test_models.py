"""Tests for model training, tuning, persistence and export against brute-force references."""

import math
from dataclasses import replace

import numpy as np
import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from ebbwatch.models import boosting, permutation, shared_boosting
from ebbwatch.models.binned_trees import NodeArrays
from ebbwatch.models.boosting import ChurnModel, TreeSettings, bin_features
from ebbwatch.models.calibration import fit_calibration
from ebbwatch.models.export import export_nodes, count_rows_per_node
from ebbwatch.models.linear import fit_standardised
from ebbwatch.models.permutation import (
    compute_permutation_importance,
    with_permuted_features,
)
from ebbwatch.models.stored_trees import StoredTrees
from ebbwatch.operators.encode import CategoryCodes
from ebbwatch.operators.metrics import evaluate
from ebbwatch.schemas import TABLE_SCHEMAS, SchemaError
from ebbwatch.sources.tables import read_table, create_local_df
from tests.compare import assert_same_rows
from tests.odd_tables import month
from tests.test_cluster_conditions import simulate_executor_loss

LABEL = "churn_2m"
CODES = CategoryCodes({"plan_type": ["Core", "Plus"]})
SETTINGS = TreeSettings(max_depth=2, trees=4)


def make_synthetic_rows(spark, seed, count=900, missing_share=0.1):
    """Generate rows where low or missing spend predicts churn and no other feature has signal."""
    rng = np.random.default_rng(seed)
    records = []
    for i in range(count):
        amount = None if rng.random() < missing_share else rng.uniform(0, 100)
        churned = (amount is None or amount < 30) != (rng.random() < 0.08)
        plan = ["Core", "Plus", None][i % 3]
        records.append((f"c{i}", month(0), amount, plan, rng.normal(), 7, int(churned)))
    schema = (
        "customer_id string, date date, transaction_amount double, plan_type string, "
        f"noise double, constant int, {LABEL} int"
    )
    return create_local_df(spark, records, schema)


@pytest.fixture(scope="module")
def rows(spark):
    return make_synthetic_rows(spark, seed=3)


@pytest.fixture(scope="module")
def model(rows):
    return ChurnModel.fit(rows, LABEL, CODES, SETTINGS)


@pytest.fixture(scope="module")
def model_path(spark, model, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("model"))
    model.save(spark, path)
    return path


def fit_logistic_newton(inputs, labels, penalty):
    """Return the weights that minimise mean log-loss plus ``penalty`` times the squared slopes."""
    design = np.column_stack([inputs, np.ones(len(labels))])
    ridge = 2 * penalty * np.diag([1.0] * (design.shape[1] - 1) + [0.0])
    weights = np.zeros(design.shape[1])
    for _ in range(50):
        probs = 1 / (1 + np.exp(-design @ weights))
        gradient = design.T @ (probs - labels) / len(labels) + ridge @ weights
        hessian = (design.T * probs * (1 - probs)) @ design / len(labels) + ridge
        weights -= np.linalg.solve(hessian, gradient)
    return weights


def reference_boosting(values, labels, cuts, settings):
    """Run recursive second-order gradient boosting and return the training probabilities."""
    margins = np.zeros(len(labels))

    def grow_tree(mask, gradients, hessians, depth):
        def score(side):
            return gradients[side].sum() ** 2 / (
                hessians[side].sum() + settings.l2_penalty
            )

        left_masks = [
            mask & np.where(np.isnan(column), missing_left, column < threshold)
            for column, thresholds in zip(values.T, cuts, strict=True)
            for missing_left in (True, False)
            for threshold in (-np.inf, *thresholds)
        ]
        splits = [(left, mask & ~left) for left in left_masks if depth]
        valid = [
            split
            for split in splits
            if min(hessians[side].sum() for side in split) >= 1
        ]
        best_split = max(valid, key=lambda split: sum(map(score, split)), default=())
        if sum(map(score, best_split)) > score(mask):
            return sum(
                grow_tree(side, gradients, hessians, depth - 1) for side in best_split
            )
        return (
            mask * -gradients[mask].sum() / (hessians[mask].sum() + settings.l2_penalty)
        )

    for _ in range(settings.trees):
        probs = 1 / (1 + np.exp(-margins))
        grad_hess = probs - labels, probs * (1 - probs)
        margins += settings.learning_rate * grow_tree(
            labels >= 0, *grad_hess, settings.max_depth
        )
    return 1 / (1 + np.exp(-margins))


def assert_same_trees(actual, expected):
    assert len(actual.trees) == len(expected.trees)
    for actual_tree, expected_tree in zip(actual.trees, expected.trees, strict=True):
        for name in NodeArrays._fields:
            np.testing.assert_array_equal(
                getattr(actual_tree, name), getattr(expected_tree, name)
            )


def test_probabilities_match_reference_boosting(model, rows):
    pdf = model.score(CODES.encode(rows)).toPandas()
    cuts = [feature.cuts for feature in model.inputs]
    values = pdf[model.features].to_numpy(float)
    labels = pdf[LABEL].to_numpy()
    expected = reference_boosting(values, labels, cuts, SETTINGS)
    np.testing.assert_allclose(pdf.probability, expected, atol=1e-4)


def test_model_generalises_to_holdout_data(spark, model):
    metrics = model.evaluate(make_synthetic_rows(spark, seed=4)).first()
    assert metrics.tp + metrics.fp + metrics.fn + metrics.tn == 900
    assert metrics.precision > 0.85 and metrics.recall > 0.8


def test_model_learns_from_missing_values(model, rows):
    null_amount_df = model.score(rows.where("transaction_amount IS NULL"))
    assert null_amount_df.select("prediction").distinct().collect() == [(1,)]


def test_learns_default_split_direction_for_rare_missing_values(spark):
    df = make_synthetic_rows(spark, seed=5, count=6_000, missing_share=0.005)
    is_missing = F.col("transaction_amount").isNull()
    relabelled_df = df.withColumn(LABEL, F.when(is_missing, 0).otherwise(F.col(LABEL)))
    assert 10 < relabelled_df.where(is_missing).count() < 60
    for train_df, expect_missing_left in ((df, True), (relabelled_df, False)):
        model = ChurnModel.fit(train_df, LABEL, CODES, replace(SETTINGS, trees=1))
        root = export_nodes(spark, model, horizon=2).first()
        assert (root.feature, root.missing_left) == (
            "transaction_amount",
            expect_missing_left,
        )
        predictions_df = (
            model.score(df.where(is_missing)).select("prediction").distinct()
        )
        assert predictions_df.collect() == [(int(expect_missing_left),)]


def test_binning_finds_threshold_for_flag_set_on_one_row_of_large_table(spark):
    df = spark.range(200_000).select(
        F.col("id").cast("string").alias("customer_id"),
        F.lit(month(0)).alias("date"),
        F.col("id").alias("amount"),
        *((F.col("id") == i).alias(f"flag_{i}") for i in range(8)),
    )
    amount, *flags = bin_features(df, CODES, replace(SETTINGS, max_bins=4))
    assert [flag.cuts for flag in flags] == [[1.0]] * 8
    assert amount.cuts == [50_000, 100_000, 150_000]


def test_driver_and_distributed_binning_give_same_thresholds(spark, monkeypatch):
    df = spark.range(1_000).selectExpr(
        "sin(id) AS even",
        "least(id, 20) AS heavy_top",
        "if(id % 3 = 0, id - 500, 0) AS heavy_middle",
        "double(elt(int(id % 6) + 1, 'NaN', 'inf', '-inf', '-0.0', '0.0', '2')) AS odd",
        "double(NULL) AS missing",
    )
    settings = replace(SETTINGS, max_bins=7)
    driver_bins = bin_features(df, CODES, settings)
    assert [len(feature.cuts) for feature in driver_bins] == [6, 6, 6, 1, 0]
    monkeypatch.setattr(boosting, "COLLECTED_VALUES", 0)
    assert bin_features(df, CODES, settings) == driver_bins


def test_split_isolates_one_of_1500_categories(spark):
    area = F.col("id") % 1_500
    df = spark.range(15_000).select(
        F.col("id").cast("string").alias("customer_id"),
        F.lit(month(0)).alias("date"),
        F.concat(F.lit("area "), area).alias("area"),
        (area == 999).cast("int").alias(LABEL),
    )
    codes = CategoryCodes.fit(df, ["area"])
    model = ChurnModel.fit(df, LABEL, codes, replace(SETTINGS, trees=1))
    assert len(codes.one_hot["area"]) == 1_500
    assert model.evaluate(df).select("tp", "fp", "fn").first() == (10, 0, 0)
    with pytest.raises(ValueError, match="category area"):
        export_nodes(spark, model, horizon=2)


def test_fit_is_independent_of_row_order_and_task_count(model, rows, monkeypatch):
    monkeypatch.setattr(shared_boosting, "MAX_TASK_WORK", 130)
    monkeypatch.setattr(shared_boosting, "MAX_FAN_IN", 3)
    reordered_df = rows.repartition(5).sortWithinPartitions("noise")
    assert_same_trees(ChurnModel.fit(reordered_df, LABEL, CODES, SETTINGS), model)


def test_fit_recovers_from_executor_loss_after_every_tree(
    spark, model, rows, monkeypatch
):
    original_advance = shared_boosting.SharedBoosting._advance

    def advance_with_executor_loss(booster, nodes):
        original_advance(booster, nodes)
        simulate_executor_loss(spark)

    monkeypatch.setattr(shared_boosting, "TREES_PER_CHECKPOINT", 2)
    monkeypatch.setattr(
        shared_boosting.SharedBoosting, "_advance", advance_with_executor_loss
    )
    assert_same_trees(ChurnModel.fit(rows, LABEL, CODES, SETTINGS), model)


def test_reloaded_model_scores_match_regardless_of_column_order(
    spark, model, model_path, rows
):
    expected = model.score(rows)
    actual = ChurnModel.load(spark, model_path).score(
        rows.select(*reversed(rows.columns))
    )
    assert_same_rows(actual.select(*expected.columns), expected)


def test_save_writes_single_file_for_atomic_overwrite(spark, model, tmp_path):
    updated_model = replace(model, trees=model.trees[:1])
    for version in (model, updated_model):
        version.save(spark, str(tmp_path))
    assert [path.name for path in tmp_path.glob("[!.]*")] == ["model.json"]
    assert_same_trees(ChurnModel.load(spark, str(tmp_path)), updated_model)


def test_schema_error_names_string_and_missing_features(model, rows):
    with pytest.raises(SchemaError, match="remark"):
        ChurnModel.fit(rows.withColumn("remark", F.lit("text")), LABEL, CODES, SETTINGS)
    with pytest.raises(SchemaError, match="noise"):
        model.score(rows.drop("noise"))


def test_model_fitted_on_empty_data_cannot_score_rows(rows):
    empty_model = ChurnModel.fit(rows.limit(0), LABEL, CODES, SETTINGS)
    assert empty_model.score(rows.limit(0)).collect() == []
    with pytest.raises(PythonException, match="no rows to train on"):
        empty_model.score(rows).collect()
    assert set(empty_model.importances().values()) == {0.0}


def test_importances(model):
    importances = model.importances()
    assert sum(importances.values()) == pytest.approx(1)
    assert importances["transaction_amount"] > 0.8 and importances["constant"] == 0


@pytest.mark.parametrize("ring_rows", [10, 1_000])
def test_permutation_changes_only_one_feature_per_variant(rows, monkeypatch, ring_rows):
    monkeypatch.setattr(permutation, "ROWS_PER_RING", ring_rows)
    features = ["transaction_amount", "noise"]
    variants_df = with_permuted_features(rows, features)
    assert_same_rows(variants_df.where("_swapped IS NULL").drop("_swapped"), rows)
    for name in features:
        permuted_df = variants_df.where(F.col("_swapped") == name).drop("_swapped")
        assert_same_rows(permuted_df.select(name), rows.select(name))
        assert_same_rows(permuted_df.drop(name), rows.drop(name))
        assert permuted_df.intersect(rows).count() < 30


def test_permutation_importance_matches_per_variant_metrics(spark, model):
    holdout_df = make_synthetic_rows(spark, seed=4)
    scored_df = model.score(
        with_permuted_features(CODES.encode(holdout_df), model.features)
    )
    pdf = scored_df.toPandas().fillna({"_swapped": "intact"})
    likelihoods = pdf.probability.where(pdf[LABEL] == 1, 1 - pdf.probability)
    losses = -np.log(likelihoods).groupby(pdf["_swapped"]).mean()
    recalls = pdf[pdf[LABEL] == 1].groupby("_swapped").prediction.mean()

    report = {
        r.feature: r
        for r in compute_permutation_importance(model, holdout_df).collect()
    }
    assert set(report) == set(model.features)
    for name, row in report.items():
        assert row.loss_increase == pytest.approx(losses[name] - losses["intact"])
        assert row.recall_drop == pytest.approx(recalls["intact"] - recalls[name])
    assert (
        report["transaction_amount"].loss_increase
        > 0.3
        > 10 * report["noise"].loss_increase
    )


def test_loss_curve_matches_log_loss_of_models_with_same_tree_count(model, rows):
    curve = model.loss_after_each_tree(rows)
    likelihood = F.when(F.col(LABEL) == 1, F.col("probability")).otherwise(
        1 - F.col("probability")
    )
    for n_trees in (1, SETTINGS.trees):
        df = ChurnModel.fit(rows, LABEL, CODES, replace(SETTINGS, trees=n_trees)).score(
            rows
        )
        assert curve[n_trees - 1] == pytest.approx(
            df.agg(-F.avg(F.log(likelihood))).first()[0]
        )


def test_exported_nodes_reproduce_model_probabilities(spark, model, rows):
    trees = StoredTrees.load(export_nodes(spark, model, horizon=2), horizon=2)
    encoded_df = CODES.encode(rows)
    assert_same_rows(
        encoded_df.select(
            "customer_id", trees.probability(encoded_df).alias("probability")
        ),
        model.score(rows).select("customer_id", "probability"),
    )


def test_contributions_and_root_weights_sum_to_log_odds(spark, model, rows):
    nodes_df = export_nodes(spark, model, horizon=2)
    encoded_df = CODES.encode(rows)
    trees = StoredTrees.load(nodes_df, horizon=2)
    bias = nodes_df.where("node_no = 0").agg(F.sum("weight")).first()[0]
    reasons_df = trees.top_reasons(encoded_df, count=len(trees.inputs))
    assert_same_rows(
        reasons_df.groupBy("customer_id").agg(
            (F.sum("contribution") + bias).alias("margin")
        ),
        encoded_df.select("customer_id", trees.margin(encoded_df).alias("margin")),
    )


def test_node_row_counts_match_traversal_of_exported_nodes(spark, model, rows):
    nodes = {(r.tree_no, r.node_no): r for r in export_nodes(spark, model, 2).collect()}
    expected = {node_key: [0, 0] for node_key in nodes}
    for row in CODES.encode(rows).collect():
        for tree_no in range(1, SETTINGS.trees + 1):
            node = nodes[tree_no, 0]
            while node.feature:
                value = row[node.feature]
                counts = expected[tree_no, node.node_no]
                counts[:] = counts[0] + 1, counts[1] + (value is None)
                goes_left = (
                    node.missing_left if value is None else value < node.threshold
                )
                node = nodes[tree_no, 2 * node.node_no + 2 - goes_left]
            expected[tree_no, node.node_no][0] += 1
    assert {
        r[:2]: list(r[2:]) for r in count_rows_per_node(model, rows).collect()
    } == expected


def test_horizon_without_trees_gives_even_odds_and_no_reasons(spark, odd_dir, rows):
    trees = StoredTrees.load(read_table(spark, odd_dir, "tree_nodes"), horizon=9)
    assert rows.select(trees.probability(rows)).distinct().collect() == [(0.5,)]
    assert trees.top_reasons(rows, 3).count() == 0


@pytest.mark.parametrize("depth", [7, 8, 9])
def test_every_leaf_of_deep_tree_is_reachable(spark, depth):
    nodes = []
    for level in range(depth + 1):
        for offset in range(2**level):
            feature = "id" if level < depth else None
            threshold = (offset + 0.5) * 2 ** (depth - level)
            nodes.append(
                (2, 1, 2**level - 1 + offset, feature, threshold, True, float(offset))
            )
    trees = StoredTrees.load(
        create_local_df(spark, nodes, TABLE_SCHEMAS["tree_nodes"]), horizon=2
    )
    df = spark.range(2**depth)
    assert df.where(trees.margin(df) == F.col("id")).count() == 2**depth


def test_load_rejects_oversized_node_table(spark, odd_dir):
    with pytest.raises(ValueError, match="more than 10 nodes"):
        StoredTrees.load(
            read_table(spark, odd_dir, "tree_nodes"), horizon=2, max_nodes=10
        )


@pytest.mark.parametrize(
    ("cells", "precision", "recall"),
    [
        ({(1, 1): 3, (1, 0): 1, (0, 1): 2}, 0.75, 0.6),
        ({(0, 1): 2}, 0, 0),
        ({(1, 0): 2}, 0, 0),
    ],
)
def test_precision_and_recall_are_zero_when_undefined(spark, cells, precision, recall):
    records = [cell for cell, count in cells.items() for _ in range(count)]
    metrics = evaluate(
        create_local_df(spark, records, "prediction int, label int")
    ).first()
    assert (metrics.precision, metrics.recall) == (precision, recall)


def test_linear_baseline_matches_newton_solution(rows):
    features = ["transaction_amount", "noise", "constant"]
    terms = fit_standardised(rows, features, LABEL, l2_penalty=0.005)
    pdf = rows.toPandas()
    values = pdf[features]
    standardised = ((values - values.mean()) / values.std(ddof=0)).fillna(0)
    expected = fit_logistic_newton(
        standardised.to_numpy(), pdf[LABEL].to_numpy(), 0.005
    )
    assert [term.coefficient for term in terms] == pytest.approx(expected, abs=1e-6)
    assert [term.spread for term in terms] == pytest.approx([*values.std(ddof=0), None])


def test_linear_baseline_has_no_coefficients_for_single_class(rows):
    terms = fit_standardised(
        rows.where(f"{LABEL} = 1"), ["noise"], LABEL, l2_penalty=0.005
    )
    assert [term.coefficient for term in terms] == [None, None]


def make_label_counts_df(spark, records):
    return create_local_df(
        spark, records, "probability double, positives bigint, negatives bigint"
    )


def test_calibration_matches_newton_solution(spark):
    records = [(0.0, 1, 900), (0.2, 30, 400), (0.5, 0, 7), (0.9, 55, 60), (1.0, 3, 1)]
    fit = fit_calibration(make_label_counts_df(spark, records))
    clipped = np.clip(
        [p for p, pos, neg in records for _ in range(pos + neg)], 1e-4, 0.9999
    )
    labels = np.array([y for _, pos, neg in records for y in [1] * pos + [0] * neg])
    expected = fit_logistic_newton(np.log(clipped / (1 - clipped)), labels, penalty=0)
    assert (fit.slope, fit.intercept) == pytest.approx(expected, rel=1e-7)
    assert fit.loss_before == pytest.approx(
        -np.log(np.where(labels, clipped, 1 - clipped)).mean()
    )
    assert fit.score_count == len(labels) and fit.loss_after < fit.loss_before


@pytest.mark.parametrize(
    ("records", "slope", "intercept"),
    [
        (
            [(0.0, 1, 0), (0.45, 0, 10**5), (0.55, 10**5, 0), (1.0, 0, 1)],
            38.3018576,
            0.0,
        ),
        ([(0.2, 1, 10**7), (0.7, 1, 10), (1.0, 0, 1)], 1.34157886, -13.67651285),
        (
            [(0.0, 0, 10**9), (0.3, 1, 5), (0.4, 0, 1), (1.0, 1, 0)],
            2.72819113,
            0.26066987,
        ),
        ([(0.5, 5, 5), (0.5001, 6, 4)], 1013.66276, 0.0),
    ],
    ids=["nearly separated", "rare leavers", "one huge level", "nearly equal scores"],
)
def test_calibration_converges_on_ill_conditioned_inputs(
    spark, records, slope, intercept
):
    fit = fit_calibration(make_label_counts_df(spark, records))
    assert (fit.slope, fit.intercept) == pytest.approx(
        (slope, intercept), rel=1e-6, abs=1e-6
    )


@pytest.mark.parametrize(
    "records",
    [
        [(0.2, 0, 4), (0.7, 0, 1)],
        [(0.2, 0, 4), (0.7, 3, 0)],
        [(0.2, 2, 0), (0.5, 1, 1), (0.7, 0, 3)],
        [(0.0, 2, 1), (0.00005, 1, 2)],
    ],
    ids=["one class", "separated", "touching", "equal once clipped"],
)
def test_calibration_has_no_coefficients_without_unique_minimum(spark, records):
    fit = fit_calibration(make_label_counts_df(spark, records))
    assert (fit.slope, fit.intercept, fit.loss_after) == (None, None, None)
    assert math.isfinite(fit.loss_before)
