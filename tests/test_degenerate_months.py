"""Check that empty or single-post months produce empty or null results instead of errors."""

import pytest

from scorecast.queries.catalog import all_queries
from tests import brute_force
from tests.helpers import collect_rows, run_cases_concurrently
from tests.sample_data import RAW_POST_TYPES, odd_tables, write_folder

QUERIES = all_queries()

# Row counts for queries that report on a fixed set of items. All others return no rows on empty input.
FIXED_ROW_COUNTS = {
    "approx_column_profile": len(RAW_POST_TYPES) - 2,
    "binary_t_tests": len(RAW_POST_TYPES) - 3,
    "cleaned_column_audit": 30,
    "complete_row_correlations": 49,
    "encoding_coverage": 9,
    "exploration_report": 49 + 64 + 24,
    "feature_shift_tests": 19,
    "input_ablation_report": 22,
    "linear_input_weights": 19,
    "linear_summary": 11,
    "lookup_baseline_metrics": 3,
    "pairwise_correlations": 64,
    "pca_components": 6 * 19,
    "prune_columns_by_profile": len(RAW_POST_TYPES),
    "prune_verdict_changes": len(RAW_POST_TYPES),
    "retrain_and_promote_model": 1,
    "rolling_month_backtest": 1,
    "score_histogram": 24,
    "text_feature_regression": 3,
    "train_tune_save_models": 3,
    "tune_decision_tree": 16,
    "tune_linear_model": 20,
    "tune_random_forest": 16,
}


@pytest.fixture(scope="module")
def empty_results(request, spark, tmp_path_factory):
    data_dir = write_folder(tmp_path_factory.mktemp("empty"), {})
    return run_cases_concurrently(
        request, lambda name: collect_rows(QUERIES[name](spark, data_dir))
    )


@pytest.mark.parametrize(
    "name", ["linear_predictions", "tree_predictions", "forest_predictions"]
)
def test_model_trained_on_one_post_always_predicts_its_score(spark, tmp_path, name):
    post = brute_force.usable_posts(odd_tables()["posts_train"])[0]
    data_dir = write_folder(tmp_path, {**odd_tables(), "posts_train": [post]})
    assert set(collect_rows(QUERIES[name](spark, data_dir), "prediction")) == {
        (post["score"],)
    }


def test_single_dump_without_history_yields_null_predictions(spark, tmp_path):
    may_tables = {
        **odd_tables(),
        "dump_lines": [
            row for row in odd_tables()["dump_lines"] if row["dump_month"] == "2006-05"
        ],
    }
    predictions_df = QUERIES["dumps_to_predictions"](
        spark, write_folder(tmp_path, may_tables)
    )
    assert collect_rows(predictions_df, "prediction") == [(None,)] * len(
        brute_force.dump_posts(may_tables)
    )
