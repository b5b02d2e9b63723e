"""Physical plans stay distributed: no nested-loop or Cartesian joins, no row-at-a-time Python,
filters reach the Parquet scan, and skew-prone groupings aggregate before the shuffle."""

from __future__ import annotations

import pytest

from framebox.plans import jobs
from tests.conftest import data_dir

ROOT = data_dir("sf0.01")
# jobs whose result is built by Python kernels, a model or a stream, not one query plan
NOT_SINGLE_PLANS = {
    "feature_kmeans", "feature_pca", "segment_feature_neighbors", "approx_feature_neighbors", "segment_classifier",
    "segment_classifier_evaluation",
    "stream_import_annotations", "stream_dedupe_features", "stream_hourly_class_counts", "stream_late_annotations",
    "bootstrap_dataset", "overlap_groups",
}
PLANNED = sorted(
    n for n, f in vars(jobs).items()
    if callable(f) and getattr(f, "__module__", "") == jobs.__name__ and not n.startswith("_") and n not in NOT_SINGLE_PLANS
)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", PLANNED)
def test_no_nested_loop_cartesian_or_python(spark, name):
    plan = _plan(getattr(jobs, name)(spark, ROOT))
    for bad in ("BroadcastNestedLoopJoin", "CartesianProduct", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in plan, f"{name} plans {bad}"


def _formatted(df) -> str:
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_point_lookup_pushes_filters_to_the_scan(spark):
    plan = _formatted(jobs.boxes_at_point(spark, ROOT))
    assert "PushedFilters: [IsNotNull(frame_id)" in plan or "In(frame_id" in plan or "EqualTo(frame_id" in plan
    assert "LessThan(bounds.x1,630.0)" in plan


def test_one_box_per_frame_aggregates_before_the_shuffle(spark):
    plan = _plan(jobs.one_box_per_frame(spark, ROOT))
    assert "partial_min_by" in plan or plan.count("SortAggregate") + plan.count("HashAggregate") >= 2


def test_sample_limits_each_class_before_the_shuffle(spark):
    plan = jobs.stratified_box_sample(spark, ROOT)._jdf.queryExecution().sparkPlan().toString()
    assert "WindowGroupLimit" in plan and "Partial" in plan


@pytest.mark.parametrize("name", ["label_segment_centroids", "overlapping_box_pairs", "nested_box_pairs"])
def test_spatial_jobs_join_on_grid_cells(spark, name):
    plan = _formatted(getattr(jobs, name)(spark, ROOT))
    keys = [line for line in plan.splitlines() if line.startswith("Left keys")]
    assert any("frame_id" in k and "cell_x" in k and "cell_y" in k for k in keys), keys


def test_geometry_import_parses_each_text_once_a_step(spark):
    steps = jobs.import_box_geometries(spark, ROOT)._jdf.queryExecution().optimizedPlan().toString().splitlines()
    for parser in ("from_json(", "try_variant_get("):
        assert max(s.count(parser) for s in steps) == 1
