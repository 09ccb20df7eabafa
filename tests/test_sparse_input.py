"""Test that jobs which read data eagerly during planning handle empty or near-empty input."""

from __future__ import annotations

from shiftbite.catalog import discover_jobs
from shiftbite.parallel import map_concurrently
from shiftbite.plans import incremental, models, restaurants, uploads
from shiftbite.streaming import jobs as streaming
from tests.inputs import item, order, make_shift_row, write_inputs

MODULES = {
    module.__name__ for module in (incremental, models, restaurants, streaming, uploads)
}
EAGER_JOBS = [
    *(name for name, job in discover_jobs().items() if job.__module__ in MODULES),
    "data_quality_report",
    "food_context",
    "ordering_heatmap",
    "synonym_menu_labels",
]
FIXED_ROW_COUNTS = {
    "cashflow_median_intervals": 2,
    "data_quality_report": 32,
    "ordering_heatmap": 336,
}


def get_row_counts(spark, job_names: list[str], input_dir: str) -> dict[str, int | str]:
    def count_rows(name: str) -> int | str:
        try:
            return len(discover_jobs()[name](spark, input_dir).collect())
        except Exception as error:
            return repr(error) + str(error)[:300]

    return dict(zip(job_names, map_concurrently(spark, count_rows, job_names)))


def test_eager_jobs_handle_empty_tables(spark, tmp_path):
    counts = get_row_counts(spark, EAGER_JOBS, write_inputs(tmp_path))
    assert counts == {name: FIXED_ROW_COUNTS.get(name, 0) for name in EAGER_JOBS}


def test_models_handle_insufficient_training_data(spark, tmp_path):
    input_dir = write_inputs(
        tmp_path,
        otter=[order("2/12/2024 12:00", restaurant_name="Only")],
        roster=[make_shift_row("2/12/2024", None, None, "day off")],
        menu=[item("Only", "soup")],
    )
    job_names = [
        "adjusted_shift_effects",
        "cuisine_classifier",
        "delivery_time_imputation",
        "dish_meaning_match",
        "order_propensity_model",
        "order_value_model",
        "restaurant_name_clusters",
        "restaurant_switch_rank",
        "taste_segments",
    ]
    assert get_row_counts(spark, job_names, input_dir) == dict.fromkeys(job_names, 1)
