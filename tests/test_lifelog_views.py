"""The lifelog ordering, window, split and scaling jobs against their SQL statements."""

import pytest
from frames import assert_matches_sql

from panelcast.plans import lifelog_views as lv

CASES = [
    ("row_index", lv.row_index, lv.ROW_INDEX_SQL),
    ("slice_rows", lv.slice_rows, lv.SLICE_ROWS_SQL),
    ("block_ids", lv.block_ids, lv.BLOCK_IDS_SQL),
    ("class_counts", lv.class_counts, lv.CLASS_COUNTS_SQL),
    ("one_hot_label", lv.one_hot_label, lv.ONE_HOT_LABEL_SQL),
    ("sliding_windows", lv.sliding_windows_job, lv.SLIDING_WINDOWS_SQL),
    ("autoregressive_windows", lv.autoregressive_windows, lv.AUTOREGRESSIVE_WINDOWS_SQL),
    ("flatten_sample", lv.flatten_sample, lv.FLATTEN_SAMPLE_SQL),
    ("split_fraction", lv.split_fraction, lv.SPLIT_FRACTION_SQL),
    ("split_with_context", lv.split_with_context, lv.SPLIT_WITH_CONTEXT_SQL),
    ("blocked_folds", lv.blocked_folds, lv.BLOCKED_FOLDS_SQL),
    ("assign_batches", lv.assign_batches, lv.ASSIGN_BATCHES_SQL),
    ("minmax_scale", lv.minmax_scale, lv.MINMAX_SCALE_SQL),
    ("apply_scaler", lv.apply_scaler, lv.APPLY_SCALER_SQL),
    ("inverse_scale", lv.inverse_scale, lv.INVERSE_SCALE_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, sf001, name, job, sql):
    assert_matches_sql(job(spark, sf001), sql, sf001)
