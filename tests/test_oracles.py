"""Each job with a SQL statement of its result returns exactly the rows DuckDB computes from the same tables."""

import os

import pytest

from compare import duck, rows, spark_rows
from fraywatch.plans import frames, records, videos
from fraywatch.plans.oracles import ORACLE_SQL

JOBS = {
    "parse_frame_records": records.parse_frame_records,
    "frame_rejects": records.frame_rejects,
    "late_frames": records.late_frames,
    "parse_alert_records": records.parse_alert_records,
    "alert_dead_letters": records.alert_dead_letters,
    "filter_alerts": records.filter_alerts,
    "plan_highlights": records.plan_highlights,
    "recent_alerts": frames.recent_alerts,
    "alert_delivery_delay": frames.alert_delivery_delay,
    "scan_videos": videos.scan_videos,
    "encode_labels": videos.encode_labels,
    "class_distribution": videos.class_distribution,
    "probe_videos": videos.probe_videos,
    "sample_uniform": videos.sample_uniform,
    "sample_contiguous": videos.sample_contiguous,
    "retime_frames": videos.retime_frames,
    "validation_split": videos.validation_split,
    "score_videos": videos.score_videos,
    "accuracy": videos.accuracy,
    "cross_entropy": videos.cross_entropy,
    "confusion_matrix": videos.confusion_matrix,
    "roc_curve": videos.roc_curve,
    "roc_auc": videos.roc_auc,
    "classification_report": videos.classification_report,
    "evaluate_video_classifier": videos.evaluate_video_classifier,
    "explode_frames": videos.explode_frames,
    "random_flip": videos.random_flip,
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_matches_duckdb_sql(spark, data_dir, folder, name):
    root = os.path.join(data_dir, folder)
    got = spark_rows(JOBS[name](spark, root))
    want = rows(duck(root, ORACLE_SQL[name]))
    assert got == want
